"""Files with reordered and extra columns, per-drop gold and totals by few records, checked by hand.  All rows are made up for the tests."""

import datetime as dt

import pytest

from tests.test_plans import csv_text, write
from tests.tiny import TINY_ROWS, tiny
from tradelake.operators import clean, gold
from tradelake.operators.audit import stored_differences
from tradelake.operators.median import half_way
from tradelake.plans import history, medallion
from tradelake.schema import RAW_COLUMNS, RAW_SCHEMA
from tradelake.session import checkpoint_root
from tradelake.sources.files import layer_scan
from tradelake.sources.layouts import scan_by_header


def reordered(rows, order, extra=""):
    header = [*[RAW_COLUMNS[i] for i in order], *([extra] if extra else [])]
    return csv_text([[*[r[i] for i in order], *(["note"] if extra else [])] for r in rows], ",".join(header))


def test_fields_follow_their_own_header(spark, scratch):
    order = [8, 0, 3, 2, 1, 4, 6, 5, 7]
    write(f"{scratch}/raw/a.csv", csv_text(TINY_ROWS[:4]))
    write(f"{scratch}/raw/b.csv", reordered(TINY_ROWS[4:], order, "remarks"))
    write(f"{scratch}/raw/c.csv", "record_id,Country,layer,record_id\nr,other case,x,y\n")
    write(f"{scratch}/raw/d.csv", "")
    rows = scan_by_header(spark, f"{scratch}/raw").collect()
    by_file = {f: [r for r in rows if r["source_file"] == f"{f}.csv"] for f in "abcd"}
    assert sorted(tuple(r)[:9] for r in by_file["a"]) == sorted(TINY_ROWS[:4])
    assert {tuple(r)[:9] for r in by_file["b"]} == set(TINY_ROWS[4:]) and {r["remarks"] for r in by_file["b"]} == {"note"}
    other = by_file["c"][0]
    assert (other["record_id"], other["country"], other["Country_2"], other["layer_2"], other["remarks"]) == ("r", None, "other case", "x", None)
    assert not by_file["d"] and scan_by_header(spark, f"{scratch}/raw", glob="none*").columns == [*RAW_COLUMNS, "source_file"]


def test_column_order_changes_no_layer_and_no_scratch_table_stays(spark, scratch):
    layers = []
    for name, text in (("plain", csv_text(TINY_ROWS)), ("turned", reordered(TINY_ROWS, [1, 0, 2, 3, 8, 7, 6, 5, 4]))):
        before = staged(spark)
        medallion.medallion_run(spark, write(f"{scratch}/{name}/exports_raw.csv", text), f"{scratch}/{name}/lake")
        medallion.publish_kpis(layer_scan(spark, f"{scratch}/{name}/lake/silver"), f"{scratch}/{name}/lake")
        assert staged(spark) == before
        layers.append(sorted(repr(r) for r in layer_scan(spark, f"{scratch}/{name}/lake/silver").drop("ingestion_timestamp").collect()))
        report = {r["output_name"]: r for r in medallion.output_report(spark, f"{scratch}/{name}/lake").collect()}
        assert (report["bronze"]["row_count"], report["silver"]["row_count"], report["gold"]["row_count"]) == (9, 8, 6)
        assert {report[k]["total_export_value"] for k in report if k != "bronze"} == {2400.0} and report["kpi_by_region"]["transaction_count"] == 8
    assert layers[0] == layers[1]


def staged(spark):
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{checkpoint_root(spark)}/tradelake-runs")
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return {f.getPath().getName() for f in fs.listStatus(folder)} if fs.exists(folder) else set()


def test_rows_that_differ_only_in_an_extra_column_all_stay(spark, scratch):
    row = ",".join(str(v) for v in TINY_ROWS[0])
    write(f"{scratch}/raw/x.csv", ",".join([*RAW_COLUMNS, "remarks"]) + f"\n{row},a\n{row},b\n{row},b\n")
    medallion.bronze_ingest(spark, f"{scratch}/raw", f"{scratch}/bronze")
    medallion.silver_build(spark, f"{scratch}/bronze", f"{scratch}/silver")
    assert sorted(r["remarks"] for r in layer_scan(spark, f"{scratch}/silver").collect()) == ["a", "b"]


def test_gold_history_keeps_each_drop_apart(spark, scratch):
    def drop(day, rows):
        write(f"{scratch}/landing/exports_raw_{day:02d}_05_2026.csv", csv_text(rows))

    def stored():
        rows = history.gold_history(spark, f"{scratch}/history").collect()
        return {d: sorted(repr(tuple(r)[1:]) for r in rows if r["batch_date"] == dt.date(2026, 5, d)) for d in (1, 2, 3)}

    def expected(rows):
        return sorted(repr(tuple(r)) for r in gold.gold_summary(clean.clean_silver(spark.createDataFrame(rows, RAW_SCHEMA))).collect())

    drop(1, TINY_ROWS), drop(2, TINY_ROWS[4:6]), drop(3, TINY_ROWS[:3])
    write(f"{scratch}/landing/exports_raw_latest.csv", csv_text(TINY_ROWS))
    history.record_gold(spark, f"{scratch}/landing", f"{scratch}/history")
    first = stored()
    assert first == {1: expected(TINY_ROWS), 2: expected(TINY_ROWS[4:6]), 3: expected(TINY_ROWS[:3])}
    drop(1, TINY_ROWS[:1]), drop(2, TINY_ROWS[6:]), drop(3, [])
    history.record_gold(spark, f"{scratch}/landing", f"{scratch}/history", [dt.date(2026, 5, 2), dt.date(2026, 5, 3)])
    assert stored() == {1: first[1], 2: expected(TINY_ROWS[6:]), 3: []}


def test_half_of_a_total_by_its_largest_records(spark):
    groups = {"one": [1e12, 3.0, 2.0], "even": [1.0] * 7, "zero": [0.0, 0.0], "close": [2.0, 1.0, 1.0], "many": [float(i) for i in range(500)], "none": [None]}
    rows = [(k, v) for k, values in groups.items() for v in values]
    found = {r["country"]: tuple(r)[1:] for r in gold.total_concentration(spark.createDataFrame(rows, "country string, export_value_usd double")).collect()}
    total = {"one": (1e12 + 5, 3, 1e12, 1), "even": (7.0, 7, 1.0, 4), "zero": (0.0, 2, 0.0, 1), "close": (4.0, 3, 2.0, 1)}
    assert found == total | {"many": (124750.0, 500, 499.0, 147), "none": (None, 1, None, None)}


def test_lower_medians_of_many_groups(spark):
    groups = {k: [((i * 7919) % (k + 3)) * 0.37 - k for i in range(k + 1)] for k in range(40)}
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "k int, value double")
    found = {r["k"]: r["value"] for r in half_way(rows, ["k"]).collect()}
    assert found == {k: sorted(v)[(len(v) + 1) // 2 - 1] for k, v in groups.items()}


@pytest.mark.parametrize("values", [(0.004, 0.012), (1e37, 1.0)])
def test_shares_of_very_small_and_very_large_values(spark, values):
    rows = [("A", 2020, c, v, 0.0, 1) for c, v in zip("xy", values)]
    frame = spark.createDataFrame(rows, "country string, year int, product_category string, total_export_value double, avg_growth_rate double, transaction_count long")
    shares = [r["country_share"] for r in gold.comparative_advantage(frame).orderBy("product_category").collect()]
    assert shares == pytest.approx([v / sum(values) for v in values], rel=1e-12)
    silver = frame.selectExpr("year", "product_category as region", "total_export_value as export_value_usd")
    regions = [r["share_of_year"] for r in gold.region_share_by_year(silver).orderBy("region").collect()]
    assert regions == pytest.approx(shares, rel=1e-12)


def test_comparison_tolerates_rounding_and_nothing_else(spark):
    def table(*rows):
        return spark.createDataFrame([(k, 1, v) for k, v in rows], "country string, transaction_count int, total_export_value double")

    def compare(a, b):
        return tuple(stored_differences(table(*a), table(*b)).first())

    assert compare([("A", 0.3), ("B", None)], [("A", 0.1 + 0.2), ("B", None)]) == (2, 2, 0, 0, True)
    assert compare([("A", 1.0), ("B", 2.0)], [("A", 1.001), ("C", 2.0)]) == (2, 2, 2, 2, False)
    assert compare([("A", 1.0), ("A", 1.0), ("B", 5.0)], [("A", 1.0), ("B", None)]) == (3, 2, 2, 1, False)
    assert tuple(stored_differences(tiny(spark), tiny(spark).distinct()).first()) == (9, 8, 1, 0, False)
