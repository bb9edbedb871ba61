"""Stored runs: raw CSV to published gold, dated drops, reruns and missing drops."""

import datetime as dt
import os

import pytest

from tests.tiny import TINY_ROWS, tiny
from pyspark.sql import functions as F

from tradelake.operators import audit, clean, gold
from tradelake.plans import medallion
from tradelake.schema import RAW_COLUMNS
from tradelake.sources.drops import dated_batch_scan, expected_drop_path
from tradelake.sources.files import csv_scan, layer_scan, table_scan


def csv_text(rows, header=",".join(RAW_COLUMNS)):
    def field(v):
        if v is None:
            return ""
        s = str(v)
        if s == "" or "," in s or '"' in s or s != s.strip(" "):
            return '"' + s.replace('"', '""') + '"'
        return s

    return "\n".join([header] + [",".join(field(v) for v in r) for r in rows]) + "\n"


def rows_of(df):
    return sorted((repr(tuple(r)) for r in df.collect()))


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_csv_scan_infers_raw_types(spark, scratch):
    path = write(f"{scratch}/raw/exports_raw.csv", csv_text(TINY_ROWS))
    df = csv_scan(spark, path)
    types = dict(df.dtypes)
    assert types["year"] == "int" and types["export_value_usd"] == "double" and types["quantity"] == "string"
    assert df.count() == 9
    assert "  INDIA " in [r["country"] for r in df.collect()]


def test_medallion_run_and_rerun(spark, scratch):
    path = write(f"{scratch}/landing/exports_raw.csv", csv_text(TINY_ROWS))
    root = f"{scratch}/lake"
    report = medallion.medallion_run(spark, path, root, source_file="exports_raw.csv")
    assert report.rows == {"bronze": 9, "raw": 9, "silver": 8, "gold": 6}
    assert report.quality["duplicate_rows"] == 1 and report.quality["total_records"] == 9
    assert report.silver_nulls["country"] == 0 and report.silver_nulls["year"] == 1
    first = rows_of(table_scan(spark, "exports_dashboard"))
    again = medallion.medallion_run(spark, path, root, source_file="exports_raw.csv")
    assert again.rows == report.rows
    assert rows_of(table_scan(spark, "exports_dashboard")) == first
    assert layer_scan(spark, f"{root}/bronze").count() == 9
    silver = layer_scan(spark, f"{root}/silver")
    assert {r["layer"] for r in silver.collect()} == {"bronze"}
    expected = gold.gold_summary(clean.clean_silver(tiny(spark)))
    assert first == rows_of(expected)


def test_dated_drop_paths_and_missing_file(spark, scratch):
    assert expected_drop_path("/landing", dt.date(2024, 3, 1)).endswith("exports_raw_29_02_2024.csv")
    with pytest.raises(FileNotFoundError, match="exports_raw_29_02_2024.csv"):
        dated_batch_scan(spark, f"{scratch}/landing", dt.date(2024, 3, 1)).count()


def test_dated_drop_reads_by_position(spark, scratch):
    header = ",".join(RAW_COLUMNS) + ",remarks"
    # Made-up lines: an extra remarks field, a missing last field, an empty line,
    # a repeated header and an invalid year.
    body = "\n".join([
        header,
        "a,India,2020,Textiles,1.5,3,1.0,South,Firm,late",
        "b,India,2020,Textiles,1.5,3,1.0,South",
        "",
        header,
        'c,"Riven, United",later,Textiles,NaN," 7 ",,South,"Firm ""X"""',
    ]) + "\n"
    write(f"{scratch}/landing/exports_raw_01_05_2026.csv", body)
    rows = {r["record_id"]: r for r in dated_batch_scan(spark, f"{scratch}/landing", dt.date(2026, 5, 2)).collect()}
    assert set(rows) == {"a", "b", "c", "record_id"}
    assert rows["a"]["exporter"] == "Firm" and rows["b"]["exporter"] is None
    assert rows["c"]["country"] == "Riven, United" and rows["c"]["year"] is None
    assert rows["c"]["quantity"] == " 7 " and rows["c"]["exporter"] == 'Firm "X"'
    assert rows["c"]["export_value_usd"] != rows["c"]["export_value_usd"]
    assert rows["a"]["source_file"] == "exports_raw_01_05_2026.csv"
    assert rows["a"]["batch_date"] == dt.date(2026, 5, 1)


def test_daily_run_publishes_gold(spark, scratch):
    write(f"{scratch}/landing/exports_raw_01_05_2026.csv", csv_text(TINY_ROWS))
    report = medallion.daily_run(spark, f"{scratch}/landing", f"{scratch}/lake", dt.date(2026, 5, 2))
    assert report.rows["gold"] == 6
    assert table_scan(spark, "exports_dashboard").count() == 6
    silver = layer_scan(spark, f"{scratch}/lake/silver")
    for name, frame in gold.kpi_frames(silver, 10, gold.kpi_aggregate(silver)).items():
        assert rows_of(layer_scan(spark, f"{scratch}/lake/gold_kpi/{name}")) == rows_of(frame)


def test_stored_differences_show_changed_lost_and_doubled_rows(spark):
    schema = "k string, v double, ingestion_timestamp long"
    first = spark.createDataFrame([("a", 1.0, 1), ("a", 1.0, 1), ("b", float("nan"), 1), (None, None, 1)], schema)
    same = spark.createDataFrame([(None, None, 2), ("a", 1.0, 2), ("b", float("nan"), 2), ("a", 1.0, 3)], schema)
    other = spark.createDataFrame([("a", 1.0, 2), ("b", 2.0, 2), (None, None, 2), (None, None, 2), (None, None, 2)], schema)
    assert tuple(audit.stored_differences(first, same).first()) == (4, 4, 0, 0, True)
    assert tuple(audit.stored_differences(first, other).first()) == (4, 5, 2, 3, False)
    assert tuple(audit.stored_differences(first.limit(0), first.limit(0)).first()) == (0, 0, 0, 0, True)


def test_group_keys_are_those_of_silver(spark):
    raw = tiny(spark)
    keys = ["country", "year", "product_category"]
    assert rows_of(clean.clean_group_keys(raw)) == rows_of(clean.clean_silver(raw).select(*keys))


def test_equal_states_are_compared_without_moving_their_rows(spark):
    """Nulls in other places, zeros of both signs and rows that come twice must still tell apart or agree."""
    kinds = "name string, place string, v double"
    first = spark.createDataFrame([("x", None, 0.0), ("x", None, 0.0), (None, "x", float("nan")), ("y", "z", 1.0)], kinds)
    same = spark.createDataFrame([("y", "z", 1.0), (None, "x", float("nan")), ("x", None, -0.0), ("x", None, 0.0)], kinds)
    other = spark.createDataFrame([(None, "x", 0.0), ("x", None, 0.0), (None, "x", float("nan")), ("y", "z", 1.0)], kinds)
    assert tuple(audit.stored_differences(first, same).first()) == (4, 4, 0, 0, True)
    assert tuple(audit.stored_differences(first, other).first()) == (4, 4, 1, 1, False)
    state = first.withColumns({"_first": F.lit(1), "_second": F.lit(0)}).unionByName(first.withColumns({"_first": F.lit(0), "_second": F.lit(1)}))
    rows, alike = audit._rows_apart(state, first.columns)
    assert rows.isEmpty() and alike.agg(F.sum("a"), F.sum("b")).first() == (4, 4)
