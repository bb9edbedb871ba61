"""Period reports from stored summaries, and reloads of rewritten drops.  All rows are made up for the tests."""

import datetime as dt

from tests.test_streaming import HEADER
from tradelake.plans import periods, reload
from tradelake.sources.files import layer_scan


def write(landing, name, lines):
    landing.mkdir(exist_ok=True)
    (landing / f"exports_raw_{name}.csv").write_text("\n".join([HEADER, *lines]) + "\n", encoding="utf-8")


def line(i, country, value, firm):
    return f"{i},{country},2020,Fuels,{value},1,1.0,North,{firm}"


def test_periods_are_answered_from_summaries(spark, tmp_path):
    landing, path = tmp_path / "landing", str(tmp_path / "summaries")
    write(landing, "31_03_2026", [line(1, "usa", 5, "A"), line(1, "usa", 5, "A"), line(2, " USA", -1, "B"), line(3, "", "", "")])
    write(landing, "01_04_2026", [line(1, "usa", 5, "A"), line(4, "usa", "NaN", '""')])
    write(landing, "02_04_2026", [])
    periods.record_summaries(spark, str(landing), path)
    report = {tuple(r)[:2]: tuple(r)[2:] for r in periods.period_report(layer_scan(spark, path)).collect()}
    assert report == {
        ("2026-03", "Usa"): (2, 1.0, 2), ("2026-Q1", "Usa"): (2, 1.0, 2), ("2026-04", "Usa"): (2, 5.0, 2), ("2026-Q2", "Usa"): (2, 5.0, 2),
        ("2026", "Usa"): (4, 5.0, 3), **{(p, "Unknown"): (1, None, 0) for p in ("2026-03", "2026-Q1", "2026")},
    }
    # Loading one date again replaces its summary only, even when the drop is empty now.
    write(landing, "31_03_2026", [])
    write(landing, "01_04_2026", [])
    periods.record_summaries(spark, str(landing), path, [dt.date(2026, 3, 31)])
    assert {r["period"] for r in periods.period_report(layer_scan(spark, path)).collect()} == {"2026-04", "2026-Q2", "2026"}


def test_large_groups_stay_within_the_bounds(spark):
    rows = spark.range(200_000).selectExpr(
        "date'2026-01-01' + cast(id % 90 as int) batch_date", "string(id) record_id", "'X' country", "double(id * 7919 % 200000) export_value_usd", "string(id % 30000) exporter"
    )
    year = periods.period_report(periods.summarise(rows)).where("period = '2026'").first()
    assert year["transaction_count"] == 200_000
    assert abs(year["median_value"] - 100_000) <= 2000 and abs(year["active_exporters"] - 30_000) <= 1500


def test_only_changed_drops_are_replaced(spark, tmp_path):
    landing, bronze = tmp_path / "landing", tmp_path / "bronze"
    one, two, three = line(1, "X", "NaN", "A"), line(2, "", 2, "B"), line(2, "X", 2, "")
    for name, lines in {"01_03_2026": [one, two, two], "02_03_2026": [one, two], "03_03_2026": [one], "04_03_2026": [], "05_03_2026": [one, one]}.items():
        write(landing, name, lines)
    reload.load_by_date(spark, str(landing), str(bronze))
    before = {p.name for p in (bronze / "batch_date=2026-03-02").iterdir()}
    for name, lines in {"01_03_2026": [three, two, one], "02_03_2026": [two, one], "03_03_2026": [], "04_03_2026": [one], "05_03_2026": [one]}.items():
        write(landing, name, lines)
    report = {r["batch_date"].day: tuple(r)[2:] for r in reload.reload_rewritten(spark, str(landing), str(bronze)).collect()}
    assert report == {1: (3, 3, 1, 1, True), 2: (2, 2, 0, 0, False), 3: (1, 0, 1, 0, True), 4: (0, 1, 0, 1, True), 5: (2, 1, 1, 0, True)}
    assert {p.name for p in (bronze / "batch_date=2026-03-02").iterdir()} == before
    reload.load_by_date(spark, str(landing), str(tmp_path / "fresh"))
    both = [reload.bronze_by_date(spark, str(p)).drop("ingestion_timestamp") for p in (bronze, tmp_path / "fresh")]
    assert both[0].exceptAll(both[1]).isEmpty() and both[1].exceptAll(both[0]).isEmpty()
    assert not any(r["changed"] for r in reload.reload_rewritten(spark, str(landing), str(bronze)).collect())
