"""The drop stream: each daily file once, late files, stray names, rewrites and restarts."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from tradelake.schema import RAW_COLUMNS
from tradelake.sources.files import layer_scan
from tradelake.streaming.distinct import distinct_bronze, distinct_ingest
from tradelake.streaming.ingest import incremental_ingest

HEADER = ",".join(RAW_COLUMNS)


def drop(landing, name, ids):
    """Write a daily drop holding one made-up record per id."""
    os.makedirs(landing, exist_ok=True)
    lines = [HEADER] + [f"{i},Veldoria,2020,Fuels,{i}.5,{i},1.0,North,Firm" for i in ids]
    with open(os.path.join(landing, name), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def loaded(spark, bronze):
    return sorted((r["source_file"], r["record_id"], str(r["batch_date"])) for r in layer_scan(spark, bronze).collect())


def test_stream_loads_each_daily_file_once(spark, scratch):
    landing, bronze, ckpt = f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/ckpt"
    drop(landing, "exports_raw_02_03_2026.csv", ["a", "b"])
    drop(landing, "exports_raw_latest.csv", ["stray"])
    drop(landing, "exports_raw_2026-03-02.csv", ["iso"])
    drop(landing, "exports_raw_02_03_2026 (1).csv", ["copy"])
    incremental_ingest(spark, landing, bronze, ckpt)
    assert loaded(spark, bronze) == [
        ("exports_raw_02_03_2026.csv", "a", "2026-03-02"),
        ("exports_raw_02_03_2026.csv", "b", "2026-03-02"),
    ]
    # A restart with nothing new adds nothing.
    incremental_ingest(spark, landing, bronze, ckpt)
    assert len(loaded(spark, bronze)) == 2
    # A later drop, then an older-dated drop landing late, then a rewrite of a loaded name.
    drop(landing, "exports_raw_04_03_2026.csv", ["d"])
    incremental_ingest(spark, landing, bronze, ckpt)
    drop(landing, "exports_raw_03_03_2026.csv", ["c"])
    drop(landing, "exports_raw_02_03_2026.csv", ["rewritten"])
    incremental_ingest(spark, landing, bronze, ckpt)
    got = loaded(spark, bronze)
    assert [r[1] for r in got] == ["a", "b", "c", "d"]
    assert ("exports_raw_03_03_2026.csv", "c", "2026-03-03") in got
    assert {r["layer"] for r in layer_scan(spark, bronze).collect()} == {"bronze"}


def test_backlog_in_bounded_batches(spark, scratch):
    landing, bronze, ckpt = f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/ckpt"
    for day in range(1, 6):
        drop(landing, f"exports_raw_{day:02d}_04_2026.csv", [f"d{day}"])
    incremental_ingest(spark, landing, bronze, ckpt, max_files_per_batch=2)
    assert [r[1] for r in loaded(spark, bronze)] == ["d1", "d2", "d3", "d4", "d5"]


def test_each_record_enters_once_and_malformed_lines_are_set_aside(spark, tmp_path):
    landing, paths = tmp_path / "landing", [str(tmp_path / n) for n in ("bronze", "quarantine", "ckpt")]
    landing.mkdir()

    def land(name, lines, arrived):
        (landing / name).write_text("".join(f"{x}\n" for x in lines), encoding="utf-8")
        os.utime(landing / name, (arrived, arrived))

    # Made-up lines: a has a null and a NaN, b a quoted comma.
    a, b, c = "a,,2020,Fuels,NaN,1,1.0,North,Firm", 'b,"X, Y",2020,Fuels,1.5,1,1.0,North,Firm', "c,X,2020,Fuels,1.5,1,1.0,North,Firm"
    land("exports_raw_05_03_2026.csv", [HEADER, a, a, "", "too,few", HEADER, HEADER, c + ",more"], 2_000)
    land("exports_raw_04_03_2026.csv", [HEADER + ",remarks", a + ",note", b + ",", c], 3_000)
    land("exports_raw_latest.csv", [HEADER, c], 1_000)
    land("exports_raw_06_03_2026.csv", [], 1_000)
    distinct_ingest(spark, str(landing), *paths)
    distinct_ingest(spark, str(landing), *paths)
    land("exports_raw_01_03_2026.csv", [HEADER, b, a, c, c.replace("X", "x")], 4_000)
    land("exports_raw_07_03_2026.csv", [HEADER, c], 5_000)
    distinct_ingest(spark, str(landing), *paths, max_files_per_batch=1)
    got = sorted((r["record_id"], r["country"], r["source_file"][12:14], r["batch_date"].day, r["layer"]) for r in distinct_bronze(spark, paths[0]).collect())
    assert got == [("a", None, "05", 5, "bronze"), ("b", "X, Y", "04", 4, "bronze"), ("c", "X", "01", 1, "bronze"), ("c", "x", "01", 1, "bronze")]
    problems = sorted((r["file_name"][12:14], r["problem"]) for r in layer_scan(spark, paths[1]).collect())
    assert problems == [("04", "too_few_fields"), ("05", "empty"), ("05", "header_repeat"), ("05", "header_repeat"), ("05", "too_few_fields"), ("05", "too_many_fields")]
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        distinct_ingest(spark, str(landing), *paths[:2], str(tmp_path / "other"))
