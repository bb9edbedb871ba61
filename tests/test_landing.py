"""Landing-folder audits against plain Python parsing of the same lines."""

import csv
import io
import os
from collections import Counter

from tradelake.operators import landing
from tradelake.schema import RAW_COLUMNS
from tradelake.sources import tables


def python_fields(line):
    return next(csv.reader(io.StringIO(line))) if line else []


def to_value(text, kind):
    if text is None or text == "":
        return None
    try:
        if kind == "int":
            return int(text)
        if kind == "double":
            return float(text)
    except ValueError:
        return None
    return text


KINDS = {"year": "int", "export_value_usd": "double", "growth_rate_pct": "double"}


def test_parse_drop_lines_matches_csv_module(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    lines = tables.drop_lines(spark, folder)
    parsed = {r["line_id"]: r for r in landing.parse_drop_lines(lines).collect()}
    raw = {r["line_id"]: r["line"] for r in lines.collect()}
    assert set(parsed) == {k for k, v in raw.items() if v != ""}
    for line_id, text in raw.items():
        if text == "":
            continue
        fields = python_fields(text)
        fields = (fields + [None] * 9)[:9]
        want = [to_value(f, KINDS.get(c, "str")) for f, c in zip(fields, RAW_COLUMNS)]
        got = [parsed[line_id][c] for c in RAW_COLUMNS]
        for g, w, c in zip(got, want, RAW_COLUMNS):
            if isinstance(w, float) and w != w:
                assert g != g, (line_id, c)
            else:
                assert g == w, (line_id, c, text)


def test_quality_report_by_drop_matches_python(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    files = tables.drop_files(spark, folder)
    lines = tables.drop_lines(spark, folder)
    got = {r["file_name"]: r for r in landing.quality_report_by_drop(lines, files).collect()}
    dated = {r["file_name"]: r["batch_date"] for r in landing.batch_dates(files).collect() if r["batch_date"]}
    assert set(got) == set(dated)
    per_file = {}
    for r in lines.collect():
        if r["file_name"] in dated and r["line"] != "":
            fields = (python_fields(r["line"]) + [None] * 9)[:9]
            row = tuple(to_value(f, KINDS.get(c, "str")) for f, c in zip(fields, RAW_COLUMNS))
            per_file.setdefault(r["file_name"], []).append(row)
    for name in dated:
        rows = per_file.get(name, [])
        keyed = Counter(tuple("NaN" if isinstance(v, float) and v != v else v for v in row) for row in rows)
        want = {
            "total_records": len(rows),
            "duplicate_rows": len(rows) - len(keyed),
            "negative_export_values": sum(1 for row in rows if row[4] is not None and row[4] < 0),
            "future_year_records": sum(1 for row in rows if row[2] is not None and row[2] > 2024),
            "bad_quantity_format": sum(1 for row in rows if row[5] is not None and "units" in row[5]),
        }
        assert {k: got[name][k] for k in want} == want, name
        assert got[name]["batch_date"] == dated[name]


def test_field_count_with_quotes(spark):
    # Made-up lines: quoted commas, doubled quotes, an empty line, too few and too many fields.
    df = spark.createDataFrame(
        [(1, "f", 'a,"b,c",d'), (2, "f", '"x ""y"", z",1'), (3, "f", ""), (4, "f", "h1,h2"), (5, "f", "a,b,c,d")],
        "line_id long, file_name string, line string",
    )
    files = spark.createDataFrame([("f", "h1,h2,h3")], "file_name string, header string")
    got = {r["line_id"]: (r["problem"], r["field_count"]) for r in landing.malformed_lines(df, files).collect()}
    assert got == {2: ("too_few_fields", 2), 3: ("empty", None), 4: ("too_few_fields", 2), 5: ("too_many_fields", 4)}
    repeated = spark.createDataFrame([(9, "f", "h1,h2,h3")], "line_id long, file_name string, line string")
    assert landing.malformed_lines(repeated, files).first()["problem"] == "header_repeat"


def test_late_drop_report_statuses(spark):
    import datetime as dt

    utc = dt.timezone.utc
    # A made-up listing: on time, within the wait, late by a day, late by days, a stray name.
    files = spark.createDataFrame(
        [
            ("exports_raw_01_03_2026.csv", dt.datetime(2026, 3, 2, 9, 59, tzinfo=utc), "h"),
            ("exports_raw_02_03_2026.csv", dt.datetime(2026, 3, 3, 11, 30, tzinfo=utc), "h"),
            ("exports_raw_03_03_2026.csv", dt.datetime(2026, 3, 4, 12, 0, 1, tzinfo=utc), "h"),
            ("exports_raw_04_03_2026.csv", dt.datetime(2026, 3, 9, 8, 0, tzinfo=utc), "h"),
            ("exports_raw_latest.csv", dt.datetime(2026, 3, 9, 8, 0, tzinfo=utc), "h"),
        ],
        "file_name string, arrived_at timestamp, header string",
    )
    got = {r["file_name"]: (r["status"], r["loaded_by_run"], r["days_late"]) for r in landing.late_drop_report(files).collect()}
    assert got == {
        "exports_raw_01_03_2026.csv": ("on_time", dt.date(2026, 3, 2), 0),
        "exports_raw_02_03_2026.csv": ("within_wait", dt.date(2026, 3, 3), 0),
        "exports_raw_03_03_2026.csv": ("late", dt.date(2026, 3, 5), 1),
        "exports_raw_04_03_2026.csv": ("late", dt.date(2026, 3, 9), 4),
    }
