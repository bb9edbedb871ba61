"""Audits of the landing folder: names, arrival, headers and lines of daily drops.

The folder is described by two tables: a listing (``file_name``,
``arrived_at``, ``header``) and the data lines of every file (``line_id``,
``file_name``, ``line``).  Lines are joined to their file's header by name;
the listing holds one row per file, so Spark's size-checked join selection can
broadcast it while it stays small and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tradelake.functions.csvtext import field_count, parse_csv_line
from tradelake.functions.dates import drop_date_from_name, expected_drop_name
from tradelake.operators.quality import quality_measures
from tradelake.schema import DROP_PREFIX, LAST_VALID_YEAR, RAW_COLUMNS, RAW_SCHEMA


def batch_dates(files: DataFrame, prefix: str = DROP_PREFIX) -> DataFrame:
    """Per file: the drop date its name gives and the run date that loads it (null for stray names)."""
    batch = drop_date_from_name("file_name", prefix)
    return files.select("file_name", batch.alias("batch_date"), F.date_add(batch, 1).alias("run_date"))


def drop_presence(
    files: DataFrame,
    first_run: dt.date,
    last_run: dt.date,
    prefix: str = DROP_PREFIX,
    deadline_hour: int = 10,
    wait_seconds: int = 7200,
) -> DataFrame:
    """For each run date, whether its expected drop was there by the deadline.

    status is ``ready`` (arrived at or before ``deadline_hour``:00 UTC on the run
    date), ``waited`` (within ``wait_seconds`` after that), ``timed_out`` (later)
    or ``missing`` (no such file).
    """
    spark = files.sparkSession
    runs = spark.range(1).select(
        F.explode(F.sequence(F.lit(first_run), F.lit(last_run), F.expr("INTERVAL 1 DAY"))).alias("run_date")
    ).withColumn("expected_file", expected_drop_name(F.col("run_date"), prefix))
    arrivals = files.select(F.col("file_name").alias("expected_file"), "arrived_at")
    deadline = F.make_timestamp(
        F.year("run_date"), F.month("run_date"), F.dayofmonth("run_date"), F.lit(deadline_hour), F.lit(0), F.lit(0), F.lit("UTC")
    )
    late = (F.unix_micros(F.col("arrived_at")) - F.unix_micros(deadline)) / 1_000_000
    status = (
        F.when(F.col("arrived_at").isNull(), "missing")
        .when(late <= 0, "ready")
        .when(late <= wait_seconds, "waited")
        .otherwise("timed_out")
    )
    return runs.join(arrivals, "expected_file", "left").select("run_date", "expected_file", "arrived_at", status.alias("status"))


def drop_schema_check(files: DataFrame, expected: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Compare each file's header with the expected column layout.

    extra_columns: header names not expected, in header order; missing_columns:
    expected names absent from the header, in layout order; conforms: the header
    is exactly the expected layout.
    """
    names = F.split(F.col("header"), ",", -1)
    layout = F.array(*[F.lit(c) for c in expected])
    return files.select(
        "file_name",
        F.filter(names, lambda x: ~F.array_contains(layout, x)).alias("extra_columns"),
        F.filter(layout, lambda x: ~F.array_contains(names, x)).alias("missing_columns"),
        (F.col("header") == F.lit(",".join(expected))).alias("conforms"),
    )


def lines_with_header(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Each line with its own file's header."""
    return lines.join(files.select("file_name", "header"), "file_name", "left")


def line_problem() -> Column:
    """What is wrong with ``line`` under ``header``, else null (see ``malformed_lines``)."""
    count, expected = field_count("line"), F.size(F.split(F.col("header"), ",", -1))
    return (
        F.when(F.col("line") == "", "empty")
        .when(F.col("line") == F.col("header"), "header_repeat")
        .when(count < expected, "too_few_fields")
        .when(count > expected, "too_many_fields")
    )


def malformed_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines that do not fit their file's header.

    problem: ``empty``, ``header_repeat``, ``too_few_fields`` or
    ``too_many_fields``; field_count is null for empty lines.  Commas inside
    double quotes do not separate fields.
    """
    joined = lines_with_header(lines, files)
    return (
        joined.select("line_id", "file_name", line_problem().alias("problem"), field_count("line").cast(IntegerType()).alias("field_count"))
        .where(F.col("problem").isNotNull())
    )


def daily_files(files: DataFrame, prefix: str = DROP_PREFIX) -> DataFrame:
    """Listing rows of daily drop files, with the date each name gives."""
    batch = drop_date_from_name("file_name", prefix)
    return files.select("file_name", "header", batch.alias("batch_date")).where(F.col("batch_date").isNotNull())


def daily_lines(lines: DataFrame, files: DataFrame, prefix: str = DROP_PREFIX) -> DataFrame:
    """Lines of daily drop files, with the file's batch date and header."""
    return lines.join(daily_files(files, prefix), "file_name")


def cross_file_resends(lines: DataFrame, files: DataFrame, prefix: str = DROP_PREFIX) -> DataFrame:
    """Line texts found in two or more different daily files.

    Empty lines and repeated header lines are left out.  files: distinct files
    holding the text; copies: all its lines; first and last batch dates of
    those files.
    """
    data = daily_lines(lines, files, prefix).where((F.col("line") != "") & (F.col("line") != F.col("header")))
    # Collapse copies within a file first, so a hot line is combined map-side.
    per_file = data.groupBy("line", "file_name", "batch_date").agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_file.groupBy("line")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("copies").alias("copies"),
            F.min("batch_date").alias("first_batch_date"),
            F.max("batch_date").alias("last_batch_date"),
        )
        .where(F.col("files") >= 2)
    )


def parse_drop_lines(lines: DataFrame, schema=RAW_SCHEMA) -> DataFrame:
    """Lines read the way a drop file is read: by position into the raw columns.

    Empty lines give no row; a repeated header line is a row.
    """
    parsed = parse_csv_line("line", schema).alias("__row")
    return lines.where(F.col("line") != "").select(*[c for c in lines.columns if c != "line"], parsed).select(
        *[c for c in lines.columns if c != "line"], "__row.*"
    )


def quality_report_by_drop(
    lines: DataFrame,
    files: DataFrame,
    prefix: str = DROP_PREFIX,
    max_year: int = LAST_VALID_YEAR,
    token: str = "units",
) -> DataFrame:
    """The raw quality counts computed within each daily drop file.

    Files with no lines get zeros.  A line re-sent in a later file counts in
    each file and is no duplicate across files.
    """
    daily = daily_files(files, prefix).select("file_name", "batch_date")
    rows = parse_drop_lines(lines.select("file_name", "line"))
    measures = quality_measures(rows, list(RAW_COLUMNS), by=("file_name",), max_year=max_year, token=token).select("file_name", "total_records", "duplicate_rows", "negative_export_values", "future_year_records", "bad_quantity_format")
    counts = ["total_records", "duplicate_rows", "negative_export_values", "future_year_records", "bad_quantity_format"]
    return daily.join(measures, "file_name", "left").select(
        "file_name", "batch_date", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    )


def late_drop_report(
    files: DataFrame,
    prefix: str = DROP_PREFIX,
    deadline_hour: int = 10,
    wait_seconds: int = 7200,
) -> DataFrame:
    """When each daily drop arrived against the run meant to load it, and which run does.

    status: ``on_time`` (by ``deadline_hour``:00 UTC on its run date),
    ``within_wait`` (inside the wait after that) or ``late``.  A late drop is
    loaded by the first daily run starting at or after its arrival;
    ``days_late`` counts the days from its own run date to that run.
    """
    batch = drop_date_from_name("file_name", prefix)
    rows = (
        files.select("file_name", batch.alias("batch_date"), "arrived_at")
        .where(F.col("batch_date").isNotNull())
        .withColumn("run_date", F.date_add(F.col("batch_date"), 1))
    )

    def run_start(day):
        return F.make_timestamp(
            F.year(day), F.month(day), F.dayofmonth(day), F.lit(deadline_hour), F.lit(0), F.lit(0), F.lit("UTC")
        )

    arrived = F.col("arrived_at")
    after_deadline = (F.unix_micros(arrived) - F.unix_micros(run_start(F.col("run_date")))) / 1_000_000
    arrival_day = F.date_from_unix_date(F.floor(F.unix_seconds(arrived) / 86400).cast("int"))
    first_run_after = F.when(arrived <= run_start(arrival_day), arrival_day).otherwise(F.date_add(arrival_day, 1))
    status = (
        F.when(after_deadline <= 0, "on_time").when(after_deadline <= wait_seconds, "within_wait").otherwise("late")
    )
    loaded_by = F.when(status == "late", first_run_after).otherwise(F.col("run_date"))
    return rows.select(
        "file_name",
        "batch_date",
        "run_date",
        "arrived_at",
        status.alias("status"),
        loaded_by.alias("loaded_by_run"),
        F.datediff(loaded_by, F.col("run_date")).alias("days_late"),
    )
