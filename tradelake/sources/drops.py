"""Dated daily drops in a landing folder.

A drop is ``<prefix>_dd_MM_yyyy.csv``, named for the day it covers; the run on
day D loads the drop of day D-1.  Lines are read by position as the nine raw
columns: a trailing ``remarks`` field or any other extra field is dropped,
missing or invalid fields are null, empty lines give no row, and a header
line repeated inside the file is read as a (mostly null) row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.dates import drop_date_from_name, drop_file_name, drop_name_glob
from tradelake.schema import BATCH_DATE, DROP_PREFIX, RAW_SCHEMA
from tradelake.sources.files import add_lineage, csv_scan


def expected_drop_path(landing: str, run_date: dt.date, prefix: str = DROP_PREFIX) -> str:
    """Path of the drop a run on ``run_date`` loads: the file of the day before."""
    return f"{landing.rstrip('/')}/{drop_file_name(run_date - dt.timedelta(days=1), prefix)}"


def drop_dates(spark: SparkSession, landing: str, prefix: str = DROP_PREFIX) -> DataFrame:
    """The date of every drop in the landing folder, empty ones included; only the folder is listed."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", drop_name_glob(prefix)).load(landing)
    name = F.substring_index("path", "/", -1)
    return files.select(drop_date_from_name(name, prefix).alias(BATCH_DATE)).where(F.col(BATCH_DATE).isNotNull())


def drops_scan(
    spark: SparkSession,
    landing: str,
    dates: Sequence[dt.date] | None = None,
    prefix: str = DROP_PREFIX,
    schema=RAW_SCHEMA,
) -> DataFrame:
    """Raw rows of all drops in the landing folder, or of those covering ``dates``, with ``batch_date``."""
    paths = landing if dates is None else [f"{landing.rstrip('/')}/{drop_file_name(d, prefix)}" for d in dates]
    rows = csv_scan(spark, paths, schema, pathGlobFilter=drop_name_glob(prefix))
    rows = rows.withColumn(BATCH_DATE, drop_date_from_name(F.col("_metadata.file_name"), prefix))
    return rows.where(F.col(BATCH_DATE).isNotNull())


def dated_batch_scan(
    spark: SparkSession,
    landing: str,
    run_date: dt.date,
    prefix: str = DROP_PREFIX,
    schema=RAW_SCHEMA,
) -> DataFrame:
    """Bronze rows of the drop for ``run_date`` minus one day.

    Adds ``ingestion_timestamp``, ``source_file`` (the file name), ``layer``
    and ``batch_date``.  Raises ``FileNotFoundError`` naming the path when the
    drop is missing.
    """
    path = expected_drop_path(landing, run_date, prefix)
    try:
        raw = csv_scan(spark, path, schema)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise FileNotFoundError(f"daily drop not found: {path}") from exc
        raise
    bronze = add_lineage(raw)
    return bronze.withColumn(BATCH_DATE, F.lit(run_date - dt.timedelta(days=1)))
