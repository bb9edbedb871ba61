"""Input tables stored as Parquet files ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRADE_RECORDS = "trade_records"
DROP_FILES = "drop_files"
DROP_LINES = "drop_lines"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def trade_records(spark: SparkSession, folder: str) -> DataFrame:
    """The consolidated raw export records."""
    return read_table(spark, folder, TRADE_RECORDS)


def drop_files(spark: SparkSession, folder: str) -> DataFrame:
    """The listing of the landing folder: file name, arrival time and header line."""
    return read_table(spark, folder, DROP_FILES)


def drop_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The data lines of the landing files, with their position and file name."""
    return read_table(spark, folder, DROP_LINES)
