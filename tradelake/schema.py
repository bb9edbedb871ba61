"""Column layout of the raw, bronze, silver and gold tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The nine columns of a raw export file, in file order.
RAW_COLUMNS = (
    "record_id",
    "country",
    "year",
    "product_category",
    "export_value_usd",
    "quantity",
    "growth_rate_pct",
    "region",
    "exporter",
)

RAW_SCHEMA = StructType(
    [
        StructField("record_id", StringType()),
        StructField("country", StringType()),
        StructField("year", IntegerType()),
        StructField("product_category", StringType()),
        StructField("export_value_usd", DoubleType()),
        StructField("quantity", StringType()),
        StructField("growth_rate_pct", DoubleType()),
        StructField("region", StringType()),
        StructField("exporter", StringType()),
    ]
)

# Lineage columns appended by the bronze load; the daily drop loaders add batch_date.
LINEAGE_COLUMNS = ("ingestion_timestamp", "source_file", "layer")
BATCH_DATE = "batch_date"

LINEAGE_SCHEMA = StructType(
    [
        StructField("ingestion_timestamp", TimestampType()),
        StructField("source_file", StringType()),
        StructField("layer", StringType()),
    ]
)

# Columns that silver imputes with a median, in report order.
MEDIAN_COLUMNS = ("export_value_usd", "quantity", "growth_rate_pct")

GOLD_KEYS = ("country", "year", "product_category")

GOLD_SCHEMA = StructType(
    [
        StructField("country", StringType()),
        StructField("year", IntegerType()),
        StructField("product_category", StringType()),
        StructField("total_export_value", DoubleType()),
        StructField("avg_growth_rate", DoubleType()),
        StructField("transaction_count", LongType()),
    ]
)

# Default names used by the pipeline.
RAW_FILE_NAME = "exports_raw.csv"
DROP_PREFIX = "exports_raw"
DASHBOARD_TABLE = "exports_dashboard"
LAST_VALID_YEAR = 2024
PLACEHOLDER = "Unknown"

__all__ = [
    "BATCH_DATE",
    "DASHBOARD_TABLE",
    "DROP_PREFIX",
    "GOLD_KEYS",
    "GOLD_SCHEMA",
    "LAST_VALID_YEAR",
    "LINEAGE_COLUMNS",
    "LINEAGE_SCHEMA",
    "MEDIAN_COLUMNS",
    "PLACEHOLDER",
    "RAW_COLUMNS",
    "RAW_FILE_NAME",
    "RAW_SCHEMA",
]
