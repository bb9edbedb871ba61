"""Raw CSV scans, stored layers and the published catalog table.

Layers are path-addressed tables, fully replaced on each run so a rerun adds no
rows.  The default format is Parquet; any format installed in the session (for
example ``delta``) can be named instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradelake.functions.csvtext import CSV_OPTIONS

DEFAULT_FORMAT = "parquet"


def csv_scan(spark: SparkSession, path: str | Sequence[str], schema: StructType | None = None, **options) -> DataFrame:
    """Read CSV with a header row.

    Without ``schema`` the column types are inferred (one extra pass over the
    file); with it the fields are read by position into its columns, missing
    fields and invalid values become null and extra fields are dropped.  Outer
    spaces are kept, a doubled quote inside quotes is one quote, an empty field
    is null and ``NaN`` is a number.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("header", "true").options(**options)
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def add_lineage(
    df: DataFrame,
    source_file: str | Column | None = None,
    layer: str = "bronze",
    at: Column | None = None,
) -> DataFrame:
    """Append ``ingestion_timestamp``, ``source_file`` and ``layer``; source columns stay.

    The timestamp is one value per load (``current_timestamp()`` is folded to
    a constant per query).  With no ``source_file`` the name of the file each
    row was read from is used.
    """
    if source_file is None:
        name = F.col("_metadata.file_name")
    elif isinstance(source_file, str):
        name = F.lit(source_file)
    else:
        name = source_file
    return df.withColumns(
        {
            "ingestion_timestamp": at if at is not None else F.current_timestamp(),
            "source_file": name,
            "layer": F.lit(layer),
        }
    )


def layer_overwrite(
    df: DataFrame,
    path: str,
    fmt: str = DEFAULT_FORMAT,
    observe: Sequence[Column] = (),
    partition_by: Sequence[str] = (),
) -> dict:
    """Replace the layer at ``path`` with ``df``.

    ``observe`` are aggregate expressions computed while writing (for example
    a row count), returned as a dict without a second pass over the data.
    """
    observed = {}
    if observe:
        obs = Observation("layer_write")
        df = df.observe(obs, *observe)
    writer = df.write.format(fmt).mode("overwrite")
    if fmt == "parquet":
        writer = writer.option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    if observe:
        observed = dict(obs.get)
    return observed


def layer_scan(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    """The current contents of a stored layer."""
    return spark.read.format(fmt).load(path)


def publish_table(df: DataFrame, name: str, path: str, fmt: str = DEFAULT_FORMAT, observe: Sequence[Column] = ()) -> dict:
    """Create or replace catalog table ``name`` stored at the explicit ``path``.

    The rows are written once; the catalog entry points at that path, so the
    stored layer and the named table are the same data.
    """
    observed = {}
    if observe:
        obs = Observation("publish")
        df = df.observe(obs, *observe)
    df.write.format(fmt).mode("overwrite").option("path", path).saveAsTable(name)
    if observe:
        observed = dict(obs.get)
    return observed


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """All columns of a published table, read by name."""
    return spark.table(name)

