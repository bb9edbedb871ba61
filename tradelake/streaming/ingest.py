"""Stream newly landed daily drops into bronze, each file exactly once.

The landing folder is read as a file stream: only names of the daily form
``<prefix>_dd_MM_yyyy.csv`` are picked up, each row gets its lineage columns
and the drop's date, and the rows are appended to the bronze layer.  The
stream's checkpoint records which files were loaded, so a stopped and
restarted run neither loses nor repeats a file, a file landing late (after
later-dated ones) is taken by the next run, and a file rewritten under a
loaded name is not loaded again.  ``trigger(availableNow=True)`` makes each
run take what has landed and stop, which is how a daily scheduler calls it.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradelake.functions.csvtext import CSV_OPTIONS
from tradelake.functions.dates import drop_date_from_name, drop_name_glob
from tradelake.schema import BATCH_DATE, DROP_PREFIX, RAW_SCHEMA
from tradelake.sources.files import DEFAULT_FORMAT, add_lineage

# Files whose modification time is this much older than the newest one would be
# skipped.  Some copy tools leave 1970 there, so the limit lies beyond any date.
SEEN_FILES_AGE = "1000000d"


def start_drop_stream(
    spark: SparkSession,
    landing: str,
    bronze_path: str,
    checkpoint: str,
    prefix: str = DROP_PREFIX,
    schema=RAW_SCHEMA,
    fmt: str = DEFAULT_FORMAT,
    max_files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start one run of the drop stream; it stops once every landed drop is loaded."""
    reader = (
        spark.readStream.format("csv")
        .options(**CSV_OPTIONS)
        .option("header", "true")
        .option("pathGlobFilter", drop_name_glob(prefix))
        .option("maxFileAge", SEEN_FILES_AGE)
        .schema(schema)
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    rows = reader.load(landing)
    bronze = add_lineage(rows).withColumn(BATCH_DATE, drop_date_from_name(F.col("source_file"), prefix))
    return (
        bronze.writeStream.format(fmt)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(bronze_path)
    )


def incremental_ingest(
    spark: SparkSession,
    landing: str,
    bronze_path: str,
    checkpoint: str,
    prefix: str = DROP_PREFIX,
    schema=RAW_SCHEMA,
    fmt: str = DEFAULT_FORMAT,
    max_files_per_batch: int | None = None,
) -> None:
    """Run the drop stream until everything landed so far is loaded.

    ``max_files_per_batch`` bounds each micro-batch, so a long backlog is
    loaded in several commits rather than one.
    """
    query = start_drop_stream(spark, landing, bronze_path, checkpoint, prefix, schema, fmt, max_files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
