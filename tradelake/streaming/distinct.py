"""Stream daily drops into a bronze layer that takes every record only once.

Each micro-batch reads the lines of newly landed files.  Malformed lines go to a
quarantine table; of the rest, only rows that bronze does not hold yet are
appended, under the file that brought them first.  Batches are stored in folders
of their own, numbered as in the stream's checkpoint: a batch that is repeated
after a failure replaces what it had written and nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from tradelake.functions.dates import drop_date_from_name, drop_name_glob
from tradelake.operators.landing import line_problem, parse_drop_lines
from tradelake.schema import BATCH_DATE, DROP_PREFIX, LINEAGE_COLUMNS, LINEAGE_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from tradelake.session import stage, temporary_stages
from tradelake.sources.files import add_lineage
from tradelake.sources.layouts import first_lines
from tradelake.streaming.ingest import SEEN_FILES_AGE

LOAD = "load_id"
BRONZE_SCHEMA = StructType([*RAW_SCHEMA, *LINEAGE_SCHEMA, StructField(BATCH_DATE, DateType()), StructField(LOAD, LongType())])


def _loads(spark: SparkSession, path: str) -> DataFrame:
    """All stored batches; none where the folder does not exist yet."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], BRONZE_SCHEMA)
    return spark.read.schema(BRONZE_SCHEMA).parquet(path)


def _append(rows: DataFrame, path: str, load: int) -> None:
    writer = rows.withColumn(LOAD, F.lit(load).cast(LongType())).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(LOAD).parquet(path)


def split_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows and malformed lines of whole files.

    ``lines`` has file_name, arrived_at, header and line, the first line of each
    file included: one line equal to the header is the header itself, any more
    are repeats.
    """
    judged = lines.withColumn("problem", line_problem())
    columns = ["file_name", "line", "problem"]
    repeats = judged.where("problem = 'header_repeat'").groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    repeats = repeats.select(*columns, F.explode(F.sequence(F.lit(2), F.col("n")))).select(*columns)
    malformed = judged.where("problem <> 'header_repeat'").select(*columns).unionByName(repeats)
    return parse_drop_lines(judged.where("problem is null").select("file_name", "arrived_at", "line")), malformed


def new_rows(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Distinct rows that ``known`` lacks, each with the file that arrived first (ties: the smaller name).

    Only the raw columns are compared; null equals null and NaN equals NaN.
    """
    first = F.min(F.struct("arrived_at", "file_name"))["file_name"].alias("source_file")
    distinct, before = rows.groupBy(*RAW_COLUMNS).agg(first).alias("new"), known.select(*RAW_COLUMNS).alias("known")
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"known.{c}")) for c in RAW_COLUMNS]
    return distinct.join(before, same, "left_anti")


def distinct_ingest(
    spark: SparkSession,
    landing: str,
    bronze_path: str,
    quarantine_path: str,
    checkpoint: str,
    prefix: str = DROP_PREFIX,
    max_files_per_batch: int | None = None,
) -> None:
    """Load every drop that has landed since the last run, then stop.

    Files arrive in the order of their modification times.  Both tables belong
    to the checkpoint: a new checkpoint needs new paths, and is refused where
    bronze already holds later batches.
    """

    def load(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        with temporary_stages():
            lines = stage(batch, "landed-lines")
            paths = [r["path"] for r in lines.select("path").distinct().collect()]  # one per new file
            headers = session.createDataFrame(first_lines(session, paths), "path string, header string")
            rows, malformed = split_lines(lines.join(headers, "path"))
            stored = _loads(session, bronze_path)
            if not stored.where(F.col(LOAD) > number).isEmpty():
                raise ValueError(f"{bronze_path} belongs to another checkpoint than {checkpoint}")
            bronze = add_lineage(new_rows(rows, stored.where(F.col(LOAD) < number)), F.col("source_file"))
            bronze = bronze.withColumn(BATCH_DATE, drop_date_from_name("source_file", prefix))
            _append(malformed, quarantine_path, number)
            _append(bronze.select(*RAW_COLUMNS, *LINEAGE_COLUMNS, BATCH_DATE), bronze_path, number)

    reader = spark.readStream.format("text").option("pathGlobFilter", drop_name_glob(prefix)).option("maxFileAge", SEEN_FILES_AGE)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    file = F.col("_metadata")
    lines = reader.load(landing).select(
        F.col("value").alias("line"), file["file_path"].alias("path"), file["file_name"].alias("file_name"), file["file_modification_time"].alias("arrived_at")
    )
    # The name may fit the glob and still hold no date, such as 31_02_2026.
    daily = lines.where(drop_date_from_name("file_name", prefix).isNotNull())
    query = daily.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def distinct_bronze(spark: SparkSession, bronze_path: str) -> DataFrame:
    """The records loaded so far, each once."""
    return _loads(spark, bronze_path).drop(LOAD)
