"""Reload daily drops whose file was rewritten under its old name.

Incremental loading takes every file once, so corrections that arrive under an
old name are missed.  Here bronze is stored by drop date.  A digest of each
drop's rows that ignores their order tells which drops have changed; only those
are compared row by row and replaced.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.dates import drop_date_from_name, drop_name_glob
from tradelake.plans.history import replace_dates
from tradelake.schema import BATCH_DATE, DROP_PREFIX, RAW_COLUMNS
from tradelake.session import stage, temporary_stages
from tradelake.sources.drops import drops_scan
from tradelake.sources.files import add_lineage, layer_scan


def load_by_date(spark: SparkSession, landing: str, bronze_path: str, dates: Sequence[dt.date] | None = None, prefix: str = DROP_PREFIX) -> None:
    """Load the drops of the landing folder, or those covering ``dates``, into bronze, replacing what it holds for them."""
    replace_dates(spark, add_lineage(drops_scan(spark, landing, dates, prefix)), landing, bronze_path, dates, prefix, small=False)


def bronze_by_date(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Bronze rows of all drops, with ``batch_date``."""
    return layer_scan(spark, bronze_path).where("layer is not null")


def _digests(rows: DataFrame, side: str) -> DataFrame:
    """Per drop date the number of rows and the sum of two hashes of each, which no order changes."""
    # Hashes skip nulls, so the places of the nulls are hashed too.
    cells = [F.col(c) for c in RAW_COLUMNS] + [F.col(c).isNull() for c in RAW_COLUMNS]
    sums = [F.sum(F.xxhash64(F.lit(seed), *cells).cast("decimal(20,0)")) for seed in (1, 2)]
    return rows.groupBy(BATCH_DATE).agg(F.count(F.lit(1)).alias(f"rows_{side}"), F.struct(*sums).alias(f"digest_{side}"))


def reload_rewritten(spark: SparkSession, landing: str, bronze_path: str, prefix: str = DROP_PREFIX) -> DataFrame:
    """Replace the drops in bronze whose rows differ from their file, and report every drop of the folder.

    One row per file: its rows in bronze before and after, and how many rows,
    repeats counted, only the old or only the new contents hold.  Unchanged
    drops are not written again.
    """
    listing = spark.read.format("binaryFile").option("pathGlobFilter", drop_name_glob(prefix)).load(landing)
    names = listing.select(F.substring_index("path", "/", -1).alias("file_name"))
    names = names.withColumn(BATCH_DATE, drop_date_from_name("file_name", prefix)).where(F.col(BATCH_DATE).isNotNull())
    with temporary_stages():
        new, old = drops_scan(spark, landing, prefix=prefix), bronze_by_date(spark, bronze_path)
        drops = names.join(_digests(old, "before"), BATCH_DATE, "left").join(_digests(new, "after"), BATCH_DATE, "left")
        drops = stage(drops.withColumn("differs", ~F.col("digest_before").eqNullSafe(F.col("digest_after"))), "drops")
        dates = [r[BATCH_DATE] for r in drops.where("differs").select(BATCH_DATE).collect()]  # one per rewritten file
        sides = [df.where(F.col(BATCH_DATE).isin(dates)).select(BATCH_DATE, *RAW_COLUMNS, F.lit(n).alias("n")) for df, n in ((old, -1), (new, 1))]
        surplus = sides[0].unionByName(sides[1]).groupBy(BATCH_DATE, *RAW_COLUMNS).agg(F.sum("n").alias("n"))
        changes = surplus.groupBy(BATCH_DATE).agg(F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("rows_lost"), F.sum(F.greatest("n", F.lit(0))).alias("rows_added"))
        counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows_before", "rows_after", "rows_lost", "rows_added")]
        report = drops.join(changes, BATCH_DATE, "left").select("file_name", BATCH_DATE, *counts)
        # Stored before bronze changes, as it compares with the old rows.
        report = stage(report.withColumn("changed", F.expr("rows_lost > 0 or rows_added > 0")), "reload-report", keep=True)
        if dates:
            load_by_date(spark, landing, bronze_path, dates, prefix)
    return report
