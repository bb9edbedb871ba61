"""Gold of every daily drop, kept side by side.

The daily run replaces gold each day, so yesterday's figures are gone and those
of a drop that came late were never made.  Here each drop is cleaned and
aggregated on its own and its gold stored under the drop's date.  Running a date
again replaces the rows of that date and no others.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tradelake.operators.clean import clean_by_batch
from tradelake.operators.gold import gold_summary
from tradelake.schema import BATCH_DATE, DROP_PREFIX, GOLD_KEYS, GOLD_SCHEMA
from tradelake.session import temporary_stages
from tradelake.sources.drops import drop_dates, drops_scan


def replace_dates(spark: SparkSession, rows: DataFrame, landing: str, path: str, dates: Sequence[dt.date] | None, prefix: str, small: bool = True) -> None:
    """Store ``rows`` by date at ``path``, replacing those of every drop in ``landing`` (or of those covering ``dates``) and no others.

    Every date also gets one row without a transaction count, so that a drop
    which has become empty replaces what was stored for it.  ``small`` tells that
    the rows of a date fit one task; they are then stored in one file.
    """
    loaded = drop_dates(spark, landing, prefix)
    if dates is not None:
        loaded = loaded.where(loaded[BATCH_DATE].isin(list(dates)))
    rows = rows.unionByName(loaded, allowMissingColumns=True)
    rows = rows.repartition(BATCH_DATE) if small else rows
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_DATE).parquet(path)


def record_gold(spark: SparkSession, landing: str, path: str, dates: Sequence[dt.date] | None = None, prefix: str = DROP_PREFIX) -> None:
    """Store the gold of every drop in ``landing``, or of those covering ``dates``, in the history at ``path``."""
    with temporary_stages():
        gold = gold_summary(clean_by_batch(drops_scan(spark, landing, dates, prefix)), (BATCH_DATE, *GOLD_KEYS))
        replace_dates(spark, gold, landing, path, dates, prefix)


def gold_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored gold of all drops, with ``batch_date``."""
    return spark.read.parquet(path).where("transaction_count is not null").select(BATCH_DATE, *GOLD_SCHEMA.names)
