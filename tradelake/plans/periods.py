"""Typical values and active exporters of any period, from one stored summary per drop.

A median or a number of distinct names cannot be added up from daily figures.
So every drop leaves one small row per country, with a KLL sketch of the values
and an HLL sketch of the exporters, and both merge over any set of drops.  No
report reads the drops again, and loading one date again replaces the summary of
that date alone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.numeric import nan_to_null
from tradelake.operators.clean import drop_duplicates, fill_constant, fix_negatives, title_case
from tradelake.plans.history import replace_dates
from tradelake.schema import BATCH_DATE, DROP_PREFIX
from tradelake.sources.drops import drops_scan

# With these sizes a median's rank is off by about 0.3 % and a count of names by about 0.8 %.
VALUE_SKETCH = 1024
NAME_SKETCH = 14


def summarise(rows: DataFrame) -> DataFrame:
    """One summary per drop and country of raw rows with ``batch_date``.

    Identical rows within a drop count once.  Countries are cleaned and values
    made absolute as in silver, but nothing is filled in.
    """
    cleaned = title_case(fill_constant(fix_negatives(drop_duplicates(rows))))
    value = nan_to_null("export_value_usd")
    return cleaned.groupBy(BATCH_DATE, "country").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.count(value).alias("value_count"),
        F.kll_sketch_agg_double(value, VALUE_SKETCH).alias("value_sketch"),
        # The prefix makes empty text count as a name, which the sketch would skip.
        F.hll_sketch_agg(F.concat(F.lit("="), "exporter"), NAME_SKETCH).alias("exporter_sketch"),
    )


def record_summaries(spark: SparkSession, landing: str, path: str, dates: Sequence[dt.date] | None = None, prefix: str = DROP_PREFIX) -> None:
    """Store the summaries of every drop in ``landing``, or of those covering ``dates``, at ``path``."""
    replace_dates(spark, summarise(drops_scan(spark, landing, dates, prefix)), landing, path, dates, prefix)


def period_report(summaries: DataFrame) -> DataFrame:
    """Transactions, median value and active exporters per country for every month, quarter and year.

    ``median_value`` is a value that occurs, at a rank within 1 % of the middle;
    it is null where no row has a value.
    """
    day = F.col(BATCH_DATE)
    periods = F.array(F.date_format(day, "yyyy-MM"), F.date_format(day, "yyyy-'Q'q"), F.date_format(day, "yyyy"))
    known = F.when(F.col("value_count") > 0, F.col("value_sketch"))
    merged = summaries.where("transaction_count is not null").withColumn("period", F.explode(periods)).groupBy("period", "country").agg(
        F.sum("transaction_count").alias("transaction_count"),
        F.sum("value_count").alias("value_count"),
        F.kll_merge_agg_double(known, VALUE_SKETCH).alias("values"),
        F.hll_sketch_estimate(F.hll_union_agg("exporter_sketch")).alias("active_exporters"),
    )
    median = F.when(F.col("value_count") > 0, F.kll_sketch_get_quantile_double("values", F.lit(0.5)))
    return merged.select("period", "country", "transaction_count", median.alias("median_value"), "active_exporters")
