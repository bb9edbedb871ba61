"""Implausibly large export values, judged within their product category."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.numeric import decimal_mean, decimal_sum
from tradelake.operators.median import half_way
from tradelake.schema import GOLD_KEYS
from tradelake.session import stage

SUSPECT = "suspect"


def mark_outliers(silver: DataFrame, by: str = "product_category", reach: float = 3.0, value: str = "export_value_usd") -> DataFrame:
    """Silver with a column ``suspect``: the value lies beyond the upper outer fence of its category.

    Export values spread over orders of magnitude, so the fence is that of their
    logarithms: q3 * (q3 / q1) ** ``reach``, with the exact quartiles of the
    values above 0.  Null and 0 are never suspect.
    """
    values = stage(silver.select(by, F.col(value).alias("value")).where("value > 0"), "values")
    low, high = (half_way(values, [by], share=share).select(by, F.col("value").alias(name)) for name, share in (("q1", 0.25), ("q3", 0.75)))
    fence = F.col("q3") * F.pow(F.col("q3") / F.col("q1"), F.lit(reach))
    fences = low.join(high, by).select(by, fence.alias("__fence"))
    beyond = F.coalesce((F.col(value) > F.col("__fence")) & ~F.isnan(value), F.lit(False))
    return silver.join(fences, by, "left").select(*silver.columns, beyond.alias(SUSPECT))


def gold_without_suspects(marked: DataFrame, keys: Sequence[str] = GOLD_KEYS) -> DataFrame:
    """Gold over the records that are not suspect, with the number and value of those that are.

    A group of suspect records only stays, without a total and a mean.
    """
    suspect = F.col(SUSPECT)
    value = F.col("export_value_usd")
    return marked.groupBy(*keys).agg(
        decimal_sum(F.when(~suspect, value)).alias("total_export_value"),
        decimal_mean(F.when(~suspect, F.col("growth_rate_pct"))).alias("avg_growth_rate"),
        F.count_if(~suspect).alias("transaction_count"),
        F.count_if(suspect).alias("suspect_count"),
        F.coalesce(decimal_sum(F.when(suspect, value)), F.lit(0.0)).alias("suspect_value"),
    )
