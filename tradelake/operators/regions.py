"""Regions of records that lack one, taken from their country's other records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.schema import PLACEHOLDER
from tradelake.session import stage

NO_COUNTRY = (PLACEHOLDER, "")


def fill_regions(silver: DataFrame) -> DataFrame:
    """Silver with each null region replaced by the most frequent one of the country, and ``region_filled``.

    Ties go to the smallest text.  A region that is present never changes.  Rows
    without a country, and countries without any region, keep their null.
    """
    known = silver.where(F.col("region").isNotNull() & ~F.col("country").isin(*NO_COUNTRY))
    counts = known.groupBy("country", "region").agg(F.count(F.lit(1)).alias("n"))
    usual = counts.groupBy("country").agg(F.min(F.struct(-F.col("n"), "region"))["region"].alias("__usual"))
    # Stored first, so that Spark knows its size before it chooses the join.
    joined = silver.join(stage(usual, "regions"), "country", "left")
    columns = [F.coalesce("region", "__usual").alias(c) if c == "region" else F.col(c) for c in silver.columns]
    return joined.select(*columns, (F.col("region").isNull() & F.col("__usual").isNotNull()).alias("region_filled"))
