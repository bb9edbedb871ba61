"""Gold aggregates over silver: the country x year x category table and the KPI folders.

All measures are grouped aggregates with map-side partial aggregation, so a
country holding a large share of rows is combined on every executor before the
shuffle.  Money and growth sums are exact decimal sums (see
``tradelake.functions.numeric``), which makes every total independent of
partitioning and row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tradelake.functions.numeric import DEFAULT_SCALE, decimal_mean, decimal_sum
from tradelake.operators.median import half_way
from tradelake.schema import GOLD_KEYS
from tradelake.session import stage


def measures(scale: int | None = DEFAULT_SCALE) -> list[Column]:
    """Total export value, unweighted mean growth and transaction count."""
    return [
        decimal_sum("export_value_usd", scale).alias("total_export_value"),
        decimal_mean("growth_rate_pct", scale).alias("avg_growth_rate"),
        F.count("product_category").alias("transaction_count"),
    ]


def gold_summary(silver: DataFrame, keys: Sequence[str] = GOLD_KEYS, scale: int | None = DEFAULT_SCALE) -> DataFrame:
    """One row per key group of silver; a null key is a group of its own.

    ``transaction_count`` counts non-null categories, which after the mode fill
    is the group's row count.
    """
    return silver.groupBy(*keys).agg(*measures(scale))


def kpi_by_country(silver: DataFrame) -> DataFrame:
    """Gold measures per cleaned country."""
    return gold_summary(silver, ("country",))


def kpi_by_category(silver: DataFrame) -> DataFrame:
    """Gold measures per cleaned category (case kept)."""
    return gold_summary(silver, ("product_category",))


def kpi_yearly_trend(silver: DataFrame) -> DataFrame:
    """Gold measures per year in ascending year order, null year first."""
    return gold_summary(silver, ("year",)).orderBy(F.asc_nulls_first("year"))


def kpi_by_region(silver: DataFrame, col: str = "region") -> DataFrame:
    """Gold measures per world region; a null region is its own row."""
    return gold_summary(silver, (col,))


def top_by_value(per_key: DataFrame, key: str, n: int = 10) -> DataFrame:
    """The ``n`` largest keys by total value, ties by key in code-point order, ranked 1..n.

    The pick is a distributed top-k (each partition keeps its best ``n``); only
    those ``n`` rows are then numbered.
    """
    order = [F.desc("total_export_value"), F.asc(key)]
    top = per_key.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast(IntegerType()))
    return ranked.select("rank", key, "total_export_value", "avg_growth_rate", "transaction_count")


def kpi_top_exporters(silver: DataFrame, n: int = 10, key: str = "country") -> DataFrame:
    """The ``n`` countries with the largest total export value."""
    return top_by_value(gold_summary(silver, (key,)), key, n)


def kpi_top_exporting_firms(silver: DataFrame, n: int = 10, key: str = "exporter") -> DataFrame:
    """The ``n`` exporting firms with the largest total export value; null firms left out."""
    return top_by_value(gold_summary(silver.where(F.col(key).isNotNull()), (key,)), key, n)


def country_rollup_weighted(gold: DataFrame, scale: int | None = DEFAULT_SCALE) -> DataFrame:
    """Roll gold up to countries, weighting each group's mean growth by its transactions.

    The weighted sum of group means restores each group's growth sum, so the
    result equals the per-country KPI computed from silver.
    """
    weighted = F.col("avg_growth_rate") * F.col("transaction_count")
    places = None if scale is None else 10  # a mean times its count is the sum again, but for the last bits
    return gold.groupBy("country").agg(
        decimal_sum("total_export_value", scale).alias("total_export_value"),
        (decimal_sum(weighted if places is None else F.round(weighted, places), places) / F.sum("transaction_count")).alias("avg_growth_rate"),
        F.sum("transaction_count").alias("transaction_count"),
    )


KPI_KEYS = {
    "kpi_by_country": "country",
    "kpi_by_category": "product_category",
    "kpi_yearly_trend": "year",
    "kpi_by_region": "region",
    "kpi_top_exporters": "country",
}


# The four keyed KPIs, and each one's grouping_id over (country,
# product_category, year, region), most significant bit first.
KPI_SETS = {
    "kpi_by_country": ("country", 0b0111),
    "kpi_by_category": ("product_category", 0b1011),
    "kpi_yearly_trend": ("year", 0b1101),
    "kpi_by_region": ("region", 0b1110),
}


def kpi_aggregate(silver: DataFrame, scale: int | None = DEFAULT_SCALE) -> DataFrame:
    """The measures per country, per category, per year and per region in one pass over silver.

    A grouping-sets aggregate reads silver once; ``gid`` tells the sets apart,
    so a null key is still a group of its own.
    """
    keys = ["country", "product_category", "year", "region"]
    return silver.groupingSets([[k] for k in keys], *keys).agg(
        *measures(scale), F.grouping_id(*keys).alias("gid")
    )


def kpi_frames(silver: DataFrame, top_n: int = 10, aggregate: DataFrame | None = None) -> dict[str, DataFrame]:
    """The five gold KPI tables by name, all cut from one grouping-sets aggregate."""
    agg = aggregate if aggregate is not None else kpi_aggregate(silver)
    frames = {
        name: agg.where(F.col("gid") == gid).select(key, "total_export_value", "avg_growth_rate", "transaction_count")
        for name, (key, gid) in KPI_SETS.items()
    }
    frames["kpi_top_exporters"] = top_by_value(frames["kpi_by_country"], "country", top_n)
    return frames


def kpi_union(frames: dict[str, DataFrame]) -> DataFrame:
    """All KPI rows in one table, labelled with the KPI name and the key as text."""
    out = None
    for name, frame in frames.items():
        key = KPI_KEYS[name]
        rank = F.col("rank") if "rank" in frame.columns else F.lit(None).cast(IntegerType())
        part = frame.select(
            F.lit(name).alias("kpi"),
            F.col(key).cast("string").alias("key_value"),
            rank.alias("rank"),
            "total_export_value",
            "avg_growth_rate",
            "transaction_count",
        )
        out = part if out is None else out.unionByName(part)
    return out


def region_share_by_year(silver: DataFrame, scale: int | None = DEFAULT_SCALE) -> DataFrame:
    """Each region's total export value per year and its share of that year's total.

    The regional totals are a grouped aggregate; each year's total is a sum over
    that (small) aggregate's rows of the year, so the window only ever holds
    one row per region.  A null year or region is a group of its own; the share
    is null when the year's total is zero.
    """
    per_region = silver.groupBy("year", "region").agg(
        decimal_sum("export_value_usd", scale).alias("total_export_value"),
        F.count(F.lit(1)).alias("transaction_count"),
    )
    year_total = decimal_sum("total_export_value", scale, Window.partitionBy("year"))
    return per_region.withColumn(
        "share_of_year", F.when(year_total != 0, F.col("total_export_value") / year_total)
    ).select("year", "region", "total_export_value", "share_of_year", "transaction_count")


def growth_check(silver: DataFrame, scale: int | None = DEFAULT_SCALE) -> DataFrame:
    """The growth that reporters state next to the growth that their country's yearly totals show.

    One row per country and year; rows without a year are left out.
    previous_total is the country's total of the calendar year before, null
    where it has none, and computed_growth_pct is null without one or if it is 0.
    """
    yearly = silver.where("year is not null").groupBy("country", "year").agg(
        decimal_sum("export_value_usd", scale).alias("total_export_value"),
        decimal_mean("growth_rate_pct", scale).alias("reported_growth_pct"),
    )
    # The window holds one row per year of a country.
    years = Window.partitionBy("country").orderBy("year")
    follows = F.lag("year").over(years) == F.col("year") - 1
    previous = F.when(follows, F.lag("total_export_value").over(years))
    growth = F.when(F.col("previous_total") != 0, 100 * (F.col("total_export_value") / F.col("previous_total") - 1))
    return (
        yearly.withColumn("previous_total", previous)
        .withColumn("computed_growth_pct", growth)
        .select("country", "year", "total_export_value", "previous_total", "computed_growth_pct", "reported_growth_pct")
    )


def comparative_advantage(gold: DataFrame, scale: int | None = DEFAULT_SCALE) -> DataFrame:
    """Which categories each country exports more of than the world does on average.

    ``advantage`` is the category's share of the country's exports divided by its
    share of the world's, so a country is specialised where it is above 1.  A
    quotient with a null or zero divisor is null.  The windows run over one row
    per country and category.
    """
    pairs = gold.groupBy("country", "product_category").agg(decimal_sum("total_export_value", scale).alias("total_export_value"))

    def total(*keys: str) -> Column:
        return decimal_sum("total_export_value", scale, Window.partitionBy(*keys))

    def ratio(part: Column, whole: Column) -> Column:
        return F.when(whole != 0, part / whole)

    shares = pairs.withColumns(
        {"country_share": ratio(F.col("total_export_value"), total("country")), "world_share": ratio(total("product_category"), total())}
    )
    return shares.withColumn("advantage", ratio(F.col("country_share"), F.col("world_share")))


def total_concentration(silver: DataFrame, key: str = "country") -> DataFrame:
    """How few records carry each country's total export value.

    ``largest_value`` is the country's largest value; ``records_for_half`` is the
    smallest number of its records, taken from the largest value down, that
    together reach half of the total (a sum within 1e-9 of half has reached it).
    Both and the total are null where no record has a value.
    """
    value = F.col("export_value_usd")
    totals = silver.groupBy(key).agg(
        decimal_sum(value).alias("total_export_value"), F.count(F.lit(1)).alias("transaction_count"), F.max(value).alias("largest_value")
    )
    values = stage(silver.select(key, value.alias("value")).where("value is not null"), "values")
    half = half_way(values, [key], from_top=True)
    # Records with the value at which half is reached count one by one.
    needed = F.ceil(F.try_divide(F.col("goal") - F.col("reached"), F.col("value")))
    needed = F.least(F.greatest(F.coalesce(needed, F.lit(1)), F.lit(1)), F.col("copies"))
    return totals.join(half.select(key, (F.col("rows_before") + needed).alias("records_for_half")), key, "left")
