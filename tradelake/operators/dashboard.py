"""Dashboard queries over gold.

The dashboard reads the small, pre-aggregated gold table.  The four charts can
be answered separately or together from one scan with grouping sets; the
country selector lists every country with how many gold rows pass the other
filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, LongType

from tradelake.functions.numeric import DEFAULT_SCALE, decimal_sum

CHARTS = ("value_by_country", "groups_by_year", "value_by_category_country", "value_by_year")


def country_filter(gold: DataFrame, country: str | None = None) -> DataFrame:
    """Gold rows of the selected country (exact text); all rows with no selection."""
    if country is None:
        return gold
    return gold.where(F.col("country") == F.lit(country))


def value_by_country(gold: DataFrame, scale: int | None = DEFAULT_SCALE) -> DataFrame:
    """Total export value per country."""
    return gold.groupBy("country").agg(decimal_sum("total_export_value", scale).alias("total_export_value"))


def groups_by_year(gold: DataFrame) -> DataFrame:
    """Number of gold rows (country and category groups) per year, null year included."""
    return gold.groupBy("year").agg(F.count(F.lit(1)).alias("row_count"))


def value_by_category_country(gold: DataFrame, scale: int | None = DEFAULT_SCALE) -> DataFrame:
    """Total export value per category and country, over all years."""
    return gold.groupBy("product_category", "country").agg(
        decimal_sum("total_export_value", scale).alias("total_export_value")
    )


def value_by_year(gold: DataFrame, scale: int | None = DEFAULT_SCALE) -> DataFrame:
    """Total export value per year, null year included."""
    return gold.groupBy("year").agg(decimal_sum("total_export_value", scale).alias("total_export_value"))


def country_facet(gold: DataFrame, predicate: Column | str | None = None) -> DataFrame:
    """Every gold country with the number of its rows passing ``predicate``.

    Countries with no passing row stay listed with 0; a predicate that is
    unknown for a row (a null year) does not pass.
    """
    if predicate is None:
        cond = F.lit(True)
    elif isinstance(predicate, str):
        cond = F.expr(predicate)
    else:
        cond = predicate
    return gold.groupBy("country").agg(F.count_if(cond).cast(LongType()).alias("country_associativity"))


def format_usd(df: DataFrame, col: str = "total_export_value", out: str | None = None) -> DataFrame:
    """Add ``col`` as US dollars: ``$``, thousands separators, two decimals rounded half-up.

    A value without a decimal form (NaN or infinite) gives null text.
    """
    out = out or f"{col}_usd"
    cents = F.col(col).try_cast(DecimalType(38, 2))
    return df.withColumn(out, F.concat(F.lit("$"), F.format_number(cents, 2)))


# grouping_id bits, most significant first: country, year, product_category.
GID_COUNTRY = 0b011
GID_YEAR = 0b101
GID_CATEGORY_COUNTRY = 0b010
GID_COUNTRY_YEAR = 0b001


def dashboard_aggregate(gold: DataFrame, per_country: bool = False, scale: int | None = DEFAULT_SCALE) -> DataFrame:
    """All chart measures in one grouping-sets aggregate over gold.

    Grouping sets: (country), (year), (product_category, country) and, with
    ``per_country``, (country, year) for the year charts under each country's
    selection.  ``gid`` tells the sets apart, so a null year stays a real group.
    """
    sets = [["country"], ["year"], ["product_category", "country"]]
    if per_country:
        sets.append(["country", "year"])
    return gold.groupingSets(sets, "country", "year", "product_category").agg(
        decimal_sum("total_export_value", scale).alias("total_export_value"),
        F.count(F.lit(1)).alias("row_count"),
        F.grouping_id("country", "year", "product_category").alias("gid"),
    )


def _row(chart: str, selection, country, year, category, total, count) -> Column:
    return F.struct(
        selection.alias("selection"),
        F.lit(chart).alias("chart"),
        country.alias("country"),
        year.alias("year"),
        category.alias("product_category"),
        total.cast(DoubleType()).alias("total_export_value"),
        count.cast(LongType()).alias("row_count"),
    )


def _chart_rows(agg: DataFrame, serving: bool) -> DataFrame:
    """Expand grouping-set rows into labelled chart rows.

    Without ``serving`` every row belongs to the single current selection.  With
    it, rows of the country-level sets appear once under no selection and once
    under their own country, and (country, year) rows feed the year charts of
    their country's selection.
    """
    none = F.lit(None).cast("string")
    null_int = F.lit(None).cast("int")
    null_double = F.lit(None).cast(DoubleType())
    null_long = F.lit(None).cast(LongType())
    c, y, p = F.col("country"), F.col("year"), F.col("product_category")
    t, n = F.col("total_export_value"), F.col("row_count")
    gid = F.col("gid")

    def per_set(sel):
        return {
            GID_COUNTRY: [_row("value_by_country", sel, c, null_int, none, t, null_long)],
            GID_YEAR: [
                _row("groups_by_year", sel, none, y, none, null_double, n),
                _row("value_by_year", sel, none, y, none, t, null_long),
            ],
            GID_CATEGORY_COUNTRY: [_row("value_by_category_country", sel, c, null_int, p, t, null_long)],
        }

    rows = {k: list(v) for k, v in per_set(none).items()}
    if serving:
        own = per_set(c)
        rows[GID_COUNTRY] += own[GID_COUNTRY]
        rows[GID_CATEGORY_COUNTRY] += own[GID_CATEGORY_COUNTRY]
        rows[GID_COUNTRY_YEAR] = [
            _row("groups_by_year", c, none, y, none, null_double, n),
            _row("value_by_year", c, none, y, none, t, null_long),
        ]
    expr = None
    for key, items in rows.items():
        expr = (F.when(gid == key, F.array(*items)) if expr is None else expr.when(gid == key, F.array(*items)))
    out = agg.select(F.inline(expr))
    return out


def dashboard_view(gold: DataFrame, country: str | None = None, scale: int | None = DEFAULT_SCALE) -> DataFrame:
    """The four charts under one country selection, from one scan of gold.

    Rows are labelled by ``chart``; ``total_export_value`` is null for the
    groups-by-year chart and ``row_count`` null for the three value charts.
    """
    agg = dashboard_aggregate(country_filter(gold, country), False, scale)
    return _chart_rows(agg, serving=False).drop("selection")


def dashboard_serving(gold: DataFrame, scale: int | None = DEFAULT_SCALE) -> DataFrame:
    """The four charts for no selection and for every country's selection at once.

    A country selection keeps only that country's gold rows, so its charts are
    the country-level groups of one grouping-sets aggregate; no per-country
    query loop is needed.
    """
    return _chart_rows(dashboard_aggregate(gold, True, scale), serving=True)
