"""Cleaning raw rows into silver.

The fixed order of the silver step is part of its result:

1. drop identical rows (comparing the raw columns);
2. parse quantity text into a number;
3. take the absolute export value (a sign error);
4. fill null and NaN value, quantity and growth with each column's median;
5. fill a null category with the most frequent category as typed, and a null
   country with a placeholder;
6. title-case the country and strip spaces from the category.

Medians are taken after deduplication and after the absolute value; the mode is
taken before trimming, so padded spellings vote separately; rows that become
equal only through normalisation are all kept.  The statistics are computed by
aggregate jobs and enter the fill as literals, so the fill itself is a single
projection inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, LongType, StringType, StructField, StructType

from tradelake.functions.numeric import parse_number
from tradelake.functions.text import title_case as title_case_expr
from tradelake.functions.text import trim_spaces
from tradelake.operators.median import group_medians, lower_medians
from tradelake.operators.quality import copies_together
from tradelake.schema import BATCH_DATE, MEDIAN_COLUMNS, PLACEHOLDER, RAW_COLUMNS
from tradelake.session import stage


def drop_duplicates(df: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Keep one row of each set of identical rows.

    Null equals null, NaN equals NaN and -0.0 equals 0.0.  Columns in ``ignore``
    do not take part in the comparison; the smallest of their values within a
    set is kept, so the choice is deterministic.  Copies meet in one task, which
    holds no more than one row of each set.
    """
    ignore = [c for c in ignore if c in df.columns]
    if not ignore:
        return copies_together(df, df.columns).dropDuplicates()
    keys = [c for c in df.columns if c not in ignore]
    kept = F.min(F.struct(*[F.col(c) for c in ignore])).alias("__kept")
    return copies_together(df, keys).groupBy(*keys).agg(kept).select(*[F.col(c) for c in keys], *[F.col(f"__kept.{c}").alias(c) for c in ignore]).select(*df.columns)


def quantity_value(col: str = "quantity", suffix: str = " units") -> Column:
    """The quantity text with every ``suffix`` deleted, read as a number (else null)."""
    text = F.col(col).cast(StringType())
    return parse_number(F.replace(text, F.lit(suffix), F.lit("")))


def parse_quantity(df: DataFrame, col: str = "quantity", suffix: str = " units") -> DataFrame:
    """Delete every ``suffix`` (case-sensitive) and read the rest as a number, else null."""
    return df.withColumn(col, quantity_value(col, suffix))


def fix_negatives(df: DataFrame, col: str = "export_value_usd") -> DataFrame:
    """Treat a negative value as a sign error and keep its absolute value."""
    return df.withColumn(col, F.abs(F.col(col)))


def repair(df: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Steps 1-3 of silver: deduplicate, parse quantity, take absolute values."""
    return fix_negatives(parse_quantity(drop_duplicates(df, ignore)))


def _fill_median(df: DataFrame, col: str, value) -> Column:
    dtype = df.schema[col].dataType
    c = F.col(col)
    if value is None:
        return c
    if isinstance(dtype, (DoubleType, FloatType)):
        c = F.nanvl(c, F.lit(None).cast(dtype))
    return F.coalesce(c, F.lit(value).cast(dtype))


def impute_median(df: DataFrame, cols: Sequence[str] = MEDIAN_COLUMNS, medians: Mapping | None = None) -> DataFrame:
    """Fill null and NaN in ``cols`` with each column's exact lower median.

    A column without any value stays as it is.  The medians take a few passes
    over ``df``; for a large input stage it first (``tradelake.session.stage``)
    or pass ``medians`` computed elsewhere.
    """
    medians = medians if medians is not None else lower_medians(df, cols)
    return df.withColumns({c: _fill_median(df, c, medians.get(c)) for c in cols})


def column_mode(df: DataFrame, col: str = "product_category", fallback: str = PLACEHOLDER) -> DataFrame:
    """One row ``(mode, mode_count)``: the most frequent non-null value as typed.

    Ties go to the smallest value in code-point order; with no value the mode is
    ``fallback`` with count 0.  Counting is a grouped aggregate with map-side
    combining and the pick is a top-1, so no group is ever gathered whole.
    """
    spark = df.sparkSession
    counted = (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("mode"))
        .agg(F.count(F.lit(1)).alias("mode_count"))
    )
    none = spark.createDataFrame(
        [(fallback, 0)], StructType([StructField("mode", StringType()), StructField("mode_count", LongType())])
    )
    return counted.unionByName(none).orderBy(F.desc("mode_count"), F.asc("mode")).limit(1)


def mode_value(df: DataFrame, col: str = "product_category", fallback: str = PLACEHOLDER) -> str:
    """The mode as a Python value."""
    return column_mode(df, col, fallback).first()["mode"]


def fill_constant(df: DataFrame, values: Mapping[str, str] | None = None) -> DataFrame:
    """Replace nulls with constants, by default a null country with ``Unknown``."""
    values = dict(values or {"country": PLACEHOLDER})
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def impute_mode(
    df: DataFrame,
    col: str = "product_category",
    fallback: str = PLACEHOLDER,
    constants: Mapping[str, str] | None = None,
    mode: str | None = None,
) -> DataFrame:
    """Fill a null category with the mode (or ``fallback``) and a null country with ``Unknown``."""
    mode = mode if mode is not None else mode_value(df, col, fallback)
    return fill_constant(df, {col: mode, **(constants or {"country": PLACEHOLDER})})


def title_case(df: DataFrame, col: str = "country") -> DataFrame:
    """Strip spaces, lower-case and capitalise each space-separated word."""
    return df.withColumn(col, title_case_expr(col))


def trim_text(df: DataFrame, col: str = "product_category") -> DataFrame:
    """Strip spaces at both ends, keeping case."""
    return df.withColumn(col, trim_spaces(col))


@dataclass(frozen=True)
class FillStatistics:
    """The values silver fills gaps with: constants, or columns where they differ by row."""

    medians: dict
    category_mode: str | Column

    def as_row(self) -> dict:
        return {
            "export_value_median": self.medians.get("export_value_usd"),
            "quantity_median": self.medians.get("quantity"),
            "growth_rate_median": self.medians.get("growth_rate_pct"),
            "category_mode": self.category_mode,
        }


FILL_STATISTICS_SCHEMA = StructType(
    [
        StructField("export_value_median", DoubleType()),
        StructField("quantity_median", DoubleType()),
        StructField("growth_rate_median", DoubleType()),
        StructField("category_mode", StringType()),
    ]
)


def fill_statistics(repaired: DataFrame) -> FillStatistics:
    """Medians of value, quantity and growth and the category mode of repaired rows."""
    # The mode and the medians are independent jobs; submitting the mode from
    # a second thread lets Spark run both at once.
    with ThreadPoolExecutor(max_workers=1) as pool:
        mode = pool.submit(inheritable_thread_target(repaired.sparkSession)(mode_value), repaired)
        medians = lower_medians(repaired, MEDIAN_COLUMNS)
        return FillStatistics(medians, mode.result())


def fill_statistics_frame(repaired: DataFrame) -> DataFrame:
    """The fill statistics as a one-row DataFrame."""
    stats = fill_statistics(repaired)
    return repaired.sparkSession.createDataFrame([stats.as_row()], FILL_STATISTICS_SCHEMA)


def apply_fills(repaired: DataFrame, stats: FillStatistics) -> DataFrame:
    """Steps 4-6 of silver as one projection over repaired rows."""
    fills = {c: _fill_median(repaired, c, stats.medians.get(c)) for c in MEDIAN_COLUMNS}
    fills["product_category"] = trim_spaces(F.coalesce(F.col("product_category"), F.lit(stats.category_mode)))
    fills["country"] = title_case_expr(F.coalesce(F.col("country"), F.lit(PLACEHOLDER)))
    return repaired.withColumns(fills)


def clean_from_copies(copies: DataFrame) -> DataFrame:
    """Silver rows from distinct rows with copy counts (see ``quality.copy_counts``).

    Steps 2-6 of silver; the grouping already did step 1.
    """
    repaired = repair_copies(copies)
    return apply_fills(repaired, fill_statistics(repaired))


def repair_copies(copies: DataFrame) -> DataFrame:
    """Steps 2-3 of silver over distinct rows with copy counts."""
    return fix_negatives(parse_quantity(copies.drop("__copies")))


def clean_silver(raw: DataFrame, compare: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """Raw or bronze rows to silver rows.

    Deduplication compares only ``compare`` (the raw columns), so lineage
    columns never keep a re-sent row alive.  The repaired rows are written once
    as a table in the shared checkpoint folder, so the statistics passes and the
    fill read them instead of deduplicating again.
    """
    ignore = [c for c in raw.columns if c not in compare]
    repaired = stage(repair(raw, ignore), "silver-repaired")
    return apply_fills(repaired, fill_statistics(repaired))


def clean_by_batch(raw: DataFrame, by: str = BATCH_DATE) -> DataFrame:
    """Raw rows of many batches to silver rows, each batch cleaned on its own.

    Duplicates, medians and the category mode are found within one batch only.
    The statistics of all batches come from the same few passes and are joined
    to the rows; a batch without any value to take a median from keeps nulls.
    ``by`` must not be null.
    """
    repaired = stage(repair(raw), "batches-repaired")
    medians = group_medians(repaired, by, MEDIAN_COLUMNS).withColumnsRenamed({c: f"_{c}" for c in MEDIAN_COLUMNS})
    counts = repaired.where("product_category is not null").groupBy(by, "product_category").agg(F.count(F.lit(1)).alias("n"))
    modes = counts.groupBy(by).agg(F.min(F.struct(-F.col("n"), "product_category"))["product_category"].alias("_mode"))
    stats = FillStatistics({c: F.col(f"_{c}") for c in MEDIAN_COLUMNS}, F.coalesce("_mode", F.lit(PLACEHOLDER)))
    return apply_fills(repaired.join(medians, by, "left").join(modes, by, "left"), stats).select(*raw.columns)


def clean_group_keys(raw: DataFrame, keys: Sequence[str] = ("country", "year", "product_category")) -> DataFrame:
    """The group keys of every silver row, for results that need no measures.

    Medians never change a key, so none are computed, and only the keys are stored.
    """
    kept = stage(drop_duplicates(raw).select(*keys), "silver-keys")
    return trim_text(title_case(impute_mode(kept)))


def imputed_cell_counts(repaired: DataFrame) -> DataFrame:
    """How many cells each fill rule supplies, per column.

    Median columns count null and NaN cells (zero when the column has no value
    at all, since nothing can fill them); the category counts nulls filled by
    the mode, the country nulls filled by the placeholder.
    """
    aggs = []
    for c in MEDIAN_COLUMNS:
        dtype = repaired.schema[c].dataType
        missing = F.col(c).isNull()
        if isinstance(dtype, (DoubleType, FloatType)):
            missing = missing | F.isnan(F.col(c))
        aggs.append(F.when(F.count_if(~missing) > 0, F.count_if(missing)).otherwise(F.lit(0)).alias(c))
    aggs.append(F.count_if(F.col("product_category").isNull()).alias("product_category"))
    aggs.append(F.count_if(F.col("country").isNull()).alias("country"))
    wide = repaired.agg(*aggs)
    rules = {**{c: "median" for c in MEDIAN_COLUMNS}, "product_category": "mode", "country": "constant"}
    long = wide.unpivot([], list(rules), "column_name", "filled")
    rule = F.coalesce(*[F.when(F.col("column_name") == c, F.lit(r)) for c, r in rules.items()])
    return long.select("column_name", rule.alias("fill_rule"), F.col("filled").cast(LongType()).alias("filled"))
