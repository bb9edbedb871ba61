"""Data-quality profile of raw rows before cleaning.

Every count here only reports: no row is rejected.  A null never satisfies a
predicate, and an empty input gives zeros rather than nulls.  The combined
report takes a single shuffle: rows are grouped once by all columns and every
metric is a weighted sum over the groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, MapType, StructType

from tradelake.functions.numeric import parse_number
from tradelake.schema import LAST_VALID_YEAR

_COPIES = "__copies"


def _zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0).cast("bigint"))


def copies_together(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``df`` dealt so that rows which agree in ``cols`` share a task, ready to be grouped by them.

    Most rows differ from all others.  Grouped where they are read they would
    all be held in memory there without getting fewer, as many as a task reads.
    So they are moved first, and a task holds the distinct rows of its share
    only; of a large set of copies, which it reads one by one, that is one row.
    Fractions take no part in dealing, as equal ones (0.0 and -0.0) may have
    several forms.
    """
    inexact = (DoubleType, FloatType, ArrayType, MapType, StructType)
    dealt_by = [c for c in cols if not isinstance(df.schema[c].dataType, inexact)]
    return df.repartition(*dealt_by) if dealt_by else df


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def null_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row; each column holds how many rows are null in the same-named input column.

    NaN, blank and space-only text are values, not nulls.
    """
    cols = list(cols or df.columns)
    return df.agg(*[_zero_if_null(F.count_if(F.col(c).isNull())).alias(c) for c in cols])


def duplicate_count(df: DataFrame, cols: Sequence[str] | None = None, name: str = "duplicate_rows") -> DataFrame:
    """One row: rows minus distinct rows, so a row present three times adds two.

    Null equals null and NaN equals NaN, as in Spark's grouping.
    """
    cols = list(cols or df.columns)
    grouped = copies_together(df, cols).groupBy(*cols).agg(F.count(F.lit(1)).alias(_COPIES))
    return grouped.agg(_zero_if_null(F.sum(F.col(_COPIES) - 1)).alias(name))


def duplicate_groups(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Each distinct row that occurs at least twice, with its number of copies."""
    cols = list(cols or df.columns)
    return (
        copies_together(df, cols)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def negative_count(df: DataFrame, col: str = "export_value_usd") -> DataFrame:
    """One row: values strictly below zero (null, NaN and -0.0 do not count)."""
    return df.agg(_zero_if_null(F.count_if(F.col(col) < 0)).alias("negative_export_values"))


def future_year_count(df: DataFrame, col: str = "year", max_year: int = LAST_VALID_YEAR) -> DataFrame:
    """One row: years strictly after ``max_year`` (a fixed cut-off, not the clock)."""
    return df.agg(_zero_if_null(F.count_if(F.col(col) > max_year)).alias("future_year_records"))


def bad_format_count(df: DataFrame, col: str = "quantity", token: str = "units") -> DataFrame:
    """One row: values whose text contains ``token``, case-sensitively."""
    return df.agg(
        _zero_if_null(F.count_if(F.col(col).cast("string").contains(token))).alias("bad_quantity_format")
    )


COPIES = _COPIES


def copy_counts(df: DataFrame, cols: Sequence[str] | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Distinct rows over ``cols`` with their number of copies (column ``__copies``).

    Columns in ``keep`` are carried along: the smallest of their values within a
    set of copies.  This one grouping is both the deduplication of silver and
    the base of every quality count, so a run that needs both shuffles once.
    """
    cols = list(cols or [c for c in df.columns if c not in keep])
    aggs = [F.count(F.lit(1)).alias(_COPIES)]
    if keep:
        aggs.append(F.min(F.struct(*[F.col(c) for c in keep])).alias("__kept"))
    grouped = copies_together(df, cols).groupBy(*cols).agg(*aggs)
    if keep:
        grouped = grouped.select(*cols, *[F.col(f"__kept.{c}").alias(c) for c in keep], _COPIES)
    return grouped


QUALITY_COUNTS = (
    "total_records",
    "duplicate_rows",
    "negative_export_values",
    "future_year_records",
    "bad_quantity_format",
)


def quality_metric_names(cols: Sequence[str]) -> list[str]:
    """The report's metric names, in report order."""
    return list(QUALITY_COUNTS) + [f"null_{c}" for c in cols]


def copy_measures(
    cols: Sequence[str],
    value_col: str = "export_value_usd",
    year_col: str = "year",
    quantity_col: str = "quantity",
    max_year: int = LAST_VALID_YEAR,
    token: str = "units",
) -> list[Column]:
    """Quality counts over distinct rows with copy counts, as weighted sums.

    Aggregate expressions, usable in ``agg`` or observed while writing.
    """
    w = F.col(_COPIES)

    def weighted(cond: Column) -> Column:
        return _zero_if_null(F.sum(F.when(cond, w)))

    return [
        _zero_if_null(F.sum(w)).alias("total_records"),
        _zero_if_null(F.sum(w - 1)).alias("duplicate_rows"),
        weighted(F.col(value_col) < 0).alias("negative_export_values"),
        weighted(F.col(year_col) > max_year).alias("future_year_records"),
        weighted(F.col(quantity_col).cast("string").contains(token)).alias("bad_quantity_format"),
    ] + [weighted(F.col(c).isNull()).alias(f"null_{c}") for c in cols]


def measures_from_copies(weights: DataFrame, cols: Sequence[str], by: Sequence[str] = (), **rules) -> DataFrame:
    """Quality counts from distinct rows and their copy counts."""
    measures = copy_measures(cols, **rules)
    if by:
        return weights.groupBy(*by).agg(*measures)
    return weights.agg(*measures)


def quality_measures(
    df: DataFrame,
    cols: Sequence[str] | None = None,
    by: Sequence[str] = (),
    **rules,
) -> DataFrame:
    """All quality counts as columns of one row (or one row per ``by`` group).

    Rows are first grouped by ``by`` plus all profiled columns, so duplicates are
    found and collapsed in the same shuffle; the counts are then weighted sums.
    """
    cols = [c for c in (cols or df.columns) if c not in by]
    weights = copy_counts(df, [*by, *cols])
    return measures_from_copies(weights, cols, by=by, **rules)


def report_rows(wide: DataFrame) -> DataFrame:
    """A one-row measures table as ``(metric, value)`` rows."""
    return wide.unpivot([], wide.columns, "metric", "value")


def quality_report(df: DataFrame, cols: Sequence[str] | None = None, **rules) -> DataFrame:
    """The raw defect report as ``(metric, value)`` rows.

    Metrics: total_records, duplicate_rows, negative_export_values,
    future_year_records, bad_quantity_format and ``null_<column>`` per column.
    """
    return report_rows(quality_measures(df, cols, **rules))


def quantity_parse_failures(df: DataFrame, col: str = "quantity", suffix: str = " units", token: str = "units") -> DataFrame:
    """Distinct non-null quantity texts that do not parse as numbers, with row counts.

    ``has_token`` tells whether the bad-format count sees the text.
    """
    text = F.col(col).cast("string")
    parsed = parse_number(F.replace(text, F.lit(suffix), F.lit("")))
    return (
        df.where(text.isNotNull() & parsed.isNull())
        .groupBy(text.alias(col))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("has_token", F.col(col).contains(token))
    )
