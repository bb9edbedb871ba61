"""Numeric parsing and exact aggregation expressions."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType

# A plain decimal number: optional sign, digits with an optional point (or a
# leading point), optional exponent, surrounded by any number of spaces.
NUMBER_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"

# Money and growth values carry at most two decimals; sums are taken in this
# decimal type so they do not depend on row order and match across engines.
DEFAULT_SCALE = 2

# Relative difference that floating-point arithmetic alone may leave in a value.
ROUNDING = 1e-14


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_number(col: Column | str) -> Column:
    """Read text as a double when it is a plain decimal number, else null.

    Spark's own cast also accepts ``7d``, ``Infinity`` or a tab; the pattern
    keeps the accepted forms to sign, digits, point and exponent.
    """
    text = _col(col)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(DoubleType()))


def nan_to_null(col: Column | str, dtype=None) -> Column:
    """Turn NaN into null on floating-point columns; other types pass unchanged."""
    c = _col(col)
    if dtype is None or isinstance(dtype, (DoubleType, FloatType)):
        return F.nanvl(c, F.lit(None).cast(DoubleType()))
    return c


def decimal_sum(col: Column | str, scale: int | None = DEFAULT_SCALE, over: WindowSpec | None = None) -> Column:
    """Sum as an exact decimal at ``scale`` places, returned as a double.

    Where a group holds a value that this form would change (more decimals, too
    large, NaN or infinite), it gets the floating-point sum instead.  With
    ``scale=None`` it is always the plain floating-point sum.  With ``over`` it is
    the sum of a window instead of a group.
    """
    c = _col(col)

    def total(aggregate: Column) -> Column:
        return aggregate if over is None else aggregate.over(over)

    if scale is None:
        return total(F.sum(c))
    decimal = c.try_cast(DecimalType(38, scale))
    close = F.abs(decimal.cast(DoubleType()) - c) <= F.abs(c) * ROUNDING
    changed = c.isNotNull() & ~F.coalesce(close, F.lit(False))
    return F.when(total(F.count_if(changed)) > 0, total(F.sum(c))).otherwise(total(F.try_sum(decimal)).cast(DoubleType()))


def decimal_mean(col: Column | str, scale: int | None = DEFAULT_SCALE) -> Column:
    """Mean of the non-null values: the exact decimal sum divided by their count."""
    c = _col(col)
    if scale is None:
        return F.avg(c)
    return decimal_sum(c, scale) / F.count(c)
