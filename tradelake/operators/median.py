"""Exact column medians, the values silver fills gaps with.

The lower median is the value at position ``ceil(n / 2)`` of the sorted values,
nulls and NaN left out.  It is found by counting, never by gathering a column:
values are counted in buckets that keep their order, the bucket that holds the
middle rank is split into finer ones, and so on until it holds one distinct
value.  Each pass is one grouped count for all columns, which combines map-side,
so the number of rows it moves depends on the buckets and not on the input.

``half_way`` searches many groups in the same passes, by rows or by value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType

from tradelake.functions.numeric import decimal_sum
from tradelake.session import stage

STEPS = 64  # buckets of the first pass for each doubling of the value
PARTS = 1 << 17  # buckets of every later pass
LOWEST, HIGHEST = -1100, 1100  # binary logarithms beyond those of all finite doubles


def _values(df: DataFrame, cols: Sequence[str]) -> dict[str, Column]:
    """Each column as a double with NaN turned into null."""
    types = {f.name: f.dataType for f in df.schema.fields}
    out = {}
    for c in cols:
        v = F.col(c)
        if isinstance(types[c], (DoubleType, FloatType)):
            v = F.nanvl(v, F.lit(None).cast(DoubleType()))
        out[c] = v.cast(DoubleType())
    return out


def _by_magnitude(v: Column) -> Column:
    """Buckets for any values: the sign with steps of the logarithm, infinities apart from all else."""
    size = F.floor((F.least(F.log2(F.abs(v)), F.lit(float(HIGHEST))) - LOWEST) * STEPS)
    return F.when(v == 0, F.lit(0)).when(v > 0, size).when(v < 0, -size)


def _by_distance(v: Column, lowest: float | Column, highest: float | Column) -> Column:
    """Equal parts of a range, whose two ends always fall into different ones; null outside."""
    part = F.floor((v - F.lit(lowest)) / F.lit(highest - lowest) * PARTS)
    return F.when((v >= F.lit(lowest)) & (v <= F.lit(highest)), part)


def lower_medians(df: DataFrame, cols: Sequence[str]) -> dict:
    """Exact lower medians of several columns; None for a column without any value.

    Takes a few passes over ``cols``; stage ``df`` first if it is costly to compute.
    """
    values = _values(df, cols)
    medians = dict.fromkeys(cols)
    # The range that holds each column's median and the rank sought within it; at first everything.
    ranges: dict[str, tuple | None] = dict.fromkeys(cols)
    while ranges:
        cells = []
        for c, known in ranges.items():
            bucket = _by_distance(values[c], *known[:2]) if known else _by_magnitude(values[c])
            cells.append(F.struct(F.lit(c).alias("column_name"), bucket.alias("bucket"), values[c].alias("value")))
        counts = (
            df.select(F.inline(F.array(*cells)))
            .where("bucket is not null")
            .groupBy("column_name", "bucket")
            .agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("lowest"), F.max("value").alias("highest"))
        )
        column = Window.partitionBy("column_name")
        before = F.sum("n").over(column.orderBy("bucket")) - F.col("n")
        middle = F.floor((F.sum("n").over(column) + 1) / 2)
        sought = F.coalesce(*[F.when(F.col("column_name") == c, F.lit(known[2])) for c, known in ranges.items() if known], middle)
        ranked = counts.withColumn("rank", sought - before).where("rank between 1 and n")
        ranges = {}
        for row in ranked.collect():  # one bucket per column
            if row["lowest"] == row["highest"]:
                medians[row["column_name"]] = row["lowest"]
            else:
                ranges[row["column_name"]] = row["lowest"], row["highest"], row["rank"]
    return medians


def median_frame(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, median)`` rows, one per column, in the given order."""
    medians = lower_medians(df, cols)
    schema = StructType([StructField("column_name", StringType()), StructField("median", DoubleType())])
    return df.sparkSession.createDataFrame([(c, medians[c]) for c in cols], schema)


NEARLY = 1 - 1e-9  # a sum this close to half has reached it


def half_way(rows: DataFrame, by: Sequence[str], from_top: bool = False, share: float = 0.5) -> DataFrame:
    """The value of each group at which half of the group, or another ``share`` of it, is reached.

    ``rows`` has the columns ``by``, none of them null, and ``value``, neither
    null nor NaN.  Rows are counted from the smallest value up, which gives the
    lower median; ``from_top``, values are added from the largest down, none of
    them negative.  Besides ``by`` and ``value`` the result has copies, the rows
    with that value; rows_before, the rows before it; reached, what these make up
    (their number or sum); and goal, the share that was sought.

    Every pass counts buckets of all groups and keeps one bucket of each, so a
    group that holds most rows is never sorted in one task.  ``rows`` is read a
    few times; stage it first if it is costly to compute.
    """
    value = F.col("value")
    group = Window.partitionBy(*by)
    order = group.orderBy(F.desc("bucket") if from_top else F.asc("bucket"))
    weight = F.col("total") if from_top else F.col("n")
    carried = ("rows_before", "reached", "goal")
    found: DataFrame | None = None
    ranges: DataFrame | None = None
    while True:
        if ranges is None:
            cells = rows.withColumns({"bucket": _by_magnitude(value), **{c: F.lit(0.0) for c in carried}})
        else:
            cells = rows.join(ranges, list(by)).withColumn("bucket", _by_distance(value, F.col("lowest"), F.col("highest")))
        counts = cells.where("bucket is not null").groupBy(*by, "bucket").agg(
            F.count(F.lit(1)).alias("n"),
            decimal_sum(value).alias("total"),
            F.min(value).alias("least"),
            F.max(value).alias("most"),
            *[F.max(c).alias(c) for c in carried],
        )
        goal = F.sum(weight).over(group) * share * (NEARLY if from_top else 1) if ranges is None else F.col("goal")
        sums = counts.withColumns({"goal": goal, "running": F.col("reached") + F.sum(weight).over(order), "last": F.lead("n").over(order).isNull()})
        sums = sums.withColumn("there", (F.col("running") >= F.col("goal")) | F.col("last"))
        first = sums.withColumn("nth", F.count_if("there").over(order)).withColumn("rows_before", F.col("rows_before") + F.sum("n").over(order) - F.col("n"))
        kept = first.where("there and nth = 1").select(
            *by, F.col("least").alias("lowest"), F.col("most").alias("highest"), F.col("n").alias("copies"), "rows_before", (F.col("running") - weight).alias("reached"), "goal"
        )
        kept = stage(kept, "half-way")
        done = kept.where("lowest = highest").withColumnRenamed("lowest", "value").drop("highest")
        done = done.withColumn("rows_before", F.col("rows_before").cast("long"))
        found = done if found is None else found.unionByName(done)
        ranges = kept.where("lowest < highest").drop("copies")
        if ranges.isEmpty():
            return found


def group_medians(df: DataFrame, by: str, cols: Sequence[str]) -> DataFrame:
    """Exact lower medians of ``cols`` within each ``by``: one row per group, null where a column has no value."""
    values = _values(df, cols)
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), values[c].alias("value")) for c in cols])
    long = df.select(by, F.inline(cells)).where("value is not null")
    return half_way(long, [by, "column_name"]).groupBy(by).pivot("column_name", list(cols)).agg(F.first("value"))
