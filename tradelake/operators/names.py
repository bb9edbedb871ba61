"""Names that differ by a single typing slip.

A slip inserts, deletes or replaces one character or swaps two neighbours.  No
two names are compared unless they already agree in everything else: each name
is looked up without one of its characters and with two neighbours swapped, and
names that agree once the same place is left out differ there alone.  So the
work grows with the length of the names and the number of slips, not with the
number of pairs of names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions.numeric import decimal_sum
from tradelake.session import stage


def _without(name: Column, place: Column) -> Column:
    return F.concat(F.substring(name, F.lit(1), place - 1), F.substring(name, place + 1, F.length(name)))


def _swapped(name: Column, place: Column) -> Column:
    """The name with the characters at ``place`` and after it swapped."""
    pair = F.concat(F.substring(name, place + 1, F.lit(1)), F.substring(name, place, F.lit(1)))
    return F.concat(F.substring(name, F.lit(1), place - 1), pair, F.substring(name, place + 2, F.length(name)))


def _places(name: Column, leave: int = 0) -> Column:
    """The places of a name's characters, from 1, without the last ``leave``."""
    last = F.length(name) - leave
    return F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))


def slip_pairs(names: DataFrame, col: str = "name") -> DataFrame:
    """Pairs ``(a, b)`` of different names that one slip turns into each other, each pair once.

    ``names`` holds every name once and no null.  Only 64-bit hashes of the
    changed names are shuffled; the pairs found are then checked on the names.
    """
    name = F.col(col)
    ids = names.select(F.xxhash64(name).alias("id"), name.alias("name"))
    name = F.col("name")
    shorter = F.transform(_places(name), lambda i: F.xxhash64(_without(name, i)))
    turned = F.transform(_places(name, 1), lambda i: F.xxhash64(_swapped(name, i)))
    gaps = F.transform(_places(name), lambda i: F.xxhash64(i, _without(name, i)))
    sought = ids.select(F.col("id").alias("x"), F.explode(F.array_distinct(F.concat(shorter, turned))).alias("y")).where("x != y")
    looked_up = sought.join(ids.select(F.col("id").alias("y")), "y", "left_semi").select("x", "y")
    gap = ids.select("id", F.explode(gaps).alias("gap"))
    replaced = gap.withColumnRenamed("id", "x").join(gap.withColumnRenamed("id", "y"), "gap").where("x < y").select("x", "y")
    found = looked_up.unionByName(replaced).select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")).distinct()
    a, b = F.col("a"), F.col("b")
    pairs = found.join(ids.select(F.col("id").alias("x"), name.alias("a")), "x").join(ids.select(F.col("id").alias("y"), name.alias("b")), "y")
    swap = (F.length(a) == F.length(b)) & F.exists(_places(a, 1), lambda i: _swapped(a, i) == b)
    return pairs.where((a != b) & ((F.levenshtein(a, b) == 1) | swap)).select("a", "b")


def name_typos(silver: DataFrame, col: str = "exporter") -> DataFrame:
    """Names in ``col`` that differ by one slip, which may split one firm's total.

    The likely name is the one with more silver rows (ties: the smaller in
    code-point order).  Counts and values are those of each name's rows; a value
    is null where no row has one.  Null names are left out.
    """
    name = F.col(col)
    totals = silver.where(name.isNotNull()).groupBy(name.alias("name")).agg(
        F.count(F.lit(1)).alias("count"), decimal_sum("export_value_usd").alias("value")
    )
    totals = stage(totals, "names")
    pairs = slip_pairs(totals)
    for side in ("a", "b"):
        pairs = pairs.join(totals.select(F.col("name").alias(side), F.struct("name", "count", "value").alias(f"of_{side}")), side)
    more, same = F.col("of_a.count") > F.col("of_b.count"), F.col("of_a.count") == F.col("of_b.count")
    first = more | (same & (F.col("a") < F.col("b")))
    ordered = pairs.select(F.when(first, F.col("of_a")).otherwise(F.col("of_b")).alias("likely"), F.when(first, F.col("of_b")).otherwise(F.col("of_a")).alias("suspect"))
    return ordered.select(*[F.col(f"{side}.{field}").alias(f"{side}_{field}") for field in ("name", "count", "value") for side in ("suspect", "likely")])
