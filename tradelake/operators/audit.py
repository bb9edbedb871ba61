"""Audits across layers: reconciliation checks, row counts and spelling variants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.numeric import DEFAULT_SCALE, decimal_sum
from tradelake.functions.text import title_case, trim_spaces
from tradelake.operators.clean import drop_duplicates
from tradelake.operators.dashboard import value_by_category_country, value_by_country, value_by_year
from tradelake.operators.quality import COPIES, duplicate_count
from tradelake.schema import PLACEHOLDER
from tradelake.session import stage

_TOLERANCE = 1e-9


def _emit(agg: DataFrame, rows) -> DataFrame:
    """Turn a one-row aggregate into ``(check_name, side, value)`` rows."""
    items = [
        F.struct(F.lit(check).alias("check_name"), F.lit(side).alias("side"), F.col(col).cast("double").alias("value"))
        for check, side, col in rows
    ]
    return agg.select(F.inline(F.array(*items)))


def layer_reconciliation(
    raw: DataFrame,
    silver: DataFrame,
    gold: DataFrame,
    scale: int | None = DEFAULT_SCALE,
    copies: DataFrame | None = None,
) -> DataFrame:
    """Counts and totals that must agree between raw, silver, gold and the charts.

    One row per check with its two sides and whether they agree (totals within
    a relative 1e-9).  Each layer is aggregated once; the sides are paired by a
    small final grouping, with no join.  ``copies`` (distinct raw rows with copy
    counts, see ``quality.copy_counts``) saves grouping ``raw`` again for its
    surplus copies; the raw rows themselves are always counted in ``raw``, so a
    row lost on the way to silver shows.
    """
    if copies is not None:
        surplus = copies.agg(F.coalesce(F.sum(F.col(COPIES) - 1), F.lit(0)).alias("duplicate_rows"))
    else:
        surplus = duplicate_count(raw)
    raw_side = (
        raw.agg(F.count(F.lit(1)).alias("n"))
        .unionByName(surplus.select((-F.col("duplicate_rows")).alias("n")))
        .agg(F.sum("n").alias("expected_silver_rows"))
    )
    silver_side = silver.agg(
        F.count(F.lit(1)).alias("rows"), decimal_sum("export_value_usd", scale).alias("total")
    )
    gold_side = gold.agg(F.sum("transaction_count").alias("transactions"))
    chart_total = decimal_sum("total_export_value", scale).alias("total")
    sides = (
        _emit(raw_side, [("silver_rows", "right", "expected_silver_rows")])
        .unionByName(
            _emit(
                silver_side,
                [
                    ("silver_rows", "left", "rows"),
                    ("transaction_count", "right", "rows"),
                    ("total_by_country", "right", "total"),
                    ("total_by_category_country", "right", "total"),
                    ("total_by_year", "right", "total"),
                ],
            )
        )
        .unionByName(_emit(gold_side, [("transaction_count", "left", "transactions")]))
        .unionByName(_emit(value_by_country(gold, scale).agg(chart_total), [("total_by_country", "left", "total")]))
        .unionByName(
            _emit(value_by_category_country(gold, scale).agg(chart_total), [("total_by_category_country", "left", "total")])
        )
        .unionByName(_emit(value_by_year(gold, scale).agg(chart_total), [("total_by_year", "left", "total")]))
    )
    paired = sides.groupBy("check_name").pivot("side", ["left", "right"]).agg(F.first("value"))
    left, right = F.col("left"), F.col("right")
    holds = F.when(left.isNull() | right.isNull(), left.isNull() & right.isNull()).otherwise(
        F.abs(left - right) <= F.lit(_TOLERANCE) * F.greatest(F.abs(left), F.abs(right))
    )
    return paired.select("check_name", left.alias("left_value"), right.alias("right_value"), holds.alias("holds"))


def row_count_by_layer(raw: DataFrame, bronze: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Row counts at each layer boundary: raw, bronze, silver and gold."""
    out = None
    for name, df in (("raw", raw), ("bronze", bronze), ("silver", silver), ("gold", gold)):
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("layer"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


_BUCKETS = 1 << 16


def _rows_apart(both: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The rows that may differ between two states, and the row numbers (a, b) of all others.

    Rows are dealt into buckets by a hash.  Where both states have the same
    number of rows and the same sums of two more hashes, a bucket holds the same
    rows, so only those of other buckets have to be moved and compared.
    """
    # Hashes pass over nulls, so the places of nulls are hashed as well.
    row = [F.array(*[F.col(c).isNull() for c in keys]), *keys]
    bucket = F.pmod(F.xxhash64(*row), F.lit(_BUCKETS))
    sign = F.col("_first") - F.col("_second")
    # 40 bits of each hash, so that no sum exceeds a long.
    sums = [F.sum(sign * F.shiftright(F.xxhash64(F.lit(seed), *row), 24)).alias(f"sum_{seed}") for seed in (1, 2)]
    buckets = both.groupBy(bucket.alias("_bucket")).agg(F.sum("_first").alias("a"), F.sum("_second").alias("b"), *sums)
    same = (F.col("a") == F.col("b")) & (F.col("sum_1") == 0) & (F.col("sum_2") == 0)
    apart = F.broadcast(buckets.where(~same).select("_bucket"))
    return both.withColumn("_bucket", bucket).join(apart, "_bucket", "left_semi").drop("_bucket"), buckets.where(same)


def stored_differences(first: DataFrame, second: DataFrame, ignore=("ingestion_timestamp",), close=("total_export_value", "avg_growth_rate")) -> DataFrame:
    """One row that compares two states of a table row for row, repeats counted.

    Both states are grouped together by all columns except ``ignore``, so null
    equals null, NaN equals NaN, and neither row order nor files matter.  Sums
    and means may depend on the order of addition, so rows that agree in all
    but the columns ``close``, and there within a relative 1e-9, are equal if
    either state has one of them.
    """
    close = [c for c in second.columns if c in close]
    keys = [c for c in second.columns if c not in ignore and c not in close]
    values = F.struct(F.lit(0).alias("_"), *close)  # a struct must have a field
    sides = [df.select(*keys, values.alias("values"), F.lit(a).alias("_first"), F.lit(b).alias("_second")) for df, a, b in ((first, 1, 0), (second, 0, 1))]
    both = sides[0].unionByName(sides[1])
    alike = None
    if not close:
        both, alike = _rows_apart(both, keys)
    counts = both.groupBy(*keys, "values").agg(F.sum("_first").alias("a"), F.sum("_second").alias("b"))
    if close:
        ones = [F.max(F.when(F.col(n) > 0, F.col("values"))).alias(f"values_{n}") for n in ("a", "b")]
        kinds = counts.groupBy(*keys).agg(F.sum("a").alias("a"), F.sum("b").alias("b"), F.sum(F.greatest("a", "b") - F.least("a", "b")).alias("apart"), *ones)
        same = F.col("a") == F.lit(1)
        for c in close:
            left, right = F.col(f"values_a.{c}"), F.col(f"values_b.{c}")
            same &= left.eqNullSafe(right) | F.coalesce(F.abs(left - right) <= _TOLERANCE * F.greatest(F.abs(left), F.abs(right)), F.lit(False))
        # Rows that stand apart are lost or added, unless one of each side is nearly the same.
        more = F.col("a") - F.col("b")
        apart = F.when(same & (F.col("b") == 1), 0).otherwise(F.col("apart"))
        lost, added = (apart + more) / 2, (apart - more) / 2
        counts = kinds.select("a", "b", lost.alias("lost"), added.alias("added"))
    else:
        counts = counts.select("a", "b", F.greatest(F.col("a") - F.col("b"), F.lit(0)).alias("lost"), F.greatest(F.col("b") - F.col("a"), F.lit(0)).alias("added"))
    if alike is not None:
        counts = counts.unionByName(alike.select("a", "b", F.lit(0).cast("long").alias("lost"), F.lit(0).cast("long").alias("added")))
    names = {"a": "rows_first", "b": "rows_second", "lost": "rows_lost", "added": "rows_added"}
    total = counts.agg(*[F.coalesce(F.sum(x), F.lit(0)).cast("long").alias(name) for x, name in names.items()])
    return total.withColumn("unchanged", F.expr("rows_lost = 0 and rows_added = 0"))


def country_spelling_variants(raw: DataFrame, col: str = "country") -> DataFrame:
    """Each raw country text (null included), the cleaned country it becomes, and its row count.

    Counted over raw rows with identical rows kept once, so the counts sum to
    the silver row count.
    """
    kept = drop_duplicates(raw)
    return (
        kept.groupBy(F.col(col).alias("raw_country"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("raw_country", title_case(F.coalesce(F.col("raw_country"), F.lit(PLACEHOLDER))).alias("clean_country"), "rows")
    )


def category_spelling_variants(raw: DataFrame, col: str = "product_category") -> DataFrame:
    """Each raw category text (null included), what silver makes of it, and its row count.

    A null category becomes the mode of the kept rows, which is the text with
    the highest of these counts (ties: the smallest text).
    """
    counts = stage(drop_duplicates(raw).groupBy(F.col(col).alias("raw_category")).agg(F.count(F.lit(1)).alias("rows")), "spellings")
    top = counts.where("raw_category is not null").orderBy(F.desc("rows"), F.asc("raw_category")).first()
    mode = top["raw_category"] if top else PLACEHOLDER
    return counts.select("raw_category", trim_spaces(F.coalesce(F.col("raw_category"), F.lit(mode))).alias("clean_category"), "rows")


def preview(df: DataFrame, n: int = 10, order_by=None) -> DataFrame:
    """The first ``n`` rows in a stable order, for inspection.

    By default rows are ordered by all columns in table order, nulls first
    (text by code point, NaN above every number).  The pick is a distributed
    top-n: each partition keeps its best ``n`` rows.
    """
    order = order_by if order_by is not None else [F.asc_nulls_first(c) for c in df.columns]
    return df.orderBy(*order).limit(n)


def exporter_name_audit(raw: DataFrame, max_length: int = 120, col: str = "exporter") -> DataFrame:
    """Exporter names that would split or bloat the firm KPI.

    One row per distinct non-null name (identical rows kept once) that is
    longer than ``max_length`` characters or shares its normalised form
    (lower-cased, spaces trimmed and collapsed) with another spelling.
    ``spellings`` counts the distinct names with that normalised form.  Both
    sides are grouped aggregates joined on the normalised form.
    """
    names = (
        drop_duplicates(raw)
        .where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("exporter"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("normalised", F.lower(F.trim(F.regexp_replace(F.col("exporter"), " +", " "))))
    )
    forms = names.groupBy("normalised").agg(F.count(F.lit(1)).alias("spellings"))
    return (
        names.join(forms, "normalised")
        .withColumn("too_long", F.length("exporter") > max_length)
        .where(F.col("too_long") | (F.col("spellings") > 1))
        .select("exporter", "normalised", "rows", "spellings", "too_long")
    )


def restated_records(silver: DataFrame, scale: int | None = DEFAULT_SCALE) -> DataFrame:
    """Record ids that several silver rows carry, each of which every total counts.

    versions is their number, lowest_value and highest_value the range of their
    export values, and counted_value what the totals hold for the id.
    """
    value = F.col("export_value_usd")
    return (
        silver.groupBy("record_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min(value).alias("lowest_value"),
            F.max(value).alias("highest_value"),
            decimal_sum(value, scale).alias("counted_value"),
        )
        .where("versions > 1")
    )
