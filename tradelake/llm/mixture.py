"""Mix sources to target weights with a low-discrepancy schedule.

Each source gets a target in words from its weight.  The mix is a sequence of
slots: slot ``i`` belongs to the source whose share of the unit interval holds
the fractional part of ``i`` times the golden ratio, so every stretch of the
mix, however short, already has nearly the wanted shares.  A source's documents
are put in a fixed shuffled order, seen as one stream of words that starts
again at its end, and cut into equal blocks; the source's n-th slot takes its
n-th block.

Everything is built from DataFrame functions.  Running positions inside a
source are found in two steps (inside chunks, then over the chunks' totals), so
a source with a third of all documents is still spread over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tradelake.session import stage

GOLDEN = (math.sqrt(5) - 1) / 2
WORD = r"[^\x20\x09-\x0D]++"
CHUNKS = 4096  # parts of a source's shuffled order
CELLS = 4096  # equal parts of the unit interval, the join key between points and shares
SLOTS_A_CHUNK = 1 << 16


def word_count(text: Column) -> Column:
    """Number of words (runs without ASCII white space); null and empty text have none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """One row per source of ``sizes`` (source, size): place, source_size, weight and target.

    Sources are ordered by code point with null last, and take ``weights`` in
    turn.  Together they are to hold ``share`` times all words.  No target
    exceeds ``most`` times its source; what a source cannot take is given to
    the others by weight.

    With the sources sorted by the level (target per weight) at which they are
    full, the common level is the largest of those found by filling the first
    0, 1, 2, ... sources and dividing the rest among the others.
    """
    everything = Window.partitionBy()
    by_level = Window.orderBy("full_at", "place")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.array(*[F.lit(float(w)) for w in weights])
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("place", place)
        .withColumn("weight", F.get(turn, F.col("place") % len(weights)))
        .withColumn("limit", F.col("source_size") * float(most))
        .withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("level", F.max(F.col("left") / F.sum("weight").over(onwards)).over(everything))
        .withColumn("target", F.least("limit", F.col("level") * F.col("weight")))
        .select("source", "place", "source_size", "weight", "target")
    )


def _running(rows: DataFrame, group: str, chunk: str, order: Sequence[str], value: Column, name: str) -> DataFrame:
    """Add the sum of ``value`` over the rows before each one in its group, ordered by chunk, then ``order``."""

    def before(total: Column, window: WindowSpec) -> Column:
        return F.coalesce(total.over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    totals = (
        rows.groupBy(group, chunk)
        .agg(F.sum(value).alias("_total"))
        .select(group, chunk, before(F.sum("_total"), Window.partitionBy(group).orderBy(chunk)).alias("_before"))
    )
    inside = before(F.sum(value), Window.partitionBy(group, chunk).orderBy(*order))
    return rows.withColumn("_inside", inside).join(totals, [group, chunk]).withColumn(name, F.col("_inside") + F.col("_before")).drop("_inside", "_before")


def slot_schedule(targets: DataFrame, slots: int) -> DataFrame:
    """The source of every slot: slot, place and rank (the slot's number within its source).

    A source that wants at least one word but is hit by no point gets one slot
    after all others.
    """
    spark = targets.sparkSession
    order = Window.orderBy("place")
    total = F.sum("target").over(Window.partitionBy())
    shares = (
        targets.where("target >= 1")
        .withColumn("low", F.coalesce(F.sum("target").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)) / total)
        .withColumn("high", F.coalesce(F.lead("low").over(order), F.lit(1.0)))
    )
    cells = shares.select("place", "low", "high", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))).alias("cell"))
    point = F.col("id") * GOLDEN
    points = spark.range(slots).select(F.col("id").alias("slot"), (point - F.floor(point)).alias("point"))
    hit = (
        points.withColumn("cell", F.floor(F.col("point") * CELLS))
        .join(cells, "cell")
        .where("low <= point and point < high")
        .select("slot", "place", F.floor(F.col("slot") / SLOTS_A_CHUNK).alias("chunk"))
    )
    ranked = _running(hit, "place", "chunk", ["slot"], F.lit(1), "rank").select("slot", "place", "rank")
    missed = shares.join(hit.select("place").distinct(), "place", "left_anti")
    return ranked.unionByName(missed.select((F.col("place") + slots).cast("long").alias("slot"), "place", F.lit(0).cast("long").alias("rank")))


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = 1024,
    seed: int = 7,
) -> tuple[DataFrame, DataFrame]:
    """Mix ``docs`` (doc_id, text, source; other columns are ignored) to target weights.

    Returns two frames:

    * documents: doc_id, copy, source, size, source_size, target and place, one
      row per input row.  ``copy`` numbers rows that agree in doc_id, source and
      size, so repeated rows stay apart;
    * pieces: slot, doc_id, copy, size, place, first_word and words: the mix itself,
      in slot order.  Words of a source start again after its last document, so
      a document is taken at most ``most`` times (rounded up), and the taken
      words of a source add up to its target, rounded down.

    Documents without text or words have size 0 and are never taken.  The same
    input and parameters always give the same mix.
    """
    spark = docs.sparkSession
    sized = (
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
        .groupBy("doc_id", "source", "size")
        .agg(F.count(F.lit(1)).alias("copies"))
        .select("doc_id", "source", "size", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
    )
    sized = stage(sized, "mixture-sizes")
    targets = stage(source_targets(sized, weights, share, most), "mixture-targets")
    wanted = targets.agg(F.sum("target")).first()[0] or 0.0
    schedule = stage(slot_schedule(targets, math.ceil(wanted / block_words)), "mixture-slots")

    blocks = schedule.groupBy("place").agg(F.count(F.lit(1)).alias("blocks"))
    widths = (
        targets.join(blocks, "place", "left")
        .withColumn("end", F.floor("target"))
        .withColumn("width", F.greatest(F.ceil(F.col("end") / F.col("blocks")), F.lit(1)))
    )
    documents = sized.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of", "weight")
    shuffled = (
        documents.where("size > 0")
        .withColumn("key", F.xxhash64(F.lit(seed), "doc_id", "copy", "size"))
        .withColumn("chunk", F.pmod("key", F.lit(CHUNKS)))
    )
    placed = _running(shuffled, "place", "chunk", ["key", "doc_id", "copy", "size"], F.col("size"), "start")
    rounds = placed.join(widths.select("place", "end", "width"), "place").select(
        "doc_id", "copy", "place", "size", "end", "width",
        F.explode(F.transform(F.sequence(F.lit(0), F.lit(math.ceil(most) - 1)), lambda k: k * F.col("source_size") + F.col("start"))).alias("begin"),
    )
    taken = rounds.where("begin < end").withColumn("stop", F.least(F.col("begin") + F.col("size"), F.col("end")))
    cut = taken.withColumn("rank", F.explode(F.sequence(F.expr("begin div width"), F.expr("(stop - 1) div width"))))
    first = F.greatest(F.col("begin"), F.col("rank") * F.col("width"))
    last = F.least(F.col("stop"), (F.col("rank") + 1) * F.col("width"))
    pieces = cut.join(schedule, ["place", "rank"]).select(
        "slot", "doc_id", "copy", "size", "place", (first - F.col("begin")).alias("first_word"), (last - first).alias("words")
    )
    return documents, pieces


def taken_words(docs: DataFrame, **options) -> DataFrame:
    """How much of each document the mix takes: doc_id, size, source_size, target, taken and source."""
    documents, pieces = mix(docs, **options)
    key = ["doc_id", "copy", "size", "place"]
    named = ["source_size", "target", "source"]
    none = documents.select(*key, *named, F.lit(0).cast("long").alias("words"))
    some = pieces.select(*key, "words")
    return (
        none.unionByName(some, allowMissingColumns=True)
        .groupBy(*key)
        .agg(*[F.max(c).alias(c) for c in named], F.sum("words").alias("taken"))
        .select("doc_id", "size", "source_size", "target", "taken", "source")
    )
