"""Near-duplicate documents: a grouped prefix join on word n-gram sets.

Two documents are linked when the Jaccard similarity of their sets of word
n-grams reaches a threshold.  If every set is sorted by the same order, two
similar sets share an element among their first few, so only these prefixes are
compared.  The order puts rare n-grams first, by a table of counts with a fixed
number of cells; any order gives the same links, a good one fewer candidates.

Documents with equal sets are one node, and nodes with equal prefix and size
are one group in the index.  Groups that share a prefix element are filtered by
size and position, expanded to their nodes, filtered by a histogram of their
sets and verified on the sets themselves.

A cluster of n near copies has n * n links, but a document only needs one to
belong to it.  So the first pass compares every document with one hub per
shared element, and the second only compares what is still in different
components.  The components are those of all links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.llm.components import components
from tradelake.llm.frames import is_member, members, merged_counts, small_batches
from tradelake.llm.spans import LOWER, Fingerprints, Powers, grams, mix, slices, words
from tradelake.session import stage

CELLS = 1 << 20
BINS = 64
SET_BYTES = 6
SETS = "doc long, node long, size int, band long, prefix array<long>, bins binary"


def gram_sets(texts: pa.Array, n: int, powers: Powers) -> Iterator[tuple[int, np.ndarray]]:
    """Row and sorted distinct n-gram fingerprints of every document that has words.

    Fewer than n words count as one n-gram of their own.
    """
    for piece in slices(texts):
        starts, ends, docs = words(piece)
        hashes = Fingerprints(LOWER[piece.data], powers).of(starts, ends)
        runs = grams(hashes, n)
        edges = np.searchsorted(docs, np.arange(len(piece.starts) + 1))
        for doc, (first, stop) in enumerate(zip(edges, edges[1:])):
            if stop - first >= n:
                yield piece.first + doc, np.unique(runs[first : stop - n + 1])
            elif stop > first:
                yield piece.first + doc, mix(grams(hashes[first:stop], int(stop - first)) + np.uint64(stop - first))


def _count_cells(texts: DataFrame, n: int) -> np.ndarray:
    """In how many documents the n-grams of each cell occur."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, cells = Powers(), np.zeros(CELLS, np.int64)
        for batch in batches:
            for _, found in gram_sets(batch.column("text"), n, powers):
                np.add.at(cells, (found % np.uint64(CELLS)).astype(np.int64), 1)
        yield pa.RecordBatch.from_arrays([pa.array([""]), pa.array([cells.tobytes()], pa.binary())], ["key", "counts"])

    return merged_counts(texts.select("text").mapInArrow(count, "key string, counts binary")).get("", np.zeros(CELLS, np.int64))


def _prefixes(texts: DataFrame, n: int, percent: int) -> DataFrame:
    """The set of every document (doc, text): node names the set, band its group, bins its histogram."""
    shared = texts.sparkSession.sparkContext.broadcast(_count_cells(texts, n).astype(np.uint64))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            keys, rows = batch.column("doc").to_numpy(), []
            for row, found in gram_sets(batch.column("text"), n, powers):
                size = len(found)
                length = size - -(-size * percent // 100) + 1
                common = shared.value[(found % np.uint64(CELLS)).astype(np.int64)]
                prefix = found[np.lexsort((found, common))[:length]]
                node = mix(np.array([found.sum() + np.uint64(size), mix(found).sum()])).sum()
                band = mix(prefix + np.arange(length, dtype=np.uint64)).sum() + np.uint64(size)
                bins = np.bincount((found >> np.uint64(58)).astype(np.int64), minlength=BINS).astype(np.uint32)
                rows.append((keys[row], node.view(np.int64), size, band.view(np.int64), prefix.view(np.int64), bins.tobytes()))
            columns = list(zip(*rows)) or [()] * 6
            edges = np.append(0, np.cumsum([len(p) for p in columns[4]])).astype(np.int32)
            prefixes = pa.ListArray.from_arrays(pa.array(edges), pa.array(np.concatenate([np.zeros(0, np.int64), *columns[4]])))
            whole = [pa.array(np.array(c, t)) for c, t in zip(columns[:4], (np.int64, np.int64, np.int32, np.int64))]
            yield pa.RecordBatch.from_arrays([*whole, prefixes, pa.array(columns[5], pa.binary())], SET_NAMES)

    return texts.mapInArrow(describe, SETS)


def _packed(found: np.ndarray) -> bytes:
    """The low SET_BYTES bytes of every fingerprint: enough to compare two sets."""
    return found.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :SET_BYTES].tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // SET_BYTES, 8), np.uint8)
    wide[:, :SET_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, SET_BYTES)
    return wide.view("<u8").ravel()


def _possible(size_a: Column, size_b: Column, most: Column, percent: int) -> Column:
    """Whether sets of these sizes with ``most`` common elements can be similar enough."""
    return most * (100 + percent) >= (size_a + size_b) * percent


def _verified(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs of nodes (a, b) whose sets are similar enough."""

    def by_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, BINS) for c in ("bins_a", "bins_b"))
            most, total = np.minimum(left, right).sum(1, dtype=np.int64), left.sum(1, dtype=np.int64) + right.sum(1, dtype=np.int64)
            yield batch.select(["a", "b", "doc_a", "doc_b"]).filter(pa.array(most * (100 + percent) >= total * percent))

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            batch = batch.filter(pa.array(is_member(wanted.value, batch.column("doc").to_numpy())))
            rows = [(row, _packed(found)) for row, found in gram_sets(batch.column("text"), n, powers)]
            found = batch.column("doc").take(pa.array([row for row, _ in rows], pa.int64()))
            yield pa.RecordBatch.from_arrays([found, pa.array([x for _, x in rows], pa.binary())], ["doc", "set"])

    def by_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("set_a"), batch.column("set_b")):
                left, right = _unpacked(left.as_py()), _unpacked(right.as_py())
                common = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * common >= percent * (len(left) + len(right) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    for side in "ab":
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("doc").alias(f"doc_{side}"), F.col("bins").alias(f"bins_{side}")), side)
    pairs = stage(pairs.mapInArrow(by_bins, "a long, b long, doc_a long, doc_b long"), "near-pairs")
    if pairs.isEmpty():
        return pairs.select("a", "b")
    # Texts stay where they are read; only the sets that may be needed are stored and moved.
    wanted = texts.sparkSession.sparkContext.broadcast(members(pairs.select(F.explode(F.array("doc_a", "doc_b")).alias("doc")), "doc"))
    sets = stage(texts.select("doc", "text").mapInArrow(read_sets, "doc long, set binary"), "near-sets")
    if not sets.groupBy("doc").count().where("count > 1").isEmpty():
        sets = stage(sets.dropDuplicates(["doc"]), "near-sets")
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("doc").alias(f"doc_{side}"), F.col("set").alias(f"set_{side}")), f"doc_{side}")
    return stage(pairs.select("a", "b", "set_a", "set_b").mapInArrow(by_sets, "a long, b long"), "near-links")


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Add n_shingles and component_id to ``docs`` (doc_id, text and any others).

    Words are runs without ASCII white space, with A-Z lower-cased.  Documents
    are linked when they share at least ``percent`` percent of their distinct
    ``n``-word runs; fewer words count as one run.  component_id is the
    smallest doc_id reachable by links.  Documents without words have size 0,
    are linked with nothing and are their own component.  A null doc_id only
    names a component in which there is no other.
    """
    keyed = small_batches(docs).withColumn("_doc", F.xxhash64("doc_id", "text"))
    texts = keyed.select(F.col("_doc").alias("doc"), "text").where("text is not null")
    sets = stage(_prefixes(texts, n, percent), "near-prefixes")
    nodes = stage(sets.groupBy("node").agg(F.min_by(F.struct("doc", "size", "band", "bins"), "doc").alias("x")).select("node", "x.*"), "near-nodes")
    # One entry per group and element of its prefix; min_by picks any, as all are equal.
    bands = sets.groupBy("band").agg(F.any_value("size").alias("size"), F.any_value("prefix").alias("prefix"))
    entries = bands.select("band", "size", F.posexplode("prefix").alias("place", "element")).repartition("element")
    hubs = entries.groupBy("element").agg(F.min(F.struct("place", "band", "size")).alias("hub"), F.count(F.lit(1)).alias("entries")).where("entries > 1")
    index = stage(entries.join(hubs.select("element", "hub"), "element"), "near-index")

    placed_nodes = nodes.select("band", "node")
    leads = placed_nodes.groupBy("band").agg(F.min("node").alias("lead"), F.count(F.lit(1)).alias("nodes")).where("nodes > 1")
    inside = placed_nodes.join(leads, "band").where("node != lead").select(F.col("lead").alias("a"), F.col("node").alias("b"))
    rest = F.least(F.col("size") - F.col("place"), F.col("hub.size") - F.col("hub.place"))
    spokes = index.where((F.col("band") != F.col("hub.band")) & _possible(F.col("size"), F.col("hub.size"), rest, percent))
    first = spokes.select(F.col("hub.band").alias("x"), F.col("band").alias("y")).distinct()

    def expand(pairs: DataFrame) -> DataFrame:
        left, right = (placed_nodes.select(F.col("band").alias(x), F.col("node").alias(side)) for x, side in (("x", "a"), ("y", "b")))
        return pairs.join(left, "x").join(right, "y").select("a", "b")

    links = _verified(expand(first).union(inside), nodes, texts, n, percent)
    found = stage(components(links), "near-components")

    # Whatever is still apart: groups as a whole where all their nodes are in one component.
    rooted = placed_nodes.join(found, "node", "left").select("band", "node", F.coalesce("root", "node").alias("root"))
    roots = stage(rooted.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")), "near-roots")
    placed = index.drop("hub").join(roots, "band")
    mixed = placed.groupBy("element").agg(F.min("low").alias("least"), F.max("high").alias("most")).where("least < most").select("element")
    left = stage(placed.join(mixed, "element"), "near-apart")
    right = left.select("element", *[F.col(c).alias(f"{c}_b") for c in ("band", "size", "place", "low", "high")])
    rest = F.least(F.col("size") - F.col("place"), F.col("size_b") - F.col("place_b"))
    apart = (F.col("low") != F.col("low_b")) | (F.col("low") != F.col("high")) | (F.col("low_b") != F.col("high_b"))
    near = left.join(right, "element").where((F.col("band") < F.col("band_b")) & apart & _possible(F.col("size"), F.col("size_b"), rest, percent))
    second = near.select(F.col("band").alias("x"), F.col("band_b").alias("y")).distinct()
    split = roots.where("low < high").select(F.col("band").alias("x"), F.col("band").alias("y"))
    missing = expand(second.union(split)).where("a < b or a > b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    more = _verified(missing, nodes, texts, n, percent)
    if not more.isEmpty():
        found = stage(components(found.select(F.col("node").alias("a"), F.col("root").alias("b")).union(more)), "near-components")

    named = keyed.select("doc_id", F.col("_doc").alias("doc")).distinct().join(sets.select("doc", "node", "size").distinct(), "doc")
    named = stage(named.join(found, "node", "left").withColumn("root", F.coalesce("root", "node")), "near-named")
    smallest = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    result = named.join(smallest, "root").select(F.col("doc").alias("_doc"), F.col("size").cast("long").alias("n_shingles"), "component_id")
    own = keyed.drop("n_shingles", "component_id").join(result, "_doc", "left").drop("_doc")
    return own.withColumns({"n_shingles": F.coalesce("n_shingles", F.lit(0)), "component_id": F.coalesce("component_id", "doc_id")})


SET_NAMES = [field.split()[0] for field in SETS.split(", ")]
