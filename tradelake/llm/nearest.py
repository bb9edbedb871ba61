"""Exact top-k search by integer inner product.

Vectors and queries are packed into blocks of bounded size.  Every query block
meets every vector block once; a matrix product scores the pair of blocks and
a partial selection keeps each query's best k.

The vector blocks are dealt into a fixed number of groups, and each group gets
its own copy of the queries by a shuffle.  So what is moved grows with the
input and not with its square, and nothing passes through the driver.  A task
keeps one list for each query while it goes through a group; the lists of all
groups are merged at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.frames import small_batches
from tradelake.session import stage

NONE = np.iinfo(np.int64).min  # score of an empty place in a list
GROUPS = 32  # groups of vector blocks, each of which gets all queries
LIST_SCHEMA = "dims int, tile int, queries binary, ids binary, scores binary"


def integer_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    """vec_id and its components as floor(scale * x); rows with a null id, vector or component, NaN or infinity are left out."""
    return vectors.where(
        "vec_id is not null and embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    ).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * F.lit(float(scale))).cast("long")).alias("vector"))


def _packed(matrix: np.ndarray) -> bytes:
    """The matrix in the smallest integer type that holds all its values."""
    low, high = matrix.min(initial=0), matrix.max(initial=0)
    kinds = (kind for kind in (np.int8, np.int16, np.int32) if np.iinfo(kind).min <= low and high <= np.iinfo(kind).max)
    return matrix.astype(next(kinds, np.int64)).tobytes()


def _unpacked(data: bytes, rows: int, dims: int) -> np.ndarray:
    if not dims:
        return np.zeros((rows, 0), np.int64)
    return np.frombuffer(data, f"i{len(data) // (rows * dims)}").reshape(rows, dims).astype(np.int64)


def _blocks(vectors: DataFrame, rows: int, count: int, name: str) -> DataFrame:
    """Pack vectors into blocks of about ``rows``: dims, name, ids and matrix, by ascending id."""

    def pack(group: pa.Table) -> pa.Table:
        ids = group.column("vec_id").to_numpy()
        order = np.argsort(ids, kind="stable")
        matrix = group.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)[order]
        first = [group.column(c)[:1] for c in ("dims", name)]
        return pa.table([*first, pa.array([ids[order].tobytes()], pa.binary()), pa.array([_packed(matrix)], pa.binary())], ["dims", name, "ids", "matrix"])

    part = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, math.ceil(count / rows)))).cast("int")
    keyed = vectors.select(F.size("vector").alias("dims"), part.alias(name), "vec_id", "vector")
    return keyed.groupBy("dims", name).applyInArrow(pack, f"dims int, {name} int, ids binary, matrix binary")


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of each row's k highest scores, best first; equal scores by column."""
    n = scores.shape[1]
    if k < n and np.abs(np.where(scores == NONE, 0, scores)).max(initial=0) < 2**62 // n:
        keys = np.where(scores == NONE, -(2**62) // n, scores) * n + np.arange(n - 1, -1, -1)
        chosen = np.argpartition(-keys, k - 1, axis=1)[:, :k]
        return np.take_along_axis(chosen, np.argsort(-np.take_along_axis(keys, chosen, 1), axis=1), 1)
    return np.argsort(~scores, axis=1, kind="stable")[:, :k]


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Integer inner products of all rows of two matrices; in floating point where that is exact."""
    bound = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    if bound < 2**53:
        return (left.astype(float) @ right.astype(float).T).astype(np.int64)
    return left @ right.T


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: float = 64.0, query_rows: int = 512, vector_rows: int = 8192) -> DataFrame:
    """The k best vectors for every query: query_id, rank (from 1), vec_id and score.

    Both frames hold vec_id and embedding.  A query is compared with every
    vector of its length but those of its own id; equal scores go to the
    smaller vec_id.  Queries with fewer than k such vectors get them all.
    """
    vectors, queries = (stage(integer_vectors(small_batches(x), scale), name) for x, name in ((vectors, "vectors"), (queries, "queries")))
    count = vectors.count()
    groups = min(GROUPS, max(1, math.ceil(count / vector_rows)))
    shards = _blocks(vectors, vector_rows, count, "shard").withColumn("group", F.col("shard") % groups).drop("shard")
    tiles = _blocks(queries, query_rows, queries.count(), "tile").withColumnsRenamed({"ids": "query_ids", "matrix": "query_matrix"})
    copies = tiles.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    # Both sides may look small enough to be sent to every task, but the copies are not.
    pairs = copies.hint("merge").join(shards, ["dims", "group"])

    def merged(ids: list[np.ndarray], scores: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The k best of several lists for the same queries."""
        ids, scores = np.hstack(ids), np.hstack(scores)
        by_id = np.argsort(ids, axis=1, kind="stable")
        ids, scores = np.take_along_axis(ids, by_id, 1), np.take_along_axis(scores, by_id, 1)
        chosen = best(scores, k)
        return np.take_along_axis(ids, chosen, 1), np.take_along_axis(scores, chosen, 1)

    def as_list(dims: int, tile: int, queries: bytes, ids: np.ndarray, scores: np.ndarray) -> list[pa.Array]:
        binary = [pa.array([x], pa.binary()) for x in (queries, ids.tobytes(), scores.tobytes())]
        return [pa.array([dims], pa.int32()), pa.array([tile], pa.int32()), *binary]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple | None = None  # the query block at hand and its lists so far
        for batch in batches:
            for row in range(batch.num_rows):
                pair = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                ids, asked = (np.frombuffer(pair[n], np.int64) for n in ("ids", "query_ids"))
                right, left = _unpacked(pair["matrix"], len(ids), pair["dims"]), _unpacked(pair["query_matrix"], len(asked), pair["dims"])
                scores = products(left, right) if pair["dims"] else np.zeros((len(asked), len(ids)), np.int64)
                scores[asked[:, None] == ids[None, :]] = NONE
                chosen = best(scores, k)
                found = ids[chosen], np.take_along_axis(scores, chosen, 1)
                block = pair["dims"], pair["tile"], pair["query_ids"]
                if held and held[0] == block:
                    found = merged(*zip(held[1], found))
                elif held:
                    yield pa.RecordBatch.from_arrays(as_list(*held[0], *held[1]), LIST_NAMES)
                held = block, found
        if held:
            yield pa.RecordBatch.from_arrays(as_list(*held[0], *held[1]), LIST_NAMES)

    def merge(group: pa.Table) -> pa.Table:
        dims, tile, queries = (group.column(n)[0].as_py() for n in LIST_NAMES[:3])
        lists = [[np.frombuffer(x.as_py(), np.int64).reshape(len(queries) // 8, -1) for x in group.column(n)] for n in ("ids", "scores")]
        return pa.table(as_list(dims, tile, queries, *merged(*lists)), LIST_NAMES)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for queries, ids, scores in zip(*(batch.column(n) for n in ("queries", "ids", "scores"))):
                queries, ids, scores = (np.frombuffer(x.as_py(), np.int64) for x in (queries, ids, scores))
                width = len(ids) // len(queries)
                real = scores != NONE
                columns = np.repeat(queries, width), np.tile(np.arange(1, width + 1, dtype=np.int32), len(queries)), ids, scores
                yield pa.RecordBatch.from_arrays([pa.array(c[real]) for c in columns], ["query_id", "rank", "vec_id", "score"])

    lists = pairs.mapInArrow(search, LIST_SCHEMA).groupBy("dims", "tile").applyInArrow(merge, LIST_SCHEMA)
    return lists.mapInArrow(unpack, "query_id long, rank int, vec_id long, score long")


LIST_NAMES = [field.split()[0] for field in LIST_SCHEMA.split(", ")]
