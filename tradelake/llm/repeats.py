"""Remove long byte strings that occur more than once.

Suffixes are compared by prefixes of growing length, and a suffix leaves as
soon as its prefix is unique; those still shared at the full length are
repeated.  Two things keep this small on large inputs:

* Only some suffixes start.  Every string of ``least`` bytes is represented by
  the substring of half that length with the smallest fingerprint in it.  Equal
  strings have equal representatives, and neighbouring strings mostly share
  theirs, so about one suffix in ``least / 4`` bytes is compared.
* The rank of a prefix is its 64-bit fingerprint, which any task can compute
  from the text it holds, so no ranks of other suffixes have to be fetched.

Rounds: representatives (half the length), blocks of neighbouring strings (by
the part common to a block), single strings.  A run of strings whose whole text
occurs again is settled at once, so exact copies never reach the later rounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.frames import add_columns, small_batches, split_members
from tradelake.llm.spans import Fingerprints, Powers, Slice, documents, slices
from tradelake.session import stage

BLOCK = 16
RUNS = "doc long, core long, whole long, first int, last int, anchor int"
BLOCKS = "doc long, core long, first int, prints array<long>"


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def runs(piece: Slice, least: int, powers: Powers) -> tuple[np.ndarray, ...]:
    """Group the starts of all ``least``-byte strings of a slice by their representative.

    Returns per run: document, fingerprints of the representative and of the
    whole text that the run covers, first and last start, and where the
    representative begins (places count from the slice's first byte).
    """
    half = least // 2
    prints = Fingerprints(piece.data, powers)
    cores = prints.windows(half)
    if len(piece.data) < least:
        none = np.zeros(0, np.int64)
        return none, none, none, none, none, none
    keys = (cores & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(cores), dtype=np.uint64)
    chosen = (_sliding_least(keys, least - half + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    long = piece.ends - piece.starts >= least
    steps = np.zeros(len(chosen) + 1, np.int8)
    steps[piece.starts[long]] = 1
    steps[piece.ends[long] - least + 1] -= 1
    starts = np.flatnonzero(np.cumsum(steps[:-1], dtype=np.int8))
    if not len(starts):
        return starts, starts, starts, starts, starts, starts
    change = np.flatnonzero(np.diff(chosen[starts], prepend=-1))
    first, last = starts[change], starts[np.append(change[1:], len(starts)) - 1]
    docs = np.searchsorted(piece.ends, first, "right")
    return docs, cores[chosen[first]].view(np.int64), prints.of(first, last + least).view(np.int64), first, last, chosen[first]


def _all_runs(texts: DataFrame, least: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            keys = batch.column("doc").to_numpy()
            for piece in slices(batch.column("text")):
                docs, core, whole, *places = runs(piece, least, powers)
                places = [(p - piece.starts[docs]).astype(np.int32) for p in places]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (keys[piece.first + docs], core, whole, *places)], RUN_NAMES)

    return texts.mapInArrow(find, RUNS)


def _repeated(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` occurs more than once."""
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    return rows.join(counts.select(key), key)


def _open_strings(texts: DataFrame, open_runs: DataFrame, least: int) -> DataFrame:
    """Settle the strings of runs that share a representative with different text: doc and start of the repeated ones."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            for row, piece in enumerate(documents(batch.column("text"))):
                prints = Fingerprints(piece.data, powers)
                found = np.array([list(r.values()) for r in batch.column("runs")[row].as_py()], np.int64)
                # Blocks are laid from the representative, so that equal strings fall into equal blocks.
                spans = [(max(f, b), min(e, b + BLOCK - 1), b) for f, e, a in found for b in range(a - (a - f + BLOCK - 1) // BLOCK * BLOCK, e + 1, BLOCK)]
                first, last, block = np.array(spans, np.int64).T
                sizes = last - first + 1
                edges = np.append(0, np.cumsum(sizes))
                starts = np.arange(edges[-1]) + np.repeat(first - edges[:-1], sizes)
                values = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(prints.of(starts, starts + least).view(np.int64)))
                core = prints.of(block + BLOCK - 1, block + least).view(np.int64)
                doc = np.full(len(first), batch.column("doc")[row].as_py())
                yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array(core), pa.array(first.astype(np.int32)), values], BLOCK_NAMES)

    open_runs = stage(open_runs, "repeats-open")
    texts, _ = split_members(texts, "doc", open_runs)
    by_doc = open_runs.groupBy("doc").agg(F.collect_list(F.struct("first", "last", "anchor")).alias("runs"))
    blocks = stage(texts.join(by_doc, "doc").mapInArrow(cut, BLOCKS), "repeats-blocks")
    strings = _repeated(blocks, "core").select("doc", "first", F.posexplode("prints").alias("place", "print"))
    return _repeated(strings, "print").select("doc", (F.col("first") + F.col("place")).alias("first"))


def repeated_spans(texts: DataFrame, least: int) -> DataFrame:
    """Where the repeated strings of ``texts`` (doc, text) lie: doc and spans, an array of (first byte, byte after the last)."""
    shared = stage(_repeated(_all_runs(texts, least), "core"), "repeats-shared")
    classes = stage(shared.groupBy("whole").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("core", "doc", "first", "last", "anchor")).alias("one")), "repeats-classes")
    settled = shared.join(classes.where("copies > 1").select("whole"), "whole").select("doc", "first", "last")
    mixed = classes.groupBy("one.core").agg(F.count(F.lit(1)).alias("kinds"), F.min("copies").alias("fewest")).where("kinds > 1 and fewest = 1")
    open_runs = classes.select("one.*").join(mixed.select("core"), "core")
    single = _open_strings(texts, open_runs, least).select("doc", "first", F.col("first").alias("last"))
    return settled.unionByName(single).groupBy("doc").agg(F.collect_list(F.struct("first", (F.col("last") + least).alias("end"))).alias("spans"))


def remove_repeats(docs: DataFrame, least: int = 400) -> DataFrame:
    """Take every byte out of ``text`` that a string of ``least`` bytes covers which also starts elsewhere.

    Texts are UTF-8 bytes; null counts as empty.  Strings never cross
    documents, may overlap, and are judged on the input, so all copies go.
    Adds kept (the remaining bytes), n_bytes, n_removed and n_spans (maximal
    removed stretches), and drops ``text``.  Rows that agree in doc_id and text
    are copies of each other like any other two.  ``least`` must be even.
    """
    keyed = small_batches(docs).withColumn("text", F.coalesce("text", F.lit(""))).withColumn("_doc", F.xxhash64("doc_id", "text"))
    texts = keyed.select(F.col("_doc").alias("doc"), "text").where(F.octet_length("text") >= least)
    spans = stage(repeated_spans(texts, least), "repeats-spans").withColumnsRenamed({"doc": "_doc", "spans": "_spans"})
    cuttable, whole = split_members(keyed, "_doc", spans)

    def cut(batch: pa.RecordBatch) -> list[pa.Array]:
        texts, spans = batch.column("text"), batch.column("_spans")
        kept, sizes, stretches = [], [], []
        for row, piece in enumerate(documents(texts)):
            if not spans[row].is_valid:
                kept.append(piece.data.tobytes())
                stretches.append(0)
            else:
                places = spans.slice(row, 1).flatten()
                steps = np.zeros(len(piece.data) + 1, np.int64)
                np.add.at(steps, places.field("first").to_numpy(), 1)
                np.add.at(steps, places.field("end").to_numpy(), -1)
                gone = np.cumsum(steps)[:-1] > 0
                kept.append(piece.data[~gone].tobytes())
                stretches.append(int(np.count_nonzero(np.diff(gone.view(np.int8), prepend=0) == 1)))
            sizes.append(len(piece.data))
        removed = [n - len(k) for n, k in zip(sizes, kept)]
        return [pa.array(kept, pa.binary()), *[pa.array(x, pa.int64()) for x in (sizes, removed, stretches)]]

    rows = cuttable.join(spans, "_doc", "left").unionByName(whole, allowMissingColumns=True)
    return add_columns(rows, "kept binary, n_bytes long, n_removed long, n_spans long", cut, ["_doc", "_spans", "text"])


RUN_NAMES = [field.split()[0] for field in RUNS.split(", ")]
BLOCK_NAMES = [field.split()[0] for field in BLOCKS.split(", ")]
