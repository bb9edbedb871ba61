"""Score documents by a language model of the whole corpus: stupid backoff over word pairs.

A word after another scores the share of that pair among all uses of the first
word; where no other document has the pair, ``backoff`` times the word's share
of all words.  A document's own words are not counted for it, so text found
nowhere else gets no credit for itself.

Documents are dealt into blocks of bounded size.  Each block sends every
distinct n-gram it holds once, with its count, to the n-gram's shard of the
count table; the shard adds the blocks' counts and answers each block in the
order it asked.  A word that stands in every document is thus one entry per
block, and no shard or block grows with the corpus: there are only more.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tradelake.llm.frames import without
from tradelake.llm.mixture import word_count
from tradelake.llm.spans import LOWER, Fingerprints, Powers, grams, slices, words

SENT = 6  # bytes of a fingerprint that are sent; the shard's number stands for the rest


class Block:
    """The words and word pairs of some documents as fingerprints, each with its document."""

    def __init__(self, texts: pa.Array) -> None:
        powers, hashes, docs = Powers(), [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for piece in slices(texts):
            starts, ends, doc = words(piece)
            hashes.append(Fingerprints(LOWER[piece.data], powers).of(starts, ends))
            docs.append(piece.first + doc)
        self.words, self.docs = np.concatenate(hashes), np.concatenate(docs)
        self.inner = self.docs[1:] == self.docs[:-1]  # pairs within one document

    def orders(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Fingerprints and documents of all words, then of all pairs."""
        yield self.words, self.docs
        yield grams(self.words, 2)[self.inner], self.docs[1:][self.inner]


def _shards(distinct: np.ndarray, count: int) -> np.ndarray:
    """Borders of the shards in sorted fingerprints."""
    borders = np.array([(i << 64) // count for i in range(count)], np.uint64)
    return np.append(np.searchsorted(distinct, borders), len(distinct))


def score_documents(docs: DataFrame, backoff: float = 0.4, block_bytes: int = 12 << 20, shard_bytes: int = 32 << 20) -> DataFrame:
    """Add n_words and log_score, the mean natural logarithm of the words' scores; drops ``text``.

    Words are runs without ASCII white space, with A-Z lower-cased.  A word
    found in no other document counts half an occurrence.  Documents without
    words have log_score null.
    """
    size, corpus = docs.agg(F.sum(F.octet_length("text")), F.sum(word_count(F.col("text")))).first()
    size, corpus = size or 0, max(corpus or 0, 1)
    blocks, shards = math.ceil(size / block_bytes) or 1, math.ceil(size / shard_bytes) or 1
    dealt = without(docs, ["n_words", "log_score"]).withColumn("_block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"))

    def ask(group: pa.Table) -> pa.Table:
        rows = []
        for order, (found, _) in enumerate(Block(group.column("text").combine_chunks()).orders()):
            distinct, counts = np.unique(found, return_counts=True)
            edges = _shards(distinct, shards)
            for shard, (a, b) in enumerate(zip(edges, edges[1:])):
                short = distinct[a:b].view(np.uint8).reshape(-1, 8)[:, :SENT]
                rows.append((order, shard, short.tobytes(), counts[a:b].astype(np.uint32).tobytes()))
        order, shard, short, counts = zip(*rows)
        block = np.full(len(rows), group.column("_block")[0].as_py(), np.int32)
        return pa.table([pa.array(block), pa.array(order, pa.int32()), pa.array(shard, pa.int32()), pa.array(short, pa.binary()), pa.array(counts, pa.binary())], ["_block", "order", "shard", "grams", "counts"])

    def answer(group: pa.Table) -> pa.Table:
        short = [np.frombuffer(x.as_py(), np.uint8).reshape(-1, SENT) for x in group.column("grams")]
        sizes = np.cumsum([0, *map(len, short)])
        keys = np.zeros((sizes[-1], 8), np.uint8)
        keys[:, :SENT] = np.concatenate(short)
        counts = np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in group.column("counts")])
        keys = keys.view(np.uint64).ravel()
        order = np.argsort(keys)
        new = np.diff(keys[order], prepend=~keys[order[:1]]) != 0
        totals = np.empty(len(keys), np.int64)
        totals[order] = np.add.reduceat(counts[order], np.flatnonzero(new), dtype=np.int64)[np.cumsum(new) - 1] if len(keys) else 0
        answers = pa.array([totals[a:b].tobytes() for a, b in zip(sizes, sizes[1:])], pa.binary())
        return pa.table([*[group.column(c) for c in ("_block", "order", "shard")], answers], ["_block", "order", "shard", "totals"])

    asked = dealt.select("doc_id", "text", "_block").groupBy("_block").applyInArrow(ask, "_block int, order int, shard int, grams binary, counts binary")
    totals = asked.groupBy("order", "shard").applyInArrow(answer, "_block int, order int, shard int, totals binary")
    kept = without(dealt, ["text", "_block"])
    schema = StructType([*kept.schema, StructField("n_words", LongType()), StructField("log_score", DoubleType())])

    def score(group: pa.Table, table: pa.Table) -> pa.Table:
        block, others = Block(group.column("text").combine_chunks()), []
        answers = sorted(zip(*(table.column(c).to_pylist() for c in ("order", "shard", "totals"))))
        for order, (found, docs) in enumerate(block.orders()):
            totals = np.frombuffer(b"".join(t for o, _, t in answers if o == order), np.int64)
            _, place = np.unique(found, return_inverse=True)
            own = place * np.int64(group.num_rows) + docs
            _, where, times = np.unique(own, return_inverse=True, return_counts=True)
            others.append(totals[place] - times[where])
        singles, pairs = others
        scores = np.log(np.maximum(singles, 0.5) / corpus)
        later = np.flatnonzero(block.inner) + 1
        scores[later] = np.where(pairs > 0, np.log(np.maximum(pairs, 1) / np.maximum(singles[later - 1], 1)), math.log(backoff) + scores[later])
        n = np.bincount(block.docs, minlength=group.num_rows)
        total = np.bincount(block.docs, scores, minlength=group.num_rows)
        mean = pa.array(total / np.maximum(n, 1), mask=n == 0)
        return pa.table([*[group.column(c) for c in schema.names[:-2]], pa.array(n), mean], schema.names)

    return dealt.groupBy("_block").cogroup(totals.groupBy("_block")).applyInArrow(score, schema)
