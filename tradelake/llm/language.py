"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased and cut into all runs of one to three characters, which
are hashed into a fixed number of cells.  Training counts the cells per
language over all given documents; the model is one matrix of log
probabilities, whose size depends only on the number of cells and languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.frames import add_columns, merged_counts, small_batches
from tradelake.llm.spans import slices

CELLS = 1 << 16
LONGEST = 3
UNKNOWN = "und"
LETTER = r"\p{L}"
LOWER = np.array([ord(c) if len(c := chr(i).lower()) == 1 else i for i in range(0x600)], np.uint32)


@dataclass
class LanguageModel:
    """Log probabilities of every cell (row) under every language (column), and of the languages."""

    languages: list[str]
    cells: np.ndarray
    prior: np.ndarray


def gram_cells(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For pieces of a batch: first row, each document's first character and end, and n-gram cells by [order, character]."""
    for piece in slices(texts):
        chars = np.frombuffer(piece.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        before = np.concatenate([[0], np.cumsum((piece.data & 0xC0) != 0x80)])
        small = chars < len(LOWER)
        chars = np.where(small, LOWER[np.where(small, chars, 0)], chars)
        grams, total = np.zeros((LONGEST, len(chars)), np.uint32), np.zeros(len(chars), np.uint32)
        for n in range(LONGEST):
            total = total[: len(chars) - n] * np.uint32(0x01000193) + (chars[n:] + np.uint32(1)) * np.uint32(0x9E3779B1)
            grams[n, : len(total)] = (total ^ (total >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(16)
        yield piece.first, before[piece.starts], before[piece.ends], grams


def train(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows of ``labelled`` (text, lang); rows without text or lang teach nothing."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column("lang").to_pylist(), object)
            for first, begins, ends, grams in gram_cells(batch.column("text")):
                for name, begin, end in zip(names[first:], begins, ends):
                    own = counts.setdefault(name, np.zeros(CELLS + 1, np.int64))
                    own[CELLS] += 1  # documents
                    for n in range(min(LONGEST, end - begin)):
                        own[:CELLS] += np.bincount(grams[n, begin : end - n], minlength=CELLS)
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array([c.tobytes() for c in counts.values()], pa.binary())], ["key", "counts"])

    known = small_batches(labelled).select("lang", "text").where("lang is not null and text is not null")
    found = merged_counts(known.mapInArrow(count, "key string, counts binary"))
    languages = sorted(found)
    counts = np.array([found[x] for x in languages], float).reshape(len(languages), CELLS + 1).T
    cells = np.log((counts[:CELLS] + 0.5) / (counts[:CELLS].sum(0) + 0.5 * CELLS))
    return LanguageModel(languages, cells.astype(np.float32), np.log(counts[CELLS] / max(counts[CELLS].sum(), 1)))


def identify(docs: DataFrame, model: LanguageModel, drop_text: bool = False) -> DataFrame:
    """Add lang_pred and score, the probability of that language among the learned ones.

    Null texts, texts without a letter, and any text under a model that has
    learned nothing, get ``und`` with score 0.  Equal scores go to the language
    first in alphabetical order.  Existing columns of these names are replaced.
    """
    shared = small_batches(docs).sparkSession.sparkContext.broadcast(model)

    def predict(batch: pa.RecordBatch) -> list[pa.Array]:
        model = shared.value
        names, scores = np.full(batch.num_rows, UNKNOWN, object), np.zeros(batch.num_rows)
        lettered = batch.column("_lettered").to_numpy(zero_copy_only=False).astype(bool)
        for first, begins, ends, grams in gram_cells(batch.column("text")) if model.languages else ():
            total = np.tile(model.prior, (len(begins), 1))
            for n in range(LONGEST):
                # Runs across two documents are left out: each document ends n characters early.
                stops = np.maximum(begins, ends - n)
                some = np.flatnonzero(stops > begins)
                if len(some):
                    edges = np.stack([begins[some], stops[some]], 1).ravel()
                    padded = np.vstack([model.cells[grams[n]], np.zeros((1, len(model.languages)), np.float32)])
                    total[some] += np.add.reduceat(padded, edges, axis=0, dtype=np.float64)[::2]
            best = total.argmax(1)
            rows = slice(first, first + len(begins))
            names[rows] = np.array(model.languages, object)[best]
            scores[rows] = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
        return [pa.array(np.where(lettered, names, UNKNOWN), pa.string()), pa.array(np.where(lettered, scores, 0.0))]

    lettered = docs.withColumn("_lettered", F.coalesce(F.col("text").rlike(LETTER), F.lit(False)))
    return add_columns(lettered, "lang_pred string, score double", predict, ["_lettered", *["text"] * drop_text])
