"""Find benchmark items in documents, small changes included.

An item of m characters may be changed by e = m * error_rate edits.  Cut into
e + 1 pieces, at least one piece is left unchanged by that many edits, so exact
hits of the pieces (one Aho-Corasick automaton for all items) give every place
worth checking.  There the distance between item and text is computed by the
bit-parallel method of Myers, one machine operation on long integers for each
character of the text.

Short items occur by chance as soon as edits are allowed, or within longer words.
They are searched as exact runs of whole words, and their hits are marked.

Both sides are compared as lower-case words joined by single spaces, so case,
punctuation and line breaks do not count as edits.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.frames import add_columns, small_batches
from tradelake.llm.spans import PlainText, phrase, slices

LEAKS = "leaks array<struct<item_id: long, distance: int, first_word: int, last_word: int, short: boolean>>"


def closest(item: str, text: str) -> tuple[int, int]:
    """The least edit distance between ``item`` and any part of ``text``, and where the first such part ends."""
    size = len(item)
    full, top = (1 << size) - 1, 1 << (size - 1)
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    plus, minus, distance = full, 0, size
    best = size, 0
    for at, c in enumerate(text, 1):
        equal = masks.get(c, 0)
        across = (((equal & plus) + plus) ^ plus) | equal | minus
        up, down = minus | (full & ~(across | plus)), plus & across
        distance += bool(up & top) - bool(down & top)
        if distance < best[0]:
            best = distance, at
        up, down = up << 1 & full, down << 1 & full
        vertical = equal | minus
        plus, minus = down | (full & ~(vertical | up)), up & vertical
    return best


class Items:
    """Some benchmark items with the automaton of their pieces."""

    def __init__(self, rows: list[tuple[int, str]], error_rate: float, least: int) -> None:
        self.ids = [i for i, _ in rows]
        self.texts = [t for _, t in rows]
        self.short = [len(t) < least for t in self.texts]
        self.budgets = [0 if short else int(len(t) * error_rate) for t, short in zip(self.texts, self.short)]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, (text, budget) in enumerate(zip(self.texts, self.budgets)):
            if self.short[n]:
                pieces.setdefault(f" {text} ", []).append((n, -1))
                continue
            cuts = [len(text) * k // (budget + 1) for k in range(budget + 2)]
            for begin, end in zip(cuts, cuts[1:]):
                pieces.setdefault(text[begin:end], []).append((n, begin))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def search(self, plain: PlainText, doc_ends: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Every document and item that match: document, item, distance, first and last word within the slice."""
        hits: dict[tuple[int, int], list[int]] = {}
        for end, (size, places) in self.automaton.iter(plain.text):
            doc = int(np.searchsorted(doc_ends, end - size + 1, "right"))
            for item, begin in places:
                hits.setdefault((doc, item), []).append(end - size + 1 - begin)
        for (doc, item), starts in hits.items():
            text, budget = self.texts[item], self.budgets[item]
            low, high = int(doc_ends[doc - 1]) if doc else 0, int(doc_ends[doc])
            found = None
            starts = sorted(set(starts))
            while starts and (found is None or found[0]):
                # Places whose surroundings overlap are checked together.
                size = next((i for i in range(1, len(starts)) if starts[i] - starts[i - 1] > 2 * budget + len(text)), len(starts))
                begin = max(low, starts[0] - budget)
                part = plain.text[begin : min(high, starts[size - 1] + len(text) + budget)]
                exact = part.find(text)
                distance, end = (0, exact + len(text)) if exact >= 0 else closest(text, part)
                if distance <= budget and (found is None or distance < found[0]):
                    found = distance, begin + end
                starts = starts[size:]
            if found:
                first, last = plain.word(np.array([max(low + 1, found[1] - len(text)), found[1] - 1]))
                yield doc, item, found[0], int(first), int(last)


def item_blocks(items: DataFrame, size: int) -> Iterator[list[tuple[int, str]]]:
    """The items as plain texts, in blocks of about ``size`` characters that are read one after another."""
    block, total = [], 0
    for row in items.select(F.col("item_id").cast("long"), "text").where("text is not null").toLocalIterator():
        text = phrase(row[1])
        if not text:
            continue
        block.append((row[0], text))
        total += len(text)
        if total >= size:
            yield block
            block, total = [], 0
    if block:
        yield block


def find_leaks(docs: DataFrame, items: DataFrame, error_rate: float = 0.05, least: int = 32, block_chars: int = 1 << 20) -> DataFrame:
    """Add ``leaks``: the benchmark items that each document contains, with distance and word range.

    ``items`` holds item_id and text.  An item is found where its distance to
    some part of the document is at most ``error_rate`` times its length; the
    closest place is given.  Items of fewer than ``least`` characters are found
    where their words stand unchanged, which may be chance; ``short`` marks
    them.  Items without words, and documents without text, have no leaks.  Items are
    broadcast in blocks of ``block_chars`` characters, each of which goes
    through all documents.
    """
    context = small_batches(docs).sparkSession.sparkContext
    struct = pa.struct([("item_id", pa.int64()), ("distance", pa.int32()), ("first_word", pa.int32()), ("last_word", pa.int32()), ("short", pa.bool_())])

    def search(shared):
        def run(batch: pa.RecordBatch) -> list[pa.Array]:
            items = Items(*shared.value) if not hasattr(shared, "items") else shared.items
            shared.items = items
            leaks: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for piece in slices(batch.column("text")):
                plain = PlainText(piece)
                counts = np.bincount(plain.docs, minlength=len(piece.starts))
                begins = np.cumsum(counts) - counts
                ends = np.append(plain.at, len(plain.text))[begins + counts] - 1
                for doc, item, distance, first, last in items.search(plain, ends):
                    place = {"first_word": first - begins[doc], "last_word": last - begins[doc]}
                    leaks[piece.first + doc].append({"item_id": items.ids[item], "distance": distance, **place, "short": items.short[item]})
            return [pa.array(leaks, pa.list_(struct))]

        return run

    found = docs.withColumn("leaks", F.lit(None).cast(LEAKS.split(" ", 1)[1]))
    for number, block in enumerate(item_blocks(items, block_chars)):
        more = add_columns(found.withColumnRenamed("leaks", "_before"), LEAKS, search(context.broadcast((block, error_rate, least))))
        found = more.withColumn("leaks", F.concat(F.coalesce("_before", F.array().cast(LEAKS.split(" ", 1)[1])), "leaks")).drop("_before")
    return found.withColumn("leaks", F.coalesce("leaks", F.array().cast(LEAKS.split(" ", 1)[1])))
