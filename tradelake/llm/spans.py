"""Fingerprints of byte ranges and words, computed for a whole Arrow batch at once.

Texts come as Arrow string columns.  Their UTF-8 bytes lie in one buffer, so
words are found and hashed with numpy over many documents together and no text
is ever turned into Python strings.  ``slices`` cuts a batch into pieces of
whole documents, which keeps the working arrays small whatever the batch size.

A range's fingerprint is a polynomial in an odd base modulo 2**64 over random
values of its bytes, passed through a mixing function.  Equal bytes always get
equal fingerprints; different bytes of the same length get the same one with a
probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 17
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

# ASCII white space: space, and tab to carriage return.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


@dataclass
class Slice:
    """Some whole documents of a batch: rows ``first`` to ``first + len(starts) - 1``."""

    data: np.ndarray  # uint8, the documents' bytes one after another
    starts: np.ndarray  # int64, where each document begins in data
    ends: np.ndarray
    first: int


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """The bytes of a string column in pieces of about ``size``; null counts as empty.

    A document longer than ``size`` is a piece of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        low = offsets[row]
        yield Slice(data[low : offsets[stop]], offsets[row:stop] - low, offsets[row + 1 : stop + 1] - low, row)
        row = stop


def documents(texts: pa.Array) -> Iterator[Slice]:
    """Every document of a string column as a piece of its own, in order."""
    for piece in slices(texts):
        for row, (start, end) in enumerate(zip(piece.starts, piece.ends), piece.first):
            yield Slice(piece.data[start:end], np.zeros(1, np.int64), np.full(1, end - start), row)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; different values stay different."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Powers:
    """Powers of the base and its inverse, kept and extended between slices."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> Powers:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up), SLICE_BYTES + (1 << 16))
            self.up, self.down = (np.full(size, factor, np.uint64) for factor in (BASE, BASE_INVERSE))
            for powers in (self.up, self.down):
                powers[0] = 1
                np.multiply.accumulate(powers, out=powers)
        return self


class Fingerprints:
    """Fingerprints of any ranges of one slice."""

    def __init__(self, data: np.ndarray, powers: Powers) -> None:
        self.down = powers.upto(len(data) + 1).down
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * powers.up[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def windows(self, length: int) -> np.ndarray:
        """Fingerprints of all ranges of one length, by start."""
        n = len(self.sums) - length
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.sums[length:] - self.sums[:n]) * self.down[:n])


def words(piece: Slice, gaps: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document (within the slice) of every word; ``gaps`` marks the bytes between words."""
    inside = np.zeros(len(piece.data) + 2, bool)
    inside[1:-1] = ~gaps[piece.data]
    inside = inside.view(np.int8)
    starts = np.flatnonzero(inside[1:] > inside[:-1])
    ends = np.flatnonzero(inside[1:] < inside[:-1])
    # A word that runs over the border of two documents is a word in each.
    border = piece.starts[(piece.starts > 0) & (piece.starts < len(piece.data))]
    border = np.unique(border[(inside[border] == 1) & (inside[border + 1] == 1)])
    if len(border):
        starts, ends = np.sort(np.concatenate([starts, border])), np.sort(np.concatenate([ends, border]))
    return starts, ends, np.searchsorted(piece.ends, starts, "right")


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Fingerprints of every run of n consecutive words, by first word."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total = total * np.uint64(BASE) + hashes[k : k + count]
    return mix(total)


# ASCII bytes other than letters and digits.
MARKS = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


class PlainText:
    """The words of a slice in lower case, joined by single spaces, for phrase search.

    ``text`` has one character per byte and starts and ends with a space, so
    search phrases are encoded by ``phrase``.  ``at`` is where each word begins.
    """

    def __init__(self, piece: Slice, gaps: np.ndarray = MARKS) -> None:
        self.starts, self.ends, self.docs = words(piece, gaps)
        sizes = self.ends - self.starts
        self.at = 1 + np.cumsum(sizes + 1) - sizes - 1
        plain = np.full(int(sizes.sum()) + len(sizes) + 1, 0x20, np.uint8)
        inside = LOWER[piece.data[~gaps[piece.data]]]
        plain[1 + np.arange(len(inside)) + np.repeat(np.arange(len(sizes)), sizes)] = inside
        self.text = plain.tobytes().decode("latin-1")

    def word(self, position: int | np.ndarray) -> np.ndarray:
        """Number of the word that holds or precedes a position of ``text``."""
        return np.maximum(np.searchsorted(self.at, position, "right") - 1, 0)


def phrase(text: str) -> str:
    """A text as ``PlainText`` holds it, without the outer spaces."""
    data = np.frombuffer(text.encode(), np.uint8)
    return PlainText(Slice(data, np.zeros(1, np.int64), np.full(1, len(data)), 0)).text[1:-1]
