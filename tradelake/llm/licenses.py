"""Find licence notices and identifier tags in documents.

One Aho-Corasick automaton holds the words of all notice phrases and of the
identifier tag, and runs over the words of many documents at once.  What
follows a tag is read as a licence expression (``MIT OR (GPL-2.0-only WITH
Classpath-exception-2.0)``) by the shunting-yard method and evaluated.
"""

from __future__ import annotations

import functools
import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tradelake.llm.frames import add_columns, small_batches
from tradelake.llm.spans import PlainText, phrase, slices

# Phrases that name a licence, and its label.  Every place of these is counted.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# Phrases of notices that do not name the licence in those words.
NOTICES = {
    "permission is hereby granted free of charge to any person": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "isc license": "isc",
    "licensed under cc by": "cc",
    "creative commons attribution": "cc",
    "gnu gpl": "gpl",
    "all rights reserved": "proprietary",
}
TAG = "spdx license identifier"
# First part of a licence identifier, its label, and whether the licence is permissive.
FAMILIES = {
    "mit": ("mit", True), "apache": ("apache", True), "bsd": ("bsd", True), "isc": ("isc", True), "0bsd": ("bsd", True), "cc0": ("cc", True),
    "gpl": ("gpl", False), "lgpl": ("gpl", False), "agpl": ("gpl", False), "mpl": ("mpl", False), "cc": ("cc", False),
}
STRENGTH = {"with": 3, "and": 2, "or": 1}
TOKEN = re.compile(r"[\s:]*([()]|[A-Za-z0-9][A-Za-z0-9.+-]*)")


def postfix(text: str) -> list[str]:
    """The licence expression at the start of ``text`` in postfix order.

    Reading stops at the first token that cannot continue the expression.  An
    operator without a right side and an unclosed bracket are ignored.
    """
    out: list[str] = []
    waiting: list[str] = []
    operand_next, at = True, 0
    while match := TOKEN.match(text, at):
        token = match[1]
        kind = token.lower()
        if operand_next and kind == "(":
            waiting.append(kind)
        elif operand_next and kind not in STRENGTH and kind != ")":
            out.append(token)
            operand_next = False
        elif not operand_next and kind in STRENGTH:
            while waiting and waiting[-1] != "(" and STRENGTH[waiting[-1]] >= STRENGTH[kind]:
                out.append(waiting.pop())
            waiting.append(kind)
            operand_next = True
        elif not operand_next and kind == ")" and "(" in waiting:
            while (top := waiting.pop()) != "(":
                out.append(top)
        else:
            break
        at = match.end()
    if operand_next:  # the last operators have no right side
        while waiting and out and waiting[-1] != "(":
            waiting.pop()
            break
    return out + [x for x in reversed(waiting) if x != "("]


def evaluate(expression: list[str]) -> tuple[set[str], bool | None]:
    """Labels named by a postfix expression, and whether it can be met with permissive licences alone."""
    labels: set[str] = set()
    values: list[bool] = []
    for token in expression:
        if token in STRENGTH and len(values) > 1:
            right, left = values.pop(), values.pop()
            values.append(left if token == "with" else left and right if token == "and" else left or right)
        elif token not in STRENGTH:
            label, permissive = FAMILIES.get(token.lower().split("-")[0], (None, False))
            labels |= {label} - {None}
            values.append(permissive)
    return labels, values[-1] if values else None


@functools.cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for words, label in {**NAMES, **NOTICES, TAG: None}.items():
        plain = f" {phrase(words)} "
        found.add_word(plain, (len(plain), words.count(" ") + 1, words, label))
    found.make_automaton()
    return found


def _scan(batch: pa.RecordBatch) -> list[pa.Array]:
    n = batch.num_rows
    n_words, n_base = np.zeros(n, np.int64), np.zeros(n, np.int64)
    first, last = np.full(n, -1), np.full(n, -1)
    base: list[set] = [set() for _ in range(n)]
    more: list[set] = [set() for _ in range(n)]
    score, permissive = np.zeros(n), np.full(n, None, object)
    for piece in slices(batch.column("text")):
        plain = PlainText(piece)
        counts = np.bincount(plain.docs, minlength=len(piece.starts))
        n_words[piece.first : piece.first + len(counts)] = counts
        begins = np.cumsum(counts) - counts
        for end, (size, length, words, label) in _automaton().iter(plain.text):
            at = int(plain.word(end - size + 2))
            doc = int(plain.docs[at])
            if doc != plain.docs[at + length - 1]:
                continue  # runs over two documents
            row, place = piece.first + doc, at - int(begins[doc])
            if words == TAG:
                stop = int(piece.ends[doc])
                line = piece.data[int(plain.ends[at + length - 1]) : stop].tobytes().split(b"\n", 1)[0]
                labels, allowed = evaluate(postfix(line.decode("utf-8", "replace")))
                more[row] |= labels
                score[row] = 1.0
                permissive[row] = allowed if permissive[row] is None or allowed is None else permissive[row] and allowed
                continue
            if words in NAMES:
                n_base[row] += 1
                first[row] = place if first[row] < 0 else min(first[row], place)
                last[row] = max(last[row], place)
                base[row].add(label)
            more[row].add(label)
            score[row] = 1 - (1 - score[row]) / 2
    joined = lambda sets: pa.array([",".join(sorted(s)) for s in sets], pa.string())
    places = [pa.array(x, pa.int64(), mask=x < 0) for x in (first, last)]
    return [pa.array(n_words), pa.array(n_base), *places, joined(base), joined(more), pa.array(score), pa.array(permissive, pa.bool_())]


def scan_licenses(docs: DataFrame, drop_text: bool = False) -> DataFrame:
    """Add what ``text`` says about licences; null counts as empty.

    Words are runs of ASCII letters, digits and non-ASCII characters.  Added
    are n_words; n_base, first_word, last_word and base_labels for the phrases
    that name a licence (count, smallest and largest first word, labels);
    labels including those of notices and identifier tags; score, 1 with a tag
    and else nearer to 1 with every phrase; and permissive, whether all tagged
    expressions can be met with permissive licences (null without a tag).
    Label columns are comma-joined and empty without a finding.
    """
    fields = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, permissive boolean"
    return add_columns(small_batches(docs), fields, _scan, ["text"] * drop_text)
