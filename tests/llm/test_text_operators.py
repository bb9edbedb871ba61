"""Operators over text against brute-force versions, on small made-up rows with odd ones among them."""

import hashlib
import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from tradelake.llm import decontamination, language, licenses, mixture, near_duplicates, ngram_scores, repeats

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ODD = [(9000, None), (9001, ""), (9002, " \n\t"), (9003, "zz"), (9004, "é" * 700), (None, "no id")]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, None, None, None) for i, t in rows], SCHEMA)


def shuffled_texts(seed, count, letters="abcdefgh"):
    """Made-up texts of single letters, many of them near copies of earlier ones."""
    r, texts = random.Random(seed), []
    for _ in range(count):
        words = [r.choice(letters) for _ in range(r.randint(0, 40))] if not texts or r.random() < 0.3 else r.choice(texts).split()
        for _ in range(r.randint(0, 2)):
            if words:
                words[r.randrange(len(words))] = r.choice(letters + "xyz")
        texts.append(" ".join(words))
    return list(enumerate(texts))


def test_repeated_strings_are_removed_byte_by_byte(spark):
    r, least = random.Random(1), 40
    base = "".join(r.choice("abcé d") for _ in range(2000))
    rows = [(i, "".join(base[(a := r.randrange(1900)) : a + r.randint(5, 90)] + "xyz"[: r.randint(0, 3)] for _ in range(r.randint(0, 5)))) for i in range(80)]
    rows += [(900, "a" * 300), (901, rows[3][1]), (3, rows[3][1]), *ODD]
    data = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[k : k + least] for _, t in data for k in range(len(t) - least + 1))
    want = []
    for i, t in data:
        gone = bytearray(len(t))
        for k in range(len(t) - least + 1):
            if seen[t[k : k + least]] > 1:
                gone[k : k + least] = b"\1" * least
        kept = bytes(b for b, x in zip(t, gone) if not x)
        want.append((i, len(t), sum(gone), len(re.findall(rb"\x01+", gone)), hashlib.sha256(kept).hexdigest()))
    got = repeats.remove_repeats(frame(spark, rows), least).collect()
    assert Counter((x.doc_id, x.n_bytes, x.n_removed, x.n_spans, hashlib.sha256(x.kept).hexdigest()) for x in got) == Counter(want)


def test_pipeline_cuts_repeated_passages_of_51_words(spark):
    r = random.Random(8)
    passage, *own = (" ".join("".join(r.choices("abcdefgh", k=5)) for _ in range(n)) for n in (51, 90, 90))
    rows = [(i, f"{text} {passage} {i}") for i, text in enumerate(own)]
    got = corpus_pipeline.cut_repeated_passages(spark, frame(spark, rows), "").collect()
    assert sorted((x.doc_id, x.text) for x in got) == [(i, f"{text}{i}") for i, text in enumerate(own)]


def test_near_duplicate_classes_are_those_of_all_links(spark):
    rows = shuffled_texts(4, 150) + [x for x in ODD if x[0] is not None] + [(9010, "A b"), (9011, "a  B")]
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if root[a] > root[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b]
        if all(root[root[i]] == root[i] for i in root):
            break
    got = near_duplicates.near_duplicates(frame(spark, rows)).collect()
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in got} == {i: (len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize("size", [12 << 20, 500])
def test_corpus_scores_do_not_depend_on_blocks(spark, size):
    rows = shuffled_texts(2, 100) + ODD
    texts = [(t or "").lower().split() for _, t in rows]
    words, pairs = Counter(w for t in texts for w in t), Counter(p for t in texts for p in zip(t, t[1:]))
    want = []
    for text in texts:
        own_words, own_pairs, total = Counter(text), Counter(zip(text, text[1:])), 0.0
        for k, word in enumerate(text):
            alone = math.log(max(words[word] - own_words[word], 0.5) / sum(words.values()))
            before = text[k - 1] if k else None
            both = pairs[before, word] - own_pairs[before, word]
            total += math.log(both / max(words[before] - own_words[before], 1)) if both > 0 else alone + (math.log(0.4) if k else 0)
        want.append((len(text), round(total / len(text), 9) if text else None))
    got = ngram_scores.score_documents(frame(spark, rows), block_bytes=size, shard_bytes=size).collect()
    assert Counter((x.n_words, None if x.log_score is None else round(x.log_score, 9)) for x in got) == Counter(want)


def test_benchmark_items_are_found_despite_small_changes(spark):
    item = "the quick brown fox jumps over the lazy dog while seven wizards watch"
    rows = [(1, f"before. {item.upper()}! after"), (2, "x " + item.replace("brown", "brawn") + " y"), (3, item[:40]), *ODD]
    items = spark.createDataFrame([(5, item), (6, None), (7, "short")], "item_id long, text string")
    found = decontamination.find_leaks(frame(spark, rows), items).selectExpr("doc_id", "inline(leaks)").collect()
    assert sorted((x.doc_id, x.item_id, x.distance) for x in found) == [(1, 5, 0), (2, 5, 1)]


def test_licence_places_tags_and_expressions(spark):
    rows = [(1, "x MIT-License and the mit license"), (2, "SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND BSD-3-Clause\n"), (3, "mit"), (4, "license"), *ODD]
    got = {x.doc_id: x for x in licenses.scan_licenses(frame(spark, rows)).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].labels) == (2, 1, 5, "mit")
    assert (got[2].n_base, got[2].labels, got[2].permissive, got[2].score) == (0, "bsd,gpl,mit", True, 1.0)
    assert got[3].n_base == got[4].n_base == 0 and got[9000].n_words == 0


def test_mix_reaches_its_targets_and_repeats_itself(spark):
    r = random.Random(3)
    rows = [(i, "w " * r.randint(0, 400), None, r.choice(["a", "b", "b", "b", None]), 0) for i in range(200)] + [(1, "q", None, "a", 0)] * 2
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mixture.taken_words(docs).collect()
    assert len(got) == len(rows) and all(x.taken <= 2 * x.size for x in got)
    for source in ("a", "b", None):
        own = [x for x in got if x.source == source]
        assert sum(x.taken for x in own) == math.floor(own[0].target)
    assert Counter(got) == Counter(mixture.taken_words(docs.repartition(7)).collect())


def test_languages_are_told_apart(spark):
    texts = {"aa": "aba bab abba baba ", "bb": "xyx yxy xyyx yxyx "}
    rows = [(i, texts[x] * (1 + i % 5), x, None, 0) for i, x in enumerate(["aa", "bb"] * 20)]
    model = language.train(spark.createDataFrame(rows, SCHEMA))
    asked = [(1, "abab"), (2, "yxxy"), (3, "123"), *ODD]
    got = {x.doc_id: x.lang_pred for x in language.identify(frame(spark, asked), model).collect()}
    assert (got[1], got[2], got[3], got[9000], got[9001]) == ("aa", "bb", "und", "und", "und")


def test_near_duplicates_of_rows_that_repeat(spark):
    base = " ".join(f"w{i}" for i in range(100))
    rows = [(3, base)] * 4 + [(5, base + " more")] * 3 + [(7, base + " end")] + [(9, "another text")] * 2
    got = near_duplicates.near_duplicates(frame(spark, rows)).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(got) == [(3, 96, 3)] * 4 + [(5, 97, 3)] * 3 + [(7, 97, 3)] + [(9, 1, 9)] * 2
