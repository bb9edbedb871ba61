"""Archives come back as written; the top-k search equals a full sort."""

import base64
import hashlib

import numpy as np

from tradelake.llm import nearest, warc


def test_archives_round_trip(spark, scratch):
    """Made-up pages: repeated, empty, missing, with record ends inside, and longer than a segment."""
    pages = [(1, "http://a/é b", "x"), (2, None, "x"), (3, "u", None), (4, "u", ""), (5, "u", "WARC/1.1\r\n\r\nä\r\n\r\n" * 50), (6, "u", "ü" * 5000)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/w", segment_bytes=501)
    got = {x.record_id: x for x in warc.read_archives(spark, f"{scratch}/w").collect()}
    assert len(got) == len(pages) and all(x.complete for x in got.values())
    for page, _, html in pages:
        data, row = (html or "").encode(), got[f"urn:page:{page}"]
        assert (row.payload_bytes, row.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert row.payload == (None if row.type == "revisit" else data)
    assert {k: x.refers_to for k, x in got.items() if x.type == "revisit"} == {"urn:page:2": "urn:page:1", "urn:page:4": "urn:page:3"}


def test_long_pages_with_one_identifier_all_come_back(spark, scratch):
    pages = [(1, None, "a" * 3000), (1, None, "b" * 2500), (None, None, "c" * 2600), (None, None, "c" * 2600)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/w", segment_bytes=700)
    got = warc.read_archives(spark, f"{scratch}/w").collect()
    assert sorted(x.payload.decode() for x in got) == sorted(p[2] for p in pages) and all(x.complete for x in got)


def test_missing_segments_are_reported():
    parts = [{"record_id": "r", "segment": n, "type": "response", "refers_to": None, "uri": None, "digest": None, "total_length": t, "block": b"x"} for n, t in ((1, None), (3, 3))]
    assert warc.assemble(parts)["complete"] is False


def test_top_k_equals_a_full_sort(spark):
    r = np.random.default_rng(1)
    vectors = [(i, [float(x) for x in r.integers(-2, 3, 4) / 64]) for i in range(300)]
    odd = [(1000, None), (1001, [1.0, None, 0.0, 0.0]), (1002, [float("nan")] * 4), (1003, [float("inf")] * 4), (None, [1.0] * 4)]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    got = nearest.top_k(frame, frame.where("vec_id % 20 = 0"), k=7, query_rows=4, vector_rows=16).collect()
    ids, matrix = np.arange(300), np.floor(64 * np.array([v for _, v in vectors])).astype(int)
    want = set()
    for q in range(0, 300, 20):
        scores = matrix @ matrix[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:7]
        want |= {(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)}
    assert {tuple(x) for x in got} == want and len(got) == len(want)


def test_queries_are_not_copied_through_the_driver(spark):
    """The copies of the queries would outgrow it, however small the tables look."""
    frame = spark.createDataFrame([(i, [float(i % 7), 1.0]) for i in range(200)], "vec_id long, embedding array<float>")
    found = nearest.top_k(frame, frame.where("vec_id % 20 = 0"), k=3, query_rows=4, vector_rows=2)
    assert found.count() == 30
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_large_components_keep_their_exact_scores(spark):
    rows = [(i, [float(x)]) for i, x in enumerate((3, -2.0**20, 2.0**33, 200, -128))]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest.top_k(frame, frame, k=4, scale=1.0, vector_rows=1).collect()
    assert {(x.query_id, x.vec_id): x.score for x in got} == {(i, j): int(a * b) for i, (a,) in rows for j, (b,) in rows if i != j}
