"""Whitened vectors against numpy's covariance of the same integers."""

import numpy as np

from tradelake.llm.whitening import whiten

SCHEMA = "vec_id long, n string, embedding array<double>"


def test_components_equal_those_of_a_plain_covariance(spark):
    random = np.random.default_rng(5)
    mixed = random.normal(size=(300, 6)) @ random.normal(size=(6, 6)) + 40
    vectors = [*mixed.tolist(), *mixed[:50].tolist()]
    odd = [None, [], [1.0] * 5, [None] * 6, [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    rows = [(i, "replaced", v) for i, v in enumerate(vectors + odd)]
    found = whiten(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert len(found) == 4 * len(vectors)

    x = np.floor(256 * np.array(vectors)).astype(int)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(0)
    values, parts = np.linalg.eigh(np.cov(fit.T, bias=True))
    scores = (x - total / n) @ parts[:, ::-1] / np.sqrt(values[::-1])
    sign = {}
    for row in found:
        i, k = row["vec_id"], row["component"] - 1
        sign.setdefault(k, np.sign(row["whitened"] * scores[i, k]))
        assert row["n"] == n and row["deviation"] == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], total))
        assert abs(row["whitened"] * sign[k] - scores[i, k]) < 1e-9
        assert abs(row["explained"] - values[::-1][k] / values.sum()) < 1e-12 and row["identity_error"] < 1e-9


def test_values_beyond_64_bits_stay_exact(spark):
    rows = [(i, None, [x * 2.0**45, 1.0]) for i, x in enumerate((1, -1, 3, 3))]
    found = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["vec_id"]: round(abs(r["whitened"]), 9) for r in found} == {0: 0.0, 1: 1.224744871, 2: 1.224744871, 3: 1.224744871}
    assert all(r["component"] == 1 and r["n"] == 3 for r in found)
    assert [r["deviation"] for r in found if r["vec_id"] == 0] == [0] and [r["deviation"] for r in found if r["vec_id"] == 2] == [None]


def test_equal_vectors_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a", [1.0, 2.0])] * 3, SCHEMA)
    assert whiten(docs).count() == 0
    assert whiten(docs.limit(0)).columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
