"""The manifest against a hash tree computed level by level over plain lists."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tradelake.llm import manifest


def h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[str], list[list[int]]]:
    """Root of a list of nodes, and each node's siblings joined from the leaf up."""
    siblings, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = nodes[place // 16 * 16 : place // 16 * 16 + 16]
            siblings[i] += "".join(run[: place % 16] + run[place % 16 + 1 :])
            at[i] = place // 16
        nodes = [h("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], siblings


def field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


@pytest.mark.parametrize("sizes", [[1], [4097, 1, 17, 16, 300], [1] * 18])
def test_proofs_equal_those_of_a_plain_tree(spark, sizes):
    rows = [(f"s{n:02}é" if n else None, i * 3, None if i % 7 == 0 else f"text {i}") for n, size in enumerate(sizes) for i in range(size)]
    docs = spark.createDataFrame(rows, "source string, doc_id long, text string").repartition(5)
    docs = docs.withColumn("leaf", manifest.digest("doc_id", "source", "text"))
    docs = docs.withColumn("claim", F.when(F.col("doc_id") % 5 == 0, F.sha2("text", 256)).otherwise(F.col("leaf")))
    found = {(r["source"], r["doc_id"]): r for r in manifest.prove(docs, "source", ["doc_id"]).collect()}
    assert len(found) == len(rows)

    names = sorted({r[0] for r in rows}, key=lambda s: (s is not None, s or ""))
    trees = [tree([h(field(i) + field(s) + field(t)) for s, i, t in rows if s == name]) for name in names]
    root, upper = tree([subroot for subroot, _ in trees])
    for name, (subroot, siblings), above in zip(names, trees, upper):
        for i, own in enumerate(siblings):
            row = found[name, i * 3]
            assert (row["subroot"], row["root"], row["proof_sha256"]) == (subroot, root, h(own + above))
            assert row["verified"] == (i * 3 % 5 != 0) == (row["folded_root"] == root)


def test_repeated_rows_and_an_empty_table(spark):
    docs = spark.createDataFrame([(None, None, "x", "kept", 1)] * 20, "source string, doc_id long, text string, tree string, root int")
    docs = docs.withColumn("leaf", manifest.digest("text")).withColumn("claim", F.lit(None).cast("string"))
    rows = manifest.prove(docs, "source", ["doc_id"]).collect()
    assert len(rows) == 20 and len({r["proof_sha256"] for r in rows}) == 2
    assert all(r["tree"] == "kept" and r["verified"] is False and r["folded_root"] is None for r in rows)
    assert manifest.prove(docs.limit(0), "source", ["doc_id"]).count() == 0
