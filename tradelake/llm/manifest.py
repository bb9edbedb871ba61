"""A Merkle manifest of a dataset: one digest for all rows, and for every row a proof that it belongs.

Each row is a leaf.  The leaves of a tree (one for each source, say) stand in
order, every 16 neighbours are hashed into their parent, and so on until one
node remains; the roots of all trees are joined in the same way.

Trees grow by appending.  A node that joins a tree starts with an empty witness,
the siblings on its way to the root.  When a run of siblings is complete, each
of them hands the others' digests to all leaves below it.  Blocks of 4096
leaves are aligned with the runs, so different tasks grow different blocks, and
the root of each block is then appended to the tree above like any other node.
No task holds more than a block, however large a tree is.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tradelake.llm.frames import without
from tradelake.session import stage

FANOUT = 16
BLOCK = FANOUT**3
WITNESS = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
WITNESS_TYPE = "array<struct<left: string, right: string>>"
ADDED = "subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def digest(*columns: Column | str) -> Column:
    """SHA-256 over columns of a row: null as ``-``, any other value as its UTF-8 length, a colon and its text."""
    parts = []
    for column in columns:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


class Tree:
    """A hash tree that grows by appended nodes; ``witnesses`` holds what is known of each node's siblings."""

    def __init__(self) -> None:
        self.witnesses: list[list[tuple[str, str]]] = []
        # Per level the nodes that wait for siblings: digest, and first and last + 1 of the appended nodes below.
        self.open: list[list[tuple[str, int, int]]] = [[]]

    def append(self, node: str) -> None:
        self.witnesses.append([])
        self._add(0, (node, len(self.witnesses) - 1, len(self.witnesses)))

    def _add(self, level: int, node: tuple[str, int, int]) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append(node)
        if len(self.open[level]) == FANOUT:
            self._complete(level)

    def _complete(self, level: int) -> None:
        siblings, self.open[level] = self.open[level], []
        text = "".join(node for node, _, _ in siblings)
        for at, (node, first, stop) in enumerate(siblings):
            step = text[: at * len(node)], text[(at + 1) * len(node) :]
            for witness in self.witnesses[first:stop]:
                witness.append(step)
        self._add(level + 1, (_hash(text), siblings[0][1], siblings[-1][2]))

    def finish(self, whole: bool) -> str:
        """Complete the open runs and return the root: of the ``whole`` tree, or of a block that others precede."""
        level = 0
        while any(self.open[level + 1 :]) or len(self.open[level]) > 1 or (not whole and FANOUT**level < BLOCK):
            if self.open[level]:
                self._complete(level)
            level += 1
        return self.open[level][0][0]


def fold(node: str, witness: Sequence[tuple[str, str]]) -> str:
    """The root that a node and its siblings lead to."""
    for left, right in witness:
        node = _hash(left + node + right)
    return node


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``place``, each row's position within its ``tree`` by ``order``, and its ``block``; rows are counted where they lie."""
    spread = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    # The number holds the partition in its upper and the position in the partition in its lower bits.
    spread = stage(spread.withColumn("_at", F.monotonically_increasing_id()), "manifest-order").withColumn("_part", F.shiftright("_at", 33))
    parts = spread.groupBy("tree", "_part").agg(F.min("_at").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("tree").orderBy("_part")) - F.col("n")
    shifts = parts.select("tree", "_part", (before - F.col("first")).alias("_shift"))
    place = (F.col("_at") + F.col("_shift")).alias("place")
    return spread.join(shifts, ["tree", "_part"]).select(*rows.columns, place).withColumn("block", F.floor(F.col("place") / BLOCK))


def _block_roots(nodes: DataFrame) -> DataFrame:
    def grow(key: tuple, rows: pa.Table) -> pa.Table:
        tree = Tree()
        for node in rows.sort_by("place").column("node").to_pylist():
            tree.append(node)
        name, block = (k.as_py() for k in key)
        root = tree.finish(whole=block == 0)
        return pa.table([[name], pa.array([block]), [root]], ["tree", "place", "node"])

    roots = nodes.select("tree", "block", "place", "node").groupBy("tree", "block").applyInArrow(grow, "tree string, place long, node string")
    return stage(roots.withColumn("block", F.floor(F.col("place") / BLOCK)), "manifest-roots")


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, the roots of their blocks, the roots of those, until one is left of each tree."""
    levels = [nodes]
    while not levels[-1].where("place > 0").isEmpty():
        levels.append(_block_roots(levels[-1]))
    return levels


def _with_witness(nodes: DataFrame, above: DataFrame, compute, schema: StructType) -> DataFrame:
    """Grow each block once more, now that the witness of its root is known, and compute rows from nodes and witnesses."""

    def grow(rows: pa.Table, upper: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        tree = Tree()
        for node in rows.column("node").to_pylist():
            tree.append(node)
        tree.finish(whole=upper.column("place")[0].as_py() == 0)
        rest = [(step["left"], step["right"]) for step in upper.column("witness")[0].as_py()]
        return compute(rows, [own + rest for own in tree.witnesses], upper)

    return nodes.groupBy("tree", "block").cogroup(above.groupBy("tree", "place")).applyInArrow(grow, schema)


def _lower(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Carry the witnesses of the trees' last nodes down to the roots of the first blocks."""

    def extend(rows: pa.Table, witnesses: list, upper: pa.Table) -> pa.Table:
        steps = pa.array([[{"left": a, "right": b} for a, b in w] for w in witnesses], WITNESS)
        same = pa.array([upper.column("subroot")[0].as_py()] * len(rows), pa.string())
        return pa.table([rows.column("tree"), rows.column("place"), same, steps], ["tree", "place", "subroot", "witness"])

    schema = StructType.fromDDL(f"tree string, place long, subroot string, witness {WITNESS_TYPE}")
    for nodes in reversed(levels[1:-1]):
        above = stage(_with_witness(nodes, above, extend, schema), "manifest-witnesses")
    return above


def prove(rows: DataFrame, tree: str, order: Sequence[str], leaf: str = "leaf", claim: str = "claim") -> DataFrame:
    """Hash all ``leaf`` digests into one root and check each row's ``claim`` against it.

    Leaves of equal ``tree`` (text or null) stand by ``order``, nulls first,
    ties by digest.  Trees stand by name in byte order, null first.  Adds
    subroot, the root of the row's tree; root, that of all trees; proof_sha256,
    the hash of the row's witness (all siblings from the leaf up, left to
    right); folded_root, what the claim and the witness lead to; and verified,
    whether that is the root.  Drops ``claim``.  A null claim is never verified;
    leaves must not be null.  Existing columns of the added names are replaced.
    """
    rows = without(rows, StructType.fromDDL(ADDED).names)
    own = [c for c in rows.columns if c != claim]
    name = F.coalesce(F.concat(F.lit("="), rows[tree]), F.lit("-"))  # "-" sorts before "="
    keys = [f"_{i}" for i in range(len(order))]
    held = rows.select(name.alias("tree"), F.col(leaf).alias("node"), F.col(claim).alias("claim"), F.struct(*own).alias("own"), *[F.col(c).alias(k) for c, k in zip(order, keys)])
    leaves = stage(numbered(stage(held, "manifest-leaves"), *keys, "node").drop(*keys), "manifest-leaves")
    levels = _levels(leaves)

    # The roots of all trees are appended to one more tree, in the order of the names.
    subroots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node")
    subroots = stage(numbered(subroots, "name"), "manifest-subroots")
    upper = _levels(subroots)
    top = upper[-1].first()
    root = top["node"] if top else None
    above = upper[-1].select("tree", "place", F.lit(None).cast("string").alias("subroot"), F.array().cast(WITNESS_TYPE).alias("witness"))

    def name_trees(rows: pa.Table, witnesses: list, _: pa.Table) -> pa.Table:
        steps = pa.array([[{"left": a, "right": b} for a, b in w] for w in witnesses], WITNESS)
        return pa.table([rows.column("name"), pa.array([0] * len(rows)), rows.column("node"), steps], ["tree", "place", "subroot", "witness"])

    schema = StructType.fromDDL(f"tree string, place long, subroot string, witness {WITNESS_TYPE}")
    above = stage(_with_witness(subroots, _lower(upper, above), name_trees, schema), "manifest-witnesses")

    def check(rows: pa.Table, witnesses: list, upper: pa.Table) -> pa.Table:
        proofs, folded = [], []
        for node, witness in zip(rows.column("claim").to_pylist(), witnesses):
            proofs.append(_hash("".join(left + right for left, right in witness)))
            folded.append(None if node is None else fold(node, witness))
        subroot = upper.column("subroot")[0].as_py()
        columns = [[subroot] * len(rows), [root] * len(rows), proofs, folded]
        return pa.table([rows.column("own"), *[pa.array(c, pa.string()) for c in columns], pa.array([f == root for f in folded])], ["own", *ADDED_NAMES])

    schema = StructType([StructField("own", leaves.schema["own"].dataType), *StructType.fromDDL(ADDED)])
    return _with_witness(leaves, _lower(levels, above), check, schema).select("own.*", *ADDED_NAMES)


ADDED_NAMES = [field.split()[0] for field in ADDED.split(", ")]
