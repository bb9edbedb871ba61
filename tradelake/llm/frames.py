"""Helpers to run numpy code over DataFrames: added columns and counts merged as a tree."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradelake.session import stage, temporary_stages


BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1 << 21


def small_batches(frame: DataFrame) -> DataFrame:
    """``frame``, whose session now sends rows to Python in batches of about 2 MiB.

    By default a batch holds 10,000 rows, which for documents means tens of
    megabytes in both Spark and Python.  A limit that the session has stays.
    """
    conf = frame.sparkSession.conf
    if conf.get(BATCH_SETTING, None) is None:
        conf.set(BATCH_SETTING, str(BATCH_BYTES))
    return frame


def without(frame: DataFrame, names: Sequence[str]) -> DataFrame:
    """``frame`` without the columns of these names, whatever their case."""
    gone = {n.lower() for n in names}
    return frame.select(*[frame[c] for c in frame.columns if c.lower() not in gone])


def add_columns(frame: DataFrame, fields: str, compute: Callable[[pa.RecordBatch], Sequence[pa.Array]], drop: Sequence[str] = ()) -> DataFrame:
    """Add the columns of DDL ``fields``, computed per Arrow batch.

    Columns of the same names are replaced; columns in ``drop`` are given to
    ``compute`` but not returned.
    """
    added = StructType.fromDDL(fields)
    frame = without(frame, added.names)
    kept = [i for i, name in enumerate(frame.columns) if name not in drop]
    schema = StructType([frame.schema[i] for i in kept] + list(added))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*[batch.column(i) for i in kept], *compute(batch)], schema.names)

    return frame.mapInArrow(run, schema)


def merged_counts(parts: DataFrame, combine: Callable = np.add, dtype: type = np.int64, at_once: int = 8) -> dict[str | None, np.ndarray]:
    """Combine the arrays of ``parts`` (key string, counts binary) by key, by default to their sums.

    Tasks combine about ``at_once`` arrays each, level by level, so that the
    driver receives one array of a fixed length for each key, however many tasks
    made them.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str | None, np.ndarray] = {}
        for batch in batches:
            for key, data in zip(batch.column("key").to_pylist(), batch.column("counts")):
                values = np.frombuffer(data.as_buffer(), dtype)
                total[key] = combine(total[key], values) if key in total else values.copy()
        columns = [pa.array(list(total), pa.string()), pa.array([v.tobytes() for v in total.values()], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["key", "counts"])

    with temporary_stages():
        parts = stage(parts, "counts")
        most = parts.groupBy("key").count().agg(F.max("count")).first()[0] or 0
        while most > 1:
            # Every task returns one array for each key, so there are as many as tasks at most.
            most = -(-most // at_once)
            parts = stage(parts.repartition(most).mapInArrow(join, "key string, counts binary"), "counts")
        return {row["key"]: np.frombuffer(row["counts"], dtype) for row in parts.collect()}


MEMBER_BITS = 1 << 23


def members(keys: DataFrame, column: str, size: int = MEMBER_BITS) -> np.ndarray:
    """A table of ``size`` bits that marks the values of a long column.

    ``is_member`` is true for every marked value and, the fuller the table, for
    some others, so it only ever serves to leave out rows before a join.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(size, bool)
        for batch in batches:
            bits[batch.column(0).to_numpy() % size] = True
        yield pa.RecordBatch.from_arrays([pa.array([""]), pa.array([np.packbits(bits).tobytes()], pa.binary())], ["key", "counts"])

    marks = keys.select(column).mapInArrow(mark, "key string, counts binary")
    return merged_counts(marks, np.bitwise_or, np.uint8).get("", np.zeros(size // 8, np.uint8))


def is_member(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    place = values % (8 * len(bits))
    return (bits[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1).astype(bool)


def split_members(frame: DataFrame, column: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``column`` may be among ``keys``, and the rest, whose certainly is not.

    Only the first part has to be moved for a join with ``keys``.
    """
    shared = frame.sparkSession.sparkContext.broadcast(members(keys, column))

    def part(wanted: bool) -> DataFrame:
        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(is_member(shared.value, batch.column(batch.schema.names.index(column)).to_numpy()) == wanted))

        return frame.mapInArrow(choose, frame.schema)

    return part(True), part(False)
