"""Read raw files whose columns differ from file to file.

Reporters reorder columns or add their own.  A field belongs to the column that
its own file's header names at that place.  Files with the same header are read
together by Spark's CSV reader, and the layouts are joined by column name.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tradelake.schema import BATCH_DATE, LINEAGE_COLUMNS, RAW_SCHEMA
from tradelake.sources.files import csv_scan

FILE = "source_file"
HEADERS_AT_ONCE = 16


def first_lines(spark: SparkSession, files: Sequence[str]) -> list[tuple[str, str]]:
    """Path and first line of each of ``files``; empty files are left out."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)

    def first_line(name: str) -> str | None:
        file = jvm.org.apache.hadoop.fs.Path(name)
        stream, codec = file.getFileSystem(conf).open(file), codecs.getCodec(file)
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8"))
        try:
            return reader.readLine()
        finally:
            reader.close()

    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        return [(file, line) for file, line in zip(files, pool.map(first_line, files)) if line is not None]


def file_headers(spark: SparkSession, path: str, glob: str = "*") -> list[tuple[str, str]]:
    """Path and first line of every file in ``path`` (or of the file itself) whose name fits ``glob``; empty files are left out."""
    listing = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path")  # names only, no contents
    return first_lines(spark, [row["path"] for row in listing.collect()])


def column_names(headers: Sequence[Sequence[str]], known: Sequence[str]) -> dict[str, str]:
    """The column that each header name fills.

    Names are compared exactly, while a table cannot hold two that differ only
    by case; the later one gets a number, as does one that lineage columns need.
    """
    names, taken = {c: c for c in known}, {c.lower() for c in (*known, *LINEAGE_COLUMNS, BATCH_DATE)}
    for name in sorted({n for header in headers for n in header} - set(known)):
        column, number = name, 2
        while column.lower() in taken:
            column, number = f"{name}_{number}", number + 1
        names[name] = column
        taken.add(column.lower())
    return names


def scan_by_header(spark: SparkSession, path: str, schema: StructType = RAW_SCHEMA, glob: str = "*") -> DataFrame:
    """Rows of all files in ``path`` with every column that any of them has, and ``source_file``, the file's name.

    Columns of ``schema`` come first and have its types; all others are text and
    stand in the order of their names.  A column that a file lacks is null in its
    rows, as are missing fields; fields beyond the header are dropped, and so is
    a column whose name the header repeats.  All else is read as by ``csv_scan``.
    """
    layouts: dict[str, list[str]] = {}
    for file, header in file_headers(spark, path, glob):
        layouts.setdefault(header, []).append(file)
    parsed = {header: next(csv.reader([header]), []) for header in layouts}
    names = column_names(list(parsed.values()), schema.names)
    types = {f.name: f.dataType for f in schema}
    columns = [*schema.names, *[c for n, c in names.items() if n not in types]]
    found = []
    for header, files in layouts.items():
        fields, used = [], set()
        for place, name in enumerate(parsed[header]):
            field = f"_repeated_{place}" if name in used else names[name]
            fields.append(StructField(field, types.get(field, StringType())))
            used.add(name)
        rows = csv_scan(spark, files, StructType(fields))
        own = {f.name for f in fields}
        missing = {c: F.lit(None).cast(types.get(c, StringType())) for c in columns if c not in own}
        found.append(rows.select(*[F.col(f"`{c}`") if c in own else missing[c].alias(c) for c in columns], F.col("_metadata.file_name").alias(FILE)))
    if not found:
        return spark.createDataFrame([], StructType([*schema, StructField(FILE, StringType())]))
    return reduce(DataFrame.union, found)
