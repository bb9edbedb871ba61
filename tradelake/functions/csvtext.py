"""Comma-separated line handling inside Spark expressions.

Fields are separated by commas; a field in double quotes may hold commas, and a
doubled quote inside quotes is one quote character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# A quoted field, or one of its pieces: a doubled quote ends one piece and
# begins the next, which leaves the same separators.
QUOTED_FIELD = r'"[^"]*"'

# Reader options shared by every CSV read of raw export data: quotes are
# escaped by doubling, outer spaces are kept, NaN is a number, an empty field
# is a missing value while a quoted empty field ("") is empty text.  The null
# marker is a NUL character, which never occurs in text, so only truly empty
# fields read as null.
CSV_OPTIONS = {
    "nullValue": "\u0000",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nanValue": "NaN",
    "mode": "PERMISSIVE",
}


def quoted_free(line: Column | str) -> Column:
    """The line with every quoted field collapsed to nothing, leaving only separators."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, QUOTED_FIELD, "")


def field_count(line: Column | str) -> Column:
    """Number of fields in a comma-separated line; null for an empty line."""
    c = F.col(line) if isinstance(line, str) else line
    return F.when(c != "", F.size(F.split(quoted_free(c), ",", -1)))


def parse_csv_line(line: Column | str, schema: StructType) -> Column:
    """Parse one line by position into ``schema``.

    Extra fields are dropped, missing or empty fields are null, and a value that
    is invalid for its type is null while the rest of the line is kept.
    """
    c = F.col(line) if isinstance(line, str) else line
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    return F.from_csv(c, F.lit(ddl), CSV_OPTIONS)
