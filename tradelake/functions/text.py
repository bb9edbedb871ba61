"""Text normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(col: Column | str) -> Column:
    """Strip U+0020 spaces at both ends; tabs, no-break spaces and case stay."""
    return F.trim(F.col(col) if isinstance(col, str) else col)


def title_case(col: Column | str) -> Column:
    """Strip spaces, lower-case, then capitalise the first letter after each space.

    Only a space starts a word, so ``PORT-VESSALY`` becomes ``Port-vessaly`` and
    ``USA`` becomes ``Usa``.  Space-only text becomes the empty string.
    """
    # Before and after: letters for which initcap does not use the simple case mappings.
    lowered = F.translate(trim_spaces(col), "\u0130\u03a3", "i\u03c3")
    return F.translate(F.initcap(lowered), "\u01c5\u01c8\u01cb\u01f2", "\u01c4\u01c7\u01ca\u01f1")
