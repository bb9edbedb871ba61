"""Daily drop file names: ``<prefix>_dd_MM_yyyy.csv``, named for the day they cover."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORMAT = "dd_MM_yyyy"


def drop_name_pattern(prefix: str) -> str:
    """Regular expression of a daily drop name; group 1 is the date text."""
    return "^" + re.escape(prefix) + r"_([0-9]{2}_[0-9]{2}_[0-9]{4})\.csv$"


def drop_name_glob(prefix: str) -> str:
    """File-name glob of a daily drop, for source path filters."""
    return f"{prefix}_[0-9][0-9]_[0-9][0-9]_[0-9][0-9][0-9][0-9].csv"


def drop_file_name(batch_date: dt.date, prefix: str) -> str:
    """The file name of the drop covering ``batch_date``."""
    return f"{prefix}_{batch_date:%d_%m_%Y}.csv"


def drop_date_from_name(name: Column | str, prefix: str) -> Column:
    """The date a daily drop name gives, or null for any other name or an impossible date."""
    c = F.col(name) if isinstance(name, str) else name
    text = F.regexp_extract(c, drop_name_pattern(prefix), 1)
    return F.when(text != "", F.try_to_date(text, DATE_FORMAT))


def expected_drop_name(run_date: Column, prefix: str) -> Column:
    """The file name a run on ``run_date`` loads: the drop of the day before."""
    return F.concat(F.lit(prefix + "_"), F.date_format(F.date_sub(run_date, 1), DATE_FORMAT), F.lit(".csv"))
