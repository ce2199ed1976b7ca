"""Company code lists such as ``,gid7,mars0,`` or ``GID7, GID7GRP7,``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_code(col: Column) -> Column:
    """One code: white space trimmed and lower-cased."""
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def code_list(col: Column) -> Column:
    """Items of a comma-separated list, trimmed, lower-cased, empty items dropped.

    Order and repeats are kept; a null list gives an empty array.
    """
    items = F.transform(F.split(F.coalesce(col, F.lit("")), ","), clean_code)
    return F.filter(items, lambda c: c != "")
