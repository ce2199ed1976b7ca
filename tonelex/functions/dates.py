"""Date and timestamp columns of the news feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of the feed's publication time, in Spark's datetime pattern syntax.
PUBLISHED_FORMAT = "yyyy-MM-dd HH:mm:ss"


def published_valid(col: Column) -> Column:
    """True when the text is a real ``yyyy-MM-dd HH:mm:ss`` time.

    Other layouts, empty strings and impossible dates (30 February) are
    false; a null gives false as well.
    """
    return F.coalesce(F.try_to_timestamp(col, F.lit(PUBLISHED_FORMAT)).isNotNull(), F.lit(False))


def published_date(col: Column) -> Column:
    """Calendar date of a valid publication time, with no time-zone shift."""
    return F.when(published_valid(col), F.to_date(F.substring(col, 1, 10)))


def published_instant(col: Column) -> Column:
    """A valid publication time read as UTC, whatever the session time zone."""
    part = lambda start, length: F.substring(col, start, length).cast("int")
    return F.when(
        published_valid(col),
        F.make_timestamp(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
                         F.substring(col, 18, 2).cast("decimal(16,6)"), F.lit("UTC")),
    )


def month_start(col: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(col, "month")
