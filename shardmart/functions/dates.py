"""Date parsing for the text dates the shards and the warehouse carry.

Sale, release and expiry dates arrive as free text.  Only a four-digit year,
two-digit month and two-digit day joined by hyphens that names a real day
counts as a date; anything else (other layouts, a trailing time, impossible
days, empty text) parses to NULL.  All helpers are built-in expressions, so
they run inside whole-stage code generation and never throw under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DAY_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Years a valid sale must lie strictly between.
MIN_YEAR_EXCLUSIVE = 1900
MAX_YEAR_EXCLUSIVE = 2100

# Defaults used for year and month when a sale date does not parse.
DEFAULT_YEAR = 1900
DEFAULT_MONTH = 1


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(text) -> Column:
    """Parse ``yyyy-MM-dd`` text strictly; NULL for anything else."""
    text = _col(text)
    return F.when(text.rlike(ISO_DAY_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def is_bad_date_text(text) -> Column:
    """True for a non-NULL text that is not a real ``yyyy-MM-dd`` day."""
    text = _col(text)
    return text.isNotNull() & iso_date(text).isNull()


def year_or_default(date) -> Column:
    return F.coalesce(F.year(_col(date)), F.lit(DEFAULT_YEAR)).cast("int")


def month_or_default(date) -> Column:
    return F.coalesce(F.month(_col(date)), F.lit(DEFAULT_MONTH)).cast("int")


def in_valid_year_range(year) -> Column:
    year = _col(year)
    return (year > MIN_YEAR_EXCLUSIVE) & (year < MAX_YEAR_EXCLUSIVE)


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))
