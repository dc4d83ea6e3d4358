"""Money, rating and ratio expressions shared by the marts.

The warehouse stores money and ratings as 32-bit floats.  Money carries two
decimal places and ratings one, so each value is first brought back to that
exact decimal; sums are then exact decimal sums and only the final result is
turned into a double.  This keeps totals independent of summation order and
of how a cluster splits the data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
RATING = "decimal(3,1)"
# Wide decimal used to sum or round doubles exactly.
EXACT = "decimal(38,10)"
ROUNDING = "decimal(38,18)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(x) -> Column:
    """A stored money value as an exact two-place decimal."""
    return _col(x).cast(MONEY)


def money_double(x) -> Column:
    return money(x).cast("double")


def rating_double(x) -> Column:
    """A stored rating as the double of its one-place decimal value."""
    return _col(x).cast(RATING).cast("double")


def money_sum(x) -> Column:
    """Exact sum of money values, as a double; NULL when all are NULL."""
    return F.sum(money(x)).cast("double")


def money_sum_decimal(x) -> Column:
    """Exact sum of money values as ``decimal(28,2)``."""
    return F.sum(money(x)).cast("decimal(28,2)")


def money_mean(x) -> Column:
    """Mean of the non-NULL money values; NULL when there are none."""
    return F.try_divide(F.sum(money(x)).cast("double"), F.count(_col(x)))


def exact_mean(x, exact_type: str = EXACT) -> Column:
    """Mean of doubles summed exactly as decimals (order independent)."""
    return F.try_divide(F.sum(_col(x).cast(exact_type)).cast("double"), F.count(_col(x)))


def exact_total(x, exact_type: str = "decimal(38,2)") -> Column:
    """Exact sum of doubles that hold money totals."""
    return F.sum(_col(x).cast(exact_type)).cast("double")


def percent_change(current, previous) -> Column:
    """``(current - previous) / previous * 100``; 0.0 without a previous value, NULL for 0."""
    current, previous = _col(current), _col(previous)
    return (F.when(previous.isNull(), F.lit(0.0))
            .when(previous == 0, F.lit(None).cast("double"))
            .otherwise((current - previous) / previous * F.lit(100.0)))


def guarded_ratio(x, d) -> Column:
    """``x / d`` when ``d`` is positive, else ``x`` (also for a NULL ``d``)."""
    x, d = _col(x), _col(d)
    return F.when(d > 0, x / d).otherwise(x)


def round_half_even(x, places: int) -> Column:
    """Round a double half-to-even on its decimal value, returning a double."""
    return F.bround(_col(x).cast(ROUNDING), places).cast("double")


def readable_size(num_bytes) -> Column:
    """Byte count as text with a binary unit: B, KiB, MiB, GiB or TiB."""
    b = _col(num_bytes).cast("double")
    return (F.when(b < 1024, F.format_string("%.2f B", b))
            .when(b < 1024 ** 2, F.format_string("%.2f KiB", b / 1024))
            .when(b < 1024 ** 3, F.format_string("%.2f MiB", b / 1024 ** 2))
            .when(b < 1024 ** 4, F.format_string("%.2f GiB", b / 1024 ** 3))
            .otherwise(F.format_string("%.2f TiB", b / 1024 ** 4)))
