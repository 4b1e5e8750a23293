"""Numeric helpers: usable amounts, labels and exact rounding.

Rates and means in reports are rounded half away from zero from their exact
value.  Rounding a double quotient can land on the wrong side of a half-cent,
so the helpers keep sums exact (decimals, integers) and round with integer
division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amounts are summed as decimals with this many fractional digits.
AMOUNT_SCALE = 6
AMOUNT_DECIMAL = f"decimal(38,{AMOUNT_SCALE})"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def usable(c) -> Column:
    """True for a number that is neither NULL nor NaN."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def usable_amount(c="amount") -> Column:
    """The value when it is a number, else NULL (NaN counts as missing)."""
    c = _col(c)
    return F.when(usable(c), c)


def positive_amount(c="amount") -> Column:
    """True when the amount is a number above zero (NULL, NaN, 0, negatives fail)."""
    c = _col(c)
    return F.coalesce(usable(c) & (c > 0), F.lit(False))


def positive_amount_filter(c="amount") -> Column:
    """Filter form of ``positive_amount``: NULL counts as false in a filter, so
    the comparison can be pushed to the Parquet scan as it is."""
    c = _col(c)
    return (c > 0) & ~F.isnan(c)


def is_fraud_flag(c="is_fraud") -> Column:
    """True only for label 1; NULL, 0 and other values are not fraud."""
    return F.coalesce(_col(c) == 1, F.lit(False))


def exact_amount(c="amount") -> Column:
    """A usable amount as an exact decimal, for sums that must not drift."""
    return usable_amount(c).cast(AMOUNT_DECIMAL)


def _floor_div(a: Column, b: Column) -> Column:
    """floor(a / b) for non-negative integral decimals, exactly."""
    r = a % b
    return ((a - r) / b).cast("decimal(38,0)")


def _half_away(numer: Column, denom: Column) -> Column:
    """numer / denom rounded half away from zero to an integer (denom > 0)."""
    q = _floor_div(F.abs(numer) * 2 + denom, denom * 2)
    return F.when(numer < 0, -q).otherwise(q)


def round_ratio(numer, denom, places: int = 2, scale: int = 1) -> Column:
    """``scale * numer / denom`` rounded half away from zero to ``places``
    decimals, exactly, for integer counts ``numer`` and ``denom``; NULL when
    ``denom`` is 0."""
    n = _col(numer).cast("decimal(38,0)") * F.lit(scale * 10 ** places).cast("decimal(20,0)")
    d = _col(denom).cast("decimal(38,0)")
    q = _half_away(n.cast("decimal(38,0)"), d)
    return F.when(d > 0, (q / F.lit(10 ** places)).cast("double"))


def round_mean(exact_sum, count, places: int = 2) -> Column:
    """``exact_sum / count`` rounded half away from zero to ``places`` decimals.

    ``exact_sum`` is a decimal sum with ``AMOUNT_SCALE`` fractional digits; it
    becomes an integer count of 10^-AMOUNT_SCALE units before dividing.
    NULL when ``count`` is 0.
    """
    units = (_col(exact_sum) * F.lit(10 ** AMOUNT_SCALE).cast("decimal(20,0)")).cast("decimal(38,0)")
    d = (_col(count).cast("decimal(38,0)")
         * F.lit(10 ** (AMOUNT_SCALE - places)).cast("decimal(20,0)")).cast("decimal(38,0)")
    q = _half_away(units, d)
    return F.when(_col(count) > 0, (q / F.lit(10 ** places)).cast("double"))


def safe_ratio(numer, denom) -> Column:
    """numer / denom as a double, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(_col(numer).cast("double"), _col(denom).cast("double")), F.lit(0.0))
