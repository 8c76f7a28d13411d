"""Safe division, exact rounding and locale-independent number formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def round_exact(value: Column, decimals: int) -> Column:
    """Round a double half to even using its exact binary value, matching Python's ``round``.

    Spark's ``round`` and ``bround`` use the shortest decimal representation instead, so they treat
    0.12345 as a tie even though its binary value is slightly above the midpoint.
    """
    return _round_scaled(value, 10**decimals) / 10**decimals


def format_percent(ratio: Column) -> Column:
    """Format ``ratio`` as a percentage with one decimal place, right-aligned to width 5."""
    tenths = _round_scaled(ratio * 100, 10).cast("bigint")
    return F.format_string("%3d.%d", F.floor(tenths / 10), tenths % 10)


def floor_percent(ratio: Column) -> Column:
    """Return the largest integer ``m`` such that ``ratio >= m / 100``.

    ``floor(ratio * 100)`` is not equivalent: in floating point, 0.29 * 100 is slightly below 29.
    """
    nearest = F.rint(ratio * 100)
    return F.when(ratio >= nearest / 100, nearest).otherwise(nearest - 1).cast("int")


def _round_scaled(value: Column, scale: int) -> Column:
    """Round the exact product ``value * scale`` to the nearest integer, with ties to even.

    The floating-point product can only round incorrectly when it is exactly on a midpoint. That
    tie is broken by the multiplication's rounding error, computed exactly by scaling the value's
    high and low bits separately (Dekker splitting).
    """
    scaled = value * scale
    high_part = value.cast("float").cast("double")
    error = (high_part * scale - scaled) + (value - high_part) * scale
    is_tie = F.abs(scaled % 1) == 0.5
    return F.rint(F.when(is_tie, scaled + F.signum(error) / 2).otherwise(scaled))
