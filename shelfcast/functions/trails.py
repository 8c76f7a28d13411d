"""Operations on trails: 64-bit bitmasks of a product's recent daily sale labels.

Each trail is relative to a reference date. Bit 0 is set if the product sold on that date, bit 1 if
it sold the day before, and so on. Lags become bit shifts and rolling counts become popcounts, so
neither needs a sort or a window, and the forecast state is a single integer per product.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sale_bit(days_ago: Column | int) -> Column:
    """Return a trail with only the bit for ``days_ago`` set."""
    return shift_forward(F.lit(1).cast("bigint"), days_ago)


def shift_back(trail: Column, days: Column | int) -> Column:
    """Return the trail as of ``days`` days earlier."""
    return F.call_function("shiftrightunsigned", trail, F.lit(days))


def shift_forward(trail: Column, days: Column | int) -> Column:
    """Advance the trail by ``days`` days with no sales."""
    return F.call_function("shiftleft", trail, F.lit(days))


def latest(trail: Column, days: Column | int) -> Column:
    """Mask the trail to its most recent ``days`` days."""
    return trail.bitwiseAND(sale_bit(days) - 1)


def set_sale_bit(trail: Column, is_sold: Column) -> Column:
    """Set the bit for the reference date where ``is_sold`` is true."""
    return trail.bitwiseOR(is_sold.cast("bigint"))


def sold(trail: Column) -> Column:
    """Return 1 if the product sold on the reference date, otherwise 0."""
    return trail.bitwiseAND(1).cast("int")


def sale_days(trail: Column, days: Column | int) -> Column:
    """Count the sale days in the trail's most recent ``days`` days."""
    return F.bit_count(latest(trail, days)).cast("bigint")
