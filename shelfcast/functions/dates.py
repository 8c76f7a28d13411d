"""Days: taking them from timestamps, and naming them."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names of the published forecast, Monday first.
DAY_NAMES = ("Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo")

_EPOCH = date(1970, 1, 1)


def to_epoch_day(day: date) -> int:
    """Days since 1970-01-01, as ``unix_date`` counts them."""
    return (day - _EPOCH).days


def date_literal(day: date) -> Column:
    """A date constant that, unlike ``lit``, is also right for the first centuries."""
    return F.date_from_unix_date(F.lit(to_epoch_day(day)))


def day_name(day: Column) -> Column:
    return F.lit(list(DAY_NAMES))[F.weekday(day)]


def format_iso_date(day: Column) -> Column:
    return F.date_format(day, "yyyy-MM-dd")


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def recording_delay_days(day: Column, recorded_at: Column) -> Column:
    """How many days after its day a sale was recorded: 0 if on time, early or unknown."""
    return F.greatest(F.date_diff(recorded_at.cast("date"), day), F.lit(0))


def to_utc_ntz(instant: Column) -> Column:
    """What a UTC clock shows at a zoned timestamp, whatever the session's zone."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), F.lit("1970-01-01").cast("timestamp_ntz")
    )


def from_utc_ntz(utc_time: Column) -> Column:
    """The zoned timestamp at which a UTC clock shows ``utc_time``."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_micros(
        ((utc_time - epoch).cast("decimal(24, 6)") * 10**6).cast("bigint")
    )


def utc_to_local_ntz(utc_time: Column, zone: str) -> Column:
    """What a clock in ``zone`` shows when a UTC clock shows ``utc_time``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_time)
