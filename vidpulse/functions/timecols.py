"""Time arithmetic that does not depend on the session time zone.

Landed times are UTC instants; the poller's clock is a zone-less wall clock at
UTC+7. Spark casts between the two through the session zone, so every conversion
here goes through epoch microseconds instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "timestamp_ntz'1970-01-01 00:00:00'"
_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock(instant: Column | str, offset_hours: int = 0) -> Column:
    """Zone-less wall-clock time of a UTC instant at a fixed UTC offset."""
    micros = F.unix_micros(_col(instant)) + F.lit(offset_hours * _MICROS_PER_HOUR)
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH_NTZ))


def utc_date(instant: Column | str) -> Column:
    """Calendar date of a UTC instant, in UTC."""
    micros = F.unix_micros(_col(instant))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour_start(instant: Column | str) -> Column:
    """The instant truncated to the start of its UTC hour."""
    micros = F.unix_micros(_col(instant))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def instant_from_utc_wall_clock(ntz: Column | str) -> Column:
    """The UTC instant whose UTC wall clock is the given zone-less timestamp."""
    c = _col(ntz)
    seconds = F.extract(F.lit("SECOND"), c)
    return F.make_timestamp(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
                            seconds, F.lit("UTC"))


def ntz_micros(ntz: Column | str) -> Column:
    """Microseconds since the epoch of a zone-less timestamp read as UTC."""
    return F.unix_micros(instant_from_utc_wall_clock(ntz))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Seconds from one instant to another, microseconds kept as a fraction."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(1_000_000.0)


def ntz_seconds_between(later: Column, earlier: Column) -> Column:
    """Seconds between two zone-less timestamps, microseconds kept as a fraction."""
    return (ntz_micros(later) - ntz_micros(earlier)).cast("double") / F.lit(1_000_000.0)
