"""Calendar buckets of epoch seconds that never depend on the session or
machine time zone: the wall-clock time is computed as a TIMESTAMP_NTZ in
UTC and, for another zone, converted with that zone's rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(epoch_seconds: Column | str) -> Column:
    """The UTC calendar date of an epoch second, exact for negative values."""
    s = _col(epoch_seconds).cast("bigint")
    days = ((s - F.pmod(s, F.lit(SECONDS_PER_DAY))) / SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def local_wall_clock(epoch_seconds: Column | str, zone: str = "UTC") -> Column:
    """Wall-clock time of an epoch second in ``zone``, as TIMESTAMP_NTZ."""
    s = _col(epoch_seconds).cast("bigint")
    seconds_of_day = F.pmod(s, F.lit(SECONDS_PER_DAY))
    utc = utc_day(s).cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), seconds_of_day.cast("decimal(18,6)")
    )
    if zone.upper() in ("UTC", "Z", "ETC/UTC", "GMT"):
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def month_bucket(epoch_seconds: Column | str, zone: str = "UTC") -> Column:
    """Zero-padded 'yyyy-MM' month of an epoch second in ``zone``."""
    if zone.upper() in ("UTC", "Z", "ETC/UTC", "GMT"):
        d = utc_day(epoch_seconds)
        return F.format_string("%04d-%02d", F.year(d), F.month(d))
    wall = local_wall_clock(epoch_seconds, zone)
    return F.format_string("%04d-%02d", F.year(wall), F.month(wall))


def utc_hour_start(epoch_seconds: Column | str) -> Column:
    """Start of the UTC hour containing an epoch second, as a TIMESTAMP."""
    s = _col(epoch_seconds).cast("bigint")
    return F.timestamp_seconds(s - F.pmod(s, F.lit(3600)))
