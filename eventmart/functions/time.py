"""Time helpers that do not depend on the session time zone.

Timestamps in this library are ``TIMESTAMP_NTZ`` values holding UTC wall-clock
time. Several Spark functions on NTZ input (``timestampdiff``,
``date_format``, casts to ``TIMESTAMP``) pass through
``spark.sql.session.timeZone`` and shift wall-clock times that fall in that
zone's daylight-saving gap. The helpers here only use field extraction
(``year`` .. ``second``), ``CAST(.. AS DATE)``, ``make_timestamp_ntz`` and
integer arithmetic, which read NTZ values as plain wall-clock fields, so every
result is the same in any session.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventmart.specs import EPOCH_UNITS

# Largest magnitude of epoch microseconds that Spark timestamps hold.
_MAX_MICROS = 9_223_372_036_854_775_807
_US_PER_DAY = 86_400_000_000
_US_PER_HOUR = 3_600_000_000
_US_PER_MINUTE = 60_000_000
_US_PER_SECOND = 1_000_000


def ntz_lit(value) -> Column:
    """A ``TIMESTAMP_NTZ`` literal from a naive ``datetime``, ``date`` or ISO text."""
    if hasattr(value, "isoformat"):
        text = value.isoformat(sep=" ") if hasattr(value, "hour") else value.isoformat()
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def _epoch_day() -> Column:
    return F.lit("1970-01-01").cast("date")


def ntz_to_micros(ts: Column) -> Column:
    """UTC wall-clock ``TIMESTAMP_NTZ`` to epoch microseconds."""
    days = F.datediff(ts.cast("date"), _epoch_day()).cast("bigint")
    second = (F.extract(F.lit("SECOND"), ts) * _US_PER_SECOND).cast("bigint")
    return (days * _US_PER_DAY + F.hour(ts).cast("bigint") * _US_PER_HOUR
            + F.minute(ts).cast("bigint") * _US_PER_MINUTE + second)


def micros_to_ntz(micros: Column) -> Column:
    """Epoch microseconds to a UTC wall-clock ``TIMESTAMP_NTZ``."""
    return ntz_lit("1970-01-01") + F.lit(dt.timedelta(microseconds=1)) * micros.cast("bigint")


def utc_wall_clock(instant: Column) -> Column:
    """A ``TIMESTAMP`` instant as UTC wall-clock ``TIMESTAMP_NTZ`` (microseconds kept)."""
    return micros_to_ntz(F.unix_micros(instant))


def epoch_to_timestamp(value: Column, unit: str = "s") -> Column:
    """Integer epoch value in ``unit`` to UTC wall-clock ``TIMESTAMP_NTZ``.

    No plausibility check: a value sent in seconds but declared in
    milliseconds lands in January 1970. Values beyond the range Spark
    timestamps can hold give NULL instead of failing the job.
    """
    per = EPOCH_UNITS[unit]
    bound = _MAX_MICROS // per
    v = value.cast("bigint")
    return F.when(v.between(-bound, bound), micros_to_ntz(v * F.lit(per)))


def convert_timezone(from_zone: str, to_zone: str, ts: Column) -> Column:
    """Wall-clock time ``ts`` in ``from_zone`` shown as wall-clock time in ``to_zone``."""
    return F.convert_timezone(F.lit(from_zone), F.lit(to_zone), ts)


def date_bucket(ts: Column) -> Column:
    """Calendar date of a wall-clock time; after :func:`convert_timezone`, the local day."""
    return ts.cast("date")


def local_time(ts: Column, zone: str) -> Column:
    """Wall-clock time in ``zone`` of the UTC wall-clock time ``ts``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ts)


def local_date(ts: Column, zone: str) -> Column:
    """Calendar date in ``zone`` of the UTC wall-clock time ``ts``."""
    return local_time(ts, zone).cast("date")


def truncate_hour(ts: Column) -> Column:
    """``TIMESTAMP_NTZ`` truncated to its hour, still ``TIMESTAMP_NTZ``."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def minute_bucket(ts: Column) -> Column:
    """Whole minutes since the epoch; monotone in ``ts`` (NULL stays NULL)."""
    days = F.datediff(ts.cast("date"), _epoch_day()).cast("bigint")
    return days * 1440 + F.hour(ts) * 60 + F.minute(ts)


def week_start(day: Column) -> Column:
    """The Monday that starts the calendar week holding ``day`` (a DATE)."""
    return F.trunc(day, "week")


def lag_micros(earlier: Column, later: Column) -> Column:
    """``later - earlier`` in microseconds, for two ``TIMESTAMP_NTZ`` values."""
    return ntz_to_micros(later) - ntz_to_micros(earlier)


def format_micros_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSSSSS`` text of a ``TIMESTAMP_NTZ`` (six fraction digits)."""
    fraction = F.pmod(ntz_to_micros(ts), F.lit(_US_PER_SECOND))
    return F.format_string("%04d-%02d-%02d %02d:%02d:%02d.%06d",
                           F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts),
                           F.second(ts), fraction)
