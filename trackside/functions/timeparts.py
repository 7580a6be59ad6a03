"""UTC calendar parts of timestamps, independent of the session time zone.

Spark's ``to_date`` and ``date_format`` on a timestamp follow the session
zone, so 23:30 UTC in June lands on the next day in a London session. These
expressions work on the epoch microseconds instead, which are the same in
every zone, and stay built-in (whole-stage codegen, no Python).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _micros_of_day(ts: Column | str) -> Column:
    return F.pmod(F.unix_micros(_col(ts)), F.lit(MICROS_PER_DAY))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC (NULL stays NULL)."""
    micros = F.unix_micros(_col(ts))
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Hour of day (0-23) in UTC."""
    return F.floor(_micros_of_day(ts) / F.lit(MICROS_PER_HOUR)).cast("int")


def hour_text(hour: Column | str) -> Column:
    """An hour 0-23 as 'HH:00:00'."""
    hour = _col(hour)
    return F.when(hour.isNotNull(), F.format_string("%02d:00:00", hour))


def utc_hour_bucket(ts: Column | str) -> Column:
    """UTC clock hour as text 'HH:00:00'; text order equals time order."""
    return hour_text(utc_hour(ts))


def utc_time_of_day(ts: Column | str) -> Column:
    """UTC time of day as 'HH:mm:ss.ffffff' with six fraction digits."""
    tod = _micros_of_day(ts)
    return F.when(
        tod.isNotNull(),
        F.format_string(
            "%02d:%02d:%02d.%06d",
            F.floor(tod / F.lit(MICROS_PER_HOUR)).cast("int"),
            F.floor(F.pmod(tod, F.lit(MICROS_PER_HOUR)) / F.lit(MICROS_PER_MINUTE)).cast("int"),
            F.floor(F.pmod(tod, F.lit(MICROS_PER_MINUTE)) / F.lit(MICROS_PER_SECOND)).cast("int"),
            F.pmod(tod, F.lit(MICROS_PER_SECOND)).cast("int"),
        ),
    )


def utc_day_text(ts: Column | str) -> Column:
    """UTC date as ISO text 'yyyy-MM-dd'."""
    return F.date_format(utc_date(ts), "yyyy-MM-dd")


def utc_partition_label(ts: Column | str) -> Column:
    """UTC date as the compact partition id 'yyyyMMdd'."""
    return F.date_format(utc_date(ts), "yyyyMMdd")


def utc_timestamp_text(ts: Column | str) -> Column:
    """Timestamp as 'yyyy-MM-dd HH:mm:ss[.ffffff]+00:00' in UTC.

    The fraction is printed only when it is non-zero, with six digits, the
    way the landing files print times.
    """
    tod = _micros_of_day(ts)

    def digits(value: Column, width: int) -> Column:
        # Formatting by a pattern takes many times longer.
        return F.lpad(value.cast("string"), width, "0")

    def part(unit: int, of: int) -> Column:
        return digits(F.floor(F.pmod(tod, F.lit(of)) / F.lit(unit)), 2)

    clock = F.concat_ws(
        ":",
        part(MICROS_PER_HOUR, MICROS_PER_DAY),
        part(MICROS_PER_MINUTE, MICROS_PER_HOUR),
        part(MICROS_PER_SECOND, MICROS_PER_MINUTE),
    )
    frac = F.pmod(tod, F.lit(MICROS_PER_SECOND))
    fraction = F.when(frac == 0, F.lit("")).otherwise(F.concat(F.lit("."), digits(frac, 6)))
    return F.when(
        tod.isNotNull(),
        F.concat(utc_date(ts).cast("string"), F.lit(" "), clock, fraction, F.lit("+00:00")),
    )


def day_start(day: dt.date) -> dt.datetime:
    """Midnight UTC at the start of ``day``, as an aware datetime."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def in_utc_day(ts: Column | str, day: dt.date) -> Column:
    """Half-open range test [day 00:00, day+1 00:00) in UTC.

    Written as a range on the raw column so Parquet and JDBC sources receive
    it as pushed filters; NULL timestamps never qualify.
    """
    start = day_start(day)
    end = start + dt.timedelta(days=1)
    c = _col(ts)
    return (c >= F.lit(start)) & (c < F.lit(end))


def in_utc_days(ts: Column | str, first: dt.date, last: dt.date) -> Column:
    """Half-open range test covering the UTC days ``first``..``last`` inclusive."""
    start = day_start(first)
    end = day_start(last) + dt.timedelta(days=1)
    c = _col(ts)
    return (c >= F.lit(start)) & (c < F.lit(end))


def as_date(value: dt.date | str) -> dt.date:
    """Accept a ``date`` or ISO text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)
