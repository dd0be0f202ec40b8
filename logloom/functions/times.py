"""Request-time expressions.

Dates and times are parsed from their digits and assembled with an explicit
UTC zone, so results never depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
_DAY_FIRST_DATE = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z"
_TIME = r"^([0-9]{2}):([0-9]{2}):([0-9]{2})\z"


def _time_parts(time: Column):
    h, mi, s = (F.regexp_extract(time, _TIME, i).try_cast("int") for i in (1, 2, 3))
    ok = time.rlike(_TIME) & (h <= 23) & (mi <= 59) & (s <= 59)
    return ok, h, mi, s


def _utc_timestamp(y, m, d, h, mi, s) -> Column:
    return F.try_make_timestamp(y, m, d, h, mi, s.cast("decimal(16,6)"), F.lit("UTC"))


def iso_date_parts(date: Column):
    y, m, d = (F.regexp_extract(date, _ISO_DATE, i).try_cast("int") for i in (1, 2, 3))
    return date.rlike(_ISO_DATE), y, m, d


def request_time(date: Column, time: Column) -> Column:
    """UTC timestamp of 'yyyy-MM-dd' and 'HH:mm:ss'; NULL unless both parse
    exactly and form a real calendar date."""
    dok, y, m, d = iso_date_parts(date)
    tok, h, mi, s = _time_parts(time)
    return F.when(dok & tok, _utc_timestamp(y, m, d, h, mi, s))


def date_format_of(date: Column) -> Column:
    """'iso' or 'day_first' when the date text is a real calendar date in that
    form, else NULL."""
    dok, y, m, d = iso_date_parts(date)
    fok = date.rlike(_DAY_FIRST_DATE)
    fd, fm, fy = (F.regexp_extract(date, _DAY_FIRST_DATE, i).try_cast("int") for i in (1, 2, 3))
    return (
        F.when(dok & F.try_make_timestamp(y, m, d, F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")).isNotNull(), F.lit("iso"))
        .when(fok & F.try_make_timestamp(fy, fm, fd, F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")).isNotNull(), F.lit("day_first"))
    )


def flexible_date(date: Column) -> Column:
    """Calendar date of 'yyyy-MM-dd' or 'dd/MM/yyyy' text; NULL for anything else."""
    return utc_day(flexible_request_time(date, F.lit("00:00:00")))


def flexible_request_time(date: Column, time: Column) -> Column:
    """Like request_time, also accepting day-first 'dd/MM/yyyy' dates."""
    dok, y, m, d = iso_date_parts(date)
    fok = date.rlike(_DAY_FIRST_DATE)
    fd, fm, fy = (F.regexp_extract(date, _DAY_FIRST_DATE, i).try_cast("int") for i in (1, 2, 3))
    tok, h, mi, s = _time_parts(time)
    return (
        F.when(dok & tok, _utc_timestamp(y, m, d, h, mi, s))
        .when(fok & tok, _utc_timestamp(fy, fm, fd, h, mi, s))
    )


def utc_day(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def truncate_seconds(ts: Column, seconds: int) -> Column:
    """Timestamp floored to a multiple of `seconds` since the epoch (UTC)."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / seconds) * seconds)


def utc_hour(ts: Column) -> Column:
    return truncate_seconds(ts, 3600)


def week_start(day: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)
