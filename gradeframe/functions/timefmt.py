"""Column expressions for clock times, timestamps and quiz slot windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``yyyy-MM-dd HH:mm:ss`` exactly.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# ``HH:MM:SS`` with a valid time of day.
TIME_OF_DAY_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

# 12-hour clock text such as ``9:00 AM``, ``09:30 am`` or ``12:10 PM``.
CLOCK_PATTERN = r"^(0?[1-9]|1[0-2]):([0-5][0-9]) ([AaPp][Mm])\z"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_submitted(s) -> Column:
    """Grader submission time: the last four characters (a zone name) are dropped
    and the rest must be exactly ``yyyy-MM-dd HH:mm:ss``; the zone is not applied."""
    s = _c(s)
    body = s.substr(F.lit(1), F.length(s) - F.lit(4))
    return F.when(body.rlike(TIMESTAMP_PATTERN), body.try_cast("timestamp_ntz"))


def time_of_day_ok(s) -> Column:
    """Whether text is exactly ``HH:MM:SS`` with a valid time of day."""
    return F.coalesce(_c(s).rlike(TIME_OF_DAY_PATTERN), F.lit(False))


def at_time_of_day(day_start, hhmmss) -> Column:
    """The timestamp of ``hhmmss`` on the date of ``day_start``; null when the
    text is not a valid ``HH:MM:SS``."""
    t = _c(hhmmss)
    secs = (
        F.substring(t, 1, 2).cast("int") * 3600
        + F.substring(t, 4, 2).cast("int") * 60
        + F.substring(t, 7, 2).cast("int")
    )
    midnight = F.date_trunc("day", _c(day_start)).cast("timestamp_ntz")
    return F.when(time_of_day_ok(t), midnight + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs.cast("decimal(18,6)")))


def clock_hour(s) -> Column:
    """Hour 0-23 of 12-hour clock text, minutes discarded; null when unreadable.
    ``12:00 AM`` -> 0, ``12:10 PM`` -> 12, ``01:00 pm`` -> 13."""
    s = _c(s)
    h = F.regexp_extract(s, CLOCK_PATTERN, 1).try_cast("int")
    pm = F.upper(F.regexp_extract(s, CLOCK_PATTERN, 3)) == F.lit("PM")
    return F.when(s.rlike(CLOCK_PATTERN), (h % 12) + F.when(pm, 12).otherwise(0))


def slot_label(day, hour) -> Column:
    """``<day>.<hour>`` without padding, e.g. ``2.9`` or ``2.10``."""
    return F.concat(_c(day).cast("string"), F.lit("."), _c(hour).cast("string"))


def seconds_between(start, end) -> Column:
    """Seconds from ``start`` to ``end``, fractional, as a double."""
    return F.timestamp_diff("MICROSECOND", _c(start), _c(end)).cast("double") / F.lit(1e6)
