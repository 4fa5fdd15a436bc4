"""Civil time in a report zone, over UTC instants.

Everything here is integer arithmetic on epoch microseconds, so results do
not depend on ``spark.sql.session.timeZone``.  ``from_utc_timestamp`` gives
the zone's wall clock of an instant; its epoch value, split into days and
seconds of day, yields the civil date, hour and ``HH:mm:ss`` label.  Days of
23 or 25 hours at clock changes come out right because the zone rules are
applied per instant.
"""

from __future__ import annotations

import datetime as dt
import re
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_TZ = "Europe/Paris"
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

_DAY_FORMAT = re.compile(r"\d{4}-\d{2}-\d{2}")


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(a: Column, b: int) -> Column:
    """Integer division rounding toward minus infinity (exact, for longs)."""
    return F.call_function("div", a - F.pmod(a, F.lit(b)), F.lit(b))


def epoch_second(ts) -> Column:
    """Whole epoch seconds of an instant, truncated toward the past."""
    return F.unix_seconds(col_of(ts))


def truncate_to_second(ts) -> Column:
    return F.timestamp_seconds(epoch_second(ts))


def wall_micros(ts, tz: str = DEFAULT_TZ) -> Column:
    """Epoch microseconds of the wall clock of ``ts`` in zone ``tz``."""
    return F.unix_micros(F.from_utc_timestamp(col_of(ts), tz))


def local_date(ts, tz: str = DEFAULT_TZ) -> Column:
    """Civil date of instant ``ts`` in zone ``tz``."""
    return F.date_from_unix_date(floor_div(wall_micros(ts, tz), MICROS_PER_DAY).cast("int"))


def local_hour(ts, tz: str = DEFAULT_TZ) -> Column:
    """Wall-clock hour 0-23 (an autumn repeated hour counts twice)."""
    return floor_div(F.pmod(wall_micros(ts, tz), F.lit(MICROS_PER_DAY)), MICROS_PER_HOUR).cast("int")


def local_time_label(ts, tz: str = DEFAULT_TZ) -> Column:
    """Wall-clock ``HH:mm:ss`` of ``ts`` in ``tz``."""
    sec = floor_div(F.pmod(wall_micros(ts, tz), F.lit(MICROS_PER_DAY)), MICROS_PER_SECOND)
    return F.format_string("%02d:%02d:%02d", floor_div(sec, 3600),
                           F.pmod(floor_div(sec, 60), F.lit(60)), F.pmod(sec, F.lit(60)))


def local_month(ts, tz: str = DEFAULT_TZ) -> Column:
    """First day of the civil month of ``ts`` in ``tz``."""
    return F.trunc(local_date(ts, tz), "month")


def day_start(day, tz: str = DEFAULT_TZ) -> Column:
    """The UTC instant of local midnight starting civil date ``day``."""
    midnight_wall = F.timestamp_seconds(F.unix_date(col_of(day)).cast("long") * 86_400)
    return F.to_utc_timestamp(midnight_wall, tz)


def day_minutes(day, tz: str = DEFAULT_TZ) -> Column:
    """Length of civil date ``day`` in ``tz``, in minutes (1380, 1440 or 1500)."""
    d = col_of(day)
    start = F.unix_seconds(day_start(d, tz))
    end = F.unix_seconds(day_start(F.date_add(d, 1), tz))
    return ((end - start) / 60).cast("int")


def parse_day(text: str) -> dt.date:
    """Parse a strict ``yyyy-MM-dd`` calendar date; anything else raises ValueError."""
    if not isinstance(text, str) or not _DAY_FORMAT.fullmatch(text):
        raise ValueError(f"invalid day {text!r}: expected yyyy-MM-dd")
    try:
        return dt.date.fromisoformat(text)
    except ValueError as exc:
        raise ValueError(f"invalid day {text!r}: {exc}") from None


def day_bounds(day=None, end_day=None, tz: str = DEFAULT_TZ) -> tuple[dt.datetime, dt.datetime]:
    """Half-open UTC range [local midnight starting ``day`` (default: today), local midnight after ``end_day``).

    Computed once on the driver from the zone rules and used as literals, so
    the filter reaches the Parquet scan.
    """
    first = parse_day(day) if isinstance(day, str) else day or dt.datetime.now(ZoneInfo(tz)).date()
    last = first if end_day is None else (parse_day(end_day) if isinstance(end_day, str) else end_day)
    if last < first:
        raise ValueError(f"end day {last} is before day {first}")
    zone = ZoneInfo(tz)
    start = dt.datetime.combine(first, dt.time(), zone).astimezone(dt.timezone.utc)
    stop = dt.datetime.combine(last + dt.timedelta(days=1), dt.time(), zone).astimezone(dt.timezone.utc)
    return start, stop


def in_local_days(ts, day, end_day=None, tz: str = DEFAULT_TZ) -> Column:
    """Predicate: instant ``ts`` falls in civil days ``day`` to ``end_day`` of ``tz``."""
    start, stop = day_bounds(day, end_day, tz)
    c = col_of(ts)
    return (c >= F.lit(start)) & (c < F.lit(stop))
