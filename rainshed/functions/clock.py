"""Arithmetic on local timestamps (`timestamp_ntz`).

Spark's `date_trunc`, `unix_micros` and `timestampdiff` convert through the session time zone, which
shifts timestamps that fall in a daylight-saving gap. These helpers use intervals and time windows
instead, so results are independent of the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
MICROSECOND = timedelta(microseconds=1)
MICROS_PER_HOUR = HOUR // MICROSECOND

# A midnight that precedes all real data, so period indices are never negative.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01'"
_UNIX_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"


def timestamp_ntz_sql(dt: datetime) -> str:
    """Format a naive datetime as a SQL `TIMESTAMP_NTZ` literal."""
    if dt.tzinfo is not None:
        raise ValueError(f"{dt} has a time zone; a local clock time is needed here")
    return f"TIMESTAMP_NTZ '{dt.isoformat()}'"


def timestamp_ntz_lit(dt: datetime) -> Column:
    return F.expr(timestamp_ntz_sql(dt))


def to_local_time(instant: datetime, utc_offset_minutes: str) -> Column:
    """Convert a timezone-aware datetime to local time at the given UTC offset. A null offset means UTC."""
    if instant.tzinfo is None:
        raise ValueError(
            f"{instant} has no time zone, so it names no worldwide instant"
        )
    utc_ts = timestamp_ntz_lit(instant.astimezone(UTC).replace(tzinfo=None))
    return utc_ts + F.expr(f"INTERVAL 1 MINUTE * coalesce({utc_offset_minutes}, 0)")


def to_micros(ts: str) -> Column:
    """Convert a local timestamp to microseconds since 1970-01-01."""
    return micros_between(_UNIX_EPOCH, ts)


def from_micros(micros: Column) -> Column:
    return F.expr(_UNIX_EPOCH) + F.expr(_interval_sql(MICROSECOND)) * micros


def period_index(ts: str, width: timedelta) -> Column:
    """Return the index of the fixed-width period that contains `ts`."""
    return F.expr(_periods_between_sql(_ORIGIN, ts, width))


def period_start(ts: str, width: timedelta) -> Column:
    """Floor `ts` to the start of its fixed-width period, using Spark's inexpensive tumbling window arithmetic."""
    # Coalesce first, because `F.window` drops rows with a null timestamp.
    window = F.window(
        F.expr(f"coalesce({ts}, {_UNIX_EPOCH})"), f"{width // MICROSECOND} microseconds"
    )
    return F.when(F.isnotnull(ts), window["start"])


def hour_start(ts: str = "ts") -> Column:
    return period_start(ts, HOUR)


def week_start(ts: str) -> Column:
    """Return the date of the Monday on or before `ts`."""
    return F.expr(f"trunc(CAST({ts} AS DATE), 'week')")


def month_start(ts: str = "ts") -> Column:
    return F.expr(f"trunc(CAST({ts} AS DATE), 'month')")


def filter_on_the_hour(df: DataFrame) -> DataFrame:
    """Keep the rows whose `ts` falls exactly on the hour."""
    return df.withColumn("_hour", hour_start()).filter("ts = _hour").drop("_hour")


def micros_between(start: str, end: str) -> Column:
    return F.expr(_periods_between_sql(start, end, MICROSECOND))


def hours_between(start: str, end: str) -> Column:
    """Return the elapsed time in fractional hours."""
    return F.expr(
        f"{_periods_between_sql(start, end, MICROSECOND)} / {MICROS_PER_HOUR}"
    )


def whole_hours_between(start: str, end: str) -> Column:
    """Return the elapsed time truncated to whole hours."""
    return F.expr(_periods_between_sql(start, end, HOUR))


def parse_timestamp_ntz(text: str, separators: str = "T") -> Column:
    """Parse the timestamp at the start of a string, ignoring any trailing UTC offset. Return null if invalid."""
    pattern = rf"^(?!0000)\d{{4}}-\d\d-\d\d[{separators}]\d\d:\d\d:[0-5]\d"
    return F.expr(
        f"if({text} RLIKE r'{pattern}', try_cast(left({text}, 19) AS TIMESTAMP_NTZ), NULL)"
    )


def _interval_sql(width: timedelta) -> str:
    return f"INTERVAL {width // MICROSECOND} MICROSECONDS"


def _periods_between_sql(start: str, end: str, width: timedelta) -> str:
    return f"((({end}) - ({start})) div {_interval_sql(width)})"
