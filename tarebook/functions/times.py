"""Parsing and arithmetic for timestamps in the plants' local time."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarebook.settings import TITLE_TEMPLATE, DayMatch

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def _packed_number_sql(packed_date: str, packed_time: str) -> str:
    # Sentinel digits on both ends stop the cast from accepting signs or whitespace, and put
    # the result out of range unless the input has exactly 14 digits.
    with_sentinels = (
        f"try_cast(concat('1', {packed_date}, {packed_time}, '0') AS BIGINT)"
    )
    return f"({with_sentinels} DIV 10 - {10**14})"


def to_packed_number(packed_date: str, packed_time: str) -> Column:
    """Combine date and time strings into a yyyyMMddHHmmss integer for `timestamp_from_number`."""
    return F.expr(_packed_number_sql(packed_date, packed_time))


def timestamp_from_number(number: str) -> Column:
    """Convert a yyyyMMddHHmmss integer to a timestamp, or null if it is invalid.

    Integer arithmetic is about three times as fast as a format pattern. The range check rejects
    year 0 and second 60, both of which Spark would accept.
    """
    year = f"{number} DIV {10**10}"
    month_to_second = ", ".join(
        f"{number} DIV {10**exponent} % 100" for exponent in (8, 6, 4, 2, 0)
    )
    return F.expr(
        f"CASE WHEN {year} >= 1 AND {year} <= 9999 AND {number} % 100 < 60 "
        f"THEN try_make_timestamp_ntz({year}, {month_to_second}) END"
    )


def parse_packed_timestamp(packed_date: str, packed_time: str) -> Column:
    """Parse yyyyMMdd and HHmmss strings into a timestamp; null if missing or malformed."""
    return timestamp_from_number(_packed_number_sql(packed_date, packed_time))


def parse_record_stamp(column: str) -> Column:
    """Strictly parse `yyyy-MM-dd HH:mm:ss`; null for other formats or invalid timestamps."""
    pattern = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d\z"
    return F.expr(
        f"CASE WHEN {column} RLIKE r'{pattern}' THEN try_cast({column} AS TIMESTAMP_NTZ) END"
    )


def clock(local_time: datetime) -> str:
    """Format a datetime as a TIMESTAMP_NTZ literal. `F.lit` would apply a time zone conversion."""
    return f"TIMESTAMP_NTZ '{local_time.isoformat(sep=' ')}'"


def lookback_cutoff(timestamp: str, lookback_days: int) -> Column:
    """Return the yyyyMMdd date `lookback_days` earlier (column version of `ReportRun.cutoff`)."""
    return F.expr(f"date_format(date({timestamp}) - {lookback_days}, 'yyyyMMdd')")


def report_title(timestamp: str) -> Column:
    """Format the report title for a timestamp (column version of `ReportRun.title`)."""
    date_str = f"date_format(date({timestamp}), 'dd-MM-yyyy')"
    time_str = f"substr(string({timestamp}), 12, 5)"
    return F.expr(f"format_string('{TITLE_TEMPLATE}', {date_str}, {time_str})")


def is_report_day(
    timestamp: str, day: date | str, day_match: DayMatch = "day_of_month"
) -> Column:
    """Check whether a timestamp matches the report day, given as a date or a SQL expression.

    Returns false for a null timestamp.
    """
    report_day = f"DATE '{day}'" if isinstance(day, date) else day
    extract_fn = "date" if day_match == "date" else "dayofmonth"
    return F.expr(f"{extract_fn}({timestamp}) <=> {extract_fn}({report_day})")


def may_fall_between(packed_date: str, first_day: date, last_day: date) -> Column:
    """Build a pushdown filter on the date string that keeps all valid timestamps in a date range.

    A timestamp's 14 digits may be split anywhere between its date and time strings, so a date
    string that is only a prefix of `first_day` also matches.
    """
    lower, upper = (
        day.isoformat().replace("-", "")
        for day in (first_day, last_day + timedelta(days=1))
    )
    date_col = F.col(packed_date)
    return (
        (date_col >= lower) | date_col.isin([lower[:n] for n in range(len(lower))])
    ) & (date_col < upper)


def seconds_between(start: str, end: str) -> Column:
    """Return the whole seconds from `start` to `end`, negative if `end` is earlier."""
    return F.expr(f"CAST({end} - {start} AS BIGINT)")


def hours_between(start: str, end: str) -> Column:
    """Return the hours from `start` to `end`, with sub-second precision."""
    return F.expr(
        f"double(CAST({end} - {start} AS DECIMAL(18,6))) / {SECONDS_PER_HOUR}"
    )


def period_start(timestamp: str, period_seconds: int, offset: int = 0) -> Column:
    """Floor a timestamp to its tumbling window, aligned to `offset` seconds after midnight."""
    origin = f"(TIMESTAMP_NTZ '0000-01-01 00:00:00' + INTERVAL {offset} SECONDS)"
    period_index = f"CAST({timestamp} - {origin} AS BIGINT) DIV {period_seconds}"
    return F.expr(
        f"{origin} + CAST({period_index} * {period_seconds} AS INTERVAL SECOND)"
    )


def week_start(timestamp: str) -> Column:
    """Return the Monday of the timestamp's week."""
    return F.expr(f"trunc(date({timestamp}), 'week')")


def month_start(timestamp: str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.expr(f"trunc(date({timestamp}), 'month')")
