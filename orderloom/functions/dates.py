"""Date expressions. Values are never converted to zoned timestamps, so results are independent of the session time zone."""

from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR_PATTERN = r"(?!0000)\d{4}"
_TIME_PATTERN = r" \d\d:\d\d:\d\d"


def parse_date(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd``, returning null for other formats and invalid dates."""
    return F.when(text.rlike(rf"\A{_YEAR_PATTERN}-\d\d-\d\d\z"), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` with optional time and fractional seconds, the format used to write typed tables."""
    regex = rf"\A{_YEAR_PATTERN}-\d\d-\d\d(?:{_TIME_PATTERN}(?:\.\d{{1,6}})?)?\z"
    return F.when(text.rlike(regex), text.try_cast("timestamp_ntz"))


def parse_export_timestamp(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd`` or ``dd-MM-yyyy`` with an optional `` HH:mm:ss``, returning null on failure."""
    iso_date = F.concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    return (
        F.when(text.rlike(rf"\A{_YEAR_PATTERN}-\d\d-\d\d(?:{_TIME_PATTERN})?\z"), text)
        .when(
            text.rlike(rf"\A\d\d-\d\d-{_YEAR_PATTERN}(?:{_TIME_PATTERN})?\z"),
            F.concat(iso_date, text.substr(11, 9)),
        )
        .try_cast("timestamp_ntz")
    )


def parse_with_pattern(text: Column, pattern: str) -> Column:
    """Parse a string with a Spark datetime pattern such as ``dd/MM/yyyy``, returning null on failure."""
    return F.when(
        F.try_to_timestamp(text, F.lit(pattern)).isNotNull(),
        F.to_timestamp_ntz(text, F.lit(pattern)),
    )


def timestamp_literal(value: date | datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Dates are interpreted as midnight."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time.min)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def day_of(timestamp_col: str) -> Column:
    """Cast a timestamp column to a date."""
    return F.col(timestamp_col).cast("date")


def week_of(timestamp_col: str) -> Column:
    """Return the start date of the week (Monday)."""
    return F.trunc(day_of(timestamp_col), "week")


def month_of(timestamp_col: str) -> Column:
    """Return the first day of the month."""
    return F.trunc(day_of(timestamp_col), "month")


def month_label(timestamp_col: str) -> Column:
    """Format the month as ``yyyy-MM``."""
    return day_of(timestamp_col).cast("string").substr(1, 7)


def calendar_months_between(start_col: str, end_col: str) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return (
        (F.year(end_col) - F.year(start_col)) * 12
        + F.month(end_col)
        - F.month(start_col)
    )


def epoch_microseconds(timestamp: Column) -> Column:
    """Return wall-clock microseconds since the epoch. ``timestamp_diff`` would apply the session zone's DST shifts."""
    minutes = (
        F.unix_date(timestamp.cast("date")).cast("long") * 24 + F.hour(timestamp)
    ) * 60 + F.minute(timestamp)
    return minutes * 60_000_000 + (
        F.date_part(F.lit("SECOND"), timestamp) * 1_000_000
    ).cast("long")
