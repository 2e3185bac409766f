"""Mixed-format date parsing and date arithmetic for reports."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    concat_ws,
    find_in_set,
    lit,
    lower,
    regexp_extract,
    replace,
    substring,
    substring_index,
    trim,
    trunc,
    try_to_date,
    when,
)

from orderlens.functions.text import ColumnOrName, as_column

# English month names, independent of the locale.
MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)
_SHORT_NAMES = tuple(name[:3] for name in MONTH_NAMES)

_YEAR = r"(?!0000)\d{4}"
_MONTH = r"(?:0?[1-9]|1[0-2])"
_MONTH_FIRST = rf"\A{_MONTH}/\d\d?/{_YEAR}\z"
_YEAR_FIRST = rf"\A{_YEAR}([-/]){_MONTH}\1\d\d?\z"
_MONTH_BY_NAME = rf"\A(?i:{'|'.join(_SHORT_NAMES + MONTH_NAMES)}) (\d\d?), {_YEAR}\z"


def parse_date(text: ColumnOrName, extra_formats: Sequence[str] = ()) -> Column:
    """Parse ``3/5/2024``, ``2024-03-05``, ``2024/03/05``, ``Mar 05, 2024`` or ``March 5, 2024``.

    Other formats and invalid calendar dates return null. Day-first dates and two-digit years are
    ambiguous and are not inferred; to parse them, pass Spark datetime patterns in
    ``extra_formats``, which are tried last.

    Each format is detected by regex and then rearranged to year-month-day. Trying each date
    parser in turn would incur an exception per failed attempt.
    """
    trimmed = trim(text)
    dash_separated = replace(trimmed, lit("/"), lit("-"))
    year = substring(trimmed, -4, 4)
    month = find_in_set(lower(substring(trimmed, 1, 3)), lit(",".join(_SHORT_NAMES)))
    day = regexp_extract(trimmed, _MONTH_BY_NAME, 1)
    from_month_first = concat_ws("-", year, substring_index(dash_separated, "-", 2))
    from_month_name = concat_ws("-", year, month.cast("string"), day)
    year_month_day = (
        when(trimmed.rlike(_MONTH_FIRST), from_month_first)
        .when(trimmed.rlike(_YEAR_FIRST), dash_separated)
        .when(trimmed.rlike(_MONTH_BY_NAME), from_month_name)
    )
    fallbacks = [try_to_date(trimmed, pattern) for pattern in extra_formats]
    return coalesce(year_month_day.try_cast("date"), *fallbacks)


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_number(date_col: ColumnOrName) -> Column:
    """Return the number of months since January 1970, for month arithmetic."""
    return (F.year(date_col) - 1970) * 12 + F.month(date_col) - 1


def month_from_number(month_index: ColumnOrName) -> Column:
    """Convert a :func:`month_number` index to the first day of that month."""
    return add_months(lit("1970-01-01").cast("date"), as_column(month_index))


def utc_timestamp_literal(timestamp: datetime | None = None) -> Column:
    """Return a UTC ``timestamp_ntz`` literal, defaulting to now. Naive input is treated as UTC.

    The current time is read once on the driver, so retried tasks write the same value.
    """
    timestamp = timestamp or datetime.now(timezone.utc)
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(timestamp.isoformat()).cast("timestamp_ntz")
