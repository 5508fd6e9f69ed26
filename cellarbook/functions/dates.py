"""Date parsers that return null for malformed or invalid dates instead of failing the job.

A regex validates the format and a cast validates the calendar date, so results are independent of the
session time zone and ``timeParserPolicy``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    concat_ws,
    get,
    lit,
    make_timestamp_ntz,
    replace,
    split,
    substring_index,
    timestamp_add,
    unix_micros,
    when,
)

from cellarbook.functions.text import is_full_match

_YEAR = "(?!0000)[0-9]{4}"

# Month names as displayed on order pages.
MONTH_NAMES = "January February March April May June July August September October November December".split()


def parse_export_date(text: Column) -> Column:
    """Parse a month/day/year date, such as ``3/7/2019`` or ``03/07/2019``."""
    month_and_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    iso_text = concat_ws("-", substring_index(text, "/", -1), month_and_day)
    return when(
        is_full_match(text, f"[0-9]{{1,2}}/[0-9]{{1,2}}/{_YEAR}"), iso_text
    ).try_cast("date")


def parse_display_date(text: Column) -> Column:
    """Parse a date in either order page format: ``7 March 2024`` or ``2024-03-07``."""
    day, month_name, year = (get(split(text, " "), index) for index in range(3))
    month = array_position(lit(MONTH_NAMES), month_name).cast("string")
    is_long_date = is_full_match(
        text, f"[0-9]{{1,2}} (?:{'|'.join(MONTH_NAMES)}) {_YEAR}"
    )
    is_iso_date = is_full_match(text, f"{_YEAR}-[0-9]{{2}}-[0-9]{{2}}")
    return (
        when(is_long_date, concat_ws("-", year, month, day))
        .when(is_iso_date, text)
        .try_cast("date")
    )


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a TIMESTAMP to a TIMESTAMP_NTZ in UTC, which is how the tables store timestamps."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), lit("1970-01-01").cast("timestamp_ntz")
    )


def start_of_hour(timestamp: Column) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour. ``date_trunc`` would convert it through the session time zone."""
    return _make_timestamp_on_date(timestamp, F.hour(timestamp), lit(0))


def start_of_minute(timestamp: Column) -> Column:
    return _make_timestamp_on_date(timestamp, F.hour(timestamp), F.minute(timestamp))


def _make_timestamp_on_date(timestamp: Column, hour: Column, minute: Column) -> Column:
    date = timestamp.cast("date")
    return make_timestamp_ntz(
        F.year(date), F.month(date), F.day(date), hour, minute, lit(0)
    )
