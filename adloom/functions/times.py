"""Time expressions whose results do not depend on the session time zone.

An *instant* is a `timestamp`; a *wall time* is a `timestamp_ntz`. Spark's casts between the two,
and `date_format` and `date_trunc` on either, use the session time zone and shift times that fall
in its daylight-saving gaps. This module avoids those operations.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = "UTC"
# The warehouse's time zone, as a region ID (with historical offsets) and as its current offset.
LOCAL_ZONE = "Asia/Ho_Chi_Minh"
LOCAL_OFFSET = "+07:00"

# Datetime formats for `format_wall_time`.
SQL_FORMAT = "yyyy-MM-dd HH:mm:ss"
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
API_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
DAY_FIRST_FORMAT = "dd/MM/yyyy HH:mm:ss"
HOUR_KEY_FORMAT = "yyyy/MM/dd/HH"

# Regex patterns for `parse_wall_time`.
DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
SQL_TIME_PATTERN = rf"{DATE_PATTERN} \d\d:\d\d:\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
ISO_LOCAL_PATTERN = rf"{DATE_PATTERN}(?:{_TIME_PATTERN})?"
_ISO_OFFSET_PATTERN = rf"{DATE_PATTERN}{_TIME_PATTERN}(?:Z|[+-]\d\d:?\d\d)"
_DAY_FIRST_PATTERN = r"(\d\d?)/(\d\d?)/(\d{4}) (\d\d?:\d\d?:\d\d?)"

_NTZ_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"^ *{pattern} *\z")


def read_instant(text: Column) -> Column:
    """Parse an ISO date or datetime as an instant, assuming UTC if it has no offset."""
    with_offset = F.when(
        _matches_pattern(text, _ISO_OFFSET_PATTERN), F.trim(text).try_cast("timestamp")
    )
    return F.coalesce(to_instant(parse_wall_time(text)), with_offset)


def parse_wall_time(text: Column, pattern: str = ISO_LOCAL_PATTERN) -> Column:
    """Parse a year-first date or datetime without an offset as a wall time."""
    return F.when(_matches_pattern(text, pattern), text.try_cast("timestamp_ntz"))


def read_day_first(text: Column) -> Column:
    """Parse `day/month/year hour:minute:second` as a wall time. Zero padding is optional."""
    year_first = F.regexp_replace(text, _DAY_FIRST_PATTERN, "$3-$2-$1 $4")
    return F.when(
        _matches_pattern(text, _DAY_FIRST_PATTERN), year_first.try_cast("timestamp_ntz")
    )


def parse_epoch_seconds(text: Column) -> Column:
    """Parse epoch seconds of up to ten digits as an instant."""
    return F.timestamp_seconds(
        F.when(_matches_pattern(text, r"\d{1,10}"), text.try_cast("bigint"))
    )


def to_wall_time(instant: Column, zone: str = UTC) -> Column:
    """Convert an instant to a wall time in `zone`."""
    utc_time = F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), F.expr(_NTZ_EPOCH)
    )
    return (
        utc_time
        if zone == UTC
        else F.convert_timezone(F.lit(UTC), F.lit(zone), utc_time)
    )


def to_instant(wall_time: Column, zone: str = UTC) -> Column:
    """Convert a wall time in `zone` to an instant."""
    utc_time = (
        wall_time
        if zone == UTC
        else F.convert_timezone(F.lit(zone), F.lit(UTC), wall_time)
    )
    return F.timestamp_seconds((utc_time - F.expr(_NTZ_EPOCH)).cast("decimal(20,6)"))


def day_of(instant: Column, zone: str = UTC) -> Column:
    """Return the date of `instant` in `zone`."""
    return to_wall_time(instant, zone).cast("date")


def month_of(instant: Column) -> Column:
    """Return the first day of the UTC month containing `instant`."""
    return F.trunc(day_of(instant), "month")


def truncate_to_hour(wall_time: Column) -> Column:
    """Truncate a wall time to the start of its hour."""
    return F.timestamp_add(
        "HOUR", F.hour(wall_time), wall_time.cast("date").cast("timestamp_ntz")
    )


def to_epoch_seconds(instant: Column) -> Column:
    """Convert an instant to whole epoch seconds, truncating toward zero."""
    return F.call_function("div", F.unix_micros(instant), F.lit(1_000_000))


def format_wall_time(wall_time: Column, pattern: str = SQL_FORMAT) -> Column:
    """Format a wall time using a Spark datetime pattern."""
    # Unlike `date_format`, the CSV writer does not apply the session time zone.
    options = {"timestampNTZFormat": pattern, "sep": "\t"}
    return F.when(wall_time.isNotNull(), F.to_csv(F.struct(wall_time), options))


def month_bounds(wall_time: Column) -> tuple[Column, Column]:
    """Shift `wall_time` to the first and last day of its month, preserving the time of day."""
    day = wall_time.cast("date")
    first_day = F.trunc(day, "month")
    last_day = F.last_day(day)
    return (
        F.timestamp_add("DAY", F.datediff(first_day, day), wall_time),
        F.timestamp_add("DAY", F.datediff(last_day, day), wall_time),
    )


def shift_wall_time(
    wall_time: Column,
    months: int = 0,
    days: int = 0,
    hours: int = 0,
    minutes: int = 0,
    forward: bool = False,
) -> Column:
    """Shift a wall time backward, or forward if `forward` is true.

    Months are applied first, clamping to the last day of the target month.
    """
    sign = 1 if forward else -1
    shifted = F.timestamp_add("MONTH", F.lit(sign * months), wall_time)
    return F.timestamp_add(
        "MINUTE", F.lit(sign * ((days * 24 + hours) * 60 + minutes)), shifted
    )


def is_off_hours(wall_time: Column, from_hour: int = 7, to_hour: int = 22) -> Column:
    """Check whether the hour of `wall_time` is not strictly between `from_hour` and `to_hour`."""
    return ~F.hour(wall_time).between(from_hour + 1, to_hour - 1)
