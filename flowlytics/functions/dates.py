"""Date and timestamp helpers. Arithmetic is epoch-based, so it ignores the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowlytics.functions.text import matches
from flowlytics.programme import DAY_START_HOUR, DATE_PLACEHOLDER

HOUR = 3600
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

# Sentinel in epoch microseconds that sorts after any real timestamp.
NEVER = 2**63 - 1

_INPUT_DATE_PATTERN = "([0-9]{1,2})/([0-9]{1,2})/(19[0-9]{2}|2[0-9]{3})"
_SERVER_TIMESTAMP_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z"
)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Return a UTC timestamp literal."""
    return F.lit(as_utc(dt))


def in_time_range(time: str, start: datetime | None, end: datetime | None) -> Column:
    """Build the predicate ``start <= time < end``, where either bound may be None.

    The interval is half-open so that adjacent ranges don't overlap.
    """
    condition = F.lit(True)
    if start is not None:
        condition &= F.col(time) >= timestamp_literal(start)
    if end is not None:
        condition &= F.col(time) < timestamp_literal(end)
    return condition


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds from ``start`` to ``end``, with microsecond precision."""
    return micros_between(start, end) / MICROS_PER_SECOND


def period_number(time: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods of the given length between the epoch and ``time``."""
    return F.floor(F.unix_seconds(time) / period_seconds)


def local_day(time: Column | str, start_hour: int = DAY_START_HOUR) -> Column:
    """Return the local date of a timestamp, where days start at ``start_hour`` UTC."""
    epoch_days = F.floor((F.unix_seconds(time) - start_hour * HOUR) / DAY)
    return F.date_from_unix_date(epoch_days.cast("int"))


def utc_day(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return local_day(time, start_hour=0)


def local_month(time: Column | str) -> Column:
    """Return the first day of a timestamp's local month."""
    return F.trunc(local_day(time), "month")


def day_start(day: Column | str, start_hour: int = DAY_START_HOUR) -> Column:
    """Return the timestamp at which a local day starts."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * DAY + start_hour * HOUR)


def parse_typed_date(text: Column | str) -> Column:
    """Parse a day/month/year string in the years 1900 to 2999, returning null for other input."""
    year_first = F.regexp_replace(text, _INPUT_DATE_PATTERN, "$3-$2-$1")
    return F.when(matches(text, _INPUT_DATE_PATTERN), year_first.try_cast("date"))


def without_date_remarks(text: Column) -> Column:
    """Replace the date placeholder and values too long to be a date with null.

    Other values pass through without being parsed.
    """
    return F.when(
        (text != DATE_PLACEHOLDER) & (F.length(text) <= len("DD/MM/YYYY")), text
    )


def parse_server_time(text: Column) -> Column:
    """Parse a timestamp like 2016-05-06T06:00:00.000000Z, returning null for other input."""
    return F.when(matches(text, _SERVER_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def format_server_time(time: Column) -> Column:
    """Format a timestamp as an ISO 8601 string like 2016-05-06T06:00:00.000000Z."""

    def format_component(value: Column, modulus: int, width: int) -> Column:
        return F.lpad(F.pmod(value, F.lit(modulus)).cast("string"), width, "0")

    time_of_day = F.concat_ws(
        ":",
        format_component(period_number(time, HOUR), 24, 2),
        format_component(period_number(time, 60), 60, 2),
        format_component(F.unix_seconds(time), 60, 2),
    )
    fraction = format_component(F.unix_micros(time), MICROS_PER_SECOND, 6)
    day = utc_day(time).cast("string")
    return F.concat(day, F.lit("T"), time_of_day, F.lit("."), fraction, F.lit("Z"))


def parse_day_argument(text: str) -> date:
    """Parse a DD/MM/YYYY job argument. Raises ValueError if it is not a valid date."""
    try:
        return datetime.strptime(text, "%d/%m/%Y").date()
    except ValueError:
        raise ValueError(f"{text!r} is not a date written as DD/MM/YYYY") from None
