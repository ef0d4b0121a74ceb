"""Reading the time forms found in posts and search requests."""

import re
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# created_at looks like "Wed Sep 14 23:30:00 -0700 2016". Spark cannot parse a
# day-of-week name, so the first four characters (weekday and space) are
# skipped unchecked and the rest is read with its own offset.
CREATED_AT_TAIL_FORMAT = "MMM dd HH:mm:ss Z yyyy"


def created_instant(created_at: Column) -> Column:
    """The UTC instant of a created_at text, null when it is not in that form."""
    return F.try_to_timestamp(F.substring(created_at, 5, 1 << 20), F.lit(CREATED_AT_TAIL_FORMAT))


def written_date(created_at: Column) -> Column:
    """``yyyy-MM-dd`` as written, in the text's own offset (not UTC).

    Null unless the whole text is a real time, so February 30 and hour 25
    give null.
    """
    local_day = F.try_to_date(
        F.concat(F.substring(created_at, 5, 7), F.substring(created_at, -4, 4)), "MMM dd yyyy"
    )
    return F.when(created_instant(created_at).isNotNull(), F.date_format(local_day, "yyyy-MM-dd"))


def written_hour(created_at: Column) -> Column:
    """The hour field (0-23) as written in created_at, null when unparseable."""
    return F.when(
        created_instant(created_at).isNotNull(), F.substring(created_at, 12, 2).cast("int")
    )


_BOUND_FORMATS = {12: "%Y%m%d%H%M", 14: "%Y%m%d%H%M%S"}


def parse_bound(text: str) -> datetime:
    """Parse a search bound, 12 digits yyyyMMddHHmm or 14 digits yyyyMMddHHmmss, as UTC.

    Anything else raises ``ValueError``.
    """
    if text is None or not re.fullmatch(r"\d{12}|\d{14}", text):
        raise ValueError(f"search bound must be 12 or 14 digits, got {text!r}")
    return datetime.strptime(text, _BOUND_FORMATS[len(text)]).replace(tzinfo=timezone.utc)


def bound_instant(bound: Column) -> Column:
    """Column form of :func:`parse_bound`: null for any other form."""
    with_zone = F.concat(bound, F.lit("+0000"))
    return (
        F.when(bound.rlike(r"^[0-9]{12}$"), F.try_to_timestamp(with_zone, F.lit("yyyyMMddHHmmZ")))
        .when(bound.rlike(r"^[0-9]{14}$"), F.try_to_timestamp(with_zone, F.lit("yyyyMMddHHmmssZ")))
    )


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """The instant truncated to its UTC hour."""
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / hour).cast("long") * hour)
