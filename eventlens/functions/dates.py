"""Start-time parsing.

Start times are published as ISO 8601 text with a UTC offset.  The local
calendar date comes from the text before the first ``T``; the wall-clock start
comes from the written date and time, so the weekday and the local time follow
the organiser's clock and never the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full timestamp with seconds and an offset: Z, +HH:MM or +HHMM.
ISO_OFFSET = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:?\d\d)\z"
# A bare calendar date.
ISO_DATE = r"^\d{4}-\d\d-\d\d\z"

# English day names, Monday first; the position is the weekday number.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def utc_date(instant: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(instant) / 86_400_000_000).cast("int"))


def time_text(raw: Column) -> Column:
    """Text after the first ``T`` up to any second ``T``; null without a ``T``."""
    return F.when(raw.contains("T"), F.get(F.split(raw, "T"), 1))


def event_date(raw: Column) -> Column:
    """Calendar date written before the first ``T``; null unless a real ``YYYY-MM-DD``."""
    head = F.substring_index(raw, "T", 1)
    return F.when(head.rlike(ISO_DATE), F.try_to_date(head, "yyyy-MM-dd"))


def event_month(date: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(date, "month")


def starts_at_local(raw: Column) -> Column:
    """Written date and time as a wall-clock ``timestamp_ntz``.

    Only a full ``YYYY-MM-DDTHH:MM:SS`` followed by an offset qualifies, and it
    must be a real date and time.
    """
    return F.when(raw.rlike(ISO_OFFSET), F.substring(raw, 1, 19).try_cast("timestamp_ntz"))


def starts_at(raw: Column) -> Column:
    """The same text as an instant, with its offset applied."""
    offset = F.substring(raw, 20, 6)
    colon_offset = F.when(
        offset == "Z", F.lit("Z")
    ).otherwise(F.concat(F.substring(offset, 1, 3), F.lit(":"), F.substring(F.regexp_replace(offset, ":", ""), 4, 2)))
    text = F.concat(F.substring(raw, 1, 19), colon_offset)
    return F.when(
        starts_at_local(raw).isNotNull(),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
    )


def local_time(local: Column) -> Column:
    """``HH:MM:SS`` of a wall-clock timestamp.

    Read off its text: formatting would go through the session time zone, where the
    time may not exist.
    """
    return F.substring(local.cast("string"), 12, 8)


def weekday(local: Column) -> Column:
    """Full English day name of a wall-clock timestamp."""
    return F.when(local.isNotNull(), F.get(F.array(*[F.lit(d) for d in WEEKDAYS]), F.weekday(local.cast("date"))))


def weekday_no(day: Column) -> Column:
    """1 for Monday to 7 for Sunday; null for anything else."""
    pos = F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS]), day)
    return F.when(pos > 0, pos.cast("int"))


def start_time_columns(raw: Column) -> dict[str, Column]:
    """All derived start-time columns of one raw text, by output name."""
    local = starts_at_local(raw)
    date = event_date(raw)
    return {
        "time_text": time_text(raw),
        "event_date": date,
        "event_month": event_month(date),
        "starts_at_local": local,
        "starts_at": starts_at(raw),
        "local_time": local_time(local),
        "weekday": weekday(local),
    }
