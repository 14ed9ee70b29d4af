"""Time parsing, bucketing and formatting that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text times with a UTC offset, as alert and observation documents write them.
OFFSET_PATTERN = "yyyy-MM-dd'T'HH:mm:ssXXX"
_OFFSET_TEXT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}([+-]\d{2}:\d{2}|Z)$"
# UTC text without zone or with a trailing Z, with an optional fraction.
_UTC_TEXT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?$"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def parse_offset_time(text: Column, mode: str = "instant") -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` plus ``±HH:MM`` or ``Z``; anything else is NULL.

    ``instant`` gives the UTC instant the text names. ``wall_clock`` keeps the local
    clock reading and labels it UTC, discarding the offset.
    """
    valid = text.rlike(_OFFSET_TEXT)
    if mode == "instant":
        parsed = F.try_to_timestamp(text, F.lit(OFFSET_PATTERN))
    elif mode == "wall_clock":
        parsed = F.concat(F.substring(text, 1, 19), F.lit("Z")).try_cast("timestamp")
    else:
        raise ValueError(f"unknown offset mode {mode!r}; use 'instant' or 'wall_clock'")
    return F.when(valid, parsed)


def parse_utc_text(text: Column) -> Column:
    """Parse UTC text with or without a fraction or trailing Z; anything else is NULL."""
    bare = F.regexp_replace(text, "Z$", "")
    return F.when(text.rlike(_UTC_TEXT), F.concat(bare, F.lit("Z")).try_cast("timestamp"))


def event_time(fetched_at_text: Column) -> Column:
    """The alert event time: the fetch stamp as UTC, truncated to milliseconds."""
    ts = parse_utc_text(fetched_at_text)
    return F.timestamp_micros(F.unix_micros(ts) - F.pmod(F.unix_micros(ts), F.lit(1000)))


def bucket_start(ts: Column, size_micros: int) -> Column:
    """Start of the tumbling bucket of ``size_micros`` holding ``ts``, aligned to the epoch (UTC)."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(size_micros)))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, with microseconds as the fraction."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_SECOND))


def round_to_second(ts: Column) -> Column:
    """Round an instant half up to whole seconds."""
    us = F.unix_micros(ts) + F.lit(MICROS_PER_SECOND // 2)
    return F.timestamp_micros(us - F.pmod(us, F.lit(MICROS_PER_SECOND)))


def iso_stamp(ts: Column, zone_suffix: str = "") -> Column:
    """UTC text ``yyyy-MM-ddTHH:mm:ss``, then ``.ffffff`` unless the fraction is zero, then the suffix.

    Matches how the pollers stamp their fetch time (observations add ``Z``).
    Rendering uses the session time zone, which the jobs pin to UTC.
    """
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_SECOND))
    frac = F.when(micros == 0, F.lit("")).otherwise(F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
    return F.concat(whole, frac, F.lit(zone_suffix))
