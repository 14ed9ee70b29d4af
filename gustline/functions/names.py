"""City names, coordinates and request URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_BASE_URL = "https://wx.example.net"


def display_name(slug: Column) -> Column:
    """``o'brien_crossing`` -> ``O'Brien Crossing``.

    Underscores become spaces; a letter is upper-cased when it starts the text or
    follows a non-letter, and lower-cased otherwise. Unicode letters count as letters.
    """
    chars = F.split(F.replace(slug, F.lit("_"), F.lit(" ")), "")

    def recase(c: Column, i: Column) -> Column:
        starts_word = (i == 0) | ~F.get(chars, i - 1).rlike(r"\p{L}")
        return F.when(starts_word, F.upper(c)).otherwise(F.lower(c))

    return F.when(slug == "", slug).otherwise(F.array_join(F.transform(chars, recase), ""))


def coordinate_text(value: Column) -> Column:
    """A coordinate in its shortest decimal form with at least one fractional digit (-74.006, 40.0)."""
    text = value.cast("string")
    plain = F.regexp_replace(text.cast("decimal(38,20)").cast("string"), r"(\.[0-9]+?)0+$", "$1")
    return F.when(text.contains("E"), plain).otherwise(text)


def point_url(lat: Column, lon: Column, base: str = DEFAULT_BASE_URL) -> Column:
    """The grid-point lookup URL of a location."""
    return F.concat(F.lit(f"{base}/points/"), coordinate_text(lat), F.lit(","), coordinate_text(lon))


def active_alerts_url(lat: Column, lon: Column, base: str = DEFAULT_BASE_URL) -> Column:
    """The active-alerts URL for a location's point."""
    return F.concat(F.lit(f"{base}/alerts/active?point="), coordinate_text(lat), F.lit(","), coordinate_text(lon))


def latest_observation_url(station_id: Column, base: str = DEFAULT_BASE_URL) -> Column:
    """The latest-observation URL of a station."""
    return F.concat(F.lit(f"{base}/stations/"), station_id, F.lit("/observations/latest"))
