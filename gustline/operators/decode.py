"""Decoding topic records into typed messages, and quarantining the rest.

Both topics carry UTF-8 JSON. A record is decoded only when its value is a JSON
object; fields match by exact name, missing fields and JSON null give NULL, and
wrongly typed fields degrade to NULL instead of failing the record. Copies of one
(partition, offset) are the same delivery and collapse to one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.json import json_kind, lenient_number, parse_objects
from ..schemas import ALERT_FIELDS, ALERT_WIRE_SCHEMA, OBSERVATION_NUMBER_FIELDS, OBSERVATION_WIRE_SCHEMA

RECORD_ID = ["partition", "offset"]


def distinct_records(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (partition, offset): redelivered copies are identical, keep one.

    Identical copies agree on every column, so a plain ``distinct`` removes them
    exactly and stays a hash aggregate. With ``columns``, only those columns (plus
    the record id) are kept first, so the shuffle carries only what the caller needs.
    """
    if columns is None:
        return records.distinct()
    keep = RECORD_ID + [c for c in columns if c not in RECORD_ID]
    return records.select(*keep).distinct()


# Text fields nearly every message carries; used to recognise complete objects cheaply.
_OBSERVATION_PROBE = ["station_id", "fetched_at", "observation_time"]
_ALERT_PROBE = ["id", "city", "fetched_at"]


def decode_observations(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Topic records -> observation rows with the declared 15 fields (location flattened)."""
    keyed = records.select("partition", "offset", "timestamp", F.col("key").cast("string").alias("key"), "value")
    parsed = parse_objects(
        keyed, F.col("value").cast("string"), OBSERVATION_WIRE_SCHEMA, _OBSERVATION_PROBE, ["partition", "offset", "timestamp", "key"]
    )
    out = parsed.select(
        "partition",
        "offset",
        "timestamp",
        "key",
        F.col("m.station_id").alias("station_id"),
        F.col("m.observation_time").alias("observation_time"),
        *[lenient_number(F.col(f"m.{f}")).alias(f) for f in OBSERVATION_NUMBER_FIELDS],
        F.col("m.text_description").alias("text_description"),
        F.col("m.icon").alias("icon"),
        F.col("m.present_weather").alias("present_weather"),
        F.col("m.fetched_at").alias("fetched_at"),
        F.col("m.location.city").alias("city"),
        lenient_number(F.col("m.location.latitude")).alias("latitude"),
        lenient_number(F.col("m.location.longitude")).alias("longitude"),
    )
    return distinct_records(out) if dedupe else out


def decode_alerts(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Topic records -> alert rows with the declared 15 text fields."""
    keyed = records.select("partition", "offset", "timestamp", F.col("key").cast("string").alias("key"), "value")
    parsed = parse_objects(keyed, F.col("value").cast("string"), ALERT_WIRE_SCHEMA, _ALERT_PROBE, ["partition", "offset", "timestamp", "key"])
    out = parsed.select("partition", "offset", "timestamp", "key", *[F.col(f"m.{f}").alias(f) for f in ALERT_FIELDS])
    return distinct_records(out) if dedupe else out


def malformed_records(records: DataFrame, topic: str) -> DataFrame:
    """Records decoding skips, with the reason: 'empty', 'not_json' or 'not_object'."""
    kind = json_kind(F.col("value").cast("string"))
    return distinct_records(
        records.select(
            F.lit(topic).alias("topic"),
            "partition",
            "offset",
            F.col("key").cast("string").alias("key"),
            kind.alias("reason"),
        ).where(F.col("reason") != "object")
    )
