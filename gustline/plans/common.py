"""Shared inputs of the jobs: decoded topics, enriched alerts and stored-table states."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions.json import parse_objects
from ..functions.timefmt import event_time
from ..operators.alerts import accepted_alerts, enrich_alerts
from ..operators.decode import decode_alerts, decode_observations, distinct_records
from ..schemas import ALERT_STORED_COLUMNS
from ..session import pin_utc
from ..sources.tables import read_table, read_topic

OBSERVATION_TOPIC = "weather_data"
ALERT_TOPIC = "alert_messages"
SNAPSHOTS = "alert_snapshots"


def observations(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Decoded observation messages, one row per delivered (partition, offset).

    ``columns`` limits the decoded fields kept (the record id is always kept), so
    the copy-removing shuffle carries only what the caller uses.
    """
    pin_utc(spark)
    decoded = decode_observations(read_topic(spark, tables_dir, OBSERVATION_TOPIC), dedupe=False)
    return distinct_records(decoded, columns) if columns else distinct_records(decoded)


def alerts(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Decoded alert messages, one row per delivered (partition, offset)."""
    pin_utc(spark)
    decoded = decode_alerts(read_topic(spark, tables_dir, ALERT_TOPIC), dedupe=False)
    return distinct_records(decoded, columns) if columns else distinct_records(decoded)


def feed_clock(spark: SparkSession, tables_dir: str) -> Column:
    """Default ``as_of`` of a replay: the fetch time of the latest message in the feed.

    Judging a replayed history against the wall clock would mark every alert
    inactive; the feed's own last poll is the moment the table would have been read.
    """
    pin_utc(spark)
    fields = StructType([StructField("fetched_at", StringType())])
    fetched = parse_objects(read_topic(spark, tables_dir, ALERT_TOPIC), F.col("value").cast("string"), fields, ["fetched_at"], [])
    latest = fetched.agg(F.max(event_time(F.col("m.fetched_at"))).alias("t")).first()["t"]
    return F.lit(latest).cast("timestamp") if latest is not None else F.current_timestamp()


def no_clock() -> Column:
    """``as_of`` for reports that show no activity flag, and so need no pass over the feed to find its end."""
    return F.lit(None).cast("timestamp")


def as_clock(value) -> Column:
    """A clock parameter (Column, datetime or timestamp text) as a timestamp Column."""
    if isinstance(value, Column):
        return value
    return F.lit(value).cast("timestamp")


def enriched_alerts(spark: SparkSession, tables_dir: str, as_of=None, offset_mode: str = "instant") -> DataFrame:
    """Kept (Moderate or worse), enriched alert messages."""
    decoded = alerts(spark, tables_dir)
    clock = feed_clock(spark, tables_dir) if as_of is None else as_of
    return enrich_alerts(decoded, clock, offset_mode)


def accepted_writes(spark: SparkSession, tables_dir: str, as_of=None, offset_mode: str = "instant") -> DataFrame:
    """Enriched alerts that pass the stored table's constraints: the writes the table sees."""
    return accepted_alerts(enriched_alerts(spark, tables_dir, as_of, offset_mode))


def snapshot(spark: SparkSession, tables_dir: str, snapshot_id: int) -> DataFrame:
    """One state of the stored alerts table (18 columns, one row per alert_id)."""
    pin_utc(spark)
    rows = read_table(spark, tables_dir, SNAPSHOTS).where(F.col("snapshot_id") == snapshot_id)
    # Rows of one state that share an alert_id are copies, so removing whole-row duplicates leaves one per key.
    # Partitioning by the key first lets the duplicate removal and later joins on alert_id share one shuffle.
    return rows.select(*ALERT_STORED_COLUMNS).repartition("alert_id").distinct()


def snapshot_time(spark: SparkSession, tables_dir: str, snapshot_id: int):
    """When a stored-table state was taken."""
    row = read_table(spark, tables_dir, SNAPSHOTS).where(F.col("snapshot_id") == snapshot_id).agg(F.max("taken_at").alias("t")).first()
    return row["t"]
