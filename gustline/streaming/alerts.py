"""The alerts job: filter and enrich alert messages, keep the latest version per alert id.

Each micro-batch is enriched, checked against the table's constraints (refused
rows go to the table's rejects), reduced to the last accepted write per alert id and
upserted into the keyed table. The table stores each row's write order, so a record
that carries an older write, or comes twice, changes nothing, and ``insert_time``
(the key's first write) survives updates. Optionally the batch's net row changes
are published, from the same stored rows that the table takes over, so table and
changelog agree, also after a repeated batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators.alerts import accepted_alerts, enrich_alerts, latest_per_key, rejected_alerts, write_order
from ..operators.changelog import change_capture
from ..operators.decode import decode_alerts
from ..operators.upsert import upsert_merge
from ..schemas import ALERT_STORED_COLUMNS, ALERT_WRITTEN_COLUMNS, STORED_ALERT_SCHEMA
from ..sources.tables import stream_topic
from ..sources.upsert_table import UpsertTable, batch_label

ORDER_COL = "_write_order"
_ORDER_TYPE = T.StructType(
    [
        T.StructField("has_time", T.BooleanType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
)
TABLE_SCHEMA = T.StructType(STORED_ALERT_SCHEMA.fields + [T.StructField(ORDER_COL, _ORDER_TYPE)])


#: Parts of the alerts table. Each batch rewrites the parts of its keys, so a part of the final table should fit a few tasks.
BUCKETS = 64


def key_bucket(rows: DataFrame) -> Column:
    """The part of a table of alerts that stores a row, by a hash of its id."""
    return F.lpad(F.pmod(F.xxhash64("alert_id"), F.lit(BUCKETS)).cast("string"), 3, "0")


def alerts_table(spark: SparkSession, path: str) -> UpsertTable:
    """The stored alerts table, in hash buckets of the alert id."""
    return UpsertTable(spark, path, TABLE_SCHEMA, key_bucket)


def read_alerts(table: UpsertTable) -> DataFrame:
    """The stored alerts table as readers see it: the 18 stored columns."""
    return table.read().select(*ALERT_STORED_COLUMNS)


def read_alert_rejects(table: UpsertTable) -> DataFrame | None:
    """Every refused alert row with its reason (None if there are none)."""
    return table.read_log("rejects")


def read_alert_changes(table: UpsertTable) -> DataFrame | None:
    """The published changelog: every batch's net row changes."""
    return table.read_log("changes")


def key_writes(accepted: DataFrame) -> DataFrame:
    """Per alert id: its last accepted write in the batch, with write order and first write time."""
    ordered = accepted.withColumn(ORDER_COL, write_order())
    latest = latest_per_key(ordered.drop("partition", "offset", "event_time"), ["alert_id"], F.col(ORDER_COL))
    first_seen = ordered.groupBy("alert_id").agg(F.min("event_time").alias("_first_write"))
    return latest.join(first_seen, "alert_id")


class AlertsSink:
    """``foreachBatch`` sink upserting the alert messages of a batch of topic records into the alerts table."""

    def __init__(
        self,
        table: UpsertTable,
        as_of: Column | None = None,
        offset_mode: str = "instant",
        changelog_style: str | None = None,
        interrupt: Callable[[str, int], None] | None = None,
    ):
        self.table, self.as_of, self.offset_mode, self.changelog_style = table, as_of, offset_mode, changelog_style
        self.interrupt = interrupt or (lambda stage, batch_id: None)

    def _writes(self, records: DataFrame, batch: str, batch_id: int | None, clock: Column) -> DataFrame:
        """The last accepted write of each alert; refused rows go to the table's rejects."""
        enriched = enrich_alerts(decode_alerts(records), clock, self.offset_mode)
        self.table.write_log("rejects", batch, rejected_alerts(enriched).withColumn("batch_id", F.lit(batch_id).cast("long")))
        self.interrupt("rejects_written", batch_id)
        return key_writes(accepted_alerts(enriched)).persist()

    def _merged(self, stored: DataFrame, writes: DataFrame, clock: Column) -> DataFrame:
        return upsert_merge(stored, writes, ["alert_id"], ALERT_WRITTEN_COLUMNS, now=clock, order_col=ORDER_COL, batch_insert_time="_first_write")

    def _clock(self) -> Column:
        """One time for the whole batch, so that each of its steps judges activity alike."""
        return F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp") if self.as_of is None else self.as_of

    def __call__(self, records: DataFrame, batch_id: int) -> None:
        batch = batch_label(records, batch_id)
        if not self.table.is_staged(batch) and not self._stage(records, batch, batch_id):
            return
        self.interrupt("before_commit", batch_id)
        self.table.apply()

    def _stage(self, records: DataFrame, batch: str, batch_id: int) -> bool:
        """Prepare the new content of all parts with keys of this batch; False if it writes nothing."""
        clock = self._clock()
        writes = self._writes(records, batch, batch_id, clock)
        try:
            parts = self.table.parts(writes)
            stored = self.table.read(parts)
            if self.changelog_style:
                touched = stored.join(writes.select("alert_id"), "alert_id", "left_semi")
                before, after = (rows.select(*ALERT_STORED_COLUMNS) for rows in (touched, self._merged(touched, writes, clock)))
                changes = change_capture(before, after, ["alert_id"], ALERT_STORED_COLUMNS, self.changelog_style)
                self.table.write_log("changes", batch, changes.withColumn("batch_id", F.lit(batch_id).cast("long")))
                self.interrupt("changes_written", batch_id)
            if parts:
                self.table.stage(batch, self._merged(stored, writes, clock), parts)
        finally:
            writes.unpersist()
        return bool(parts)

    def rebuild(self, records: DataFrame) -> None:
        """Replace the table by what the given records alone make of it."""
        clock = self._clock()
        writes = self._writes(records, batch_label(records, None), None, clock)
        try:
            self.table.overwrite(self._merged(self.table.spark.createDataFrame([], TABLE_SCHEMA), writes, clock))
        finally:
            writes.unpersist()


def start_alerts_stream(
    spark: SparkSession,
    topic_path: str,
    table_path: str,
    checkpoint: str,
    as_of: Column | None = None,
    offset_mode: str = "instant",
    changelog_style: str | None = None,
    max_files_per_trigger: int | None = None,
    interrupt: Callable[[str, int], None] | None = None,
    trigger_interval: str | None = "10 seconds",
) -> StreamingQuery:
    """Start the alerts job on the alert topic, read from its earliest record.

    ``as_of`` defaults to the processing time of each micro-batch, as a live job
    judges activity when it writes. With ``trigger_interval`` the query keeps
    running; with ``None`` it merges everything available and stops.
    """
    records = stream_topic(spark, topic_path, max_files_per_trigger)
    sink = AlertsSink(alerts_table(spark, table_path), as_of, offset_mode, changelog_style, interrupt)
    writer = records.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=trigger_interval) if trigger_interval else writer.trigger(availableNow=True)
    return writer.start()


def run_alerts_stream(spark: SparkSession, topic_path: str, table_path: str, checkpoint: str, **options) -> UpsertTable:
    """Run the alerts job until every available record is merged, then return the table.

    ``options`` are those of ``start_alerts_stream``, except the trigger.
    """
    start_alerts_stream(spark, topic_path, table_path, checkpoint, trigger_interval=None, **options).awaitTermination()
    return alerts_table(spark, table_path)


def backfill_alerts(
    spark: SparkSession, records: DataFrame, table_path: str, as_of: Column | None = None, offset_mode: str = "instant"
) -> UpsertTable:
    """Rebuild the alerts table from a whole topic read as a batch, with the stream's rules."""
    table = alerts_table(spark, table_path)
    AlertsSink(table, as_of, offset_mode).rebuild(records)
    return table
