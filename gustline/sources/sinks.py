"""Sinks: keyed JSON messages to a topic (Kafka or a folder of segments), rejects tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import TOPIC_SCHEMA
from ..session import new_run_folder
from .tables import path_exists

#: Readers of a folder skip names that start like this.
_OFFSETS = "_next_offsets"


def as_topic_records(df: DataFrame, key: Column, value: Column, timestamp: Column | None = None, partitions: int = 3) -> DataFrame:
    """Rows -> topic records (key, value, partition, offset, timestamp) for a file-backed topic.

    The partition is chosen by key, as a keyed producer would; the offset is unique
    within the written segment and increases within each writing task.
    """
    ts = F.current_timestamp() if timestamp is None else timestamp
    return df.select(
        key.cast("binary").alias("key"),
        value.cast("binary").alias("value"),
        F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int").alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        ts.cast("timestamp").alias("timestamp"),
    )


def _next_offsets(spark: SparkSession, folder: str) -> dict[int, int]:
    """The next free offset of each topic partition, from the small table kept beside the records."""
    if path_exists(spark, f"{folder}/{_OFFSETS}"):
        kept = spark.read.parquet(f"{folder}/{_OFFSETS}")
    elif path_exists(spark, folder):  # written by something else: its records are read once
        kept = spark.read.schema(TOPIC_SCHEMA).parquet(folder).select("partition", (F.col("offset") + 1).alias("next"))
    else:
        return {}
    return {r["partition"]: r["next"] for r in kept.groupBy("partition").agg(F.max("next").alias("next")).collect()}


def write_topic_segment(records: DataFrame, folder: str) -> str:
    """Append one segment of topic records under ``folder``; a file-topic stream picks it up.

    Offsets continue after those that the topic partition already holds, in the order of the records' own. They are
    reserved in a small table before the records appear, so a poll that dies leaves a gap and none is given twice. A
    topic takes one writer at a time.
    """
    spark, staged = records.sparkSession, new_run_folder(records.sparkSession, "segment")
    records.write.parquet(staged)
    segment, start = spark.read.schema(TOPIC_SCHEMA).parquet(staged), _next_offsets(spark, folder)
    sizes = segment.groupBy("partition").agg((F.max("offset") + 1).alias("n")).collect()
    if not sizes:
        return folder
    ends = [(r["partition"], start.get(r["partition"], 0) + r["n"]) for r in sizes]
    spark.createDataFrame(ends, "partition int, next long").coalesce(1).write.mode("append").parquet(f"{folder}/{_OFFSETS}")
    first = F.create_map(*[F.lit(x) for r in sizes for x in (r["partition"], start.get(r["partition"], 0))])
    segment.withColumn("offset", F.col("offset") + first[F.col("partition")]).write.mode("append").parquet(folder)
    return folder


def write_kafka(df: DataFrame, key: Column, value: Column, bootstrap_servers: str, topic: str, **options: str) -> None:
    """Publish keyed messages to Kafka (needs Spark's Kafka connector); client settings pass as ``kafka.*``."""
    writer = df.select(key.cast("string").alias("key"), value.cast("string").alias("value")).write.format("kafka")
    writer = writer.option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()


def write_rejects(rejects: DataFrame, folder: str) -> str:
    """Append refused rows with their reason to a rejects table."""
    rejects.write.mode("append").parquet(folder)
    return folder
