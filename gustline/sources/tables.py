"""Reading the input tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..schemas import TOPIC_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    """Where input table ``name`` lives under ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark reads."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()).exists(location)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table (``<tables_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_topic(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A topic replayed from Parquet, with the Kafka source's record columns."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(table_path(tables_dir, name))


def stream_topic(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A topic as an unbounded stream from its earliest record.

    ``path`` is one Parquet file or a folder of them (the topic's segments); each
    trigger picks up files not yet seen. The checkpoint remembers which files were
    read, so a restart resumes where the last committed batch stopped.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"no topic at {path}")
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # The stream reader takes a plain path for a folder only; a pattern may name either.
    folder, name = os.path.split(path.rstrip("/"))
    return reader.parquet(f"{folder}/{{{name}}}")


def stream_kafka_topic(spark: SparkSession, bootstrap_servers: str, topic: str, **options: str) -> DataFrame:
    """The same topic read from Kafka from its earliest offset (needs Spark's Kafka connector)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select("key", "value", "partition", "offset", "timestamp")
