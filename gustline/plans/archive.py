"""A daily history of the message topics, which themselves keep records for seven days only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.timefmt import utc_date
from ..operators.decode import RECORD_ID
from ..schemas import TOPIC_SCHEMA
from ..session import new_run_folder, pin_utc
from ..sources.tables import path_exists, read_topic
from .common import ALERT_TOPIC, OBSERVATION_TOPIC

_ARCHIVE_SCHEMA = T.StructType([*TOPIC_SCHEMA.fields, T.StructField("topic", T.StringType()), T.StructField("day", T.DateType())])


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Every archived record, with its topic and UTC day; filters on these two read only their folders."""
    rows = spark.read.schema(_ARCHIVE_SCHEMA)
    return rows.parquet(archive) if path_exists(spark, archive) else spark.createDataFrame([], _ARCHIVE_SCHEMA)


def archive_topic(records: DataFrame, topic: str, archive: str) -> None:
    """Add the records of ``topic`` that the archive lacks, as they are, by day of their timestamp.

    A record is known by partition and offset. Only the days that the topic still holds are looked up. A run that dies
    may leave some records archived; the next one adds the rest.
    """
    spark = records.sparkSession
    dated = records.select(*TOPIC_SCHEMA.names, F.lit(topic).alias("topic"), utc_date(F.col("timestamp")).alias("day"))
    days = [r["day"] for r in dated.select("day").distinct().collect()]
    known = read_archive(spark, archive).where((F.col("topic") == topic) & F.col("day").isin(days)).select("day", *RECORD_ID)
    missing = dated.join(known, ["day", *RECORD_ID], "left_anti").dropDuplicates(["day", *RECORD_ID])
    missing.hint("rebalance", "day").write.mode("append").partitionBy("topic", "day").parquet(archive)


def topic_archive(spark: SparkSession, tables_dir: str, archive: str | None = None) -> DataFrame:
    """Archive both message topics, and describe what the archive holds by topic, day and partition."""
    pin_utc(spark)
    archive = archive or new_run_folder(spark, "topic-archive")
    for topic in (OBSERVATION_TOPIC, ALERT_TOPIC):
        archive_topic(read_topic(spark, tables_dir, topic), topic, archive)
    return read_archive(spark, archive).groupBy("topic", "day", "partition").agg(
        F.count("*").alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count_distinct("key").alias("keys"),
        F.sum(F.octet_length("value").cast("long")).alias("value_bytes"),
    )
