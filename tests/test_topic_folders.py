"""Topics stored as several files, in any order, written by several polls or read with a new checkpoint."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from gustline.sources.sinks import as_topic_records, write_topic_segment
from gustline.sources.tables import read_topic, table_path

from .records import topic


@pytest.fixture(scope="module")
def split_tables(spark, sf0001, tmp_path_factory):
    """Both topics as folders of three files each, the records shuffled over them."""
    folder = str(tmp_path_factory.mktemp("split"))
    for name in ("weather_data", "alert_messages"):
        read_topic(spark, sf0001, name).repartition(3, F.xxhash64("partition", "offset")).write.parquet(table_path(folder, name))
    return folder


def _rounded(rows):
    return sorted([tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows.collect()], key=str)


def _poll(spark, degrees):
    # Made-up readings, one per poll.
    rows = spark.createDataFrame([("c", json.dumps({"temperature_c": degrees, "location": {"city": "C"}}))], "k string, v string")
    return as_topic_records(rows, F.col("k"), F.col("v"), F.lit(dt.datetime(2026, 3, 1, 12)))


def test_a_poll_reads_the_next_offsets_and_not_the_topic(spark, tmp_path):
    folder = str(tmp_path / "topic")
    for degrees in (1.0, 3.0):
        write_topic_segment(_poll(spark, degrees), folder)
    # Records that the writer never looks at: the table of next offsets decides.
    topic(spark, ["{}"], start_offset=1 << 60).write.mode("append").parquet(folder)
    write_topic_segment(_poll(spark, 5.0), folder)
    sent = {json.loads(r["value"]).get("temperature_c"): r["offset"] for r in spark.read.parquet(folder).collect()}
    assert sent[1.0] < sent[3.0] < sent[5.0] < sent[None] == 1 << 60


def test_a_topic_written_by_others_is_continued(spark, tmp_path):
    folder = str(tmp_path / "topic")
    spread = topic(spark, ["{}"] * 3, start_offset=5)
    spread.unionByName(spread.withColumn("partition", F.lit(1))).unionByName(spread.withColumn("partition", F.lit(2))).write.parquet(folder)
    write_topic_segment(_poll(spark, 5.0), folder)
    assert spark.read.parquet(folder).where("offset > 7").count() == 1
    write_topic_segment(_poll(spark, 5.0).limit(0), folder)
    assert spark.read.parquet(folder).count() == 10
