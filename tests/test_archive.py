from pyspark.sql import functions as F

from gustline.plans.archive import archive_topic, read_archive, topic_archive
from gustline.sources.tables import read_topic

from .records import topic


def test_a_repeated_run_adds_nothing_and_a_grown_topic_what_is_new(spark, sf0001, tmp_path):
    archive = str(tmp_path / "archive")
    first = sorted(map(tuple, topic_archive(spark, sf0001, archive).collect()))
    files = read_archive(spark, archive).inputFiles()
    assert first and sorted(map(tuple, topic_archive(spark, sf0001, archive).collect())) == first
    assert read_archive(spark, archive).inputFiles() == files
    kept = read_archive(spark, archive).where("topic = 'weather_data'").select("key", "value", "partition", "offset", "timestamp")
    assert kept.exceptAll(read_topic(spark, sf0001, "weather_data").distinct()).isEmpty()

    old = topic(spark, ["{}", None, "x"])
    archive_topic(old.where("offset < 2"), "other", archive)
    archive_topic(old.unionByName(old), "other", archive)
    rows = read_archive(spark, archive).where(F.col("topic") == "other").collect()
    assert sorted(r["offset"] for r in rows) == [0, 1, 2]
