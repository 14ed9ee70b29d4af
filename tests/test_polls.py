"""Whole polls against recorded answers, and the averages topic replayed in parts."""

import os

import pytest
from pyspark.sql import functions as F
from gustline.plans import  polls
from gustline.sources.tables import read_table


def test_two_alert_polls_add_to_one_topic(spark, sf0001, tmp_path):
    topic, reports = str(tmp_path / "topic"), [str(tmp_path / n) for n in "ab"]
    sent = [polls.live_alert_poll(spark, sf0001, topic_folder=topic, report_folder=r).count() for r in reports]
    assert sent[0] == sent[1] > 0
    assert spark.read.parquet(topic).select("partition", "offset").distinct().count() == sum(sent)
    counts = spark.read.parquet(reports[0])
    assert counts.count() == read_table(spark, sf0001, "locations").count()
    assert counts.agg(F.sum("alert_count")).first()[0] >= sent[0]
