"""Reports over the observation topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.aggregate import tumble_averages
from ..operators.decode import malformed_records
from ..session import new_run_folder, pin_utc
from ..sources.sinks import write_rejects
from ..sources.tables import read_topic
from .common import ALERT_TOPIC, OBSERVATION_TOPIC, observations


def observation_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation messages decoded to the declared schema; unparseable records skipped."""
    return observations(spark, tables_dir)


_AVERAGE_INPUT = ["timestamp", "city", "temperature_c", "humidity_percent", "wind_speed_kmh", "pressure_hpa"]


def malformed_messages(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Quarantine of both topics: every record decoding skips, with its reason.

    The records are written to the ``quarantine`` folder (a fresh one by default) and returned as read from there.
    """
    pin_utc(spark)
    skipped = malformed_records(read_topic(spark, tables_dir, OBSERVATION_TOPIC), OBSERVATION_TOPIC).unionByName(
        malformed_records(read_topic(spark, tables_dir, ALERT_TOPIC), ALERT_TOPIC)
    )
    return spark.read.parquet(write_rejects(skipped, quarantine or new_run_folder(spark, "malformed")))


def daily_city_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-city means over one-day windows of arrival time."""
    return tumble_averages(observations(spark, tables_dir, _AVERAGE_INPUT), "timestamp", "1 day", "city").select(
        "window_start", "window_end", "city", "avg_temperature_c", "avg_humidity", "avg_wind_speed_kmh", "avg_pressure_hpa"
    )


def hourly_city_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-city means over one-hour windows of arrival time."""
    return tumble_averages(observations(spark, tables_dir, _AVERAGE_INPUT), "timestamp", "1 hour", "city").select(
        "window_start", "window_end", "city", "avg_temperature_c", "avg_humidity", "avg_wind_speed_kmh", "avg_pressure_hpa"
    )
