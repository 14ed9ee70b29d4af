"""Reports that set the observation and the alert topic against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timefmt import parse_offset_time, utc_date
from ..operators.alerts import enrich_alerts, write_order
from ..operators.decode import decode_alerts, decode_observations, distinct_records
from ..operators.intervals import during
from ..session import pin_utc
from ..sources.tables import read_table, read_topic
from .common import ALERT_TOPIC, OBSERVATION_TOPIC, as_clock, enriched_alerts, no_clock, observations

_MEASURES = {
    "min_temperature_c": (F.min, "temperature_c"),
    "max_temperature_c": (F.max, "temperature_c"),
    "max_wind_speed_kmh": (F.max, "wind_speed_kmh"),
    "max_wind_gust_kmh": (F.max, "wind_gust_kmh"),
    "min_visibility_km": (F.min, "visibility_km"),
}


def weather_during_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each alert of a city with the extremes that the city's station measured while the alert was in force.

    The latest version of an alert tells when it was in force; alerts without both bounds are left out. A reading
    counts by its observation time, once however often it was fetched, and for every alert in force at that time.
    """
    versions = enriched_alerts(spark, tables_dir, no_clock()).where("city is not null and alert_id is not null")
    latest = F.max_by(F.struct("event", "severity_level", "effective", "expires"), write_order())
    stored = versions.groupBy("city", "alert_id").agg(latest.alias("r")).select("city", "alert_id", "r.*").where("effective is not null and expires is not null")
    seconds = {"start": F.unix_seconds("effective"), "end": F.unix_seconds("expires")}
    spans = stored.withColumns(seconds).select("city", "alert_id", "start", "end")

    sources = sorted({source for _, source in _MEASURES.values()})
    rows = observations(spark, tables_dir, ["key", "observation_time", *sources]).withColumn("at", F.unix_seconds(parse_offset_time(F.col("observation_time"))))
    extremes = [take(source).alias(name) for name, (take, source) in _MEASURES.items()]
    readings = rows.where("key is not null and at is not null").groupBy(F.col("key").alias("city"), "at").agg(*extremes)
    merged = {name: take(name) for name, (take, _) in _MEASURES.items()}
    pieces = during(spans, readings, "city", "start", "end", "at", {"readings": F.count("*"), **merged}, {"readings": F.sum("readings"), **merged})

    # An alert without readings has no piece; its own row keeps it.
    both = stored.unionByName(pieces.drop("start", "end"), allowMissingColumns=True)
    details = [F.max(c).alias(c) for c in ("event", "severity_level", "effective", "expires")]
    return both.groupBy("city", "alert_id").agg(*details, F.coalesce(F.sum("readings"), F.lit(0)).alias("readings"), *[c.alias(n) for n, c in merged.items()])


def city_status(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Every monitored location's latest reading, mean temperature of the day, and alerts in force at ``as_of``.

    Records that arrived later don't count; by default ``as_of`` is the arrival of the last record of both topics.
    """
    pin_utc(spark)
    weather, alerts = (read_topic(spark, tables_dir, name) for name in (OBSERVATION_TOPIC, ALERT_TOPIC))
    if as_of is None:
        as_of = weather.select("timestamp").union(alerts.select("timestamp")).agg(F.max("timestamp")).first()[0]
    clock = as_clock(as_of)
    arrived = F.col("timestamp") <= clock

    columns = ["key", "timestamp", "temperature_c", "wind_speed_kmh", "text_description"]
    readings = distinct_records(decode_observations(weather.where(arrived), dedupe=False), columns)
    latest = F.max_by(F.struct(F.col("timestamp").alias("reading_at"), *columns[2:]), F.struct("timestamp", "partition", "offset"))
    today = F.avg(F.when(utc_date(F.col("timestamp")) == utc_date(clock), F.col("temperature_c")))
    weather_now = readings.groupBy(F.col("key").alias("city_key")).agg(latest.alias("r"), today.alias("avg_temperature_today"))

    versions = enrich_alerts(decode_alerts(alerts.where(arrived)), clock).where("alert_id is not null")
    stored = versions.groupBy("city", "alert_id").agg(F.max_by(F.struct("is_active", "severity_level"), write_order()).alias("r"))
    in_force = stored.where("r.is_active").groupBy(F.col("city").alias("city_key")).agg(
        F.count("*").alias("active_alerts"), F.max("r.severity_level").alias("max_severity_level")
    )
    return (
        read_table(spark, tables_dir, "locations").select("city_key").join(weather_now, "city_key", "left").join(in_force, "city_key", "left")
        .select("city_key", "r.*", "avg_temperature_today", F.coalesce("active_alerts", F.lit(0)).alias("active_alerts"), "max_severity_level")
    )
