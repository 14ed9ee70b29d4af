"""Reports on the alert feed and the stored alerts table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.alerts import is_kept_severity, severity_level
from ..functions.names import display_name
from ..functions.timefmt import MICROS_PER_HOUR, bucket_start, event_time, parse_offset_time, utc_date
from ..operators.alerts import latest_per_key, write_order
from ..operators.graph import connected_components
from ..operators.sequence import with_previous
from ..schemas import ALERT_PROPERTY_FIELDS
from .common import accepted_writes, alerts, enriched_alerts, no_clock, observations


def _hour():
    return F.expr("INTERVAL 1 HOUR")


def _timed_alerts(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """Decoded alert rows with ``event_time`` (the fetch stamp as UTC, NULL if unparseable)."""
    rows = alerts(spark, tables_dir, list(dict.fromkeys(columns + ["fetched_at"])))
    return rows.withColumn("event_time", event_time(F.col("fetched_at")))


def severity_mix_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and distinct alerts per UTC day and raw severity, before any filter."""
    rows = _timed_alerts(spark, tables_dir, ["severity", "id"])
    return rows.groupBy(utc_date(F.col("event_time")).alias("day"), "severity").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("id").alias("alerts")
    )


def weekly_severity_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct alerts per city, ISO week and severity level, and the change from the week before.

    A level that falls silent has one more row, with no alerts, unless the feed ends before that week.
    """
    rows = _timed_alerts(spark, tables_dir, ["city", "severity", "id"]).where(F.col("id").isNotNull() & F.col("event_time").isNotNull())
    week = F.to_date(F.date_trunc("week", "event_time"))
    counts = rows.groupBy("city", week.alias("week_start"), severity_level(F.col("severity")).alias("severity_level")).agg(F.count_distinct("id").alias("n"))
    # Every count also tells the following week what came before it.
    part = lambda weeks, alerts, change: F.struct(F.lit(weeks).alias("weeks"), alerts.cast("long").alias("alerts"), change.alias("change"))
    both = F.explode(F.array(part(0, F.col("n"), F.col("n")), part(1, F.lit(0), -F.col("n"))))
    told = counts.select("city", "week_start", "severity_level", both.alias("x"))
    told = told.select("city", F.date_add("week_start", 7 * F.col("x.weeks")).alias("week_start"), "severity_level", "x.alerts", "x.change")
    latest = rows.agg(F.max(week)).scalar()
    return told.where(F.col("week_start") <= latest).groupBy("city", "week_start", "severity_level").agg(F.sum("alerts").alias("alerts"), F.sum("change").alias("change"))


def approx_distinct_alerts_per_city_day(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct alerts (HyperLogLog++, relative error ``rsd``) and exact messages per city and UTC day."""
    rows = _timed_alerts(spark, tables_dir, ["city", "id"]).where(
        F.col("id").isNotNull() & F.col("city").isNotNull() & F.col("event_time").isNotNull()
    )
    return rows.groupBy("city", utc_date(F.col("event_time")).alias("day")).agg(
        F.approx_count_distinct("id", rsd).cast("double").alias("distinct_alerts_est"), F.count(F.lit(1)).alias("messages")
    )


def multi_city_alerts(spark: SparkSession, tables_dir: str, offset_mode: str = "instant") -> DataFrame:
    """Alerts sent for several cities, and the one city the keyed table keeps for each."""
    rows = alerts(spark, tables_dir, ["id", "city"]).where(F.col("id").isNotNull() & F.col("city").isNotNull())
    pairs = rows.select("id", "city").distinct()
    multi = pairs.groupBy("id").agg(F.count(F.lit(1)).alias("cities"), F.sort_array(F.collect_list("city")).alias("city_list"))
    multi = multi.where(F.col("cities") >= 2)
    stored = latest_per_key(accepted_writes(spark, tables_dir, no_clock(), offset_mode), ["alert_id"]).select(
        F.col("alert_id").alias("id"), F.col("city").alias("stored_city")
    )
    return multi.join(stored, "id", "left").select(F.col("id").alias("alert_id"), "cities", "city_list", "stored_city")


def alert_downgrades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts downgraded below Moderate after a kept version, which the stored row therefore never reflects.

    Three aggregations over the write order, no per-alert window: the first kept
    write, the first later write that is not kept, and the last kept write before it.
    """
    rows = _timed_alerts(spark, tables_dir, ["id", "severity"]).where(F.col("id").isNotNull())
    rows = rows.withColumn("_order", write_order()).withColumn("_kept", is_kept_severity(F.col("severity")))
    first_kept = rows.where("_kept").groupBy("id").agg(F.min("_order").alias("_first_kept"))
    later = rows.where(~F.col("_kept")).join(first_kept, "id").where(F.col("_order") > F.col("_first_kept"))
    down = later.groupBy("id").agg(
        F.min("_order").alias("_down_order"), F.min_by(F.struct("severity", "event_time"), F.col("_order")).alias("_down")
    )
    before = rows.where("_kept").join(down, "id").where(F.col("_order") < F.col("_down_order"))
    kept = before.groupBy("id").agg(
        F.max_by(F.struct("severity", "event_time"), F.col("_order")).alias("_kept_row"), F.first("_down").alias("_down")
    )
    return kept.select(
        F.col("id").alias("alert_id"),
        F.col("_kept_row.severity").alias("kept_severity"),
        F.col("_kept_row.event_time").alias("kept_at"),
        F.col("_down.event_time").alias("downgraded_at"),
        F.col("_down.severity").alias("new_severity"),
    )


def alert_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each alert's life in the feed: first and last sighting, polls, cities, versions and severities.

    A version starts at every message whose 12 alert fields differ from the
    previous message of the alert; a long-lived alert is split by day for that scan.
    """
    rows = _timed_alerts(spark, tables_dir, ["id", "city"] + ALERT_PROPERTY_FIELDS).where(F.col("id").isNotNull())
    ordered = rows.withColumn("_has_time", F.col("event_time").isNotNull()).withColumn("_fields", F.struct(*ALERT_PROPERTY_FIELDS))
    order = ["_has_time", "event_time", "partition", "offset"]
    paired = with_previous(ordered, ["id"], order, ["_fields"], bucket=utc_date(F.col("event_time")))
    changed = F.col("prev__fields").isNotNull() & ~F.col("prev__fields").eqNullSafe(F.col("_fields"))
    o = write_order()
    return paired.groupBy("id").agg(
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.count_distinct("event_time").alias("polls"),
        F.count_distinct("city").alias("cities"),
        (F.lit(1) + F.count(F.when(changed, 1))).cast("long").alias("versions"),
        F.min_by("severity", o).alias("first_severity"),
        F.max_by("severity", o).alias("last_severity"),
    ).withColumnRenamed("id", "alert_id")


def alert_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximal runs of consecutive hourly polls in which an alert was listed for a city.

    Rows are reduced to distinct (city, alert, hour) first. Within a run, the hour moves on with its number in the
    order of hours, so the difference of the two stays the same and tells runs apart.
    """
    rows = _timed_alerts(spark, tables_dir, ["id", "city"]).where(
        F.col("id").isNotNull() & F.col("city").isNotNull() & F.col("event_time").isNotNull()
    )
    hours = rows.select("city", "id", F.floor(F.unix_micros("event_time") / F.lit(MICROS_PER_HOUR)).alias("hour")).distinct()
    run = F.col("hour") - F.row_number().over(Window.partitionBy("city", "id").orderBy("hour"))
    found = hours.withColumn("_run", run).groupBy("city", "id", "_run").agg(F.min("hour").alias("a"), F.max("hour").alias("b"), F.count("*").alias("polls"))
    time = lambda hour: F.timestamp_micros(F.col(hour) * F.lit(MICROS_PER_HOUR))
    return found.select("city", F.col("id").alias("alert_id"), time("a").alias("episode_start"), time("b").alias("episode_end"), "polls")


def active_alerts_by_city_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moderate-or-worse alerts in force per city and UTC hour (effective <= hour start < expires)."""
    enriched = enriched_alerts(spark, tables_dir, no_clock()).where(F.col("alert_id").isNotNull())
    o = write_order()
    last = enriched.groupBy("city", "alert_id").agg(F.max_by(F.struct("effective", "expires", "severity_level"), o).alias("r"))
    spans = last.select("city", "alert_id", "r.*").where(F.col("effective").isNotNull() & F.col("expires").isNotNull())
    first_hour = bucket_start(F.col("effective") + F.expr("INTERVAL 1 HOUR") - F.expr("INTERVAL 1 MICROSECOND"), MICROS_PER_HOUR)
    last_hour = bucket_start(F.col("expires") - F.expr("INTERVAL 1 MICROSECOND"), MICROS_PER_HOUR)
    spans = spans.withColumn("_from", first_hour).withColumn("_to", last_hour).where(F.col("_from") <= F.col("_to"))
    hours = spans.select("city", "alert_id", "severity_level", F.explode(F.sequence("_from", "_to", _hour())).alias("hour"))
    # (city, alert_id) pairs are unique here, so counting rows counts distinct alerts.
    return hours.groupBy("city", "hour").agg(F.count(F.lit(1)).alias("active_alerts"), F.max("severity_level").alias("max_severity_level"))


def early_ended_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts that left a city's feed at least 2 h before expiry while the city was still polled.

    ``next_seen`` is an as-of lookup: each candidate probes its city's distinct poll
    times for the first one at or after ``last_seen + 1 h``.
    """
    rows = _timed_alerts(spark, tables_dir, ["id", "city", "expires"]).where(
        F.col("id").isNotNull() & F.col("city").isNotNull() & F.col("event_time").isNotNull()
    )
    o = write_order()
    pairs = rows.groupBy("city", "id").agg(F.max("event_time").alias("last_seen"), F.max_by("expires", o).alias("_expires_text"))
    cands = pairs.select("city", F.col("id").alias("alert_id"), "last_seen", parse_offset_time(F.col("_expires_text"), "instant").alias("expires"))
    cands = cands.where(F.col("expires").isNotNull() & (F.col("expires") > F.col("last_seen") + F.expr("INTERVAL 2 HOURS")))
    polls = rows.select("city", F.col("event_time").alias("t")).distinct().select(
        "city", "t", F.lit(None).cast("string").alias("alert_id"), F.lit(1).alias("_kind")
    )
    probes = cands.select("city", (F.col("last_seen") + _hour()).alias("t"), "alert_id", F.lit(0).alias("_kind"))
    # Walking each city's times backwards, the latest poll seen so far is the first poll at or after
    # the current time; a running frame keeps this linear in the number of times.
    # A busy city's times are spread over its days; one row per day carries the first poll of the days after it.
    times = polls.unionByName(probes).withColumn("_day", utc_date(F.col("t")))
    poll_time = F.when(F.col("_kind") == 1, F.col("t"))
    later = Window.partitionBy("city").orderBy("_day").rowsBetween(1, Window.unboundedFollowing)
    days = times.groupBy("city", "_day").agg(F.min(poll_time).alias("_first")).select("city", "_day", F.min("_first").over(later).alias("_later"))
    w = Window.partitionBy("city", "_day").orderBy(F.desc("t"), F.desc("_kind")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same_day = times.withColumn("_next", F.last(poll_time, ignorenulls=True).over(w))
    looked = same_day.join(days, ["city", "_day"]).withColumn("_next", F.coalesce("_next", "_later"))
    found = looked.where(F.col("_kind") == 0).select("city", "alert_id", F.col("_next").alias("next_seen"))
    out = cands.join(found, ["city", "alert_id"]).where(F.col("next_seen").isNotNull() & (F.col("next_seen") < F.col("expires")))
    return out.select("city", "alert_id", "last_seen", "expires", "next_seen")


def alerts_with_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored alert with its city's average weather on the UTC day it takes effect.

    Alerts name cities by slug and observations by display name; the slug is
    turned into its display name for the match.
    """
    stored = latest_per_key(accepted_writes(spark, tables_dir, no_clock()), ["alert_id"]).where(F.col("effective").isNotNull())
    left = stored.select(
        "alert_id",
        "city",
        utc_date(F.col("effective")).alias("day"),
        "severity_level",
        display_name(F.col("city")).alias("_display"),
    )
    obs = observations(spark, tables_dir, ["timestamp", "city", "temperature_c", "wind_speed_kmh"])
    daily = obs.groupBy(utc_date(F.col("timestamp")).alias("day"), F.col("city").alias("_display")).agg(
        (F.sum("temperature_c") / F.nullif(F.count("temperature_c"), F.lit(0))).alias("avg_temperature_c"),
        (F.sum("wind_speed_kmh") / F.nullif(F.count("wind_speed_kmh"), F.lit(0))).alias("avg_wind_speed_kmh"),
    )
    return left.join(daily, ["day", "_display"], "left").select(
        "alert_id", "city", "day", "severity_level", "avg_temperature_c", "avg_wind_speed_kmh"
    )


def alert_city_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities grouped into clusters linked by shared alerts (connected components).

    The graph is kept bipartite (city - alert) so no pairs of cities are ever
    enumerated; labels (the smallest city of the component) propagate until no
    city changes cluster.
    """
    rows = alerts(spark, tables_dir, ["id", "city"]).where(F.col("id").isNotNull() & F.col("city").isNotNull())
    edges = rows.select(F.col("city").alias("node"), F.col("id").alias("link")).distinct()
    labels = connected_components(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(F.col("node").alias("city"), F.col("label").alias("cluster"), "cluster_size")
