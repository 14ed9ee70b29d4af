"""Reports on the observation topic and the raw observation fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.json import is_json_object
from ..functions.timefmt import parse_offset_time, parse_utc_text, seconds_between, utc_date
from ..operators.aggregate import averages_from_sums, partial_sums, tumble_averages
from ..schemas import AVERAGED_MEASURES
from ..operators.decode import RECORD_ID, decode_alerts, distinct_records
from ..operators.ingest import resolve_stations
from ..operators.sequence import running_max_before, with_previous
from ..session import pin_utc
from ..sources.tables import read_table, read_topic
from .common import ALERT_TOPIC, OBSERVATION_TOPIC, observations

_AVERAGE_INPUT = ["timestamp", "temperature_c", "humidity_percent", "wind_speed_kmh", "pressure_hpa"]
_OUT = ["avg_temperature_c", "avg_humidity", "avg_wind_speed_kmh", "avg_pressure_hpa"]

# Offsets per block when scanning a topic partition in offset order.
OFFSET_BLOCK = 65_536


def late_observations(spark: SparkSession, tables_dir: str, tolerance_seconds: float = 10.0, offset_block: int = OFFSET_BLOCK) -> DataFrame:
    """Records arriving more than ``tolerance_seconds`` behind an earlier record of their partition.

    A topic has few partitions, so each partition is scanned in offset blocks:
    the maximum timestamp before a record is the larger of the maximum earlier in
    its block and the maximum of all earlier blocks. Values are not decoded.
    """
    pin_utc(spark)
    records = distinct_records(read_topic(spark, tables_dir, OBSERVATION_TOPIC).select(*RECORD_ID, "key", "timestamp"), ["key", "timestamp"])
    scanned = running_max_before(records, ["partition"], "offset", "timestamp", F.floor(F.col("offset") / F.lit(offset_block)))
    lateness = seconds_between(F.col("timestamp"), F.col("max_earlier"))
    return scanned.where(lateness > F.lit(tolerance_seconds)).select(
        "partition", "offset", F.col("key").cast("string").alias("key"), "timestamp", "max_earlier", lateness.alias("lateness_seconds")
    )


def duplicate_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages sent more than once (same key and value bytes, new offsets).

    Values are grouped by their SHA-256 digest and length instead of the bytes
    themselves, so the shuffle carries 40 bytes per record rather than whole
    message bodies; equal digests of equal length stand for equal bytes.
    """
    pin_utc(spark)
    topic = read_topic(spark, tables_dir, OBSERVATION_TOPIC).select(
        *RECORD_ID, "key", "timestamp", F.sha2(F.col("value"), 256).alias("digest"), F.length("value").alias("size")
    )
    records = distinct_records(topic, ["key", "digest", "size", "timestamp"])
    first = F.min(F.struct("partition", "offset", "timestamp"))
    groups = records.groupBy("key", "digest", "size").agg(F.count(F.lit(1)).alias("copies"), first.alias("f"))
    return groups.where(F.col("copies") >= 2).select(
        F.col("key").cast("string").alias("key"),
        "copies",
        F.col("f.partition").alias("first_partition"),
        F.col("f.offset").alias("first_offset"),
        F.col("f.timestamp").alias("first_timestamp"),
    )


def latest_reading_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recently arrived observation of every city (by timestamp, partition, offset)."""
    cols = ["city", "station_id", "observation_time", "temperature_c", "humidity_percent", "fetched_at", "timestamp"]
    rows = observations(spark, tables_dir, cols).where(F.col("city").isNotNull())
    payload = [c for c in cols if c != "city"] + RECORD_ID
    picked = rows.groupBy("city").agg(F.max_by(F.struct(*payload), F.struct("timestamp", "partition", "offset")).alias("r"))
    return picked.select("city", *[F.col(f"r.{c}").alias(c) for c in payload])


def stale_observations(spark: SparkSession, tables_dir: str, max_age_hours: float = 3.0) -> DataFrame:
    """Messages whose reading is more than ``max_age_hours`` older than the fetch that delivered it."""
    rows = observations(spark, tables_dir, ["city", "station_id", "observation_time", "fetched_at"])
    timed = rows.select(
        "partition",
        "offset",
        "city",
        "station_id",
        parse_offset_time(F.col("observation_time"), "instant").alias("observation_at"),
        parse_utc_text(F.col("fetched_at")).alias("fetched_at_ts"),
    ).where(F.col("observation_at").isNotNull() & F.col("fetched_at_ts").isNotNull())
    age = seconds_between(F.col("observation_at"), F.col("fetched_at_ts")) / F.lit(3600.0)
    return timed.withColumn("age_hours", age).where(F.col("age_hours") > F.lit(max_age_hours))


def station_daily_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-station means over one-day windows of arrival time, whichever cities a station serves."""
    rows = observations(spark, tables_dir, _AVERAGE_INPUT + ["station_id"])
    return tumble_averages(rows, "timestamp", "1 day", "station_id").select("window_start", "window_end", "station_id", *_OUT)


def observation_time_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-city means over one-day windows of the station's observation time (unparseable times left out)."""
    rows = observations(spark, tables_dir, _AVERAGE_INPUT + ["city", "observation_time"])
    timed = rows.withColumn("observed_at", parse_offset_time(F.col("observation_time"), "instant")).where(F.col("observed_at").isNotNull())
    return tumble_averages(timed, "observed_at", "1 day", "city").select("window_start", "window_end", "city", *_OUT)


def present_weather_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each present-weather code per UTC day of arrival, and the records naming it."""
    rows = observations(spark, tables_dir, ["timestamp", "present_weather"])
    codes = rows.select("partition", "offset", utc_date(F.col("timestamp")).alias("day"), F.explode("present_weather").alias("code"))
    return codes.where(F.col("code").isNotNull()).groupBy("day", "code").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("partition", "offset").alias("records")
    )


def unknown_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City slugs that messages name but the location table lacks, with the number of records naming each."""
    pin_utc(spark)
    obs_keys = distinct_records(read_topic(spark, tables_dir, OBSERVATION_TOPIC).select(*RECORD_ID, "key"), ["key"]).select(
        F.lit(OBSERVATION_TOPIC).alias("source"), F.col("key").cast("string").alias("name")
    )
    alert_cities = distinct_records(decode_alerts(read_topic(spark, tables_dir, ALERT_TOPIC), dedupe=False), ["city"]).select(
        F.lit(ALERT_TOPIC).alias("source"), F.col("city").alias("name")
    )
    named = obs_keys.unionByName(alert_cities).where(F.col("name").isNotNull())
    counts = named.groupBy("source", "name").agg(F.count(F.lit(1)).alias("records"))
    known = read_table(spark, tables_dir, "locations").select(F.col("city_key").alias("name"))
    return counts.join(known, "name", "left_anti").select("source", "name", "records")


def station_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose station differs from the one resolved for their city at start-up."""
    stations = resolve_stations(
        read_table(spark, tables_dir, "locations"),
        read_table(spark, tables_dir, "point_responses"),
        read_table(spark, tables_dir, "station_responses"),
    ).where(F.col("station_id").isNotNull() & (F.col("station_id") != ""))
    expected = stations.select(F.col("city_key").alias("key"), F.col("station_id").alias("expected_station_id"))
    rows = observations(spark, tables_dir, ["key", "station_id"])
    joined = rows.join(expected, "key")
    return joined.where(~F.col("station_id").eqNullSafe(F.col("expected_station_id"))).select(
        "partition", "offset", "key", "station_id", "expected_station_id"
    )


def observation_gaps(spark: SparkSession, tables_dir: str, max_gap_minutes: float = 724.0) -> DataFrame:
    """Periods longer than ``max_gap_minutes`` in which a location got no successful observation.

    Successful fetch times are ordered per location; a busy location is split by
    day so that no single task holds all of its history.
    """
    pin_utc(spark)
    responses = read_table(spark, tables_dir, "observation_responses")
    ok = responses.where((F.col("status") == 200) & F.coalesce(is_json_object(F.col("body")), F.lit(False)))
    times = ok.select("city_key", "fetched_at").distinct()
    paired = with_previous(times, ["city_key"], ["fetched_at"], ["fetched_at"], bucket=utc_date(F.col("fetched_at")))
    minutes = seconds_between(F.col("prev_fetched_at"), F.col("fetched_at")) / F.lit(60.0)
    return paired.where(minutes > F.lit(max_gap_minutes)).select(
        "city_key", F.col("prev_fetched_at").alias("gap_start"), F.col("fetched_at").alias("gap_end"), minutes.alias("gap_minutes")
    )


def daily_city_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and UTC day of arrival: lowest and highest temperature, strongest gust, and the records behind them."""
    rows = observations(spark, tables_dir, ["timestamp", "city", "temperature_c", "wind_gust_kmh"])
    return rows.groupBy("city", utc_date(F.col("timestamp")).alias("day")).agg(
        F.min("temperature_c").alias("min_temperature_c"),
        F.max("temperature_c").alias("max_temperature_c"),
        F.max("wind_gust_kmh").alias("max_wind_gust_kmh"),
        F.count(F.lit(1)).alias("records"),
    )


def observation_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location and UTC day of fetch: observation polls, successful ones and the share that succeeded.

    A poll succeeds when it returned status 200 with a JSON object body; locations
    with failing stations show up with a low share long before their data goes stale.
    """
    pin_utc(spark)
    responses = read_table(spark, tables_dir, "observation_responses")
    ok = F.coalesce((F.col("status") == 200) & is_json_object(F.col("body")), F.lit(False))
    daily = responses.groupBy("city_key", utc_date(F.col("fetched_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("polls"), F.count(F.when(ok, 1)).alias("successful")
    )
    return daily.withColumn("success_share", F.col("successful") / F.col("polls"))


def rolling_week_city_averages(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Per city and UTC day with records: means over the ``days`` days ending that day (arrival time).

    Means are exact over the records of the whole span (daily sums and counts are
    added up, not daily means averaged). The range window runs per city over at most
    one row per day, so its size grows with time, not with the number of records.
    """
    rows = observations(spark, tables_dir, ["timestamp", "city"] + _AVERAGE_INPUT[1:]).where(F.col("city").isNotNull())
    daily = partial_sums(rows.withColumn("day", utc_date(F.col("timestamp"))), ["city", "day"])
    span = Window.partitionBy("city").orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    sums = [c for src, _ in AVERAGED_MEASURES for c in (f"sum_{src}", f"n_{src}")]
    rolled = daily.select("city", "day", *[F.sum(c).over(span).alias(c) for c in sums])
    return averages_from_sums(rolled, ["city", "day"]).select(
        "city", "day", *[F.col(out).alias(f"week_{out}") for _, out in AVERAGED_MEASURES]
    )


def approx_temperature_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 1_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile temperature per city and UTC day of arrival.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at most
    n / accuracy, well inside 1% of n) and merges sketches map-side, so no group
    is ever gathered in one place.
    """
    rows = observations(spark, tables_dir, ["timestamp", "city", "temperature_c"])
    rows = rows.where(F.col("city").isNotNull() & F.col("temperature_c").isNotNull())
    q = F.percentile_approx("temperature_c", [0.1, 0.5, 0.9], accuracy)
    out = rows.groupBy("city", utc_date(F.col("timestamp")).alias("day")).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("city", "day", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))


__all__ = [
    "approx_temperature_quantiles",
    "daily_city_extremes",
    "duplicate_observations",
    "late_observations",
    "latest_reading_per_city",
    "observation_coverage",
    "observation_gaps",
    "observation_time_averages",
    "present_weather_frequency",
    "rolling_week_city_averages",
    "stale_observations",
    "station_daily_averages",
    "station_mismatches",
    "unknown_cities",
]
