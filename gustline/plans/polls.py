"""One poll of the weather service, from the monitored locations to published topic messages.

The service is reached through a ``fetch`` function from a table of URLs to the same table with
``status``, ``body``, ``error`` and ``fetched_at``: ``sources.http.fetch_urls`` for the real one, or
``recorded`` to play it from stored responses. Each answer is stored before it is used, so no URL is
requested twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timefmt import parse_utc_text
from ..functions.names import active_alerts_url, latest_observation_url, point_url
from ..operators.ingest import (
    POINT_SCHEMA,
    alert_counts,
    alert_features,
    documents,
    flatten_observations,
    observation_message_json,
    observation_messages,
    resolve_stations,
)
from ..session import new_run_folder, pin_utc
from ..sources.sinks import as_topic_records, write_topic_segment
from ..sources.tables import read_table
from ..streaming.averages import read_averages, run_averages_stream
from .ingest import NoStationResolved, alert_message_json, station_resolution

Fetch = Callable[[DataFrame], DataFrame]


def recorded(responses: DataFrame, url_col: str = "url") -> Fetch:
    """A service that answers each URL with its latest stored response; other URLs time out."""
    answer, order = F.struct("status", "body"), F.struct("fetched_at", "status", "body")
    latest = responses.groupBy(F.col(url_col).alias("url")).agg(F.max_by(answer, order).alias("_answer"))

    def fetch(urls: DataFrame) -> DataFrame:
        error = F.when(F.col("_answer.status").isNull(), F.lit("timed out"))
        return urls.join(latest, "url", "left").select(*urls.columns, "_answer.*", error.alias("error"), F.current_timestamp().alias("fetched_at"))

    return fetch


def _ask(fetch: Fetch, urls: DataFrame, name: str) -> DataFrame:
    """Each different URL's answer, stored, and joined to every row that needs it."""
    spark, folder = urls.sparkSession, new_run_folder(urls.sparkSession, name)
    # Dealt out by URL, so that several tasks send requests also when the locations are one small file.
    asked = urls.select("url").where(F.col("url").isNotNull()).distinct().repartition(spark.sparkContext.defaultParallelism, "url")
    fetch(asked).write.parquet(folder)
    return urls.join(spark.read.parquet(folder), "url")


def live_alert_poll(
    spark: SparkSession, tables_dir: str, fetch: Fetch | None = None, topic_folder: str | None = None, report_folder: str | None = None
) -> DataFrame:
    """Fetch every location's active alerts, publish one message per alert and report the count per location."""
    pin_utc(spark)
    fetch = fetch or recorded(read_table(spark, tables_dir, "alert_responses"))
    urls = read_table(spark, tables_dir, "locations").select("city_key", active_alerts_url(F.col("lat"), F.col("lon")).alias("url"))
    responses = _ask(fetch, urls, "alert-answers")
    messages = alert_features(responses)
    records = as_topic_records(messages, F.col("city"), alert_message_json())
    write_topic_segment(records, topic_folder or new_run_folder(spark, "alert-topic"))
    alert_counts(responses).write.parquet(report_folder or new_run_folder(spark, "alert-counts"))
    return messages


def live_observation_poll(spark: SparkSession, tables_dir: str, fetch: dict[str, Fetch] | None = None, topic_folder: str | None = None) -> DataFrame:
    """Find every location's station, fetch its latest observation and publish one message per location.

    ``fetch`` gives the service for each kind of document: point, stations and observation.
    """
    pin_utc(spark)
    fetch = fetch or {
        "point": recorded(read_table(spark, tables_dir, "point_responses")),
        "stations": recorded(read_table(spark, tables_dir, "station_responses"), "stations_url"),
        "observation": recorded(read_table(spark, tables_dir, "observation_responses")),
    }
    locations = read_table(spark, tables_dir, "locations")
    points = _ask(fetch["point"], locations.select("city_key", point_url(F.col("lat"), F.col("lon")).alias("url")), "point-answers")
    lists = documents(points, POINT_SCHEMA, ["city_key"]).select(F.col("doc.properties.observationStations").alias("url")).distinct()
    listed = _ask(fetch["stations"], lists, "station-answers").withColumnRenamed("url", "stations_url")
    stations = resolve_stations(locations, points, listed).where("station_id != ''")
    if stations.isEmpty():
        raise NoStationResolved(f"no location in {tables_dir} resolved to a station")
    urls = stations.select("city_key", "station_id", latest_observation_url(F.col("station_id")).alias("url"))
    messages = observation_messages(flatten_observations(_ask(fetch["observation"], urls, "observation-answers")), stations)
    records = as_topic_records(messages, F.col("key"), observation_message_json(messages))
    write_topic_segment(records, topic_folder or new_run_folder(spark, "observation-topic"))
    return messages


def observation_polls_to_averages(spark: SparkSession, tables_dir: str, polls: int = 3, run_folder: str | None = None) -> DataFrame:
    """Publish poll after poll of stored observation answers to one topic, and keep the daily averages table up to date.

    The time that the answers span is cut into ``polls`` equal parts. After each part has been published, the averages
    stream resumes from its checkpoint. Returns the averages table after the last one.
    """
    pin_utc(spark)
    run = run_folder or new_run_folder(spark, "polls-to-averages")
    stations = station_resolution(spark, tables_dir, f"{run}/stations")
    answers = read_table(spark, tables_dir, "observation_responses")
    first, last = answers.agg(F.min("fetched_at"), F.max("fetched_at")).first()
    step = (last - first) / polls if first else None
    for number in range(polls):
        since = F.lit(True) if number == 0 else F.col("fetched_at") >= first + number * step
        until = F.lit(True) if number == polls - 1 or not first else F.col("fetched_at") < first + (number + 1) * step
        messages = observation_messages(flatten_observations(answers.where(since & until)), stations)
        records = as_topic_records(messages, F.col("key"), observation_message_json(messages), parse_utc_text(F.col("fetched_at")))
        write_topic_segment(records, f"{run}/topic")
        table = run_averages_stream(spark, f"{run}/topic", f"{run}/table", f"{run}/checkpoint")
    return read_averages(table)
