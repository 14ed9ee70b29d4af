import datetime as dt

import pytest
from pyspark.sql import functions as F

from gustline.operators.alerts import accepted_alerts, conform_alerts, enrich_alerts, latest_per_key

AS_OF = dt.datetime(2024, 1, 15, 12, 0, 0)
DAY = "2024-01-15T"

# effective, expires, (active instant, active wall clock), (hours instant, hours wall clock)
CASES = [
    (DAY + "06:00:00Z", DAY + "18:30:00Z", (True, True), (12.5, 12.5)),
    (DAY + "12:00:00Z", DAY + "12:20:00Z", (True, True), (0.333333, 0.333333)),
    (DAY + "06:00:00Z", DAY + "12:00:00Z", (False, False), (6.0, 6.0)),
    (None, None, (True, True), (None, None)),
    (DAY + "06:00:00Z", "soon", (None, None), (None, None)),
    ("2024-01-16T06:00:00Z", "soon", (False, False), (None, None)),
    (DAY + "06:00:00-05:00", DAY + "10:00:00-05:00", (True, False), (4.0, 4.0)),
    ("2024-03-10T00:00:00-05:00", "2024-03-10T06:00:00-04:00", (False, False), (5.0, 6.0)),
    (DAY + "11:00:00Z", DAY + "10:00:00Z", (False, False), (-1.0, -1.0)),
]


def _decoded(spark, rows):
    schema = (
        "partition int, offset long, timestamp timestamp, key string, city string, fetched_at string, id string, "
        "event string, headline string, severity string, urgency string, certainty string, sent string, "
        "effective string, expires string, areaDesc string, description string, instruction string, response string"
    )
    return spark.createDataFrame(rows, schema)


def _row(i, effective, expires, severity="Severe", alert_id=None, city="x", fetched="2024-01-15T00:00:00.123456", event="E"):
    return (0, i, None, city, city, fetched, alert_id or f"A{i}", event, "h", severity, "u", "c", None, effective, expires, "area", "d", "i", "r")


@pytest.mark.parametrize("mode,idx", [("instant", 0), ("wall_clock", 1)])
def test_activity_and_duration(spark, mode, idx):
    decoded = _decoded(spark, [_row(i, e, x) for i, (e, x, _, _) in enumerate(CASES)])
    out = {r["offset"]: r for r in enrich_alerts(decoded, AS_OF, mode).collect()}
    for i, (_, _, active, hours) in enumerate(CASES):
        assert out[i]["is_active"] == active[idx], (i, mode)
        got = out[i]["alert_duration_hours"]
        assert (got is None and hours[idx] is None) or abs(got - hours[idx]) < 1e-12, (i, mode, got)


def test_severity_filter_and_level(spark):
    severities = ["Minor", "Unknown", "severe", None, "Extreme", "Severe", "Moderate", " Moderate"]
    decoded = _decoded(spark, [_row(i, None, None, severity=s) for i, s in enumerate(severities)])
    out = {r["severity"]: r["severity_level"] for r in enrich_alerts(decoded, AS_OF).collect()}
    assert out == {"Extreme": 4, "Severe": 3, "Moderate": 2}


def test_event_time_spellings(spark):
    stamps = ["2024-01-15T00:00:03.971787", "2024-01-15T00:00:03", "2024-01-15T00:00:03.5Z", "2024-01-15", "bad"]
    decoded = _decoded(spark, [_row(i, None, None, fetched=s) for i, s in enumerate(stamps)])
    out = {r["offset"]: r["event_time"] for r in enrich_alerts(decoded, AS_OF).collect()}
    assert out[0] == dt.datetime(2024, 1, 15, 0, 0, 3, 971000)
    assert out[1] == dt.datetime(2024, 1, 15, 0, 0, 3)
    assert out[2] == dt.datetime(2024, 1, 15, 0, 0, 3, 500000)
    assert out[3] is None and out[4] is None


def test_constraints_give_reasons(spark):
    rows = [
        _row(0, None, None, alert_id="A"),
        (0, 1, None, "x", "x", "2024-01-15T00:00:00", None, "E", "h", "Severe", "u", "c", None, None, None, "a", "d", "i", "r"),
        _row(2, None, None, city="c" * 51),
        _row(3, None, None, alert_id="é" * 255, event="e" * 101),
    ]
    enriched = enrich_alerts(_decoded(spark, rows), AS_OF)
    reasons = {r["offset"]: r["reject_reason"] for r in conform_alerts(enriched).collect()}
    assert reasons == {0: None, 1: "alert_id_null", 2: "city_too_long", 3: "event_too_long"}
    assert [r["offset"] for r in accepted_alerts(enriched).collect()] == [0]


def test_last_write_per_key_orders_null_time_first(spark):
    rows = [
        (0, 5, None, "a"),
        (0, 1, dt.datetime(2024, 1, 1), "b"),
        (1, 0, dt.datetime(2024, 1, 1), "c"),
        (0, 9, None, "d"),
    ]
    df = spark.createDataFrame(rows, "partition int, offset long, event_time timestamp, city string").withColumn("alert_id", F.lit("K"))
    last = latest_per_key(df, ["alert_id"]).collect()
    assert [(r["partition"], r["offset"], r["city"]) for r in last] == [(1, 0, "c")]
