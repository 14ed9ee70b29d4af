import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from gustline.operators.upsert import upsert_merge
from gustline.schemas import STORED_ALERT_SCHEMA
from gustline.streaming.alerts import AlertsSink, alerts_table, read_alerts
from gustline.streaming.cdc import TableChangeCapture

from .records import topic

AS_OF = dt.datetime(2026, 3, 1, 12, 0, 0)


def _alert(city, severity="Severe", instruction="Take cover", fetched="2026-03-01T01:00:00.000001"):
    # Made-up alert message for the test.
    return json.dumps(
        {
            "city": city,
            "fetched_at": fetched,
            "id": "A",
            "event": "Storm",
            "headline": "Storm warning",
            "severity": severity,
            "urgency": "Expected",
            "certainty": "Likely",
            "sent": "2026-03-01T00:00:00Z",
            "effective": "2026-03-01T00:00:00Z",
            "expires": "2026-03-02T00:00:00Z",
            "areaDesc": "Area",
            "description": "Text",
            "instruction": instruction,
            "response": "Shelter",
        }
    )


STEPS = [
    (_alert("x"), ["c"]),
    (_alert("x", fetched="2026-03-01T02:00:00.000001"), []),
    (_alert("y", fetched="2026-03-01T03:00:00.000001"), ["d", "c"]),
    (_alert("y", instruction=None, fetched="2026-03-01T04:00:00.000001"), ["d", "c"]),
    (_alert("y", severity="Minor", fetched="2026-03-01T05:00:00.000001"), []),
]


def _record(spark, value, offset):
    return topic(spark, [value], keys=["k"], start_offset=offset)


def test_upsert_twice_equals_once_and_keeps_insert_time(spark):
    t1, t2 = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)
    target = spark.createDataFrame([("x", "A", t1)], "city string, alert_id string, insert_time timestamp")
    batch = spark.createDataFrame([(None, "A"), ("z", "B")], "city string, alert_id string")
    once = upsert_merge(target, batch, ["alert_id"], ["city", "alert_id"], F.lit(t2).cast("timestamp"))
    twice = upsert_merge(once, batch, ["alert_id"], ["city", "alert_id"], F.lit(t2).cast("timestamp"))
    rows = {r["alert_id"]: (r["city"], r["insert_time"]) for r in twice.collect()}
    assert rows == {"A": (None, t1), "B": ("z", t2)}
    assert sorted(once.collect(), key=lambda r: r["alert_id"]) == sorted(twice.collect(), key=lambda r: r["alert_id"])


def test_late_write_does_not_overwrite_newer(spark):
    order = "struct<t:int>"
    target = spark.createDataFrame([("new", "A", None, {"t": 5})], f"city string, alert_id string, insert_time timestamp, o {order}")
    batch = spark.createDataFrame([("old", "A", {"t": 3})], f"city string, alert_id string, o {order}")
    out = upsert_merge(target, batch, ["alert_id"], ["city", "alert_id"], order_col="o").collect()
    assert out[0]["city"] == "new"


def _files(table):
    return set(table.spark.read.parquet(f"{table.path}/rows").inputFiles())


def test_a_batch_rewrites_only_the_buckets_of_its_keys(spark, tmp_path):
    table = alerts_table(spark, str(tmp_path / "alerts"))
    sink = AlertsSink(table, F.lit(AS_OF).cast("timestamp"))
    many = [json.dumps(dict(json.loads(_alert("x")), id=f"id {i}")) for i in range(300)]
    sink(topic(spark, many), 0)
    before = _files(table)
    sink(_record(spark, json.dumps(dict(json.loads(_alert("y", fetched="2026-03-05T01:00:00.000001")), id="id 7")), 500), 1)
    assert len(before - _files(table)) == 1
    rows = {r["alert_id"]: r["city"] for r in read_alerts(table).collect()}
    assert len(rows) == 300 and rows["id 7"] == "y" and set(rows.values()) == {"x", "y"}


def _state(spark, rows):
    return spark.createDataFrame([(i, text) for i, text in rows], "alert_id string, event string").select(
        *[F.col(f.name) if f.name in ("alert_id", "event") else F.lit(None).cast(f.dataType).alias(f.name) for f in STORED_ALERT_SCHEMA]
    )


def test_capture_copies_only_changed_buckets_and_finishes_a_stopped_one(spark, tmp_path, monkeypatch):
    first = [(f"id {i}", "Storm") for i in range(300)]
    later = [("id 3", "Flood"), *first[5:], ("new", None)]
    capture = TableChangeCapture(spark, str(tmp_path / "capture"))
    assert capture.capture(_state(spark, first)) == 1
    before = _files(capture.position)
    monkeypatch.setattr(capture.position, "apply", lambda: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        capture.capture(_state(spark, later))
    restarted = TableChangeCapture(spark, str(tmp_path / "capture"))
    assert restarted.capture(_state(spark, later)) == 3
    assert 0 < len(before - _files(restarted.position)) <= 6
    assert restarted.capture(_state(spark, [])) == 4
    assert restarted.capture(_state(spark, [])) == 5
    rows = restarted.changelog().collect()
    assert sorted(r["seq"] for r in rows) == list(range(1, len(rows) + 1))
    found = sorted((r["phase"], r["op"], r["alert_id"]) for r in rows if r["phase"] > 1)
    gone = [(2, "d", f"id {i}") for i in range(5)]
    assert found == sorted([*gone, (2, "c", "id 3"), (2, "c", "new"), *[(4, "d", i) for i, _ in later]])
    assert sum(r["phase"] == 1 for r in rows) == 300
