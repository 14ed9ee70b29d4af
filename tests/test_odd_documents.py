"""Messages and responses with odd parts. All values here are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from gustline.functions.names import coordinate_text
from gustline.operators.decode import decode_observations, malformed_records

from .records import topic

NOT_OBJECTS = [
    '{"station_id":"a"}{"station_id":"b"}',
    '{"station_id":"a"}}',
    '{"station_id":"a"} junk }',
    '{"station_id":"a"},{"station_id":"b"}',
    '{"station_id":"a"}] {}',
    "{'station_id':'a'}",
    '{"station_id":"a","temperature_c":NaN}',
    '{"temperature_c":NaN}',
]


def test_every_record_is_either_decoded_or_quarantined(spark):
    objects = ['{"station_id":"a"}', "{}", ' {"x":1,"x":2}\n', '{"location":"text"}']
    records = topic(spark, NOT_OBJECTS + objects)
    skipped = {r["offset"]: r["reason"] for r in malformed_records(records, "t").collect()}
    assert skipped == {i: "not_json" for i in range(len(NOT_OBJECTS))}
    decoded = sorted(r["offset"] for r in decode_observations(records).collect())
    assert decoded == list(range(len(NOT_OBJECTS), len(NOT_OBJECTS) + len(objects)))


@pytest.mark.parametrize(
    "value, number",
    [("1.5E3", 1500.0), ('"1.5E3"', None), ('"1.0E-4"', None), ("1e-4", 1e-4), ('"12.5"', 12.5), ('"12.5\\n"', None), ("true", None), ("{}", None), ("12", 12.0)],
)
def test_number_fields(spark, value, number):
    records = topic(spark, ['{"temperature_c":%s,"station_id":"a"}' % value])
    assert decode_observations(records).first()["temperature_c"] == number


def _response(spark, body):
    row = ("c", "S", 200, json.dumps(body), dt.datetime(2026, 3, 1))
    return spark.createDataFrame([row], "city_key string, station_id string, status int, body string, fetched_at timestamp")


def test_coordinates_print_as_plain_decimals(spark):
    df = spark.createDataFrame([(v,) for v in (-0.0005, -74.006, 40.0, 0.00012, 0.0)], "v double")
    assert [r[0] for r in df.select(coordinate_text(F.col("v"))).collect()] == ["-0.0005", "-74.006", "40.0", "0.00012", "0.0"]
