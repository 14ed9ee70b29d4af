import json

from gustline.operators.decode import decode_alerts, decode_observations, malformed_records

from .records import topic


def _obs(spark, values):
    return {r["offset"]: r for r in decode_observations(topic(spark, values)).collect()}


def test_number_and_text_rules(spark):
    # Made-up messages for the test, including wrongly typed fields.
    values = [
        '{"temperature_c": 1.5, "station_id": "x"}',
        '{"station_id": "x"}',
        '{"temperature_c": "oops", "station_id": "x"}',
        '{"temperature_c": "12.5", "station_id": 7}',
        "{}",
        '{"Temperature_C": 1}',
        '{"temperature_c": true, "icon": {"a": 1}}',
        '{"temperature_c": " 12.5"}',
        '{"temperature_c": -3}',
    ]
    rows = _obs(spark, values)
    assert (rows[0]["temperature_c"], rows[0]["station_id"]) == (1.5, "x")
    assert (rows[1]["temperature_c"], rows[1]["station_id"]) == (None, "x")
    assert (rows[2]["temperature_c"], rows[2]["station_id"]) == (None, "x")
    assert (rows[3]["temperature_c"], rows[3]["station_id"]) == (12.5, "7")
    assert (rows[4]["temperature_c"], rows[4]["station_id"]) == (None, None)
    assert rows[5]["temperature_c"] is None
    assert rows[6]["temperature_c"] is None and json.loads(rows[6]["icon"]) == {"a": 1}
    assert rows[7]["temperature_c"] is None
    assert rows[8]["temperature_c"] == -3.0


def test_lists_and_location(spark):
    # Made-up messages for the test.
    values = [
        '{"present_weather": ["RA", null, 3], "location": {"city": "X", "latitude": "1.5", "longitude": 2}}',
        '{"present_weather": "RA", "location": "somewhere"}',
        '{"present_weather": null, "location": null}',
    ]
    rows = _obs(spark, values)
    assert rows[0]["present_weather"] == ["RA", None, "3"]
    assert (rows[0]["city"], rows[0]["latitude"], rows[0]["longitude"]) == ("X", 1.5, 2.0)
    assert rows[1]["present_weather"] is None and rows[1]["city"] is None
    assert rows[2]["present_weather"] is None and rows[2]["latitude"] is None


def test_unparseable_records_are_skipped_and_quarantined(spark):
    # Deliberately broken message values, made up for the test.
    values = ["junk", "", "   ", "null", "42", '[{"a":1}]', '{"a":', '"text"', "true", '{"a":1} junk', '{"ok": 1}']
    records = topic(spark, values)
    assert [r["offset"] for r in decode_observations(records).collect()] == [10]
    reasons = {r["offset"]: r["reason"] for r in malformed_records(records, "weather_data").collect()}
    assert reasons == {
        0: "not_json",
        1: "empty",
        2: "empty",
        3: "not_object",
        4: "not_object",
        5: "not_object",
        6: "not_json",
        7: "not_object",
        8: "not_object",
        9: "not_json",
    }


def test_copies_count_once_and_resends_count_again(spark):
    same = '{"temperature_c": 1}'
    records = topic(spark, [same, same])
    doubled = records.unionByName(records)
    assert decode_observations(doubled).count() == 2


def test_alert_text_fields_keep_case_and_unicode(spark):
    # Made-up alert text for the test.
    values = ['{"id": "A", "severity": " severe", "description": "caf\\u00e9 \\u2013", "sent": 5, "extra": 1}']
    row = decode_alerts(topic(spark, values)).collect()[0]
    assert row["severity"] == " severe"
    assert row["description"] == "café –"
    assert row["sent"] == "5"
