import datetime as dt
import json

from pyspark.sql import functions as F

from gustline.functions.names import display_name
from gustline.sources.http import fetch_urls

T = dt.datetime(2026, 3, 1, 0, 0, 0, 500000)
RESP = "city_key string, station_id string, url string, fetched_at timestamp, status int, body string, error string"


def _obs_body(props):
    # Made-up latest-observation document for the test.
    return json.dumps({"type": "Feature", "id": "obs", "properties": props})


def test_display_names(spark):
    slugs = ["st_louis", "o'brien_crossing", "bel-air_heights", "pineville_2bx", "saint_ãnne_de_lac", "mc_allister's_bend", ""]
    df = spark.createDataFrame([(s,) for s in slugs], "s string")
    got = [r[0] for r in df.select(display_name(F.col("s"))).collect()]
    assert got == ["St Louis", "O'Brien Crossing", "Bel-Air Heights", "Pineville 2Bx", "Saint Ãnne De Lac", "Mc Allister'S Bend", ""]


def test_fetch_keeps_failures_per_row(spark):
    def transport(url, headers, timeout):
        if "bad" in url:
            raise TimeoutError("read timed out")
        if "gone" in url:
            return 404, "not found"
        return 200, '{"ok": true}'

    urls = spark.createDataFrame([("good",), ("bad",), ("gone",)], "url string")
    got = {r["url"]: (r["status"], r["error"] is None) for r in fetch_urls(urls, transport=transport).collect()}
    assert got == {"good": (200, True), "bad": (None, False), "gone": (404, False)}
