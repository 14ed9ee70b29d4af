"""The display-name rule against an independent per-character implementation."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from gustline.plans import alert_reports
from gustline.plans.common import alerts
from gustline.plans.sql import reference_sql

from .frames import assert_same_rows, run_duckdb


def title_words(slug: str) -> str:
    out = []
    prev = None
    for ch in slug.replace("_", " "):
        out.append(ch.upper() if prev is None or not prev.isalpha() else ch.lower())
        prev = ch
    return "".join(out)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_alerts_with_weather_matches_reference(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    slugs = [r[0] for r in alerts(spark, folder, ["city"]).select("city").where(F.col("city").isNotNull()).distinct().collect()]
    names = pd.DataFrame({"city_key": slugs, "city": [title_words(s) for s in slugs]})
    expected = run_duckdb(reference_sql("alerts_with_day_weather"), folder, {"slug_names": names})
    assert_same_rows(alert_reports.alerts_with_weather(spark, folder), expected, list(expected.columns))
