import random

import pytest
from pyspark.sql import functions as F

from gustline.operators.intervals import during

YEAR = 366 * 24 * 3600


@pytest.mark.parametrize("seed", [1, 2])
def test_spans_of_any_length_meet_all_events_within(spark, seed):
    # Made up for the test: a busy city, spans of seconds up to thousands of years, some empty or turned round.
    draw = random.Random(seed)
    base = 1_800_000_000
    events = {(draw.choice("aaab"), base + draw.randrange(draw.choice([7200, 90_000, 3 * YEAR]))): draw.randrange(100) for _ in range(1500)}
    spans = []
    for i in range(150):
        start = base + draw.choice([draw.randrange(2 * YEAR), draw.randrange(7200) - 3600, 3600 * draw.randrange(40)])
        spans.append((i, draw.choice("aabc"), start, start + draw.choice([0, -5, 1, 1800, 3600, 90_000, 40 * 86_400, YEAR, 7000 * YEAR])))
    rows = spark.createDataFrame([(k, t, v) for (k, t), v in events.items()], "city string, at long, v int")
    measures = {"n": F.count("*"), "least": F.min("v")}, {"n": F.sum("n"), "least": F.min("least")}
    found = during(spark.createDataFrame(spans, "id int, city string, start long, end long"), rows, "city", "start", "end", "at", *measures)
    got = {r["id"]: (r["n"], r["least"]) for r in found.groupBy("id").agg(F.sum("n").alias("n"), F.min("least").alias("least")).collect()}
    expected = {}
    for i, city, start, end in spans:
        inside = [v for (k, t), v in events.items() if k == city and start <= t < end]
        if inside:
            expected[i] = (len(inside), min(inside))
    assert got == expected
    assert found.groupBy("id").count().agg(F.max("count")).first()[0] < 200
    assert during(spark.createDataFrame(spans, "id int, city string, start long, end long"), rows.limit(0), "city", "start", "end", "at", *measures).count() == 0
