import math

from pyspark.sql import functions as F

from gustline.functions.timefmt import event_time, utc_date
from gustline.plans import alert_reports, models, observation_reports
from gustline.plans.common import alerts, observations


def test_distinct_alert_estimate_within_five_percent(spark, sf001):
    est = alert_reports.approx_distinct_alerts_per_city_day(spark, sf001)
    rows = alerts(spark, sf001, ["id", "city", "fetched_at"]).withColumn("t", event_time(F.col("fetched_at")))
    rows = rows.where(F.col("id").isNotNull() & F.col("city").isNotNull() & F.col("t").isNotNull())
    exact = rows.groupBy("city", utc_date(F.col("t")).alias("day")).agg(F.count_distinct("id").alias("n"), F.count(F.lit(1)).alias("m"))
    joined = est.join(exact, ["city", "day"], "full").collect()
    assert joined
    for r in joined:
        assert r["messages"] == r["m"]
        assert abs(r["distinct_alerts_est"] - r["n"]) <= 0.05 * r["n"]


def test_quantiles_within_rank_error(spark, sf001):
    est = {(r["city"], r["day"]): r for r in observation_reports.approx_temperature_quantiles(spark, sf001).collect()}
    rows = observations(spark, sf001, ["timestamp", "city", "temperature_c"]).where("city is not null and temperature_c is not null")
    groups = rows.groupBy("city", utc_date(F.col("timestamp")).alias("day")).agg(F.sort_array(F.collect_list("temperature_c")).alias("v")).collect()
    assert groups
    for g in groups:
        values = g["v"]
        n = len(values)
        r = est[(g["city"], g["day"])]
        assert r["n"] == n
        for q, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[name]]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n), (g["city"], name)


def test_classifier_beats_majority_on_held_out_alerts(spark, sf001):
    out = models.alert_severity_classifier(spark, sf001)
    assert out.where("predicted_severity is null").count() == 0
    test = out.where("split = 'test' and severity is not null")
    n = test.count()
    assert n > 0
    accuracy = test.where(F.col("severity") == F.col("predicted_severity")).count() / n
    train = out.where("split = 'train' and severity is not null")
    majority = train.groupBy("severity").count().orderBy(F.desc("count")).first()["severity"]
    baseline = test.where(F.col("severity") == majority).count() / n
    assert accuracy > baseline
    assert out.select("alert_id", "split").distinct().groupBy("alert_id").count().where("count > 1").count() == 0


def test_nowcast_forecasts_every_city_and_reports_held_out_error(spark, sf001):
    out = models.temperature_nowcast(spark, sf001).collect()
    assert out
    cities = {r["city"] for r in out}
    assert len(cities) == len(out)
    first = out[0]
    assert first["model_mae_held_out"] < first["persistence_mae_held_out"]
    assert all(r["predicted_avg_temperature_c"] is not None for r in out)
