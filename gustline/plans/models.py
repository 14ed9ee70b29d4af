"""Learned reports: alert severity from text, next-day temperature per city.

Both train Spark ML pipelines on the whole decoded feed and keep a held-out part
(by alert id, or by the latest days) to report how well they do against a
trivial baseline.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, IndexToString, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timefmt import utc_date
from ..operators.aggregate import tumble_averages
from ..session import shared_root
from .common import alerts, observations

# Severity classes the classifier learns, after trimming and title-casing the raw value.
SEVERITY_CLASSES = ["Extreme", "Severe", "Moderate", "Minor", "Unknown"]


def _held_out(key, percent: int) -> F.Column:
    return F.pmod(F.xxhash64(key), F.lit(100)) < F.lit(percent)


def alert_severity_classifier(spark: SparkSession, tables_dir: str, test_percent: int = 20, features: int = 1 << 16) -> DataFrame:
    """Predict an alert's severity from its event, headline and description.

    TF-IDF over hashed words feeds a multinomial logistic regression; each
    optimiser step is one distributed aggregation over the training rows.

    Training rows are the distinct (alert, severity, text) versions in the feed, so
    an alert resent every hour is not weighted by its resends. Alerts are split by
    a hash of their id, so every version of an alert is on one side. Versions without a
    usable severity (NULL in the result) are predicted, but never learnt from. Returns one
    row per version with its split, the true and predicted severity, and the
    predicted class probability.
    """
    rows = alerts(spark, tables_dir, ["id", "severity", "event", "headline", "description"]).where(F.col("id").isNotNull())
    label = F.initcap(F.trim(F.col("severity")))
    text = F.concat_ws(" ", F.col("event"), F.col("headline"), F.col("description"))
    versions = (
        rows.select(F.col("id").alias("alert_id"), label.alias("severity"), text.alias("text"))
        .withColumn("severity", F.when(F.col("severity").isin(SEVERITY_CLASSES), F.col("severity")))
        .distinct()
        .withColumn("split", F.when(_held_out(F.col("alert_id"), test_percent), F.lit("test")).otherwise(F.lit("train")))
    )
    # Fitting reads the versions several times; write them once to the shared folder.
    shared_root(spark)
    versions = versions.checkpoint()
    indexer = StringIndexer(inputCol="severity", outputCol="label", handleInvalid="keep")
    pipeline = Pipeline(
        stages=[
            indexer,
            RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"\W+", minTokenLength=2),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=features),
            IDF(inputCol="tf", outputCol="features", minDocFreq=1),
            LogisticRegression(featuresCol="features", labelCol="label", family="multinomial", regParam=0.01, maxIter=30),
        ]
    )
    model = pipeline.fit(versions.where((F.col("split") == "train") & F.col("severity").isNotNull()))
    labels = model.stages[0].labels
    scored = model.transform(versions)
    named = IndexToString(inputCol="prediction", outputCol="predicted_severity", labels=labels).transform(scored)
    out = named.select(
        "alert_id",
        "split",
        "severity",
        "predicted_severity",
        F.array_max(vector_to_array("probability")).alias("probability"),
    )
    return out


def temperature_nowcast(spark: SparkSession, tables_dir: str, lags: int = 3, test_days: int = 5) -> DataFrame:
    """Predict each city's next daily average temperature from its earlier daily averages.

    A linear model over the previous ``lags`` daily means (pooled across cities) is
    trained on all but the last ``test_days`` days and scored on them; each city then
    gets a forecast for the day after its last one, next to the persistence forecast
    (tomorrow equals today) and both methods' held-out mean absolute errors.
    """
    cols = ["timestamp", "city", "temperature_c", "humidity_percent", "wind_speed_kmh", "pressure_hpa"]
    daily = tumble_averages(observations(spark, tables_dir, cols), "timestamp", "1 day", "city")
    daily = daily.where(F.col("city").isNotNull() & F.col("avg_temperature_c").isNotNull()).select(
        "city", "window_start", F.col("avg_temperature_c").alias("t")
    )
    # A lag is the mean of exactly that many days before: NULL where the day is missing.
    by_day = Window.partitionBy("city").orderBy(F.unix_date(utc_date(F.col("window_start"))))
    lagged = daily
    for k in range(1, lags + 1):
        lagged = lagged.withColumn(f"lag{k}", F.max("t").over(by_day.rangeBetween(-k, -k)))
    shared_root(spark)
    lagged = lagged.withColumn("_last_day", F.max("window_start").over(Window.partitionBy("city"))).checkpoint()
    cutoff = lagged.agg(F.max("window_start").alias("m")).first()["m"]
    feature_cols = [f"lag{k}" for k in range(1, lags + 1)]
    complete = lagged.dropna(subset=feature_cols)
    is_test = F.col("window_start") > F.lit(cutoff) - F.expr(f"INTERVAL {test_days} DAYS")
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol="t", regParam=0.1).fit(assembler.transform(complete.where(~is_test)))
    held = model.transform(assembler.transform(complete.where(is_test)))
    errors = held.agg(
        F.avg(F.abs(F.col("prediction") - F.col("t"))).alias("model_mae"), F.avg(F.abs(F.col("lag1") - F.col("t"))).alias("persistence_mae")
    ).first()
    # Features for tomorrow: today's mean is lag 1, yesterday's lag 2, and so on.
    latest = lagged.where(F.col("window_start") == F.col("_last_day"))
    nxt = latest.select(
        "city",
        (F.col("window_start") + F.expr("INTERVAL 1 DAY")).alias("forecast_window_start"),
        F.col("t").alias("lag1"),
        *[F.col(f"lag{k - 1}").alias(f"lag{k}") for k in range(2, lags + 1)],
    )
    complete_next = nxt.dropna(subset=feature_cols)
    predicted = model.transform(assembler.transform(complete_next)).select("city", F.col("prediction").alias("_model"))
    out = nxt.join(predicted, "city", "left").select(
        "city",
        "forecast_window_start",
        F.coalesce(F.col("_model"), F.col("lag1")).alias("predicted_avg_temperature_c"),
        F.col("lag1").alias("persistence_avg_temperature_c"),
        F.when(F.col("_model").isNotNull(), F.lit("linear_lags")).otherwise(F.lit("persistence")).alias("method"),
        F.lit(errors["model_mae"]).cast("double").alias("model_mae_held_out"),
        F.lit(errors["persistence_mae"]).cast("double").alias("persistence_mae_held_out"),
    )
    return out
