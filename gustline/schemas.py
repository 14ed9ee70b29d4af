"""Declared record schemas and column lists shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# Topic record columns, as a Kafka source or a file-backed replay of it delivers them.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# Observation message fields that hold measurements (number rule).
OBSERVATION_NUMBER_FIELDS = [
    "temperature_c",
    "dewpoint_c",
    "wind_speed_kmh",
    "wind_direction_deg",
    "wind_gust_kmh",
    "humidity_percent",
    "pressure_hpa",
    "visibility_km",
]

# Observation message fields taken as text.
OBSERVATION_TEXT_FIELDS = ["station_id", "observation_time", "text_description", "icon", "fetched_at"]

# The observation message, read leniently: scalars as raw JSON text, then typed by rule.
OBSERVATION_WIRE_SCHEMA = T.StructType(
    [T.StructField("station_id", T.StringType()), T.StructField("observation_time", T.StringType())]
    + [T.StructField(f, T.VariantType()) for f in OBSERVATION_NUMBER_FIELDS]
    + [
        T.StructField("text_description", T.StringType()),
        T.StructField("icon", T.StringType()),
        T.StructField("present_weather", T.ArrayType(T.StringType())),
        T.StructField("fetched_at", T.StringType()),
        T.StructField(
            "location",
            T.StructType(
                [
                    T.StructField("city", T.StringType()),
                    T.StructField("latitude", T.VariantType()),
                    T.StructField("longitude", T.VariantType()),
                ]
            ),
        ),
    ]
)

# The 15 text fields of an alert message, in message order.
ALERT_FIELDS = [
    "city",
    "fetched_at",
    "id",
    "event",
    "headline",
    "severity",
    "urgency",
    "certainty",
    "sent",
    "effective",
    "expires",
    "areaDesc",
    "description",
    "instruction",
    "response",
]

ALERT_WIRE_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in ALERT_FIELDS])

# The 12 fields an alert feature carries under ``properties``.
ALERT_PROPERTY_FIELDS = [
    "event",
    "headline",
    "severity",
    "urgency",
    "certainty",
    "sent",
    "effective",
    "expires",
    "areaDesc",
    "description",
    "instruction",
    "response",
]

# The 17 columns the alerts job writes, in table order.
ALERT_WRITTEN_COLUMNS = [
    "city",
    "alert_id",
    "event",
    "headline",
    "severity",
    "severity_level",
    "urgency",
    "certainty",
    "sent",
    "effective",
    "expires",
    "is_active",
    "alert_duration_hours",
    "area_desc",
    "description",
    "instruction",
    "response",
]

# The 18 stored columns: the written ones plus the first-insert time.
ALERT_STORED_COLUMNS = ALERT_WRITTEN_COLUMNS + ["insert_time"]

STORED_ALERT_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("alert_id", T.StringType()),
        T.StructField("event", T.StringType()),
        T.StructField("headline", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("severity_level", T.IntegerType()),
        T.StructField("urgency", T.StringType()),
        T.StructField("certainty", T.StringType()),
        T.StructField("sent", T.TimestampType()),
        T.StructField("effective", T.TimestampType()),
        T.StructField("expires", T.TimestampType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("alert_duration_hours", T.DoubleType()),
        T.StructField("area_desc", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("instruction", T.StringType()),
        T.StructField("response", T.StringType()),
        T.StructField("insert_time", T.TimestampType()),
    ]
)

# Columns of the per-city window averages table, key (window_start, city).
AVERAGE_COLUMNS = [
    "window_start",
    "window_end",
    "city",
    "avg_temperature_c",
    "avg_humidity",
    "avg_wind_speed_kmh",
    "avg_pressure_hpa",
]

# Measurement averaged -> output column.
AVERAGED_MEASURES = [
    ("temperature_c", "avg_temperature_c"),
    ("humidity_percent", "avg_humidity"),
    ("wind_speed_kmh", "avg_wind_speed_kmh"),
    ("pressure_hpa", "avg_pressure_hpa"),
]

# Stored-table width limits (characters) checked before a write.
ALERT_TEXT_LIMITS = [
    ("alert_id", 255),
    ("event", 100),
    ("city", 50),
    ("severity", 50),
    ("urgency", 50),
    ("certainty", 50),
    ("response", 50),
]
CITY_LIMIT_AVERAGES = 100
