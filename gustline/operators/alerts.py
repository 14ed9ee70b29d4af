"""Alert enrichment, table constraints and last-write-per-key.

The alerts job keeps Moderate-or-worse alerts, derives severity level, parsed
times, an active flag frozen at write time and a duration, checks each row against
the stored table's constraints, and keeps the last accepted write per alert id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.alerts import duration_hours, is_active, is_kept_severity, severity_level
from ..functions.timefmt import event_time, parse_offset_time, round_to_second
from ..schemas import ALERT_TEXT_LIMITS, ALERT_WRITTEN_COLUMNS

ENRICHED_COLUMNS = ["partition", "offset", "event_time"] + [c for c in ALERT_WRITTEN_COLUMNS]


def _as_of_column(as_of) -> Column:
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of).cast("timestamp")


def enrich_alerts(decoded: DataFrame, as_of=None, offset_mode: str = "instant") -> DataFrame:
    """Decoded alert messages -> kept, enriched alert writes.

    ``as_of`` is the clock the active flag is judged against (default: now);
    ``offset_mode`` is 'instant' (honour UTC offsets) or 'wall_clock' (keep the local
    reading). Rows whose severity is not exactly Moderate, Severe or Extreme are dropped.
    """
    clock = _as_of_column(as_of)
    kept = decoded.where(is_kept_severity(F.col("severity")))
    timed = kept.select(
        "*",
        parse_offset_time(F.col("sent"), offset_mode).alias("_sent"),
        parse_offset_time(F.col("effective"), offset_mode).alias("_effective"),
        parse_offset_time(F.col("expires"), offset_mode).alias("_expires"),
    )
    return timed.select(
        "partition",
        "offset",
        event_time(F.col("fetched_at")).alias("event_time"),
        "city",
        F.col("id").alias("alert_id"),
        "event",
        "headline",
        "severity",
        severity_level(F.col("severity")).alias("severity_level"),
        "urgency",
        "certainty",
        F.col("_sent").alias("sent"),
        F.col("_effective").alias("effective"),
        F.col("_expires").alias("expires"),
        is_active(F.col("effective"), F.col("expires"), F.col("_effective"), F.col("_expires"), clock).alias("is_active"),
        duration_hours(F.col("_effective"), F.col("_expires")).alias("alert_duration_hours"),
        F.col("areaDesc").alias("area_desc"),
        "description",
        "instruction",
        "response",
    )


def reject_reason(rows: DataFrame) -> Column:
    """The failed constraint checks joined by ',' (NULL when the row is accepted)."""
    checks = [F.when(F.col("alert_id").isNull(), F.lit("alert_id_null"))]
    for col, limit in ALERT_TEXT_LIMITS:
        checks.append(F.when(F.char_length(F.col(col)) > limit, F.lit(f"{col}_too_long")))
    joined = F.concat_ws(",", *checks)
    return F.when(joined != "", joined)


def with_reject_reason(enriched: DataFrame) -> DataFrame:
    """Enriched rows with their ``reject_reason`` column."""
    return enriched.withColumn("reject_reason", reject_reason(enriched))


def conform_alerts(enriched: DataFrame) -> DataFrame:
    """Per enriched row: partition, offset, alert_id and the reason it is refused (NULL if accepted)."""
    return with_reject_reason(enriched).select("partition", "offset", "alert_id", "reject_reason")


def accepted_alerts(enriched: DataFrame) -> DataFrame:
    """Rows the stored table accepts, with times rounded to whole seconds as stored."""
    return (
        with_reject_reason(enriched)
        .where(F.col("reject_reason").isNull())
        .drop("reject_reason")
        .withColumn("sent", round_to_second(F.col("sent")))
        .withColumn("effective", round_to_second(F.col("effective")))
        .withColumn("expires", round_to_second(F.col("expires")))
    )


def rejected_alerts(enriched: DataFrame) -> DataFrame:
    """Rows the stored table refuses, with every column and the reason."""
    return with_reject_reason(enriched).where(F.col("reject_reason").isNotNull())


def write_order(prefix: str = "") -> Column:
    """Total order of writes: (event_time with NULL first, partition, offset)."""
    return F.struct(
        F.col(f"{prefix}event_time").isNotNull().alias("has_time"),
        F.col(f"{prefix}event_time").alias("event_time"),
        F.col(f"{prefix}partition").alias("partition"),
        F.col(f"{prefix}offset").alias("offset"),
    )


def latest_per_key(rows: DataFrame, keys: list[str], order: Column | None = None) -> DataFrame:
    """The last row per key by ``order`` (default: the write order), all columns unchanged.

    ``max_by`` is a partial aggregate: each task keeps one candidate per key before
    the shuffle, so a key holding a large share of the rows costs no more than any other.
    """
    order = write_order() if order is None else order
    payload = [c for c in rows.columns if c not in keys]
    picked = rows.groupBy(*keys).agg(F.max_by(F.struct(*payload), order).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in payload]).select(*rows.columns)
