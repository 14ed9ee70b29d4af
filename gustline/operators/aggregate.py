"""Window averages of observation measurements.

Averages are computed as sums and counts so that partial aggregates combine
map-side before the shuffle (a hot city never lands whole in one task), and so
that the streaming job can merge partial results batch by batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timefmt import MICROS_PER_DAY, MICROS_PER_HOUR, bucket_start
from ..schemas import AVERAGED_MEASURES

WINDOW_SIZES = {"1 day": MICROS_PER_DAY, "1 hour": MICROS_PER_HOUR}


def window_micros(size: str | int) -> int:
    """A window size ('1 day', '1 hour' or microseconds) in microseconds."""
    if isinstance(size, int):
        return size
    try:
        return WINDOW_SIZES[size]
    except KeyError as exc:
        raise ValueError(f"unsupported window size {size!r}; use one of {sorted(WINDOW_SIZES)} or microseconds") from exc


def with_window(df: DataFrame, time_col: str | Column, size: str | int = "1 day") -> DataFrame:
    """Add ``window_start`` / ``window_end`` of the tumbling window holding the time column."""
    us = window_micros(size)
    ts = F.col(time_col) if isinstance(time_col, str) else time_col
    start = bucket_start(ts, us)
    return df.withColumn("window_start", start).withColumn(
        "window_end", F.timestamp_micros(F.unix_micros(F.col("window_start")) + F.lit(us))
    )


def partial_sums(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: sum and non-NULL count of every averaged measure, plus the record count."""
    aggs = []
    for src, _ in AVERAGED_MEASURES:
        aggs.append(F.sum(src).alias(f"sum_{src}"))
        aggs.append(F.count(src).alias(f"n_{src}"))
    aggs.append(F.count(F.lit(1)).alias("records"))
    return df.groupBy(*keys).agg(*aggs)


def averages_from_sums(df: DataFrame, keys: list[str]) -> DataFrame:
    """Turn sums and counts into means; a measure with no values averages to NULL."""
    return df.select(
        *keys,
        *[(F.col(f"sum_{src}") / F.nullif(F.col(f"n_{src}"), F.lit(0))).alias(out) for src, out in AVERAGED_MEASURES],
    )


def tumble_averages(
    observations: DataFrame,
    time_col: str | Column = "timestamp",
    size: str | int = "1 day",
    group_col: str = "city",
) -> DataFrame:
    """Mean temperature, humidity, wind speed and pressure per tumbling window and group.

    Each mean skips its own NULLs; windows without records give no row. The window
    is ``[start, start + size)`` aligned to the UTC epoch.
    """
    keyed = with_window(observations, time_col, size)
    keys = ["window_start", "window_end", group_col]
    return averages_from_sums(partial_sums(keyed, keys), keys)
