"""Building small topic-record frames in tests."""

from __future__ import annotations

import datetime as dt

from gustline.schemas import TOPIC_SCHEMA

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def topic(spark, values, keys=None, partition=0, start_offset=0, times=None):
    """Records with the given text values, consecutive offsets in one partition."""
    rows = []
    for i, v in enumerate(values):
        key = None if keys is None else keys[i]
        ts = T0 + dt.timedelta(seconds=i) if times is None else times[i]
        rows.append(
            (
                None if key is None else key.encode("utf-8"),
                None if v is None else v.encode("utf-8"),
                partition,
                start_offset + i,
                ts,
            )
        )
    return spark.createDataFrame(rows, TOPIC_SCHEMA)
