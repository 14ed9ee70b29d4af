"""Matching time spans with what happened during them, however long a span lasts.

Events are summarised per hour, day and 32-day block. A span is covered by as few whole blocks as possible, so one of
many years takes some hundred rows instead of one for each event, and only the hours at its ends need single events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOUR = 3600
#: How many blocks of one size make the next: hours in a day, days in the largest block.
STEPS = (24, 32)


def _numbers(start: Column, end: Column) -> Column:
    """start, start + 1, ... up to and without end."""
    return F.when(start < end, F.sequence(start, end - 1)).otherwise(F.array().cast("array<bigint>"))


def _cover(start: Column, end: Column, level: int = 0) -> Column:
    """The blocks that make up the hours from ``start`` to before ``end``, as (level, number)."""
    label = lambda numbers: F.transform(numbers, lambda n: F.struct(F.lit(level).alias("level"), n.alias("block")))
    if level == len(STEPS):
        return label(_numbers(start, end))
    step = STEPS[level]
    up, down = F.ceil(start / step), F.floor(end / step)
    larger = up < down
    sides = F.when(larger, F.concat(_numbers(start, up * step), _numbers(down * step, end))).otherwise(_numbers(start, end))
    return F.concat(label(sides), F.when(larger, _cover(up, down, level + 1)).otherwise(label(_numbers(start, start))))


def during(spans: DataFrame, events: DataFrame, key: str, start: str, end: str, at: str, summaries: dict[str, Column], merge: dict[str, Column]) -> DataFrame:
    """For each span, one row for each piece of it with events of the same ``key`` at ``start <= at < end``.

    ``start``, ``end`` and ``at`` are whole seconds. ``summaries`` aggregates events into named columns, ``merge`` aggregates
    such columns further. Both inputs may have one key with a large share of all rows: nothing is grouped by key alone.
    """
    hourly = events.withColumn("block", F.floor(F.col(at) / HOUR))
    levels = hourly.groupBy(key, "block").agg(*[c.alias(n) for n, c in summaries.items()])
    first, last = levels.agg(F.min("block"), F.max("block")).first()
    blocks, number = levels.withColumn("level", F.lit(0)), levels
    for level, step in enumerate(STEPS):
        number = number.withColumn("block", F.floor(F.col("block") / step)).groupBy(key, "block").agg(*[c.alias(n) for n, c in merge.items()])
        blocks = blocks.unionByName(number.withColumn("level", F.lit(level + 1)))

    # Hours without any event at all need no cover, so a span may well end in the year 9999.
    whole = F.greatest(F.ceil(F.col(start) / HOUR), F.lit(first or 0)), F.least(F.floor(F.col(end) / HOUR), F.lit((last or -1) + 1))
    covered = spans.withColumn("_b", F.explode(_cover(*whole))).select(*spans.columns, "_b.level", "_b.block")
    inside = covered.join(blocks, [key, "level", "block"]).select(*spans.columns, *summaries)

    edges = F.array_distinct(F.filter(F.array(*[F.when(F.col(c) % HOUR != 0, F.floor(F.col(c) / HOUR)) for c in (start, end)]), lambda b: b.isNotNull()))
    edge = spans.where(F.col(start) < F.col(end)).withColumn("block", F.explode(edges)).join(hourly, [key, "block"])
    edge = edge.where((F.col(at) >= F.col(start)) & (F.col(at) < F.col(end))).groupBy(*spans.columns).agg(*[c.alias(n) for n, c in summaries.items()])
    return inside.unionByName(edge)
