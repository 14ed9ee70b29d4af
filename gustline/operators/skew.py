"""Joins with one row per group, also when one group holds a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group with this share of all rows counts as large; so there are at most 1 / share of them.
LARGE_SHARE = 0.001


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join of ``rows`` with one row per group.

    ``size`` is the column of ``groups`` that holds how many rows have the key. Large groups are
    broadcast, which is at most 1,000 rows by their definition, so their members stay where they
    are; all others meet in a shuffled join. ``groups`` is read three times: pass a stored table.
    """
    total = groups.agg(F.sum(size).alias("n")).first()["n"] or 0
    large = F.col(size) >= max(2.0, total * LARGE_SHARE)
    hot = F.broadcast(groups.where(large))
    spread = rows.join(hot, key)
    rest = rows.join(hot.select(key), key, "left_anti").join(groups.where(~large), key)
    return spread.unionByName(rest)
