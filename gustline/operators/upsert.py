"""Keyed upsert: apply a batch of writes to a keyed table.

Written columns replace stored ones, NULLs included (never coalesced with the
stored value); ``insert_time`` is set on a key's first insert and survives later
updates. The side a column comes from is chosen by a presence flag, so a NULL in
the batch is a real write, not a missing value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def upsert_merge(
    target: DataFrame,
    batch: DataFrame,
    keys: list[str],
    written: list[str],
    now: Column | None = None,
    insert_time_col: str = "insert_time",
    order_col: str | None = None,
    batch_insert_time: str | None = None,
) -> DataFrame:
    """New table state after upserting ``batch`` (one row per key) into ``target``.

    Output columns: ``written`` (keys included), ``insert_time_col`` and, when
    given, ``order_col``. ``order_col`` names a column in both inputs holding each
    row's write order; a batch row then replaces a stored one only when it is newer,
    so a late, older write never overwrites a newer one. ``batch_insert_time`` names
    a batch column with a new key's insert time (default: ``now``). Merging the same
    batch twice gives the same table.
    """
    now = F.current_timestamp() if now is None else now
    written_values = [c for c in written if c not in keys]
    carried = written_values + ([order_col] if order_col else [])
    t = target.select(*keys, *[F.col(c).alias(f"_t_{c}") for c in carried + [insert_time_col]], F.lit(True).alias("_in_t"))
    b_extra = [F.col(batch_insert_time).alias("_b_insert")] if batch_insert_time else []
    b = batch.select(*keys, *[F.col(c).alias(f"_b_{c}") for c in carried], *b_extra, F.lit(True).alias("_in_b"))
    joined = t.join(b, on=keys, how="full")
    in_b = F.coalesce(F.col("_in_b"), F.lit(False))
    in_t = F.coalesce(F.col("_in_t"), F.lit(False))
    take_b = in_b
    if order_col:
        take_b = in_b & (~in_t | (F.col(f"_b_{order_col}") > F.col(f"_t_{order_col}")))
    cols = {c: F.when(take_b, F.col(f"_b_{c}")).otherwise(F.col(f"_t_{c}")) for c in carried}
    fresh_insert = F.coalesce(F.col("_b_insert"), now) if batch_insert_time else now
    cols[insert_time_col] = F.when(in_t, F.col(f"_t_{insert_time_col}")).otherwise(fresh_insert)
    out = [F.col(c) if c in keys else cols[c].alias(c) for c in written] + [cols[insert_time_col].alias(insert_time_col)]
    if order_col:
        out.append(cols[order_col].alias(order_col))
    return joined.select(*out)
