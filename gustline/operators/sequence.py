"""Order-dependent operators that stay parallel when one key holds much of the data.

A per-key window puts all rows of a key in one task. When a key can be large
(a topic partition, a busy city), the rows are first split into blocks of a
monotone bucket of the order (an offset range, a day); the work is done per
(key, block), and a small per-block summary carries state from block to block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_max_before(
    df: DataFrame, keys: list[str], order_col: str, value_col: str, block: Column, out_col: str = "max_earlier"
) -> DataFrame:
    """Add ``out_col`` = the greatest ``value_col`` among rows of the same key that come earlier in ``order_col``.

    ``block`` must not decrease along ``order_col`` within a key. Rows are windowed
    per (key, block); the maxima of earlier blocks come from one summary row per block.
    """
    blocked = df.withColumn("_block", block)
    in_block = Window.partitionBy(*keys, "_block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    with_local = blocked.withColumn("_local", F.max(value_col).over(in_block))
    summary = blocked.groupBy(*keys, "_block").agg(F.max(value_col).alias("_block_max"))
    earlier_blocks = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(*keys, "_block", F.max("_block_max").over(earlier_blocks).alias("_carried"))
    joined = with_local.join(carried, keys + ["_block"], "left")
    return joined.withColumn(out_col, F.greatest(F.col("_local"), F.col("_carried"))).drop("_block", "_local", "_carried")


def with_previous(
    df: DataFrame, keys: list[str], order: list[str], columns: list[str], bucket: Column | None = None, prefix: str = "prev_"
) -> DataFrame:
    """Add ``prev_<col>`` for ``columns``: the values of the key's previous row in ``order`` (NULL for the first).

    With ``bucket`` (non-decreasing along ``order``), rows are windowed per (key,
    bucket); the first row of a bucket takes the last row of the key's previous
    non-empty bucket, found from one summary row per bucket. Keys compare null-safely.
    """
    payload = F.struct(*[F.col(c) for c in columns])
    if bucket is None:
        w = Window.partitionBy(*keys).orderBy(*order)
        prev = df.withColumn("_prev", F.lag(payload).over(w))
    else:
        b = df.withColumn("_bucket", bucket)
        w = Window.partitionBy(*keys, "_bucket").orderBy(*order)
        b = b.withColumn("_prev_in", F.lag(payload).over(w)).withColumn("_first_in", F.row_number().over(w) == 1)
        order_struct = F.struct(*[F.col(c) for c in order])
        tails = b.groupBy(*keys, "_bucket").agg(F.max_by(payload, order_struct).alias("_tail"))
        wt = Window.partitionBy(*keys).orderBy("_bucket")
        tails = tails.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_bucket").alias("_k_bucket"), F.lag("_tail").over(wt).alias("_prev_tail"))
        cond = [b[k].eqNullSafe(tails[f"_k_{k}"]) for k in keys] + [b["_bucket"].eqNullSafe(tails["_k_bucket"])]
        joined = b.join(tails, cond, "left")
        prev = joined.withColumn("_prev", F.when(F.col("_first_in"), F.col("_prev_tail")).otherwise(F.col("_prev_in")))
        prev = prev.drop("_bucket", "_prev_in", "_first_in", "_prev_tail", *[f"_k_{k}" for k in keys], "_k_bucket")
    out = prev
    for c in columns:
        out = out.withColumn(f"{prefix}{c}", F.col("_prev")[c])
    return out.drop("_prev")
