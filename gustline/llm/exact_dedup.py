"""Exact duplicates by a persistent index of text digests.

The index is a table bucketed and sorted by digest. A batch of documents is reduced to its digests,
anti-joined with the index by a sort-merge join that reads the index without a shuffle, and what is
new is appended. Texts are equal when they are identical without ASCII white space.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.skew import join_groups
from ..session import new_run_folder
from ..sources.tables import path_exists
from .skew import matching_rows

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without ASCII white space; a null text counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "").cast("binary"), 256))


class DigestIndex:
    """The digests of all documents kept so far, stored at ``path`` for any number of sessions.

    ``buckets`` counts only when the index is first made, and is stored with it; size it so that one bucket of the
    final index sorts within a task's memory. By default it is the number of shuffle partitions at that moment.
    """

    def __init__(self, spark: SparkSession, path: str, id_type: str = "bigint", buckets: int | None = None):
        self.spark, layout = spark, f"{path}/_layout"
        if not path_exists(spark, f"{layout}/_SUCCESS"):
            wanted = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            spark.createDataFrame([(wanted,)], "buckets int").write.mode("overwrite").parquet(layout)
        self.buckets = spark.read.parquet(layout).first()["buckets"]
        self.name = f"digest_index_{hashlib.sha256(path.encode()).hexdigest()[:16]}_{self.buckets}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} (digest BINARY, keep_id {id_type}, batch STRING) "
            f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{path}'"
        )
        spark.catalog.refreshTable(self.name)

    def entries(self) -> DataFrame:
        return self.spark.table(self.name)

    def append(self, entries: DataFrame) -> None:
        """Add entries whose digests the index lacks. Partitioned like the buckets, each task writes one sorted file."""
        entries.repartition(self.buckets, "digest").write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)


def deduplicate(docs: DataFrame, index: DigestIndex, batch: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Decide for every row of a batch whether it stays, and remember the texts that do.

    Returns one row per row of ``docs``: ``id_col``, digest, text_hash (of the text as it is), keep_id, group_size (rows
    of this batch with that text) and kept. A text that an earlier batch brought is never kept again, and keep_id then
    names the earlier document. Of equal new texts the longest original stays, then the smallest id
    (null last), then any one of identical rows. An empty batch gives no rows. Columns of ``docs``
    other than the two named are not read, so their names cannot clash.

    ``batch`` names the batch: run again under the same name, also after it stopped half way, it gets the same answer.
    Without a name, every run is a batch of its own.
    """
    spark, folder, batch = index.spark, new_run_folder(index.spark, "exact-dedup"), batch or uuid.uuid4().hex
    docs.select(
        F.col(id_col).alias("id"),
        text_digest(F.col(text_col)).alias("digest"),
        F.xxhash64(text_col).alias("text_hash"),
        F.coalesce(F.length(text_col), F.lit(0)).alias("chars"),
        F.monotonically_increasing_id().alias("row"),
    ).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")

    best = F.min(F.struct(-F.col("chars"), F.col("id").isNull(), F.col("id"), F.col("text_hash"), F.col("row")))
    rows.groupBy("digest").agg(best.alias("best"), F.count("*").alias("group_size")).select(
        "digest", "group_size", F.col("best.id").alias("id"), F.col("best.row").alias("best_row")
    ).write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")

    new = groups.hint("merge").join(index.entries(), "digest", "left_anti")
    index.append(new.select("digest", F.col("id").alias("keep_id"), F.lit(batch).alias("batch")))

    groups.hint("merge").join(index.entries(), "digest").write.parquet(f"{folder}/decided")
    kept = (F.col("batch") == batch) & (F.col("row") == F.col("best_row"))
    return join_groups(rows, spark.read.parquet(f"{folder}/decided").drop("id"), "digest", "group_size").select(
        F.col("id").alias(id_col), "digest", "text_hash", "keep_id", "group_size", kept.alias("kept")
    )


def drop_copies(docs: DataFrame, index: DigestIndex, batch: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay by ``deduplicate``, with all their columns."""
    decided = deduplicate(docs, index, batch, id_col, text_col)
    return matching_rows(docs, decided.select(F.col(id_col).alias("id"), "text_hash", "kept"), id_col, text_col)
