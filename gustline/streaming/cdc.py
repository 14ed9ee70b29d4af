"""Change capture of the stored alerts table into a changelog folder.

The first capture publishes the table's whole state as creates (phase 1). Each later capture publishes the net row
changes since the one before (phase 2, 3, ...). The captured rows are kept in hash buckets together with a digest of
each bucket, so a capture reads the table once for the digests, and compares and copies only the buckets that changed.
A restarted capture first finishes what was left half done, so it never repeats the snapshot and never skips a change.
Envelopes are numbered across all captures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.changelog import SPLIT, change_capture, envelope_json, flatten_images, sequence_numbers
from ..schemas import ALERT_STORED_COLUMNS, STORED_ALERT_SCHEMA
from ..sources.tables import path_exists
from ..sources.upsert_table import UpsertTable
from .alerts import key_bucket

KEYS = ["alert_id"]


def _digest() -> list[Column]:
    """Row count and two sums over all rows of a bucket that change with any value in it, in any order of rows."""
    # A hash skips NULL, so where the NULLs are is hashed with the values.
    values = [*map(F.col, ALERT_STORED_COLUMNS), F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in ALERT_STORED_COLUMNS])]
    return [F.count("*").alias("rows"), *[F.bit_xor(F.xxhash64(F.lit(seed), *values)).alias(f"digest{seed}") for seed in (1, 2)]]


class TableChangeCapture:
    """Publishes a table's changes to a changelog in ``path``, resuming where the last capture ended."""

    def __init__(self, spark: SparkSession, path: str, update_style: str = SPLIT):
        self.spark, self.path, self.update_style = spark, path.rstrip("/"), update_style
        self.position = UpsertTable(spark, f"{self.path}/position", STORED_ALERT_SCHEMA, key_bucket)

    def _folder(self, kind: str, phase: int) -> str:
        return f"{self.path}/{kind}/phase={phase}"

    def _finished(self) -> tuple[int, int, DataFrame | None]:
        """The last whole phase, the messages published up to it, and the digests of all buckets at its end."""
        if not path_exists(self.spark, self._folder("captured", 1) + "/_SUCCESS"):
            return 0, 0, None
        done = self.spark.read.parquet(f"{self.path}/captured")
        last = done.agg(F.max("phase").alias("phase"), F.sum("published").alias("published")).first()
        latest = F.max_by(F.struct("rows", "digest1", "digest2"), "phase").alias("d")
        return last["phase"], last["published"], done.where("part is not null").groupBy("part").agg(latest).select("part", "d.*").where("rows is not null")

    def capture(self, state: DataFrame) -> int:
        """Publish the changes since the last capture up to ``state`` (one row per key), and return the new phase."""
        phase, published, digests = self._finished()
        if self.position.is_staged(str(phase + 1)):
            self._publish(phase + 1, published)
            phase, published, digests = self._finished()
        state = state.select(*ALERT_STORED_COLUMNS)
        now = state.groupBy(key_bucket(state).alias("part")).agg(*_digest())
        changed = now if digests is None else now.exceptAll(digests).unionByName(digests.exceptAll(now))
        parts = sorted({r["part"] for r in changed.select("part").distinct().collect()})
        self.position.stage(str(phase + 1), state.where(key_bucket(state).isin(parts)), parts)
        return self._publish(phase + 1, published)

    def _publish(self, phase: int, published: int) -> int:
        """Compare the staged buckets with the captured ones, publish the difference and take the buckets over."""
        rows, parts = self.position.staged()
        changelog = self._folder("changelog", phase)
        if not path_exists(self.spark, f"{changelog}/_SUCCESS"):
            changes = change_capture(self.position.read(parts), rows, KEYS, ALERT_STORED_COLUMNS, self.update_style)
            numbered = sequence_numbers(changes, [F.col("alert_id"), F.col("pos")])
            numbered.select(
                (F.col("seq") + F.lit(published)).cast("long").alias("seq"), "op", "alert_id", "before", "after",
                F.col("alert_id").alias("msg_key"), envelope_json(numbered).alias("value"),
            ).write.mode("overwrite").parquet(changelog)
        self.position.apply()
        digests = self.spark.createDataFrame([(part,) for part in parts], "part string").join(rows.groupBy("part").agg(*_digest()), "part", "left")
        count = self.spark.read.parquet(changelog).agg(F.count("*").alias("published"))
        digests.unionByName(count, allowMissingColumns=True).coalesce(1).write.mode("overwrite").parquet(self._folder("captured", phase))
        return phase

    def changelog(self) -> DataFrame:
        """Every published change message, in publication order by ``seq``."""
        if not self._finished()[0]:
            raise ValueError("nothing captured yet")
        return self.spark.read.parquet(f"{self.path}/changelog")


def flattened(changelog: DataFrame) -> DataFrame:
    """Changelog rows as phase, op, alert_id and ``before_<col>`` / ``after_<col>`` columns."""
    return flatten_images(changelog, ALERT_STORED_COLUMNS, ["phase", "op", "alert_id"])
