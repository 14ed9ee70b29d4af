"""Hard negatives: rows of another label that lie nearly as close to an anchor as its own positives.

Vectors are scaled to whole numbers and stored by dimension, in blocks. For each anchor, a block is read dimension by
dimension, the anchor's greatest components first. What the unread dimensions can still add or take away is bounded by
their least and greatest values in the block, so most rows drop out of the bitmap of candidates early, and those that
remain at the end have exact scores.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_run_folder

#: Numbers in a block of vectors, four bytes each, and the fewest rows worth a block of their own.
CELLS, LEAST_ROWS = 1 << 24, 2048
#: Dimensions read between two looks at the bounds.
STEP = 8
#: Scaled components must be smaller than this, so that scores of up to 4,096 dimensions fit into 64 bits.
LARGEST = 1 << 24
_ALL = (-(1 << 62), 1 << 62)


class Block:
    """Some vectors of the table, one array for each dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, columns: np.ndarray):
        self.ids, self.labels, self.columns = ids, labels, columns
        self.least, self.greatest = columns.min(axis=1).astype(np.int64), columns.max(axis=1).astype(np.int64)

    def best(self, vector: np.ndarray, alive: np.ndarray, windows: list[tuple[int, int]], count: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores, the ``count`` first candidates with a score in it: ids and scores.

        ``alive`` is the bitmap of candidates, which is used up. Higher scores come first, then smaller ids.
        """
        vector = vector[: len(self.columns)]
        order = np.argsort(-np.abs(vector), kind="stable")[: np.count_nonzero(vector)]
        ends = np.sort([vector * self.least[: len(vector)], vector * self.greatest[: len(vector)]], axis=0)[:, order]
        left = np.concatenate([np.cumsum(ends[:, ::-1], axis=1)[:, ::-1], np.zeros((2, 1), np.int64)], axis=1)
        rows, scores = np.flatnonzero(alive), np.zeros(np.count_nonzero(alive), np.int64)
        for at in range(0, max(len(order), 1), STEP):
            for d in order[at : at + STEP]:
                column = self.columns[d]
                scores += vector[d] * (column if len(rows) == len(column) else column[rows])
            low, high = scores + left[0, min(at + STEP, len(order))], scores + left[1, min(at + STEP, len(order))]
            alive[:] = False
            for least, greatest in windows:
                possible = (high >= least) & (low <= greatest)
                certain = low[(low >= least) & (high <= greatest)]
                if len(certain) >= count:
                    possible &= high >= np.partition(certain, -count)[-count]
                alive[rows[possible]] = True
            stays = alive[rows]
            rows, scores = rows[stays], scores[stays]
            if not len(rows):
                break
        found = []
        for least, greatest in windows:
            inside = np.flatnonzero((scores >= least) & (scores <= greatest))
            first = inside[np.lexsort((self.ids[rows[inside]], -scores[inside]))[:count]]
            found.append((self.ids[rows[first]], scores[first]))
        return found


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """One row for each vector; shorter ones end in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(sizes), max(sizes.max(initial=0), 1)), np.int32)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _vector_column(table: pa.Table | pa.RecordBatch) -> pa.ListArray:
    column = table.column("vector")
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def _blocks_and_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[Block, pa.RecordBatch]]:
    """Each batch of anchors together with the block that came before all of them."""
    parts, block = [], None
    for batch in batches:
        anchors = batch.filter(batch.column("anchor"))
        if anchors.num_rows < batch.num_rows:
            parts.append(batch.filter(pa.compute.invert(batch.column("anchor"))).select(["id", "label", "vector"]))
        if anchors.num_rows and parts:
            table = pa.Table.from_batches(parts).combine_chunks()
            block = Block(table.column("id").to_numpy(), table.column("label").to_numpy(), np.ascontiguousarray(_matrix(_vector_column(table)).T))
            parts = []
        if anchors.num_rows and block:
            yield block, anchors


def _nearest_of_label(count: int):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, anchors in _blocks_and_anchors(batches):
            found = []
            for i, label, vector in zip(anchors.column("id").to_pylist(), anchors.column("label").to_pylist(), _matrix(_vector_column(anchors)).astype(np.int64), strict=True):
                ids, scores = block.best(vector, (block.labels == label) & (block.ids != i), [_ALL], count)[0]
                found += [(i, *pair) for pair in zip(ids.tolist(), scores.tolist(), strict=True)]
            yield _record(found, ["anchor_id", "positive_id", "positive_score"])

    return search


def _within_margins(least: int, greatest: int, count: int):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, anchors in _blocks_and_anchors(batches):
            found = []
            columns = anchors.column("id").to_pylist(), anchors.column("label").to_pylist(), anchors.column("positives").to_pylist()
            for i, label, positives, vector in zip(*columns, _matrix(_vector_column(anchors)).astype(np.int64), strict=True):
                windows = {p["positive_score"]: (-(-least * p["positive_score"] // 100), greatest * p["positive_score"] // 100) for p in positives}
                best = dict(zip(windows, block.best(vector, block.labels != label, list(windows.values()), count), strict=True))
                for p in positives:
                    score = p["positive_score"]
                    found += [(i, p["positive_id"], score, *pair) for pair in zip(*(x.tolist() for x in best[score]), strict=True)]
            yield _record(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    return search


def _record(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in np.array(rows, np.int64).reshape(-1, len(names)).T], names)


def _first(rows: DataFrame, by: list[str], score: str, name: str, count: int) -> DataFrame:
    """The ``count`` first rows of each group over all blocks, with their rank."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(F.desc(score), name))).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 10, margins: tuple[int, int] = (30, 90),
    id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
) -> DataFrame:
    """For each anchor and each of its positives, the nearest rows of other labels whose scores lie within the margins.

    Components become ``floor(scale * x)``, and scores are inner products of these whole numbers. An anchor's positives
    are its first ``positives`` other rows of the same label. A negative's score lies between the two ``margins``, in
    percent of the positive's score. Higher scores come first, then smaller ids. ``is_anchor`` is a condition on
    ``id_col`` and ``label_col``. Ids and labels are whole numbers.

    Rows with a null id or label, a null vector, a null or non-finite component, or one of 2 to the 24 or more once
    scaled, take no part. Of rows that share an id, the one with the smallest label and then vector takes part. Shorter
    vectors count as if they ended in zeros. Fewer candidates than asked for are all returned; none give no row.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.
    """
    spark, folder = vectors.sparkSession, new_run_folder(vectors.sparkSession, "hard-negatives")
    whole = F.transform(F.col(vector_col), lambda x: F.when(F.abs(x) < LARGEST, F.floor(x.cast("double") * scale)))
    usable = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < LARGEST)) & F.col("id").isNotNull() & F.col("label").isNotNull()
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), whole.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    one = F.min(F.struct("label", F.col("vector").cast("array<int>").alias("vector"), "anchor"))
    rows.where(usable).groupBy("id").agg(one.alias("r")).select("id", "r.*").write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")

    size = vectors.agg(F.count("*").alias("rows"), F.sum(F.size("vector")).alias("cells")).first()
    wanted = min(int(spark.conf.get("spark.sql.shuffle.partitions")), ceil(size["rows"] / LEAST_ROWS))
    blocks = max(1, wanted, ceil((size["cells"] or 0) / CELLS))
    candidates = vectors.withColumns({"anchor": F.lit(False), "block": F.pmod(F.hash("id"), F.lit(blocks))})

    def meet(anchors: DataFrame) -> DataFrame:
        """Every anchor in every block, behind the block's own rows."""
        everywhere = anchors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        return candidates.unionByName(everywhere, allowMissingColumns=True).repartitionById(blocks, "block").sortWithinPartitions("anchor").drop("block")

    anchors = vectors.where("anchor")
    near = meet(anchors).mapInArrow(_nearest_of_label(positives), "anchor_id long, positive_id long, positive_score long")
    own = _first(near, ["anchor_id"], "positive_score", "positive_id", positives).groupBy(F.col("anchor_id").alias("id"))
    own.agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")).write.parquet(f"{folder}/positives")
    found = meet(anchors.join(spark.read.parquet(f"{folder}/positives"), "id")).mapInArrow(
        _within_margins(*margins, negatives), "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    )
    ranked = _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
