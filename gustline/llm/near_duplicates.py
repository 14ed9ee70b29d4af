"""Near-duplicate documents by sketches, banding and exact verification.

A document is its set of word shingles. The sketch fills its coordinates in rounds: each round throws
every shingle into one coordinate, the smallest value stays, and the rounds end when no coordinate is
empty; a last series of rounds throws all shingles into one coordinate after another, which guarantees
that end. Coordinates agree for two sets as often as their Jaccard similarity says, with the concentration
of independent samples. Groups of coordinates form bands; documents that share a band are compared on their
full sets, and links join documents into components.

Hardly anything grows with the square of a group. Equal sets are one class from the start. Within a bucket, all
members are compared with one of them, which joins a large group of true copies at once. Only buckets that
still hold several components go on: small ones compare their members, those of large ones get a longer sketch
with wider bands, which parts all but the most similar. What is still crowded after the longest sketch is cut into
blocks of bounded size, and tasks compare two blocks each, set against sets. That work alone grows with the square of
a bucket, but neither the memory of a task nor its time does.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from math import ceil, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.graph import component_roots
from ..operators.skew import join_groups
from ..session import new_run_folder
from .bpe import chunks
from .skew import matching_rows, possible_rows
from .words import mix, runs, word_hashes

#: How often a pair at the limit of similarity may share no band, and so go unseen. More similar pairs do so far more rarely.
UNSEEN = 3e-6
#: Longer sketches than this cost more than comparing what they would part.
MOST_BANDS = 512
#: Buckets with up to so many classes compare their members directly.
SMALL_BUCKET = 16
#: Shingles in each of the two blocks that a task compares; it takes some 100 bytes for each.
BLOCK_SHINGLES = 1 << 20


def sketches(percent: int) -> list[tuple[int, int]]:
    """Coordinates in a band and number of bands, of the first sketch and of the longer ones for crowded buckets."""
    similarity = percent / 100
    rows = next(rows for rows in (4, 3, 2, 1) if similarity**rows >= 0.25 or rows == 1)
    found = [(r, ceil(log(UNSEEN) / log1p(-min(similarity**r, 0.999)))) for r in (rows, 2 * rows, 4 * rows)]
    return [(r, count) for r, count in found if count <= MOST_BANDS]


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct shingles of a text; one with fewer words than a shingle is a single shingle itself."""
    return np.unique(runs(words, min(size, len(words)))) if len(words) else np.empty(0, np.uint64)


def sketch(shingles: np.ndarray, size: int) -> np.ndarray:
    """``size`` coordinates for a set that is not empty."""
    filled = np.full(size, np.uint64(2**64 - 1))
    together = max(1, 2 * size // len(shingles))  # rounds past the last needed change nothing
    for first in range(0, size, together):
        turns = np.arange(first, min(first + together, size), dtype=np.uint64)[:, None]
        hashes = mix(shingles + (turns + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
        values = (turns << np.uint64(48)) | (hashes >> np.uint64(16))
        np.minimum.at(filled, (hashes % np.uint64(size)).astype(np.int64).ravel(), values.ravel())
        if filled.max() < np.uint64(2**64 - 1):
            return filled
    for place in np.flatnonzero(filled == np.uint64(2**64 - 1)).tolist():
        hashes = mix(shingles + np.uint64((size + place + 1) * 0x9E3779B97F4A7C15 % 2**64))
        filled[place] = np.uint64((size + place) << 48) | (hashes.min() >> np.uint64(16))
    return filled


def bands(shingles: np.ndarray, rows: int, count: int) -> np.ndarray:
    """One hash for each of ``count`` bands of ``rows`` coordinates."""
    hashes = np.arange(count, dtype=np.uint64)
    for column in sketch(shingles, rows * count).reshape(count, rows).T:
        hashes = mix(hashes * np.uint64(5) + column)
    return hashes


def _digest(shingles: bytes) -> bytes:
    return hashlib.blake2b(shingles, digest_size=16).digest()


def _documents(docs: DataFrame, size: int, first: tuple[int, int], id_col: str, text_col: str) -> DataFrame:
    """Each row's class (a digest of its shingle set), set size and bands, and a hash of its text."""

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in chunks(batches):
            hashes, counts = word_hashes(texts)
            sets = [shingle_set(w, size) for w in np.split(hashes, np.cumsum(counts)[:-1])]
            digests = [_digest(s.tobytes()) if len(s) else None for s in sets]
            found = [bands(s, *first).view(np.int64) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(2), pa.array(digests, pa.binary()), pa.array([len(s) for s in sets], pa.int64()), pa.array(found, pa.list_(pa.int64()))],
                ["id", "text_hash", "class", "n", "bands"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(id_col, text_col, F.xxhash64(text_col).alias("text_hash"))
    return texts.mapInArrow(describe, f"id {kind}, text_hash long, class binary, n long, bands array<long>")


def _sets(texts: DataFrame, size: int, parts: int) -> DataFrame:
    """Shingle sets of (class, text) rows, one for each class, dealt into ``parts`` by class.

    Texts that merely share an id with a class are left out.
    """

    def collect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, some in chunks(batches):
            hashes, counts = word_hashes(some)
            sets = [shingle_set(w, size).tobytes() for w in np.split(hashes, np.cumsum(counts)[:-1])]
            own = pa.array([_digest(s) == c for s, c in zip(sets, rows.column(0).to_pylist(), strict=True)], pa.bool_())
            yield pa.RecordBatch.from_arrays([rows.column(0).filter(own), pa.array(sets, pa.binary()).filter(own)], ["class", "shingles"])

    found = texts.select("class", "text").mapInArrow(collect, "class binary, shingles binary")
    return found.repartition(parts, "class").groupBy("class").agg(F.first("shingles").alias("shingles"))


def _further_bands(sets: DataFrame, rows: int, count: int) -> DataFrame:
    """Bands of a longer sketch."""

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [bands(np.frombuffer(x.as_buffer(), np.uint64), rows, count).view(np.int64) for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), batch.column(3), pa.array(found, pa.list_(pa.int64()))], ["class", "n", "known", "bands"])

    return sets.select("class", "n", "shingles", "known").mapInArrow(describe, "class binary, n long, known binary, bands array<long>")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            keep = []
            for left, right in zip(rows.column(2), rows.column(3), strict=True):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
                both = np.concatenate([a, b])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(both) - common))
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(keep)) for c in rows.columns[:2]], ["a", "b"])

    left = sets.select(F.col("class").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("class").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(compare, "a binary, b binary")


def _linked_within(members: DataFrame, percent: int) -> DataFrame:
    """Links between the components of each bucket, found from the sets of its members without a row for each pair.

    ``members`` has the columns bucket, volume (all shingles of the bucket), class, root and shingles. Every two blocks
    of a bucket meet in one group.
    """
    blocks = F.ceil(F.col("volume") / BLOCK_SHINGLES)
    own, others = F.pmod(F.xxhash64("class"), blocks).alias("block"), F.sequence(F.lit(0).cast("long"), blocks - 1)
    dealt = members.select("bucket", "class", "root", "shingles", own, F.explode(others).alias("other"))
    dealt = dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})

    def link(table: pa.Table) -> pa.Table:
        classes = table.column("class").to_pylist()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("shingles")]
        sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        starts = np.cumsum(sizes) - sizes
        codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
        roots = np.unique(np.array([r.hex() for r in table.column("root").to_pylist()]), return_inverse=True)[1]
        found, mark = [], np.zeros(int(codes.max()) + 1, np.int64)
        for i in np.flatnonzero(table.column("block").to_numpy() == table.column("low").to_numpy()).tolist():
            start, size = int(starts[i]), int(sizes[i])
            own = codes[start : start + size]
            mark[own] = 1
            common = np.add.reduceat(mark[codes], starts)
            mark[own] = 0
            for j in np.flatnonzero((roots != roots[i]) & (100 * common >= percent * (size + sizes - common))).tolist():
                found.append((classes[i], classes[j]))
                roots[roots == roots[j]] = roots[i]
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.binary()), "b": pa.array(b, pa.binary())})

    return dealt.drop("other").groupBy("bucket", "low", "high").applyInArrow(link, "a binary, b binary")


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Components of documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns per row of ``docs``: ``id_col``, n_shingles, component_id (the smallest id that the row reaches),
    group_size (rows of that component), text_hash, and kept: whether the row, or any that equals it in id and
    text, stands for the component. Rows without words link with nothing and are all kept.
    Rows that share an id are judged each by its own text. An empty table gives no rows.
    """
    spark, folder = docs.sparkSession, new_run_folder(docs.sparkSession, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def stored_by_class(df: DataFrame, name: str) -> DataFrame:
        """Stored in buckets, so that joins by class move the other side only."""
        table = f"{os.path.basename(folder)}_{name}".replace("-", "_")
        df.write.bucketBy(parts, "class").sortBy("class").option("path", f"{folder}/{name}").saveAsTable(table)
        return spark.table(table)

    steps = sketches(percent)
    rows = stored(_documents(docs, shingle, steps[0], id_col, text_col), "rows")
    classes = stored(
        rows.where("class IS NOT NULL").groupBy("class").agg(F.min("id").alias("id"), F.min(_rank()).alias("best"), F.count("*").alias("copies"), F.first("bands").alias("bands"), F.first("n").alias("n")),
        "classes",
    )
    close = 100 * F.least("n", "m") >= percent * F.greatest("n", "m")  # sets of other sizes cannot be similar
    # ``known`` is the component that a class is known to belong to.
    banded, sets = classes.select("class", "n", F.col("class").alias("known"), "bands"), None
    for turn in range(len(steps)):
        # Most buckets have one member. Only their numbers move, to tell which are shared.
        shared = stored(banded.select(F.explode("bands").alias("bucket")).groupBy("bucket").count().where("count > 1").select("bucket"), f"shared-{turn}")
        buckets = banded.select("class", "n", "known", F.explode("bands").alias("bucket"))
        buckets = possible_rows(buckets, F.col("bucket"), shared).where("possible").drop("possible")
        # Of each bucket, the member that comes first in one order of all classes is compared with the others.
        first = F.min(F.struct(F.xxhash64(F.lit(turn), "class").alias("h"), "class", "n", "known")).alias("first")
        volume = [F.sum("n").alias("volume")] if turn + 1 == len(steps) else []
        several = (F.min("known") != F.max("known")).alias("several")  # otherwise all members are linked already
        groups = stored(buckets.groupBy("bucket").agg(first, F.count("*").alias("size"), several, *volume).where("several").drop("several"), f"groups-{turn}")
        buckets = stored(buckets.join(groups, "bucket"), f"buckets-{turn}")
        if sets is None:
            members = stored(buckets.select("class").distinct().join(classes.select("class", "best.*"), "class"), "members")
            texts = docs.select(F.col(id_col).alias("own"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("own_hash"))
            texts = possible_rows(texts, F.xxhash64("own", "own_hash"), members.select(F.xxhash64("id", "text_hash"))).where("possible")
            same = F.col("id").eqNullSafe(F.col("own")) & (F.col("text_hash") == F.col("own_hash"))
            sets = stored_by_class(_sets(members.join(texts, same), shingle, parts), "sets")
            edges = sets.select(F.col("class").alias("a"), F.col("class").alias("b")).limit(0)
        stars = buckets.where("first.known != known").select(F.col("first.class").alias("a"), F.col("first.n").alias("n"), F.col("class").alias("b"), F.col("n").alias("m"))
        links = stored(_similar(stars.where(close).select("a", "b").distinct(), sets, percent), f"stars-{turn}")
        edges = stored(component_roots(edges.union(links)), f"roots-{turn}").select(F.col("node").alias("a"), F.col("root").alias("b"))
        roots = edges.select(F.col("a").alias("class"), F.col("b").alias("root"))

        # A bucket is done when all its members are in one component, or when it has only two.
        labelled = stored(buckets.where("size > 2").join(roots, "class", "left").withColumn("root", F.coalesce("root", "class")), f"labelled-{turn}")
        parted = labelled.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
        labelled = stored(labelled.join(stored(parted.select("bucket"), f"parted-{turn}"), "bucket"), f"open-{turn}")
        small = F.col("size") <= SMALL_BUCKET
        others = labelled.where(small & (F.col("class") != F.col("first.class")))  # the first has met all of them
        left = others.select("bucket", F.col("class").alias("a"), "n", F.col("root").alias("root_a"))
        right = others.select("bucket", F.col("class").alias("b"), F.col("n").alias("m"), F.col("root").alias("root_b"))
        across = left.join(right, "bucket").where("a < b AND root_a != root_b").where(close).select("a", "b").distinct()
        edges = edges.union(stored(_similar(across, sets, percent), f"across-{turn}"))
        large = labelled.where(~small).select("class", "n", F.col("root").alias("known")).distinct()
        if large.isEmpty():
            break
        if turn + 1 < len(steps):
            # From here on only these classes matter, so the other sets need not move again.
            sets = stored_by_class(large.join(sets.select("class", "shingles"), "class"), f"sets-{turn + 1}")
            banded = stored(_further_bands(sets, *steps[turn + 1]), f"bands-{turn + 1}")
        else:
            crowded = labelled.where(~small).select("bucket", "volume", "class", "root").join(sets.select("class", "shingles"), "class")
            edges = edges.union(stored(_linked_within(crowded, percent), "crowded"))
    roots = component_roots(edges)
    grouped = classes.join(roots.withColumnRenamed("node", "class"), "class", "left").withColumn("root", F.coalesce("root", "class"))
    totals = grouped.groupBy("root").agg(F.min("id").alias("component_id"), F.min("best").alias("best"), F.sum("copies").alias("group_size"))
    named = stored(grouped.select("class", "root", "copies").join(totals, "root").drop("root"), "named")
    linked = join_groups(rows, named, "class", "copies").withColumn("kept", _rank().eqNullSafe(F.col("best")))
    alone = rows.where("class IS NULL").withColumns({"component_id": F.col("id"), "group_size": F.lit(1).cast("long"), "kept": F.lit(True)})
    columns = [F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id", "group_size", "text_hash", "kept"]
    return linked.select(*columns).union(alone.select(*columns))


def _rank() -> Column:
    """Orders rows by id, those without one last."""
    return F.struct(F.col("id").isNull().alias("none"), "id", "text_hash")


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each component of ``near_duplicates``, with all its columns.

    Rows that agree in id and text count as one, also those without words.
    """
    decided = near_duplicates(docs, shingle, percent, id_col, text_col)
    return matching_rows(docs, decided.select(F.col(id_col).alias("id"), "text_hash", "kept"), id_col, text_col)
