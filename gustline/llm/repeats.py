"""Removal of long byte strings that occur more than once in a corpus.

Anchors find the candidates: every stretch of ``LENGTH`` bytes names the smallest hash of the byte runs
inside it, so equal stretches name the same anchor at the same distance. Only stretches whose anchor occurs
again anywhere are sorted. A bucket of anchors lays them out aligned by anchor and builds its suffix order
blockwise: ranks of a sparse cover sample, one position in ``PERIOD``, are computed first; then the suffixes
are sorted one residue at a time, where a sample rank settles all but ``PERIOD`` bytes of a comparison.
Aligned copies have equal residues, so a single sample position per period covers all differences. Memory is
bounded by the bucket, and comparisons are exact.

An anchor that very many stretches share is not sorted, since all of them would meet in one bucket. Its stretches
are counted by a 128-bit digest of their bytes instead, which spreads them over all buckets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import new_run_folder
from .bpe import chunks
from .language_model import SortedTable, dealt, save
from .words import mix, power_table

LENGTH, PERIOD = 200, 40
#: Bytes of the runs that anchors are chosen from.
RUN = 64
#: Characters of text for each bucket. Sorting takes some 50 times the bytes of the candidates in a bucket.
BUCKET_TEXT = 1 << 23
#: Anchors that occur more often have their stretches counted by digest.
FREQUENT = 1000
_BASE = 0x9E3779B97F4A7C15
SPAN = LENGTH - RUN + 1


def anchors(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each stretch of a text: the hash of its anchor, and the place where the anchor starts (its first, if it repeats)."""
    count = len(text) - LENGTH + 1
    if count <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((text.astype(np.uint64) + np.uint64(1)) * power_table(_BASE, len(text)))])
    hashes = mix((sums[RUN:] - sums[:-RUN]) * power_table(pow(_BASE, -1, 1 << 64), len(text))[: len(text) - RUN + 1])
    # The low bits hold the place within a block of one span, so that of equal hashes the first is the smallest value.
    low = np.uint64(255)
    blocks = -(-len(hashes) // SPAN)
    padded = np.full(blocks * SPAN, np.uint64(2**64 - 1))
    padded[: len(hashes)] = hashes & ~low
    padded = padded.reshape(blocks, SPAN) | np.arange(SPAN, dtype=np.uint64)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()[SPAN - 1 : SPAN - 1 + count]
    back = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()[:count]
    # A stretch ends in the block where it starts or in the next one, whose places come later.
    later = (ahead & ~low) < (back & ~low)
    least, places = np.where(later, ahead, back), np.arange(count)
    start = np.where(later, places + SPAN - 1, places) // SPAN * SPAN
    # Smallest values are all small: they are mixed again, so that they spread over the buckets.
    return mix(least & ~low), start + (least & low).astype(np.int64)


def _segments(texts: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, bytes]]:
    """Of each text: neighbouring stretches with the same anchor, as first stretch, number, anchor hash and place."""
    for i, t in enumerate(texts):
        raw = t.encode()
        value, place = anchors(np.frombuffer(raw, np.uint8))
        if len(value):
            first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
            yield i, first, np.diff(np.append(first, len(value))), value[first], place[first], raw


#: A stretch by the two halves of its digest, and how often it occurs.
STRETCH = np.dtype([("high", "<u8"), ("low", "<u8"), ("n", "<i8")])


def _digests(segment: bytes) -> np.ndarray:
    """The digest of every stretch of a segment."""
    found = b"".join(hashlib.blake2b(segment[i : i + LENGTH], digest_size=16).digest() for i in range(len(segment) - LENGTH + 1))
    return np.frombuffer(found, "<u8").reshape(-1, 2)


def _summed(rows: np.ndarray) -> np.ndarray:
    """One row for each stretch, in order, with its numbers added up."""
    rows = rows[np.lexsort((rows["low"], rows["high"]))]
    if len(rows):
        first = np.flatnonzero(np.concatenate([[True], (rows["high"][1:] != rows["high"][:-1]) | (rows["low"][1:] != rows["low"][:-1])]))
        total = np.add.reduceat(rows["n"], first)
        rows = rows[first]
        rows["n"] = total
    return rows


def _frequent_segments(texts: list[str], known: SortedTable, frequent: int) -> dict[bytes, list[tuple[int, int]]]:
    """Segments whose anchor is frequent, each with the texts and places where it occurs, in order."""
    parts, found = list(_segments(texts)), {}
    times = known.find(np.concatenate([p[3] for p in parts])) if parts else np.empty(0, np.int32)
    for (i, first, number, _, _, raw), end in zip(parts, np.cumsum([len(p[1]) for p in parts], dtype=np.int64).tolist(), strict=True):
        hit = times[end - len(first) : end] > frequent
        for a, n in zip(first[hit].tolist(), number[hit].tolist(), strict=True):
            found.setdefault(raw[a : a + n + LENGTH - 1], []).append((i, a))
    return found


def _frequent_spans(docs: DataFrame, known: SortedTable, frequent: int, folder: str, bits: int) -> DataFrame:
    """Byte ranges (key, begin, end) of repeated stretches whose anchor is frequent; ``docs`` has the columns key and text."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in chunks(batches, 1, 4 << 20):
            found = _frequent_segments(texts, known, frequent)
            digests = [_digests(segment) for segment in found]
            rows = np.empty(sum(map(len, digests)), STRETCH)
            if digests:
                rows["high"], rows["low"] = np.concatenate(digests).T
                rows["n"] = np.repeat([len(places) for places in found.values()], [len(d) for d in digests])
            rows = _summed(rows)
            yield dealt(rows, rows["high"], bits)

    def keep_repeated(table: pa.Table) -> pa.Table:
        rows = _summed(np.concatenate([np.frombuffer(x.as_buffer(), STRETCH) for x in table.column("rows")]))
        rows = rows[rows["n"] > 1]
        save(folder, f"stretches-{table.column('bucket')[0].as_py()}", rows["high"], rows["low"])
        return pa.table({"n": pa.array([len(rows)])})

    docs.mapInArrow(count, "bucket long, rows binary").groupBy("bucket").applyInArrow(keep_repeated, "n long").agg(F.sum("n")).collect()
    repeated = SortedTable(folder, "stretches", bits, np.dtype("<u8"))

    def locate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in chunks(batches, 1, 4 << 20):
            found = _frequent_segments(texts, known, frequent)
            if not found:
                continue
            digests = [_digests(segment) for segment in found]
            high, low = np.concatenate(digests).T
            hits = np.split(repeated.find(high) == low, np.cumsum([len(d) for d in digests])[:-1])
            ranges = []
            for hit, places in zip(hits, found.values(), strict=True):
                edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))).tolist()
                ranges += [(i, a + begin, a + end + LENGTH - 1) for begin, end in zip(edges[::2], edges[1::2], strict=True) for i, a in places]
            joined: list[list[int]] = []
            for i, begin, end in sorted(ranges):
                if joined and joined[-1][0] == i and begin <= joined[-1][2]:
                    joined[-1][2] = max(end, joined[-1][2])
                else:
                    joined.append([i, begin, end])
            who, begins, ends = zip(*joined, strict=True) if joined else ((), (), ())
            yield pa.RecordBatch.from_arrays([rows.column(0).take(pa.array(who, pa.int64())), pa.array(begins, pa.int64()), pa.array(ends, pa.int64())], ["key", "begin", "end"])

    return docs.mapInArrow(locate, "key binary, begin long, end long")


def repeated_stretches(segments: list[bytes], leads: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which stretches occur more than once: their segments, and their places in them, in order.

    A segment has ``counts`` stretches, one starting at each of its first bytes; its anchor starts at ``leads``.
    """
    sizes = np.fromiter(map(len, segments), np.int64, len(segments))
    shift = -leads % PERIOD
    room = -(-(sizes + shift) // PERIOD) * PERIOD
    starts = np.cumsum(room) - room + shift
    text = np.zeros(int(room.sum()) + LENGTH + PERIOD, np.uint8)
    text[np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))] = np.frombuffer(b"".join(segments), np.uint8)
    blocks = text[: len(text) // PERIOD * PERIOD].reshape(-1, PERIOD)

    # Ranks of the cover sample, by doubling: one block, two blocks, four blocks.
    ranks = np.unique(np.ascontiguousarray(blocks).view(f"V{PERIOD}").ravel(), return_inverse=True)[1]
    for step in (1, 2):
        ranks = np.unique(ranks.astype(np.int64) * (len(ranks) + 1) + np.append(ranks[step:], [0] * step), return_inverse=True)[1]
    common = np.bincount(ranks) > 1

    owner = np.repeat(np.arange(len(segments)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = starts[owner] + place
    residues, repeated = at % PERIOD, np.zeros(len(owner), bool)
    by_residue = np.argsort(residues, kind="stable")
    edges = np.searchsorted(residues[by_residue], np.arange(PERIOD + 1))
    for residue in range(PERIOD):
        some = by_residue[edges[residue] : edges[residue + 1]]
        block = at[some] // PERIOD
        sample = ranks[block + (residue > 0)]
        keep = common[sample]
        some, block, sample = some[keep], block[keep], sample[keep]
        # What the sample leaves: the bytes before its first block and those after its last.
        last = blocks[block + LENGTH // PERIOD - (residue == 0)]
        rest = np.concatenate([blocks[block][:, residue:], last[:, :residue]], axis=1) if residue else last
        rest = np.ascontiguousarray(rest).view("<u8")
        order = np.lexsort([*rest.T, sample])
        same = (sample[order[1:]] == sample[order[:-1]]) & (rest[order[1:]] == rest[order[:-1]]).all(axis=1)
        repeated[some[order[1:][same]]] = True
        repeated[some[order[:-1][same]]] = True
    return owner[repeated], place[repeated]


def _key(id_col: str, text_col: str) -> Column:
    """Names a document by its id and text."""
    return F.unhex(F.md5(F.concat(F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.lit("|"), F.col(text_col)).cast("binary")))


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Byte ranges (key, begin, end) covered by stretches that start anywhere else too. Ranges of a text may overlap."""
    spark, folder = docs.sparkSession, new_run_folder(docs.sparkSession, "repeats")
    size = docs.agg(F.sum(F.length(text_col))).first()[0] or 0
    bits = max(0, (size // BUCKET_TEXT).bit_length())
    once, frequent = np.dtype([("anchor", "<u8"), ("n", "<i4")]), FREQUENT

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in chunks(batches, 0, 4 << 20):
            found = [value for _, _, _, value, _, _ in _segments(texts)]
            values, times = np.unique(np.concatenate(found) if found else np.empty(0, np.uint64), return_counts=True)
            rows = np.empty(len(values), once)
            rows["anchor"], rows["n"] = values, times
            yield dealt(rows, values, bits)

    def keep_repeated(table: pa.Table) -> pa.Table:
        rows = np.concatenate([np.frombuffer(x.as_buffer(), once) for x in table.column("rows")])
        values, index = np.unique(rows["anchor"], return_inverse=True)
        times = np.minimum(np.bincount(index, rows["n"]), 2**31 - 1).astype("<i4")
        save(folder, f"anchors-{table.column('bucket')[0].as_py()}", values[times > 1], times[times > 1])
        return pa.table({"n": pa.array([int((times > frequent).sum())])})

    counted = docs.where(F.length(text_col) > 0).select(text_col).mapInArrow(count, "bucket long, rows binary")
    n_frequent = counted.groupBy("bucket").applyInArrow(keep_repeated, "n long").agg(F.sum("n")).first()[0] or 0
    known = SortedTable(folder, "anchors", bits, np.dtype("<i4"))

    def candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in chunks(batches, 1, 4 << 20):
            keys, found = rows.column(0).to_pylist(), {}
            parts = list(_segments(texts))
            times = known.find(np.concatenate([p[3] for p in parts])) if parts else np.empty(0, np.int32)
            hits = (times > 0) & (times <= frequent)
            ends = np.cumsum([len(p[1]) for p in parts], dtype=np.int64)
            for (i, first, number, value, place, raw), end in zip(parts, ends.tolist(), strict=True):
                hit = hits[end - len(first) : end]
                for a, n, v, p in zip(*(x[hit].tolist() for x in (first, number, value, place)), strict=True):
                    found.setdefault((v, p - a, n, raw[a : a + n + LENGTH - 1]), []).append((keys[i], a))
            # Segments that are equal travel once, with all places where they occur.
            columns = list(zip(*found, strict=True)) or [(), (), (), ()]
            places = pa.array([[{"key": k, "at": a} for k, a in some] for some in found.values()], pa.list_(pa.struct([("key", pa.binary()), ("at", pa.int64())])))
            bucket = (np.array(columns[0], np.uint64) >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(found), np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.binary()), places],
                ["bucket", "lead", "n", "segment", "places"],
            )

    def sort_bucket(table: pa.Table) -> pa.Table:
        segments, places = table.column("segment").to_pylist(), table.column("places").combine_chunks()
        leads, counts = table.column("lead").to_numpy(), table.column("n").to_numpy()
        owner, place = repeated_stretches(segments, leads, counts)
        several = np.flatnonzero(places.value_lengths().to_numpy() > 1)  # equal segments: every stretch repeats
        whole = np.isin(owner, several)
        owner, place = owner[~whole], place[~whole]
        new = np.concatenate([[True], (owner[1:] != owner[:-1]) | (place[1:] != place[:-1] + 1)]) if len(owner) else np.empty(0, bool)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(owner)) - 1
        who = np.concatenate([owner[first], several])
        begin, end = np.concatenate([place[first], 0 * several]), np.concatenate([place[last] + LENGTH if len(owner) else place, counts[several] + LENGTH - 1])
        return pa.table({"places": places.take(pa.array(who)), "begin": pa.array(begin, pa.int64()), "end": pa.array(end, pa.int64())})

    keyed = docs.where(F.length(text_col) > 0).select(_key(id_col, text_col).alias("key"), text_col)
    segments = keyed.mapInArrow(
        candidates, "bucket long, lead long, n long, segment binary, places array<struct<key: binary, at: long>>"
    )
    spans = segments.groupBy("bucket").applyInArrow(sort_bucket, "places array<struct<key: binary, at: long>>, begin long, end long")
    spans = spans.select(F.explode("places").alias("place"), "begin", "end")
    spans = spans.select("place.key", (F.col("place.at") + F.col("begin")).alias("begin"), (F.col("place.at") + F.col("end")).alias("end"))
    if n_frequent:
        spans = spans.union(_frequent_spans(keyed, known, frequent, folder, bits))
    spans.write.parquet(f"{folder}/spans")
    return spark.read.parquet(f"{folder}/spans")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What is left of every text without its repeated stretches, as bytes.

    Returns per row of ``docs``: ``id_col``, n_bytes, n_removed, n_spans, kept and kept_sha256. A null text counts as
    empty; texts shorter than a stretch stay whole. A row that repeats loses its text like any other copy.
    """
    spans = repeated_spans(docs, id_col, text_col).groupBy("key").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    keyed = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), _key(id_col, text_col).alias("key"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in chunks(batches):
            out = []
            for text, spans in zip(texts, rows.column(2), strict=True):
                raw = np.frombuffer(text.encode(), np.uint8)
                edge = np.zeros(len(raw) + 1, np.int64)
                if spans.is_valid:
                    begin, end = (spans.values.field(k).to_numpy() for k in (0, 1))
                    np.add.at(edge, begin, 1)
                    np.add.at(edge, end, -1)
                gone = np.cumsum(edge[:-1]) > 0
                kept = raw[~gone].tobytes()
                out.append((len(raw), int(gone.sum()), int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()), kept, hashlib.sha256(kept).hexdigest()))
            columns = list(zip(*out, strict=True)) or [()] * 5
            kinds = [pa.int64()] * 3 + [pa.binary(), pa.string()]
            yield pa.RecordBatch.from_arrays([rows.column(0), *map(pa.array, columns, kinds)], [id_col, "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    kind = docs.schema[id_col].dataType.simpleString()
    joined = keyed.join(spans, "key", "left").select("id", "text", "spans")
    return joined.mapInArrow(cut, f"`{id_col}` {kind}, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
