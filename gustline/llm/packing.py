"""Packing token sequences of many documents into as few fixed-length training sequences as possible.

Only the histogram of piece lengths decides: at most ``capacity`` numbers, whatever the corpus. Filling
patterns are columns of the configuration linear program. Multiplicative weights price the lengths, a
knapsack dynamic program finds the best pattern around each length, and each column is rounded to whole
sequences; what rounding leaves is placed by best fit. Documents then find their place by their rank
among pieces of the same length, so nothing but counts ever leaves the executors.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import new_run_folder
from .bpe import WordEncoder, chunks, encoder

#: Sequences that are filled alike: how many, and their (length, copies) entries.
Group = tuple[int, list[tuple[int, int]]]


def knapsack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best value for each capacity when lengths may repeat, and the length taken first (0: leave one place free).

    ``values[n]`` is the value of length n, minus infinity where it is not to be used.
    """
    best, take = np.zeros(len(values)), np.zeros(len(values), np.int64)
    for room in range(1, len(values)):
        worth = values[1 : room + 1] + best[room - 1 :: -1] if room > 1 else values[1:2] + best[:1]
        i = int(worth.argmax())
        best[room], take[room] = (worth[i], i + 1) if worth[i] > best[room - 1] else (best[room - 1], 0)
    return best, take


def plan(counts: np.ndarray, capacity: int, rounds: int = 16, rate: float = 2.0) -> list[Group]:
    """Fill sequences of ``capacity`` with ``counts[n]`` pieces of length n, for n from 1."""
    left = counts.astype(np.int64).copy()
    wanted = np.maximum(counts, 1)
    lengths = np.arange(capacity + 1)
    groups: list[Group] = []
    for turn in range(rounds):
        if not left.any():
            break
        share = left / wanted
        lag = np.exp(rate * (share - (left * lengths).sum() / max(1, (counts * lengths).sum())))
        _, take = knapsack(np.where(left > 0, lengths * lag, -np.inf))
        quota = -(-left // (rounds - turn))
        for longest in np.flatnonzero(left)[::-1].tolist():
            while quota[longest] > 0:
                pattern, room = Counter([longest]), capacity - longest
                while room:
                    pattern[int(take[room])] += 1
                    room -= int(take[room]) or 1
                pattern.pop(0, None)
                times = min(int(left[n]) // k for n, k in pattern.items())
                times = min(times, -(-int(quota[longest]) // pattern[longest]))
                if not times or sum(n * k for n, k in pattern.items()) < 0.998 * capacity:
                    break
                for n, k in pattern.items():
                    left[n] -= times * k
                    quota[n] -= times * k
                groups.append((times, sorted(pattern.items(), reverse=True)))
    return groups + best_fit(left, capacity)


def best_fit(counts: np.ndarray, capacity: int) -> list[Group]:
    """Longest first, each piece into the fullest sequence that still has room; equal sequences move together."""
    open_by_room: dict[int, list[tuple[int, list]]] = {}
    rooms: list[int] = []  # keys of open_by_room in order
    for n in np.flatnonzero(counts)[::-1].tolist():
        todo = int(counts[n])
        while todo:
            at = bisect_left(rooms, n)
            if at == len(rooms):
                each = min(capacity // n, todo)
                times, entries, after = todo // each, [(n, each)], capacity - n * each
                todo -= times * each
            else:
                room = rooms[at]
                have, entries = open_by_room[room].pop()
                each = min(room // n, max(1, todo // have))
                times = min(have, todo // each)
                if times < have:
                    open_by_room[room].append((have - times, entries))
                elif not open_by_room[room]:
                    del open_by_room[room], rooms[at]
                entries, after = [*entries, (n, each)], room - n * each
                todo -= times * each
            if after not in open_by_room:
                open_by_room[after] = []
                insort(rooms, after)
            open_by_room[after].append((times, entries))
    return [group for some in open_by_room.values() for group in some]


def slots(groups: list[Group]) -> dict[str, np.ndarray]:
    """Where pieces of each length go, in order of length and rank: runs of places in neighbouring sequences."""
    used: Counter = Counter()
    sequence, rows = 0, []
    for times, entries in groups:
        offset = 0
        for n, each in entries:
            rows.append((n, used[n], sequence, each, offset))
            used[n] += times * each
            offset += n * each
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 5).T
    return dict(zip(("length", "rank", "sequence", "each", "offset"), table, strict=True))


def cut_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """The pieces of every document with their length, checksum, and rank among equal lengths of their task."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, task, seen = encoder(WordEncoder, tokenizer_path), TaskContext.get().partitionId(), Counter()
        end = np.array([end_id], "<u4").tobytes()
        for rows, texts in chunks(batches):
            out = []
            for i, ids in enumerate(own.encode(texts)):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    out.append((i, piece, at // 4, len(part) // 4, zlib.crc32(part), task, seen[len(part)]))
                    seen[len(part)] += 1
            columns = np.array(out, np.int64).reshape(-1, 7).T
            ids = rows.column(0).take(pa.array(columns[0]))
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns[1:])], ["id", "piece", "start", "length", "ids_crc32", "task", "seen"])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, piece long, start long, length long, ids_crc32 long, task long, seen long"
    return docs.select(id_col, text_col).mapInArrow(cut, schema)


def pack(
    docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Places for all documents in sequences of at most ``capacity`` tokens.

    Returns per piece: ``id_col``, piece, start, length, ids_crc32, sequence_id and offset. Every document ends
    with ``end_id``, so an empty or null text is one token long. Only documents longer than ``capacity`` are cut.
    Repeated rows are packed as often as they occur. An empty table gives no rows.
    """
    spark, folder = docs.sparkSession, new_run_folder(docs.sparkSession, "packing")
    cut_pieces(docs, tokenizer_path, capacity, end_id, id_col, text_col).write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")
    pieces.groupBy("task", "length").agg(F.count("*").alias("n")).write.parquet(f"{folder}/counts")
    by_task = spark.read.parquet(f"{folder}/counts")
    counts = np.zeros(capacity + 1, np.int64)
    for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect():  # a row for each length at most
        counts[row["length"]] = row["n"]
    places = slots(plan(counts, capacity))

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = by_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    ranked = pieces.join(first, ["task", "length"]).withColumn("rank", F.col("first") + F.col("seen"))
    return _placed(spark, ranked.select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "rank"), places, id_col)


def _placed(spark: SparkSession, ranked: DataFrame, places: dict[str, np.ndarray], id_col: str) -> DataFrame:
    """Look up each piece's run of places; the table of runs is bounded by the capacity, not by the corpus."""
    shared = spark.sparkContext.broadcast(places)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = shared.value
        keys = (runs["length"] << 48) + runs["rank"]
        for rows in batches:
            length, rank = (rows.column(i).to_numpy() for i in (3, 5))
            run = np.searchsorted(keys, (length << 48) + rank, "right") - 1
            nth, each = rank - runs["rank"][run], runs["each"][run]
            found = [runs["sequence"][run] + nth // each, runs["offset"][run] + nth % each * length]
            yield pa.RecordBatch.from_arrays([*rows.columns[:5], *map(pa.array, found)], [*rows.schema.names[:5], "sequence_id", "offset"])

    kind = ranked.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return ranked.withColumn("piece", F.col("piece").cast("int")).mapInArrow(place, schema)
