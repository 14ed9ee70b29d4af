"""An interpolated Kneser-Ney bigram model with three discounts, counted by Spark and looked up in mapped files.

Word pairs are counted per task, dealt out by their hash, and added up bucket by bucket. Each bucket becomes a
file of sorted hashes with their counts in the shared folder; a second set of files holds what is known about
single words. Workers map these files into memory, so a model may be larger than any worker's memory.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_run_folder
from .bpe import chunks
from .words import mix, word_hashes

START, END = np.uint64(1), np.uint64(2)
#: Characters of text for each bucket of pairs: about 20 MB of counts.
BUCKET_TEXT = 1 << 24
#: Text that a task counts before it passes its sums on.
COUNTED_TEXT = 16 << 20

#: What one task counts fits into 32 bits; sums over tasks have 64.
PAIR = np.dtype([("before", "<u8"), ("word", "<u8"), ("n", "<i4")])
#: Of a word: how often it occurs and stands before another; its followers seen once, twice and more often; the different words before it.
WORD_PART = np.dtype([("word", "<u8"), ("n", "<i8"), ("total", "<i8"), ("one", "<i4"), ("two", "<i4"), ("more", "<i4"), ("preceding", "<i4")])
WORD = np.dtype([(name, "<u8" if name == "word" else "<i8") for name in WORD_PART.names])


def tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words and ends of all texts with the token before each, and how many tokens every text has."""
    words, counts = word_hashes(texts)
    now = np.insert(words, np.cumsum(counts), END)
    before = np.concatenate([[START], now[:-1]])
    before[np.cumsum(counts + 1)[:-1]] = START
    return before, now, counts + 1


def _pair_key(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + word)


def _wide(kind: np.dtype) -> np.dtype:
    """The same fields with 64 bits for each."""
    return np.dtype([(name, kind[name].str[:-1] + "8") for name in kind.names])


def _summed(rows: np.ndarray, key: np.ndarray, wide: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """One row for each key in order, with its numbers added up, if ``wide`` in 64 bits; and the sorted keys."""
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.empty(0, np.int64)
    out = rows[order[first]]
    out = out.astype(_wide(rows.dtype)) if wide else out
    for name in rows.dtype.names:  # one field at a time, as a sorted copy of all rows would double the memory
        if name not in ("before", "word") and len(first):
            out[name] = np.add.reduceat(rows[name][order], first, dtype=out.dtype[name])
    return out, key[first]


def dealt(rows: np.ndarray, key: np.ndarray, bits: int) -> pa.RecordBatch:
    """Rows sorted by key as one binary value for each bucket."""
    bucket = (key >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(key), np.int64)
    edges = np.searchsorted(bucket, np.arange((1 << bits) + 1))
    used = np.flatnonzero(np.diff(edges))
    offsets = np.append(edges[used], len(rows)) * rows.itemsize  # buckets follow one another, so the rows serve as they are
    values = pa.Array.from_buffers(pa.binary(), len(used), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(rows)])
    return pa.RecordBatch.from_arrays([pa.array(used), values], ["bucket", "rows"])


def _gathered(table: pa.Table, kind: np.dtype) -> np.ndarray:
    return np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table.column("rows")])


def save(folder: str, name: str, *arrays: np.ndarray) -> None:
    """Write a file that appears whole or not at all, also when a task runs twice."""
    store, path = pa.fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
    store.create_dir(path)
    for part, array in enumerate(arrays):
        draft = f"{path}/.{name}-{part}-{os.getpid()}-{np.random.default_rng().integers(1 << 60)}"
        with store.open_output_stream(draft) as out:
            out.write(np.ascontiguousarray(array).data.cast("B") if len(array) else b"")
        store.move(draft, f"{path}/{name}-{part}")


_copies: dict[str, tempfile.TemporaryDirectory] = {}


def _load(folder: str, name: str, kind: np.dtype | None, length: int = 0) -> np.ndarray:
    """A file of the shared folder mapped into memory, for as long as the array is used.

    Without ``kind`` it holds ``length`` whole numbers, as wide as the file's size says. From a remote store, a worker
    first fetches a copy, which it keeps until it meets another model or ends.
    """
    store, path = pa.fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
    path = f"{path}/{name}"
    if not isinstance(store, pa.fs.LocalFileSystem):
        for other in set(_copies) - {folder}:
            _copies.pop(other).cleanup()
        local = os.path.join(_copies.setdefault(folder, tempfile.TemporaryDirectory(prefix="model-")).name, name)
        if not os.path.exists(local) and store.get_file_info(path).type != pa.fs.FileType.NotFound:
            pa.fs.copy_files(path, f"{local}.part", source_filesystem=store, destination_filesystem=pa.fs.LocalFileSystem())
            os.replace(f"{local}.part", local)
        path = local
    size = os.path.getsize(path) if os.path.exists(path) else 0
    kind = kind or np.dtype(f"<u{size // length or 1}")
    return np.memmap(path, kind, "r") if size else np.empty(0, kind)


def _narrow(counts: np.ndarray) -> np.ndarray:
    """Counts in as few bytes as the greatest needs."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))).newbyteorder("<"))


class SortedTable:
    """Rows looked up by hash in files that each hold a range of hashes. Without a ``kind``, rows are plain counts.

    One file at a time is mapped, so a worker never holds more of the model than that.
    """

    def __init__(self, folder: str, name: str, bits: int, kind: np.dtype | None = None):
        self.folder, self.name, self.bits, self.kind = folder, name, bits, kind

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key; zeros where there is none."""
        distinct, index = np.unique(keys, return_inverse=True)
        out = np.zeros(len(distinct), self.kind or np.int64)
        edges = np.searchsorted(distinct >> np.uint64(64 - self.bits), np.arange((1 << self.bits) + 1)) if self.bits else [0, len(distinct)]
        for bucket in np.flatnonzero(np.diff(edges)).tolist():
            some = slice(edges[bucket], edges[bucket + 1])
            known = _load(self.folder, f"{self.name}-{bucket}-0", np.dtype("<u8"))
            if len(known):
                at = np.minimum(np.searchsorted(known, distinct[some]), len(known) - 1)
                hit = known[at] == distinct[some]
                out[some][hit] = _load(self.folder, f"{self.name}-{bucket}-1", self.kind, len(known))[at[hit]]
        return out[index]


def _discounts(n: np.ndarray) -> np.ndarray:
    """Discounts for counts of one, two, and three or more, from how many entries occur 1, 2, 3 and 4 times."""
    n = np.maximum(np.asarray(n, float), 1e-9)
    y = n[0] / (n[0] + 2 * n[1])
    found = np.array([1 - 2 * y * n[1] / n[0], 2 - 3 * y * n[2] / n[1], 3 - 4 * y * n[3] / n[2]])
    usual = np.array([0.5, 0.75, 0.9])  # small corpora lack the counts for an estimate
    return np.where((found > 0) & (found < [1, 2, 3]), found, usual)


class BigramModel:
    """Where the counts are, and the few numbers that hold for all of them."""

    def __init__(self, folder: str, bits: int, pair_counts: np.ndarray, word_counts: np.ndarray, sums: np.ndarray):
        self.pairs, self.words = SortedTable(folder, "pairs", bits), SortedTable(folder, "words", bits, WORD)
        self.pair_discounts, self.word_discounts = _discounts(pair_counts), _discounts(word_counts)
        self.total, self.vocabulary, self.distinct_pairs = (int(x) for x in sums)
        more = sums[1] - word_counts[0] - word_counts[1]
        self.unseen = float(self.word_discounts @ [word_counts[0], word_counts[1], more]) / max(1, self.distinct_pairs) if self.total else 1.0

    def chances(self, before: np.ndarray, now: np.ndarray) -> np.ndarray:
        """The probability of each token after the one before it."""
        word, context = self.words.find(now), self.words.find(before)
        pair = self.pairs.find(_pair_key(before, now))
        cut = lambda n, d: np.maximum(0, n - np.where(n > 0, d[np.clip(n, 1, 3) - 1], 0))
        single = cut(word["preceding"], self.word_discounts) / max(1, self.distinct_pairs) + self.unseen / (self.vocabulary + 1)
        kept = self.pair_discounts[0] * context["one"] + self.pair_discounts[1] * context["two"] + self.pair_discounts[2] * context["more"]
        total = np.maximum(context["total"], 1)
        return np.where(context["total"] > 0, cut(pair, self.pair_discounts) / total + kept / total * single, single)

    def score(self, texts: list[str]) -> dict[str, np.ndarray]:
        """For each text: its tokens, those known from training, a smoothed unigram score, and the model's log10 probability."""
        before, now, counts = tokens(texts)
        starts, seen = np.cumsum(counts) - counts, self.words.find(now)["n"]
        base = np.log10((seen + 0.5) / (self.total + 0.5 * (self.vocabulary + 1)))
        add = lambda x: np.add.reduceat(x, starts) if len(starts) else x[:0]
        return {"n_tokens": counts, "n_known": add((seen > 0).astype(np.int64)), "base_score": add(base), "score": add(np.log10(self.chances(before, now)))}


def train(texts: DataFrame, text_col: str = "text") -> BigramModel:
    """Count the word pairs of all texts. A null text counts as empty, which is an end alone."""
    spark, folder = texts.sparkSession, new_run_folder(texts.sparkSession, "language-model")
    size = texts.agg(F.sum(F.length(text_col))).first()[0] or 0
    bits = max(0, (size // BUCKET_TEXT).bit_length())

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def passed_on() -> Iterator[pa.RecordBatch]:
            rows = np.concatenate(held)
            held.clear()
            summed = _summed(rows, _pair_key(rows["before"], rows["word"]))
            del rows
            yield dealt(*summed, bits)

        for _, some in chunks(batches, 0, COUNTED_TEXT // 4):
            before, now, _ = tokens(some)
            rows = np.empty(len(now), PAIR)
            rows["before"], rows["word"], rows["n"] = before, now, 1
            held.append(_summed(rows, _pair_key(before, now))[0])
            if sum(map(len, held)) * 6 > COUNTED_TEXT:
                yield from passed_on()
        if held:
            yield from passed_on()

    def add_pairs(table: pa.Table) -> pa.Table:
        bucket, rows = table.column("bucket")[0].as_py(), _gathered(table, PAIR)
        rows, keys = _summed(rows, _pair_key(rows["before"], rows["word"]), wide=True)
        save(folder, f"pairs-{bucket}", keys, _narrow(rows["n"]))
        known = np.zeros(2 * len(rows), WORD_PART)
        left, right = known[: len(rows)], known[len(rows) :]
        left["word"], left["total"] = rows["before"], rows["n"]
        left["one"], left["two"], left["more"] = rows["n"] == 1, rows["n"] == 2, rows["n"] > 2
        right["word"], right["n"], right["preceding"] = rows["word"], rows["n"], 1
        known, words = _summed(known, known["word"])
        out = pa.Table.from_batches([dealt(known, words, bits)])
        times = np.bincount(np.minimum(rows["n"], 5), minlength=5)[1:5]
        return out.append_column("times", pa.array([times.tolist() if i == 0 else [0] * 4 for i in range(len(out))], pa.list_(pa.int64())))

    def add_words(table: pa.Table) -> pa.Table:
        bucket = table.column("bucket")[0].as_py()
        rows = _gathered(table, WORD_PART)
        rows, words = _summed(rows, rows["word"], wide=True)
        save(folder, f"words-{bucket}", words, rows)
        seen = rows[rows["n"] > 0]
        times = np.bincount(np.minimum(seen["preceding"], 5), minlength=5)[1:5]
        sums = [*times.tolist(), int(seen["n"].sum()), len(seen), int(seen["preceding"].sum())]
        return pa.table({"sums": pa.array([sums], pa.list_(pa.int64()))})

    counted = texts.select(text_col).mapInArrow(count, "bucket long, rows binary")
    counted.groupBy("bucket").applyInArrow(add_pairs, "bucket long, rows binary, times array<long>").write.parquet(f"{folder}/by-word")
    by_word = spark.read.parquet(f"{folder}/by-word")
    times = by_word.select(*(F.sum(F.col("times")[i]) for i in range(4))).first()
    found = by_word.select("bucket", "rows").groupBy("bucket").applyInArrow(add_words, "sums array<long>").select(*(F.col("sums")[i].alias(f"s{i}") for i in range(7)))
    sums = np.array([x or 0 for x in found.agg(*(F.sum(f"s{i}") for i in range(7))).first()])
    return BigramModel(folder, bits, np.array([x or 0 for x in times]), sums[:4], sums[4:])


def score_documents(docs: DataFrame, model: BigramModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``id_col``, n_tokens, n_known, train_tokens, base_score and score (log10). Null texts count as empty."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in chunks(batches, most=4 << 20):
            found = model.score(texts)
            columns = [pa.array(found[k]) for k in ("n_tokens", "n_known", "base_score", "score")]
            total = pa.array(np.full(len(texts), model.total))
            yield pa.RecordBatch.from_arrays([rows.column(0), *columns[:2], total, *columns[2:]], [id_col, "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(score, f"`{id_col}` {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
