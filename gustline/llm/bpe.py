"""Byte-pair encoding in numpy, for many short pieces at once.

Pieces of like length form a padded matrix of symbols. In each round every row merges its leftmost
pair of lowest rank; a hash table gives the rank of a pair, and rows without a known pair leave the
matrix. Corpora repeat their words, so only pieces that a worker has not met lately are encoded.
"""

from __future__ import annotations

import base64
import heapq
import json
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: Rank of a pair that does not merge.
NEVER = np.int32(2**31 - 1)
#: Longer pieces are merged one by one: a matrix would cost the square of their length.
MATRIX_WIDTH = 256
#: Symbols in one matrix.
MATRIX_CELLS = 1 << 20


class PairTable:
    """Open-addressing hash table from a pair of symbols to its merge rank."""

    def __init__(self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray):
        keys = self._key(left, right)
        self.bits = max(10, int(len(keys)).bit_length() + 3)
        self.keys = np.full(1 << self.bits, np.uint64(2**64 - 1))
        self.ranks = np.full(1 << self.bits, NEVER, np.int32)
        at, todo = self._slot(keys), np.arange(len(keys))
        while len(todo):
            free = self.keys[at[todo]] == np.uint64(2**64 - 1)
            self.keys[at[todo[free]]] = keys[todo[free]]
            placed = self.keys[at[todo]] == keys[todo]
            self.ranks[at[todo[placed]]] = ranks[todo[placed]]
            todo = todo[~placed]
            at[todo] = (at[todo] + 1) & (len(self.keys) - 1)

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint32).astype(np.uint64)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge ranks of pairs; a negative symbol is padding and merges with nothing."""
        keys = self._key(left, right)
        at = self._slot(keys)
        found = self.keys[at]
        ranks = np.where(found == keys, self.ranks[at], NEVER)
        todo = np.flatnonzero((found != keys) & (found != np.uint64(2**64 - 1)))
        while len(todo):
            at[todo] = (at[todo] + 1) & (len(self.keys) - 1)
            found = self.keys[at[todo]]
            same = found == keys[todo]
            ranks[todo[same]] = self.ranks[at[todo[same]]]
            todo = todo[~same & (found != np.uint64(2**64 - 1))]
        return ranks


class Merger:
    """Merges symbol sequences by ranked pairs; ``made[rank]`` is the symbol that a merge gives."""

    def __init__(self, pairs: PairTable, made: np.ndarray):
        self.pairs, self.made = pairs, made

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge pieces that lie one after another in ``symbols``; returns them in the same way."""
        starts, out, sizes = np.cumsum(lengths) - lengths, symbols.astype(np.int32), lengths.copy()
        order = np.argsort(lengths, kind="stable")
        ordered = lengths[order]
        start = int(np.searchsorted(ordered, 1, "right"))
        while start < len(order):
            shortest = int(ordered[start])
            if shortest > MATRIX_WIDTH:
                for i in order[start:].tolist():
                    merged = self._merge_long(symbols[starts[i] : starts[i] + lengths[i]])
                    sizes[i] = len(merged)
                    out[starts[i] : starts[i] + sizes[i]] = merged
                break
            longest = min(MATRIX_WIDTH, shortest + shortest // 4)
            end = min(int(np.searchsorted(ordered, longest, "right")), start + max(1, MATRIX_CELLS // longest))
            self._merge_matrix(out, sizes, starts, order[start:end])
            start = end
        return out[np.arange(len(out)) - np.repeat(starts, lengths) < np.repeat(sizes, lengths)], sizes

    def _merge_matrix(self, out: np.ndarray, lengths: np.ndarray, starts: np.ndarray, rows: np.ndarray) -> None:
        """Merge ``rows`` where they lie in ``out`` and note their new lengths."""
        sizes = lengths[rows]
        columns = np.arange(int(sizes.max()))
        filled = columns < sizes[:, None]
        cells = np.where(filled, out[np.minimum(starts[rows][:, None] + columns, len(out) - 1)], np.int32(-1))

        def leave(cells: np.ndarray, rows: np.ndarray, sizes: np.ndarray) -> None:
            filled = np.arange(cells.shape[1]) < sizes[:, None]
            out[(starts[rows][:, None] + np.arange(cells.shape[1]))[filled]] = cells[filled]
            lengths[rows] = sizes

        ranks = self._ranks(cells[:, :-1], cells[:, 1:])
        while len(rows):
            if ranks.shape[1] == 0:
                leave(cells, rows, sizes)
                return
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            if (done := best == NEVER).any():
                leave(cells[done], rows[done], sizes[done])
                live = ~done
                cells, ranks, rows, sizes, at, best = cells[live], ranks[live], rows[live], sizes[live], at[live], best[live]
                if not len(rows):
                    return
            line = np.arange(len(rows))
            columns = np.arange(cells.shape[1] - 1)
            cells = np.where(columns <= at[:, None], cells[:, :-1], cells[:, 1:])
            cells[line, at] = self.made[best]
            ranks = np.where(columns[:-1] < at[:, None], ranks[:, :-1], ranks[:, 1:])
            sizes = sizes - 1
            before = at > 0
            ranks[line[before], at[before] - 1] = self._ranks(cells[line[before], at[before] - 1], cells[line[before], at[before]])
            after = at < cells.shape[1] - 1
            ranks[line[after], at[after]] = self._ranks(cells[line[after], at[after]], cells[line[after], at[after] + 1])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        flat = self.pairs.rank(left.ravel(), right.ravel())
        flat[right.ravel() < 0] = NEVER
        return flat.reshape(left.shape)

    def _merge_long(self, symbols: np.ndarray) -> np.ndarray:
        """The same merges with a heap and a linked list, in n log n."""
        kept = symbols.tolist()
        n = len(kept)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        first = self.pairs.rank(symbols[:-1], symbols[1:])
        heap = [(int(first[i]), i, kept[i], kept[i + 1]) for i in np.flatnonzero(first != NEVER).tolist()]
        heapq.heapify(heap)

        def offer(i: int, j: int) -> None:
            rank = int(self.pairs.rank(np.array([kept[i]]), np.array([kept[j]]))[0])
            if rank != NEVER:
                heapq.heappush(heap, (rank, i, kept[i], kept[j]))

        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if kept[i] != left or j >= n or kept[j] != right:
                continue
            kept[i], kept[j] = int(self.made[rank]), -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
                offer(i, after[i])
            if before[i] >= 0:
                offer(before[i], i)
        return np.array([x for x in kept if x >= 0], np.int32)


class PieceCache:
    """Encoded pieces that a worker has met, as little-endian unsigned 32-bit ids.

    ``encode`` gives the ids of many pieces one after another, and how many each has.
    """

    def __init__(self, encode: Callable[[list], tuple[np.ndarray, np.ndarray]], most: int = 400_000):
        self.encode, self.most, self.known = encode, most, {}

    def ids(self, texts: list[list]) -> Iterator[bytes]:
        """The ids of each text, given as its pieces."""
        missing = set(chain.from_iterable(texts)).difference(self.known)
        if len(self.known) + len(missing) > self.most:
            self.known = {}
            missing = set(chain.from_iterable(texts))
        if missing:
            missing = list(missing)
            flat, sizes = self.encode(missing)
            flat, ends = flat.astype("<u4").tobytes(), (4 * np.cumsum(sizes)).tolist()
            self.known.update(zip(missing, (flat[a:b] for a, b in zip([0, *ends], ends, strict=False)), strict=True))
        for pieces in texts:
            yield b"".join(map(self.known.__getitem__, pieces))


def joined(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all parts one after another, and the length of each."""
    return np.frombuffer(b"".join(parts), np.uint8), np.fromiter(map(len, parts), np.int64, len(parts))


def regrouped(sizes: np.ndarray, counts: list[int]) -> np.ndarray:
    """Sizes of groups of ``counts`` neighbours."""
    total = np.concatenate([[0], np.cumsum(sizes)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


ASCII_SPACE = r" \t\n\r\f\v"
#: White space after which a text cannot be cut at ASCII white space alone.
OTHER_SPACE = re.compile("[\x1c-\x1f\x85\xa0  -     　]")


class ByteEncoder:
    """Byte-level encoding by a file of ranked tokens; ``pattern`` cuts texts into pieces that are encoded separately."""

    def __init__(self, ranks_path: str, pattern: str):
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        splits = [(ranks[t[:i]], ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        left, right, made = np.array(splits, np.int32).T
        self.merger = Merger(PairTable(left, right, made), np.arange(len(self.tokens), dtype=np.int32))
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        raw, lengths = joined([t for t in self.tokens if t])
        if (self.merger.merge(self.single[raw], lengths)[1] > 1).any():
            raise ValueError(f"{ranks_path} has tokens that no merges reach")
        self.pattern = regex.compile(pattern)
        # A piece never has white space after other characters, so each run of white space and what follows it stand alone.
        self.runs = re.compile(f"[{ASCII_SPACE}]*[^{ASCII_SPACE}]+|[{ASCII_SPACE}]+")
        self.cache = PieceCache(self._encode_runs)

    def _encode_runs(self, runs: list[str]) -> tuple[np.ndarray, np.ndarray]:
        parts = list(map(self.pattern.findall, runs))
        raw, lengths = joined([p.encode() for p in chain.from_iterable(parts)])
        ids, sizes = self.merger.merge(self.single[raw], lengths)
        return ids, regrouped(sizes, list(map(len, parts)))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        return self.cache.ids([self.pattern.findall(t) if OTHER_SPACE.search(t) else self.runs.findall(t) for t in texts])

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class WordEncoder:
    """Lower-case word encoding by a tokenizer file whose merges end words with ``</w>``."""

    def __init__(self, tokenizer_path: str):
        with open(tokenizer_path, encoding="utf-8") as source:
            spec = json.load(source)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.merger = Merger(
            PairTable(np.array([vocab[a] for a, _ in merges]), np.array([vocab[b] for _, b in merges]), np.arange(len(merges), dtype=np.int32)),
            np.array([vocab[a + b] for a, b in merges], np.int32),
        )
        # Byte-level vocabularies write printable bytes as themselves and the others, in order, from code point 256 on.
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in shown]
        letters = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
        self.inner = np.array([vocab[letters[b]] for b in range(256)], np.int32)
        self.final = np.array([vocab[letters[b] + "</w>"] for b in range(256)], np.int32)
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.cache = PieceCache(self._encode_words)

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        lowered = (lower_case(w.decode()) for w in words)
        parts = [[w] if w.isalpha() else self.pattern.findall(w) for w in lowered]
        raw, lengths = joined([p.encode() for p in chain.from_iterable(parts)])
        symbols, ends = self.inner[raw], np.cumsum(lengths) - 1
        symbols[ends] = self.final[raw[ends]]
        ids, sizes = self.merger.merge(symbols, lengths)
        return ids, regrouped(sizes, list(map(len, parts)))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        return self.cache.ids([t.encode().split() for t in texts])


def lower_case(word: str) -> str:
    """Composed (NFC) and lower-cased character by character, so a final sigma is no special case."""
    if word.isascii():
        return word.lower()
    word = unicodedata.normalize("NFC", word)
    return word.lower() if "Σ" not in word else "".join(map(str.lower, word))


_encoders: dict[tuple, object] = {}


def encoder(kind: type, *arguments: str):
    """The encoder of this worker; it outlives tasks, and so do its known pieces."""
    if (kind, arguments) not in _encoders:
        _encoders[kind, arguments] = kind(*arguments)
    return _encoders[kind, arguments]


def chunks(batches: Iterable[pa.RecordBatch], text: int = 1, most: int = 1 << 20) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Parts of Arrow batches with about ``most`` bytes of text each, so that what is made from a part stays small."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes) // most
        starts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)] if len(part) else [0]
        for a, b in zip(starts, starts[1:], strict=False):
            rows = batch.slice(a, b - a)
            yield rows, [t or "" for t in rows.column(text).to_pylist()]
