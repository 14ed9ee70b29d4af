"""Quality rules that judge a text by how well it compresses.

Natural text of one length compresses to much the same share of its bytes. Repeated words, lines and templates
compress far better, and random or encoded data far worse. The whole text and each chunk of fixed size are
compressed. What is natural for a length is learnt from all texts of about that length, within fixed outer limits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import new_run_folder

#: From so many bytes on: the least and the greatest compressed size, as a share of the bytes, of any natural text. The
#: frame around compressed data alone can double a text of a few words, so the shortest texts have no upper limit.
OUTER = [(0, 0.35, float("inf")), (128, 0.35, 1.05), (512, 0.30, 0.90), (1024, 0.28, 0.80), (4096, 0.25, 0.75), (16384, 0.20, 0.70)]
#: Natural shares lie within so many standard deviations below and above the median for their length. Junk that
#: repeats itself comes close to prose from below; names, numbers and other languages reach far up.
BELOW, ABOVE = 4.0, 10.0
#: The standard deviation counts as this share of the median at least, for lengths with a few texts or with many copies.
LEAST_SPREAD = 0.015
#: Bytes in a chunk.
CHUNK = 4096
#: A text is rejected when more than this share of its bytes lies in chunks that aren't natural.
ODD_SHARE = 0.3
#: Fewer words than this, or a greater share of words in repeated three-word windows, fail without compression.
LEAST_WORDS, REPEATED_SHARE = 50, 0.5

_SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\v\f\r"


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of three that occurs twice or more, first occurrences included."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    word = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    # Numbering the pairs first keeps the number of a window exact and within 64 bits.
    pair = np.unique(word[:-1] * len(numbers) + word[1:], return_inverse=True)[1]
    _, window, count = np.unique(pair[:-1] * len(numbers) + word[2:], return_inverse=True, return_counts=True)
    again = np.zeros(len(words), bool)
    at = np.flatnonzero(count[window] > 1)
    for i in range(3):
        again[at + i] = True
    return int(again.sum())


_COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_PIECE = pa.struct([("bytes", pa.int64()), ("share", pa.float64())])


def _counts(text: str, raw: bytes) -> tuple[int, ...]:
    words = raw.split()  # of bytes, this splits at ASCII white space alone
    lines = [line for line in raw.split(b"\n") if line.strip()]
    spaces = len(raw) - len(raw.translate(None, _SPACES))
    symbols = len(raw) - len(raw.translate(None, _SYMBOLS))
    return len(words), len(text) - spaces, symbols, len(lines) - len(set(lines)), repeated_words(words)


def measure_texts(docs: DataFrame, chunk: int = CHUNK, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts of each text (see ``judge_texts``), and pieces: bytes and compressed share of the whole text and of its chunks."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            counts, pieces = [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                raw = text.encode()
                counts.append(_counts(text, raw))
                parts = [raw] if raw else []
                if len(raw) > chunk:
                    parts += [raw[i : i + chunk] for i in range(0, len(raw), chunk)]
                pieces.append([{"bytes": len(part), "share": len(compressor.compress(part)) / len(part)} for part in parts])
            columns = [pa.array(column, pa.int64()) for column in np.array(counts, np.int64).reshape(-1, 5).T]
            names = ["id", *(part.split()[0] for part in _COUNTS.split(", ")), "pieces"]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, pa.array(pieces, pa.list_(_PIECE))], names)

    schema = f"id {docs.schema[id_col].dataType.simpleString()}, {_COUNTS}, pieces array<struct<bytes: long, share: double>>"
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string")).mapInArrow(measure, schema)


def _length_class(size: Column) -> Column:
    """Two classes for each doubling of the length."""
    return F.floor(F.log2(size) * 2).cast("int")


@dataclass
class Limits:
    """The least and greatest natural share for each class of lengths: some 60 at most, for texts of up to a gigabyte."""

    low: list[float]
    high: list[float]

    def hold(self, piece: Column) -> Column:
        kind = F.least(_length_class(piece["bytes"]), F.lit(len(self.low) - 1))
        low, high = (F.array(*map(F.lit, limits)) for limits in (self.low, self.high))
        return (piece["share"] >= F.get(low, kind)) & (piece["share"] <= F.get(high, kind))


def natural_limits(measured: DataFrame) -> Limits:
    """Limits from the pieces of all texts. Only the upper half tells the spread, as repetitive junk lies in the lower one."""
    pieces = measured.select(F.explode("pieces").alias("p")).select(_length_class(F.col("p.bytes")).alias("kind"), "p.share")
    middle = {r.kind: r.q for r in pieces.groupBy("kind").agg(F.percentile_approx("share", [0.5, 0.75], 10_000).alias("q")).collect()}
    limits = Limits([], [])
    for kind in range(max(middle, default=0) + 1):
        low, high = next(o[1:] for o in reversed(OUTER) if o[0] <= 2 ** (kind / 2))
        if kind in middle:
            median, upper = middle[kind]
            spread = max((upper - median) / 0.6745, LEAST_SPREAD * median)
            low, high = max(low, median - BELOW * spread), min(high, median + ABOVE * spread)
        limits.low.append(low)
        limits.high.append(high)
    return limits


def judge_texts(
    docs: DataFrame, limits: Limits | None = None, chunk: int = CHUNK, odd_share: float = ODD_SHARE,
    least_words: int = LEAST_WORDS, repeated_share: float = REPEATED_SHARE, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row for each row of ``docs``, repeated ones too: ``id_col``, counts, compressed shares and the verdict.

    Words are runs of characters other than ASCII white space. word_chars counts their code points, n_symbols the
    characters ``#*$%&|<>``, n_dup_lines the lines with a word that equal an earlier line, n_repeat_words the words in
    three-word windows that occur twice or more. base_failed says that the text has too few words or repeats too many.
    compressed_share is the share of the whole text, and odd_share tells how much of the text lies in chunks outside
    their limits. kept says that neither is outside its limits and the base rules hold. ``limits`` are learnt from
    ``docs`` unless given. A null text counts as empty, has no compressed_share, and fails for its lack of words. Other
    columns of ``docs`` are not read.
    """
    spark, folder = docs.sparkSession, new_run_folder(docs.sparkSession, "compressed")
    measure_texts(docs, chunk, id_col, text_col).write.parquet(folder)
    measured = spark.read.parquet(folder)
    limits = limits or natural_limits(measured)
    whole, chunks = F.get("pieces", F.lit(0)), F.filter(F.col("pieces"), lambda p, i: i > 0)
    odd = F.aggregate(F.filter(chunks, lambda p: ~limits.hold(p)), F.lit(0).cast("long"), lambda n, p: n + p["bytes"])
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > F.col("n_words") * repeated_share)
    return (
        measured.withColumns({"compressed_share": whole["share"], "odd_share": F.coalesce(odd / whole["bytes"], F.lit(0.0)), "base_failed": failed})
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(limits.hold(whole), F.lit(True)) & (F.col("odd_share") <= odd_share))
        .drop("pieces")
        .withColumnRenamed("id", id_col)
    )
