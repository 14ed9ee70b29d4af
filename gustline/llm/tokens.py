"""Encoding document tables into token ids."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .bpe import ByteEncoder, chunks, encoder

#: Pieces that are encoded separately: contractions, words, numbers and signs with the space before them, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def encode_documents(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: ``id_col`` and ids, unsigned 32-bit little-endian integers in one binary value.

    ``ranks_path`` is a file of base64 tokens with their ranks, readable on every worker. A null text counts as
    empty and gives no ids. Rows stay as they are, repeated ones too.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(ByteEncoder, ranks_path, pattern)
        for rows, texts in chunks(batches):
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(own.encode(texts), pa.binary())], [id_col, "ids"])

    return docs.select(id_col, F.col(text_col)).mapInArrow(encode, f"{_field(docs, id_col)}, ids binary")


def decode_documents(encoded: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN, id_col: str = "doc_id") -> DataFrame:
    """The bytes that ids stand for, and digests of both: ``id_col``, n_tokens, decoded, ids_sha256, decoded_sha256."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(ByteEncoder, ranks_path, pattern)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                ids = [x or b"" for x in rows.column(1).to_pylist()]
                texts = [own.decode(x) for x in ids]
                digests = [pa.array([hashlib.sha256(x).hexdigest() for x in some]) for some in (ids, texts)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(texts, pa.binary()), *digests],
                    [id_col, "n_tokens", "decoded", "ids_sha256", "decoded_sha256"],
                )

    schema = f"{_field(encoded, id_col)}, n_tokens long, decoded binary, ids_sha256 string, decoded_sha256 string"
    return encoded.select(id_col, "ids").mapInArrow(decode, schema)


def _field(df: DataFrame, name: str) -> str:
    return f"`{name}` {df.schema[name].dataType.simpleString()}"
