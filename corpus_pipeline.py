"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables_dir)``; its result is written as Parquet and read again as the
next stage's documents.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gustline.llm.exact_dedup import DigestIndex, drop_copies
from gustline.llm.near_duplicates import drop_near_duplicates
from gustline.llm.packing import pack
from gustline.llm.pseudonyms import pseudonymise
from gustline.llm.toxicity import labelled_texts, score_documents, train
from gustline.session import new_run_folder
from gustline.sources.tables import read_table


#: Documents with this score or a higher one are rejected.
TOXIC = 0.3


def without_toxic_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that a model trained on the labelled ones does not find toxic."""
    model = train(*labelled_texts(docs, read_table(spark, tables_dir, "labels")))
    return score_documents(docs, model).where(F.col("toxicity") < TOXIC).select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document for each text."""
    return drop_copies(docs, DigestIndex(spark, new_run_folder(spark, "digest-index")))


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares most of its five-word shingles."""
    return drop_near_duplicates(docs)


def without_private_data(spark: SparkSession, docs: DataFrame, tables_dir: str, key: bytes | None = None) -> DataFrame:
    """All documents, with pseudonyms for private values.

    Without a ``key``, a random one links equal values within this run only, and nobody can reverse it.
    """
    return pseudonymise(docs, key or secrets.token_bytes(32)).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places of all documents in training sequences of 4096 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic_texts),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("private data", without_private_data),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs, folder = read_table(spark, tables_dir, "documents"), new_run_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
