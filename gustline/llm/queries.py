"""The corpus operators applied to whole tables, each ``f(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_folder
from ..sources.tables import read_table
from . import compression_rules, exact_dedup, language_model, near_duplicates, neighbours, packing, pseudonyms, repeats, tokens, toxicity, url_filter


def id_remainder(parts: int) -> Column:
    """Deals documents into parts by a checksum of their id."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(parts))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: the document that stands for its text, and how many share it."""
    index = exact_dedup.DigestIndex(spark, new_run_folder(spark, "digest-index"))
    found = exact_dedup.deduplicate(read_table(spark, tables_dir, "documents"), index)
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def byte_tokens(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Digests of every document's byte-level token ids, and of the bytes that they decode to."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = tokens.encode_documents(read_table(spark, tables_dir, "documents"), path)
    return tokens.decode_documents(encoded, path).drop("decoded")


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where every piece of every document lies in training sequences of 4096 tokens."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(read_table(spark, tables_dir, "documents"), path)


def private_data(spark: SparkSession, tables_dir: str, key: bytes | None = None) -> DataFrame:
    """All documents with pseudonyms for private values, and how many values of each kind they had.

    Without a ``key``, a random one is used and forgotten: nobody can reverse the pseudonyms, and other runs give others.
    """
    return pseudonyms.pseudonymise(read_table(spark, tables_dir, "documents"), key or secrets.token_bytes(32))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is wanted, by rule or by the character models that the rules train."""
    pages = read_table(spark, tables_dir, "pages")
    return url_filter.judge_urls(pages, ["example.net/en/", "org/fr/"], ["net/", "example.com/de/"])


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document; a quarter of the labels, marked held_out, is never learnt from."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = id_remainder(4) == 2
    model = toxicity.train(*toxicity.labelled_texts(docs, labels.where(~held_out)))
    scored = toxicity.score_documents(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.3).cast("int").alias("predicted"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles, directly or through others."""
    found = near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, percent=85)
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is to a language model that four fifths of them, by id, have trained."""
    docs, held_out = read_table(spark, tables_dir, "documents"), id_remainder(5) == 1
    scored = language_model.score_documents(docs, language_model.train(docs.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses when byte strings of 200 or more that occur elsewhere are removed."""
    return repeats.remove_repeats(read_table(spark, tables_dir, "documents")).drop("kept")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours by inner product of every twentieth vector."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def natural_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are neither too short nor repetitive nor noise, with the counts that tell."""
    return compression_rules.judge_texts(read_table(spark, tables_dir, "documents"))
