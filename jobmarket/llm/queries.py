"""Corpus jobs over the tables of a data folder, each with the settings used in production."""

from __future__ import annotations

import os
import zlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmarket.llm import bpe, counting, exact, lines, mixing, passages, quality, sharding, simhash, tokenfiles, warc
from jobmarket.llm.common import WORD, text_of
from jobmarket.plans.inputs import table
from jobmarket.session import run_folder

SHARDS = 40


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the equal text that stays, with the texts' digest."""
    return exact.duplicate_groups(table(spark, data_dir, "documents"), carry={"text_sha256": exact.text_digest("text")})


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without runs of lines that occurred before."""
    return lines.remove_repeated_lines(table(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics of every document and whether it is good enough to keep."""
    docs = table(spark, data_dir, "documents")
    forest = quality.fit_quality(docs, table(spark, data_dir, "labels"))
    return quality.judge(docs.select("doc_id", "text"), forest).select("doc_id", "rules.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the weighted mix of sources takes."""
    return mixing.words_taken(table(spark, data_dir, "documents"))


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and place of every document, and its shard if there were one more."""
    text = text_of("text")
    docs = table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return (sharding.assign_shards(docs, "doc_id", [1.0] * SHARDS, ["text_crc32"])
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
                    sharding.shard_of(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard")))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens and words of every document under a unigram vocabulary."""
    docs = table(spark, data_dir, "documents")
    pieces = counting.read_pieces(spark, tokenizer_file("piece_bpe_32k.model"))
    return counting.count_tokens(docs, pieces).select(
        "doc_id", "source", F.regexp_count(text_of("text"), F.lit(WORD)).cast("long").alias("n_words"), "n_tokens")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to WARC archives and reports what reading them back finds."""
    written = warc.write_archives(table(spark, data_dir, "pages"), run_folder(spark, "warc"))
    return (warc.read_archives(written).filter("record_type != 'gap'")
            .select(F.col("page_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                    F.col("refers_to").cast("long").alias("refers_to")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages of 35 words or more that also stand elsewhere."""
    return (passages.remove_repeated_passages(table(spark, data_dir, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")))


def byte_pair_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the text that they decode to, as digests."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    ranks = bpe.read_rank_file(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    coded = bpe.encode_and_decode(docs, "text", ranks)
    return coded.select("doc_id", bpe.token_count(F.col("token_ids")).alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the token ids of all documents in order and reports what the files hold: place, count and checksum."""
    path = run_folder(spark, "token-files")
    vocabulary = tokenfiles.read_vocabulary(spark, tokenizer_file("byte_bpe_50k.json"))
    tokenfiles.write_tokens(table(spark, data_dir, "documents"), path, vocabulary, end_id=0)

    @F.pandas_udf("long")
    def checksum(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: zlib.crc32(x.astype("<u4").tobytes()))

    return tokenfiles.read_tokens(spark, path).select(F.col("id").alias("doc_id"), "start", "n_tokens", checksum("token_ids").alias("ids_crc32"))
