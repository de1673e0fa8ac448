"""The corpus pipeline: from raw documents to the token ids of a training mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmarket.llm import bpe, exact, mixing, quality, simhash
from jobmarket.llm.common import stored
from jobmarket.llm.queries import tokenizer_file
from jobmarket.plans.inputs import table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    forest = quality.fit_quality(docs, table(spark, data_dir, "labels"))
    return quality.judge(docs.select(F.struct("*").alias("row"), "text"), forest).filter("rules.kept").select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return exact.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The weighted mix of sources; a document that is taken twice has two rows."""
    return mixing.mix_documents(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document with its token ids, after a check that they decode to its text.

    Columns of ``docs`` that are named ``token_ids`` or ``n_tokens`` are replaced.
    """
    ranks = bpe.read_rank_file(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    coded = bpe.encode_and_decode(docs.select(F.struct("*").alias("row")), "row.text", ranks)
    same = F.col("decoded") == F.coalesce("row.text", F.lit("")).cast("binary")
    broken = F.raise_error(F.concat(F.lit("token ids do not decode to the text of document "), F.coalesce(F.col("row.doc_id").cast("string"), F.lit("null"))))
    kept = [F.col(f"row.`{name}`") for name in docs.columns if name not in ("token_ids", "n_tokens")]
    return coded.select(*kept, F.when(same, F.col("token_ids")).otherwise(broken.cast("binary")).alias("token_ids"),
                        bpe.token_count(F.col("token_ids")).alias("n_tokens"))


STAGES = [
    ("quality rules", keep_good),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents; every stage starts from the files of the one before."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
