"""Readers for the input tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def raw_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "raw_postings")


def staged_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "staged_postings")


def topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "topic_messages")


def result_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "result_pages")


def envelope_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "envelope_files")
