"""Helpers that the corpus operators share."""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmarket.session import run_folder

# A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def text_of(column: str) -> Column:
    """The text as it counts everywhere here: null is empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-cases A-Z and nothing else."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def document_key(id_col: str, text_col: str) -> list[Column]:
    """Two 64-bit columns that tell documents apart by id and text, for joins back to them.

    Ids alone may repeat or be null. Rows that agree in both are the same document.
    """
    text = text_of(text_col)
    return [F.xxhash64(F.col(id_col), text).alias("key_a"), F.xxhash64(text, F.col(id_col)).alias("key_b")]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a new folder under ``spark.checkpoint.dir`` and reads it back.

    Later steps then start from files that every executor can read: nothing is computed twice,
    and a lost executor costs a task, not the lineage. The folder stays for the session's owner
    to clear, because the returned frame still reads it.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def running_total(rows: DataFrame, group: str, order: list[str], value: Column, name: str,
                  rows_per_bucket: int = 5_000) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the rows that come before in the same group.

    A group may hold most of the table, so no task sees a whole one. Its rows are dealt into
    hashed buckets of about ``rows_per_bucket``; a bucket starts where the ones before it end,
    and rows are summed within their bucket. The order is fixed by the columns in ``order``
    alone, so reruns agree. ``group`` must not be null.
    """
    buckets = max(1, math.ceil(rows.count() / rows_per_bucket))
    dealt = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets))).withColumn("_value", value)
    before = (Window.partitionBy(group).orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = (dealt.groupBy(group, "_bucket").agg(F.sum("_value").alias("_total"))
              .select(group, "_bucket", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start")))
    within = (Window.partitionBy(group, "_bucket").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (dealt.withColumn("_within", F.coalesce(F.sum("_value").over(within), F.lit(0)))
            .join(starts, [group, "_bucket"])
            .withColumn(name, F.col("_start") + F.col("_within"))
            .drop("_bucket", "_value", "_start", "_within"))
