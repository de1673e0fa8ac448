"""Removal of repeated lines by overlapping windows of three consecutive lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.llm.common import WORD, document_key, stored, text_of

WINDOW = 3


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the lines that repeat an earlier run of three lines or more.

    Lines end at a line feed and are compared without spaces around them; lines without a word are
    passed over and stay. Of equal windows the first one by id and place stays, within and across
    documents, and the lines of all later ones go. A later one may overlap the first: of four equal
    lines in a row one is left, as both windows hold the other three. Returns ``doc_id, n_lines, n_removed, text``.
    A null text is empty. Rows that repeat id and text count as one document, so neither loses
    lines to the other. A null id comes first.
    """
    key = ["key_a", "key_b"]
    texts = docs.select(*document_key(id_col, text_col), F.col(id_col).alias("doc_id"), text_of(text_col).alias("text"))
    lines = F.filter(F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("at"), F.trim(line).alias("line"))),
                     lambda x: F.regexp_like(x["line"], F.lit(WORD)))
    hashed = F.transform(lines, lambda x: F.struct(x["at"].alias("at"), F.xxhash64(x["line"]).alias("a"), F.hash(x["line"]).alias("b")))
    windows = stored(
        texts.select("doc_id", *key, hashed.alias("lines")).filter(F.size("lines") >= WINDOW)
        .withColumn("i", F.explode(F.sequence(F.lit(0), F.size("lines") - WINDOW)))
        .withColumn("window", F.slice("lines", F.col("i") + 1, WINDOW))
        .select("doc_id", *key, F.xxhash64("window.a").alias("run_a"), F.hash("window.b").alias("run_b"), F.col("window.at").alias("at")),
        "line-windows")
    # Stored, so that the join below shuffles both sides itself and can split lines that stand in very many texts.
    first = stored(windows.groupBy("run_a", "run_b").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", *key, "at")).alias("first"))
                   .filter("n > 1"), "line-repeats")
    later = (windows.join(first, ["run_a", "run_b"])
             .filter(F.struct("doc_id", *key, "at") != F.col("first"))
             .groupBy(*key).agg(F.array_distinct(F.flatten(F.collect_list("at"))).alias("gone")))
    # The join carries the lines as an array, so that each kept one is reached at once however long the text is.
    parts = texts.select("doc_id", *key, F.split("text", "\n").alias("parts"))
    places = F.array_except(F.sequence(F.lit(0), F.array_size("parts") - 1), F.col("gone"))
    kept = F.when(F.col("gone").isNull(), F.col("parts")).otherwise(F.transform(places, lambda i: F.get("parts", i)))
    return parts.join(later, key, "left").select(
        "doc_id", F.array_size("parts").cast("long").alias("n_lines"),
        F.coalesce(F.array_size("gone"), F.lit(0)).cast("long").alias("n_removed"), F.array_join(kept, "\n").alias("text"))
