"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

Each step looks only at documents that the step before could not tell apart. Which lengths and
prefixes occur again is kept as a bit array of fixed size, so a scan can skip unique documents
without a join: only the others have their whole text hashed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.llm.common import lower_ascii, stored, text_of

PREFIX_CHARS = 256
FILTER_BITS = 1 << 22  # bits for repeated keys; about 8 for each group of copies keep it selective


def occurs_again(df: DataFrame, key: Column, bits: int = FILTER_BITS) -> Column:
    """True for every ``key`` that ``df`` holds more than once, and for few others.

    The repeated keys are hashed into ``bits`` bits, read as one value of ``bits / 8`` bytes.
    More keys than the bits can tell apart make the filter let more rows through, never fewer.
    """
    cells = (df.groupBy(key.alias("key")).count().filter("count > 1")
             .select(F.pmod("key", F.lit(bits)).alias("cell")))
    marked = (cells.groupBy(F.floor(F.col("cell") / 64).alias("id"))
              .agg(F.bit_or(F.expr("shiftleft(1L, cast(cell % 64 as int))")).alias("marks")))
    words = (df.sparkSession.range(bits // 64).join(marked, "id", "left")
             .agg(F.array_sort(F.collect_list(F.struct("id", F.coalesce("marks", F.lit(0)).alias("marks"))))
                  .getField("marks").alias("words")))
    cell = F.pmod(key, F.lit(bits))
    word = F.get(words.scalar(), F.floor(cell / 64).cast("int"))
    return F.getbit(word, (cell % 64).cast("int")) == 1


def may_repeat(docs: DataFrame, text_col: str) -> Column:
    """False only for documents whose length or prefix shows that no other text is equal."""
    text = text_of(text_col)
    length = F.octet_length(text).cast("long")
    prefix = F.xxhash64(length, lower_ascii(F.substring(text, 1, PREFIX_CHARS)))
    same_length = occurs_again(docs, length)
    same_prefix = occurs_again(docs.filter(same_length), prefix)
    return same_length & same_prefix


def text_digest(text_col: str) -> Column:
    """SHA-256 of the text with A-Z lower-cased; equal digests mean equal texts."""
    return F.sha2(lower_ascii(text_of(text_col)), 256)


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     carry: dict[str, Column] | None = None) -> DataFrame:
    """For each document the one of its equal texts that stays: the largest id.

    Returns ``doc_id, keep_id, group_size, kept`` and the columns in ``carry``, expressions
    over ``docs`` that are worked out during the same scan. A null text is empty. Rows that
    repeat id and text count as copies of which one stays; a null id stays only where the
    group has no other. An empty table gives an empty result.
    """
    carry = carry or {}
    narrow = stored(docs.select(
        F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("_row"),
        F.when(may_repeat(docs, text_col), text_digest(text_col)).alias("_digest"),
        *[expr.alias(name) for name, expr in carry.items()]), "exact-duplicates")
    # A row without a digest is the only one of its text and has a key of its own.
    narrow = narrow.withColumn("_group", F.coalesce("_digest", F.col("_row").cast("string")))
    # Stored, so that the join below shuffles both sides itself and can split a large group of copies.
    groups = stored(narrow.filter(F.col("_digest").isNotNull()).groupBy("_group")
                    .agg(F.count("*").alias("_size"), F.max(F.struct("doc_id", "_row")).alias("_keep")), "exact-groups")
    alone = F.col("_size").isNull()
    return (narrow.join(groups, "_group", "left")
            .select("doc_id",
                    F.when(alone, F.col("doc_id")).otherwise(F.col("_keep.doc_id")).alias("keep_id"),
                    F.coalesce("_size", F.lit(1)).cast("long").alias("group_size"),
                    F.coalesce(F.col("_keep._row") == F.col("_row"), F.lit(True)).alias("kept"),
                    *carry))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each text: of equal texts the one with the largest id.

    Documents that length and prefix show to be unique pass straight through; only the others
    are shuffled, and copies are reduced before the shuffle.
    """
    repeats = may_repeat(docs, text_col)
    best = (docs.filter(repeats).groupBy(text_digest(text_col).alias("_digest"))
            .agg(F.max_by(F.struct("*"), F.struct(F.col(id_col))).alias("_row")).select("_row.*"))
    return docs.filter(~repeats).unionByName(best)
