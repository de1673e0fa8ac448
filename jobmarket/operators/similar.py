"""Postings that resemble one another, and sets of skills that are asked for together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import WS
from ..session import stored
from .analytics import skill_key

BANDS, ROWS = 32, 4  # two postings that share 0.7 of their terms meet in at least one band in 999 of 1000 cases
BEFORE = 3  # earlier postings of a bucket that each one is compared with, besides the first
LARGE_BUCKET = 10_000


def posting_skills(wh) -> DataFrame:
    """``posting_id, skills``: the distinct skills of each posting, spellings made one."""
    named = wh.bridge.join(wh.dim_skill.select("skill_id", skill_key("skill_name").alias("skill")), "skill_id").filter("skill != ''")
    return named.groupBy("posting_id").agg(F.array_sort(F.collect_set("skill")).alias("skills"))


def posting_terms(wh) -> DataFrame:
    """``job_id, batch_no, terms``: hashes of each posting's title words and skills, sorted."""
    words = F.filter(F.split(F.lower("title"), f"{WS}+"), lambda word: word != "")
    terms = F.concat(F.transform(words, lambda word: F.xxhash64(F.lit("word"), word)),
                     F.transform(F.coalesce("skills", F.array().cast("array<string>")), lambda skill: F.xxhash64(F.lit("skill"), skill)))
    return (wh.fact.select("posting_id", "job_id", "batch_no", "title").join(posting_skills(wh), "posting_id", "left")
            .select("job_id", "batch_no", F.array_sort(F.array_distinct(terms)).alias("terms")))


def shared_part(a: Column, b: Column) -> Column:
    """Terms in both over terms in either."""
    both = F.size(F.array_intersect(a, b))
    return both / (F.size(a) + F.size(b) - both)


def near_reposts(wh, min_similarity: float = 0.7, min_terms: int = 5) -> DataFrame:
    """Postings that repeat an earlier one in other words, with that one and how much they share.

    Postings with equal terms are taken together at once: all but the first repeat it. The others are put
    into buckets by parts of their MinHash signature. In a bucket each is compared exactly with the first
    and with a few just before it, so the work grows with the number of postings, not of pairs. Buckets
    of more than ``LARGE_BUCKET`` are split by further hashes.
    """
    first = F.struct("batch_no", "job_id")
    postings = stored(posting_terms(wh).filter(F.size("terms") >= min_terms), "posting-terms")
    sets = postings.groupBy("terms").agg(F.min(first).alias("first"))
    equal = (postings.join(sets, "terms").filter(F.col("job_id") != F.col("first.job_id"))
             .select("job_id", F.col("first.job_id").alias("original_id"), F.lit(1.0).alias("similarity")))

    smallest = lambda number: F.array_min(F.transform("terms", lambda term: F.xxhash64(term, F.lit(number))))
    keys = [F.struct(F.lit(band).alias("band"), F.xxhash64(*[smallest(band * ROWS + row) for row in range(ROWS)]).alias("key"),
                     F.xxhash64(*[smallest(-1 - band * 2 - row) for row in range(2)]).alias("more")) for band in range(BANDS)]
    dealt = stored(sets.select("first", "terms", F.inline(F.array(*keys))), "posting-buckets")
    large = dealt.groupBy("band", "key").count().filter(F.col("count") > LARGE_BUCKET).drop("count").withColumn("large", F.lit(True))
    dealt = dealt.join(large, ["band", "key"], "left").withColumn("more", F.when(F.col("large"), F.col("more")).otherwise(0))
    bucket = Window.partitionBy("band", "key", "more").orderBy("first")
    own = F.struct("first", "terms")
    earlier = F.array(F.first(own).over(bucket), *[F.lag(own, back).over(bucket) for back in range(1, BEFORE + 1)])
    compared = (dealt.select("first", "terms", earlier.alias("earlier")).select("first", "terms", F.explode(F.array_distinct("earlier")).alias("other"))
                .filter(F.col("other.first") < F.col("first"))
                .select(F.col("first.job_id").alias("job_id"), F.col("other.first.job_id").alias("original_id"),
                        shared_part(F.col("terms"), F.col("other.terms")).alias("similarity"))
                .filter(F.col("similarity") >= min_similarity))
    best = compared.groupBy("job_id").agg(F.max(F.struct("similarity", "original_id")).alias("best"))
    return equal.unionByName(best.select("job_id", "best.original_id", "best.similarity"))


def skill_bundles(wh, min_postings: int | None = None, min_size: int = 3) -> DataFrame:
    """Sets of at least ``min_size`` skills that ``min_postings`` postings or more ask for.

    A set is left out if one more skill can be added without losing a posting. By default
    ``min_postings`` is a hundredth of all postings, and 5 at least.
    """
    asked = stored(posting_skills(wh), "posting-skills")
    total = wh.fact.count()
    least = min_postings or max(5, -(-total // 100))
    count = asked.count()
    if not count:
        return asked.select("skills", F.size("skills").alias("size"), F.lit(0).cast("long").alias("postings"))
    found = FPGrowth(itemsCol="skills", minSupport=(least - 0.5) / count).fit(asked).freqItemsets
    found = stored(found.filter(F.size("items") >= min_size).select(F.array_sort("items").alias("skills"), F.col("freq").alias("postings")), "skill-sets")
    smaller = found.select("postings", F.explode(F.transform("skills", lambda skill: F.array_remove("skills", skill))).alias("skills"))
    fuller = smaller.groupBy("skills").agg(F.max("postings").alias("in_fuller"))
    return (found.join(fuller, "skills", "left").filter("in_fuller is null or in_fuller < postings")
            .select("skills", F.size("skills").alias("size"), "postings"))
