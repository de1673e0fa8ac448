"""Company names that mean the same employer, misspellings included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .analytics import company_key

SHORTEST = 8  # letters in a name that may be misspelt; shorter names differ by one letter too easily
NO_EMPLOYER = ["unknown", "confidential"]


def one_slip_apart(a: str, b: str) -> F.Column:
    """Whether one letter was dropped, added or doubled, or two neighbours were swapped."""
    letters = lambda name: F.array_sort(F.split(name, ""))
    swapped = (F.levenshtein(F.col(a), F.col(b)) == 2) & (F.length(a) == F.length(b)) & (letters(a) == letters(b))
    return ((F.levenshtein(F.col(a), F.col(b)) == 1) & (F.length(a) != F.length(b))) | swapped


def company_matches(wh) -> DataFrame:
    """Every company name with its ``employer``, the name that most postings use, and the employer's postings.

    Names equal up to case, spacing and a trailing dash belong together. Two others can only be one slip apart
    if both give the same text when one letter is left out, so only such names are compared. A name
    follows the most used one beside it, and on from there. Names without an employer stay alone.
    """
    counts = wh.fact.groupBy("company_id").agg(F.count("*").alias("postings"))
    names = stored(wh.dim_company.select("company_id", "company_name", company_key(F.col("company_name")).alias("key"))
                   .join(counts, "company_id", "left").select("company_name", "key", F.coalesce("postings", F.lit(0)).alias("postings")), "company-names")
    keys = stored(names.groupBy("key").agg(F.sum("postings").alias("used"), F.max_by("company_name", F.struct("postings", "company_name")).alias("name")), "company-keys")

    places = F.sequence(F.lit(1), F.length("key"))
    shorter = F.transform(places, lambda i: F.concat(F.substring("key", F.lit(1), i - 1), F.substring("key", i + 1, F.length("key"))))
    near = (keys.filter((F.length(F.regexp_replace("key", r"[^\p{L}]", "")) >= SHORTEST) & ~F.col("key").isin(NO_EMPLOYER))
            .select("key", "used", F.explode(F.array_distinct(F.concat(F.array("key"), shorter))).alias("part")))
    # Of the names that share a part the most used one stands for all, so a common part makes no pairs.
    top = near.groupBy("part").agg(F.max(F.struct("used", "key")).alias("top"))
    links = (near.join(top, "part").select("key", F.col("top.key").alias("to"), F.col("top.used").alias("to_used"), "used")
             .filter((F.struct("to_used", "to") > F.struct("used", "key")) & one_slip_apart("key", "to"))
             .groupBy("key").agg(F.max_by("to", F.struct("to_used", "to")).alias("to")))
    leaders = stored(keys.join(links, "key", "left").select("key", F.coalesce("to", "key").alias("leader")), "company-leaders")
    while True:  # a leader always has more postings than those behind it, so the ways end; each round halves them
        onwards = leaders.select(F.col("key").alias("leader"), F.col("leader").alias("next"))
        further = stored(leaders.join(onwards, "leader").select("key", F.col("next").alias("leader"), (F.col("next") != F.col("leader")).alias("moved")), "company-leaders")
        leaders = further.drop("moved")
        if further.filter("moved").isEmpty():
            break
    groups = leaders.join(keys.select("key", "used"), "key").groupBy("leader").agg(F.sum("used").cast("long").alias("postings"))
    employer = groups.join(keys.select(F.col("key").alias("leader"), F.col("name").alias("employer")), "leader")
    return names.select("company_name", "key").join(leaders, "key").join(employer, "leader").select("company_name", "employer", "postings")
