"""Skill categories, learned from which skills are asked for together.

Two skills are linked by how much more often postings name both than chance would (positive pointwise
mutual information). A few skills per category are known. Their labels spread over the links until
every skill has taken on the mix of its neighbours; the strongest category wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored
from .analytics import skill_key

# Where spreading starts: well-known skills of each field of work.
KNOWN_SKILLS = {
    "analytics": ["excel", "power bi", "tableau", "data analysis", "reporting"],
    "backend": ["java", "django", "node.js", "spring boot", "rest apis"],
    "data engineering": ["hadoop", "kafka", "airflow", "etl", "data warehousing"],
    "embedded": ["c", "rtos", "embedded systems", "qt"],
    "frontend": ["javascript", "react", "css", "html", "angular"],
    "general": ["communication", "teamwork", "english", "problem solving"],
    "infrastructure": ["docker", "kubernetes", "terraform", "ansible", "linux"],
    "machine learning": ["pytorch", "tensorflow", "deep learning", "nlp", "scikit-learn"],
    "testing": ["selenium", "test automation", "manual testing", "api testing"],
}


def skill_graph(wh, min_postings: int = 2) -> DataFrame:
    """``a, b, weight`` in both directions for skills that postings name together more often than chance.

    Pairs are made within a posting only. Skills named in fewer than ``min_postings`` are left out.
    """
    named = wh.bridge.join(wh.dim_skill.select("skill_id", skill_key("skill_name").alias("skill")), "skill_id").filter("skill != ''")
    asked = stored(named.select("posting_id", "skill").distinct(), "posting-skills")
    postings = asked.select(F.count_distinct("posting_id")).scalar()
    often = asked.groupBy("skill").agg(F.count("*").alias("n")).filter(F.col("n") >= min_postings)
    asked = asked.join(often, "skill")
    side = lambda name: asked.select("posting_id", F.col("skill").alias(name), F.col("n").alias(f"n_{name}"))
    pairs = (side("a").join(side("b"), "posting_id").filter("a != b").groupBy("a", "b", "n_a", "n_b").agg(F.count("*").alias("both")))
    weight = F.log(F.col("both") * postings / (F.col("n_a") * F.col("n_b"))) * F.col("both") / (F.col("both") + 1)
    return pairs.select("a", "b", weight.alias("weight")).filter("weight > 0")


def categorize_skills(wh, known: dict[str, list[str]] | None = None, rounds: int = 8, kept: float = 0.2) -> DataFrame:
    """The skill dimension with its ``category`` filled, and ``share``, the winner's part of all scores.

    In each round a skill takes the weighted mean of its neighbours' scores; a known skill keeps a part
    ``kept`` of its own. Spellings of a skill share a category. It stays null where no link leads to a known skill.
    """
    known = known or KNOWN_SKILLS
    spark, names = wh.spark, sorted(known)
    graph = skill_graph(wh)
    degree = graph.groupBy("a").agg(F.sum("weight").alias("degree"))
    links = stored(graph.join(degree, "a").join(degree.select(F.col("a").alias("b"), F.col("degree").alias("degree_b")), "b")
                   .select("a", "b", (F.col("weight") / F.sqrt(F.col("degree") * F.col("degree_b"))).alias("weight")), "skill-links")
    seeds = spark.createDataFrame([(skill, *[float(name == own) / len(skills) for name in names]) for own, skills in known.items() for skill in skills],
                                  ", ".join(["skill string", *[f"c{i} double" for i in range(len(names))]]))
    scores, columns = seeds, [f"c{i}" for i in range(len(names))]
    for _ in range(rounds):
        spread = (links.join(scores.withColumnRenamed("skill", "b"), "b").groupBy(F.col("a").alias("skill"))
                  .agg(*[((1 - kept) * F.sum(F.col("weight") * F.col(c))).alias(c) for c in columns]))
        given = seeds.select("skill", *[(kept * F.col(c)).alias(c) for c in columns])
        scores = stored(spread.unionByName(given).groupBy("skill").agg(*[F.sum(c).alias(c) for c in columns]), "skill-scores")
    best = F.array_max(F.array(*[F.struct(F.col(c).alias("score"), F.lit(name).alias("category")) for c, name in zip(columns, names)]))
    total = sum((F.col(c) for c in columns), F.lit(0.0))
    found = scores.filter(total > 0).select("skill", best["category"].alias("category"), (best["score"] / total).alias("share"))
    return (wh.dim_skill.select("skill_id", "skill_name", skill_key("skill_name").alias("skill"))
            .join(found, "skill", "left").select("skill_id", "skill_name", "category", "share"))
