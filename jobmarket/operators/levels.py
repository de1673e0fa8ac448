"""Predict a seniority level for postings whose experience level is unknown.

A multinomial logistic regression (Spark ML) over hashed terms of the title, the cleaned
skills, the job type and the search keyword. The features are checkpointed once, so each
optimiser iteration is one distributed pass over them rather than over the whole warehouse
lineage; scoring is a narrow map. The level itself is never a feature. Postings whose ``posting_id`` is divisible by 10 are held
out of fitting and scored to report accuracy against always guessing the most common level.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir
from .warehouse import Warehouse, normalized_skills

KNOWN_LEVELS = ["entry", "mid", "senior", "lead"]


def posting_features(wh: Warehouse) -> DataFrame:
    """Per inserted posting: its level and a bag of feature terms."""
    fact = wh.fact.join(wh.dim_experience.select("experience_id", "level"), "experience_id")
    skills = wh.inserted.select("job_id", normalized_skills("skills").alias("skills"))
    title_terms = F.transform(F.filter(F.split(F.lower("title"), r"[^\p{L}\p{N}+#.]+"), lambda t: t != ""),
                              lambda t: F.concat(F.lit("t:"), t))
    skill_terms = F.transform("skills", lambda s: F.concat(F.lit("s:"), s))
    terms = F.concat(title_terms, skill_terms,
                     F.array(F.concat(F.lit("j:"), F.lower(F.coalesce("job_type", F.lit("")))),
                             F.concat(F.lit("k:"), F.lower(F.coalesce("keyword", F.lit(""))))))
    return (fact.join(skills, "job_id")
            .select("job_id", "posting_id", "level", terms.alias("terms")))


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="level", outputCol="label", stringOrderType="alphabetAsc"),
        HashingTF(inputCol="terms", outputCol="features", numFeatures=1 << 14),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, regParam=0.01,
                           family="multinomial"),
    ])


def fit_level_model(wh: Warehouse):
    """(model, labelled rows, holdout flag column) with the holdout excluded from fitting."""
    work_dir(wh.spark)  # checkpoint() needs the shared checkpoint folder
    rows = posting_features(wh).checkpoint()
    labelled = rows.filter(F.col("level").isin(*KNOWN_LEVELS))
    holdout = (F.col("posting_id") % 10) == 0
    model = _pipeline().fit(labelled.filter(~holdout))
    return model, rows, labelled, holdout


def _to_level(model, scored: DataFrame) -> DataFrame:
    labels = model.stages[0].labels
    return IndexToString(inputCol="prediction", outputCol="predicted_level", labels=labels).transform(scored)


def predict_missing_level(wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    """(predictions for postings with level 'unknown', holdout report)."""
    model, rows, labelled, holdout = fit_level_model(wh)
    unknown = rows.filter(F.col("level") == "unknown")
    predictions = _to_level(model, model.transform(unknown)).select("job_id", "predicted_level")
    train = labelled.filter(~holdout)
    majority = (train.groupBy("level").agg(F.count(F.lit(1)).alias("n"))
                .orderBy(F.desc("n"), "level").limit(1).select("level").scalar())
    test = _to_level(model, model.transform(labelled.filter(holdout))).withColumn("majority", majority)
    report = (test
              .agg(F.count(F.lit(1)).alias("holdout_rows"),
                   F.avg((F.col("predicted_level") == F.col("level")).cast("double")).alias("accuracy"),
                   F.avg((F.col("majority") == F.col("level")).cast("double")).alias("majority_baseline")))
    return predictions, report
