"""Jobs over the staging log: merges, the warehouse load and the market reports.

Each function takes ``(spark, data_dir)``, reads ``staged_postings`` from the folder and
returns one lazy DataFrame with the documented columns. Reports pass further options, such as
a date range or ``k``, on to their function in ``operators.analytics``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import analytics as A
from ..operators import merge as M
from ..operators import skills as S
from ..operators.history import posting_history as _posting_history
from ..operators.warehouse import Warehouse, check_constraints as _check_constraints
from ..session import path_exists, run_folder
from ..sources.sinks import write_warehouse_batches
from .inputs import staged_postings


def warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """The warehouse that loading every batch of the staging log builds."""
    return Warehouse(staged_postings(spark, data_dir))


def upsert_staging(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes each batch of the log as its own partition and returns the state that they merge into.

    With the same ``out_dir`` only batches that are not there yet are written.
    """
    log, path = staged_postings(spark, data_dir), out_dir or run_folder(spark, "staging")
    new = log
    if path_exists(spark, path):
        new = log.join(spark.read.schema(log.schema).parquet(path).select("batch_no").distinct(), "batch_no", "left_anti")
    new.withColumn("batch", F.col("batch_no")).write.mode("append").partitionBy("batch").parquet(path)
    return M.upsert_staging(spark.read.schema(log.schema).parquet(path))


def merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.merge_counts(staged_postings(spark, data_dir))


def staging_as_of_batch(spark: SparkSession, data_dir: str, n: int | None = None) -> DataFrame:
    """State after batch ``n``; by default after the latest one."""
    log = staged_postings(spark, data_dir)
    if n is None:
        n = log.agg(F.max("batch_no")).first()[0] or 0
    return (M.staging_as_of_batch(log, n)
            .select("keyword_slug", "job_id", "title", "company", "location_city", "skills",
                    "experience_label", "days_ago", "scraped_at", "last_batch_no"))


def posting_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes every version of each posting to the history table in ``out_dir`` and returns it."""
    history, path = _posting_history(staged_postings(spark, data_dir)), out_dir or f"{run_folder(spark, 'history')}/versions"
    history.write.mode("errorifexists").parquet(path)
    return spark.read.schema(history.schema).parquet(path)


def load_warehouse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes every batch into the warehouse in ``out_dir`` and reports what each inserted."""
    loaded = warehouse(spark, data_dir).prepared()
    write_warehouse_batches(loaded, out_dir or run_folder(spark, "warehouse"))
    return loaded.load_report()


def rollback_run(spark: SparkSession, data_dir: str, n: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Writes the fact and bridge tables without the postings that run ``n`` (by default the latest)
    inserted, and lists these. Dimensions stay as they are."""
    log = staged_postings(spark, data_dir)
    if n is None:
        n = log.agg(F.max("batch_no")).first()[0] or 0
    loaded, path = Warehouse(log).prepared(), out_dir or run_folder(spark, "rollback")
    for name, rows in loaded.without_run(n).items():
        rows.write.mode("errorifexists").parquet(f"{path}/{name}")
    return loaded.inserted_by(n)


def fact_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).fact_insert_new()


def fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).tables()["fact_job_postings"]


def dim_company(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).tables()["dim_company"].drop("created_at")


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).tables()["dim_location"]


def dim_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).tables()["dim_experience"]


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).tables()["dim_date"]


def dim_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).tables()["dim_skill"]


def bridge_job_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).tables()["bridge_job_skill"]


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).prepared().surrogate_keys()


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return _check_constraints(warehouse(spark, data_dir).prepared().tables())


def top_skills(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return A.top_skills(warehouse(spark, data_dir).for_report("skills"), **options)


def jobs_by_city(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return A.jobs_by_city(warehouse(spark, data_dir), **options)


def jobs_by_experience(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return A.jobs_by_experience(warehouse(spark, data_dir), **options)


def top_companies(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return A.top_companies(warehouse(spark, data_dir), **options)


def daily_trend(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return A.daily_trend(warehouse(spark, data_dir), **options)


def market_kpis(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return A.market_kpis(warehouse(spark, data_dir).for_report("company", "location_city", "location_raw", "scraped_at", "skills"), **options)


def level_share(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return A.level_share(warehouse(spark, data_dir).for_report("experience_label"), **options)


def city_level_matrix(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return A.city_level_matrix(warehouse(spark, data_dir), **options)


def skills_by_keyword(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return A.skills_by_keyword(warehouse(spark, data_dir), **options)


def skills_by_level(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return A.skills_by_level(warehouse(spark, data_dir), **options)


def company_skill_profile(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return A.company_skill_profile(warehouse(spark, data_dir), **options)


def daily_trend_by_keyword(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return A.daily_trend_by_keyword(warehouse(spark, data_dir), **options)


def skill_daily_trend(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return A.skill_daily_trend(warehouse(spark, data_dir), **options)


def rising_skills(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return A.rising_skills(warehouse(spark, data_dir), **options)


def posting_age_histogram(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return A.posting_age_histogram(warehouse(spark, data_dir), **options)


def posting_date_trend(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return A.posting_date_trend(warehouse(spark, data_dir), **options)


def skill_cooccurrence(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return A.skill_cooccurrence(warehouse(spark, data_dir).for_report("skills"), **options)


def company_aliases(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return A.company_aliases(warehouse(spark, data_dir), **options)


def skill_aliases(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return A.skill_aliases(warehouse(spark, data_dir), **options)


def skill_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.skill_lifetime(warehouse(spark, data_dir))


def noise_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.noise_skills(warehouse(spark, data_dir))


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per slug: log rows, blank ids, state rows, postings it inserted, and state rows
    whose posting another slug inserted first (state_rows = inserted + elsewhere)."""
    log = staged_postings(spark, data_dir)
    wh = Warehouse(log)
    per_log = log.groupBy("keyword_slug").agg(
        F.count(F.lit(1)).alias("log_rows"),
        F.count_if(F.coalesce(F.col("job_id"), F.lit("")) == "").alias("blank_ids"))
    state = M.upsert_staging(log).select("keyword_slug", "job_id")
    owner = wh.inserted.select("job_id", F.col("keyword_slug").alias("owner"))
    per_state = (state.join(owner, "job_id", "left").groupBy("keyword_slug")
                 .agg(F.count(F.lit(1)).alias("state_rows"),
                      F.count_if(F.col("owner") == F.col("keyword_slug")).alias("inserted"),
                      F.count_if(F.col("owner") != F.col("keyword_slug")).alias("elsewhere")))
    return (per_log.join(per_state, "keyword_slug", "left")
            .select("keyword_slug", F.col("log_rows").cast("long"), F.col("blank_ids").cast("long"),
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("state_rows", "inserted", "elsewhere")]))


def approx_market_kpis(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    from ..operators.approx import approx_market_kpis as run
    return run(warehouse(spark, data_dir), **options)


def approx_top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators.approx import approx_top_skills as run
    return run(warehouse(spark, data_dir))


def repost_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators.clusters import repost_clusters as run
    return run(M.upsert_staging(staged_postings(spark, data_dir)))


def predict_missing_level(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators.levels import predict_missing_level as run
    predictions, _ = run(warehouse(spark, data_dir))
    return predictions


def level_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout accuracy of the level model and the most-common-level baseline."""
    from ..operators.levels import predict_missing_level as run
    _, report = run(warehouse(spark, data_dir))
    return report


def sink_envelopes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one staging envelope per keyword slug and return the per-slug summary."""
    from ..sources.sinks import envelope_summary, write_envelopes
    log = staged_postings(spark, data_dir)
    last = log.agg(F.max("cleaned_at")).first()[0]
    write_envelopes(log, out_dir or f"{run_folder(spark, 'envelopes')}/files", last or "")
    return envelope_summary(log)


def sink_warehouse(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   load_id: str = "staging-load") -> DataFrame:
    """Create the warehouse tables and views if absent, write the load, report object sizes."""
    from ..sources.sinks import read_warehouse, register_views, write_warehouse
    path = out_dir or run_folder(spark, "warehouse")
    write_warehouse(warehouse(spark, data_dir).prepared(), path, load_id)
    objects = register_views(read_warehouse(spark, path))
    rows = [(name, "view" if name.startswith("vw_") else "table", df.count()) for name, df in objects.items()]
    return spark.createDataFrame(rows, "object string, kind string, row_count bigint")


def surrogate_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids shared by two natural keys of one entity (expected to be empty)."""
    return warehouse(spark, data_dir).prepared().key_collisions()


def categorize_skills(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """The skill dimension with the field of work that each skill belongs to."""
    from ..operators.categories import categorize_skills as run
    return run(warehouse(spark, data_dir).prepared(), **options)


def near_reposts(spark: SparkSession, data_dir: str, min_similarity: float = 0.7) -> DataFrame:
    from ..operators.similar import near_reposts as run
    return run(warehouse(spark, data_dir).prepared(), min_similarity)


def skill_bundles(spark: SparkSession, data_dir: str, min_postings: int | None = None) -> DataFrame:
    from ..operators.similar import skill_bundles as run
    return run(warehouse(spark, data_dir).prepared(), min_postings)


def company_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators.companies import company_matches as run
    return run(warehouse(spark, data_dir).prepared())


def trend_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    from ..operators.trends import trend_breaks as run
    log = staged_postings(spark, data_dir)
    return run(Warehouse(log).load_report(), log.select("batch_no").distinct())


def refresh_warehouse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the warehouse with every posting brought up to its staging row, and lists what changed."""
    from ..operators.refresh import refresh
    tables, report = refresh(warehouse(spark, data_dir).prepared())
    path = out_dir or run_folder(spark, "refreshed")
    for name, rows in tables.items():
        rows.write.mode("errorifexists").parquet(f"{path}/{name}")
    return report
