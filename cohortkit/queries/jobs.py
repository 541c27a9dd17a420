"""Run the batch jobs end to end on a delivery, writing their outputs to a scratch folder."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.jobs.cleaning import run_cleaning, write_silver
from cohortkit.jobs.evaluation import run_model_evaluation
from cohortkit.jobs.later_delivery import run_delivery_merge
from cohortkit.jobs.lookup import read_top_customers
from cohortkit.jobs.pilot import run_pilot_evaluation
from cohortkit.jobs.profiling import run_profiling
from cohortkit.jobs.promotion import run_training
from cohortkit.jobs.refresh import run_refresh
from cohortkit.jobs.targeting import run_targeting
from cohortkit.jobs.wave import run_wave_planning
from cohortkit.plans.modeling import (
    filter_candidate_rows,
    fit_model,
    filter_training_rows,
)
from cohortkit.queries.delivery import model_features
from cohortkit.settings import DEFAULTS, Settings
from cohortkit.sources.bronze import read_bronze
from cohortkit.sources.files import child, create_scratch_folder
from cohortkit.sources.gold import read_ranking
from cohortkit.sources.models import ModelArtifact
from cohortkit.sources.schemas import (
    CARDS,
    CUSTOMERS,
    MERCHANTS,
    TABLE_COLUMNS,
    TRANSACTIONS,
)
from cohortkit.sources.silver import read_whole_table

# Sample request limits: missing, non-numeric, and below, within and above the allowed range.
LIMIT_REQUESTS = (None, "abc", "0", "5", "5000")

_MODEL_TABLES = (CUSTOMERS, CARDS, TRANSACTIONS)
_MERGE_TABLES = (*_MODEL_TABLES, MERCHANTS)


def _prepare_silver_root(
    spark: SparkSession, folder: str, tables: tuple[str, ...]
) -> str:
    silver_root = create_scratch_folder(spark, "silver")
    write_silver(spark, read_bronze(spark, folder), silver_root, tables)
    return silver_root


def _prepare_gold_root(spark: SparkSession, folder: str, settings: Settings) -> str:
    silver_root = _prepare_silver_root(spark, folder, _MODEL_TABLES)
    gold_root = create_scratch_folder(spark, "gold")
    run_targeting(spark, silver_root, gold_root, child(gold_root, "model"), settings)
    return gold_root


def bronze_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the delivery and return one summary row per table."""
    return run_profiling(spark, folder, create_scratch_folder(spark, "reports"))


def bronze_to_silver_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the five Silver tables and reconcile their row counts against Bronze."""
    return run_cleaning(spark, folder, create_scratch_folder(spark, "silver"))


def pilot_evaluation_job(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate the pilot from stored Silver tables and return each group's change in activity."""
    silver_root = _prepare_silver_root(spark, folder, tuple(TABLE_COLUMNS))
    return run_pilot_evaluation(
        spark, silver_root, create_scratch_folder(spark, "reports"), settings
    )


def model_evaluation_job(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the model with the baseline on a holdout set built from stored Silver tables."""
    silver_root = _prepare_silver_root(spark, folder, _MODEL_TABLES)
    return run_model_evaluation(
        spark, silver_root, create_scratch_folder(spark, "reports"), settings
    )


def targeting_job(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train and score from stored Silver tables, then publish the ranking and read it back."""
    return read_ranking(spark, _prepare_gold_root(spark, folder, settings))


def top_priorities(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the ranking and query its CSV export with each limit in ``LIMIT_REQUESTS``."""
    gold_root = _prepare_gold_root(spark, folder, settings)
    result_dfs = (
        read_top_customers(spark, gold_root, limit).withColumn(
            "request", F.lit(limit or "none")
        )
        for limit in LIMIT_REQUESTS
    )
    return reduce(DataFrame.union, result_dfs).select(
        "request", "priority_rank", "customer_id", "priority_score", "priority_decile"
    )


def saved_model_scoring(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score the candidates with the model before and after a save/load round trip."""
    features_df = model_features(spark, folder, settings)
    model_root = create_scratch_folder(spark, "model")
    fitted_model = fit_model(filter_training_rows(features_df))
    ModelArtifact(fitted_model, settings).save(spark, model_root)
    scored_df = fitted_model.score(filter_candidate_rows(features_df), "fresh_score")
    scored_df = ModelArtifact.load(spark, model_root).model.score(
        scored_df, "loaded_score"
    )
    return scored_df.select("customer_id", "fresh_score", "loaded_score")


def bronze_to_gold_job(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Refresh Silver, the ranking and the model in one run, and return the output counts."""
    return run_refresh(spark, folder, create_scratch_folder(spark, "refresh"), settings)


def changed_delivery_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write Silver, merge in the wave's cards and transactions, and return all transactions."""
    silver_root = _prepare_silver_root(spark, folder, _MERGE_TABLES)
    run_delivery_merge(spark, folder, silver_root)
    return read_whole_table(spark, silver_root, TRANSACTIONS)


def current_wave_job(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank, publish and allocate the candidates as of the latest date that the feed covers."""
    silver_root = _prepare_silver_root(spark, folder, _MODEL_TABLES)
    return run_wave_planning(
        spark, silver_root, create_scratch_folder(spark, "wave"), settings=settings
    )


def model_promotion_job(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Register a model, retrain with the wave's labels, and promote the challenger if better."""
    silver_root = _prepare_silver_root(spark, folder, _MERGE_TABLES)
    registry_root = create_scratch_folder(spark, "registry")
    run_training(spark, silver_root, registry_root, settings)
    run_delivery_merge(spark, folder, silver_root)
    return run_training(
        spark, silver_root, registry_root, settings, always_compare=True
    )
