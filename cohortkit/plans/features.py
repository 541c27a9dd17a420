"""Point-in-time features, computed only from data strictly before each row's ``reference_date``."""

from collections.abc import Sequence
from datetime import UTC, datetime
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.temporal import epoch_seconds, utc_midnight, elapsed_days
from cohortkit.operators.activity import MEASURES, EventLog
from cohortkit.operators.drift import DECIMALS, population_stability_index
from cohortkit.operators.evaluation import roc_auc
from cohortkit.operators.statistics import unpivot_numeric, describe
from cohortkit.operators.tabulation import complete
from cohortkit.plans import populations
from cohortkit.plans.holders import UNKNOWN
from cohortkit.plans.populations import POPULATIONS, ROW_KEY, TRAINING
from cohortkit.runtime import materialize
from cohortkit.settings import DEFAULTS, Settings
from cohortkit.sources.layer import Layer
from cohortkit.sources.schemas import TRANSACTIONS

LOOKBACK_FEATURES = (
    "tx_count",
    "total_amount",
    "active_days",
    "avg_amount",
    "recency_days",
)
NUMERIC_FEATURES = (*LOOKBACK_FEATURES, "age", "tenure_days")
# Names and national IDs are excluded as PII. Account status is excluded to avoid leakage, since it
# may have changed after the reference date.
CATEGORICAL_FEATURES = ("city", "acquisition_channel")

EARLIEST_BIRTH_DATE = "1900-01-01"
YEAR_DAYS = 365.25

RANGE_RULES = {
    "age_missing": "age IS NULL",
    "age_under_18": "age < 18",
    "age_over_100": "age > 100",
    "tenure_negative": "tenure_days < 0",
}


def transaction_log(silver: Layer, settings: Settings = DEFAULTS) -> EventLog:
    """Build an event log of transactions, keyed by customer."""
    return EventLog(
        silver[TRANSACTIONS],
        entity="customer_id",
        time="occurred_at",
        identifier="transaction_id",
        amount="amount",
        hot=lambda: silver.hot_keys(TRANSACTIONS),
        calendar_days=settings.calendar_days,
        in_slices=lambda: silver.in_slices(TRANSACTIONS),
    )


def latest_transaction_time(silver: Layer) -> Column:
    """Return a scalar subquery for the latest transaction timestamp (null if there is none)."""
    return silver.allowing_copies(TRANSACTIONS).select(F.max("occurred_at")).scalar()


def activity_metrics() -> dict[str, Column]:
    """Derive count, total amount and active days from event log measures, defaulting to 0."""
    return {
        "tx_count": F.expr("nvl(events, 0)"),
        "total_amount": F.expr("nvl(double(volume), 0)"),
        "active_days": F.expr("nvl(occasions, 0)"),
    }


def lookback_columns(
    reference_date: Column | str, settings: Settings
) -> dict[str, Column]:
    """Derive ``LOOKBACK_FEATURES`` from the measures. Recency defaults to ``lookback_days + 1``."""
    recency = elapsed_days("last_at", reference_date)
    return {
        **activity_metrics(),
        "avg_amount": F.expr("nvl(try_divide(double(volume), amounts), 0)"),
        "recency_days": F.coalesce(recency, F.lit(settings.lookback_days + 1)),
    }


def with_lookback_features(
    silver: Layer, df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the frequency, volume and recency of transactions before each row's reference date."""
    lookback = {"lookback": range(-settings.lookback_days, 0)}
    return (
        transaction_log(silver, settings)
        .activity(df, "reference_date", lookback)
        .withColumns(lookback_columns("reference_date", settings))
        .drop("period", *MEASURES)
    )


def profile_features(df: DataFrame) -> DataFrame:
    """Select a population's keys and label, plus age, tenure, city and acquisition channel."""
    age_days = elapsed_days(utc_midnight("birth_date"), "reference_date")
    is_valid_birth_date = (
        f"birth_date >= DATE '{EARLIEST_BIRTH_DATE}' AND days_lived >= 0"
    )
    return df.withColumn("days_lived", age_days).select(
        *ROW_KEY,
        *(column for column in ("population", "target") if column in df.columns),
        F.expr(f"if({is_valid_birth_date}, days_lived / {YEAR_DAYS}D, NULL) AS age"),
        elapsed_days("registered_at", "reference_date").alias("tenure_days"),
        "city",
        F.coalesce("acquisition_channel", F.lit(UNKNOWN)).alias("acquisition_channel"),
    )


def all_features(
    silver: Layer, df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the profile and lookback features for a population."""
    return with_lookback_features(silver, profile_features(df), settings)


def feature_table(
    silver: Layer, df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute all features for a population, materialized because every model step reuses them."""
    return materialize(all_features(silver, df, settings))


def month_starts(year: int, month: int, count: int) -> list[datetime]:
    """Return the UTC start times of ``count`` consecutive months."""
    months = (divmod(12 * year + month - 1 + offset, 12) for offset in range(count))
    return [
        datetime(year, month_index + 1, 1, tzinfo=UTC) for year, month_index in months
    ]


def backfill(
    silver: Layer, snapshots: Sequence[datetime], settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the candidates and their lookback features per snapshot in one transaction scan."""
    event_log = transaction_log(silver, settings)
    window_ends = list(map(epoch_seconds, snapshots))
    activity_df = event_log.activity_before(
        window_ends, "reference_date", settings.lookback_days
    )
    return (
        populations.candidates(silver, snapshots)
        .join(activity_df, list(ROW_KEY), "left")
        .withColumns(lookback_columns("reference_date", settings))
        .select(*ROW_KEY, *LOOKBACK_FEATURES)
    )


def range_violations(features_df: DataFrame) -> DataFrame:
    """Count missing or out-of-range ages and negative tenures per population. Rows are not fixed."""
    return populations.count_violations(features_df, RANGE_RULES)


def distributions(features_df: DataFrame) -> DataFrame:
    """Compute summary statistics per numeric feature for the training and candidate populations."""
    keys = ["population", "feature"]
    values_df = unpivot_numeric(
        features_df, ["population"], NUMERIC_FEATURES, "feature"
    )
    return complete(
        describe(values_df, "value", groups=keys),
        keys,
        product(POPULATIONS, NUMERIC_FEATURES),
        zeros=["value_count", "missing_count"],
    )


def drift(features_df: DataFrame) -> DataFrame:
    """Compute each feature's population stability index between training rows and candidates."""
    is_training = f"population = '{TRAINING}'"
    return population_stability_index(
        features_df, is_training, NUMERIC_FEATURES, CATEGORICAL_FEATURES
    )


def single_feature_auc(training_df: DataFrame) -> DataFrame:
    """Compute the univariate ROC AUC of each numeric feature against the activation label."""
    values_df = unpivot_numeric(training_df, ["target"], NUMERIC_FEATURES, "feature")
    values_df = values_df.withColumn("value", F.round("value", DECIMALS))
    auc_df = roc_auc(values_df, "value", "target", ["feature"])
    return complete(
        auc_df, ["feature"], zip(NUMERIC_FEATURES), zeros=["positives", "negatives"]
    )
