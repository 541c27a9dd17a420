"""Training and scoring populations for the model. Each row has its own ``reference_date``."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.temporal import instant, elapsed_days
from cohortkit.operators.skew import salted_join
from cohortkit.operators.tabulation import complete, count_rule_matches
from cohortkit.plans.cleaning import PHYSICAL
from cohortkit.plans.holders import physical_cards, virtual_card_accounts
from cohortkit.settings import DEFAULTS, Settings
from cohortkit.sources.layer import Layer
from cohortkit.sources.schemas import CARDS

TRAINING, CANDIDATE = "training", "candidate"
POPULATIONS = (TRAINING, CANDIDATE)
ROW_KEY = ("customer_id", "reference_date")

# A customer is eligible once they have both an account and a virtual card; null dates are excluded.
_IS_ELIGIBLE = "registered_at <= reference_date AND first_virtual_at <= reference_date"

ELIGIBILITY_RULES = {
    "signup_after_anchor": "registered_at > reference_date",
    "virtual_issue_missing": "first_virtual_at IS NULL",
    "virtual_after_anchor": "first_virtual_at > reference_date",
    "virtual_at_anchor": "first_virtual_at = reference_date",
    "activation_before_issue": "activated_early",
    "activation_after_window": "activated_late",
}


def _labels(cards: DataFrame, settings: Settings) -> DataFrame:
    return (
        cards.withColumn("delay", elapsed_days("issued_at", "activated_at"))
        .groupBy("customer_id", F.col("issued_at").alias("reference_date"))
        .agg(
            F.expr(
                f"max(if(delay >= 0 AND delay <= {settings.label_days}, 1, 0)) AS target"
            ),
            F.expr("min(delay) < 0 AS activated_early"),
            F.expr(f"max(delay) > {settings.label_days} AS activated_late"),
        )
        .filter("customer_id IS NOT NULL")
    )


def conversion_labels(silver: Layer, settings: Settings = DEFAULTS) -> DataFrame:
    """Set ``target`` per customer and issue time: 1 if a physical card was activated in the label window."""
    return _labels(physical_cards(silver), settings).filter(
        "reference_date IS NOT NULL"
    )


def _training_population(silver: Layer, settings: Settings) -> DataFrame:
    labels = conversion_labels(silver, settings)
    accounts = virtual_card_accounts(silver)
    labelled = salted_join(labels, accounts, "customer_id", silver.hot_keys(CARDS))
    return labelled.withColumn("population", F.lit(TRAINING))


def _candidate_population(silver: Layer, snapshots: Sequence[datetime]) -> DataFrame:
    accounts = virtual_card_accounts(silver).filter("NOT has_physical")
    snapshot_dates = F.explode(F.array_distinct(F.array(*map(instant, snapshots))))
    return accounts.select(
        "*",
        snapshot_dates.alias("reference_date"),
        F.lit(CANDIDATE).alias("population"),
    )


def training_rows(silver: Layer, settings: Settings = DEFAULTS) -> DataFrame:
    """Return labelled card issuances for known customers with an account and virtual card at issue time."""
    return _training_population(silver, settings).filter(_IS_ELIGIBLE)


def candidates(silver: Layer, snapshots: Sequence[datetime]) -> DataFrame:
    """Return known customers with a virtual card as of each snapshot and no physical card at any time."""
    return _candidate_population(silver, snapshots).filter(_IS_ELIGIBLE)


def _unfiltered_populations(silver: Layer, settings: Settings) -> DataFrame:
    """Build both populations with a single join to the accounts.

    All cards other than physical cards with an issue date are aggregated into one row per customer,
    with a null date. For customers without a physical card, that row becomes the candidate row.
    """
    physical_issued_at = F.expr(f"if(card_type = '{PHYSICAL}', issued_at, NULL)")
    labels = _labels(
        silver[CARDS].withColumn("issued_at", physical_issued_at), settings
    )
    joined = salted_join(
        labels, virtual_card_accounts(silver), "customer_id", silver.hot_keys(CARDS)
    )
    is_training = F.isnotnull("reference_date")
    return joined.filter(is_training | ~F.col("has_physical")).withColumns(
        {
            "population": F.when(is_training, TRAINING).otherwise(CANDIDATE),
            "target": F.when(is_training, F.col("target")),
            "reference_date": F.coalesce("reference_date", instant(settings.snapshot)),
        }
    )


def model_rows(silver: Layer, settings: Settings = DEFAULTS) -> DataFrame:
    """Return training and candidate rows together so their features can be built in one pass."""
    return _unfiltered_populations(silver, settings).filter(_IS_ELIGIBLE)


def count_violations(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Count checked rows and violations (rows matching the rule's predicate) per population and rule."""
    counts = count_rule_matches(df, {"checked_rows": "true", **rules}, ["population"])
    return (
        complete(
            counts, ["population"], zip(POPULATIONS), zeros=["checked_rows", *rules]
        )
        .unpivot(["population", "checked_rows"], list(rules), "rule_name", "violations")
        .select("population", "rule_name", "checked_rows", "violations")
    )


def eligibility_violations(silver: Layer, settings: Settings = DEFAULTS) -> DataFrame:
    """Count date ordering violations before the eligibility filter is applied."""
    return count_violations(
        _unfiltered_populations(silver, settings), ELIGIBILITY_RULES
    ).drop("checked_rows")
