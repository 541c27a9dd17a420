"""Pre/post activity around the index date for physical card recipients and virtual-only customers.

Cards were not assigned at random, so the two groups are reported side by side, with their baseline
imbalance. The differences are associations, not causal effects.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.temporal import instant
from cohortkit.operators.activity import MEASURES, Periods
from cohortkit.operators.raking import rake
from cohortkit.operators.skew import salted_join
from cohortkit.operators.statistics import (
    unpivot_numeric,
    describe,
    standardized_difference,
)
from cohortkit.operators.tabulation import complete
from cohortkit.plans.features import activity_metrics, transaction_log
from cohortkit.plans.holders import UNKNOWN, virtual_card_accounts
from cohortkit.runtime import materialize
from cohortkit.settings import DEFAULTS, Settings
from cohortkit.sources.layer import Layer
from cohortkit.sources.schemas import MERCHANTS, TRANSACTIONS

TREATED, CONTROL = "treated", "control"
PRE, POST = "pre", "post"
SEGMENTS = ("city", "acquisition_channel")
# Maps each panel metric to the short name used in summary columns.
METRICS = {"tx_count": "tx", "total_amount": "amount", "active_days": "active_days"}

TOP_ACTIVITY_BAND = 5
RAKING_PASSES = 20

_IS_TREATED = f"cohort_group = '{TREATED}'"


def build_cohort(
    silver: Layer, settings: Settings = DEFAULTS, segment_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each member's group and index date, plus the requested ``SEGMENTS`` columns.

    Group assignment is based on the cards actually issued, never on the campaign. A treated member
    whose card has no issue date is kept, with a null ``index_date``.
    """
    is_treated = F.col("has_physical")
    control_date = instant(settings.control_date)
    index_date = F.when(is_treated, F.col("first_physical_at")).otherwise(control_date)
    return virtual_card_accounts(silver).select(
        "customer_id",
        F.when(is_treated, TREATED).otherwise(CONTROL).alias("cohort_group"),
        index_date.alias("index_date"),
        *(F.coalesce(column, F.lit(UNKNOWN)).alias(column) for column in segment_cols),
    )


def _period_days(settings: Settings, periods: Sequence[str]) -> Periods:
    day_ranges = {
        PRE: range(-settings.period_days, 0),
        POST: range(settings.period_days),
    }
    return {period: day_ranges[period] for period in periods}


def _spend_aggregates(customers: str) -> list[Column]:
    """Build aggregates for transaction count, distinct customers and total absolute amount."""
    return [
        F.count("transaction_id").alias("tx_count"),
        F.count_distinct("customer_id").alias(customers),
        F.expr("nvl(double(sum(abs(amount))), 0) AS total_amount"),
    ]


def period_events(silver: Layer, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the cohort's pre- and post-period transactions, with ``day`` relative to the index date."""
    tx_log = transaction_log(silver, settings)
    return tx_log.around(
        build_cohort(silver, settings),
        "index_date",
        _period_days(settings, (PRE, POST)),
    )


def member_panel(
    silver: Layer,
    members: DataFrame,
    settings: Settings = DEFAULTS,
    periods: Sequence[str] = (PRE, POST),
) -> DataFrame:
    """Compute ``METRICS`` per member and period around ``index_date``, with zeros if inactive."""
    return (
        transaction_log(silver, settings)
        .activity(members, "index_date", _period_days(settings, periods))
        .withColumns(activity_metrics())
        .drop("index_date", *MEASURES)
    )


def period_panel(
    silver: Layer,
    settings: Settings = DEFAULTS,
    segment_cols: Sequence[str] = (),
    periods: Sequence[str] = (PRE, POST),
) -> DataFrame:
    """Build the ``member_panel`` for the pilot cohort."""
    return member_panel(
        silver, build_cohort(silver, settings, segment_cols), settings, periods
    )


def period_summary(panel: DataFrame) -> DataFrame:
    """Compute the member count and each metric's mean and exact median per group and period."""
    group_cols = ["cohort_group", "period"]
    unpivoted = unpivot_numeric(panel, group_cols, list(METRICS), "metric")
    stat_exprs = (
        F.expr(
            f"max({column}) FILTER (WHERE metric = '{metric}') AS {stat}_{short_name}"
        )
        for metric, short_name in METRICS.items()
        for stat, column in (("mean", "mean_value"), ("median", "median"))
    )
    summaries = describe(unpivoted, "value", {"median": 0.5}, [*group_cols, "metric"])
    return summaries.groupBy(*group_cols).agg(
        F.max("value_count").alias("customers"), *stat_exprs
    )


def mean_changes(weight: str = "1") -> list[Column]:
    """Build panel aggregates for each metric's post-period mean minus its pre-period mean."""
    signed_weight = f"if(period = '{POST}', {weight}, -{weight})"
    total_weight = f"sum({weight}) FILTER (WHERE period = '{POST}')"
    return [
        F.expr(
            f"try_divide(sum({metric} * {signed_weight}), {total_weight}) AS {short_name}_delta"
        )
        for metric, short_name in METRICS.items()
    ]


def deltas(panel: DataFrame, by: Sequence[str] = (), weight: str = "1") -> DataFrame:
    """Compute each group's size and its optionally weighted ``mean_changes``."""
    customer_count = F.expr(f"count_if(period = '{POST}') AS customers")
    return panel.groupBy(*by, "cohort_group").agg(customer_count, *mean_changes(weight))


def deltas_by_segment(panel: DataFrame) -> DataFrame:
    """Compute deltas per city and per acquisition channel. The panel must include ``SEGMENTS``."""
    id_cols = ["cohort_group", "period", *METRICS]
    segmented = panel.unpivot(id_cols, list(SEGMENTS), "dimension", "segment")
    return deltas(segmented, by=["dimension", "segment"])


def weekly_activity(silver: Layer, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute each group's average activity per member for every full week of both periods.

    Week 0 starts on the index date. If the groups' pre-period trends diverge, their deltas are not
    comparable. Members without an index date cannot be assigned to weeks and are excluded.
    """
    num_weeks = max(settings.period_days // 7, 1)
    members = materialize(build_cohort(silver, settings).dropna())
    week_spine = (
        members.groupBy("cohort_group")
        .agg(F.count("*").alias("customers"))
        .withColumn(
            "week", F.explode(F.sequence(F.lit(-num_weeks), F.lit(num_weeks - 1)))
        )
    )
    weekly_totals = (
        transaction_log(silver, settings)
        .around(
            members, "index_date", {"full_weeks": range(-7 * num_weeks, 7 * num_weeks)}
        )
        .groupBy("cohort_group", F.expr("int(floor(day / 7)) AS week"))
        .agg(*_spend_aggregates("active"))
    )
    return week_spine.join(weekly_totals, ["cohort_group", "week"], "left").selectExpr(
        "cohort_group",
        "week",
        "customers",
        "nvl(active, 0) / customers AS active_share",
        "nvl(tx_count, 0) / customers AS mean_tx",
        "nvl(total_amount, 0) / customers AS mean_amount",
    )


def covariate_balance(panel: DataFrame) -> DataFrame:
    """Compute the standardized mean difference between the groups for each pre-period metric."""
    pre_period = panel.filter(f"period = '{PRE}'")
    balance = standardized_difference(pre_period, list(METRICS), F.expr(_IS_TREATED))
    return complete(balance, ["metric"], zip(METRICS))


def control_weights(panel: DataFrame) -> DataFrame:
    """Compute raking weights that match controls to the treated on ``SEGMENTS`` and baseline activity."""
    covariates = [*SEGMENTS, "activity_band"]
    members = panel.filter(f"period = '{PRE}'").selectExpr(
        "customer_id",
        "cohort_group",
        *SEGMENTS,
        f"int(least(tx_count, {TOP_ACTIVITY_BAND})) AS activity_band",
    )
    return rake(members, covariates, _IS_TREATED, RAKING_PASSES).drop("cohort_group")


def reweighted_deltas(panel: DataFrame) -> DataFrame:
    """Compute deltas with controls weighted by ``control_weights``; treated members have weight 1."""
    panel = materialize(panel)
    weights = control_weights(panel).select("customer_id", "weight")
    return deltas(panel.join(weights, "customer_id", "left"), weight="nvl(weight, 1)")


def spend_by_category(silver: Layer, settings: Settings = DEFAULTS) -> DataFrame:
    """Aggregate transaction count, distinct members and spend by group, period and merchant category."""
    merchant_categories = (
        silver[MERCHANTS]
        .groupBy("merchant_code")
        .agg(F.expr("nvl(min(category), 'Unknown') AS listed_as"))
    )
    hot_keys = silver.hot_keys(TRANSACTIONS, "merchant_code")
    category = F.expr(
        "nvl2(merchant_code, nvl(listed_as, 'Uncatalogued'), 'No merchant')"
    )
    return (
        salted_join(
            period_events(silver, settings),
            merchant_categories,
            "merchant_code",
            hot_keys,
            "left",
        )
        .groupBy("cohort_group", "period", category.alias("category"))
        .agg(*_spend_aggregates("customers"))
    )
