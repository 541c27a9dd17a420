"""Intention-to-treat analysis of a completed card wave.

Customers are analyzed in their assigned arm, whether or not they received a card. The priority arm
was selected by score, so its metrics are descriptive only. The random arm was sampled from the same
pool as the waiting arm, so their difference estimates the causal effect of assigning a card.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.parsing import to_instant
from cohortkit.functions.temporal import elapsed_days
from cohortkit.functions.text import standard_category, without_null_token
from cohortkit.operators.skew import salted_join
from cohortkit.operators.statistics import unpivot_numeric, difference_in_means
from cohortkit.operators.tabulation import complete, count_rule_matches
from cohortkit.plans import pilot
from cohortkit.plans.cleaning import CleanedLayer
from cohortkit.plans.features import latest_transaction_time
from cohortkit.plans.pilot import METRICS, POST
from cohortkit.plans.populations import conversion_labels
from cohortkit.plans.targeting import ARMS, RANDOM, WAITING, WHOLE_RANKING
from cohortkit.settings import DEFAULTS, Settings
from cohortkit.sources.bronze import require_columns
from cohortkit.sources.layer import Layer
from cohortkit.sources.schemas import CARDS, TRANSACTIONS
from cohortkit.sources.wave import (
    WAVE_EXTRACTS,
    conform_wave_schema,
    read_assignments,
    read_wave_delivery,
)

# Standard normal critical value for a two-sided 95% confidence interval.
Z_95 = 1.96

_ARM_SIZES = {"treated": "random_customers", "controls": "waiting_customers"}
_INVALID_ASSIGNMENT_RULES = {
    "without_customer": "customer_id IS NULL",
    "without_date": "assigned_at IS NULL",
    "without_known_arm": f"NOT nvl(arm IN {ARMS}, false)",
}
_IS_INVALID = " OR ".join(_INVALID_ASSIGNMENT_RULES.values())


@dataclass(frozen=True)
class Wave:
    """Cleaned assignments, cards and transactions for one wave."""

    assignments: DataFrame
    tables: Layer

    @classmethod
    def of(cls, assignments: DataFrame, raw_tables: Layer) -> Wave:
        """Clean the raw assignments, cards and transactions."""
        require_columns(
            raw_tables[TRANSACTIONS], WAVE_EXTRACTS[TRANSACTIONS], ["transaction_id"]
        )
        cleaned = assignments.select(
            without_null_token(F.col("customer_id")).alias("customer_id"),
            standard_category(F.col("arm")).alias("arm"),
            to_instant(F.col("assigned_at")).alias("assigned_at"),
        )
        return cls(cleaned, CleanedLayer(conform_wave_schema(raw_tables)))

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Wave:
        """Load a wave from the three raw extracts in ``folder``."""
        return cls.of(
            read_assignments(spark, folder), read_wave_delivery(spark, folder)
        )

    def members(self, arms: Sequence[str] = ARMS) -> DataFrame:
        """Return the ``arm`` and ``index_date`` of each customer's earliest valid assignment.

        Ties are broken by arm name. The result is then filtered to ``arms``.
        """
        valid_by_customer = self.assignments.filter(f"NOT ({_IS_INVALID})").groupBy(
            "customer_id"
        )
        earliest = valid_by_customer.agg(
            F.expr("min(struct(assigned_at AS index_date, arm)) AS first")
        )
        return earliest.select("customer_id", "first.*").filter(
            F.col("arm").isin(*arms)
        )


def assignment_checks(wave: Wave) -> DataFrame:
    """Return one row counting invalid assignments by reason and customers in multiple arms."""
    valid_by_customer = wave.assignments.filter(f"NOT ({_IS_INVALID})").groupBy(
        "customer_id"
    )
    conflicts = valid_by_customer.agg(F.expr("min(arm) != max(arm) AS differ")).select(
        F.count_if("differ")
    )
    rules = {
        "assignment_rows": "true",
        "unusable_rows": _IS_INVALID,
        **_INVALID_ASSIGNMENT_RULES,
    }
    counts = count_rule_matches(wave.assignments, rules)
    return counts.withColumn("customers_in_several_arms", conflicts.scalar())


def arm_panel(wave: Wave, settings: Settings = DEFAULTS) -> DataFrame:
    """Build a panel of each member's pre- and post-assignment activity and activation status."""
    members = wave.members()
    labels = conversion_labels(wave.tables, settings)
    cards = (
        salted_join(labels, members, "customer_id", wave.tables.hot_keys(CARDS))
        .filter("reference_date >= index_date")
        .groupBy("customer_id")
        .agg(F.max("target").alias("activated"))
    )
    followup_days = elapsed_days("index_date", latest_transaction_time(wave.tables))
    is_incomplete = F.coalesce(followup_days < settings.period_days, F.lit(True))
    enriched = members.join(cards, "customer_id", "left").withColumn(
        "unfinished", is_incomplete
    )
    return pilot.member_panel(wave.tables, enriched, settings)


def readout(panel: DataFrame) -> DataFrame:
    """Summarize card issuance, activation and activity change per arm of an ``arm_panel``."""
    post_filter = f"FILTER (WHERE period = '{POST}')"
    return panel.groupBy("arm").agg(
        F.expr(f"count(*) {post_filter} AS customers"),
        F.expr(f"count(activated) {post_filter} AS issued"),
        F.expr(f"count_if(activated = 1) {post_filter} AS activated"),
        F.expr(f"avg(activated) {post_filter} AS activation_rate"),
        *pilot.mean_changes(),
        F.expr(f"count_if(unfinished) {post_filter} AS unfinished"),
    )


def period_summary(panel: DataFrame) -> DataFrame:
    """Compute each metric's mean and exact median per arm and period of an ``arm_panel``."""
    summary = pilot.period_summary(panel.withColumnRenamed("arm", "cohort_group"))
    return summary.withColumnRenamed("cohort_group", "arm")


def _compare_random_to_waiting(
    df: DataFrame, value_col: str, by: str, **extra_aggs: str
) -> DataFrame:
    agg_exprs = difference_in_means(value_col, f"arm = '{RANDOM}'") | {
        x: F.expr(extra_aggs[x]) for x in extra_aggs
    }
    comparison = df.groupBy(by).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return comparison.withColumnsRenamed(_ARM_SIZES)


def incrementality(wave: Wave, settings: Settings = DEFAULTS) -> DataFrame:
    """Estimate each metric's difference-in-differences (random minus waiting) with a 95% CI."""
    panel = pilot.member_panel(wave.tables, wave.members([RANDOM, WAITING]), settings)
    changes = panel.groupBy("customer_id", "arm").agg(
        *(F.expr(f"sum(if(period = '{POST}', {x}, -{x})) AS {x}") for x in METRICS)
    )
    long_form = unpivot_numeric(changes, ["arm"], list(METRICS), "metric")
    effects = _compare_random_to_waiting(long_form, "value", "metric")
    return complete(effects, ["metric"], zip(METRICS), _ARM_SIZES.values()).selectExpr(
        "metric",
        *_ARM_SIZES.values(),
        "difference AS effect",
        "std_error",
        f"difference - {Z_95}D * std_error AS ci_low",
        f"difference + {Z_95}D * std_error AS ci_high",
    )


def uplift_validation(
    wave: Wave, ranking: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare predicted and observed uplift in active days, per uplift decile and overall."""
    predictions = ranking.select("customer_id", "uplift_score", "uplift_decile")
    # Use a sort-merge join because both sides scale with the customer count. Based on compressed
    # file sizes, Spark would otherwise broadcast a million members.
    members = wave.members([RANDOM, WAITING]).join(
        predictions.hint("merge"), "customer_id"
    )
    post_panel = pilot.member_panel(
        wave.tables, members, replace(settings, calendar_days=True), [POST]
    )
    decile_with_total = F.expr(f"explode(array(uplift_decile, {WHOLE_RANKING}))")
    effects = _compare_random_to_waiting(
        post_panel.withColumn("uplift_decile", decile_with_total),
        "active_days",
        by="uplift_decile",
        predicted="avg(uplift_score)",
    )
    return complete(
        effects, ["uplift_decile"], zip(range(11)), _ARM_SIZES.values()
    ).selectExpr(
        "uplift_decile",
        *_ARM_SIZES.values(),
        "predicted AS predicted_uplift",
        "difference AS observed_uplift",
        "std_error",
    )
