"""Rollout metrics: campaign contacts, card issuance and card activation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.temporal import month_label, utc_month, elapsed_days
from cohortkit.operators.asof import join_latest_event_asof
from cohortkit.operators.integrity import flag_orphans, key_overlap
from cohortkit.operators.skew import salted_join
from cohortkit.operators.statistics import QUARTILES, describe
from cohortkit.operators.tabulation import (
    TOTAL,
    complete,
    count_rule_matches,
    subtotal_label,
)
from cohortkit.plans.holders import card_holdings, physical_cards
from cohortkit.settings import DEFAULTS, Settings
from cohortkit.sources.layer import Layer
from cohortkit.sources.schemas import CARDS, CONTACTS, CUSTOMERS, TRANSACTIONS

DELAY_PERCENTILES = {**QUARTILES, "p90": 0.9, "p95": 0.95}
CONTACT_HORIZONS = (30, 60, 90)


def pilot_contacts(silver: Layer, settings: Settings = DEFAULTS) -> DataFrame:
    """Filter contacts to the pilot announcement campaign."""
    return silver[CONTACTS].filter(F.col("campaign") == settings.pilot_campaign)


def segment_sizes(silver: Layer) -> DataFrame:
    """Count total holders and holders missing from the customer master for each card segment."""
    holders = flag_orphans(
        card_holdings(silver[CARDS]), silver[CUSTOMERS], "customer_id", "is_orphan"
    )
    return holders.groupBy("card_group").agg(
        F.count("*").alias("holders"),
        F.count_if("is_orphan").alias("holders_not_in_master"),
    )


def master_coverage(silver: Layer) -> DataFrame:
    """Reconcile customer IDs between the customer master and the cards table.

    The count difference understates the number of customers without a card by the number of
    holders missing from the master, so all three metrics are reported.
    """
    return key_overlap(silver[CUSTOMERS], silver[CARDS], "customer_id").selectExpr(
        "left_keys AS master_customers",
        "right_keys AS card_holders",
        "left_keys - right_keys AS count_difference",
        "left_only AS customers_without_card",
        "right_only AS holders_not_in_master",
    )


def audience_overlap(silver: Layer, settings: Settings = DEFAULTS) -> DataFrame:
    """Count the overlap between the pilot campaign audience and physical card holders."""
    overlap = key_overlap(
        pilot_contacts(silver, settings), physical_cards(silver), "customer_id"
    )
    return overlap.toDF(
        "campaign_customers",
        "physical_customers",
        "in_both",
        "campaign_only",
        "physical_only",
    )


def _milestones(silver: Layer, settings: Settings) -> DataFrame:
    """Union pilot contacts, physical card issuances and activations into one event table."""
    contacts = pilot_contacts(silver, settings).selectExpr(
        "customer_id", "'pilot_contacts' AS subject", "contacted_at AS happened_at"
    )
    cards = physical_cards(silver).selectExpr(
        "customer_id",
        "issued_at AS physical_issues",
        "activated_at AS physical_activations",
    )
    return contacts.unionByName(
        cards.unpivot("customer_id", None, "subject", "happened_at")
    )


def monthly_counts(silver: Layer, settings: Settings = DEFAULTS) -> DataFrame:
    """Count pilot contacts, physical card issuances and activations per month."""
    return (
        _milestones(silver, settings)
        .filter("happened_at IS NOT NULL")
        .groupBy("subject", utc_month("happened_at").alias("month"))
        .agg(F.count("*").alias("row_count"))
        .select("subject", month_label("month").alias("year_month"), "row_count")
    )


def time_spans(silver: Layer, settings: Settings = DEFAULTS) -> DataFrame:
    """Return row counts, distinct customers and time ranges for rollout events and transactions."""
    transactions = silver[TRANSACTIONS].selectExpr(
        "customer_id", "'transactions' AS subject", "occurred_at AS happened_at"
    )
    spans = (
        _milestones(silver, settings)
        .unionByName(transactions)
        .groupBy("subject")
        .agg(
            F.count("*").alias("row_count"),
            F.count("happened_at").alias("dated_rows"),
            F.count_distinct("customer_id").alias("customers"),
            F.min("happened_at").alias("first_at"),
            F.max("happened_at").alias("last_at"),
        )
    )
    subjects = (
        "pilot_contacts",
        "physical_issues",
        "physical_activations",
        "transactions",
    )
    return complete(
        spans, ["subject"], zip(subjects), ["row_count", "dated_rows", "customers"]
    )


def prior_contacts(silver: Layer, settings: Settings = DEFAULTS) -> DataFrame:
    """Find each holder's latest pilot contact at or before their first physical card issuance.

    Holders with no issue date are excluded.
    """
    first_issuances = (
        physical_cards(silver)
        .groupBy("customer_id")
        .agg(F.min("issued_at").alias("issued_at"))
        .dropna()
    )
    contacts = pilot_contacts(silver, settings)
    hot_keys = silver.hot_keys(CONTACTS)
    matches = join_latest_event_asof(
        first_issuances, contacts, "customer_id", "issued_at", "contacted_at", hot_keys
    )
    return matches.select(
        "customer_id",
        "issued_at",
        F.col("last_event_at").alias("last_contact_at"),
        elapsed_days("last_event_at", "issued_at").alias("days_before_issue"),
        F.col("has_event").alias("was_contacted"),
    )


def contact_alignment(
    matches: DataFrame, horizons: Sequence[int] = CONTACT_HORIZONS
) -> DataFrame:
    """Count ``prior_contacts`` holders contacted ever, by issuance, and within each horizon."""
    metrics = {
        "physical_customers_with_issue_date": "true",
        "campaign_overlap": "was_contacted",
        "prior_campaign_contact": "days_before_issue IS NOT NULL",
        **{
            f"contact_within_{days}_days": f"days_before_issue <= {days}"
            for days in horizons
        },
    }
    return (
        count_rule_matches(matches, {"holders": "true", **metrics})
        .unpivot("holders", list(metrics), "metric", "customers")
        .selectExpr("metric", "customers", "try_divide(customers, holders) AS share")
    )


def _format_day_summary(summary: DataFrame) -> DataFrame:
    """Suffix statistics with ``_days``, cast min and max to bigint and drop ``missing_count``."""
    casts = {name: F.expr(f"bigint({name})") for name in ("min_value", "max_value")}
    renames = {
        f"{stat}_value": f"{stat}_days" for stat in ("mean", "std", "min", "max")
    }
    return summary.drop("missing_count").withColumns(casts).withColumnsRenamed(renames)


def contact_gap_summary(matches: DataFrame) -> DataFrame:
    """Summarize days from last contact to issuance, given the output of ``prior_contacts``."""
    return _format_day_summary(
        describe(matches, "days_before_issue", DELAY_PERCENTILES)
    )


def activation_delay(silver: Layer) -> DataFrame:
    """Summarize days from issuance to activation and count activations that precede issuance."""
    delay = elapsed_days("issued_at", "activated_at")
    count_rules = {"negative_count": "value < 0"}
    return _format_day_summary(
        describe(physical_cards(silver), delay, DELAY_PERCENTILES, counts=count_rules)
    )


def activation_curve(
    silver: Layer, max_days: int = 2 * DEFAULTS.label_days
) -> DataFrame:
    """Compute the cumulative activation rate of physical cards by days since issuance.

    Cards with no issue date are excluded. Once the curve plateaus, a longer label window adds
    little. As in the label, a card activated before issuance is treated as not activated.
    """
    delay = elapsed_days("issued_at", "activated_at")
    daily_counts = (
        physical_cards(silver)
        .filter("issued_at IS NOT NULL")
        .groupBy(F.when(delay.between(0, max_days), delay).alias("day"))
        .agg(F.count("*").alias("cards"))
    )
    # The unpartitioned windows see at most ``max_days`` + 2 rows, including the null-day group.
    return (
        complete(daily_counts, ["day"], zip(range(max_days + 1)), zeros=["cards"])
        .selectExpr(
            "day",
            "cards AS activations",
            "sum(cards) OVER (ORDER BY day NULLS LAST) AS activated_so_far",
            "sum(cards) OVER () AS issued",
        )
        .filter("day IS NOT NULL")
        .withColumn("activated_share", F.try_divide("activated_so_far", "issued"))
    )


def followup_coverage(silver: Layer, settings: Settings = DEFAULTS) -> DataFrame:
    """Summarize the days of transaction data available after each physical card issuance."""
    (latest_micros,) = (
        silver[TRANSACTIONS].selectExpr("unix_micros(max(occurred_at))").first()
    )
    latest_ts = F.timestamp_micros(F.lit(latest_micros).cast("long"))
    count_rules = {
        f"under_{settings.period_days}_days": f"value < {settings.period_days}"
    }
    summary = describe(
        physical_cards(silver), elapsed_days("issued_at", latest_ts), counts=count_rules
    )
    return _format_day_summary(summary).select(
        latest_ts.alias("last_transaction_at"), "*"
    )


def median_index_date(silver: Layer) -> DataFrame:
    """Compute the median issue time of physical cards whose holders also have a virtual card."""
    virtual_holders = (
        card_holdings(silver[CARDS]).filter("has_virtual").select("customer_id")
    )
    hot_keys = silver.hot_keys(CARDS)
    cards = salted_join(
        physical_cards(silver), virtual_holders, "customer_id", hot_keys
    )
    return describe(cards, F.unix_millis("issued_at"), {"median": 0.5}).selectExpr(
        "value_count AS card_count",
        "timestamp_millis(bigint(median)) AS median_issued_at",
    )


def activation_rates(silver: Layer) -> DataFrame:
    """Compute the share of physical cards ever activated, by issue month and overall."""
    rates = (
        physical_cards(silver)
        .withColumn("month", month_label(utc_month("issued_at")))
        .rollup("month")
        .agg(
            subtotal_label("month").alias("issue_month"),
            F.count("*").alias("issued"),
            F.count("activated_at").alias("activated"),
        )
        .filter("issue_month IS NOT NULL")
        .selectExpr(
            "issue_month",
            "issued",
            "activated",
            "activated / issued AS activation_rate",
        )
    )
    return complete(rates, ["issue_month"], [(TOTAL,)], zeros=["issued", "activated"])
