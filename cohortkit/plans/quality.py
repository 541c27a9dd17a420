"""Data quality checks on the Silver tables, covering amount validity and monthly completeness."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from cohortkit.functions.parsing import MONEY_TYPE
from cohortkit.functions.temporal import month_label, utc_date, utc_month
from cohortkit.operators.ordering import top_per_group
from cohortkit.operators.statistics import describe
from cohortkit.operators.tabulation import crosstab, subtotal_label
from cohortkit.settings import DEFAULTS, Settings
from cohortkit.sources.layer import Layer
from cohortkit.sources.schemas import CARDS, CONTACTS, TRANSACTIONS

TAIL_PERCENTILES = {
    "p50": 0.5,
    "p75": 0.75,
    "p90": 0.9,
    "p95": 0.95,
    "p99": 0.99,
    "p995": 0.995,
}
TAIL_PER_MILLE = tuple(round(1000 * quantile) for quantile in TAIL_PERCENTILES.values())

# A month is incomplete (``is_thin``) if its customer count is below this fraction of the prior peak.
MIN_COMPLETENESS_RATIO = 0.5


def value_frequencies(silver: Layer, settings: Settings = DEFAULTS) -> DataFrame:
    """Count rows per card type, per non-null campaign and per response to the pilot campaign."""
    card_types = silver[CARDS].selectExpr(
        "'card_type' AS subject", "card_type AS clean_value"
    )
    contacts = (
        silver[CONTACTS]
        .filter("campaign IS NOT NULL")
        .withColumn("in_pilot", F.col("campaign") == settings.pilot_campaign)
        .withColumn("pilot_response", F.expr("string(responded)"))
        .unpivot("in_pilot", ["campaign", "pilot_response"], "subject", "clean_value")
        .filter("subject = 'campaign' OR in_pilot")
        .drop("in_pilot")
    )
    grouped = card_types.unionByName(contacts).groupBy("subject", "clean_value")
    return grouped.agg(F.count("*").alias("row_count"))


def amount_distribution(silver: Layer) -> DataFrame:
    """Compute exact summary statistics of the signed amounts, including upper-tail percentiles."""
    return describe(silver[TRANSACTIONS], "amount", TAIL_PERCENTILES).drop(
        "missing_count"
    )


def estimated_amount_percentiles(
    silver: Layer, per_mille: Sequence[int] = TAIL_PER_MILLE, accuracy: int = 10_000
) -> DataFrame:
    """Estimate amount percentiles per type and overall, with a relative rank error of 1/accuracy."""
    quantiles = [level / 1000 for level in per_mille]
    approx_stats = (
        silver[TRANSACTIONS]
        .rollup("transaction_type")
        .agg(
            subtotal_label("transaction_type").alias("label"),
            F.count("amount").alias("value_count"),
            F.min("amount").alias("lowest"),
            F.max("amount").alias("highest"),
            F.percentile_approx(F.expr("double(amount)"), quantiles, accuracy).alias(
                "estimates"
            ),
        )
        .filter("label IS NOT NULL AND value_count > 0")
    )
    exploded_estimates = F.explode(
        F.map_from_arrays(F.lit(list(per_mille)), "estimates")
    )
    # Clamp the estimate: the sketch uses doubles, which can round a 16-digit amount past the true min or max.
    clamp_sql = (
        "CASE WHEN estimate >= highest THEN highest WHEN estimate <= lowest THEN lowest"
        f" ELSE try_cast(estimate AS {MONEY_TYPE}) END"
    )
    return approx_stats.select(
        "*", exploded_estimates.alias("per_mille", "estimate")
    ).selectExpr(
        "label AS transaction_type",
        "per_mille",
        "value_count",
        f"{clamp_sql} AS approx_amount",
    )


def amount_sign_audit(silver: Layer) -> DataFrame:
    """Report the amount range and the shares of negative amounts and refunds per transaction type."""
    return (
        silver[TRANSACTIONS]
        .filter("transaction_type IS NOT NULL")
        .groupBy("transaction_type")
        .agg(
            F.count("transaction_id").alias("tx_count"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            F.expr("count_if(amount < 0) AS negative_amounts"),
            F.count_if("is_refund").alias("refunds"),
        )
        .withColumn("negative_share", F.try_divide("negative_amounts", "tx_count"))
        .withColumn("refund_share", F.try_divide("refunds", "tx_count"))
    )


def card_status_crosstab(silver: Layer) -> DataFrame:
    """Cross-tabulate card types and status codes, with totals."""
    return crosstab(silver[CARDS], "card_type", "status_code", "card_count")


def negative_refund_crosstab(silver: Layer) -> DataFrame:
    """Cross-tabulate amount sign and non-null refund flags, with totals. Null amounts count as non-negative."""
    flagged = silver[TRANSACTIONS].withColumn(
        "is_negative", F.expr("nvl(amount < 0, false)")
    )
    return crosstab(flagged, "is_negative", "is_refund", "row_count")


def _null_counts_by_group(df: DataFrame, column: str, group_col: str) -> DataFrame:
    return (
        df.filter(F.isnotnull(group_col))
        .groupBy(
            F.lit(column).alias("column_name"), F.col(group_col).alias("group_value")
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(column)).alias("missing_count"),
            F.count(column).alias("filled_count"),
        )
        .withColumn("missing_pct", F.expr("100 * missing_count / row_count"))
    )


def missing_by_group(silver: Layer) -> DataFrame:
    """Count null activation dates per card type and null merchant codes per transaction type."""
    return _null_counts_by_group(
        silver[CARDS], "activated_at", "card_type"
    ).unionByName(
        _null_counts_by_group(silver[TRANSACTIONS], "merchant_code", "transaction_type")
    )


def oldest_unactivated_cards(silver: Layer, limit: int = 10) -> DataFrame:
    """Return the earliest-issued cards that have no activation date."""
    detail_cols = ["card_id", "customer_id", "card_type", "status_code"]
    order_by = [F.asc_nulls_last(column) for column in ("issued_at", *detail_cols)]
    unactivated = silver[CARDS].filter("activated_at IS NULL")
    oldest = top_per_group(unactivated, [], order_by, limit, "row_rank")
    return oldest.select("row_rank", *detail_cols, "issued_at")


def _group_by_month(transactions: DataFrame) -> GroupedData:
    """Group timestamped transactions by ``month``, leaving few enough rows for an unpartitioned window."""
    timestamped = transactions.filter("occurred_at IS NOT NULL")
    return timestamped.groupBy(utc_month("occurred_at").alias("month"))


def monthly_coverage(silver: Layer, year: int = DEFAULTS.snapshot.year) -> DataFrame:
    """Count transactions and distinct customers per month of the given year."""
    year_transactions = silver[TRANSACTIONS].filter(
        f"occurred_at >= TIMESTAMP '{year}-01-01 00:00:00Z'"
        f" AND occurred_at < TIMESTAMP '{year + 1}-01-01 00:00:00Z'"
    )
    monthly_counts = _group_by_month(year_transactions).agg(
        F.count("transaction_id").alias("tx_count"),
        F.count_distinct("customer_id").alias("customers"),
    )
    return monthly_counts.select(
        month_label("month").alias("year_month"), "tx_count", "customers"
    )


def _monthly_completeness(silver: Layer, threshold: float) -> DataFrame:
    """Compute completeness for every ``month``, with the feed's overall ``first_day`` and ``last_day``."""
    month_gap_sql = (
        "nvl(int(months_between(lead(month) OVER (ORDER BY month), month)), 1)"
    )
    prior_months_window = (
        "OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return (
        _group_by_month(silver.allowing_copies(TRANSACTIONS))
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            utc_date(F.min("occurred_at")).alias("first_day"),
            utc_date(F.max("occurred_at")).alias("last_day"),
        )
        .withColumn("gap", F.expr(month_gap_sql))
        .withColumn("step", F.expr("explode(sequence(0, gap - 1))"))
        .selectExpr(
            "add_months(month, step) AS month",
            "if(step = 0, customers, 0) AS customers",
            "min(first_day) OVER () AS first_day",
            "max(last_day) OVER () AS last_day",
        )
        .withColumn("earlier_peak", F.expr(f"max(customers) {prior_months_window}"))
        .withColumn("share_of_peak", F.try_divide("customers", "earlier_peak"))
        .withColumn("is_thin", F.expr(f"nvl(share_of_peak < {threshold!r}D, false)"))
    )


def feed_completeness(
    silver: Layer, threshold: float = MIN_COMPLETENESS_RATIO
) -> DataFrame:
    """Flag months, including empty ones, with fewer customers than ``threshold`` times the prior peak."""
    metric_cols = ("customers", "earlier_peak", "share_of_peak", "is_thin")
    completeness = _monthly_completeness(silver, threshold)
    return completeness.select(month_label("month").alias("year_month"), *metric_cols)


def snapshot_readiness(silver: Layer, settings: Settings = DEFAULTS) -> DataFrame:
    """Evaluate each month end in the feed as a scoring snapshot.

    A snapshot is trusted if the feed covers both the first and last day of its lookback window and
    no month in that window is incomplete. The latest trusted snapshot is recommended.
    """
    lookback_window = f"ORDER BY snapshot RANGE {settings.lookback_days - 1} PRECEDING"
    is_covered = f"history_days >= {settings.lookback_days} AND unseen_days = 0"
    latest_trusted = "max(if(is_trusted, snapshot, NULL)) OVER ()"
    return (
        _monthly_completeness(silver, MIN_COMPLETENESS_RATIO)
        .withColumn("snapshot", F.add_months("month", 1))
        .selectExpr(
            "snapshot",
            f"count_if(is_thin) OVER ({lookback_window}) AS thin_months",
            "datediff(snapshot, first_day) AS history_days",
            "greatest(datediff(snapshot, last_day) - 1, 0) AS unseen_days",
        )
        .withColumn("is_trusted", F.expr(f"thin_months = 0 AND {is_covered}"))
        .withColumn("is_recommended", F.expr(f"snapshot <=> {latest_trusted}"))
    )


def estimated_active_customers(silver: Layer, lg_config_k: int = 14) -> DataFrame:
    """Estimate distinct customers per month, and cumulatively by merging the monthly HLL sketches."""
    monthly_sketches = (
        _group_by_month(
            silver.allowing_copies(TRANSACTIONS).filter("customer_id IS NOT NULL")
        )
        .agg(F.hll_sketch_agg("customer_id", lg_config_k).alias("sketch"))
        .withColumn("to_date", F.expr("hll_union_agg(sketch) OVER (ORDER BY month)"))
    )
    return monthly_sketches.select(
        month_label("month").alias("year_month"),
        F.hll_sketch_estimate("sketch").alias("approx_customers"),
        F.hll_sketch_estimate("to_date").alias("approx_customers_to_date"),
    )
