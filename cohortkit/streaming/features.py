"""Incrementally update the candidates' lookback features for scoring as transactions arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortkit.functions.temporal import DAY_SECONDS, epoch_seconds, instant
from cohortkit.operators.activity import merge_totals
from cohortkit.plans.features import (
    LOOKBACK_FEATURES,
    lookback_columns,
    transaction_log,
)
from cohortkit.plans.populations import candidates
from cohortkit.settings import DEFAULTS, Settings
from cohortkit.sources.files import child, exists
from cohortkit.sources.layer import Layer
from cohortkit.sources.schemas import TRANSACTIONS
from cohortkit.sources.updates import KeyedTable
from cohortkit.streaming.feed import Feed, deduplicate_stream, with_pair_rows

# Feature columns, followed by the exact running aggregates that later batches update.
_SCHEMA = (
    "customer_id string, is_candidate boolean, tx_count bigint, total_amount double,"
    " active_days bigint, avg_amount double, recency_days bigint,"
    " events bigint, volume decimal(38,2), amounts bigint, occasions bigint, last_at timestamp"
)


def _get_feature_table(output_root: str, settings: Settings) -> KeyedTable:
    """Return the feature table. It includes non-candidates to avoid a per-batch candidate join."""

    def merge_features(df: DataFrame) -> DataFrame:
        active_days = F.sum("occasions")
        is_candidate = F.bool_or("is_candidate")
        merged_df = df.groupBy("customer_id").agg(
            *merge_totals(),
            active_days.alias("occasions"),
            is_candidate.alias("is_candidate")
        )
        return merged_df.withColumns(
            lookback_columns(instant(settings.snapshot), settings)
        )

    return KeyedTable(child(output_root, "candidate_features"), _SCHEMA, merge_features)


def read_features(
    spark: SparkSession, output_root: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read the current features, one row per candidate. ``settings`` must match the stream's."""
    features_df = _get_feature_table(output_root, settings).read(spark)
    return features_df.filter("is_candidate").select("customer_id", *LOOKBACK_FEATURES)


def start_features_stream(
    spark: SparkSession,
    feed: Feed,
    silver: Layer,
    output_root: str,
    settings: Settings = DEFAULTS,
) -> StreamingQuery:
    """Initialize all candidates as inactive, then upsert new activity from each micro-batch.

    The candidate set is fixed on the first run, from the customers and cards in ``silver``. Only
    transactions within the lookback window are kept in state.
    """
    table = _get_feature_table(output_root, settings)
    end = epoch_seconds(settings.snapshot)
    start = end - settings.lookback_days * DAY_SECONDS
    feed.claim(spark, table, start=start, end=end, calendar_days=settings.calendar_days)
    tx_log = transaction_log(
        Layer.of({TRANSACTIONS: feed.rows(spark, TRANSACTIONS)}), settings
    )
    lookback_df = tx_log.between(start, end).withColumn("_occasion", tx_log.occasion())

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        active_days = F.count_if("is_pair").alias("occasions")
        table.upsert(
            batch_id + 1,
            batch_df.groupBy("customer_id").agg(*tx_log.totals(), active_days),
        )

    if not exists(spark, feed.state("checkpoint")):
        candidates_df = candidates(silver, [settings.snapshot])
        table.upsert(0, candidates_df.selectExpr("customer_id", "true AS is_candidate"))
    return feed.start(
        deduplicate_stream(with_pair_rows(lookback_df, "customer_id", "_occasion")),
        upsert_batch,
    )
