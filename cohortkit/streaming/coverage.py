"""Monitor monthly coverage and data quality metrics for the transaction stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortkit.functions.temporal import month_label, utc_midnight, utc_month
from cohortkit.sources.files import child
from cohortkit.sources.schemas import TRANSACTIONS
from cohortkit.sources.updates import KeyedTable
from cohortkit.streaming.feed import Feed, deduplicate_stream, with_pair_rows

UNDATED = "undated"

# Each metric counts the new rows, or new (customer, month) pairs, that match its condition.
_METRICS = {
    "row_count": "NOT is_pair",
    "tx_count": "transaction_id IS NOT NULL",
    "missing_amounts": "NOT is_pair AND amount IS NULL",
    "customers": "is_pair AND customer_id IS NOT NULL",
}


def _sum_metrics_by_month(rows: DataFrame) -> DataFrame:
    return rows.groupBy("year_month").agg(
        *(F.sum(name).alias(name) for name in _METRICS)
    )


def _with_customer_month_rows(rows: DataFrame) -> DataFrame:
    """Add a (customer, month) row per input row, with event time as epoch seconds in ``_second``.

    All rows are shuffled and kept in state. Cleaned timestamps are whole seconds, which compress
    better than microseconds. Pair rows use the start of the month, so no month column is needed.
    """
    expanded_df = with_pair_rows(rows, "customer_id", "occurred_at")
    month_start = utc_midnight(utc_month("occurred_at"))
    event_time = F.when(F.col("is_pair"), month_start).otherwise(F.col("occurred_at"))
    epoch_df = expanded_df.withColumn("occurred_at", F.unix_seconds(event_time))
    return epoch_df.withColumnRenamed("occurred_at", "_second")


def get_coverage_table(output_root: str) -> KeyedTable:
    """Return the coverage metrics table, which has one row per month."""
    schema = ", ".join(["year_month string", *(f"{name} bigint" for name in _METRICS)])
    return KeyedTable(
        child(output_root, "monthly_coverage"), schema, _sum_metrics_by_month
    )


def start_coverage_stream(
    spark: SparkSession, feed: Feed, output_root: str
) -> StreamingQuery:
    """Start a stream that adds each micro-batch's new rows and customers to the monthly metrics."""
    table = get_coverage_table(output_root)
    feed.claim(spark, table)
    month = utc_month(F.timestamp_seconds("_second"))
    increments_df = deduplicate_stream(
        _with_customer_month_rows(feed.rows(spark, TRANSACTIONS))
    ).select(
        F.coalesce(month_label(month), F.lit(UNDATED)).alias("year_month"),
        *(
            F.expr(f"bigint({condition})").alias(name)
            for name, condition in _METRICS.items()
        ),
    )
    return feed.start(
        increments_df, lambda batch_df, batch_id: table.upsert(batch_id, batch_df)
    )
