"""Incrementally update each cardholder's segment and first issue dates from streamed cards."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortkit.plans.holders import card_holdings, merge_holdings
from cohortkit.sources.files import child
from cohortkit.sources.schemas import CARDS
from cohortkit.sources.updates import KeyedTable
from cohortkit.streaming.feed import Feed

_SCHEMA = (
    "customer_id string, has_physical boolean, has_virtual boolean, card_group string,"
    " first_physical_at timestamp, first_virtual_at timestamp"
)


def get_holder_table(output_root: str) -> KeyedTable:
    """Return the cardholder table, which has one row per customer."""
    return KeyedTable(child(output_root, "card_holders"), _SCHEMA, merge_holdings)


def start_ownership_stream(
    spark: SparkSession, feed: Feed, output_root: str
) -> StreamingQuery:
    """Start a stream that upserts the cardholders in each micro-batch.

    Duplicates do not affect the result, so the query is stateless.
    """
    table = get_holder_table(output_root)
    feed.claim(spark, table)
    cards_df = feed.rows(spark, CARDS)
    return feed.start(
        cards_df, lambda df, batch_id: table.upsert(batch_id, card_holdings(df))
    )
