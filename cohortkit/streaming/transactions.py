"""Incrementally load the Silver transactions table, avoiding a full rebuild."""

from contextlib import nullcontext
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortkit.operators.integrity import find_new_rows
from cohortkit.plans.cleaning import with_orphan_flags
from cohortkit.runtime import cached
from cohortkit.sources import files
from cohortkit.sources import silver as storage
from cohortkit.sources.layer import Layer
from cohortkit.sources.schemas import TRANSACTIONS, get_foreign_keys
from cohortkit.streaming.feed import Feed, deduplicate_stream

_FOREIGN_KEYS = get_foreign_keys(TRANSACTIONS)


def start_transactions_stream(
    spark: SparkSession, feed: Feed, parents: Layer, silver_root: str
) -> StreamingQuery:
    """Start a stream that cleans new transactions, flags orphans and appends them to Silver.

    Streaming state deduplicates against rows this stream has written. The table may also contain
    rows from the batch jobs, which must not run concurrently. Each micro-batch reads only those
    rows, limited to its own time range. ``parents`` holds the cleaned customers and merchants.
    """
    stream_folder = _get_stream_folder_name(spark, feed)
    stored_df = _read_batch_job_transactions(spark, silver_root, stream_folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The batch is reread only to deduplicate against stored rows or detect skewed join keys.
        is_read_once = stored_df is None and all(
            parents.keys_fit_broadcast(fk.parent, fk.column) for fk in _FOREIGN_KEYS
        )
        with nullcontext() if is_read_once else cached(batch_df):
            new_df = (
                batch_df
                if stored_df is None
                else _exclude_stored_rows(batch_df, stored_df)
            )
            df = with_orphan_flags(
                new_df, _FOREIGN_KEYS, Layer.of({TRANSACTIONS: batch_df}), parents
            )
            storage.write_transaction_batch(
                df, silver_root, f"{stream_folder}/batch-{batch_id}"
            )

    return feed.start(deduplicate_stream(feed.rows(spark, TRANSACTIONS)), process_batch)


def _get_stream_folder_name(spark: SparkSession, feed: Feed) -> str:
    if not files.read_text(spark, feed.state("name")):
        files.write_text(spark, feed.state("name"), f"stream-{uuid4().hex}")
    return files.read_text(spark, feed.state("name"))


def _read_batch_job_transactions(
    spark: SparkSession, silver_root: str, stream_folder: str
) -> DataFrame | None:
    """Return the stored transactions not written by this stream, or None if there are none."""
    if not storage.table_exists(spark, silver_root, TRANSACTIONS):
        return None
    stored_df = storage.read_whole_table(spark, silver_root, TRANSACTIONS)
    batch_job_df = stored_df.filter(
        ~F.col("_metadata.file_path").contains(f"/{stream_folder}/")
    )
    return None if batch_job_df.isEmpty() else batch_job_df


def _exclude_stored_rows(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Drop rows that already exist in ``stored_df``.

    Duplicates share a timestamp, so only stored rows in the batch's time range or with a null
    timestamp are compared. Stored files are sorted by time, which allows data skipping.
    """
    event_time = F.col("occurred_at")
    bounds = (F.unix_micros(F.min(event_time)), F.unix_micros(F.max(event_time)))
    row_count, *bounds_micros = batch_df.select(F.count("*"), *bounds).first()
    min_time, max_time = (
        F.timestamp_micros(F.lit(micros or 0)) for micros in bounds_micros
    )
    candidates_df = stored_df.filter(
        event_time.isNull() | event_time.between(min_time, max_time)
    )
    return find_new_rows(
        batch_df, candidates_df.drop(*(fk.flag for fk in _FOREIGN_KEYS)), row_count
    )
