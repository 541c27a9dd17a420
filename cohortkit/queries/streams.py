"""Run the streaming jobs on all available files in a delivery, writing to a scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from cohortkit.queries.delivery import load_silver
from cohortkit.settings import DEFAULTS, Settings
from cohortkit.sources.bronze import bronze_path
from cohortkit.sources.files import child, create_scratch_folder
from cohortkit.sources.schemas import CARDS, TRANSACTIONS
from cohortkit.sources.silver import read_table
from cohortkit.streaming.coverage import get_coverage_table, start_coverage_stream
from cohortkit.streaming.features import read_features, start_features_stream
from cohortkit.streaming.feed import Feed
from cohortkit.streaming.ownership import get_holder_table, start_ownership_stream
from cohortkit.streaming.transactions import start_transactions_stream


def _create_temp_feed(spark: SparkSession, folder: str, table: str) -> tuple[Feed, str]:
    scratch_root = create_scratch_folder(spark, "stream")
    return Feed(bronze_path(folder, table), child(scratch_root, "state")), child(
        scratch_root, "output"
    )


def stream_silver_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Run the transactions stream and return the Silver table it writes."""
    feed, output_root = _create_temp_feed(spark, folder, TRANSACTIONS)
    start_transactions_stream(
        spark, feed, load_silver(spark, folder), output_root
    ).awaitTermination()
    return read_table(spark, output_root, TRANSACTIONS)


def stream_monthly_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Run the coverage stream; return monthly row, transaction, null amount and customer counts."""
    feed, output_root = _create_temp_feed(spark, folder, TRANSACTIONS)
    start_coverage_stream(spark, feed, output_root).awaitTermination()
    return get_coverage_table(output_root).read(spark)


def stream_ownership_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ownership stream and return each cardholder's segment and first issue dates."""
    feed, output_root = _create_temp_feed(spark, folder, CARDS)
    start_ownership_stream(spark, feed, output_root).awaitTermination()
    return get_holder_table(output_root).read(spark)


def stream_candidate_features(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the features stream and return the candidates' lookback features."""
    feed, output_root = _create_temp_feed(spark, folder, TRANSACTIONS)
    start_features_stream(
        spark, feed, load_silver(spark, folder), output_root, settings
    ).awaitTermination()
    return read_features(spark, output_root, settings)
