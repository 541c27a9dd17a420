"""Task count scales with input size and task size stays bounded, even with few session partitions."""

import re

import pyarrow.parquet as pq
import pytest

from cohortkit.jobs import profiling as profiling_job
from cohortkit.operators import skew
from cohortkit.queries.catalog import all_queries
from cohortkit.queries.delivery import load_silver
from cohortkit.sources import silver
from cohortkit.sources.bronze import bronze_path, read_bronze
from cohortkit.sources.schemas import TRANSACTIONS
from cohortkit.streaming.coverage import get_coverage_table, start_coverage_stream
from cohortkit.streaming.feed import Feed
from cohortkit.streaming.transactions import start_transactions_stream
from tests.bulky_delivery import (
    ROWS,
    SHARES,
    measure_max_silver_task_rows,
    create_single_partition_session,
    write_large_delivery,
)
from tests.support import (
    Stopped,
    assert_same_rows,
    defined,
    get_query_plan,
    inject_failure,
)

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

QUERIES = [
    "snapshot_feature_backfill",
    "silver_transactions",
    "duplicate_rows",
    "key_uniqueness",
    "column_profile",
]
JOBS = [
    "bronze_to_silver_job",
    "changed_delivery_job",
    "bronze_to_gold_job",
    "current_wave_job",
    "model_evaluation_job",
    "targeting_job",
    "top_priorities",
    "model_promotion_job",
    "pilot_evaluation_job",
]


@pytest.fixture(scope="module")
def delivery(tmp_path_factory) -> str:
    return write_large_delivery(tmp_path_factory.mktemp("bulky"))


@pytest.fixture(scope="module")
def backlog(delivery, tmp_path_factory) -> str:
    """Split the delivery's transactions into ten files and add a duplicate of the first."""
    backlog_dir = tmp_path_factory.mktemp("backlog")
    transactions = pq.read_table(bronze_path(delivery, TRANSACTIONS))
    for i in range(11):
        chunk = transactions.slice(i % 10 * ROWS // 10, ROWS // 10)
        pq.write_table(chunk, backlog_dir / f"{i:02}.parquet")
    return str(backlog_dir)


@pytest.fixture
def narrow(spark):
    return create_single_partition_session(spark)


def get_shuffle_partition_counts(df) -> set[int]:
    return set(
        map(
            int, re.findall(r"hashpartitioning\(.*, (\d+)\), [A-Z]", get_query_plan(df))
        )
    )


def test_coverage_stream_processes_backlog_in_micro_batches(
    narrow, delivery, backlog, tmp_path
):
    query = start_coverage_stream(
        narrow, Feed(backlog, str(tmp_path / "state")), str(tmp_path)
    )
    query.awaitTermination()
    assert max(batch.numInputRows for batch in query.recentProgress) <= ROWS / SHARES
    coverage_df = get_coverage_table(str(tmp_path)).read(narrow)
    assert_same_rows(coverage_df, defined("stream_monthly_coverage", delivery))


def test_file_exceeding_batch_size_increases_state_partitions(
    narrow, delivery, tmp_path
):
    feed = Feed(bronze_path(delivery, TRANSACTIONS), str(tmp_path / "state"))
    query = start_coverage_stream(narrow, feed, str(tmp_path))
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == SHARES
    assert narrow.conf.get(SHUFFLE_PARTITIONS_KEY) == "1"
    coverage_df = get_coverage_table(str(tmp_path)).read(narrow)
    assert_same_rows(coverage_df, defined("stream_monthly_coverage", delivery))


@pytest.mark.parametrize("name", QUERIES)
def test_query_scales_shuffle_partitions_with_input_size(narrow, delivery, name):
    result_df = all_queries()[name](narrow, delivery)
    assert min(get_shuffle_partition_counts(result_df)) >= SHARES
    assert_same_rows(result_df, defined(name, delivery))


def test_scan_partitions_scale_with_input_size(narrow, delivery):
    assert read_bronze(narrow, delivery)[TRANSACTIONS].rdd.getNumPartitions() == SHARES


def test_preserves_user_partition_settings(narrow, delivery):
    user_conf = {
        SHUFFLE_PARTITIONS_KEY: "2",
        "spark.sql.files.maxPartitionBytes": "1g",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1g",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "3",
    }
    for key, value in user_conf.items():
        narrow.conf.set(key, value)
    read_bronze(narrow, delivery)[TRANSACTIONS]
    assert {key: narrow.conf.get(key) for key in user_conf} == user_conf


def test_initial_shuffle_partitions_are_at_least_session_setting(narrow, delivery):
    read_bronze(narrow, delivery)[TRANSACTIONS]
    narrow.conf.set(SHUFFLE_PARTITIONS_KEY, 50)
    assert get_shuffle_partition_counts(
        load_silver(narrow, delivery)[TRANSACTIONS]
    ) == {50}


def test_uses_two_shuffle_partitions_per_scan_partition(narrow, delivery):
    assert get_shuffle_partition_counts(
        load_silver(narrow, delivery)[TRANSACTIONS]
    ) == {2 * SHARES}


@pytest.mark.parametrize("name", JOBS)
def test_job_limits_rows_per_task_when_cleaning_transactions(narrow, delivery, name):
    assert (
        measure_max_silver_task_rows(all_queries()[name], narrow, delivery)
        < 1.3 * ROWS / SHARES
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_does_not_broadcast_large_master_table_keys(
    narrow, delivery, monkeypatch, name
):
    broadcast_keys = []

    def capture_broadcast_keys(df, root: str, table: str) -> None:
        if table == TRANSACTIONS:
            broadcast_keys.extend(
                re.findall(r"BroadcastHashJoin \[(\w+)", get_query_plan(df, "simple"))
            )
            raise Stopped

    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 5000)
    monkeypatch.setattr(silver, "write_table", capture_broadcast_keys)
    with pytest.raises(Stopped):
        all_queries()[name](narrow, delivery)
    assert broadcast_keys == ["merchant_code"]


def test_transaction_stream_processes_backlog_in_micro_batches(
    narrow, delivery, backlog, tmp_path
):
    feed = Feed(backlog, str(tmp_path / "state"))
    silver_root = str(tmp_path / "silver")
    query = start_transactions_stream(
        narrow, feed, load_silver(narrow, delivery), silver_root
    )
    query.awaitTermination()
    assert max(batch.numInputRows for batch in query.recentProgress) <= ROWS / SHARES
    silver_df = silver.read_table(narrow, silver_root, TRANSACTIONS)
    assert_same_rows(silver_df, defined("stream_silver_transactions", delivery))


def test_profile_job_scales_shuffle_partitions_with_input_size(narrow, delivery):
    def assert_partition_counts(spark, root: str, reports: dict) -> None:
        for name in ("key_uniqueness", "column_profile"):
            assert min(get_shuffle_partition_counts(reports[name]())) >= SHARES

    with inject_failure(
        profiling_job, "write_reports", at_call=1, after=assert_partition_counts
    ), pytest.raises(Stopped):
        all_queries()["bronze_profile_job"](narrow, delivery)
