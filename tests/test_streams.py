"""Tests that streaming output matches batch output regardless of arrival order or restarts."""

from dataclasses import replace
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cohortkit.jobs.cleaning import run_cleaning
from cohortkit.operators import skew
from cohortkit.queries.delivery import load_silver
from cohortkit.settings import Settings
from cohortkit.sources import silver
from cohortkit.sources.schemas import (
    CARDS,
    ORPHAN_FLAG,
    TABLE_COLUMNS,
    TRANSACTIONS,
    get_silver_columns,
)
from cohortkit.sources.updates import KeyedTable
from cohortkit.streaming.coverage import get_coverage_table, start_coverage_stream
from cohortkit.streaming.features import read_features, start_features_stream
from cohortkit.streaming.feed import Feed
from cohortkit.streaming.ownership import get_holder_table, start_ownership_stream
from cohortkit.streaming.transactions import start_transactions_stream
from tests.odd_delivery import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    column,
    defined,
    to_mapping,
    get_query_plan,
    create_raw_table,
    inject_failure,
    write_delivery,
)


@pytest.fixture
def feed(tmp_path) -> Feed:
    (tmp_path / "arriving").mkdir()
    return Feed(f"{tmp_path}/arriving", f"{tmp_path}/state", max_files=1)


@pytest.fixture
def output(tmp_path) -> str:
    return f"{tmp_path}/output"


def write_feed_files(feed: Feed, table: str) -> None:
    """Write three files with duplicates and late rows across them; the last has only two rows.

    The file names have no extension, as with some exporters.
    """
    rows = generate_edge_case_tables()[table]
    for start, end in pairwise([0, len(rows) // 2, len(rows) - 2, len(rows)]):
        pq.write_table(
            create_raw_table(table, rows[start:end]), f"{feed.source}/{start:06}_0"
        )


def run_with_restart(start_stream, failure) -> None:
    with failure, pytest.raises(StreamingQueryException, match="Stopped"):
        start_stream().awaitTermination()
    start_stream().awaitTermination()


def stop_before_storing(call: int):
    return inject_failure(KeyedTable, "upsert", at_call=call)


def stop_after_storing(call: int):
    return inject_failure(KeyedTable, "upsert", at_call=call, after=KeyedTable.upsert)


def test_replayed_batch_does_not_duplicate_transactions(
    spark, odd_delivery, feed, output
):
    write_feed_files(feed, TRANSACTIONS)
    parents = load_silver(spark, odd_delivery)
    failure = inject_failure(
        silver, "write_transaction_batch", 2, after=silver.write_transaction_batch
    )
    run_with_restart(
        lambda: start_transactions_stream(spark, feed, parents, output), failure
    )
    actual_df = silver.read_table(spark, output, TRANSACTIONS)
    assert_same_rows(actual_df, defined("silver_transactions", odd_delivery))


def test_stream_deduplicates_against_batch_output(
    spark, odd_delivery, feed, output, tmp_path
):
    tables = generate_edge_case_tables()
    rows = tables.pop(TRANSACTIONS)
    run_cleaning(
        spark, write_delivery(tmp_path, transactions=rows[:2000], **tables), output
    )
    pq.write_table(
        create_raw_table(TRANSACTIONS, rows[1500:]), f"{feed.source}/rest.parquet"
    )
    start_transactions_stream(
        spark, feed, silver.read_silver(spark, output), output
    ).awaitTermination()
    actual_df = silver.read_table(spark, output, TRANSACTIONS)
    assert_same_rows(actual_df, defined("silver_transactions", odd_delivery))


@pytest.mark.parametrize("is_master_large", [False, True])
def test_batch_is_computed_once_and_cached_only_when_sampled(
    spark, odd_delivery, feed, output, monkeypatch, is_master_large
):
    original_write = silver.write_transaction_batch
    plans = []

    def spy_on_write(df, root: str, batch: str) -> None:
        assert not df.is_cached
        plans.append(get_query_plan(df, "simple"))
        original_write(df, root, batch)

    monkeypatch.setattr(silver, "write_transaction_batch", spy_on_write)
    if is_master_large:
        monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    rows = generate_edge_case_tables()[TRANSACTIONS]
    for i in range(2):
        pq.write_table(create_raw_table(TRANSACTIONS, rows[i::2]), f"{feed.source}/{i}")
        stream = start_transactions_stream(
            spark, feed, load_silver(spark, odd_delivery), output
        )
        stream.awaitTermination()
        assert stream.lastProgress.stateOperators[0].numRowsUpdated <= len(rows[i::2])
    assert ["InMemoryTableScan" in plan for plan in plans] == [is_master_large] * 2
    actual_df = silver.read_table(spark, output, TRANSACTIONS)
    assert_same_rows(actual_df, defined("silver_transactions", odd_delivery))


def test_stream_output_is_sorted_by_time_and_partitioned_by_orphan_flag(
    spark, odd_delivery, feed, output
):
    write_feed_files(feed, TRANSACTIONS)
    start_transactions_stream(
        spark, feed, load_silver(spark, odd_delivery), output
    ).awaitTermination()
    table_dir = Path(output, TRANSACTIONS)
    dir_flag_pairs = set()
    for path in table_dir.rglob("*.parquet"):
        arrow_table = pq.ParquetFile(path).read()
        timestamps = [ts for ts in column(arrow_table, "occurred_at") if ts]
        assert timestamps == sorted(timestamps)
        assert arrow_table.column_names == get_silver_columns(TRANSACTIONS)
        in_orphan_dir = path.is_relative_to(table_dir / silver.ORPHAN_FOLDER)
        dir_flag_pairs |= {
            (in_orphan_dir, flag) for flag in column(arrow_table, ORPHAN_FLAG)
        }
    assert dir_flag_pairs == {(False, False), (True, True)}


def test_replayed_batch_removes_stale_orphan_rows(spark, feed, output, tmp_path):
    # Synthetic rows: an exact duplicate, a repeated ID with no customer, and an all-null row.
    valid_row = {"transaction_id": "T1", "customer_id": "A"}
    rows = [valid_row, valid_row, {"transaction_id": "T1"}, {}]
    pq.write_table(create_raw_table(TRANSACTIONS, rows), f"{feed.source}/first")
    empty_parents = load_silver(spark, write_delivery(tmp_path / "early"))
    late_delivery = write_delivery(
        tmp_path / "late", customers=[{"customer_id": "A"}], transactions=rows
    )
    failure = inject_failure(
        silver, "write_transaction_batch", 1, after=silver.write_transaction_batch
    )
    with failure, pytest.raises(StreamingQueryException, match="Stopped"):
        start_transactions_stream(spark, feed, empty_parents, output).awaitTermination()
    assert (
        silver.read_table(spark, output, TRANSACTIONS).filter(ORPHAN_FLAG).count() == 1
    )
    start_transactions_stream(
        spark, feed, load_silver(spark, late_delivery), output
    ).awaitTermination()
    actual_df = silver.read_table(spark, output, TRANSACTIONS)
    assert_same_rows(actual_df, defined("silver_transactions", late_delivery))


def test_empty_batch_writes_empty_table(spark, odd_delivery, feed, output):
    pq.write_table(create_raw_table(TRANSACTIONS, []), f"{feed.source}/empty")
    start_transactions_stream(
        spark, feed, load_silver(spark, odd_delivery), output
    ).awaitTermination()
    actual_df = silver.read_whole_table(spark, output, TRANSACTIONS)
    assert (actual_df.count(), actual_df.columns) == (
        0,
        get_silver_columns(TRANSACTIONS),
    )


@pytest.mark.parametrize("stop", [stop_before_storing, stop_after_storing])
def test_monthly_coverage_counts_rows_exactly_once(
    spark, odd_delivery, feed, output, stop
):
    write_feed_files(feed, TRANSACTIONS)
    run_with_restart(lambda: start_coverage_stream(spark, feed, output), stop(2))
    actual_df = get_coverage_table(output).read(spark)
    assert_same_rows(actual_df, defined("stream_monthly_coverage", odd_delivery))


def test_coverage_state_key_has_single_epoch_seconds_column(spark, feed, output):
    row = {"transaction_id": "T1", "customer_id": "A", "occurred_at": "1970-01-02"}
    pq.write_table(create_raw_table(TRANSACTIONS, [row]), f"{feed.source}/first")
    start_coverage_stream(spark, feed, output).awaitTermination()
    keys_df = (
        spark.read.format("statestore").load(feed.state("checkpoint")).select("key.*")
    )
    assert len(keys_df.drop("is_pair").columns) == len(TABLE_COLUMNS[TRANSACTIONS])
    assert to_mapping(keys_df, "is_pair", "_second") == {False: 86_400, True: 0}


def test_coverage_deduplicates_by_second_and_handles_month_boundaries(
    spark, feed, output
):
    # Synthetic rows without transaction IDs or amounts. The first has the same values as its
    # customer-month pair.
    initial = [
        "2026-05-01",
        "2026-05-01 00:00:01",
        "2026-04-30 23:59:59",
        "1969-12-31 23:59:59",
    ]
    late = ["1777593600999", "01/05/2026 00:00:01", "0001-01-01", "never", None]
    for i, timestamps in enumerate([initial, late]):
        rows = [
            {"customer_id": customer, "occurred_at": ts}
            for ts in timestamps
            for customer in ("A", None)
        ]
        pq.write_table(create_raw_table(TRANSACTIONS, rows), f"{feed.source}/{i}")
    start_coverage_stream(spark, feed, output).awaitTermination()
    actual_rows = get_coverage_table(output).read(spark).collect()
    assert {month: metrics for month, *metrics in actual_rows} == {
        "2026-05": [4, 0, 4, 1],
        **{
            month: [2, 0, 2, 1]
            for month in ("2026-04", "1969-12", "0001-01", "undated")
        },
    }


def test_ownership_stream_handles_late_and_duplicate_cards(
    spark, odd_delivery, feed, output
):
    write_feed_files(feed, CARDS)
    run_with_restart(
        lambda: start_ownership_stream(spark, feed, output), stop_after_storing(2)
    )
    actual_df = get_holder_table(output).read(spark)
    assert_same_rows(actual_df, defined("stream_ownership_segments", odd_delivery))


def test_features_stream_deduplicates_rows_and_timestamps(
    spark, odd_delivery, feed, output
):
    write_feed_files(feed, TRANSACTIONS)
    parents = load_silver(spark, odd_delivery)
    run_with_restart(
        lambda: start_features_stream(spark, feed, parents, output),
        stop_after_storing(3),
    )
    actual_df = read_features(spark, output)
    assert_same_rows(actual_df, defined("stream_candidate_features", odd_delivery))


def test_restart_rejects_changed_settings_output_or_state(
    spark, odd_delivery, feed, output
):
    parents = load_silver(spark, odd_delivery)
    start_features_stream(spark, feed, parents, output).awaitTermination()
    with pytest.raises(ValueError, match="was started with"):
        start_features_stream(spark, feed, parents, output, Settings(lookback_days=30))
    with pytest.raises(ValueError, match="was started with"):
        start_features_stream(spark, feed, parents, f"{output}-elsewhere")
    with pytest.raises(ValueError, match="was not written with the state"):
        start_features_stream(
            spark, replace(feed, state_root=f"{output}-state"), parents, output
        )


def test_feed_with_missing_column_is_rejected(spark, feed, output):
    pq.write_table(
        create_raw_table(TRANSACTIONS, []).drop_columns("amount"),
        f"{feed.source}/first",
    )
    with pytest.raises(ValueError, match="lacks the columns amount"):
        start_coverage_stream(spark, feed, output)


def test_state_updates_and_writes_stay_incremental_over_many_batches(
    spark, configure, odd_delivery, feed, output
):
    configure({"spark.sql.shuffle.partitions": "2"})
    rows = generate_edge_case_tables()[TRANSACTIONS]
    num_batches = 22
    for i in range(num_batches):
        pq.write_table(
            create_raw_table(TRANSACTIONS, rows[i::num_batches]), f"{feed.source}/{i}"
        )
    parents = load_silver(spark, odd_delivery)
    with stop_after_storing(8), pytest.raises(StreamingQueryException, match="Stopped"):
        start_features_stream(spark, feed, parents, output).awaitTermination()
    stream = start_features_stream(spark, feed, parents, output)
    stream.awaitTermination()
    expected = defined("stream_candidate_features", odd_delivery)
    assert_same_rows(read_features(spark, output), expected)

    for progress in stream.recentProgress:
        assert progress.stateOperators[0].numRowsUpdated <= 2 * progress.numInputRows
    dir_names = [path.name for path in Path(output, "candidate_features").iterdir()]
    assert len(dir_names) == num_batches + 1
    assert sum(name.startswith("batch-") for name in dir_names) >= num_batches // 2


def test_small_upserts_do_not_rewrite_large_table(spark, output):
    def sum_by_id(df):
        return df.groupBy("id").sum("n").toDF("id", "n")

    table = KeyedTable(output, "id long, n long", sum_by_id)
    table.upsert(0, spark.range(50_000).selectExpr("id", "1L AS n"))
    for batch_id in (1, 2, 3, 3):
        table.upsert(batch_id, spark.range(batch_id).selectExpr("id", "10L AS n"))
    row_counts = {
        path.name: pq.read_table(path).num_rows for path in Path(output).iterdir()
    }
    assert row_counts == {"through-0": 50_000, "batch-1": 1, "batch-2": 2, "batch-3": 3}
    assert to_mapping(table.read(spark).filter("id < 4"), "id", "n") == {
        0: 31,
        1: 21,
        2: 11,
        3: 1,
    }
