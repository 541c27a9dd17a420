"""Tests on tiny deliveries with hand-calculated expected results. All data is synthetic."""

from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortkit.jobs.cleaning import run_cleaning
from cohortkit.jobs.late_customers import run_customer_merge
from cohortkit.jobs.profiling import run_profiling
from cohortkit.queries import cleaning, features, pilot, profiling, quality, rollout
from cohortkit.settings import Settings
from cohortkit.sources.bronze import bronze_path
from cohortkit.sources.schemas import CARDS, CUSTOMERS, TRANSACTIONS
from tests.support import (
    parse_iso_time,
    column,
    to_mapping,
    create_raw_table,
    to_records,
    write_delivery,
)


def make_card(
    customer_id: str,
    card_type: str,
    issued_at: str | None,
    activated_at: str | None = None,
) -> dict:
    timestamps = {"issued_at": issued_at, "activated_at": activated_at}
    return {"customer_id": customer_id, "card_type": card_type, **timestamps}


def make_transaction(customer_id: str, occurred_at: str, amount: int = 1) -> dict:
    return dict(
        transaction_id=occurred_at,
        customer_id=customer_id,
        occurred_at=occurred_at,
        amount=str(amount),
    )


def master(*customer_ids: str) -> list[dict]:
    return [
        {"customer_id": customer_id, "registered_at": "2025-01-01"}
        for customer_id in customer_ids
    ]


def test_label_window_ends_one_second_short_of_31_days(spark, tmp_path):
    expected_labels = {
        "2026-05-01 09:59:59": 0,
        "2026-05-01 10:00:00": 1,
        "2026-06-01 09:59:59": 1,
        "2026-06-01 10:00:00": 0,
        "never": 0,
    }
    cards = [make_card(ts, "f", "2026-05-01 10:00:00", ts) for ts in expected_labels]
    folder = write_delivery(tmp_path, cards=cards)
    assert (
        to_mapping(features.conversion_label(spark, folder), "customer_id", "target")
        == expected_labels
    )
    longer_window_df = features.conversion_label(spark, folder, Settings(label_days=31))
    assert sum(column(longer_window_df, "target")) == 3


def test_period_boundaries_and_treated_customer_with_null_issue_date(spark, tmp_path):
    amounts = {
        "2026-03-11 11:59:59": 1,
        "2026-03-11 12:00:00": 2,
        "2026-05-10 11:59:59": 4,
        "2026-05-10 12:00:00": -8,
        "2026-07-09 11:59:59": 16,
        "2026-07-09 12:00:00": 32,
    }
    issue_times = {"dated": "2026-05-10 12:00:00", "undated": None}
    folder = write_delivery(
        tmp_path,
        customers=master(*issue_times),
        cards=[
            make_card(customer_id, card_type, ts)
            for customer_id, ts in issue_times.items()
            for card_type in "fv"
        ],
        transactions=[
            make_transaction(customer_id, *entry)
            for customer_id in issue_times
            for entry in amounts.items()
        ],
    )
    panel = to_records(pilot.period_panel(spark, folder))
    assert {
        (row["customer_id"], row["period"]): row["total_amount"] for row in panel
    } == {
        ("dated", "pre"): 6,
        ("dated", "post"): 24,
        ("undated", "pre"): 0,
        ("undated", "post"): 0,
    }
    (treated,) = to_records(pilot.pre_post_delta(spark, folder))
    assert (treated["customers"], treated["tx_delta"], treated["amount_delta"]) == (
        2,
        0,
        9,
    )


def test_median_index_date_keeps_subsecond_precision(spark, tmp_path):
    issue_times = {"a": "2026-05-01 10:00:00", "b": "2026-05-01 10:00:01"}
    cards = [
        make_card(customer_id, card_type, ts)
        for customer_id, ts in issue_times.items()
        for card_type in "fv"
    ]
    folder = write_delivery(tmp_path, customers=master(*issue_times), cards=cards)
    (median,) = to_records(rollout.median_index_date(spark, folder))
    assert parse_iso_time("2026-05-01 10:00:00.5") in median.values()


@pytest.mark.parametrize(
    ("first", "last", "recommended"),
    [
        (date(2026, 1, 1), date(2026, 6, 15), [date(2026, 6, 1)]),
        (date(2026, 1, 1), date(2026, 6, 29), [date(2026, 6, 1)]),
        (date(2026, 5, 2), date(2026, 6, 30), [date(2026, 7, 1)]),
        (date(2026, 5, 3), date(2026, 6, 30), []),
    ],
)
def test_snapshot_requires_full_lookback_window(
    spark, tmp_path, first, last, recommended
):
    transactions = [
        make_transaction("a", str(first + timedelta(day)))
        for day in range((last - first).days + 1)
    ]
    readiness = quality.snapshot_readiness(
        spark, write_delivery(tmp_path, transactions=transactions)
    )
    assert column(readiness.filter("is_recommended"), "snapshot") == recommended


def test_customer_merge_reports_counts_per_table(spark, tmp_path):
    cardholders = ["known", "late", "late", "never", None]
    cards = [
        make_card(customer_id, "v", f"2026-01-0{day}")
        for day, customer_id in enumerate(cardholders, start=1)
    ]
    delivery = write_delivery(
        tmp_path,
        customers=master("known"),
        cards=cards,
        transactions=[make_transaction("late", "2026-02-01")],
    )
    run_cleaning(spark, delivery, f"{tmp_path}/silver")
    pq.write_table(
        create_raw_table(CUSTOMERS, master("known", "late")), tmp_path / "later.parquet"
    )
    report = run_customer_merge(
        spark, f"{tmp_path}/later.parquet", f"{tmp_path}/silver"
    )
    assert sorted(map(tuple, report.collect())) == [
        ("silver_cards", 5, 3, 1, 2),
        ("silver_marketing_interactions", 0, 0, 0, 0),
        ("silver_transactions", 1, 1, 0, 1),
    ]


def test_reads_raw_files_with_any_name_from_nested_and_partitioned_folders(
    spark, tmp_path
):
    cards = create_raw_table(
        CARDS, [make_card("a", "f", None), make_card("b", "v", None)]
    )
    nested_dir = tmp_path / "nested" / "bronze_cards" / "2026"
    nested_dir.mkdir(parents=True)
    pq.write_table(cards[:1], nested_dir / "000000_0")
    pq.write_table(cards[1:], nested_dir.parent / "rest.parquet")
    pq.write_to_dataset(cards, tmp_path / "partitioned" / "bronze_cards", ["card_type"])
    for layout in ("nested", "partitioned"):
        segments = rollout.ownership_segments(spark, str(tmp_path / layout))
        assert to_mapping(segments, "customer_id", "has_physical") == {
            "a": True,
            "b": False,
        }


class TestChangedColumns:
    @pytest.fixture
    def folder(self, tmp_path) -> str:
        """Write a delivery with schema drift: two extra card columns and no transaction amount."""
        folder = write_delivery(tmp_path)
        cards = create_raw_table(CARDS, [make_card("a", "v", "2026-01-01")] * 3)
        cards = cards.append_column("sent.by post", pa.array([" Yes", "N/A", None]))
        cards = cards.append_column("fee", pa.array([1.5, float("nan"), float("nan")]))
        pq.write_table(cards, bronze_path(folder, CARDS))
        transactions = create_raw_table(
            TRANSACTIONS, [make_transaction("a", "2026-01-01")]
        ).drop_columns("amount")
        pq.write_table(transactions, bronze_path(folder, TRANSACTIONS))
        return folder

    @pytest.mark.parametrize(
        "query",
        [pilot.pre_post_delta, cleaning.silver_transactions, cleaning.type_amounts],
    )
    def test_query_raises_on_missing_column(self, spark, folder, query):
        with pytest.raises(
            ValueError, match="bronze_transactions lacks the columns amount"
        ):
            query(spark, folder)

    def test_profiles_reflect_actual_schema(self, spark, folder, tmp_path):
        summary = run_profiling(spark, folder, f"{tmp_path}/reports")
        for report in (summary, profiling.table_overview(spark, folder)):
            counts = to_mapping(report, "table_name", "column_count")
            assert (counts["bronze_cards"], counts["bronze_transactions"]) == (8, 6)
        assert to_mapping(summary, "table_name", "duplicate_rows")["bronze_cards"] == 0
        schema_check = to_records(pq.read_table(tmp_path / "reports" / "schema_check"))
        assert {
            x["column_name"]: x["status"] for x in schema_check if x["status"] != "same"
        } == {
            "sent.by post": "added",
            "fee": "added",
            "amount": "missing",
        }
        profile = {
            x["column_name"]: x
            for x in to_records(profiling.column_profile(spark, folder))
        }
        estimates = profiling.approx_column_cardinality(spark, folder)
        assert "amount" not in profile and set(column(estimates, "column_name")) == set(
            profile
        )
        metrics = ("data_type", "null_count", "token_count", "distinct_count")
        assert [profile["sent.by post"][x] for x in metrics] == ["string", 1, 1, 2]
        assert [profile["fee"][x] for x in metrics] == ["double", 0, 0, 2]
        assert column(cleaning.null_tokens(spark, folder), "column_name") == [
            "sent.by post"
        ]

    def test_cleaning_passes_through_added_columns(self, spark, folder):
        cards = cleaning.silver_cards(spark, folder)
        assert cards.columns[-3:] == ["is_orphan_customer", "sent.by post", "fee"]
        assert sorted(column(cards, "sent.by post"), key=str) == [" Yes", None]
