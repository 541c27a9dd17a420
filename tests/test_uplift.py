"""Uplift tests for periods that start mid-day, where N days span N + 1 calendar dates."""

from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortkit.plans import pilot, wave
from cohortkit.queries.targeting import uplift_ranking
from cohortkit.queries.wave import uplift_validation
from cohortkit.sources.schemas import CARDS, TRANSACTIONS
from tests.support import (
    Stopped,
    parse_iso_time,
    to_mapping,
    get_query_plan,
    create_raw_table,
    to_records,
    inject_failure,
    write_delivery,
)

RECIPIENTS, CONTROLS = ([f"{group}-{i}" for i in range(4)] for group in "RC")


def make_twice_daily_transactions(customer_ids: list[str], start: str) -> list[dict]:
    timestamps = [
        str(parse_iso_time(start) + timedelta(hours=12 * step)) for step in range(120)
    ]
    return [
        {
            "transaction_id": f"{customer_id} {ts}",
            "customer_id": customer_id,
            "occurred_at": ts,
        }
        for customer_id in customer_ids
        for ts in timestamps
    ]


@pytest.fixture
def noon_pilot(tmp_path) -> str:
    """Write a synthetic pilot that starts at noon.

    Recipients are active on all 61 calendar dates; controls have no transactions.
    """
    noon = "2026-05-01 12:00:00"
    customer_ids = RECIPIENTS + CONTROLS
    cards = [
        {"customer_id": x, "card_type": "v", "issued_at": "2025-01-02"}
        for x in customer_ids
    ]
    cards += [
        {"customer_id": x, "card_type": "f", "issued_at": noon} for x in RECIPIENTS
    ]
    return write_delivery(
        tmp_path,
        customers=[
            {"customer_id": x, "registered_at": f"2024-01-1{x[-1]}"}
            for x in customer_ids
        ],
        cards=cards,
        transactions=make_twice_daily_transactions(RECIPIENTS, noon),
    )


def test_recipient_active_on_every_date_counts_as_always_active(spark, noon_pilot):
    scores = to_mapping(
        uplift_ranking(spark, noon_pilot), "customer_id", "uplift_score"
    )
    assert scores == pytest.approx(dict.fromkeys(CONTROLS, 60), abs=0.01)


def test_validation_counts_every_calendar_date_in_period(spark, noon_pilot):
    noon = "2026-12-01 12:00:00"
    arms = ["random", "random", "waiting", "waiting"]
    assignments = [
        {
            "assignment_id": i,
            "customer_id": customer_id,
            "arm": arms[i],
            "assigned_at": noon,
        }
        for i, customer_id in enumerate(CONTROLS)
    ]
    extracts = {
        "assignments": pa.Table.from_pylist(assignments),
        "cards": create_raw_table(CARDS, []),
        "transactions": create_raw_table(
            TRANSACTIONS, make_twice_daily_transactions(CONTROLS[:2], noon)
        ),
    }
    for name, table in extracts.items():
        pq.write_table(table, f"{noon_pilot}/wave_{name}.parquet")
    deciles = {
        row["uplift_decile"]: row
        for row in to_records(uplift_validation(spark, noon_pilot))
    }
    assert sorted(deciles) == list(range(11))
    assert deciles[0] == {
        "uplift_decile": 0,
        "random_customers": 2,
        "waiting_customers": 2,
        "predicted_uplift": pytest.approx(60, abs=0.01),
        "observed_uplift": 61,
        "std_error": 0,
    }


def test_validation_does_not_broadcast_members_even_for_small_files(spark, tmp_path):
    # The assignment and ranking are synthetic test data.
    assignments = [{"customer_id": "C-0", "arm": "random", "assigned_at": "2026-12-01"}]
    pq.write_table(
        pa.Table.from_pylist(assignments), tmp_path / "wave_assignments.parquet"
    )
    pq.write_table(
        create_raw_table(TRANSACTIONS, []), tmp_path / "wave_transactions.parquet"
    )
    ranking_df = spark.range(4).selectExpr(
        "concat('C-', id) AS customer_id",
        "double(id) AS uplift_score",
        "1 AS uplift_decile",
    )

    def assert_members_not_broadcast(tables, members_df, *_) -> None:
        assert to_mapping(members_df, "customer_id", "uplift_score") == {"C-0": 0}
        assert "Broadcast" not in get_query_plan(members_df)

    with inject_failure(
        pilot, "member_panel", at_call=1, after=assert_members_not_broadcast
    ), pytest.raises(Stopped):
        wave.uplift_validation(wave.Wave.read(spark, str(tmp_path)), ranking_df)
