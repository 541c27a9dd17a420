"""Tests that large-table paths (salted joins, many ranges, no broadcasts) preserve results."""

from functools import partial

import pytest

from cohortkit.operators import skew
from cohortkit.sources import layer
from tests.support import assert_same_rows, defined, running

QUERIES = [
    "bronze_to_silver_job",
    "silver_cards",
    "collision_records",
    "amount_distribution",
    "nearest_prior_contact",
    "median_index_date",
    "event_periods",
    "period_summary",
    "pilot_spend_by_category",
    "eligibility_violations",
    "lookback_features",
    "snapshot_feature_backfill",
    "stratified_split",
    "baseline_ranking",
    "stream_silver_transactions",
]


@pytest.mark.usefixtures("spread_out")
def test_results_are_independent_of_partitioning(spark, odd_delivery, monkeypatch):
    detect_skew = partial(skew.find_hot_keys, min_slice_rows=20, sample_share=0.5)
    monkeypatch.setattr(
        layer, "find_hot_keys", lambda df, key: detect_skew(df.repartition(2), key)
    )
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    with running(spark, odd_delivery, QUERIES) as get_result:
        for name in QUERIES:
            assert_same_rows(get_result(name), defined(name, odd_delivery))
