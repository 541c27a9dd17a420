"""Check approximations, samples and model outputs against exact values and simulated effects."""

import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from cohortkit.plans import targeting
from cohortkit.plans.pilot import RAKING_PASSES
from cohortkit.queries.definitions import inline_dependencies
from cohortkit.queries.modeling import challenger_model
from cohortkit.queries.targeting import uplift_ranking
from cohortkit.settings import Settings
from tests.brute_force import (
    ExactLogisticRegression,
    compute_auc,
    model_table,
    compute_raking_weights,
)
from tests.support import (
    assert_same_rows,
    parse_iso_time,
    column,
    defined,
    to_mapping,
    to_records,
    run_sql,
    running,
    write_delivery,
)

QUERIES = [
    "approx_column_cardinality",
    "approx_amount_percentiles",
    "approx_active_customers",
    "control_reweighting",
    "reweighted_pilot_delta",
]


@pytest.fixture(
    scope="module", params=["sample_delivery", "odd_delivery", "empty_delivery"]
)
def delivery(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def result_of(spark, delivery):
    with running(spark, delivery, QUERIES) as get_result:
        yield get_result


def approx_estimate(exact):
    return pytest.approx(exact, rel=0.03, abs=1)


def test_approx_cardinality_is_within_tolerance(result_of, delivery):
    exact, estimated = (
        {(row["table_name"], row["column_name"]): row for row in to_records(report)}
        for report in (
            defined("column_profile", delivery),
            result_of("approx_column_cardinality"),
        )
    )
    assert estimated.keys() == exact.keys()
    for key, row in estimated.items():
        assert row["row_count"] == exact[key]["row_count"]
        assert row["null_count"] == exact[key]["null_count"]
        assert row["approx_distinct"] == approx_estimate(exact[key]["distinct_count"])


def test_approx_percentiles_are_within_rank_error_bound(result_of, delivery):
    transactions = (
        defined("silver_transactions", delivery).to_pandas().dropna(subset="amount")
    )
    groups = {
        **dict(list(transactions.groupby("transaction_type"))),
        "All": transactions,
    }
    estimates = to_records(result_of("approx_amount_percentiles"))
    assert len(estimates) == 6 * sum(len(group) > 0 for group in groups.values())
    for row in estimates:
        amounts = groups[row["transaction_type"]]["amount"]
        quantile = row["per_mille"] / 1000
        assert row["value_count"] == len(amounts)
        assert (amounts < row["approx_amount"]).sum() <= (quantile + 0.001) * len(
            amounts
        ) + 1
        assert (amounts <= row["approx_amount"]).sum() >= (quantile - 0.001) * len(
            amounts
        ) - 1


def test_approx_monthly_and_cumulative_active_customers(result_of, delivery):
    transactions = defined("silver_transactions", delivery).select(
        ["customer_id", "occurred_at"]
    )
    transactions = transactions.to_pandas().dropna()
    customers_by_month = transactions.groupby(
        transactions["occurred_at"].dt.strftime("%Y-%m")
    )["customer_id"]
    estimates = {
        row["year_month"]: row
        for row in to_records(result_of("approx_active_customers"))
    }
    seen_customers = set()
    for month, customers in customers_by_month:
        seen_customers.update(customers)
        estimate = estimates.pop(month)
        assert estimate["approx_customers"] == approx_estimate(customers.nunique())
        assert estimate["approx_customers_to_date"] == approx_estimate(
            len(seen_customers)
        )
    assert not estimates


def test_control_weights_and_weighted_delta_match_brute_force(result_of, delivery):
    members = to_records(
        run_sql(
            inline_dependencies("-- uses: member_changes\nFROM member_changes"),
            delivery,
        )
    )
    treated, controls = (
        [row for row in members if row["cohort_group"] == group]
        for group in ("treated", "control")
    )
    covariates = ["city", "acquisition_channel", "activity_band"]
    weights = compute_raking_weights(treated, controls, covariates, RAKING_PASSES)
    expected = {
        row["customer_id"]: weight
        for row, weight in zip(controls, weights, strict=True)
    }
    actual = to_mapping(result_of("control_reweighting"), "customer_id", "weight")
    assert actual == pytest.approx(expected)

    arms = {"treated": (treated, None), "control": (controls, weights)}
    expected_deltas = {
        group: np.average([row["tx"] for row in rows], weights=arm_weights)
        for group, (rows, arm_weights) in arms.items()
        if rows
    }
    deltas = to_mapping(result_of("reweighted_pilot_delta"), "cohort_group", "tx_delta")
    assert deltas == pytest.approx(expected_deltas)


def test_challenger_auc_is_comparable_to_exact_logistic_regression(
    spark, larger_delivery
):
    splits = dict(list(model_table(larger_delivery).groupby("split_name")))
    baseline_auc = compute_auc(
        ExactLogisticRegression(splits["fit"]).scores(splits["holdout"]),
        splits["holdout"]["target"],
    )
    scores = challenger_model(spark, larger_delivery).toArrow()
    assert compute_auc(scores["score"], scores["target"]) > max(
        baseline_auc - 0.03, 0.55
    )


def test_most_active_candidate_has_low_uplift(spark, larger_delivery):
    candidates = model_table(larger_delivery).query("population == 'candidate'")
    most_active_id = candidates.nlargest(1, "tx_count")["customer_id"].item()
    deciles = to_mapping(
        uplift_ranking(spark, larger_delivery), "customer_id", "uplift_decile"
    )
    assert deciles[most_active_id] <= 5


def test_uplift_ranks_every_candidate_in_edge_case_data(spark, odd_delivery):
    scores = to_mapping(
        uplift_ranking(spark, odd_delivery), "customer_id", "uplift_score"
    )
    assert set(scores) == set(
        column(defined("candidate_population", odd_delivery), "customer_id")
    )
    assert all(abs(score) <= 60 for score in scores.values())


def test_random_arm_is_independent_of_score_and_partitioning(spark):
    scores = spark.range(90_000).selectExpr(
        "string(id) AS customer_id", "id AS priority_score"
    )
    ranking = targeting.ranking(scores)
    random_arm = targeting.next_wave(ranking).where("arm = 'random'")
    per_decile = Counter(column(random_arm, "priority_decile"))
    assert per_decile.total() == 900
    assert all(60 < per_decile[decile] < 140 for decile in range(1, 10))
    assert_same_rows(
        random_arm, targeting.next_wave(ranking.repartition(3)).where("arm = 'random'")
    )


# Synthetic bank: "busy" customers are the most active, but a card only adds uplift in "quiet".
USUAL_DAYS = {"busy": 12, "quiet": 3}
EXTRA_DAYS = {"busy": 0, "quiet": 8}


def write_synthetic_delivery(
    folder, num_customers: int, channels: int = 1, followed_days: int = 60
) -> str:
    rng = random.Random(4)
    pilot_start = parse_iso_time("2026-05-01")
    customers, cards, transactions = [], [], []
    for i in range(num_customers):
        city = rng.choice(list(USUAL_DAYS))
        has_card = i % 2
        customer_key = {"customer_id": f"{city}-{i}"}
        profile = {"city": city, "acquisition_channel": str(i % channels)}
        customers.append({**customer_key, **profile, "registered_at": "2025-01-01"})
        cards.append({**customer_key, "card_type": "v", "issued_at": "2025-01-02"})
        cards += [
            {**customer_key, "card_type": "f", "issued_at": "2026-05-01"}
        ] * has_card
        active_days = rng.sample(range(-60, 0), USUAL_DAYS[city] + rng.randint(-2, 2))
        active_days += rng.sample(
            range(60), USUAL_DAYS[city] + has_card * EXTRA_DAYS[city]
        )
        transactions += [
            {
                **customer_key,
                "transaction_id": str(day),
                "occurred_at": f"{pilot_start + timedelta(day):%F}",
            }
            for day in active_days
            if day < followed_days
        ]
    return write_delivery(
        folder, customers=customers, cards=cards, transactions=transactions
    )


@pytest.mark.parametrize(
    "snapshot", ["2026-05-01", "2026-06-29"], ids=["pilot", "end of feed"]
)
def test_uplift_ranks_by_treatment_effect_not_baseline_activity(
    spark, tmp_path, snapshot
):
    folder = write_synthetic_delivery(tmp_path, 1600)
    settings = Settings(snapshot=parse_iso_time(snapshot))
    ranking = (
        uplift_ranking(spark, folder, settings).toPandas().sort_values("uplift_rank")
    )
    cities = ranking["customer_id"].str.split("-").str[0]
    assert list(ranking["uplift_rank"]) == list(range(1, 801))
    assert list(cities) == sorted(cities, reverse=True)
    effects = ranking.groupby(cities)["uplift_score"].mean().to_dict()
    assert effects == pytest.approx(EXTRA_DAYS, abs=0.5)


def test_uplift_handles_high_cardinality_features(spark, tmp_path):
    assert (
        uplift_ranking(
            spark, write_synthetic_delivery(tmp_path, 6000, channels=5001)
        ).count()
        == 3000
    )


def test_uplift_raises_on_incomplete_followup_period(spark, tmp_path):
    with pytest.raises(ValueError, match="whom the feed follows for 60 days"):
        uplift_ranking(spark, write_synthetic_delivery(tmp_path, 100, followed_days=45))
