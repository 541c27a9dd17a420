"""Tests for model-based queries against an exact reference solver with the same objective."""

from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from cohortkit.plans.validation import C_VALUES
from cohortkit.queries import modeling
from cohortkit.queries.definitions import inline_dependencies
from tests.brute_force import (
    KEY,
    ExactLogisticRegression,
    compute_auc,
    compute_decile,
    model_table,
)
from tests.support import defined, to_mapping, run_sql, running

QUERIES = [
    "regularization_search",
    "model_evaluation_job",
    "propensity_fit",
    "holdout_scores",
    "model_drivers",
    "model_decile_lift",
    "model_gains_at_depth",
    "score_calibration",
    "challenger_model",
    "candidate_ranking",
    "targeting_job",
    "top_priorities",
    "saved_model_scoring",
    "ranking_audit",
    "next_wave_selection",
    "approx_priority_deciles",
]

FOLDS_SQL = """-- uses: training_population
SELECT customer_id, reference_date, row_number() OVER (
    PARTITION BY target ORDER BY md5('42|' || customer_id), reference_date) % 5 AS fold
FROM training_population
"""


@pytest.fixture(scope="module", params=["sample_delivery", "odd_delivery"])
def delivery(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def result_of(spark, delivery):
    with running(spark, delivery, QUERIES) as get_result:
        yield lambda name, *by: get_result(name).to_pandas().sort_values(
            [*by], ignore_index=True
        )


@pytest.fixture(scope="module")
def training(delivery) -> pd.DataFrame:
    return model_table(delivery).query("population == 'training'")


@pytest.fixture(scope="module")
def candidates(delivery, training) -> pd.DataFrame:
    """Return candidates scored by the reference model fitted on all training rows."""
    df = model_table(delivery).query("population == 'candidate'")
    return df.assign(score=ExactLogisticRegression(training).scores(df)).reset_index()


@pytest.fixture(scope="module")
def holdout_model(training) -> ExactLogisticRegression:
    return ExactLogisticRegression(training.query("split_name == 'fit'"))


@pytest.fixture(scope="module")
def holdout(training, holdout_model) -> pd.DataFrame:
    """Return holdout rows with out-of-sample reference scores and their deciles."""
    df = training.query("split_name == 'holdout'").reset_index()
    df["score"] = holdout_model.scores(df)
    return df.assign(
        decile=compute_decile(df["score"].rank(method="first").astype(int), len(df))
    )


def test_final_model_converges_to_optimum(result_of, training):
    reference = ExactLogisticRegression(training)
    coefficients = result_of("propensity_fit").set_index("input_name")["coefficient"]
    assert set(coefficients.index) == set(reference.coefficients.index)
    loss = reference.objective(coefficients[reference.coefficients.index].to_numpy())
    assert loss <= reference.objective(reference.coefficients.to_numpy()) * (1 + 1e-7)


def test_holdout_is_scored_by_model_trained_on_fit_split(result_of, holdout):
    scores = result_of("holdout_scores", *KEY)
    assert list(scores["customer_id"]) == list(holdout["customer_id"])
    assert list(scores["target"]) == list(holdout["target"])
    assert list(scores["score"]) == pytest.approx(list(holdout["score"]), abs=1e-4)


def test_model_drivers_match_holdout_model_coefficients(result_of, holdout_model):
    coefs = holdout_model.coefficients.drop("intercept").sort_values(
        key=abs, ascending=False
    )
    expected_drivers = {
        "strongest": coefs.head(15),
        "positive": coefs[coefs > 0].head(8),
        "negative": coefs[coefs < 0].head(8),
    }
    drivers = dict(list(result_of("model_drivers", "driver_rank").groupby("list_name")))
    for name, expected in expected_drivers.items():
        assert list(drivers[name]["input_name"]) == list(expected.index)
        assert list(drivers[name]["coefficient"]) == pytest.approx(
            list(expected), abs=1e-3
        )


def test_lift_and_calibration_per_decile(result_of, holdout):
    deciles = holdout.groupby("decile")
    lift, calibration = (
        result_of(x, "decile") for x in ("model_decile_lift", "score_calibration")
    )
    rates = deciles["target"].mean()
    assert list(lift["row_count"]) == list(deciles.size())
    assert list(lift["activations"]) == list(deciles["target"].sum())
    assert list(lift["lift"]) == pytest.approx(list(rates / holdout["target"].mean()))
    gaps = rates - deciles["score"].mean()
    assert list(calibration["gap"]) == pytest.approx(list(gaps), abs=1e-4)


def test_cumulative_gains_use_descending_score_order(result_of, holdout):
    ranked_labels = holdout.sort_values("score", ascending=False, kind="stable")[
        "target"
    ]
    gains = result_of("model_gains_at_depth", "depth_pct")
    assert list(gains["depth_pct"]) == [10, 20, 30, 40, 50]
    for row in gains.itertuples():
        top_labels = ranked_labels.head(-(-len(holdout) * row.depth_pct // 100))
        assert (row.selected_rows, row.activations) == (
            len(top_labels),
            top_labels.sum(),
        )
        assert row.captured_share == pytest.approx(
            top_labels.sum() / ranked_labels.sum()
        )


def test_evaluation_compares_baseline_and_model(result_of, delivery, training, holdout):
    baseline, model = result_of("model_evaluation_job", "approach").itertuples()
    for approach in (baseline, model):
        assert (
            approach.holdout_rows == len(holdout) == len(training) - approach.fit_rows
        )
        assert approach.holdout_rate == pytest.approx(holdout["target"].mean())
    baseline_lift = to_mapping(
        defined("baseline_decile_lift", delivery), "decile", "lift"
    )
    assert baseline.roc_auc == pytest.approx(
        compute_auc(holdout["tx_count"], holdout["target"])
    )
    assert baseline.top_decile_lift == pytest.approx(baseline_lift[10])
    assert model.roc_auc == pytest.approx(
        compute_auc(holdout["score"], holdout["target"]), rel=1e-3
    )
    assert model.top_decile_rate == pytest.approx(
        holdout.query("decile == 10")["target"].mean()
    )


def test_cross_validation_has_no_leakage_between_folds(result_of, delivery, training):
    folds_df = training.merge(
        run_sql(inline_dependencies(FOLDS_SQL), delivery).to_pandas()
    )

    def compute_fold_auc(c: str, fold: int) -> float:
        test_df = folds_df[folds_df["fold"] == fold]
        return compute_auc(
            ExactLogisticRegression(folds_df.drop(test_df.index), float(c)).scores(
                test_df
            ),
            test_df["target"],
        )

    cv_results = (
        result_of("regularization_search").set_index("c_value").loc[list(C_VALUES)]
    )
    expected = [
        np.mean([compute_fold_auc(c, fold) for fold in range(5)]) for c in C_VALUES
    ]
    assert list(cv_results["mean_auc"]) == pytest.approx(expected, rel=1e-3)
    assert list(cv_results.index[cv_results["is_best"]]) == [
        cv_results["mean_auc"].idxmax()
    ]


def test_challenger_scores_every_holdout_row(result_of, holdout):
    scores = result_of("challenger_model", *KEY)
    assert list(scores["customer_id"]) == list(holdout["customer_id"])
    assert scores["score"].between(0, 1).all()


@pytest.mark.parametrize(
    "name", ["candidate_ranking", "targeting_job", "next_wave_selection"]
)
def test_candidates_are_ranked_by_final_model(result_of, candidates, name):
    ranking = result_of(name, "customer_id")
    ranks = ranking["priority_score"].rank(method="first", ascending=False).astype(int)
    assert list(ranking["customer_id"]) == list(candidates["customer_id"])
    assert (ranking["priority_score"] - candidates["score"]).abs().mean() < 1e-4
    assert list(ranking["priority_rank"]) == list(ranks)
    assert list(ranking["priority_decile"]) == list(
        11 - compute_decile(ranks, len(ranks))
    )


def test_top_priorities_returns_top_n_per_request(result_of):
    ranking = result_of("targeting_job", "priority_rank")
    ids_by_request = result_of("top_priorities", "priority_rank").groupby("request")[
        "customer_id"
    ]
    limits = {"none": 100, "abc": 100, "0": 1, "5": 5, "5000": 1000}
    expected = {
        request: list(ranking["customer_id"][:limit])
        for request, limit in limits.items()
    }
    assert ids_by_request.agg(list).to_dict() == expected


def test_reloaded_model_produces_identical_scores(result_of, candidates):
    scores = result_of("saved_model_scoring", "customer_id")
    assert list(scores["loaded_score"]) == list(scores["fresh_score"])
    assert (scores["fresh_score"] - candidates["score"]).abs().mean() < 1e-4


def test_ranking_audit_reports_overall_and_per_decile_stats(result_of, candidates):
    overall, *deciles = result_of("ranking_audit", "priority_decile").itertuples()
    assert overall.customers == len(candidates) == sum(row.customers for row in deciles)
    assert overall.mean_score == pytest.approx(candidates["score"].mean(), rel=1e-3)
    assert overall.p75 == pytest.approx(candidates["score"].quantile(0.75), rel=1e-3)
    assert all(lower.max_score <= upper.min_score for lower, upper in pairwise(deciles))


def test_priority_arm_is_top_decile_and_random_arm_is_one_tenth_its_size(result_of):
    wave = result_of("next_wave_selection")
    arm_sizes = wave["arm"].value_counts()
    assert list(wave["arm"] == "priority") == list(wave["priority_decile"] == 10)
    assert arm_sizes["random"] == -(-arm_sizes["priority"] // 10)


def test_approx_deciles_are_exact_on_small_input(result_of):
    df = result_of("approx_priority_deciles")
    ranks = df["priority_score"].rank(method="min", ascending=False).astype(int)
    assert list(df["approx_decile"]) == list(11 - compute_decile(ranks, len(df)))


def test_training_without_both_classes_raises(spark, empty_delivery):
    with pytest.raises(ValueError, match="needs both values of target"):
        modeling.propensity_fit(spark, empty_delivery)
    with pytest.raises(ValueError, match="needs 5 rows of each target value"):
        modeling.regularization_search(spark, empty_delivery)
