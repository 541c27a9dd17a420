import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortkit.operators.drift import population_stability_index
from cohortkit.operators.evaluation import decile_lift, gains_at_depth, roc_auc
from cohortkit.operators.statistics import describe, standardized_difference
from tests.support import assert_same_rows, create_df, to_mapping, to_records

pytestmark = pytest.mark.usefixtures("spread_out")


def test_summary_statistics_match_numpy(spark):
    rng = np.random.default_rng(5)
    samples = {
        "spread": rng.lognormal(size=700).tolist(),
        "tied": rng.integers(0, 3, size=400).astype(float).tolist(),
        "far_from_zero": (1e12 + rng.integers(0, 100, size=50)).tolist(),
        None: [1.0, 2.0],
    }
    rows = [
        (name, value) for name, values in samples.items() for value in [*values, None]
    ]
    quantiles = {"low": 0.0, "median": 0.5, "tail": 0.995, "high": 1.0}
    df = create_df(spark, "name string, x double", rows)
    summaries = to_records(describe(df, "x", quantiles, ["name"]))
    assert len(summaries) == len(samples)
    for summary in summaries:
        values = np.array(samples[summary.pop("name")])
        assert summary == pytest.approx(
            {
                "value_count": len(values),
                "missing_count": 1,
                "mean_value": values.mean(),
                "std_value": values.std(ddof=1),
                "min_value": values.min(),
                **{
                    name: np.quantile(values, quantile)
                    for name, quantile in quantiles.items()
                },
                "max_value": values.max(),
            },
            rel=1e-9,
        )


@pytest.mark.parametrize(
    ("treated", "control", "expected"),
    [([2, 4], [1, 3], 0.5**0.5), ([0.1] * 30, [0.7] * 30, 0), ([2], [1, 3], None)],
)
def test_standardized_difference(spark, treated, control, expected):
    rows = [(True, x) for x in treated] + [(False, x) for x in control]
    df = create_df(spark, "treated boolean, x double", rows)
    balance = standardized_difference(df, ["x"], F.col("treated"))
    assert to_mapping(balance, "metric", "smd") == {"x": pytest.approx(expected)}


def test_auc_matches_pairwise_comparison(spark):
    rng = np.random.default_rng(6)
    labels = rng.integers(0, 2, size=400)
    scores = (rng.integers(0, 30, size=400) + 4 * labels).astype(float)
    rows = [*zip(scores.tolist(), labels.tolist(), strict=True), (None, 1)]
    (actual,) = to_records(
        roc_auc(create_df(spark, "score double, label int", rows), "score", "label")
    )
    score_diffs = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    assert actual["roc_auc"] == pytest.approx(
        (score_diffs > 0).mean() + (score_diffs == 0).mean() / 2
    )
    assert (actual["positives"], actual["negatives"]) == score_diffs.shape


def test_perfect_ranking_has_maximum_lift_and_gains(spark):
    df = spark.range(100).selectExpr("id", "int(id >= 80) AS label")
    assert to_mapping(
        decile_lift(df, "id", "label", []), "decile", "lift"
    ) == pytest.approx({**dict.fromkeys(range(1, 9), 0), 9: 5, 10: 5})
    gains = gains_at_depth(df, "id", "label", [], [10, 50])
    assert to_mapping(gains, "depth_pct", "captured_share") == {10: 0.5, 50: 1}


def test_psi_detects_drift_only_in_shifted_feature(spark):
    df = spark.range(2000).selectExpr(
        "id < 1000 AS is_old",
        "id % 100 AS steady",
        "id AS shifted",
        "string(id % 4) AS kind",
    )
    report = population_stability_index(df, "is_old", ["steady", "shifted"], ["kind"])
    psi = to_mapping(report, "feature", "psi")
    assert psi["steady"] == psi["kind"] == 0
    assert psi["shifted"] > 1


def test_describe_is_unchanged_when_ranges_exceed_broadcast_limit(spark, monkeypatch):
    timestamp_expr = "timestamp_micros(nullif(id % 4, 0))"
    df = spark.range(500).selectExpr(
        f"{timestamp_expr} AS moment", "nullif(id * id % 97, 5) / 7 AS x"
    )
    broadcast_result = describe(df, "x", groups=["moment"]).toArrow()
    monkeypatch.setattr("cohortkit.operators.ordering.MAX_BROADCAST_RANGES", 2)
    assert len(broadcast_result) == 4
    assert_same_rows(describe(df, "x", groups=["moment"]), broadcast_result)
