import numpy as np
import pandas as pd
import pytest

from cohortkit.operators import classifiers
from cohortkit.plans.features import NUMERIC_FEATURES
from cohortkit.plans.modeling import (
    coefficient_table,
    encoding_table,
    fit_model,
    input_matrix,
)
from tests.brute_force import ExactLogisticRegression
from tests.support import column, create_df, to_mapping

SCHEMA = ", ".join(
    [
        *(f"{name} double" for name in NUMERIC_FEATURES),
        "city string, acquisition_channel string",
    ]
)


def make_edge_case_features(n_rows: int) -> pd.DataFrame:
    """Generate data with collinear and constant features, an outlier and a single-row category."""
    rng = np.random.default_rng(9)
    pdf = pd.DataFrame(rng.poisson(4.0, (n_rows, 7)), columns=NUMERIC_FEATURES).astype(
        float
    )
    pdf["active_days"] = pdf["tx_count"]
    pdf["avg_amount"] = pdf["total_amount"] + rng.normal(0, 0.1, n_rows)
    pdf["tenure_days"] = 7.0
    pdf.loc[0, "recency_days"] = 1e9
    pdf["city"] = ["rare", *rng.choice(["north", "south"], n_rows - 1)]
    pdf["acquisition_channel"] = rng.choice(["app", "web", "branch"], n_rows)
    probability = 0.1 + 0.05 * pdf["tx_count"] + 0.2 * (pdf["city"] == "north")
    return pdf.assign(target=(rng.random(n_rows) < probability).astype(int))


def to_spark_df(spark, pdf: pd.DataFrame):
    return create_df(spark, f"{SCHEMA}, target int", pdf.itertuples(index=False))


@pytest.mark.parametrize("max_rotated", [100, 0], ids=["rotated", "plain"])
def test_converges_to_optimum_on_ill_conditioned_features(
    spark, monkeypatch, max_rotated
):
    monkeypatch.setattr(classifiers, "MAX_ROTATED_INPUTS", max_rotated)
    pdf = make_edge_case_features(3000)
    model = fit_model(to_spark_df(spark, pdf))
    coefficients = to_mapping(coefficient_table(model), "input_name", "coefficient")
    assert coefficients == pytest.approx(
        ExactLogisticRegression(pdf).coefficients.to_dict(), abs=1e-3
    )


def test_constant_features_predict_base_rate(spark):
    df = to_spark_df(
        spark, make_edge_case_features(2).iloc[[1] * 4].assign(target=[1, 0, 0, 0])
    )
    assert column(fit_model(df).score(df, "score"), "score") == pytest.approx(
        [0.25] * 4
    )


def test_one_hot_encodes_high_cardinality_city_column(spark):
    n_cities = 150_000
    df = spark.range(n_cities).selectExpr(
        "string(id) AS customer_id",
        "timestamp_seconds(0) AS reference_date",
        "'training' AS population",
        *(
            f"double(pmod(hash(id, '{name}'), 9)) AS {name}"
            for name in NUMERIC_FEATURES
        ),
        "format_string('%06d', id) AS city",
        "'app' AS acquisition_channel",
        "int(id % 2) AS target",
    )
    slot_matches_category = "slot = 7 + try_cast(category AS int)"
    assert encoding_table(df).where(slot_matches_category).count() == n_cities
    assert input_matrix(df).where("slot = 7 + int(customer_id)").count() == n_cities
    # Each city has one row, so its coefficient has the sign of that row's label.
    sign_matches_label = (
        "(coefficient > 0) = (try_cast(substr(input_name, 6) AS int) % 2 = 1)"
    )
    assert (
        coefficient_table(fit_model(df)).where(sign_matches_label).count() == n_cities
    )
