"""Tests for model input preparation: splitting, imputation, scaling and weighting."""

import random
from collections import Counter

import pytest
from pyspark.ml.functions import vector_to_array

from cohortkit.operators import skew
from cohortkit.operators.preprocessing import VECTOR, Encoding, Preprocessor, Scaling
from cohortkit.operators.raking import rake
from cohortkit.operators.splitting import stratified_folds, stratified_holdout
from tests.brute_force import compute_raking_weights
from tests.support import assert_same_rows, column, create_df, to_mapping, to_records

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.fixture
def labelled(spark):
    return spark.range(101).selectExpr("string(id) AS id", "int(id % 3 = 0) AS label")


def test_holdout_has_exact_class_sizes_regardless_of_partitioning(labelled):
    split_df = stratified_holdout(labelled, "label", ["id"], 0.2, seed=42)
    assert Counter(column(split_df.filter("is_holdout"), "label")) == {1: 7, 0: 14}
    assert_same_rows(
        split_df, stratified_holdout(labelled.repartition(3), "label", ["id"], 0.2, 42)
    )
    assert (
        split_df.subtract(
            stratified_holdout(labelled, "label", ["id"], 0.2, seed=1)
        ).count()
        > 0
    )


def test_stratified_folds_split_each_class_evenly(labelled):
    positives = stratified_folds(labelled, "label", ["id"], 5, seed=42).filter(
        "label = 1"
    )
    assert Counter(column(positives, "fold")) == {1: 7, 2: 7, 3: 7, 4: 7, 5: 6}


@pytest.fixture(params=[skew.MAX_BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"])
def any_lookup_size(request, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", request.param)


@pytest.mark.usefixtures("any_lookup_size")
def test_preprocessor_imputes_scales_and_encodes_using_training_statistics(spark):
    schema = "x int, same int, unknown int, city string, nothing string"
    cities = {1: "b", 3: "", 5: "b", 7: "", None: None}
    train_df = create_df(
        spark, schema, [(x, 9, None, city, None) for x, city in cities.items()]
    )
    preprocessor = Preprocessor.fit(
        train_df, ["x", "same", "unknown"], ["city", "nothing"]
    )
    assert preprocessor.scalings == [
        Scaling("x", 4, 1, 4, 2),
        Scaling("same", 9, 0, 9, 1),
        Scaling("unknown", 0, 5, 0, 1),
    ]
    assert preprocessor.encodings == [
        Encoding("city", "", 3, 2, skew.MAX_BROADCAST_BYTES > 0)
    ]
    assert to_mapping(preprocessor.vocabulary, "category", "slot") == {"": 3, "b": 4}
    test_rows = [
        (None, 10, 2, "b", "z"),
        (8, 9, None, None, None),
        (2, 9, 0, "unseen", None),
    ]
    vectors = preprocessor.with_vector(create_df(spark, schema, test_rows))
    assert to_mapping(
        vectors.select("x", vector_to_array(VECTOR).alias("v")), "x", "v"
    ) == {
        None: [0, 1, 2, 0, 1],
        8: [2, 0, 0, 1, 0],
        2: [-1, 0, 0, 0, 0],
    }


@pytest.mark.usefixtures("any_lookup_size")
def test_raking_matches_brute_force_weights(spark):
    rng = random.Random(2)
    members = [
        (
            member_id,
            member_id < 40,
            rng.choice("abc" if member_id < 40 else "bcd"),
            rng.randrange(3),
        )
        for member_id in range(100)
    ]
    df = create_df(spark, "id int, treated boolean, city string, band int", members)
    treated = to_records(df.filter("treated"))
    controls = to_records(df.filter("NOT treated"))
    expected = compute_raking_weights(treated, controls, ["city", "band"], passes=3)
    weights = to_mapping(rake(df, ["city", "band"], "treated", 3), "id", "weight")
    assert [weights[row["id"]] for row in controls] == pytest.approx(expected)


def test_raking_handles_twenty_passes_over_high_cardinality_covariates(spark):
    cardinalities = {"city": 700, "channel": 6, "band": 6}
    covariate_exprs = (
        f"pmod(hash(id, '{name}'), {size}) AS {name}"
        for name, size in cardinalities.items()
    )
    df = spark.range(60_000).selectExpr(
        "id", *covariate_exprs, "pmod(hash(id), 9) <= band AS treated"
    )
    assert df.select(*cardinalities).distinct().count() > 20_000
    treated = to_records(df.filter("treated"))
    controls = to_records(df.filter("NOT treated"))
    expected = compute_raking_weights(treated, controls, list(cardinalities), passes=20)
    weights = to_mapping(rake(df, list(cardinalities), "treated", 20), "id", "weight")
    assert [weights[row["id"]] for row in controls] == pytest.approx(expected)
