from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortkit.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    Training,
    fit_factorization_machine,
)
from cohortkit.llm.quality import drop_low_quality, fit_quality
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
)
from tests.support import column, create_df


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    return SparseRows(*np.nonzero(matrix), matrix[matrix != 0], len(matrix))


def create_labels_df(spark, rows):
    return create_df(spark, "doc_id long, quality int", rows)


def make_document_text(doc_id: int) -> str:
    """Return clean text for odd ids and deliberately low-quality text for even ids."""
    return (
        generate_text(doc_id, 60)
        if doc_id % 2
        else generate_text(doc_id, 60).upper().replace(" ", "!! ")
    )


def test_linear_time_score_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(5, 7)) * (rng.random((5, 7)) < 0.6)
    model = FactorizationMachine(
        np.array([0.3]), rng.normal(size=7), rng.normal(size=(3, 7))
    )
    pair_weights = model.factors.T @ model.factors
    interactions = sum(
        pair_weights[i, j] * features[:, i] * features[:, j]
        for i, j in combinations(range(7), 2)
    )
    expected = 1 / (1 + np.exp(-0.3 - features @ model.weights - interactions))
    assert model.probabilities(to_sparse_rows(features)) == pytest.approx(expected)


def test_factorization_machine_learns_nonlinear_interaction():
    features = np.random.default_rng(0).choice([-1.0, 1.0], (600, 4))
    labels = features[:, 0] == features[:, 1]
    model = fit_factorization_machine(
        [lambda: (to_sparse_rows(features[:400]), labels[:400])], 4, Training()
    )
    assert (
        (model.probabilities(to_sparse_rows(features[400:])) > 0.5) == labels[400:]
    ).all()


def test_classifies_unseen_documents_despite_edge_case_training_rows(spark):
    rows = [
        *make_edge_case_rows(),
        *((id_, make_document_text(id_)) for id_ in range(100, 180)),
    ]
    docs = documents(spark, rows).withColumn("size", F.length("text"))
    labels = [(id_, id_ % 2) for id_ in [*range(100, 180), 101, 9999]]
    labels += [(None, 1), (3, None), (4, 0), (4, 1), (-2, 1), (50, 1)]
    model = fit_quality(
        docs, create_labels_df(spark, labels), metadata=["size"], max_rows=70
    )

    scores = column(docs.select(model.score().alias("score")), "score")
    assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores)
    unseen_docs = documents(
        spark, [(id_, make_document_text(id_)) for id_ in range(200, 240)]
    )
    unseen_docs = unseen_docs.withColumn("size", F.lit(None).cast("int"))
    high_quality_docs = unseen_docs.filter("doc_id % 2 = 1")
    assert collect_sorted_tuples(
        drop_low_quality(unseen_docs, model), "*"
    ) == collect_sorted_tuples(high_quality_docs, "*")
    assert drop_low_quality(unseen_docs.limit(0), model).collect() == []


@pytest.mark.parametrize(("labels", "score"), [([], 1), ([(1, 1)], 1), ([(1, 0)], 0)])
def test_single_class_or_empty_labels_give_constant_score(spark, labels, score):
    docs = documents(spark, [(1, "some text"), (2, None)])
    model = fit_quality(docs, create_labels_df(spark, labels))
    assert column(docs.select(model.score().alias("score")), "score") == [score] * 2
