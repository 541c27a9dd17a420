from collections import Counter
from statistics import mean

import pytest

from cohortkit.llm.fingerprints import (
    SUBSETS,
    fit_lexicon,
    fingerprint_similarity,
    with_fingerprint,
)
from tests.llm.corpus import (
    CLASHING_NAMES,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
)
from tests.support import column, create_df

TEXTS = [f"common {generate_text(seed, 300)}" for seed in range(100, 200)]


@pytest.fixture(scope="module")
def lexicon(spark):
    return fit_lexicon(documents(spark, enumerate(TEXTS)))


def compute_similarities(spark, lexicon, pairs) -> list[float]:
    df = with_fingerprint(create_df(spark, "text string, other string", pairs), lexicon)
    df = with_fingerprint(df, lexicon, "other", "other_fingerprint")
    return column(
        df.select(
            fingerprint_similarity("fingerprint", "other_fingerprint").alias("near")
        ),
        "near",
    )


def test_lexicon_keeps_terms_within_document_frequency_bounds(lexicon):
    doc_frequency = Counter(word for text in TEXTS for word in set(text.split()))
    assert lexicon.terms.count() == sum(
        2 <= count <= 20 for count in doc_frequency.values()
    )


def test_fingerprint_depends_only_on_set_of_lexicon_terms(spark, lexicon):
    text = TEXTS[0]
    variants = [
        " ".join(reversed(text.split())),
        f"{text} {text}",
        text.upper().replace(" ", ", "),
        text.replace("common", "typo"),
    ]
    assert (
        compute_similarities(spark, lexicon, [(text, variant) for variant in variants])
        == [1] * 4
    )


def test_similarity_decreases_with_more_edits(spark, lexicon):
    variants = [
        [replace_random_words(text, 1, edits) for text in TEXTS]
        for edits in (3, 40, 150)
    ]
    scores = [
        mean(compute_similarities(spark, lexicon, zip(TEXTS, x)))
        for x in [*variants, TEXTS[::-1]]
    ]
    assert scores == sorted(scores, reverse=True)
    assert scores[0] > 0.7 and scores[-1] < 0.02


def test_distinguishes_texts_without_lexicon_terms(spark, lexicon):
    pairs = [
        ("rare words", "other ones"),
        ("rare words", "Words, rare"),
        (None, ""),
        ("", "rare"),
    ]
    assert compute_similarities(spark, lexicon, pairs) == [0, 1, 1, 0]


def test_fingerprints_match_with_and_without_broadcast(spark):
    docs = documents(spark, [*make_edge_case_rows(), *enumerate(TEXTS, start=100)])
    broadcast_rows, joined_rows = (
        collect_sorted_tuples(
            with_fingerprint(docs, fit_lexicon(docs, max_broadcast_terms=limit)), "*"
        )
        for limit in (10**6, 10)
    )
    assert broadcast_rows == joined_rows and len(broadcast_rows) == docs.count()
    assert {row[2:-1] for row in broadcast_rows} == {tuple(CLASHING_NAMES)}
    assert {len(row[-1].split("-")) for row in broadcast_rows} == {SUBSETS}


def test_empty_input_returns_no_fingerprints(spark):
    docs = documents(spark, [])
    assert with_fingerprint(docs, fit_lexicon(docs)).collect() == []
