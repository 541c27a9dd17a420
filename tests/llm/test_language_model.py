import re
from collections import Counter, defaultdict
from functools import cache
from math import log10

import pytest

from cohortkit.llm.language_model import KatzModel
from cohortkit.llm.language_model_fit import fit_katz, good_turing_discounts
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
    words_of,
)
from tests.support import to_mapping

START, END = 0, 1


def reference_tokenize(text: str | None) -> list:
    return [*words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or "")), END]


class ReferenceKatzModel:
    """Pure-Python reference implementation of the Katz backoff model."""

    def __init__(self, texts: list, order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, word in self.events(text):
                for offset in range(len(context) + 1):
                    self.followers[context[offset:]][word] += 1
        histograms = [Counter() for _ in range(order)]
        for context, counts in self.followers.items():
            histograms[len(context)].update(counts.values())
        self.discounts = [
            dict(enumerate(good_turing_discounts(x), start=1)) for x in histograms
        ]
        self.distribution = cache(self.distribution)

    def events(self, text: str | None) -> list[tuple]:
        tokens = (START, *reference_tokenize(text))
        return [
            (tokens[max(0, i + 1 - self.order) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def distribution(self, context: tuple) -> tuple[dict, float]:
        counts = self.followers[context]
        discounts = self.discounts[len(context)]
        discounted = {
            word: count * discounts.get(count, 1) for word, count in counts.items()
        }
        total = counts.total() + (sum(discounted.values()) == counts.total())
        probs = {word: count / total for word, count in discounted.items()}
        if not context:
            return probs, (1 - sum(probs.values())) / (len(probs) + 1)
        lower_order_mass = sum(self.probability(context[1:], word) for word in probs)
        return probs, (1 - sum(probs.values())) / (1 - lower_order_mass)

    def probability(self, context: tuple, word: object) -> float:
        if context not in self.followers:
            return self.probability(context[1:], word)
        probs, backoff = self.distribution(context)
        return probs.get(word) or backoff * (
            self.probability(context[1:], word) if context else 1
        )


TRAINING_ROWS = [
    *make_edge_case_rows(),
    *((seed, generate_text(seed, 80, vocabulary=300)) for seed in range(100, 160)),
]


@pytest.mark.parametrize(
    ("order", "max_frequent"), [(1, 0), (2, 10**6), (2, 0), (3, 40)]
)
def test_scores_match_reference_model(spark, tmp_path, order, max_frequent):
    fit_katz(documents(spark, TRAINING_ROWS), str(tmp_path), order, max_frequent)
    model = KatzModel.load(spark, str(tmp_path))
    reference = ReferenceKatzModel([text for _, text in TRAINING_ROWS], order)
    counts = reference.followers[()]
    assert (model.tokens, model.vocabulary) == (counts.total(), len(counts))

    rows = [
        *TRAINING_ROWS,
        (900, "W1 w2 never seen w1"),
        (901, generate_text(901, 500, vocabulary=10**6)),
    ]
    scores = collect_sorted_tuples(model.score(documents(spark, rows)), "*")
    assert len(scores) == len({id_ for id_, _ in rows})
    smoothed_total = counts.total() + (len(counts) + 1) / 2
    for doc_id, *actual in scores:
        ngrams = [
            ngram
            for id_, text in rows
            if id_ == doc_id
            for ngram in reference.events(text)
        ]
        expected = [
            len(ngrams),
            sum(word in counts for _, word in ngrams),
            sum(log10((counts[word] + 0.5) / smoothed_total) for _, word in ngrams),
            sum(log10(reference.probability(*ngram)) for ngram in ngrams),
        ]
        assert actual == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize(
    "context", [(), ("w1",), ("again",), ("w1", "w2"), (START,), ("x", "w3")]
)
def test_reference_probabilities_sum_to_one_for_any_context(context):
    reference = ReferenceKatzModel([text for _, text in TRAINING_ROWS], 3)
    vocab = reference.followers[()]
    oov_mass = (len(vocab) + 1) * reference.probability(context, "never seen")
    assert oov_mass + sum(
        reference.probability(context, word) for word in vocab
    ) == pytest.approx(1)


def test_good_turing_discounts_match_hand_computed_values():
    histogram = {1: 1200, 2: 400, 3: 200, 4: 120, 5: 80, 6: 50}
    expected = [5 / 9, 2 / 3, 11 / 15, 7 / 9, 2 / 3]
    assert good_turing_discounts(histogram) == pytest.approx(expected)
    assert good_turing_discounts({1: 10, 2: 9}) == good_turing_discounts({}) == [1] * 5


def test_handles_empty_inputs(spark, tmp_path):
    model = fit_katz(documents(spark, []), str(tmp_path))
    assert model.score(documents(spark, [])).collect() == []
    assert to_mapping(
        model.score(documents(spark, [(1, "any text")])), "doc_id", "score"
    ) == {1: 0}
