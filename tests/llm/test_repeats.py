import random
from itertools import groupby
from math import inf

import pytest

from cohortkit.llm.repeats import remove_repeats
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
    words_of,
)


def remove_repeats_brute_force(rows: list[tuple], width: int) -> list[tuple]:
    def get_ngrams(text: str | None) -> list[tuple]:
        words = words_of(text)
        return [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    first_doc_ids, expected = {}, []
    for id_, text in sorted(rows, key=lambda row: inf if row[0] is None else row[0]):
        removed_positions = {
            start + offset
            for start, ngram in enumerate(get_ngrams(text))
            if first_doc_ids.setdefault(ngram, id_) != id_
            for offset in range(width)
        }
        words = words_of(text)
        runs = (
            list(run)
            for is_removed, run in groupby(
                range(len(words)), removed_positions.__contains__
            )
            if is_removed
        )
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        intervals = [{"start": run[0], "stop": run[-1] + 1} for run in runs]
        expected.append(
            (id_, remaining_words, len(words), len(removed_positions), intervals)
        )
    return sort_rows(expected)


@pytest.mark.parametrize("width", [1, 3, 13])
def test_remove_repeats_matches_brute_force(spark, spread_out, width):
    rng = random.Random(width)
    passages = [
        generate_text(seed, length)
        for seed, length in enumerate([12, 13, 14, 26, 60], start=20)
    ]
    texts = [
        rng.choice([" ", "\n", " \t"]).join(
            rng.choices([*passages, generate_text(id_, 2)], k=5)
        )
        for id_ in range(60)
    ]
    rows = [
        *make_edge_case_rows(),
        *zip(rng.sample(range(100, 999), 60), texts),
        (1000, "again " * 99),
    ]
    result = collect_sorted_tuples(remove_repeats(documents(spark, rows), width), "*")
    actual = [(id_, words_of(text), *stats) for id_, text, *stats in result]
    assert sort_rows(actual) == remove_repeats_brute_force(rows, width)


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "a b\nc  d "), (2, " x\n\na b c\ty  z\n"), (3, "q b c d"), (4, "a B c")]
    texts = collect_sorted_tuples(
        remove_repeats(documents(spark, rows), 3), "doc_id", "text"
    )
    assert texts == [(1, "a b\nc  d "), (2, " x\n\ny  z\n"), (3, "q "), (4, "a B c")]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "too short")]])
def test_removes_nothing_when_corpus_has_no_ngrams(spark, rows):
    assert collect_sorted_tuples(
        remove_repeats(documents(spark, rows)), "n_removed"
    ) == [(0,)] * len(rows)
