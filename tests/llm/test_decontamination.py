import random

import pytest
import regex

from cohortkit.llm.decontamination import (
    ContainmentConfig,
    drop_contaminated,
    with_leaks,
)
from tests.llm.corpus import (
    documents,
    replace_random_words,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
    words_of,
)
from tests.support import create_df

BENCHMARK_ITEMS = [
    (length, generate_text(500 + length, length))
    for length in (5, 9, 14, 29, 54, 104, 400)
]
EDGE_CASE_ITEMS = [
    BENCHMARK_ITEMS[0],
    (1, None),
    (2, " ?! "),
    (3, "One"),
    (None, generate_text(3, 40)),
    (4, "again " * 9),
]


def create_items_df(spark, rows):
    return create_df(spark, "item_id long, text string", rows)


def shingles(text: str | None) -> set:
    words = words_of(regex.sub(r"[^\pL\pM\pN \t-\r]", "", (text or "").lower()))
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def find_leaks_brute_force(text: str | None, items: list[tuple]) -> list[dict]:
    doc_shingles = shingles(text)
    item_shingles = (
        (id_, shingles(item))
        for id_, item in sorted(set(items), key=lambda x: x[0] or 0)
    )
    scores = (
        (id_, len(doc_shingles & ngrams) / len(ngrams))
        for id_, ngrams in item_shingles
        if ngrams
    )
    return [
        {"item_id": id_, "containment": score} for id_, score in scores if score >= 0.8
    ]


@pytest.mark.parametrize("block_shingles", [250, ContainmentConfig.block_shingles])
def test_leaks_match_brute_force_regardless_of_block_size(spark, block_shingles):
    rng = random.Random(0)
    passages = [
        replace_random_words(text, seed, seed)
        for _, text in BENCHMARK_ITEMS
        for seed in range(5)
    ]
    offsets = (1, 2, 3, 5, 6, 20, 21)
    passages += [
        " ".join(text.split()[offset:])
        for _, text in BENCHMARK_ITEMS
        for offset in offsets
    ]
    texts = [
        f"{generate_text(1, rng.choice([0, 50, 20_000]))} {passage} end"
        for passage in passages
    ]
    words = BENCHMARK_ITEMS[-1][1].split()
    texts.append(" ".join([*words[200:], "gap", *words[:200]]))
    texts.append(BENCHMARK_ITEMS[3][1].upper().replace(" ", " ,\n"))
    rows = [*make_edge_case_rows(), *enumerate(texts, start=100)]
    items = [*BENCHMARK_ITEMS, *EDGE_CASE_ITEMS]
    config = ContainmentConfig(block_shingles=block_shingles)
    result_df = with_leaks(
        documents(spark, rows), create_items_df(spark, items), config, "found"
    )
    expected = [(id_, find_leaks_brute_force(text, items)) for id_, text in rows]
    assert collect_sorted_tuples(result_df, "doc_id", "found") == sort_rows(expected)
    assert 0.8 in {leak["containment"] for _, leaks in expected for leak in leaks}


def test_preserves_uncontaminated_rows_and_all_columns(spark):
    clean_rows = [
        (1, None),
        (2, generate_text(9, 99)),
        (2, generate_text(9, 99)),
        (None, "text"),
    ]
    docs = documents(spark, [*clean_rows, (3, f"start {BENCHMARK_ITEMS[2][1]} end")])
    result_df = drop_contaminated(docs, create_items_df(spark, BENCHMARK_ITEMS))
    assert collect_sorted_tuples(result_df, "*") == collect_sorted_tuples(
        documents(spark, clean_rows), "*"
    )


def test_handles_empty_inputs(spark):
    assert (
        drop_contaminated(
            documents(spark, []), create_items_df(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )
    assert (
        drop_contaminated(
            documents(spark, [(1, "text")]), create_items_df(spark, [])
        ).count()
        == 1
    )
