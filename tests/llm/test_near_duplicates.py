import random
from collections import Counter
from itertools import combinations, pairwise
from math import inf, log

import numpy as np
import pytest

from cohortkit.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_classes,
)
from cohortkit.llm.support.arrays import mix64
from cohortkit.llm.support.groups import connected_components
from cohortkit.llm.weighted_sampling import weighted_minhash
from cohortkit.sources.files import scratch_tables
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


def cluster_duplicates_brute_force(rows: list[tuple]) -> list[tuple]:
    def count_shingles(text: str) -> Counter:
        words = words_of(text.lower())
        return Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )

    counts = {text or "": count_shingles(text or "") for _, text in rows}
    doc_freq = Counter(
        shingle for doc_counts in counts.values() for shingle in doc_counts
    )
    size = len(counts) + 1
    weights = {
        text: {
            x: count * (1 + log(size / doc_freq[x], size))
            for x, count in doc_counts.items()
        }
        for text, doc_counts in counts.items()
    }
    totals = {text: sum(doc_weights.values()) for text, doc_weights in weights.items()}
    clusters = {text: {text} for text in counts}
    for a, b in combinations(weights, 2):
        intersection = sum(
            min(weights[a][x], weights[b][x]) for x in weights[a].keys() & weights[b]
        )
        if intersection / (totals[a] + totals[b] - intersection) >= 0.8:
            clusters.update(dict.fromkeys(merged := clusters[a] | clusters[b], merged))

    def get_class_id(text: str | None) -> int | None:
        ids = (id_ for id_, other in rows if (other or "") in clusters[text or ""])
        return min(ids, key=lambda id_: inf if id_ is None else id_)

    return sort_rows((id_, get_class_id(text)) for id_, text in rows)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    base = generate_text(30, 200)
    boilerplate = generate_text(31, 120)
    variants = [replace_random_words(base, seed, seed % 8) for seed in range(80)]
    # Near-duplicate pairs that share most LSH bands with the base but are too dissimilar to match it.
    distant_pairs = [
        replace_random_words(replace_random_words(base, seed // 2, 5), seed, 1)
        for seed in range(200, 224)
    ]
    chain = [generate_text(32, 200)]
    for seed in range(300, 312):
        chain.append(replace_random_words(chain[-1], seed, 3))
    unrelated = [f"{boilerplate} {generate_text(seed, 60)}" for seed in range(400, 420)]
    texts = [
        *variants,
        *distant_pairs,
        *chain,
        *unrelated,
        base.upper(),
        "again " * 4_500,
        "again " * 900,
    ]
    return [
        *make_edge_case_rows(),
        *zip(random.Random(0).sample(range(100, 999), len(texts)), texts),
    ]


@pytest.mark.parametrize("block_load", [200, 2_000, SimilarityConfig.block_load])
def test_duplicate_classes_match_brute_force_for_any_block_load(
    spark, rows, block_load
):
    classes = find_duplicate_classes(
        documents(spark, rows), SimilarityConfig(block_load=block_load)
    )
    assert collect_sorted_tuples(
        classes, "doc_id", "class_id"
    ) == cluster_duplicates_brute_force(rows)


def test_keeps_one_row_per_class_with_all_columns(spark):
    text = generate_text(40, 200)
    other = generate_text(41, 200)
    expected = [
        (2, replace_random_words(text, 1, 1)),
        (2, other),
        (5, None),
        (None, "alone"),
    ]
    docs = documents(
        spark, [*expected, *expected, (3, text), (None, other), (6, " "), (7, "")]
    )
    assert collect_sorted_tuples(
        drop_near_duplicates(docs), "*"
    ) == collect_sorted_tuples(documents(spark, expected), "*")


def test_empty_input_returns_no_classes(spark):
    assert find_duplicate_classes(documents(spark, [])).collect() == []


@pytest.mark.parametrize("size", [1, 20, 700])
def test_minhash_collision_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    elements = mix64(np.arange(size))
    weights_a, weights_b = rng.uniform(0.2, 9, (2, size))
    collisions = weighted_minhash(elements, weights_a, 4000) == weighted_minhash(
        elements, weights_b, 4000
    )
    expected = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert collisions.mean() == pytest.approx(expected, abs=0.03)


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [*pairwise(path), *((node, 150) for node in range(100, 200)), (500, 500)]
    with scratch_tables(spark, "test") as store:
        components = connected_components(
            create_df(spark, "node long, parent long", edges), store
        )
        actual = collect_sorted_tuples(components, "*")
    expected = [(node, node // 100 * 100) for node in [*range(1, 40), *range(101, 200)]]
    assert actual == sort_rows(expected)
