import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from cohortkit.llm import bpe
from cohortkit.llm.support import vocabulary
from cohortkit.llm.token_counts import count_merges, count_tokens
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    pack_token_ids,
    generate_text,
    collect_sorted_tuples,
)
from tests.support import create_df, get_query_plan

FRAGMENTS = [
    *"aabbes1'!<|>",
    *[" ", "  ", "\n", " ", "'s", "'ll", "é", "́", "̣", "漢", "😀", "Σ", "ing"],
    *["<|endoftext|>", "a" * 70, " " * 70, "̖" * 70, "ᄀ", "ᅡ"],
]


def generate_edge_case_texts(count: int, length: int) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices(rng.sample(FRAGMENTS, 8), k=length)) for _ in range(count)
    ]


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    assert (
        count_merges(list("abc"), {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    )
    assert count_merges(list("aaa"), {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert count_merges(list("aaa"), {("a", "a"): 0, ("a", "aa"): 1}) == 1
    assert count_merges([], {}) == 0


def test_counts_match_reference_tokenizer(spark, tokenizer_path, library_ids):
    rows = [
        *make_edge_case_rows(),
        *enumerate(generate_edge_case_texts(300, 30), start=100),
    ]
    counts = count_tokens(documents(spark, rows), tokenizer_path)
    expected = [
        (id_, len((text or "").encode()), len(library_ids(text))) for id_, text in rows
    ]
    assert collect_sorted_tuples(counts, "*") == sort_rows(expected)


def test_count_tokens_does_not_shuffle(spark, tokenizer_path):
    docs = create_df(spark, "doc_id long, text string", [(1, "text")])
    assert "Exchange" not in get_query_plan(count_tokens(docs, tokenizer_path))


@pytest.mark.parametrize("leaf_chars", [700, bpe.LEAF_CHARS])
def test_ids_and_decoded_texts_match_reference_tokenizer(
    spark, tokenizer_path, tokenizer, library_ids, leaf_chars
):
    rows = [
        *make_edge_case_rows(),
        *enumerate(generate_edge_case_texts(40, 200), start=100),
        (None, generate_text(5, 400)),
    ]
    encoded = bpe.encode(
        documents(spark, rows), tokenizer_path, leaf_chars, decoded=True
    )
    actual = encoded.withColumn("listed", bpe.unpack_ids("ids")).filter(
        encoded["decoded"] == bpe.decode("ids", tokenizer_path)
    )
    expected = [
        (
            id_,
            pack_token_ids(ids),
            len(ids),
            tokenizer.decode(ids, skip_special_tokens=False),
            ids,
        )
        for id_, ids in ((id_, library_ids(text)) for id_, text in rows)
    ]
    assert collect_sorted_tuples(actual, "*") == sort_rows(expected)


@pytest.mark.parametrize("leaf_chars", [7, 150, 333])
def test_merge_segments_is_exact_for_any_split_boundary(library_ids, leaf_chars):
    def encode(text: str) -> np.ndarray:
        return np.array(library_ids(text), np.uint32)

    periodic_texts = [
        "a" * 1501,
        "ab" * 700 + "a",
        "\n" * 1203 + "x",
        "e" + "̖" * 900 + "́",
    ]
    for text in [*periodic_texts, *generate_edge_case_texts(25, 150)]:
        leaves = [
            bpe.EncodedSegment(leaf, encode(leaf))
            for leaf in bpe.split_into_leaves(text, leaf_chars)
        ]
        assert bpe.merge_segments(leaves, encode).ids.tolist() == library_ids(text)


def test_merge_segments_reencodes_only_small_windows_of_typical_text(library_ids):
    window_lengths = []

    def encode(text: str) -> np.ndarray:
        window_lengths.append(len(text))
        return np.array(library_ids(text), np.uint32)

    leaves = bpe.split_into_leaves(generate_text(6, 5_000), 3_000)
    bpe.merge_segments(
        [bpe.EncodedSegment(leaf, np.array(library_ids(leaf))) for leaf in leaves],
        encode,
    )
    assert max(window_lengths) == 2 * bpe.INITIAL_WINDOW_RADIUS


def test_cache_overflow_does_not_affect_encoding(
    monkeypatch, tokenizer_path, library_ids
):
    monkeypatch.setattr(vocabulary, "MEMO_BYTES", 400)
    encoder = vocabulary.Encoder(Path(tokenizer_path).read_text(encoding="utf-8"))

    @settings(deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
        )
    )
    def assert_matches_reference(texts):
        offsets, ids = encoder.encode_all(pa.array(texts))
        ids_per_text = [part.tolist() for part in np.split(ids, offsets[1:-1])]
        assert ids_per_text == [library_ids(text) for text in texts]

    assert_matches_reference()


def test_empty_input_returns_no_rows(spark, tokenizer_path):
    assert count_tokens(documents(spark, []), tokenizer_path).collect() == []
    assert bpe.encode(documents(spark, []), tokenizer_path).collect() == []


def test_rejects_tokenizer_with_cross_word_dependencies(spark, tokenizer, tmp_path):
    prefixed_tokenizer = Tokenizer.from_str(tokenizer.to_str())
    prefixed_tokenizer.normalizer = normalizers.Prepend("x")
    prefixed_tokenizer.save(str(tmp_path / "prefixed.json"))
    with pytest.raises(ValueError, match="independently"):
        bpe.encode(documents(spark, []), str(tmp_path / "prefixed.json"))
