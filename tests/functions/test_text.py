from functools import partial

from cohortkit.functions import text
from cohortkit.plans.cleaning import CARD_TYPE_SYNONYMS
from tests.support import apply_to_texts


def test_null_token_matching_trims_only_spaces(spark):
    tokens = dict.fromkeys([" N/A ", "NaN", "", "  ", "None", "NULL", None])
    unchanged = {
        value: value for value in [" x ", "na", "\tnull", "nan\u00a0", "nulls"]
    }
    assert (
        apply_to_texts(spark, text.without_null_token, tokens | unchanged)
        == tokens | unchanged
    )


def test_normalizes_category_case_and_whitespace(spark):
    expected = {
        "  San   QUELMO ": "san quelmo",
        "San\t\r\nQuelmo\n": "san quelmo",
        "TARVALEÑA": "tarvaleña",
        "a\u00a0b": "a\u00a0b",
        "\tnull": "null",
        "\t": "",
        " n/a": None,
    }
    assert apply_to_texts(spark, text.standard_category, expected) == expected


def test_maps_synonyms_and_passes_through_other_values(spark):
    normalize = partial(text.standard_category, synonyms=CARD_TYPE_SYNONYMS)
    expected = {
        "F": "fisica",
        "FÍSICA": "fisica",
        " v\t": "virtual",
        "Prepaid": "prepaid",
    }
    assert apply_to_texts(spark, normalize, expected) == expected


def test_converts_category_to_snake_case(spark):
    expected = {" Top  Up": "top_up", "top_up": "top_up", "none": None}
    assert apply_to_texts(spark, text.snake_case_category, expected) == expected


def test_profiling_trims_only_leading_and_trailing_unicode_whitespace(spark):
    expected = {"\u00a0\tA  B\u2003\n": "a  b", "\u200bx": "\u200bx"}
    assert apply_to_texts(spark, text.loosely_folded, expected) == expected
