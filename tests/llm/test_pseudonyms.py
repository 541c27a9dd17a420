"""All personal data and keys here are synthetic or are published test numbers."""

import re
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address

import pytest
from pyspark.sql import functions as F

from cohortkit.llm.feistel import Feistel, symbol
from cohortkit.llm.pseudonyms import pseudonymize, pseudonymize_documents, restore
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    passes_luhn,
    collect_sorted_tuples,
)
from tests.support import apply_to_texts, create_df, get_query_plan

KEY = "made-up key"

CARDS = [
    "4111111111111111",
    "4111 1111 1111 1111",
    "4111-1111-1111-1111",
    "3782 822463 10005",
]
CARDS += ["9792000000000003"]
IBANS = [
    "GB82WEST12345698765432",
    "GB82 WEST 1234 5698 7654 32",
    "DE89370400440532013000",
]
PHONES = [
    "+1 (212) 555-0142",
    "212-555-0142",
    "+12125550142",
    "+44 20 7946 0958",
    "+442079460958",
]
INTERNATIONAL_PHONES = [
    "+91 98765 43210",
    "+49 151 2345 67890",
    "+49 1512345678",
    "+55 11 91234-5678",
]
INTERNATIONAL_PHONES += ["+33.1.23.45.67.89", "+44 (0)20 7946 0958"]
DATES = ["2021-03-25", "25/03/2021", "25.03.2021", "25-03-2021", "2021/03/25"]
OTHER_PII_VALUES = [
    "192.0.2.44",
    "123-45-6789",
    "Jo.Doe+7@mail.example.com",
    "josé.1@example.org",
]
PII_VALUES = [*CARDS, *IBANS, *PHONES, *INTERNATIONAL_PHONES, *DATES, *OTHER_PII_VALUES]

INVALID_VALUES = [
    "4111111111111112",
    "1700000000004",
    "GB83WEST12345698765432",
    "2021-02-30",
    "1850-01-01",
    "45/45/2021",
    "256.1.1.1",
    "1.2.3.4.5",
    "666-45-6789",
    "123-00-6789",
    "+1 22 33",
    "+1.234.567.890 and +48.8583701",
    "version 2.0 of 1999, 12345678, 3.14159 and me@home",
]


def pseudonymize_texts(spark, texts, key=KEY) -> dict:
    return apply_to_texts(spark, lambda text: pseudonymize(text, key), texts)


def shape(text: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", text)))


def strip_non_word_chars(text: str) -> str:
    return re.sub(r"\W", "", text)


@pytest.fixture(scope="module")
def pseudonyms(spark) -> dict:
    return pseudonymize_texts(spark, PII_VALUES)


def test_replaces_every_value_and_preserves_format(pseudonyms):
    for value, pseudonym in pseudonyms.items():
        assert pseudonym != value and shape(pseudonym) == shape(value)


def test_pseudonyms_are_valid(pseudonyms):
    assert all(passes_luhn(pseudonyms[card]) for card in CARDS)
    for iban in (strip_non_word_chars(pseudonyms[value]) for value in IBANS):
        assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    assert IPv4Address(pseudonyms["192.0.2.44"])


def test_pseudonyms_are_consistent_across_formats(spark, pseudonyms):
    for variants in (CARDS[:3], IBANS[:2], PHONES[:3], PHONES[3:]):
        assert (
            len({strip_non_word_chars(pseudonyms[value])[-10:] for value in variants})
            == 1
        )
    formats = ["%Y-%m-%d", "%d/%m/%Y", "%m/%d/%Y", "%m-%d-%Y", "%d %B %Y", "%B %d, %Y"]
    format_by_text = {date(2021, 3, 25).strftime(fmt): fmt for fmt in formats}
    dates = {
        datetime.strptime(new, format_by_text[old])
        for old, new in pseudonymize_texts(spark, format_by_text).items()
    }
    assert len(dates) == 1


def test_formatted_phones_get_same_pseudonym_as_e164(spark, pseudonyms):
    e164_by_phone = {
        phone: "+" + strip_non_word_chars(phone.replace("(0)", ""))
        for phone in INTERNATIONAL_PHONES
    }
    e164_pseudonyms = pseudonymize_texts(spark, e164_by_phone.values())
    for phone, e164 in e164_by_phone.items():
        assert strip_non_word_chars(
            pseudonyms[phone].replace("(0)", "")
        ) == strip_non_word_chars(e164_pseudonyms[e164])


def test_detects_adjacent_values_and_values_in_long_text(spark, pseudonyms):
    filler = "word 7 " * 50_000
    text = f"{' '.join(PII_VALUES)}. {filler}({'), ('.join(PII_VALUES)})"
    expected = [pseudonyms[value] for value in PII_VALUES]
    assert (
        pseudonymize_texts(spark, [text])[text]
        == f"{' '.join(expected)}. {filler}({'), ('.join(expected)})"
    )


def test_detects_values_next_to_words_or_numbers(spark):
    cases = [
        ("{} EUR", ["BE68 5390 0754 7034"]),
        ("{} BIC follows", ["ES91 2100 0418 4502 0005 1332"]),
        ("{} {}", ["AT61 1904 3002 3457 3201", "BE68 5390 0754 7034"]),
        ("since 2023 {}", ["4111 1111 1111 1111"]),
        ("since 2023 {}.", ["4111-1111-1111-1111"]),
        ("{} 0927", ["4111 1111 1111 1111"]),
        ("{} {}", ["4111 1111 1111 1111", "2021-03-25"]),
        ("{} 2021", ["+44 20 7946 0958"]),
        ("{} {}", ["+44 20 7946 0958", "25/03/2021"]),
        ("{} {}", ["+44 20 7946 0958", "25 March 2021"]),
        ("{} {}", ["+44 20 7946 0958", "192.0.2.44"]),
        ("{} {}", ["+44 20 7946 0958", "4111 1111 1111 1111"]),
    ]
    texts = [template.format(*values) for template, values in cases]
    pseudonymized = pseudonymize_texts(
        spark, {*texts, *(value for _, values in cases for value in values)}
    )
    assert all(pseudonymized[value] != value for _, values in cases for value in values)
    expected = [
        template.format(*map(pseudonymized.get, values)) for template, values in cases
    ]
    assert [pseudonymized[text] for text in texts] == expected


def test_invalid_values_are_unchanged(spark):
    assert pseudonymize_texts(spark, INVALID_VALUES) == {
        text: text for text in INVALID_VALUES
    }


def test_pseudonyms_are_reversible_and_key_dependent(spark, pseudonyms):
    restored = apply_to_texts(
        spark, lambda text: restore(text, KEY), pseudonyms.values()
    )
    assert restored == {pseudonym: value for value, pseudonym in pseudonyms.items()}
    assert not set(pseudonymize_texts(spark, PII_VALUES, "another key").values()) & set(
        pseudonyms.values()
    )
    with pytest.raises(ValueError, match="empty"):
        pseudonymize("text", "")


def test_feistel_network_permutes_entire_domain(spark):
    number = F.col("id")
    symbols = F.array(
        symbol(number % 7, 0, 6), symbol(F.floor(number / 7) + 10, 10, 39)
    )
    pairs = (
        spark.range(210).select(Feistel(KEY).permute(symbols, F.lit("tweak"))).collect()
    )
    permuted = [tuple(pair) for (pair,) in pairs]
    domain = [(number % 7, number // 7 + 10) for number in range(210)]
    assert permuted != domain and sorted(permuted) == sorted(domain)


def test_distinct_dates_map_to_distinct_valid_dates(spark):
    dates = [
        str(date(1900, 1, 1) + timedelta(offset))
        for offset in [*range(0, 73_048, 29), 73_048]
    ]
    pseudonymized = {
        date.fromisoformat(text) for text in pseudonymize_texts(spark, dates).values()
    }
    assert (
        len(pseudonymized) == len(dates)
        and 1900 <= min(pseudonymized).year
        and max(pseudonymized).year <= 2099
    )


def test_edge_case_rows_and_other_columns_pass_through(spark):
    docs = documents(
        spark, [*make_edge_case_rows(), (60, "9" * 100_000), (61, "a." * 100_000 + "@")]
    )
    assert collect_sorted_tuples(
        pseudonymize_documents(docs, KEY), "*"
    ) == collect_sorted_tuples(docs, "*")
    assert pseudonymize_documents(documents(spark, []), KEY).collect() == []


def test_plan_has_no_python_udf_or_shuffle(spark):
    docs = create_df(spark, "doc_id long, text string", [(1, "text")]).coalesce(1)
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        get_query_plan(pseudonymize_documents(docs, KEY)),
    )
