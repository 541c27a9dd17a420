"""Tests for parsing raw strings into typed values. All malformed values are synthetic."""

import random
import re
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from cohortkit.functions import parsing
from tests.support import apply_to_texts, parse_iso_time

MORNING = parse_iso_time("2026-05-01 10:00:00")

FLAGS = {
    **dict.fromkeys(["true", " TRUE ", "1", "S", "si", "SÍ"], True),
    **dict.fromkeys(["False", "0", " n", "NO"], False),
    **dict.fromkeys(["yes", "t", "f", "1.0", "", "null", "\tsi", "si\u0301", None]),
}
TIMES = {
    "2026-05-01 10:00:00": MORNING,
    " 01/05/2026 10:00:00 ": MORNING,
    "1777629600": MORNING,
    "1777629600999": MORNING,
    "2026-05-01": parse_iso_time("2026-05-01"),
    "29/02/2024": parse_iso_time("2024-02-29"),
    "-315619199500": parse_iso_time("1960-01-01 00:00:01"),
    "1582-10-10": parse_iso_time("1582-10-10"),
    "0001-01-01": parse_iso_time("0001-01-01"),
    # This time falls in a DST gap in the session time zone.
    "2026-09-27 02:30:00": parse_iso_time("2026-09-27 02:30:00"),
    **dict.fromkeys(
        ["2026-05-01T10:00:00", "2026-05-01 10:00:00.5", "1/5/2026", "31/02/2026"]
    ),
    **dict.fromkeys(
        ["946684800", "17776296000", "+1777629600", "2026-05-01\n", "\t2026-05-01"]
    ),
    **dict.fromkeys(["2026-05-01 24:00:00", "2026-05-01 23:59:60", "now", "", None]),
    "\uff12026-05-01": None,
}
AMOUNTS = {
    "$ 1,234.50": "1234.50",
    "-$5": "-5.00",
    "1.005": "1.01",
    "-1.005": "-1.01",
    "12,50": "1250.00",
    "125E-2": "1.25",
    ".5": "0.50",
    "+5.": "5.00",
    "1\t2\n": "12.00",
    "1e-999999999": "0.00",
    "0e999999999": "0.00",
    "9999999999999999.994": "9999999999999999.99",
    "0." + "4" * 60: "0.44",
    **dict.fromkeys(
        ["9999999999999999.995", "1e16", "1e999999999", "(5.00)", "USD 5", "5d"]
    ),
    **dict.fromkeys(
        ["Infinity", "NaN", "\u00a05", "1.2.3", ".", "-", "$", "", "\uff15", None]
    ),
}


def test_parses_boolean_flags(spark):
    assert apply_to_texts(spark, parsing.to_flag, FLAGS) == FLAGS


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_timestamps(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    assert apply_to_texts(spark, parsing.to_instant, TIMES) == TIMES


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_amounts(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    expected = {text: amount and Decimal(amount) for text, amount in AMOUNTS.items()}
    assert apply_to_texts(spark, parsing.to_money, AMOUNTS) == expected


def test_detects_dates_and_numbers_that_need_no_cleaning(spark):
    dates = {
        **dict.fromkeys(
            ["2026-5-1\v", " 1/5/2026\t", "\t2026-05-01T10:00:00.25\n"], True
        ),
        **dict.fromkeys(
            ["31/2/2026", "1777629600", "2026-05-01 24:00:00", "2026-05", ""], False
        ),
    }
    numbers = {
        **dict.fromkeys([" -1.5 ", "1e999", ".5", "9" * 50], True),
        **dict.fromkeys(["$5", "1,000", "Infinity", "nan", "1 2", ""], False),
    }
    assert apply_to_texts(spark, parsing.is_plain_date, dates) == dates
    assert apply_to_texts(spark, parsing.is_plain_number, numbers) == numbers


def generate_mutations(seeds: list[str], alphabet: str, count: int = 5000) -> set[str]:
    """Generate fuzz inputs by applying a few random edits to well-formed strings."""
    rng, texts = random.Random(3), set()
    for _ in range(count):
        chars = list(rng.choice(seeds))
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(chars) + 1)
            chars[index : index + rng.choice([0, 1, 1, 1])] = rng.choice(
                ["", *alphabet]
            )
        texts.add("".join(chars))
    return texts


def reference_parse_time(text: str) -> datetime | None:
    text = text.strip(" ")
    pattern = re.sub("[0-9]", "9", text)
    if pattern.removeprefix("-") in ("9" * 10, "9" * 12, "9" * 13):
        units_per_second = 1 if pattern.count("9") == 10 else 1000
        return parse_iso_time("1970-01-01") + timedelta(
            seconds=int(int(text) / units_per_second)
        )
    date_format = {"9999-99-99": "%Y-%m-%d", "99/99/9999": "%d/%m/%Y"}.get(pattern[:10])
    time_format = {"": "", " 99:99:99": " %H:%M:%S"}.get(pattern[10:])
    if date_format is None or time_format is None:
        return None
    try:
        return datetime.strptime(text, date_format + time_format)
    except ValueError:
        return None


def reference_parse_amount(text: str) -> Decimal | None:
    try:
        amount = Decimal(re.sub("[$, \t]", "", text)).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
    except ArithmeticError:
        return None
    return amount if abs(amount) < 10**16 else None


def test_fuzzed_timestamps_match_reference_parser(spark):
    seeds = [
        "2024-02-29 23:59:59",
        "2026-05-01",
        "31/12/1899 00:00:00",
        "-1777629600",
        "1" * 13,
    ]
    texts = generate_mutations(seeds, "0123456789" * 3 + "-/: T.")
    assert apply_to_texts(spark, parsing.to_instant, texts) == {
        text: reference_parse_time(text) for text in texts
    }


def test_fuzzed_amounts_match_reference_parser(spark):
    seeds = ["-$ 1,234.505", "12.5", "125e-2", "0.005", "9999999999999999.99"]
    texts = generate_mutations(seeds, "0123456789" * 2 + "$,.eE+- \t")
    assert apply_to_texts(spark, parsing.to_money, texts) == {
        text: reference_parse_amount(text) for text in texts
    }


def test_detects_format_of_every_parseable_timestamp(spark):
    def is_format_missing(text):
        return F.isnotnull(parsing.to_instant(text)) & F.isnull(
            parsing.detect_time_format(text)
        )

    assert not any(apply_to_texts(spark, is_format_missing, TIMES).values())
