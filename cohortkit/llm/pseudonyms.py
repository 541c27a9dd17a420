"""Format-preserving pseudonymization of PII in text, using only Spark expressions.

Each value is matched by regex, validated, and permuted under a secret key among the valid values of
its format. The same value gets the same pseudonym in every document, regardless of punctuation, and
distinct values get distinct pseudonyms. No lookup table or shuffle is needed.

| PII type | Valid if | Preserved |
|---|---|---|
| Email address | it has a domain with a dot | domain, punctuation, non-ASCII letters |
| IBAN | its check digits are correct | country; the check digits are recomputed |
| Date | it is a calendar date from 1900 to 2099 | field order and format |
| IPv4 address | four octets up to 255 | the number of digits in each octet |
| US social security number | it could have been issued | dashes |
| Phone number | 8 to 15 digits | country code, a trunk prefix ``(0)``, punctuation |
| Payment card | it passes Luhn, and has 16 digits or starts with 2 to 6 | first digit, Luhn validity |

An international phone number has no fixed length and no check digit, so a group of digits that
follows it after a single space may be matched as part of the number.

Pseudonyms are reversible with the key, which appears in Spark's query plans and event logs. The
output is not anonymized data.
"""

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.feistel import Feistel, let, symbol, symbol_within

# English month names.
MONTHS = "January February March April May June July August September October November December".split()

# The countries whose IBANs end with a full group of four characters, by length (ISO 13616).
FULL_GROUP_IBANS = {
    16: "BE",
    20: "AT BA EE KZ LT LU MN XK",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    32: "LC",
}

# There are exactly 17 * 4297 days from 1900 through 2099, so a date is encoded as two symbols.
_FIRST_DAY = date(1900, 1, 1)
_DAY_BLOCKS, _DAYS_PER_BLOCK = 17, 4297

_GROUPED_CARD_LENGTH = len("0000 0000 0000 0000")

_DIGIT = "[0-9]"
_DIALED_DIGIT = r"(?!(?<=\()0\))[0-9]"
_ALPHANUMERIC = "[0-9A-Za-z]"
_CHARACTER_RANGES = [(ord(low), ord(high)) for low, high in ("09", "AZ", "az")]


def pseudonymize(text: Column | str, key: str) -> Column:
    """Replace every valid PII value with its pseudonym. Nulls and other text are unchanged."""
    return _replace_pii(text, Feistel(key))


def restore(text: Column | str, key: str) -> Column:
    """Reverse ``pseudonymize``.

    Numeric dates are parsed day-first where possible. A month-first or unpadded date is not
    restored correctly if its pseudonym's format is ambiguous. Neither is a card number whose
    pseudonym happens to form another valid card number with the four digits preceding it.
    """
    return _replace_pii(text, Feistel(key, inverse=True))


def pseudonymize_documents(docs: DataFrame, key: str) -> DataFrame:
    """Pseudonymize ``text`` in every row, including duplicates. Other columns are unchanged."""
    return docs.withColumn("text", pseudonymize("text", key))


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` with the corresponding element of ``replacements``."""
    segments = F.zip_with(
        F.split(text, pattern),
        replacements,
        lambda prefix, item: F.concat_ws("", prefix, item),
    )
    return F.array_join(segments, "")


def _extract_numbers(text: Column, pattern: str) -> Column:
    return _extract_matches(text, pattern).cast("array<int>")


def _permute_characters(text: Column, cipher: Feistel, tweak: Column) -> Column:
    """Permute ASCII alphanumerics, mapping digits to digits and letters to same-case letters."""
    symbols = F.transform(
        _extract_matches(text, _ALPHANUMERIC),
        lambda char: symbol_within(F.ascii(char), *_CHARACTER_RANGES),
    )
    characters = F.transform(cipher.permute(symbols, tweak), lambda code: F.char(code))
    return _replace_matches(text, _ALPHANUMERIC, characters)


def _pseudonymize_email(value: Column, cipher: Feistel) -> Column:
    local_part = F.substring_index(value, "@", 1)
    domain = F.substring_index(value, "@", -1)
    return F.concat(
        _permute_characters(local_part, cipher, F.lower(domain)), F.lit("@"), domain
    )


def _iban_check_digits(country: Column, account: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return F.concat_ws("", remainder, F.conv(char, 36, 10)).cast("int") % 97

    characters = _extract_matches(
        F.concat(account, country, F.lit("00")), _ALPHANUMERIC
    )
    return F.lpad(
        (98 - F.aggregate(characters, F.lit(0), update_remainder)).cast("string"),
        2,
        "0",
    )


def _pseudonymize_iban(value: Column, cipher: Feistel) -> Column:
    country = F.substring(value, 1, 2)
    check_digits = F.substring(value, 3, 2)
    account = F.substr(value, F.lit(5))
    pseudonym = let(
        _permute_characters(account, cipher, country),
        lambda permuted: F.concat(
            country, _iban_check_digits(country, permuted), permuted
        ),
    )
    return F.when(_iban_check_digits(country, account) == check_digits, pseudonym)


def _permute_day(day: Column, cipher: Feistel) -> Column:
    day_offset = F.datediff(day, F.lit(_FIRST_DAY))
    symbols = F.array(
        symbol(F.floor(day_offset / _DAYS_PER_BLOCK), 0, _DAY_BLOCKS - 1),
        symbol(day_offset % _DAYS_PER_BLOCK, 0, _DAYS_PER_BLOCK - 1),
    )
    permuted_offset = let(
        cipher.permute(symbols, F.lit("date")), lambda x: x[0] * _DAYS_PER_BLOCK + x[1]
    )
    is_in_range = day_offset.between(0, _DAY_BLOCKS * _DAYS_PER_BLOCK - 1)
    return F.when(is_in_range, F.date_add(F.lit(_FIRST_DAY), permuted_offset))


def _pseudonymize_date(value: Column, cipher: Feistel) -> Column:
    field_pattern = f"{_ALPHANUMERIC}+"
    field_order = (
        F.when(value.rlike(r"^\d{4}"), "ymd")
        .when(value.rlike(r"^([A-Z]|\d+[/-](1[3-9]|[23]\d)[/-])"), "mdy")
        .otherwise("dmy")
    )

    def parse_field(field_code: str) -> Column:
        raw_field = F.element_at(
            _extract_matches(value, field_pattern), F.instr(field_order, field_code)
        )
        return F.coalesce(
            raw_field.try_cast("long"), F.array_position(F.lit(MONTHS), raw_field)
        )

    def format_field(field: Column) -> Column:
        is_padded = value.rlike(r"^\d{2,}\D\d{2}\D\d{2,}$|\b0\d\b")
        return F.when(is_padded, F.lpad(field, 2, "0")).otherwise(field.cast("string"))

    def format_like_input(day: Column) -> Column:
        month_name = F.when(
            value.rlike("[A-Z]"), F.element_at(F.lit(MONTHS), F.month(day))
        )
        fields = F.array(
            F.year(day).cast("string"),
            F.coalesce(month_name, format_field(F.month(day))),
            format_field(F.day(day)),
        )
        positions = F.split(F.translate(field_order, "ymd", "123"), "").cast(
            "array<int>"
        )
        ordered_fields = F.transform(
            positions, lambda position: F.element_at(fields, position)
        )
        return F.when(
            day.isNotNull(), _replace_matches(value, field_pattern, ordered_fields)
        )

    parsed_date = F.concat_ws(
        "-", parse_field("y"), parse_field("m"), parse_field("d")
    ).try_cast("date")
    return let(
        let(parsed_date, lambda day: _permute_day(day, cipher)), format_like_input
    )


def _pseudonymize_ip_address(value: Column, cipher: Feistel) -> Column:
    octets = _extract_numbers(value, r"\d+")
    symbols = F.transform(
        octets, lambda octet: symbol_within(octet, (0, 9), (10, 99), (100, 255))
    )
    pseudonym = F.array_join(
        cipher.permute(symbols, F.lit("ip address")).cast("array<string>"), "."
    )
    return F.when(F.array_max(octets) <= 255, pseudonym)


def _pseudonymize_ssn(value: Column, cipher: Feistel) -> Column:
    area, group, serial = (_extract_numbers(value, r"\d+")[index] for index in range(3))
    symbols = F.array(
        symbol_within(area, (1, 665), (667, 899)),
        symbol(group, 1, 99),
        symbol(serial, 1, 9999),
    )
    pseudonym = let(
        cipher.permute(symbols, F.lit("social security number")),
        lambda permuted: F.format_string(
            "%03d-%02d-%04d", permuted[0], permuted[1], permuted[2]
        ),
    )
    return F.when(
        area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0), pseudonym
    )


def _pseudonymize_phone(value: Column, cipher: Feistel) -> Column:
    # Preserve the country code: 1 and 7 have one digit, and all others have at most three.
    prefix_length = (
        F.when(value.rlike(r"^\+?1\D|^\+[17]"), 1)
        .when(value.startswith("+"), 3)
        .otherwise(0)
    )

    def encode_digit(digit: Column, index: Column) -> Column:
        # Dialable area and exchange codes start with 2 to 9.
        leading_symbol = symbol_within(digit, (0, 1), (2, 9))
        return F.when(index.isin(0, 3), leading_symbol).otherwise(symbol(digit, 0, 9))

    digits = _extract_numbers(value, _DIALED_DIGIT)
    national_digits = cipher.permute(
        F.transform(F.slice(digits, prefix_length + 1, 15), encode_digit),
        F.lit("phone"),
    )
    pseudonym = _replace_matches(
        value,
        _DIALED_DIGIT,
        F.concat(F.slice(digits, 1, prefix_length), national_digits),
    )
    return F.when(F.size(digits).between(8, 15), pseudonym)


def _luhn_check_digit(payload: Column) -> Column:
    def apply_weight(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    total = F.aggregate(
        F.transform(F.reverse(payload), apply_weight), F.lit(0), lambda acc, x: acc + x
    )
    return F.pmod(-total, F.lit(10))


def _pseudonymize_card(value: Column, cipher: Feistel) -> Column:
    digits = _extract_numbers(value, _DIGIT)
    network = digits[0]
    check_digit = F.element_at(digits, -1)
    account = F.transform(
        F.slice(digits, 2, F.size(digits) - 2), lambda digit: symbol(digit, 0, 9)
    )
    payload = F.array_prepend(
        cipher.permute(account, F.format_string("card %d", network)), network
    )
    pseudonym_digits = let(
        payload, lambda permuted: F.array_append(permuted, _luhn_check_digit(permuted))
    )
    pseudonym = _replace_matches(value, _DIGIT, pseudonym_digits)
    passes_luhn = (
        _luhn_check_digit(F.slice(digits, 1, F.size(digits) - 1)) == check_digit
    )
    # 10% of millisecond timestamps also pass Luhn, so lengths other than 16 must start with 2 to 6.
    return F.when(
        passes_luhn & ((F.size(digits) == 16) | network.between(2, 6)), pseudonym
    )


def _pseudonymize_card_with_extra_group(value: Column, cipher: Feistel) -> Column:
    """Pseudonymize a card within five 4-digit groups, trying the first four, then the last four."""

    def pseudonymize_at(start: Column) -> Column:
        card = F.substring(value, start, _GROUPED_CARD_LENGTH)
        return F.overlay(
            value, let(card, lambda digits: _pseudonymize_card(digits, cipher)), start
        )

    return F.get(F.array_compact(F.transform(F.lit([1, 6]), pseudonymize_at)), 0)


class _PiiRule(NamedTuple):
    """A regex pattern and a function that returns a match's pseudonym, or null if it is invalid."""

    pattern: str
    pseudonym: Callable[[Column, Feistel], Column]


_MAILBOX = r"[\p{L}\p{N}._%+-]"
_MONTH = f"(?:{'|'.join(MONTHS)})"
_EMAIL = _PiiRule(
    rf"(?<!{_MAILBOX}){_MAILBOX}++@[\p{{L}}\d-]++(?:\.[\p{{L}}\d-]++){{1,9}}",
    _pseudonymize_email,
)

# A match must end where the value does. If it included the next word, it would fail validation
# and the value would not be replaced.
_FULL_GROUP_IBAN = "|".join(
    rf"(?:{'|'.join(countries.split())})\d{{2}}(?: [A-Z\d]{{4}}){{{length // 4 - 1}}}"
    for length, countries in FULL_GROUP_IBANS.items()
)
_ANY_IBAN = r"[A-Z]{2}\d{2}(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)"
_NOT_AFTER_16_DIGITS = r"(?<!\d" + r"[ ()-]{0,2}\d" * 15 + ")"
_NOT_IN_DATE_OR_ADDRESS = rf"(?![./-]\d{{1,3}}[./-]\d|(?<= [0-3]\d) {_MONTH} \d{{4}})"
_NATIONAL_NUMBER = (
    r"\d{7,12}|\d{5}[ -]\d{4,6}|(?:\(\d{1,4}\)|\d{1,4})"
    r"(?:[ -]\d{5,8}(?:-\d{1,4})?|[ -]\d{2,4}[ -]\d{5,6}|(?:[ -]\d{2,4}){1,4})"
)

_NUMERIC_RULES = (
    _PiiRule(
        rf"(?=[A-Z]{{2}}\d)(?:{_FULL_GROUP_IBAN}|{_ANY_IBAN})\b", _pseudonymize_iban
    ),
    _PiiRule(
        r"\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2}|\d{1,2}/\d{1,2}/\d{4}|\d{1,2}\.\d{1,2}\.\d{4}"
        r"|\d{1,2}-\d{1,2}-\d{4}"
        rf"|\d{{1,2}} {_MONTH} \d{{4}}|{_MONTH} \d{{1,2}},? \d{{4}}",
        _pseudonymize_date,
    ),
    _PiiRule(r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", _pseudonymize_ip_address),
    _PiiRule(r"\d{3}-\d{2}-\d{4}", _pseudonymize_ssn),
    _PiiRule(
        r"(?:\+1[ .-]?|1-)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d{8,15}|\+\d{1,3}\.\d{1,4}(?:\.\d{4}|\.\d{2}){2,4}"
        rf"|\+\d{{1,3}}(?: ?\(0\) ?|[ -])(?:{_NATIONAL_NUMBER})"
        f"{_NOT_AFTER_16_DIGITS}{_NOT_IN_DATE_OR_ADDRESS}",
        _pseudonymize_phone,
    ),
    _PiiRule(
        r"\d{4}(?:[ -]\d{4}){4}(?![\w@]|[./-]\w| \d{4})",
        _pseudonymize_card_with_extra_group,
    ),
    _PiiRule(
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}", _pseudonymize_card
    ),
)

# The lookahead rejects most positions before any of the numeric patterns is tried.
_ANY_NUMBER = rf"(?=[\d+(A-Z])(?<!{_ALPHANUMERIC})(?:{'|'.join(rule.pattern for rule in _NUMERIC_RULES)})(?!\d)"
_ANY_PII = f"{_EMAIL.pattern}|{_ANY_NUMBER}"


def _replace_pii(text: Column | str, cipher: Feistel) -> Column:
    if not cipher.key:
        raise ValueError("The key must not be empty")

    def pseudonymize_match(value: Column) -> Column:
        candidates = (
            F.when(value.rlike(f"^(?:{rule.pattern})$"), rule.pseudonym(value, cipher))
            for rule in (_EMAIL, *_NUMERIC_RULES)
        )
        return F.coalesce(*candidates, value)

    text = F.col(text) if isinstance(text, str) else text
    replaced_text = _replace_matches(
        text,
        _ANY_PII,
        F.transform(_extract_matches(text, _ANY_PII), pseudonymize_match),
    )
    return F.when(text.rlike("[0-9@]"), replaced_text).otherwise(text)
