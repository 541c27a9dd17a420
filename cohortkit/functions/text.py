"""String normalization: null tokens, category standardization and lenient rules for profiling."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder strings that the source systems use for missing values.
NULL_TOKENS = ("", "nan", "null", "none", "n/a")

ASCII_SPACE = " \t\n\v\f\r"
# Every character with the Unicode White_Space property.
UNICODE_SPACE = (
    ASCII_SPACE
    + "\u0085\u00a0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def normalize_text(text: Column) -> Column:
    """Lowercase the string and trim spaces. Tabs and non-breaking spaces are preserved."""
    return F.lower(F.trim(text))


def loosely_folded(text: Column) -> Column:
    """Lowercase the string and trim all leading and trailing Unicode whitespace."""
    return F.lower(F.btrim(text, F.lit(UNICODE_SPACE)))


def map_values(text: Column, mapping: Mapping[str, object]) -> Column:
    """Look up the string in a small mapping, returning null if the key is missing."""
    entries = (F.lit(item) for pair in mapping.items() for item in pair)
    return F.try_element_at(F.create_map(*entries), text)


def is_null_token(text: Column) -> Column:
    """Check whether the string is a null token. The length check avoids lowercasing every ID."""
    is_short = F.octet_length(F.trim(text)) <= max(map(len, NULL_TOKENS))
    return is_short & F.array_contains(F.lit(list(NULL_TOKENS)), normalize_text(text))


def without_null_token(text: Column) -> Column:
    """Replace null tokens with null, leaving other values unchanged and untrimmed."""
    return F.when(~is_null_token(text), text)


def standard_category(
    text: Column, synonyms: Mapping[str, str] | None = None
) -> Column:
    """Standardize a category: collapse whitespace, trim, lowercase and replace synonyms.

    ``synonyms`` maps single words; other values pass through. Accents are preserved, and null
    tokens become null.
    """
    # Most values have no whitespace to collapse, and substring checks are far cheaper than a regex.
    needs_collapsing = reduce(or_, map(text.contains, ("  ", *ASCII_SPACE.strip(" "))))
    normalized = normalize_text(
        F.when(needs_collapsing, F.regexp_replace(text, r"\s+", " ")).otherwise(text)
    )
    if synonyms:
        lookup_key = F.lower(F.btrim(text, F.lit(ASCII_SPACE)))
        normalized = F.coalesce(map_values(lookup_key, synonyms), normalized)
    return F.when(~is_null_token(text), normalized)


def snake_case_category(text: Column) -> Column:
    """Standardize a category and replace spaces with underscores."""
    return F.replace(standard_category(text), F.lit(" "), F.lit("_"))
