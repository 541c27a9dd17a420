"""Parse raw booleans, timestamps and amounts. Malformed input yields null instead of an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortkit.functions.text import normalize_text, map_values

# Boolean representations used by the source systems.
TRUE_VALUES = ("true", "1", "s", "si", "sí")
FALSE_VALUES = ("false", "0", "n", "no")

MONEY_TYPE = "decimal(18,2)"

_MIDNIGHT = " 00:00:00"
_YEAR = r"(?!0000)\d{4}"
_TIME_OF_DAY = r"\d\d:\d\d:\d\d"
_YEAR_FIRST = rf"{_YEAR}-\d\d-\d\d"
_DAY_FIRST = rf"\d\d/\d\d/{_YEAR}"
_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"

# Timestamp formats used by the source systems.
TIME_FORMATS = {
    "epoch_ms": r"-?\d{12,13}",
    "epoch_s": r"-?\d{10}",
    "ymd_time": f"{_YEAR_FIRST} {_TIME_OF_DAY}",
    "ymd": _YEAR_FIRST,
    "dmy_time": f"{_DAY_FIRST} {_TIME_OF_DAY}",
    "dmy": _DAY_FIRST,
}


def _matches(text: Column, pattern: str) -> Column:
    return F.regexp_like(text, F.lit(rf"^(?:{pattern})\z"))


def to_flag(text: Column) -> Column:
    """Parse a nullable boolean. A plain cast would accept ``yes`` and reject ``si``."""
    mapping = {**dict.fromkeys(FALSE_VALUES, False), **dict.fromkeys(TRUE_VALUES, True)}
    return map_values(normalize_text(text), mapping)


def to_instant(text: Column) -> Column:
    """Parse a string in one of ``TIME_FORMATS`` as a UTC timestamp with second precision.

    A regex match selects the parser, which avoids trying each format in turn on every row.
    The cast then rejects invalid dates and times.
    """
    text = F.trim(text)
    is_date = _matches(text, f"(?:{_YEAR_FIRST}|{_DAY_FIRST})(?: {_TIME_OF_DAY})?")
    is_epoch = _matches(text, f"{TIME_FORMATS['epoch_ms']}|{TIME_FORMATS['epoch_s']}")
    return F.when(is_date, _parse_datetime(text)).when(is_epoch, _parse_epoch(text))


def _parse_datetime(text: Column) -> Column:
    day = text.substr(1, 2)
    month = text.substr(4, 2)
    year = text.substr(7, 4)
    reordered = F.concat(
        F.concat_ws("-", year, month, day), text.substr(11, len(_MIDNIGHT))
    )
    year_first = F.when(text.contains("/"), reordered).otherwise(text)
    padded = F.rpad(year_first, len("yyyy-MM-dd HH:mm:ss"), _MIDNIGHT)
    return F.concat(padded, F.lit("Z")).try_cast("timestamp")


def _parse_epoch(text: Column) -> Column:
    units_per_second = F.when(F.octet_length(text) >= 12, 1000).otherwise(1)
    return F.timestamp_seconds((text.try_cast("long") / units_per_second).cast("long"))


def detect_time_format(text: Column) -> Column:
    """Return the name of the matching timestamp format, without validating the date."""
    text = F.trim(text)
    return F.coalesce(
        *(F.when(_matches(text, regex), name) for name, regex in TIME_FORMATS.items())
    )


def to_money(text: Column) -> Column:
    """Parse a signed amount, rounded to cents, ignoring dollar signs, commas and whitespace."""
    stripped = F.regexp_replace(text, r"[$,\s]", "")
    # Check the magnitude as a double first: rescaling a decimal such as 1e-999999999 hangs.
    magnitude = F.abs(stripped.try_cast("double"))
    rounded = F.when(magnitude < 1e-3, F.lit(0).cast(MONEY_TYPE)).when(
        magnitude < 1e17, stripped.try_cast(MONEY_TYPE)
    )
    return F.when(_matches(text, r"-?\d{1,16}\.\d\d?"), text.try_cast(MONEY_TYPE)).when(
        _matches(stripped, _NUMBER), rounded
    )


def is_plain_number(text: Column) -> Column:
    """Check whether the string can be cast to a number without cleaning."""
    return _matches(text, rf"\s*+{_NUMBER}\s*+")


def is_plain_date(text: Column) -> Column:
    """Check whether the string is a valid date in ``yyyy-M-d`` or ``d/M/yyyy`` format.

    A time may follow after a space or ``T``. Epoch values are not accepted.
    """
    date_pattern = rf"{_YEAR}-\d\d?-\d\d?|\d\d?/\d\d?/{_YEAR}"
    time_pattern = r"[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?"
    reordered = F.regexp_replace(text, r"^\s*(\d+)/(\d+)/(\d+)", "$3-$2-$1")
    is_valid = F.isnotnull(
        F.when(text.contains("/"), reordered).otherwise(text).try_cast("date")
    )
    return _matches(text, rf"\s*+(?:{date_pattern})(?:{time_pattern})?\s*+") & is_valid
