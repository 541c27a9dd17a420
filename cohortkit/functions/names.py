"""Quoting for source column names, which may contain special characters."""

from collections.abc import Iterable


def quote_identifier(name: str) -> str:
    """Quote an identifier with backticks so that Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote each identifier with backticks."""
    return [quote_identifier(name) for name in names]
