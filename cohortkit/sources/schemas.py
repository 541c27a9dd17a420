"""Schemas of the five source tables: columns, logical types and foreign keys.

This is the single source of truth for cleaning, profiling and the readers.
"""

from enum import Enum, auto
from typing import NamedTuple

from cohortkit.functions.parsing import MONEY_TYPE

CUSTOMERS = "customers"
CARDS = "cards"
TRANSACTIONS = "transactions"
CONTACTS = "marketing_interactions"
MERCHANTS = "merchant_catalog"


class ColumnKind(Enum):
    """The logical type of a raw column, which determines how it is cleaned and audited."""

    TEXT = auto()
    CODE = auto()
    CATEGORY = auto()
    FLAG = auto()
    DATE = auto()
    TIME = auto()
    AMOUNT = auto()


# The first column of each table is its primary key, although the source does not enforce it.
TABLE_COLUMNS: dict[str, dict[str, ColumnKind]] = {
    CUSTOMERS: {
        "customer_id": ColumnKind.TEXT,
        "national_id": ColumnKind.TEXT,
        "name": ColumnKind.TEXT,
        "birth_date": ColumnKind.DATE,
        "city": ColumnKind.CATEGORY,
        "acquisition_channel": ColumnKind.CATEGORY,
        "account_status": ColumnKind.CATEGORY,
        "registered_at": ColumnKind.TIME,
    },
    CARDS: {
        "card_id": ColumnKind.TEXT,
        "customer_id": ColumnKind.TEXT,
        "card_type": ColumnKind.CATEGORY,
        "status_code": ColumnKind.CODE,
        "issued_at": ColumnKind.TIME,
        "activated_at": ColumnKind.TIME,
    },
    TRANSACTIONS: {
        "transaction_id": ColumnKind.TEXT,
        "customer_id": ColumnKind.TEXT,
        "occurred_at": ColumnKind.TIME,
        "amount": ColumnKind.AMOUNT,
        "transaction_type": ColumnKind.CATEGORY,
        "is_refund": ColumnKind.FLAG,
        "merchant_code": ColumnKind.TEXT,
    },
    CONTACTS: {
        "interaction_id": ColumnKind.TEXT,
        "customer_id": ColumnKind.TEXT,
        "campaign": ColumnKind.CATEGORY,
        "channel": ColumnKind.CATEGORY,
        "responded": ColumnKind.FLAG,
        "contacted_at": ColumnKind.TIME,
    },
    MERCHANTS: {
        "merchant_code": ColumnKind.TEXT,
        "merchant_name": ColumnKind.TEXT,
        "category": ColumnKind.CATEGORY,
    },
}


class ForeignKey(NamedTuple):
    """A column in ``child`` that references ``parent``, and the flag column for unmatched rows."""

    child: str
    column: str
    parent: str
    flag: str


ORPHAN_FLAG = "is_orphan_customer"
UNCATALOGUED_FLAG = "is_uncatalogued_merchant"

FOREIGN_KEYS = (
    ForeignKey(CARDS, "customer_id", CUSTOMERS, ORPHAN_FLAG),
    ForeignKey(TRANSACTIONS, "customer_id", CUSTOMERS, ORPHAN_FLAG),
    ForeignKey(TRANSACTIONS, "merchant_code", MERCHANTS, UNCATALOGUED_FLAG),
    ForeignKey(CONTACTS, "customer_id", CUSTOMERS, ORPHAN_FLAG),
)

_BRONZE_TYPES = {ColumnKind.CODE: "int"}
_SILVER_TYPES = {
    ColumnKind.CODE: "int",
    ColumnKind.FLAG: "boolean",
    ColumnKind.DATE: "date",
    ColumnKind.TIME: "timestamp",
    ColumnKind.AMOUNT: MONEY_TYPE,
}


def bronze_name(table: str) -> str:
    """Return the table's name in the Bronze layer."""
    return f"bronze_{table}"


def get_key_column(table: str) -> str:
    """Return the table's primary key column, which the source does not enforce."""
    return next(iter(TABLE_COLUMNS[table]))


def get_foreign_keys(table: str) -> list[ForeignKey]:
    """Return the foreign keys defined on a child table."""
    return [fk for fk in FOREIGN_KEYS if fk.child == table]


def get_columns_to_clean(table: str) -> list[str]:
    """Return the columns required for cleaning: those that are cast, standardized or flagged."""
    fk_cols = {fk.column for fk in get_foreign_keys(table)}
    passthrough = (ColumnKind.TEXT, ColumnKind.CODE)
    return [
        name
        for name, kind in TABLE_COLUMNS[table].items()
        if name in fk_cols or kind not in passthrough
    ]


def get_silver_columns(table: str) -> list[str]:
    """Return a Silver table's standard columns, followed by its foreign key flags."""
    return [*TABLE_COLUMNS[table], *(fk.flag for fk in get_foreign_keys(table))]


def get_columns_by_kind(*kinds: ColumnKind) -> dict[str, list[str]]:
    """Return the columns of the given kinds by table, omitting tables with no matches."""
    columns_by_table = {
        table: [column for column, kind in columns.items() if kind in kinds]
        for table, columns in TABLE_COLUMNS.items()
    }
    return {table: columns for table, columns in columns_by_table.items() if columns}


def _get_ddl_fields(table: str, types: dict[ColumnKind, str]) -> list[str]:
    return [
        f"{column} {types.get(kind, 'string')}"
        for column, kind in TABLE_COLUMNS[table].items()
    ]


def get_bronze_types(table: str) -> dict[str, str]:
    """Return the standard data type of each Bronze column."""
    return {
        column: _BRONZE_TYPES.get(kind, "string")
        for column, kind in TABLE_COLUMNS[table].items()
    }


def get_bronze_schema(table: str) -> str:
    """Return the Bronze table's schema as a DDL string."""
    return ", ".join(_get_ddl_fields(table, _BRONZE_TYPES))


def get_silver_schema(table: str) -> str:
    """Return the Silver table's schema, including flag columns, as a DDL string."""
    flag_fields = [f"{fk.flag} boolean" for fk in get_foreign_keys(table)]
    return ", ".join(_get_ddl_fields(table, _SILVER_TYPES) + flag_fields)
