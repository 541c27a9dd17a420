"""Bronze to Silver: normalize nulls and categories, cast types, deduplicate and flag orphans.

Invalid values are set to null or flagged, and their rows are kept. Rows are never deduplicated by
key, because the source does not indicate which version of a record is the latest.
"""

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.names import quote_identifiers, quote_identifier
from cohortkit.functions.parsing import to_flag, to_instant, to_money
from cohortkit.functions.temporal import utc_date
from cohortkit.functions.text import (
    snake_case_category,
    standard_category,
    without_null_token,
)
from cohortkit.operators.integrity import flag_orphans, find_new_rows
from cohortkit.operators.skew import SALT, salt_and_deduplicate, has_hot_rows
from cohortkit.runtime import materialize
from cohortkit.sources.layer import Layer
from cohortkit.sources.schemas import (
    TABLE_COLUMNS,
    TRANSACTIONS,
    ForeignKey,
    ColumnKind,
    get_columns_by_kind,
    get_foreign_keys,
    get_key_column,
    get_silver_columns,
)

PHYSICAL, VIRTUAL = "fisica", "virtual"
# Alternative spellings of the two card types in the source systems.
CARD_TYPE_SYNONYMS = {"f": PHYSICAL, "física": PHYSICAL, "v": VIRTUAL}

_KIND_RULES = {
    ColumnKind.TEXT: without_null_token,
    ColumnKind.CODE: lambda code: code.try_cast("int"),
    ColumnKind.CATEGORY: standard_category,
    ColumnKind.FLAG: to_flag,
    ColumnKind.DATE: lambda text: utc_date(to_instant(text)),
    ColumnKind.TIME: to_instant,
    ColumnKind.AMOUNT: to_money,
}
_COLUMN_RULES = {
    "card_type": lambda text: standard_category(text, CARD_TYPE_SYNONYMS),
    "transaction_type": snake_case_category,
}


def get_cleaning_rule(table: str, column: str) -> Callable[[Column], Column]:
    """Return the function that converts a column's raw values to Silver values."""
    return _COLUMN_RULES.get(column) or _KIND_RULES[TABLE_COLUMNS[table][column]]


@cache
def clean_value(table: str, column: str) -> Column:
    """Return the expression that cleans a raw column for the Silver layer."""
    return get_cleaning_rule(table, column)(F.col(column))


def clean_rows(raw_df: DataFrame, table: str) -> DataFrame:
    """Clean every column of a conformed raw batch or stream, without deduplicating.

    Columns outside the standard schema are kept, with only their null tokens converted to null.
    """
    column_exprs = {
        column: clean_value(table, column) for column in TABLE_COLUMNS[table]
    }
    for name, dtype in raw_df.dtypes:
        if name not in column_exprs and dtype == "string":
            column_exprs[name] = without_null_token(F.col(quote_identifier(name)))
    if table == TRANSACTIONS:
        # Spark inlines an expression into every filter on it, but not the output of a generator.
        # A time filter thus parses the timestamp once, and other columns only for matching rows.
        parsed_df = raw_df.withColumn("occurred_at", column_exprs.pop("occurred_at"))
        raw_df = parsed_df.withColumn(
            "occurred_at", F.explode_outer(F.array("occurred_at"))
        )
    return raw_df.withColumns(column_exprs)


def clean_new_rows(raw_df: DataFrame, table: str, existing_df: DataFrame) -> DataFrame:
    """Clean and deduplicate a conformed incremental batch, returning rows not already stored.

    A column missing from either side is treated as null. An extra column must keep the type it was
    first stored with, unless that type is string, to which any other type is cast.
    """
    existing_dtypes = dict(existing_df.dtypes)
    for name, dtype in raw_df.drop(*TABLE_COLUMNS[table]).dtypes:
        if existing_dtypes.get(name) == "string":
            raw_df = raw_df.withColumn(
                name, F.col(quote_identifier(name)).cast("string")
            )
        elif existing_dtypes.get(name, dtype) != dtype:
            raise ValueError(
                f"{table}.{name} is stored as {existing_dtypes[name]}, not as {dtype}"
            )
    incoming_df = materialize(clean_rows(raw_df, table).distinct())
    flag_cols = [foreign_key.flag for foreign_key in get_foreign_keys(table)]
    return find_new_rows(incoming_df, existing_df.drop(*flag_cols), incoming_df.count())


class CleanedLayer(Layer):
    """Silver tables without orphan flags, exposed as lazy views over the Bronze tables.

    When duplicates cannot affect an aggregate, Spark optimizes away the deduplication and also
    skips cleaning unused columns.
    """

    def __init__(self, bronze: Layer):
        super().__init__(
            lambda name: self.allowing_copies(name)
            .distinct()
            .select(*TABLE_COLUMNS[name])
        )
        self._bronze = bronze

    def allowing_copies(self, table: str) -> DataFrame:
        """Return the cleaned rows, including extra columns, before the deduplication shuffle."""
        return clean_rows(self._bronze[table], table)

    def in_slices(self, table: str, column: str = "customer_id") -> DataFrame:
        """Salt and deduplicate a table in the same shuffle that a join on ``column`` requires.

        A heavily duplicated row makes its key hot, so the hot row check only runs if a key is hot.
        """
        hot_keys = self.hot_keys(table, column)
        id_cols = [
            get_key_column(table),
            *get_columns_by_kind(ColumnKind.TIME).get(table, []),
        ]
        deduplicate_first = bool(hot_keys) and has_hot_rows(
            self._bronze[table].select(id_cols)
        )
        return salt_and_deduplicate(
            self.allowing_copies(table), column, hot_keys, deduplicate_first
        )

    def _keys_of(self, table: str) -> DataFrame:
        """Return the Bronze table for key scans, since cleaning does not change IDs."""
        return self._bronze[table]


def with_orphan_flags(
    df: DataFrame, foreign_keys: Sequence[ForeignKey], origin: Layer, parents: Layer
) -> DataFrame:
    """Add an orphan flag per foreign key to distinct rows from its child table in ``origin``."""
    for child, key, parent, flag_col in foreign_keys:
        if parents.keys_fit_broadcast(parent, key):
            df = flag_orphans(df, parents[parent], key, flag_col, broadcast=True)
        else:
            df = flag_orphans(
                df, parents[parent], key, flag_col, origin.hot_keys(child, key)
            )
    return df


def build_silver_table(silver: CleanedLayer, table: str) -> DataFrame:
    """Build a Silver table for storage: standard columns, orphan flags and any extra columns."""
    foreign_keys = get_foreign_keys(table)
    if foreign_keys and not silver.keys_fit_broadcast(
        foreign_keys[0].parent, foreign_keys[0].column
    ):
        _, key, parent, flag_col = foreign_keys.pop(0)
        salted_df = silver.in_slices(table, key)
        hot_keys = silver.hot_keys(table, key)
        df = flag_orphans(salted_df, silver[parent], key, flag_col, hot_keys).drop(SALT)
    else:
        df = silver.allowing_copies(table).distinct()
    df = with_orphan_flags(df, foreign_keys, origin=silver, parents=silver)
    return df.select(
        quote_identifiers(dict.fromkeys([*get_silver_columns(table), *df.columns]))
    )
