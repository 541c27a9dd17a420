"""Readers for the three raw extracts of a card rollout wave: assignments, cards and transactions.

They come from the same source systems as the initial delivery, but their schemas may have drifted.
"""

from pyspark.sql import DataFrame, SparkSession

from cohortkit.sources.bronze import conform_schema, read_extract, require_columns
from cohortkit.sources.layer import Layer
from cohortkit.sources.schemas import CARDS, TRANSACTIONS, get_columns_to_clean

WAVE_EXTRACTS = {CARDS: "wave_cards", TRANSACTIONS: "wave_transactions"}

_ASSIGNMENTS = "wave_assignments"
_ASSIGNMENT_COLUMNS = ("customer_id", "arm", "assigned_at")


def read_wave_delivery(spark: SparkSession, folder: str) -> Layer:
    """Read a wave's cards and transactions with their original schemas."""
    return Layer(lambda table: read_extract(spark, folder, WAVE_EXTRACTS[table]))


def conform_wave_schema(delivery: Layer) -> Layer:
    """Conform the tables to the standard schema, requiring only the columns used in cleaning."""

    def conform_table(table: str) -> DataFrame:
        require_columns(
            delivery[table], WAVE_EXTRACTS[table], get_columns_to_clean(table)
        )
        return conform_schema(delivery[table], table, required=())

    return Layer(conform_table)


def read_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Read each customer's experiment arm and assignment time as raw strings."""
    df = read_extract(spark, folder, _ASSIGNMENTS)
    require_columns(df, _ASSIGNMENTS, _ASSIGNMENT_COLUMNS)
    return df.selectExpr(*(f"string({name}) AS {name}" for name in _ASSIGNMENT_COLUMNS))
