"""Preview how each cleaning rule transforms a delivery's raw values and how many rows it affects.

The rules are applied once per distinct value, after aggregation.
"""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions import parsing
from cohortkit.functions.text import normalize_text, is_null_token
from cohortkit.plans.cleaning import get_cleaning_rule
from cohortkit.plans.profiling import ColumnsByTable, unpivot_columns, value_counts
from cohortkit.sources.layer import Layer
from cohortkit.sources.schemas import TABLE_COLUMNS, ColumnKind, get_columns_by_kind


def null_tokens(bronze: Layer) -> DataFrame:
    """Count the occurrences of each null placeholder string per column."""
    value = F.col("raw_value")
    string_cols = {
        table: [name for name, dtype in bronze[table].dtypes if dtype == "string"]
        for table in TABLE_COLUMNS
    }
    return (
        unpivot_columns(bronze, string_cols)
        .filter(is_null_token(value))
        .groupBy("table_name", "column_name", normalize_text(value).alias("token"))
        .agg(F.count("*").alias("row_count"))
    )


def _preview(bronze: Layer, columns: ColumnsByTable, **exprs: Column) -> DataFrame:
    """Return each distinct non-null ``raw_value`` with its row count and the given derived columns."""
    counts = value_counts(bronze, columns).filter("raw_value IS NOT NULL")
    aliased_exprs = (expr.alias(name) for name, expr in exprs.items())
    return counts.select("column_name", "raw_value", *aliased_exprs, "row_count")


def category_mapping(bronze: Layer) -> DataFrame:
    """Map each raw category value to its cleaned Silver value."""
    columns = get_columns_by_kind(ColumnKind.CATEGORY)
    columns_by_rule = defaultdict(list)
    for table, names in columns.items():
        for name in names:
            columns_by_rule[get_cleaning_rule(table, name)].append(name)
    cleaning_exprs = (
        F.when(F.col("column_name").isin(names), rule(F.col("raw_value")))
        for rule, names in columns_by_rule.items()
    )
    return _preview(bronze, columns, clean_value=F.coalesce(*cleaning_exprs))


def flag_mapping(bronze: Layer) -> DataFrame:
    """Map each raw flag value to its parsed Silver value."""
    parsed = parsing.to_flag(F.col("raw_value"))
    return _preview(bronze, get_columns_by_kind(ColumnKind.FLAG), typed_value=parsed)


def time_mapping(bronze: Layer) -> DataFrame:
    """Map each raw date or time value to its parsed timestamp and detected source format."""
    parsed = parsing.to_instant(F.col("raw_value"))
    source_format = F.when(
        F.isnotnull(parsed), parsing.detect_time_format(F.col("raw_value"))
    )
    columns = get_columns_by_kind(ColumnKind.DATE, ColumnKind.TIME)
    return _preview(bronze, columns, typed_value=parsed, source_format=source_format)


def amount_mapping(bronze: Layer) -> DataFrame:
    """Map each raw amount to its parsed Silver value."""
    parsed = parsing.to_money(F.col("raw_value"))
    return _preview(
        bronze, get_columns_by_kind(ColumnKind.AMOUNT), typed_value=parsed
    ).drop("column_name")
