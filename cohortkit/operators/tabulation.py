"""Report helpers: literal tables, rule counts and cross tabulations."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cohortkit.runtime import materialize

TOTAL = "All"

# Approximate number of crosstab header values per chunk.
HEADER_PIECE = 1_000


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], columns: Mapping[str, str]
) -> DataFrame:
    """Build a small DataFrame as a query plan literal. Unlike an RDD, it needs no Python workers."""
    records_json = json.dumps([dict(zip(columns, row, strict=True)) for row in rows])
    fields = ", ".join(f"{name}: {dtype}" for name, dtype in columns.items())
    parsed = F.from_json(
        F.lit(records_json), f"array<struct<{fields}>>", {"mode": "FAILFAST"}
    )
    return spark.range(0, 1, numPartitions=1).select(F.inline(parsed))


def as_literal_if_small(rows: DataFrame, max_rows: int) -> DataFrame | None:
    """Collect the rows once into a query plan literal, or return None if over ``max_rows``."""
    json_options = {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "timeZone": "UTC"}
    records = rows.select(F.to_json(F.struct("*"), json_options)).take(max_rows + 1)
    if len(records) > max_rows:
        return None
    json_array = F.lit(f"[{','.join(record for (record,) in records)}]")
    parsed = F.from_json(
        json_array, ArrayType(rows.schema), {**json_options, "mode": "FAILFAST"}
    )
    return rows.sparkSession.range(0, 1, numPartitions=1).select(F.inline(parsed))


def literal_array(values: Sequence[float], kind: str) -> Column:
    """Build a numeric array as one literal; ``lit`` would create an expression per element."""
    return F.from_json(
        F.lit(json.dumps(list(values))), f"array<{kind}>", {"mode": "FAILFAST"}
    )


def complete(
    report: DataFrame,
    keys: Sequence[str],
    expected: Iterable[Sequence],
    zeros: Sequence[str] = (),
) -> DataFrame:
    """Add a row for each missing expected key, with 0 in ``zeros`` columns and null elsewhere."""
    dtypes = dict(report.dtypes)
    expected_df = literal_table(
        report.sparkSession, expected, {key: dtypes[key] for key in keys}
    )
    return (
        report.unionByName(expected_df, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*(F.max(name).alias(name) for name in dtypes if name not in keys))
        .fillna(0, list(zeros))
    )


def count_rule_matches(
    rows: DataFrame, rules: Mapping[str, str], groups: Sequence[str] = ()
) -> DataFrame:
    """Count the rows matching each named SQL condition in a single pass, one column per rule."""
    count_exprs = (
        F.count_if(F.expr(condition)).alias(name) for name, condition in rules.items()
    )
    return rows.groupBy(*groups).agg(*count_exprs)


def subtotal_label(column: str) -> Column:
    """Return a cube or rollup column as a string, or ``All`` on its subtotal rows."""
    return F.expr(f"if(grouping({column}) = 1, '{TOTAL}', string({column}))")


def crosstab(rows: DataFrame, index_col: str, header_col: str, count: str) -> DataFrame:
    """Cross-tabulate two columns in long format, including zero counts and ``All`` totals.

    Rows with a null in either column are excluded.
    """
    counts_df = materialize(
        rows.dropna(subset=[index_col, header_col])
        .groupBy(index_col, header_col)
        .agg(F.count("*").alias(count))
        .cube(index_col, header_col)
        .agg(
            subtotal_label(index_col).alias("_down"),
            subtotal_label(header_col).alias("_across"),
            F.sum(count).alias(count),
        )
        .selectExpr(f"_down AS {index_col}", f"_across AS {header_col}", count)
    )
    header_df = counts_df.filter(F.col(index_col) == TOTAL)
    num_chunks = header_df.count() // HEADER_PIECE + 1
    chunks_df = header_df.groupBy(
        F.pmod(F.hash(header_col), F.lit(num_chunks)).alias("_piece")
    ).agg(F.collect_list(header_col).alias("_values"))
    zero_counts_df = (
        counts_df.filter(F.col(header_col) == TOTAL)
        .select(
            index_col,
            F.explode(F.sequence(F.lit(0), F.lit(num_chunks - 1))).alias("_piece"),
        )
        .join(chunks_df, "_piece")
        .select(
            index_col, F.explode("_values").alias(header_col), F.lit(0).alias(count)
        )
    )
    return (
        counts_df.unionByName(zero_counts_df)
        .groupBy(index_col, header_col)
        .agg(F.sum(count).alias(count))
    )
