"""Profile a raw delivery before cleaning.

Most reports start from ``unpivot_columns``: the selected columns in long format, as
``table_name``, ``column_name``, ``raw_value`` and ``row_count``. ``value_counts`` has the same
schema, aggregated by value. Grouping by value keeps exact distinct counts distributed across the
cluster and lets several reports share one scan.

Input tables keep their source schema. A report that requires specific columns fails if one is missing.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions import parsing
from cohortkit.functions.names import quote_identifier
from cohortkit.functions.text import NULL_TOKENS, is_null_token, loosely_folded
from cohortkit.operators.integrity import count_duplicate_keys, find_identity_collisions
from cohortkit.operators.ordering import add_row_numbers, top_per_group
from cohortkit.operators.skew import find_hot_keys, salted_join
from cohortkit.operators.tabulation import complete, literal_table
from cohortkit.sources.bronze import conform_schema, require_columns
from cohortkit.sources.layer import Layer
from cohortkit.sources.schemas import (
    CUSTOMERS,
    FOREIGN_KEYS,
    TABLE_COLUMNS,
    ForeignKey,
    ColumnKind,
    bronze_name,
    get_bronze_types,
    get_columns_by_kind,
    get_key_column,
)

ColumnsByTable = Mapping[str, Sequence[str]]

CATEGORICAL_COLUMNS = get_columns_by_kind(ColumnKind.CATEGORY, ColumnKind.FLAG)
CONVERTED_COLUMNS = get_columns_by_kind(
    ColumnKind.DATE, ColumnKind.TIME, ColumnKind.AMOUNT
)
FOREIGN_KEY_COLUMNS = {
    table: sorted({fk.column for fk in FOREIGN_KEYS if table in (fk.child, fk.parent)})
    for table in TABLE_COLUMNS
}

_COLUMN = ["table_name", "column_name"]

# For types where a plain string cast could map distinct values to the same string.
_LOSSLESS_STRING_CASTS = {"binary": "hex({})", "timestamp": "string(unix_micros({}))"}


def delivered_columns(
    bronze: Layer, tables: Iterable[str] = TABLE_COLUMNS
) -> ColumnsByTable:
    """Return the columns actually present in each table."""
    return {table: bronze[table].columns for table in tables}


def _get_validated_table(
    bronze: Layer, table: str, columns: Iterable[str]
) -> DataFrame:
    require_columns(bronze[table], bronze_name(table), columns)
    return bronze[table]


def _union(dfs) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _table_column_pairs(columns: ColumnsByTable) -> list[tuple[str, str]]:
    return [
        (bronze_name(table), column) for table in columns for column in columns[table]
    ]


def _count_rows_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("row_count")).otherwise(0))


def _unpivot_with_column_index(bronze: Layer, columns: ColumnsByTable) -> DataFrame:
    """Unpivot to ``raw_value`` and a column index (``number``), a much smaller key than two names."""
    dfs, offset = [], 0
    for table, names in columns.items():
        dtypes = dict(_get_validated_table(bronze, table, names).dtypes)
        casts_sql = ", ".join(
            _LOSSLESS_STRING_CASTS.get(dtypes[name], "string({})").format(
                quote_identifier(name)
            )
            for name in names
        )
        unpivoted = bronze[table].selectExpr(
            f"posexplode(array({casts_sql})) AS (position, raw_value)"
        )
        dfs.append(unpivoted.selectExpr(f"{offset} + position AS number", "raw_value"))
        offset += len(names)
    return _union(dfs)


def _resolve_column_names(df: DataFrame, columns: ColumnsByTable) -> DataFrame:
    table_names, column_names = (
        [pair[i] for pair in _table_column_pairs(columns)] for i in (0, 1)
    )
    return df.select(
        F.get(F.lit(table_names).cast("array<string>"), "number").alias("table_name"),
        F.get(F.lit(column_names).cast("array<string>"), "number").alias("column_name"),
        "raw_value",
        "row_count",
    )


def unpivot_columns(bronze: Layer, columns: ColumnsByTable) -> DataFrame:
    """Unpivot to one row per source row and selected column."""
    return _resolve_column_names(
        _unpivot_with_column_index(bronze, columns).selectExpr("*", "1L AS row_count"),
        columns,
    )


def value_counts(bronze: Layer, columns: ColumnsByTable) -> DataFrame:
    """Count rows per selected column and distinct value, including null."""
    grouped = _unpivot_with_column_index(bronze, columns).groupBy("number", "raw_value")
    return _resolve_column_names(grouped.agg(F.count("*").alias("row_count")), columns)


def table_overview(bronze: Layer) -> DataFrame:
    """Return the row and column counts of each table."""
    return _union(
        bronze[table].selectExpr(
            f"'{bronze_name(table)}' AS table_name",
            "count(*) AS row_count",
            f"{len(bronze[table].columns)} AS column_count",
        )
        for table in TABLE_COLUMNS
    )


def column_profile(
    bronze: Layer, counts: DataFrame, tables: Iterable[str] = TABLE_COLUMNS
) -> DataFrame:
    """Report each column's data type, null count, null token count and exact distinct count."""
    value = F.col("raw_value")
    column_stats = counts.groupBy(*_COLUMN).agg(
        F.sum("row_count").alias("row_count"),
        _count_rows_where(F.isnull(value)).alias("null_count"),
        _count_rows_where(loosely_folded(value).isin(*NULL_TOKENS)).alias(
            "token_count"
        ),
        F.count(value).alias("distinct_count"),
    )
    column_types = literal_table(
        counts.sparkSession,
        [
            (bronze_name(table), *field)
            for table in tables
            for field in bronze[table].dtypes
        ],
        dict.fromkeys([*_COLUMN, "data_type"], "string"),
    )
    return (
        column_types.join(column_stats, _COLUMN, "left")
        .fillna(0)
        .selectExpr(
            *column_types.columns,
            "row_count",
            "null_count",
            "if(data_type = 'string', token_count, 0) AS token_count",
            "try_divide(100 * null_count, row_count) AS null_pct",
            "distinct_count",
        )
    )


def column_changes(
    bronze: Layer, baseline_schemas: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Diff each table's schema against its baseline, returning both types and a status per column."""
    rows = []
    for table, old_types in baseline_schemas.items():
        spark, new_types = bronze[table].sparkSession, dict(bronze[table].dtypes)
        rows += [
            (bronze_name(table), name, old_types.get(name), new_types.get(name))
            for name in {**old_types, **new_types}
        ]
    status_sql = """CASE
        WHEN earlier_type IS NULL THEN 'added'
        WHEN delivered_type IS NULL THEN 'missing'
        WHEN earlier_type != delivered_type THEN 'retyped'
        ELSE 'same' END"""
    schema = dict.fromkeys([*_COLUMN, "earlier_type", "delivered_type"], "string")
    return literal_table(spark, rows, schema).withColumn("status", F.expr(status_sql))


def schema_check(bronze: Layer, tables: Iterable[str] = TABLE_COLUMNS) -> DataFrame:
    """Report a delivery's ``column_changes`` against the expected Bronze schemas."""
    return column_changes(bronze, {table: get_bronze_types(table) for table in tables})


def schema_drift(
    baseline: Layer, current: Layer, current_names: Mapping[str, str]
) -> DataFrame:
    """Report the ``column_changes`` between two deliveries, with a profile of each current column."""
    changes = column_changes(
        current, {table: dict(baseline[table].dtypes) for table in current_names}
    )
    counts = value_counts(current, delivered_columns(current, current_names))
    return (
        changes.join(column_profile(current, counts, current_names), _COLUMN, "left")
        .withColumn(
            "row_count", F.expr("max(row_count) OVER (PARTITION BY table_name)")
        )
        .replace(
            {bronze_name(table): name for table, name in current_names.items()},
            subset="table_name",
        )
        .drop("data_type", "null_pct")
    )


def duplicate_key_report(bronze: Layer) -> DataFrame:
    """Count each table's exact duplicates, and its rows sharing a key before and after deduplication."""
    return _union(
        count_duplicate_keys(
            _get_validated_table(bronze, table, [get_key_column(table)]),
            get_key_column(table),
        ).selectExpr(
            f"'{bronze_name(table)}' AS table_name",
            f"'{get_key_column(table)}' AS key_column",
            "*",
        )
        for table in TABLE_COLUMNS
    )


def _child_keys(counts: DataFrame) -> DataFrame:
    """Return each foreign key's distinct values, flagged ``unmatched`` if null or not in the parent."""

    def count_table_rows(table: str) -> Column:
        return _count_rows_where(F.col("table_name") == bronze_name(table)).alias(table)

    def build_fk_struct(fk: ForeignKey) -> Column:
        return F.struct(
            F.lit(bronze_name(fk.child)).alias("child_table"),
            F.lit(fk.column).alias("key_column"),
            F.col(fk.child).alias("row_count"),
            (F.isnull("key_value") | (F.col(fk.parent) == 0)).alias("unmatched"),
        )

    return (
        counts.groupBy("column_name", F.col("raw_value").alias("key_value"))
        .agg(*map(count_table_rows, TABLE_COLUMNS))
        .select(
            "column_name",
            "key_value",
            F.inline(F.array(*map(build_fk_struct, FOREIGN_KEYS))),
        )
        .filter("key_column = column_name AND row_count > 0")
        .select("child_table", "key_column", "key_value", "row_count", "unmatched")
    )


def orphan_key_rates(counts: DataFrame) -> DataFrame:
    """Compute orphan key and row rates per foreign key from value counts of ``FOREIGN_KEY_COLUMNS``."""
    return (
        _child_keys(counts)
        .groupBy("child_table", "key_column")
        .agg(
            F.count("key_value").alias("child_keys"),
            F.expr("count(key_value) FILTER (WHERE unmatched)").alias("orphan_keys"),
            F.sum("row_count").alias("child_rows"),
            _count_rows_where(F.col("unmatched")).alias("unmatched_rows"),
        )
        .selectExpr(
            "child_table",
            "key_column",
            "child_keys",
            "orphan_keys",
            "try_divide(100 * orphan_keys, child_keys) AS orphan_key_pct",
            "child_rows",
            "unmatched_rows",
            "try_divide(100 * unmatched_rows, child_rows) AS unmatched_row_pct",
        )
        .transform(
            complete,
            ["child_table", "key_column"],
            [(bronze_name(fk.child), fk.column) for fk in FOREIGN_KEYS],
            zeros=["child_keys", "orphan_keys", "child_rows", "unmatched_rows"],
        )
    )


def orphan_key_list(counts: DataFrame) -> DataFrame:
    """List each orphan key with its row count, from value counts of ``FOREIGN_KEY_COLUMNS``."""
    return (
        _child_keys(counts)
        .filter("unmatched AND key_value IS NOT NULL")
        .drop("unmatched")
    )


def identity_collisions(bronze: Layer) -> DataFrame:
    """Count shared national IDs, grouped by the number of customer IDs that share them."""
    columns = ("national_id", "customer_id")
    collisions = find_identity_collisions(
        _get_validated_table(bronze, CUSTOMERS, columns), *columns
    )
    grouped = collisions.groupBy(F.col("owners").alias("customer_ids"))
    return grouped.agg(F.count("*").alias("national_ids"))


def collision_records(bronze: Layer) -> DataFrame:
    """Return the distinct records per shared national ID, numbered by raw ``registered_at`` string.

    A placeholder ID can cover a large part of the customer table, so each ID is allowed to span
    multiple tasks to avoid skew.
    """
    required_cols = ("national_id", "customer_id")
    customers = conform_schema(bronze[CUSTOMERS], CUSTOMERS, required_cols).select(
        *TABLE_COLUMNS[CUSTOMERS]
    )
    collisions = find_identity_collisions(customers, "national_id", "customer_id").drop(
        "owners"
    )
    hot_keys = find_hot_keys(customers, "national_id")
    records = salted_join(customers.distinct(), collisions, "national_id", hot_keys)
    detail_cols = [column for column in customers.columns if column != "national_id"]
    tiebreaker_cols = (column for column in detail_cols if column != "registered_at")
    order_by = [
        F.asc_nulls_last(column) for column in ("registered_at", *tiebreaker_cols)
    ]
    numbered = add_row_numbers(records, order_by, ["national_id"], "record_number")
    return numbered.select("national_id", "record_number", *detail_cols)


def category_dictionary(counts: DataFrame) -> DataFrame:
    """List each raw value with its frequency and its trimmed, case-normalized form."""
    normalized = F.coalesce(loosely_folded(F.col("raw_value")), F.lit("<null>"))
    return counts.select(
        *_COLUMN, "raw_value", normalized.alias("normalized_value"), "row_count"
    )


def category_cardinality(
    counts: DataFrame, columns: ColumnsByTable = CATEGORICAL_COLUMNS
) -> DataFrame:
    """Compute cardinality from value counts, before and after trimming and case normalization."""
    report = counts.groupBy(*_COLUMN).agg(
        F.count("raw_value").alias("raw_distinct"),
        F.count_distinct(loosely_folded(F.col("raw_value"))).alias(
            "normalized_distinct"
        ),
    )
    return complete(
        report,
        _COLUMN,
        _table_column_pairs(columns),
        zeros=report.columns[len(_COLUMN) :],
    )


def _flag_cast_failures(values: DataFrame) -> DataFrame:
    """Flag non-null values that fail a plain cast, and those lost because cleaning cannot parse them."""
    value = F.col("raw_value")
    is_amount = F.col("column_name").isin(
        [
            name
            for _, name in _table_column_pairs(get_columns_by_kind(ColumnKind.AMOUNT))
        ]
    )
    is_castable = F.when(is_amount, parsing.is_plain_number(value)).otherwise(
        parsing.is_plain_date(value)
    )
    is_unparseable = F.when(is_amount, F.isnull(parsing.to_money(value))).otherwise(
        F.isnull(parsing.to_instant(value))
    )
    flags = {
        "is_invalid": ~is_castable,
        "is_lost": is_unparseable & ~is_null_token(value),
    }
    return values.filter(F.isnotnull(value)).withColumns(flags)


def castability_audit(
    values: DataFrame, columns: ColumnsByTable = CONVERTED_COLUMNS
) -> DataFrame:
    """Count non-null, invalid and lost values per column, from unpivoted values or value counts."""
    report = (
        _flag_cast_failures(values)
        .groupBy("column_name")
        .agg(
            F.sum("row_count").alias("filled_values"),
            _count_rows_where(F.col("is_invalid")).alias("invalid_values"),
            _count_rows_where(F.col("is_lost")).alias("lost_values"),
        )
    )
    expected_keys = [(name,) for _, name in _table_column_pairs(columns)]
    return complete(report, ["column_name"], expected_keys, zeros=report.columns[1:])


def top_invalid_values(values: DataFrame, limit: int = 10) -> DataFrame:
    """Return each column's most frequent invalid values, from unpivoted or counted ``CONVERTED_COLUMNS``."""
    invalid_counts = (
        _flag_cast_failures(values)
        .filter("is_invalid")
        .groupBy("column_name", "raw_value")
        .agg(F.sum("row_count").alias("row_count"))
    )
    order_by = [F.desc("row_count"), "raw_value"]
    top_values = top_per_group(
        invalid_counts, ["column_name"], order_by, limit, "value_rank"
    )
    return top_values.select("column_name", "value_rank", "raw_value", "row_count")


def delivery_summary(
    profile: DataFrame,
    duplicate_keys: DataFrame,
    orphan_rates: DataFrame,
    castability: DataFrame,
) -> DataFrame:
    """Roll up the detailed reports to one row per table, so the summary stays consistent with them."""
    column_totals = (
        profile.join(castability, "column_name", "left")
        .groupBy("table_name")
        .agg(
            F.expr("int(count(*)) AS column_count"),
            F.sum("null_count").alias("null_cells"),
            F.sum("token_count").alias("token_cells"),
            F.sum("invalid_values").alias("invalid_values"),
        )
    )
    orphan_totals = orphan_rates.groupBy(F.col("child_table").alias("table_name")).agg(
        F.sum("orphan_keys").alias("orphan_keys")
    )
    return (
        duplicate_keys.join(column_totals, "table_name")
        .join(orphan_totals, "table_name", "left")
        .fillna(0)
        .selectExpr(
            "table_name",
            "row_count",
            "column_count",
            "duplicate_rows",
            "null_cells",
            "token_cells",
            "shared_key_rows_after_dedup AS conflicting_key_rows",
            "orphan_keys",
            "invalid_values",
        )
    )


def estimated_cardinality(bronze: Layer, lg_config_k: int = 14) -> DataFrame:
    """Compute exact row/null counts and approximate distinct counts in one pass without a wide shuffle.

    With ``lg_config_k=14`` the standard error is 0.8%. Values are hashed first because the
    HyperLogLog sketch would skip empty strings.
    """

    def build_column_stats(name: str) -> Column:
        column = quote_identifier(name)
        hashed = F.when(F.isnotnull(column), F.xxhash64(column))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(column)).alias("null_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg(hashed, lg_config_k)).alias(
                "approx_distinct"
            ),
        )

    def profile_table(table: str) -> DataFrame:
        stats = bronze[table].agg(
            F.array(*map(build_column_stats, bronze[table].columns)).alias("columns")
        )
        return stats.select(
            F.lit(bronze_name(table)).alias("table_name"), F.inline("columns")
        )

    return _union(map(profile_table, TABLE_COLUMNS))
