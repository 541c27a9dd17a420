"""Profile a raw delivery before cleaning."""

from pyspark.sql import DataFrame, SparkSession

from cohortkit.plans import profiling
from cohortkit.plans.profiling import (
    CONVERTED_COLUMNS,
    FOREIGN_KEY_COLUMNS,
    CATEGORICAL_COLUMNS,
    ColumnsByTable,
)
from cohortkit.runtime import concurrently, materialize
from cohortkit.sources.bronze import ColumnMapping, open_delivery
from cohortkit.sources.reports import write_report, write_reports


def _present(
    source_cols: ColumnsByTable, expected_cols: ColumnsByTable
) -> ColumnsByTable:
    return {
        table: [name for name in expected_cols[table] if name in source_cols[table]]
        for table in expected_cols
    }


def _get_unaudited_columns(source_cols: ColumnsByTable) -> ColumnsByTable:
    audited = (FOREIGN_KEY_COLUMNS, CATEGORICAL_COLUMNS, CONVERTED_COLUMNS)
    return {
        table: [
            name for name in names if all(name not in x.get(table, ()) for x in audited)
        ]
        for table, names in source_cols.items()
    }


def run_profiling(
    spark: SparkSession,
    bronze_source: str,
    report_root: str,
    names: ColumnMapping | None = None,
) -> DataFrame:
    """Write the detailed reports and their summary, and return the summary (one row per table).

    ``bronze_source`` is a delivery folder or ``catalog:<database>``. Value counts are computed once
    per column and reused across reports. The reports cover the columns present in the source;
    only a missing key or ID column raises an error, after ``schema_check`` has been written.
    """
    bronze = open_delivery(spark, bronze_source, names)
    write_report(profiling.schema_check(bronze), report_root, "schema_check")
    source_cols = profiling.delivered_columns(bronze)
    category_cols, cast_cols = (
        _present(source_cols, x) for x in (CATEGORICAL_COLUMNS, CONVERTED_COLUMNS)
    )
    key_counts, category_counts, cast_counts, other_counts = concurrently(
        spark,
        [
            lambda: materialize(profiling.value_counts(bronze, FOREIGN_KEY_COLUMNS)),
            lambda: materialize(profiling.value_counts(bronze, category_cols)),
            lambda: materialize(profiling.value_counts(bronze, cast_cols)),
            lambda: profiling.value_counts(bronze, _get_unaudited_columns(source_cols)),
        ],
    )
    all_counts = (
        key_counts.union(category_counts).union(cast_counts).union(other_counts)
    )
    reports = write_reports(
        spark,
        report_root,
        {
            "column_profile": lambda: profiling.column_profile(bronze, all_counts),
            "key_uniqueness": lambda: profiling.duplicate_key_report(bronze),
            "collision_records": lambda: profiling.collision_records(bronze),
            "identity_collisions": lambda: profiling.identity_collisions(bronze),
            "orphan_key_rates": lambda: profiling.orphan_key_rates(key_counts),
            "orphan_key_list": lambda: profiling.orphan_key_list(key_counts),
            "castability_audit": lambda: profiling.castability_audit(
                cast_counts, cast_cols
            ),
            "top_invalid_values": lambda: profiling.top_invalid_values(cast_counts),
            "category_cardinality": lambda: profiling.category_cardinality(
                category_counts, category_cols
            ),
            "category_dictionary": lambda: profiling.category_dictionary(
                category_counts
            ),
        },
    )
    summary_df = profiling.delivery_summary(
        reports["column_profile"],
        reports["key_uniqueness"],
        reports["orphan_key_rates"],
        reports["castability_audit"],
    )
    return write_report(summary_df, report_root, "delivery_summary")
