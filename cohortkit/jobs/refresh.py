"""Run the full pipeline, from the raw Bronze data through Silver to the ranking and model."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.functions.text import map_values
from cohortkit.jobs.cleaning import run_cleaning
from cohortkit.jobs.targeting import run_targeting
from cohortkit.settings import DEFAULTS, Settings
from cohortkit.sources import gold
from cohortkit.sources.bronze import ColumnMapping
from cohortkit.sources.files import child
from cohortkit.sources.schemas import TABLE_COLUMNS, bronze_name


def build_inventory(
    spark: SparkSession, reconciliation: DataFrame, gold_root: str
) -> DataFrame:
    """Return the row count and distinct customer count of each output, as read from storage.

    The Silver counts are reused from ``reconciliation``, which must include customer counts.
    """
    output_names = {bronze_name(table): f"silver_{table}" for table in TABLE_COLUMNS}
    silver_counts = reconciliation.select(
        map_values(F.col("table_name"), output_names).alias("output_name"),
        F.col("silver_rows").alias("row_count"),
        "customers",
    )
    rankings = {
        "gold_parquet": gold.read_ranking(spark, gold_root),
        "gold_csv": gold.read_ranking_csv(spark, gold_root),
    }

    def count_ranking(name: str) -> DataFrame:
        return rankings[name].selectExpr(
            f"'{name}' AS output_name",
            "count(*) AS row_count",
            "count(DISTINCT customer_id) AS customers",
        )

    return reduce(DataFrame.union, map(count_ranking, rankings), silver_counts)


def run_refresh(
    spark: SparkSession,
    bronze_source: str,
    output_root: str,
    settings: Settings = DEFAULTS,
    column_mapping: ColumnMapping | None = None,
) -> DataFrame:
    """Rebuild ``silver``, ``gold`` and ``model`` under the output root and return their inventory.

    Every stage fully overwrites its output, so rerunning after an interruption gives the same
    result as an uninterrupted run, even if the source data has changed in the meantime.
    """
    silver_root = child(output_root, "silver")
    gold_root = child(output_root, "gold")
    reconciliation = run_cleaning(
        spark, bronze_source, silver_root, column_mapping, count_customers=True
    )
    run_targeting(spark, silver_root, gold_root, child(output_root, "model"), settings)
    return build_inventory(spark, reconciliation, gold_root)
