"""Look up the top N customers in the published ranking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.sources import gold

DEFAULT_LIMIT, MAX_LIMIT = 100, 1000


def resolve_limit(limit: str | int | None) -> int:
    """Clamp the row limit between 1 and ``MAX_LIMIT``, or return the default for a non-integer."""
    try:
        return min(max(int(str(limit)), 1), MAX_LIMIT)
    except ValueError:
        return DEFAULT_LIMIT


def read_top_customers(
    spark: SparkSession, gold_root: str, limit: str | int | None = None
) -> DataFrame:
    """Read the top customers from the published CSV in rank order, without training or scoring.

    The first file usually has enough rows; the remaining files are read only if it does not.
    """
    top_n = resolve_limit(limit)
    is_top_n = F.col("priority_rank") <= top_n
    top_df = gold.read_ranking_csv(spark, gold_root, gold.FIRST_CSV_FILE).filter(
        is_top_n
    )
    if top_df.count() < top_n:
        top_df = gold.read_ranking_csv(spark, gold_root).filter(is_top_n)
    return top_df.orderBy("priority_rank").limit(top_n)
