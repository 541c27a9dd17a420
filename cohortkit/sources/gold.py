"""Read and write the Gold ranking, which is published as both Parquet and CSV."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cohortkit.runtime import concurrently
from cohortkit.sources.files import child
from cohortkit.sources.status import changing, require_complete

RANKING_COLUMNS = {
    "customer_id": "string",
    "priority_score": "double",
    "priority_rank": "bigint",
    "priority_decile": "int",
}
_RANKING_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in RANKING_COLUMNS.items()
)

FIRST_CSV_FILE = "part-00000-*.csv"

# IDs must match exactly, so whitespace, quotes and line breaks have to survive a CSV round trip.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def parquet_folder(gold_root: str) -> str:
    """Return the path of the ranking's Parquet output, used for analysis."""
    return child(gold_root, "ranking_parquet")


def csv_folder(gold_root: str) -> str:
    """Return the path of the ranking's CSV output, used by downstream consumers."""
    return child(gold_root, "ranking_csv")


def publish_ranking(
    ranking: DataFrame, gold_root: str, *extra_writers: Callable[[], None]
) -> None:
    """Overwrite the Parquet and CSV outputs of the ranking.

    The input must be sorted by rank, as returned by ``add_rank_and_decile``, so that file names and
    rows within each file follow rank order. ``extra_writers`` save related artifacts, such as the
    model; the ranking becomes readable only after they have also succeeded.
    """
    spark = ranking.sparkSession
    output_df = ranking.select(*RANKING_COLUMNS)
    writers = [
        lambda: output_df.write.parquet(parquet_folder(gold_root), mode="overwrite"),
        lambda: output_df.write.csv(
            csv_folder(gold_root), mode="overwrite", **_CSV_OPTIONS
        ),
    ]
    with changing(spark, gold_root, "publishing a ranking"):
        concurrently(spark, [*writers, *extra_writers])


def read_ranking(spark: SparkSession, gold_root: str) -> DataFrame:
    """Read the published ranking from Parquet."""
    require_complete(spark, gold_root)
    return spark.read.schema(_RANKING_SCHEMA).parquet(parquet_folder(gold_root))


def read_ranking_csv(
    spark: SparkSession, gold_root: str, file_pattern: str = "*.csv"
) -> DataFrame:
    """Read the published ranking from the CSV files that match ``file_pattern``."""
    require_complete(spark, gold_root)
    return spark.read.csv(
        csv_folder(gold_root),
        schema=_RANKING_SCHEMA,
        multiLine=True,
        mode="FAILFAST",
        pathGlobFilter=file_pattern,
        **_CSV_OPTIONS,
    )
