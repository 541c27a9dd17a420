"""Report storage: one Parquet folder per report under a common root."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortkit.runtime import concurrently
from cohortkit.sources.files import child


def write_report(report_df: DataFrame, report_root: str, name: str) -> DataFrame:
    """Overwrite a report's Parquet folder and return a DataFrame that reads from it."""
    folder = child(report_root, name)
    report_df.write.parquet(folder, mode="overwrite")
    return report_df.sparkSession.read.schema(report_df.schema).parquet(folder)


def write_reports(
    spark: SparkSession,
    report_root: str,
    builders: Mapping[str, Callable[[], DataFrame]],
) -> dict[str, DataFrame]:
    """Build and write multiple reports concurrently."""

    def build_and_write(name: str) -> DataFrame:
        return write_report(builders[name](), report_root, name)

    report_dfs = concurrently(
        spark, [partial(build_and_write, name) for name in builders]
    )
    return dict(zip(builders, report_dfs, strict=True))
