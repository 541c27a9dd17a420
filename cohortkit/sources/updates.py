"""Crash-safe rewrites and upserts for Parquet tables."""

from collections.abc import Callable
from dataclasses import dataclass
from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortkit.sources import files

_DONE_FILE = "_DONE"
_BASE, _CHANGES = "through", "batch"


def _write_with_done_marker(df: DataFrame, folder: str) -> None:
    df.write.parquet(folder, mode="overwrite")
    files.write_text(df.sparkSession, files.child(folder, _DONE_FILE), "")


def _is_complete(spark: SparkSession, folder: str) -> bool:
    return files.exists(spark, files.child(folder, _DONE_FILE))


@dataclass(frozen=True)
class StagedRewrite:
    """Overwrites a folder with a DataFrame derived from that same folder.

    The data is first written to ``staging``, a new folder. After that, a restart repeats only the
    copy, so the change is applied exactly once.
    """

    spark: SparkSession
    folder: str
    staging: str

    def resume(self) -> None:
        """Publish the change if it was fully staged."""
        if _is_complete(self.spark, self.staging):
            self._publish(self.spark.read.parquet(self.staging))

    def apply(self, df: DataFrame) -> None:
        """Stage the DataFrame and publish it."""
        _write_with_done_marker(df, self.staging)
        self._publish(self.spark.read.schema(df.schema).parquet(self.staging))

    def _publish(self, staged_df: DataFrame) -> None:
        staged_df.write.parquet(self.folder, mode="overwrite")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, whose upsert cost scales with the batch size.

    A ``through-N`` folder holds a full snapshot as of batch N, and each later ``batch-N`` holds
    that batch's delta. ``fold`` merges snapshot and delta rows into one per key, in any order. Once
    the deltas reach the snapshot's size, the next batch compacts them into a new snapshot, which
    bounds write amplification by a constant. Folders older than the latest snapshot are never read.
    """

    folder: str
    schema: str
    fold: Callable[[DataFrame], DataFrame]

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current rows, or an empty DataFrame if nothing has been written yet."""
        paths = self._current_parts(spark)
        df = spark.read.schema(self.schema).parquet(*paths)
        return self._typed(self.fold(df)) if len(paths) > 1 else df

    def upsert(self, batch_id: int, updates_df: DataFrame) -> None:
        """Merge a batch of updates into the table. Retrying the last batch replaces its output."""
        spark = updates_df.sparkSession
        paths = self._current_parts(spark, before=batch_id)
        base_bytes, *delta_bytes = [
            files.stored_bytes(spark, path) for path in paths
        ] or [0]
        kind = _BASE if sum(delta_bytes) >= base_bytes else _CHANGES
        existing_df = spark.read.schema(self.schema).parquet(
            *(paths if kind == _BASE else [])
        )
        merged_df = self.fold(
            existing_df.unionByName(updates_df, allowMissingColumns=True)
        )
        _write_with_done_marker(
            self._typed(merged_df), files.child(self.folder, f"{kind}-{batch_id}")
        )

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.to(StructType.fromDDL(self.schema))

    def _current_parts(self, spark: SparkSession, before: float = inf) -> list[str]:
        """Return the paths of the latest snapshot and its deltas prior to batch ``before``."""
        entries = (
            name.split("-")
            for name in files.list_matching_names(spark, self.folder, "*-*")
        )
        paths = []
        for batch_id, kind in sorted(
            ((int(suffix), kind) for kind, suffix in entries), reverse=True
        ):
            folder = files.child(self.folder, f"{kind}-{batch_id}")
            if batch_id < before and _is_complete(spark, folder):
                paths.insert(0, folder)
                if kind == _BASE:
                    break
        return paths
