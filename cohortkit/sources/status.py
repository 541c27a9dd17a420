"""A status file that tells readers whether the folders under a root are consistent.

Multiple Parquet folders cannot be replaced atomically. The file records the change in progress
and remains if the job fails, which prevents readers from seeing a mix of old and new data.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from cohortkit.sources import files

_STATUS_FILE = "_STATUS"
_COMPLETE = "complete"


def get_unfinished_change(spark: SparkSession, root: str) -> str | None:
    """Return the description of the in-progress or interrupted change under the root, if any."""
    status = files.read_text(spark, files.child(root, _STATUS_FILE))
    return None if status == _COMPLETE else status


def require_complete(spark: SparkSession, root: str) -> None:
    """Raise ``RuntimeError`` if a write under the root is in progress or was interrupted."""
    change = get_unfinished_change(spark, root)
    if change is not None:
        raise RuntimeError(f"{root} is incomplete ({change}); run that job again")


@contextmanager
def changing(spark: SparkSession, root: str, change: str) -> Iterator[None]:
    """Mark the root as incomplete, so readers reject it until the block succeeds."""
    files.write_text(spark, files.child(root, _STATUS_FILE), change)
    yield
    files.write_text(spark, files.child(root, _STATUS_FILE), _COMPLETE)
