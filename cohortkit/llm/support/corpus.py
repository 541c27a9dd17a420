"""Helpers to normalize documents and pass them to Python workers in bounded chunks."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from io import BytesIO
from itertools import pairwise
from pathlib import Path
from threading import Lock
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import cohortkit
from cohortkit.sources.files import child, create_scratch_folder, write_bytes

# Target text size per chunk. Worker memory scales with this, or with a single document if larger.
CHUNK_BYTES = 4 << 20

# Placeholder for a null id.
NULL_ID_SENTINEL = 2**63 - 1

_BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_OPTION = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_contexts_with_library = WeakSet()
_library_upload_lock = Lock()


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with the replacement character."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def fill_null_id(column: str = "doc_id") -> Column:
    """Cast the id to long and replace nulls with ``NULL_ID_SENTINEL``."""
    return F.coalesce(F.col(column).cast("long"), F.lit(NULL_ID_SENTINEL))


def restore_null_id(column: str = "doc_id") -> Column:
    """Convert ``NULL_ID_SENTINEL`` back to null, reversing ``fill_null_id``."""
    return F.nullif(F.col(column), F.lit(NULL_ID_SENTINEL)).alias(column)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, filling nulls in both."""
    return docs.select(fill_null_id().alias("doc_id"), sanitize_text().alias("text"))


def text_digest(column: Column | str = "text") -> Column:
    """Return a 16-byte hash of the text for use as a join key."""
    return F.unhex(F.substring(F.sha2(sanitize_text(column), 256), 1, 32))


def text_bytes(docs: DataFrame) -> int:
    """Return the total UTF-8 size of all texts in bytes."""
    return docs.select(F.sum(F.octet_length("text"))).first()[0] or 0


def partition_count(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to executors, and cap the Arrow batch size unless already configured."""
    if spark.conf.get(_BATCH_BYTES_OPTION, None) is None:
        spark.conf.set(_BATCH_BYTES_OPTION, CHUNK_BYTES)
    with _library_upload_lock:
        if spark.sparkContext not in _contexts_with_library:
            path = child(
                create_scratch_folder(spark, "code"), f"cohortkit-{uuid4().hex}.zip"
            )
            write_bytes(spark, path, _zip_library())
            spark.sparkContext.addPyFile(path)
            _contexts_with_library.add(spark.sparkContext)


def _zip_library() -> bytes:
    package_dir = Path(cohortkit.__file__).parent
    buffer = BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.write(module, module.relative_to(package_dir.parent))
    return buffer.getvalue()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each write in this context as soon as the write completes.

    They would otherwise remain until the next garbage collection, and a multi-step job would need
    disk space for all of its shuffles at once.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_OPTION)
    spark.conf.set(_SHUFFLE_CLEANUP_OPTION, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_OPTION, previous_value)


def _chunk_slices(values: pa.Array) -> Iterator[slice]:
    if not len(values):
        return
    end_offsets = np.cumsum(pc.binary_length(values).to_numpy(), dtype=np.int64)
    n_chunks = max(1, round(end_offsets[-1] / CHUNK_BYTES))
    splits = (
        np.searchsorted(
            end_offsets, np.arange(1, n_chunks) * end_offsets[-1] // n_chunks
        )
        + 1
    )
    yield from (
        slice(*bounds)
        for bounds in pairwise(sorted({0, *splits.tolist(), len(values)}))
    )


def text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``CHUNK_BYTES`` of ``text``, which must be non-null."""
    return (batch[chunk] for batch in batches for chunk in _chunk_slices(batch["text"]))


def map_batches(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Flat-map ``function`` over the DataFrame's Arrow batches."""
    prepare_workers(rows.sparkSession)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from function(batch)

    return rows.mapInArrow(process_batches, schema)


def map_chunks(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Like ``map_batches``, but call ``function`` once per chunk from ``text_chunks``."""

    def process_chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks([batch]):
            yield from function(chunk)

    return map_batches(rows, process_chunks, schema)


def chunked_udf(
    function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``function`` on one chunk of rows at a time.

    Each chunk holds about ``CHUNK_BYTES`` of the first argument, which must be non-null.
    """
    prepare_workers(SparkSession.active())

    def process_chunks(*columns: pa.Array) -> pa.Array:
        chunks = _chunk_slices(columns[0])
        return pa.concat_arrays(
            [function(*(c[chunk] for c in columns)) for chunk in chunks]
        )

    return F.arrow_udf(process_chunks, return_type)
