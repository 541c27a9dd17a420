"""Substring deduplication: keep each passage only in the first document that contains it.

Every sliding window of words gets a Rabin-Karp hash. Spark groups by hash to find each window's
documents, and windows shared with an earlier document are merged into removal intervals.

A second, independent hash selects a window's bucket. Two different windows collide only if both
hashes match, and bucket size does not grow with the corpus, so the collision probability stays
near 1 in 10**13 per window at any scale.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.support import arrays
from cohortkit.llm.support.blocks import (
    BLOCK_SCHEMA,
    RecordType,
    bucket_count,
    map_buckets,
)
from cohortkit.llm.support.corpus import (
    restore_null_id,
    select_id_and_text,
    map_chunks,
    releasing_shuffles,
    text_bytes,
)
from cohortkit.llm.support.words import IS_SPACE, OTHER_BASE, Words
from cohortkit.sources.files import materialize_to_parquet

WINDOW_WORDS = 13

_OCCURRENCES = RecordType(
    "sighting", window=np.uint64, doc_id=np.int64, is_repeat=np.bool_
)
_REPEATS = RecordType("repeat", window=np.uint64, doc_id=np.int64)
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "removed array<struct<start: long, stop: long>>"
)


def remove_repeats(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word in a window that also occurs in a document with a smaller ``doc_id``.

    Returns ``doc_id``, the remaining ``text`` with its original whitespace, ``n_words``,
    ``n_removed`` and the merged ``removed`` intervals, as zero-based word positions with ``stop``
    exclusive.

    Every input row produces an output row. Words are compared exactly. Null text is treated as
    empty, and texts shorter than a window are unchanged. Repeats within a document or between rows
    with the same id are kept, because neither has a smaller id. Null ids sort last.
    """
    texts_df = select_id_and_text(docs)
    with releasing_shuffles(docs.sparkSession):
        repeats_df = materialize_to_parquet(
            _find_repeated_windows(texts_df, window_words), "repeated-windows"
        )
    joined_df = texts_df.join(repeats_df, "doc_id", "left").withColumn(
        "windows", F.coalesce("windows", F.array())
    )
    deduplicated_df = map_chunks(
        joined_df, partial(_remove_intervals, window_words), _RESULT_SCHEMA
    )
    return deduplicated_df.withColumn("doc_id", restore_null_id())


def _find_repeated_windows(docs: DataFrame, width: int) -> DataFrame:
    """Return, per ``doc_id``, the hashes of the ``windows`` that occur in an earlier document."""
    buckets = bucket_count(docs.sparkSession, text_bytes(docs))
    # Sort for determinism, so a retried task produces the same chunks and hence the same blocks.
    sorted_df = docs.sortWithinPartitions("doc_id", "text")
    occurrences_df = map_chunks(
        sorted_df, partial(_emit_occurrences, width, buckets), BLOCK_SCHEMA
    )
    repeats_df = map_buckets(
        [occurrences_df], partial(_find_repeats_in_bucket, buckets), BLOCK_SCHEMA
    )
    return map_buckets(
        [repeats_df], _group_windows_by_document, "doc_id long, windows array<long>"
    )


def _has_earlier_document(windows: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    return doc_ids > arrays.reduce_over_groups(np.minimum, windows, doc_ids)


def _emit_occurrences(
    width: int, buckets: int, chunk: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Emit window occurrences, routing only each window's earliest document to its bucket.

    The chunk's other occurrences are known repeats and are partitioned by document to avoid skew.
    A passage shared by a third of the corpus thus adds just one record per chunk to its buckets.
    """
    words = Words.of(chunk["text"])
    doc_indices, starts = words.windows(width)
    windows = words.run_hashes(starts, starts + width)
    unique_indices = arrays.first_occurrence_indices(
        arrays.row_keys(chunk["doc_id"].to_numpy()[doc_indices], windows)
    )
    windows = windows[unique_indices]
    starts = starts[unique_indices]
    doc_ids = chunk["doc_id"].to_numpy()[doc_indices[unique_indices]]
    is_repeat = _has_earlier_document(windows, doc_ids)
    partition_keys = words.run_hashes(starts, starts + width, OTHER_BASE)
    partition_keys[is_repeat] = doc_ids[is_repeat]
    yield _OCCURRENCES.pack(
        arrays.mix64(partition_keys) % buckets, windows, doc_ids, is_repeat
    )


def _find_repeats_in_bucket(buckets: int, blocks: pa.Table) -> pa.RecordBatch:
    """Find the repeated windows in a bucket and repartition them by document."""
    windows, doc_ids, is_repeat = _OCCURRENCES.unpack(blocks)
    repeat_indices = np.flatnonzero(is_repeat | _has_earlier_document(windows, doc_ids))
    repeat_indices = repeat_indices[np.argsort(doc_ids[repeat_indices])]
    windows = windows[repeat_indices]
    doc_ids = doc_ids[repeat_indices]
    return _REPEATS.pack(arrays.mix64(doc_ids) % buckets, windows, doc_ids)


def _group_windows_by_document(blocks: pa.Table) -> pa.RecordBatch:
    windows, doc_ids = _REPEATS.unpack(blocks)
    order = np.argsort(doc_ids)
    starts = np.flatnonzero(arrays.is_run_start(doc_ids[order]))
    window_lists = arrays.list_array(
        np.append(starts, len(order)), windows[order].view(np.int64)
    )
    return pa.record_batch({"doc_id": doc_ids[order[starts]], "windows": window_lists})


def _find_repeated_intervals(
    width: int, chunk: pa.RecordBatch
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent repeated windows into (row, start, stop) word intervals."""
    offsets, repeat_hashes = arrays.list_parts(chunk["windows"])
    affected_rows = np.flatnonzero(np.diff(offsets))
    words = Words.of(chunk["text"].take(affected_rows))
    doc_indices, starts = words.windows(width)
    window_keys = arrays.row_keys(
        affected_rows[doc_indices], words.run_hashes(starts, starts + width)
    )
    repeat_keys = arrays.row_keys(
        np.repeat(np.arange(len(chunk)), np.diff(offsets)), repeat_hashes
    )
    is_repeat = arrays.is_in(repeat_keys, window_keys)
    rows = affected_rows[doc_indices[is_repeat]]
    starts = (starts - words.offsets[doc_indices])[is_repeat]
    is_interval_start = arrays.is_run_start(rows) | (np.diff(starts, prepend=0) > width)
    return (
        rows[is_interval_start],
        starts[is_interval_start],
        starts[np.roll(is_interval_start, -1)] + width,
    )


def _word_starts(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    is_space = IS_SPACE[data]
    follows_boundary = np.append(True, is_space)
    follows_boundary[offsets] = True
    return np.flatnonzero(follows_boundary[:-1] & ~is_space)


def _remove_intervals(width: int, chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Remove each repeated interval and its trailing whitespace from the text."""
    rows, starts, stops = _find_repeated_intervals(width, chunk)
    offsets, data = arrays.byte_parts(chunk["text"])
    word_byte_offsets = np.append(_word_starts(offsets, data), len(data))
    doc_word_offsets = np.searchsorted(word_byte_offsets[:-1], offsets)
    byte_starts = word_byte_offsets[doc_word_offsets[rows] + starts]
    byte_stops = np.minimum(
        word_byte_offsets[doc_word_offsets[rows] + stops], offsets[rows + 1]
    )
    output_bytes = np.concatenate(
        [data[a:b] for a, b in zip([0, *byte_stops], [*byte_starts, len(data)])]
    )

    interval_offsets = np.searchsorted(rows, np.arange(len(chunk) + 1))
    output_offsets = (
        offsets - arrays.lengths_to_offsets(byte_stops - byte_starts)[interval_offsets]
    )
    removed = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
    yield pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "text": arrays.byte_array(output_offsets, output_bytes, pa.string()),
            "n_words": np.diff(doc_word_offsets),
            "n_removed": np.diff(
                arrays.lengths_to_offsets(stops - starts)[interval_offsets]
            ),
            "removed": arrays.list_array(interval_offsets, removed),
        }
    )
