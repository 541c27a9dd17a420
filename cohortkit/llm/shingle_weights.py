"""TF-IDF weights of the word shingles of every distinct text, from exact document frequencies."""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.support import arrays
from cohortkit.llm.support.blocks import BLOCK_SCHEMA, RecordType, map_buckets
from cohortkit.llm.support.corpus import (
    map_chunks,
    prepare_workers,
    text_chunks,
    text_digest,
)
from cohortkit.llm.support.words import Words

_LOCAL_COUNTS = RecordType("local", shingle=np.uint64, shard=np.int64, texts=np.uint32)
_FREQUENCIES = RecordType("frequency", shingle=np.uint64, texts=np.int64)


class WeightedShingles(NamedTuple):
    """Distinct shingles and their weights, grouped by text. Every text has at least one."""

    offsets: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray
    is_shared: np.ndarray


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``text``, keeping the smallest ``doc_id`` and adding ``node`` and ``shard``.

    A shard is a chunk of co-located texts. Shingle counts are pre-aggregated per shard before the
    shuffle, so even a shingle found in every text emits only one record per shard. Node and shard
    ids are nondeterministic until the result is materialized.
    """
    distinct_df = docs.groupBy("text").agg(F.min("doc_id").alias("doc_id"))
    indexed_df = distinct_df.withColumns(
        {
            "digest": text_digest(),
            "bytes": F.octet_length("text"),
            "node": F.monotonically_increasing_id(),
        }
    )

    def assign_shard_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            yield chunk.append_column("shard", pa.repeat(chunk["node"][0], len(chunk)))

    prepare_workers(docs.sparkSession)
    return indexed_df.mapInArrow(
        assign_shard_ids, f"{indexed_df.schema.toNullable().toDDL()}, shard long"
    )


def compute_document_frequencies(
    texts_df: DataFrame, width: int, buckets: int
) -> DataFrame:
    """Return blocks of document frequencies for shared shingles, with the shard id as ``bucket``.

    Most shingles occur in only one text and are omitted from the output.
    """
    counts_df = map_chunks(
        texts_df.select("shard", "text"), partial(_count, width, buckets), BLOCK_SCHEMA
    )
    return map_buckets([counts_df], _sum_shard_counts, BLOCK_SCHEMA)


def compute_shingle_weights(
    texts: pa.Array, frequency_blocks: pa.Table, n_texts: int, width: int
) -> WeightedShingles:
    """Compute one shard's TF-IDF weights using its blocks from ``compute_document_frequencies``."""
    doc_indices, shingles, term_freq = _shingle_counts(texts, width)
    shared_shingles, counts = _FREQUENCIES.unpack(frequency_blocks)
    unique_indices = arrays.first_occurrence_indices(shared_shingles)
    doc_freq = arrays.take_or_default(
        counts[unique_indices],
        arrays.find_indices(shared_shingles[unique_indices], shingles),
        1,
    )
    weights = (term_freq * scaled_idf(doc_freq, n_texts)).astype(np.float32)
    order = arrays.argsort_groups(doc_indices)
    offsets = arrays.lengths_to_offsets(np.bincount(doc_indices))
    return WeightedShingles(
        offsets, shingles[order], weights[order], doc_freq[order] > 1
    )


def scaled_idf(doc_freq: np.ndarray, n_texts: int) -> np.ndarray:
    """Return 1 plus the max-normalized IDF: about 2 if unique, 1 if in every text.

    The floor of 1 matters for a text with thousands of near duplicates. Its shingles are then
    frequent, and without the floor their weight would be negligible next to the few that differ.
    """
    return 1 + np.log((n_texts + 1) / doc_freq) / np.log(n_texts + 1)


def _shingle_counts(texts: pa.Array, width: int) -> tuple[np.ndarray, ...]:
    return arrays.count_by_key(*Words.of(texts, pc.utf8_lower).shingles(width))


def _count(width: int, buckets: int, chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    doc_indices, shingles, _ = _shingle_counts(chunk["text"], width)
    shards, shingles, counts = arrays.count_by_key(
        chunk["shard"].to_numpy()[doc_indices], shingles
    )
    order = np.lexsort((shingles, shards))
    shards = shards[order]
    shingles = shingles[order]
    counts = counts[order]
    yield _LOCAL_COUNTS.pack(shingles % buckets, shingles, shards, counts)


def _sum_shard_counts(blocks: pa.Table) -> pa.RecordBatch:
    shingles, shards, counts = _LOCAL_COUNTS.unpack(blocks)
    totals = arrays.reduce_over_groups(np.add, shingles, counts.astype(np.int64))
    shared_indices = np.flatnonzero(totals > 1)
    return _FREQUENCIES.pack(
        shards[shared_indices], shingles[shared_indices], totals[shared_indices]
    )
