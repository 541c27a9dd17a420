"""Store a tokenized corpus as wavelet-matrix shards that support direct access, count and search.

A store is a folder. ``shards/`` has one zstd-compressed Parquet file per shard, with one row: the
ids and lengths of a few megabytes of documents, and the bit-planes of their tokens.
``manifest.json`` is written last and records the token offset of each ``doc_id`` range partition.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.bpe import pack_ids
from cohortkit.llm.support.arrays import lengths_to_offsets
from cohortkit.llm.support.corpus import (
    restore_null_id,
    select_id_and_text,
    map_batches,
    prepare_workers,
    text_chunks,
)
from cohortkit.llm.support.vocabulary import encoder_for, broadcast_tokenizer
from cohortkit.llm.wavelet import WaveletMatrix
from cohortkit.sources.files import child, read_text, write_text

_SHARD_SCHEMA = (
    "part long, start_in_part long, n_tokens long, "
    "doc_ids array<long>, doc_lengths array<long>, planes binary"
)


class _Shard(NamedTuple):
    start: int
    doc_ids: np.ndarray
    doc_offsets: np.ndarray
    matrix: WaveletMatrix

    def local(self, position: int) -> int:
        """Convert a global position to a local offset, clamped to this shard's bounds."""
        return int(np.clip(position - self.start, 0, self.doc_offsets[-1]))


def write_token_store(
    docs: DataFrame, tokenizer_path: str, folder: str, end_id: int
) -> "TokenStore":
    """Tokenize documents into a new store in ``doc_id`` order, appending ``end_id`` to each.

    A null or empty text is stored as just ``end_id``. Duplicate rows are kept; rows with the same
    id are ordered by text, and null ids sort last. Empty input produces an empty store. A document
    is never split across shards. If the store already exists, this raises without modifying it.
    """
    spark = docs.sparkSession
    definition = broadcast_tokenizer(spark, tokenizer_path)

    def build_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for chunk in text_chunks(batches):
            offsets, ids = encoder_for(definition.value).encode_all(chunk["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            shard = {
                "part": chunk["part"][0].as_py(),
                "start_in_part": start,
                "n_tokens": len(ids),
                "doc_ids": chunk["doc_id"].to_numpy(),
                "doc_lengths": np.diff(offsets) + 1,
                "planes": WaveletMatrix.of(ids).to_bytes(),
            }
            yield pa.RecordBatch.from_pylist([shard])
            start += len(ids)

    prepare_workers(spark)
    partitioned = select_id_and_text(docs).repartitionByRange("doc_id")
    ordered = partitioned.sortWithinPartitions("doc_id", "text")
    shards = ordered.withColumn("part", F.spark_partition_id()).mapInArrow(
        build_shards, _SHARD_SCHEMA
    )
    shards.write.option("maxRecordsPerFile", 1).parquet(
        child(folder, "shards"), compression="zstd"
    )

    sizes = dict(_read_shards(spark, folder).groupBy("part").sum("n_tokens").collect())
    ordered_sizes = (sizes.get(part, 0) for part in range(max(sizes, default=0) + 1))
    manifest = {
        "end_id": end_id,
        "part_starts": list(accumulate(ordered_sizes, initial=0)),
    }
    write_text(spark, child(folder, "manifest.json"), json.dumps(manifest))
    return TokenStore.open(spark, folder)


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(child(folder, "shards"))


@dataclass(frozen=True)
class TokenStore:
    """Query interface for a store. Positions are zero-based offsets into the full token stream."""

    shards: DataFrame
    end_id: int
    part_starts: list[int]

    @staticmethod
    def open(spark: SparkSession, folder: str) -> "TokenStore":
        """Open a fully written store."""
        manifest = read_text(spark, child(folder, "manifest.json"))
        if manifest is None:
            raise FileNotFoundError(f"{folder} holds no complete token store")
        return TokenStore(_read_shards(spark, folder), **json.loads(manifest))

    @property
    def n_tokens(self) -> int:
        """The total number of tokens in the store."""
        return self.part_starts[-1]

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and the packed ``ids`` of every document."""

        def decode_documents(shard: _Shard) -> Iterator[dict]:
            yield {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.doc_offsets[:-1],
                "n_tokens": np.diff(shard.doc_offsets),
                "ids": pack_ids(shard.doc_offsets, shard.matrix.all_ids()),
            }

        docs = self._ask(
            decode_documents, "doc_id long, start long, n_tokens long, ids binary"
        )
        return docs.withColumn("doc_id", restore_null_id())

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return ``position`` and ``token`` for every position in ``[start, stop)``."""

        def read_tokens(shard: _Shard) -> Iterator[dict]:
            positions = np.arange(shard.local(start), shard.local(stop))
            yield {
                "position": shard.start + positions,
                "token": shard.matrix.access(positions),
            }

        return self._ask(read_tokens, "position long, token long", start, stop)

    def counts(
        self, tokens: Sequence[int], start: int = 0, stop: int | None = None
    ) -> DataFrame:
        """Return ``token`` and ``occurrences`` for each given token found in ``[start, stop)``."""
        token_ids = np.array(sorted(set(tokens)), np.int64)
        stop = self.n_tokens if stop is None else stop

        def count_occurrences(shard: _Shard) -> Iterator[dict]:
            counts = shard.matrix.count(
                token_ids, shard.local(start), shard.local(stop)
            )
            yield {"token": token_ids[counts > 0], "occurrences": counts[counts > 0]}

        shard_counts = self._ask(
            count_occurrences, "token long, occurrences long", start, stop
        )
        return shard_counts.groupBy("token").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, tokens: Sequence[int]) -> DataFrame:
        """Return ``token``, ``position``, ``doc_id`` and ``position_in_doc`` of each occurrence."""

        def locate(shard: _Shard) -> Iterator[dict]:
            for token in set(tokens):
                positions = shard.matrix.occurrences(token)
                doc_indices = (
                    np.searchsorted(shard.doc_offsets, positions, side="right") - 1
                )
                yield {
                    "token": np.full(len(positions), token),
                    "position": shard.start + positions,
                    "doc_id": shard.doc_ids[doc_indices],
                    "position_in_doc": positions - shard.doc_offsets[doc_indices],
                }

        matches = self._ask(
            locate, "token long, position long, doc_id long, position_in_doc long"
        )
        return matches.withColumn("doc_id", restore_null_id())

    def _ask(
        self,
        query_fn: Callable[[_Shard], Iterator[dict]],
        schema: str,
        start: int = 0,
        stop: int | None = None,
    ) -> DataFrame:
        """Apply ``query_fn`` to each shard in the partitions that overlap ``[start, stop)``.

        The other shards are pruned using Parquet file statistics.
        """
        part_starts = self.part_starts

        def query_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for row in batch.to_struct_array():
                shard = _Shard(
                    part_starts[row["part"].as_py()] + row["start_in_part"].as_py(),
                    row["doc_ids"].values.to_numpy(),
                    lengths_to_offsets(row["doc_lengths"].values.to_numpy()),
                    WaveletMatrix.from_bytes(
                        row["planes"].as_buffer(), row["n_tokens"].as_py()
                    ),
                )
                yield from map(pa.record_batch, query_fn(shard))

        first = bisect_right(part_starts, start) - 1
        last = bisect_left(part_starts, self.n_tokens if stop is None else stop) - 1
        return map_batches(
            self.shards.filter(F.col("part").between(first, last)), query_batch, schema
        )
