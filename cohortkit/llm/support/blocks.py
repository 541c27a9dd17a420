"""Packed shuffles for group-bys with one record per word of a corpus.

Spark's per-row overhead exceeds the two or three numbers in such a record. Each task therefore
partitions a chunk's records into buckets and emits one compressed row, a block, per bucket. Spark
shuffles the blocks, and each bucket is then processed as a few NumPy columns. The number of
buckets scales with the corpus size, which keeps the bucket size constant.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from cohortkit.llm.support.arrays import (
    argsort_groups,
    lengths_to_offsets,
    is_run_start,
)
from cohortkit.llm.support.corpus import map_batches, partition_count, prepare_workers

BLOCK_SCHEMA = "bucket long, kind string, payload binary"

TEXT_BYTES_PER_BUCKET = 4 << 20


def bucket_count(spark: SparkSession, text_bytes: int) -> int:
    """Return a bucket count that bounds bucket size and uses every shuffle partition."""
    return max(2 * partition_count(spark), ceil(text_bytes / TEXT_BYTES_PER_BUCKET))


class RecordType:
    """A record schema: its name and the NumPy dtype of each field."""

    def __init__(self, kind: str, **fields: type) -> None:
        self.kind = kind
        self.types = [np.dtype(dtype) for dtype in fields.values()]
        self.bounds = lengths_to_offsets([dtype.itemsize for dtype in self.types])

    def pack(self, buckets: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        """Serialize records into one block per bucket, preserving their order within each bucket.

        A block stores the first byte of every record, then the second, and so on, because bytes at
        the same position tend to be similar and compress well.
        """
        order = argsort_groups(buckets)
        planes = np.empty((self.bounds[-1], len(order)), np.uint8)
        for column, dtype, (start, end) in zip(
            columns, self.types, pairwise(self.bounds)
        ):
            planes[start:end] = (
                column[order].astype(dtype).view(np.uint8).reshape(-1, end - start).T
            )
        starts = np.flatnonzero(is_run_start(buckets[order]))
        compress = ZstdCompressor(level=1).compress
        payloads = [
            compress(planes[:, a:b].tobytes())
            for a, b in pairwise([*starts, len(order)])
        ]
        return pa.record_batch(
            {
                "bucket": buckets[order[starts]].astype(np.int64),
                "kind": pa.repeat(self.kind, len(starts)),
                "payload": pa.array(payloads, pa.binary()),
            }
        )

    def unpack(self, blocks: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
        """Deserialize the blocks of this record type into one NumPy array per field."""
        decompress = ZstdDecompressor().decompress
        payloads = (
            blocks["payload"].filter(pc.equal(blocks["kind"], self.kind)).to_pylist()
        )
        buffers = [decompress(payload) for payload in payloads] or [b""]
        record_size = self.bounds[-1]
        planes = np.hstack(
            [np.frombuffer(raw, np.uint8).reshape(record_size, -1) for raw in buffers]
        )
        return [
            np.stack(planes[start:end], axis=1).reshape(-1).view(dtype)
            for dtype, (start, end) in zip(self.types, pairwise(self.bounds))
        ]


def map_buckets(
    sources: list[DataFrame],
    function: Callable[[pa.Table], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Call ``function`` once per bucket, with that bucket's blocks from all sources.

    Buckets are assigned to partitions round-robin. Hash partitioning would cause skew, giving one
    task several times the average load.
    """
    spark = sources[0].sparkSession
    prepare_workers(spark)

    def process_bucket(blocks: pa.Table) -> pa.Table:
        return pa.Table.from_batches([function(blocks)])

    blocks_df = reduce(DataFrame.unionByName, sources).withColumn(
        "bucket", F.expr("int(bucket)")
    )
    partitioned_df = blocks_df.repartitionById(partition_count(spark), "bucket")
    return partitioned_df.groupBy("bucket").applyInArrow(process_bucket, schema)


def map_blocks(
    blocks_df: DataFrame,
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Call ``function`` once per block, without a shuffle."""

    def process_blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        return (function(batch.slice(index, 1)) for index in range(len(batch)))

    return map_batches(blocks_df, process_blocks, schema)
