"""Detect benchmark items in documents using size-partitioned MinHash containment search.

An item's containment is the fraction of its distinct shingles that occur in a document. The Jaccard
similarity of a long document and a short item is close to zero, so only the item is sketched, using
its smallest shingle hashes. Each of these occurs in the document with a probability equal to the
containment.

Items are partitioned by size. A partition's sketch length slightly exceeds the number of shingles
of its largest item that can be missing while still meeting the threshold. A document that contains
an item therefore always matches several of its sketch values: there are no false negatives, and
short items keep short sketches. Candidates are then verified against all of the item's shingles.
"""

from dataclasses import dataclass
from functools import cached_property, reduce
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.support import arrays
from cohortkit.llm.support.corpus import chunked_udf, text_digest, sanitize_text
from cohortkit.llm.support.groups import with_text_result
from cohortkit.llm.support.words import Words, letters_and_digits
from cohortkit.sources.files import materialize_to_parquet

# Ratio of each size partition's upper bound to its lower bound.
PARTITION_RATIO = 2**0.5
# Sketch matches guaranteed for a contained item, so one common phrase does not yield a candidate.
SURE_HITS = 3

_LEAKS_SCHEMA = "array<struct<item_id: long, containment: double>>"


@dataclass(frozen=True)
class ContainmentConfig:
    """Parameters for detecting benchmark leaks.

    Attributes:
        shingle_words: Words per shingle. Case and punctuation are ignored.
        threshold: Minimum fraction of an item's distinct shingles that the document must contain.
        block_shingles: Approximate maximum number of shingles per broadcast. Larger benchmarks are
            searched block by block, with the same result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    block_shingles: int = 8_000_000


DEFAULT_CONTAINMENT = ContainmentConfig()


def with_leaks(
    docs: DataFrame,
    items: DataFrame,
    config: ContainmentConfig = DEFAULT_CONTAINMENT,
    output_col: str = "leaks",
) -> DataFrame:
    """Add the ``item_id`` and ``containment`` of every item found in each row, sorted by id.

    ``items`` has the columns ``item_id`` and ``text``. Every document row gets a result, which is
    an empty array if nothing matches or there are no items. Items are deduplicated, and a null item
    id is reported as null. Items without words never match. An item shorter than one shingle is not
    evidence of a leak in a longer text, so it only matches documents with exactly the same words.
    """
    sketches = materialize_to_parquet(_build_sketches(items, config), "benchmark")
    (n_shingles,) = sketches.select(F.sum(F.size("shingles"))).first()
    n_blocks = ceil((n_shingles or 1) / config.block_shingles)
    if n_blocks == 1:
        return docs.withColumn(
            output_col, _find_leaks(_broadcast_index(sketches), config)
        )
    block_id = F.pmod(F.xxhash64("item_id", "shingles"), F.lit(n_blocks))
    block_leaks = [
        _find_leaks_in_block(docs, sketches.where(block_id == i), config)
        for i in range(n_blocks)
    ]
    by_digest = reduce(DataFrame.union, block_leaks).groupBy("digest")
    merged = by_digest.agg(F.sort_array(F.flatten(F.collect_list("leaks"))))
    annotated = with_text_result(docs, merged, "text", output_col)
    return annotated.withColumn(output_col, F.coalesce(output_col, F.array()))


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: ContainmentConfig = DEFAULT_CONTAINMENT
) -> DataFrame:
    """Drop rows in which ``with_leaks`` finds a benchmark item, preserving all columns."""
    temp_col = "_" * (1 + max(map(len, docs.columns)))
    annotated = with_leaks(docs, items, config, temp_col)
    return annotated.where(F.size(temp_col) == 0).drop(temp_col)


def _extract_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text offsets and the flattened shingles. Texts without words have no shingles."""
    words = Words.of(texts, letters_and_digits)
    text_indices, shingles = words.shingles(width)
    empty_indices = np.flatnonzero(words.lengths[text_indices] == 0)
    offsets = np.searchsorted(
        np.delete(text_indices, empty_indices), np.arange(len(texts) + 1)
    )
    return offsets, np.delete(shingles, empty_indices).view(np.int64)


def _build_sketches(items: DataFrame, config: ContainmentConfig) -> DataFrame:
    """Compute each item's sorted shingles, sketch, and maximum number of missing shingles."""
    shingle_udf = chunked_udf(
        lambda texts: arrays.list_array(
            *_extract_shingles(texts, config.shingle_words)
        ),
        "array<long>",
    )
    shingled = items.select(
        F.col("item_id").cast("long"),
        F.sort_array(F.array_distinct(shingle_udf(sanitize_text()))).alias("shingles"),
    )

    def get_max_missing(size: Column) -> Column:
        return F.floor(size * (1 - config.threshold) + 1e-9).cast("int")

    size = F.size("shingles")
    partition_end = F.pow(F.lit(PARTITION_RATIO), F.ceil(F.log(PARTITION_RATIO, size)))
    sketch = F.slice("shingles", 1, get_max_missing(partition_end) + SURE_HITS)
    distinct_items = shingled.where(size > 0).distinct()
    return distinct_items.withColumns(
        {"sketch": sketch, "may_lack": get_max_missing(size)}
    )


class _SketchIndex:
    """Inverted index from sketch values to the benchmark items of one block."""

    def __init__(self, sketches: pa.Table) -> None:
        self.item_ids = sketches["item_id"].combine_chunks()
        self.may_lack = sketches["may_lack"].to_numpy()
        self.offsets, self.shingles = arrays.list_parts(
            sketches["shingles"].combine_chunks()
        )
        sketch_offsets, values = arrays.list_parts(sketches["sketch"].combine_chunks())
        lengths = np.diff(sketch_offsets)
        self.least_hits = lengths - self.may_lack
        self.postings = np.repeat(np.arange(len(lengths)), lengths)[np.argsort(values)]
        self.values, self.posting_counts = np.unique(values, return_counts=True)
        self.posting_starts = arrays.lengths_to_offsets(self.posting_counts)

    @cached_property
    def _slots(self) -> pd.Index:
        return pd.Index(self.values)

    def search(self, width: int, texts: pa.Array) -> pa.Array:
        offsets, shingles = _extract_shingles(texts, width)
        slots = self._slots.get_indexer(shingles)
        counts = np.zeros(len(texts), int)
        items, scores = [np.empty(0, int)], [np.empty(0)]
        for i in np.flatnonzero(
            np.diff(np.searchsorted(np.flatnonzero(slots >= 0), offsets))
        ):
            text_slice = slice(offsets[i], offsets[i + 1])
            candidates = self._candidates(slots[text_slice])
            if len(candidates):
                matches, containment = self._verified(candidates, shingles[text_slice])
                counts[i] = len(matches)
                items.append(matches)
                scores.append(containment)
        fields = [self.item_ids.take(np.concatenate(items)), np.concatenate(scores)]
        leaks = pa.StructArray.from_arrays(fields, ["item_id", "containment"])
        return arrays.list_array(arrays.lengths_to_offsets(counts), leaks)

    def _candidates(self, slots: np.ndarray) -> np.ndarray:
        hit_slots = np.unique(slots[slots >= 0])
        postings = self.postings[
            arrays.concat_ranges(
                self.posting_starts[hit_slots], self.posting_counts[hit_slots]
            )
        ]
        items, hit_counts = np.unique(postings, return_counts=True)
        return items[hit_counts >= self.least_hits[items]]

    def _verified(
        self, items: np.ndarray, doc_shingles: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        sizes = self.offsets[items + 1] - self.offsets[items]
        item_shingles = self.shingles[arrays.concat_ranges(self.offsets[items], sizes)]
        is_match = arrays.is_in(doc_shingles, item_shingles)
        match_counts = np.add.reduceat(
            is_match, arrays.lengths_to_offsets(sizes)[:-1], dtype=int
        )
        is_contained = sizes - match_counts <= self.may_lack[items]
        return items[is_contained], (match_counts / sizes)[is_contained]


def _broadcast_index(sketches: DataFrame) -> Broadcast:
    return sketches.sparkSession.sparkContext.broadcast(
        _SketchIndex(sketches.toArrow())
    )


def _find_leaks(index: Broadcast, config: ContainmentConfig) -> Column:
    search_udf = chunked_udf(
        lambda texts: index.value.search(config.shingle_words, texts), _LEAKS_SCHEMA
    )
    return F.sort_array(search_udf(sanitize_text()))


def _find_leaks_in_block(
    docs: DataFrame, sketches: DataFrame, config: ContainmentConfig
) -> DataFrame:
    """Search one block and destroy its broadcast before the next one is created."""
    index = _broadcast_index(sketches)
    leaks = docs.select(
        text_digest().alias("digest"),
        F.explode(_find_leaks(index, config)).alias("leak"),
    )
    leaks_by_digest = materialize_to_parquet(
        leaks.groupBy("digest").agg(F.collect_set("leak").alias("leaks")), "leaks"
    )
    index.destroy()
    return leaks_by_digest
