"""Fit a Katz model one order at a time: counts, Good-Turing discounts, exact backoff weights."""

import json
from collections import deque
from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm import ngram_tables as tables
from cohortkit.llm.language_model import (
    MANIFEST,
    KatzModel,
    OrderTables,
    SharedModelState,
)
from cohortkit.llm.support import arrays
from cohortkit.llm.support.blocks import (
    BLOCK_SCHEMA,
    RecordType,
    bucket_count,
    map_buckets,
    map_blocks,
)
from cohortkit.llm.support.corpus import (
    map_chunks,
    releasing_shuffles,
    text_bytes,
    sanitize_text,
)
from cohortkit.sources.files import child, write_text

# Counts above this are reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5
MAX_FREQUENT_NGRAMS = 1 << 19

_COUNTS = RecordType("count", context=np.uint64, suffix=np.uint64, count=np.uint32)
_LOWER_ORDER_PROBS = RecordType("lower", suffix=np.uint64, probability=np.float64)


def fit_katz(
    docs: DataFrame,
    folder: str,
    order: int = 2,
    max_frequent: int = MAX_FREQUENT_NGRAMS,
) -> KatzModel:
    """Fit an unpruned model on all n-grams up to ``order`` and write it to a new folder.

    All rows are counted, including duplicates; null text is treated as empty. The probability mass
    freed by unigram discounting is split among unseen words, whose number is assumed to be the
    vocabulary size plus one, so the probabilities for any context sum to exactly 1. A model fitted
    on no rows has only that one unseen word and scores every text 0. If the folder already holds a
    model, an error is raised and that model is left unchanged.

    ``max_frequent`` limits the number of n-grams broadcast per order. It does not affect results.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = docs.sparkSession
    texts = docs.select(sanitize_text().alias("text"))
    shared = SharedModelState(bucket_count(spark, text_bytes(texts)))
    orders = [OrderTables(spark, folder, n + 1) for n in range(order)]
    corpus_stats = {}
    discounts = []
    lower_probs_df = None
    with releasing_shuffles(spark):
        for order_tables in orders:
            _build_ngram_table(texts, shared, lower_probs_df).write.parquet(
                order_tables.path("ngrams")
            )
            histogram = _count_histogram(order_tables.ngrams())
            corpus_stats = corpus_stats or {
                "tokens": sum(
                    count * n_ngrams for count, n_ngrams in histogram.items()
                ),
                "vocabulary": sum(histogram.values()),
            }
            discounts.append(good_turing_discounts(histogram))
            contexts = _compute_backoff_weights(
                order_tables, discounts[-1], unseen_words=corpus_stats["vocabulary"] + 1
            )
            contexts.write.parquet(order_tables.path("contexts"), compression="zstd")
            min_count = _find_frequency_cutoff(histogram, max_frequent)
            frequent = _estimate_frequent_ngrams(
                order_tables, shared, discounts[-1], min_count
            )
            frequent.write.parquet(order_tables.path("frequent"))
            shared = order_tables.share_frequent(shared, corpus_stats["tokens"])
            lower_probs_df = _estimate_rare_suffixes(
                order_tables, shared, discounts[-1]
            )
    manifest = {"buckets": shared.buckets, **corpus_stats, "discounts": discounts}
    write_text(spark, child(folder, MANIFEST), json.dumps(manifest))
    return KatzModel(orders, shared, discounts=discounts, **corpus_stats)


def good_turing_discounts(histogram: Mapping[int, int]) -> list[float]:
    """Compute the Katz discount for each count, starting at 1, from a count-of-counts histogram.

    A count is left undiscounted if the data is too sparse to give a discount between 0 and 1.
    """
    mass = [
        count * histogram.get(count, 0) for count in range(MAX_DISCOUNTED_COUNT + 2)
    ]
    if mass[-1] >= mass[1]:
        return [1.0] * MAX_DISCOUNTED_COUNT
    cutoff_ratio = mass[-1] / mass[1]
    ratios = (
        next_mass / current_mass if current_mass else 1
        for current_mass, next_mass in zip(mass[1:], mass[2:])
    )
    discounts = ((ratio - cutoff_ratio) / (1 - cutoff_ratio) for ratio in ratios)
    return [discount if 0 < discount < 1 else 1.0 for discount in discounts]


def _build_ngram_table(
    texts: DataFrame, shared: SharedModelState, lower_probs_df: DataFrame | None
) -> DataFrame:
    """Build the next order's n-gram table.

    ``lower_probs_df`` is the output of ``_estimate_rare_suffixes`` for the previous order.
    """
    if lower_probs_df is None:
        partial_counts = map_chunks(
            texts, partial(_count_unigrams, shared), BLOCK_SCHEMA
        )
    else:
        counts = map_chunks(texts, partial(_count_ngrams, shared), BLOCK_SCHEMA)
        partial_counts = map_buckets(
            [counts, lower_probs_df],
            partial(_add_lower_order_probs, shared),
            BLOCK_SCHEMA,
        )
    return map_buckets([partial_counts], _merge_ngram_counts, BLOCK_SCHEMA)


def _next_order_counts(
    shared: SharedModelState, chunk: pa.RecordBatch
) -> tuple[np.ndarray, ...]:
    (highest_order_ngrams,) = deque(
        tables.extract_ngrams(chunk["text"], shared.frequent()), maxlen=1
    )
    return arrays.count_by_key(*highest_order_ngrams[1:])


def _next_layout(shared: SharedModelState) -> tables.BucketLayout:
    return shared.layout(len(shared.broadcasts) + 1)


def _count_unigrams(
    shared: SharedModelState, chunk: pa.RecordBatch
) -> list[pa.RecordBatch]:
    unigram_counts = _next_order_counts(shared, chunk)
    return [
        _next_layout(shared).pack(
            tables.NGRAMS, *unigram_counts, np.ones(len(unigram_counts[0]))
        )
    ]


def _count_ngrams(
    shared: SharedModelState, chunk: pa.RecordBatch
) -> list[pa.RecordBatch]:
    """Count n-grams, bucketing those with a rare suffix by that suffix to look up its probability."""
    contexts, suffixes, counts = _next_order_counts(shared, chunk)
    ngram_buckets = _next_layout(shared).bucket_of(contexts, suffixes)
    buckets = np.where(
        suffixes >= tables.RARE_FLAG, suffixes % shared.buckets, ngram_buckets
    )
    return [tables.pack_ngrams(_COUNTS, buckets, contexts, suffixes, counts)]


def _add_lower_order_probs(
    shared: SharedModelState, blocks: pa.Table
) -> pa.RecordBatch:
    *ngrams, counts = _COUNTS.unpack(blocks)
    contexts, suffixes, counts = arrays.count_by_key(
        *ngrams, weights=counts.astype(np.int64)
    )
    rare_suffixes, probabilities = _LOWER_ORDER_PROBS.unpack(blocks)
    layout = _next_layout(shared)
    lower_probs = arrays.take_or_default(
        layout.below.probabilities, tables.decode_ranks(suffixes), np.nan
    )
    rare_indices = np.flatnonzero(suffixes >= tables.RARE_FLAG)
    lower_probs[rare_indices] = probabilities[
        arrays.find_indices(rare_suffixes, suffixes[rare_indices])
    ]
    return layout.pack(tables.NGRAMS, contexts, suffixes, counts, lower_probs)


def _merge_ngram_counts(blocks: pa.Table) -> pa.RecordBatch:
    *ngrams, counts, lower_probs = tables.NGRAMS.unpack(blocks)
    *ngrams, lower_probs, counts = arrays.count_by_key(
        *ngrams, lower_probs.view(np.int64), weights=counts
    )
    bucket = np.full(len(counts), blocks["bucket"][0].as_py())
    return tables.pack_ngrams(
        tables.NGRAMS, bucket, *ngrams, counts, lower_probs.view(np.float64)
    )


def _count_histogram(ngrams: DataFrame) -> dict[int, int]:
    """Return the number of n-grams per count. N tokens give fewer than sqrt(2 N) distinct counts."""

    def compute_block_histogram(block: pa.RecordBatch) -> pa.RecordBatch:
        counts = tables.NGRAMS.unpack(block)[2]
        return pa.record_batch(
            list(np.unique(counts, return_counts=True)), ["count", "ngrams"]
        )

    block_histograms = map_blocks(
        ngrams, compute_block_histogram, "count long, ngrams long"
    )
    totals = block_histograms.groupBy("count").sum("ngrams").toArrow()
    return dict(zip(*totals.to_pydict().values()))


def _find_frequency_cutoff(histogram: Mapping[int, int], max_frequent: int) -> int:
    """Return the lowest count threshold that selects at most ``max_frequent`` n-grams."""
    for count in sorted(histogram, reverse=True):
        max_frequent -= histogram[count]
        if max_frequent < 0:
            return count + 1
    return 1


def _compute_backoff_weights(
    order_tables: OrderTables, discounts: Sequence[float], unseen_words: int
) -> DataFrame:
    """Compute each context's total count and backoff weight.

    The weight redistributes exactly the context's leftover probability mass to unseen words.
    """

    def sum_by_context(block: pa.RecordBatch) -> pa.RecordBatch:
        contexts, _, counts, lower_probs = tables.NGRAMS.unpack(block)
        leftover_mass = counts - tables.apply_discounts(counts, discounts)
        sums = arrays.sum_by_key(
            contexts.view(np.int64), counts, leftover_mass, lower_probs
        )
        return pa.record_batch(sums, ["context", "seen", "spare", "covered"])

    schema = "context long, seen long, spare double, covered double"
    partial_sums = map_blocks(order_tables.ngrams(), sum_by_context, schema)
    sums = partial_sums.groupBy("context").agg(
        *(F.sum(name).alias(name) for name in partial_sums.columns[1:])
    )
    # A context with no discounted counts gets a pseudocount of 1 to reserve mass for unseen words.
    pseudocount = F.expr("if(spare > 0, 0, 1)")
    total = F.col("seen") + pseudocount
    unseen_mass = (
        F.lit(unseen_words) if order_tables.order == 1 else 1 - F.col("covered")
    )
    backoff = (F.col("spare") + pseudocount) / total / unseen_mass
    return sums.select("context", total.alias("total"), backoff.alias("backoff"))


def _estimate_frequent_ngrams(
    order_tables: OrderTables,
    shared: SharedModelState,
    discounts: Sequence[float],
    min_count: int,
) -> DataFrame:
    """Return ``ESTIMATE_SCHEMA`` rows for the n-grams that occur at least ``min_count`` times."""

    def filter_frequent(block: pa.RecordBatch) -> pa.RecordBatch:
        columns = tables.NGRAMS.unpack(block)
        frequent_indices = np.flatnonzero(columns[2] >= min_count)
        bucket = np.full(len(frequent_indices), block["bucket"][0].as_py())
        return tables.NGRAMS.pack(
            bucket, *(column[frequent_indices] for column in columns)
        )

    def build_estimate_rows(blocks: pa.Table) -> pa.RecordBatch:
        keys, *estimates = tables.estimate_probabilities(blocks, discounts)
        names = ["key", "count", "probability", "lower"]
        return pa.record_batch([keys.view(np.int64), *estimates], names)

    ngrams = map_blocks(order_tables.ngrams(), filter_frequent, BLOCK_SCHEMA)
    return map_buckets(
        [ngrams, order_tables.contexts(shared)],
        build_estimate_rows,
        tables.ESTIMATE_SCHEMA,
    )


def _estimate_rare_suffixes(
    order_tables: OrderTables, shared: SharedModelState, discounts: Sequence[float]
) -> DataFrame:
    """Return blocks with the probability of each infrequent n-gram, bucketed by its code."""

    def pack_rare_probs(blocks: pa.Table) -> pa.RecordBatch:
        keys, _, probabilities, _ = tables.estimate_probabilities(blocks, discounts)
        codes = shared.frequent()[-1].codes(keys)
        rare_indices = np.flatnonzero(codes >= tables.RARE_FLAG)
        return _LOWER_ORDER_PROBS.pack(
            codes[rare_indices] % shared.buckets,
            codes[rare_indices],
            probabilities[rare_indices],
        )

    return map_buckets(
        [order_tables.ngrams(), order_tables.contexts(shared)],
        pack_rare_probs,
        BLOCK_SCHEMA,
    )
