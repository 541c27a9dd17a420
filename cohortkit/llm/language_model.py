"""A Katz backoff n-gram model (Katz, 1987) stored in partitioned tables, and document scoring.

For a word w with context h, where h' is h without its first word:

    P(w | h) = discounted count(h w) / count(h)    if h w was seen
             = backoff(h) * P(w | h')              if only h was seen
             = P(w | h')                           otherwise

Each order therefore multiplies a token's lower-order probability by one factor. Scoring looks up
that factor for every token and order, and sums the logarithms per document.

Tokens are ASCII-lowercased words, followed by one end token per text.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm import ngram_tables as tables
from cohortkit.llm.support import arrays
from cohortkit.llm.support.blocks import BLOCK_SCHEMA, RecordType, map_buckets
from cohortkit.llm.support.corpus import (
    restore_null_id,
    select_id_and_text,
    map_batches,
    map_chunks,
)
from cohortkit.sources.files import child, read_text

MANIFEST = "model.json"

# Additive smoothing for the unigram baseline, applied to both seen and unseen tokens.
BASE_PSEUDOCOUNT = 0.5

_REQUESTS = RecordType(
    "ask", context=np.uint64, suffix=np.uint64, doc_id=np.int64, times=np.uint32
)
_SUM_FIELDS = {
    "n_tokens": np.int64,
    "n_known": np.int64,
    "log_counts": float,
    "score": float,
}
_SUMS = RecordType("sums", doc_id=np.int64, **_SUM_FIELDS)


class SharedModelState(NamedTuple):
    """The bucket count and broadcasts that tasks need for the orders fitted so far."""

    buckets: int
    broadcasts: Sequence[Broadcast] = ()

    def frequent(self) -> list[tables.FrequentNgrams]:
        """Return the frequent n-grams of each order."""
        return [broadcast.value for broadcast in self.broadcasts]

    def layout(self, order: int) -> tables.BucketLayout:
        """Return the bucket layout of the given order's tables."""
        return tables.BucketLayout(
            self.buckets, self.broadcasts[order - 2].value if order > 1 else None
        )


@dataclass(frozen=True)
class OrderTables:
    """The three Parquet tables of one n-gram order."""

    spark: SparkSession
    folder: str
    order: int

    def path(self, table: str) -> str:
        """Return the path of the ``ngrams``, ``contexts`` or ``frequent`` table."""
        return child(self.folder, table, f"order={self.order}")

    def ngrams(self) -> DataFrame:
        """Read the n-gram table, which has one block per bucket."""
        return self.spark.read.schema(BLOCK_SCHEMA).parquet(self.path("ngrams"))

    def contexts(self, shared: SharedModelState) -> DataFrame:
        """Read the context table as blocks, bucketed the same way as the n-grams."""
        contexts_df = self.spark.read.schema(tables.CONTEXT_SCHEMA).parquet(
            self.path("contexts")
        )
        order = self.order
        return map_batches(
            contexts_df,
            lambda batch: [shared.layout(order).pack_contexts(batch)],
            BLOCK_SCHEMA,
        )

    def share_frequent(
        self, shared: SharedModelState, n_tokens: int
    ) -> SharedModelState:
        """Broadcast this order's frequent n-grams. Slices are at most 1/4 of the mean bucket size."""
        frequent_df = self.spark.read.schema(tables.ESTIMATE_SCHEMA).parquet(
            self.path("frequent")
        )
        ranked = frequent_df.toArrow().sort_by(
            [("count", "descending"), ("key", "ascending")]
        )
        keys, counts, probabilities, lower_probs = (
            column.to_numpy() for column in ranked.columns
        )
        slices = np.ceil(
            shared.buckets * np.minimum(4 * counts / max(n_tokens, 1), 1)
        ).astype(int)
        frequent = tables.FrequentNgrams(
            keys.view(np.uint64), counts, probabilities, lower_probs, slices
        )
        broadcast = self.spark.sparkContext.broadcast(frequent)
        return SharedModelState(shared.buckets, [*shared.broadcasts, broadcast])


@dataclass(frozen=True)
class KatzModel:
    """A fitted Katz backoff model; see ``language_model_fit.fit_katz``.

    Attributes:
        tokens: The number of training tokens.
        vocabulary: The number of distinct training tokens.
        discounts: For each order, the Good-Turing discounts for low counts, starting at count 1.
    """

    orders: Sequence[OrderTables]
    shared: SharedModelState
    tokens: int
    vocabulary: int
    discounts: Sequence[Sequence[float]]

    @staticmethod
    def load(spark: SparkSession, folder: str) -> "KatzModel":
        """Load a fully fitted model from ``folder``."""
        manifest_json = read_text(spark, child(folder, MANIFEST))
        if manifest_json is None:
            raise FileNotFoundError(f"{folder} holds no complete language model")
        manifest = json.loads(manifest_json)
        shared = SharedModelState(manifest.pop("buckets"))
        orders = [
            OrderTables(spark, folder, n + 1) for n in range(len(manifest["discounts"]))
        ]
        for order_tables in orders:
            shared = order_tables.share_frequent(shared, manifest["tokens"])
        return KatzModel(orders, shared, **manifest)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each ``doc_id``.

        ``score`` is the text's log10 probability and is always finite. ``n_known`` counts tokens
        seen in training, and ``base_score`` is the log10 probability under a unigram baseline with
        add-0.5 smoothing. A null or empty text contains only the end token. Rows with the same id,
        including null, are treated as multiple texts of one document, and their results are summed.
        """
        requests = map_chunks(
            select_id_and_text(docs),
            partial(_build_lookup_requests, self.shared),
            BLOCK_SCHEMA,
        )
        model_blocks = [
            blocks.withColumn(
                "bucket",
                F.col("bucket") + (order_tables.order - 1) * self.shared.buckets,
            )
            for order_tables in self.orders
            for blocks in (order_tables.ngrams(), order_tables.contexts(self.shared))
        ]
        resolve_requests = partial(
            _resolve_lookup_requests, self.shared.buckets, self.discounts
        )
        sums = map_buckets(
            [map_buckets([requests, *model_blocks], resolve_requests, BLOCK_SCHEMA)],
            _sum_by_document,
            "doc_id long, n_tokens long, n_known long, log_counts double, score double",
        )
        log_total = float(
            np.log10(self.tokens + BASE_PSEUDOCOUNT * (self.vocabulary + 1))
        )
        return sums.select(
            restore_null_id(),
            "n_tokens",
            "n_known",
            (F.col("log_counts") - F.col("n_tokens") * log_total).alias("base_score"),
            "score",
        )


def _build_lookup_requests(
    shared: SharedModelState, chunk: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Score frequent n-grams map-side and route lookups for the rest to their order's buckets."""
    frequent_by_order = shared.frequent()
    for order_index, (text_indices, *ngrams) in enumerate(
        tables.extract_ngrams(chunk["text"], frequent_by_order[:-1])
    ):
        requests = arrays.count_by_key(
            *ngrams, chunk["doc_id"].to_numpy()[text_indices]
        )
        contexts, suffixes, doc_ids, occurrences = requests
        frequent = frequent_by_order[order_index]
        ranks = frequent.ranks(arrays.row_keys(contexts, suffixes))
        hits, misses = np.flatnonzero(ranks >= 0), np.flatnonzero(ranks < 0)

        factors = (frequent.probabilities / frequent.lowers)[ranks[hits]]
        terms = _compute_score_terms(
            order_index,
            doc_ids[hits],
            occurrences[hits],
            frequent.counts[ranks[hits]],
            factors,
        )
        yield _pack_sums(shared.buckets, terms)

        blocks = shared.layout(order_index + 1).pack(
            _REQUESTS, *(column[misses] for column in requests)
        )
        buckets = blocks["bucket"].to_numpy() + order_index * shared.buckets
        yield blocks.set_column(0, "bucket", pa.array(buckets))


def _resolve_lookup_requests(
    buckets: int, discounts: Sequence[Sequence[float]], blocks: pa.Table
) -> pa.RecordBatch:
    """Apply one step of the backoff recursion to every lookup request in a bucket."""
    order_index = blocks["bucket"][0].as_py() // buckets
    keys, counts, probabilities, lower_probs = tables.estimate_probabilities(
        blocks, discounts[order_index]
    )
    known_contexts, _, backoffs = tables.CONTEXTS.unpack(blocks)
    contexts, suffixes, doc_ids, occurrences = _REQUESTS.unpack(blocks)
    indices = arrays.find_indices(keys, arrays.row_keys(contexts, suffixes))
    backoff = arrays.take_or_default(
        backoffs, arrays.find_indices(known_contexts, contexts), 1
    )
    factors = np.where(
        indices >= 0,
        arrays.take_or_default(probabilities / lower_probs, indices, 1),
        backoff,
    )
    terms = _compute_score_terms(
        order_index,
        doc_ids,
        occurrences,
        arrays.take_or_default(counts, indices, 0),
        factors,
    )
    return _pack_sums(
        buckets, [np.concatenate(pair) for pair in zip(terms, _SUMS.unpack(blocks))]
    )


def _compute_score_terms(
    order_index: int,
    doc_ids: np.ndarray,
    occurrences: np.ndarray,
    counts: np.ndarray,
    factors: np.ndarray,
) -> list[np.ndarray]:
    """Compute each request's contribution to ``_SUMS``. Tokens are counted for unigrams only."""
    n_tokens = occurrences.astype(np.int64) * (order_index == 0)
    log_counts = (
        n_tokens * np.log10(counts + BASE_PSEUDOCOUNT) if order_index == 0 else n_tokens
    )
    return [
        doc_ids,
        n_tokens,
        n_tokens * (counts > 0),
        log_counts,
        occurrences * np.log10(factors),
    ]


def _pack_sums(buckets: int, terms: list[np.ndarray]) -> pa.RecordBatch:
    doc_ids, *sums = arrays.sum_by_key(*terms)
    return _SUMS.pack(arrays.mix64(doc_ids) % buckets, doc_ids, *sums)


def _sum_by_document(blocks: pa.Table) -> pa.RecordBatch:
    return pa.record_batch(
        arrays.sum_by_key(*_SUMS.unpack(blocks)), ["doc_id", *_SUM_FIELDS]
    )
