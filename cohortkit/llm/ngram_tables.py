"""N-gram encoding and table partitioning for a backoff language model.

An n-gram is the pair of its context (all words but the last) and its suffix (all but the first).
Both are n-grams of the previous order and are stored as codes: a small rank for the most frequent
ones, a 64-bit hash for all others. A unigram has the empty context 0 and its word's hash as suffix.

Tables are partitioned by context, so the n-grams and backoff weight needed to score a token are
co-located in one bucket. Frequent contexts are salted to spread their n-grams over many buckets,
and the context's row is replicated to each of them.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from cohortkit.llm.support import arrays
from cohortkit.llm.support.blocks import RecordType
from cohortkit.llm.support.words import Words

# ``lower`` is the lower-order probability of the n-gram's last word; 1 for unigrams.
NGRAMS = RecordType(
    "ngram", context=np.uint64, suffix=np.uint64, count=np.int64, lower=np.float64
)
CONTEXTS = RecordType("context", context=np.uint64, total=np.int64, backoff=np.float64)

CONTEXT_SCHEMA = "context long, total long, backoff double"
ESTIMATE_SCHEMA = "key long, count long, probability double, lower double"

# Marks the codes that are hashes rather than ranks.
RARE_FLAG = np.uint64(1 << 63)
# Used as both the start-of-text and end-of-text token.
_BOUNDARY = np.uint64(0)


@dataclass(frozen=True)
class FrequentNgrams:
    """A bounded broadcast lookup table of one order's most frequent n-grams, sorted by rank.

    These are the hot keys in every join of the model. To avoid skew, suffix and scoring lookups
    are served from this table, and contexts are salted across ``slices`` buckets.
    """

    keys: np.ndarray
    counts: np.ndarray
    probabilities: np.ndarray
    lowers: np.ndarray
    slices: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys)

    def ranks(self, keys: np.ndarray) -> np.ndarray:
        """Return the rank of each key, or -1 if it is not frequent."""
        return self._index.get_indexer(keys)

    def codes(self, keys: np.ndarray) -> np.ndarray:
        """Encode each key as a rank or flagged hash for use in the next order's n-grams."""
        ranks = self.ranks(keys)
        return np.where(ranks >= 0, ranks.astype(np.uint64), keys | RARE_FLAG)


def decode_ranks(codes: np.ndarray) -> np.ndarray:
    """Decode each code to its rank, or -1 if it is a hash."""
    return np.maximum(codes.view(np.int64), -1)


def extract_ngrams(
    texts: pa.Array, lower_orders: Sequence[FrequentNgrams]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the text indices, contexts and suffixes of all n-grams for each order, starting at 1."""
    words = Words.of(texts, pc.ascii_lower)
    padded_lengths = words.lengths + 2
    text_indices = np.repeat(np.arange(len(texts)), padded_lengths)
    positions = arrays.concat_ranges(np.zeros_like(padded_lengths), padded_lengths)
    boundary_offsets = np.repeat(words.offsets, 2)[1:-1]
    suffixes = np.insert(
        words.vocabulary_hashes[words.indices], boundary_offsets, _BOUNDARY
    )
    contexts = np.zeros_like(suffixes)
    yield text_indices[positions > 0], contexts[positions > 0], suffixes[positions > 0]
    for context_length, frequent in enumerate(lower_orders, start=1):
        suffixes = frequent.codes(arrays.row_keys(contexts, suffixes))
        contexts = np.roll(suffixes, 1)
        valid_indices = np.flatnonzero(positions >= context_length)
        yield text_indices[valid_indices], contexts[valid_indices], suffixes[
            valid_indices
        ]


@dataclass(frozen=True)
class BucketLayout:
    """The bucketing scheme for one order's tables. ``below`` is ``None`` for unigrams."""

    buckets: int
    below: FrequentNgrams | None

    def bucket_of(self, contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
        """Return the bucket id of each n-gram."""
        n_slices = self._slices(contexts).astype(np.uint64)
        return self._bucket(contexts, arrays.mix64(suffixes) % n_slices)

    def pack(self, record_type: RecordType, *columns: np.ndarray) -> pa.RecordBatch:
        """Pack records into blocks by n-gram bucket. The first columns must be context and suffix."""
        return pack_ngrams(record_type, self.bucket_of(*columns[:2]), *columns)

    def pack_contexts(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Pack context rows into blocks, replicating each to every bucket that holds its n-grams."""
        contexts = batch["context"].to_numpy().view(np.uint64)
        n_slices = self._slices(contexts)
        columns = (contexts, batch["total"].to_numpy(), batch["backoff"].to_numpy())
        replicated = [np.repeat(column, n_slices) for column in columns]
        salts = arrays.concat_ranges(np.zeros_like(n_slices), n_slices).astype(
            np.uint64
        )
        return CONTEXTS.pack(self._bucket(replicated[0], salts), *replicated)

    def _slices(self, contexts: np.ndarray) -> np.ndarray:
        if self.below is None:
            return np.full(len(contexts), self.buckets)
        return arrays.take_or_default(self.below.slices, decode_ranks(contexts), 1)

    def _bucket(self, contexts: np.ndarray, salts: np.ndarray) -> np.ndarray:
        return (arrays.mix64(contexts) % self.buckets + salts) % self.buckets


def pack_ngrams(
    record_type: RecordType, buckets: np.ndarray, *columns: np.ndarray
) -> pa.RecordBatch:
    """Pack n-grams with ranks sorted before hashes, so the ranks' unused bytes compress well."""
    contexts, suffixes = columns[:2]
    sort_indices = np.argsort(contexts & RARE_FLAG | suffixes >> 1)
    return record_type.pack(
        buckets[sort_indices], *(column[sort_indices] for column in columns)
    )


def apply_discounts(counts: np.ndarray, discounts: Sequence[float]) -> np.ndarray:
    """Multiply counts by ``discounts``, which starts at count 1. Counts beyond it are unchanged."""
    return counts * np.array([*discounts, 1])[np.minimum(counts - 1, len(discounts))]


def estimate_probabilities(
    blocks: pa.Table, discounts: Sequence[float]
) -> tuple[np.ndarray, ...]:
    """Return the key, count, probability and lower-order probability of each n-gram in a bucket."""
    contexts, suffixes, counts, lower_probs = NGRAMS.unpack(blocks)
    known_contexts, totals, _ = CONTEXTS.unpack(blocks)
    probabilities = (
        apply_discounts(counts, discounts)
        / totals[arrays.find_indices(known_contexts, contexts)]
    )
    return arrays.row_keys(contexts, suffixes), counts, probabilities, lower_probs
