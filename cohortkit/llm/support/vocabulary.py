"""Tokenizer broadcasting and per-word caching of tokenization results."""

import json
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cohortkit.llm.support.arrays import (
    byte_array,
    byte_parts,
    list_array,
    list_parts,
    lengths_to_offsets,
)
from cohortkit.llm.support.words import IS_SPACE

MAX_TOKENIZER_BYTES = 64 << 20
MEMO_BYTES = 64 << 20

# UTF-8 lead bytes that never start a whitespace character. C2 and E1-E3 can, so they are excluded.
_STARTS_WORD = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)

# Synthetic text that covers every kind of span boundary.
_PROBE_TEXT = "It's a  test,\nof 12 34 \t(cuts)\n\n\nhere é 'll ."

_SPANS_PER_CALL = 256


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Validate and broadcast a BPE tokenizer's JSON, so executors need no access to ``path``."""
    if Path(path).stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer file")
    definition = Path(path).read_text(encoding="utf-8")
    model = json.loads(definition)["model"]
    if model["type"] != "BPE" or model.get("dropout"):
        raise ValueError(f"{path} is not a deterministic BPE tokenizer")
    encoder = Encoder(definition)
    if not np.array_equal(
        encoder.encode_all(pa.array([_PROBE_TEXT]))[1], encoder.encode(_PROBE_TEXT)
    ):
        raise ValueError(f"{path} does not encode words independently of each other")
    return spark.sparkContext.broadcast(definition)


def _spans(texts: pa.Array, starts_word: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Split texts before the last whitespace preceding each word, a boundary no token crosses."""
    offsets, data = byte_parts(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    candidates = np.flatnonzero(data[:-1] <= 0x20)
    is_boundary[candidates] = (
        IS_SPACE[data[candidates]] & starts_word[data[candidates + 1]]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return np.searchsorted(boundaries, offsets), byte_array(
        boundaries, data, pa.string()
    )


class SpanCache:
    """Caches an expensive function's result per distinct span (a word with its leading whitespace).

    When the cache is full it evicts the newest spans, since the earliest tend to be most frequent.
    """

    def __init__(
        self, tokenizer: Tokenizer, compute_fn: Callable[[list[str]], pa.Array]
    ) -> None:
        # Whitespace is split differently before a special token than before a word.
        special_tokens = tokenizer.get_added_tokens_decoder().values()
        self._starts_word = _STARTS_WORD.copy()
        self._starts_word[[token.content.encode()[0] for token in special_tokens]] = (
            False
        )
        self._function = compute_fn
        self._spans = pa.array([], pa.string())
        self._results = compute_fn([])

    def apply(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return per-text span offsets and the function's result for every span, in order."""
        offsets, spans = _spans(texts, self._starts_word)
        encoded = spans.dictionary_encode()
        cache_indices = self._remember(encoded.dictionary)
        results = self._results.take(cache_indices).take(encoded.indices)
        while self._spans.nbytes + self._results.nbytes > MEMO_BYTES:
            new_size = len(self._spans) // 2
            self._spans, self._results = (
                self._spans[:new_size],
                self._results[:new_size],
            )
        return offsets, results

    def _remember(self, spans: pa.Array) -> np.ndarray:
        hits = pc.index_in(self._spans, spans)
        cache_indices = np.full(len(spans), -1)
        cache_indices[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._spans) + np.arange(len(misses))
        new_spans = spans.take(misses)
        results = self._function(new_spans.to_numpy(zero_copy_only=False).tolist())
        self._spans = pa.concat_arrays([self._spans, new_spans])
        self._results = pa.concat_arrays([self._results, results])
        return cache_indices


class Encoder:
    """Encodes text with ``tokenizers``, without adding special tokens, truncating or padding."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._memo = SpanCache(self.tokenizer, self._encode_spans)

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of a single text."""
        return np.array(
            self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and the concatenated token ids of all texts."""
        text_offsets, span_ids = self._memo.apply(texts)
        span_offsets, ids = list_parts(span_ids)
        return span_offsets[text_offsets].astype(np.int64), ids

    def _encode_spans(self, spans: list[str]) -> pa.Array:
        ids, counts = [], np.zeros(len(spans), np.int64)
        for start in range(0, len(spans), _SPANS_PER_CALL):
            batch = spans[start : start + _SPANS_PER_CALL]
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            span_indices = np.array(encoding.word_ids, np.int64)
            counts[start : start + len(batch)] = np.bincount(
                span_indices, minlength=len(batch)
            )
        return list_array(lengths_to_offsets(counts), np.array(ids, np.uint32))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return this worker's cached encoder, so its span cache is reused across tasks."""
    return Encoder(definition)
