"""Count tokens by applying BPE merges with a heap and a linked list, without token id lookups."""

import json
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cohortkit.llm.support.arrays import lengths_to_offsets
from cohortkit.llm.support.corpus import chunked_udf, sanitize_text
from cohortkit.llm.support.vocabulary import SpanCache, broadcast_tokenizer


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` using byte-level BPE, without a shuffle.

    Produces one row per input row, including duplicates and null ids. A null or empty text has
    zero tokens, and a special token inside a text counts as one token. A word of n bytes takes
    O(n log n) time, so texts without any whitespace are still handled efficiently.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    _validate_byte_level_bpe(definition.value)
    count_udf = chunked_udf(
        lambda texts: _get_token_counter(definition.value).count_all(texts), "long"
    )
    return docs.select(
        "doc_id",
        F.octet_length(sanitize_text()).cast("long").alias("n_bytes"),
        count_udf(sanitize_text()).alias("n_tokens"),
    )


def count_merges(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Count the BPE merges in a word, merging the lowest-ranked pair first (leftmost on ties).

    Uses lazy deletion: pairs invalidated by a merge stay in the heap and are skipped when popped.
    """
    get_rank = ranks.get
    initial_ranks = map(get_rank, pairwise(symbols))
    heap = [(rank, left) for left, rank in enumerate(initial_ranks) if rank is not None]
    heapify(heap)
    # The empty symbol is a sentinel for both ends of the list and never merges.
    symbols = [*symbols, ""]
    next_index = list(range(1, len(symbols)))
    prev_index = list(range(-1, len(symbols)))
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        predecessor = prev_index[left]
        successor = next_index[right]
        next_index[left], prev_index[successor] = successor, left
        n_merges += 1
        if (rank := get_rank((symbols[predecessor], merged))) is not None:
            heappush(heap, (rank, predecessor))
        if (rank := get_rank((merged, symbols[successor]))) is not None:
            heappush(heap, (rank, left))
    return n_merges


def _validate_byte_level_bpe(definition: str) -> None:
    model = json.loads(definition)["model"]
    has_every_byte = model["vocab"].keys() >= set(ByteLevel.alphabet())
    if (
        not has_every_byte
        or model.get("continuing_subword_prefix")
        or model.get("ignore_merges")
    ):
        raise ValueError(
            "Counting needs a byte-level tokenizer whose tokens all come from merges"
        )


class _TokenCounter:
    def __init__(self, definition: str) -> None:
        tokenizer = Tokenizer.from_str(definition)
        config = json.loads(tokenizer.to_str())
        added = sorted(
            (token["content"] for token in config["added_tokens"]), reverse=True
        )
        self._between_added_tokens = re.compile(
            "|".join(map(re.escape, added)) or "(?!)"
        ).split
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._words = tokenizer.pre_tokenizer.pre_tokenize_str
        self._word_end = config["model"]["end_of_word_suffix"] or ""
        self._ranks = {
            tuple(pair): rank for rank, pair in enumerate(config["model"]["merges"])
        }
        self._memo = SpanCache(
            tokenizer, lambda spans: pa.array(map(self._count, spans), pa.int32())
        )

    def count_all(self, texts: pa.Array) -> pa.Array:
        offsets, counts = self._memo.apply(texts)
        return pa.array(np.diff(lengths_to_offsets(counts.to_numpy())[offsets]))

    def _count(self, span: str) -> int:
        segments = self._between_added_tokens(span)
        n_tokens = len(segments) - 1
        for segment in segments:
            for word, _ in self._words(self._normalize(segment)):
                symbols = [*word[:-1], word[-1] + self._word_end]
                n_tokens += len(symbols) - count_merges(symbols, self._ranks)
        return n_tokens


@lru_cache(maxsize=1)
def _get_token_counter(definition: str) -> _TokenCounter:
    return _TokenCounter(definition)
