"""Word splitting and n-gram hashing for a chunk of texts."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from cohortkit.llm.support.arrays import mix64, concat_ranges

# Word delimiters: space and the control characters from tab to carriage return.
IS_SPACE = np.isin(np.arange(256), list(b"\t\n\v\f\r "))

# Two independent odd bases for polynomial hashes modulo 2**64.
BASE = 0x9FB21C651E98DF25
OTHER_BASE = 0xD6E8FEB86659FD93


def letters_and_digits(words: pa.Array) -> pa.Array:
    """Lowercase words and strip everything except letters, combining marks and numbers."""
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+", "")


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Each distinct word is stored, normalized and hashed once per chunk.

    Attributes:
        vocabulary: The distinct words.
        indices: The vocabulary index of every word of every text, in order.
        offsets: The start offset of each text in ``indices``, followed by the final end offset.
    """

    vocabulary: pa.Array
    indices: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(
        texts: pa.Array, normalize: Callable[[pa.Array], pa.Array] | None = None
    ) -> "Words":
        """Split non-null texts into words, dropping any that are empty after ``normalize``."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        indices = encoded.indices.to_numpy()
        offsets = tokens.offsets.to_numpy().astype(np.int64)
        if normalize:
            encoded = normalize(encoded.dictionary).dictionary_encode()
            indices = encoded.indices.to_numpy()[indices]
        empty_positions = np.flatnonzero(
            indices == pc.index(encoded.dictionary, "").as_py()
        )
        offsets -= np.searchsorted(empty_positions, offsets)
        return Words(encoded.dictionary, np.delete(indices, empty_positions), offsets)

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def vocabulary_hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word."""
        words = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def windows(self, width: int, at_least: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start offset of each ``width``-word window within a text."""
        counts = np.maximum(self.lengths - width + 1, at_least)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            self.offsets[:-1], counts
        )

    def run_hashes(
        self, starts: np.ndarray, ends: np.ndarray, base: int = BASE
    ) -> np.ndarray:
        """Return the Rabin-Karp hash of each word range: ``sum(word_hash[i] * base**i)``.

        Each hash is the difference of two prefix sums, rescaled to the start of the range, so its
        cost does not depend on the range's length.
        """
        count = len(self.indices)
        prefix = np.zeros(count + 1, np.uint64)
        np.cumsum(
            self.vocabulary_hashes[self.indices] * _powers(base, count), out=prefix[1:]
        )
        return (prefix[ends] - prefix[starts]) * _powers(
            pow(base, -1, 2**64), count + 1
        )[starts]

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of each ``width``-word shingle.

        A text with fewer than ``width`` words produces a single shingle.
        """
        text_indices, starts = self.windows(width, at_least=1)
        ends = np.minimum(starts + width, self.offsets[1:][text_indices])
        return text_indices, mix64(self.run_hashes(starts, ends))


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, out=factors)
