"""Wavelet matrix (Claude and Navarro, 2012) for storing one shard of token ids.

Plane 0 holds the most significant bit of every id. The ids are then stably sorted by that bit,
plane 1 holds their next bit, and so on. This uses no more bits than the ids themselves. Rank and
select queries on the planes map a position to its id, and an id to all its positions.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

_WORD = np.dtype("<u8")


def _low_bits(words: np.ndarray, n_bits: np.ndarray) -> np.ndarray:
    return words & ((np.uint64(1) << n_bits.astype(np.uint64)) - np.uint64(1))


@dataclass(frozen=True)
class BitPlane:
    """A bit vector whose rank index is built lazily and never persisted."""

    words: np.ndarray
    length: int

    @cached_property
    def _ones_before(self) -> np.ndarray:
        popcounts = np.bitwise_count(self.words)
        return np.cumsum(popcounts, dtype=np.int64) - popcounts

    @cached_property
    def zeros(self) -> int:
        """The number of zeros, which is also the offset where the ones start on the next plane."""
        return self.length - int(np.bitwise_count(self.words).sum())

    def bits(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1
        ).astype(int)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of ones before each position."""
        word_idx = positions >> 6
        return self._ones_before[word_idx] + np.bitwise_count(
            _low_bits(self.words[word_idx], positions & 63)
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based rank k."""
        word_ranks = (
            self._ones_before
            if bit
            else 64 * np.arange(len(self.words)) - self._ones_before
        )
        word_idx = np.searchsorted(word_ranks, ranks, side="right") - 1
        matches = self.words[word_idx] if bit else ~self.words[word_idx]
        rank_in_word = ranks - word_ranks[word_idx]
        offset = np.zeros(len(ranks), int)
        for step in (32, 16, 8, 4, 2, 1):
            offset += step * (
                np.bitwise_count(_low_bits(matches, offset + step)) <= rank_in_word
            )
        return 64 * word_idx + offset

    def descend(self, bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map positions on this plane to the next plane, following the given bits."""
        ones = self.rank(positions)
        return np.where(bits, self.zeros + ones, positions - ones)


@dataclass(frozen=True)
class WaveletMatrix:
    """A sequence of ids. Access, counting and locating an occurrence take one step per plane."""

    planes: list[BitPlane]

    @staticmethod
    def of(ids: np.ndarray) -> "WaveletMatrix":
        """Build a matrix with one plane per bit of the largest id."""
        max_id = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id))
        planes = []
        for shift in reversed(range(max_id.bit_length())):
            bits = ids & (1 << shift) != 0
            words = np.zeros(len(ids) // 64 + 1, _WORD)
            words.view(np.uint8)[: (len(ids) + 7) // 8] = np.packbits(
                bits, bitorder="little"
            )
            planes.append(BitPlane(words, len(ids)))
            if shift:
                ids = np.concatenate([ids.compress(~bits), ids.compress(bits)])
        return WaveletMatrix(planes)

    @staticmethod
    def from_bytes(data: bytes | memoryview, length: int) -> "WaveletMatrix":
        """Deserialize a matrix of ``length`` ids from the output of ``to_bytes``."""
        rows = np.frombuffer(data, _WORD).reshape(-1, length // 64 + 1)
        return WaveletMatrix([BitPlane(words, length) for words in rows])

    def to_bytes(self) -> bytes:
        """Serialize the planes as little-endian 64-bit words, most significant plane first."""
        return b"".join(plane.words.tobytes() for plane in self.planes)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the id at each position."""
        ids = np.zeros(len(positions), int)
        for plane in self.planes:
            bits = plane.bits(positions)
            ids = ids << 1 | bits
            positions = plane.descend(bits, positions)
        return ids

    def count(self, ids: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Count the occurrences of each id in ``[start, stop)``."""
        return self._bottom(ids, stop) - self._bottom(ids, start)

    def occurrences(self, token: int) -> np.ndarray:
        """Return all positions of ``token`` in ascending order."""
        ids = np.array([token])
        positions = np.arange(
            self._bottom(ids, 0)[0], self._bottom(ids, self.planes[0].length)[0]
        )
        for shift, plane in enumerate(reversed(self.planes)):
            bit = token >> shift & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def all_ids(self) -> np.ndarray:
        """Decode the full sequence by inverting the stable sorts, starting from the last plane."""
        ids = np.zeros(
            self.planes[0].length, np.min_scalar_type(2 ** len(self.planes) - 1)
        )
        for shift, plane in enumerate(reversed(self.planes)):
            bits = np.unpackbits(
                plane.words.view(np.uint8), count=plane.length, bitorder="little"
            )
            if shift:
                unsorted = np.empty_like(ids)
                unsorted[np.flatnonzero(bits == 0)] = ids[: plane.zeros]
                unsorted[np.flatnonzero(bits == 1)] = ids[plane.zeros :] | (1 << shift)
                ids = unsorted
            else:
                ids |= bits
        return ids

    def _bottom(self, ids: np.ndarray, position: int) -> np.ndarray:
        """Map ``position`` through all planes to its leaf-level position for each id."""
        positions = np.where(ids >> len(self.planes) == 0, position, 0)
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            positions = plane.descend(ids >> shift & 1, positions)
        return positions
