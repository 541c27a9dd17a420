"""Improved consistent weighted sampling (Ioffe, 2010): MinHash for weighted sets."""

from functools import lru_cache

import numpy as np

from cohortkit.llm.support.arrays import mix64, row_keys

# Elements per batch, sized so that the intermediate matrices fit in the CPU cache.
_SLICE_SIZE = 256


def weighted_minhash(
    elements: np.ndarray, weights: np.ndarray, count: int
) -> np.ndarray:
    """Draw ``count`` 64-bit samples from a non-empty set of hashes with positive weights.

    The probability that two sets collide on a sample equals their weighted Jaccard similarity.
    """
    columns = np.arange(count)
    min_log_rank = np.full(count, np.inf, np.float32)
    samples = np.zeros(count, np.uint64)
    for start in range(0, len(elements), _SLICE_SIZE):
        batch = slice(start, start + _SLICE_SIZE)
        uniform = _uniforms(elements[batch], count)
        step = -np.log(uniform[0] * uniform[1])
        scale = -np.log(uniform[2] * uniform[3])
        level = np.floor(
            np.log(weights[batch, None], dtype=np.float32) / step + uniform[4]
        )
        log_rank = np.log(scale) - step * (level - uniform[4] + 1)
        min_rows = log_rank.argmin(axis=0)
        candidates = row_keys(
            elements[batch][min_rows], level[min_rows, columns].astype(np.int64)
        )
        samples = np.where(
            log_rank[min_rows, columns] < min_log_rank, candidates, samples
        )
        min_log_rank = np.minimum(log_rank[min_rows, columns], min_log_rank)
    return samples


def band_keys(samples: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one LSH key per band. Two sets share a key if all samples in that band match."""
    return row_keys(np.arange(n_bands), *samples.reshape(-1, n_bands))


def _uniforms(elements: np.ndarray, count: int) -> np.ndarray:
    """Five numbers strictly between 0 and 1 per element and sample, fixed by the element's hash."""
    high = (elements >> 32).astype(np.uint32)
    low = elements.astype(np.uint32)
    high_multipliers, low_multipliers = _multipliers(count)
    bits = (high[:, None] * high_multipliers + low[:, None] * low_multipliers) >> 8 | 1
    return bits.view(np.int32).astype(np.float32) * np.float32(2**-24)


@lru_cache
def _multipliers(count: int) -> np.ndarray:
    return (mix64(np.arange(10 * count)).astype(np.uint32) | 1).reshape(2, 5, 1, count)
