"""Quality classifier: a factorization machine over hashed words, text statistics and metadata.

Spark extracts features from a bounded sample of labelled documents, the model is trained on those
features, and every document is then scored map-side, without a shuffle.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    Training,
    build_constant_model,
    fit_factorization_machine,
)
from cohortkit.llm.support import arrays
from cohortkit.llm.support.corpus import chunked_udf, sanitize_text
from cohortkit.llm.support.words import Words

MAX_TRAINING_ROWS = 20_000
THRESHOLD = 0.7

# Number of hashed word features. This also bounds the size of a document's feature vector.
WORD_FEATURES = 1 << 12
# Numeric features are scaled to units of this many standard deviations and clipped at two units.
# Larger inputs would let their interaction terms dominate on out-of-distribution texts.
STDDEVS_PER_UNIT = 3
MAX_SCALED_VALUE = 2
BATCH_ROWS = 256

# The fraction of a text in each of these character classes is a feature.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.punctuation,
    ".,",
    "\n",
)
_N_STATISTICS = 8 + len(_CHARACTER_CLASSES)
_FEATURES_SCHEMA = (
    "struct<words: array<short>, weights: array<float>, figures: array<double>>"
)


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier with the means and standard deviations that scale its numeric inputs."""

    machine: FactorizationMachine
    metadata: Sequence[str]
    means: np.ndarray
    deviations: np.ndarray

    def score(self) -> Column:
        """Return the probability of label 1, using only a row's ``text`` and metadata columns.

        Every row is scored. Null text is treated as empty, and null metadata is mean-imputed.
        """

        def score_chunk(texts: pa.Array, *metadata: pa.Array) -> pa.Array:
            return pa.array(
                self.machine.probabilities(
                    self.features(_extract_features(texts, *metadata))
                )
            )

        return chunked_udf(score_chunk, "double")(*_input_columns(self.metadata))

    def features(self, raw_features: pa.StructArray) -> SparseRows:
        """Build the model inputs: word features followed by standardized numeric features."""
        offsets, word_indices = arrays.list_parts(raw_features.field("words"))
        z_scores = (
            _get_numeric_features(raw_features, len(self.means)) - self.means
        ) / self.deviations
        scaled = np.nan_to_num(z_scores / STDDEVS_PER_UNIT).clip(
            -MAX_SCALED_VALUE, MAX_SCALED_VALUE
        )
        rows, cols = np.indices(scaled.shape).reshape(2, -1)
        return SparseRows(
            np.concatenate(
                [np.repeat(np.arange(len(raw_features)), np.diff(offsets)), rows]
            ),
            np.concatenate([word_indices, WORD_FEATURES + cols]),
            np.concatenate(
                [arrays.list_parts(raw_features.field("weights"))[1], scaled.ravel()]
            ),
            len(raw_features),
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    metadata: Sequence[str] = (),
    max_rows: int = MAX_TRAINING_ROWS,
    training: Training = Training(),
) -> QualityModel:
    """Train on a binary column of ``labels``, sampling up to ``max_rows`` documents by id hash.

    ``metadata`` names numeric columns of ``docs``. Null, unmatched and conflicting labels are
    ignored, and ids are deduplicated. If no label is 0 there is nothing to reject and every score
    is 1; if all are 0, every score is 0.
    """
    raw_features, targets = _collect_training_sample(
        docs, labels, label, metadata, max_rows
    )
    n_numeric = _N_STATISTICS + len(metadata)
    observed = np.ma.masked_invalid(_get_numeric_features(raw_features, n_numeric))
    stddevs = observed.std(axis=0).filled(0) if len(targets) else np.zeros(n_numeric)
    means = observed.mean(axis=0).filled(0) if len(targets) else np.zeros(n_numeric)
    model = QualityModel(
        build_constant_model(targets.all(), WORD_FEATURES + n_numeric),
        tuple(metadata),
        means,
        # Zero-variance features carry no signal, so an infinite divisor scales them to zero.
        np.where(stddevs > 1e-12, stddevs, np.inf),
    )
    if targets.all() or not targets.any():
        return model

    def build_batch(indices: np.ndarray) -> tuple[SparseRows, np.ndarray]:
        return model.features(raw_features.take(indices)), targets[indices]

    batch_indices = np.array_split(
        np.arange(len(targets)), ceil(len(targets) / BATCH_ROWS)
    )
    batches = [partial(build_batch, indices) for indices in batch_indices]
    return replace(
        model,
        machine=fit_factorization_machine(batches, WORD_FEATURES + n_numeric, training),
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score at or above the threshold, preserving all columns."""
    return docs.filter(model.score() >= threshold)


def _input_columns(metadata: Sequence[str]) -> list[Column]:
    return [sanitize_text(), *(F.col(name).cast("double") for name in metadata)]


def _get_numeric_features(raw_features: pa.StructArray, n_numeric: int) -> np.ndarray:
    return arrays.list_parts(raw_features.field("figures"))[1].reshape(-1, n_numeric)


def _collect_training_sample(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    metadata: Sequence[str],
    max_rows: int,
) -> tuple[pa.StructArray, np.ndarray]:
    is_positive = F.col(label).cast("boolean")
    sampled_labels = (
        labels.groupBy("doc_id")
        .agg(F.min(is_positive).alias("target"), F.max(is_positive).alias("best"))
        .filter("doc_id IS NOT NULL AND target = best")
        .select("doc_id", "target", F.xxhash64("doc_id").alias("lot"))
        .orderBy("lot")
        .limit(max_rows)
    )
    input_cols = [
        column.alias(f"input_{i}") for i, column in enumerate(_input_columns(metadata))
    ]
    input_df = docs.select("doc_id", *input_cols)
    features_col = chunked_udf(_extract_features, _FEATURES_SCHEMA)(
        *input_df.columns[1:]
    ).alias("description")
    features_df = input_df.join(F.broadcast(sampled_labels), "doc_id").select(
        "lot", "target", features_col
    )
    deduplicated_df = features_df.groupBy("lot", "target").agg(
        F.min("description").alias("description")
    )
    sample = deduplicated_df.toArrow().sort_by("lot")
    return sample["description"].combine_chunks(), sample["target"].to_numpy()


def _extract_features(texts: pa.Array, *metadata: pa.Array) -> pa.StructArray:
    """Extract L2-normalized hashed word features and numeric features for each text."""
    words = Words.of(texts, pc.utf8_lower)
    hash_buckets = (words.vocabulary_hashes % WORD_FEATURES).astype(np.int64)
    doc_indices, feature_indices, counts = arrays.count_index_pairs(
        words.owners(), hash_buckets[words.indices]
    )
    offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1))
    weights = np.sqrt(counts / words.lengths[doc_indices]).astype(np.float32)
    # Sizes and counts span many orders of magnitude; arcsinh is log-like but accepts any sign.
    metadata_features = [
        np.arcsinh(column.to_numpy(zero_copy_only=False)) for column in metadata
    ]
    numeric = np.column_stack(
        [*_compute_text_statistics(texts, words), *metadata_features]
    )
    fields = {
        "words": arrays.list_array(offsets, feature_indices.astype(np.int16)),
        "weights": arrays.list_array(offsets, weights),
        "figures": arrays.list_array(
            np.arange(len(texts) + 1) * numeric.shape[1], numeric.ravel()
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _compute_text_statistics(texts: pa.Array, words: Words) -> list[np.ndarray]:
    """Compute length and repetition statistics, plus word-type and character-class ratios."""
    offsets, data = arrays.byte_parts(texts)
    n_bytes = np.maximum(np.diff(offsets), 1)
    n_words = np.maximum(words.lengths, 1)

    def compute_word_ratio(vocab_mask: pa.Array) -> np.ndarray:
        matches = np.flatnonzero(
            vocab_mask.to_numpy(zero_copy_only=False)[words.indices]
        )
        return np.diff(np.searchsorted(matches, words.offsets)) / n_words

    doc_indices, _, counts = arrays.count_index_pairs(words.owners(), words.indices)
    max_repeats = np.zeros(len(texts), int)
    np.maximum.at(max_repeats, doc_indices, counts - 1)
    bigram_doc_indices, starts = words.windows(2)
    bigrams = words.indices[starts], words.indices[starts + 1]
    bigram_doc_indices, _, _, bigram_counts = arrays.count_by_key(
        bigram_doc_indices, *bigrams
    )
    histograms = np.array(
        [np.bincount(x, minlength=256) for x in np.split(data, offsets[1:-1])]
    )
    return [
        np.log(n_words),
        np.log(n_bytes / n_words),
        np.bincount(doc_indices, counts - 1, len(texts)) / n_words,
        np.bincount(bigram_doc_indices, bigram_counts - 1, len(texts)) / n_words,
        max_repeats / n_words,
        compute_word_ratio(pc.utf8_is_alpha(words.vocabulary)),
        compute_word_ratio(
            pc.invert(pc.match_substring_regex(words.vocabulary, r"[\pL\pN]"))
        ),
        compute_word_ratio(pc.less_equal(pc.utf8_length(words.vocabulary), 3)),
        *(
            histograms[:, list(chars.encode())].sum(axis=1) / n_bytes
            for chars in _CHARACTER_CLASSES
        ),
    ]
