"""I-Match fingerprints with randomized lexicons (Chowdhury et al., 2002; Kolcz et al., 2004).

Each text is reduced to its distinct terms with mid-range inverse document frequency (IDF): the most
common terms are uninformative, and the rarest are mostly typos. The sorted terms are hashed once
for the full lexicon and once for each of several random subsets. An edit does not change the hashes
of subsets that exclude the edited terms.

Subset sizes decrease geometrically from the full lexicon. The first hashes therefore serve as keys
for near-exact duplicates, and the fraction of matching hashes falls gradually as two texts diverge.
"""

from dataclasses import dataclass
from functools import partial
from math import log

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_hexdigest

from cohortkit.llm.support import arrays
from cohortkit.llm.support.corpus import (
    chunked_udf,
    map_chunks,
    releasing_shuffles,
    text_digest,
    sanitize_text,
)
from cohortkit.llm.support.groups import salted_join, with_text_result
from cohortkit.llm.support.words import Words, letters_and_digits
from cohortkit.sources.files import materialize_to_parquet

# Keep terms that occur in 0.01% to 20% of documents.
IDF_BAND = (log(5), log(10_000))

SUBSETS = 48
# Size of each subset relative to the previous one.
SUBSET_SHRINK = 0.88
# Texts with fewer lexicon terms fall back to all of their terms to avoid false matches.
MIN_TERMS = 5

MAX_BROADCAST_TERMS = 4_000_000

_SEPARATOR = "-"


@dataclass(frozen=True)
class Lexicon:
    """Hashed terms within the IDF band, as a DataFrame and, if small enough, a broadcast."""

    terms: DataFrame
    broadcast: Broadcast | None


def fit_lexicon(
    docs: DataFrame,
    idf_band: tuple[float, float] = IDF_BAND,
    max_broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> Lexicon:
    """Build a lexicon of terms that occur in at least two rows and have an IDF within ``idf_band``.

    Terms are lowercase words without punctuation. IDF is ``ln(rows / rows with the term)``,
    computed over all rows, including duplicates and nulls.
    """

    def count_terms(chunk: pa.RecordBatch) -> list[pa.RecordBatch]:
        vocabulary, _, indices = _distinct_terms(chunk["text"])
        counts = np.bincount(indices, minlength=len(vocabulary))
        return [pa.record_batch({"term": vocabulary, "documents": counts})]

    texts = docs.select(sanitize_text().alias("text"))
    counts = map_chunks(texts, count_terms, "term long, documents long")
    frequencies = counts.groupBy("term").agg(F.sum("documents").alias("documents"))
    idf = F.log(F.try_divide(F.lit(docs.count()), F.col("documents")))
    in_band = frequencies.filter((F.col("documents") >= 2) & idf.between(*idf_band))
    with releasing_shuffles(docs.sparkSession):
        terms = materialize_to_parquet(in_band.select("term"), "lexicon")
    if terms.count() > max_broadcast_terms:
        return Lexicon(terms, None)
    term_hashes = terms.toArrow()["term"].to_numpy()
    return Lexicon(terms, docs.sparkSession.sparkContext.broadcast(term_hashes))


def with_fingerprint(
    df: DataFrame,
    lexicon: Lexicon,
    text_col: str = "text",
    output_col: str = "fingerprint",
) -> DataFrame:
    """Add the fingerprint of a text column: ``SUBSETS`` hashes joined by dashes.

    Every row gets a fingerprint, and identical texts get the same one. A subset's entry is empty if
    it contains none of the text's terms. Texts without terms, including null and empty texts, have
    only the first hash.
    """
    if lexicon.broadcast is None:
        return with_text_result(
            df, _fingerprints_by_join(df, lexicon, text_col), text_col, output_col
        )
    terms = lexicon.broadcast
    fingerprint_udf = chunked_udf(
        lambda texts: _compute_fingerprints(texts, terms.value), "string"
    )
    return df.withColumn(output_col, fingerprint_udf(sanitize_text(text_col)))


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Return the fraction of matching hashes, ignoring subsets empty in both fingerprints."""

    def compare_hashes(left: Column, right: Column) -> Column:
        return F.when((left != "") | (right != ""), left == right)

    matches = F.zip_with(
        F.split(first, _SEPARATOR), F.split(second, _SEPARATOR), compare_hashes
    )
    return F.size(F.filter(matches, lambda is_match: is_match)) / F.size(
        F.array_compact(matches)
    )


def _fingerprints_by_join(df: DataFrame, lexicon: Lexicon, text_col: str) -> DataFrame:
    """Compute one fingerprint per ``digest`` by joining with a lexicon too large to broadcast."""

    def extract_terms(texts: pa.Array) -> pa.Array:
        vocabulary, text_indices, indices = _distinct_terms(texts)
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        return arrays.list_array(offsets, vocabulary[indices])

    texts = (
        df.select(text_digest(text_col), sanitize_text(text_col))
        .toDF("digest", "text")
        .distinct()
    )
    term_array = chunked_udf(extract_terms, "array<long>")("text")
    terms = texts.select("digest", F.explode(term_array).alias("term"))
    matched_terms = salted_join(terms, lexicon.terms, "term", "digest")
    terms_by_digest = matched_terms.groupBy("digest").agg(
        F.collect_list("term").alias("terms")
    )
    fingerprint_udf = chunked_udf(
        lambda texts, term_lists: _compute_fingerprints(
            texts, term_lists.flatten().to_numpy()
        ),
        "string",
    )
    return texts.join(terms_by_digest, "digest", "left").select(
        "digest", fingerprint_udf("text", "terms")
    )


def _distinct_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted term hashes and the sorted, distinct (text index, term index) pairs."""
    words = Words.of(texts, letters_and_digits)
    vocabulary, positions = np.unique(
        words.vocabulary_hashes.view(np.int64), return_inverse=True
    )
    text_indices, indices, _ = arrays.count_index_pairs(
        words.owners(), positions[words.indices]
    )
    return vocabulary, text_indices, indices


def _compute_fingerprints(texts: pa.Array, lexicon: np.ndarray) -> pa.Array:
    vocabulary, text_indices, indices = _distinct_terms(texts)
    in_lexicon = arrays.is_in(lexicon, vocabulary)[indices]
    has_too_few_terms = (
        np.bincount(text_indices[in_lexicon], minlength=len(texts)) < MIN_TERMS
    )
    selected = np.flatnonzero(in_lexicon | has_too_few_terms[text_indices])
    hash_subset = partial(
        _subset_hashes,
        vocabulary,
        text_indices[selected],
        indices[selected],
        len(texts),
    )
    return pa.array(
        map(_SEPARATOR.join, zip(*map(hash_subset, range(SUBSETS)))), pa.string()
    )


def _subset_hashes(
    vocabulary: np.ndarray,
    owners: np.ndarray,
    indices: np.ndarray,
    n_texts: int,
    subset: int,
) -> list[str]:
    is_member = arrays.mix64(vocabulary ^ subset) / 2**64 <= SUBSET_SHRINK**subset
    members = np.flatnonzero(is_member[indices])
    term_bytes = vocabulary[indices[members]].astype("<i8").tobytes()
    offsets = (8 * np.searchsorted(owners[members], np.arange(n_texts + 1))).tolist()
    return [
        (
            xxh3_64_hexdigest(term_bytes[start:stop], subset)
            if start < stop or subset == 0
            else ""
        )
        for start, stop in zip(offsets, offsets[1:])
    ]
