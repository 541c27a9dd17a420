"""Near-duplicate detection using weighted MinHash over TF-IDF shingles.

Exact duplicates are removed first. The shingles of the distinct texts are weighted
(``shingle_weights``), then sampled and split into LSH bands (``weighted_sampling``). Texts that
share a band are linked if their exact weighted Jaccard similarity meets the threshold
(``verification``). A duplicate class is a connected component of these links.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm import shingle_weights
from cohortkit.llm.support import arrays
from cohortkit.llm.support.blocks import bucket_count
from cohortkit.llm.support.corpus import (
    restore_null_id,
    select_id_and_text,
    releasing_shuffles,
    fill_null_id,
    text_digest,
)
from cohortkit.llm.support.groups import (
    connected_components,
    salted_join,
    with_group_totals,
)
from cohortkit.llm.verification import (
    ROUNDING_TOLERANCE,
    VECTOR_SCHEMA,
    find_verified_links,
)
from cohortkit.llm.weighted_sampling import band_keys, weighted_minhash
from cohortkit.sources.files import Materializer, scratch_tables, materialize_to_parquet


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH settings for near-duplicate detection.

    Attributes:
        shingle_words: Words per shingle. Words are lowercased before comparison.
        threshold: The minimum weighted Jaccard similarity required to link two texts.
        bands: Number of LSH bands. With the defaults, a pair exactly at the threshold has a
            false negative rate of 1 in 14,000.
        samples_per_band: MinHash samples per band. Higher values give fewer dissimilar candidates.
        block_load: Shingles per block when splitting large groups. Does not affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 24
    samples_per_band: int = 5
    block_load: int = 1 << 15


DEFAULT_SIMILARITY = SimilarityConfig()


def find_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (smallest id in its class) and ``is_duplicate``.

    A text shorter than a shingle is treated as one shingle, so it only matches texts with the same
    words; null, empty and blank texts form one class. Null ids sort last. Identical rows get the
    same result. Rows with the same id but different texts are treated as different documents.
    """
    keys = docs.select(fill_null_id().alias("doc_id"), text_digest().alias("digest"))
    members = salted_join(
        keys, _find_class_representatives(docs, config), "digest", "doc_id"
    )
    is_duplicate = F.struct("doc_id", "digest") != F.col("head")
    return members.select(
        restore_null_id(),
        restore_null_id("head.doc_id").alias("class_id"),
        is_duplicate.alias("is_duplicate"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep exactly one row, with all its columns, per class from ``find_duplicate_classes``."""
    representatives = (
        _find_class_representatives(docs, config)
        .filter("digest = head.digest")
        .select("head.*")
    )
    keyed_docs = docs.select(
        fill_null_id().alias("doc_id"),
        text_digest().alias("digest"),
        F.struct("*").alias("row"),
    )
    join_keys = ["doc_id", "digest"]
    return (
        keyed_docs.join(representatives, join_keys, "left_semi")
        .dropDuplicates(join_keys)
        .select("row.*")
    )


def _find_class_representatives(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Map each distinct text's ``digest`` to its class representative's id and digest (``head``)."""
    spark = docs.sparkSession
    with releasing_shuffles(spark), scratch_tables(
        spark, "near-duplicates"
    ) as materialize:
        texts = materialize(shingle_weights.distinct_texts(select_id_and_text(docs)))
        vectors = materialize(_vectors(texts, config, materialize))
        links = find_verified_links(
            vectors, config.threshold, config.block_load, materialize
        )
        components = texts.join(
            connected_components(links, materialize), "node", "left"
        ).select("doc_id", "digest", F.coalesce("parent", "node").alias("root"))
        min_key_agg = (F.min, F.struct("doc_id", "digest"))
        representatives = with_group_totals(
            components, "root", "digest", head=min_key_agg
        )
        return materialize_to_parquet(
            representatives.select("digest", "head"), "duplicate-classes"
        )


def _vectors(
    texts: DataFrame, config: SimilarityConfig, materialize: Materializer
) -> DataFrame:
    n_texts, total_bytes = texts.select(F.count("*"), F.sum("bytes")).first()
    n_buckets = bucket_count(texts.sparkSession, total_bytes or 0)
    shingle_size = config.shingle_words
    frequencies = materialize(
        shingle_weights.compute_document_frequencies(texts, shingle_size, n_buckets)
    )

    def vectorize_shard(shard: pa.Table, blocks: pa.Table) -> pa.Table:
        weighted_shingles = shingle_weights.compute_shingle_weights(
            shard["text"].combine_chunks(), blocks, n_texts, shingle_size
        )
        return _compute_lsh_bands(shard["node"].to_numpy(), weighted_shingles, config)

    shards = texts.select("shard", "node", "text").groupBy("shard")
    return shards.cogroup(frequencies.groupBy("bucket")).applyInArrow(
        vectorize_shard, VECTOR_SCHEMA
    )


def _compute_lsh_bands(
    nodes: np.ndarray,
    weighted_shingles: shingle_weights.WeightedShingles,
    config: SimilarityConfig,
) -> pa.Table:
    """Compute MinHash band keys for the texts that could have a near duplicate.

    A text's similarity to any other is bounded by the fraction of its weight in shingles shared
    with other texts, so pruning texts whose fraction is below the threshold does not reduce recall.
    """
    offsets, shingles, weights, is_shared = weighted_shingles
    total_weights = np.add.reduceat(weights, offsets[:-1], dtype=float)
    shared_weights = np.add.reduceat(weights * is_shared, offsets[:-1], dtype=float)
    is_candidate = (
        shared_weights >= (config.threshold - ROUNDING_TOLERANCE) * total_weights
    )
    n_samples = config.bands * config.samples_per_band
    keys = [
        band_keys(
            weighted_minhash(shingles[start:end], weights[start:end], n_samples),
            config.bands,
        )
        for start, end in zip(offsets[:-1][is_candidate], offsets[1:][is_candidate])
    ]
    shingle_mask = is_shared & np.repeat(is_candidate, np.diff(offsets))
    list_offsets = arrays.lengths_to_offsets(
        np.add.reduceat(shingle_mask, offsets[:-1], dtype=int)[is_candidate]
    )
    return pa.table(
        {
            "node": nodes[is_candidate],
            "weight": total_weights[is_candidate],
            "shared_weight": shared_weights[is_candidate],
            "rarity": (total_weights / np.diff(offsets))[is_candidate],
            "bands": pa.array(
                [key.view(np.int64) for key in keys], pa.list_(pa.int64())
            ),
            "shingles": arrays.list_array(
                list_offsets, shingles[shingle_mask].view(np.int64)
            ),
            "weights": arrays.list_array(list_offsets, weights[shingle_mask]),
        }
    )
