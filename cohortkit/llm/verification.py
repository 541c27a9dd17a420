"""Verify LSH candidates by exact weighted Jaccard similarity, without enumerating bucket pairs.

Each bucket's pivot is its lowest-rarity text. Buckets with the same pivot form a candidate group
(the ``circle`` column), so a text is shuffled once per group rather than once per band. A group is
split into blocks of bounded size, with the pivot replicated to each. Within a block, texts that
share a band are compared unless they are already connected, and only a spanning set of links is
emitted. This resolves a cluster of near-duplicates of any size in linear time.

In a multi-block group, texts not connected to the pivot (``is_outsider``) may still match a text in
another block. A second pass uses only these texts as probes (``is_visitor``), comparing them in
batches (``party``) against the whole group in larger blocks, so no link between two texts that
share a band is missed. The cost of this pass is proportional to probes times group members.
"""

from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.support import arrays
from cohortkit.llm.support.corpus import partition_count
from cohortkit.llm.support.groups import with_group_totals
from cohortkit.sources.files import Materializer

# ``shingles`` lists only those shared with another text; ``weight`` is the total over all shingles.
VECTOR_SCHEMA = (
    "node long, weight double, shared_weight double, rarity double, "
    "bands array<long>, shingles array<long>, weights array<float>"
)

# Prevents rounding error from rejecting a similarity exactly at the threshold.
ROUNDING_TOLERANCE = 1e-6

_VECTOR_COLUMNS = ["node", "weight", "bands", "shingles", "weights"]
# Fixed per-text overhead added to its shingle count; bounds the number of short texts per block.
_LOAD_PER_TEXT = 256
# Maximum size of second-pass probe batches and blocks, as a multiple of the first-pass block size.
_MAX_PROBE_FACTOR = 32
# A shingle is rare in a block if it occurs in at most this fraction of the block's texts.
_RARE_FRACTION = 1 / 16


def find_verified_links(
    vectors: DataFrame, threshold: float, block_load: int, materialize: Materializer
) -> DataFrame:
    """Return ``node`` to ``parent`` links that connect all similar texts sharing an LSH band."""
    # Jaccard >= t if and only if the overlap is at least this fraction of the combined weight.
    min_ratio = threshold / (1 + threshold) - ROUNDING_TOLERANCE
    members = _build_candidate_groups(vectors, min_ratio, block_load).join(
        vectors.select(_VECTOR_COLUMNS), "node"
    )
    block_ids = F.when(F.expr("node = circle"), _all_blocks("blocks")).otherwise(
        _assigned_block("blocks")
    )
    labelled = materialize(
        members.withColumn("block", F.explode(block_ids))
        .groupBy("circle", "block")
        .applyInArrow(
            lambda block: _link_block(block, min_ratio),
            "circle long, blocks long, load long, node long, parent long, is_outsider boolean",
        )
    )
    links = labelled.select("node", "parent")
    split_groups = labelled.filter("blocks > 1")
    probe_load = F.sum(F.when(F.col("is_outsider"), F.col("load"))).cast("double")
    group_costs = split_groups.groupBy("circle").agg(
        (probe_load * F.sum("load")).alias("work")
    )
    (total_cost,) = group_costs.select(F.sum("work")).first()
    if not total_cost:
        return links
    # Larger blocks reduce replication, but each task should still get a few (batch, block) pairs.
    balanced_load = sqrt(total_cost / (2 * partition_count(vectors.sparkSession)))
    probe_block_load = int(
        np.clip(balanced_load, block_load, _MAX_PROBE_FACTOR * block_load)
    )
    return links.union(
        _links_across_blocks(split_groups, vectors, min_ratio, probe_block_load)
    )


def _assigned_block(count_col: str) -> Column:
    return F.array(F.pmod(F.xxhash64("node"), F.col(count_col)))


def _all_blocks(count_col: str) -> Column:
    return F.expr(f"sequence(0L, {count_col} - 1)")


def _build_candidate_groups(
    vectors: DataFrame, min_ratio: float, block_load: int
) -> DataFrame:
    """Return each group's members, pruning any that cannot match even its lowest-weight member."""
    load = (F.size("shingles") + _LOAD_PER_TEXT).cast("long").alias("load")
    band_entries = vectors.select(
        "node",
        "weight",
        "shared_weight",
        "rarity",
        load,
        F.explode("bands").alias("band"),
    )
    buckets = with_group_totals(
        band_entries,
        "band",
        "node",
        pivot=(F.min, F.struct("rarity", "node")),
        size=(F.sum, F.lit(1)),
    )
    members = (
        buckets.filter("size > 1")
        .select(
            F.col("pivot.node").alias("circle"),
            "node",
            "weight",
            "shared_weight",
            "load",
        )
        .distinct()
    )
    groups = with_group_totals(
        members,
        "circle",
        "node",
        lightest=(F.min, "weight"),
        circle_load=(F.sum, "load"),
    )
    is_candidate = F.col("shared_weight") >= min_ratio * (
        F.col("weight") + F.col("lightest")
    )
    n_blocks = F.ceil(F.col("circle_load") / block_load).alias("blocks")
    return groups.filter(is_candidate).select("circle", n_blocks, "load", "node")


def _links_across_blocks(
    labelled: DataFrame, vectors: DataFrame, min_ratio: float, probe_block_load: int
) -> DataFrame:
    components = labelled.withColumn(
        "parent", F.expr("if(is_outsider, parent, circle)")
    ).distinct()
    loads = {
        "whole": (F.sum, "load"),
        "visiting": (F.sum, F.expr("if(is_outsider, load, 0)")),
    }
    members = (
        with_group_totals(components, "circle", "node", **loads)
        .filter("visiting > 0")
        .withColumn("blocks", F.ceil(F.col("whole") / probe_block_load))
        .withColumn("parties", F.ceil(F.col("visiting") / probe_block_load))
        .join(vectors.select(_VECTOR_COLUMNS), "node")
    )
    probe_flags = F.expr("array_distinct(array(false, is_outsider))")
    batch_ids = F.when(F.col("is_visitor"), _assigned_block("parties")).otherwise(
        _all_blocks("parties")
    )
    block_ids = F.when(F.col("is_visitor"), _all_blocks("blocks")).otherwise(
        _assigned_block("blocks")
    )
    return (
        members.withColumn("is_visitor", F.explode(probe_flags))
        .withColumn("party", F.explode(batch_ids))
        .withColumn("block", F.explode(block_ids))
        .groupBy("circle", "party", "block")
        .applyInArrow(
            lambda block: _link_probes(block, min_ratio), "node long, parent long"
        )
    )


def _link_block(block: pa.Table, min_ratio: float) -> pa.Table:
    nodes = block["node"].to_numpy()
    is_pivot = nodes == block["circle"].to_numpy()
    labels = _merge_labels(block, nodes, np.argsort(~is_pivot), min_ratio)
    return (
        block.select(["circle", "blocks", "load", "node"])
        .append_column("parent", pa.array(labels))
        .append_column("is_outsider", pa.array(~np.isin(labels, labels[is_pivot])))
    )


def _link_probes(block: pa.Table, min_ratio: float) -> pa.Table:
    labels = block["parent"].to_numpy()
    merged = _merge_labels(
        block, labels, np.flatnonzero(block["is_visitor"].to_numpy()), min_ratio
    )
    return pa.table(
        {"node": labels[labels != merged], "parent": merged[labels != merged]}
    )


class _OverlapCalculator:
    """Computes the weighted overlap between texts in a block, exactly or as a cheap upper bound."""

    def __init__(self, texts: pa.Table) -> None:
        self._offsets, self._weights = arrays.list_parts(
            texts["weights"].combine_chunks()
        )
        self._sizes = np.diff(self._offsets)
        self._owners = np.repeat(np.arange(len(texts)), self._sizes)
        encoded = texts["shingles"].combine_chunks().flatten().dictionary_encode()
        self._slots = encoded.indices.to_numpy()
        self._probe_weights = np.zeros(len(encoded.dictionary))

        doc_freqs = np.bincount(self._slots)
        self._rare_counts = np.where(
            doc_freqs <= _RARE_FRACTION * len(texts), doc_freqs, 0
        )
        self._rare_starts = arrays.lengths_to_offsets(self._rare_counts)
        is_rare = self._rare_counts[self._slots] > 0
        self._rare_entries = np.flatnonzero(is_rare)[np.argsort(self._slots[is_rare])]
        self._usual_weights = np.bincount(self._owners, self._weights * ~is_rare)

    def at_most(self, probe: int) -> np.ndarray:
        """Return an upper bound on each text's overlap with ``probe``, exact over rare shingles."""
        shingle_ids = self._slots[self._entries_of(probe)]
        counts = self._rare_counts[shingle_ids]
        entries = self._rare_entries[
            arrays.concat_ranges(self._rare_starts[shingle_ids], counts)
        ]
        probe_weights = np.repeat(self._weights[self._entries_of(probe)], counts)
        min_weights = np.minimum(probe_weights, self._weights[entries])
        rare_overlap = np.bincount(self._owners[entries], min_weights, len(self._sizes))
        return rare_overlap + np.minimum(
            self._usual_weights, self._usual_weights[probe]
        )

    def exactly(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return each candidate's overlap with ``probe``: the sum of per-shingle minimum weights."""
        probe_entries = self._entries_of(probe)
        entries = arrays.concat_ranges(
            self._offsets[candidates], self._sizes[candidates]
        )
        self._probe_weights[self._slots[probe_entries]] = self._weights[probe_entries]
        min_weights = np.minimum(
            self._probe_weights[self._slots[entries]], self._weights[entries]
        )
        self._probe_weights[self._slots[probe_entries]] = 0
        return np.add.reduceat(
            min_weights, arrays.lengths_to_offsets(self._sizes[candidates])[:-1]
        )

    def _entries_of(self, text_index: int) -> slice:
        return slice(self._offsets[text_index], self._offsets[text_index + 1])


def _merge_labels(
    texts: pa.Table, labels: np.ndarray, probes: np.ndarray, min_ratio: float
) -> np.ndarray:
    """Compare each probe with its remaining candidates and merge the labels of matching texts."""
    labels = labels.copy()
    weights = texts["weight"].to_numpy()
    overlaps = _OverlapCalculator(texts)
    bands = arrays.list_parts(texts["bands"].combine_chunks())[1].reshape(
        len(texts), -1
    )
    is_unprobed = np.ones(len(texts), bool)
    for probe in probes:
        is_unprobed[probe] = False
        is_candidate = is_unprobed & (labels != labels[probe])
        if not is_candidate.any():
            continue
        min_overlap = min_ratio * (weights + weights[probe])
        candidates = np.flatnonzero(
            is_candidate & (overlaps.at_most(probe) >= min_overlap)
        )
        candidates = candidates[(bands[candidates] == bands[probe]).any(axis=1)]
        if len(candidates):
            matches = candidates[
                overlaps.exactly(probe, candidates) >= min_overlap[candidates]
            ]
            matched_labels = labels[np.append(matches, probe)]
            labels[np.isin(labels, matched_labels)] = matched_labels.min()
    return labels
