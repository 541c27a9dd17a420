"""Skew handling for joins in which a few hot keys account for a large fraction of the rows.

Adaptive query execution splits a skewed join only if both inputs come directly from a shuffle and
no downstream operator reuses the partitioning. Here the lookup side is nearly always an aggregate
on the join key, so hot keys are salted explicitly.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from math import ceil, log2
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hot keys, grouped by the number of salt buckets each key is split into.
HotKeys = Mapping[int, Sequence[str | None]]
NO_HOT_KEYS: HotKeys = MappingProxyType({})

# Buckets are sized at several per shuffle partition. A key that exceeds one bucket is salted.
SALT_BUCKETS_PER_PARTITION = 4
MIN_SLICES, MAX_SLICES = 10_000, 1 << 19
MIN_SALT_BUCKET_ROWS = 5_000
SAMPLE_FRACTION = 0.005

# Maximum number of keys to inline in an IN filter.
MAX_LISTED_KEYS = 1_000

# Size limit for explicit broadcasts, and the approximate hash table overhead per key.
MAX_BROADCAST_BYTES = 64 << 20
ENTRY_BYTES = 48

SALT = "_slice"


def find_hot_keys(
    rows: DataFrame,
    key: str,
    min_slice_rows: int = MIN_SALT_BUCKET_ROWS,
    sample_share: float = SAMPLE_FRACTION,
) -> HotKeys:
    """Estimate from a sample which keys have more rows than fit in one salt bucket.

    There are always fewer hot keys than buckets, so the result is bounded regardless of table
    size. The estimate only affects how work is distributed, never the join result. A DataFrame
    with a single partition is not sampled.
    """
    if rows.rdd.getNumPartitions() <= 1:
        return NO_HOT_KEYS
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = min(
        max(SALT_BUCKETS_PER_PARTITION * num_partitions, MIN_SLICES), MAX_SLICES
    )
    counts = (
        rows.select(key)
        .sample(sample_share, seed=0)
        .rollup(key)
        .agg(F.count("*").alias("_rows"), F.grouping(key).alias("_is_total"))
        .filter(F.col("_rows") > min_slice_rows * sample_share)
        .orderBy(F.desc("_is_total"), F.desc("_rows"))
        .take(num_buckets + 1)
    )
    if not counts:
        return NO_HOT_KEYS
    total, *key_counts = counts
    rows_per_bucket = max(min_slice_rows * sample_share, total["_rows"] / num_buckets)
    hot_keys = defaultdict(list)
    for value, count, _ in key_counts:
        if count > rows_per_bucket:
            hot_keys[2 ** ceil(log2(count / rows_per_bucket))].append(value)
    return dict(hot_keys)


def has_hot_rows(rows: DataFrame) -> bool:
    """Estimate whether any row has more duplicates than fit in one salt bucket."""
    return bool(find_hot_keys(rows.selectExpr("xxhash64(*) AS content"), "content"))


def fits_broadcast(key: Column) -> Column:
    """Return an aggregate expression that checks whether the keys fit the broadcast size limit."""
    size_bytes = F.sum(F.octet_length(key.cast("string")) + ENTRY_BYTES)
    return F.coalesce(size_bytes, F.lit(0)) <= MAX_BROADCAST_BYTES


def keys_fit_broadcast(rows: DataFrame, key: str) -> bool:
    """Evaluate ``fits_broadcast`` on a DataFrame's key column."""
    return rows.select(fits_broadcast(F.col(key))).first()[0]


def salt_bucket_count(key: str, hot: HotKeys) -> Column:
    """Return each key's salt bucket count. Null keys never match, so they can use any bucket."""
    num_buckets = F.when(F.isnull(key), MAX_SLICES)
    for count, values in hot.items():
        num_buckets = num_buckets.when(F.col(key).isin(*values), count)
    return num_buckets.otherwise(1)


def _salt_hash(key: str, number: Column) -> Column:
    # A hash is never null, so Spark does not infer a null filter that would duplicate the whole
    # expression below the join. Sorts also compare integers instead of IDs with a common prefix.
    return F.hash(key, number)


def add_salt(rows: DataFrame, key: str, hot: HotKeys) -> DataFrame:
    """Add a ``SALT`` column that assigns each row to one of its key's salt buckets.

    The salt is derived from the row's content, so it is deterministic across task retries.
    Duplicate rows therefore share a bucket and should be removed beforehand.
    """
    bucket_id = F.pmod(F.expr("hash(*)"), salt_bucket_count(key, hot))
    return rows.withColumn(SALT, _salt_hash(key, bucket_id))


def salt_and_deduplicate(
    rows: DataFrame, key: str, hot: HotKeys, deduplicate_first: bool
) -> DataFrame:
    """Deduplicate and partition by ``SALT`` and key, so a later join needs no further shuffle.

    Duplicates share a salt bucket, so one shuffle covers both steps. If ``has_hot_rows`` is true,
    set ``deduplicate_first`` to deduplicate before repartitioning, at the cost of a second shuffle.
    """
    if deduplicate_first:
        return add_salt(rows.distinct(), key, hot).repartition(SALT, key)
    return add_salt(rows, key, hot).repartition(SALT, key).distinct()


def replicate_for_salts(lookup_df: DataFrame, key: str, hot: HotKeys) -> DataFrame:
    """Replicate each lookup row for every ``SALT`` value of its key. Only hot keys have several."""
    bucket_ids = F.sequence(F.lit(0), salt_bucket_count(key, hot) - 1)
    replicated_df = lookup_df.filter(F.isnotnull(key)).withColumn(
        SALT, F.explode(bucket_ids)
    )
    return replicated_df.withColumn(SALT, _salt_hash(key, F.col(SALT)))


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, hot: HotKeys, how: str = "inner"
) -> DataFrame:
    """Join skewed, deduplicated rows to a lookup table with few rows per key, salting hot keys.

    Spark still broadcasts the lookup if it is small enough. Already salted rows keep their salt.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A salted {how} join would repeat unmatched lookup rows")
    if SALT in rows.columns:
        return rows.join(replicate_for_salts(lookup_df, key, hot), [SALT, key], how)
    if not hot:
        return rows.join(lookup_df, key, how)
    salted_df = add_salt(rows, key, hot)
    return salted_df.join(
        replicate_for_salts(lookup_df, key, hot), [SALT, key], how
    ).drop(SALT)


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    can_broadcast: bool,
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if the lookup passed ``fits_broadcast``, otherwise a salted join."""
    if can_broadcast:
        return rows.join(F.broadcast(lookup_df), key, how)
    return salted_join(rows, lookup_df, key, find_hot_keys(rows, key), how)


def split_by_keys(
    rows: DataFrame, keys_df: DataFrame, key: str, hot: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Split rows with non-null keys into (matched, unmatched) against the distinct ``keys_df``.

    A small key set becomes a filter pushed down to the scan, so each output can skip the other's
    rows.
    """
    rows = rows.filter(F.isnotnull(key))
    key_values = [row[key] for row in keys_df.take(MAX_LISTED_KEYS + 1)]
    if len(key_values) <= MAX_LISTED_KEYS:
        is_match = F.col(key).isin(key_values)
        return rows.filter(is_match), rows.filter(~is_match)
    split_dfs = (
        salted_join(rows, keys_df, key, hot, how) for how in ("left_semi", "left_anti")
    )
    return tuple(split_df.select(*rows.columns) for split_df in split_dfs)
