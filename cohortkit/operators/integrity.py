"""Key integrity checks: uniqueness, orphaned foreign keys, identity collisions and key overlap."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.names import quote_identifiers
from cohortkit.operators import skew
from cohortkit.operators.skew import NO_HOT_KEYS, HotKeys
from cohortkit.operators.tabulation import count_rule_matches

# Maximum number of eight-byte row hashes to broadcast.
MAX_BROADCAST_HASHES = 2_000_000


def _distinct_parent_keys(parent_df: DataFrame, key_col: str) -> DataFrame:
    return parent_df.select(key_col).distinct().withColumn("_known", F.lit(True))


def _is_orphan(key_col: str) -> Column:
    return F.isnotnull(key_col) & F.isnull("_known")


def flag_orphans(
    child_df: DataFrame,
    parent_df: DataFrame,
    key_col: str,
    flag_col: str,
    hot_keys: HotKeys = NO_HOT_KEYS,
    broadcast: bool = False,
) -> DataFrame:
    """Flag rows whose non-null key is missing from the parent. No rows are added or dropped.

    Set ``broadcast`` only after checking the parent's size. Otherwise a sort-merge join is forced,
    because Spark estimates size from compressed files and could broadcast millions of keys.
    """
    parent_keys_df = _distinct_parent_keys(parent_df, key_col).hint(
        "broadcast" if broadcast else "merge"
    )
    joined_df = skew.salted_join(child_df, parent_keys_df, key_col, hot_keys, "left")
    return joined_df.select(
        *quote_identifiers(child_df.columns), _is_orphan(key_col).alias(flag_col)
    )


def find_new_rows(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    row_count: int,
    max_hashes: int = MAX_BROADCAST_HASHES,
) -> DataFrame:
    """Return the distinct incoming rows that are not in ``existing_df``, with the columns of both.

    If ``row_count`` is at most ``max_hashes``, the incoming row hashes are broadcast to prefilter
    ``existing_df`` during the scan, so that a small batch does not shuffle a large table. The final
    comparison is null-safe and always uses whole rows.
    """
    incoming_df = incoming_df.unionByName(
        existing_df.limit(0), allowMissingColumns=True
    )
    existing_df = incoming_df.limit(0).unionByName(
        existing_df, allowMissingColumns=True
    )
    if row_count <= max_hashes:
        row_hash = F.xxhash64(*quote_identifiers(incoming_df.columns))
        incoming_hashes_df = F.broadcast(incoming_df.select(row_hash.alias("_wanted")))
        existing_df = existing_df.join(
            incoming_hashes_df, row_hash == F.col("_wanted"), "left_semi"
        )
    return incoming_df.subtract(existing_df.distinct())


def count_duplicate_keys(df: DataFrame, key_col: str) -> DataFrame:
    """Return a one-row summary that distinguishes exact duplicates from key conflicts.

    ``duplicate_rows`` counts the extra copies of identical rows. ``shared_key_rows`` counts all
    rows with a non-unique key, treating null as one key. ``shared_key_rows_after_dedup`` is the
    same count after removing exact duplicates.
    """
    row_counts_df = df.groupBy(quote_identifiers(df.columns)).agg(
        F.count("*").alias("_copies")
    )
    key_counts_df = row_counts_df.groupBy(key_col).agg(
        F.sum("_copies").alias("_rows"), F.count("*").alias("_versions")
    )
    return key_counts_df.selectExpr(
        "nvl(sum(_rows), 0) AS row_count",
        "nvl(sum(_rows - _versions), 0) AS duplicate_rows",
        f"count({key_col}) AS distinct_keys",
        "nvl(sum(_rows) FILTER (WHERE _rows > 1), 0) AS shared_key_rows",
        "nvl(sum(_versions) FILTER (WHERE _versions > 1), 0) AS shared_key_rows_after_dedup",
    )


def find_identity_collisions(
    df: DataFrame, identity_col: str, key_col: str
) -> DataFrame:
    """Return identities that map to multiple distinct keys, with the key count as ``owners``."""
    identity_groups = df.dropna(subset=[identity_col]).groupBy(identity_col)
    return identity_groups.agg(F.count_distinct(key_col).alias("owners")).filter(
        "owners > 1"
    )


def key_overlap(left_df: DataFrame, right_df: DataFrame, key_col: str) -> DataFrame:
    """Return one row counting the distinct keys in each table, in both, and in only one."""
    left_keys_df, right_keys_df = (
        df.select(key_col).dropna().distinct().withColumn(flag_col, F.lit(True))
        for df, flag_col in ((left_df, "in_left"), (right_df, "in_right"))
    )
    conditions = {
        "left_keys": "in_left",
        "right_keys": "in_right",
        "in_both": "in_left AND in_right",
        "left_only": "in_right IS NULL",
        "right_only": "in_left IS NULL",
    }
    return count_rule_matches(
        left_keys_df.join(right_keys_df, key_col, "full"), conditions
    )
