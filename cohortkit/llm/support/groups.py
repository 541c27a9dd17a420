"""Joins and graph algorithms for skewed keys, such as a heavily duplicated text.

Each key's rows are spread over as many salts as there are shuffle partitions. Per-key values are
then replicated only to the salts that occur, so a rare key still costs one row.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.support.corpus import partition_count, text_digest
from cohortkit.sources.files import Materializer

_SALT = "_salt"


def _add_salt(rows: DataFrame, salt_by: Column | str) -> DataFrame:
    n_salts = partition_count(rows.sparkSession)
    return rows.withColumn(_SALT, F.pmod(F.xxhash64(salt_by), F.lit(n_salts)))


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table with one row per key, salting the key with a hash of ``salt_by``."""
    salted_df = _add_salt(rows, salt_by)
    salted_lookup_df = salted_df.select(key, _SALT).distinct().join(lookup_df, key)
    return salted_df.join(salted_lookup_df, [key, _SALT], how).drop(_SALT)


def with_text_result(
    rows: DataFrame, results_df: DataFrame, text_col: str, output_col: str
) -> DataFrame:
    """Left-join a result onto each row from a two-column table of (text digest, result)."""
    keyed_df = rows.select(
        text_digest(text_col).alias("digest"), F.struct("*").alias("row")
    )
    joined_df = salted_join(
        keyed_df, results_df.toDF("digest", "result"), "digest", "row.doc_id", "left"
    )
    row_with_result = F.col("row").withField(output_col, F.col("result"))
    return joined_df.select(row_with_result.alias("row")).select("row.*")


def with_group_totals(
    rows: DataFrame,
    key: str,
    salt_by: str,
    **aggregations: tuple[Callable[..., Column], Column | str]
) -> DataFrame:
    """Add per-key aggregates to every row, each specified as ``(F.sum or F.min, column)``."""
    salted_df = _add_salt(rows, salt_by)
    partials_df = salted_df.groupBy(key, _SALT).agg(
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in aggregations.items())
    )
    totals_df = partials_df.withColumns(
        {
            name: agg_fn(name).over(Window.partitionBy(key))
            for name, (agg_fn, _) in aggregations.items()
        }
    )
    return salted_df.join(totals_df, [key, _SALT]).drop(_SALT)


def connected_components(
    input_edges: DataFrame, materialize: Materializer
) -> DataFrame:
    """Given (``node``, ``parent``) edges, map each node to the smallest node in its component.

    That smallest node, returned as ``parent``, has no row of its own. Small-star and large-star
    steps (Kiveris et al., 2014) alternate until every component is a star, which takes a
    logarithmic number of steps and never increases the number of edges.
    """
    edges = materialize(_orient_edges(input_edges))
    while not _is_forest_of_stars(edges):
        edges = materialize(_large_star(materialize(_small_star(edges))))
    return edges


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoint_exprs = ("greatest(node, parent) AS node", "least(node, parent) AS parent")
    return edges.filter("node != parent").selectExpr(*endpoint_exprs).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("parent", "node")).toDF("node", "neighbor")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbors to the smallest of them."""
    min_neighbor_df = with_group_totals(
        edges, "node", "parent", smallest=(F.min, "parent")
    )
    new_edges = min_neighbor_df.selectExpr(
        "if(parent = smallest, node, parent) AS node", "smallest AS parent"
    )
    return new_edges.distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    neighbors_df = _symmetrize_edges(edges)
    min_neighbor_df = with_group_totals(
        neighbors_df, "node", "neighbor", smallest=(F.min, "neighbor")
    )
    new_edges = min_neighbor_df.filter("neighbor > node").select(
        "neighbor", F.least("node", "smallest")
    )
    return new_edges.toDF("node", "parent").distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    edges_by_node = _symmetrize_edges(edges).groupBy("node")
    degrees_df = edges_by_node.agg(
        F.count("*").alias("degree"), F.min("neighbor").alias("smallest")
    )
    return degrees_df.filter("smallest < node AND degree > 1").count() == 0
