import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortkit.operators.ordering import (
    add_row_numbers_and_aggregate,
    add_row_numbers,
    running_totals,
    top_per_group,
)
from cohortkit.operators.ranking import estimate_deciles, add_rank_and_decile
from tests.support import assert_same_rows, column, to_mapping, get_query_plan

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame with one hot group, a null group and many tied scores."""
    return spark.range(0, 2000, numPartitions=5).selectExpr(
        "id",
        "CASE WHEN id % 4 > 0 THEN 'hot' WHEN id % 3 > 0 THEN string(id % 40) END AS team",
        "if(id % 17 = 0, NULL, pmod(hash(id), 3)) AS score",
    )


@pytest.mark.parametrize("groups", [[], ["team"]])
def test_row_numbers_match_window_function(rows, groups):
    partition_by = f"PARTITION BY {groups[0]}" if groups else ""
    expected = rows.selectExpr(
        "*",
        f"row_number() OVER ({partition_by} ORDER BY score DESC, id) AS position",
        f"count(*) OVER ({partition_by}) AS group_size",
    )
    assert_same_rows(add_row_numbers(rows, [F.desc("score"), "id"], groups), expected)


def test_row_numbering_also_computes_global_aggregates(rows):
    agg_exprs = [F.sum("id"), F.max("team")]
    numbered_df, agg_values = add_row_numbers_and_aggregate(
        rows, [F.desc("id")], agg_exprs
    )
    assert agg_values == [sum(range(2000)), "hot"]
    assert to_mapping(numbered_df, "id", "position") == {
        n: 2000 - n for n in range(2000)
    }
    empty_df, agg_values = add_row_numbers_and_aggregate(
        rows.where("id < 0"), ["id"], agg_exprs
    )
    assert empty_df.isEmpty() and agg_values == [None, None]


def test_running_totals_use_one_partition_per_range(rows):
    totals = running_totals(rows, ["id"], ["score"])
    per_partition = totals.groupBy(F.spark_partition_id()).agg(
        F.sum(F.sign("score_before")).alias("n")
    )
    assert per_partition.count() == 8 and max(column(per_partition, "n")) < 400


@pytest.mark.parametrize("broadcast_ranges", [0, 1000])
def test_running_totals_match_window_function(rows, monkeypatch, broadcast_ranges):
    monkeypatch.setattr(
        "cohortkit.operators.ordering.MAX_BROADCAST_RANGES", broadcast_ranges
    )
    window_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    over_clause = f"OVER (PARTITION BY team ORDER BY id {window_frame})"
    rows = rows.withColumn("mark", F.hash("id"))
    expected = rows.selectExpr(
        "*",
        f"nvl(sum(score) {over_clause}, 0) AS score_before",
        f"max(mark) {over_clause} AS mark_before",
        "sum(score) OVER (PARTITION BY team) AS score_total",
    )
    assert_same_rows(
        running_totals(rows, ["id"], ["score"], ["team"], ["mark"]), expected
    )


def test_tied_scores_are_distributed_across_partitions(rows):
    ranked_df = add_rank_and_decile(rows.withColumn("score", F.lit(0)), "score", ["id"])
    assert max(column(ranked_df.groupBy(F.spark_partition_id()).count(), "count")) < 500


def test_top_per_group_applies_limit_before_shuffle(rows):
    top_df = top_per_group(
        rows.where("team = 'hot' OR team IS NULL"), ["team"], ["id"], 2, "place"
    )
    assert to_mapping(top_df, "id", "place") == {1: 1, 2: 2, 0: 1, 12: 2}
    assert "Partial" in get_query_plan(top_df) and "WindowGroupLimit" in get_query_plan(
        top_df
    )


@pytest.mark.parametrize("size", [2, 11, 972])
def test_deciles_are_quantile_bins_of_rank(spark, size):
    ranked_df = add_rank_and_decile(spark.range(size), "id", [])
    ranks = range(1, size + 1)
    expected = dict(
        zip(ranks, pd.qcut(ranks, 10, labels=range(10, 0, -1)), strict=True)
    )
    assert to_mapping(ranked_df, "priority_rank", "priority_decile") == expected


def test_single_row_is_in_top_decile(spark):
    assert column(add_rank_and_decile(spark.range(1), "id", []), "priority_decile") == [
        10
    ]
    assert column(estimate_deciles(spark.range(1), "id", "decile"), "decile") == [10]
    assert column(estimate_deciles(spark.range(0), "id", "decile"), "decile") == []


@pytest.mark.parametrize("size", [2, 7, 500])
def test_estimate_deciles_assigns_ties_their_highest_decile(spark, size):
    scores = spark.range(size).selectExpr("id", "if(id % 3 = 0, 100D, id) AS score")
    max_deciles = (
        add_rank_and_decile(scores, "score", ["id"])
        .groupBy("score")
        .agg(F.max("priority_decile"))
    )
    estimated = estimate_deciles(scores, "score", "decile").drop("id").distinct()
    assert_same_rows(estimated, max_deciles.toDF("score", "decile"))
