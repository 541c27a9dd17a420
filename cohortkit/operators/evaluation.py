"""Ranking metrics for scores against a 0/1 label: exact ROC AUC, decile lift and gains."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.operators.ordering import add_row_numbers, running_totals
from cohortkit.operators.ranking import decile

DEPTHS_PCT = (10, 20, 30, 40, 50)


def roc_auc(
    df: DataFrame, score_col: str, label_col: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Compute ROC AUC per group: the fraction of (positive, negative) pairs ranked correctly.

    Ties count as half. Counting the negatives below each distinct score avoids a cross join.
    Rows with a null score are excluded, and the result is null if either class is missing.
    """
    class_counts_df = (
        df.filter(F.isnotnull(score_col))
        .groupBy(*groups, score_col)
        .agg(
            F.expr(f"count_if({label_col} = 1) AS hits"),
            F.expr(f"count_if({label_col} = 0) AS misses"),
        )
    )
    concordant_pairs = "sum(hits * (misses_before + misses / 2))"
    return (
        running_totals(class_counts_df, [score_col], ["misses"], groups)
        .groupBy(*groups)
        .agg(
            F.expr("nvl(sum(hits), 0) AS positives"),
            F.expr("nvl(sum(misses), 0) AS negatives"),
            F.expr(
                f"try_divide({concordant_pairs}, double(sum(hits)) * sum(misses)) AS roc_auc"
            ),
        )
    )


def decile_lift(
    df: DataFrame, score_col: str, label_col: str, tiebreak_cols: Sequence[str]
) -> DataFrame:
    """Compute the positive rate and lift over the overall rate per score decile (10 is highest)."""
    deciles_df = (
        add_row_numbers(
            df.select(score_col, label_col, *tiebreak_cols), [score_col, *tiebreak_cols]
        )
        .groupBy(decile("position", "group_size").alias("decile"))
        .agg(
            F.count("*").alias("row_count"),
            F.sum(label_col).alias("positives"),
            F.avg(score_col).alias("mean_score"),
        )
        .withColumn("rate", F.expr("positives / row_count"))
    )
    global_window = Window.partitionBy()
    overall_rate = F.sum("positives").over(global_window) / F.sum("row_count").over(
        global_window
    )
    return deciles_df.coalesce(1).withColumn("lift", F.try_divide("rate", overall_rate))


def gains_at_depth(
    df: DataFrame,
    score_col: str,
    label_col: str,
    tiebreak_cols: Sequence[str],
    depths_pct: Sequence[int] = DEPTHS_PCT,
) -> DataFrame:
    """Compute cumulative gains for each top percentage of rows by score, rounding row counts up."""

    def aggregate_at_depth(depth: int) -> Column:
        is_selected = (F.col("position") - 1) * 100 < F.col("group_size") * depth
        return F.struct(
            F.lit(depth).alias("depth_pct"),
            F.count_if(is_selected).alias("selected_rows"),
            F.count_if(is_selected & (F.col(label_col) == 1)).alias("positives"),
        )

    totals_df = add_row_numbers(
        df.select(score_col, label_col, *tiebreak_cols),
        [F.desc(score_col), *tiebreak_cols],
    ).agg(
        F.avg(label_col).alias("overall_rate"),
        F.sum(label_col).alias("all_positives"),
        F.array(*map(aggregate_at_depth, depths_pct)).alias("cuts"),
    )
    return totals_df.select("*", F.inline("cuts")).selectExpr(
        "depth_pct",
        "selected_rows",
        "positives",
        "try_divide(positives, selected_rows) AS rate",
        "try_divide(try_divide(positives, selected_rows), overall_rate) AS lift",
        "try_divide(positives, all_positives) AS captured_share",
    )
