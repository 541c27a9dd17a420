"""Seeded, stratified splits with exact sizes.

Rows are ordered by a hash of their ID, so unlike ``randomSplit`` and ``sampleBy``, a split does
not depend on the input's order or partitioning.
"""

from collections.abc import Sequence
from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.ordering import add_row_numbers_and_aggregate


def shuffle_within_classes(
    df: DataFrame, label_col: str, id_cols: Sequence[str], seed: int
) -> tuple[DataFrame, int, int]:
    """Add ``draw``, a 1-based row number in seeded random order within each class of a 0/1 label.

    Also returns the negative and positive counts. Only the first ID column is hashed, so an
    entity's rows stay adjacent. The result is as cheap to reread as a materialized DataFrame.
    """
    hashed_df = df.withColumn("_ticket", F.md5(F.concat(F.lit(f"{seed}|"), id_cols[0])))
    count_exprs = [F.count_if(F.col(label_col) == value) for value in (0, 1)]
    numbered_df, class_counts = add_row_numbers_and_aggregate(
        hashed_df, [label_col, "_ticket", *id_cols], count_exprs, "draw"
    )
    negatives, positives = (count or 0 for count in class_counts)
    class_row_number = F.expr(f"draw - {label_col} * {negatives}L AS draw")
    return numbered_df.select(*df.columns, class_row_number), negatives, positives


def class_sizes(df: DataFrame, label_col: str) -> tuple[int, int]:
    """Return the row counts for label 0 and label 1."""
    return tuple(
        df.selectExpr(
            f"count_if({label_col} = 0)", f"count_if({label_col} = 1)"
        ).first()
    )


def stratified_holdout(
    df: DataFrame, label_col: str, id_cols: Sequence[str], fraction: float, seed: int
) -> DataFrame:
    """Flag a fraction of the rows (rounded up) as ``is_holdout``, stratified by a 0/1 label."""
    shuffled_df, negatives, positives = shuffle_within_classes(
        df, label_col, id_cols, seed
    )
    total = negatives + positives
    holdout_size = ceil(total * Fraction(str(fraction)))
    holdout_positives = (
        (2 * holdout_size * positives + total) // (2 * total) if total else 0
    )
    is_holdout = F.expr(
        f"draw <= if({label_col} = 1, {holdout_positives}, {holdout_size - holdout_positives})"
    )
    return shuffled_df.select(*df.columns, is_holdout.alias("is_holdout"))


def stratified_folds(
    df: DataFrame, label_col: str, id_cols: Sequence[str], num_folds: int, seed: int
) -> DataFrame:
    """Assign each row a 1-based ``fold``, round-robin within each class."""
    shuffled_df, _, _ = shuffle_within_classes(df, label_col, id_cols, seed)
    return shuffled_df.select(
        *df.columns, F.expr(f"int((draw - 1) % {num_folds}) + 1 AS fold")
    )
