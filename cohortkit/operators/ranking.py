"""Priority ranks and deciles of scored rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.ordering import add_row_numbers


def decile(rank_col: str, size_col: str) -> Column:
    """Return the decile (1 to 10) of a rank within the range from the first to the last rank.

    Deciles are quantile bins of the rank. Remainder rows are spread evenly across the bins,
    whereas ``ntile`` assigns them all to the first bins.
    """
    rank_span = f"greatest({size_col} - 1, 1)"
    return F.expr(
        f"int(greatest((10 * ({rank_col} - 1) + {rank_span} - 1) div {rank_span}, 1))"
    )


def add_rank_and_decile(
    df: DataFrame, score_col: str, ties: Sequence[str], prefix: str = "priority"
) -> DataFrame:
    """Add ``<prefix>_rank`` (1 = highest score) and ``<prefix>_decile`` (10 = highest scores)."""
    rank_col = f"{prefix}_rank"
    ranked_df = add_row_numbers(df, [F.desc(score_col), *ties], number=rank_col)
    return ranked_df.withColumn(
        f"{prefix}_decile", 11 - decile(rank_col, "group_size")
    ).drop("group_size")


def estimate_deciles(
    df: DataFrame, score_col: str, output_col: str, relative_error: float = 1e-4
) -> DataFrame:
    """Add a decile (10 = highest scores) from nine approximate quantiles. Ties share a decile.

    Needs no sort or shuffle, but ``df`` is read three times and should be materialized.
    """
    row_count = df.count()
    if row_count == 0:
        return df.withColumn(output_col, F.lit(None).cast("int"))
    cutoff_ranks = [(k * (row_count - 1) + 9) // 10 for k in range(1, 10)]
    cutoffs = df.approxQuantile(
        score_col, [(n + 0.5) / row_count for n in cutoff_ranks], relative_error
    )
    cutoffs_met_sql = " + ".join(
        f"int({score_col} >= {cutoff!r}D)" for cutoff in cutoffs
    )
    return df.withColumn(output_col, F.expr(f"1 + {cutoffs_met_sql}"))
