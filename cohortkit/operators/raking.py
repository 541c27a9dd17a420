"""Raking (iterative proportional fitting): weight one group to match another's marginal totals."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.skew import keys_fit_broadcast, lookup_join
from cohortkit.runtime import materialize
from cohortkit.sources.files import materialize_to_parquet


def rake(
    df: DataFrame, covariates: Sequence[str], is_target: str, iterations: int
) -> DataFrame:
    """Return the rows outside the target group with a raking ``weight`` column.

    Each iteration processes the covariates in order and rescales the weights so that they sum to
    the target group's count for each covariate value. Covariates must not be null.

    A weight is the product of one factor per covariate, so the contingency table stays fixed and
    each step only recomputes one covariate's factors from the others. Each factor table is
    materialized to keep the query plan and Spark's size estimate from growing at every step.
    """
    df = materialize(df)
    count_exprs = (
        f"count_if({is_target}) AS wanted",
        f"count_if(NOT ({is_target})) AS present",
    )
    cells_df = materialize_to_parquet(
        df.groupBy(*covariates).agg(*map(F.expr, count_exprs)), "raking-cells"
    )
    can_broadcast = {
        x: keys_fit_broadcast(cells_df.select(x).distinct(), x) for x in covariates
    }

    def add_weights(
        input_df: DataFrame, factor_dfs: Mapping[str, DataFrame]
    ) -> DataFrame:
        for covariate, lookup_df in factor_dfs.items():
            input_df = lookup_join(
                input_df, lookup_df, covariate, can_broadcast[covariate]
            )
        return input_df.withColumn(
            "weight", F.expr(" * ".join(["1D", *map(_factor_column_name, factor_dfs)]))
        )

    factor_dfs = {}
    for covariate in list(covariates) * iterations:
        factor_dfs.pop(covariate, None)
        factor = F.expr("nvl(try_divide(sum(wanted), sum(present * weight)), 0)")
        factor_df = (
            add_weights(cells_df, factor_dfs)
            .groupBy(covariate)
            .agg(factor.alias(_factor_column_name(covariate)))
        )
        factor_dfs[covariate] = materialize_to_parquet(factor_df, "raking-factors")
    return add_weights(df.filter(f"NOT ({is_target})"), factor_dfs).select(
        *df.columns, "weight"
    )


def _factor_column_name(trait: str) -> str:
    return f"_{trait}_factor"
