"""Exact descriptive statistics that never collect a group's values in a single task.

Spark's built-in ``percentile`` and ``median`` hold every distinct value of a group in one buffer.
This module computes value counts first and range-partitions them. Only ranges that contain a
requested rank keep their individual values; every other range is aggregated locally to one row.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from cohortkit.operators.ordering import (
    RANGE_KEY,
    preceding_rows_window,
    with_range_totals,
)

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def unpivot_numeric(
    rows: DataFrame,
    id_cols: Sequence[str],
    value_cols: Sequence[str],
    variable_col: str,
) -> DataFrame:
    """Unpivot numeric columns to ``id_cols``, ``variable_col`` and a double ``value`` column."""
    cast_df = rows.select(
        *id_cols, *(F.expr(f"double({column}) AS {column}") for column in value_cols)
    )
    return cast_df.unpivot(list(id_cols), list(value_cols), variable_col, "value")


def _bucket_sorted_values(
    rows: DataFrame,
    value: Column | str,
    groups: Sequence[str],
    positions: Sequence[str],
    sum_exprs: Mapping[str, str],
) -> DataFrame:
    """Bucket each group's sorted values, using single-value buckets around the given positions.

    Each bucket has its ``lowest`` and ``highest`` value, its value count ``n``, the count of
    smaller values ``n_before``, and the sum of each of ``sum_exprs`` over its distinct values.
    """
    values_df = rows.withColumn(
        "value", F.col(value) if isinstance(value, str) else value
    )
    is_decimal = isinstance(values_df.schema["value"].dataType, DecimalType)
    value_counts_df = values_df.groupBy(*groups, "value").agg(
        F.count("value").alias("n"), F.count_if(F.isnull("value")).alias("missing")
    )
    weighted_df = value_counts_df.withColumn(
        "mass", F.expr("value * n" if is_decimal else "double(value) * n")
    )
    partitioned_df = with_range_totals(
        weighted_df, ["value"], ["n", "mass"], groups
    ).fillna(0, ["n_carried"])
    range_conditions = (
        f"{position} - n_carried BETWEEN 0 AND n_in_range - 1" for position in positions
    )
    bucket_key = F.expr(f"if({' OR '.join(['false', *range_conditions])}, value, NULL)")
    buckets_df = partitioned_df.groupBy(
        *groups, *RANGE_KEY, "n_carried", "n_total", bucket_key
    ).agg(
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
        *(
            F.expr(f"sum({term})").alias(name)
            for name, term in {"n": "n", **sum_exprs}.items()
        ),
    )
    offset_in_range = F.coalesce(
        F.sum("n").over(preceding_rows_window(["lowest"])), F.lit(0)
    )
    return buckets_df.withColumn("n_before", F.col("n_carried") + offset_in_range)


def _value_at(position: str) -> str:
    """Return a SQL aggregate over the buckets that selects the value at a 0-based position."""
    return f"double(max(highest) FILTER (WHERE n_before <= {position}))"


def _percentile_positions(quantile: float) -> list[str]:
    """Return SQL expressions for the two positions a percentile is interpolated between."""
    return [
        f"{round_fn}({quantile!r}D * (n_total - 1))" for round_fn in ("floor", "ceil")
    ]


def _percentile(quantile: float) -> str:
    lower_pos, upper_pos = _percentile_positions(quantile)
    lower_value = _value_at(lower_pos)
    upper_value = _value_at(upper_pos)
    return f"{lower_value} + ({upper_value} - {lower_value}) * max({quantile!r}D * (n_total - 1) - {lower_pos})"


def describe(
    rows: DataFrame,
    value: Column | str,
    percentiles: Mapping[str, float] = QUARTILES,
    groups: Sequence[str] = (),
    counts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and percentiles per group.

    Percentiles are linearly interpolated. Nulls are reported as ``missing_count`` and otherwise
    excluded. ``counts`` adds the number of values matching each named SQL condition on ``value``.
    """
    deviation = "double(value) - try_divide(double(mass_total), n_total)"
    count_exprs = {
        name: f"if({condition}, n, 0)" for name, condition in (counts or {}).items()
    }
    sum_exprs = {
        "missing": "missing",
        "mass": "mass",
        "squares": f"n * pow({deviation}, 2)",
        **count_exprs,
    }
    stat_exprs = {
        "value_count": "nvl(sum(n), 0)",
        "missing_count": "nvl(sum(missing), 0)",
        **{name: f"nvl(sum({name}), 0)" for name in count_exprs},
        "mean_value": "try_divide(double(sum(mass)), sum(n))",
        "std_value": "if(sum(n) > 1, sqrt(sum(squares) / (sum(n) - 1)), NULL)",
        "min_value": "double(min(lowest))",
        **{name: _percentile(quantile) for name, quantile in percentiles.items()},
        "max_value": "double(max(highest))",
    }
    positions = [
        position
        for quantile in percentiles.values()
        for position in _percentile_positions(quantile)
    ]
    aggregates = (F.expr(sql).alias(name) for name, sql in stat_exprs.items())
    return (
        _bucket_sorted_values(rows, value, groups, positions, sum_exprs)
        .groupBy(*groups)
        .agg(*aggregates)
    )


def quantile_edges(
    rows: DataFrame, value: str, bins: int, groups: Sequence[str]
) -> DataFrame:
    """Return an ``edges`` array per group with the values at ranks ``ceil(k * n / bins)``."""
    positions = [f"({k} * n_total + {bins - 1}) div {bins} - 1" for k in range(1, bins)]
    edges = F.expr(f"array({', '.join(map(_value_at, positions))})").alias("edges")
    return (
        _bucket_sorted_values(rows, value, groups, positions, {})
        .groupBy(*groups)
        .agg(edges)
    )


def standardized_difference(
    rows: DataFrame, metrics: Sequence[str], is_treated: Column
) -> DataFrame:
    """Compute each metric's group means and their difference in pooled standard deviations.

    ``smd`` is null if a group has fewer than two rows, and 0 if both groups have zero variance.
    """
    values_df = unpivot_numeric(
        rows.withColumn("treated", is_treated), ["treated"], metrics, "metric"
    )
    moments = []
    for group, condition in (("treated", "treated"), ("control", "NOT treated")):
        value = f"if({condition}, value, NULL)"
        # Merging partial means gives a constant column a tiny variance; the sign zeroes it out.
        has_variance = f"sign(max({value}) - min({value}))"
        moments += [
            f"avg({value}) AS {group}_mean",
            f"var_samp({value}) * {has_variance} AS {group}_var",
        ]
    pooled_std = "sqrt((treated_var + control_var) / 2)"
    return (
        values_df.groupBy("metric")
        .agg(*map(F.expr, moments))
        .selectExpr(
            "metric",
            "treated_mean",
            "control_mean",
            f"if({pooled_std} = 0, 0D, (treated_mean - control_mean) / {pooled_std}) AS smd",
        )
    )


def difference_in_means(value: str, is_treated: str) -> dict[str, Column]:
    """Return aggregates for both group sizes, the difference in means and its standard error.

    The difference is null if a group is empty. The standard error is null if a group has fewer
    than two rows.
    """
    treated = f"if({is_treated}, {value}, NULL)"
    control = f"if({is_treated}, NULL, {value})"
    variances = (
        f"try_divide(var_samp({group}), count({group}))" for group in (treated, control)
    )
    return {
        "treated": F.expr(f"count({treated})"),
        "controls": F.expr(f"count({control})"),
        "difference": F.expr(f"avg({treated}) - avg({control})"),
        "std_error": F.sqrt(F.expr(" + ".join(variances))),
    }
