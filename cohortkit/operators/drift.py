"""Feature drift between two populations, measured by the population stability index (PSI)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.statistics import unpivot_numeric, quantile_edges
from cohortkit.operators.tabulation import complete

BINS = 10
# Keeps the logarithm finite when a bin is empty in one population.
MIN_SHARE = 0.0001
# Values are rounded to this precision so that floating-point error cannot change their bin.
DECIMALS = 6


def population_stability_index(
    df: DataFrame,
    baseline_condition: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Compute ``psi`` and ``bin_count`` per feature, comparing non-baseline rows to the baseline.

    Numeric features are binned by the baseline's exact deciles. Each category and null gets its
    own bin. ``psi`` is null if either population is empty. ``df`` is read repeatedly and should be
    materialized.
    """
    df = df.withColumn("baseline", F.expr(baseline_condition))
    baseline_count, comparison_count = df.selectExpr(
        "count_if(baseline)", "count_if(!baseline)"
    ).first()
    numeric_df = unpivot_numeric(df, ["baseline"], numeric_cols, "feature")
    numeric_df = numeric_df.withColumn("value", F.round("value", DECIMALS))
    # Safe to broadcast: one row per numeric feature, regardless of input size.
    edges_df = F.broadcast(
        quantile_edges(numeric_df.filter("baseline"), "value", BINS, ["feature"])
    )
    bin_index_expr = " + ".join(
        f"if(edges[{k}] < value, 1, 0)" for k in range(BINS - 1)
    )
    binned_df = (
        numeric_df.join(edges_df, "feature", "left")
        .selectExpr(
            "baseline", "feature", f"nvl2(value, string({bin_index_expr}), NULL) AS bin"
        )
        .unionByName(df.unpivot("baseline", list(categorical_cols), "feature", "bin"))
    )
    proportions_df = binned_df.groupBy("feature", "bin").agg(
        F.expr(
            f"greatest(try_divide(count_if(baseline), {baseline_count}), {MIN_SHARE}D) AS old"
        ),
        F.expr(
            f"greatest(try_divide(count_if(!baseline), {comparison_count}), {MIN_SHARE}D) AS new"
        ),
    )
    psi_expr = (
        "sum((new - old) * ln(new / old))"
        if baseline_count and comparison_count
        else "double(NULL)"
    )
    report_df = proportions_df.groupBy("feature").agg(
        F.expr("count(*) AS bin_count"), F.expr(f"{psi_expr} AS psi")
    )
    features = [(feature,) for feature in (*numeric_cols, *categorical_cols)]
    return complete(report_df, ["feature"], features, zeros=["bin_count"])
