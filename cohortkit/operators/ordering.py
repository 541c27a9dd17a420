"""Row numbers and running totals over groups of any size.

A window function processes a whole group in one task. These operators range-partition the rows
instead, process each partition independently, and offset it by the totals of earlier partitions.
Spark resamples the range boundaries on every evaluation, so the partitioned data is materialized
before anything depends on it.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cohortkit.functions.names import quote_identifiers
from cohortkit.operators.tabulation import as_literal_if_small, literal_array
from cohortkit.runtime import materialize

Order = Sequence[Column | str]

_GROUP = "_group"
_RANGE = "_range"
_POSITION = "_position"

# Composite key identifying one group's rows within one range partition.
RANGE_KEY = [_GROUP, _RANGE]
MAX_BROADCAST_RANGES = 20_000


def _range_key_columns(groups: Sequence[str]) -> dict[str, Column]:
    # A struct makes the group key null-safe in joins and also works without grouping columns.
    return {_GROUP: F.struct(F.lit(0), *groups), _RANGE: F.spark_partition_id()}


def add_row_numbers(
    df: DataFrame,
    order: Order,
    groups: Sequence[str] = (),
    number: str = "position",
    size_col: str = "group_size",
) -> DataFrame:
    """Number each group's rows from 1 and add the group's size.

    ``order`` should be unique per row, which makes the numbering deterministic and lets many tied
    scores span several partitions. Without groups, the result is sorted by ``order`` and is as
    cheap to reread as a materialized DataFrame.
    """
    if not groups:
        numbered_df, (total,) = add_row_numbers_and_aggregate(
            df, order, [F.count("*")], number
        )
        return numbered_df.withColumn(size_col, F.lit(total).cast("long"))
    partitioned_df = _range_partition(df, order, groups)
    partition_stats_df = partitioned_df.groupBy(RANGE_KEY).agg(
        *_range_size_aggregates()
    )
    offsets_df = partition_stats_df.selectExpr(
        *RANGE_KEY,
        f"sum(_rows) OVER (PARTITION BY {_GROUP} ORDER BY {_RANGE}) - _last AS _shift",
        f"sum(_rows) OVER (PARTITION BY {_GROUP}) AS {size_col}",
    )
    joined_df = partitioned_df.join(offsets_df, RANGE_KEY)
    return joined_df.selectExpr(
        *quote_identifiers(df.columns), f"{_POSITION} + _shift AS {number}", size_col
    )


def add_row_numbers_and_aggregate(
    df: DataFrame, order: Order, agg_exprs: Sequence[Column], number: str = "position"
) -> tuple[DataFrame, list]:
    """Number all rows from 1 and compute global aggregates in the same pass.

    There is one offset per partition, few enough to inline in the query plan. For empty input,
    every aggregate is ``None``.
    """
    partitioned_df = _range_partition(df, order, [])
    summaries = (
        partitioned_df.rollup(_RANGE)
        .agg(*_range_size_aggregates(), *agg_exprs)
        .collect()
    )
    partition_stats = {partition_id: stats for partition_id, *stats in summaries}
    agg_values = (
        partition_stats.pop(None)[2:] if partition_stats else [None] * len(agg_exprs)
    )
    offsets = [0] * (max(partition_stats, default=-1) + 1)
    total = 0
    for partition_id, (count, last_position, *_) in sorted(partition_stats.items()):
        total += count
        offsets[partition_id] = total - last_position
    row_number = F.col(_POSITION) + F.get(literal_array(offsets, "long"), _RANGE)
    return (
        partitioned_df.select(*quote_identifiers(df.columns), row_number.alias(number)),
        agg_values,
    )


def _range_partition(df: DataFrame, order: Order, groups: Sequence[str]) -> DataFrame:
    helper_cols = {
        **_range_key_columns(groups),
        _POSITION: F.monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*groups, *order).withColumns(helper_cols))


def _range_size_aggregates() -> list[Column]:
    return [F.count("*").alias("_rows"), F.max(_POSITION).alias("_last")]


def _partition_and_aggregate(
    df: DataFrame,
    order: Order,
    groups: Sequence[str],
    agg_funcs: Mapping[str, Callable],
) -> tuple[DataFrame, DataFrame]:
    """Return range-partitioned rows and aggregates over each range, prior ranges and the group."""
    partitioned_df = materialize(
        df.repartitionByRange(*groups, *order).withColumns(_range_key_columns(groups))
    )
    group_window = Window.partitionBy(_GROUP)
    preceding_window = group_window.orderBy(_RANGE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    range_totals_df = partitioned_df.groupBy(RANGE_KEY).agg(
        *(agg_func(x).alias(x) for x, agg_func in agg_funcs.items())
    )
    return partitioned_df, range_totals_df.select(
        *RANGE_KEY,
        *(F.col(x).alias(f"{x}_in_range") for x in agg_funcs),
        *(
            agg_func(x).over(preceding_window).alias(f"{x}_carried")
            for x, agg_func in agg_funcs.items()
        ),
        *(
            agg_func(x).over(group_window).alias(f"{x}_total")
            for x, agg_func in agg_funcs.items()
        ),
    )


def preceding_rows_window(order: Order) -> WindowSpec:
    """Return a window over the strictly preceding rows in the same group and range partition."""
    return (
        Window.partitionBy(RANGE_KEY)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_range_totals(
    df: DataFrame, order: Order, sums: Sequence[str], groups: Sequence[str] = ()
) -> DataFrame:
    """Range-partition the rows and join the totals for each ``RANGE_KEY`` onto them.

    Every column ``x`` in ``sums`` yields its sum over the row's range as ``x_in_range``, over the
    group's earlier ranges as ``x_carried`` (null in the first) and over the group as ``x_total``.
    The rows are not shuffled again if the totals are small enough to broadcast.
    """
    partitioned_df, totals_df = _partition_and_aggregate(
        df, order, groups, dict.fromkeys(sums, F.sum)
    )
    literal_totals_df = as_literal_if_small(totals_df, MAX_BROADCAST_RANGES)
    return partitioned_df.join(
        totals_df if literal_totals_df is None else F.broadcast(literal_totals_df),
        RANGE_KEY,
    )


def running_totals(
    df: DataFrame,
    order: Order,
    sums: Sequence[str],
    groups: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add running aggregates within each group, excluding the current row.

    Every column ``x`` in ``sums`` yields ``x_before`` and the group's ``x_total``; every column in
    ``maxima`` yields ``x_before``, its maximum over prior rows. ``order`` should be unique per row.
    """
    agg_funcs = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(maxima, F.max)}
    partitioned_df, totals_df = _partition_and_aggregate(df, order, groups, agg_funcs)
    if (
        literal_totals_df := as_literal_if_small(totals_df, MAX_BROADCAST_RANGES)
    ) is not None:
        # Hash partitioning so few ranges would leave some tasks idle and give others several.
        partitioned_df = partitioned_df.repartitionById(
            max(partitioned_df.rdd.getNumPartitions(), 1), _RANGE
        )
        totals_df = F.broadcast(literal_totals_df)
    local_totals_df = partitioned_df.withColumns(
        {
            f"_local_{x}": agg_func(x).over(preceding_rows_window(order))
            for x, agg_func in agg_funcs.items()
        }
    )
    return local_totals_df.join(totals_df, RANGE_KEY).select(
        *df.columns,
        *(
            F.expr(f"nvl({x}_carried, 0) + nvl(_local_{x}, 0) AS {x}_before")
            for x in sums
        ),
        *(F.expr(f"greatest({x}_carried, _local_{x}) AS {x}_before") for x in maxima),
        *(f"{x}_total" for x in sums),
    )


def top_per_group(
    df: DataFrame, groups: Sequence[str], order: Order, limit: int, number: str
) -> DataFrame:
    """Return the top ``limit`` rows of each group, numbered from 1.

    Spark applies the limit in every task before the shuffle, so large groups are not fully shuffled.
    """
    if not groups:
        df = df.orderBy(*order).limit(limit)
    row_number = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return df.withColumn(number, row_number).filter(f"{number} <= {limit}")
