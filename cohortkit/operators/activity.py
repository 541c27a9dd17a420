"""Aggregate each entity's activity in time windows relative to its anchor timestamps.

Every window includes its start and excludes its end, and a day is 24 hours.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.functions.temporal import DAY_SECONDS, add_days, elapsed_days
from cohortkit.operators import skew
from cohortkit.operators.ordering import running_totals
from cohortkit.operators.skew import SALT, HotKeys
from cohortkit.runtime import concurrently, materialize

# Named ranges of day offsets from an anchor, which must not overlap. Day 0 starts at the anchor,
# so ``range(-7, 0)`` is the week before it.
Periods = Mapping[str, range]

# Entities with up to this many anchors are joined directly to their events. Above it, the same
# metrics come from running totals, which cost O(events + anchors) instead of O(events * anchors).
MAX_JOINED_ANCHORS = 8

SUMS = ("events", "volume", "amounts")
MEASURES = (*SUMS, "occasions", "last_at")

# An anchor's windows have consecutive IDs, so activity can be grouped by a single integer key.
_FIRST_WINDOW = "_first_window"
_WINDOW = "_window"


def merge_totals() -> list[Column]:
    """Return aggregate expressions that merge the ``totals`` of disjoint sets of events."""
    return [
        *(F.sum(name).alias(name) for name in SUMS),
        F.max("last_at").alias("last_at"),
    ]


@dataclass(frozen=True)
class EventLog:
    """Deduplicated events and the names of their entity, time, identifier and amount columns.

    The activity metrics are ``events`` (rows with an identifier), ``volume`` (the exact sum of
    absolute amounts), ``amounts`` (rows with an amount), ``occasions`` (distinct timestamps, or UTC
    dates with ``calendar_days``) and ``last_at``. ``hot`` returns the skewed entity keys that need
    salting and is only called on demand. ``in_slices`` returns the same rows already partitioned
    by salt and entity, if the source can provide that at no extra cost.
    """

    rows: DataFrame
    entity: str
    time: str
    identifier: str
    amount: str
    hot: Callable[[], HotKeys] = dict
    calendar_days: bool = False
    in_slices: Callable[[], DataFrame | None] = lambda: None

    def occasion(self) -> Column:
        """Return the timestamp or UTC day whose distinct values ``occasions`` counts."""
        if self.calendar_days:
            return F.floor(F.unix_seconds(self.time) / DAY_SECONDS)
        return F.col(self.time)

    def totals(self) -> list[Column]:
        """Return aggregate expressions for every metric except ``occasions``."""
        return [
            F.count(self.identifier).alias("events"),
            F.sum(F.abs(self.amount)).alias("volume"),
            F.count(self.amount).alias("amounts"),
            F.max(self.time).alias("last_at"),
        ]

    def between(self, start: int, end: int) -> DataFrame:
        """Filter events to ``[start, end)`` in epoch seconds, allowing predicate pushdown."""
        return self.rows.filter(
            f"{self.time} >= timestamp_seconds({start}) AND {self.time} < timestamp_seconds({end})"
        )

    def around(
        self, anchors_df: DataFrame, anchor_col: str, periods: Periods
    ) -> DataFrame:
        """Return the events in any period, with ``period``, ``day`` and the anchor's columns.

        ``anchors_df`` must have one row per entity.
        """
        anchors_df, hot_keys = concurrently(
            anchors_df.sparkSession, [partial(materialize, anchors_df), self.hot]
        )
        events_df = self._within_reach(
            *anchors_df.selectExpr(*_anchor_bounds(anchor_col, anchor_col)).first(),
            periods,
        )
        return (
            skew.salted_join(events_df, anchors_df, self.entity, hot_keys)
            .withColumn("day", elapsed_days(anchor_col, self.time))
            .withColumn(
                "period",
                F.get(F.lit(list(periods)), _period_index(F.col("day"), periods)),
            )
            .filter("period IS NOT NULL")
        )

    def activity(
        self, anchors_df: DataFrame, anchor_col: str, periods: Periods
    ) -> DataFrame:
        """Return one row per anchor row and ``period``, with null metrics if it has no events.

        Supports any number of anchors per entity and arbitrarily skewed events.
        """
        first_window_id = F.monotonically_increasing_id() * len(periods)
        materialize_anchors = partial(
            materialize, anchors_df.withColumn(_FIRST_WINDOW, first_window_id)
        )
        anchors_df, (event_log, hot_keys) = concurrently(
            anchors_df.sparkSession, [materialize_anchors, self._ready_to_slice]
        )
        valid_anchors_df = anchors_df.select(
            self.entity, anchor_col, _FIRST_WINDOW
        ).dropna()
        anchor_stats_df = valid_anchors_df.groupBy(self.entity).agg(
            F.count("*").alias("anchors"),
            F.min(anchor_col).alias("first"),
            F.max(anchor_col).alias("last"),
        )
        max_anchors, *bounds = anchor_stats_df.selectExpr(
            "max(anchors)", *_anchor_bounds("first", "last")
        ).first()
        events_df = event_log._within_reach(*bounds, periods)
        if (max_anchors or 0) <= MAX_JOINED_ANCHORS:
            metrics_df = self._by_join(
                events_df, valid_anchors_df, anchor_col, periods, hot_keys
            )
        else:
            high_fanout_keys_df = anchor_stats_df.filter(
                F.col("anchors") > MAX_JOINED_ANCHORS
            ).select(self.entity)
            high_fanout_keys_df = materialize(high_fanout_keys_df)
            hot_anchor_keys = skew.find_hot_keys(valid_anchors_df, self.entity)
            high_fanout_anchors_df, other_anchors_df = skew.split_by_keys(
                valid_anchors_df, high_fanout_keys_df, self.entity, hot_anchor_keys
            )
            high_fanout_events_df, other_events_df = skew.split_by_keys(
                events_df, high_fanout_keys_df, self.entity, hot_keys
            )
            metrics_df = self._by_join(
                other_events_df, other_anchors_df, anchor_col, periods, hot_keys
            ).unionByName(
                self._by_running_totals(
                    high_fanout_events_df, high_fanout_anchors_df, anchor_col, periods
                )
            )
        return (
            _build_anchor_windows(anchors_df, periods)
            .join(metrics_df, _WINDOW, "left")
            .drop(_WINDOW)
        )

    def activity_before(
        self, snapshots: Sequence[int], anchor_col: str, days: int
    ) -> DataFrame:
        """Aggregate activity in the ``days`` before each snapshot, given in epoch seconds.

        All entities share the snapshots, so events are assigned by timestamp without a join.
        """
        lookback_seconds = days * DAY_SECONDS
        event_seconds = F.unix_seconds(self.time)
        event_log, hot_keys = self._ready_to_slice()
        matching_snapshots = [
            F.when(
                event_seconds.between(end - lookback_seconds, end - 1),
                F.timestamp_seconds(F.lit(end)),
            )
            for end in sorted(set(snapshots))
        ]
        matched_df = (
            self._sliced(
                event_log.between(min(snapshots) - lookback_seconds, max(snapshots)),
                hot_keys,
            )
            .withColumn(anchor_col, F.explode(F.array(matching_snapshots)))
            .filter(F.isnotnull(anchor_col))
        )
        return self._measure(matched_df, [self.entity, anchor_col], hot_keys)

    def _ready_to_slice(self) -> tuple["EventLog", HotKeys]:
        """Return this log, using pre-partitioned rows if available, and its hot keys."""
        hot_keys = self.hot()
        partitioned_df = self.in_slices()
        return (
            self if partitioned_df is None else replace(self, rows=partitioned_df)
        ), hot_keys

    def _within_reach(
        self, first_anchor: int, last_anchor: int, periods: Periods
    ) -> DataFrame:
        return self.between(
            first_anchor + min(days.start for days in periods.values()) * DAY_SECONDS,
            last_anchor + max(days.stop for days in periods.values()) * DAY_SECONDS,
        )

    def _sliced(self, events_df: DataFrame, hot_keys: HotKeys) -> DataFrame:
        """Partition events by salt and entity, pruning columns to minimize shuffle size."""
        valid_df = events_df.filter(F.isnotnull(self.entity))
        required_cols = [self.entity, self.time, self.identifier, self.amount]
        if SALT in events_df.columns:
            return valid_df.select(SALT, *required_cols)
        salted_df = skew.add_salt(valid_df.select(required_cols), self.entity, hot_keys)
        compact_df = salted_df.withColumn(
            self.identifier, F.when(F.isnotnull(self.identifier), True)
        )
        return compact_df.repartition(SALT, self.entity)

    def _measure(
        self, partitioned_df: DataFrame, window_cols: Sequence[str], hot_keys: HotKeys
    ) -> DataFrame:
        """Aggregate activity per window from events partitioned by salt and entity.

        Each salt bucket is aggregated without a shuffle. Only hot keys have multiple buckets. An
        occasion can appear in several of them, so it stays a grouping key until they are merged.
        """
        group_cols = dict.fromkeys([SALT, self.entity, *window_cols])
        agg_exprs = [
            *self.totals(),
            F.count_distinct(self.occasion()).alias("occasions"),
        ]
        if not hot_keys:
            return (
                partitioned_df.groupBy(*group_cols)
                .agg(*agg_exprs)
                .select(*window_cols, *MEASURES)
            )
        hot_key_occasion = F.when(
            skew.salt_bucket_count(self.entity, hot_keys) > 1, self.occasion()
        ).alias("shared")
        occasions_expr = "sum(if(shared IS NULL, occasions, 0)) + count(DISTINCT shared) AS occasions"
        partial_agg_df = partitioned_df.groupBy(*group_cols, hot_key_occasion).agg(
            *agg_exprs
        )
        return partial_agg_df.groupBy(*window_cols).agg(
            *merge_totals(), F.expr(occasions_expr)
        )

    def _by_join(
        self,
        events_df: DataFrame,
        anchors_df: DataFrame,
        anchor_col: str,
        periods: Periods,
        hot_keys: HotKeys,
    ) -> DataFrame:
        """Compute window metrics by joining each event to its entity's anchors.

        A broadcast would not help, because the aggregation needs the same shuffle as the join.
        """
        anchors_df = skew.replicate_for_salts(anchors_df, self.entity, hot_keys).hint(
            "merge"
        )
        matched_df = (
            self._sliced(events_df, hot_keys)
            .join(anchors_df, [SALT, self.entity])
            .withColumn(
                "period", _period_index(elapsed_days(anchor_col, self.time), periods)
            )
            .filter("period IS NOT NULL")
            .withColumn(_WINDOW, F.col(_FIRST_WINDOW) + F.col("period"))
        )
        return self._measure(matched_df, [_WINDOW], hot_keys)

    def _by_running_totals(
        self,
        events_df: DataFrame,
        anchors_df: DataFrame,
        anchor_col: str,
        periods: Periods,
    ) -> DataFrame:
        """Compute window metrics as the difference in running totals between window boundaries."""
        boundaries = [
            F.struct(
                F.col(_FIRST_WINDOW) + index, F.lit(sign), add_days(anchor_col, day)
            )
            for index, days in enumerate(periods.values())
            for sign, day in ((-1, days.start), (1, days.stop))
        ]
        boundary_expr = F.inline(F.array(boundaries)).alias(_WINDOW, "side", self.time)
        boundaries_df = anchors_df.select(self.entity, boundary_expr)
        timeline_df = running_totals(
            self._instants(events_df).unionByName(
                boundaries_df, allowMissingColumns=True
            ),
            order=[self.time, F.asc_nulls_last("side"), _WINDOW],
            sums=[*SUMS, "opened", "closed"],
            groups=[self.entity],
            maxima=["last_at"],
        )
        agg_exprs = [
            *(f"sum(side * {name}_before) AS {name}" for name in SUMS),
            "sum(if(side = 1, opened_before, -closed_before)) AS occasions",
            "max(last_at_before) AS last_at",
        ]
        window_groups = timeline_df.filter("side IS NOT NULL").groupBy(_WINDOW)
        return window_groups.agg(*map(F.expr, agg_exprs)).filter("occasions > 0")

    def _instants(self, events_df: DataFrame) -> DataFrame:
        """Aggregate by entity and timestamp, flagging each occasion's first and last timestamp."""
        is_first = is_last = F.lit(True)
        if self.calendar_days:
            event_time = F.col(self.time)
            day_window = Window.partitionBy(self.entity, self.occasion())
            is_first = event_time == F.min(event_time).over(day_window)
            is_last = event_time == F.max(event_time).over(day_window)
        totals_df = events_df.groupBy(self.entity, self.time).agg(*self.totals())
        return totals_df.withColumns(
            {"opened": is_first.cast("long"), "closed": is_last.cast("long")}
        )


def _anchor_bounds(first_col: str, last_col: str) -> list[str]:
    """Return SQL aggregates for the lower and upper bounds of all anchors, in epoch seconds."""
    return [
        f"nvl(unix_seconds(min({first_col})), 0)",
        f"nvl(unix_seconds(max({last_col})), 0) + 1",
    ]


def _period_index(day: Column, periods: Periods) -> Column:
    """Return the zero-based index of the period containing ``day``, or null if there is none."""
    conditions = (day.between(days.start, days.stop - 1) for days in periods.values())
    return F.coalesce(
        *(F.when(in_period, index) for index, in_period in enumerate(conditions))
    )


def _build_anchor_windows(anchors_df: DataFrame, periods: Periods) -> DataFrame:
    """Explode each anchor into one row per ``period``, with its window ID."""
    exploded_df = anchors_df.select(
        "*", F.posexplode(F.lit(list(periods))).alias(_WINDOW, "period")
    )
    return exploded_df.withColumn(_WINDOW, F.col(_FIRST_WINDOW) + F.col(_WINDOW)).drop(
        _FIRST_WINDOW
    )
