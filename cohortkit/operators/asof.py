"""Backward as-of join of events to one anchor per entity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.operators.skew import NO_HOT_KEYS, HotKeys, salted_join


def join_latest_event_asof(
    anchors_df: DataFrame,
    events_df: DataFrame,
    entity_col: str,
    anchor_col: str,
    time_col: str,
    hot: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Add each entity's latest event time at or before its anchor, and a flag for any dated event.

    ``anchors_df`` must have one row per entity. The match uses a conditional maximum, which Spark
    partially aggregates, so an entity's events are never sorted or collected into a single task.
    """
    event_times_df = events_df.select(entity_col, time_col).dropna().distinct()
    latest_df = (
        salted_join(
            event_times_df, anchors_df.select(entity_col, anchor_col), entity_col, hot
        )
        .groupBy(entity_col)
        .agg(
            F.expr(f"max({time_col}) FILTER (WHERE {time_col} <= {anchor_col})").alias(
                "last_event_at"
            ),
            F.lit(True).alias("has_event"),
        )
    )
    return anchors_df.join(latest_df, entity_col, "left").fillna({"has_event": False})
