"""A container for the five tables of a data layer, passed to plans as a single object."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame

from cohortkit.operators.skew import HotKeys, find_hot_keys, keys_fit_broadcast


class Layer:
    """Tables indexed by name and loaded lazily, so a plan reads only the ones it needs."""

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self._open_table = cache(load_table)
        self._measure = cache(
            lambda stat_fn, table, key: stat_fn(self._keys_of(table), key)
        )

    @staticmethod
    def of(tables: Mapping[str, DataFrame]) -> Layer:
        """Create a layer from existing DataFrames."""
        return Layer(tables.__getitem__)

    def __getitem__(self, table: str) -> DataFrame:
        return self._open_table(table)

    def replacing(self, table: str, rows: DataFrame) -> Layer:
        """Return a new layer with one table replaced by ``rows``."""
        return Layer(lambda name: rows if name == table else self[name])

    def allowing_copies(self, table: str) -> DataFrame:
        """Return the cheapest form of the table, for plans that tolerate duplicate rows."""
        return self[table]

    def in_slices(self, table: str, column: str = "customer_id") -> DataFrame | None:
        """Return the table partitioned by key slice if it needs a shuffle anyway, else ``None``."""
        return None

    def hot_keys(self, table: str, column: str = "customer_id") -> HotKeys:
        """Return the skewed values of a column that are too frequent to join in a single task."""
        return self._measure(find_hot_keys, table, column)

    def keys_fit_broadcast(self, table: str, column: str) -> bool:
        """Return whether the column's set of values is small enough to broadcast."""
        return self._measure(keys_fit_broadcast, table, column)

    def _keys_of(self, table: str) -> DataFrame:
        """Return the cheapest DataFrame for computing the table's key statistics."""
        return self[table]
