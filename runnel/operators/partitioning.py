"""Partitioning helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_dimension(facts: DataFrame, dim: DataFrame, on: Column | list[str], how: str,
                   max_broadcast_rows: int | None = 1_000_000, dim_rows: int | None = None) -> DataFrame:
    """Join facts to a dimension, broadcasting the dimension only when its row
    count (``dim_rows``, or counted here) is at most ``max_broadcast_rows``.

    Otherwise the join shuffles; adaptive execution then measures the shuffled
    sides, broadcasts one only if its measured size is under the adaptive
    threshold, and splits skewed fact partitions. ``max_broadcast_rows=None``
    leaves the choice to that runtime check alone.
    """
    if max_broadcast_rows is None:
        return facts.join(dim, on, how)
    rows = dim.count() if dim_rows is None else dim_rows
    return facts.join(F.broadcast(dim) if rows <= max_broadcast_rows else dim, on, how)


def micros(col: str | Column) -> Column:
    """Timestamp as microseconds since the epoch (exact, for range frames)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_micros(c)
