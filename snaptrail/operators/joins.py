"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count we broadcast.  Dimension rows here are narrow (a file
# path, a lookup pair), so this stays far below executor memory.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_bounded(dim: DataFrame, row_bound: int | None) -> DataFrame:
    """Broadcast ``dim`` only when the caller proved it has at most ``BROADCAST_ROW_LIMIT`` rows.

    Without a proof (``row_bound`` None or too large) the join stays a shuffle
    join, which AQE can still turn into a broadcast at runtime or split when
    skewed.
    """
    if row_bound is not None and row_bound <= BROADCAST_ROW_LIMIT:
        return F.broadcast(dim)
    return dim


def checked_broadcast(dim: DataFrame) -> DataFrame:
    """Count a small table (one cheap job) and broadcast it if it is within the limit."""
    return broadcast_if_bounded(dim, dim.count())
