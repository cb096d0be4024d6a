"""Broadcast joins only for tables whose size has been checked.

A broadcast table is copied to every executor and held in memory there, so a
table is only marked for broadcast after counting shows it is within
``max_rows``; the count stops after ``max_rows + 1`` rows, so the check costs
little even when the table turns out to be large.  Beyond the bound the table
is joined like any other, and adaptive execution picks the strategy from the
sizes it observes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, rows: int | None = None) -> DataFrame:
    """``df`` marked for broadcast if it holds at most ``max_rows`` rows (``rows`` if already known)."""
    n = rows if rows is not None else df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
