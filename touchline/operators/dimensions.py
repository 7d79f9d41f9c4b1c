"""Joins against small dimension tables (bookmakers, markets and their keys).

A broadcast join ships the whole dimension to every task, which is the right
plan only while the dimension stays small. The hint is therefore given behind
a row-count check: the count stops at ``max_rows + 1``, so it costs one short
job over the dimension, never a scan of the fact side. A dimension above the
bound is joined without a hint, and the planner picks a shuffle join (or AQE
a runtime broadcast from measured sizes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a hinted broadcast side may hold. The projected dimension sides are two
# or three narrow columns, so this bounds the broadcast to a few megabytes.
MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(dimension: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``dimension`` with a broadcast hint when it holds at most ``max_rows`` rows."""
    if dimension.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(dimension)
    return dimension
