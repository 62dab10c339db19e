"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count broadcast to every executor without question.
DEFAULT_BROADCAST_ROWS = 1_000_000


def sized_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only when it holds at most ``max_rows`` rows.

    The size is checked with a bounded count (it stops reading after
    ``max_rows + 1`` rows). Beyond the bound the frame is returned as is and
    the planner, with adaptive execution, picks a shuffled join instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
