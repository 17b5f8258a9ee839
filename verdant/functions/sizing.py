"""Size checks in front of broadcast joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows up to which a lookup table is shipped whole to every task.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark `df` for broadcast when it has at most `max_rows` rows; otherwise
    leave it to a shuffled join. Counting stops after max_rows + 1 rows."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
