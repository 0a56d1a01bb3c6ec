"""Join helpers with explicit size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (rows) that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 200_000


def partitioned(df: DataFrame) -> DataFrame:
    """df, to be joined by a shuffle on the keys of both sides.

    For tables that grow with the participants: their compressed files look small enough
    for Spark to gather them on the driver and send them whole to every task."""
    return df.hint("merge")


def lookup_join(big: DataFrame, small: DataFrame, on, how: str = "left",
                small_rows: int | None = None, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join a large table to a lookup table, broadcasting the lookup only when its
    row count is known to be at most `limit`; otherwise a shuffle join is planned.

    small_rows may be passed when the caller already counted the lookup table.
    """
    rows = small.count() if small_rows is None else small_rows
    side = F.broadcast(small) if rows <= limit else small
    return big.join(side, on, how)
