"""Join helpers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest correction or lookup table that is hinted for broadcast.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast only after checking that it is small.

    The check is a plain count, which every task does for its own rows.
    Beyond the bound the frame is returned
    unhinted and Spark picks a shuffled join (adaptive execution may still
    broadcast it from measured sizes).
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df
