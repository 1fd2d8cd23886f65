"""Joins against a small side whose size is checked, never assumed.

A side is broadcast only when its row count, taken after it has been
materialised once, is within a limit; above the limit the join is planned as
an ordinary shuffle join, where adaptive execution can still split skewed keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 2_000_000


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once: checkpointed to the session's shared folder, or persisted when none is set."""
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist()


def small_side(small: DataFrame, broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``small`` computed once and marked for broadcast when it has at most ``broadcast_rows`` rows.

    The result can be joined to several large inputs without being computed or counted again.
    """
    small = materialize(small)
    return F.broadcast(small) if small.count() <= broadcast_rows else small


def join_small(
    big: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "inner",
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """``big.join(small, keys, how)``, broadcasting ``small`` when it has at most ``broadcast_rows`` rows."""
    return big.join(small_side(small, broadcast_rows), list(keys), how)
