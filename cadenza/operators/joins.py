"""Join helpers that keep broadcasts behind a proven size bound, or avoid them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_bounded(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap for the
    small side it is meant for; beyond the bound the planner falls back to a
    shuffled join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` for a join that must not send it whole to every executor.

    The planner guesses a table's size from that of its files. Lists that have
    been exploded since can be many times larger than it thinks.
    """
    return df.hint("merge")
