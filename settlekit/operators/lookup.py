"""Lookups in a table by a key that a large share of all rows may have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one key that a task can well hold (some 100 MB).
HOT_ROWS = 1_000_000


def look_up(rows: DataFrame, side: DataFrame, key: str, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Left join of ``rows`` with ``side``, which has each value of ``key`` at most once.

    Few keys can have ``hot_rows`` rows or more. What ``side`` says of them goes to every
    task, so their rows stay where they are instead of meeting in one task.
    """
    counts = rows.groupBy(key).count().filter((F.col("count") >= hot_rows) & F.col(key).isNotNull())
    hot = [r[0] for r in counts.select(key).collect()]
    if not hot:
        return rows.join(side, key, "left")
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    in_place = rows.filter(is_hot).join(F.broadcast(side.filter(is_hot)), key, "left")
    return in_place.unionByName(rows.filter(~is_hot).join(side.filter(~is_hot), key, "left"))
