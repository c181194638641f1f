"""Join helpers with explicit size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension side, in rows, that is broadcast to every executor.  A
# life table has one row per (age, gender, smoker) cell: a few hundred rows.
BROADCAST_MAX_ROWS = 200_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it provably holds at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap however
    large the side turns out to be.  Beyond the bound the plain DataFrame is
    returned and Spark plans a shuffle join (split by adaptive execution when
    a key is skewed).
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def cell_join(book: DataFrame, life: DataFrame, how: str = "inner") -> DataFrame:
    """Join policies to their life-table cell on age, gender and smoker flag.

    ``life`` must have unique cells (the validated life table), so every
    policy matches at most one cell and no policy repeats.
    """
    cells = small_side(life.withColumnRenamed("is_smoker", "_cell_smoker"))
    cond = ((book["holder_age"] == cells["age"]) & (book["holder_gender"] == cells["gender"])
            & (book["is_smoker"] == cells["_cell_smoker"]))
    joined = book.join(cells, cond, how)
    if how in ("left_anti", "left_semi"):
        return joined
    return joined.drop("age", "gender", "_cell_smoker")
