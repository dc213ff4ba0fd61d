"""Size guards for data that leaves the executors or is broadcast.

Only dimension tables (stop words, lemma dictionaries, rubric maps, capped
vocabularies, per-class tables) are ever collected or broadcast, and each one is
checked against an explicit row bound first. Beyond the bound, joins fall back
to a shuffle join and collections raise instead of flooding the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

# Dimension tables up to this many rows are broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000


def count_upto(df: DataFrame, bound: int) -> int:
    """Number of rows of ``df``, but stops counting after ``bound + 1``."""
    return df.limit(bound + 1).count()


def collect_bounded(df: DataFrame, max_rows: int, what: str = "table") -> list[Row]:
    """Collect a small table, refusing one larger than ``max_rows`` rows."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; refusing to collect it")
    return rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast hint for a dimension table whose size is checked first.

    A larger table is returned unhinted, so the join shuffles both sides (and
    adaptive execution may still pick a broadcast at run time).
    """
    if count_upto(df, max_rows) <= max_rows:
        return F.broadcast(df)
    return df


def broadcast_bounded(df: DataFrame, bound: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast a derived table whose row count is bounded by construction
    (a capped vocabulary, classes x capped vocabulary); no counting job."""
    return F.broadcast(df) if bound <= max_rows else df
