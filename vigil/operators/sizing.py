"""Broadcasting a join side only after its size has been measured.

A broadcast copies one side of a join to every executor, so it is only safe
for a side whose size is known to be small.  Control tables (rules,
bindings, allowed lists) are small by nature but not by construction, so
their row count is measured on the data before the join is planned: within
the bound the side is broadcast and the large side is never shuffled; past
it the join stays a shuffle join, which adaptive execution can still turn
into a broadcast at run time from the measured size of the shuffled side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.session import stored

#: Control tables up to this many rows, and this many bytes as text, are broadcast.
CONTROL_TABLE_ROWS = 1_000_000
BROADCAST_BYTES = 64 << 20


def sized(df: DataFrame, limit: int) -> tuple[DataFrame, bool]:
    """Store a side that is costly to compute, measure it, and mark it for broadcast
    if it has at most ``limit`` rows and ``BROADCAST_BYTES`` bytes."""
    df = stored(df)
    small = _fits(df, limit)
    return (F.broadcast(df) if small else df), small


def _fits(df: DataFrame, limit: int) -> bool:
    width = F.length(F.to_json(F.struct("*")))
    rows, size = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(width), F.lit(0))).first()
    return rows <= limit and size <= BROADCAST_BYTES


def broadcast_within(df: DataFrame, limit: int = CONTROL_TABLE_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it is small enough, else as is.  Control tables
    are read anew each time, so a changed rule counts from the next job on."""
    return F.broadcast(df) if _fits(df, limit) else df


#: Rows that ``dealt`` gives a task: their sort or aggregate takes a few hundred MB.
ROWS_PER_TASK = 1_000_000


def dealt(df: DataFrame, *key: str) -> DataFrame:
    """``df`` with the rows of one ``key`` in one task, and more tasks the more rows there are.

    For aggregates and windows by ``key`` (or by more columns) that leave nearly as many
    groups as rows.  Combining such rows before the shuffle saves nothing and holds a
    whole input split in memory; here they are combined after it, about
    ``ROWS_PER_TASK`` at a time.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_TASK))
    return df.repartition(tasks, *key)
