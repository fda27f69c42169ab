"""Re-delivered login rows.

A re-delivered attempt repeats every value of the first copy, so keeping one
row per ``attempt_id`` is the same as a full-row ``distinct``. ``distinct`` is
preferred where the next operator shuffles on a subset of the columns anyway:
a hash or range partitioning on that subset already satisfies the clustering
the de-duplicating aggregate needs, so Spark plans a single exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def one_per_attempt(df: DataFrame, *columns: str) -> DataFrame:
    """One row per attempt_id, optionally projected to ``columns`` first.

    Projecting first keeps the shuffle narrow: only the listed columns plus
    ``attempt_id`` cross the network. Copies are identical, so a hash
    ``distinct`` over the projection gives one row per attempt;
    ``dropDuplicates(["attempt_id"])`` would keep ``first()`` of each string
    column, which Spark plans as a sort-based aggregate with two sorts.
    """
    if columns:
        cols = ["attempt_id"] + [c for c in columns if c != "attempt_id"]
        df = df.select(*cols)
    return df.distinct()


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeated rows once (used for stored detector verdicts)."""
    return df.distinct()
