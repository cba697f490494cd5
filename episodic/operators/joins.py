"""Join helpers: broadcast only behind a size check.

Two kinds of check are used.  File-backed dimension tables (code titles,
category rules) are left to the planner: it broadcasts a side only when its
size statistics are under ``spark.sql.autoBroadcastJoinThreshold`` and plans a
sort-merge join otherwise, and adaptive execution re-checks sizes at run
time.  Derived sets without reliable statistics are materialised and counted
with :func:`bounded_broadcast` before they are marked for broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast.  Dimension rows here are
# short (codes, titles, rule bounds), so a million rows stays well under the
# memory an executor gives a broadcast relation.
MAX_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The count stops after ``max_rows + 1`` rows, so the check is cheap for
    small sides.  Larger sides are returned unmarked and Spark plans a
    shuffled join; adaptive execution can still switch strategies at run time.
    Callers pass dimension tables or small derived tables that were
    materialised, so the count does not recompute an expensive plan.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def materialize(df: DataFrame, eager: bool = True) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint.

    The checkpoint lives in the session's checkpoint folder (see
    ``episodic.session.shared_dir``), which on a cluster is shared storage,
    so the data survives the loss of an executor.
    """
    from episodic.session import shared_dir

    shared_dir(df.sparkSession)
    return df.checkpoint(eager=eager)


def attach_by_key(big: DataFrame, small: DataFrame, key: str, spread: Column) -> DataFrame:
    """Left-join a one-row-per-``key`` table onto a large table whose key may be hot.

    A plain shuffled join on ``key`` sends every row of a hot key to one task.
    Here the large side is split by ``spread`` (for instance a time bucket),
    the small row of each key is copied to exactly the (key, spread) pairs that
    occur - a table bounded by the number of such pairs, not by the rows - and
    the join runs on (key, spread).
    """
    s = "_spread"
    b = big.withColumn(s, spread)
    pairs = b.select(key, s).distinct()
    copies = pairs.join(small, key, "inner")
    return b.join(copies, [key, s], "left").drop(s)


def left_join_known_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left.join(right, key, "left")`` for a text key that is often null on the left.

    A shuffled outer join hashes every null key to the same task, so a column
    that is often null (a note link an ECG may not have) turns into one hot
    partition.  Null keys can never match; here such rows join on a text of
    their own that starts with a NUL character, which spreads them out.
    """
    own = F.concat(F.lit("\0"), F.xxhash64(*left.columns).cast("string"))
    known = right.withColumnRenamed(key, "_key")
    return left.withColumn("_key", F.coalesce(key, own)).join(known, "_key", "left").drop("_key")
