"""Ordered lookups within a group: next row and first row.

``next_in_sequence`` is the skew-safe form of
``lead(...).over(Window.partitionBy(key).orderBy(time, tie))``.  A plain window
puts every row of a key into one task; when one patient holds a large share of
all admissions that task becomes the straggler of the whole job.  Here rows are
windowed per (key, time bucket); the last row of each bucket then looks up the
first row of the next non-empty bucket of its key.  That second window runs
over one row per (key, bucket), whose size is bounded by the time span divided
by the bucket width, not by the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bucket used for rows whose ordering time is null: after every real bucket.
NULL_TIME_BUCKET = 2**62


def time_bucket(ts: Column | str, bucket_days: int) -> Column:
    """Index of the ``bucket_days``-wide calendar bucket holding ``ts`` (null stays null)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_date(F.to_date(t)) / F.lit(bucket_days)).cast("bigint")


def next_in_sequence(df: DataFrame, by: Sequence[str], time: str, tie: str,
                     carry: Sequence[str], prefix: str = "next_",
                     bucket_days: int = 30) -> DataFrame:
    """Add ``prefix + c`` for each ``carry`` column, taken from the following row.

    Rows of one ``by`` group are ordered by ``time`` ascending (nulls last) and
    then ``tie``; the last row of a group gets nulls.
    """
    b = "_seq_bucket"
    payload = F.struct(*[F.col(c).alias(c) for c in carry])
    d = df.withColumn(b, F.coalesce(time_bucket(time, bucket_days), F.lit(NULL_TIME_BUCKET)))
    w = Window.partitionBy(*by, b).orderBy(F.col(time).asc_nulls_last(), F.col(tie).asc())
    d = (d.withColumn("_seq_next", F.lead(payload).over(w))
          .withColumn("_seq_rank", F.row_number().over(w)))

    heads = d.where(F.col("_seq_rank") == 1).select(*by, b, payload.alias("_seq_head"))
    w2 = Window.partitionBy(*by).orderBy(F.col(b).asc())
    follow = heads.select(*by, b, F.lead("_seq_head").over(w2).alias("_seq_follow"))

    out = d.join(follow, [*by, b], "left")
    nxt = F.coalesce(F.col("_seq_next"), F.col("_seq_follow"))
    out = out.select(*df.columns, *[nxt[c].alias(prefix + c) for c in carry])
    return out


def first_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column],
                    values: Sequence[str]) -> DataFrame:
    """One row per ``by`` group holding ``values`` of its first row by ``order``.

    ``order`` is a list of ascending sort expressions; put ``c.isNull()`` in
    front of a nullable ``c`` to sort its nulls last.  Built on ``min`` of a
    struct, so it aggregates partially before the shuffle and a hot group costs
    no more than any other.
    """
    key = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                   *[F.col(v).alias(v) for v in values])
    best = F.min(key).alias("_first")
    return df.groupBy(*by).agg(best).select(*by, *[F.col("_first")[v].alias(v) for v in values])
