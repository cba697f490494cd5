"""Point-in-interval joins and interval overlap, bucketed by time.

Events meet intervals of the same key (a patient) whose closed range
``[start, end]`` contains the event time.  Joining on the key alone would
compare every event of a patient with every stay of that patient, which is
quadratic for a patient who holds a large share of the data.  Instead each
interval is copied into every calendar bucket it touches and each event goes
to the one bucket of its time; the equi-join runs on (key, bucket) and the
range test is a residual condition of that join.  Work then grows with the
number of intervals that overlap an event's bucket, not with the patient's
whole history.  Each (event, interval) pair meets in exactly one bucket, so no
de-duplication is needed.

Intervals with a null bound or an end before the start contain no time and
are left out.  The bucket width is a parameter: wider buckets mean fewer
interval copies, narrower ones fewer candidates per event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from episodic.operators.sequence import time_bucket

DEFAULT_BUCKET_DAYS = 7
_B = "_ivl_bucket"


def explode_buckets(intervals: DataFrame, start: str, end: str,
                    bucket_days: int = DEFAULT_BUCKET_DAYS) -> DataFrame:
    """Copy each proper interval into every bucket it touches (column ``_ivl_bucket``)."""
    s, e = F.col(start), F.col(end)
    proper = intervals.where(s.isNotNull() & e.isNotNull() & (s <= e))
    return proper.withColumn(
        _B, F.explode(F.sequence(time_bucket(s, bucket_days), time_bucket(e, bucket_days))))


def interval_join(events: DataFrame, intervals: DataFrame, on: Sequence[str], time: str,
                  start: str, end: str, bucket_days: int = DEFAULT_BUCKET_DAYS) -> DataFrame:
    """Every (event, interval) pair with equal ``on`` keys and ``start <= time <= end``.

    All matches are kept: an event inside two overlapping intervals appears
    under each.  Events with a null time match nothing.  Apart from ``on``,
    the two sides must not share column names.
    """
    ev = events.where(F.col(time).isNotNull()).withColumn(_B, time_bucket(time, bucket_days))
    iv = explode_buckets(intervals, start, end, bucket_days)
    joined = ev.join(iv, [*on, _B], "inner")
    return joined.where((F.col(start) <= F.col(time)) & (F.col(time) <= F.col(end))).drop(_B)


def candidate_lists(intervals: DataFrame, on: Sequence[str], start: str, end: str,
                    order: Sequence[str], payload: Sequence[str],
                    bucket_days: int = DEFAULT_BUCKET_DAYS) -> DataFrame:
    """Per (key, bucket), the intervals touching the bucket as a sorted list.

    Each list element is a struct of ``order`` fields, ``start``, ``end`` and
    ``payload`` fields, sorted by ``order``.  If that order begins with
    ``start``, an interval that ends no later than one before it lies inside
    that one and can never be the first match, so it is left out.
    """
    iv = explode_buckets(intervals, start, end, bucket_days)
    if order[0] == start:
        before = Window.partitionBy(*on, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        reached = F.max(end).over(before)
        iv = iv.withColumn("_reached", reached).where(F.col("_reached").isNull() | (F.col(end) > F.col("_reached")))
    fields = [*order, *[c for c in (start, end, *payload) if c not in order]]
    elem = F.struct(*[F.col(c).alias(c) for c in fields])
    return iv.groupBy(*on, _B).agg(F.array_sort(F.collect_list(elem)).alias("_candidates"))


def first_containing(events: DataFrame, candidates: DataFrame, on: Sequence[str], time: str,
                     start: str, end: str, bucket_days: int = DEFAULT_BUCKET_DAYS,
                     out: str = "_first") -> DataFrame:
    """Add ``out``: the first candidate (in list order) whose range holds ``time``.

    ``candidates`` comes from :func:`candidate_lists` with the same bucket
    width.  Every interval containing a time touches that time's bucket, so
    the first match in the bucket's list is the first match overall.  Events
    with a null time, or with no containing interval, get null.  This is a
    stateless equi-join, usable on a stream against a static candidate table.
    """
    ev = events.withColumn(_B, time_bucket(time, bucket_days))
    joined = ev.join(candidates, [*on, _B], "left")
    hits = F.expr(f"filter(_candidates, c -> c.`{start}` <= `{time}` AND `{time}` <= c.`{end}`)")
    return joined.withColumn(out, F.try_element_at(hits, F.lit(1))).drop(_B, "_candidates")


def overlapping_pairs(intervals: DataFrame, on: Sequence[str], ident: str, start: str, end: str,
                      bucket_days: int = DEFAULT_BUCKET_DAYS) -> DataFrame:
    """Pairs of intervals of equal keys whose closed ranges overlap.

    Returns ``on``, ``ident``, ``other_<ident>``, ``overlap_start`` (the later
    start) and ``overlap_end`` (the earlier end), one row per pair with
    ``ident < other_<ident>``.  A pair is emitted only in the bucket of its
    overlap start, which lies inside both intervals, so each pair appears once.
    """
    left = explode_buckets(intervals.select(*on, ident, start, end), start, end, bucket_days)
    other = f"other_{ident}"
    right = left.select(*on, _B, F.col(ident).alias(other), F.col(start).alias("_o_start"),
                        F.col(end).alias("_o_end"))
    pairs = left.join(right, [*on, _B], "inner").where(F.col(ident) < F.col(other))
    ostart = F.greatest(F.col(start), F.col("_o_start"))
    oend = F.least(F.col(end), F.col("_o_end"))
    pairs = pairs.where((ostart <= oend) & (time_bucket(ostart, bucket_days) == F.col(_B)))
    return pairs.select(*on, ident, other, ostart.alias("overlap_start"),
                        oend.alias("overlap_end"))


def chain_starts(intervals: DataFrame, by: Sequence[str], start: str, end: str,
                 bucket_days: int = 30, out: str = "chain_start") -> DataFrame:
    """Add ``out``: where the chain of overlapping or touching intervals begins that each one belongs to.

    In the order of starts, an interval begins a chain if it starts after every
    earlier one has ended.  A plain running maximum per key would put all of a
    patient's stays into one task, so it runs per (key, time bucket) and takes the
    maximum of all earlier buckets from a table with one row for each.  ``start``
    and ``end`` must be known, and ``end`` not before ``start``.
    """
    b = "_chain_bucket"

    def with_earlier(df: DataFrame, value: str, name: str) -> DataFrame:
        """``name``: the largest ``value`` of all earlier buckets of the key."""
        w = Window.partitionBy(*by).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
        tops = df.groupBy(*by, b).agg(F.max(value).alias("_top"))
        return df.join(tops.select(*by, b, F.max("_top").over(w).alias(name)), [*by, b])

    within = Window.partitionBy(*by, b).orderBy(start)
    d = with_earlier(intervals.withColumn(b, time_bucket(start, bucket_days)), end, "_reached")
    reached = F.greatest("_reached", F.max(end).over(within.rowsBetween(Window.unboundedPreceding, -1)))
    d = d.withColumn("_first", F.when(reached.isNull() | (F.col(start) > reached), F.col(start)))
    d = with_earlier(d, "_first", "_open")
    # of intervals with one start only one may be marked, so all of them look at each other
    last = F.max("_first").over(within.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return d.select(*intervals.columns, F.coalesce(last, "_open").alias(out))
