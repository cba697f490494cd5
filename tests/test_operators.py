"""Skew-safe operators against brute-force forms, on data with one hot key.

Rows are random but seeded; one patient holds a third of everything and has
heavily overlapping stays, plus null and reversed bounds.
"""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from episodic.operators.intervals import (candidate_lists, first_containing, interval_join,
                                          overlapping_pairs)
from episodic.operators.sequence import first_per_group, next_in_sequence
from tests.oracle import normalized

BASE = dt.datetime(2150, 1, 1)


def _stays(rng, n):
    rows = []
    for h in range(n):
        subject = 1 if rng.random() < 0.34 else rng.randint(2, 30)
        start = BASE + dt.timedelta(hours=rng.randint(0, 24 * 400))
        end = start + dt.timedelta(hours=rng.randint(-24, 24 * 60))
        if rng.random() < 0.05:
            start = None
        if rng.random() < 0.05:
            end = None
        if rng.random() < 0.05 and start is not None:
            start = start.replace(hour=0, minute=0)
        rows.append((subject, 1000 + h, start, end))
    return rows


def _events(rng, n):
    rows = []
    for e in range(n):
        subject = 1 if rng.random() < 0.34 else rng.randint(2, 30)
        t = BASE + dt.timedelta(minutes=rng.randint(0, 60 * 24 * 460))
        rows.append((subject, e, None if rng.random() < 0.05 else t))
    return rows


def _frames(spark, seed=7):
    rng = random.Random(seed)
    stays = spark.createDataFrame(_stays(rng, 400),
                                  "subject_id long, hadm_id long, admittime timestamp_ntz, "
                                  "dischtime timestamp_ntz")
    events = spark.createDataFrame(_events(rng, 1500),
                                   "subject_id long, event_id long, t timestamp_ntz")
    return stays, events


def test_interval_join_equals_brute_force(spark):
    stays, events = _frames(spark)
    got = interval_join(events, stays, ["subject_id"], "t", "admittime", "dischtime", 7)
    want = events.alias("e").join(
        stays.alias("s"),
        (F.col("e.subject_id") == F.col("s.subject_id"))
        & (F.col("s.admittime") <= F.col("e.t")) & (F.col("e.t") <= F.col("s.dischtime")))
    cols = ["event_id", "hadm_id"]
    assert normalized(got.select(*cols).collect()) == normalized(
        want.select("e.event_id", "s.hadm_id").collect())


def test_first_containing_equals_brute_force(spark):
    stays, events = _frames(spark, seed=11)
    lists = candidate_lists(stays, ["subject_id"], "admittime", "dischtime",
                            ["admittime", "hadm_id"], [], 7)
    got = first_containing(events, lists, ["subject_id"], "t", "admittime", "dischtime", 7)
    got = got.select("event_id", F.col("_first")["hadm_id"].alias("hadm_id"))
    hits = events.alias("e").join(
        stays.alias("s"),
        (F.col("e.subject_id") == F.col("s.subject_id"))
        & (F.col("s.admittime") <= F.col("e.t")) & (F.col("e.t") <= F.col("s.dischtime")))
    w = Window.partitionBy("e.event_id").orderBy("s.admittime", "s.hadm_id")
    best = hits.select("e.event_id", "s.hadm_id", F.row_number().over(w).alias("rn")) \
        .where("rn = 1").drop("rn")
    want = events.join(best, "event_id", "left").select("event_id", "hadm_id")
    assert normalized(got.collect()) == normalized(want.collect())


def test_next_in_sequence_equals_plain_window(spark):
    stays, _ = _frames(spark, seed=3)
    # ties on admittime and null admittimes included
    stays = stays.union(stays.select("subject_id", (F.col("hadm_id") + 5000).alias("hadm_id"),
                                     "admittime", "dischtime").where("hadm_id % 7 = 0"))
    got = next_in_sequence(stays, ["subject_id"], "admittime", "hadm_id",
                           ["hadm_id", "admittime"], bucket_days=5)
    w = Window.partitionBy("subject_id").orderBy(F.col("admittime").asc_nulls_last(), "hadm_id")
    want = stays.select("*", F.lead("hadm_id").over(w).alias("next_hadm_id"),
                        F.lead("admittime").over(w).alias("next_admittime"))
    cols = ["hadm_id", "next_hadm_id", "next_admittime"]
    assert normalized(got.select(*cols).collect()) == normalized(want.select(*cols).collect())


def test_overlapping_pairs_equal_self_join(spark):
    stays, _ = _frames(spark, seed=5)
    got = overlapping_pairs(stays, ["subject_id"], "hadm_id", "admittime", "dischtime", 7)
    # greatest and least skip nulls, so the brute force keeps only stays with both bounds
    known = stays.where("admittime IS NOT NULL AND dischtime IS NOT NULL")
    a, b = known.alias("a"), known.alias("b")
    start = F.greatest("a.admittime", "b.admittime")
    end = F.least("a.dischtime", "b.dischtime")
    want = a.join(b, (F.col("a.subject_id") == F.col("b.subject_id"))
                  & (F.col("a.hadm_id") < F.col("b.hadm_id"))).where(start <= end).select(
        "a.subject_id", "a.hadm_id", F.col("b.hadm_id").alias("other_hadm_id"),
        start.alias("overlap_start"), end.alias("overlap_end"))
    assert normalized(got.collect()) == normalized(want.collect())


def test_first_per_group_nulls_last_and_ties(spark):
    df = spark.createDataFrame(
        [(1, 30, None), (1, 20, BASE), (1, 10, BASE), (2, 5, None), (2, 4, None),
         (3, 9, BASE + dt.timedelta(days=1)), (3, 8, BASE + dt.timedelta(days=2))],
        "hadm_id long, stay_id long, intime timestamp_ntz")
    got = first_per_group(df, ["hadm_id"], [F.col("intime").isNull(), F.col("intime"),
                                             F.col("stay_id")], ["stay_id"])
    assert sorted((r.hadm_id, r.stay_id) for r in got.collect()) == [(1, 10), (2, 4), (3, 9)]


def test_nested_stays_leave_short_candidate_lists(spark):
    # made-up patient: 3,000 stays inside one long one, and a later one that ends after it
    day = dt.datetime(2150, 1, 3)
    stays = [(1, 0, day, day + dt.timedelta(hours=90)), (1, 9999, day + dt.timedelta(hours=80), day + dt.timedelta(hours=95))]
    stays += [(1, i, day + dt.timedelta(minutes=i), day + dt.timedelta(minutes=i + 60)) for i in range(1, 3001)]
    iv = spark.createDataFrame(stays, "subject_id long, hadm_id long, admittime timestamp_ntz, dischtime timestamp_ntz")
    lists = candidate_lists(iv, ["subject_id"], "admittime", "dischtime", order=["admittime", "hadm_id"], payload=[])
    assert max(len(r["_candidates"]) for r in lists.collect()) == 2
    times = [(1, day + dt.timedelta(hours=h)) for h in range(-2, 100, 3)]
    events = spark.createDataFrame(times, "subject_id long, t timestamp_ntz")
    for r in first_containing(events, lists, ["subject_id"], "t", "admittime", "dischtime").collect():
        want = min(((s, h) for _, h, s, e in stays if s <= r["t"] <= e), default=None)
        assert (r["_first"] and (r["_first"]["admittime"], r["_first"]["hadm_id"])) == want
