"""Continuous care episodes: overlapping stays of a patient taken together.

A transfer or a double entry gives a patient two admissions at once.  Seen one by
one, the second looks like a readmission, or hides a real one.  Episodes join such
stays, and readmission is then counted from one episode to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episodic.operators.intervals import chain_starts
from episodic.operators.sequence import next_in_sequence
from episodic.sources.tables import Tables

MICROSECONDS_PER_DAY = 86_400_000_000


def _microseconds(time: str) -> F.Column:
    return F.unix_micros(F.col(time).cast("timestamp"))


def merge_stays(admissions: DataFrame, horizon_days: int = 30) -> DataFrame:
    """One row per care episode, with the time to the patient's next one.

    A stay ends when it begins if its discharge is unknown or earlier.  Stays that
    overlap or touch, directly or through others, form one episode; ``hadm_ids``
    lists them by (admittime, hadm_id).  ``days_to_next_episode`` is exact and null
    for the last episode; ``readmission_30d`` is 1 if it is at most
    ``horizon_days``.  Stays without an admission time are left out.
    """
    stays = admissions.where("admittime is not null").select(
        "subject_id", "hadm_id", "admittime", F.greatest("admittime", "dischtime").alias("stay_end"))
    episodes = (
        chain_starts(stays, ["subject_id"], "admittime", "stay_end", out="episode_start")
        .groupBy("subject_id", "episode_start")
        .agg(F.max("stay_end").alias("episode_end"),
             F.array_sort(F.collect_list(F.struct("admittime", "hadm_id"))).alias("stays")))
    ordered = next_in_sequence(episodes, ["subject_id"], "episode_start", "episode_end", ["episode_start"])
    gap = (_microseconds("next_episode_start") - _microseconds("episode_end")) / MICROSECONDS_PER_DAY
    return ordered.select(
        "subject_id", "episode_start", "episode_end", F.col("stays.hadm_id").alias("hadm_ids"),
        gap.alias("days_to_next_episode"),
        F.when(gap <= horizon_days, 1).otherwise(0).alias("readmission_30d"))


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Care episodes of every patient with 30-day readmission between them."""
    return merge_stays(Tables(spark, data_dir).admissions)
