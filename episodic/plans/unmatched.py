"""Events of cohort patients that no admission of the cohort took, with the reason.

Matching drops such events silently.  This report tells bad times apart from
events of other stays and from outpatient events, so that a rise in one of them
is seen before a model is trained without the data.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episodic.operators.intervals import candidate_lists, first_containing
from episodic.operators.joins import materialize
from episodic.plans import cxr, ecg, echo
from episodic.plans.codes import cohort_diagnoses, cohort_intervals
from episodic.plans.notes import assignment_lookup
from episodic.sources.tables import Tables


def timed_events(tables: Tables) -> DataFrame:
    """Every note, X-ray image, ECG and echo study: modality, subject, id, time and stored admission."""
    none = F.lit(None).cast("bigint")
    studies = echo.echo_times(tables.echo_files).select("subject_id", "study_id", "echo_time").distinct()
    parts = [
        ("note", tables.notes, "note_id", "charttime", F.col("hadm_id")),
        ("cxr", cxr.image_times(tables.cxr_images), "dicom_id", "cxr_time", none),
        ("ecg", ecg.ecg_times(tables.ecg_records), "study_id", "ecg_time", none),
        ("echo", studies, "study_id", "echo_time", none),
    ]
    return functools.reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("modality"), "subject_id", F.col(ident).cast("string").alias("event_id"),
                  F.col(time).alias("event_time"), own.alias("own_hadm_id"))
        for name, df, ident, time, own in parts])


def events_without_admission(events: DataFrame, intervals: DataFrame, admissions: DataFrame) -> DataFrame:
    """The ``events`` that get none of the ``intervals``, each with a reason.

    Notes may also fall back to their stored admission, as in the assignment of
    notes.  ``no_time``: the event has no readable time; ``other_admission``: the
    time lies in a stay outside the cohort; ``outside_stays``: it lies in none.
    Repeated events are kept.
    """
    keys = ["subject_id", "own_hadm_id", "event_time"]
    # without a time and a stored admission nothing can match; such events may be many
    hopeless = F.col("event_time").isNull() & F.col("own_hadm_id").isNull()
    some = events.where(~hopeless)
    lookup = assignment_lookup(some.select("subject_id", "own_hadm_id", F.col("event_time").alias("charttime")).distinct(), intervals)
    taken = lookup.select("subject_id", "own_hadm_id", F.col("charttime").alias("event_time")).alias("t")
    same = functools.reduce(lambda a, b: a & b, [F.col(f"e.{c}").eqNullSafe(F.col(f"t.{c}")) for c in keys])
    left = some.alias("e").join(taken, same, "left_anti").unionByName(events.where(hopeless))
    stays = candidate_lists(admissions, ["subject_id"], "admittime", "dischtime", order=["admittime", "hadm_id"], payload=[])
    placed = first_containing(left, stays, ["subject_id"], "event_time", "admittime", "dischtime", out="stay")
    reason = (F.when(F.col("event_time").isNull(), "no_time").when(F.col("stay").isNotNull(), "other_admission")
              .otherwise("outside_stays"))
    return placed.select("modality", "subject_id", "event_id", "event_time", reason.alias("reason"))


def unmatched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of cohort patients that ended under no cohort admission."""
    t = Tables(spark, data_dir)
    patients = materialize(cohort_diagnoses(t).select("subject_id").distinct())
    events = timed_events(t).join(patients, "subject_id", "left_semi")
    return events_without_admission(events, materialize(cohort_intervals(t)), t.admissions)
