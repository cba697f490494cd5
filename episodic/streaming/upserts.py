"""Tables kept current while new rows arrive batch by batch.

Every function takes the table as it is and a batch, and returns the table as it
should be; the caller writes that as an ordinary new table.  Batches may be split
and ordered in any way and may come again.

Matched notes keep one version per note id: the one with the earliest readable
``storetime``, then the smallest text.  Outcome labels are recomputed for every
patient a batch touches, because a new admission changes its predecessor's next
admission and readmission flags, and a new ICU stay changes first stays.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episodic.functions.timeparse import parse_time_text
from episodic.operators.joins import materialize
from episodic.operators.merge import merge_rows
from episodic.plans.codes import cohort_intervals
from episodic.plans.labels import admission_labels
from episodic.plans.notes import assign_notes
from episodic.sources.output import TableWriter, job_tables
from episodic.sources.tables import Tables

UPSERT_NOTE_COLUMNS = ("note_id", "subject_id", "hadm_id", "note_type", "charttime", "storetime", "text")


def merge_notes(current: DataFrame | None, batch: DataFrame, intervals: DataFrame) -> DataFrame:
    """The matched notes after a batch of notes rows; ``hadm_id`` is the assigned admission."""
    stored_at = parse_time_text("storetime")
    assigned = assign_notes(batch, intervals).select(*UPSERT_NOTE_COLUMNS)
    return merge_rows(current, assigned, "note_id", [stored_at.isNull(), stored_at, F.col("text")])


@dataclass(frozen=True)
class LabelTables:
    """All admissions and ICU stays that have arrived, and the labels of the admissions."""

    admissions: DataFrame | None = None
    icustays: DataFrame | None = None
    labels: DataFrame | None = None


def merge_arrivals(current: LabelTables | None, admissions: DataFrame, icustays: DataFrame, patients: DataFrame,
                   out: TableWriter) -> LabelTables:
    """Write the tables as they are after a batch of admissions and one of ICU stays, each of which may be empty."""
    known = current or LabelTables()
    arrived = out.save("admissions", merge_rows(known.admissions, admissions, "hadm_id"))
    stays = out.save("icustays", merge_rows(known.icustays, icustays, "stay_id"))
    named = arrived.join(icustays.select("hadm_id").distinct(), "hadm_id", "left_semi")
    touched = materialize(admissions.select("subject_id").unionByName(named.select("subject_id")).dropna().distinct())
    theirs = arrived.join(touched, "subject_id", "left_semi").select(*arrived.columns)
    fresh = admission_labels(theirs, patients, stays.join(theirs.select("hadm_id"), "hadm_id", "left_semi"))
    return LabelTables(arrived, stays, out.save("labels", merge_rows(known.labels, fresh, "hadm_id").select(*fresh.columns)))


# ---------------------------------------------------------------- queries over a folder

def matched_note_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the discharge notes, then all others, into the table of matched notes."""
    t, out = Tables(spark, data_dir), job_tables(spark, data_dir, "note_upsert")
    intervals = out.save("cohort_intervals", cohort_intervals(t))
    discharge = F.col("note_type").eqNullSafe("DS")
    first = out.save("discharge_notes", merge_notes(None, t.notes.where(discharge), intervals))
    return out.save("matched_notes", merge_notes(first, t.notes.where(~discharge), intervals))


def admission_labels_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the admissions, then the ICU stays, into the table of outcome labels."""
    t = Tables(spark, data_dir)
    step = lambda name: job_tables(spark, data_dir, f"label_upsert_{name}")
    first = merge_arrivals(None, t.admissions, t.icustays.limit(0), t.patients, step("admissions"))
    return merge_arrivals(first, t.admissions.limit(0), t.icustays, t.patients, step("icustays")).labels
