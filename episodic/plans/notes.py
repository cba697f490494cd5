"""Clinical notes: assignment to one cohort admission, content table and rollup.

A note goes to at most one admission of its patient.  Candidates are the
patient's cohort admissions with both bounds known.  When the note's
``charttime`` lies inside candidates (bounds inclusive), it goes to the one
with the lowest (admittime, hadm_id) - a time match overrides the admission
id stored on the note.  Otherwise it falls back to its stored admission id
when that is a candidate; otherwise it is dropped.

The assignment depends only on (subject_id, stored hadm_id, charttime), so it
is computed once per distinct key - without the note text - and joined back
to the notes rows in a single shuffle of the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from episodic.functions.timeparse import parse_time_text
from episodic.operators.intervals import DEFAULT_BUCKET_DAYS, candidate_lists, first_containing
from episodic.operators.rollup import RollupSpec, distinct_sorted, project, sorted_rows
from episodic.plans.codes import cohort_intervals
from episodic.sources.output import job_tables
from episodic.sources.tables import Tables

NOTE_CONTENT_COLUMNS = ("subject_id", "hadm_id", "note_id", "note_type", "charttime",
                        "storetime", "text")

NOTE_ROLLUP = RollupSpec(
    key="hadm_id",
    lists={"matched_note_ids": "string", "matched_note_types": "string",
           "matched_note_times": "timestamp_ntz"},
    counts=("note_count",), flags=("has_note",))


# ---------------------------------------------------------------- frames

def note_candidates(intervals: DataFrame) -> DataFrame:
    """Cohort intervals that can take notes: both bounds known."""
    return (intervals.where(F.col("admittime").isNotNull() & F.col("dischtime").isNotNull())
            .select("subject_id", "hadm_id", "admittime", "dischtime"))


def own_admission_key(own: str, salt: str) -> Column:
    """The stored admission id as a join key.

    Rows without one get keys after ``salt``: they match nothing, and a patient
    with many of them does not fill one task.
    """
    return F.coalesce(F.col(own).cast("string"), F.concat(F.lit("none "), F.col(salt).cast("string")), F.lit("none"))


def own_admissions(candidates: DataFrame) -> DataFrame:
    """The candidates a note may fall back to, by (subject_id, ``_own_key``)."""
    return (candidates.select("subject_id", F.col("hadm_id").cast("string").alias("_own_key"))
            .distinct().withColumn("_own_ok", F.lit(True)))


def assignment_lookup(keys: DataFrame, intervals: DataFrame,
                      bucket_days: int = DEFAULT_BUCKET_DAYS) -> DataFrame:
    """Assigned admission for note keys (subject_id, own_hadm_id, charttime).

    Returns the keys that get an admission, with ``hadm_id`` set to it.  Works
    on any DataFrame of keys, batch or micro-batch.
    """
    cand = note_candidates(intervals)
    lists = candidate_lists(cand, ["subject_id"], "admittime", "dischtime",
                            order=["admittime", "hadm_id"], payload=[], bucket_days=bucket_days)
    timed = first_containing(keys, lists, ["subject_id"], "charttime", "admittime", "dischtime",
                             bucket_days=bucket_days, out="_hit")
    both = timed.withColumn("_own_key", own_admission_key("own_hadm_id", "charttime")).join(
        own_admissions(cand), ["subject_id", "_own_key"], "left")
    assigned = F.coalesce(F.col("_hit")["hadm_id"],
                          F.when(F.col("_own_ok"), F.col("own_hadm_id")))
    return (both.withColumn("hadm_id", assigned).where(F.col("hadm_id").isNotNull())
            .select("subject_id", "own_hadm_id", "charttime", "hadm_id"))


def assign_notes(notes: DataFrame, intervals: DataFrame,
                 bucket_days: int = DEFAULT_BUCKET_DAYS) -> DataFrame:
    """Notes rows that get an admission: their columns, ``own_hadm_id`` and assigned ``hadm_id``.

    Repeated rows stay repeated; notes of patients outside the cohort drop out.
    """
    n = notes.withColumnRenamed("hadm_id", "own_hadm_id")
    keys = n.select("subject_id", "own_hadm_id", "charttime").distinct()
    look = assignment_lookup(keys, intervals, bucket_days).alias("k")
    cond = ((F.col("n.subject_id") == F.col("k.subject_id"))
            & F.col("n.own_hadm_id").eqNullSafe(F.col("k.own_hadm_id"))
            & F.col("n.charttime").eqNullSafe(F.col("k.charttime")))
    return (n.alias("n").join(look, cond, "inner")
            .select(*[F.col(f"n.{c}") for c in n.columns], F.col("k.hadm_id").alias("hadm_id")))


def note_content(assigned: DataFrame) -> DataFrame:
    """The matched note table: the assigned admission replaces the stored one."""
    return assigned.select(*NOTE_CONTENT_COLUMNS)


def text_by_note_id(matched: DataFrame) -> DataFrame:
    """One text per matched ``note_id``.

    The row with the earliest readable ``storetime`` wins (unreadable or null
    last), then the smallest text in binary order.  Built on ``min`` of a
    struct, so each partition keeps one candidate per note before the shuffle.
    """
    st = parse_time_text("storetime")
    best = F.min(F.struct(st.isNull().alias("a"), st.alias("b"), F.col("text").alias("text")))
    return matched.groupBy("note_id").agg(best.alias("_b")).select("note_id", "_b.text")


def note_rollup_frame(matched: DataFrame) -> DataFrame:
    """Per admission: note ids and times by (charttime nulls last, note_id), types, count."""
    rows = sorted_rows([F.col("charttime").isNull(), F.col("charttime"), F.col("note_id")],
                       {"note_id": F.col("note_id"), "charttime": F.col("charttime")})
    g = matched.groupBy("hadm_id").agg(rows.alias("_rows"),
                                       distinct_sorted("note_type").alias("matched_note_types"),
                                       F.count(F.lit(1)).cast("int").alias("note_count"))
    return g.select(
        "hadm_id",
        project("_rows", "note_id", drop_nulls=False).alias("matched_note_ids"),
        "matched_note_types",
        project("_rows", "charttime", drop_nulls=False).alias("matched_note_times"),
        "note_count", F.lit(1).alias("has_note"))


def matched_notes(tables: Tables, intervals: DataFrame | None = None) -> DataFrame:
    """Matched note content straight from the raw tables."""
    iv = cohort_intervals(tables) if intervals is None else intervals
    return note_content(assign_notes(tables.notes, iv))


# ---------------------------------------------------------------- queries over a folder

def note_admission_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cohort patient's note with the one cohort admission it is assigned to."""
    t = Tables(spark, data_dir)
    a = assign_notes(t.notes, cohort_intervals(t))
    return a.select("note_id", "subject_id", "own_hadm_id", "hadm_id", "charttime")


def matched_note_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cohort notes with text, each under its assigned admission."""
    return job_tables(spark, data_dir, "notes").save("matched_note_content", matched_notes(Tables(spark, data_dir)))


def note_text_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text per matched note id, for linked ECG and echo notes."""
    return text_by_note_id(matched_notes(Tables(spark, data_dir)))


def note_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per admission, the assigned notes as lists with a count and flag."""
    return note_rollup_frame(matched_notes(Tables(spark, data_dir)))
