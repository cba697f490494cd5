"""Echocardiograms: study times, matching to admissions, files and rollup.

Echo rows are DICOM files that repeat their study's columns (time, note).  A
study matches every cohort admission of its patient whose closed stay holds
the parsed study time; each file row of the study follows it.  A study
without files has one row with a null path: it counts as a study with zero
files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episodic.functions.timeparse import parse_time_text
from episodic.operators.joins import left_join_known_keys
from episodic.operators.intervals import DEFAULT_BUCKET_DAYS, interval_join
from episodic.operators.rollup import RollupSpec, distinct_sorted, project, sorted_rows
from episodic.plans.codes import cohort_intervals
from episodic.plans.notes import matched_notes, text_by_note_id
from episodic.sources.output import job_tables
from episodic.sources.tables import Tables

DETAIL_COLUMNS = ("subject_id", "hadm_id", "study_id", "echo_time", "note_id", "note_charttime",
                  "echo_dicom_path", "echo_note_text")

ECHO_LISTS = {
    "matched_echo_study_ids": "bigint", "matched_echo_study_times": "timestamp_ntz",
    "matched_echo_linked_note_ids": "string", "matched_echo_note_charttimes": "timestamp_ntz",
    "matched_echo_dicom_paths": "string",
}
ECHO_ROLLUP = RollupSpec(key="hadm_id", lists=ECHO_LISTS,
                         counts=("echo_study_count", "echo_dicom_count"), flags=("has_echo",))


# ---------------------------------------------------------------- frames

def echo_times(files: DataFrame) -> DataFrame:
    """Echo file rows with ``echo_time`` parsed from the study time text."""
    return files.withColumn("echo_time", parse_time_text("study_datetime"))


def match_echo_files(files: DataFrame, intervals: DataFrame,
                     bucket_days: int = DEFAULT_BUCKET_DAYS) -> DataFrame:
    """One row per (file row, containing cohort admission), repeated rows kept."""
    iv = intervals.select("subject_id", "hadm_id", "admittime", "dischtime")
    return interval_join(echo_times(files), iv, ["subject_id"], "echo_time", "admittime",
                         "dischtime", bucket_days)


def match_echo_studies(files: DataFrame, intervals: DataFrame,
                       bucket_days: int = DEFAULT_BUCKET_DAYS) -> DataFrame:
    """One row per distinct (subject, study, time) and containing cohort admission."""
    studies = echo_times(files).select("subject_id", "study_id", "echo_time").distinct()
    iv = intervals.select("subject_id", "hadm_id", "admittime", "dischtime")
    return interval_join(studies, iv, ["subject_id"], "echo_time", "admittime", "dischtime",
                         bucket_days).select("subject_id", "hadm_id", "study_id", "echo_time")


def detail_table(matched: DataFrame, note_texts: DataFrame) -> DataFrame:
    """Matched file rows with the study's note and that note's text."""
    texts = note_texts.select("note_id", F.col("text").alias("echo_note_text"))
    return (left_join_known_keys(matched, texts, "note_id")
            .withColumnRenamed("dicom_filepath", "echo_dicom_path")
            .select(*DETAIL_COLUMNS))


def echo_rollup_frame(details: DataFrame) -> DataFrame:
    """Per admission: study, time and note sets, file paths in order, counts."""
    rows = sorted_rows([F.col("echo_time"), F.col("study_id"), F.col("echo_dicom_path")],
                       {"path": F.col("echo_dicom_path")})
    g = details.groupBy("hadm_id").agg(
        distinct_sorted("study_id").alias("matched_echo_study_ids"),
        distinct_sorted("echo_time").alias("matched_echo_study_times"),
        distinct_sorted("note_id").alias("matched_echo_linked_note_ids"),
        distinct_sorted("note_charttime").alias("matched_echo_note_charttimes"),
        rows.alias("_rows"),
        F.count("echo_dicom_path").cast("int").alias("echo_dicom_count"))
    return g.select(
        "hadm_id", "matched_echo_study_ids", "matched_echo_study_times",
        "matched_echo_linked_note_ids", "matched_echo_note_charttimes",
        project("_rows", "path").alias("matched_echo_dicom_paths"),
        F.size("matched_echo_study_ids").cast("int").alias("echo_study_count"),
        "echo_dicom_count", F.lit(1).alias("has_echo"))


def echo_details(tables: Tables, intervals: DataFrame | None = None,
                 note_texts: DataFrame | None = None) -> DataFrame:
    iv = cohort_intervals(tables) if intervals is None else intervals
    texts = text_by_note_id(matched_notes(tables, iv)) if note_texts is None else note_texts
    return detail_table(match_echo_files(tables.echo_files, iv), texts)


# ---------------------------------------------------------------- queries over a folder

def echo_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed study time of every echo file row."""
    return echo_times(Tables(spark, data_dir).echo_files).select(
        "subject_id", "study_id", "dicom_filepath", "echo_time")


def echo_admission_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Echo studies matched to every containing cohort admission."""
    t = Tables(spark, data_dir)
    return match_echo_studies(t.echo_files, cohort_intervals(t))


def matched_echo_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the matched echo files with the study's note and its text."""
    return job_tables(spark, data_dir, "echo").save("matched_echo_details", echo_details(Tables(spark, data_dir)))


def echo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per admission, lists of matched echo studies, notes and files."""
    return echo_rollup_frame(echo_details(Tables(spark, data_dir)))
