"""ECGs: time parsing, matching to admissions, note links and rollup.

An ECG matches every cohort admission of its patient whose closed stay holds
its parsed time.  Each match then fans out over the ECG's note links (0, 1
or 2 per ECG, repeated links kept); an ECG without links keeps one row.
Linked note text comes from the notes matched to the cohort.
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
from episodic.sources.tables import ECG_MEASUREMENTS, ECG_REPORTS, Tables

MEASUREMENT_COLUMNS = ("subject_id", "study_id", "cart_id", "ecg_time", *ECG_REPORTS,
                       "bandwidth", "filtering", *ECG_MEASUREMENTS, "hadm_id")
DETAIL_COLUMNS = ("subject_id", "hadm_id", "study_id", "cart_id", "ecg_time", "ecg_waveform_path",
                  "note_id", "note_seq", "charttime", *ECG_REPORTS, "bandwidth", "filtering",
                  *ECG_MEASUREMENTS, "ecg_note_text")

# List names of the measurements: plural, except the axes.
MEASUREMENT_LISTS = {
    "rr_interval": "rr_intervals", "p_onset": "p_onsets", "p_end": "p_ends",
    "qrs_onset": "qrs_onsets", "qrs_end": "qrs_ends", "t_end": "t_ends",
    "p_axis": "p_axis", "qrs_axis": "qrs_axis", "t_axis": "t_axis",
}

ECG_LISTS = {
    "matched_ecg_study_ids": "bigint", "matched_ecg_cart_ids": "bigint",
    "matched_ecg_times": "timestamp_ntz", "matched_ecg_waveform_paths": "string",
    "matched_ecg_linked_note_ids": "string", "matched_ecg_note_charttimes": "timestamp_ntz",
    "matched_ecg_bandwidths": "string", "matched_ecg_filterings": "string",
    **{f"matched_ecg_{v}": "bigint" for v in MEASUREMENT_LISTS.values()},
    **{f"matched_ecg_{r}": "string" for r in ECG_REPORTS},
}
ECG_ROLLUP = RollupSpec(key="hadm_id", lists=ECG_LISTS, counts=("ecg_count",),
                        flags=("has_ecg",))


# ---------------------------------------------------------------- frames

def ecg_times(records: DataFrame) -> DataFrame:
    """ECG rows with ``ecg_time`` parsed from its text (unreadable gives null)."""
    return records.withColumn("ecg_time", parse_time_text("ecg_time"))


def match_ecgs(records: DataFrame, intervals: DataFrame,
               bucket_days: int = DEFAULT_BUCKET_DAYS) -> DataFrame:
    """One row per (ECG, containing cohort admission) with the ECG's columns."""
    iv = intervals.select("subject_id", "hadm_id", "admittime", "dischtime")
    return interval_join(ecg_times(records), iv, ["subject_id"], "ecg_time", "admittime",
                         "dischtime", bucket_days)


def with_links(matched: DataFrame, links: DataFrame) -> DataFrame:
    """Fan matched ECGs out over their note links; an ECG without links keeps one row."""
    lk = links.select("subject_id", "study_id", "note_id", "note_seq", "charttime")
    return matched.join(lk, ["subject_id", "study_id"], "left")


def measurement_table(linked: DataFrame) -> DataFrame:
    """The ECG's own values (time parsed) per fanned-out row, plus the admission."""
    return linked.select(*MEASUREMENT_COLUMNS)


def detail_table(linked: DataFrame, note_texts: DataFrame) -> DataFrame:
    """Fanned-out rows with waveform path, link and the linked note's text."""
    texts = note_texts.select("note_id", F.col("text").alias("ecg_note_text"))
    return (left_join_known_keys(linked, texts, "note_id")
            .withColumnRenamed("path", "ecg_waveform_path")
            .select(*DETAIL_COLUMNS))


def ecg_rollup_frame(details: DataFrame) -> DataFrame:
    """Per admission: id sets and per-row lists in (ecg_time, study_id) order, count."""
    values = {"cart_id": F.col("cart_id"), "ecg_time": F.col("ecg_time"),
              "path": F.col("ecg_waveform_path"), "bandwidth": F.col("bandwidth"),
              "filtering": F.col("filtering"),
              **{m: F.col(m) for m in ECG_MEASUREMENTS}, **{r: F.col(r) for r in ECG_REPORTS}}
    g = details.groupBy("hadm_id").agg(
        sorted_rows([F.col("ecg_time"), F.col("study_id")], values).alias("_rows"),
        distinct_sorted("study_id").alias("matched_ecg_study_ids"),
        distinct_sorted("note_id").alias("matched_ecg_linked_note_ids"),
        distinct_sorted("charttime").alias("matched_ecg_note_charttimes"),
        F.count("cart_id").cast("int").alias("ecg_count"))
    return g.select(
        "hadm_id", "matched_ecg_study_ids",
        project("_rows", "cart_id").alias("matched_ecg_cart_ids"),
        project("_rows", "ecg_time").alias("matched_ecg_times"),
        project("_rows", "path").alias("matched_ecg_waveform_paths"),
        "matched_ecg_linked_note_ids", "matched_ecg_note_charttimes",
        project("_rows", "bandwidth").alias("matched_ecg_bandwidths"),
        project("_rows", "filtering").alias("matched_ecg_filterings"),
        *[project("_rows", m).alias(f"matched_ecg_{lst}") for m, lst in MEASUREMENT_LISTS.items()],
        *[project("_rows", r).alias(f"matched_ecg_{r}") for r in ECG_REPORTS],
        "ecg_count", F.lit(1).alias("has_ecg"))


def linked_ecgs(tables: Tables, intervals: DataFrame | None = None) -> DataFrame:
    iv = cohort_intervals(tables) if intervals is None else intervals
    return with_links(match_ecgs(tables.ecg_records, iv), tables.ecg_note_links)


def ecg_details(tables: Tables, intervals: DataFrame | None = None,
                note_texts: DataFrame | None = None) -> DataFrame:
    iv = cohort_intervals(tables) if intervals is None else intervals
    texts = text_by_note_id(matched_notes(tables, iv)) if note_texts is None else note_texts
    return detail_table(linked_ecgs(tables, iv), texts)


# ---------------------------------------------------------------- queries over a folder

def ecg_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed recording time of every ECG."""
    return ecg_times(Tables(spark, data_dir).ecg_records).select("study_id", "subject_id",
                                                                 "ecg_time")


def ecg_admission_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """ECGs matched to every containing cohort admission."""
    t = Tables(spark, data_dir)
    return match_ecgs(t.ecg_records, cohort_intervals(t)).select(
        "subject_id", "hadm_id", "study_id", "ecg_time")


def matched_ecg_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the measurements and statements of matched ECGs, fanned out by note links."""
    return job_tables(spark, data_dir, "ecg").save("matched_ecg_measurements", measurement_table(linked_ecgs(Tables(spark, data_dir))))


def matched_ecg_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the matched ECGs with waveform path, linked note and its text."""
    return job_tables(spark, data_dir, "ecg").save("matched_ecg_details", ecg_details(Tables(spark, data_dir)))


def ecg_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per admission, lists of matched ECGs, links, measurements and statements."""
    return ecg_rollup_frame(ecg_details(Tables(spark, data_dir)))
