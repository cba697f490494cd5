"""Inputs for risk models, and survival of patients by cardiovascular category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from episodic.functions.timeparse import parse_time_text
from episodic.plans.codes import build_cohort, cohort_intervals
from episodic.plans.cxr import match_images
from episodic.plans.ecg import match_ecgs
from episodic.plans.echo import match_echo_studies
from episodic.plans.labels import with_mortality
from episodic.plans.notes import assign_notes
from episodic.sources.tables import CXR_FINDINGS, ECG_MEASUREMENTS, Tables

# The value that an ECG machine writes for a measurement it could not take.
NOT_MEASURED = 29999


def follow_up(cohort: DataFrame, deaths: DataFrame, days_after: int = 365) -> DataFrame:
    """Per category and patient, the full days of follow-up (``day``) and whether a death ended them (``died``).

    Follow-up starts at the first discharge with the category.  ``deaths`` has one
    row per admission with ``subject_id``, ``dischtime`` and ``final_death_date``.  A
    patient counts as seen until ``days_after`` days after the last discharge;
    later deaths are unknown to the curve.  Patients without a discharge, or
    dead by then, are left out.
    """
    starts = cohort.groupBy("cvd_coarse_category", "subject_id").agg(F.min("dischtime").alias("start"))
    ends = deaths.groupBy("subject_id").agg(
        F.min("final_death_date").alias("death"), (F.max("dischtime") + F.make_dt_interval(F.lit(days_after))).alias("seen_until"))
    return (starts.join(ends, "subject_id").where("start is not null and (death is null or death > start)")
            .select("cvd_coarse_category", "subject_id", F.timestamp_diff("DAY", "start", F.least("death", "seen_until")).alias("day"),
                    F.coalesce(F.col("death") <= F.col("seen_until"), F.lit(False)).alias("died")))


def survival_curve(patients: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate per category from :func:`follow_up` rows, one row per day with a death.

    Patients are counted per day first, so the windows hold one row per day of a
    category, however many patients there are.
    """
    days = patients.groupBy("cvd_coarse_category", "day").agg(F.count("*").alias("n"), F.count_if("died").alias("deaths"))
    by_day = Window.partitionBy("cvd_coarse_category").orderBy("day")
    at_risk = days.withColumn("at_risk", F.sum("n").over(by_day.rowsBetween(0, Window.unboundedFollowing))).where("deaths > 0")
    survival = F.product(1 - F.col("deaths") / F.col("at_risk")).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    return at_risk.select("cvd_coarse_category", "day", "at_risk", "deaths", survival.alias("survival"))


def early_features(tables: Tables, intervals: DataFrame, hours: int = 48) -> DataFrame:
    """What was known of each admission ``hours`` after it began, and whether the patient died in hospital.

    Admissions that ended by then, or lack a time, give no row.  X-rays, ECGs and
    echocardiograms are known from their own time, so they are matched to the
    first hours of the stay only.  A note is known once it is stored; it is assigned among all
    ``intervals`` first, as a later note is.  Measurements and findings are the
    latest ones known.
    """
    early = intervals.withColumn("prediction_time", F.col("admittime") + F.make_dt_interval(hours=F.lit(hours))).where("dischtime > prediction_time")
    opening = early.select("subject_id", "hadm_id", "admittime", F.col("prediction_time").alias("dischtime"))

    def latest(column: str, known: str, *order: str) -> F.Column:
        return F.max(F.when(F.expr(known), F.struct(*order, column)))[column].alias(column)

    stored_at = assign_notes(tables.notes.drop("text"), intervals).select("hadm_id", "note_id", parse_time_text("storetime").alias("stored"))
    notes = (stored_at.join(early.select("hadm_id", "prediction_time"), "hadm_id").where("stored <= prediction_time")
             .groupBy("hadm_id").agg(F.count_distinct("note_id").alias("note_count")))
    images = match_images(tables.cxr_images, opening).groupBy("hadm_id").agg(
        F.count_distinct("dicom_id").alias("cxr_image_count"),
        *[latest(c, f"{c} is not null", "cxr_time", "dicom_id") for c in CXR_FINDINGS])
    ecgs = match_ecgs(tables.ecg_records, opening).groupBy("hadm_id").agg(
        F.count_distinct("study_id").alias("ecg_count"),
        *[latest(c, f"{c} <> {NOT_MEASURED}", "ecg_time", "study_id") for c in ECG_MEASUREMENTS])
    echoes = match_echo_studies(tables.echo_files, opening).groupBy("hadm_id").agg(F.count_distinct("study_id").alias("echo_study_count"))

    rows = early.join(tables.admissions.select("hadm_id", F.col("hospital_expire_flag").alias("mortality_in_hospital")), "hadm_id")
    for known in (notes, images, ecgs, echoes):
        rows = rows.join(known, "hadm_id", "left")
    counts = [F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in ("note_count", "cxr_image_count", "ecg_count", "echo_study_count")]
    return rows.select("subject_id", "hadm_id", "prediction_time", "mortality_in_hospital", *counts, *ECG_MEASUREMENTS,
                       *[F.col(c).cast("int").alias(c) for c in CXR_FINDINGS])


# ---------------------------------------------------------------- queries over a folder

def early_risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known of each cohort admission 48 hours after it began, for predicting death in hospital."""
    t = Tables(spark, data_dir)
    return early_features(t, cohort_intervals(t))


def survival_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival after the first discharge with each coarse cardiovascular category."""
    t = Tables(spark, data_dir)
    return survival_curve(follow_up(build_cohort(t), with_mortality(t.admissions, t.patients)))
