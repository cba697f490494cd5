"""Chest X-rays: image times, matching to admissions, report texts and rollup.

An image's time comes from its DICOM date and time text.  It matches every
cohort admission of its patient whose closed stay contains that time, so an
image inside overlapping stays appears under each.  Report files are read
only for the studies of matched images.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episodic.functions.text import decode_utf8
from episodic.functions.timeparse import dicom_timestamp
from episodic.operators.intervals import DEFAULT_BUCKET_DAYS, interval_join
from episodic.operators.rollup import RollupSpec, distinct_sorted, project, sorted_rows
from episodic.plans.codes import cohort_intervals
from episodic.sources.output import job_tables
from episodic.sources.tables import CXR_FINDINGS, Tables

MATCH_COLUMNS = ("subject_id", "hadm_id", "study_id", "dicom_id", "cxr_time")
IMAGE_COLUMNS = (*MATCH_COLUMNS, "view_position", "cxr_image_path", *CXR_FINDINGS)
REPORT_COLUMNS = ("subject_id", "hadm_id", "study_id", "cxr_time", "report_text",
                  "cxr_report_path")

CXR_LISTS = {
    "matched_cxr_study_ids": "bigint", "matched_cxr_dicom_ids": "string",
    "matched_cxr_times": "timestamp_ntz", "matched_cxr_positions": "string",
    "matched_cxr_image_paths": "string", "matched_cxr_report_paths": "string",
    **{f"matched_cxr_{f}": "int" for f in CXR_FINDINGS},
}
CXR_ROLLUP = RollupSpec(key="hadm_id", lists=CXR_LISTS,
                        counts=("cxr_image_count", "cxr_study_count"), flags=("has_cxr",))


# ---------------------------------------------------------------- frames

def image_times(images: DataFrame) -> DataFrame:
    """Every image row with ``cxr_time`` from its DICOM date and time."""
    return images.withColumn("cxr_time", dicom_timestamp("study_date", "study_time"))


def match_images(images: DataFrame, intervals: DataFrame,
                 bucket_days: int = DEFAULT_BUCKET_DAYS) -> DataFrame:
    """One row per (image, containing cohort admission) with the image's columns."""
    iv = intervals.select("subject_id", "hadm_id", "admittime", "dischtime")
    return interval_join(image_times(images), iv, ["subject_id"], "cxr_time", "admittime",
                         "dischtime", bucket_days)


def image_table(matched: DataFrame) -> DataFrame:
    """The matched image table: view, image path and the 14 findings, unchanged."""
    return matched.select(*MATCH_COLUMNS, "view_position",
                          F.col("image_path").alias("cxr_image_path"), *CXR_FINDINGS)


def report_texts(images: DataFrame, report_files: DataFrame) -> DataFrame:
    """Text of each distinct report path named by an image.

    Decoded as UTF-8 with CRLF and lone CR turned into LF; an empty file gives
    ``""``; a missing or undecodable file gives null.  Files no image names
    are not read into the result.
    """
    paths = images.select(F.col("report_path")).where(F.col("report_path").isNotNull()).distinct()
    files = report_files.select(F.col("path").alias("report_path"), "content")
    return (paths.join(files, "report_path", "left")
            .select("report_path", decode_utf8("content").alias("report_text")))


def report_table(matched: DataFrame, report_files: DataFrame) -> DataFrame:
    """Report texts of matched studies, one row per distinct (admission, study, path, time)."""
    keys = matched.select("subject_id", "hadm_id", "study_id", "report_path", "cxr_time").distinct()
    texts = report_texts(keys, report_files)
    return keys.join(texts, "report_path", "left").select(
        "subject_id", "hadm_id", "study_id", "cxr_time", "report_text",
        F.col("report_path").alias("cxr_report_path"))


def cxr_rollup_frame(matched: DataFrame) -> DataFrame:
    """Per admission: study set, per-image lists in (cxr_time, dicom_id) order, counts."""
    values = {"dicom_id": F.col("dicom_id"), "cxr_time": F.col("cxr_time"),
              "view_position": F.col("view_position"), "image_path": F.col("image_path"),
              "report_path": F.col("report_path"),
              **{f: F.col(f).cast("int") for f in CXR_FINDINGS}}
    g = matched.groupBy("hadm_id").agg(
        sorted_rows([F.col("cxr_time"), F.col("dicom_id")], values).alias("_rows"),
        distinct_sorted("study_id").alias("matched_cxr_study_ids"),
        F.count("dicom_id").cast("int").alias("cxr_image_count"))
    return g.select(
        "hadm_id", "matched_cxr_study_ids",
        project("_rows", "dicom_id").alias("matched_cxr_dicom_ids"),
        project("_rows", "cxr_time").alias("matched_cxr_times"),
        project("_rows", "view_position").alias("matched_cxr_positions"),
        project("_rows", "image_path").alias("matched_cxr_image_paths"),
        project("_rows", "report_path").alias("matched_cxr_report_paths"),
        *[project("_rows", f).alias(f"matched_cxr_{f}") for f in CXR_FINDINGS],
        "cxr_image_count",
        F.size("matched_cxr_study_ids").cast("int").alias("cxr_study_count"),
        F.lit(1).alias("has_cxr"))


def matched_images(tables: Tables, intervals: DataFrame | None = None) -> DataFrame:
    iv = cohort_intervals(tables) if intervals is None else intervals
    return match_images(tables.cxr_images, iv)


# ---------------------------------------------------------------- queries over a folder

def cxr_image_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acquisition time of every X-ray image."""
    return image_times(Tables(spark, data_dir).cxr_images).select(
        "dicom_id", "subject_id", "study_id", "cxr_time")


def cxr_admission_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """X-ray images matched to every containing cohort admission."""
    return matched_images(Tables(spark, data_dir)).select(*MATCH_COLUMNS)


def matched_cxr_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the matched X-ray images with view, image path and findings."""
    return job_tables(spark, data_dir, "cxr").save("matched_cxr_images", image_table(matched_images(Tables(spark, data_dir))))


def report_text_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of the report file of every X-ray study."""
    t = Tables(spark, data_dir)
    return report_texts(t.cxr_images, t.report_files)


def matched_cxr_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report texts of X-ray studies matched to cohort admissions."""
    t = Tables(spark, data_dir)
    return job_tables(spark, data_dir, "cxr").save("matched_cxr_reports", report_table(matched_images(t), t.report_files))


def cxr_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per admission, lists of matched X-ray studies, images and findings."""
    return cxr_rollup_frame(matched_images(Tables(spark, data_dir)))
