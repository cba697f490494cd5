"""Quick-run samples: a fixed set of patients, and the first report rows.

A quick run keeps the first patients by id with all of their rows in every
table, so every later step sees complete histories.  The sample of subject
ids is a top-k of at most ``size`` values, a proven small bound, so it is
broadcast into the semi-joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episodic.operators.joins import materialize
from episodic.plans.build import build_dataset
from episodic.sources.output import run_folder
from episodic.plans.cxr import matched_images, report_table
from episodic.sources.tables import Tables

SUBJECT_SAMPLE_SIZE = 100
REPORT_SAMPLE_SIZE = 20

ADMISSION_COLUMNS = ("hadm_id", "subject_id", "admittime", "dischtime", "deathtime",
                     "admission_type", "discharge_location", "hospital_expire_flag")
REPORT_ORDER = ("subject_id", "hadm_id", "study_id", "cxr_time", "cxr_report_path")


def first_subjects(admissions: DataFrame, size: int = SUBJECT_SAMPLE_SIZE) -> DataFrame:
    """The ``size`` smallest distinct subject ids of the admissions."""
    return (admissions.select("subject_id").where(F.col("subject_id").isNotNull()).distinct()
            .orderBy("subject_id").limit(size))


def sample_tables(tables: Tables, size: int = SUBJECT_SAMPLE_SIZE) -> Tables:
    """A catalogue restricted to the first ``size`` patients of the admissions."""
    return tables.restrict_subjects(F.broadcast(first_subjects(tables.admissions, size)))


def first_report_rows(reports: DataFrame, size: int = REPORT_SAMPLE_SIZE) -> DataFrame:
    """The first ``size`` report rows by (subject, admission, study, time, path)."""
    return reports.orderBy(*[F.col(c).asc_nulls_first() for c in REPORT_ORDER]).limit(size)


# ---------------------------------------------------------------- queries over a folder

def debug_subject_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions of the first 100 patients by id, unchanged."""
    return sample_tables(Tables(spark, data_dir)).admissions.select(*ADMISSION_COLUMNS)


def debug_report_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 matched X-ray report rows, for a quick check run."""
    t = Tables(spark, data_dir)
    path = F.col("report_path").alias("cxr_report_path")
    keys = matched_images(t).select("subject_id", "hadm_id", "study_id", "cxr_time", path).distinct()
    few = materialize(first_report_rows(keys).withColumnRenamed("cxr_report_path", "report_path"))
    named = few.select(F.col("report_path").alias("path")).distinct()  # no more than the sample has rows
    return report_table(few, t.report_files.join(F.broadcast(named), "path", "left_semi"))


def debug_cohort_build_run(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """The full build over the first 100 patients only, for a quick check run.

    Every subject-keyed input is restricted to the sampled patients before any
    step runs, so each table of the quick run is complete for those patients.
    """
    out = out_dir or run_folder(spark, data_dir, "debug_cohort_build")
    return build_dataset(sample_tables(Tables(spark, data_dir)), out)
