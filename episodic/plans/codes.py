"""Cardiovascular code categories and the diagnosis-grain cohort.

The rule table gives, per level (``coarse`` and ``fine``), ordered categories
with ICD-9 and ICD-10 code ranges as text.  Every distinct (code, version) of
the diagnoses is classified once per level by its first matching rule; the
cohort is the set of labelled diagnoses whose code has a coarse category.
Codes with only a fine category are not in the cohort; codes with a coarse
and no fine category are, with a null fine category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episodic.functions.codes import clean_code, code_prefix
from episodic.operators.classify import classify_codes, expand_range_rules
from episodic.operators.joins import bounded_broadcast, materialize
from episodic.plans.labels import (DIAGNOSIS_DETAIL_COLUMNS, LABEL_COLUMNS, admission_labels,
                                   titled_diagnoses)
from episodic.sources.output import job_tables
from episodic.sources.tables import Tables

CATEGORY_COLUMNS = ("cvd_coarse_category", "cvd_fine_category")
COHORT_COLUMNS = (*DIAGNOSIS_DETAIL_COLUMNS, *CATEGORY_COLUMNS)
LEVELS = {"coarse": "cvd_coarse_category", "fine": "cvd_fine_category"}
VERSION_CELLS = {9: "icd9_code", 10: "icd10_code"}


# ---------------------------------------------------------------- frames

def rule_ranges(rules: DataFrame) -> DataFrame:
    """The rule table as ordered code ranges, one row per rule, version and alternative."""
    return expand_range_rules(rules, VERSION_CELLS)


def code_category_table(diagnoses: DataFrame, rules: DataFrame) -> DataFrame:
    """Coarse and fine category of every distinct (icd_code, icd_version), nulls included."""
    return classify_codes(diagnoses, rule_ranges(rules), LEVELS)


def cohort_codes(categories: DataFrame) -> DataFrame:
    """Codes with a coarse category, materialised and broadcast when small.

    The set is bounded by the distinct codes in use, which is tiny next to the
    diagnosis rows; broadcasting it keeps the large diagnosis table from being
    shuffled (and skewed) by code.
    """
    kept = categories.where(F.col("cvd_coarse_category").isNotNull())
    return bounded_broadcast(materialize(kept))


def cohort_rows(titled: DataFrame, labels: DataFrame, categories: DataFrame) -> DataFrame:
    """Cardiovascular cohort at diagnosis grain, repeated rows kept.

    Diagnoses are filtered by category before the (shuffled) join to the
    admission labels, so only cohort rows travel.
    """
    kept = titled.join(cohort_codes(categories), ["icd_code", "icd_version"], "inner")
    return kept.join(labels, ["subject_id", "hadm_id"], "left").select(*COHORT_COLUMNS)


def cohort_from_details(details: DataFrame, categories: DataFrame) -> DataFrame:
    """The cohort from already labelled diagnosis rows: keep those with a coarse category."""
    return (details.join(cohort_codes(categories), ["icd_code", "icd_version"], "inner")
            .select(*COHORT_COLUMNS))


def admission_intervals(cohort: DataFrame) -> DataFrame:
    """Distinct (subject_id, hadm_id, admittime, dischtime) of the cohort."""
    return cohort.select("subject_id", "hadm_id", "admittime", "dischtime").distinct()


def cohort_diagnoses(tables: Tables) -> DataFrame:
    """Diagnoses with a coarse category, with both categories but no outcome labels."""
    categories = code_category_table(tables.diagnoses, tables.category_rules)
    return tables.diagnoses.join(cohort_codes(categories), ["icd_code", "icd_version"], "inner")


def cohort_intervals(tables: Tables) -> DataFrame:
    """Cohort admission intervals straight from diagnoses, rules and admissions.

    Matching events needs only which admissions are in the cohort and their
    bounds, so the labels (and their windows) are not computed here.
    Diagnoses whose admission is unknown give an interval with null bounds.
    """
    keys = cohort_diagnoses(tables).select("subject_id", "hadm_id").distinct()
    adm = tables.admissions.select("subject_id", "hadm_id", "admittime", "dischtime")
    return keys.join(adm, ["subject_id", "hadm_id"], "left").select(
        "subject_id", "hadm_id", "admittime", "dischtime")


def build_cohort(tables: Tables) -> DataFrame:
    """The cohort straight from the raw tables."""
    labels = admission_labels(tables.admissions, tables.patients, tables.icustays)
    titled = titled_diagnoses(tables.diagnoses, tables.icd_titles)
    return cohort_rows(titled, labels, code_category_table(tables.diagnoses, tables.category_rules))


def per_admission_labels(cohort: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per (``by``, hadm_id) of the cohort with each label as 0/1 (null as 0)."""
    return (cohort.where(F.col("hadm_id").isNotNull())
            .groupBy(*by, "hadm_id")
            .agg(*[F.max(F.coalesce(F.col(c), F.lit(0))).alias(c) for c in LABEL_COLUMNS]))


# ---------------------------------------------------------------- queries over a folder

def category_rule_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category rule table as ordered code ranges."""
    return rule_ranges(Tables(spark, data_dir).category_rules)


def normalized_diagnosis_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each diagnosis with its cleaned code and three-character prefix."""
    d = Tables(spark, data_dir).diagnoses
    clean = clean_code("icd_code")
    return d.select("subject_id", "hadm_id", "seq_num", "icd_code", "icd_version",
                    clean.alias("clean_code"), code_prefix(clean).alias("code_prefix"))


def code_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coarse and fine category of every distinct diagnosis code and version."""
    t = Tables(spark, data_dir)
    return code_category_table(t.diagnoses, t.category_rules)


def cardiovascular_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled diagnoses whose code falls in a coarse cardiovascular category."""
    return job_tables(spark, data_dir, "cohort").save("cardiovascular_cohort", build_cohort(Tables(spark, data_dir)))


def cohort_admission_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct admission intervals of the cohort: the windows events are matched to."""
    return cohort_intervals(Tables(spark, data_dir))


def fine_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort diagnoses, admissions and patients per (coarse, fine) category pair."""
    return (cohort_diagnoses(Tables(spark, data_dir)).groupBy(*CATEGORY_COLUMNS)
            .agg(F.count(F.lit(1)).alias("diagnosis_rows"),
                 F.count_distinct("hadm_id").alias("admissions"),
                 F.count_distinct("subject_id").alias("subjects")))


def category_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coarse category: cohort admissions, patients and the rate of each label."""
    c = build_cohort(Tables(spark, data_dir))
    per_adm = per_admission_labels(c, ("cvd_coarse_category",))
    adm = per_adm.groupBy("cvd_coarse_category").agg(
        F.count(F.lit(1)).alias("admissions"),
        *[F.sum(c_).alias(f"_{c_}") for c_ in LABEL_COLUMNS])
    subjects = c.groupBy("cvd_coarse_category").agg(F.count_distinct("subject_id").alias("subjects"))
    out = subjects.join(adm, "cvd_coarse_category", "left").fillna(0, ["admissions"])
    rates = [F.try_divide(F.col(f"_{c_}").cast("double"), F.col("admissions")).alias(f"{c_}_rate")
             for c_ in LABEL_COLUMNS]
    return out.select("cvd_coarse_category", F.col("admissions").cast("bigint"), "subjects", *rates)


def cohort_label_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cohort admissions positive for each outcome label."""
    per_adm = per_admission_labels(build_cohort(Tables(spark, data_dir)))
    totals = per_adm.agg(F.count(F.lit(1)).alias("admissions"),
                         *[F.sum(c).alias(c) for c in LABEL_COLUMNS])
    stacked = totals.select("admissions", F.explode(F.array(*[
        F.struct(F.lit(c).alias("label"), F.coalesce(F.col(c), F.lit(0)).cast("bigint")
                 .alias("positives"))
        for c in LABEL_COLUMNS])).alias("_l"))
    return stacked.select("_l.label", "admissions", "_l.positives",
                          F.try_divide(F.col("_l.positives").cast("double"), F.col("admissions"))
                          .alias("rate"))


def dictionary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per code version, diagnoses and distinct codes that find no dictionary title."""
    t = Tables(spark, data_dir)
    keys = (t.icd_titles.select("icd_code", "icd_version").distinct()
            .withColumn("_titled", F.lit(True)))
    d = t.diagnoses.join(keys, ["icd_code", "icd_version"], "left")
    untitled = F.col("_titled").isNull()
    return d.groupBy("icd_version").agg(
        F.count(F.lit(1)).alias("diagnosis_rows"),
        F.sum(untitled.cast("bigint")).alias("untitled_rows"),
        F.count_distinct(F.when(untitled, F.col("icd_code"))).alias("untitled_codes"))
