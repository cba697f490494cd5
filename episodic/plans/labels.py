"""Outcome labels per admission and per diagnosis.

Per admission: in-hospital mortality (the recorded flag), death within 30 days
of discharge, and readmission within 30 days - to hospital, and to hospital
with an ICU stay.  Each label comes with its time anchors.  Gaps are exact
(microseconds); a gap counts when it is above zero and at most 30 days, and is
reported as whole days rounded half to even.

Labels are then fanned out to diagnosis grain, the grain of every later
cohort table: an admission's labels repeat on each of its coded diagnoses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episodic.functions.gaps import whole_days, within_horizon
from episodic.functions.timeparse import date_to_midnight
from episodic.operators.joins import attach_by_key
from episodic.operators.sequence import (NULL_TIME_BUCKET, first_per_group, next_in_sequence,
                                         time_bucket)
from episodic.sources.output import job_tables
from episodic.sources.tables import Tables

HORIZON_DAYS = 30

LABEL_COLUMNS = ("mortality_in_hospital", "mortality_30d", "readmission_30d_hosp",
                 "readmission_30d_icu")

ADMISSION_LABEL_COLUMNS = (
    "subject_id", "hadm_id", "admittime", "dischtime", "dod", "final_death_date",
    "days_disch_to_death", "curr_stay_id", "next_hadm_id", "next_admittime",
    "days_to_next_admission", "next_stay_id", *LABEL_COLUMNS,
)

DIAGNOSIS_COLUMNS = ("subject_id", "hadm_id", "seq_num", "icd_code", "icd_version", "long_title")

TIME_ANCHOR_COLUMNS = (
    "admittime", "dischtime", "dod", "final_death_date", "days_disch_to_death",
    "curr_stay_id", "next_hadm_id", "next_admittime", "days_to_next_admission", "next_stay_id",
)

DIAGNOSIS_DETAIL_COLUMNS = (*DIAGNOSIS_COLUMNS, *LABEL_COLUMNS, *TIME_ANCHOR_COLUMNS)


# ---------------------------------------------------------------- frames

def first_stays(icustays: DataFrame) -> DataFrame:
    """First ICU stay per admission: earliest ``intime``, null times last, then lowest ``stay_id``."""
    return first_per_group(
        icustays, ["hadm_id"],
        [F.col("intime").isNull(), F.col("intime"), F.col("stay_id")],
        ["stay_id", "intime"])


def next_admissions(admissions: DataFrame, carry: tuple[str, ...] = ("hadm_id", "admittime"),
                    ) -> DataFrame:
    """Each admission with ``next_*`` copies of ``carry`` from the patient's following admission.

    Order within a patient is ``admittime`` ascending with nulls last, then
    ``hadm_id``; every admission counts, whatever its discharge or overlap.
    """
    return next_in_sequence(admissions, ["subject_id"], "admittime", "hadm_id", list(carry))


def patient_death_dates(patients: DataFrame) -> DataFrame:
    """``subject_id`` with ``dod`` as the midnight of the recorded date."""
    return patients.select("subject_id", date_to_midnight("dod").alias("dod"))


def with_mortality(adm: DataFrame, patients: DataFrame) -> DataFrame:
    """Add ``dod``, ``final_death_date``, ``days_disch_to_death``, both mortality flags.

    The patient's death date is attached per (patient, discharge-time bucket),
    so a patient with a large share of all admissions is spread over many
    tasks instead of one.
    """
    spread = F.coalesce(time_bucket("dischtime", 30), F.lit(NULL_TIME_BUCKET))
    d = attach_by_key(adm, patient_death_dates(patients), "subject_id", spread)
    final = F.coalesce(F.col("deathtime"), F.col("dod"))
    return d.withColumns({
        "final_death_date": final,
        "days_disch_to_death": whole_days(F.col("dischtime"), final),
        "mortality_in_hospital": F.col("hospital_expire_flag").cast("int"),
        "mortality_30d": within_horizon(F.col("dischtime"), final, HORIZON_DAYS),
    })


def with_readmission(adm: DataFrame, icustays: DataFrame) -> DataFrame:
    """Add current and next first ICU stay, next admission and both readmission flags.

    The first stay is attached before the next-admission lookup and carried
    along with it, so ``next_stay_id`` needs no second join.
    """
    stays = first_stays(icustays).select("hadm_id", F.col("stay_id").alias("curr_stay_id"))
    d = adm.join(stays, "hadm_id", "left")
    d = next_admissions(d, carry=("hadm_id", "admittime", "curr_stay_id"))
    d = d.withColumnRenamed("next_curr_stay_id", "next_stay_id")
    hosp = within_horizon(F.col("dischtime"), F.col("next_admittime"), HORIZON_DAYS)
    return d.withColumns({
        "days_to_next_admission": whole_days("dischtime", "next_admittime"),
        "readmission_30d_hosp": hosp,
        "readmission_30d_icu": F.when((hosp == 1) & F.col("next_stay_id").isNotNull(), 1)
                                .otherwise(0).cast("int"),
    })


def admission_labels(admissions: DataFrame, patients: DataFrame, icustays: DataFrame) -> DataFrame:
    """One row per admission with all four labels and their anchors."""
    adm = admissions.select("hadm_id", "subject_id", "admittime", "dischtime", "deathtime",
                            "hospital_expire_flag")
    d = with_readmission(adm, icustays)
    d = with_mortality(d, patients)
    return d.select(*ADMISSION_LABEL_COLUMNS)


def titled_diagnoses(diagnoses: DataFrame, titles: DataFrame) -> DataFrame:
    """Diagnoses with the dictionary title of exactly their (code, version).

    No cleaning is applied to the codes.  The dictionary is a file-backed
    dimension: the planner broadcasts it while its size statistics stay under
    the broadcast threshold and plans a sort-merge join beyond it.
    """
    t = titles.select("icd_code", "icd_version", "long_title").dropDuplicates(
        ["icd_code", "icd_version"])
    return (diagnoses.select("subject_id", "hadm_id", "seq_num", "icd_code", "icd_version")
            .join(t, ["icd_code", "icd_version"], "left")
            .select(*DIAGNOSIS_COLUMNS))


def diagnosis_details(diagnoses: DataFrame, labels: DataFrame) -> DataFrame:
    """Diagnosis rows (titled) with the labels and anchors of their admission.

    Admissions without diagnoses do not appear; diagnoses without an
    admission keep null labels.
    """
    return diagnoses.join(labels, ["subject_id", "hadm_id"], "left").select(*DIAGNOSIS_DETAIL_COLUMNS)


# ---------------------------------------------------------------- queries over a folder

def first_icu_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ICU stay of each admission that has a stay."""
    return first_stays(Tables(spark, data_dir).icustays)


def next_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each admission with the patient's following admission and its admit time."""
    adm = Tables(spark, data_dir).admissions.select("hadm_id", "subject_id", "admittime")
    return next_admissions(adm).select("hadm_id", "subject_id", "admittime", "next_hadm_id",
                                       "next_admittime")


def mortality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-hospital mortality, death date and 30-day post-discharge mortality per admission."""
    t = Tables(spark, data_dir)
    adm = t.admissions.select("hadm_id", "subject_id", "dischtime", "deathtime",
                              "hospital_expire_flag")
    return with_mortality(adm, t.patients).select(
        "hadm_id", "subject_id", "dischtime", "dod", "final_death_date", "days_disch_to_death",
        "mortality_in_hospital", "mortality_30d")


def readmission_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next admission and 30-day hospital and ICU readmission flags per admission."""
    t = Tables(spark, data_dir)
    adm = t.admissions.select("hadm_id", "subject_id", "admittime", "dischtime")
    return with_readmission(adm, t.icustays).select(
        "hadm_id", "subject_id", "admittime", "dischtime", "next_hadm_id", "next_admittime",
        "days_to_next_admission", "next_stay_id", "readmission_30d_hosp", "readmission_30d_icu")


def admission_outcome_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four outcome labels with their time anchors, one row per admission."""
    t = Tables(spark, data_dir)
    return admission_labels(t.admissions, t.patients, t.icustays)


def diagnosis_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each coded diagnosis with its dictionary title (exact match)."""
    t = Tables(spark, data_dir)
    return titled_diagnoses(t.diagnoses, t.icd_titles)


def diagnosis_label_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the diagnosis-grain labels with every time anchor of the admission."""
    t = Tables(spark, data_dir)
    labels = admission_labels(t.admissions, t.patients, t.icustays)
    return job_tables(spark, data_dir, "diagnosis_labels").save(
        "diagnosis_label_details", diagnosis_details(titled_diagnoses(t.diagnoses, t.icd_titles), labels))


def diagnosis_outcome_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the diagnosis-grain tables: the four labels with code and title, and the details."""
    details = diagnosis_label_details(spark, data_dir)
    return job_tables(spark, data_dir, "diagnosis_labels").save(
        "diagnosis_outcome_labels", details.select(*DIAGNOSIS_COLUMNS, *LABEL_COLUMNS))
