"""The cohort with every modality attached, the final training tables and run statistics.

Rollups stay at admission grain until the end: the four per-admission
rollups are joined with each other on ``hadm_id`` and fanned out to the
diagnosis rows of the cohort once.  Admissions without a match get zero
counts, zero flags and empty lists.  The final tables keep only cohort rows of
admissions with at least one matched modality.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episodic.operators.rollup import attach_rollups
from episodic.plans import cxr, ecg, echo, notes
from episodic.plans.codes import (CATEGORY_COLUMNS, COHORT_COLUMNS, admission_intervals,
                                  build_cohort, code_category_table, cohort_from_details)
from episodic.plans.labels import DIAGNOSIS_COLUMNS, LABEL_COLUMNS
from episodic.sources.output import TableWriter, job_tables
from episodic.sources.tables import Tables

MODALITY_FLAGS = ("has_note", "has_cxr", "has_ecg", "has_echo")

FLAG_COUNT_COLUMNS = (
    "has_note", "note_count", "has_cxr", "cxr_study_count", "cxr_image_count",
    "has_ecg", "ecg_count", "has_echo", "echo_study_count", "echo_dicom_count",
)
TRAINING_LABEL_COLUMNS = (*DIAGNOSIS_COLUMNS, *CATEGORY_COLUMNS, *LABEL_COLUMNS,
                          *FLAG_COUNT_COLUMNS)
TRAINING_TIME_ANCHORS = (
    "admittime", "dischtime", "dod", "final_death_date", "days_disch_to_death",
    "next_hadm_id", "next_admittime", "days_to_next_admission", "curr_stay_id", "next_stay_id",
)

SPECS = {"note": notes.NOTE_ROLLUP, "cxr": cxr.CXR_ROLLUP, "ecg": ecg.ECG_ROLLUP,
         "echo": echo.ECHO_ROLLUP}
STAGES = ("cohort_with_notes", "cohort_with_cxr", "cohort_with_ecg", "cohort_with_all_modalities")
STAGE_MODALITIES = {
    "cohort_with_notes": ("note",),
    "cohort_with_cxr": ("note", "cxr"),
    "cohort_with_ecg": ("note", "cxr", "ecg"),
    "cohort_with_all_modalities": ("note", "cxr", "ecg", "echo"),
}


@dataclass
class ModalityTables:
    """Event tables and per-admission rollups of the four modalities."""

    notes: DataFrame          # matched note content
    cxr_matches: DataFrame    # matched images with every image column
    ecg_details: DataFrame
    echo_details: DataFrame
    rollups: dict[str, DataFrame]


def match_modalities(tables: Tables, intervals: DataFrame, out: TableWriter) -> ModalityTables:
    """Match all four modalities to the cohort intervals and roll them up.

    The matched notes are written, since ECG and echo rows look up texts in them.
    """
    matched = out.save("matched_note_content", notes.note_content(notes.assign_notes(tables.notes, intervals)))
    texts = notes.text_by_note_id(matched)
    images = cxr.match_images(tables.cxr_images, intervals)
    ecg_rows = ecg.detail_table(ecg.with_links(ecg.match_ecgs(tables.ecg_records, intervals),
                                               tables.ecg_note_links), texts)
    echo_rows = echo.detail_table(echo.match_echo_files(tables.echo_files, intervals), texts)
    rollups = {
        "note": notes.note_rollup_frame(matched),
        "cxr": cxr.cxr_rollup_frame(images),
        "ecg": ecg.ecg_rollup_frame(ecg_rows),
        "echo": echo.echo_rollup_frame(echo_rows),
    }
    return ModalityTables(matched, images, ecg_rows, echo_rows, rollups)


def cohort_with(cohort: DataFrame, rollups: dict[str, DataFrame], stage: str) -> DataFrame:
    """The cohort with the rollups of a stage's modalities on every diagnosis row."""
    mods = STAGE_MODALITIES[stage]
    return attach_rollups(cohort.select(*COHORT_COLUMNS), [(rollups[m], SPECS[m]) for m in mods])


def stage_columns(stage: str) -> list[str]:
    """Columns of a cohort stage table, in order."""
    return [*COHORT_COLUMNS, *[c for m in STAGE_MODALITIES[stage] for c in SPECS[m].columns]]


def stage_from_all(all_modalities: DataFrame, stage: str) -> DataFrame:
    """An earlier cohort stage as a projection of the all-modality table.

    Each rollup adds its own columns only, so dropping the later modalities'
    columns gives exactly the earlier stage; reading it from a written table
    then touches only those columns.
    """
    return all_modalities.select(*stage_columns(stage))


def any_modality(df: DataFrame) -> F.Column:
    """True when any modality flag is 1; absent or null flags count as 0."""
    cond = F.lit(False)
    for f in MODALITY_FLAGS:
        if f in df.columns:
            cond = cond | (F.coalesce(F.col(f), F.lit(0)) == 1)
    return cond


def training_labels(all_modalities: DataFrame) -> DataFrame:
    """Final labels: cohort rows of admissions with any matched modality."""
    kept = all_modalities.where(any_modality(all_modalities))
    return kept.select(*[c for c in TRAINING_LABEL_COLUMNS if c in kept.columns])


def training_details(all_modalities: DataFrame) -> DataFrame:
    """Final details: the label columns, time anchors and every ``matched_*`` list."""
    kept = all_modalities.where(any_modality(all_modalities))
    lists = [c for c in kept.columns if c.startswith("matched_")]
    cols = [*TRAINING_LABEL_COLUMNS, *TRAINING_TIME_ANCHORS, *lists]
    return kept.select(*[c for c in cols if c in kept.columns])


def written_cohort(tables: Tables, out: TableWriter) -> tuple[DataFrame, DataFrame]:
    """The cohort and its admission intervals, computed once and read back for every use."""
    cohort = out.save("cardiovascular_cohort", build_cohort(tables))
    return cohort, out.save("cohort_intervals", admission_intervals(cohort))


def multimodal_frames(tables: Tables, out: TableWriter) -> tuple[DataFrame, ModalityTables]:
    """The written cohort and the matched modalities, from the raw tables."""
    cohort, intervals = written_cohort(tables, out)
    return cohort, match_modalities(tables, intervals, out)


def stage_stats(name: str, df: DataFrame, approx: bool = False) -> DataFrame:
    """Rows, distinct non-null admissions and distinct patients of one table."""
    if approx:
        adm = F.approx_count_distinct("hadm_id", 0.01).cast("double")
        sub = F.approx_count_distinct("subject_id", 0.01).cast("double")
        names = ("approx_admissions", "approx_subjects")
    else:
        adm, sub = F.count_distinct("hadm_id"), F.count_distinct("subject_id")
        names = ("admissions", "subjects")
    return df.agg(F.count(F.lit(1)).alias("records"), adm.alias(names[0]),
                  sub.alias(names[1])).select(F.lit(name).alias("stage"), "*")


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def stage_frames(tables: Tables, out: TableWriter) -> dict[str, DataFrame]:
    """Every table of the cohort build by stage name; those that others build on are written."""
    from episodic.plans.labels import admission_labels, diagnosis_details, titled_diagnoses

    labels = admission_labels(tables.admissions, tables.patients, tables.icustays)
    details = out.save("diagnosis_label_details",
                       diagnosis_details(titled_diagnoses(tables.diagnoses, tables.icd_titles), labels))
    cats = code_category_table(tables.diagnoses, tables.category_rules)
    cohort = out.save("cardiovascular_cohort", cohort_from_details(details, cats))
    mods = match_modalities(tables, out.save("cohort_intervals", admission_intervals(cohort)), out)
    everything = out.save("cohort_with_all_modalities", cohort_with(cohort, mods.rollups, "cohort_with_all_modalities"))
    frames = {"admissions": tables.admissions, "diagnosis_label_details": details,
              "cardiovascular_cohort": cohort}
    for s in STAGES:
        frames[s] = stage_from_all(everything, s)
    frames["multimodal_training_labels"] = training_labels(everything)
    return frames


# ---------------------------------------------------------------- queries over a folder

def all_modalities(spark: SparkSession, data_dir: str, out: TableWriter) -> DataFrame:
    """The cohort with the lists, counts and flags of all four modalities, from the written cohort."""
    cohort, mods = multimodal_frames(Tables(spark, data_dir), out)
    return cohort_with(cohort, mods.rollups, "cohort_with_all_modalities")


def cohort_with_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cohort with note lists, counts and flag on every diagnosis row."""
    t, out = Tables(spark, data_dir), job_tables(spark, data_dir, "cohort_with_notes")
    cohort, intervals = written_cohort(t, out)
    rollup = notes.note_rollup_frame(notes.matched_notes(t, intervals))
    return out.save("cohort_with_notes", cohort_with(cohort, {"note": rollup}, "cohort_with_notes"))


def cohort_with_cxr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cohort with note and X-ray lists, counts and flags."""
    t, out = Tables(spark, data_dir), job_tables(spark, data_dir, "cohort_with_cxr")
    cohort, intervals = written_cohort(t, out)
    rollups = {"note": notes.note_rollup_frame(notes.matched_notes(t, intervals)),
               "cxr": cxr.cxr_rollup_frame(cxr.match_images(t.cxr_images, intervals))}
    return out.save("cohort_with_cxr", cohort_with(cohort, rollups, "cohort_with_cxr"))


def cohort_with_ecg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cohort with note, X-ray and ECG lists, counts and flags."""
    out = job_tables(spark, data_dir, "cohort_with_ecg")
    cohort, mods = multimodal_frames(Tables(spark, data_dir), out)
    return out.save("cohort_with_ecg", cohort_with(cohort, mods.rollups, "cohort_with_ecg"))


def cohort_with_all_modalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cohort with the lists, counts and flags of all four modalities."""
    out = job_tables(spark, data_dir, "cohort_with_all_modalities")
    return out.save("cohort_with_all_modalities", all_modalities(spark, data_dir, out))


def multimodal_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the final labels table: cohort diagnoses of admissions with any matched modality."""
    out = job_tables(spark, data_dir, "training_labels")
    return out.save("multimodal_training_labels", training_labels(all_modalities(spark, data_dir, out)))


def multimodal_training_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the final details table: labels, time anchors and all matched lists."""
    out = job_tables(spark, data_dir, "training_details")
    return out.save("multimodal_training_details", training_details(all_modalities(spark, data_dir, out)))


def event_admission_matches_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed events of every modality matched to their containing cohort admissions."""
    from episodic.plans.codes import cohort_intervals

    t = Tables(spark, data_dir)
    iv = cohort_intervals(t)
    c = cxr.match_images(t.cxr_images, iv).select(
        F.lit("cxr").alias("modality"), "subject_id", "hadm_id", "study_id",
        F.col("dicom_id").alias("event_id"), F.col("cxr_time").alias("event_time"))
    e = ecg.match_ecgs(t.ecg_records, iv).select(
        F.lit("ecg").alias("modality"), "subject_id", "hadm_id", "study_id",
        F.col("study_id").cast("string").alias("event_id"), F.col("ecg_time").alias("event_time"))
    h = echo.match_echo_studies(t.echo_files, iv).select(
        F.lit("echo").alias("modality"), "subject_id", "hadm_id", "study_id",
        F.col("study_id").cast("string").alias("event_id"), F.col("echo_time").alias("event_time"))
    return c.unionByName(e).unionByName(h)


def cohort_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, admissions and patients remaining at each stage of the cohort build."""
    frames = stage_frames(Tables(spark, data_dir), job_tables(spark, data_dir, "stage_counts"))
    return union_all([stage_stats(n, df) for n, df in frames.items()])


def approx_cohort_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage counts with approximate distinct admissions and patients (1% standard error)."""
    frames = stage_frames(Tables(spark, data_dir), job_tables(spark, data_dir, "approx_stage_counts"))
    return union_all([stage_stats(n, df, approx=True) for n, df in frames.items()])


def modality_match_counts_from(mods: ModalityTables, ecg_matches: DataFrame) -> DataFrame:
    """Matched rows, admissions, studies and files per modality."""
    null_long = F.lit(None).cast("bigint")
    parts = [
        mods.notes.agg(F.count(F.lit(1)).alias("matched_rows"),
                       F.count_distinct("hadm_id").alias("matched_admissions"))
        .select(F.lit("note").alias("modality"), "*", null_long.alias("studies"),
                null_long.alias("files")),
        mods.cxr_matches.agg(F.count(F.lit(1)).alias("matched_rows"),
                             F.count_distinct("hadm_id").alias("matched_admissions"),
                             F.count_distinct("study_id").alias("studies"))
        .select(F.lit("cxr").alias("modality"), "*", null_long.alias("files")),
        ecg_matches.agg(F.count(F.lit(1)).alias("matched_rows"),
                        F.count_distinct("hadm_id").alias("matched_admissions"),
                        F.count_distinct("study_id").alias("studies"))
        .select(F.lit("ecg").alias("modality"), "*", null_long.alias("files")),
        mods.echo_details.agg(F.count(F.lit(1)).alias("matched_rows"),
                              F.count_distinct("hadm_id").alias("matched_admissions"),
                              F.count_distinct("study_id").alias("studies"),
                              F.count_distinct("echo_dicom_path").alias("files"))
        .select(F.lit("echo").alias("modality"), "*"),
    ]
    return union_all(parts)


def modality_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched events, admissions, studies and files for each modality."""
    from episodic.plans.codes import cohort_intervals

    t = Tables(spark, data_dir)
    out = job_tables(spark, data_dir, "match_counts")
    iv = out.save("cohort_intervals", cohort_intervals(t))
    mods = match_modalities(t, iv, out)
    return modality_match_counts_from(mods, ecg.match_ecgs(t.ecg_records, iv))


def retention_from(cohort: DataFrame, final_labels: DataFrame) -> DataFrame:
    """Share of cohort admissions kept in the final table."""
    none = F.lit(None).cast("bigint")
    c = cohort.select(F.col("hadm_id").alias("c"), none.alias("r"))
    r = final_labels.select(none.alias("c"), F.col("hadm_id").alias("r"))
    both = c.unionByName(r).agg(F.count_distinct("c").alias("cohort_admissions"),
                                F.count_distinct("r").alias("retained_admissions"))
    return both.select("cohort_admissions", "retained_admissions",
                       F.try_divide(F.col("retained_admissions").cast("double"),
                                    F.col("cohort_admissions")).alias("retention"))


def modality_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cohort admissions that have any matched modality."""
    cohort, mods = multimodal_frames(Tables(spark, data_dir), job_tables(spark, data_dir, "retention"))
    final = training_labels(cohort_with(cohort, mods.rollups, "cohort_with_all_modalities"))
    return retention_from(cohort, final)


def coverage_by_category(all_modalities: DataFrame) -> DataFrame:
    """Per coarse category: cohort admissions and how many have each modality."""
    per_adm = (all_modalities.where(F.col("hadm_id").isNotNull())
               .groupBy("cvd_coarse_category", "hadm_id")
               .agg(*[F.max(F.coalesce(F.col(f), F.lit(0))).alias(f) for f in MODALITY_FLAGS]))
    anyf = F.greatest(*[F.col(f) for f in MODALITY_FLAGS])
    return per_adm.groupBy("cvd_coarse_category").agg(
        F.count(F.lit(1)).alias("admissions"),
        *[F.sum(F.col(f)).cast("bigint").alias(f"with_{f[4:]}") for f in MODALITY_FLAGS],
        F.sum(anyf).cast("bigint").alias("with_any"))


def modality_coverage_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coarse category, cohort admissions and how many have each modality."""
    return coverage_by_category(all_modalities(spark, data_dir, job_tables(spark, data_dir, "coverage")))
