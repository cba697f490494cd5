"""The full cohort build: every output table from the raw tables, written once.

Each output is written with ``mode("overwrite")`` and read back before later
steps use it, which cuts the lineage (an executor lost late in the run only
recomputes from the last written table) and lets the four modality branches
share one copy of the cohort, its admission intervals and the matched notes.
A rerun after a stop at any point overwrites every table again, so it ends
with the same tables and no duplicate rows.  Small intermediates go below
``<out>/_work``.

An empty cohort gives empty tables with their full schemas and zero counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from episodic.plans import cxr, ecg, echo, notes
from episodic.plans.codes import admission_intervals, code_category_table, cohort_from_details
from episodic.plans.labels import (DIAGNOSIS_COLUMNS, LABEL_COLUMNS, admission_labels,
                                   diagnosis_details, titled_diagnoses)
from episodic.plans.multimodal import (STAGES, cohort_with, stage_from_all, stage_stats,
                                       training_details, training_labels, union_all)
from episodic.sources.output import TableWriter, run_folder
from episodic.sources.tables import Tables

OUTPUT_TABLES = (
    "diagnosis_outcome_labels", "diagnosis_label_details", "cardiovascular_cohort",
    "matched_note_content", "cohort_with_notes", "matched_cxr_reports", "matched_cxr_images",
    "cohort_with_cxr", "matched_ecg_measurements", "matched_ecg_details", "cohort_with_ecg",
    "matched_echo_details", "cohort_with_all_modalities", "multimodal_training_labels",
    "multimodal_training_details",
)


def build_dataset(tables: Tables, out_dir: str) -> DataFrame:
    """Build and write all output tables; return (output_name, records, admissions, subjects)."""
    spark = tables.spark
    w = TableWriter(spark, out_dir)
    work = TableWriter(spark, f"{out_dir.rstrip('/')}/_work")

    labels = work.save("admission_labels",
                       admission_labels(tables.admissions, tables.patients, tables.icustays))
    details = w.save("diagnosis_label_details",
                     diagnosis_details(titled_diagnoses(tables.diagnoses, tables.icd_titles),
                                       labels))
    w.save("diagnosis_outcome_labels", details.select(*DIAGNOSIS_COLUMNS, *LABEL_COLUMNS))

    cats = work.save("code_categories",
                     code_category_table(tables.diagnoses, tables.category_rules))
    cohort = w.save("cardiovascular_cohort", cohort_from_details(details, cats))
    iv = work.save("cohort_intervals", admission_intervals(cohort))

    matched_notes = w.save("matched_note_content",
                           notes.note_content(notes.assign_notes(tables.notes, iv)))
    texts = work.save("note_text_by_id", notes.text_by_note_id(matched_notes))

    images = work.save("cxr_matches", cxr.match_images(tables.cxr_images, iv))
    w.save("matched_cxr_images", cxr.image_table(images))
    w.save("matched_cxr_reports", cxr.report_table(images, tables.report_files))

    linked = work.save("ecg_linked", ecg.with_links(ecg.match_ecgs(tables.ecg_records, iv),
                                                    tables.ecg_note_links))
    w.save("matched_ecg_measurements", ecg.measurement_table(linked))
    ecg_rows = w.save("matched_ecg_details", ecg.detail_table(linked, texts))
    echo_rows = w.save("matched_echo_details",
                       echo.detail_table(echo.match_echo_files(tables.echo_files, iv), texts))

    rollups = {
        "note": work.save("note_rollup", notes.note_rollup_frame(matched_notes)),
        "cxr": work.save("cxr_rollup", cxr.cxr_rollup_frame(images)),
        "ecg": work.save("ecg_rollup", ecg.ecg_rollup_frame(ecg_rows)),
        "echo": work.save("echo_rollup", echo.echo_rollup_frame(echo_rows)),
    }
    everything = w.save("cohort_with_all_modalities",
                        cohort_with(cohort, rollups, "cohort_with_all_modalities"))
    for stage in STAGES[:-1]:
        w.save(stage, stage_from_all(everything, stage))
    w.save("multimodal_training_labels", training_labels(everything))
    w.save("multimodal_training_details", training_details(everything))

    return union_all([stage_stats(n, w.read(n)) for n in OUTPUT_TABLES]).withColumnRenamed(
        "stage", "output_name")


def cohort_build_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build every output table from the raw tables and report the size of each."""
    out = out_dir or run_folder(spark, data_dir, "cohort_build")
    return build_dataset(Tables(spark, data_dir), out)

