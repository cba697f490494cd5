import tempfile

import pytest

from episodic.plans import build, export, multimodal


@pytest.fixture(scope="module")
def built(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="build-")
    summary = build.cohort_build_run(spark, odd_dir, out)
    return out, {r.output_name: r for r in summary.collect()}


def test_build_writes_every_table_with_its_size(spark, built):
    out, summary = built
    assert set(summary) == set(build.OUTPUT_TABLES)
    for name in build.OUTPUT_TABLES:
        df = spark.read.parquet(f"{out}/{name}")
        assert summary[name].records == df.count()
        assert summary[name].admissions == df.select("hadm_id").dropna().distinct().count()


def test_rerun_replaces_outputs(spark, odd_dir, built):
    out, summary = built
    again = {r.output_name: r for r in build.cohort_build_run(spark, odd_dir, out).collect()}
    assert again == summary


def test_legacy_text_layout(spark, odd_dir):
    df = export.legacy_csv_export(spark, odd_dir, tempfile.mkdtemp(prefix="legacy-"))
    details = multimodal.multimodal_training_details(spark, odd_dir)
    assert df.count() == details.count()
    assert dict(df.dtypes)["matched_note_ids"] == "string"
    row = df.where("note_count > 1").first()
    assert row.matched_note_ids.startswith("['") and row.matched_note_ids.endswith("']")
    empty = df.where("has_cxr = 0").first()
    assert empty.matched_cxr_dicom_ids == "[]"


def test_stage_counts_match_build(spark, odd_dir, built):
    _, summary = built
    stages = {r.stage: r for r in multimodal.cohort_stage_counts(spark, odd_dir).collect()}
    for name in ("cardiovascular_cohort", "cohort_with_all_modalities",
                 "multimodal_training_labels"):
        assert (stages[name].records, stages[name].admissions) == (
            summary[name].records, summary[name].admissions)


def test_quick_build_covers_only_sampled_patients(spark, odd_dir):
    from episodic.plans import samples

    out = tempfile.mkdtemp(prefix="quick-")
    summary = {r.output_name: r for r in
               samples.debug_cohort_build_run(spark, odd_dir, out).collect()}
    sampled = {r.subject_id for r in samples.debug_subject_sample(spark, odd_dir)
               .select("subject_id").distinct().collect()}
    cohort = spark.read.parquet(f"{out}/cardiovascular_cohort")
    assert {r.subject_id for r in cohort.select("subject_id").distinct().collect()} <= sampled
    assert summary["cardiovascular_cohort"].records == cohort.count()
