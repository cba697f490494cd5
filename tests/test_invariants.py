"""Invariants of the cohort jobs and the shape of their plans."""

import tempfile

import pytest
from pyspark.sql import functions as F

from episodic.plans import codes, cxr, labels, multimodal, notes
from episodic.sources.output import TableWriter
from episodic.sources.tables import Tables
from tests.oracle import normalized


@pytest.fixture(scope="module")
def frames(spark, odd_dir):
    t = Tables(spark, odd_dir)
    cohort, mods = multimodal.multimodal_frames(t, TableWriter(spark, tempfile.mkdtemp(prefix="frames-")))
    allm = multimodal.cohort_with(cohort, mods.rollups, "cohort_with_all_modalities")
    return t, cohort, mods, allm


def test_attaching_rollups_keeps_cohort_rows(frames):
    _, cohort, mods, allm = frames
    n = cohort.count()
    for stage in multimodal.STAGES:
        assert multimodal.cohort_with(cohort, mods.rollups, stage).count() == n
    assert allm.count() == n


def test_counts_equal_list_sizes(frames):
    _, _, _, allm = frames
    bad = allm.where(
        (F.col("note_count") != F.size("matched_note_ids"))
        | (F.col("cxr_image_count") != F.size("matched_cxr_dicom_ids"))
        | (F.col("cxr_study_count") != F.size("matched_cxr_study_ids"))
        | (F.col("echo_study_count") != F.size("matched_echo_study_ids"))
        | (F.col("echo_dicom_count") != F.size("matched_echo_dicom_paths"))
        | (F.col("ecg_count") != F.size("matched_ecg_cart_ids"))
        | ((F.col("has_note") == 1) != (F.col("note_count") > 0))
        | ((F.col("has_cxr") == 1) != (F.col("cxr_study_count") > 0)))
    assert bad.count() == 0


def test_each_note_row_gets_at_most_one_admission(frames):
    t, cohort, _, _ = frames
    assigned = notes.assign_notes(t.notes, codes.admission_intervals(cohort))
    per_row = assigned.groupBy(*[c for c in assigned.columns if c != "hadm_id"]).agg(
        F.count_distinct("hadm_id").alias("n"))
    assert per_row.where("n > 1").count() == 0
    assert assigned.count() <= t.notes.count()


@pytest.mark.parametrize("query", [labels.admission_outcome_labels, notes.note_rollup,
                                   cxr.cxr_rollup])
def test_results_ignore_partitioning_and_time_zone(spark, odd_dir, query):
    base = normalized(query(spark, odd_dir).collect())
    old = (spark.conf.get("spark.sql.shuffle.partitions"),
           spark.conf.get("spark.sql.session.timeZone"))
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert normalized(query(spark, odd_dir).collect()) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old[0])
        spark.conf.set("spark.sql.session.timeZone", old[1])


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_python_or_cartesian_nodes(frames):
    _, _, _, allm = frames
    plan = _plan(multimodal.training_details(allm))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_interval_join_keys_on_patient_and_bucket(spark, odd_dir):
    df = cxr.cxr_admission_matches(spark, odd_dir)
    plan = _plan(df)
    assert "_ivl_bucket" in plan and "BroadcastNestedLoopJoin" not in plan
