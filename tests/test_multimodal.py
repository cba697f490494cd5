import pytest

from episodic.plans import multimodal

QUERIES = ["cohort_with_notes", "cohort_with_cxr", "cohort_with_ecg",
           "cohort_with_all_modalities", "multimodal_training_labels",
           "multimodal_training_details", "event_admission_matches_all", "cohort_stage_counts",
           "modality_match_counts", "modality_retention", "modality_coverage_by_category"]


def test_approximate_stage_counts_within_tolerance(spark, sf001):
    exact = {r.stage: r for r in multimodal.cohort_stage_counts(spark, sf001).collect()}
    approx = multimodal.approx_cohort_stage_counts(spark, sf001).collect()
    assert {r.stage for r in approx} == set(exact)
    for r in approx:
        e = exact[r.stage]
        assert r.records == e.records
        for a, x in ((r.approx_admissions, e.admissions), (r.approx_subjects, e.subjects)):
            assert (a == 0) if x == 0 else abs(a - x) <= 0.05 * x
