import pytest

from episodic.plans import risk


def test_survival_curve_by_hand(spark):
    seen = [("A", 1, 5, True), ("A", 2, 5, False), ("A", 3, 7, False), ("A", 4, 9, True), ("B", 1, 0, False)]
    rows = risk.survival_curve(spark.createDataFrame(seen, "cvd_coarse_category string, subject_id long, day long, died boolean")).collect()
    assert sorted(map(tuple, rows)) == [("A", 5, 4, 1, 0.75), ("A", 9, 1, 1, 0.0)]
