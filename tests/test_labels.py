import pytest

from episodic.plans import labels, reference_sql
from tests.oracle import assert_same

QUERIES = ["first_icu_stay", "next_admission", "mortality_labels", "readmission_labels",
           "admission_outcome_labels", "diagnosis_titles"]


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    df = getattr(labels, name)(spark, data_dir)
    assert_same(df, data_dir, reference_sql(name))
