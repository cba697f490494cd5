"""Care episodes, unmatched events and new releases."""

import random
import tempfile
from datetime import datetime, timedelta

import pytest
from episodic.plans import episodes, multimodal, reference_sql, releases, unmatched
from tests.oracle import assert_same


def test_episodes_of_a_patient_with_thousands_of_stays(spark):
    rng, day = random.Random(1), datetime(2150, 1, 1)
    stays = []
    for i in range(4000):
        start = day + timedelta(hours=rng.randrange(24 * 9000))
        length = rng.choice([None, -5, 0, 3, 40, 40, 24 * 90 if rng.random() < 0.05 else 1])
        stays.append((1, i, start, None if length is None else start + timedelta(hours=length)))
    got = episodes.merge_stays(spark.createDataFrame(
        stays, "subject_id long, hadm_id long, admittime timestamp_ntz, dischtime timestamp_ntz").repartition(5)).collect()
    want = []
    for _, hadm, start, end in sorted(stays, key=lambda s: (s[2], s[1])):
        end = max(start, end or start)
        if want and start <= want[-1][1]:
            want[-1][1] = max(want[-1][1], end)
            want[-1][2].append(hadm)
        else:
            want.append([start, end, [hadm]])
    got.sort(key=lambda r: r.episode_start)
    assert [[r.episode_start, r.episode_end, r.hadm_ids] for r in got] == want
    gaps = [(b[0] - a[1]) / timedelta(days=1) for a, b in zip(want, want[1:])]
    assert [r.days_to_next_episode for r in got[:-1]] == pytest.approx(gaps) and got[-1].days_to_next_episode is None
    assert [r.readmission_30d for r in got] == [int(g <= 30) for g in gaps] + [0]


def test_steps_save_their_tables_and_replace_them(spark, odd_dir):
    df = multimodal.multimodal_training_labels(spark, odd_dir)
    plan = df._jdf.queryExecution().toString()
    assert "diagnoses" not in plan  # it reads the table that was written
    first = df.inputFiles()
    again = multimodal.multimodal_training_labels(spark, odd_dir)
    assert {f.rsplit("/", 1)[0] for f in first} == {f.rsplit("/", 1)[0] for f in again.inputFiles()} and not set(first) & set(again.inputFiles())
    cohort = first[0].rsplit("/", 2)[0] + "/cardiovascular_cohort"
    assert_same(spark.read.parquet(cohort), odd_dir, reference_sql("cardiovascular_cohort"))
