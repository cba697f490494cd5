"""Streams and merges end equal to their batch forms, whatever the batch split."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from episodic.operators.merge import merge_rows
from episodic.plans import codes, labels, notes
from episodic.sources.output import TableWriter
from episodic.sources.tables import Tables
from episodic.streaming import notes as note_streams
from episodic.streaming import upserts
from tests.oracle import normalized


def _split(df, parts, seed_col):
    bucket = F.pmod(F.xxhash64(*seed_col), F.lit(parts))
    return [df.where(bucket == i) for i in range(parts)]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_note_stream_equals_batch(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    t = Tables(spark, data_dir)
    land = tempfile.mkdtemp(prefix="notes-in-")
    out = tempfile.mkdtemp(prefix="notes-out-")
    parts = _split(spark.read.parquet(f"{data_dir}/notes.parquet"), 4, ["note_id", "text"])
    matcher = note_streams.NoteMatcher(codes.cohort_intervals(t))
    schema = spark.read.parquet(f"{data_dir}/notes.parquet").schema
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
              .parquet(os.path.join(land, "batch*")))
    # two batches arrive and the stream runs and stops; two more arrive and it restarts
    for i in range(2):
        parts[i].write.parquet(os.path.join(land, f"batch{i}"))
    note_streams.run_assignment_stream(stream, matcher, f"{out}/sink", f"{out}/ck")
    for i in range(2, 4):
        parts[i].write.parquet(os.path.join(land, f"batch{i}"))
    note_streams.run_assignment_stream(stream, matcher, f"{out}/sink", f"{out}/ck")
    note_streams.run_assignment_stream(stream, matcher, f"{out}/sink", f"{out}/ck")
    got = spark.read.parquet(f"{out}/sink").select(*notes.NOTE_CONTENT_COLUMNS)
    want = notes.matched_note_content(spark, data_dir)
    assert normalized(got.collect()) == normalized(want.collect())


def test_rollup_stream_survives_restart(spark, odd_dir):
    t = Tables(spark, odd_dir)
    land = tempfile.mkdtemp(prefix="roll-in-")
    out = tempfile.mkdtemp(prefix="roll-out-")
    parts = _split(spark.read.parquet(f"{odd_dir}/notes.parquet"), 3, ["note_id", "text"])
    for i, p in enumerate(parts):
        p.write.parquet(os.path.join(land, f"b{i}"))
    matcher = note_streams.NoteMatcher(codes.cohort_intervals(t))
    schema = spark.read.parquet(f"{odd_dir}/notes.parquet").schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(
        os.path.join(land, "b*"))
    note_streams.run_rollup_stream(stream, matcher, f"{out}/rollup", f"{out}/ck")
    note_streams.run_rollup_stream(stream, matcher, f"{out}/rollup", f"{out}/ck")
    got = note_streams.rollup_from_state(note_streams.latest_state(spark, f"{out}/rollup"))
    want = notes.note_rollup(spark, odd_dir)
    assert normalized(got.collect()) == normalized(want.collect())


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_admission_label_upsert_any_split_and_replay(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    t = Tables(spark, data_dir)
    adm = _split(t.admissions, 3, ["hadm_id"])
    stays = _split(t.icustays, 3, ["stay_id"])
    no_adm, no_stays = t.admissions.limit(0), t.icustays.limit(0)
    tables = None
    for a, s in ((adm[1], stays[2]), (no_adm, stays[0]), (adm[2], no_stays), (adm[0], stays[1]), (adm[2], stays[0])):
        tables = upserts.merge_arrivals(tables, a, s, t.patients, TableWriter(spark, tempfile.mkdtemp(prefix="au-")))
    got = tables.labels
    want = labels.admission_outcome_labels(spark, data_dir)
    assert normalized(got.collect()) == normalized(want.collect())


@pytest.fixture
def folder_of_notes(spark, odd_dir):
    """A copy of the data folder whose notes table is a folder of part files."""
    root = tempfile.mkdtemp(prefix="notes-folder-")
    for name in os.listdir(odd_dir):
        if name != "notes.parquet":
            os.symlink(os.path.join(odd_dir, name), os.path.join(root, name))
    spark.read.parquet(f"{odd_dir}/notes.parquet").repartition(3).write.parquet(f"{root}/notes.parquet")
    return root


def test_note_stream_follows_its_input(spark, folder_of_notes):
    out, table = tempfile.mkdtemp(prefix="q-"), f"{folder_of_notes}/notes.parquet"

    def check():
        got = note_streams.note_stream_assignment(spark, folder_of_notes, out)
        want = notes.matched_note_content(spark, folder_of_notes)
        assert normalized(got.collect()) == normalized(want.collect())

    check()
    some = spark.read.parquet(table).limit(40).withColumn("note_id", F.concat(F.lit("new-"), "note_id"))
    more = spark.createDataFrame(some.collect(), some.schema)
    more.write.mode("append").parquet(table)  # new files: the stream goes on
    check()
    more.write.mode("overwrite").parquet(table)  # files it has read are gone: it starts afresh
    check()
    assert len(os.listdir(out)) == 2


def test_label_upsert_of_no_admissions_is_empty(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="empty-")
    for name in ("patients", "icustays"):
        os.symlink(f"{odd_dir}/{name}.parquet", f"{root}/{name}.parquet")
    spark.read.parquet(f"{odd_dir}/admissions.parquet").limit(0).write.parquet(f"{root}/admissions.parquet")
    got = upserts.admission_labels_upsert(spark, root)
    assert got.count() == 0 and "hadm_id" in got.columns


def test_merged_rows_replace_or_follow_the_preferred_order(spark):
    rows = lambda *x: spark.createDataFrame(list(x), "k long, v string")
    now = lambda df: {r["k"]: r["v"] for r in df.collect()}
    first = merge_rows(None, rows((1, "b"), (2, "b"), (None, "b")), "k")
    assert now(first) == {1: "b", 2: "b"}
    assert now(merge_rows(first, rows((2, "c"), (3, "c")), "k")) == {1: "b", 2: "c", 3: "c"}
    assert now(merge_rows(first, rows((1, "a"), (2, "c")), "k", [F.col("v")])) == {1: "a", 2: "b"}
