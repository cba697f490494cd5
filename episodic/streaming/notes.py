"""Notes arriving as a stream, matched against a fixed cohort.

The assignment rule is the batch rule of ``episodic.plans.notes`` written
statelessly: each note joins, by (patient, time bucket), the sorted list of
candidate admissions touching that bucket, and by (patient, stored admission
id) the set of candidates for the fallback.  Both are stream-static joins, so
a note is matched the moment it arrives, however late (``storetime`` plays no
part), and nothing is kept in state.  The static sides are checkpointed once
before the stream starts, so micro-batches do not recompute the cohort.

``note_stream_assignment`` appends matched notes to a Parquet file sink; the
sink's commit log and the query checkpoint make a restart lose and duplicate
no row.  ``note_rollup_stream`` keeps per-admission lists in the streaming
state store and writes the admissions that each batch updates.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episodic.operators.intervals import DEFAULT_BUCKET_DAYS, candidate_lists, first_containing
from episodic.operators.joins import materialize
from episodic.operators.rollup import project
from episodic.sources.output import run_folder
from episodic.plans.codes import cohort_intervals
from episodic.plans.notes import NOTE_CONTENT_COLUMNS, note_candidates, own_admission_key, own_admissions
from episodic.sources.tables import Tables, conform


class NoteMatcher:
    """Static lookup tables for assigning notes to a fixed set of cohort intervals."""

    def __init__(self, intervals: DataFrame, bucket_days: int = DEFAULT_BUCKET_DAYS):
        cand = note_candidates(intervals)
        self.bucket_days = bucket_days
        self.lists = materialize(candidate_lists(
            cand, ["subject_id"], "admittime", "dischtime", order=["admittime", "hadm_id"],
            payload=[], bucket_days=bucket_days))
        self.own = materialize(own_admissions(cand))

    def assign(self, notes: DataFrame) -> DataFrame:
        """Notes (stream or batch) that get an admission, as matched note content."""
        n = notes.withColumnRenamed("hadm_id", "own_hadm_id")
        timed = first_containing(n, self.lists, ["subject_id"], "charttime", "admittime",
                                 "dischtime", bucket_days=self.bucket_days, out="_hit")
        both = timed.withColumn("_own_key", own_admission_key("own_hadm_id", "note_id")).join(
            self.own, ["subject_id", "_own_key"], "left")
        assigned = F.coalesce(F.col("_hit")["hadm_id"],
                              F.when(F.col("_own_ok"), F.col("own_hadm_id")))
        return (both.withColumn("hadm_id", assigned).where(F.col("hadm_id").isNotNull())
                .select(*NOTE_CONTENT_COLUMNS))


def input_files(spark: SparkSession, path: str) -> DataFrame:
    """Path, modification time and length of the files of a table, which may be one file."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
            .select("path", "modificationTime", "length"))


def run_generation(spark: SparkSession, root: str, notes: str, cohort_inputs: Sequence[str]) -> str:
    """The folder below ``root`` in which a stream over these inputs may go on.

    A stream's output holds what it made of the files it has read, so it may
    only continue if those files and all ``cohort_inputs`` are still the same and
    nothing but new note files has appeared.  The folder's name has a
    fingerprint of the cohort's files and a number; the note files known to it
    are kept beside its output.  When one of them has changed or gone, the next
    number starts afresh.
    """
    cohort = functools.reduce(DataFrame.unionByName, [input_files(spark, p) for p in cohort_inputs])
    mark = cohort.agg(F.hex(F.xxhash64(F.count("*"), F.sum(F.xxhash64(*cohort.columns).cast("decimal(38,0)"))))).first()[0]
    now = input_files(spark, notes)
    for number in itertools.count():
        folder = f"{root}/{mark}-{number}"
        try:
            known = spark.read.parquet(f"{folder}/inputs").distinct()
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
                raise
            known = None
        if known is None or known.join(now, now.columns, "left_anti").isEmpty():
            new = now if known is None else now.join(known, now.columns, "left_anti")
            new.write.mode("append").parquet(f"{folder}/inputs")
            return folder
    raise AssertionError("unreachable")


def stream_table(spark: SparkSession, path: str) -> DataFrame:
    """The notes table at ``path`` as a stream, whether it is a file or a folder of files."""
    folder, name = path.rstrip("/").rsplit("/", 1)
    first = input_files(spark, path).first()
    if first is not None and first["path"].rstrip("/").endswith(f"/{name}"):
        return read_note_stream(spark, folder, name)
    return read_note_stream(spark, path)


def read_note_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Notes files landing in ``folder`` as a stream with the declared note columns."""
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return conform(reader.parquet(folder), "notes")


def run_assignment_stream(notes_stream: DataFrame, matcher: NoteMatcher, sink: str,
                          checkpoint: str) -> None:
    """Append matched notes to the Parquet ``sink`` until the available input is done."""
    q = (matcher.assign(notes_stream).writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(sink))
    q.awaitTermination()


ROLLUP_STATE_COLUMNS = ("hadm_id", "_rows", "_types", "note_count")
ROLLUP_STATE_SCHEMA = (
    "hadm_id bigint, _rows array<struct<_o0:boolean,_o1:timestamp_ntz,_o2:string,"
    "note_id:string,charttime:timestamp_ntz>>, _types array<string>, note_count int")


def run_rollup_stream(notes_stream: DataFrame, matcher: NoteMatcher, updates: str,
                      checkpoint: str) -> None:
    """Keep per-admission note lists in streaming state; write the updated ones of each batch.

    Table ``updates`` has one partition per batch, so a batch that runs again
    replaces its own rows.
    """
    assigned = matcher.assign(notes_stream)
    state = assigned.groupBy("hadm_id").agg(
        F.collect_list(F.struct(F.col("charttime").isNull().alias("_o0"),
                                F.col("charttime").alias("_o1"), F.col("note_id").alias("_o2"),
                                F.col("note_id").alias("note_id"),
                                F.col("charttime").alias("charttime"))).alias("_rows"),
        F.collect_set("note_type").alias("_types"),
        F.count(F.lit(1)).cast("int").alias("note_count"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(*ROLLUP_STATE_COLUMNS).write.mode("overwrite").parquet(f"{updates}/batch={batch_id}")

    q = (state.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def latest_state(spark: SparkSession, updates: str) -> DataFrame:
    """The last written lists of every admission: its notes only grow, so those with most notes."""
    rows = spark.read.schema(f"{ROLLUP_STATE_SCHEMA}, batch bigint").parquet(updates)
    last = F.max(F.struct("note_count", "batch", "_rows", "_types")).alias("s")
    return rows.groupBy("hadm_id").agg(last).select("hadm_id", "s._rows", "s._types", "s.note_count")


def rollup_from_state(state: DataFrame) -> DataFrame:
    """The note rollup columns from the stored per-admission state."""
    sorted_state = state.withColumn("_rows", F.array_sort("_rows"))
    return sorted_state.select(
        "hadm_id", project("_rows", "note_id", drop_nulls=False).alias("matched_note_ids"),
        F.array_sort("_types").alias("matched_note_types"),
        project("_rows", "charttime", drop_nulls=False).alias("matched_note_times"),
        "note_count", F.lit(1).alias("has_note"))


# ---------------------------------------------------------------- queries over a folder

def _inputs(data_dir: str) -> list[str]:
    """The notes table, then the tables that decide the cohort and its admissions."""
    return [f"{data_dir.rstrip('/')}/{t}.parquet" for t in (
        "notes", "admissions", "diagnoses", "category_rules", "patients", "icustays", "icd_titles")]


def note_stream_assignment(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           ) -> DataFrame:
    """Stream the notes table against the cohort and return the appended matched notes."""
    notes, *cohort = _inputs(data_dir)
    root = run_generation(spark, out_dir or run_folder(spark, data_dir, "note_stream_assignment"), notes, cohort)
    matcher = NoteMatcher(cohort_intervals(Tables(spark, data_dir)))
    stream = stream_table(spark, notes)
    run_assignment_stream(stream, matcher, f"{root}/matched_notes", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/matched_notes").select(*NOTE_CONTENT_COLUMNS)


def note_rollup_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       ) -> DataFrame:
    """Stream the notes table into per-admission note lists and return the final lists."""
    notes, *cohort = _inputs(data_dir)
    root = run_generation(spark, out_dir or run_folder(spark, data_dir, "note_rollup_stream"), notes, cohort)
    matcher = NoteMatcher(cohort_intervals(Tables(spark, data_dir)))
    updates = f"{root}/rollup"
    # a stream without any notes writes no batch
    spark.createDataFrame([], ROLLUP_STATE_SCHEMA).write.mode("overwrite").parquet(f"{updates}/batch=-1")
    run_rollup_stream(stream_table(spark, notes), matcher, updates, f"{root}/checkpoint")
    return rollup_from_state(latest_state(spark, updates))
