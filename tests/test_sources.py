import pytest
import os
import tempfile

from pyspark.sql import functions as F
from episodic.sources.tables import Tables, conform, read_table
from tests.oracle import normalized


def test_csv_source_binds_columns_by_name(spark, odd_dir):
    adm = Tables(spark, odd_dir).admissions
    path = tempfile.mkdtemp(prefix="adm-csv-")
    # columns written in reverse order: the reader must bind by header name
    rev = adm.select(*reversed(adm.columns))
    rev.write.mode("overwrite").option("header", True).option("escape", '"') \
        .option("compression", "gzip").csv(path)
    back = read_table(spark, path, "admissions", fmt="csv")
    assert back.columns == adm.columns
    assert normalized(back.collect()) == normalized(adm.collect())


def test_missing_optional_columns_become_typed_nulls(spark, odd_dir):
    cxr = spark.read.parquet(f"{odd_dir}/cxr_images.parquet").drop("edema", "fracture")
    df = conform(cxr, "cxr_images")
    assert dict(df.dtypes)["edema"] == "double"
    assert df.where(F.col("edema").isNotNull()).count() == 0


def test_notes_round_trip_through_gzip_csv(spark, odd_dir):
    from episodic.plans.export import write_csv

    notes = Tables(spark, odd_dir).notes
    extra = spark.createDataFrame(
        # made-up note texts with awkward characters for the test
        [("x-RR-1", 1, None, "RR", 1, None, None, '  lead, "quoted"\r\nline two\rthree  '),
         ("x-RR-2", 1, 2, "RR", 2, None, "", ""),
         ("x-RR-3", 1, 2, "RR", 3, None, "not recorded", "naïve – café\n")],
        notes.schema)
    src = notes.unionByName(extra)
    path = tempfile.mkdtemp(prefix="notes-csv-")
    write_csv(src, path)
    back = read_table(spark, path, "notes", fmt="csv")
    assert normalized(back.collect()) == normalized(src.collect())


def test_note_files_union_skips_missing_paths(spark, odd_dir):
    from episodic.plans.export import write_csv
    from episodic.sources.tables import read_text_tables

    notes = Tables(spark, odd_dir).notes
    radiology = tempfile.mkdtemp(prefix="rad-")
    discharge = tempfile.mkdtemp(prefix="dis-")
    write_csv(notes.where("note_type = 'RR'"), radiology)
    write_csv(notes.where("note_type <> 'RR'"), discharge)
    both = read_text_tables(spark, [radiology, os.path.join(discharge, "absent"), discharge],
                            "notes")
    assert both.count() == notes.count()
    assert read_text_tables(spark, [os.path.join(radiology, "absent")], "notes") is None


def test_echo_assembly_keeps_studies_without_files_and_needs_its_columns(spark):
    from episodic.sources.assemble import assemble_echo_files

    studies = spark.createDataFrame(
        [("1", "7", " 2150-01-02 ", None, None), ("1", "8", "x", "n", None)],
        "subject_id string, study_id string, study_datetime string, note_id string, note_charttime string")
    files = spark.createDataFrame([("7", "a"), ("7", "a"), ("9", "b")], "study_id string, dicom_filepath string")
    rows = sorted((r["study_id"], r["study_datetime"], r["dicom_filepath"]) for r in assemble_echo_files(studies, files).collect())
    assert rows == [(7, " 2150-01-02 ", "a"), (7, " 2150-01-02 ", "a"), (8, "x", None)]
    with pytest.raises(ValueError, match="note_id"):
        assemble_echo_files(studies.drop("note_id"), files)
