"""Data-quality reports over the raw tables.

Each report is one aggregation pass per table.  Reference checks first reduce
the source to distinct values with their counts (a partial aggregation that
collapses hot keys before any shuffle), then look those values up among the
target's distinct keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episodic.functions.text import is_blank
from episodic.functions.timeparse import dicom_timestamp, parse_time_text
from episodic.operators.intervals import overlapping_pairs
from episodic.sources.tables import TABLE_NAMES, Tables

# (relation name, source table, source column, target table, target column)
LINKS = (
    ("diagnoses.hadm_id→admissions", "diagnoses", "hadm_id", "admissions", "hadm_id"),
    ("icustays.hadm_id→admissions", "icustays", "hadm_id", "admissions", "hadm_id"),
    ("admissions.subject_id→patients", "admissions", "subject_id", "patients", "subject_id"),
    ("notes.hadm_id→admissions", "notes", "hadm_id", "admissions", "hadm_id"),
    ("ecg_note_links.study_id→ecg_records", "ecg_note_links", "study_id", "ecg_records",
     "study_id"),
    ("ecg_note_links.note_id→notes", "ecg_note_links", "note_id", "notes", "note_id"),
    ("echo_files.note_id→notes", "echo_files", "note_id", "notes", "note_id"),
    ("cxr_images.report_path→report_files.path", "cxr_images", "report_path", "report_files",
     "path"),
)

# Time columns that arrive as text, read by the strict text rule.
TEXT_TIMES = (("notes.storetime", "notes", "storetime"),
              ("ecg_records.ecg_time", "ecg_records", "ecg_time"),
              ("echo_files.study_datetime", "echo_files", "study_datetime"))


def raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table as stored, with its own column names and types."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def column_profile(name: str, df: DataFrame) -> DataFrame:
    """Rows, nulls and blanks per column of one table, in one pass."""
    types = dict(df.dtypes)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        col = F.col(f"`{c}`")
        aggs.append(F.count_if(col.isNull()).alias(f"_n{i}"))
        if types[c] == "string":
            aggs.append(F.count_if(col.isNotNull() & is_blank(col)).alias(f"_b{i}"))
    one = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"),
                 (F.col(f"_b{i}") if types[c] == "string" else F.lit(None).cast("bigint"))
                 .alias("blanks"))
        for i, c in enumerate(df.columns)]))
    return one.select(F.lit(name).alias("table_name"), F.col("_rows").alias("rows"),
                      rows.alias("_c")).select(
        "table_name", "_c.column_name", "rows", "_c.nulls", "_c.blanks")


def row_fingerprint(df: DataFrame):
    """A 320-bit fingerprint of a full row: xxhash64 plus SHA-256 of its JSON form.

    Nulls and empty values render differently and binary content is
    base64-encoded, so equal fingerprints mean equal rows up to the
    probability of a hash collision (negligible at 2^-256).  Counting
    distinct fingerprints shuffles 40 bytes per row instead of whole rows.
    """
    types = dict(df.dtypes)
    cols = [F.base64(F.col(f"`{c}`")).alias(c) if types[c] == "binary" else F.col(f"`{c}`")
            for c in df.columns]
    exact = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"  # the default drops microseconds
    js = F.to_json(F.struct(*cols), {"ignoreNullFields": "false", "timestampFormat": exact,
                                     "timestampNTZFormat": exact})
    return F.concat(F.hex(F.xxhash64(js)), F.sha2(js, 256))


def repeat_counts(name: str, df: DataFrame) -> DataFrame:
    """Rows, distinct rows and repeated rows of one table."""
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.count_distinct(row_fingerprint(df)).alias("distinct_rows")).select(
        F.lit(name).alias("table_name"), "rows", "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated"))


def dangling_refs(relation: str, source: DataFrame, ref: str, target: DataFrame,
                  key: str) -> DataFrame:
    """Non-null references and those that name no target row, as one row."""
    per_value = (source.where(F.col(ref).isNotNull()).groupBy(F.col(ref).alias("_v"))
                 .agg(F.count(F.lit(1)).alias("_n")))
    keys = target.select(F.col(key).alias("_v")).where(F.col("_v").isNotNull()).distinct() \
        .withColumn("_hit", F.lit(True))
    j = per_value.join(keys, "_v", "left")
    return j.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
                 F.coalesce(F.sum(F.when(F.col("_hit").isNull(), F.col("_n"))), F.lit(0))
                 .cast("bigint").alias("dangling")).select(
        F.lit(relation).alias("relation"), "rows", "dangling")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---------------------------------------------------------------- queries over a folder

def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and column: rows, nulls and blank strings of the raw inputs."""
    return _union([column_profile(n, raw_table(spark, data_dir, n)) for n in TABLE_NAMES])


def repeated_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per input table, how many rows repeat an earlier identical row."""
    return _union([repeat_counts(n, raw_table(spark, data_dir, n)) for n in TABLE_NAMES])


def link_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """References between input tables that point at nothing."""
    t = Tables(spark, data_dir)
    return _union([dangling_refs(rel, t[s], sc, t[tt], tc) for rel, s, sc, tt, tc in LINKS])


def time_text_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per time column arriving as text: rows, missing values and unreadable values."""
    t = Tables(spark, data_dir)
    parts = []
    for name, table, col in TEXT_TIMES:
        c = F.col(col)
        missing = c.isNull() | (c == "")
        parts.append(t[table].agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(missing).alias("missing"),
            F.count_if(~missing & parse_time_text(c).isNull()).alias("unreadable"),
        ).select(F.lit(name).alias("column_name"), "*"))
    d, tm = F.col("study_date"), F.col("study_time")
    missing = d.isNull() | (d == "") | tm.isNull() | (tm == "")
    parts.append(t.cxr_images.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(missing).alias("missing"),
        F.count_if(~missing & dicom_timestamp(d, tm).isNull()).alias("unreadable"),
    ).select(F.lit("cxr_images.study_date+study_time").alias("column_name"), "*"))
    return _union(parts)


def report_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of report files that are missing, empty, undecodable, CRLF or unreferenced."""
    t = Tables(spark, data_dir)
    refs = (t.cxr_images.select(F.col("report_path").alias("path"))
            .where(F.col("path").isNotNull()).distinct().withColumn("_ref", F.lit(True)))
    size, text = F.octet_length("content"), F.col("content").cast("string")
    valid = F.is_valid_utf8(text)
    # judged before the join, so that no content is shuffled
    files = t.report_files.select("path", F.lit(True).alias("_file"), (size == 0).alias("_empty"), ((size > 0) & ~valid).alias("_bad"),
                                  (valid & (F.instr(text, "\r") > 0)).alias("_crlf"))
    j = refs.join(files, "path", "full")
    ref = F.col("_ref").isNotNull()
    has = F.col("_file").isNotNull()
    return j.agg(
        F.count_if(ref).alias("referenced_paths"),
        F.count_if(ref & ~has).alias("missing"),
        F.count_if(ref & F.col("_empty")).alias("empty"),
        F.count_if(ref & F.col("_bad")).alias("undecodable"),
        F.count_if(ref & F.col("_crlf")).alias("crlf"),
        F.count_if(~ref & has).alias("orphan_files"))


def overlapping_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of admissions of the same patient whose stays overlap in time."""
    adm = Tables(spark, data_dir).admissions
    return overlapping_pairs(adm, ["subject_id"], "hadm_id", "admittime", "dischtime")
