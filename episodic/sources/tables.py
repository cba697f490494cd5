"""Declared schemas of the raw tables and a lazy catalogue that reads them.

Columns are bound by name, never by position: required columns must exist,
optional ones (the X-ray findings, for instance) are added as typed nulls when
a source lacks them, and extra columns are dropped so later projections stay
narrow.  Parquet is the native format; CSV exports of the same tables are
read with every column as text and converted with ``try_cast``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Names of the 14 X-ray findings, in the order they are reported.
CXR_FINDINGS = (
    "atelectasis", "cardiomegaly", "consolidation", "edema",
    "enlarged_cardiomediastinum", "fracture", "lung_lesion", "lung_opacity",
    "no_finding", "pleural_effusion", "pleural_other", "pneumonia",
    "pneumothorax", "support_devices",
)

# Machine measurements of an ECG (long values, 29999 marks "not measured").
ECG_MEASUREMENTS = (
    "rr_interval", "p_onset", "p_end", "qrs_onset", "qrs_end", "t_end",
    "p_axis", "qrs_axis", "t_axis",
)

# Machine statements of an ECG.
ECG_REPORTS = tuple(f"report_{i}" for i in range(18))

# table -> ordered (column, Spark SQL type, required)
SCHEMAS: dict[str, tuple[tuple[str, str, bool], ...]] = {
    "patients": (
        ("subject_id", "bigint", True),
        ("gender", "string", False),
        ("anchor_age", "int", False),
        ("dod", "date", True),
    ),
    "admissions": (
        ("hadm_id", "bigint", True),
        ("subject_id", "bigint", True),
        ("admittime", "timestamp_ntz", True),
        ("dischtime", "timestamp_ntz", True),
        ("deathtime", "timestamp_ntz", True),
        ("admission_type", "string", False),
        ("discharge_location", "string", False),
        ("hospital_expire_flag", "int", True),
    ),
    "icustays": (
        ("stay_id", "bigint", True),
        ("subject_id", "bigint", True),
        ("hadm_id", "bigint", True),
        ("first_careunit", "string", False),
        ("intime", "timestamp_ntz", True),
        ("outtime", "timestamp_ntz", False),
        ("los", "double", False),
    ),
    "diagnoses": (
        ("subject_id", "bigint", True),
        ("hadm_id", "bigint", True),
        ("seq_num", "int", True),
        ("icd_code", "string", True),
        ("icd_version", "int", True),
    ),
    "icd_titles": (
        ("icd_code", "string", True),
        ("icd_version", "int", True),
        ("long_title", "string", True),
    ),
    "category_rules": (
        ("internal_code", "string", True),
        ("level", "string", True),
        ("priority", "int", True),
        ("icd9_code", "string", True),
        ("icd10_code", "string", True),
        ("english_name", "string", False),
        ("native_name", "string", False),
    ),
    "notes": (
        ("note_id", "string", True),
        ("subject_id", "bigint", True),
        ("hadm_id", "bigint", True),
        ("note_type", "string", True),
        ("note_seq", "bigint", True),
        ("charttime", "timestamp_ntz", True),
        ("storetime", "string", True),
        ("text", "string", True),
    ),
    "cxr_images": (
        ("dicom_id", "string", True),
        ("subject_id", "bigint", True),
        ("study_id", "bigint", True),
        ("study_date", "string", True),
        ("study_time", "string", True),
        ("view_position", "string", True),
        ("image_path", "string", True),
        ("report_path", "string", True),
        *((f, "double", False) for f in CXR_FINDINGS),
    ),
    "report_files": (
        ("path", "string", True),
        ("modification_time", "timestamp_ntz", False),
        ("length", "bigint", False),
        ("content", "binary", True),
    ),
    "ecg_records": (
        ("study_id", "bigint", True),
        ("subject_id", "bigint", True),
        ("cart_id", "bigint", True),
        ("ecg_time", "string", True),
        ("path", "string", True),
        ("bandwidth", "string", True),
        ("filtering", "string", True),
        *((m, "bigint", True) for m in ECG_MEASUREMENTS),
        *((r, "string", False) for r in ECG_REPORTS),
    ),
    "ecg_note_links": (
        ("subject_id", "bigint", True),
        ("study_id", "bigint", True),
        ("note_id", "string", True),
        ("note_seq", "bigint", True),
        ("charttime", "timestamp_ntz", True),
    ),
    "echo_files": (
        ("subject_id", "bigint", True),
        ("study_id", "bigint", True),
        ("study_datetime", "string", True),
        ("note_id", "string", True),
        ("note_charttime", "timestamp_ntz", True),
        ("dicom_filepath", "string", True),
    ),
}

TABLE_NAMES = tuple(SCHEMAS)


def ddl(name: str) -> str:
    """The declared schema of a table as a DDL string."""
    return ", ".join(f"`{c}` {t}" for c, t, _ in SCHEMAS[name])


def conform(df: DataFrame, name: str, lenient: bool = False) -> DataFrame:
    """Select the declared columns of ``name`` by name with declared types."""
    present = {c.lower(): c for c in df.columns}
    cols: list[Column] = []
    missing = []
    for col, typ, required in SCHEMAS[name]:
        src = present.get(col.lower())
        if src is None:
            if required:
                missing.append(col)
            cols.append(F.lit(None).cast(typ).alias(col))
            continue
        c = F.col(f"`{src}`")
        if dict(df.dtypes)[src] != typ:
            c = c.try_cast(typ) if lenient else c.cast(typ)
        cols.append(c.alias(col))
    if missing:
        raise ValueError(f"table {name} lacks required columns {missing}")
    return df.select(cols)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """CSV files (plain or gzip) with a header, every column as text."""
    # nullValue NUL: unquoted empty fields read as null, quoted "" as ""
    return (spark.read.option("header", True).option("multiLine", True)
            .option("escape", '"').option("inferSchema", False)
            .option("nullValue", "\u0000").option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet",
               validate: bool = True) -> DataFrame:
    """Read one raw table and conform it to its declared schema.

    ``fmt`` is ``parquet`` or ``csv``; CSV files (plain or gzip) need a header
    line and may hold quoted multi-line text.  A Parquet table that lacks a
    required column raises.  Without ``validate`` it is read with the declared
    schema, which skips the schema inference job, and such a column reads as null.
    """
    if fmt == "parquet":
        if validate:
            return conform(spark.read.parquet(path), name, lenient=False)
        return spark.read.schema(ddl(name)).parquet(path)
    if fmt == "csv":
        return conform(read_csv(spark, path), name, lenient=True)
    raise ValueError(f"unsupported format {fmt}")


def read_text_tables(spark: SparkSession, paths: Iterable[str], name: str,
                     fmt: str = "csv") -> DataFrame | None:
    """Union of several files of one table, skipping paths that do not exist.

    Used for notes, which arrive as one file per note source.  Returns None
    when no path exists.
    """
    frames = []
    for p in paths:
        try:
            frames.append(read_table(spark, p, name, fmt))
        except Exception as exc:  # a missing file is skipped, other errors surface
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
    if not frames:
        return None
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def import_notes(spark: SparkSession, exports: Iterable[str]) -> DataFrame:
    """One notes table from the CSV exports of the note sources.

    Columns are found by name.  An export that is absent is skipped; without any,
    or when one lacks a required column, this fails.
    """
    exports = list(exports)
    notes = read_text_tables(spark, exports, "notes")
    if notes is None:
        raise FileNotFoundError(f"none of the note exports exists: {exports}")
    return notes


class Tables:
    """Lazy catalogue of the raw tables below one folder.

    ``Tables(spark, root).admissions`` reads ``root/admissions.parquet`` on
    first use.  ``restrict_subjects`` returns a catalogue whose
    subject-keyed tables are semi-joined to a set of subject ids, for quick
    runs over a sample of patients.
    """

    def __init__(self, spark: SparkSession, root: str | None, fmt: str = "parquet",
                 frames: dict[str, DataFrame] | None = None, validate: bool = True):
        self.spark = spark
        self.root = root.rstrip("/") if root else root
        self.fmt = fmt
        self.validate = validate
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def path(self, name: str) -> str:
        ext = "parquet" if self.fmt == "parquet" else "csv"
        return f"{self.root}/{name}.{ext}"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(name)
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"no frame for table {name}")
            self._frames[name] = read_table(self.spark, self.path(name), name, self.fmt,
                                            self.validate)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """A catalogue with some tables replaced by given DataFrames."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.root, self.fmt, merged, self.validate)

    def restrict_subjects(self, subjects: DataFrame) -> "Tables":
        """Keep only rows of the given ``subject_id`` values in every table that has one."""
        keys = subjects.select("subject_id").distinct()
        frames = {}
        for name, cols in SCHEMAS.items():
            if any(c == "subject_id" for c, _, _ in cols):
                frames[name] = self[name].join(keys, "subject_id", "left_semi")
        return self.with_frames(**frames)
