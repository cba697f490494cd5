"""Event tables assembled from the separate files that raw exports consist of.

Each function takes the exports as DataFrames, binds columns by name, raises if
one is missing, and left-joins the parts to the events: an event without a match
keeps nulls, and one with several matches is repeated.  Values stay unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from episodic.sources.tables import CXR_FINDINGS, ECG_MEASUREMENTS, ECG_REPORTS, SCHEMAS, conform

STUDY = ("subject_id", "study_id")


def _part(df: DataFrame, name: str, columns: Sequence[str]) -> DataFrame:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"export {name} lacks required columns {missing}")
    return df.select(*columns)


def assemble_cxr_images(metadata: DataFrame, image_paths: DataFrame, findings: DataFrame, reports: DataFrame) -> DataFrame:
    """``cxr_images`` from image metadata, image paths, study findings and report paths."""
    images = _part(metadata, "metadata", ["dicom_id", *STUDY, "study_date", "study_time", "view_position"])
    joined = (images.join(_part(image_paths, "image paths", ["dicom_id", "image_path"]), "dicom_id", "left")
              .join(_part(findings, "findings", [*STUDY, *CXR_FINDINGS]), [*STUDY], "left")
              .join(_part(reports, "reports", [*STUDY, "report_path"]), [*STUDY], "left"))
    return conform(joined, "cxr_images", lenient=True)


def assemble_ecg_records(measurements: DataFrame, paths: DataFrame, links: DataFrame) -> DataFrame:
    """``ecg_records`` with the note links of each ECG, from measurements, waveform paths and links."""
    linked = ["note_id", "note_seq", "charttime"]
    ecgs = _part(measurements, "measurements", [*STUDY, "cart_id", "ecg_time", "bandwidth", "filtering", *ECG_MEASUREMENTS, *ECG_REPORTS])
    joined = (ecgs.join(_part(paths, "waveform paths", [*STUDY, "path"]), [*STUDY], "left")
              .join(_part(links, "note links", [*STUDY, *linked]), [*STUDY], "left"))
    types = {c: t for table in ("ecg_note_links", "ecg_records") for c, t, _ in SCHEMAS[table]}
    return joined.select(*[joined[c].try_cast(types[c]).alias(c) for c in [*[c for c, _, _ in SCHEMAS["ecg_records"]], *linked]])


def assemble_echo_files(studies: DataFrame, files: DataFrame) -> DataFrame:
    """``echo_files`` from the study list and the file list, matched by study alone."""
    listed = _part(studies, "studies", [*STUDY, "study_datetime", "note_id", "note_charttime"])
    return conform(listed.join(_part(files, "files", ["study_id", "dicom_filepath"]), "study_id", "left"), "echo_files", lenient=True)
