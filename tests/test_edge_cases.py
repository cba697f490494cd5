"""Hand-built cases for the semantics that are easy to get wrong.

All rows here are made up for the tests.
"""

import datetime as dt
import tempfile

import pytest

from episodic.functions.gaps import whole_days, within_horizon
from episodic.functions.timeparse import dicom_timestamp, parse_time_text
from episodic.plans import codes, cxr, ecg, echo, multimodal, notes
from episodic.sources.output import TableWriter
from episodic.sources.tables import SCHEMAS, Tables, ddl

T = dt.datetime


def frame(spark, name, rows):
    """A raw table from dicts; absent columns are null."""
    cols = [c for c, _, _ in SCHEMAS[name]]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], ddl(name))


def tables(spark, **rows):
    frames = {name: frame(spark, name, rows.get(name, [])) for name in SCHEMAS}
    return Tables(spark, None, frames=frames)


RULES = [
    # coarse level, in priority order
    dict(internal_code="C", level="coarse", priority=1, icd9_code="410 - 414",
         icd10_code="I20–I25"),
    dict(internal_code="E", level="coarse", priority=2, icd9_code="420–429",
         icd10_code="I30–I52 / I5A"),
    dict(internal_code="B", level="coarse", priority=3, icd9_code="401-405", icd10_code="I10–I16"),
    dict(internal_code="H", level="coarse", priority=4, icd9_code="451–459",
         icd10_code="I80.0–I89.9"),
    # fine level: E1 comes before E6, so 424 and I34-I37 are E1
    dict(internal_code="C1", level="fine", priority=1, icd9_code="410", icd10_code="I21–I22"),
    dict(internal_code="E1", level="fine", priority=2, icd9_code="424", icd10_code="I34–I37"),
    dict(internal_code="E6", level="fine", priority=3, icd9_code="421 / 424",
         icd10_code="I33–I38"),
    dict(internal_code="E7", level="fine", priority=4, icd9_code=None, icd10_code=" i5a "),
    dict(internal_code="H3", level="fine", priority=5, icd9_code="458–459", icd10_code="I95–I99"),
    dict(internal_code="F5", level="fine", priority=6, icd9_code="435", icd10_code="g45"),
]


def test_horizon_and_rounding(spark):
    disch = T(2150, 1, 10, 12)
    cases = [  # later time, flag, rounded days
        (None, 0, None), (T(2150, 1, 10), 0, 0), (T(2150, 1, 10, 12), 0, 0),
        (T(2150, 1, 10, 12, 0, 1), 1, 0), (T(2150, 1, 13), 1, 2), (T(2150, 1, 14), 1, 4),
        (T(2150, 2, 9, 12), 1, 30), (T(2150, 2, 9, 12, 0, 1), 0, 30), (T(2150, 1, 8, 12), 0, -2),
    ]
    df = spark.createDataFrame([(disch, c[0]) for c in cases], "d timestamp_ntz, x timestamp_ntz")
    got = df.select(within_horizon("d", "x").alias("f"), whole_days("d", "x").alias("n")).collect()
    assert [(r.f, r.n) for r in got] == [(c[1], c[2]) for c in cases]


def test_classification_first_matching_rule(spark):
    codes_in = [("41071", 9), ("i21.4", 10), ("4240", 9), ("I350", 10), ("I38", 10),
                ("I5A", 10), ("I10", 10), ("4589", 9), ("I959", 10), ("G459", 10),
                ("41071", 10), ("41", 9), (None, 9), ("I890", 10), ("I21", None), ("I21", 11)]
    t = tables(spark, category_rules=RULES,
               diagnoses=[dict(subject_id=1, hadm_id=1, seq_num=i + 1, icd_code=c, icd_version=v)
                          for i, (c, v) in enumerate(codes_in)])
    got = {(r.icd_code, r.icd_version): (r.cvd_coarse_category, r.cvd_fine_category)
           for r in codes.code_category_table(t.diagnoses, t.category_rules).collect()}
    assert got == {
        ("41071", 9): ("C", "C1"), ("i21.4", 10): ("C", "C1"), ("4240", 9): ("E", "E1"),
        ("I350", 10): ("E", "E1"), ("I38", 10): ("E", "E6"), ("I5A", 10): ("E", "E7"),
        ("I10", 10): ("B", None), ("4589", 9): ("H", "H3"), ("I959", 10): (None, "H3"),
        ("G459", 10): (None, "F5"), ("41071", 10): (None, None), ("41", 9): (None, None),
        (None, 9): (None, None), ("I890", 10): ("H", None), ("I21", None): (None, None),
        ("I21", 11): (None, None),
    }


def test_rule_expansion_keeps_alternatives_and_trims(spark):
    t = tables(spark, category_rules=RULES)
    rows = {(r.internal_code, r.icd_version, r.alt_index): (r.range_min, r.range_max)
            for r in codes.rule_ranges(t.category_rules).collect()}
    assert rows[("C", 9, 0)] == ("410", "414")
    assert rows[("E", 10, 1)] == ("I5A", "I5A")
    assert rows[("H", 10, 0)] == ("I800", "I899")
    assert rows[("E7", 10, 0)] == ("I5A", "I5A")
    assert ("E7", 9, 0) not in rows


def test_dicom_and_text_times(spark):
    df = spark.createDataFrame(
        [("21500301", "80556.875"), ("21500301", "512.0"), ("21500301", "250000"),
         ("21500301", None), ("21500301", "126099"), ("21500301", "abc"), ("21500301", ""),
         ("21501345", "101010"), ("21500301", "235960"), (None, "101010"),
         ("2150031", "101010"), ("21500229", "000000")], "d string, t string")
    got = [r.x for r in df.select(dicom_timestamp("d", "t").alias("x")).collect()]
    assert got == [T(2150, 3, 1, 8, 5, 56), T(2150, 3, 1, 0, 5, 12)] + [None] * 10
    texts = spark.createDataFrame(
        [("2150-01-02 03:04:05",), ("2150-01-02",), ("2150-01-02 03:04:05.25",), ("",),
         ("N/A",), ("02/01/2150",), ("2150-02-30",), ("2150-01-02T03:04:05",), (" 2150-01-02",),
         (None,)], "s string")
    got = [r.x for r in texts.select(parse_time_text("s").alias("x")).collect()]
    assert got == [T(2150, 1, 2, 3, 4, 5), T(2150, 1, 2), T(2150, 1, 2, 3, 4, 5, 250000)] + \
        [None] * 7


def _matching_world(spark):
    """One patient with stays 1 (Jan 1-10), 2 (Jan 8-15), 3 (Feb 1, open)."""
    adm = [dict(hadm_id=1, subject_id=7, admittime=T(2150, 1, 1), dischtime=T(2150, 1, 10),
                hospital_expire_flag=0, admission_type="X"),
           dict(hadm_id=2, subject_id=7, admittime=T(2150, 1, 8), dischtime=T(2150, 1, 15),
                hospital_expire_flag=0, admission_type="X"),
           dict(hadm_id=3, subject_id=7, admittime=T(2150, 2, 1), dischtime=None,
                hospital_expire_flag=0, admission_type="X"),
           dict(hadm_id=4, subject_id=8, admittime=T(2150, 1, 1), dischtime=T(2150, 1, 3),
                hospital_expire_flag=0, admission_type="X")]
    diag = [dict(subject_id=7, hadm_id=h, seq_num=1, icd_code="I21", icd_version=10)
            for h in (1, 2, 3)]
    diag += [dict(subject_id=7, hadm_id=1, seq_num=s, icd_code="I25", icd_version=10)
             for s in (2, 3)]
    diag += [dict(subject_id=8, hadm_id=4, seq_num=1, icd_code="I21", icd_version=10)]
    times = [(T(2150, 1, 1), None), (T(2150, 1, 9), 2), (T(2150, 1, 15), None),
             (T(2150, 1, 15, 0, 0, 1), None), (T(2150, 1, 20), 2), (None, 1), (T(2150, 2, 2), 3)]
    note_rows = [dict(note_id=f"7-RR-{i}", subject_id=7, hadm_id=h, note_type="RR", note_seq=i,
                      charttime=t, storetime="2150-03-01 00:00:00", text=f"made-up note {i}")
                 for i, (t, h) in enumerate(times)]
    return dict(admissions=adm, diagnoses=diag, notes=note_rows, category_rules=RULES,
                patients=[dict(subject_id=7, anchor_age=60), dict(subject_id=8, anchor_age=70)])


def test_notes_go_to_one_stay_events_to_all(spark):
    world = _matching_world(spark)
    t = tables(spark, **world)
    iv = codes.cohort_intervals(t)
    got = {r.note_id: r.hadm_id for r in notes.assign_notes(t.notes, iv).collect()}
    assert got == {"7-RR-0": 1, "7-RR-1": 1, "7-RR-2": 2, "7-RR-4": 2, "7-RR-5": 1}

    times = [r["charttime"] for r in world["notes"]]
    images = [dict(dicom_id=f"d{i}", subject_id=7, study_id=100 + i,
                   study_date=None if ts is None else ts.strftime("%Y%m%d"),
                   study_time=None if ts is None else ts.strftime("%H%M%S") + ".5",
                   view_position="AP", image_path=f"img{i}", report_path=f"r{i}.txt")
              for i, ts in enumerate(times)]
    t2 = tables(spark, **world, cxr_images=images)
    pairs = sorted((r.dicom_id, r.hadm_id) for r in cxr.match_images(t2.cxr_images, iv).collect())
    assert pairs == [("d0", 1), ("d1", 1), ("d1", 2), ("d2", 2)]


def test_rollups_counts_and_defaults(spark):
    world = _matching_world(spark)
    images = [dict(dicom_id=f"img{i}", subject_id=7, study_id=500, study_date="21500102",
                   study_time=f"10000{i}", view_position="PA", image_path=f"p{i}",
                   report_path="missing.txt", edema=1.0, cardiomegaly=None) for i in (1, 2)]
    ecgs = [dict(study_id=900, subject_id=7, cart_id=None, ecg_time="2150-01-03 10:00:00",
                 path="w900", report_0="Sinus rhythm "),
            dict(study_id=901, subject_id=7, cart_id=42, ecg_time="2150-01-04 10:00:00",
                 path="w901")]
    links = [dict(subject_id=7, study_id=901, note_id="7-RR-0", note_seq=0,
                  charttime=T(2150, 1, 1)),
             dict(subject_id=7, study_id=901, note_id="7-EC-9", note_seq=9,
                  charttime=T(2150, 1, 5))]
    echo_rows = [dict(subject_id=7, study_id=700, study_datetime="2150-01-02 09:00:00",
                      note_id=None, note_charttime=None, dicom_filepath=None)]
    t = tables(spark, **world, cxr_images=images, ecg_records=ecgs, ecg_note_links=links,
               echo_files=echo_rows)
    cohort, mods = multimodal.multimodal_frames(t, TableWriter(spark, tempfile.mkdtemp(prefix="frames-")))
    allm = {(r.hadm_id, r.seq_num): r for r in
            multimodal.cohort_with(cohort, mods.rollups, "cohort_with_all_modalities").collect()}
    a1 = allm[(1, 1)]
    assert a1.cxr_study_count == 1 and a1.cxr_image_count == 2
    assert a1.matched_cxr_edema == [1, 1] and a1.matched_cxr_cardiomegaly == []
    assert a1.matched_ecg_study_ids == [900, 901] and a1.ecg_count == 2 and a1.has_ecg == 1
    assert a1.matched_ecg_report_0 == ["Sinus rhythm "]
    assert a1.has_echo == 1 and a1.echo_study_count == 1 and a1.echo_dicom_count == 0
    # three diagnoses of admission 1 carry the same note lists
    assert {allm[(1, s)].note_count for s in (1, 2, 3)} == {3}
    # admission 3 and 4 have nothing: zeros and empty lists, never null
    a4 = allm[(4, 1)]
    assert (a4.has_note, a4.note_count, a4.has_cxr, a4.matched_cxr_dicom_ids) == (0, 0, 0, [])
    final = {(r.hadm_id, r.seq_num) for r in multimodal.training_labels(
        multimodal.cohort_with(cohort, mods.rollups, "cohort_with_all_modalities")).collect()}
    assert (4, 1) not in final and (3, 1) not in final and (1, 2) in final
    reports = cxr.report_table(mods.cxr_matches, t.report_files).collect()
    assert len(reports) == 2 and all(r.report_text is None for r in reports)
    # ECG 900 has no cart: it adds no count, yet it is listed; stay 2 holds no ECG
    assert allm[(2, 1)].has_ecg == 0 and allm[(2, 1)].matched_ecg_study_ids == []
    details = ecg.detail_table(ecg.with_links(ecg.match_ecgs(t.ecg_records,
                                                             codes.admission_intervals(cohort)),
                                              t.ecg_note_links),
                               notes.text_by_note_id(mods.notes)).collect()
    texts = {(r.study_id, r.note_id): r.ecg_note_text for r in details}
    assert texts == {(900, None): None, (901, "7-RR-0"): "made-up note 0", (901, "7-EC-9"): None}
    assert echo.echo_rollup_frame(mods.echo_details).count() == 1


def test_empty_cohort_keeps_full_schema(spark):
    t = tables(spark, category_rules=RULES,
               diagnoses=[dict(subject_id=1, hadm_id=1, seq_num=1, icd_code="Z00",
                               icd_version=10)])
    cohort, mods = multimodal.multimodal_frames(t, TableWriter(spark, tempfile.mkdtemp(prefix="frames-")))
    allm = multimodal.cohort_with(cohort, mods.rollups, "cohort_with_all_modalities")
    assert allm.count() == 0
    assert "matched_echo_dicom_paths" in allm.columns and len(allm.columns) == 95
    assert multimodal.training_labels(allm).columns[-1] == "echo_dicom_count"


def test_times_with_a_line_end_and_microseconds(spark):
    from episodic.functions.timeparse import dicom_timestamp, parse_time_text
    from episodic.plans.quality import repeat_counts

    row = spark.sql("select '2150-01-02\\n' t, '21500102\\n' d, '101010\\n' h, '21500102' good").select(
        parse_time_text("t"), dicom_timestamp("d", "h"), dicom_timestamp("good", "h")).first()
    assert list(row) == [None, None, None]
    times = spark.sql("select timestamp_ntz'2150-01-02 00:00:00.000001' t, timestamp'2150-01-02 00:00:00' u "
                      "union all select timestamp_ntz'2150-01-02 00:00:00.000002', timestamp'2150-01-02 00:00:00'")
    assert repeat_counts("times", times).first()["distinct_rows"] == 2


def test_a_missing_required_column_raises(spark, tmp_path):
    from episodic.sources.tables import Tables

    spark.sql("select 1L subject_id, 'F' gender").write.parquet(str(tmp_path / "patients.parquet"))
    with pytest.raises(Exception, match="dod|anchor_age"):
        Tables(spark, str(tmp_path)).patients.count()


def test_output_folder_of_a_uri_ignores_the_working_directory(spark, tmp_path, monkeypatch):
    from episodic.sources.output import run_folder

    here = run_folder(spark, "s3a://bucket/raw", "x")
    monkeypatch.chdir(tmp_path)
    assert run_folder(spark, "s3a://bucket/raw", "x") == here
