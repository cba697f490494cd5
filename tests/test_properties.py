"""Column functions against plain-Python versions of the same rules, on generated input."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from episodic.functions.gaps import whole_days, within_horizon
from episodic.functions.timeparse import dicom_timestamp, parse_time_text


def dicom_by_hand(d, t):
    if d is None or t is None or d == "" or t == "":
        return None
    if not re.fullmatch(r"[0-9]{8}", d):
        return None
    whole = t.split(".", 1)[0]
    if whole == "":
        return None
    if len(whole) < 6:
        whole = whole.rjust(6, "0")
    if not re.fullmatch(r"[0-9]{6}", whole):
        return None
    hh, mm, ss = int(whole[:2]), int(whole[2:4]), int(whole[4:])
    if hh > 23 or mm > 59 or ss > 59:
        return None
    try:
        return dt.datetime(int(d[:4]), int(d[4:6]), int(d[6:]), hh, mm, ss)
    except ValueError:
        return None


def text_time_by_hand(s):
    if s is None:
        return None
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})"
                     r"(?: ([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]+))?)?", s)
    if not m:
        return None
    y, mo, d, hh, mi, ss, frac = m.groups()
    micros = int((frac or "0")[:6].ljust(6, "0"))
    try:
        return dt.datetime(int(y), int(mo), int(d), int(hh or 0), int(mi or 0), int(ss or 0),
                           micros)
    except ValueError:
        return None


def two(lo, hi):
    return st.integers(lo, hi).map(lambda v: f"{v:02d}")


dates = st.one_of(
    st.tuples(st.sampled_from(["2150", "2189", "2110"]), two(0, 13), two(0, 32)).map("".join),
    st.text(alphabet="0123456789 -a", max_size=9))
times = st.one_of(
    st.tuples(st.integers(0, 999999), st.sampled_from(["", ".0", ".875", ".", ".5.5"]))
    .map(lambda p: f"{p[0]}{p[1]}"),
    st.tuples(two(0, 25), two(0, 61), two(0, 61)).map("".join),
    st.text(alphabet="0123456789.-a ", max_size=8))
texts = st.one_of(
    st.tuples(st.sampled_from(["2150", "2162", "999"]), two(0, 13), two(0, 31), two(0, 24),
              two(0, 60), two(0, 60), st.sampled_from(["", ".5", ".123456789", ".", "T"]))
    .map(lambda p: f"{p[0]}-{p[1]}-{p[2]} {p[3]}:{p[4]}:{p[5]}{p[6]}"),
    st.tuples(st.sampled_from(["2150", "2162"]), two(0, 13), two(0, 31))
    .map(lambda p: "-".join(p)),
    st.text(alphabet="0123456789-: .NA/", max_size=22), st.none())


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.one_of(dates, st.none()), st.one_of(times, st.none())),
                min_size=50, max_size=200))
def test_dicom_time_matches_rule(spark, rows):
    df = spark.createDataFrame(rows, "d string, t string")
    got = [r.x for r in df.select(dicom_timestamp("d", "t").alias("x")).collect()]
    assert got == [dicom_by_hand(d, t) for d, t in rows]


@settings(max_examples=4, deadline=None)
@given(st.lists(texts, min_size=50, max_size=200))
def test_text_time_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.x for r in df.select(parse_time_text("s").alias("x")).collect()]
    assert got == [text_time_by_hand(v) for v in values]


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.integers(-40 * 86400, 40 * 86400), st.integers(0, 999999)),
                min_size=50, max_size=200))
def test_gaps_match_exact_arithmetic(spark, offsets):
    base = dt.datetime(2150, 1, 10, 12)
    rows = [(base, base + dt.timedelta(seconds=s, microseconds=us)) for s, us in offsets]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    got = [(r.f, r.n) for r in df.select(within_horizon("a", "b").alias("f"),
                                         whole_days("a", "b").alias("n")).collect()]
    want = []
    for a, b in rows:
        micros = (b - a) // dt.timedelta(microseconds=1)
        want.append((1 if 0 < micros <= 30 * 86_400_000_000 else 0,
                     round(micros / 86_400_000_000)))
    assert got == want
