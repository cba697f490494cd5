"""Strict parsing of times that arrive as text.

Raw exports carry times as text in a few fixed layouts.  Spark's own casts are
lenient (they accept ``T`` separators, surrounding blanks, one-digit months),
so each layout is first checked with a pattern and only then converted; the
conversion itself rejects impossible dates such as 2150-02-30.  All results
are ``timestamp_ntz``: the sources record wall-clock times without a zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# `YYYY-MM-DD`, optionally followed by ` HH:MM:SS` and a fraction of a second.
TIME_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time_text(text: Column | str) -> Column:
    """``YYYY-MM-DD HH:MM:SS[.fff]`` or ``YYYY-MM-DD`` (midnight) to a timestamp.

    Anything else - empty text, ``N/A``, day-first forms, impossible dates or
    times - gives null.
    """
    t = _col(text)
    return F.when(t.rlike(TIME_TEXT_PATTERN), t.try_cast("timestamp_ntz"))


def date_to_midnight(d: Column | str) -> Column:
    """A calendar date as the timestamp of its midnight."""
    return _col(d).cast("timestamp_ntz")


def dicom_timestamp(date_text: Column | str, time_text: Column | str) -> Column:
    """Acquisition time from DICOM ``yyyyMMdd`` date and numeric ``HHmmss[.fff]`` time.

    The time is cut before its first ``.`` and left-padded with zeros to six
    digits when shorter; then hour <= 23 and minute, second <= 59 must hold.
    Seconds or minutes of 60 are invalid rather than rolled over.  Null or
    empty parts, or any other shape, give null.
    """
    d = _col(date_text)
    whole = F.substring_index(_col(time_text), ".", 1)
    t = F.when(F.length(whole) < 6, F.lpad(whole, 6, "0")).otherwise(whole)
    hh, mm, ss = (F.substring(t, 1, 2), F.substring(t, 3, 2), F.substring(t, 5, 2))
    valid = (
        d.rlike(r"^[0-9]{8}\z")
        & (F.length(whole) > 0)
        & t.rlike(r"^[0-9]{6}\z")
        & (hh <= F.lit("23")) & (mm <= F.lit("59")) & (ss <= F.lit("59"))
    )
    text = F.concat_ws(
        "", F.substring(d, 1, 4), F.lit("-"), F.substring(d, 5, 2), F.lit("-"),
        F.substring(d, 7, 2), F.lit(" "), hh, F.lit(":"), mm, F.lit(":"), ss)
    return F.when(valid, text.try_cast("timestamp_ntz"))
