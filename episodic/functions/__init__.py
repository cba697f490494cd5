"""Column expressions used by the operators and jobs."""

from episodic.functions.codes import clean_code, code_prefix, strip_blanks
from episodic.functions.gaps import days_between, gap_micros, whole_days, within_horizon
from episodic.functions.timeparse import date_to_midnight, dicom_timestamp, parse_time_text

__all__ = [
    "clean_code", "code_prefix", "strip_blanks", "days_between", "gap_micros",
    "whole_days", "within_horizon", "date_to_midnight",
    "dicom_timestamp", "parse_time_text",
]
