"""Cleaning of diagnosis codes and of range bounds for prefix matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code prefixes shorter than this never match a range rule.
MIN_CODE_LENGTH = 3


def clean_code(code: Column | str) -> Column:
    """Remove every ``.`` and upper-case; white space is kept as it is."""
    c = F.col(code) if isinstance(code, str) else code
    return F.upper(F.translate(c, ".", ""))


def code_prefix(cleaned: Column | str, length: int = MIN_CODE_LENGTH) -> Column:
    """First ``length`` characters of a cleaned code, null when it is shorter."""
    c = F.col(cleaned) if isinstance(cleaned, str) else cleaned
    return F.when(F.length(c) >= length, F.substring(c, 1, length))


def strip_blanks(text: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(t, r"(?U)^\s+|\s+$", "")
