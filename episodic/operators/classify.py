"""Range-rule classification of codes.

A rule table lists, per category, code ranges written as text: alternatives
separated by ``/``, each either ``low–high`` (en dash, else hyphen) or a single
code.  ``expand_range_rules`` turns that text into one row per range;
``classify_codes`` gives each code the category of its first matching rule.

Classification runs on distinct codes only and joins them to the rules on the
code version with the range test as a residual condition; the rule table is
a small file-backed dimension, which the planner broadcasts by its size
statistics.  Callers join the (small) result back to their
fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episodic.functions.codes import MIN_CODE_LENGTH, clean_code, strip_blanks

EN_DASH = "–"


def expand_range_rules(rules: DataFrame, version_cells: dict[int, str],
                       keep: tuple[str, ...] = ("level", "internal_code", "priority")) -> DataFrame:
    """One row per (rule, version, alternative) with a non-blank range.

    ``version_cells`` maps a code version to the column holding its ranges.
    Output: ``keep`` columns, ``icd_version``, ``alt_index`` (0-based position
    of the alternative in its cell), ``range_min`` and ``range_max`` with dots
    removed and letters upper-cased.
    """
    cells = F.explode(F.array(*[
        F.struct(F.lit(v).cast("int").alias("icd_version"), F.col(c).alias("cell"))
        for v, c in version_cells.items()]))
    per_version = rules.select(*keep, cells.alias("_c")).select(*keep, "_c.icd_version", "_c.cell")
    parts = (per_version.where(F.col("cell").isNotNull())
             .select(*keep, "icd_version",
                     F.posexplode(F.split("cell", "/")).alias("alt_index", "_part")))
    part = strip_blanks("_part")
    pieces = (F.when(part.contains(EN_DASH), F.split(part, EN_DASH))
              .when(part.contains("-"), F.split(part, "-"))
              .otherwise(F.array(part)))
    lo = clean_code(strip_blanks(F.element_at(pieces, 1)))
    hi = clean_code(strip_blanks(F.element_at(pieces, -1)))
    return (parts.where(part != "")
            .select(*keep, "icd_version", F.col("alt_index").cast("int").alias("alt_index"),
                    lo.alias("range_min"), hi.alias("range_max")))


def matching_ranges(codes: DataFrame, ranges: DataFrame, code: str = "icd_code", version: str = "icd_version") -> DataFrame:
    """Every (code, version) of ``codes`` with the level, priority and id of each range it matches.

    A code matches a range of its version when it has at least three characters
    after cleaning and its first ``len(range_min)`` characters lie between the
    bounds as binary strings.
    """
    cleaned = codes.withColumn("_clean", clean_code(code))
    r = ranges.where(F.col("range_min") != "").select(
        "level", "priority", "internal_code", F.col("icd_version").alias("_rule_version"),
        "range_min", "range_max")
    head = F.substring(F.col("_clean"), F.lit(1), F.length("range_min"))
    cond = ((F.col(version) == F.col("_rule_version"))
            & (F.length("_clean") >= MIN_CODE_LENGTH)
            & (head >= F.col("range_min")) & (head <= F.col("range_max")))
    return cleaned.join(r, cond, "inner").select(*codes.columns, "level", "priority", "internal_code")


def classify_codes(codes: DataFrame, ranges: DataFrame, levels: dict[str, str],
                   code: str = "icd_code", version: str = "icd_version") -> DataFrame:
    """Category per distinct (code, version), one output column per level.

    ``ranges`` comes from :func:`expand_range_rules`; ``levels`` maps a rule
    level to its output column.  The category is that of the matching rule with
    the lowest priority (see :func:`matching_ranges`); codes without a match
    (null code or version included) get null.
    """
    distinct = codes.select(code, version).distinct()
    matched = matching_ranges(distinct, ranges.where(F.col("level").isin(list(levels))), code, version)
    best = matched.groupBy(code, version).agg(*[
        F.min(F.when(F.col("level") == lvl, F.struct("priority", "internal_code")))
        ["internal_code"].alias(out)
        for lvl, out in levels.items()])
    return distinct.join(best, [code, version], "left").select(code, version, *levels.values())
