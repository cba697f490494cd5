"""Carrying the final labels table from one data release to the next.

A new release of the raw tables touches some patients only.  Labels, matches and
counts of a patient depend on that patient's rows and on the code dictionaries, so
the patients with changed rows are built anew and everybody else's rows are taken
over from the saved table.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episodic.operators.joins import materialize
from episodic.plans.multimodal import cohort_with, multimodal_frames, training_labels
from episodic.sources.output import TableWriter
from episodic.sources.tables import SCHEMAS, Tables

DICTIONARIES = ("category_rules", "icd_titles")
# Contents that no label depends on.
CONTENTS = ("text", "storetime", "content")


def _marks(tables: Tables, name: str, keys: list[str], side: str) -> DataFrame:
    """Per key, a fingerprint of a table's rows in any order, and their number."""
    df = tables[name]
    row = F.xxhash64(*[F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")) for c, _, _ in SCHEMAS[name] if c not in CONTENTS])
    return df.groupBy(*keys).agg(F.struct(F.count("*"), F.sum(row.cast("decimal(38,0)")), F.bit_xor(row)).alias(side))


def _differing(before: Tables, after: Tables, name: str, keys: list[str]) -> DataFrame:
    a, b = _marks(before, name, keys, "a").alias("x"), _marks(after, name, keys, "b").alias("y")
    same = functools.reduce(lambda p, q: p & q, [F.col(f"x.{k}").eqNullSafe(F.col(f"y.{k}")) for k in keys])
    return a.join(b, same, "full").where(~F.col("a").eqNullSafe(F.col("b"))).select(*[F.coalesce(f"x.{k}", f"y.{k}").alias(k) for k in keys])


def sharing_admissions(patients: DataFrame, releases: Sequence[Tables]) -> DataFrame:
    """The ``patients`` and all others filed under one of their admissions.

    Matches are counted per admission, whoever a diagnosis or an ICU stay of it is
    filed under, so wrong patient ids tie patients together.
    """
    named = functools.reduce(DataFrame.unionByName, [
        r[t].select("subject_id", "hadm_id") for r in releases for t in ("admissions", "diagnoses", "icustays")]).dropna().distinct()
    stays = named.join(patients, "subject_id", "left_semi").select("hadm_id").distinct()
    return named.join(stays, "hadm_id", "left_semi").select("subject_id").unionByName(patients).distinct()


def changed_patients(before: Tables, after: Tables) -> DataFrame:
    """``subject_id`` of the patients whose labels may differ between two releases."""
    owners = [_differing(before, after, name, ["subject_id"]) for name, columns in SCHEMAS.items() if "subject_id" in [c for c, _, _ in columns]]
    rows = materialize(functools.reduce(DataFrame.unionByName, owners).dropna().distinct())
    return sharing_admissions(rows, (before, after))


def build_labels(tables: Tables, out: TableWriter) -> DataFrame:
    """The final labels table of a release, built in full."""
    cohort, mods = multimodal_frames(tables, out)
    return training_labels(cohort_with(cohort, mods.rollups, "cohort_with_all_modalities"))


def next_labels(saved: DataFrame, before: Tables, after: Tables, out: TableWriter) -> DataFrame:
    """The final labels table of release ``after``, from the ``saved`` one of release ``before``.

    Changed code dictionaries can touch every patient; then all is built anew.
    """
    for name in DICTIONARIES:
        if not _differing(before, after, name, [SCHEMAS[name][0][0]]).isEmpty():
            return build_labels(after, out)
    patients = materialize(changed_patients(before, after))
    needed = materialize(sharing_admissions(patients, (after,)))
    fresh = build_labels(after.restrict_subjects(needed), out).join(patients, "subject_id", "left_semi").select(*saved.columns)
    return saved.join(patients, "subject_id", "left_anti").select(*saved.columns).unionByName(fresh)


def label_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per admission, what changed between two final labels tables.

    ``added`` or ``removed``: only one table has rows of it; ``unchanged``: both hold
    the same rows equally often, nulls being equal; else ``changed``.
    """
    count = lambda df, a, b: df.select("*", F.lit(a).alias("_before"), F.lit(b).alias("_after"))
    both = count(before, 1, 0).unionByName(count(after, 0, 1))
    rows = both.groupBy(*before.columns).agg(F.sum("_before").alias("_before"), F.sum("_after").alias("_after"))
    found = rows.groupBy("hadm_id").agg(
        F.sum("_before").alias("records_before"), F.sum("_after").alias("records_after"),
        F.max(F.col("_before") != F.col("_after")).alias("_differ"))
    change = (F.when(F.col("records_before") == 0, "added").when(F.col("records_after") == 0, "removed")
              .when(F.col("_differ"), "changed").otherwise("unchanged"))
    return found.select("hadm_id", change.alias("change"), "records_before", "records_after")


def advance_release(before: Tables, after: Tables, out: TableWriter) -> DataFrame:
    """Bring the saved labels table of ``out`` from one release to the next and report what changed.

    ``labels_before`` keeps the table of the earlier release; it is built in full
    here.  ``multimodal_training_labels`` is the table of the new one.
    """
    saved = out.save("labels_before", build_labels(before, out))
    current = out.save("multimodal_training_labels", next_labels(saved, before, after, out))
    return label_changes(saved, current)
