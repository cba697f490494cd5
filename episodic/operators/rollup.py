"""Per-entity list rollups and attaching them back to a finer grain.

A rollup turns the event rows of an entity (an admission) into list-valued
columns.  Each list is built once as a sorted list of structs holding the
ordering fields and every value, so one sort serves all list columns; the
columns are then projections of that list, with nulls dropped column by
column where asked.  Sets are distinct, null-free and sorted ascending.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sorted_rows(order: Sequence[Column], values: Mapping[str, Column]) -> Column:
    """Aggregate: every row's ``values`` as a list of structs sorted by ``order``."""
    elem = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                    *[c.alias(n) for n, c in values.items()])
    return F.array_sort(F.collect_list(elem))


def project(rows: str, name: str, drop_nulls: bool = True) -> Column:
    """One field of a sorted struct list column as a list, optionally without nulls.

    Written as one SQL expression: a rollup projects dozens of fields, and
    higher-order functions built from Python lambdas cost many round trips to
    the JVM each, while the parsed expression gives the same plan.
    """
    vals = f"transform(`{rows}`, x -> x.`{name}`)"
    return F.expr(f"filter({vals}, v -> v IS NOT NULL)" if drop_nulls else vals)


def distinct_sorted(c: Column | str) -> Column:
    """Aggregate: distinct non-null values sorted ascending."""
    return F.array_sort(F.collect_set(c))


@dataclass
class RollupSpec:
    """What a rollup adds to each entity row, with the defaults for entities it misses.

    ``lists`` maps column name to element type; ``counts`` and ``flags`` are
    integer columns that default to 0.
    """

    key: str
    lists: dict[str, str] = field(default_factory=dict)
    counts: tuple[str, ...] = ()
    flags: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [*self.lists, *self.counts, *self.flags]


def attach_rollups(rows: DataFrame, rollups: Sequence[tuple[DataFrame, RollupSpec]],
                   column_order: Sequence[str] | None = None) -> DataFrame:
    """Left-join entity rollups onto finer rows and fill defaults.

    The rollups are left-joined one after another onto the distinct keys of
    ``rows``.  Those joins keep the partitioning by key, so each rollup's lists
    are shuffled once, and so are the fine rows.  Entities
    with no rollup row get empty lists, count 0 and flag 0 - never null.
    """
    key = rollups[0][1].key
    wide = rows.select(key).distinct()
    for df, spec in rollups:
        part = df.select(key, *spec.columns)
        wide = wide.join(part, key, "left")
    joined = rows.join(wide, key, "left")
    fills: dict[str, Column] = {}
    for _, spec in rollups:
        for c, t in spec.lists.items():
            fills[c] = F.coalesce(F.col(c), F.array().cast(f"array<{t}>"))
        for c in (*spec.counts, *spec.flags):
            fills[c] = F.coalesce(F.col(c), F.lit(0)).cast("int")
    out = joined.withColumns(fills)
    order = list(column_order) if column_order else [*rows.columns, *fills]
    return out.select(*order)
