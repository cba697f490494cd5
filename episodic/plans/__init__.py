"""The clinical jobs, composed from the generic operators.

Each module holds DataFrame-level functions, which take and return lazy
DataFrames, and query functions of ``(spark, data_dir)`` that read the raw
tables below ``data_dir`` and return one result table.  Some queries carry a
reference SQL text beside their module (``<query>.sql``), written for DuckDB
over the raw tables registered as views under their names; the tests compare
the two.
"""

import re
from importlib import resources

# Queries whose result must equal that of another query, by design: the stream
# and merge forms of a batch job, and a round trip through exported files.
SAME_RESULT_AS = {
    "note_stream_assignment": "matched_note_content",
    "note_rollup_stream": "note_rollup",
    "admission_labels_upsert": "admission_outcome_labels",
    "training_labels_csv_export": "multimodal_training_labels",
}


def reference_sql(query: str) -> str | None:
    """The DuckDB reference SQL of a query, or None when it has none.

    ``{{other_query}}`` in a text stands for the rows of that query's SQL.
    """
    name = SAME_RESULT_AS.get(query, query)
    f = resources.files(__name__).joinpath(f"{name}.sql")
    if not f.is_file():
        return None
    return re.sub(r"\{\{(\w+)\}\}", lambda m: f"({reference_sql(m[1])})", f.read_text(encoding="utf-8"))


def reference_sql_all() -> dict[str, str]:
    """Every reference SQL text shipped with the jobs, by query name."""
    names = [f.name[:-4] for f in resources.files(__name__).iterdir() if f.name.endswith(".sql")]
    return {q: reference_sql(q) for q in sorted([*names, *SAME_RESULT_AS])
            if reference_sql(q) is not None}
