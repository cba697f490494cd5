"""CSV exports for tools outside the cluster.

``write_csv`` writes gzip-compressed CSV part files, each with a header line,
replacing an earlier export.  Text survives the round trip: commas, quotes,
line ends, leading and trailing blanks and non-ASCII characters are quoted or
kept as they are, nulls are written as empty fields and empty strings as
``""``, so ``read_csv`` tells them apart again.

``legacy_text`` renders list columns and nullable ids in a legacy text layout
that spreadsheet-style consumers of earlier exports parse: lists as
``['a', 'b']`` or ``[1, 2]`` and ids that may be null as decimals
(``123.0``).  The files are still written as partitioned parts; nothing is
funnelled through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType, TimestampNTZType

from episodic.plans.multimodal import all_modalities, training_details, training_labels
from episodic.sources.output import job_tables, run_folder

CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}
# Reading: an unquoted empty field is null and a quoted "" is an empty string.
# The reader turns both into "" unless nullValue differs, so nullValue is a NUL
# character that text never holds; the CSV parser then reports unquoted empty
# fields as that value, which reads back as null.
READ_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true", "nullValue": "\u0000",
    "emptyValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]", "mode": "FAILFAST",
}

# Ids that the legacy layout writes as decimals because they may be null.
NULLABLE_IDS = ("curr_stay_id", "next_hadm_id", "next_stay_id")


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with gzip CSV parts, one header line per part."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("compression", "gzip").csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an export back with declared column names and types."""
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)


# SQL text of one Python-style list item ``x`` per element type.  char(39) is
# the single quote and char(92) the backslash, escaped inside string items.
_QUOTE = "char(39)"
_ITEM_SQL = {
    "string": (f"concat({_QUOTE}, replace(replace(x, char(92), concat(char(92), char(92))), "
               f"{_QUOTE}, concat(char(92), {_QUOTE})), {_QUOTE})"),
    "timestamp_ntz": f"concat({_QUOTE}, date_format(x, 'yyyy-MM-dd HH:mm:ss'), {_QUOTE})",
}


def _list_text(name: str, elem) -> Column:
    """A list column as Python-style list text, built as one SQL expression."""
    item = _ITEM_SQL.get(elem.simpleString(), "cast(x AS string)")
    return F.expr(f"concat('[', array_join(transform(`{name}`, x -> {item}), ', ', 'None'), ']')")


def legacy_text(df: DataFrame) -> DataFrame:
    """Lists as Python-style list text, nullable ids as decimals, times as text."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, ArrayType):
            cols.append(_list_text(f.name, f.dataType.elementType).alias(f.name))
        elif f.name in NULLABLE_IDS and isinstance(f.dataType, NumericType):
            cols.append(F.concat(c.cast("string"), F.lit(".0")).alias(f.name))
        elif isinstance(f.dataType, TimestampNTZType):
            cols.append(F.date_format(c, "yyyy-MM-dd HH:mm:ss").alias(f.name))
        else:
            cols.append(c)
    return df.select(*cols)


def schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


# ---------------------------------------------------------------- queries over a folder

def training_labels_csv_export(spark: SparkSession, data_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Export the final labels table as gzip CSV and return it read back."""
    labels = training_labels(all_modalities(spark, data_dir, job_tables(spark, data_dir, "exports")))
    path = out_dir or run_folder(spark, data_dir, "exports") + "/training_labels_csv"
    write_csv(labels, path)
    return read_csv(spark, path, schema_ddl(labels))


def legacy_csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the final details table in the legacy CSV text layout and return it read back."""
    details = legacy_text(training_details(all_modalities(spark, data_dir, job_tables(spark, data_dir, "exports"))))
    path = out_dir or run_folder(spark, data_dir, "exports") + "/legacy_details_csv"
    write_csv(details, path)
    return read_csv(spark, path, schema_ddl(details))
