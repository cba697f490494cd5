"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents its predecessor left and the data
folder, and returns a DataFrame; all but the last return the columns of
``documents``.  The stages work on any table with those columns.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episodic.llm.common import read_table, stored
from episodic.llm.line_dedup import remove_repeats
from episodic.llm.mixing import mixed_documents
from episodic.llm.near_dedup import without_near_duplicates
from episodic.llm.packing import TOKENIZER, pack_documents
from episodic.llm.quality_rules import judge_documents, with_statistics


COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def beside_other_columns(stage: Stage) -> Stage:
    """``stage`` over documents with further columns, which may bear any name and pass unchanged."""
    @functools.wraps(stage)
    def run_apart(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        apart = {c: f"other_{i}" for i, c in enumerate(docs.columns) if c not in COLUMNS}
        left = stage(spark, docs.toDF(*[apart.get(c, c) for c in docs.columns]), data_dir)
        return left.toDF(*docs.columns)

    return run_apart


@beside_other_columns
def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return judge_documents(stored(with_statistics(docs))).where("rules.kept").select(*docs.columns)


@beside_other_columns
def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds; those that only repeat others go."""
    left = remove_repeats(docs).where("lines_cut = 0 or text rlike '[^\\\\x20\\\\x09-\\\\x0D]'")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


@beside_other_columns
def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without_near_duplicates(docs)


@beside_other_columns
def source_mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents with their place in sequences of 4096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicates", near_dedup),
    ("source mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table, each written before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
