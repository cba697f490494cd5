"""Tables that jobs write, and the folders they go to."""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import DataFrame, SparkSession

from episodic.session import shared_dir


class TableWriter:
    """Writes tables below one folder and reads them back."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite table ``name`` with ``df`` and return the written table."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))


def run_folder(spark: SparkSession, data_dir: str, purpose: str) -> str:
    """A stable output folder for one input folder below the session's shared folder.

    Stable, so that a rerun over the same input replaces its earlier outputs.
    A URI such as ``s3a://bucket/raw`` is taken as it is; only a plain local
    path depends on the working directory.
    """
    place = data_dir if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", data_dir) else os.path.abspath(data_dir)
    key = hashlib.sha1(place.rstrip("/").encode()).hexdigest()[:12]
    return shared_dir(spark, purpose, key)


def job_tables(spark: SparkSession, data_dir: str, job: str) -> TableWriter:
    """The tables that ``job`` writes for the input ``data_dir``; each job has its own."""
    return TableWriter(spark, run_folder(spark, data_dir, job))
