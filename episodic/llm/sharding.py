"""Splitting a corpus into shards under a byte limit by extendible hashing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episodic.llm.common import read_table
from episodic.operators.joins import materialize

# Bits of the directory that one pass over the counts resolves.
STEP = 12
# Bits of the hash that can be used at all.
BITS = 60


def assign_shards(docs: DataFrame, max_bytes: int = 64 << 20) -> DataFrame:
    """The shard of each row: ``doc_id``, ``copy``, ``n_bytes``, ``shard``, ``depth``, ``shard_bytes``.

    Rows are hashed; a bucket is named by the first ``depth`` bits of the hash,
    as text of 0s and 1s.  The single bucket of depth 0 is split on one more
    bit, and so is each bucket whose texts exceed ``max_bytes``, until all fit.
    Buckets that fit are never split, so shards hold between a part of and the
    whole limit, and growth of the corpus only splits the shards it overfills.

    Byte sums of prefixes are taken for ``STEP`` bits at a time; only rows of
    buckets that are still too large go to the next pass.  A shard's
    directory entry is found by an equality join on the prefix of its pass.

    A null text has 0 bytes.  Rows equal in id and text are numbered by
    ``copy`` (from 0) and hashed with it, so even one document repeated without
    end is split.  A single text above the limit makes a shard of its own,
    which then is the only one above the limit.  Other columns are not read.
    An empty table gives no rows.
    """
    rows = materialize(
        docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                    F.xxhash64("text").alias("text_hash"))
        .groupBy("doc_id", "n_bytes", "text_hash").agg(F.count("*").alias("n")))
    rows = rows.select("doc_id", "n_bytes", "text_hash", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("copy"))
    bits = F.lpad(F.bin(F.shiftrightunsigned(F.xxhash64("doc_id", "text_hash", "copy"), 64 - BITS)), BITS, "0")
    left = rows.select("doc_id", "copy", "n_bytes", bits.alias("bits"))
    done = None
    for start in range(0, BITS, STEP):
        cells = left.groupBy(F.substring("bits", 1, start + STEP).alias("cell")).agg(
            F.sum("n_bytes").alias("cell_bytes"), F.count("*").alias("cell_rows"))
        # depth 0 is a bucket too: the first pass starts with it
        depths = F.sequence(F.lit(start + 1 if start else 0), F.lit(start + STEP))
        buckets = (
            cells.withColumn("depth", F.explode(depths))
            .withColumn("shard", F.expr("substring(cell, 1, depth)"))
            .groupBy("shard", "depth").agg(F.sum("cell_bytes").alias("shard_bytes"), F.sum("cell_rows").alias("n_rows"))
            .withColumn("fits", (F.col("shard_bytes") <= max_bytes) | (F.col("n_rows") == 1)))
        entry = F.min(F.when(F.col("fits") | (F.col("depth") == BITS), F.struct("depth", "shard", "shard_bytes")))
        directory = materialize(
            cells.select("cell", F.explode(depths).alias("depth"))
            .withColumn("shard", F.expr("substring(cell, 1, depth)"))
            .join(buckets, ["shard", "depth"]).groupBy("cell").agg(entry.alias("entry")))
        found = left.withColumn("cell", F.substring("bits", 1, start + STEP)).join(directory, "cell")
        ready = found.where("entry is not null").select("doc_id", "copy", "n_bytes", "entry.shard", "entry.depth", "entry.shard_bytes")
        done = ready if done is None else done.unionByName(ready)
        if directory.where("entry is null").isEmpty():
            break
        left = materialize(found.where("entry is null").select("doc_id", "copy", "n_bytes", "bits"))
    return done


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shards of at most 64 MB of text over the whole ``documents`` table."""
    return assign_shards(read_table(spark, data_dir, "documents"))
