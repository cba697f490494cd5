"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from episodic.llm.common import WORD, null_safe, read_table

# Rows of one source and size are counted in so many parts, so that no task
# holds a large group of equally long documents.
PARTS = 512


def source_targets(sizes: DataFrame, weights: list[float], most_copies: float) -> DataFrame:
    """Words each source should give: ``source_key``, ``source_size``, ``target``.

    ``sizes`` has one row per source (``source_key``, ``source``,
    ``source_size``).  Sources in code-point order, null last, take the weights
    in turn and share the total size.  A source's target stops at
    ``most_copies`` times its size; the excess goes to the others by weight.
    The final share per weight is the level at which the targets fill up: the
    sources that reach their limit below it come first when sorted by limit
    over weight.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "source_key")
    upto, every = by_limit.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    free = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(upto), F.lit(0.0))
    rest = F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(upto), F.lit(0.0))
    level = (sizes.withColumn("weight", weight.cast("double"))
             .withColumn("limit", F.col("source_size") * float(most_copies))
             .withColumn("level", rest / free)
             .withColumn("open", F.col("level") * F.col("weight") <= F.col("limit")))
    share = F.min(F.when(F.col("open"), F.struct(F.col("limit") / F.col("weight"), "source_key", "level"))
                  ).over(every)["level"]
    return level.withColumn("share", share).select(
        "source_key", "source_size",
        F.least("limit", F.coalesce(F.col("share") * F.col("weight"), F.col("limit"))).alias("target"))


def mix_sources(docs: DataFrame, weights: list[float] = (1.0, 2.0, 3.0), most_copies: float = 3.0,
                seed: int = 17) -> DataFrame:
    """How often each document enters the mix: all columns of ``docs`` plus ``mix``.

    ``mix`` is a struct of ``size`` (words), ``source_size``, ``target`` and
    ``copies``.  Every document of a source is expected ``target /
    source_size`` times.  Within the source, documents in order of size stand
    on a line, each as long as its expected copies; after one random offset per
    source, a document is taken once for each whole number its stretch crosses.
    Ordering by size spreads the copies evenly over long and short documents,
    so the words taken stay within about one document of the target.

    Positions come from counts by (source, size, part) and a row number inside
    each part, so a source or size that holds most rows is still dealt over
    many tasks.  The offset depends on ``seed`` and the source only and parts
    and order on document ids and texts: reruns agree.

    Null and empty texts have size 0, a null source is a source of its own,
    repeated rows are sampled one by one, and empty input gives empty output.
    Columns of ``docs`` other than ``doc_id``, ``text`` and ``source`` pass
    through; the result never clashes with them except on the name ``mix``.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")).select(
        "doc", null_safe("doc.source").alias("source_key"),
        F.coalesce(F.regexp_count("doc.text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.coalesce("doc.doc_id", F.lit(-1)).alias("id"),
    ).withColumn("part", F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(PARTS)))
    parts = rows.groupBy("source_key", "size", "part").agg(
        F.count("*").alias("n"), F.first("doc.source").alias("source"))
    by_size = parts.groupBy("source_key", "size").agg(F.sum("n").alias("n"), F.first("source").alias("source"))
    totals = by_size.groupBy("source_key").agg(
        F.first("source").alias("source"), F.sum(F.col("size") * F.col("n")).alias("source_size"))
    before = lambda *by: Window.partitionBy(*by[:-1]).orderBy(by[-1]).rowsBetween(Window.unboundedPreceding, -1)
    shorter = by_size.select("source_key", "size", F.coalesce(
        F.sum("n").over(before("source_key", "size")), F.lit(0)).alias("shorter"))
    starts = (
        parts.withColumn("earlier", F.coalesce(
            F.sum("n").over(before("source_key", "size", "part")), F.lit(0)))
        .join(shorter, ["source_key", "size"])
        .join(source_targets(totals, list(weights), most_copies), "source_key")
        .select("source_key", "size", "part", "source_size", "target",
                (F.col("shorter") + F.col("earlier")).alias("start")))
    nth = F.row_number().over(Window.partitionBy("source_key", "size", "part").orderBy("id"))
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64("source_key", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    at = F.col("start") + F.col("nth")
    return (
        rows.withColumn("nth", nth).join(starts, ["source_key", "size", "part"])
        .withColumn("copies", F.floor(offset + at * each) - F.floor(offset + (at - 1) * each))
        .select("doc.*", F.struct("size", "source_size", "target", "copies").alias("mix")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document's row as often as :func:`mix_sources` takes it."""
    mixed = mix_sources(docs, **options)
    return mixed.where("mix.copies > 0").withColumn(
        "mix", F.explode(F.array_repeat(F.lit(1), F.col("mix.copies").cast("int")))).drop("mix")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document of ``documents`` that the mix takes."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                        (F.col("mix.size") * F.col("mix.copies")).alias("taken"))
