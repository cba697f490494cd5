"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from episodic.operators.joins import materialize
from episodic.session import shared_dir

# ASCII white space; a word is a run of anything else.
SPACES = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``data_dir`` (any path Spark can read)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as a compressed table in the shared folder and read back.

    Like a checkpoint it cuts the lineage and survives lost executors; unlike
    one it is compressed and read by column, which suits tables with texts or
    token ids.  The folder goes when the session's JVM ends.
    """
    spark = df.sparkSession
    folder = shared_dir(spark, f"table-{uuid.uuid4().hex}")
    df.write.parquet(folder)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(folder)


def drop_stored(*tables: DataFrame) -> None:
    """Remove tables that :func:`stored` wrote, once nothing reads them any more."""
    for df in tables:
        for folder in {unquote(name.rsplit("/", 1)[0]) for name in df.inputFiles()}:
            if folder.rsplit("/", 1)[1].startswith("table-"):
                path = df.sparkSession._jvm.org.apache.hadoop.fs.Path(folder)
                path.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def fold(doc_id: Column | str, k: int) -> Column:
    """crc32 of the id written as text, modulo ``k``; a null id counts as empty text."""
    c = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(F.encode(F.coalesce(c.cast("string"), F.lit("")), "UTF-8")) % k


def null_safe(c: Column | str) -> Column:
    """A text key that keeps null apart from every value, so joins on it match nulls."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.concat(F.lit("="), c.cast("string")), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge.

    ``edges`` holds columns ``a`` and ``b`` (long); the result ``node``,
    ``root``.  Each round hooks a node onto its smallest neighbour, follows the
    hooks to their ends and contracts the edges to those ends, so the edge set
    shrinks every round and the work stays in joins and map-side combined
    aggregates.  Every round is cut with a reliable checkpoint.  Edges with a
    null end and loops are ignored; an empty input gives an empty result.
    """
    left = materialize(edges.where("a <> b").select(
        F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct())
    roots = None
    while not left.isEmpty():
        hook = materialize(left.groupBy("hi").agg(F.min("lo").alias("lo")))
        while True:
            ends = hook.select(F.col("hi").alias("lo"), F.col("lo").alias("end"))
            jumped = materialize(hook.join(ends, "lo", "left").select(
                "hi", F.coalesce("end", "lo").alias("lo"), F.col("end").isNotNull().alias("moved")))
            hook = jumped.select("hi", "lo")
            if jumped.where("moved").isEmpty():
                break
        to = hook.select(F.col("hi").alias("lo"), F.col("lo").alias("lo_end"))
        left = materialize(
            left.join(hook.withColumnRenamed("lo", "hi_end"), "hi").join(to, "lo", "left")
            .select("hi_end", F.coalesce("lo_end", "lo").alias("lo_end")).where("hi_end <> lo_end")
            .select(F.greatest("hi_end", "lo_end").alias("hi"), F.least("hi_end", "lo_end").alias("lo"))
            .distinct())
        step = hook.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
        if roots is None:
            roots = step
        else:
            moved = step.select(F.col("node").alias("root"), F.col("root").alias("end"))
            roots = materialize(
                roots.join(moved, "root", "left").select("node", F.coalesce("end", "root").alias("root"))
                .unionByName(step.join(roots.select("node"), "node", "left_anti")))
    if roots is None:
        return left.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
    # ends of hooks are nodes too
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())


def distinct(numbers: np.ndarray) -> np.ndarray:
    """The sorted distinct values; several times as fast as ``np.unique``, which hashes them first."""
    x = np.sort(numbers)
    return x[np.append(True, x[1:] != x[:-1])[:len(x)]]


def text_pieces(*texts: pa.Array, size: int = 1 << 22) -> Iterator[slice]:
    """Neighbouring rows whose texts (or lists) hold about ``size`` bytes (or elements), so that memory follows them, not rows."""
    length = lambda t: pc.list_value_length(t) if pa.types.is_list(t.type) else pc.binary_length(t)
    upto = np.cumsum(sum(pc.fill_null(length(t), 0).to_numpy(zero_copy_only=False).astype(np.int64) for t in texts))
    cuts = [0, *(np.flatnonzero(np.diff(upto // size)) + 1), len(upto)]
    return (slice(int(a), int(b)) for a, b in zip(cuts, cuts[1:]) if a < b)


def by_bytes(batches: Iterable[pa.RecordBatch], *columns: str, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in batches whose texts in ``columns`` hold about ``size`` bytes.

    Python workers are used again, so memory that Arrow no longer needs is given back at the end.
    """
    for batch in batches:
        for piece in text_pieces(*map(batch.column, columns), size=size):
            yield batch.slice(piece.start, piece.stop - piece.start)
    pa.default_memory_pool().release_unused()
