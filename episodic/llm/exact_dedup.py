"""Texts that are equal but for white space, found batch by batch.

Documents arrive in batches.  The distinct texts a batch brings become an
immutable snapshot, and a static filter over their digests goes with it.  A
later batch first groups its own duplicates; its distinct digests are then
screened by the filters of the snapshots, and only those that pass are compared
with the stored digests, byte for byte.  Most new texts are new, so most of a
snapshot is never read again.
"""

from __future__ import annotations

import functools
import hashlib
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from episodic.llm.common import SPACES, fold, read_table, stored
from episodic.operators.joins import attach_by_key

# Distinct digests that share a filter, about 1.1 bytes each.
KEYS_PER_FILTER = 1 << 18
_M32 = np.uint64(0xFFFFFFFF)


# ---------------------------------------------------------------- binary fuse filter

def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        h = keys + np.uint64(seed)
        for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
            h = (h ^ (h >> np.uint64(33))) * np.uint64(factor)
    return h ^ (h >> np.uint64(33))


@dataclass(frozen=True)
class FuseFilter:
    """A static set of 64-bit keys: no false negatives, one false positive in 256.

    Every key owns three cells in neighbouring segments of ``cells``; the cells of
    a member add up (by exclusive or) to its 8-bit fingerprint.
    """

    seed: int
    segment: int
    cells: np.ndarray

    @staticmethod
    def _places(h: np.ndarray, segment: int, cells: int) -> np.ndarray:
        span, mask = np.uint64(cells - 2 * segment), np.uint64(segment - 1)
        first = ((h >> np.uint64(32)) * span) >> np.uint64(32)
        second = (first + np.uint64(segment)) ^ ((h >> np.uint64(18)) & mask)
        third = (first + np.uint64(2 * segment)) ^ (h & mask)
        return np.stack([first, second, third]).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        """The filter of distinct ``keys`` (unsigned 64-bit)."""
        n = max(len(keys), 2)
        segment = 1 << min(18, max(2, int(math.log(n) / math.log(3.33) + 2.25)))
        room = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
        cells = segment * (max(1, math.ceil(room / segment) - 2) + 2)
        for seed in range(1, 1000):
            h = _mixed(keys, seed)
            places = cls._places(h, segment, cells)
            order = cls._peeled(places, cells)
            if order is not None:
                break
        else:
            raise ValueError("the keys are not distinct")
        table, prints = np.zeros(cells, np.uint8), (h ^ (h >> np.uint64(32))).astype(np.uint8)
        for who, cell in reversed(order):
            # the key's own cell is still 0, so the other two give its value
            table[cell] = prints[who] ^ np.bitwise_xor.reduce(table[places[:, who]], axis=0)
        return cls(seed, segment, table)

    @staticmethod
    def _peeled(places: np.ndarray, cells: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
        """Keys with a cell of their own, wave by wave, or None if some never get one."""
        n = places.shape[1]
        load = np.bincount(places.ravel(), minlength=cells)
        who = np.bincount(places.ravel(), np.tile(np.arange(n, dtype=np.float64), 3), minlength=cells).astype(np.int64)
        order, left, alone = [], n, np.flatnonzero(load == 1)
        while len(alone):
            keys, at = np.unique(who[alone], return_index=True)
            order.append((keys, alone[at]))
            left -= len(keys)
            touched = places[:, keys].ravel()
            np.subtract.at(load, touched, 1)
            np.subtract.at(who, touched, np.tile(keys, 3))
            touched = np.unique(touched)
            alone = touched[load[touched] == 1]
        return None if left else order

    def __contains__(self, key: int) -> bool:
        return bool(self.holds(np.array([key], np.uint64))[0])

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """For each key, whether it may be a member."""
        h = _mixed(keys, self.seed)
        found = np.bitwise_xor.reduce(self.cells[self._places(h, self.segment, len(self.cells))], axis=0)
        return found == (h ^ (h >> np.uint64(32))).astype(np.uint8)


def _keys(digests: pa.ChunkedArray) -> np.ndarray:
    """The first eight bytes of each digest."""
    return np.frombuffer(b"".join(d[:8] for d in digests.to_pylist()), "<u8")


# ---------------------------------------------------------------- digests and snapshots

def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``row``, ``points`` and ``digest`` of every document.

    ``digest`` is the SHA-256 of the text without white space, ``points`` the
    code points of the whole text; a null text counts as empty.  ``row`` numbers
    the rows, so that repeated ones stay apart.
    """
    gaps = SPACES.encode()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            hashed = [hashlib.sha256(t.as_buffer().to_pybytes().translate(None, gaps)).digest() for t in texts]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.arange(row, row + len(texts))), pc.utf8_length(texts).cast(pa.int64()),
                pa.array(hashed, pa.binary())], ["doc_id", "row", "points", "digest"])
            row += len(texts)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        digest, "doc_id long, row long, points long, digest binary")


def distinct_texts(digests: DataFrame) -> DataFrame:
    """Per digest its best row and the number of rows.

    The best row has most code points, then the smallest ``doc_id`` (null last).
    """
    best = F.struct("points", (-F.col("doc_id")).alias("doc"), (-F.col("row")).alias("row"))
    return digests.groupBy("digest").agg(F.max(best).alias("best"), F.count("*").alias("copies"))


@dataclass(frozen=True)
class Snapshot:
    """Stored distinct texts with a filter for each bucket of digests."""

    texts: DataFrame  # digest, best, copies, bucket
    filters: DataFrame  # bucket, seed, segment, cells
    buckets: int


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).alias("bucket")


def take_snapshot(texts: DataFrame, keys_per_filter: int = KEYS_PER_FILTER) -> Snapshot:
    """Store distinct texts and build their filters, one for each bucket of about ``keys_per_filter``."""
    texts = stored(texts)
    buckets = -(-texts.count() // keys_per_filter) or 1

    def build(rows: pa.Table) -> pa.Table:
        made = FuseFilter.build(np.unique(_keys(rows["digest"])))
        return pa.table({"bucket": rows["bucket"][:1], "seed": [made.seed], "segment": [made.segment], "cells": [made.cells.tobytes()]})

    filters = texts.select("digest", _bucket(buckets)).groupBy("bucket").applyInArrow(
        build, "bucket long, seed long, segment long, cells binary")
    return Snapshot(texts, stored(filters), buckets)


def known_texts(texts: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Those of the distinct ``texts`` that the snapshot holds as well."""
    # a batch much larger than the snapshot meets copies of its filters
    slices = -(-texts.count() // (snapshot.buckets * KEYS_PER_FILTER)) or 1
    incoming = texts.select("digest", _bucket(snapshot.buckets), F.pmod(F.hash("digest"), F.lit(slices)).alias("slice"))
    filters = snapshot.filters.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))

    def screen(rows: pa.Table, made: pa.Table) -> pa.Table:
        rows = rows.select(["digest"])
        if not made.num_rows or not rows.num_rows:
            return rows.slice(0, 0)
        (one,) = made.to_pylist()
        may = FuseFilter(one["seed"], one["segment"], np.frombuffer(one["cells"], np.uint8)).holds(_keys(rows["digest"]))
        return rows.filter(pa.array(may))

    passed = incoming.groupBy("bucket", "slice").cogroup(filters.groupBy("bucket", "slice")).applyInArrow(screen, "digest binary")
    exact = passed.join(snapshot.texts.select("digest"), "digest")
    return texts.join(exact, "digest", "left_semi")


def duplicate_groups(batches: Sequence[DataFrame]) -> DataFrame:
    """``digest``, ``best`` and ``copies`` of every distinct text over batches of digests.

    Each batch groups its own duplicates, is screened by the snapshots of the
    batches before it, and leaves its new texts as a snapshot of its own.
    """
    snapshots: list[Snapshot] = []
    parts = []
    for number, batch in enumerate(batches, 1):
        texts = stored(distinct_texts(batch))
        for snapshot in snapshots:
            known = stored(known_texts(texts, snapshot))
            parts.append(known)
            texts = texts.join(known, "digest", "left_anti")
        if number < len(batches):
            snapshots.append(take_snapshot(texts))
            texts = snapshots[-1].texts
        parts.append(texts)
    if len(parts) == 1:
        return parts[0]
    return functools.reduce(DataFrame.unionByName, parts).groupBy("digest").agg(
        F.max("best").alias("best"), F.sum("copies").alias("copies"))


def exact_duplicates(docs: DataFrame, batches: int = 2) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are after deleting ASCII white space.  The longest
    original stays, then the smallest ``doc_id``; of rows that are equal in both,
    one stays.  Null texts count as empty, and empty texts are equal to each
    other.  Null ids sort last.  Other columns are not read, and an empty table
    gives no rows.  ``docs`` is taken in ``batches`` parts by its ids, each
    compared with those before it; the result is the same for any number.
    """
    digests = stored(text_digests(docs))
    groups = stored(duplicate_groups([digests.where(fold("doc_id", batches) == k) for k in range(batches)]))
    # a group may hold a large share of all rows
    rows = attach_by_key(digests, groups, "digest", F.pmod(F.hash("row"), F.lit(64)))
    return rows.select(
        "doc_id", (-F.col("best.doc")).alias("keep_id"), F.col("copies").alias("group_size"),
        (F.col("row") == -F.col("best.row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among all ``documents``."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
