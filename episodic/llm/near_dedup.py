"""Near-duplicate documents by SuperMinHash signatures."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from episodic.llm.common import GAP, SPACES, by_bytes, connected_components, distinct, read_table, stored
from episodic.operators.joins import materialize

SHINGLE = 5
# Bands of 5 slots out of 250: two texts at the threshold of 0.75 share no band once in a million.
SLOTS = 250
BAND = 5
# So many elements stay in the cache while they are signed.
AT_ONCE = 30_000
KEY = ["doc_id", "text_hash"]
_MIX = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; a bijection, so distinct numbers stay distinct."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * _MIX[1]
        x = (x ^ (x >> np.uint64(27))) * _MIX[2]
        return x ^ (x >> np.uint64(31))


def super_minhash(elements: np.ndarray, sets: np.ndarray, n_sets: int, slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash signatures of several sets of hashed elements.

    Each element visits the slots in a random order of its own; at its j-th
    step it offers ``j + u`` with a fresh uniform ``u``, and a slot keeps the
    smallest offer.  All elements take step j together, which gives the same
    minima as one element after another.  Once every slot of a set holds less
    than j + 1, later steps can't change it and its elements stop: large sets
    end after a few steps, small ones after at most ``slots``.
    """
    best = np.full((n_sets, slots), np.inf, np.float64)
    state, owner = elements, sets
    order = np.tile(np.arange(slots, dtype=np.uint8 if slots <= 256 else np.int32), (len(elements), 1))
    for j in range(slots):
        with np.errstate(over="ignore"):
            state = mixed(state + _MIX[0])
        rows = np.arange(len(state))
        k = j + ((state >> np.uint64(32)) * np.uint64(slots - j) >> np.uint64(32)).astype(np.int64)
        slot = order[rows, k]
        order[rows, k] = order[:, j]
        np.minimum.at(best.reshape(-1), owner * slots + slot, j + (state & np.uint64(0xFFFFFFFF)).astype(np.float64) / 2.0 ** 32)
        open_sets = best.max(axis=1) >= j + 1
        go = open_sets[owner]
        if not go.all():
            state, owner, order = state[go], owner[go], order[go]
            if not len(state):
                break
    return best


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's five-word shingles, A-Z in lower case.

    A text with fewer words has its whole word sequence as one shingle; one
    without words, or null, has none.
    """
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, ""))))
    coded = words.flatten().dictionary_encode()
    hashes = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)[coded.indices.to_numpy()]
    bounds, empty = words.offsets.to_numpy(), pc.equal(pc.binary_length(pc.ascii_trim_whitespace(pc.fill_null(texts, ""))), 0)
    with np.errstate(over="ignore"):
        full = np.zeros(max(len(hashes) - SHINGLE + 1, 0), np.uint64)
        for k, m in enumerate(_MIX):
            full += hashes[k:k + len(full)] * m
        sets = []
        for a, b, none in zip(bounds[:-1].tolist(), bounds[1:].tolist(), empty.to_pylist()):
            short = (hashes[a:min(b, a + SHINGLE)] * _MIX[:b - a]).sum(keepdims=True) + np.uint64(b - a)
            sets.append(hashes[:0] if none else mixed(short) if b - a < SHINGLE else distinct(mixed(full[a:b - SHINGLE + 1])))
    return sets


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One hash per band of each set's signature, the band's number included."""
    best = np.empty((len(sets), SLOTS))
    sizes = np.cumsum([len(s) for s in sets])
    start = 0
    while start < len(sets):
        end = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + AT_ONCE, "right")))
        part = sets[start:end]
        elements, owner = np.concatenate(part), np.repeat(np.arange(len(part)), [len(s) for s in part])
        # a set's signature holds the minima of the signatures of its parts
        best[start:end] = functools.reduce(np.minimum, (
            super_minhash(elements[k:k + AT_ONCE], owner[k:k + AT_ONCE], len(part)) for k in range(0, max(len(elements), 1), AT_ONCE)))
        start = end
    keys = np.tile(np.arange(SLOTS // BAND, dtype=np.uint64), (len(sets), 1))
    slots = best.view(np.uint64).reshape(len(sets), SLOTS // BAND, BAND)
    with np.errstate(over="ignore"):
        for k in range(BAND):
            keys = mixed(keys * _MIX[0] + slots[:, :, k])
    return keys.view(np.int64)


def _verified(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets reach ``similarity``."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text_a", "text_b"):
            sets = [shingle_sets(batch.column(c)) for c in ("text_a", "text_b")]
            both = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(*sets)])
            union = np.array([len(x) + len(y) for x, y in zip(*sets)]) - both
            yield batch.select(["a", "b"]).filter(pa.array(both >= similarity * union))

    side = lambda c: texts.select(F.col("node").alias(c), F.col("text").alias(f"text_{c}"))
    return materialize(pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
                       .mapInArrow(confirm, "a long, b long"))


def _across(nodes: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs (``a``, ``b``) of ``nodes`` with different roots that share one of their rarest shingles.

    Sets that reach ``similarity`` have a least overlap, so their shingles can't
    all differ among the rarest ones of each, as many as that overlap leaves
    over, plus one.  Texts around one common passage are thus not paired by it.
    """
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            sets = shingle_sets(batch.column("text"))
            rows = pa.array(np.repeat(np.arange(len(sets)), [len(s) for s in sets]))
            yield pa.RecordBatch.from_arrays([
                batch.column("node").take(rows), pa.array(np.concatenate(sets).view(np.int64))], ["node", "shingle"])

    rows = materialize(texts.join(nodes.select("node"), "node", "left_semi").select("node", "text").mapInArrow(
        shingles, "node long, shingle long"))
    common = rows.groupBy("shingle").agg(F.count("*").alias("k")).where("k > 1")
    # shingles of one text only come first in the order and match nothing
    by_node = Window.partitionBy("node")
    rare = materialize(
        rows.join(common, "shingle").join(nodes, "node")
        .withColumn("place", F.row_number().over(by_node.orderBy("k", "shingle")) + F.col("n") - F.count("*").over(by_node))
        .where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * similarity - 1e-6) + 1)
        .select("shingle", "node", "n", "root", "place"))
    other = rare.select("shingle", F.col("node").alias("b"), F.col("n").alias("m"), F.col("root").alias("root_b"), F.col("place").alias("place_b"))
    overlap = F.ceil((F.col("n") + F.col("m")) * (similarity / (1 + similarity)) - 1e-6)
    return rare.withColumnRenamed("node", "a").join(other, "shingle").where(
        (F.col("a") < F.col("b")) & (F.col("root") != F.col("root_b"))
        & (F.col("place") <= F.col("n") - overlap + 1) & (F.col("place_b") <= F.col("m") - overlap + 1)).select("a", "b").distinct()


def group_near_duplicates(docs: DataFrame, similarity: float = 0.75) -> DataFrame:
    """Near-duplicate group of each document: ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id``, ``kept``.

    Documents are linked if their sets of five-word shingles have a Jaccard
    similarity of at least ``similarity`` (0.75 or more); ``component_id`` is the
    smallest id reachable over links.  Texts equal but for white space and the
    case of A-Z form one node.  Nodes that share a band of their SuperMinHash
    signatures are candidates:

    1. every node of a band is compared with the band's first node on the full
       sets, which joins a group of copies in as many comparisons as it has members;
    2. bands that then still hold several components are searched for links
       between them: their nodes are compared across components if they share a
       band and one of their rarest shingles, which no link can lack.

    Texts without words, and nulls, are linked with nothing.  Rows equal in id
    and text get equal results.  Other columns are not read; an empty table
    gives no rows.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            sets = shingle_sets(batch.column("text"))
            keys = band_keys(sets)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("text_hash"), batch.column("node"), pa.array([len(s) for s in sets], pa.int64()),
                pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, keys.shape[1]), pa.int32()), pa.array(keys.reshape(-1))),
            ], [*KEY, "node", "n_shingles", "bands"])

    plain = F.btrim(F.regexp_replace(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), GAP, " "), F.lit(SPACES))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.xxhash64(plain).alias("node"), "text")
    signed = materialize(rows.mapInArrow(sign, "doc_id long, text_hash long, node long, n_shingles long, bands array<long>"))
    nodes = signed.where("n_shingles > 0").groupBy("node").agg(F.first("n_shingles").alias("n"), F.first("bands").alias("bands"))
    banded = materialize(nodes.select("node", "n", F.explode("bands").alias("band")))
    shared = materialize(banded.groupBy("band").agg(F.min("node").alias("first"), F.count("*").alias("size")).where("size > 1"))
    members = materialize(banded.join(shared.select("band", "first"), "band"))

    near = F.least("n", "m") >= F.lit(similarity) * F.greatest("n", "m")
    sizes = members.select(F.col("node").alias("a"), F.col("n").alias("m")).distinct()
    stars = materialize(members.where("node <> first").select(F.col("node").alias("b"), F.col("first").alias("a"), "n").distinct()
                        .join(sizes, "a").where(near).select("a", "b"))
    texts = stored(rows.join(members.select("node").distinct(), "node", "left_semi").groupBy("node").agg(F.first("text").alias("text")))
    links = _verified(stars, texts, similarity)

    roots = materialize(connected_components(links))
    placed = materialize(members.join(roots, "node", "left").select("band", "node", "n", F.coalesce("root", "node").alias("root")))
    mixed_bands = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select("band")
    pairs = materialize(_across(materialize(placed.join(mixed_bands, "band").select("node", "n", "root").distinct()), texts, similarity))
    bands = lambda c: nodes.select(F.col("node").alias(c), F.col("bands").alias(f"bands_{c}"))
    pairs = pairs.join(stars, ["a", "b"], "left_anti").join(bands("a"), "a").join(bands("b"), "b").where(F.arrays_overlap("bands_a", "bands_b"))
    late = _verified(materialize(pairs.select("a", "b")), texts, similarity)

    roots = materialize(connected_components(links.unionByName(late)))
    grouped = signed.join(roots, "node", "left").withColumn("root", F.when(F.col("n_shingles") > 0, F.coalesce("root", "node")))
    smallest = materialize(grouped.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id")))
    return grouped.join(smallest, "root", "left").select(
        *KEY, "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def without_near_duplicates(docs: DataFrame, similarity: float = 0.75) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id, with all its columns."""
    chosen = group_near_duplicates(docs, similarity).where("kept").select(*KEY).distinct()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "doc_id", F.xxhash64("text").alias("text_hash"))
    kept = rows.join(chosen, (rows.doc_id.eqNullSafe(chosen.doc_id)) & (rows.text_hash == chosen.text_hash), "left_semi")
    return kept.dropDuplicates(KEY).select("doc.*")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over the whole ``documents`` table."""
    return group_near_duplicates(read_table(spark, data_dir, "documents")).drop("text_hash")
