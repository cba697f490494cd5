"""Packing tokenized documents into training sequences of one length."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from episodic.llm.common import by_bytes, read_table, stored

TOKENIZER = "word_bpe_49k.json"
# Distinct parts of words whose ids a task keeps at hand; the table starts anew when it is full.
KNOWN_PARTS = 500_000
# Parts that the tokenizer gets in one call, with a control character between them.
PARTS_PER_CALL = 1000
BREAK = "\x1f"
# Marks that may follow a word; none starts a contraction.
MARKS = ".,;:!?#$%&*|"


def runs_of(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...`` for ``lengths[i]`` steps, for every i in turn."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class WordEncoder:
    """Token ids of texts, word by word.

    The tokenizer never joins what white space parts, ignores case and splits
    marks from plain letters and digits.  So a text's ids are those of its words in
    turn, and a word's those of its body and of the marks after it; each distinct
    part is encoded once.  The parts stay in Arrow and numpy, as a task meets
    hundreds of thousands of them.
    """

    def __init__(self, file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks in parallel
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(file)
        (self.end,) = self._encode([BREAK])
        self._forget()

    def _forget(self) -> None:
        self.parts = pa.array([], pa.string())
        self.ids, self.bounds = np.empty(0, np.int32), np.zeros(1, np.int64)

    def _encode(self, texts: list[str]) -> np.ndarray:
        return np.concatenate([np.array(x.ids, np.int32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])

    def _learn(self, parts: pa.Array) -> None:
        odd = pc.match_substring(parts, BREAK)
        if pc.any(odd).as_py():
            for part in parts.filter(odd):
                ids = self._encode([part.as_py()])
                self._add(pa.array([part.as_py()]), ids, np.array([len(ids)]))
            parts = parts.filter(pc.invert(odd))
        if len(parts):
            groups = pa.ListArray.from_arrays(pa.array([*range(0, len(parts), PARTS_PER_CALL), len(parts)], pa.int32()), parts)
            ids = self._encode([f"{x} {BREAK}" for x in pc.binary_join(groups, f" {BREAK} ").to_pylist()])
            ends = np.flatnonzero(ids == self.end)
            self._add(parts, np.delete(ids, ends), np.diff(ends, prepend=-1) - 1)

    def _add(self, parts: pa.Array, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.parts = pa.concat_arrays([self.parts, parts])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, ids])

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and the number of ids of each text; null counts as empty."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = words.flatten().dictionary_encode()
        whole = coded.dictionary
        body = pc.ascii_lower(pc.ascii_rtrim(whole, MARKS))
        plain = pc.and_(pc.match_substring_regex(body, "[a-z0-9]$"), pc.invert(pc.match_substring(body, "<")))
        tail = pc.replace_substring_regex(whole, f"(?s)^.*[^{MARKS}]", "")
        both = pa.concat_arrays([pc.if_else(plain, body, whole), pc.if_else(plain, tail, "")])
        new = both.filter(pc.is_null(pc.index_in(both, value_set=self.parts))).unique()
        if len(self.parts) + len(new) > KNOWN_PARTS and len(self.parts):
            self._forget()
            new = both.unique()
        self._learn(new)
        part = pc.index_in(both, value_set=self.parts).to_numpy().reshape(2, -1)[:, coded.indices.to_numpy()].T.ravel()
        lengths = np.diff(self.bounds)[part]
        upto = np.concatenate([[0], np.cumsum(lengths)])
        return self.ids[runs_of(self.bounds[part], lengths)], np.diff(upto[2 * words.offsets.to_numpy()])


def pack_histogram(histogram: dict[int, int], room: int) -> list[tuple[int, tuple[int, ...]]]:
    """Packing patterns (how often, lengths) that place every length of the histogram.

    Lengths are placed longest first, each into the patterns with most space
    left (the shortest packs); a new pack opens only when none has space.  A
    pattern stands for all packs with the same lengths, so there are at most
    about two patterns per distinct length, however many documents there are.
    """
    open_packs: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)
    for length in sorted(histogram, reverse=True):
        n, placed = histogram[length], []
        while n:
            space = max((s for s, packs in open_packs.items() if packs), default=-1)
            if space < length:
                placed.append((room - length, n, (length,)))
                break
            count, pattern = open_packs[space].pop()
            if count > n:
                open_packs[space].append((count - n, pattern))
            placed.append((space - length, min(n, count), (*pattern, length)))
            n -= min(n, count)
        for space, count, pattern in placed:
            open_packs[space].append((count, pattern))
    return [pack for packs in open_packs.values() for pack in packs]


def pack_documents(docs: DataFrame, tokenizer_file: str, sequence_tokens: int = 4096, end_id: int = 2) -> DataFrame:
    """Pieces of tokenized documents with their place in packed sequences.

    One row per piece: ``doc_id``, ``start`` (ids of the document before it),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit numbers),
    ``doc_tokens``, ``ids``, ``sequence_id`` and ``offset``.  A document is its
    ids plus ``end_id``; one longer than a sequence is cut into whole sequences
    and a rest.  Rests are packed over the histogram of their lengths (see
    :func:`pack_histogram`), and each takes the slot of its rank among the
    pieces of its length.  Ranks come from the number of such pieces in each
    task of the tokenization plus the order inside the task, so a length that
    many pieces share needs no common task.

    A null text counts as empty and gives one piece with ``end_id`` only;
    repeated rows are packed one by one; other columns are not read; an empty
    table gives no rows.
    """
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, seen = WordEncoder(tokenizer_file), TaskContext.get().partitionId(), np.zeros(sequence_tokens + 1, np.int64)
        for batch in by_bytes(batches, "text"):
            ids, sizes = encode(batch.column("text"))
            ends = np.cumsum(sizes)
            ids, totals = np.insert(ids, ends, end_id).astype(np.int32), sizes + 1
            n = -(-totals // sequence_tokens)
            doc = np.repeat(np.arange(len(n)), n)
            start = runs_of(np.zeros(len(n), np.int64), n) * sequence_tokens
            length = np.minimum(totals[doc] - start, sequence_tokens)
            bounds = np.concatenate([[0], np.cumsum(length)])
            order = np.argsort(length, kind="stable")
            ranked = length[order]
            nth = np.empty(len(length), np.int64)
            nth[order] = np.arange(len(length)) - np.searchsorted(ranked, ranked) + seen[ranked]
            seen += np.bincount(length, minlength=sequence_tokens + 1)
            raw = memoryview(ids.astype("<u4")).cast("B")
            crc = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(doc)), pa.array(start), pa.array(length), pa.array(crc, pa.int64()),
                pa.array(totals[doc]), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)),
                pa.array(np.full(len(doc), task)), pa.array(nth),
            ], ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids", "task", "nth"])

    pieces = stored(docs.select("doc_id", "text").mapInArrow(
        tokenize, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids array<int>, task long, nth long"))
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    # at most one row per length up to sequence_tokens
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots, sequence, used = [], 0, defaultdict(int)
    for count, pattern in pack_histogram(histogram, sequence_tokens):
        offset = 0
        for length in pattern:
            slots.append((length, used[length], sequence, offset))
            used[length] += count
            offset += length
        sequence += count
    table = np.array(sorted(slots), np.int64).reshape(-1, 4)

    @F.pandas_udf("sequence_id long, offset long")
    def slot(length, rank):
        import pandas as pd

        at = np.empty(len(length), np.int64)
        for x in np.unique(length):
            own, (a, b) = (length == x).to_numpy(), np.searchsorted(table[:, 0], [x, x + 1])
            at[own] = a + np.searchsorted(table[a:b, 1], rank[own], "right") - 1
        return pd.DataFrame({"sequence_id": table[at, 2] + rank.to_numpy() - table[at, 1], "offset": table[at, 3]})

    return (
        pieces.join(starts, ["length", "task"]).withColumn("slot", slot("length", F.col("before") + F.col("nth")))
        .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids", "slot.sequence_id", "slot.offset"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of ``documents`` stands in sequences of 4096 tokens.

    The tokenizer file lies in the folder named by ``TOKENIZER_DIR``.
    """
    return pack_documents(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)).drop("ids")
