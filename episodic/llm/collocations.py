"""Frequent phrases whose words occur together more often than alone."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from episodic.llm.common import read_table, stored, text_pieces

_ODD = 0x9E3779B97F4A7C15  # an odd multiplier: it has an inverse modulo 2 ** 64
# Fingerprints, and phrases, that a task sums up before it sends them on; Spark adds up these sums.
GRAMS_AT_HAND = 1 << 21
PHRASES_AT_HAND = 1 << 18
# Bytes of text looked at at once; the arrays made of them take some 60 times as much.
TEXT_AT_HAND = 1 << 20
# Bits of the table that marks frequent fingerprints: 8 MB, whatever the corpus holds.
MARK_BITS = 26


def _powers(base: int, n: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]))


def _mixed(h: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        for _ in range(2):
            h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Grams:
    """Words of several texts and the fingerprints of their n-grams.

    ``raw`` holds the lower-cased bytes of all texts, each with a line feed as
    end.  Word ``i`` lies at ``starts[i]`` to ``stops[i]``; ``reach[i]`` words from
    it on stand in one piece of text; ``group[i]`` numbers its text's group.
    Prefix sums of a polynomial hash every word from the sums over its bytes, and
    every n-gram from the sums over its words.
    """

    def __init__(self, texts: pa.Array, groups: np.ndarray, longest: int):
        wide = pa.large_string()
        data = pc.binary_join_element_wise(pc.fill_null(texts, "").cast(wide), pa.scalar("", wide), pa.scalar("\n", wide))
        bounds = np.frombuffer(data.buffers()[1], np.int64)[data.offset:data.offset + len(data) + 1]
        raw = np.frombuffer(data.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
        self.raw = raw = raw + ((raw >= 65) & (raw <= 90)) * np.uint8(32)
        ends = np.isin(raw, np.frombuffer(b".,;:!?\n\x0b\f\r", np.uint8))
        word = ~(ends | (raw == 32) | (raw == 9))
        edges = np.flatnonzero(np.diff(word, prepend=False))
        self.starts, self.stops = edges[::2], edges[1::2]
        self.group = groups[np.searchsorted(bounds - bounds[0], self.starts, "right") - 1]
        piece = np.cumsum(ends)[self.starts]
        at = np.arange(len(piece))
        self.reach = np.minimum(np.searchsorted(piece, piece, "right") - at, longest)
        with np.errstate(over="ignore"):
            powers, inverse = _powers(_ODD, len(raw)), _powers(pow(_ODD, -1, 1 << 64), len(raw))
            sums = np.concatenate([[np.uint64(0)], np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * powers[:-1])])
            hashed = _mixed((sums[self.stops] - sums[self.starts]) * inverse[self.starts])
            self.inverse = inverse
            self.sums = np.concatenate([[np.uint64(0)], np.cumsum(hashed * powers[:len(hashed)])])

    def places(self, size: int) -> np.ndarray:
        """Words that start an n-gram of ``size`` words."""
        return np.flatnonzero(self.reach >= size)

    def prints(self, at: np.ndarray, size: int, seeds: np.ndarray) -> np.ndarray:
        """Fingerprints of the n-grams of ``size`` words from words ``at`` on, apart by group."""
        with np.errstate(over="ignore"):
            return _mixed((self.sums[at + size] - self.sums[at]) * self.inverse[at] + seeds[self.group[at]] + np.uint64(size))

    def phrases(self, at: np.ndarray, size: int) -> pa.Array:
        """The text from each of the words ``at`` over ``size`` words, as it stands."""
        a, b = self.starts[at], self.stops[at + size - 1]
        upto = np.concatenate([[0], np.cumsum(b - a)])
        taken = self.raw[np.arange(upto[-1]) + np.repeat(a - upto[:-1], b - a)]
        return pa.Array.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(upto.astype(np.int64)), pa.py_buffer(taken)])


def _marked(prints: np.ndarray, marks: np.ndarray) -> np.ndarray:
    bit = prints >> np.uint64(64 - MARK_BITS)
    return (marks[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _grams(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[tuple[Grams, np.ndarray, list[str]]]:
    for batch in batches:
        coded = batch.column("lang").dictionary_encode()
        groups, names = coded.indices.to_numpy(), coded.dictionary.to_pylist()
        seeds = np.array([zlib.crc32(n.encode()) * _ODD % (1 << 64) for n in names], np.uint64)
        for piece in text_pieces(batch.column("text"), size=TEXT_AT_HAND):
            yield Grams(batch.column("text")[piece], groups[piece], longest), seeds, names


def _summed(prints: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each distinct fingerprint and how often it is there; sorts ``prints`` in place."""
    prints.sort()
    bounds = np.append(np.flatnonzero(np.append(True, prints[1:] != prints[:-1])[:len(prints)]), len(prints))
    for a in range(0, len(bounds) - 1, 1 << 16):
        at = bounds[a:a + (1 << 16) + 1]
        yield pa.RecordBatch.from_arrays([pa.array(prints[at[:-1]].view(np.int64)), pa.array(np.diff(at))], ["print", "n"])


def _frequent(grams: Grams, size: int, seeds: np.ndarray, marks: Sequence[np.ndarray]) -> np.ndarray:
    """Places of n-grams whose longest counted parts are all marked as frequent."""
    at, part = grams.places(size), min(size, len(marks))
    for k in range(size - part + 1 if part else 0):
        at = at[_marked(grams.prints(at + k, part, seeds), marks[part - 1])]
    return at


def count_prints(batches: Iterator[pa.RecordBatch], sizes: Sequence[int], marks: Sequence[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Fingerprints of the n-grams of ``sizes`` words and how often they occur, in parts that have still to be added up."""
    held, n = np.empty(GRAMS_AT_HAND, np.uint64), 0
    for grams, seeds, _ in _grams(batches, max(sizes)):
        for size in sizes:
            prints = grams.prints(_frequent(grams, size, seeds, marks), size, seeds)
            while len(prints):
                taken, prints = np.split(prints, [len(held) - n])
                held[n:n + len(taken)] = taken
                n += len(taken)
                if n == len(held):
                    yield from _summed(held)
                    n = 0
    yield from _summed(held[:n])


def mark_frequent(docs: DataFrame, sizes: Sequence[int], marks: Sequence[np.ndarray], least: int) -> np.ndarray:
    """A table of fixed size that marks the fingerprints of n-grams of ``sizes`` words found ``least`` times.

    Only n-grams whose parts are marked in ``marks`` (for one word, two words and
    so on) are counted, each task's own sums first.  A wrong mark, which becomes
    likelier as the corpus grows, only has a rare phrase counted too.
    """
    known = docs.sparkSession.sparkContext.broadcast(list(marks))
    counts = docs.mapInArrow(lambda batches: count_prints(batches, sizes, known.value), "print long, n long")
    frequent = counts.groupBy("print").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    bit = F.shiftrightunsigned("print", 64 - MARK_BITS) + 1
    table = np.zeros(1 << (MARK_BITS - 3), np.uint8)
    # at most 2 ** MARK_BITS / 32768 rows of 4 KB
    for row in frequent.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).toLocalIterator():
        table[(row["part"] - 1) * 4096:row["part"] * 4096] = np.frombuffer(row["bits"], np.uint8)
    return table


def _same(a: pa.Array, b: pa.Array) -> np.ndarray:
    return pc.equal(a, b).to_numpy(zero_copy_only=False)


def read_phrases(batches: Iterator[pa.RecordBatch], longest: int, marks: Sequence[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """``lang``, ``phrase``, ``size`` and ``f`` of the phrases marked as frequent, in parts that have still to be added up."""
    schema = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("size", pa.int32()), ("f", pa.int64())])
    held, rows = [], 0

    def summed() -> Iterator[pa.RecordBatch]:
        total = pa.concat_tables(held).group_by(["lang", "phrase", "size"]).aggregate([("f", "sum")])
        yield from total.rename_columns(schema.names).to_batches(max_chunksize=1 << 16)

    for grams, seeds, names in _grams(batches, longest):
        every = np.bincount(grams.group, minlength=len(names))
        held.append(pa.table([pa.array(names, pa.string()), pa.nulls(len(names), pa.string()), np.zeros(len(names), np.int32), every], schema=schema))
        for size in range(1, longest + 1):
            at = _frequent(grams, size, seeds, marks)
            _, first, which, times = np.unique(grams.prints(at, size, seeds), return_index=True, return_inverse=True, return_counts=True)
            texts = _one_space(grams.phrases(at, size))
            other = ~_same(texts, texts.take(pa.array(first[which])))
            if other.any():
                times = times - np.bincount(which[other], minlength=len(times))
            chosen = np.concatenate([first, np.flatnonzero(other)])
            held.append(pa.table([
                pa.array(names, pa.string()).take(pa.array(grams.group[at[chosen]])), texts.take(pa.array(chosen)).cast(pa.string()),
                np.full(len(chosen), size, np.int32), np.concatenate([times, np.ones(int(other.sum()), np.int64)])], schema=schema))
            rows += len(chosen)
            if rows > PHRASES_AT_HAND:
                yield from summed()
                held, rows = [], 0
    if held:
        yield from summed()
    pa.default_memory_pool().release_unused()


def frequent_phrases(docs: DataFrame, least: int, longest: int) -> DataFrame:
    """``lang``, ``phrase``, ``size`` and ``f`` of the frequent phrases, counted by their text.

    A row of size 0 without a phrase holds the number of all words.

    A phrase is frequent only if its parts are.  So words are counted first, then
    pairs of frequent words, then longer n-grams of frequent pairs, all by
    fingerprint.  At last every task points to one occurrence of each marked
    fingerprint and compares the others with its text, which tells phrases with
    the same fingerprint apart; only these phrases are ever written out.
    """
    marks: list[np.ndarray] = []
    for sizes in ([1], [2], [*range(3, longest + 1)]):
        if sizes:
            marks += [mark_frequent(docs, sizes, marks, least)] * len(sizes)
    known = docs.sparkSession.sparkContext.broadcast(marks)
    counts = docs.mapInArrow(lambda batches: read_phrases(batches, longest, known.value), "lang string, phrase string, size int, f long")
    return counts.groupBy("lang", "phrase", "size").agg(F.sum("f").alias("f")).where((F.col("f") >= least) | (F.col("size") == 0))


def _one_space(texts: pa.Array) -> pa.Array:
    """Phrases with one space between words, as text."""
    texts = texts.cast(pa.large_string())
    odd = pc.or_(pc.match_substring(texts, "  "), pc.match_substring(texts, "\t"))
    return pc.replace_substring_regex(texts, "[ \t]+", " ") if pc.any(odd).as_py() else texts


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, within: int = 80, top: int = 2000) -> DataFrame:
    """The best phrases of 2 to ``longest`` words of every language.

    Texts are lower-cased (A to Z) and cut into pieces at marks and line ends;
    phrases do not cross pieces.  A phrase that occurs ``a`` times, at least
    ``least``, is cut in two at every place; with ``l`` and ``r`` occurrences of the
    parts, its score is the lowest of ``2000000 * a / (l + r)``, rounded down.
    Phrases that lie inside a longer frequent one for ``within`` percent of their
    occurrences or more are left out.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the
    language) and ``score`` of the first ``top`` phrases by score, ``a`` (both
    falling) and text.  Documents without a language count as ``und``; null texts
    count as empty, repeated rows each time; other columns are not read; a table
    without frequent phrases gives no rows.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counted = stored(frequent_phrases(texts, least, longest))
    phrases = counted.where("size >= 2").withColumn("words", F.split("phrase", " "))

    part = lambda name: counted.where("size >= 1").select("lang", F.col("phrase").alias(name), F.col("f").alias(name[0]))
    cuts = (phrases.select("lang", "phrase", F.col("f").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
            .selectExpr("lang", "phrase", "a", "k", "array_join(slice(words, 1, k), ' ') as left_part",
                        "array_join(slice(words, k + 1, size(words)), ' ') as right_part"))
    score = "cast(cast(a as decimal(20, 0)) * 2000000 div cast(l + r as decimal(20, 0)) as bigint)"
    scored = (cuts.join(part("left_part"), ["lang", "left_part"]).join(part("right_part"), ["lang", "right_part"])
              .groupBy("lang", "phrase", "a").agg(F.expr(f"min(struct({score} as score, k, l, r))").alias("cut")))

    inside = (phrases.where("size >= 3").select("lang", "f", "words", F.explode(F.expr("sequence(2, size - 1)")).alias("wide"))
              .select("lang", "f", "words", "wide", F.explode(F.expr("sequence(1, size(words) - wide + 1)")).alias("at"))
              .groupBy("lang", F.expr("array_join(slice(words, at, wide), ' ')").alias("phrase")).agg(F.max("f").alias("longer")))
    kept = scored.join(inside, ["lang", "phrase"], "left").where(
        f"longer is null or cast(longer as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * {int(within)}")

    # a first choice in parts, so that no task sorts all phrases of a language
    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    for keys in (["lang", F.pmod(F.hash("phrase"), F.lit(64))], ["lang"]):
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    totals = counted.where("size = 0").select("lang", F.col("f").alias("n"))
    return kept.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of every language in ``documents``."""
    return collocations(read_table(spark, data_dir, "documents"))
