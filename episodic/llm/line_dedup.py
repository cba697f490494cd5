"""Removing passages that repeat across documents, by winnowing over line hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episodic.llm.common import by_bytes, distinct, drop_stored, read_table, stored, text_pieces

# One word in so many ends a line.
WORDS_PER_END = 6
# Lines that a fingerprint takes together.
LINES_PER_PRINT = 3
# Bytes of text, and lines, that a task works on together; every byte takes about 50 bytes of memory.
AT_ONCE = 1 << 20
LINES_AT_ONCE = 1 << 17
KEY = ["doc_id", "text_hash"]
_ODD = 0x9E3779B97F4A7C15  # an odd multiplier: it has an inverse modulo 2 ** 64


class Lines:
    """The lines of several texts, with their separators, in the order of the texts.

    A line ends at a line feed, after a sentence mark and a space, and after
    words chosen by their hash.  Prose puts whole paragraphs on one physical
    line, and copied passages start and end inside long sentences; chosen words
    keep lines short there, and cut every copy of a passage alike.

    ``raw`` holds the bytes of all texts, each with a space as end mark;
    ``bounds`` their places in it, ``first`` the number of each text's first
    line, ``sizes`` the bytes, ``words`` the words and ``hashes`` the content
    hash, without outer white space, of every line.
    """

    def __init__(self, texts: pa.Array):
        wide = pa.large_string()
        data = pc.binary_join_element_wise(texts.cast(wide), pa.scalar("", wide), pa.scalar(" ", wide)).cast(pa.large_binary())
        bounds = np.frombuffer(data.buffers()[1], np.int64)[data.offset:data.offset + len(data) + 1]
        self.raw = raw = np.frombuffer(data.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
        self.bounds = bounds = bounds - bounds[0]
        space = (raw == 32) | ((raw >= 9) & (raw <= 13))
        after_space = np.concatenate([[True], space[:-1]])
        starts, stops = np.flatnonzero(~space & after_space), np.flatnonzero(space & ~after_space)
        with np.errstate(over="ignore"):
            powers = np.cumprod(np.full(len(raw), _ODD, np.uint64))
            inverse = np.cumprod(np.full(len(raw), pow(_ODD, -1, 1 << 64), np.uint64))
            sums = np.concatenate([[np.uint64(0)], np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * powers)])

            def content(a: np.ndarray, b: np.ndarray) -> np.ndarray:
                h = (sums[b] - sums[a]) * inverse[a]
                for _ in range(2):
                    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
                return h ^ (h >> np.uint64(32))

            end = raw == 10
            end[1:] |= (raw[1:] == 32) & ((raw[:-1] == 46) | (raw[:-1] == 33) | (raw[:-1] == 63))
            end[stops[content(starts, stops) % np.uint64(WORDS_PER_END) == 0]] = True
            end[bounds[1:] - 1] = True
            ends = np.flatnonzero(end) + 1
            begins = np.concatenate([[0], ends[:-1]])
            upto = np.searchsorted(starts, ends)
            self.words = np.diff(upto, prepend=0)
            some = self.words > 0
            # lines without words come last, so they never stand for a run
            self.hashes = np.full(len(ends), np.iinfo(np.int64).max)
            self.hashes[some] = content(starts[(upto - self.words)[some]], stops[upto[some] - 1]).view(np.int64)
        self.sizes = ends - begins
        self.first = np.searchsorted(begins, bounds)

    def without(self, gone: np.ndarray) -> pa.Array:
        """The texts without the lines where ``gone`` holds."""
        keep = np.repeat(~gone, self.sizes)
        keep[self.bounds[1:] - 1] = False
        bounds = np.concatenate([[0], np.cumsum(keep)])[self.bounds]
        return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [
            None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(self.raw[keep])])


class Runs:
    """Lines with words of several documents, one after another; ``docs`` numbers them in rising order."""

    def __init__(self, hashes: np.ndarray, words: np.ndarray, docs: np.ndarray):
        self.hashes, self.docs = hashes, docs
        self.upto = np.concatenate([[0], np.cumsum(words)])
        self.starts, self.ends = np.searchsorted(docs, docs), np.searchsorted(docs, docs, "right")
        with np.errstate(over="ignore"):
            powers = np.cumprod(np.full(len(hashes), _ODD, np.uint64))
            self.inverse = np.cumprod(np.full(len(hashes), pow(_ODD, -1, 1 << 64), np.uint64))
            self.sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes.astype(np.uint64) * powers, dtype=np.uint64)])

    def content(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Hash of the lines from ``a`` to ``b``, both included."""
        with np.errstate(over="ignore"):
            h = (self.sums[b + 1] - self.sums[a]) * self.inverse[a] + (b - a).astype(np.uint64)
            h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return (h ^ (h >> np.uint64(32))).view(np.int64)

    def reach(self, at: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Lines before and from ``at`` on that hold ``least`` words, as far as the document goes."""
        first = np.searchsorted(self.upto, self.upto[at] - least, "right") - 1
        last = np.searchsorted(self.upto, self.upto[at] + least)
        return np.maximum(first, self.starts[np.minimum(at, len(self.docs) - 1)]), last

    def prints(self, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First line, last line and hash of the fingerprints.

        Every shortest run of ``least`` words from a line or up to one selects its
        smallest hash of neighbouring lines.  A passage of that many words holds such
        a run over its whole lines, and the same fingerprint wherever it stands.
        """
        at = np.arange(len(self.hashes))
        last = np.searchsorted(self.upto, self.upto[:-1] + least) - 1
        first = np.searchsorted(self.upto, self.upto[1:] - least, "right") - 1
        forward, backward = last < self.ends, first >= self.starts
        a, b = np.concatenate([at[forward], first[backward]]), np.concatenate([last[forward], at[backward]])
        wide = LINES_PER_PRINT - 1
        hashes = self.content(at, np.minimum(at + wide, len(at) - 1)) if len(at) else self.hashes
        chosen, room = a.copy(), b - a - wide
        for k in range(1, int(room.max(initial=0)) + 1):
            more = np.flatnonzero(room >= k)
            more = more[hashes[a[more] + k] < hashes[chosen[more]]]
            chosen[more] = a[more] + k
        i, width = np.divmod(distinct(chosen * LINES_PER_PRINT + np.minimum(b - chosen, wide)), LINES_PER_PRINT)
        return i, i + width, self.content(i, i + width)


def _runs(batch: pa.RecordBatch) -> Runs:
    lines = batch.column("hashes")
    counts = np.diff(lines.offsets.to_numpy())
    return Runs(lines.flatten().to_numpy(), batch.column("words").flatten().to_numpy().astype(np.int64), np.repeat(np.arange(len(counts)), counts))


def _equal(mine: str, first: str) -> str:
    """How many entries two lists have in common from their start on, as SQL."""
    same = f"zip_with({mine}, {first}, (x, y) -> coalesce(x = y, false))"
    return f"coalesce(nullif(array_position({same}, false), 0) - 1, size({same}))"


def repeated_runs(lines: DataFrame, least_words: int) -> DataFrame:
    """Per document the runs of lines (``a`` to ``b``) that stand at an earlier place too.

    Fingerprints that occur once are dropped first.  Every other place of a
    fingerprint is joined to its first one, and the match is extended line by line
    to both sides, as far as the run that led to the fingerprint can go; longer
    passages hold further fingerprints.
    """
    prints = lines.select(*KEY, F.explode("prints").alias("print"))
    shared = stored(prints.groupBy("print").agg(F.count("*").alias("n")).where("n > 1").select("print"))
    wanted = stored(prints.join(shared, "print").groupBy(*KEY).agg(F.collect_set("print").alias("prints")))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "hashes", size=LINES_AT_ONCE):
            runs = _runs(batch)
            i, j, found = runs.prints(least_words)
            ok = np.isin(found, batch.column("prints").flatten().to_numpy())
            i, j, found = i[ok], j[ok], found[ok]
            rows, start = pa.array(runs.docs[i]), runs.starts[i]
            first, last = runs.reach(i, least_words)[0], np.minimum(runs.reach(j + 1, least_words)[1], runs.ends[i])

            def around(begin: np.ndarray, count: np.ndarray, step: int) -> list[pa.Array]:
                bounds = np.concatenate([[0], np.cumsum(count)])
                at = np.repeat(begin, count) + step * (np.arange(bounds[-1]) - np.repeat(bounds[:-1], count))
                offsets = pa.array(bounds, pa.int32())
                return [pa.ListArray.from_arrays(offsets, pa.array(runs.hashes[at])),
                        pa.ListArray.from_arrays(offsets, pa.array((runs.upto[at + 1] - runs.upto[at]).astype(np.int32)))]

            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(rows), batch.column("text_hash").take(rows), pa.array(found),
                pa.array((i - start).astype(np.int32)), pa.array((j - start).astype(np.int32)), pa.array((runs.upto[j + 1] - runs.upto[i]).astype(np.int32)),
                *around(i - 1, i - first, -1), *around(j + 1, last - j - 1, 1)],
                [*KEY, "print", "a", "b", "own_words", "left", "left_words", "right", "right_words"])

    found = stored(lines.drop("prints").join(wanted, KEY).mapInArrow(
        places, "doc_id long, text_hash long, print long, a int, b int, own_words int, "
        "left array<int>, left_words array<int>, right array<int>, right_words array<int>"))
    place = F.struct(*KEY, "a")
    firsts = found.groupBy("print").agg(F.min(F.struct(place.alias("place"), "left", "right")).alias("first"))
    matched = found.join(firsts, "print").where(place != F.col("first.place")).selectExpr(
        "*", f"{_equal('left', 'first.left')} as before", f"{_equal('right', 'first.right')} as after")
    total = "aggregate(slice({0}_words, 1, cast({1} as int)), 0, (s, x) -> s + x)"
    long = matched.where(f"own_words + {total.format('left', 'before')} + {total.format('right', 'after')} >= {int(least_words)}")
    cuts = stored(long.selectExpr(*KEY, "cast(a - before as int) as a", "cast(b + after as int) as b").groupBy(*KEY).agg(
        F.collect_set(F.struct("a", "b")).alias("runs")))
    drop_stored(shared, wanted, found)
    return cuts


def remove_repeats(docs: DataFrame, least_words: int = 25) -> DataFrame:
    """All columns of ``docs``, with repeated passages cut from ``text``, plus ``lines_cut``.

    Each run of lines with at least ``least_words`` words selects a fingerprint, so
    two copies of a passage share at least one.  From there matches grow line by
    line to both sides, and every occurrence but the first (by ``doc_id``, then
    position) is deleted.  Repeats within a document count as well.

    Copied passages often start and end inside a line (see :class:`Lines`).  A
    passage is therefore found from about ``least_words`` words plus a part of a
    line at either end; the words of those two parts stay.

    Null texts stay null, empty texts stay empty, and a text that repeats others
    as a whole becomes empty.  Rows equal in id and text count as one document
    and get the same result.  An existing column ``lines_cut`` is replaced.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text", size=AT_ONCE):
            found = Lines(batch.column("text"))
            some = found.words > 0
            first = np.concatenate([[0], np.cumsum(some)])[found.first]
            # half of a hash tells lines apart, as several are always compared together
            hashes, words = found.hashes[some].astype(np.int32), found.words[some]
            runs = Runs(hashes, words, np.repeat(np.arange(batch.num_rows), np.diff(first)))
            i, _, prints = runs.prints(least_words)
            lists = [(first, hashes), (first, words.astype(np.int32)), (np.searchsorted(i, first), prints)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), *[
                pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values)) for bounds, values in lists]],
                [*KEY, "hashes", "words", "prints"])

    lines = stored(
        docs.where("text is not null").select(F.coalesce("doc_id", F.lit(-1)).alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
        .mapInArrow(split, "doc_id long, text_hash long, hashes array<int>, words array<int>, prints array<long>"))
    cuts = repeated_runs(lines, least_words)
    drop_stored(lines)
    return _cut(docs, cuts)


def _cut(docs: DataFrame, cuts: DataFrame) -> DataFrame:
    """Remove the lines that any of a document's runs covers."""
    rest = docs.drop("lines_cut").columns
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in rest]).alias("doc"), F.coalesce("doc_id", F.lit(-1)).alias("doc_id"),
                       F.xxhash64("text").alias("text_hash"))

    def covered(words: np.ndarray, runs: np.ndarray) -> np.ndarray:
        """Marks the lines of the runs, which count lines with words only, and the blank ones inside."""
        steps, runs = np.zeros(len(words) + 1, np.int64), np.flatnonzero(words)[runs]
        np.add.at(steps, runs[:, 0], 1)
        np.add.at(steps, runs[:, 1] + 1, -1)
        return np.cumsum(steps[:-1]) > 0

    @F.pandas_udf("left string, lines_cut int")
    def shorter(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        plain, parts = pa.array(texts, pa.large_string()), []
        for piece in text_pieces(plain, size=AT_ONCE):
            found = Lines(plain[piece])
            gone = np.concatenate([covered(words, np.array([(r["a"], r["b"]) for r in x]))
                                   for words, x in zip(np.split(found.words, found.first[1:-1]), runs.iloc[piece])])
            parts.append(pd.DataFrame({"left": found.without(gone).to_pandas(), "lines_cut": np.add.reduceat(gone.astype(np.int32), found.first[:-1])}))
        return pd.concat(parts, ignore_index=True)

    text = F.col("doc.text")
    marked = rows.join(cuts, KEY, "left")
    same = marked.where("runs is null").select("doc", text.alias("left"), F.lit(0).alias("lines_cut"))
    less = marked.where("runs is not null").select("doc", shorter(text, "runs").alias("new")).select("doc", "new.left", "new.lines_cut")
    return same.unionByName(less).select(*[F.col("left").alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in rest], "lines_cut")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of ``documents`` with passages that an earlier one holds removed."""
    return remove_repeats(read_table(spark, data_dir, "documents"))
