"""Scoring texts by prediction by partial matching (PPM) over a byte-context trie."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from episodic.llm.common import by_bytes, drop_stored, fold, read_table, stored

# Bytes of context at most; contexts run across spaces into the words before.
ORDER = 6
# Bytes of text looked at at once, and grams and words that a task sums up before it sends them on.
TEXT_AT_HAND = 1 << 20
KEYS_AT_HAND = 1 << 22
# Frequent grams and words whose values are at hand in every task; the others are joined.
VALUES_AT_HAND = 1 << 21
# A lookup sorts so many keys at once, each with its place in the low bits.
PLACE_BITS = 21


def text_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of each text as hashes, the bounds of the texts among them, its bytes with their contexts, and their bounds.

    A to Z count as lower case and white space as one space.  Every text ends
    with one empty word, its end mark.  A gram holds ORDER bytes of context and
    the byte itself, the byte lowest; before the text stand spaces.  Hashes are
    negative and grams are not, so one column can hold both.
    """
    ended = pc.binary_join_element_wise(pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, ""))), " ", "")
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(ended, " "), "", ended))
    coded = words.flatten().dictionary_encode()
    hashes = -1 - (pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False) >> np.uint64(2)).astype(np.int64)

    spaced = pc.binary_join_element_wise(" " * ORDER, pc.binary_join(words, " "), " ", "").cast(pa.large_binary())
    offsets = np.frombuffer(spaced.buffers()[1], np.int64)[spaced.offset:spaced.offset + len(texts) + 1]
    raw = np.frombuffer(spaced.buffers()[2], np.uint8)[offsets[0]:offsets[-1]].astype(np.int64)
    grams = raw.copy()
    for k in range(1, ORDER + 1):
        grams[k:] += raw[:-k] << (8 * k)
    real = np.ones(len(raw), bool)
    real[(offsets[:-1, None] - offsets[0] + np.arange(ORDER)).ravel()] = False
    return (hashes[coded.indices.to_numpy()], words.offsets.to_numpy() - words.offsets[0].as_py(),
            grams[real], offsets - offsets[0] - ORDER * np.arange(len(offsets)))


def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and grams of all texts, and how often training texts hold them, in parts that have still to be added up."""
    held, n = np.empty(KEYS_AT_HAND, np.int64), 0

    def summed(keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        keys.sort()
        bounds = np.append(np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)]), len(keys))
        for a in range(0, len(bounds) - 1, 1 << 16):
            at = bounds[a:a + (1 << 16) + 1]
            key = keys[at[:-1]]
            yield pa.RecordBatch.from_arrays([pa.array(key >> 1), pa.array(np.diff(at) * (key & 1))], ["key", "n"])

    for batch in by_bytes(batches, "text", size=TEXT_AT_HAND):
        words, word_bounds, grams, gram_bounds = text_keys(batch.column("text"))
        training = batch.column("training").to_numpy(zero_copy_only=False)
        for keys, bounds in ((words, word_bounds), (grams, gram_bounds)):
            keys = keys * 2 + np.repeat(training, np.diff(bounds))
            while len(keys):
                taken, keys = np.split(keys, [len(held) - n])
                held[n:n + len(taken)] = taken
                n += len(taken)
                if n == len(held):
                    yield from summed(held)
                    n = 0
    yield from summed(held[:n])


def trie_costs(grams: DataFrame) -> DataFrame:
    """log10 probability of each gram's last byte after its context: ``gram``, ``n``, ``cost``.

    ``grams`` has ``gram`` and ``n``, how often training text holds it (0 for
    grams that only have to be scored).  Level k of the trie has the last k
    bytes of context.  Coding starts at the longest context; a byte not seen
    there escapes to the next shorter one, and bytes seen after the longer context
    are excluded from the counts of the shorter.  The escape estimate takes half
    a count from each distinct byte (method D).  The longest contexts count
    occurrences, shorter ones how many longer contexts hold the byte, as only
    those would escape to them.  Below level 0 all bytes left are equally likely.
    """
    low = lambda c, bits: F.col(c).bitwiseAND(F.lit((1 << bits) - 1))
    context = lambda node: F.shiftright(node, 8)
    log_share = lambda counts, left: F.log10(counts / (2 * left))
    keep = lambda cost, done: ["gram", "n", cost.alias("cost"), done.alias("done")]
    # one context has at most 256 rows
    here = Window.partitionBy(context("gram"))
    total, kinds = F.sum("n").over(here), F.sum((F.col("n") > 0).cast("long")).over(here)
    rows = stored(grams.select("gram", "n", total.alias("total"), kinds.alias("kinds")).select(*keep(
        F.when(F.col("total") == 0, 0.0).otherwise(log_share(F.when(F.col("n") > 0, 2 * F.col("n") - 1).otherwise(F.col("kinds")), F.col("total"))),
        F.col("n") > 0)))
    found, deeper = [rows.where("done")], rows.where("done").select(F.col("gram").alias("node"))
    for k in range(ORDER - 1, -1, -1):
        nodes = stored(deeper.groupBy(low("node", 8 * k + 8).alias("node")).agg(F.count("*").alias("c")))
        sums = nodes.groupBy(context("node").alias("context")).agg(F.sum("c").alias("total"), F.count("*").alias("kinds"))
        out = (deeper.select(context("node").alias("longer"), low("node", 8 * k + 8).alias("node"))  # what the longer context excludes here
               .join(nodes, "node").groupBy("longer").agg(F.sum("c").alias("out_n"), F.count("*").alias("out")))
        left = F.col("total") - F.col("out_n")
        step = F.when(F.col("kinds").isNull() | (left <= 0), 0.0).otherwise(
            log_share(F.coalesce(2 * F.col("c") - 1, F.col("kinds") - F.col("out")), left))
        rows = stored(rows.where("not done").withColumn("node", low("gram", 8 * k + 8)).withColumn("context", context("node"))
                      .withColumn("longer", context(low("gram", 8 * k + 16)))
                      .join(nodes, "node", "left").join(sums, "context", "left").join(out, "longer", "left").fillna(0, ["out", "out_n"])
                      .select(*keep(F.col("cost") + step, F.col("c").isNotNull())))
        found.append(rows.where("done"))
        deeper = nodes
    bytes_seen = deeper.count()  # at most 256
    costs = rows.where("not done").withColumn("cost", F.col("cost") - F.log10(F.lit(float(max(1, 256 - bytes_seen)))))
    for part in found:
        costs = costs.unionByName(part)
    return costs.drop("done")


def spread(keys: np.ndarray) -> np.ndarray:
    """Another number for each key, one to one, that differs in the high bits."""
    x = keys.view(np.uint64)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)


def look_up(keys: np.ndarray, known: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key is at hand, and its value or 0; ``known`` holds the sorted :func:`spread` of the keys of ``values``.

    Keys are sorted by their high bits, so that the search goes through
    ``known`` once.  Of keys at hand that share these bits only the first is found.
    """
    found, value = np.zeros(len(keys), bool), np.zeros(len(keys))
    places = np.uint64((1 << PLACE_BITS) - 1)
    for a in range(0, len(keys) if len(known) else 0, 1 << PLACE_BITS):
        whole = spread(keys[a:a + (1 << PLACE_BITS)])
        high = whole & ~places | np.arange(len(whole), dtype=np.uint64)
        high.sort()
        at = (high & places).astype(np.int64)
        high &= ~places
        first = np.append(True, high[1:] != high[:-1])
        place = np.minimum(np.searchsorted(known, high[first]), len(known) - 1)[np.cumsum(first) - 1]
        same = known[place] == whole[at]
        found[a + at], value[a + at] = same, np.where(same, values[place], 0.0)
    return found, value


def frequent_values(values: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent keys of ``values``, at most VALUES_AT_HAND, for :func:`look_up`."""
    least, n = 64, 0
    for size, rows in sorted(values.where("n > 0").groupBy(F.floor(F.log2("n")).alias("size")).count().collect(), reverse=True):
        n += rows
        if n > VALUES_AT_HAND:
            break
        least = size
    chosen = values.where(F.col("n") >= 2.0 ** least).select("key", "value").toArrow()
    known = spread(chosen.column("key").to_numpy())
    order = np.argsort(known)
    return known[order], chosen.column("value").to_numpy()[order]


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Score every text by a word count and a PPM model learned from the rows where ``training`` holds.

    Returns ``doc_id``, ``training``, ``n_tokens`` (words and one end), ``n_known``,
    ``train_tokens``, ``base_score`` (log10 probability by add-one word counts)
    and ``score`` (log10 probability by the trie, byte by byte, ends of words
    and text included).  Contexts run across words, so the order of words counts.

    Each distinct word and each distinct byte with its context is valued once.
    The values of the most frequent ones go to every task, a set of fixed size;
    those of the others are joined.

    Null texts count as empty and have an end only; repeated rows are scored,
    and learned from, one by one; an empty table gives no rows.
    """
    texts = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    counts = stored(texts.select("text", "training").mapInArrow(count_keys, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")))
    words, grams = counts.where("key < 0"), counts.where("key >= 0")
    total = words.agg(F.sum("n").alias("tokens"), F.sum((F.col("n") > 0).cast("long")).alias("kinds")).first()
    tokens, kinds = total["tokens"] or 0, total["kinds"] or 0
    costs = trie_costs(grams.withColumnRenamed("key", "gram"))
    values = stored(words.withColumn("value", F.log10((F.col("n") + 1) / F.lit(float(tokens + kinds + 1)))).unionByName(
        costs.select(F.col("gram").alias("key"), "n", F.col("cost").alias("value"))))
    drop_stored(counts, costs)
    at_hand = docs.sparkSession.sparkContext.broadcast(frequent_values(values))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text", size=TEXT_AT_HAND):
            columns = [batch.column("doc_id"), batch.column("training")]
            keys = text_keys(batch.column("text"))
            columns.append(pa.array(np.diff(keys[1]).astype(np.int64)))
            for key, bounds in (keys[:2], keys[2:]):
                found, value = look_up(key, *at_hand.value)
                ends = np.concatenate([[0], np.cumsum(~found)])[bounds]
                columns += [pa.array(np.diff(bounds) - np.diff(ends)), pa.array(np.add.reduceat(value, bounds[:-1])),
                            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(key[~found]))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "training", "n_tokens", "known", "base", "words", "common", "cost", "grams"])

    rows = stored(texts.mapInArrow(score, "doc_id long, training boolean, n_tokens long, known long, base double, words array<long>, "
                                          "common long, cost double, grams array<long>")
                  .withColumn("row", F.monotonically_increasing_id()))
    word = F.col("key") < 0
    rest = rows.select("row", F.explode(F.concat("words", "grams")).alias("key")).join(values, "key").groupBy("row").agg(
        F.sum((word & (F.col("n") > 0)).cast("long")).alias("more_known"),
        F.sum(F.when(word, F.col("value"))).alias("more_base"), F.sum(F.when(~word, F.col("value"))).alias("more_cost"))
    plus = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    return rows.drop("words", "common", "grams").join(rest, "row", "left").select(
        "doc_id", "training", "n_tokens", plus("known", "more_known").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        plus("base", "more_base").alias("base_score"), plus("cost", "more_cost").alias("score"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of every text of ``documents``; a seventh of the ids is held out from training."""
    scored = score_texts(read_table(spark, data_dir, "documents"), fold("doc_id", 7) != 2)
    return scored.withColumn("training", ~F.col("training")).withColumnRenamed("training", "held_out")
