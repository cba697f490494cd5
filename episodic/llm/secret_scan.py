"""Finding secrets in texts: fixed patterns plus character Markov models."""

from __future__ import annotations

import functools
import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from episodic.llm.common import let, read_table

# kind, pattern, group whose length counts, least length; matches that are too short are dropped.
PATTERNS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
# What a random key may consist of; longer runs of it are scored by the models.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
# Characters of the kinds of random keys that the models look for; the fixed patterns find lower-case hex.
KEY_LETTERS = [ALPHABET, "0123456789ABCDEF"]
KINDS = [p[0] for p in PATTERNS] + ["random"]
# Stands for each character that a fixed pattern has found.
FOUND = "\x01"
# Matches are placed in blocks of so many, since a list is copied whenever it grows.
BLOCK = 256


def _parts(text: Column, pattern: str, group: int) -> Column:
    """The text as structs of a ``gap`` without matches, the ``hit`` after it and the ``value`` of its group."""
    p = F.lit(pattern)
    return F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, p, F.lit(0)).alias("hit"),
                        F.regexp_extract_all(text, p, F.lit(group)).alias("value"))


def _matches(text: Column, kind: int, pattern: str, group: int, least: int) -> Column:
    """All leftmost matches as structs of start, kind number, end and the matched value.

    Offsets are code points: a match starts after the pieces between matches
    and the matches before it.
    """
    empty = lambda of: F.expr(f"cast(array() as array<{of}>)")
    span_type = "struct<start:int,kind:int,end:int,value:string>"

    def add(acc: Column, x: Column) -> Column:
        start = acc["at"] + F.length(x["gap"])
        end = start + F.coalesce(F.length(x["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(x["value"]) >= least, F.concat(acc["spans"], F.array(span)))
                        .otherwise(acc["spans"]).alias("spans"))

    def add_block(acc: Column, block: Column) -> Column:
        placed = F.aggregate(block, F.struct(acc["at"].alias("at"), empty(span_type).alias("spans")), add)
        return let(placed, lambda p: F.struct(p["at"].alias("at"), F.concat(acc["blocks"], F.array(p["spans"])).alias("blocks")))

    def place(parts: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(1), F.size(parts), F.lit(BLOCK)), lambda i: F.slice(parts, i, BLOCK))
        return F.aggregate(blocks, F.struct(F.lit(0).alias("at"), empty(f"array<{span_type}>").alias("blocks")), add_block,
                           lambda acc: F.flatten(acc["blocks"]))

    return F.when(F.regexp_like(text, F.lit(pattern)), let(_parts(text, pattern, group), place)).otherwise(empty(span_type))


def pattern_spans(text: Column) -> Column:
    """Spans of the fixed patterns, by start and then kind."""
    return F.array_sort(F.concat(*[_matches(text, k, p, g, n) for k, (_, p, g, n) in enumerate(PATTERNS)]))


def _blanked(text: Column, pattern: str, group: int, least: int) -> Column:
    """The text with ``FOUND`` for each character of the pattern's matches that are long enough."""
    def blank(x: Column) -> Column:
        long_enough = F.length(x["value"]) >= least
        return F.concat(x["gap"], F.when(long_enough, F.repeat(F.lit(FOUND), F.length(x["hit"]))).otherwise(F.coalesce(x["hit"], F.lit(""))))

    return let(text, lambda t: F.when(F.regexp_like(t, F.lit(pattern)), F.array_join(F.transform(_parts(t, pattern, group), blank), "")).otherwise(t))


def _rest(text: Column) -> Column:
    """The text, of the same length, with ``FOUND`` for each character in a span of the fixed patterns."""
    return functools.reduce(lambda left, p: _blanked(left, *p[1:]), PATTERNS, F.translate(text, FOUND, " "))


def random_keys(spark: SparkSession, sample: int = 400, seed: int = 1) -> DataFrame:
    """Labelled samples of random strings: ``word``, 40 characters each, and ``n``.

    Every kind in ``KEY_LETTERS`` has ``sample`` keys per character, so that a
    character is as frequent in one kind as in another.
    """
    draw = lambda letters: F.array_join(F.transform(F.sequence(F.lit(1), F.lit(40)), lambda i: F.substring(
        F.lit(letters), (F.pmod(F.xxhash64("id", i, F.lit(letters), F.lit(seed)), F.lit(len(letters))) + 1).cast("int"), F.lit(1))), "")
    return functools.reduce(DataFrame.unionByName, [
        spark.range(sample * len(letters)).select(draw(letters).alias("word"), F.lit(1).cast("long").alias("n")) for letters in KEY_LETTERS])


def ordinary_words(docs: DataFrame) -> DataFrame:
    """Runs of key characters outside the fixed patterns: ``word``, and ``n``, how often it occurs."""
    words = F.explode(F.split(_rest(F.coalesce("text", F.lit(""))), r"[^A-Za-z0-9+/_=-]+"))
    return docs.select(words.alias("word")).where(F.length("word") > 1).groupBy("word").agg(F.count("*").alias("n"))


def _followers(words: DataFrame) -> list[list[float]]:
    """How likely each character of ``ALPHABET`` follows each other one in ``words``, by counts plus one half."""
    pairs = words.select("n", F.explode(let(F.split("word", ""), lambda c: F.transform(
        F.slice(c, 1, F.size(c) - 1), lambda x, i: F.concat(x, F.get(c, i + 1))))).alias("pair"))
    counts = {r["pair"]: r["n"] for r in pairs.groupBy("pair").agg(F.sum("n").alias("n")).collect()}  # at most one per pair of ALPHABET
    rows = [[counts.get(a + b, 0) + 0.5 for b in ALPHABET] for a in ALPHABET]
    return [[x / sum(row) for x in row] for row in rows]


def train_models(docs: DataFrame, keys: DataFrame | None = None) -> list[float]:
    """Log-likelihood ratio, random string against ordinary text, of each character pair.

    Both models are first-order and come from labelled samples: ``keys`` holds
    random strings (``word`` of ``ALPHABET`` characters, and ``n``; by default
    :func:`random_keys`), and every word of ``docs`` outside the fixed patterns
    counts as ordinary.  Secrets found in a corpus would be a poor sample, as they may
    all be of one kind, such as lower-case hex.  The list holds
    ``len(ALPHABET) ** 2`` numbers whatever the corpus size.
    """
    random, ordinary = _followers(random_keys(docs.sparkSession) if keys is None else keys), _followers(ordinary_words(docs))
    return [math.log(x / y) for row in zip(random, ordinary) for x, y in zip(*row)]


def find_secrets(docs: DataFrame, ratios: list[float], least_ratio: float = 10.0, least_length: int = 20) -> DataFrame:
    """All columns of ``docs`` plus ``secrets``: spans by start, then kind.

    A span is a struct of ``kind`` (``assign``, ``access``, ``hex`` or
    ``random``), ``start`` and ``end`` in code points, end exclusive.  Fixed
    patterns come first; a run of at least ``least_length`` key characters that
    touches none of their spans is added as ``random`` if the summed
    log-likelihood ratio of its character pairs (see :func:`train_models`)
    reaches ``least_ratio``.  The work grows in step with the text, however many
    matches it holds.

    Null and empty texts have no spans; repeated rows get the same spans; an
    existing column ``secrets`` is replaced.
    """
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    pair = lambda before, c: F.coalesce(F.get(table, (before - 1) * len(ALPHABET) + c - 1), F.lit(0.0))  # none before the first
    ratio = lambda value: F.aggregate(
        F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c)), F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("sum")),
        lambda acc, c: F.struct(c.alias("last"), (acc["sum"] + pair(acc["last"], c)).alias("sum")), lambda acc: acc["sum"])
    text, kinds = F.coalesce("text", F.lit("")), F.array(*map(F.lit, KINDS))
    runs = _matches(_rest(text), len(PATTERNS), rf"[A-Za-z0-9+/_=\-{FOUND}]{{{least_length},}}", 0, 1)
    added = F.filter(runs, lambda c: ~F.contains(c["value"], F.lit(FOUND)) & (ratio(c["value"]) >= least_ratio))
    spans = F.array_sort(F.concat(pattern_spans(text), added))
    return docs.withColumn("secrets", F.transform(spans, lambda s: F.struct(
        F.get(kinds, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every text of ``documents``, counted by kind and written as kind:start:end."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, train_models(docs)).select("doc_id", "secrets")
    written = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = F.filter("secrets", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in KINDS[:3]], F.sha2(written(base), 256).alias("base_sha256"),
                        written(F.col("secrets")).alias("spans"))
