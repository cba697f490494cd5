"""Document quality from a conditional random field over lines."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episodic.llm.common import by_bytes, fold, read_table

# Byte classes; the root of each one's share in a line is a feature.
CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>", b"!?;:=_~^\"'()[]{}/\\@+", b".,-"]
# shares of CLASSES, share of words equal to the one before, log of words
LINE_FEATURES = 2 + len(CLASSES)
FEATURES = 3 * LINE_FEATURES + 1


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines, their length in bytes (one at least), and each text's number of lines.

    A line sees its own statistics and those of the lines before and after it.
    An empty or null text has one empty line.
    """
    lists = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    lines, bounds = lists.flatten(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
    n = len(lines)
    size = np.maximum(pc.binary_length(lines).to_numpy(), 1).astype(np.float64)
    offsets = np.frombuffer(lines.buffers()[1], np.int32)[lines.offset:lines.offset + n + 1]
    raw = np.frombuffer(lines.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    own = np.zeros((n, LINE_FEATURES))
    for k, chars in enumerate(CLASSES):
        flag = np.zeros(256, bool)
        flag[list(chars)] = True
        hits = np.flatnonzero(flag[raw])
        own[:, k] = np.sqrt(np.diff(np.searchsorted(hits, offsets)) / size)
    words = pc.ascii_split_whitespace(lines)
    codes, at = words.flatten().dictionary_encode().indices.to_numpy(), words.offsets.to_numpy() - words.offsets[0].as_py()
    again = np.flatnonzero(np.concatenate([[False], codes[1:] == codes[:-1]]))
    count = np.diff(at)
    own[:, -2] = np.diff(np.searchsorted(again, at)) / np.maximum(count, 1)
    own[:, -1] = np.log1p(count) / 4
    first, last = np.zeros(n, bool), np.zeros(n, bool)
    first[bounds[:-1]], last[bounds[1:] - 1] = True, True
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first], after[last] = 0, 0
    return np.hstack([own, before, after, np.ones((n, 1))]), size, np.diff(bounds)


@dataclass
class LineModel:
    """Weights of the label "good" and log-potentials of label changes from line to line."""

    weights: np.ndarray
    change: np.ndarray

    def marginals(self, features: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability that each line is good, and the expected label changes, by forward-backward.

        Documents are walked side by side, longest first, so step t works on
        all documents that have a line t.
        """
        order = np.argsort(-counts, kind="stable")
        start, length = (np.cumsum(counts) - counts)[order], counts[order]
        good = np.clip(features @ self.weights, -30, 30)
        emit = np.stack([np.ones_like(good), np.exp(good)], axis=1)
        emit /= emit.sum(axis=1, keepdims=True)
        step, alpha, beta = np.exp(self.change), np.empty_like(emit), np.ones_like(emit)
        alive = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0))  # documents with more than t lines
        for t, k in enumerate(alive.tolist()):
            i = start[:k] + t
            a = emit[i] if t == 0 else emit[i] * (alpha[i - 1] @ step)
            alpha[i] = a / a.sum(axis=1, keepdims=True)
        pairs = np.zeros((2, 2))
        for t in range(len(alive) - 1, 0, -1):
            i = start[:alive[t]] + t
            ahead = emit[i] * beta[i]
            both = alpha[i - 1][:, :, None] * step * ahead[:, None, :]
            pairs += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            b = ahead @ step.T
            beta[i - 1] = b / b.sum(axis=1, keepdims=True)
        p = alpha * beta
        return p[:, 1] / p.sum(axis=1), pairs

    def score(self, texts: pa.Array) -> np.ndarray:
        """Share of each text, by length, that is expected to be good."""
        features, size, counts = line_features(texts)
        good, _ = self.marginals(features, counts)
        starts = np.cumsum(counts) - counts
        return np.clip(np.add.reduceat(good * size, starts) / np.add.reduceat(size, starts), 0.0, 1.0)


def fit_lines(texts: pa.Array, quality: np.ndarray, steps: int = 300, rate: float = 0.3, shrink: float = 1e-5) -> LineModel:
    """Fit the field by gradient ascent (Adam); every line carries its document's label."""
    features, _, counts = line_features(texts)
    labels = np.repeat(quality, counts).astype(np.int64)
    inner = np.ones(len(labels), bool)
    inner[np.cumsum(counts) - counts] = False
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[np.flatnonzero(inner) - 1], labels[inner]), 1)
    model, n = LineModel(np.zeros(FEATURES), np.zeros((2, 2))), len(labels)
    theta, m, v = np.zeros(FEATURES + 4), np.zeros(FEATURES + 4), np.zeros(FEATURES + 4)
    for k in range(1, steps + 1):
        good, pairs = model.marginals(features, counts)
        slope = np.concatenate([features.T @ (labels - good), (seen - pairs).reshape(-1)]) / n - shrink * theta
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope ** 2
        theta = theta + rate * (m / (1 - 0.9 ** k)) / (np.sqrt(v / (1 - 0.99 ** k)) + 1e-8)
        model = LineModel(theta[:FEATURES], theta[FEATURES:].reshape(2, 2))
    return model


def train_quality_model(docs: DataFrame, labels: DataFrame, sample_rows: int = 4000) -> LineModel:
    """Fit the field on at most ``sample_rows`` labelled documents, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); rows with nulls are left
    out, and of contradicting labels the lower counts.  Without labelled
    documents the model scores every text 0.5.
    """
    chosen = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).orderBy("doc_id").toArrow()
    if not rows.num_rows:
        return LineModel(np.zeros(FEATURES), np.zeros((2, 2)))
    return fit_lines(pa.concat_arrays(rows.column("text").chunks), rows.column("quality").to_numpy())


def score_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row of ``docs``.

    Only the text is looked at, as a whole.  Null and empty texts are scored
    as one empty line; repeated rows get equal scores; an empty table gives no rows.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(batch.column("text")))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document of ``documents``; a fifth of the ids is held out from training."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = train_quality_model(docs, labels.where(fold("doc_id", 5) != 0))
    return score_quality(docs, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
