"""Stretches of words that repeat with a period, and texts with the repeats collapsed.

A run is a stretch of at least twice its smallest period that no neighbouring
word extends.  Runs are found from longest common extensions: two suffix trees,
of the words and of their reversal, answer in constant time how far two places
agree to the right and to the left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from episodic.llm.common import text_pieces

_ODD = np.uint64(0x9E3779B97F4A7C15)


class SuffixTree:
    """Longest common prefixes of any two suffixes of ``text``, a sequence of small numbers.

    The tree grows word by word (Ukkonen).  Its Euler tour visits the leaves in
    the order of their suffixes; between two leaves it climbs to their lowest
    common ancestor and no higher, so the least depth passed on the way is the
    length of the common prefix.  A table of least depths over stretches of
    doubling length answers any pair at once.
    """

    def __init__(self, text: np.ndarray):
        self.size = len(text)
        order, depths = self._tour(*self._grow([*(text + 1).tolist(), 0]))
        self.rank = np.empty(self.size + 1, np.int64)
        self.rank[order] = np.arange(self.size + 1)
        self.least = [depths]
        width = 1
        while 2 * width <= len(depths):
            last = self.least[-1]
            self.least.append(np.minimum(last[:-width], last[width:]))
            width *= 2

    @staticmethod
    def _grow(text: list[int]) -> tuple[dict[int, int], list[int], list[int], int]:
        """Edges (parent and first word, to child) and the stretch of text on the edge to each node."""
        words, size = max(text) + 1, len(text)
        starts, ends, links, edges = [0], [0], [0], {}
        node = at = length = waiting = 0  # the place up to which the next suffix is in the tree
        for i, word in enumerate(text):
            waiting += 1
            fresh = 0  # an inner node whose suffix link is still open
            while waiting:
                if not length:
                    at = i
                key = node * words + text[at]
                child = edges.get(key)
                if child is None:
                    edges[key] = len(starts)
                    starts.append(i)
                    ends.append(size)
                    links.append(0)
                    if fresh:
                        links[fresh] = node
                    fresh = node
                else:
                    start = starts[child]
                    span = min(ends[child], i + 1) - start
                    if length >= span:
                        node, at, length = child, at + span, length - span
                        continue
                    if text[start + length] == word:
                        length += 1
                        if fresh:
                            links[fresh] = node
                        break
                    split = len(starts)
                    starts += (start, i)
                    ends += (start + length, size)
                    links += (0, 0)
                    edges[key] = split
                    edges[split * words + word] = split + 1
                    starts[child] = start + length
                    edges[split * words + text[start + length]] = child
                    if fresh:
                        links[fresh] = split
                    fresh = split
                waiting -= 1
                if node:
                    node = links[node]
                elif length:
                    length -= 1
                    at = i - waiting + 1
        return edges, starts, ends, words

    @staticmethod
    def _tour(edges: dict[int, int], starts: list[int], ends: list[int], words: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of the suffixes in order, and the least depth on the way to each from the one before."""
        keys = np.fromiter(edges.keys(), np.int64, len(edges))
        by_word = np.argsort(keys)
        children = np.fromiter(edges.values(), np.int64, len(edges))[by_word].tolist()
        upto = np.searchsorted(keys[by_word] // words, np.arange(len(starts) + 1)).tolist()
        size, order, depths, least = ends[-1], [], [], 0
        depth = [0] * len(starts)
        ahead = [(child, 0) for child in reversed(children[:upto[1]])]
        while ahead:
            node, parent = ahead.pop()
            above = depth[parent]
            least = min(least, above)
            depth[node] = here = above + ends[node] - starts[node]
            a, b = upto[node], upto[node + 1]
            if a == b:
                order.append(size - here)
                depths.append(least)
                least = size
            else:
                ahead += [(child, node) for child in reversed(children[a:b])]
        return np.array(order), np.array(depths[1:], np.int32)

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many words agree from places ``i`` and ``j`` on, for each pair of different places."""
        a, b = self.rank[i], self.rank[j]
        a, b = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((b - a).astype(np.float64))[1] - 1
        found = np.empty(len(a), np.int64)
        for k in np.unique(level):
            own = level == k
            found[own] = np.minimum(self.least[k][a[own]], self.least[k][b[own] - (1 << int(k))])
        return found


def _next_lower(values: list[int]) -> np.ndarray:
    """For each place the next one with a lower value, or the end."""
    size = len(values)
    found = [size] * size
    for i in range(size - 2, -1, -1):
        j, own = i + 1, values[i]
        while j < size and values[j] > own:
            j = found[j]
        found[i] = j
    return np.array(found, np.int64)


def runs_of_words(words: np.ndarray) -> np.ndarray:
    """All runs of a sequence: rows of start, length and period, by start, then period.

    Every run holds its Lyndon root, the word that is least among its rotations,
    under the order of words or under the reversed one.  The longest Lyndon word
    from a place ends where the next lower suffix starts, so each place gives two
    candidates; each is extended to both sides as far as the period holds.
    """
    size = len(words)
    if size < 2:
        return np.empty((0, 3), np.int64)
    right, left = SuffixTree(words), SuffixTree(words[::-1])
    rank = right.rank[:size]
    i = np.tile(np.arange(size), 2)
    j = np.concatenate([_next_lower(rank.tolist()), _next_lower((-rank).tolist())])
    i, j = i[j < size], j[j < size]
    start, end = i - left.common(size - i, size - j), j + right.common(i, j)
    found = np.stack([start, end - start, j - i], axis=1)
    found = np.unique(found[found[:, 1] >= 2 * found[:, 2]], axis=0)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _repeated(codes: np.ndarray, docs: np.ndarray, least: int) -> np.ndarray:
    """Marks words that a run of at least ``least`` words may hold.

    Half of such a run, or more, recurs one period later.  So each of its words
    lies in ``least // 2`` neighbouring words that the text holds twice.
    """
    wide, size = max(1, least // 2), len(codes)
    if size < wide:
        return np.zeros(size, bool)
    with np.errstate(over="ignore"):
        h = docs[:size - wide + 1].astype(np.uint64) * _ODD
        for k in range(wide):
            h = (h ^ (h >> np.uint64(29))) * _ODD + codes[k:size - wide + 1 + k].astype(np.uint64)
        h = (h ^ (h >> np.uint64(32))) * _ODD
    inside = docs[:size - wide + 1] == docs[wide - 1:]
    ordered = np.sort(h[inside])
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    steps = np.zeros(size + 1, np.int64)
    if len(twice):
        at = np.minimum(np.searchsorted(twice, h), len(twice) - 1)
        starts = np.flatnonzero(inside & (twice[at] == h))
        np.add.at(steps, starts, 1)
        np.add.at(steps, starts + wide, -1)
    return np.cumsum(steps[:-1]) > 0


def runs_of_text(codes: np.ndarray, maybe: np.ndarray, least: int) -> np.ndarray:
    """Runs of at least ``least`` words among the words marked in ``maybe``."""
    edges = np.flatnonzero(np.diff(maybe, prepend=False, append=False)).reshape(-1, 2)
    edges = edges[edges[:, 1] - edges[:, 0] >= least]
    if not len(edges):
        return np.empty((0, 3), np.int64)
    # one sequence of all stretches, each followed by a word that occurs nowhere else
    place = np.concatenate([np.arange(a, b + 1) for a, b in edges])
    known, own = np.unique(np.concatenate([codes[a:b] for a, b in edges]), return_inverse=True)
    words = np.empty(len(place), np.int64)
    breaks = np.cumsum(edges[:, 1] - edges[:, 0] + 1) - 1
    words[breaks] = len(known) + np.arange(len(breaks))
    words[np.delete(np.arange(len(place)), breaks)] = own
    found = runs_of_words(words)
    found = found[found[:, 1] >= least]
    found[:, 0] = place[found[:, 0]]
    return found


def periodic_runs(docs: DataFrame, least_words: int = 12) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of every document.

    ``runs`` lists start (word number from 0), length and period of every run of
    at least ``least_words`` words, by start, then period; it may be empty, never
    null.  ``collapsed`` is the text with single spaces, where each run keeps only
    its first period; a word goes if any run drops it.  Words are split at ASCII
    white space.  A null text counts as empty; repeated rows are treated one by
    one; other columns are not read; an empty table gives no rows.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for piece in text_pieces(whole.column("text")):
                batch = whole.slice(piece.start, piece.stop - piece.start)
                texts = [t.as_buffer().to_pybytes().split() if t.is_valid else [] for t in batch.column("text")]
                bounds = np.cumsum([0, *map(len, texts)])
                codes = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode().indices.to_numpy()
                maybe = _repeated(codes, np.repeat(np.arange(len(texts)), np.diff(bounds)), least_words)
                runs, left = [], []
                for words, a, b in zip(texts, bounds.tolist(), bounds[1:].tolist()):
                    found = runs_of_text(codes[a:b], maybe[a:b], least_words)
                    if len(found):
                        steps = np.zeros(len(words) + 1, np.int64)
                        np.add.at(steps, found[:, 0] + found[:, 2], 1)
                        np.add.at(steps, found[:, 0] + found[:, 1], -1)
                        words = [words[k] for k in np.flatnonzero(np.cumsum(steps[:-1]) == 0).tolist()]
                    runs.append(found)
                    left.append(b" ".join(words))
                flat = np.concatenate(runs)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id"), pa.ListArray.from_arrays(
                        pa.array(np.cumsum([0, *map(len, runs)]), pa.int32()),
                        pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)], ["start", "length", "period"])),
                    pa.array(left, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {dict(docs.dtypes)['doc_id']}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
