"""Quality scores from gradient-boosted trees over document statistics.

A document becomes a row of statistics of its bytes, words and lines. Trees
are grown on histograms of a bounded labelled sample, each against the errors
of those before it, and kept as flat arrays that numpy walks for many
documents at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .buffers import slices, text_bytes, word_hashes

#: Labelled documents learned from.
SAMPLE_DOCUMENTS = 20_000
TREES, DEPTH, BINS = 60, 4, 64
LEARNING_RATE, LEAST_ROWS, SHRINK = 0.2, 10, 1.0

_KINDS = ["lower", "upper", "digit", "blank", "line", "comma", "stop", "bar", "bang", "bracket", "symbol", "control", "other"]
_KIND = np.full(256, _KINDS.index("other"), np.uint8)
_KIND[:32] = _KINDS.index("control")
_KIND[33:127] = _KINDS.index("symbol")
for _name, _chars in {"lower": "abcdefghijklmnopqrstuvwxyz", "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": "0123456789",
                      "blank": " \t", "line": "\n\r", "comma": ",;:", "stop": ".?", "bar": "|", "bang": "!",
                      "bracket": "()[]{}<>"}.items():
    _KIND[list(_chars.encode())] = _KINDS.index(_name)


def statistics(column: pa.Array) -> np.ndarray:
    """A row of statistics for each text: its length, the shares of each kind of
    byte, the mean word length, and how far words and lines repeat."""
    data, offsets = text_bytes(column)
    rows, lengths = len(column), np.diff(offsets)
    owner = np.repeat(np.arange(rows), lengths)
    kinds = np.bincount(owner * len(_KINDS) + _KIND[data], minlength=rows * len(_KINDS)).reshape(rows, -1)
    words, at = word_hashes(data, offsets)
    counts = np.diff(at)

    def share(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return (sums[at[1:]] - sums[at[:-1]]) / np.maximum(counts, 1)

    same = np.zeros(len(words), bool)
    same[1:] = words[1:] == words[:-1]
    alternate = np.zeros(len(words), bool)
    alternate[2:] = words[2:] == words[:-2]
    distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(at[:-1], at[1:])], float)
    return np.column_stack([
        np.log1p(lengths), np.log1p(counts), kinds / np.maximum(lengths, 1)[:, None],
        (lengths - kinds[:, _KINDS.index("blank")] - kinds[:, _KINDS.index("line")]) / np.maximum(counts, 1),
        share(same), share(alternate), distinct / np.maximum(counts, 1),
        counts / (kinds[:, _KINDS.index("line")] + 1)])


@dataclass
class Trees:
    """Trees of one depth as arrays: inner nodes in level order, then leaves."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        inner = self.features.shape[1]
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(x), np.int64)
            while len(x) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, features[node]] > thresholds[node])
            total += leaves[node - inner]
        return 1 / (1 + np.exp(-total))


def grow(x: np.ndarray, y: np.ndarray, trees: int = TREES, depth: int = DEPTH) -> Trees:
    """Fit boosted trees to labels 0 and 1; without rows every score is 0.5."""
    inner = 2**depth - 1
    model = Trees(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)), 0.0)
    if not len(y):
        return model
    mean = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    model.base = float(np.log(mean / (1 - mean)))
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
    binned = np.column_stack([np.searchsorted(e, c, "left") for e, c in zip(edges, x.T)])
    total = np.full(len(y), model.base)
    features, thresholds, leaves = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        f, t, node = np.zeros(inner, int), np.full(inner, np.inf), np.zeros(len(y), int)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.zeros(width)
            cut = np.full(width, BINS)
            for j in range(x.shape[1]):
                place = (node - first) * BINS + binned[:, j]
                g, h, n = (np.bincount(place, w, width * BINS).reshape(width, BINS).cumsum(1) for w in (slope, curve, None))
                gain = g**2 / (h + SHRINK) + (g[:, -1:] - g)**2 / (h[:, -1:] - h + SHRINK) - g[:, -1:]**2 / (h[:, -1:] + SHRINK)
                gain[(n < LEAST_ROWS) | (n[:, -1:] - n < LEAST_ROWS)] = 0
                at = gain.argmax(1)
                top = gain[np.arange(width), at]
                for k in np.flatnonzero(top > best + 1e-9):
                    best[k], cut[k] = top[k], at[k]
                    f[first + k], t[first + k] = j, edges[j][min(at[k], len(edges[j]) - 1)]
            node = 2 * node + 1 + (x[np.arange(len(y)), f[node]] > t[node])
        g, h = (np.bincount(node - inner, w, inner + 1) for w in (slope, curve))
        leaf = LEARNING_RATE * g / (h + SHRINK)
        total += leaf[node - inner]
        features.append(f)
        thresholds.append(t)
        leaves.append(leaf)
    return Trees(np.array(features), np.array(thresholds), np.array(leaves), model.base)


def train(documents: DataFrame, labels: DataFrame, label: str = "quality", text: str = "text", key: str = "doc_id",
          sample: int = SAMPLE_DOCUMENTS) -> Trees:
    """Learn from about ``sample`` labelled documents, chosen by a hash of
    ``key``. Rows without a label are left out."""
    known = labels.select(F.col(key).alias("k"), F.col(label).cast("double").alias("y")).filter("k is not null and y is not null")
    share = min(1.0, sample / max(1, known.count()))
    chosen = known.filter((F.xxhash64("k", F.lit("quality")) / 2.0**64 + 0.5) < share).limit(2 * sample)
    rows = documents.select(F.col(key).alias("k"), F.col(text).alias("t")).join(F.broadcast(chosen), "k")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "t"):
            yield pa.RecordBatch.from_arrays([batch.column("y"), pa.array(list(statistics(batch.column("t"))), pa.list_(pa.float64()))], ["y", "x"])

    got = rows.select("y", "t").mapInArrow(run, "y double, x array<double>").toPandas()
    return grow(np.array(got["x"].tolist()), got["y"].to_numpy(float))


def score(documents: DataFrame, model: Trees, text: str = "text", into: str = "score") -> DataFrame:
    """``documents`` with a column ``into``: the score, 0 to 1, of every whole
    text. A null text is scored as an empty one."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(texts: pd.Series) -> pd.Series:
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.large_string(), from_pandas=True)], ["t"])
        return pd.Series(np.concatenate([np.zeros(0), *[shared.value.score(statistics(part.column("t"))) for part in slices([batch], "t")]]))

    return documents.withColumn(into, F.pandas_udf(run, "double")(F.col(text)))
