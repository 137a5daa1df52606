"""Scoring texts with a log-bilinear language model over word classes.

The most frequent words are classes of their own, other words share one by
their last two bytes. The model predicts a token's class from the two classes
before it: each has a vector for each place, their sum is multiplied by the
vectors of all classes, and a softmax gives normalised probabilities. It is
trained by noise-contrastive estimation on the class sequences of all training
texts, which are counted first, so that what training reads has a fixed size.
Within a class a word is as likely as its smoothed count in the training texts.

The larger the training texts, the more words have a vector of their own for the
place right before a token. Each is trained, by the same estimation, on all
tokens that follow the word anywhere, in the Spark task that gathers their counts.

Word counts may be as many as the corpus has words. The most frequent ones go
to all tasks as a table of fixed size; the others are looked up by a shuffle of
the words that are not in it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .buffers import RollingHash, _LOWER, mix64, slices, text_bytes, word_ranges
from .packed import PACKED, exchange, pack, partitions
from .staging import staged

CLASSES, OWN_CLASS = 128, 63
DIMENSIONS, NOISE = 32, 16
STEPS, BATCH, RATE = 1500, 1024, 0.15
#: Words with a vector of their own, for each unit of the cube root of the tokens.
CONTEXT_WORDS = 64
#: Steps of a word's vector, and how many tokens its class's vector counts for.
WORD_STEPS, PRIOR = 60, 5.0
#: Words whose counts every task holds.
FREQUENT_WORDS = 1 << 18
#: Tokens whose probabilities are one matrix product.
SCORED = 8192
#: Distinct words that a task counts before it sends them on.
HELD_WORDS = 400_000

_END = 0
_END_HASH = mix64(np.array([0x456E64], np.uint64))[0]
_WORD = np.dtype([("word", "<u8"), ("row", "<u8"), ("n", "<i8"), ("shape", "<i4")])
_CELL = np.dtype([("cell", "<u8"), ("n", "<i8")])
_VECTOR = np.dtype([("word", "<i8"), ("vector", "<f4", DIMENSIONS)])
_SUM = np.dtype([("row", "<u8"), ("logs", "<f8"), ("known", "<i8")])


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and shape classes of each text's words and end, and offsets."""
    data, offsets = text_bytes(column)
    data = _LOWER[data]
    starts, ends, at = word_ranges(data, offsets)
    tail = data[ends - 1].astype(np.uint64) << np.uint64(8) | data[np.maximum(ends - 2, starts)]
    place = np.arange(len(starts)) + np.repeat(np.arange(len(column)), np.diff(at))
    hashes = np.full(len(starts) + len(column), _END_HASH)
    shapes = np.zeros(len(hashes), np.int64)
    hashes[place] = RollingHash(data).of(starts, ends)
    shapes[place] = OWN_CLASS + 1 + mix64(tail) % np.uint64(CLASSES - OWN_CLASS - 1)
    return hashes, shapes, at + np.arange(len(at))


def _sums(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """The distinct keys and the sums of their values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return [keys[starts], *[np.add.reduceat(v[order], starts) if len(keys) else v for v in values]]


def _summed(found: np.ndarray) -> np.ndarray:
    """Word records with one for each word, by hash."""
    words, n = _sums(found["word"], found["n"])
    out = np.zeros(len(words), _WORD)
    out["word"], out["n"] = words, n
    out["shape"][np.searchsorted(words, found["word"])] = found["shape"]
    return out


@dataclass
class Network:
    """Vectors of the classes two places before (``far``) and right before a token
    (``near``) and of its own class (``out``, ``bias``), the classes' shares as
    noise, and the vectors of single words right before a token (``words``)."""

    far: np.ndarray
    near: np.ndarray
    out: np.ndarray
    bias: np.ndarray
    share: np.ndarray
    words: np.ndarray

    def probabilities(self, contexts: np.ndarray) -> np.ndarray:
        """Normalised log10 probabilities of all classes after each context."""
        scores = contexts @ self.out.T + self.bias
        scores -= scores.max(1, keepdims=True)
        return (scores - np.log(np.exp(scores).sum(1, keepdims=True))) / np.float32(np.log(10))

    def word_vectors(self, following: np.ndarray, kinds: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Vectors of words of the classes ``kinds``, from how often each class
        follows them. They start as, and are held to, the vector of their class;
        ``before`` is the mean context two places before a token, by class."""
        start, fixed, total = self.near[kinds], before[kinds], following.sum(1, keepdims=True)
        vectors, squares = start.copy(), np.full_like(start, 1e-6)
        noise = NOISE * self.share
        for step in range(WORD_STEPS):
            real = 1 / (1 + np.exp(np.log(noise) - (vectors + fixed) @ self.out.T - self.bias))
            slope = ((following * (1 - real) - total * noise * real) @ self.out - PRIOR * (vectors - start)) / (total + PRIOR)
            squares += slope * slope
            vectors += RATE * (1 - step / WORD_STEPS) * slope / np.sqrt(squares)
        return vectors


def estimate(cells: np.ndarray, counts: np.ndarray) -> Network:
    """Vectors of all classes, trained on sampled triples against noise from the
    class counts.

    ``cells`` are triples as numbers: (first * CLASSES + second) * CLASSES + class.
    """
    random = np.random.Generator(np.random.PCG64(6))
    share = np.bincount(cells % CLASSES, counts, CLASSES) + 1.0
    share /= share.sum()
    near, far, out = (random.normal(0, 0.1, (CLASSES, DIMENSIONS)) for _ in range(3))
    bias = np.log(share)
    weights = [near, far, out, bias]
    squares = [np.full_like(w, 1e-3) for w in weights]
    edges, noise_edges = np.cumsum(counts) / max(1, counts.sum()), np.cumsum(share)
    offset = np.log(NOISE * share)
    for step in range(STEPS if len(cells) else 0):
        picked = cells[np.minimum(np.searchsorted(edges, random.random(BATCH)), len(cells) - 1)]
        a, b, target = picked // CLASSES**2, picked // CLASSES % CLASSES, picked % CLASSES
        noise = np.minimum(np.searchsorted(noise_edges, random.random((BATCH, NOISE))), CLASSES - 1)
        # How often each class stands as target and as noise for each context.
        drawn = np.bincount((np.arange(BATCH)[:, None] * CLASSES + noise).ravel(), minlength=BATCH * CLASSES).reshape(BATCH, CLASSES)
        context = far[a] + near[b]
        real = 1 / (1 + np.exp(offset - context @ out.T - bias))
        error = -drawn * real
        error[np.arange(BATCH), target] += 1 - real[np.arange(BATCH), target]
        back = error @ out
        slopes = [np.zeros_like(near), np.zeros_like(far), error.T @ context, error.sum(0)]
        np.add.at(slopes[0], b, back)
        np.add.at(slopes[1], a, back)
        for w, s, g in zip(weights, squares, slopes):
            g = g / BATCH
            s += g * g
            w += RATE * (1 - step / STEPS) * g / np.sqrt(s)
    return Network(*[x.astype(np.float32) for x in (far, near, out, bias, share, np.zeros((0, DIMENSIONS)))])


@dataclass
class LanguageModel:
    """``counts``: packed counts of all training words."""

    tokens: int
    words: int
    counts: DataFrame
    lookup: Lookup


@dataclass
class Lookup:
    """What tasks need of a model. ``frequent`` and ``frequent_counts``: the words
    whose counts every task holds, by hash; ``own``: those with a class of their own,
    by hash, and ``own_class``; ``contexts``: those with a vector of their own, by
    hash; ``pairs``: log10 probabilities of each class after each pair of classes."""

    frequent: np.ndarray
    frequent_counts: np.ndarray
    own: np.ndarray
    own_class: np.ndarray
    class_logs: np.ndarray
    contexts: np.ndarray
    network: Network | None = None
    pairs: np.ndarray | None = None

    def count(self, hashes: np.ndarray) -> np.ndarray:
        """Counts of frequent words, 0 for others."""
        if not len(self.frequent):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.frequent, hashes), len(self.frequent) - 1)
        return np.where(self.frequent[at] == hashes, self.frequent_counts[at], 0)

    def classes(self, hashes: np.ndarray, shapes: np.ndarray) -> np.ndarray:
        if not len(self.own):
            return shapes
        at = np.minimum(np.searchsorted(self.own, hashes), len(self.own) - 1)
        return np.where(self.own[at] == hashes, self.own_class[at], shapes)

    def cells(self, hashes: np.ndarray, shapes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Each token with the two before it, as a number; ends stand before
        a text's first token."""
        kinds = self.classes(hashes, shapes)
        before, first = np.zeros_like(kinds), np.zeros_like(kinds)
        before[1:], first[2:] = kinds[:-1], kinds[:-2]
        starts = at[:-1]
        before[starts], first[starts] = _END, _END
        second = starts[starts + 1 < at[1:]] + 1
        first[second] = _END
        return (first * CLASSES + before) * CLASSES + kinds

    def words_before(self, hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """For each token the place in ``contexts`` of the word right before it in
        its text, or -1."""
        before = np.full(len(hashes), -1)
        if len(self.contexts):
            place = np.minimum(np.searchsorted(self.contexts, hashes), len(self.contexts) - 1)
            before[1:] = np.where(self.contexts[place] == hashes, place, -1)[:-1]
            before[at[:-1]] = -1
        return before

    def scores(self, hashes: np.ndarray, shapes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The log10 probability of each token's class after those before it."""
        cells, words = self.cells(hashes, shapes, at), self.words_before(hashes, at)
        out = self.pairs[cells]
        known = np.flatnonzero(words >= 0)
        for start in range(0, len(known), SCORED):
            rows = known[start:start + SCORED]
            found = self.network.probabilities(self.network.far[cells[rows] // CLASSES**2] + self.network.words[words[rows]])
            out[rows] = found[np.arange(len(rows)), cells[rows] % CLASSES]
        return out


def train(documents: DataFrame, text: str = "text") -> LanguageModel:
    """Learn from every text of ``documents``; a null text is an empty one."""
    parts, shared = partitions(documents), documents.sparkSession.sparkContext.broadcast
    texts = documents.select(F.col(text).alias("t"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(0, _WORD)
        for batch in slices(batches, "t"):
            hashes, shapes, _ = tokens(batch.column("t"))
            words, first, n = np.unique(hashes, return_index=True, return_counts=True)
            own = np.zeros(len(words), _WORD)
            own["word"], own["n"], own["shape"] = words, n, shapes[first]
            held = _summed(np.concatenate([held, own]))
            if len(held) > HELD_WORDS:
                yield pack(held, held["word"], parts)
                held = held[:0]
        if len(held):
            yield pack(held, held["word"], parts)

    def total(found: np.ndarray) -> Iterator[pa.RecordBatch]:
        out = _summed(found)
        words, n, shapes = out["word"], out["n"], out["shape"]
        block = pack(out, words, parts)
        # The end is always among them: it has a class of its own.
        top = out[np.argsort(np.where(words == _END_HASH, np.iinfo(np.int64).min, -n), kind="stable")[:-(-FREQUENT_WORDS // parts)]].tobytes()
        sums = np.concatenate([np.bincount(shapes, n, CLASSES), np.bincount(shapes, minlength=CLASSES)]).astype(np.float64)
        for i in range(block.num_rows):
            yield pa.RecordBatch.from_arrays([*block.slice(i, 1).columns, pa.array([b"" if i else top]), pa.array([[] if i else sums.tolist()], pa.list_(pa.float64()))],
                                             ["part", "data", "top", "sums"])

    counts = staged(exchange(texts.mapInArrow(count, PACKED), _WORD, parts, total, "part int, data binary, top binary, sums array<double>"))
    rows = counts.select("top", "sums").filter("size(sums) > 0").collect()
    top = np.sort(np.concatenate([np.zeros(0, _WORD), *[np.frombuffer(r["top"], _WORD) for r in rows]]), order="word")
    sums = np.sum([r["sums"] for r in rows], 0).reshape(2, -1) if rows else np.zeros((2, CLASSES))
    own = top[top["word"] != _END_HASH]
    own = np.sort(own[np.argsort(-own["n"], kind="stable")[:OWN_CLASS]], order="word")
    inside = sums - np.array([np.bincount(own["shape"], own["n"], CLASSES), np.bincount(own["shape"], minlength=CLASSES)])
    logs = np.log10(inside.sum(0) + 1)
    logs[:OWN_CLASS + 1] = 0
    total_tokens = int(sums[0].sum())
    others = top[top["word"] != _END_HASH]
    near = np.sort(others[np.argsort(-others["n"], kind="stable")[:round(CONTEXT_WORDS * total_tokens ** (1 / 3))]], order="word")
    lookup = Lookup(top["word"].copy(), top["n"].copy(), own["word"].copy(), np.arange(1, len(own) + 1), logs, near["word"].copy())
    kinds = lookup.classes(near["word"], near["shape"].astype(np.int64))
    held = shared(lookup)

    def cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Counts of class triples, and of the classes after each context word."""
        seen, after = np.zeros(CLASSES**3, np.int32), np.zeros(len(near) * CLASSES, np.int32)
        for batch in slices(batches, "t"):
            hashes, shapes, at = tokens(batch.column("t"))
            found, words = held.value.cells(hashes, shapes, at), held.value.words_before(hashes, at)
            seen += np.bincount(found, minlength=len(seen)).astype(np.int32)
            np.add.at(after, words[words >= 0] * CLASSES + found[words >= 0] % CLASSES, 1)
        for of_words, counted in ((False, seen), (True, after)):
            out = np.zeros(np.count_nonzero(counted), _CELL)
            out["cell"] = np.flatnonzero(counted)
            out["n"] = counted[out["cell"]]
            if len(out):
                block = pack(out, mix64(out["cell"] // np.uint64(CLASSES) if of_words else out["cell"]), parts)
                yield pa.RecordBatch.from_arrays([*block.columns, pa.array([of_words] * block.num_rows)], ["part", "data", "of_words"])

    def add(found: np.ndarray) -> Iterator[pa.RecordBatch]:
        cell, n = _sums(found["cell"], found["n"])
        yield pa.RecordBatch.from_arrays([pa.array(cell.astype(np.int64)), pa.array(n)], ["cell", "n"])

    counted = staged(texts.mapInArrow(cells, PACKED + ", of_words boolean"))
    triples = exchange(counted.filter("NOT of_words").drop("of_words"), _CELL, parts, add, "cell long, n long").toPandas().sort_values("cell")
    cell, n = triples["cell"].to_numpy(np.int64), triples["n"].to_numpy(float)
    network = estimate(cell, n)
    pairs = np.bincount(cell // CLASSES, n, CLASSES**2).reshape(CLASSES, CLASSES)
    before = (pairs.T @ network.far / np.maximum(1, pairs.sum(0))[:, None]).astype(np.float32)
    trained = shared((network, kinds, before))

    def learn(found: np.ndarray) -> Iterator[pa.RecordBatch]:
        cell, n = _sums(found["cell"], found["n"])
        cell = cell.astype(np.int64)
        words, row = np.unique(cell // CLASSES, return_inverse=True)
        base, classes, context = trained.value
        for start in range(0, len(words), SCORED):
            some = words[start:start + SCORED]
            inside = (row >= start) & (row < start + SCORED)
            following = np.zeros((len(some), CLASSES), np.float32)
            following[row[inside] - start, cell[inside] % CLASSES] = n[inside]
            out = np.zeros(len(some), _VECTOR)
            out["word"], out["vector"] = some, base.word_vectors(following, classes[some], context)
            yield pa.RecordBatch.from_arrays([pa.array([out.tobytes()], pa.binary())], ["vectors"])

    # One vector for each context word: their number grows far slower than the texts.
    network.words = network.near[kinds]
    for r in exchange(counted.filter("of_words").drop("of_words"), _CELL, parts, learn, "vectors binary").toLocalIterator():
        found = np.frombuffer(r["vectors"], _VECTOR)
        network.words[found["word"]] = found["vector"]
    lookup.network = network
    lookup.pairs = network.probabilities((network.far[:, None] + network.near[None]).reshape(-1, DIMENSIONS)).ravel()
    return LanguageModel(total_tokens, int(sums[1].sum()), counts.select("part", "data"), lookup)


def score(documents: DataFrame, model: LanguageModel, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``n_tokens`` (words and one end), ``n_known`` (those seen in
    training), ``train_tokens``, ``base_score`` (log10 probability of the text
    by smoothed word counts alone) and ``score`` (by the model). A null text is
    an empty one, of which only the end is scored."""
    parts = partitions(documents)
    held = documents.sparkSession.sparkContext.broadcast(model.lookup)
    rows = documents.select(F.col(key).alias("k"), F.col(text).alias("t"))
    kind = rows.schema["k"].dataType.simpleString()

    def names(column: pa.Array) -> np.ndarray:
        """A hash of each text: equal texts have equal scores."""
        data, offsets = text_bytes(column)
        return RollingHash(data).of(offsets[:-1], offsets[1:]) | np.uint64(1)

    def known(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "t"):
            hashes, shapes, at = tokens(batch.column("t"))
            counts, kinds = held.value.count(hashes), held.value.classes(hashes, shapes)
            logs, alone = np.log10(counts + 1.0), kinds <= OWN_CLASS
            scores = held.value.scores(hashes, shapes, at) + np.where(alone, 0, logs - held.value.class_logs[kinds])
            sums = [np.add.reduceat(x, at[:-1]) for x in (counts > 0, logs, scores.astype(float))]
            yield pa.RecordBatch.from_arrays([batch.column("k"), pa.array(names(batch.column("t")).view(np.int64)), pa.array(np.diff(at)),
                                              pa.array(sums[0].astype(np.int64)), *map(pa.array, sums[1:])], ["k", "row", "n", "known", "logs", "score"])

    def others(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "t"):
            hashes, _, at = tokens(batch.column("t"))
            owners = np.repeat(names(batch.column("t")), np.diff(at))
            rare = held.value.count(hashes) == 0
            out = np.zeros(rare.sum(), _WORD)
            out["word"], out["row"] = hashes[rare], owners[rare]
            # How often a text has the word; equal texts count once.
            out.sort(order=["row", "word"])
            distinct, place = np.unique(owners, return_index=True)
            copies = np.bincount(np.searchsorted(distinct, names(batch.column("t"))), minlength=len(distinct))
            starts = np.flatnonzero(np.concatenate([[True], (out["word"][1:] != out["word"][:-1]) | (out["row"][1:] != out["row"][:-1])])) if len(out) else np.zeros(0, int)
            n = np.diff(np.append(starts, len(out)))
            out = out[starts]
            out["n"] = n // copies[np.searchsorted(distinct, out["row"])] if len(out) else n
            if len(out):
                yield pack(out, out["word"], parts)

    def find(found: np.ndarray) -> Iterator[pa.RecordBatch]:
        counts, asked = np.sort(found[found["row"] == 0], order="word"), found[found["row"] != 0].copy()
        asked["shape"] = 0
        asked = np.unique(asked)
        if not len(asked):
            return
        hit = np.zeros(len(asked), np.int64)
        if len(counts):
            at = np.minimum(np.searchsorted(counts["word"], asked["word"]), len(counts) - 1)
            hit = np.where(counts["word"][at] == asked["word"], counts["n"][at], 0)
        row, logs, seen = _sums(asked["row"], np.log10(hit + 1.0) * asked["n"], (hit > 0) * asked["n"])
        out = np.zeros(len(row), _SUM)
        out["row"], out["logs"], out["known"] = row, logs, seen
        yield pack(out, mix64(row), parts)

    def add(found: np.ndarray) -> Iterator[pa.RecordBatch]:
        row, logs, seen = _sums(found["row"], found["logs"], found["known"])
        yield pa.RecordBatch.from_arrays([pa.array(row.view(np.int64)), pa.array(logs), pa.array(seen)], ["row", "more_logs", "more_known"])

    asked = rows.select("t").mapInArrow(others, PACKED).union(model.counts)
    rare = exchange(exchange(asked, _WORD, parts, find), _SUM, parts, add, "row long, more_logs double, more_known long")
    scored = rows.mapInArrow(known, f"k {kind}, row long, n long, known long, logs double, score double")
    more = F.coalesce("more_logs", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        F.col("k").alias(key), F.col("n").alias("n_tokens"), (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + more - F.col("n") * float(np.log10(model.tokens + model.words + 1))).alias("base_score"),
        (F.col("score") + more).alias("score"))
