"""Collocations: phrases whose words stand together more often than chance has it.

All counts come from stripes. The stripe of a phrase is the counter of the words
that follow it: merged over all texts it gives the counts of all phrases one
word longer, its total is the phrase's own count, and its greatest counter tells
whether a longer phrase says as much as the phrase itself. The stripe of the
empty phrase counts single words.

1. Stripes are built one phrase length at a time. A phrase can only be frequent
   if it is frequent without its first and without its last word, so a task
   counts what follows a phrase only where both are. A filter of fixed size tells
   it which shorter phrases are frequent. Where the filter errs, more is counted
   and the result stays.
2. A task merges the stripes of its texts before it sends them. A stripe is sent
   in ``SHARES`` shares by the following word, so that one common phrase is never
   the work of one task.
3. What is left, the frequent phrases, is small. Scores are joins of their counts.

In stripes, 64-bit hashes stand for words and phrases.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .buffers import RollingHash, mix64, slices, text_bytes
from .packed import PACKED, exchange, pack, partitions
from .staging import staged

#: Words in the longest phrase.
LONGEST = 5
#: Shares that each stripe is sent in, a power of two.
SHARES = 64
#: Bits of the fixed-size filter that tells which shorter phrases are frequent.
FILTER_BITS = 26
#: Counters that a task holds before it merges and sends them, and words of the
#: corpus for each partition of the merged stripes.
HELD = 1 << 22
PART_WORDS = 1 << 22

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_COUNTER = np.dtype([("phrase", "<u8"), ("next", "<u8"), ("count", "<u4")])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: What a byte is: 0 ends a piece of text, 1 parts words, 2 belongs to a word.
_KIND = np.full(256, 2, np.uint8)
_KIND[[9, 32]] = 1
_KIND[[*b".,;:!?", 10, 11, 12, 13]] = 0


def _longer(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word."""
    return mix64(phrase * _FACTOR + word)


def _empty_phrase(lang: str) -> int:
    """The hash that all phrases of a language start from."""
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


class Words:
    """The words of some texts, each of which ends with a line break: hashes,
    byte ranges in ``data``, and the piece of text that each word lies in."""

    def __init__(self, batch: pa.RecordBatch):
        data, offsets = text_bytes(batch.column("t"))
        self.data = _LOWER[data]
        kind = _KIND[data]
        edges = np.flatnonzero(np.diff((kind == 2).view(np.int8), prepend=np.int8(0)))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.hashes = RollingHash(self.data).of(self.starts, self.ends)
        self.piece = np.searchsorted(np.flatnonzero(kind == 0), self.starts)
        self.row = np.searchsorted(offsets, self.starts, "right") - 1
        langs = batch.column("lang").dictionary_encode()
        self.langs = langs.dictionary.to_pylist()
        self.lang = langs.indices.to_numpy()[self.row]
        self.empty = np.array([_empty_phrase(x) for x in self.langs] or [0], np.uint64)[self.lang]

    def stripes(self, size: int, frequent: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Each occurrence of a phrase of ``size - 1`` words with the word that
        follows it, where both phrases of that length are frequent."""
        at, phrase = np.arange(len(self.hashes)), _longer(self.empty, self.hashes)
        shorter = following = phrase[:0]
        for length in range(1, size):
            known = frequent(phrase)
            both = known[:-1] & known[1:] & (np.diff(at) == 1) & (self.piece[at[:-1]] == self.piece[at[1:]])
            at, shorter = at[:-1][both], phrase[:-1][both]
            following = self.hashes[at + length]
            phrase = _longer(shorter, following)
        return shorter, following


def merged(counters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stripes merged word by word: one counter for each phrase and following
    word, and its total."""
    counters = counters[np.lexsort((counters["next"], counters["phrase"]))]
    new = np.ones(len(counters), bool)
    new[1:] = (counters["phrase"][1:] != counters["phrase"][:-1]) | (counters["next"][1:] != counters["next"][:-1])
    first = np.flatnonzero(new)
    return counters[first], np.add.reduceat(counters["count"].astype(np.int64), first) if len(first) else np.zeros(0, np.int64)


def _single_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of single words, and of all words of a language as a null word."""
    held: list[tuple[np.ndarray, np.ndarray, pa.Table]] = []

    def flush() -> Iterator[pa.RecordBatch]:
        if held:
            _, first, owner = np.unique(np.concatenate([h for h, _, _ in held]), return_index=True, return_inverse=True)
            counts = np.bincount(owner, np.concatenate([n for _, n, _ in held])).astype(np.int64)
            rows = pa.concat_tables([t for _, _, t in held]).take(pa.array(first)).append_column("f", pa.array(counts))
            held.clear()
            yield from rows.combine_chunks().to_batches(max_chunksize=1 << 16)

    for batch in slices(batches, "t"):
        words = Words(batch)
        phrase, first, counts = np.unique(_longer(words.empty, words.hashes), return_index=True, return_counts=True)
        data = words.data.tobytes()
        totals = np.bincount(words.lang, minlength=len(words.langs))
        texts = [data[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())]
        langs = [words.langs[i] for i in words.lang[first].tolist()]
        table = pa.table({"lang": pa.array(langs + words.langs, pa.string()), "word": pa.array(texts + [None] * len(totals), pa.string()),
                          "phrase": pa.array(np.concatenate([phrase.view(np.int64), np.zeros(len(totals), np.int64)])),
                          "next": pa.array(np.concatenate([words.hashes[first].view(np.int64), np.zeros(len(totals), np.int64)]))})
        empty = np.array([_empty_phrase(x) for x in words.langs], np.uint64)
        held.append((np.concatenate([phrase, empty]), np.concatenate([counts, totals]), table))
        if sum(len(h) for h, _, _ in held) > HELD // 4:
            yield from flush()
    yield from flush()


def _filter(phrases: DataFrame) -> np.ndarray:
    """The filter's bits for some phrases; its size does not depend on them."""
    slots = phrases.select(F.shiftrightunsigned("phrase", 64 - FILTER_BITS).alias("slot"))
    found = (slots.selectExpr("shiftright(slot, 6) AS at", "shiftleft(1L, cast(slot & 63 AS int)) AS bit")
             .groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow())
    bits = np.zeros(1 << FILTER_BITS - 6, np.uint64)
    bits[found.column("at").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return bits


def _extended(texts: DataFrame, size: int, bits: np.ndarray, least: int, parts: int) -> DataFrame:
    """The frequent phrases of ``size`` words, from the stripes of those one word
    shorter: ``shorter``, ``next``, ``phrase`` and ``f``."""
    known = texts.sparkSession.sparkContext.broadcast(bits)

    def frequent(phrase: np.ndarray) -> np.ndarray:
        slot = phrase >> np.uint64(64 - FILTER_BITS)
        return known.value[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63)) & np.uint64(1) > 0

    def combined(held: list[np.ndarray]) -> np.ndarray:
        counters, totals = merged(np.concatenate(held))
        counters["count"] = totals
        return counters

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size_held = [], 0
        for batch in slices(batches, "t"):
            shorter, following = Words(batch).stripes(size, frequent)
            counters = np.zeros(len(shorter), _COUNTER)
            counters["phrase"], counters["next"], counters["count"] = shorter, following, 1
            held.append(counters)
            size_held += len(counters)
            if size_held >= HELD:
                held = [combined(held)]
                size_held = len(held[0])
                if size_held >= HELD // 2:
                    yield pack(held[0], _share(held[0]), parts)
                    held, size_held = [], 0
        if size_held:
            counters = combined(held)
            yield pack(counters, _share(counters), parts)

    def keep(found: np.ndarray) -> Iterator[pa.RecordBatch]:
        counters, totals = merged(found)
        kept = totals >= least
        counters, totals = counters[kept], totals[kept]
        columns = [counters["phrase"], counters["next"], _longer(counters["phrase"], counters["next"])]
        yield pa.RecordBatch.from_arrays([*[pa.array(np.ascontiguousarray(c).view(np.int64)) for c in columns], pa.array(totals)], ["shorter", "next", "phrase", "f"])

    return exchange(texts.mapInArrow(count, PACKED), _COUNTER, parts, keep, "shorter long, next long, phrase long, f long")


def _share(counters: np.ndarray) -> np.ndarray:
    """Where each counter of a stripe is merged."""
    return _longer(counters["phrase"], counters["next"] & np.uint64(SHARES - 1))


def phrase_counts(documents: DataFrame, least: int = 100, longest: int = LONGEST, text: str = "text", lang: str = "lang") -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words that occur ``least`` times or more
    in their language (``lang``, ``phrase``, ``size``, ``f``), and the number of
    words of each language (``lang``, ``n``)."""
    texts = documents.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.concat(F.coalesce(text, F.lit("")), F.lit("\n")).alias("t"))
    counted = staged(texts.mapInArrow(_single_words, "lang string, word string, phrase long, next long, f long")
                     .groupBy("lang", "word", "phrase", "next").agg(F.sum("f").alias("f")).filter((F.col("f") >= least) | F.col("word").isNull()))
    totals = counted.filter("word IS NULL AND f > 0").select("lang", F.col("f").alias("n"))
    words = counted.filter("word IS NOT NULL")
    total = totals.agg(F.sum("n")).first()[0] or 0
    parts = max(partitions(texts), -(-total // PART_WORDS))

    known = words.select("lang", "phrase", F.col("word").alias("words"), "f")
    levels, bits = [known.withColumn("size", F.lit(1))], _filter(known)
    for size in range(2, longest + 1):
        found = staged(_extended(texts, size, bits, least, parts))
        bits |= _filter(found)
        known = staged(found.join(known.select("lang", F.col("phrase").alias("shorter"), "words"), "shorter")
                       .join(words.select("lang", "next", "word"), ["lang", "next"])
                       .select("lang", "phrase", F.concat_ws(" ", "words", "word").alias("words"), "f"))
        levels.append(known.withColumn("size", F.lit(size)))
    every = levels[0]
    for level in levels[1:]:
        every = every.union(level)
    return every.select("lang", F.col("words").alias("phrase"), "size", "f"), totals


def collocations(documents: DataFrame, least: int = 100, longest: int = LONGEST, top: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """Each language's ``top`` phrases by how much more often they occur than
    their parts would meet by chance: ``lang``, ``rank``, ``phrase``, ``a``,
    ``l``, ``r``, ``n`` and ``score``.

    Phrases have 2 to ``longest`` words, stay within a piece of text between
    punctuation marks and line breaks, and occur ``least`` times or more (``a``).
    A phrase that is always part of the same longer one is left out. Of the cuts
    of a phrase into a first part (``l`` occurrences) and a rest (``r``), the one
    with the lowest ``floor(1000 * a * n / (l * r))`` counts, the first of equal
    ones; ``n`` is the number of words of the language. Equal scores are ranked by
    ``a``, then by the phrase.

    A-Z count as lower case. A null language is ``und``; null and empty texts have
    no words, repeated rows count again, other columns play no part. Without
    frequent phrases the result is empty.
    """
    phrases, totals = phrase_counts(documents, least, longest, text, lang)
    longer = phrases.filter("size > 1")
    inner = F.expr("explode(array(substring_index(phrase, ' ', size - 1), substring_index(phrase, ' ', 1 - size)))")
    most = longer.filter("size > 2").select("lang", inner.alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("most"))
    candidates = longer.join(most, ["lang", "phrase"], "left").filter("most IS NULL OR most < f")
    cuts = (candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .selectExpr("*", "substring_index(phrase, ' ', cut) AS first", "substring_index(phrase, ' ', cut - size) AS rest"))
    # Products may pass 64 bits; decimals of 16 digits keep them exact.
    score = F.expr("(f::decimal(16,0) * n::decimal(16,0) * 1000::decimal(4,0)) DIV (l::decimal(16,0) * r::decimal(16,0))")
    scored = (cuts.join(phrases.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
              .join(phrases.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
              .join(totals, "lang").withColumn("score", score)
              .groupBy("lang", "phrase", F.col("f").alias("a"), "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
              .select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score"))
    # Ranked in shares first, so that no task ranks all phrases of a language.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(SHARES))
    ranked = scored.withColumn("share", share).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).filter(F.col("rank") <= top)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
    return ranked.withColumn("rank", rank).filter(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
