"""Removing passages that occur more than once, by sorting suffixes.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts at
another place of any document. Sorting every suffix would ship each text many
times over, so only suffixes at anchors are sorted:

1. The anchor of a string is the place with the lowest hash among its first
   ``WINDOW`` places. Equal strings have it at equal places, and neighbouring
   strings mostly share it.
2. What every string of an anchor holds after it, the core, is counted by its
   hash. Suffixes whose core occurs once cannot match and stay where they are.
3. The others are sorted in runs, each with the bytes before the anchor at its
   end. A run is sent front-coded: for each suffix the length of the prefix that
   it shares with the one before, and the rest.
4. A tree of losers merges the runs that meet. It keeps each candidate's common
   prefix with the last winner, so it compares no byte twice: a longer common
   prefix wins unseen, and equal ones are compared from there on.
5. Among suffixes that share a core, the strings at each distance before the
   anchor are equal if the bytes before and after it are. Those found twice
   give the spans to remove.

Passages can also be measured in words: then a string of so many words goes too
if the same words follow each other elsewhere, however few bytes they have. Such
strings have anchors among their words, and those with a core that occurs again
are compared by the hash of all their words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .buffers import RollingHash, mix64, slices, text_bytes, word_ranges
from .packed import PACKED, exchange, pack, partitions
from .staging import staged

LENGTH = 400
WINDOW = 128
CORE = LENGTH - WINDOW
#: Bytes hashed to choose an anchor.
SEED = 16
#: Text bytes in one sorted run.
RUN_BYTES = 16 << 20
#: Places, a power of two, among which a string of words has its anchor.
WORD_WINDOW = 16
#: Bits of the fixed-size filter that tells which cores occur again.
FILTER_BITS = 26

#: Bits of a place in a text: Spark's texts have fewer than 2^31 bytes.
_PLACE_BITS = np.uint64(31)
_CORE = np.dtype([("core", ">u8"), ("again", "u1")])
_SPAN = np.dtype([("text", "<i8"), ("start", "<i4"), ("end", "<i4")])
_ORIGIN = np.dtype([("text", "<i8"), ("place", "<i4")])
_STRING = np.dtype([("words", "<u8"), ("text", "<i8"), ("start", "<i4"), ("end", "<i4")])
#: The core's hash, the bytes after it, those before the anchor from right to
#: left, and how many of both lie within the text.
_WIDTH = 8 + WINDOW + WINDOW - 1 + 2


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of all strings of all texts, the hash of each one's core and
    the text it lies in."""
    texts = np.flatnonzero(np.diff(offsets) >= LENGTH)
    if not len(texts):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), texts
    sums, places = RollingHash(data), np.arange(len(data) - SEED + 1)
    low = sums.of(places, places + SEED) >> _PLACE_BITS << _PLACE_BITS | places.astype(np.uint64)
    step = 1
    while step < WINDOW:
        low = np.minimum(low[:-step], low[step:])
        step *= 2
    chosen = (low & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    found = [np.unique(chosen[offsets[i]:offsets[i + 1] - LENGTH + 1]) for i in texts]
    place = np.concatenate(found)
    return place, sums.of(place, place + CORE), np.repeat(texts, [len(x) for x in found])


def _joined(hashes: np.ndarray, words: int) -> np.ndarray:
    """A hash of the ``words`` words from each place on."""
    total = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for j in range(words if len(total) else 0):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[j:j + len(total)]
    return mix64(total)


def word_strings(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All strings of ``words`` words that lie in one text: the text and bytes of
    each (text, start, end), its hash, the place of its anchor and the core's hash."""
    starts, ends, at = word_ranges(data, offsets)
    hashes, window = RollingHash(data).of(starts, ends), min(WORD_WINDOW, 1 << words.bit_length() - 1)
    core = _joined(hashes, words - window + 1)
    low, step = core >> _PLACE_BITS << _PLACE_BITS | np.arange(len(core), dtype=np.uint64), 1
    while step < window:
        low, step = np.minimum(low[:-step], low[step:]), 2 * step
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(at))
    first = np.flatnonzero(np.arange(len(text)) + words <= at[text + 1])
    anchor = (low[first] & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    return np.column_stack([text[first], starts[first], ends[first + words - 1]]), _joined(hashes, words)[first], anchor, core[anchor]


def suffixes(data: np.ndarray, offsets: np.ndarray, place: np.ndarray, core: np.ndarray, text: np.ndarray) -> np.ndarray:
    """A row of ``_WIDTH`` bytes for each anchor; places outside its text are 0."""
    before = np.minimum(place - offsets[text], WINDOW - 1)
    after = np.minimum(offsets[text + 1] - place - CORE, WINDOW)
    rows = np.zeros((len(place), _WIDTH), np.uint8)
    rows[:, :8] = core.astype(">u8").view(np.uint8).reshape(-1, 8)
    for first, step, count, limit in ((place + CORE, 1, after, WINDOW), (place - 1, -1, before, WINDOW - 1)):
        at = first[:, None] + step * np.arange(limit)
        column = 8 if step == 1 else 8 + WINDOW
        rows[:, column:column + limit] = np.where(np.arange(limit) < count[:, None], data[np.clip(at, 0, len(data) - 1)], 0)
    rows[:, -2], rows[:, -1] = before, after
    return rows


class Run:
    """A sorted run of distinct suffixes, front-coded, each with how often it
    occurs and where."""

    def __init__(self, data: bytes):
        size, origins = np.frombuffer(data, "<i8", 2)
        at = 16
        self.shared = np.frombuffer(data, "<u2", size, at).tolist()
        self.counts = np.frombuffer(data, "<i4", size, at := at + 2 * size).tolist()
        self.owners = np.frombuffer(data, "<i4", origins, at := at + 4 * size)
        self.origins = np.frombuffer(data, _ORIGIN, origins, at := at + 4 * origins)
        self._data, self._at, self._next, self.value = data, int(at + _ORIGIN.itemsize * origins), 0, b""

    def advance(self) -> int:
        """Read the next suffix; return what it shares with the one before, or
        -1 at the end."""
        if self._next == len(self.shared):
            self.value = None
            return -1
        shared = self.shared[self._next]
        end = self._at + _WIDTH - shared
        self.value = self.value[:shared] + self._data[self._at:end]
        self._at, self._next = end, self._next + 1
        return shared


def coded(rows: np.ndarray, origins: np.ndarray) -> tuple[np.ndarray, list]:
    """Sort suffixes into a run; return it as distinct rows and its parts."""
    distinct, owner, counts = np.unique(np.ascontiguousarray(rows).view(f"V{_WIDTH}").ravel(), return_inverse=True, return_counts=True)
    matrix = distinct.view(np.uint8).reshape(-1, _WIDTH)
    shared = np.zeros(len(matrix), np.int64)
    shared[1:] = (matrix[1:] != matrix[:-1]).argmax(1)
    order = np.lexsort((origins["place"], origins["text"], owner))
    owner, origins = owner[order], origins[order]
    new = np.ones(len(owner), bool)  # copies of a text in one run need one origin
    new[1:] = (owner[1:] != owner[:-1]) | (origins[1:] != origins[:-1])
    return matrix, [shared, counts, owner[new], origins[new]]


def pack_run(rows: np.ndarray, origins: np.ndarray, parts: int) -> pa.RecordBatch:
    """A run cut into ranges of core hashes, one front-coded block for each."""
    matrix, (shared, counts, owner, origins) = coded(rows, origins)
    core = np.ascontiguousarray(matrix[:, :8]).view(">u8").ravel().astype(np.uint64)
    part = ((core >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
    data = []
    for a, b in zip(starts, np.append(starts[1:], len(part))):
        own = shared[a:b].copy()
        own[0] = 0
        first, last = np.searchsorted(owner, (a, b))
        rest = matrix[a:b][np.arange(_WIDTH) >= own[:, None]]
        data.append(b"".join([np.array([b - a, last - first], "<i8").tobytes(), own.astype("<u2").tobytes(), counts[a:b].astype("<i4").tobytes(),
                              (owner[first:last] - a).astype("<i4").tobytes(), origins[first:last].tobytes(), rest.tobytes()]))
    return pa.RecordBatch.from_arrays([pa.array(part[starts], pa.int32()), pa.array(data, pa.binary())], ["part", "data"])


def merge(runs: list[Run]) -> Iterator[tuple[int, int, bytes]]:
    """All suffixes in order: the run each comes from, the length of its common
    prefix with the one before, and itself."""
    size = 1
    while size < len(runs):
        size *= 2
    common = [run.advance() for run in runs] + [-1] * (size - len(runs))
    values = [run.value for run in runs] + [None] * (size - len(runs))
    losers = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser then knows its prefix with the winner."""
        if common[a] != common[b]:
            return (a, b) if common[a] > common[b] else (b, a)
        if common[a] < 0:
            return a, b
        known = common[a]
        x, y = values[a][known:], values[b][known:]
        if x == y:
            common[b] = _WIDTH
            return a, b
        differ = int.from_bytes(x) ^ int.from_bytes(y)
        equal = _WIDTH - (differ.bit_length() + 7) // 8
        if x < y:
            common[b] = equal
            return a, b
        common[a] = equal
        return b, a

    def fill(node: int) -> int:
        if node >= size:
            return node - size
        winner, losers[node] = play(fill(2 * node), fill(2 * node + 1))
        return winner

    winner = fill(1)
    while common[winner] >= 0:
        yield winner, common[winner], values[winner]
        common[winner] = runs[winner].advance()
        values[winner] = runs[winner].value
        node = (winner + size) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


def matches(rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each distinct suffix, the least and the greatest distance before its
    anchor at which a string starts that occurs again; 1 and 0 if none does."""
    before, after = rows[:, -2].astype(np.int64), rows[:, -1].astype(np.int64)
    least, most = np.maximum(0, WINDOW - after), before.copy()
    alone = (counts < 2) | (least > most)
    least[alone], most[alone] = WINDOW, -1
    factor = np.uint64(0x9E3779B97F4A7C15)
    core = mix64(np.ascontiguousarray(rows[:, :8]).view(">u8").ravel().astype(np.uint64))
    right = np.zeros((WINDOW + 1, len(rows)), np.uint64)
    for i in range(WINDOW):
        right[i + 1] = (right[i] + rows[:, 8 + i] + np.uint64(1)) * factor
        right[i + 1] ^= right[i + 1] >> np.uint64(29)
    left = np.zeros(len(rows), np.uint64)
    for distance in range(WINDOW):
        if distance:
            left = (left + rows[:, 7 + WINDOW + distance] + np.uint64(1)) * factor
            left ^= left >> np.uint64(31)
        inside = np.flatnonzero((distance <= before) & (WINDOW - distance <= after))
        keys = mix64(core[inside] + mix64(left[inside]) * factor + right[WINDOW - distance, inside])
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        twice = inside[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]] if len(keys) else inside
        least[twice], most[twice] = np.minimum(least[twice], distance), np.maximum(most[twice], distance)
    return least, most


def repeated_spans(texts: DataFrame, words: int | None = None, by_bytes: bool = True) -> DataFrame:
    """For each text of ``texts`` (name long, t string; equal texts have equal
    names) with bytes to remove: ``name`` and ``spans``, the starts and ends of
    its maximal runs of such bytes, one after the other. With ``words``, repeated
    strings of so many words go too; without ``by_bytes`` only those do."""
    parts = partitions(texts)

    def cores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "t"):
            data, offsets = text_bytes(batch.column("t"))
            core = anchors(data, offsets)[1] if by_bytes else np.zeros(0, np.uint64)
            if words:
                _, _, place, own = word_strings(data, offsets, words)
                core = np.concatenate([core, own[np.unique(place, return_index=True)[1]]])
            core, counts = np.unique(core, return_counts=True)
            out = np.zeros(len(core), _CORE)
            out["core"], out["again"] = core, counts > 1
            yield pack(out, core, parts)

    def repeated(found: np.ndarray) -> Iterator[pa.RecordBatch]:
        core, times = found["core"].astype(np.uint64), found["again"] + 1
        order = np.argsort(core)
        core, times = core[order], times[order]
        starts = np.flatnonzero(np.concatenate([[True], core[1:] != core[:-1]]))
        bits = np.unique(core[starts][np.add.reduceat(times, starts) > 1] >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
        if len(bits):
            # Cores are dealt out by range: each task fills its own stretch.
            first = bits[0] // 8
            filled = np.zeros(8 * (bits[-1] // 8 - first + 1), bool)
            filled[bits - 8 * first] = True
            yield pa.RecordBatch.from_arrays([pa.array([first]), pa.array([np.packbits(filled).tobytes()])], ["first", "bits"])

    bits = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    for row in exchange(texts.select("t").mapInArrow(cores, PACKED), _CORE, parts, repeated, "first long, bits binary").toLocalIterator():
        own = np.frombuffer(row["bits"], np.uint8)
        bits[row["first"]:row["first"] + len(own)] |= own
    again = texts.sparkSession.sparkContext.broadcast(bits)

    def occurs_again(core: np.ndarray) -> np.ndarray:
        slot = core >> np.uint64(64 - FILTER_BITS)
        return again.value[(slot >> np.uint64(3)).astype(np.int64)] >> (np.uint8(7) - (slot & np.uint64(7)).astype(np.uint8)) & 1 > 0

    def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, origins, size = [], [], 0
        for batch in slices(batches, "t"):
            data, offsets = text_bytes(batch.column("t"))
            place, core, text = anchors(data, offsets)
            keep = occurs_again(core)
            place, core, text = place[keep], core[keep], text[keep]
            origin = np.zeros(len(place), _ORIGIN)
            origin["text"], origin["place"] = batch.column("name").to_numpy()[text], place - offsets[text]
            rows.append(suffixes(data, offsets, place, core, text))
            origins.append(origin)
            size += len(data)
            if size >= RUN_BYTES:
                if sum(map(len, rows)):
                    yield pack_run(np.concatenate(rows), np.concatenate(origins), parts)
                rows, origins, size = [], [], 0
        if sum(map(len, rows)):
            yield pack_run(np.concatenate(rows), np.concatenate(origins), parts)

    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_part: dict[int, list[Run]] = {}
        for batch in batches:
            for part, data in zip(batch.column("part").to_pylist(), batch.column("data").to_pylist()):
                by_part.setdefault(part, []).append(Run(data))
        for own in by_part.values():
            groups, distinct, counts = [[] for _ in own], [], []
            taken = [0] * len(own)
            for run, common, value in merge(own):
                if common < _WIDTH:
                    distinct.append(value)
                    counts.append(0)
                counts[-1] += own[run].counts[taken[run]]
                taken[run] += 1
                groups[run].append(len(counts) - 1)
            least, most = matches(np.frombuffer(b"".join(distinct), np.uint8).reshape(-1, _WIDTH), np.array(counts))
            for run, group in zip(own, groups):
                group = np.array(group)[run.owners]
                hit = least[group] <= most[group]
                out = np.zeros(hit.sum(), _SPAN)
                out["text"] = run.origins["text"][hit]
                out["start"] = run.origins["place"][hit] - most[group][hit]
                out["end"] = run.origins["place"][hit] - least[group][hit] + LENGTH
                if len(out):
                    yield pack(out, mix64(out["text"]), parts)

    def strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "t"):
            data, offsets = text_bytes(batch.column("t"))
            where, hashes, _, core = word_strings(data, offsets, words)
            keep = occurs_again(core)
            text, start, end = where[keep].T
            out = np.zeros(len(text), _STRING)
            out["words"], out["text"] = hashes[keep], batch.column("name").to_numpy()[text]
            out["start"], out["end"] = start - offsets[text], end - offsets[text]
            if len(out):
                yield pack(out, out["words"], parts)

    def equal(found: np.ndarray) -> Iterator[pa.RecordBatch]:
        found = found[np.argsort(found["words"])]
        same = found["words"][1:] == found["words"][:-1]
        found = found[np.concatenate([same, [False]]) | np.concatenate([[False], same])]
        out = np.zeros(len(found), _SPAN)
        for name in _SPAN.names:
            out[name] = found[name]
        if len(out):
            yield pack(out, mix64(out["text"]), parts)

    def unite(found: np.ndarray) -> Iterator[pa.RecordBatch]:
        found = found[np.lexsort((found["start"], found["text"]))]
        # Spans of one text that touch become one: the furthest end so far,
        # counted on from text to text, lies before a new span's start.
        first = np.concatenate([[True], found["text"][1:] != found["text"][:-1]])
        base = np.cumsum(first) << 32
        reach = np.maximum.accumulate(base + found["end"])
        new = np.ones(len(found), bool)
        new[1:] = (base + found["start"])[1:] > reach[:-1]
        starts = np.flatnonzero(new)
        ends = (reach - base)[np.append(starts[1:], len(found)) - 1]
        flat = np.column_stack([found["start"][starts], ends]).astype(np.int32).ravel()
        texts = np.flatnonzero(first[starts])
        offsets = np.append(2 * texts, len(flat)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(found["text"][starts][texts]), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))], ["name", "spans"])

    found = []
    if by_bytes:
        found.append(texts.select("name", "t").mapInArrow(runs, PACKED).repartition(parts, "part").mapInArrow(meet, PACKED))
    if words:
        found.append(exchange(texts.select("name", "t").mapInArrow(strings, PACKED), _STRING, parts, equal))
    spans = found[0].union(found[1]) if len(found) > 1 else found[0]
    return exchange(spans, _SPAN, parts, unite, "name long, spans array<int>")


def mark_repeats(documents: DataFrame, text: str = "text", into: str = "spans", words: int | None = None) -> DataFrame:
    """``documents`` with a column ``into``: the starts and ends, in UTF-8
    bytes, of the runs to remove from ``text``, or null if there are none. A
    null text or one shorter than ``LENGTH`` bytes has none. A repeated row is
    another place of all its strings. With ``words``, strings of so many words
    that occur again are removed too, also if they are shorter than that."""
    name = F.xxhash64(F.col(text))
    spans = staged(repeated_spans(documents.select(name.alias("name"), F.col(text).alias("t")), words))
    columns = [F.col(f"d.`{c}`") for c in documents.columns if c != into]
    # The spans grow with the texts: they are never sent to every task.
    joined = documents.alias("d").join(spans.alias("s").hint("merge"), F.xxhash64(F.col(f"d.`{text}`")) == F.col("s.name"), "left")
    return joined.select(*columns, F.col("s.spans").alias(into))


def repeated_word_passages(documents: DataFrame, words: int, text: str = "text") -> DataFrame:
    """``name`` (the text's ``xxhash64``) and ``n_passages`` of every text with
    passages of ``words`` words or more that occur elsewhere too, however few bytes
    they have. Passages that overlap or touch count as one."""
    spans = staged(repeated_spans(documents.select(F.xxhash64(F.col(text)).alias("name"), F.col(text).alias("t")), words, by_bytes=False))
    return spans.select("name", (F.array_size("spans") / 2).cast("long").alias("n_passages"))


def _kept(text: pd.Series, spans: pd.Series) -> pd.Series:
    def cut(value: str | None, found: np.ndarray | None) -> bytes:
        data = b"" if value is None else value.encode()
        if found is None:
            return data
        edges = [0, *found.tolist(), len(data)]
        return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))

    return pd.Series([cut(*x) for x in zip(text, spans)], dtype=object)


def kept_bytes(text: Column, spans: Column) -> Column:
    """The bytes of a text outside the spans; a null text has none. A span may
    end within a character."""
    return F.pandas_udf(_kept, "binary")(text, spans)


def kept_text(text: Column, spans: Column) -> Column:
    """The text outside the spans, without the characters that a span's end
    cuts in two; a null text stays null."""

    def whole(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else k.decode(errors="ignore") for t, k in zip(texts, _kept(texts, found))], dtype=object)

    return F.pandas_udf(whole, "string")(text, spans)
