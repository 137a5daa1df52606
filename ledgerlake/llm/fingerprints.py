"""Document fingerprints from closed syncmers.

A run of ``ANCHOR_BYTES`` bytes is an anchor if the smallest hash among its
shorter runs lies at its first or last place. That depends on nothing outside
the run, so an edit moves only the anchors it touches, and every stretch of
text keeps some. A fingerprint holds the anchors with hashes below a threshold,
so that it grows with the text, but at least the lowest ones of a short text, and
their places; two texts are alike as far as their anchors match at one offset.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .buffers import RollingHash, slices, text_bytes
from .packed import partitions

INNER_BYTES = 9
#: Inner runs in an anchor, a power of two.
PLACES = 16
ANCHOR_BYTES = INNER_BYTES + PLACES - 1
#: Anchors that a fingerprint keeps at least, if the text has them, and the hash
#: below which it keeps all: one in 16, or one for about 128 bytes.
KEPT = 48
THRESHOLD = 1 << 28
#: How far the offsets of matching anchors may differ, as a share of the text.
DRIFT = 0.1
#: Ranges of documents for each partition, to even out their sizes.
RANGES = 4

_ANCHOR = np.dtype([("hash", "<u4"), ("place", "<u4")])


def fingerprints(texts: pa.Array) -> list[np.ndarray]:
    """The fingerprint of each text, by hash. A text shorter than an anchor has
    itself as its only one; an empty or null text has none."""
    data, offsets = text_bytes(texts)
    sums, lengths = RollingHash(data), np.diff(offsets)
    starts = np.arange(max(0, len(data) - ANCHOR_BYTES + 1))
    if len(starts):
        inner = np.arange(len(data) - INNER_BYTES + 1)
        hashes = sums.of(inner, inner + INNER_BYTES)
        least, step = hashes, 1
        while step < PLACES:
            least, step = np.minimum(least[:-step], least[step:]), 2 * step
        edge = (least == hashes[:len(least)]) | (least == hashes[PLACES - 1:])
        starts = np.flatnonzero(edge)
        owner = np.searchsorted(offsets, starts, "right") - 1
        inside = starts + ANCHOR_BYTES <= offsets[owner + 1]
        starts = starts[inside]
    anchors = np.zeros(len(starts), _ANCHOR)
    anchors["hash"] = sums.of(starts, starts + ANCHOR_BYTES) >> np.uint64(32)
    at = np.searchsorted(starts, offsets)
    anchors["place"] = starts - np.repeat(offsets[:-1], np.diff(at))
    whole = sums.of(offsets[:-1], offsets[1:]) >> np.uint64(32)
    out = []
    for i, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
        if a == b:
            # Too short for an anchor, or one repeated pattern without an edge.
            out.append(np.array([(whole[i], 0)] if lengths[i] else [], _ANCHOR))
            continue
        own = anchors[a:b]
        values, first = np.unique(own["hash"], return_index=True)
        out.append(own[first[:max(KEPT, np.searchsorted(values, THRESHOLD))]])
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share, 0 to 1, of the anchors of two texts that match at about the
    same offset. Two empty texts are alike, an empty and another are not."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    common, i, j = np.intersect1d(a["hash"], b["hash"], assume_unique=True, return_indices=True)
    union = np.union1d(a["hash"], b["hash"])
    for own in (a, b):
        if len(own) >= KEPT:  # beyond that only the other's anchors would be known
            union = union[union <= max(own["hash"][-1], THRESHOLD - 1)]
    known = common <= union[-1]
    if not known.any():
        return 0.0
    offset = a["place"][i[known]].astype(np.int64) - b["place"][j[known]]
    span = max(a["place"].max(), b["place"].max()) + ANCHOR_BYTES
    shared = (np.abs(offset - np.median(offset)) <= DRIFT * span).sum() / len(union)
    return float(2 * shared / (1 + shared))


def _text(anchors: np.ndarray) -> str:
    return base64.b64encode(anchors.tobytes()).decode()


def edited(text: str, other: str) -> str:
    """``text`` with its second half replaced by the start of ``other``."""
    half = len(text) // 2
    return text[:len(text) - half] + other[:half]


def compare_with_next(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Fingerprints of every whole text and of its edited text, in which the
    start of the next document replaces the second half.

    The next document is the one with the next lower ``key`` (an integer), the
    first again after the last; rows with equal keys follow each other by their
    text, and a null key counts as the lowest. Returns ``key``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``
    and ``near_next``. A null text counts as an empty one.

    The documents are cut into ranges of keys. Each range also gets the first
    document of the next one, so that all ranges can be worked on at once.
    """
    parts = partitions(documents)
    rows = documents.select(F.col(key).cast("long").alias("k"), F.coalesce(text, F.lit("")).alias("t"))
    order = F.coalesce("k", F.lit(-2**63))
    cuts = sorted(set(rows.filter("k is not null").approxQuantile("k", [i / (RANGES * parts) for i in range(1, RANGES * parts)], 0.1 / (RANGES * parts))))
    place = F.size(F.filter(F.array(*[F.lit(int(c)) for c in cuts]).cast("array<long>"), lambda c: c >= order))
    firsts = {r["place"]: r["first"] for r in rows.groupBy(place.alias("place")).agg(F.max(order).alias("first")).collect()}
    full = sorted(firsts)
    # A range's first document is also the next of the last in the range before.
    lent = F.create_map(*[F.lit(x) for i, p in enumerate(full) for x in (p, full[i - 1])]) if full else F.create_map(F.lit(0), F.lit(0))
    first = F.create_map(*[F.lit(x) for p in full for x in (p, firsts[p])]) if full else F.create_map(F.lit(0), F.lit(0))
    own = F.struct(F.col("place"), F.lit(False).alias("lent"))
    both = F.array(own, F.struct(lent[F.col("place")].alias("place"), F.lit(True).alias("lent")))
    dealt = (rows.withColumn("place", place).withColumn("to", F.explode(F.when(order == first[F.col("place")], both).otherwise(F.array(own))))
             .select("to.place", "to.lent", "k", "t").repartition(parts, "place")
             .sortWithinPartitions("place", "lent", F.col("k").desc_nulls_last(), "t"))
    names = ["k", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compare(held: pa.Table) -> pa.RecordBatch:
        """Rows but for the last, each with the row after it."""
        texts = held.column("t").to_pylist()
        changed = [edited(a, b) for a, b in zip(texts, texts[1:])]
        prints, others = fingerprints(pa.array(texts)), fingerprints(pa.array(changed, pa.string()))
        keep = [i for i, lent in enumerate(held.column("lent").to_pylist()[:-1]) if not lent]
        keys = held.column("k").to_pylist()
        values = [(keys[i], len(texts[i]), hashlib.sha256(changed[i].encode()).hexdigest(), _text(prints[i]), _text(others[i]),
                   likeness(prints[i], others[i]), likeness(prints[i], prints[i + 1])) for i in keep]
        kinds = [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(list(zip(*values)) or [[]] * 7, kinds)], names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = []
        for batch in slices(batches, "t"):
            held = pa.Table.from_batches([*last, batch])
            last = [batch.slice(batch.num_rows - 1)]
            yield compare(held)

    kinds = "k long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return dealt.mapInArrow(run, kinds).withColumnRenamed("k", key)
