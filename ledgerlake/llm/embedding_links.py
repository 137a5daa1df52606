"""Near-duplicate embeddings by Euclidean p-stable hashing.

Random projections of the normalised vectors, shifted and cut into steps, put
vectors that lie close together into the same bucket of one of several
tables. Within a bucket every pair is checked by its exact cosine. Equal
vectors are one node, and a crowded bucket is split into blocks of which every
pair is taken, so that no task holds more than two blocks at a time.

At the default settings two vectors with a cosine of 0.93 meet in at least one
table with probability 0.99, closer ones more surely.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .buffers import mix64
from .components import connected
from .packed import partitions
from .staging import staged

COSINE = 0.93
TABLES, PROJECTIONS, STEP = 24, 8, 1.5
#: Nodes in one block of a crowded bucket, and the size of the table that holds
#: the crowded buckets' numbers of blocks.
BLOCK_NODES = 1024
CROWDED_BITS = 20


def buckets(vectors: np.ndarray, tables: int = TABLES, projections: int = PROJECTIONS, step: float = STEP) -> np.ndarray:
    """For each unit vector its bucket in every table, as 64-bit hashes."""
    random = np.random.Generator(np.random.PCG64(vectors.shape[1]))
    directions = random.standard_normal((vectors.shape[1], tables * projections))
    shifts = random.uniform(0, step, tables * projections)
    steps = np.floor((vectors @ directions + shifts) / step).astype(np.int64).view(np.uint64).reshape(-1, tables, projections)
    out = np.broadcast_to(np.arange(tables, dtype=np.uint64), steps.shape[:2]) + np.uint64(vectors.shape[1] << 16)
    for j in range(projections):
        out = mix64(out * np.uint64(0x9E3779B97F4A7C15) + steps[:, :, j])
    return out


def pairs(vectors: np.ndarray, sides: np.ndarray, across: bool, keys: np.ndarray, table: int, copies: np.ndarray,
          cosine: float = COSINE) -> tuple[np.ndarray, np.ndarray]:
    """For each unit vector of a bucket, the copies linked to it for the first
    time in this table, and the first vector that links lead to.

    ``sides`` are the vectors' blocks: ``across`` two of them, only pairs from
    one to the other are new, even if only one has vectors. ``keys`` are the buckets in the tables before this one.
    """
    rows = len(vectors)
    near, links = np.zeros((rows, rows), bool), np.zeros(rows, np.int64)
    for a in range(0, rows, 64):
        hit = vectors[a:a + 64] @ vectors.T >= cosine
        if across:
            hit &= sides[a:a + 64, None] != sides
        hit[np.arange(len(hit)), np.arange(a, a + len(hit))] = False
        near[a:a + 64] = hit
        i, j = np.nonzero(hit)
        first = ~(keys[i + a, :table] == keys[j, :table]).any(1)
        links[a:a + 64] = np.bincount(i[first], copies[j[first]], len(hit))
    label = np.arange(rows)
    while near.any():
        least = np.minimum(label, np.where(near, label, rows).min(1))
        if (least == label).all():
            break
        label = least
    return links, label


def link(embeddings: DataFrame, cosine: float = COSINE, vector: str = "embedding", group: str = "label", key: str = "vec_id") -> DataFrame:
    """``key``, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest ``key``, an integer, that links lead to) and ``kept`` (whether
    that is its own) of every vector.

    Vectors link when their groups are equal and not null and their cosine is
    at least ``cosine``. Those that are null, zero, or hold a null or a value
    that is not finite link with nothing, nor do those of unequal length.
    """
    spark = embeddings.sparkSession
    parts = partitions(embeddings)
    values = F.col(vector).cast("array<double>")
    norm = F.aggregate(values, F.lit(0.0), lambda a, x: a + x * x)
    sound = F.col(group).isNotNull() & (norm > 0) & (norm < float("inf"))
    rows = embeddings.select(F.col(key).cast("long").alias("k"), F.when(sound, F.xxhash64(group, values)).alias("node"),
                             F.when(sound, values).alias("v"), F.col(group).alias("g"))
    nodes = rows.filter("node is not null").groupBy("node").agg(
        F.count(F.lit(1)).alias("copies"), F.first("v").alias("v"), F.xxhash64(F.first("g")).alias("g"))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch.column("v").offsets.to_numpy())
            groups = batch.column("g").to_numpy().view(np.uint64)
            for length in np.unique(lengths):
                mine = pa.array(np.flatnonzero(lengths == length))
                part = batch.take(mine)
                unit = part.column("v").flatten().to_numpy().reshape(-1, length)
                unit = unit / np.abs(unit).max(1, keepdims=True)
                unit = unit / np.sqrt((unit * unit).sum(1, keepdims=True))
                places = mix64(buckets(unit) ^ groups[mine.to_numpy()][:, None])
                yield pa.RecordBatch.from_arrays(
                    [part.column("node"), part.column("copies"), pa.array([x.tobytes() for x in unit]), pa.array([x.tobytes() for x in places]),
                     pa.array(list(places.view(np.int64)), pa.list_(pa.int64()))], ["node", "copies", "unit", "places", "buckets"])

    placed = staged(nodes.mapInArrow(place, "node long, copies long, unit binary, places binary, buckets array<long>"))
    slot = F.shiftrightunsigned("bucket", 64 - CROWDED_BITS).cast("int").alias("slot")
    crowded = (placed.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().filter(F.col("count") > BLOCK_NODES)
               .groupBy(slot).agg(F.max("count").alias("n")).toPandas())
    counts = np.ones(1 << CROWDED_BITS, np.int32)
    counts[crowded["slot"].to_numpy(int)] = -(-crowded["n"].to_numpy(int) // BLOCK_NODES)
    shared = spark.sparkContext.broadcast(counts)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = np.frombuffer(b"".join(batch.column("places").to_pylist()), np.uint64).reshape(batch.num_rows, -1)
            names = batch.column("node").to_numpy().view(np.uint64)
            for table, bucket in enumerate(places.T):
                blocks = shared.value[(bucket >> np.uint64(64 - CROWDED_BITS)).astype(int)]
                side = (mix64(names) % blocks.astype(np.uint64)).astype(np.int64)
                row = np.repeat(np.arange(len(names)), blocks)
                other = np.arange(len(row)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
                low, high = np.minimum(side[row], other), np.maximum(side[row], other)
                block = mix64(bucket[row] + (low << 20 | high).astype(np.uint64)).view(np.int64)
                part = batch.select(["node", "copies", "unit", "places"]).take(pa.array(row))
                yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(np.full(len(row), table, np.int32)), pa.array(side[row]), pa.array(low != high), *part.columns],
                                                 ["block", "tab", "side", "across", "node", "copies", "unit", "places"])

    def check(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            held = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            ids = held.column("block").to_numpy()
            cut = int(np.searchsorted(ids, ids[-1]))
            rest = held.slice(cut)
            yield from compare(held.slice(0, cut))
        if rest is not None:
            yield from compare(rest)

    def compare(held: pa.Table) -> Iterator[pa.RecordBatch]:
        ids = held.column("block").to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]])) if len(ids) else np.zeros(0, int)
        ends = np.append(starts[1:], len(ids))
        out = []
        for a, b in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist()):
            part = held.slice(a, b - a)
            unit = np.frombuffer(b"".join(part.column("unit").to_pylist()), np.float64).reshape(b - a, -1)
            places = np.frombuffer(b"".join(part.column("places").to_pylist()), np.uint64).reshape(b - a, -1)
            names = part.column("node").to_numpy()
            links, label = pairs(unit, part.column("side").to_numpy(), part.column("across")[0].as_py(), places,
                                 part.column("tab")[0].as_py(), part.column("copies").to_numpy(), cosine)
            some = (links > 0) | (label != np.arange(b - a))
            out.append((names[some], links[some], names[label[some]]))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], ["node", "links", "root"])

    dealt = placed.mapInArrow(deal, "block long, tab int, side long, across boolean, node long, copies long, unit binary, places binary")
    found = staged(dealt.repartition(parts, "block").sortWithinPartitions("block").mapInArrow(check, "node long, links long, root long"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    grouped = (rows.filter("node is not null").select("k", "node").join(placed.select("node", "copies"), "node")
               .join(links, "node", "left").join(components, "node", "left")
               .select("k", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "node").alias("root")))
    least = grouped.groupBy("root").agg(F.min("k").alias("least"))
    alone = rows.filter("node is null").select("k", F.lit(0).cast("long"), F.col("k"))
    return (grouped.join(least, "root").select("k", "n", "least").union(alone)
            .toDF(key, "n_links", "component_id").withColumn("kept", F.col(key) == F.col("component_id")))
