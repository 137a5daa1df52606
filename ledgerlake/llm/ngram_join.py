"""Near-duplicate documents: an exact Jaccard join of word-shingle sets.

Two documents link when their sets of shingles overlap enough. The overlaps
are those of the product of the document by n-gram incidence matrix with its
transpose, and bounds on the sizes keep that product small:

1. Documents with equal sets become one row of the matrix.
2. A linked pair shares an n-gram among the rarest of each: with ``n`` n-grams
   and a similarity of 0.8, among the ``n - ceil(0.8 n) + 1`` rarest. Rows that
   share none there are never compared. How rare an n-gram is gets counted over
   all documents, for those whose hash is low; the others come last, by hash.
3. Of the rows that share one, sizes and sketches rule out most that do not link.
   A sketch has a bit for each part of the hashes, set if the row has an odd number
   of n-grams there, so two rows differ in at least as many n-grams as their
   sketches differ in bits. Without it, chance ties would join ever more of a
   growing collection into one group.
4. Rows that the remaining ties lead to form a group. A group's product is taken in
   blocks of rows that accumulate overlap counts against the rows not yet
   linked, and pairs below the bound of their sizes are dropped. A group too
   large for one task is cut into blocks, and every pair of blocks is taken.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .buffers import SHINGLE_WORDS, mix64, shingle_sets, slices, text_bytes
from .components import connected
from .packed import PACKED, exchange, pack, partitions
from .staging import staged

#: Least similarity of a link, in hundredths.
SIMILARITY = 80
#: N-grams whose frequency is counted: those with the lowest hashes.
COUNTED_SHARE = 0.25
#: N-grams of one block of a group, and overlap counts kept at once.
BLOCK_NGRAMS = 2_000_000
PRODUCT_CELLS = 4_000_000
#: Rows that share an n-gram from which on their sketches are compared as arrays.
MANY_ROWS = 48
#: Bits of the shortest and the longest sketch, as powers of two.
SKETCH_BITS = (8, 13)
#: Size of the filter that tells which documents take part in the product.
FILTER_BITS = 22

_COUNTED = np.uint64(int(COUNTED_SHARE * 2**64))
_ENTRY = np.dtype([("ngram", "<u8"), ("row", "<u8"), ("spare", "<i2")])
_COUNT = np.dtype([("row", "<u8"), ("ngram", "<u8"), ("rows", "<u4"), ("spare", "<i2")])


def _rows(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A row's name: a hash of its set of n-grams."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix64(hashes), dtype=np.uint64)])
    return mix64(sums[at[1:]] - sums[at[:-1]] + np.diff(at).astype(np.uint64))


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs of equal values of a sorted array."""
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)
    return starts, np.diff(np.append(starts, len(values)))


def sketches(hashes: np.ndarray, at: np.ndarray) -> list[bytes]:
    """For each set of hashes, the parity of their number in each part of the hash
    range. A larger set has more parts, twice as many at each step."""
    steps = np.ceil(np.log2(np.maximum(np.diff(at), 1) * 0.75)).astype(np.int64)
    bits = np.int64(1) << np.clip(steps, *SKETCH_BITS)
    ends = np.cumsum(bits)
    places = np.repeat(ends - bits, np.diff(at)) + (hashes & np.repeat(bits - 1, np.diff(at)).astype(np.uint64)).astype(np.int64)
    odd = np.packbits((np.bincount(places, minlength=bits.sum()) & 1).astype(bool), bitorder="little").tobytes()
    return [odd[(end - n) // 8:end // 8] for end, n in zip(ends.tolist(), bits.tolist())]


def may_link(a: tuple[int, int, int, int], b: tuple[int, int, int, int], percent: int = SIMILARITY) -> bool:
    """Whether two rows, given as name, size, sketch and its bits, can be similar
    enough. Never false for rows that are."""
    _, n, x, x_bits = a
    _, m, y, y_bits = b
    if 100 * n < percent * m or 100 * m < percent * n:
        return False
    while x_bits > y_bits:
        x_bits //= 2
        x = (x ^ (x >> x_bits)) & ((1 << x_bits) - 1)
    while y_bits > x_bits:
        y_bits //= 2
        y = (y ^ (y >> y_bits)) & ((1 << y_bits) - 1)
    return (100 + percent) * (x ^ y).bit_count() <= (100 - percent) * (n + m)


def ties(rows: list[tuple[int, int, int, int]], percent: int = SIMILARITY) -> Iterator[tuple[int, int]]:
    """Ties that connect all of ``rows`` that may link. Rows that are reached are not
    compared again, so that a dense cluster costs one pass."""
    if len(rows) >= MANY_ROWS:
        yield from _ties_of_many(rows, percent)
        return
    while len(rows) > 1:
        reached, rows = [rows[0]], rows[1:]
        for row in reached:
            if not rows:
                break
            far = []
            for other in rows:
                if may_link(row, other, percent):
                    reached.append(other)
                    yield other[0], row[0]
                else:
                    far.append(other)
            rows = far


def _ties_of_many(rows: list[tuple[int, int, int, int]], percent: int) -> Iterator[tuple[int, int]]:
    """``ties`` that compares a row with all others of a fitting size at once."""
    rows = sorted(rows, key=lambda row: (row[3], row[1]))
    size = np.array([row[1] for row in rows])
    starts, lengths = _runs(np.array([row[3] for row in rows]))
    spans = [(a, a + n, rows[a][3] // 64) for a, n in zip(starts.tolist(), lengths.tolist())]
    # The sketches of each length, and folded to those of shorter ones when needed.
    folded = {(a, width): np.frombuffer(b"".join(row[2].to_bytes(8 * width, "little") for row in rows[a:b]), "<u8").reshape(-1, width)
              for a, b, width in spans}

    def sketch(a: int, width: int, wanted: int) -> np.ndarray:
        if (a, wanted) not in folded:
            wider = sketch(a, width, 2 * wanted)
            folded[a, wanted] = wider[:, :wanted] ^ wider[:, wanted:]
        return folded[a, wanted]

    free = np.ones(len(rows), bool)
    for own_a, own_b, own_width in spans:
        for seed in range(own_a, own_b):
            if not free[seed]:
                continue
            free[seed] = False
            reached = [(seed, own_a, own_width)]
            for row, first, width in reached:
                n = int(size[row])
                for a, b, other in spans:
                    low = a + int(np.searchsorted(size[a:b], -(-percent * n // 100), "left"))
                    high = a + int(np.searchsorted(size[a:b], 100 * n // percent, "right"))
                    near = low + np.flatnonzero(free[low:high])
                    if not len(near):
                        continue
                    both = min(width, other)
                    apart = np.bitwise_count(sketch(a, other, both)[near - a] ^ sketch(first, width, both)[row - first]).sum(1, np.int64)
                    near = near[(100 + percent) * apart <= (100 - percent) * (n + size[near])]
                    free[near] = False
                    reached += [(i, a, other) for i in near.tolist()]
                    yield from ((rows[i][0], rows[row][0]) for i in near.tolist())


def linked(sizes: np.ndarray, columns: np.ndarray, at: np.ndarray, percent: int = SIMILARITY) -> np.ndarray:
    """For each row of a sparse matrix, the first row that links lead to.

    ``columns[at[i]:at[i + 1]]`` are the columns of row ``i``. Blocks of rows
    are multiplied by the rows that nothing has reached yet; rows that are
    reached leave the matrix, so that a dense cluster costs one pass.
    """
    rows = len(sizes)
    label = np.full(rows, -1)
    owner = np.repeat(np.arange(rows), np.diff(at))
    by_column = np.argsort(columns, kind="stable")
    column_of, row_of = columns[by_column], owner[by_column]
    gone = 0
    for seed in range(rows):
        if label[seed] >= 0:
            continue
        label[seed] = seed
        gone += 1
        waiting = [seed]
        while waiting and gone < rows:
            if 2 * gone > rows - len(waiting) and len(row_of):
                stay = label[row_of] < 0
                if 2 * stay.sum() < len(stay):
                    column_of, row_of = column_of[stay], row_of[stay]
            width = max(1, PRODUCT_CELLS // rows)
            block, waiting = waiting[:width], waiting[width:]
            mine = np.concatenate([columns[at[i]:at[i + 1]] for i in block])
            which = np.repeat(np.arange(len(block)), [at[i + 1] - at[i] for i in block])
            first, last = np.searchsorted(column_of, mine, "left"), np.searchsorted(column_of, mine, "right")
            overlaps = np.zeros(len(block) * rows, np.int64)
            ends = np.cumsum(last - first)
            a = 0
            while a < len(mine):
                b = max(a + 1, int(np.searchsorted(ends, (ends[a - 1] if a else 0) + PRODUCT_CELLS, "right")))
                n = (last - first)[a:b]
                places = np.repeat(first[a:b] - np.cumsum(n) + n, n) + np.arange(n.sum())
                overlaps += np.bincount(np.repeat(which[a:b], n) * rows + row_of[places], minlength=len(overlaps))
                a = b
            overlaps = overlaps.reshape(len(block), rows)
            union = sizes[block][:, None] + sizes[None] - overlaps
            new = np.flatnonzero(((100 * overlaps >= percent * union) & (overlaps > 0)).any(0) & (label < 0))
            label[new] = seed
            gone += len(new)
            waiting += new.tolist()
    return label


def join(documents: DataFrame, percent: int = SIMILARITY, words: int = SHINGLE_WORDS,
         text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``n_shingles`` (distinct shingles of the whole text) and
    ``component_id``, the smallest ``key`` (an integer) that links lead to, the
    document's own included. A null text or one without words has no shingles
    and no links. Repeated rows are copies of each other.
    """
    spark = documents.sparkSession
    parts = partitions(documents)
    docs = documents.select(F.col(key).cast("long").alias("k"), F.col(text).alias("t"))

    def members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "t"):
            hashes, at = shingle_sets(*text_bytes(batch.column("t")), words)
            yield pa.RecordBatch.from_arrays([batch.column("k"), pa.array(np.diff(at)), pa.array(_rows(hashes, at).view(np.int64)),
                                              pa.array(sketches(hashes, at), pa.binary())], ["k", "n", "row", "sketch"])

    def entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "t"):
            hashes, at = shingle_sets(*text_bytes(batch.column("t")), words)
            names, first = np.unique(_rows(hashes, at), return_index=True)
            size = np.diff(at)[first]
            needed = size + size * percent // -100 + 1
            low = np.concatenate([[0], np.cumsum(hashes < _COUNTED)])
            counted = low[at[first + 1]] - low[at[first]]
            taken = np.where(size > 0, np.maximum(needed, counted), 0)
            out = np.zeros(taken.sum(), _ENTRY)
            out["ngram"] = hashes[np.repeat(at[first] - np.cumsum(taken) + taken, taken) + np.arange(taken.sum())]
            out["row"] = np.repeat(names, taken)
            out["spare"] = np.repeat(np.clip(needed - counted, -32768, 32767), taken)
            yield pack(out, mix64(out["ngram"]), parts)

    def count(found: np.ndarray) -> Iterator[pa.RecordBatch]:
        found = np.unique(found)  # equal sets from several tasks
        starts, lengths = _runs(found["ngram"])
        rows = np.repeat(lengths, lengths)
        found, rows = found[rows > 1], rows[rows > 1]
        out = np.zeros(len(found), _COUNT)
        for name in ("row", "ngram", "spare"):
            out[name] = found[name]
        out["rows"] = np.where(found["ngram"] < _COUNTED, rows, 2**32 - 1)
        yield pack(out, out["row"], parts)

    def select(found: np.ndarray) -> Iterator[pa.RecordBatch]:
        found = found[np.lexsort((found["ngram"], found["rows"], found["row"]))]
        starts, lengths = _runs(found["row"])
        counted = np.add.reduceat(found["ngram"] < _COUNTED, starts) if len(starts) else lengths
        # The rarest are the counted n-grams that no other row has, then these.
        needed = np.where(found["spare"][starts] > 0, lengths, counted + found["spare"][starts])
        found = found[np.arange(len(found)) - np.repeat(starts, lengths) < np.repeat(needed, lengths)]
        yield pa.RecordBatch.from_arrays([pa.array(found["ngram"].view(np.int64)), pa.array(found["row"].view(np.int64))], ["ngram", "row"])

    def tie(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple[int, int]]:
            ngram, rows = None, []
            for batch in batches:
                for shared, row, n, sketch in zip(*(batch.column(c).to_pylist() for c in ("ngram", "row", "n", "sketch"))):
                    if shared != ngram:
                        yield from ties(rows, percent)
                        ngram, rows = shared, []
                    rows.append((row, n, int.from_bytes(sketch, "little"), 8 * len(sketch)))
            yield from ties(rows, percent)

        for some in batched(found(), 100_000):
            pairs = np.unique(np.array(some, np.int64), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(pairs[:, 0])), pa.array(np.ascontiguousarray(pairs[:, 1]))], ["a", "b"])

    sets = staged(docs.mapInArrow(members, "k long, n long, row long, sketch binary"))
    counts = exchange(docs.mapInArrow(entries, PACKED), _ENTRY, parts, count)
    places = exchange(counts, _COUNT, parts, select, "ngram long, row long")
    known = sets.filter("n > 0").select("row", "n", "sketch").dropDuplicates(["row"])
    shared = places.join(known.hint("merge"), "row").repartition(parts, "ngram").sortWithinPartitions("ngram")
    groups = connected(shared.mapInArrow(tie, "a long, b long"))

    # A bit for each hash of a row that has a group: its size is fixed.
    bit = F.shiftrightunsigned("node", 64 - FILTER_BITS)
    bits = np.zeros(1 << FILTER_BITS, bool)
    bits[groups.select(bit.cast("int").alias("bit")).distinct().toPandas()["bit"].to_numpy(int)] = True
    wanted = spark.sparkContext.broadcast(np.packbits(bits))

    def matrix(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(wanted.value).astype(bool)
        for batch in slices(batches, "t"):
            hashes, at = shingle_sets(*text_bytes(batch.column("t")), words)
            names, first = np.unique(_rows(hashes, at), return_index=True)
            keep = bits[(names >> np.uint64(64 - FILTER_BITS)).astype(int)] & (np.diff(at)[first] > 0)
            data = [hashes[at[i]:at[i + 1]].tobytes() for i in first[keep]]
            yield pa.RecordBatch.from_arrays([pa.array(names[keep].view(np.int64)), pa.array(data, pa.binary())], ["node", "ngrams"])

    sizes = sets.select(F.col("row").alias("node"), "n").distinct()
    blocks = (groups.join(sizes, "node").groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_NGRAMS).alias("blocks")))
    own = F.pmod(F.xxhash64("node"), "blocks")
    dealt = (docs.mapInArrow(matrix, "node long, ngrams binary").join(groups.join(blocks, "component").hint("merge"), "node")
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("node", "ngrams", F.xxhash64("component", F.least(own, "other"), F.greatest(own, "other")).alias("block")))

    def multiply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def product(rows: dict[int, np.ndarray]) -> pa.RecordBatch:
            names, size = np.array(list(rows), np.int64), np.array([len(x) for x in rows.values()])
            columns = np.unique(np.concatenate(list(rows.values())), return_inverse=True)[1]
            label = linked(size, columns, np.concatenate([[0], np.cumsum(size)]), percent)
            return pa.RecordBatch.from_arrays([pa.array(names), pa.array(names[label])], ["a", "b"])

        block, rows = None, {}
        for batch in batches:
            for b, node, data in zip(batch.column("block").to_pylist(), batch.column("node").to_pylist(), batch.column("ngrams")):
                if b != block and rows:
                    yield product(rows)
                    rows = {}
                block = b
                rows[node] = np.frombuffer(data.as_py(), np.uint64)
        if rows:
            yield product(rows)

    links = dealt.repartition(parts, "block").sortWithinPartitions("block").mapInArrow(multiply, "a long, b long")
    roots = sets.filter("n > 0").join(connected(links).withColumnRenamed("node", "row"), "row", "left")
    roots = roots.select("k", "n", F.coalesce("component", "row").alias("root"))
    least = roots.groupBy("root").agg(F.min("k").alias("component_id"))
    return (roots.join(least, "root").select("k", "n", "component_id")
            .union(sets.filter("n = 0").select("k", "n", "k"))
            .toDF(key, "n_shingles", "component_id"))
