"""Which tokens of two tokenizers cover the same stretches of a text.

1. Both tokenizers encode the whole text, with a blank in front of it. A text is
   only aligned if the bytes of either side's tokens give it back exactly.
2. Where tokens of both sides end at one byte and the next tokens of both start
   with a blank, the text is cut into windows of token ids.
3. The same ids always align alike. So each task keeps the alignment of every
   window it has met by the ids of both sides, and most windows are looked up.
4. A window's groups are its smallest stretches that both sides start and end in
   common. Its links are the pairs of tokens that share a byte.

``link_statistics`` then tells how usual each document's links are. Nearly all
links are of few pairs, whose counts every task gets. The bound is proven: not
more than ``COMMON`` pairs can hold a share of ``1 / COMMON`` of all links each.
The other pairs, none of them frequent, meet their counts in a join.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .buffers import slices
from .staging import staged

#: Windows whose alignment a task keeps.
KEPT_WINDOWS = 300_000
#: Most pairs whose counts are sent to every task.
COMMON = 1 << 20
#: Links that a task holds before it merges their counts.
HELD = 1 << 22
#: Text bytes encoded in one call.
TEXT_BYTES = 1 << 20
#: Characters from which on a text, like one with uncommon characters, which
#: libraries may class differently, is left to the vocabulary's own library.
LONG_TEXT = 100_000
_UNCOMMON = re.compile("[^\x00-\u04ff\u2010-\u2027]")
#: How byte-level vocabularies split words.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, pairs binary, times binary"


def _byte_level(piece: str) -> bytes:
    """The bytes of an entry of a byte-level vocabulary, in which printable
    characters stand for themselves and the others follow from 256 on."""
    return bytes(_BYTE_OF[c] for c in piece)


_PLAIN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_OF = {chr(b): b for b in _PLAIN} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in _PLAIN)}


def _ranked_encoder(model_file: str, pieces: list[bytes]) -> Callable[[str], list[int]] | None:
    """A quicker encoder with the same result, for a vocabulary whose pieces are
    numbered in the order of their merges and whose words are split as usual."""
    import tiktoken

    with open(model_file, encoding="utf-8") as f:
        parts = json.load(f)
    merges = [m.split(" ") if isinstance(m, str) else m for m in parts["model"].get("merges", [])]
    split = parts["pre_tokenizer"] or {}
    plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"] and not parts["normalizer"]
    if not plain or [_byte_level(a + b) for a, b in merges] != pieces[256:256 + len(merges)]:
        return None
    ranks = {piece: i for i, piece in enumerate(pieces[:256 + len(merges)])}
    return tiktoken.Encoding("ranked", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


class Side:
    """One tokenizer: encodes texts, and knows the bytes of each token."""

    def __init__(self, model_file: str):
        if model_file.endswith(".json"):
            from tokenizers import Tokenizer

            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
            model = Tokenizer.from_file(model_file)
            model.no_truncation()
            model.no_padding()
            model.encode_special_tokens = True
            added = model.get_added_tokens_decoder()
            pieces = [model.id_to_token(i) for i in range(model.get_vocab_size())]
            self.bytes = [p.encode() if i in added else _byte_level(p) for i, p in enumerate(pieces)]
            ranked = _ranked_encoder(model_file, self.bytes)

            def encode(texts: list[str]) -> list[list[int]]:
                quick = [ranked is not None and len(t) <= LONG_TEXT and not _UNCOMMON.search(t) for t in texts]
                others = iter(model.encode_batch_fast([" " + t for t, q in zip(texts, quick) if not q], add_special_tokens=False))
                return [ranked(" " + t) if q else next(others).ids for t, q in zip(texts, quick)]

            self.encode = encode
        else:
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=model_file)
            pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
            self.bytes = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
            self.encode = lambda texts: model.encode(texts, num_threads=1)
        if len(self.bytes) > 1 << 16:
            raise ValueError(f"{model_file} has more than 65,536 entries")
        self.lengths = np.array([len(b) for b in self.bytes])
        self.spaced = np.array([b.startswith(b" ") for b in self.bytes])

    def restores(self, ids: list[int], data: bytes) -> bool:
        return b"".join([self.bytes[i] for i in ids]) == data


class Windows:
    """The alignment of each window met so far, found by the ids of both sides."""

    def __init__(self, a: Side, b: Side):
        self._sizes = a.lengths.tolist(), b.lengths.tolist()
        self.clear()

    def clear(self) -> None:
        self._known: dict[tuple[bytes, bytes], int] = {}
        self.groups: list[str] = []
        self.n_groups, self.links, self.link_ends = array("q"), array("I"), array("q", [0])

    def __len__(self) -> int:
        return len(self.groups)

    def find(self, a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray) -> list[int]:
        """The numbers of the windows that end at the given places of two id lists."""
        a_data, b_data, known, out = a.tobytes(), b.tobytes(), self._known, []
        start_a = start_b = 0
        for end_a, end_b in zip((2 * a_ends).tolist(), (2 * b_ends).tolist()):
            ids = a_data[start_a:end_a], b_data[start_b:end_b]
            number = known.get(ids)
            if number is None:
                number = known[ids] = self._align(*[memoryview(x).cast("H").tolist() for x in ids])
            out.append(number)
            start_a, start_b = end_a, end_b
        return out

    def _align(self, a: list[int], b: list[int]) -> int:
        sizes_a, sizes_b = self._sizes
        rest_a, rest_b = iter(a), iter(b)
        id_a, id_b = next(rest_a), next(rest_b)
        links, text, n_groups = [id_a << 16 | id_b], [f"{id_a}"], 1
        own_b, ahead = f"|{id_b}", sizes_a[id_a] - sizes_b[id_b]  # bytes that A's token ends after B's
        for _ in range(len(a) + len(b) - 2):
            if ahead > 0:
                id_b = next(rest_b)
                ahead -= sizes_b[id_b]
                own_b += f",{id_b}"
            elif ahead < 0:
                id_a = next(rest_a)
                ahead += sizes_a[id_a]
                text.append(f",{id_a}")
            else:
                id_a, id_b = next(rest_a, None), next(rest_b, None)
                if id_a is None:
                    break
                ahead = sizes_a[id_a] - sizes_b[id_b]
                text.append(f"{own_b};{id_a}")
                own_b = f"|{id_b}"
                n_groups += 1
            links.append(id_a << 16 | id_b)
        text.append(own_b)
        self.links.extend(links)
        self.groups.append("".join(text))
        self.n_groups.append(n_groups)
        self.link_ends.append(len(self.links))
        return len(self.groups) - 1


def _flat(ids: list[list[int]]) -> np.ndarray:
    return np.concatenate([np.array(x, "<u2") for x in ids])


def align_texts(texts: list[str | None], a: Side, b: Side, windows: Windows) -> dict[str, list]:
    """The columns of ``align`` for some texts."""
    n = len(texts)
    out = {name: [0] * n for name in ("n_a", "n_b", "n_groups", "n_links")} | {"groups": [""] * n, "pairs": [b""] * n, "times": [b""] * n}
    filled = [i for i, t in enumerate(texts) if t]
    sides = [side.encode([texts[i] for i in filled]) for side in (a, b)] if filled else ([], [])
    exact = []
    for i, own_a, own_b in zip(filled, *sides):
        data = b" " + texts[i].encode()
        if a.restores(own_a, data) and b.restores(own_b, data):
            exact.append((i, own_a, own_b))
    if not exact:
        return out
    # One text follows the other: each starts with a blank, so each starts a window.
    ids_a, ids_b = _flat([x for _, x, _ in exact]), _flat([x for _, _, x in exact])
    ends_a, ends_b = np.cumsum(a.lengths[ids_a]), np.cumsum(b.lengths[ids_b])
    meet = np.searchsorted(ends_b, ends_a)
    next_a, next_b = np.append(a.spaced[ids_a[1:]], True), np.append(b.spaced[ids_b[1:]], True)
    cut = np.flatnonzero((ends_b[meet] == ends_a) & next_a & next_b[meet])
    found = np.array(windows.find(ids_a, ids_b, cut + 1, meet[cut] + 1))

    text_ends = np.cumsum([len(x) for _, x, _ in exact])
    text_of = np.searchsorted(text_ends, cut, "right")
    window_ends = np.searchsorted(text_of, np.arange(len(exact)), "right").tolist()
    link_ends = np.array(windows.link_ends)
    sizes = link_ends[found + 1] - link_ends[found]
    before = np.cumsum(sizes) - sizes
    links = np.array(windows.links)[np.repeat(link_ends[found] - before, sizes) + np.arange(sizes.sum())]
    distinct, times = np.unique(np.repeat(text_of, sizes).astype(np.uint64) << np.uint64(32) | links, return_counts=True)
    pair_ends = np.searchsorted(distinct >> np.uint64(32), np.arange(len(exact)), "right").tolist()
    pairs, times = distinct.astype("<u4"), times.astype("<u4")
    n_groups = np.bincount(text_of, np.array(windows.n_groups)[found]).astype(np.int64).tolist()
    n_links = np.bincount(text_of, sizes).astype(np.int64).tolist()
    numbers, start, first = found.tolist(), 0, 0
    for k, (i, own_a, own_b) in enumerate(exact):
        out["n_a"][i], out["n_b"][i], out["n_groups"][i], out["n_links"][i] = len(own_a), len(own_b), n_groups[k], n_links[k]
        out["groups"][i] = ";".join([windows.groups[w] for w in numbers[start:window_ends[k]]])
        out["pairs"][i], out["times"][i] = pairs[first:pair_ends[k]].tobytes(), times[first:pair_ends[k]].tobytes()
        start, first = window_ends[k], pair_ends[k]
    return out


def align(documents: DataFrame, a_file: str, b_file: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """How the tokens of two tokenizers (A and B) cover each text: ``key``, the
    numbers of tokens ``n_a`` and ``n_b``, of groups and of links, and ``groups``
    as ``a1,a2|b1;a3|b2,b3``.

    ``pairs`` and ``times`` hold the distinct linked ids (A's in the upper 16 of 32
    bits) and how often each occurs, as packed numbers. A text that is null or
    empty, or that the tokens of a side don't give back exactly, has no tokens:
    its numbers are 0 and ``groups`` is empty. Repeated rows are aligned each.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = Side(a_file), Side(b_file)
        windows = Windows(a, b)
        for batch in slices(batches, "t", TEXT_BYTES):
            columns = align_texts(batch.column("t").to_pylist(), a, b, windows)
            kinds = [pa.int64()] * 4 + [pa.string()] + [pa.binary()] * 2
            yield pa.RecordBatch.from_arrays([batch.column("k"), *[pa.array(x, t) for x, t in zip(columns.values(), kinds)]], ["k", *columns])
            if len(windows) > KEPT_WINDOWS:
                windows.clear()

    rows = documents.select(F.col(key).alias("k"), F.col(text).alias("t"))
    return rows.mapInArrow(run, f"k {rows.schema['k'].dataType.simpleString()}, {_ALIGNED}").withColumnRenamed("k", key)


def _tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of a task each pair is linked."""
    pairs, counts, fresh, size = np.zeros(0, "<u4"), np.zeros(0, np.int64), [], 0

    def merge() -> tuple[np.ndarray, np.ndarray]:
        new, times = np.unique(np.concatenate(fresh), return_counts=True) if fresh else (pairs[:0], counts[:0])
        both, owner = np.unique(np.concatenate([pairs, new]), return_inverse=True)
        return both, np.bincount(owner, np.concatenate([counts, times]), len(both)).astype(np.int64)

    for batch in batches:
        for data in batch.column("pairs"):
            fresh.append(np.frombuffer(data.as_buffer(), "<u4"))
            size += len(fresh[-1])
            if size > HELD:
                pairs, counts = merge()
                fresh, size = [], 0
    pairs, counts = merge()
    for i in range(0, len(pairs), 1 << 16):
        yield pa.RecordBatch.from_arrays([pa.array(pairs[i:i + (1 << 16)].astype(np.int64)), pa.array(counts[i:i + (1 << 16)])], ["pair", "n"])


def link_statistics(aligned: DataFrame) -> DataFrame:
    """The rows of ``align`` (further columns stay) with ``count_sum`` and
    ``n_best`` in place of ``pairs`` and ``times``. A pair of ids counts once for
    each row in which it is linked; ``count_sum`` adds up the counts of a row's
    links, ``n_best`` tells how many of them have the highest count of their A id.
    """
    rows = staged(aligned.withColumn("_row", F.monotonically_increasing_id()))
    counts = staged(rows.select("pairs").mapInArrow(_tally, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).withColumn("a", F.shiftright("pair", 16)))
    marked = counts.join(counts.groupBy("a").agg(F.max("n").alias("most")), "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    least = total // COMMON + 1
    common = marked.filter(F.col("n") >= least).toArrow().sort_by("pair")
    table = rows.sparkSession.sparkContext.broadcast(
        (common.column("pair").to_numpy().astype(np.uint32), common.column("n").to_numpy(), common.column("best").to_numpy()))

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = table.value
        for batch in batches:
            out = []
            for pairs, times in zip(batch.column("pairs"), batch.column("times")):
                pairs, times = np.frombuffer(pairs.as_buffer(), "<u4"), np.frombuffer(times.as_buffer(), "<u4")
                at = np.minimum(np.searchsorted(known, pairs), max(0, len(known) - 1))
                hit = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
                at, found = at[hit], times[hit].astype(np.int64)
                out.append((int((n[at] * found).sum()), int(found[best[at]].sum()), pairs[~hit].tobytes(), times[~hit].tobytes()))
            columns = zip(*out) if out else ([],) * 4
            yield pa.RecordBatch.from_arrays([batch.column("_row"), *[pa.array(x, t) for x, t in zip(columns, [pa.int64()] * 2 + [pa.binary()] * 2)]],
                                             ["_row", "count_sum", "n_best", "pairs", "times"])

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [len(x.as_buffer()) // 4 for x in batch.column("pairs")]
            columns = [np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u4").astype(np.int64) for c in ("pairs", "times")]
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(batch.column("_row").to_numpy(), sizes)), *map(pa.array, columns)], ["_row", "pair", "times"])

    sums = staged(rows.select("_row", "pairs", "times").mapInArrow(look_up, "_row long, count_sum long, n_best long, pairs binary, times binary"))
    others = (sums.filter(F.octet_length("pairs") > 0).select("_row", "pairs", "times").mapInArrow(unpack, "_row long, pair long, times long")
              .join(marked.filter(F.col("n") < least), "pair")
              .select("_row", (F.col("n") * F.col("times")).alias("count_sum"), F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best")))
    both = sums.select("_row", "count_sum", "n_best").union(others).groupBy("_row").agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best"))
    return rows.drop("pairs", "times").join(both, "_row").drop("_row")
