"""Encoding texts into the pieces of a public byte-pair vocabulary, and back.

Merging pairs gives each prefix of a word one best segmentation, and it extends
that of a shorter prefix by one piece. So a Viterbi forward pass finds it: each
place keeps its last piece, and a step is allowed if merging would leave the
piece and the one before it apart. The distinct words of a batch are sorted, so
that they form a trie walked depth first: a word starts with the forward pass of
the prefix that it shares with the word before it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .buffers import slices

#: Text bytes whose distinct words are sorted together.
BATCH_BYTES = 3 << 20
#: Pairs of pieces that a task remembers before it starts afresh.
REMEMBERED_PAIRS = 1_000_000
_MARK = "▁"
#: A marked word: no piece holds a blank after another character.
_WORD = re.compile(" +[^ ]*")
#: The place before a word's first piece, or a character that has no piece.
_NONE = -1
_SHORT = (2, 1)


class Vocabulary:
    """Pieces and scores of a SentencePiece model with byte pieces. A blank
    stands for the mark of a word's start, so that the mark itself can occur in
    a text."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.texts: list[str] = []
        self.bytes: list[bytes] = []
        self.ids: dict[str, int] = {}
        self.scores: list[float] = []
        self.byte_ids = [0] * 256
        #: The lengths of the pieces with each ending of three characters, and
        #: those of shorter pieces.
        self.lengths: dict[str, tuple[int, ...]] = {}
        self._apart: dict[int, bool] = {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            self.scores.append(model.get_score(i))
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.texts.append("")
                self.bytes.append(bytes([int(piece[3:5], 16)]))
                continue
            piece = "" if model.is_control(i) or model.is_unknown(i) else piece.replace(_MARK, " ")
            self.texts.append(piece)
            self.bytes.append(piece.encode())
            if piece and " " not in piece.lstrip(" "):
                self.ids[piece] = i
                self.lengths[piece[-3:]] = tuple(sorted({*self.lengths.get(piece[-3:], _SHORT), len(piece)}, reverse=True))

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging its best pair again and again."""
        parts = list(text)
        while True:
            pairs = [(self.scores[self.ids[a + b]], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ids]
            if not pairs:
                return parts
            at = -max(pairs)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def apart(self, before: int, piece: int) -> bool:
        """Whether merging leaves ``piece`` whole and apart from the one before."""
        pair = (before + 1) * len(self.texts) + piece
        found = self._apart.get(pair)
        if found is None:
            if len(self._apart) >= REMEMBERED_PAIRS:
                self._apart.clear()
            want = [self.texts[i] for i in (before, piece) if i != _NONE]
            found = self._apart[pair] = self.merged("".join(want)) == want
        return found

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of each marked word; ``words`` must be sorted. A character
        outside the vocabulary becomes its bytes."""
        ids, lengths, known, apart, size = self.ids, self.lengths, self._apart, self.apart, len(self.texts)
        starts, pieces, before, out = [0], [_NONE], "", []
        for word in words:
            shared, most = 0, min(len(word), len(before))
            while shared < most and word[shared] == before[shared]:
                shared += 1
            del starts[shared + 1:], pieces[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                start, piece = end - 1, _NONE
                for length in lengths.get(word[end - 3 if end > 3 else 0:end], _SHORT):
                    begin = end - length
                    found = ids.get(word[begin:end]) if begin >= 0 else None
                    if found is not None:
                        allowed = known.get((pieces[begin] + 1) * size + found)
                        if allowed or allowed is None and apart(pieces[begin], found):
                            start, piece = begin, found
                            break
                starts.append(start)
                pieces.append(piece)
            path, end = [], len(word)
            while end:
                if pieces[end] == _NONE:
                    path += [self.byte_ids[b] for b in reversed(word[end - 1].encode())]
                else:
                    path.append(pieces[end])
                end = starts[end]
            out.append(path[::-1])
            before = word
        return out

    def decode(self, ids: Iterable[int]) -> str:
        """The text that was encoded."""
        return b"".join(map(self.bytes.__getitem__, ids))[1:].decode()


@lru_cache(maxsize=1)
def vocabulary(model_file: str) -> Vocabulary:
    """The vocabulary of a file, read once by each Python worker."""
    return Vocabulary(model_file)


def encode(documents: DataFrame, model_file: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and ``ids``, the pieces of every whole text, as the vocabulary's
    own library gives them, but that a text's own word marks are kept as bytes.
    A null text has null ids, an empty one none."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, known = vocabulary(model_file), {}
        for batch in slices(batches, "t", BATCH_BYTES):
            words, ends, texts = [], [0], batch.column("t").to_pylist()
            for value in texts:
                if value:
                    words += _WORD.findall(" " + value)
                ends.append(len(words))
            place = dict.fromkeys(words)
            fresh = sorted(place.keys() - known.keys())
            # Many words of a batch are in the next one too.
            known = {w: known[w] for w in place.keys() & known.keys()} | dict(zip(fresh, own.encode_words(fresh)))
            found = list(known.values())
            place.update(zip(known, range(len(known))))
            which = np.fromiter(map(place.__getitem__, words), np.int64, len(words))
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            flat = np.fromiter((i for ids in found for i in ids), np.int32, sizes.sum())
            lengths = sizes[which]
            sums = np.concatenate([[0], np.cumsum(lengths)])
            first = (np.cumsum(sizes) - sizes)[which] - sums[:-1]
            ids = flat[np.repeat(first, lengths) + np.arange(sums[-1])]
            offsets = pa.array(sums[ends].astype(np.int32), pa.int32(), mask=np.array([t is None for t in texts] + [False]))
            yield pa.RecordBatch.from_arrays([batch.column("k"), pa.ListArray.from_arrays(offsets, pa.array(ids))], ["k", "ids"])

    rows = documents.select(F.col(key).alias("k"), F.col(text).alias("t"))
    kind = rows.schema["k"].dataType.simpleString()
    return rows.mapInArrow(run, f"k {kind}, ids array<int>").withColumnRenamed("k", key)


def decode(encoded: DataFrame, model_file: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Add the text of each row's ``ids``; null ids give a null text."""

    @F.pandas_udf("string")
    def restore(column):
        own = vocabulary(model_file)
        return column.map(lambda x: None if x is None else own.decode(x.tolist()))

    return encoded.withColumn(text, restore(ids))
