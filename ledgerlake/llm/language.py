"""Language identification by unigram pieces, summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary.
A word's probability under a language is the sum over all ways to cut it into
pieces, found by a forward algorithm over the word's bytes; a text is the
product of its words. The piece probabilities are learned by expectation
maximisation over the words of a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .buffers import slices

#: Labelled documents learned from, for each language.
DOCUMENTS_PER_LANGUAGE = 300
#: Longest piece in bytes, and the span of a word within which pieces may lie.
PIECE_BYTES = 10
SPAN_BYTES = 24
#: Words whose scores a task remembers before it starts afresh.
REMEMBERED_WORDS = 200_000
UNDETERMINED = "und"
_MARK = "▁"


def vocabulary(model_file: str) -> list[bytes]:
    """The pieces of a SentencePiece vocabulary as bytes, a word's start as a
    blank. Single bytes are always among them, so that any text can be cut."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = {bytes([b]) for b in range(256)}
    for i in range(model.get_piece_size()):
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)):
            piece = model.id_to_piece(i).replace(_MARK, " ").encode()
            if len(piece) <= PIECE_BYTES and b" " not in piece[1:]:
                pieces.add(piece)
    return sorted(pieces)


@dataclass
class LanguageModel:
    """Piece probabilities: one row for each piece and a last row of zeros,
    one column for each language."""

    languages: list[str]
    keys: np.ndarray
    places: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def start(cls, pieces: list[bytes], languages: list[str]) -> LanguageModel:
        keys = np.array([_key(np.frombuffer(p, np.uint8)[None])[0] for p in pieces], np.uint64)
        order = np.argsort(keys)
        even = np.full((len(pieces) + 1, len(languages)), 1 / len(pieces))
        even[-1] = 0
        return cls(languages, keys[order], order, even)

    def _pieces(self, spans: np.ndarray) -> dict[tuple[int, int], np.ndarray]:
        """For each start and end within equally long spans, each span's piece
        there; places where no span has a piece are left out."""
        found, width = {}, spans.shape[1]
        hashed = np.zeros((len(spans), width), np.uint64)
        for length in range(1, min(PIECE_BYTES, width) + 1):
            hashed = hashed[:, :width - length + 1] * np.uint64(257) + spans[:, length - 1:] + np.uint64(1)
            at = np.minimum(np.searchsorted(self.keys, hashed), len(self.keys) - 1)
            piece = np.where(self.keys[at] == hashed, self.places[at], len(self.keys))
            for start in range(width - length + 1):
                if length == 1 or (piece[:, start] < len(self.keys)).any():
                    found[start, start + length] = piece[:, start]
        return found

    def _forward(self, found: dict, rows: int, width: int) -> list[np.ndarray]:
        sums = [np.ones((rows, len(self.languages)))]
        for end in range(1, width + 1):
            sums.append(sum(sums[start] * self.probabilities[piece]
                            for (start, stop), piece in found.items() if stop == end))
        return sums

    def score(self, words: list[bytes]) -> np.ndarray:
        """Natural log of each word's probability under each language."""
        out = np.zeros((len(words), len(self.languages)))
        for width, owners, spans in _spans(words):
            found = self._pieces(spans)
            np.add.at(out, owners, np.log(self._forward(found, len(spans), width)[-1]))
        return out

    def learn(self, words: list[bytes], counts: np.ndarray, rounds: int = 2) -> None:
        """Fit the probabilities to words counted by language."""
        groups = [(w, o, s, self._pieces(s)) for w, o, s in _spans(words)]
        for _ in range(rounds):
            expected = np.zeros_like(self.probabilities)
            for width, owners, spans, found in groups:
                forward = self._forward(found, len(spans), width)
                backward = [None] * width + [counts[owners] / forward[-1]]
                for start in range(width - 1, -1, -1):
                    backward[start] = np.zeros_like(forward[0])
                    for (begin, end), piece in found.items():
                        if begin == start:
                            part = self.probabilities[piece] * backward[end]
                            backward[start] += part
                            weight = forward[start] * part
                            for g in range(weight.shape[1]):
                                expected[:, g] += np.bincount(piece, weight[:, g], len(expected))
            expected[:-1] += 0.05
            expected[-1] = 0
            self.probabilities = expected / expected.sum(0)


def _key(spans: np.ndarray) -> np.ndarray:
    key = np.zeros(len(spans), np.uint64)
    for column in spans.T:
        key = key * np.uint64(257) + column + np.uint64(1)
    return key


def _spans(words: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Words cut into spans and grouped by length: the length, each span's word
    and the spans as a matrix of bytes. Cuts fall between characters."""
    groups: dict[int, tuple[list[int], list[bytes]]] = {}
    for i, word in enumerate(words):
        while word:
            end = SPAN_BYTES
            while end > SPAN_BYTES - 4 and end < len(word) and word[end] & 0xC0 == 0x80:
                end -= 1
            span, word = word[:end], word[end:]
            owners, spans = groups.setdefault(len(span), ([], []))
            owners.append(i)
            spans.append(span)
    for width, (owners, spans) in groups.items():
        for a in range(0, len(spans), 20_000):
            part = spans[a:a + 20_000]
            yield width, np.array(owners[a:a + 20_000]), np.frombuffer(b"".join(part), np.uint8).reshape(-1, width)


def train(documents: DataFrame, model_file: str, text: str = "text", language: str = "lang",
          key: str = "doc_id", per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from about ``per_language`` documents of each language, chosen by
    a hash of ``key``. Rows without a text or a language teach nothing."""
    known = documents.select(F.col(key).alias("k"), F.col(text).alias("t"), F.col(language).alias("g")) \
        .filter("t is not null and g is not null")
    sizes = {r["g"]: r["count"] for r in known.groupBy("g").count().collect()}
    if not sizes:
        return LanguageModel.start(vocabulary(model_file), [])
    share = F.create_map(*chain(*((F.lit(g), F.lit(min(1.0, per_language / n))) for g, n in sizes.items())))
    chosen = known.filter((F.xxhash64("k", F.lit("language")) / 2.0**64 + 0.5) < share[F.col("g")])
    counted = (chosen.select("g", F.explode(F.split(F.lower("t"), "[ \\t-\\r]+")).alias("w"))
               .filter("w <> ''").groupBy("g", "w").count().toPandas())
    languages = sorted(sizes)
    words = sorted(set(counted["w"]))
    place = {w: i for i, w in enumerate(words)}
    counts = np.zeros((len(words), len(languages)))
    column = {g: i for i, g in enumerate(languages)}
    counts[counted["w"].map(place), counted["g"].map(column)] = counted["count"]
    model = LanguageModel.start(vocabulary(model_file), languages)
    model.learn([b" " + w.encode() for w in words], counts)
    return model


def identify(documents: DataFrame, model: LanguageModel, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The language of every whole text: ``key``, ``lang_pred`` and ``score``,
    the language's probability among those learned. A text that is null or has
    no letter gets ``und`` with score 0, as does every text of an empty model.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        known: dict[bytes, int] = {}
        scores = np.zeros((0, len(model.languages)))
        for batch in slices(batches, "t"):
            tokens, ends, lettered = [], [0], []
            for value in batch.column("t").to_pylist():
                value = (value or "").lower()
                lettered.append(any(map(str.isalpha, value)))
                tokens += value.encode().split()
                ends.append(len(tokens))
            if len(known) > REMEMBERED_WORDS:
                known, scores = {}, scores[:0]
            new = [w for w in set(tokens) if w not in known]
            known.update(zip(new, range(len(known), len(known) + len(new))))
            scores = np.concatenate([scores, model.score([b" " + w for w in new])])
            at = np.fromiter(map(known.__getitem__, tokens), np.int64, len(tokens))
            sums = np.concatenate([np.zeros((1, scores.shape[1])), np.cumsum(scores[at], 0)])[ends]
            total = np.diff(sums, axis=0)
            if not model.languages:
                names, best = [UNDETERMINED] * batch.num_rows, np.zeros(batch.num_rows)
            else:
                odds = np.exp(total - total.max(1, keepdims=True))
                best = np.where(lettered, 1 / odds.sum(1), 0.0)
                names = [model.languages[i] if ok else UNDETERMINED for i, ok in zip(total.argmax(1), lettered)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("k"), pa.array(names, pa.string()), pa.array(best, pa.float64())], ["k", "lang_pred", "score"])

    rows = documents.select(F.col(key).alias("k"), F.col(text).alias("t"))
    kind = rows.schema["k"].dataType.simpleString()
    return rows.mapInArrow(run, f"k {kind}, lang_pred string, score double").withColumnRenamed("k", key)
