"""Exact token counts of whole texts under a public tokenizer.

Tasks encode batches of about equal bytes and keep only the lengths. A long
text is cut where no token can span the cut, so that one document never holds
up a batch and its count stays that of the whole text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .buffers import slices

#: Text bytes encoded in one call, and characters after which a text is cut.
BATCH_BYTES = 1 << 20
PIECE_CHARACTERS = 4096


def safe_parts(text: str, limit: int = PIECE_CHARACTERS) -> list[str]:
    """Cut a text after ``limit`` characters or later, at a blank between a
    word's end and more text. The blank is left out: the encoder puts one in
    front of every part."""
    parts, start = [], 0
    while len(text) - start > limit:
        at = text.find(" ", start + limit)
        while at > 0 and text[at - 1].isspace():
            at = text.find(" ", at + 1)
        if at < 0 or at + 1 >= len(text):
            break
        parts.append(text[start:at])
        start = at + 1
    return parts + [text[start:]]


def counter(model_file: str) -> Callable[[list[str]], np.ndarray]:
    """A function that counts the tokens of many texts: ``.model`` files are
    read by sentencepiece, ``.json`` files by tokenizers."""
    if model_file.endswith(".json"):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(model_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: np.array([len(e) for e in tokenizer.encode_batch(texts, add_special_tokens=False)], np.int64)

    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    # A piece with a blank after other characters could span a cut; so could
    # an encoder that drops or adds blanks in its own way.
    whole = any("▁" in p.lstrip("▁") for p in pieces) or any(
        model.encode(a + " " + b) != model.encode(a) + model.encode(b) for a, b in (("a", "b c"), ("a\n", " b"), ("é.", "\tb  ")))

    def count(texts: list[str]) -> np.ndarray:
        parts = [[t] if whole else safe_parts(t) for t in texts]
        lengths = np.array([len(ids) for ids in model.encode([p for own in parts for p in own], num_threads=1)], np.int64)
        sums = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum([0] + [len(own) for own in parts])]
        return np.diff(sums)

    return count


def count_tokens(documents: DataFrame, model_file: str, limit: int = 4096, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more
    tokens than ``limit``) of every whole text, without begin, end or other
    added tokens. A null text counts as an empty one."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(model_file)
        for batch in slices(batches, "t", BATCH_BYTES):
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(count(batch.column("t").to_pylist()), pa.int64())], ["k", "n_bytes", "n_tokens"])

    rows = documents.select(F.col(key).alias("k"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                            F.coalesce(text, F.lit("")).alias("t"))
    kind = rows.schema["k"].dataType.simpleString()
    return (rows.mapInArrow(run, f"k {kind}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit).withColumnRenamed("k", key))
