"""The corpus jobs: each reads the tables of one data folder and returns a
DataFrame.

Tokenizer files lie in the folder ``TOKENIZER_DIR`` unless a job is given
another path. Where a job learns from the documents it also scores, a share of
them, chosen by a hash of ``doc_id``, is held out and marked ``held_out``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import alignments, collocations, credentials, embedding_links, fingerprints, language, language_model, mixing, ngram_join, pieces, quality, repeats, tokens

VOCABULARY = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_50k.json"
#: Documents that score less are of low quality.
LEAST_QUALITY = 0.3
#: Words from which on a passage that occurs elsewhere counts as repeated.
PASSAGE_WORDS = 51


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _held_out(folds: int, fold: int) -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(0)) % folds == fold


def document_languages(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """The language of every document: ``doc_id``, ``held_out``, ``lang_pred``
    (``und`` for a text that is null or has no letter) and ``score``."""
    documents = _table(spark, data_dir, "documents")
    model = language.train(documents.filter(~_held_out(5, 0)), model_file or vocabulary_file())
    return language.identify(documents, model).select("doc_id", _held_out(5, 0).alias("held_out"), "lang_pred", "score")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings with the same label and a cosine of 0.93 or more, as links and
    components: ``vec_id``, ``n_links``, ``component_id``, ``kept``."""
    return embedding_links.link(_table(spark, data_dir, "embeddings"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality: ``doc_id``, ``held_out``,
    ``score`` and ``predicted`` (1 from a score of 0.3)."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.train(documents.filter(~_held_out(5, 0)), _table(spark, data_dir, "labels"))
    return quality.score(documents, model).select("doc_id", _held_out(5, 0).alias("held_out"), "score",
                                                  (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share at least 80 % of their five-word shingles, as
    components: ``doc_id``, ``n_shingles``, ``component_id``."""
    return ngram_join.join(_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """The exact number of tokens of every document: ``doc_id``, ``n_bytes``,
    ``n_tokens`` and ``over_limit`` (more than 4,096 tokens)."""
    return tokens.count_tokens(_table(spark, data_dir, "documents"), model_file or vocabulary_file())


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document under a language model, beside
    that by word counts alone: ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known``, ``train_tokens``, ``base_score`` and ``score``."""
    documents = _table(spark, data_dir, "documents")
    model = language_model.train(documents.filter(~_held_out(7, 2)))
    return language_model.score(documents, model).select(
        "doc_id", _held_out(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix by source weights takes:
    ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``."""
    return mixing.mix(_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of a version whose second half comes
    from the next document, with how alike they are."""
    return fingerprints.compare_with_next(_table(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document as pieces of the vocabulary, and decoded again:
    ``doc_id``, ``n_pieces``, ``ids`` and ``text``."""
    path = model_file or vocabulary_file()
    encoded = pieces.encode(_table(spark, data_dir, "documents"), path)
    return pieces.decode(encoded, path).select("doc_id", F.coalesce(F.array_size("ids"), F.lit(0)).alias("n_pieces"), "ids", "text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes or more
    that occur elsewhere too: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` and ``kept_sha256``. ``n_passages`` counts the passages of over 50
    words that occur elsewhere, also those of fewer bytes, which stay."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    marked = repeats.mark_repeats(documents)
    passages = repeats.repeated_word_passages(documents, PASSAGE_WORDS)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    kept = marked.withColumn("kept", repeats.kept_bytes(F.col("text"), F.col("spans")))
    digests = kept.select("doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
                          F.coalesce(F.array_size("spans") / 2, F.lit(0)).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
                          F.xxhash64("text").alias("name"))
    return digests.join(passages.hint("merge"), "name", "left").drop("name").fillna(0, ["n_passages"])


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language that most exceed chance, of those that
    occur 100 times or more: ``lang``, ``rank``, ``phrase``, its count ``a``,
    those of its parts ``l`` and ``r``, the language's words ``n``, ``score``."""
    return collocations.collocations(_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document: ``doc_id``, how many show by themselves
    (``n_assign``, ``n_access``, ``n_hex``), a digest of those, and all ``spans``
    as ``kind:start:end``, with the weak parts that complete each other."""
    found = _table(spark, data_dir, "documents").select("doc_id", credentials.secret_spans(F.col("text")).alias("found"))
    plain = credentials.KINDS[:3]

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, plain), F.sha2(joined(F.filter("found", lambda s: s["kind"].isin(*plain))), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def token_alignments(spark: SparkSession, data_dir: str, a_file: str | None = None, b_file: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies cover each document: ``doc_id``,
    ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``, ``count_sum`` and
    ``groups_sha256`` (empty for a text without tokens)."""
    aligned = alignments.align(_table(spark, data_dir, "documents"), a_file or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY), b_file or vocabulary_file())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    digested = aligned.withColumn("groups_sha256", digest).drop("groups")
    return alignments.link_statistics(digested).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
