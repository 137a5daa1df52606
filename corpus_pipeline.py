"""From raw documents to training input.

Five stages, each working on what the one before kept: documents of low quality
go, one of each group of near-duplicates stays, passages that occur more than
once are cut out, the sources are mixed to their target weights, and the texts
are encoded. Every stage but the last returns the columns of ``documents``, which
may have any further columns. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import jobs, mixing, ngram_join, pieces, quality, repeats
from ledgerlake.llm.staging import free_name, staged

#: Words from which on a repeated passage is cut, however short they are.
PASSAGE_WORDS = 51


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that a classifier learned from ``labels`` accepts. A null
    text is judged as an empty one; without labels all documents stay."""
    model, score = quality.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet")), free_name(docs, "score")
    return quality.score(docs, model, into=score).filter(F.col(score) >= jobs.LEAST_QUALITY).drop(score)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the lowest ``doc_id`` of each group that shares
    most of its shingles. Rows with equal ids stay or go together, and documents
    without words stay."""
    copies = ngram_join.join(docs).filter("component_id < doc_id").select("doc_id")
    return docs.join(copies.hint("merge"), "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of over 50 words, or of 400 bytes or more, that also occur
    elsewhere out of all texts. Characters that a cut goes through are left out.
    Null texts stay null."""
    spans = free_name(docs, "spans")
    marked = repeats.mark_repeats(docs, into=spans, words=PASSAGE_WORDS)
    return marked.withColumn("text", repeats.kept_text(F.col("text"), F.col(spans))).withColumn("n_chars", F.length("text").cast("long")).drop(spans)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's documents up to its target, repeated if need be. A null
    source is one of its own; one without any word gives nothing."""
    return mixing.draw(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as pieces of a public vocabulary: ``doc_id`` and ``ids``,
    which are null for a null text."""
    return pieces.encode(docs, jobs.vocabulary_file())


STAGES = [
    ("drop documents of low quality", drop_low_quality),
    ("keep one of each group of near-duplicates", drop_near_duplicates),
    ("cut repeated passages", cut_repeated_passages),
    ("mix sources to target weights", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written once in the shared
    checkpoint folder before the next reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
