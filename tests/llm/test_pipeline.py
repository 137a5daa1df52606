"""The corpus pipeline on the smallest tables: what each stage keeps."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_stages_hand_documents_on(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    first = docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, folder)
        if name != "encode":
            assert docs.columns == first.columns
            assert docs.join(before, "doc_id", "left_anti").isEmpty()
    assert docs.columns == ["doc_id", "ids"]
    assert 0 < docs.count()


def test_passages_of_over_50_words_are_cut(spark):
    passage = " ".join(f"w{i}" for i in range(51))
    rows = [(1, f"first {passage} text", 0), (2, f"{passage} second", 0), (3, passage[:-4], 0)]
    cut = corpus_pipeline.cut_repeated_passages(spark, spark.createDataFrame(rows, "doc_id long, text string, n_chars long"), "")
    assert sorted(map(tuple, cut.collect())) == [(1, "first  text", 11), (2, " second", 7), (3, passage[:-4], len(passage) - 4)]


CLASHING = ["score", "Score_", "spans", "epochs", "last", "copies", "copy", "document", "h", "s", "k", "t", "name", "component_id"]


@pytest.mark.parametrize("empty", [False, True])
def test_stages_take_odd_rows_and_any_columns(spark, tmp_path, empty):
    """All texts are made up."""
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    text = " ".join(f"w{i}" for i in range(30))
    rows = [] if empty else [(1, text, "a"), (2, text, "a"), (3, None, "a"), (4, "", None), (5, "one more", None), (5, "one more", None), (6, None, "b")]
    docs = spark.createDataFrame([(i, t, s, len(t or ""), *[f"{c}{i}" for c in CLASHING]) for i, t, s in rows],
                                 "doc_id long, text string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING))
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
        found = docs.collect()
        assert all(r[c] == f"{c}{r['doc_id']}" for r in found for c in CLASHING)
        kept.append(sorted(r["doc_id"] for r in found))
    if empty:
        assert kept == [[]] * 4
    else:
        assert kept[:3] == [[1, 2, 3, 4, 5, 5, 6], [1, 3, 4, 5, 5, 6], [1, 3, 4, 5, 5, 6]]
        assert {1, 5} <= set(kept[3]) and 6 not in kept[3]
