"""Document operators against plain Python versions, on rows made up for the
test: nulls, empty texts, repeated rows, a long text and an extra column."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from ledgerlake.llm import buffers, fingerprints, language, language_model, mixing, ngram_join, pieces, quality, repeats, tokens

SCHEMA = "doc_id long, text string, lang string, source string, score double"
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _words(rng: random.Random, n: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(1, 6))) for _ in range(n))


def _rows() -> list[tuple]:
    rng = random.Random(1)
    base, passage = _words(rng, 300), _words(rng, 120)
    near = base.split(" ")
    near[150] = "changed"
    texts = [base, base, " ".join(near), base.upper(), _words(rng, 50) + " " + passage, passage + "\n" + _words(rng, 70), None, "", "   \t", "one two",
             "One  two", "x" * 900, "é" * 700, "ab " * 500, _words(rng, 9000), "1234 !?", "Ünï▁cödé <s> </s> \u0000 text ", _words(rng, 5)]
    return [(i, t, None if i % 7 == 6 else "ab"[i % 2], None if i % 5 == 4 else f"s{i % 3}", 0.5) for i, t in enumerate(texts)] + [(3, base.upper(), "b", "s0", 0.5)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return _rows()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def vocabulary() -> str:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _shingles(text: str | None) -> set:
    words = WORD.findall((text or "").encode().lower())
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else ({tuple(words)} if words else set())


def test_jaccard_join_finds_every_link(documents, rows):
    sets = [(r[0], _shingles(r[1])) for r in rows]
    component = list(range(len(sets)))
    for _ in sets:
        for a, (_, x) in enumerate(sets):
            for b, (_, y) in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    component[a] = component[b] = min(component[a], component[b])
    least = {c: min(sets[i][0] for i, own in enumerate(component) if own == c) for c in component}
    want = sorted((k, len(s), least[c]) for (k, s), c in zip(sets, component))
    assert sorted(map(tuple, ngram_join.join(documents).collect())) == want


def test_sketches_part_rows_that_share_an_ngram_by_chance():
    rng = np.random.default_rng(3)
    sets = []
    for size in (1, 4, 5, 40, 300, 345, 900, 20000):
        own = rng.integers(1, 2**63, size, np.uint64)
        # Each set has one hash in common with all, and a copy at the edge of what links.
        sets += [np.unique(np.append(own, np.uint64(7))), np.unique(np.append(own[size // 6:], np.uint64(7)))]
    at = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    rows = [(i, len(s), int.from_bytes(x, "little"), 8 * len(x)) for i, (s, x) in enumerate(zip(sets, ngram_join.sketches(np.concatenate(sets), at)))]
    links = {(a, b) for a, x in enumerate(sets) for b, y in enumerate(sets) if a < b and 100 * len(np.intersect1d(x, y)) >= 80 * len(np.union1d(x, y))}
    assert len(links) >= 7 and all(ngram_join.may_link(rows[a], rows[b]) and ngram_join.may_link(rows[b], rows[a]) for a, b in links)
    large = [r for r in rows if 30 < r[1] < 1000]
    assert {tuple(sorted(t)) for t in ngram_join.ties(large)} <= {t for t in links}


def _sketched(sets: list[np.ndarray]) -> list[tuple[int, int, int, int]]:
    found = ngram_join.sketches(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
    return [(i, len(s), int.from_bytes(x, "little"), 8 * len(x)) for i, (s, x) in enumerate(zip(sets, found))]


def test_a_frequent_ngram_alone_ties_no_rows():
    rng = np.random.default_rng(4)
    assert not list(ngram_join.ties(_sketched([rng.integers(1, 2**63, n, np.uint64) for n in rng.integers(80, 400, 10_100)])))


@pytest.mark.parametrize("percent", [80, 30])
def test_many_rows_are_tied_like_few(monkeypatch, percent):
    rng = np.random.default_rng(5)
    sets = []
    for size in (3, 40, 190, 345, 700, 1400, 12000):
        own = rng.integers(1, 2**63, size, np.uint64)
        sets += [own[size * i // 25:] for i in range(12)]
    rows = _sketched([sets[i] for i in rng.permutation(len(sets))])

    def groups() -> set[frozenset[int]]:
        group = {row[0]: {row[0]} for row in rows}
        for a, b in ngram_join.ties(rows, percent):
            group[a] |= group[b]
            group.update(dict.fromkeys(group[a], group[a]))
        return {frozenset(g) for g in group.values()}

    many = groups()
    monkeypatch.setattr(ngram_join, "MANY_ROWS", len(rows) + 1)
    assert groups() == many and 1 < len(many) < len(rows)


@pytest.mark.parametrize("words", range(7))
def test_a_lone_text_of_few_words_has_shingles(words):
    data, offsets = buffers.text_bytes(pa.array([" ".join("abcdefg"[:words])]))
    hashes, at = buffers.shingle_sets(data, offsets)
    assert len(set(hashes.tolist())) == at[-1] == (words - 4 if words > 4 else min(words, 1))


def test_repeated_strings_are_cut_byte_by_byte(documents, rows):
    texts = [(r[1] or "").encode() for r in rows]
    counts = Counter(t[i:i + 400] for t in texts for i in range(len(t) - 399))
    want = []
    for r, t in zip(rows, texts):
        gone = set()
        for i in range(len(t) - 399):
            if counts[t[i:i + 400]] > 1:
                gone.update(range(i, i + 400))
        want.append((r[0], bytes(b for i, b in enumerate(t) if i not in gone)))
    marked = repeats.mark_repeats(documents)
    assert marked.columns == [*documents.columns, "spans"]
    got = marked.select("doc_id", repeats.kept_bytes(F.col("text"), F.col("spans")).alias("kept")).collect()
    assert sorted((r["doc_id"], bytes(r["kept"])) for r in got) == sorted(want)


def test_repeated_strings_of_words_are_cut_however_short(spark):
    rng = random.Random(5)
    long, short = _words(rng, 51, "abcdefghijkl"), _words(rng, 50, "abcdefghijkl")
    own = [_words(rng, n, "mnopqrst") for n in (30, 90, 70, 40, 60)]
    assert len(long) < 400
    texts = [f"{own[0]} {long} {own[1]}", f"{long.replace(' ', chr(10))}\n{own[2]}", f"{own[3]} {short}", f"{short} {own[4]}", "z " * 51, "z " * 52, long[:90], None, ""]
    # The last of the texts of one letter holds the string of the other twice.
    want = [f"{own[0]}  {own[1]}", f"\n{own[2]}", *texts[2:4], " ", " ", *texts[6:]]
    marked = repeats.mark_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3), words=51)
    got = marked.select("doc_id", repeats.kept_text(F.col("text"), F.col("spans")).alias("kept")).collect()
    assert {r["doc_id"]: r["kept"] for r in got} == dict(enumerate(want))


def test_token_counts_are_those_of_whole_texts(documents, rows, vocabulary):
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
    want = sorted((r[0], len((r[1] or "").encode()), len(model.encode(r[1] or ""))) for r in rows)
    got = tokens.count_tokens(documents, vocabulary, limit=100).collect()
    assert sorted(tuple(r)[:3] for r in got) == want
    assert all(r["over_limit"] == (r["n_tokens"] > 100) for r in got)


def test_a_long_text_is_cut_only_between_words():
    text = "a" * 30 + "  b\n c " + "word " * 40
    parts = tokens.safe_parts(text, 20)
    assert len(parts) > 5 and " ".join(parts) == text


def test_encoding_is_that_of_the_library_and_decodes_to_the_text(spark, documents, rows, vocabulary):
    encoded = pieces.encode(documents, vocabulary)
    decoded = pieces.decode(encoded, vocabulary, text="back").collect()
    assert sorted((r["doc_id"], r["back"] is None, r["back"] or "") for r in decoded) == sorted((r[0], r[1] is None, r[1] or "") for r in rows)
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
    rng = random.Random(4)
    known = list(pieces.vocabulary(vocabulary).ids)
    texts = [r[1] for r in rows if r[1] is not None and "▁" not in r[1]]
    texts += ["".join(rng.choices(known, k=rng.randint(1, 9))) for _ in range(500)] + [" " * n for n in range(40)] + ["a" * n for n in range(40)]
    got = pieces.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), vocabulary).collect()
    assert {r["doc_id"]: r["ids"] for r in got} == dict(enumerate(model.encode(texts)))


def test_fingerprints_follow_the_next_document(documents, rows):
    ordered = sorted(((r[0], r[1] or "") for r in rows), key=lambda r: (-r[0], r[1].encode()))
    want = []
    for i, (k, text) in enumerate(ordered):
        half = len(text) // 2
        want.append((k, len(text), hashlib.sha256((text[:len(text) - half] + ordered[(i + 1) % len(ordered)][1][:half]).encode()).hexdigest()))
    got = fingerprints.compare_with_next(documents).collect()
    assert sorted(tuple(r)[:3] for r in got) == sorted(want)
    prints = {r["doc_id"]: r["fingerprint"] for r in got}
    assert prints[0] == prints[1] != prints[2]
    long = next(r for r in got if r["doc_id"] == 14)
    assert 0.3 < long["near_edited"] < 0.7 and long["near_next"] < 0.1


def test_fingerprints_of_long_texts_see_a_small_common_section():
    rng = random.Random(6)
    section = _words(rng, 1000)
    texts = [f"{_words(rng, 10000)} {section} {_words(rng, 10000)}" for _ in range(2)]
    a, b, short = fingerprints.fingerprints(pa.array([*texts, section]))
    assert len(set(a["hash"]) & set(b["hash"])) >= 15
    assert 0.02 < fingerprints.likeness(a, b) < 0.1
    assert fingerprints.likeness(a, a) == 1 and len(short) == 48


def test_mix_meets_every_budget_and_repeats(documents, rows):
    got = mixing.mix(documents).collect()
    assert sorted((r["doc_id"], r["size"]) for r in got) == sorted((r[0], len(WORD.findall((r[1] or "").encode()))) for r in rows)
    for source in {r["source"] for r in got}:
        own = [r for r in got if r["source"] == source]
        assert sum(r["taken"] for r in own) == round(own[0]["target"]) <= 3 * own[0]["source_size"]
    assert all(r["taken"] <= 3 * r["size"] for r in got)
    assert sum({r["source"]: r["target"] for r in got}.values()) == pytest.approx(sum(r["size"] for r in got))
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix(documents.repartition(5)).collect()))
    assert mixing.draw(documents).columns == documents.columns


def test_language_model_counts_and_beats_word_counts(spark, documents, rows, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 8)
    seen = Counter(w for r in rows if r[0] % 4 for w in [*WORD.findall((r[1] or "").encode().lower()), None])
    total, distinct = sum(seen.values()), len(seen)
    want = []
    for r in rows:
        own = [*WORD.findall((r[1] or "").encode().lower()), None]
        want.append((r[0], len(own), sum(seen[w] > 0 for w in own), round(sum(math.log10((seen[w] + 1) / (total + distinct + 1)) for w in own), 3)))
    model = language_model.train(documents.filter("doc_id % 4 <> 0"))
    got = language_model.score(documents, model).collect()
    assert (model.tokens, model.words) == (total, distinct)
    assert sorted((r["doc_id"], r["n_tokens"], r["n_known"], round(r["base_score"], 3)) for r in got) == sorted(want)
    assert sum(r["score"] for r in got) > sum(r["base_score"] for r in got)
    scores = {r["doc_id"]: r["score"] for r in got}
    counts = Counter(language_model.tokens(pa.array([r[1] for r in rows if r[0] % 4], pa.string()))[0].tolist())
    short = [r for r in rows if len(r[1] or "") < 3000]
    for r in short[:20]:
        assert math.isclose(scores[r[0]], _score(r[1], model.lookup, counts), rel_tol=1e-4), r[0]


def _score(text: str | None, lookup: language_model.Lookup, counts: Counter) -> float:
    """The log10 probability of a text, token by token."""
    hashes, shapes, _ = language_model.tokens(pa.array([text], pa.string()))
    kinds, net, total = [0, 0, *lookup.classes(hashes, shapes)], lookup.network, 0.0
    words = dict(zip(lookup.contexts.tolist(), net.words))
    for i, word in enumerate(hashes.tolist()):
        before = words.get(int(hashes[i - 1])) if i else None
        context = net.far[kinds[i]] + (net.near[kinds[i + 1]] if before is None else before)
        odds = np.exp(net.out @ context + net.bias)
        kind = kinds[i + 2]
        total += math.log10(odds[kind] / odds.sum())
        if kind > language_model.OWN_CLASS:
            total += math.log10(counts[word] + 1) - lookup.class_logs[kind]
    return total


def test_words_of_one_class_predict_what_follows_each(spark):
    """Words that end alike share a class; only their own vectors tell them apart."""
    frequent = [f"{i}n" for i in range(70)]
    texts = [(i, " ".join(["axx red", "bxx blue"] * 5 + frequent * 10)) for i in range(40)]
    model = language_model.train(spark.createDataFrame(texts, "doc_id int, text string"))
    assert not set(model.lookup.own) & set(language_model.tokens(pa.array(["axx bxx"]))[0][:2])
    good, bad = (r["score"] for r in language_model.score(spark.createDataFrame(
        [(1, "axx red bxx blue"), (2, "axx blue bxx red")], "doc_id int, text string"), model).orderBy("doc_id").collect())
    assert good > bad + 1


def test_language_of_unseen_texts(spark, vocabulary):
    rng = random.Random(2)
    letters = {"x": "aeioulmn", "y": "bcdfgkrst"}
    made = [(i, _words(rng, 40, letters[g]), g, None, 0.0) for i, g in enumerate("xy" * 40)]
    known, new = spark.createDataFrame(made[:60], SCHEMA), spark.createDataFrame(made[60:] + [(100, None, "x", None, 0.0), (101, "12 !", "x", None, 0.0)], SCHEMA)
    got = {r["doc_id"]: r for r in language.identify(new, language.train(known, vocabulary)).collect()}
    assert [got[i]["lang_pred"] for i in (100, 101)] == ["und", "und"]
    assert all(got[r[0]]["lang_pred"] == r[2] and 0.5 < got[r[0]]["score"] <= 1 for r in made[60:])


def test_quality_of_unseen_texts(spark, documents, rows):
    rng = random.Random(3)
    made = [(i, _words(rng, 60) if i % 2 else "Spam " * rng.randint(20, 90), None, None, 0.0) for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(150)], "doc_id long, quality int, toxic int")
    all_rows = spark.createDataFrame(made, SCHEMA)
    model = quality.train(all_rows, labels)
    got = {r["doc_id"]: r["score"] for r in quality.score(all_rows.drop("score"), model).collect()}
    assert all((got[i] > 0.5) == bool(i % 2) for i in range(150, 200))
    assert quality.score(documents, model, into="q").filter("q between 0 and 1").count() == len(rows)


def test_words_known_from_earlier_batches_keep_their_pieces(spark, vocabulary):
    rng = random.Random(6)
    usual = [_words(rng, 1) for _ in range(40)]
    texts = [" ".join(rng.choices(usual, k=30)) + " " + _words(rng, 5) for _ in range(30)]
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "3")
    try:
        encoded = pieces.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), vocabulary).collect()
    finally:
        spark.conf.set(size, before)
    assert {r["doc_id"]: r["ids"] for r in encoded} == {i: model.encode(t) for i, t in enumerate(texts)}


def test_empty_tables_give_empty_results(spark, vocabulary):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for df in (ngram_join.join(none), repeats.mark_repeats(none), tokens.count_tokens(none, vocabulary), pieces.encode(none, vocabulary), mixing.mix(none),
               mixing.draw(none), fingerprints.compare_with_next(none), language.identify(none, language.train(none, vocabulary)),
               language_model.score(none, language_model.train(none)), quality.score(none, quality.train(none, labels))):
        assert df.count() == 0
