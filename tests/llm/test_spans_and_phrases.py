"""Secrets, token alignments and collocations against plain Python versions, on
rows made up for the test: nulls, empty texts, repeated rows and odd characters."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlake.llm import alignments, collocations, credentials, repeats

SCHEMA = "doc_id long, text string, lang string, phrase string, spans int"
PLAIN = {
    "assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
    "access": re.compile("AKIA[A-Z0-9]+"),
    "hex": re.compile("[0-9a-f]+"),
}


def _spans(spark, texts: list[str | None]) -> list[list[tuple]]:
    rows = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    found = rows.withColumn("spans", credentials.secret_spans(F.col("text"))).orderBy("doc_id").collect()
    return [[tuple(s) for s in r.spans] for r in found]


def test_plain_secrets_equal_those_of_the_patterns(spark):
    # Credentials made up for the test.
    texts = [None, "", "é password = 'Ab1/cdefghijk' x", "token:secret=abcdefghijklmnop", "passwd=short api_key: \"0123456789abcdef01\"", "AKIAABCDEFGHIJ1234 AKIA12",
             "ſecret=abcdefghijklmnop toKen=abcdefghijklmnop", "deadbeefdeadbeef0\n0123456789abcde", "API_KEY==abcdefghijkl " * 3, "x" * 5000 + " apikey=abcdefghijklm"]
    least = {"assign": 12, "access": 18, "hex": 16}
    for text, found in zip(texts, _spans(spark, texts)):
        expected = [(m.start(), k, kind, m.end()) for k, (kind, pattern) in enumerate(PLAIN.items())
                    for m in pattern.finditer(text or "") if len(m[m.lastindex or 0]) >= least[kind]]
        assert [s for s in found if s[0] in PLAIN] == [(kind, a, b) for a, _, kind, b in sorted(expected)]


def test_weak_parts_are_reported_only_together(spark):
    # Credentials made up for the test.
    together = "db at postgres://db.example.com/main\nuser=anna\npassword=hunter22\n"
    apart = "user=anna is fine\n\npassword=hunter22\n\nsee https://example.com/a"
    far = "user=anna" + " word" * 100 + " password=hunter22"
    strong = "login: anna, secret=abcdefghijklmnop"
    mixed = "key_id=K77 wJalrXUtnFEMIK7MDENGbPxRfiCY"
    found = _spans(spark, [together, apart, far, strong, mixed, "wJalrXUtnFEMIK7MDENGbPxRfiCY"])
    assert [[s[0] for s in x] for x in found] == [["endpoint", "identifier", "secret"], [], [], ["identifier", "assign"], ["identifier", "secret"], []]
    assert together[slice(*found[0][2][1:])] == "password=hunter22"


@pytest.fixture(scope="module")
def models() -> tuple[str, str]:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


@pytest.mark.parametrize("common", [1, 1 << 20])
def test_alignment_equals_the_overlaps_of_all_tokens(spark, models, monkeypatch, common):
    monkeypatch.setattr(alignments, "COMMON", common)
    rng = random.Random(5)
    texts = [None, "", " ", "one two", "one two", "naïve  café 日本語 \U0001F600\n\tx", "<|endoftext|> </s> <0x41>", "a▁b", "\x00 end ", "é" * 300] + [
        " ".join("".join(rng.choices("abcdeéß1,", k=rng.randint(1, 9))) for _ in range(60)) for _ in range(8)]
    rows = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    aligned = alignments.align(rows, *models)
    got = {r.doc_id: r for r in alignments.link_statistics(aligned).collect()}

    model, pieces = Tokenizer.from_file(models[0]), sentencepiece.SentencePieceProcessor(model_file=models[1])
    model.encode_special_tokens = True
    a_bytes, b_bytes = alignments.Side(models[0]).bytes, alignments.Side(models[1]).bytes
    links, groups = {}, {}
    for i, text in enumerate(texts):
        sides = [(model.encode(" " + text, add_special_tokens=False).ids, a_bytes), (pieces.encode(text), b_bytes)] if text else []
        if not text or any(b"".join(known[t] for t in ids) != b" " + text.encode() for ids, known in sides):
            links[i], groups[i] = [], ""
            continue
        ranges = []
        for ids, known in sides:
            ends = np.cumsum([len(known[t]) for t in ids]).tolist()
            ranges.append(list(zip(ids, [0, *ends], ends)))
        links[i] = [(a, b) for a, s, e in ranges[0] for b, t, f in ranges[1] if s < f and t < e]
        cuts = sorted({e for _, _, e in ranges[0]} & {e for _, _, e in ranges[1]})
        groups[i] = ";".join("|".join(",".join(str(t) for t, s, e in side if start <= s and e <= end) for side in ranges) for start, end in zip([0, *cuts], cuts))
    counts = Counter(pair for own in links.values() for pair in set(own))
    most = {a: max(n for (b, _), n in counts.items() if b == a) for a, _ in counts}
    assert groups[7] == "" and groups[6] != ""
    for i in links:
        expected = (groups[i], len(links[i]), sum(counts[x] for x in links[i]), sum(counts[x] == most[x[0]] for x in links[i]))
        assert (got[i].groups, got[i].n_links, got[i].count_sum, got[i].n_best) == expected, i
        assert got[i].n_groups == (groups[i].count(";") + 1 if groups[i] else 0)


def test_quick_encoding_equals_that_of_the_library(models):
    side, model = alignments.Side(models[0]), Tokenizer.from_file(models[0])
    model.encode_special_tokens = True
    common = [chr(c) for c in [*range(0x500), *range(0x2010, 0x2028)]]
    texts = [f"a{c}b {c}1 {c}{c}  {c}\n {c}'s" for c in common] + ["<|endoftext|> it's we'll  \n\n x ", "日本 x", "ab" * 60_000]
    assert side.encode(texts) == [model.encode(" " + t, add_special_tokens=False).ids for t in texts]


def _plain_collocations(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, words = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            own = re.findall(r"[^ \t]+", piece)
            words[lang] += len(own)
            counts[lang].update(tuple(own[i:i + k]) for k in range(1, 6) for i in range(len(own) - k + 1))
    out = []
    for lang, f in counts.items():
        found = {p: n for p, n in f.items() if n >= least and len(p) > 1}
        inner = {p[i:i + k] for p in found for k in range(2, len(p)) for i in range(len(p) - k + 1) if f[p] >= f[p[i:i + k]]}
        scored = []
        for p, a in found.items():
            if p not in inner:
                score, k = min((1000 * a * words[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, words[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize(("least", "top", "bits"), [(4, 2000, 26), (3, 7, 7)])
def test_collocations_equal_those_counted_plainly(spark, monkeypatch, least, top, bits):
    monkeypatch.setattr(collocations, "FILTER_BITS", bits)  # few bits: the filter errs, the result stays
    rng = random.Random(3)
    texts = [None, "", "Same same same same same same", "New York, New York! new york\tcity; New York City\nnew york city"] + [
        " ".join(rng.choices(["a", "B", "b", "çé", "d.", "e,f", "g"], k=80)) for _ in range(30)]
    rows = [(i, t, [None, "en", "de"][i % 3], "x", 1) for i, t in enumerate(texts)] * 2
    found = collocations.collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), least, top=top)
    assert sorted(map(tuple, found.collect())) == _plain_collocations(rows, least, top)


def test_empty_tables_give_empty_results(spark, models):
    empty = spark.createDataFrame([], SCHEMA)
    assert collocations.collocations(empty).count() == 0
    assert alignments.link_statistics(alignments.align(empty, *models)).count() == 0
    assert empty.select(credentials.secret_spans(F.col("text"))).count() == 0


def test_short_repeated_passages_are_counted(spark):
    rng = random.Random(8)

    def words(n: int) -> str:
        return " ".join("".join(rng.choices("abcdefgh", k=3)) for _ in range(n))

    passage, short = words(51), words(50)  # both far below 400 bytes
    texts = [None, "", f"{words(30)} {passage} {words(9)}", f"{passage}\n{words(40)}", f"{words(20)} {short}", f"{short} {words(20)}", words(90)]
    rows = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    found = {r["name"]: r["n_passages"] for r in repeats.repeated_word_passages(rows, 51).collect()}
    names = [r[0] for r in rows.orderBy("doc_id").select(F.xxhash64("text")).collect()]
    assert {i: found[n] for i, n in enumerate(names) if n in found} == {2: 1, 3: 1}
