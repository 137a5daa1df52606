"""Embedding links and graph components against plain Python versions, on
vectors made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ledgerlake.llm import components, embedding_links

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string"


def _near(rows: list[tuple]) -> dict[int, set[int]]:
    def unit(v):
        ok = v and all(x is not None and math.isfinite(x) for x in v) and any(v)
        return np.array(v, np.float32).astype(float) / np.linalg.norm(np.array(v, np.float32).astype(float)) if ok else None

    units = [(r[0], unit(r[1]), r[2]) for r in rows]
    return {k: {j for j, w, h in units if j != k and v is not None and w is not None and g is not None and g == h and len(v) == len(w) and v @ w >= 0.93}
            for k, v, g in units}


@pytest.mark.parametrize("crowded_bits", [20, 1])  # with 1, small buckets are split as crowded ones are
def test_links_equal_all_pairs(spark, monkeypatch, crowded_bits):
    monkeypatch.setattr(embedding_links, "BLOCK_NODES", 16)  # so that the crowd below is split
    monkeypatch.setattr(embedding_links, "CROWDED_BITS", crowded_bits)
    random = np.random.default_rng(4)
    centre = random.normal(size=16)
    vectors = [*(centre + random.normal(size=(70, 16)) * 0.15), *random.normal(size=(40, 16)), centre, centre]
    rows = [(i, [float(x) for x in v], i % 2, None) for i, v in enumerate(vectors)]
    rows += [(200, None, 0, None), (201, [0.0] * 16, 0, None), (202, [float("nan")] + [1.0] * 15, 0, None), (203, [None] + [1.0] * 15, 0, None),
             (204, rows[0][1], None, None), (205, rows[0][1][:8], 0, None), (206, [], 0, None)]
    near = _near(rows)
    got = {r["vec_id"]: r for r in embedding_links.link(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)
    assert {k: r["n_links"] for k, r in got.items()} == {k: len(x) for k, x in near.items()}
    for k, r in got.items():
        reach, new = {k}, {k}
        while new:
            new = set().union(*(near[i] for i in new)) - reach
            reach |= new
        assert (r["component_id"], r["kept"]) == (min(reach), k == min(reach))


def test_no_embeddings(spark):
    assert embedding_links.link(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_path_a_star_and_a_cycle(spark):
    path = [(i, i + 1) for i in range(1, 20)]
    star = [(100, i) for i in range(101, 130)]
    cycle = [(200 + i, 200 + (i + 1) % 7) for i in range(7)] + [(300, 300)]
    got = dict(map(tuple, components.connected(spark.createDataFrame(path + star + cycle, "a long, b long")).collect()))
    assert got == {**dict.fromkeys(range(1, 21), 1), **dict.fromkeys(range(100, 130), 100), **dict.fromkeys(range(200, 207), 200)}
