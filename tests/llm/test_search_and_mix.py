"""Neighbour search, URL rules, licence notices, source mixing and the whole pipeline."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

import corpus_pipeline
from conftest import data_dir
from tillroll.llm import licences, mixing, neighbours, url_rules


def test_hilbert_curve_visits_neighbours_in_turn():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    path = grid[np.argsort(neighbours.hilbert_index(grid, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 16)) * rng.uniform(0.5, 2, size=(3000, 1))
    vectors[100:160] = 3 * vectors[100]                  # ties, and the largest products
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0], []]
    rows += [(5000 + 20 * i, v, "x") for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank string")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), 10,
                                          curves=8, window=400).collect()
    asked = range(0, 3000, 20)
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    truth = {(q, int(v)) for q in asked
             for v in np.lexsort((np.arange(3000), -scores[q].round(9)))[:10]}
    assert len(found) == len(asked) * 10
    assert len(truth & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(truth)
    tied = [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 140]
    assert tied == list(range(100, 110))
    assert neighbours.nearest_neighbours(table.limit(0), table).count() == 0


def test_small_tables_are_searched_along_the_curves_too(spark, monkeypatch):
    measured, reach_of = [], neighbours._reach
    monkeypatch.setattr(neighbours, "_reach", lambda *a: measured.append(reach_of(*a)) or measured[-1])
    vectors = np.random.default_rng(3).normal(size=(400, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<double>")
    for window in (400, 100, 10):
        found = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), 5, curves=4, window=window)
        assert found.count() == 20 * 5
    assert len(measured) == 3


def test_queries_of_another_length_take_no_part(spark):
    schema = "vec_id long, embedding array<double>"
    vectors = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(1, 9)] + [(20, [1.0])], schema)
    # Most queries have a length that few vectors have.
    queries = spark.createDataFrame([(1, [1.0, 1.0])] + [(i, [1.0]) for i in range(20, 25)], schema)
    found = neighbours.nearest_neighbours(vectors, queries, 3).collect()
    assert [(r.query_id, r.vec_id) for r in sorted(found, key=lambda r: r["rank"])] == [(1, 8), (1, 7), (1, 6)]
    assert neighbours.nearest_neighbours(vectors, queries.where("vec_id > 1"), 3).collect() == []


@pytest.mark.parametrize("spread", [0.05, 10])
def test_neighbours_among_many_copies(spark, spread):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(60, 16))[np.arange(6000) % 60] + spread * rng.normal(size=(6000, 16))
    vectors[::3] = vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), 10,
                                          curves=4, window=50).collect()
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    truth = {(q, int(v)) for q in range(0, 6000, 20)
             for v in np.lexsort((np.arange(6000), -scores[q].round(9)))[:10]}
    assert len(found) == len(truth)
    hits = truth & {(r.query_id, r.vec_id) for r in found}
    assert len(hits) >= 0.9 * len(truth)
    copies = {(q, v) for q, v in truth if q % 3 == 0}
    assert copies <= hits


def test_url_rules_match_plain_search(spark):
    rng = random.Random(2)
    rules = [("org", "/", "allow"), ("a.org", "/x", "block"), ("a.org", "/xy", "allow"),
             ("b.a.org", "", "block"), ("com", "/de/", "block"), (None, "/", "block")]
    hosts = ["org", "a.org", "B.a.org", "xa.org", "c.com", "a.org.", "", "a-b.org", "b.a.org:80"]
    urls = [f"{rng.choice(['http', 'x'])}://{rng.choice(hosts)}"
            f"{rng.choice(['', '/', '/x', '/xyz?q=/', '/de/1#a', '?a=://b.org/'])}"
            for _ in range(400)] + [None, "", "no scheme", "://a.org/x"] * 2
    pages = spark.createDataFrame([(i // 2, u, "x") for i, u in enumerate(urls)],
                                  "page_id long, url string, host string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")

    def judge(url):
        host = path = ""
        if url and "://" in url:
            rest = url.split("://", 1)[1]
            cut = min([i for i, c in enumerate(rest) if c in "/?#"] or [len(rest)])
            host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
        fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules
                if h and ("." + host).endswith("." + h) and path.startswith(p)]
        return (host, path, *(max(fits)[2:] if fits else (None, "allow")))

    found = url_rules.judge_urls(pages, table).collect()
    assert (sorted(map(str, map(tuple, found)))
            == sorted(str((i // 2, *judge(u))) for i, u in enumerate(urls)))
    assert url_rules.judge_urls(pages, table.limit(0)).where("rule is not null").count() == 0
    assert url_rules.judge_urls(pages.limit(0), table).count() == 0


def test_licence_notices(spark):
    filler = "some words that stand around the notice and mean nothing much "
    notice = licences.TEMPLATES[1][1]
    changed = notice.replace("obtaining", "getting")
    rows = [(1, filler * 9 + "Released under the MIT license!" + filler), (2, filler * 50),
            (3, filler * 3 + notice + " " + filler), (4, changed), (5, None), (6, ""),
            (7, "Licensed under the Apache License, Version 2.0.")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, licence string")
    found = {(r.doc_id, r.licence): r for r in licences.find_licences(docs).collect()}
    assert set(found) == {(1, "MIT"), (3, "MIT"), (4, "MIT"), (7, "Apache-2.0")}
    assert (found[1, "MIT"].begin_word, found[1, "MIT"].end_word) == (99, 104)
    assert found[4, "MIT"].containment < 1 == found[3, "MIT"].containment


def test_mix_meets_targets(spark):
    rng = random.Random(3)
    sources = ["a", "b", "c", "d", None]
    rows = [(i, "w " * rng.randrange(0, 60), rng.choice(sources[:1] * 6 + sources), i)
            for i in range(4000)] + [(9000, None, "a", 0), (9001, "", "b", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, position int")
    mix = mixing.mix_sources(docs).collect()
    assert len(mix) == len(rows)
    size = {s: sum(len((t or "").split()) for _, t, o, _ in rows if o == s) for s in sources}
    weight = dict(zip(sources, [5, 2, 1, 5, 2]))
    left, targets, total = dict(weight), {}, 1.5 * sum(size.values())
    while True:  # deal out by weight until no source is above twice its size
        share = (total - sum(targets.values())) / sum(left.values())
        over = [s for s in left if share * left[s] > 2 * size[s]]
        if not over:
            targets |= {s: share * w for s, w in left.items()}
            break
        targets |= {s: 2.0 * size[s] for s in over}
        left = {s: w for s, w in left.items() if s not in over}
    for s in sources:
        own = [r for r in mix if r.source == s]
        assert abs(own[0].target - targets[s]) < 1e-6 * total and own[0].source_size == size[s]
        assert abs(sum(r.taken for r in own) - targets[s]) <= 60
    assert all(r.taken == r.size * len(r.positions) <= 2 * r.size for r in mix)
    assert all(0 <= p <= 1 for r in mix for p in r.positions)
    assert sorted(map(str, mix)) == sorted(map(str, mixing.mix_sources(docs).collect()))
    order = mixing.training_order(docs)
    assert order.columns == [*docs.columns[:3], "reading", "position"]
    places = [r.position for r in order.collect()]
    assert places == sorted(places) and len(places) == sum(len(r.positions) for r in mix)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_pipeline_runs_every_stage(spark):
    folder = data_dir("odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    mixed = corpus_pipeline.run(spark, folder)
    assert set(docs.columns) <= set(mixed.columns)
    assert 0 < mixed.select("doc_id").distinct().count() < docs.count()
