"""Near-duplicate documents, repeated passages and benchmark leaks against brute force."""

from __future__ import annotations

import random

import pytest
import xxhash

from tillroll.llm.components import connected_components
from tillroll.llm.contamination import drop_contaminated, find_leaks
from tillroll.llm.passages import repeated_passages
from tillroll.llm.simhash import drop_near_duplicates, fingerprint, simhash_groups

VOCABULARY = [f"w{i}" for i in range(3000)]
DOCS = "doc_id long, text string, simhash string, source string"


def words(rng: random.Random, count: int) -> list[str]:
    return [rng.choice(VOCABULARY) for _ in range(count)]


def components(nodes, edges) -> dict:
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_match_union_find(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)]
    edges += [(i, i + 1) for i in range(1000, 1060)] + [(7, 7), (2000, 2000)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    nodes = {n for e in edges for n in e}
    assert dict(found) == components(nodes, edges) and len(found) == len(nodes)


def test_components_of_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprint_follows_its_definition():
    text = "One two\tTHREE four  five\nsix é one two three four"
    shingles = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingles[i:i + 4]), 42)
              for i in range(len(shingles) - 3)]
    expected = sum(1 << b for b in range(64)
                   if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert fingerprint(text) == expected
    assert fingerprint("Ab c") == xxhash.xxh64_intdigest(b"ab c", 42)
    assert fingerprint(None) == fingerprint(" \n") == 0


@pytest.mark.parametrize("bucket_limit", [200, 2])
def test_simhash_groups_match_all_pairs(spark, bucket_limit):
    rng = random.Random(1)
    texts = [None, "", "  ", "x" * 200_000]
    for _ in range(12):
        base = words(rng, 150)
        for _ in range(9):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(150)] = rng.choice(VOCABULARY)
            texts.append(" ".join(copy))
    rows = [(i, t, "clash", None) for i, t in enumerate(texts)]
    found = simhash_groups(spark.createDataFrame(rows, DOCS), bucket_limit=bucket_limit).collect()
    prints = {i: fingerprint(t) for i, t in enumerate(texts)}
    near = [(a, b) for a in prints for b in prints
            if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    assert {r.doc_id: r.component_id for r in found} == components(prints, near)
    assert len(found) == len(rows)


def test_one_document_of_a_group_stays(spark):
    text = " ".join(words(random.Random(2), 80))
    docs = spark.createDataFrame([(5, text, "a", "s"), (3, text, "b", "s"), (9, "other", "c", "s")],
                                 DOCS)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {3, 9}
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_repeated_passages_are_found_wherever_they_stand(spark):
    rng = random.Random(3)
    shared = [words(rng, rng.randrange(51, 90)) for _ in range(8)]
    rows, planted = [(900, None), (901, ""), (902, "a a " * 3000)], set()
    for i in range(150):
        text = words(rng, rng.randrange(60, 200))
        if i % 3 == 0:
            at = rng.randrange(len(text))
            text[at:at] = shared[i // 3 % 8]
            planted.add(i)
        rows.append((i, " ".join(text)))
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found} - {902} == planted
    assert all(r.removed for r in found if r.doc_id in planted and r.doc_id >= 24)
    assert not any(r.removed for r in found if r.doc_id in planted and r.doc_id < 24)


def test_passages_around_a_common_phrase_are_all_matched(spark):
    rng = random.Random(6)
    phrase = "all rights reserved by the owner".split()
    texts = [" ".join(words(rng, 14) + phrase + words(rng, 14)) for _ in range(2000)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(5000 + i, t) for i, t in enumerate(texts[:1500])]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    pairs = {(r.doc_id, r.first_doc_id) for r in found if r.removed}
    whole = {r.doc_id for r in found}
    assert all(a == b + 5000 for a, b in pairs)
    assert {d for d in whole if d < 5000} == {d - 5000 for d in whole if d >= 5000}
    assert len(pairs) >= 0.98 * 1500


def test_short_passages_are_found_whole_despite_a_changed_word(spark):
    rng = random.Random(12)
    rows = []
    for i in range(300):
        passage = words(rng, 51)
        changed = list(passage)
        if i % 2:
            changed[rng.randrange(51)] = "changed"
        rows.append((i, " ".join(words(rng, 60) + passage + words(rng, 60))))
        rows.append((1000 + i, " ".join(words(rng, 80) + changed + words(rng, 40))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [r for r in repeated_passages(docs, min_words=40).collect() if r.removed]
    assert all(r.doc_id == r.first_doc_id + 1000 for r in found)
    exact = [r for r in found if r.doc_id % 2 == 0]
    assert len({r.doc_id for r in exact}) >= 0.97 * 150
    assert len({r.doc_id for r in found}) >= 0.97 * 300
    # A few words beyond the passage may go with a long paragraph; hardly any of its own are left.
    assert all(r.begin_word >= 80 - 8 and r.end_word <= 131 + 8 for r in exact)
    assert sum(r.end_word - r.begin_word for r in exact) >= 0.97 * 51 * 150


def test_crowded_phrases_lose_no_near_copy(spark):
    rng = random.Random(8)
    phrase = "terms and conditions apply to this offer today".split()
    texts = [phrase + words(rng, 32) for _ in range(400)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    rows += [(1000 + i, " ".join(t[:39] + ["altered"])) for i, t in enumerate(texts)]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    copies = {(r.doc_id, r.first_doc_id) for r in found if r.removed and r.doc_id >= 1000}
    assert len({d for d, first in copies if first == d - 1000}) >= 0.97 * 400


def test_passages_of_odd_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_passages(none).count() == 0
    line = " ".join(f"x{i}" for i in range(60))
    rows = [(1, line, 5, "a"), (2, line, None, None), (3, None, 1, "b"), (4, " \n ", 1, "b"),
            (5, "word " * 200_000, 1, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, begin int, content string")
    found = {r.doc_id: r for r in repeated_passages(docs).collect() if r.doc_id < 5}
    assert {d: (r.begin_word, r.end_word, r.first_doc_id, r.removed) for d, r in found.items()} == {
        1: (0, 60, 1, False), 2: (0, 60, 1, True)}


def test_benchmark_leaks_survive_edits(spark):
    rng = random.Random(5)
    items = [(i, " ".join(words(rng, rng.randrange(15, 60)))) for i in range(40)]
    bench = spark.createDataFrame(items + [(98, None), (99, "too short")],
                                  "item_id long, text string")
    rows, expected = [(900, None), (901, ""), (902, items[0][1].upper())], {(902, 0)}
    for i in range(200):
        text = words(rng, 120)
        if i % 2:
            item = rng.randrange(40)
            copy = items[item][1].split()
            for _ in range(len(copy) // 10):
                copy[rng.randrange(len(copy))] = "changed"
            text[30:30] = copy
            expected.add((i, item))
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = find_leaks(docs, bench)
    pairs = {(r.doc_id, r.item_id) for r in found.collect()}
    assert pairs <= expected and len(pairs) >= 0.97 * len(expected)
    # Searching the benchmark in several passes gives the same.
    parts = find_leaks(docs, bench, block_chars=2_000).collect()
    assert {(r.doc_id, r.item_id) for r in parts} == pairs
    clean = {r.doc_id for r in drop_contaminated(docs, bench).collect()}
    assert clean == {r[0] for r in rows} - {d for d, _ in pairs}
    assert find_leaks(docs, bench.limit(0)).count() == 0


def test_short_benchmark_items_survive_edits_at_any_place(spark):
    rng = random.Random(8)
    items = [(i, " ".join(words(rng, 15))) for i in range(400)]
    rows = []
    for i, item in items:
        copy = item.split()
        for at in rng.sample(range(15), 3):
            copy[at] = "changed"
        rows.append((i, " ".join(words(rng, rng.randrange(20, 40)) + copy + words(rng, 30))))
    found = find_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert all(r.doc_id == r.item_id for r in found)
    assert len(found) >= 0.95 * len(items)


def test_copies_beside_first_occurrences_are_removed(spark):
    rng = random.Random(9)
    long, line = words(rng, 400), words(rng, 100)
    rows = [(1, " ".join(long[:220])), (2, " ".join(long)), (3, " ".join(long[180:])),
            (4, " ".join(line * 4))]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    size = {(d, removed): sum(r.end_word - r.begin_word for r in found
                              if r.doc_id == d and r.removed == removed)
            for d in range(1, 5) for removed in (True, False)}
    assert size[1, True] == size[3, False] == 0
    assert size[2, True] >= 150 and size[2, False] >= 130
    assert size[4, True] >= 250 and 50 <= size[4, False] <= 130
