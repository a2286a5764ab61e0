"""Filter audit, quality rules and periodic runs against plain Python over small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from tillroll.llm import filter_audit, jobs, rules, runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n\t ", "a", "a b c", "x " * 30_000, "é # ß", "one\n\none\n one\none"]


def some_text(rng: random.Random) -> str:
    size = rng.choice([3, 60, 190, 230, 400])
    vocabulary = [f"w{i}" for i in range(rng.choice([20, 90, 400]))]
    words = [rng.choice(vocabulary) for _ in range(size)]
    if rng.random() < 0.3:
        words = [w.upper() for w in words]
    if rng.random() < 0.3:
        words.insert(0, rng.choice("#$%&*|"))
    return rng.choice([" ", "\n", "\t "]).join(words)


def failures(rows: list[tuple]) -> list[set[str]]:
    """The filters that each (doc_id, text, source) row fails."""
    first: dict[str, int] = {}
    for doc_id, text, _ in rows:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    out = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = WORD.findall(text)
        out.append({name for name, failed in {
            "A": len(words) < 200, "B": 2 * len(set(words)) < len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": doc_id > first[text]}.items() if failed})
    return out


def test_audit_equals_applying_all_orders(spark):
    rng = random.Random(1)
    texts = [some_text(rng) for _ in range(60)]
    rows = [(i, rng.choice(texts), rng.choice(["x", "y", None, ""])) for i in range(150)]
    rows += [(200 + i, t, "odd") for i, t in enumerate(ODD_TEXTS)] + [(5, texts[0], "x")] * 2
    labels = [(i, i % 3 == 0, i % 7 == 0 or None) for i in range(0, 220, 2)] + [(4, True, True)]
    good = {i for i, g, _ in labels if g}
    toxic = {i for i, _, t in labels if t}
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, source string, n int")
    found = filter_audit.audit_filters(
        docs, spark.createDataFrame(labels, "doc_id long, good boolean, toxic boolean")).collect()
    failed = failures(rows)
    expected, shares = {}, Counter()
    for part in {r[2] or "" for r in rows}:
        members = [(r[0], f) for r, f in zip(rows, failed) if (r[2] or "") == part]
        for order in permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, 1):
                out = [(i, f) for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                shares[part, name] += len(out)
                expected[part, "".join(order), step] = (
                    len(left), len(out), sum(name in f for _, f in members) - len(out),
                    sum(f == {name} for _, f in members), sum(i in good for i, _ in out),
                    sum(i in toxic for i, _ in out))
    assert {tuple(r[:3]): tuple(r[3:9]) for r in found} == expected
    assert all(r.shapley == shares[r.part, r.filter_order[r.step - 1]] for r in found)


def test_audit_of_no_documents_is_empty(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, good boolean, toxic boolean")
    assert filter_audit.audit_filters(docs, labels).collect() == []


@pytest.mark.parametrize("players", [2, 3, 5])
def test_least_squares_gives_shapley_values(players):
    rng = random.Random(players)
    value = [0] + [rng.randrange(100) for _ in range((1 << players) - 1)]
    marginal = [0] * players
    for order in permutations(range(players)):
        before = 0
        for i in order:
            marginal[i] += value[before | 1 << i] - value[before]
            before |= 1 << i
    weights = filter_audit.shapley_weights(players)
    assert [sum(w * v for w, v in zip(row, value)) for row in weights] == marginal


def expected_counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(repeated))


def test_text_counts(spark):
    rng = random.Random(3)
    texts = ODD_TEXTS + [some_text(rng) for _ in range(40)] + ["a b a b a b c", "a b c a b c", "|<> 𝒳𝒴"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    found = rules.text_counts(spark.createDataFrame(rows, "doc_id long, text string, words string"))
    assert {r.doc_id: tuple(r[3:]) for r in found.collect()} == {
        i: expected_counts(t) for i, t, _ in rows}


def test_quality_rules_keep_what_resembles_trusted_documents(spark):
    rng = random.Random(4)
    common = ["the", "of", "and", "to", "in"]

    def text(junk: bool) -> str:
        words = [rng.choice(common) if rng.random() < 0.4 else f"{rng.choice('bdfgk')}{rng.randrange(3000)}"
                 for _ in range(rng.randrange(60, 200))]
        return " ".join(w + "&&&" if junk else w for w in words)

    rows = [(i, text(i % 5 == 0), "x") for i in range(600)]
    rows += [(1000, None, "x"), (1001, "", "x"), (None, rows[1][1], "x"), (1, rows[1][1], "x"),
             (1002, "same words again " * 50, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    # Only some of the good documents are known to be so.
    trusted = docs.selectExpr("text", "doc_id < 300 AND doc_id % 5 > 0 AS trusted")
    found = rules.judge_quality(docs, rules.train(trusted)).collect()
    assert len(found) == len(rows)
    kept = {r.doc_id for r in found if r.kept}
    assert kept == {i for i in range(600) if i % 5} | {None}
    assert len({r.score for r in found if r.doc_id in (1, None)}) == 1
    failed = {r.doc_id for r in found if r.base_failed}
    assert failed == {1000, 1001, 1002}


def test_quality_rules_without_trusted_or_any_documents(spark):
    docs = spark.createDataFrame([(1, "word " * 9 + " ".join(map(str, range(90))))],
                                 "doc_id long, text string")
    model = rules.train(docs.selectExpr("text", "false AS trusted"))
    assert [(r.score, r.kept) for r in rules.judge_quality(docs, model).collect()] == [(0.0, True)]
    nothing = docs.where("false")
    model = rules.train(nothing.selectExpr("text", "true AS trusted"))
    assert rules.judge_quality(nothing, model).collect() == []
    assert [r.score for r in rules.judge_quality(docs, model).collect()] == [0.0]


def runs_by_definition(words: list) -> list[tuple[int, int, int]]:
    """Every run, by comparing the words with themselves at each possible period."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_those_by_definition():
    rng = random.Random(5)
    for _ in range(1500):
        letters = rng.choice([1, 2, 2, 3, 8])
        words = [rng.randrange(letters) for _ in range(rng.randrange(90))]
        for _ in range(rng.randrange(4)):
            at, size = rng.randrange(len(words) + 1), rng.randrange(1, 40)
            words[at:at] = (words[at:at + size] * rng.randrange(2, 8))[:rng.randrange(1, 260)]
        assert runs.find_runs(np.array(words, dtype=np.int64)) == runs_by_definition(words), words


def test_runs_are_cut_down_to_one_period(spark):
    long = " ".join(f"w{i}" for i in range(5000))
    rows = [(1, "so it goes, " * 5 + "so on", "a"), (2, None, "a"), (3, "no no no no no", "a"),
            (4, "x " * 200_000 + "y", "a"), (5, (long + " ") * 4, "a"), (1, "A a " * 3, "a"),
            (None, "\tq\u00a0 q\n", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = [(r.doc_id, [tuple(run) for run in r.runs], r.collapsed)
             for r in runs.collapse_runs(docs).collect()]
    assert sorted(found, key=str) == sorted([
        (1, [(0, 16, 3)], "so it goes, on"), (2, [], ""), (3, [], "no no no no no"),
        (4, [(0, 200_000, 1)], "x y"), (5, [(0, 20_000, 5000)], long), (1, [], "A a A a A a"),
        (None, [], "q\u00a0 q")], key=str)
    digests = {r.doc_id: r for r in jobs.run_digests(docs.where("doc_id > 1")).collect()}
    assert (digests[5].start, digests[5].length, digests[5].exponent_milli) == (0, 20_000, 4000)
    assert digests[2].n_runs == 0 and digests[2].start is None
    assert runs.collapse_runs(docs.where("false")).collect() == []
