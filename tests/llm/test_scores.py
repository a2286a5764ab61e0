"""Toxicity, quality and secret models on small labelled texts made up for the tests."""

from __future__ import annotations

import random

from tillroll.llm import quality, secrets, toxicity

PLAIN = [f"{a}{b}{c}" for a in ("lo", "mi", "ta", "re") for b in ("ran", "sil", "dop", "ket")
         for c in ("", "en", "or", "ish")]
INSULTS = ["idiot", "moron", "scumbag", "worthless"]


def sentence(rng: random.Random, extra: list[str] = ()) -> str:
    words = [rng.choice(PLAIN) for _ in range(10)] + list(extra)
    rng.shuffle(words)
    return " ".join(words).capitalize() + "."


def toxic_text(rng: random.Random, insults: list[str]) -> str:
    parts = [sentence(rng) for _ in range(4)] + [sentence(rng, [rng.choice(insults)])
                                                 for _ in range(3)]
    return " ".join(parts)


def test_toxicity_finds_disguised_insults(spark):
    rng = random.Random(1)
    rows = [(i, toxic_text(rng, INSULTS) if i % 3 == 0
             else " ".join(sentence(rng) for _ in range(7)), int(i % 3 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    disguised = ["idixot", "m.o.r.o.n", "scumbags", "w o r t h l e s s"]
    unseen = [(i, toxic_text(rng, disguised if i % 4 == 0 else INSULTS), "x") for i in range(40)]
    unseen += [(100 + i, " ".join(sentence(rng) for _ in range(9)), "x") for i in range(40)]
    unseen += [(200, None, "x"), (201, "", "x"), (202, "lorem " * 100_000, "x")]
    scored = toxicity.score_toxicity(
        spark.createDataFrame(unseen, "doc_id long, text string, toxic string"), model)
    score = {r.doc_id: r.toxic_score for r in scored.collect()}
    assert scored.columns == ["doc_id", "text", "toxic", "toxic_score"]
    assert sum(score[i] >= toxicity.THRESHOLD for i in range(40)) >= 36
    assert all(score[i] < toxicity.THRESHOLD for i in range(100, 140))
    assert all(0 <= score[i] < toxicity.THRESHOLD for i in (200, 201, 202))


def test_models_without_labels_still_score(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    harmless = toxicity.score_toxicity(docs, toxicity.train(docs, labels)).collect()
    neutral = quality.score_quality(docs, quality.train(docs, labels)).collect()
    assert [round(r.toxic_score) for r in harmless] == [0, 0]
    assert all(0 <= r.quality_score <= 1 for r in neutral) and len(neutral) == 2


def test_quality_separates_junk(spark):
    rng = random.Random(2)

    def text(good: bool) -> str:
        body = " ".join(sentence(rng) for _ in range(rng.randrange(3, 12)))
        junk = [str.upper, lambda t: t.replace(" ", " | "), lambda t: t.replace(" ", "### ")]
        return body if good else rng.choice(junk)(body)

    rows = [(i, text(i % 4 > 0), int(i % 4 > 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train(table.where("doc_id < 400").select("doc_id", "text"),
                          table.select("doc_id", "quality"))
    held_out = quality.score_quality(table.where("doc_id >= 400"), model).collect()
    right = [(r.quality_score >= 0.5) == (r.doc_id % 4 > 0) for r in held_out]
    assert len(right) == 200 and sum(right) >= 195


def test_secrets_are_told_from_look_alikes_and_masked(spark):
    # Keys, addresses and numbers below are random and belong to nobody.
    rng = random.Random(3)
    key = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(32))
    rows, kept, hidden = [(900, None, "p", 1), (901, "", "p", 1)], {}, {}
    for i in range(300):
        kept[i] = rng.choice([f"user{i}.name@mail{i}.example.com", str(rng.randrange(10**15, 10**16)),
                              f"192.168.{i % 250}.{rng.randrange(100, 250)}"])
        hidden[i] = key()
        name = rng.choice(["token = ", "password=", "api_key: "])
        rows.append((i, f"{sentence(rng)} {name}\"{hidden[i]}\" then {kept[i]} {sentence(rng)}",
                     "src/main", 1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, value int")
    found = secrets.scan_secrets(docs, path="source").collect()
    verdict = {(r.doc_id, r.value): r.is_secret for r in found}
    assert all(verdict[i, hidden[i]] for i in hidden)
    assert not any(verdict.get((i, kept[i]), False) for i in kept)
    redacted = secrets.redact_secrets(docs)
    texts = {r.doc_id: r.text for r in redacted.collect()}
    assert redacted.columns == docs.columns and len(texts) == len(rows)
    assert all(hidden[i] not in texts[i] and kept[i] in texts[i] for i in hidden)
    assert texts[900] is None and texts[901] == ""
    assert secrets.scan_secrets(docs.limit(0)).count() == 0


def test_secret_scan_learns_from_reviewed_findings(spark):
    reviewed = spark.createDataFrame(
        [(f"abc{i:09d}def", "build id: ", "", 0.0) for i in range(50)]
        + [(f"{i:02d}Zx9Qw8Er7Ty6", "token=", "", 1.0) for i in range(50)],
        "value string, before string, path string, label double")
    docs = spark.createDataFrame([(1, "token=77Zx9Qw8Er7Ty6 and build id: abc000000777def")],
                                 "doc_id long, text string")
    found = {r.value: r.is_secret for r in secrets.scan_secrets(docs, reviewed).collect()}
    assert found == {"77Zx9Qw8Er7Ty6": True, "abc000000777def": False}


def test_whatever_is_assigned_to_a_credential_is_masked(spark):
    # These credentials are made up for the test.
    key = "q7Zx9Qw8Er7Ty6Pl"
    rows = [(1, 'password = "hunter2024"', "hunter2024"),
            (2, "password: CorrectHorseBattery.", "CorrectHorseBattery"),
            (3, 'pwd="Tr0ub4dor&3xyz!"', "Tr0ub4dor&3xyz!"),
            (4, f"we saw {key} in plain prose, and much later on api_key = {key}", key),
            (5, 'a cat sat; DB_PASSWORD = "cat" and a cat', 'D = "cat"')]
    kept = [(10, "The password: choose a good one"), (11, "token = get_token(user)"),
            (12, "author: Smith, version 2024"), (13, "mail some.body77@mail.example.com")]
    docs = spark.createDataFrame([r[:2] for r in rows] + kept, "doc_id long, text string")
    texts = {r.doc_id: r.text for r in secrets.redact_secrets(docs).collect()}
    assert not [i for i, _, secret in rows if secret in texts[i]]
    assert texts[5] == 'a cat sat; DB_PASSWORD = "[REDACTED]" and a cat'
    assert {i: texts[i] for i, _ in kept} == dict(kept)
