"""Finds credentials in texts and tells them from look-alikes with a random forest.

Patterns list candidates: whatever looks like a key, and whatever is assigned to a credential's
name. The forest then judges each by its length, how its characters follow
each other, how much of it dictionary words cover, the path it was found under and the words
around it. All steps are Spark SQL functions and Spark ML, so rows never leave the JVM.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A candidate by its looks: 12 or more characters that keys are made of, with a digit among them.
CANDIDATE = (r"(?<![A-Za-z0-9+/_.@\-])(?=[A-Za-z+/_.@\-]*[0-9])"
             r"[A-Za-z0-9+/_.@\-]{11,}[A-Za-z0-9+/=]")
BEFORE_CHARS = 24
#: Names that credentials are assigned to.
NAMES = ("token", "password", "passwd", "pwd", "secret", "apikey", "api_key", "access_key",
         "auth", "credential", "private_key", "bearer")
#: A credential's name, with what follows it in longer names, and the sign that assigns a value.
ASSIGNMENT = ("(?i:" + "|".join(NAMES) + r")(?:[_\-]\w{1,20}|[0-9]{1,3}|[A-Z][a-z]\w{0,20})?"
              r"[\"']?\s{0,5}(?::=|=>|[:=](?![:=]))\s{0,5}")
#: An assignment with its value: all between quotes, or else all up to white space.
ASSIGNED = (ASSIGNMENT + r"(?:\"[^\"\n]+(?=\")|'[^'\n]+(?=')"
            r"|[\"']?[^\s\"'<>]*[^\s\"'<>.,;:)\]}])")
#: Without quotes, these are words, numbers or pieces of code rather than credentials.
EVERYDAY = (r"^([A-Za-z]?[a-z]+|[A-Z]+|[0-9.,]+|[A-Za-z_]+([._][A-Za-z_]+)+)$"
            r"|^[$%{(\[*&]|\w[(\[]|->|://")
#: Secrets that a text may hold elsewhere with another meaning; they are masked where assigned.
COMMON = r"^([A-Za-z]?[a-z]+|[A-Z]+|[0-9.,]{1,11}|.{1,5})$"
#: Words that mark samples, in values, before them or in paths.
SAMPLES = ("example", "sample", "dummy", "placeholder", "changeme", "your_", "test", "fixture",
           "mock", "redacted", "xxxx")
#: First characters that public services give their keys.
PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "gho_", "glpat-", "xoxb-", "xoxp-", "sk_live_", "npm_")
#: Words that show up inside identifiers, addresses and file names, but hardly in random keys.
DICTIONARY = ("mail", "http", "www", "com", "org", "net", "html", "index", "user", "admin", "home",
              "file", "data", "name", "value", "config", "default", "server", "client", "service",
              "version", "release", "build", "main", "master", "image", "static", "public", "local",
              "the", "and", "ing", "tion", "ment", "able", "other", "with", "that", "this")
#: The commonest letter pairs of English text.
PAIRS = ("th", "he", "in", "er", "an", "re", "on", "at", "en", "nd", "ti", "es", "or", "te", "st")
MASK = "[REDACTED]"
THRESHOLD = 0.5
#: Findings that train the forest at most.
TRAIN_ROWS = 50_000
TREES = 20
DEPTH = 6

FEATURES = ("length", "digits", "capitals", "turns", "repeats", "common_pairs", "hexadecimal",
            "dictionary", "path_depth", "path_sample", "name_before", "assigned", "sample_near",
            "named", "everyday")


def _any(words: tuple[str, ...]) -> str:
    return "(?i)(" + "|".join(words) + ")"


def _removed(text: str, pattern: str) -> Column:
    """Share of a text that a pattern covers."""
    return 1 - F.length(F.regexp_replace(text, pattern, "")) / F.length(text)


def _quoted(text: Column) -> Column:
    """A pattern that matches just this text."""
    return F.concat(F.lit(r"\Q"), F.replace(text, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))


def find_candidates(docs: DataFrame, path: str | None = None) -> DataFrame:
    """(doc_id, begin, value, before, path): candidates of each whole text, in all their places.

    begin is the character, from 1, where the value first occurs; before is the text that leads
    up to it, one row for each different one. `path` names the column that says where a document
    came from. Null and empty texts have no candidates.
    """
    where = F.coalesce(F.col(path).cast("string"), F.lit("")) if path else F.lit("")
    keys = F.array_distinct(F.regexp_extract_all("text", F.lit(CANDIDATE), 0))
    assigned = F.array_distinct(F.regexp_extract_all("text", F.lit(ASSIGNED), 0))

    def parts(whole: Column) -> Column:
        value = F.regexp_replace(whole, "^" + ASSIGNMENT + "[\"']?", "")
        return F.struct(value.alias("value"), F.left(whole, F.length(whole) - F.length(value))
                        .alias("lead"))

    found = (docs.select("doc_id", "text", where.alias("path"), keys.alias("keys"),
                         assigned.alias("assigned"))
             .where("size(keys) > 0 or size(assigned) > 0")
             .select("doc_id", "text", "path", F.explode(F.concat(
                 F.transform("keys", lambda k: F.struct(k.alias("value"), F.lit("").alias("lead"))),
                 F.filter(F.transform("assigned", parts),
                          lambda a: (a["value"] != "") & ~F.array_contains("keys", a["value"]))))
                 .alias("found"))
             .select("doc_id", "text", "path", "found.value", "found.lead"))
    whole = F.concat("lead", "value")
    pieces = F.split("text", _quoted(whole))
    leads = F.array_distinct(F.transform(F.slice(pieces, 1, F.size(pieces) - 1),
                                         lambda p: F.right(p, F.lit(BEFORE_CHARS))))
    return found.select("doc_id", F.expr("instr(text, value)").alias("begin"), "value", "path",
                        "lead", F.explode(leads).alias("before")).select(
        "doc_id", "begin", "value", F.concat("before", "lead").alias("before"), "path")


def with_features(found: DataFrame) -> DataFrame:
    """Adds the numbers the forest judges by, named in FEATURES."""
    runs = F.col("value")
    for pattern, one in (("[a-z]+", "a"), ("[A-Z]+", "A"), ("[0-9]+", "0"), ("[^a-zA-Z0-9]+", "-")):
        runs = F.regexp_replace(runs, pattern, one)
    columns = {
        "length": F.length("value"),
        "digits": _removed("value", "[0-9]"),
        "capitals": _removed("value", "[A-Z]"),
        "turns": F.length(runs) / F.length("value"),
        "repeats": 1 - F.length(F.regexp_replace("value", r"(.)\1+", "$1")) / F.length("value"),
        "common_pairs": _removed("value", _any(PAIRS)),
        "hexadecimal": F.col("value").rlike("^([0-9a-f]+|[0-9A-F]+)$"),
        "dictionary": _removed("value", _any(DICTIONARY)),
        "path_depth": F.length(F.regexp_replace("path", "[^/]", "")),
        "path_sample": F.col("path").rlike(_any(SAMPLES)),
        "name_before": F.col("before").rlike(_any(NAMES)),
        "assigned": F.col("before").rlike("[=:]\\s*[\"']?$"),
        "sample_near": F.concat("before", "value").rlike(_any(SAMPLES)),
        "named": F.col("before").rlike(ASSIGNMENT + "[\"']?$"),
        "everyday": F.col("value").rlike(EVERYDAY) & ~F.col("before").rlike("[\"']$"),
    }
    return found.withColumns({n: c.cast("double") for n, c in columns.items()})


def label_findings(found: DataFrame) -> DataFrame:
    """Labels the candidates (with features) whose nature is plain, for want of reviewed ones.

    1: a value assigned to a credential's name, or one with a known service prefix.
    0: a sample; a word, number or piece of code that is assigned without quotes; elsewhere, an
    address, a bare number or a value made of words. The rest get null.
    """
    prefixed = F.col("value").rlike("^(" + "|".join(PREFIXES) + ")")
    mixed = F.col("digits").between(0.01, 0.99)
    named = F.col("named") == 1
    harmless = ((F.col("sample_near") == 1) | (named & (F.col("everyday") == 1))
                | (~named & (F.col("value").contains("@") | ~mixed | (F.col("dictionary") > 0.4))))
    secret = prefixed | ((F.col("name_before") == 1) & (F.col("assigned") == 1))
    return found.withColumn("label", F.when(harmless, 0.0).when(secret, 1.0))


def train(findings: DataFrame, seed: int = 1) -> PipelineModel | None:
    """Trains the forest on labelled findings: FEATURES and label (1 secret, 0 false alarm).

    Uses up to TRAIN_ROWS of them, drawn by hash. Returns None unless both labels occur.
    """
    rows = (findings.where("label is not null").orderBy(F.xxhash64("value", "before"))
            .limit(TRAIN_ROWS).select("label", *FEATURES).checkpoint())
    if rows.select("label").distinct().count() < 2:
        return None
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=seed),
    ]).fit(rows)


def scan_secrets(docs: DataFrame, findings: DataFrame | None = None,
                 path: str | None = None) -> DataFrame:
    """Every candidate credential of every text, with the forest's verdict.

    Takes docs (doc_id, text and the `path` column, if named; others are ignored) and findings
    that people have labelled, in the columns value, before, path and label. Without findings,
    the documents' own plain cases are used (see `label_findings`), and plain secrets score 1.
    Returns doc_id, begin, value, score (0 to 1) and is_secret, one row per document and distinct
    value; of its places in the text, the most telling one counts. If the findings hold
    one label only there is nothing to tell apart, and every candidate gets that label.
    """
    found = with_features(find_candidates(docs, path)).checkpoint()
    labelled = label_findings(found) if findings is None else with_features(findings)
    model = train(labelled)
    if model is None:
        only = labelled.agg(F.coalesce(F.max("label"), F.lit(0.0))).first()[0]
        scored = found.withColumn("score", F.lit(only))
    else:
        scored = (model.transform(found if findings is not None else labelled)
                  .withColumn("score", vector_to_array("probability")[1]))
        if findings is None:
            scored = scored.withColumn("score", F.greatest("score", "label"))
    return (scored.groupBy("doc_id", "value")
            .agg(F.min("begin").alias("begin"), F.max("score").alias("score"))
            .select("doc_id", "begin", "value", "score",
                    (F.col("score") >= THRESHOLD).alias("is_secret")))


def redact_secrets(docs: DataFrame, findings: DataFrame | None = None,
                   path: str | None = None) -> DataFrame:
    """The documents, each secret in their texts replaced by MASK; all columns and rows stay.

    Secrets that are everyday words, or very short, are replaced where a credential's name is
    assigned to them; all others everywhere.
    """
    sized = F.struct(F.length("value").alias("length"), "value")    # the longest go first
    secrets = (scan_secrets(docs, findings, path).where("is_secret").groupBy("doc_id")
               .agg(F.sort_array(F.collect_set(sized), asc=False).alias("_secrets")))

    def mask(text: Column, secret: Column) -> Column:
        value = secret["value"]
        assigned = F.concat(F.lit("(" + ASSIGNMENT + "[\"']?)"), _quoted(value), F.lit(r"(?!\w)"))
        return (F.when(value.rlike(COMMON), F.regexp_replace(text, assigned, F.lit("$1" + MASK)))
                .otherwise(F.replace(text, value, F.lit(MASK))))

    hidden = F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(
        F.aggregate("_secrets", F.col("text"), mask))
    return docs.join(secrets, "doc_id", "left").withColumn("text", hidden).select(*docs.columns)
