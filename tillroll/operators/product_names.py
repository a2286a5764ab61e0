"""One name for descriptions of a product that differ only in spelling.

Descriptions are alike if they differ by one character or by two swapped neighbours. To find such
pairs without comparing all, every description gives the patterns that a single change leaves as
they are, such as the text without its third character. Descriptions that share a pattern are alike
by construction, so groups grow by passing the smallest member's label along shared patterns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import WHITE_SPACE
from tillroll.operators.cleaning import CLEAN_RETAIL_SQL
from tillroll.settings import ensure_checkpoint_dir


def compared_form(description: Column) -> Column:
    """Upper case, with every run of white space as one space and none at the ends."""
    return F.btrim(F.regexp_replace(F.upper(description), f"[{WHITE_SPACE}]+", " "))


def _patterns(forms: DataFrame) -> DataFrame:
    """(StockCode, id, pattern, ties): hashes of what single changes leave of each form.

    Forms with a common pattern are alike if it ``ties`` any of them. A text with a character dropped
    doesn't by itself: it must be a form too.
    """
    form, size = F.col("form"), F.length("form")
    places = F.when(size > 0, F.sequence(F.lit(1), size)).otherwise(F.array().cast("array<int>"))

    def pattern(kind: str, *parts: Column) -> Column:
        return F.xxhash64("digits", F.lit(kind), *parts)

    def before(i: Column) -> Column:
        return F.substr(form, F.lit(1), i - 1)

    def swapped(i: Column) -> Column:
        pair = F.array_sort(F.array(F.substr(form, i, F.lit(1)), F.substr(form, i + 1, F.lit(1))))
        return pattern("swapped", i, before(i), pair, F.substr(form, i + 2))

    tying = F.concat(
        F.array(pattern("text", form)),
        F.transform(places, lambda i: pattern("replaced", i, before(i), F.substr(form, i + 1))),
        F.transform(F.filter(places, lambda i: i < size), swapped))
    dropped = F.transform(places, lambda i: pattern("text", F.concat(before(i), F.substr(form, i + 1))))
    keys = ["StockCode", "id"]
    return forms.select(*keys, F.explode(tying).alias("pattern"), F.lit(True).alias("ties")).unionByName(
        forms.select(*keys, F.explode(dropped).alias("pattern"), F.lit(False).alias("ties")))


def _labels(forms: DataFrame) -> DataFrame:
    """(StockCode, id, label): alike forms, also through a chain of others, have the same label."""
    by_pattern, by_form = ["StockCode", "pattern"], ["StockCode", "id"]
    patterns = _patterns(forms).distinct()
    shared = patterns.groupBy(*by_pattern).agg(
        F.bool_or("ties").alias("tied"), F.count_distinct("id").alias("n")).where("tied AND n > 1")
    links = patterns.join(shared, by_pattern, "left_semi").select(*by_form, "pattern").distinct().checkpoint()
    labels = links.select(*by_form, F.col("id").alias("label")).distinct().checkpoint()
    before = None
    while True:
        # Labels only ever fall, so an unchanged total means that none has.
        total = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
        if total == before:
            break
        before = total
        smallest = links.join(labels, by_form).groupBy(*by_pattern).agg(F.min("label").alias("label"))
        labels = links.join(smallest, by_pattern).groupBy(*by_form).agg(F.min("label").alias("label")).checkpoint()
    return forms.join(labels, by_form, "left").select(*by_form, F.coalesce("label", "id").alias("label"))


def unify_product_names(clean: DataFrame) -> DataFrame:
    """Every description of every stock code with the standard name of its group.

    One row per StockCode and exact Description: StandardName is the group's description with most
    lines (ties: the one used first, then by alphabet), Lines how many lines have this description,
    and Names how many truly different names the stock code has. Descriptions with different digits
    are never joined, as these tell sizes and pack counts apart.
    """
    ensure_checkpoint_dir(clean.sparkSession)
    used = clean.where(F.col("Description").isNotNull()).groupBy("StockCode", "Description").agg(
        F.count(F.lit(1)).alias("Lines"), F.min("InvoiceDate").alias("first"))
    used = used.withColumn("form", compared_form(F.col("Description"))).withColumn(
        "id", F.xxhash64("form")).checkpoint()
    forms = used.select("StockCode", "id", "form", F.regexp_replace("form", "[^0-9]", "").alias("digits")).distinct()
    grouped = used.join(_labels(forms), ["StockCode", "id"]).checkpoint()
    best = grouped.groupBy("StockCode", "label").agg(
        F.min(F.struct((-F.col("Lines")).alias("fewer"), "first", "Description")).alias("best"))
    names = best.groupBy("StockCode").agg(F.count(F.lit(1)).alias("Names"))
    return grouped.join(best, ["StockCode", "label"]).join(names, "StockCode").select(
        "StockCode", "Description", F.col("best.Description").alias("StandardName"), "Lines", "Names")


_SPACES = "".join(f"\\x{{{ord(c):04X}}}" for c in WHITE_SPACE)

# Reference SQL (DuckDB): compares all descriptions of a stock code with each other.
UNIFY_PRODUCT_NAMES_SQL = f"""
WITH RECURSIVE u AS (
  SELECT StockCode, Description, count(*) AS Lines, min(InvoiceDate) AS used,
         trim(regexp_replace(upper(Description), '[{_SPACES}]+', ' ', 'g'), ' ') AS form
  FROM ({CLEAN_RETAIL_SQL}) AS c WHERE Description IS NOT NULL GROUP BY StockCode, Description),
f AS (SELECT DISTINCT StockCode, form, regexp_replace(form, '[^0-9]', '', 'g') AS digits FROM u),
e AS (SELECT a.StockCode, a.form AS a, b.form AS b FROM f AS a JOIN f AS b
      ON a.StockCode = b.StockCode AND a.digits = b.digits AND damerau_levenshtein(a.form, b.form) <= 1),
r AS (SELECT StockCode, a, b FROM e
      UNION SELECT r.StockCode, r.a, e.b FROM r JOIN e ON r.StockCode = e.StockCode AND r.b = e.a),
g AS (SELECT StockCode, a AS form, min(b) AS label FROM r GROUP BY StockCode, a),
n AS (SELECT StockCode, count(DISTINCT label) AS Names FROM g GROUP BY StockCode)
SELECT StockCode, Description,
       first_value(Description) OVER (PARTITION BY StockCode, label ORDER BY Lines DESC, used, Description)
         AS StandardName, Lines, Names
FROM u JOIN g USING (StockCode, form) JOIN n USING (StockCode)
"""
