"""How likely each customer is to buy again soon, learned from who did after earlier dates.

A logistic regression learns from snapshots: customers as they stood on a past date, and whether
they bought within the horizon that followed. Snapshots that train the scores of a date end their
horizon by that date, so no later line has any say in them. The latest horizon is scored twice:
from its start, as a back-test whose outcome is known, and from the end of the data on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import line_value
from tillroll.settings import ensure_checkpoint_dir

HORIZON_DAYS = 60
#: Snapshots that train a model, and the days between them.
SNAPSHOTS = 6
STEP_DAYS = 30
#: Scores are rounded, as the order in which sums are added up can change the last digits.
SCORE_DIGITS = 6

FEATURES = ["log_recency", "log_tenure", "log_days", "log_spend", "log_gap", "overdue", "days_30", "days_90"]


def buying_days(identified_sales: DataFrame) -> DataFrame:
    """One row per customer and day with a purchase: CustomerID, Day, Spend."""
    return identified_sales.groupBy("CustomerID", F.to_date("InvoiceDate").alias("Day")).agg(
        F.sum(line_value()).cast("double").alias("Spend"))


def snapshots(days: DataFrame, dates: list[dt.date], horizon: int = HORIZON_DAYS) -> DataFrame:
    """Customers as of each date: AsOf, CustomerID, FEATURES and Bought.

    Features use only days before the date; Bought says whether a day within the horizon from it on
    has a purchase. Customers without an earlier purchase have no row.
    """
    as_of, day = F.col("AsOf"), F.col("Day")
    earlier = day < as_of
    rows = days.withColumn("AsOf", F.explode(F.array(*[F.lit(d) for d in dates]))).where(
        day < F.date_add(as_of, horizon))

    def since(n: int) -> Column:
        return F.count_if(earlier & (day >= F.date_sub(as_of, n))).cast("double")

    found = rows.groupBy("AsOf", "CustomerID").agg(
        F.max(F.when(earlier, day)).alias("last"), F.min(F.when(earlier, day)).alias("first"),
        F.count_if(earlier).alias("n"), F.sum(F.when(earlier, F.col("Spend"))).alias("spend"),
        since(30).alias("days_30"), since(90).alias("days_90"), F.bool_or(~earlier).alias("Bought"),
    ).where("n > 0")
    recency, tenure = F.date_diff(as_of, F.col("last")), F.date_diff(as_of, F.col("first"))
    # Days between purchases; a single purchase counts as half of its customer's time.
    gap = F.greatest(F.when(F.col("n") > 1, (tenure - recency) / (F.col("n") - 1))
                     .otherwise(tenure * 2.0), F.lit(1.0))
    return found.select(
        "AsOf", "CustomerID", F.log1p(recency).alias("log_recency"), F.log1p(tenure).alias("log_tenure"),
        F.log1p("n").alias("log_days"), F.log1p("spend").alias("log_spend"), F.log1p(gap).alias("log_gap"),
        F.least(recency / gap, F.lit(5.0)).alias("overdue"), "days_30", "days_90", "Bought")


def _score(train: DataFrame, rows: DataFrame) -> DataFrame:
    """(AsOf, CustomerID, Score, Bought): the learned chance of a purchase for each of ``rows``."""
    kinds = train.agg(F.count_if("Bought"), F.count("*")).first()
    if not 0 < kinds[0] < kinds[1]:
        # Nothing to tell buyers from others by: all get the share seen, drawn towards a half.
        score = F.lit((kinds[0] + 1) / (kinds[1] + 2))
        return rows.select("AsOf", "CustomerID", score.alias("Score"), "Bought")
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(labelCol="label", regParam=0.001, maxIter=50),
    ]).fit(train.withColumn("label", F.col("Bought").cast("double")))
    chance = vector_to_array("probability")[1]
    return model.transform(rows).select(
        "AsOf", "CustomerID", F.round(chance, SCORE_DIGITS).alias("Score"), "Bought")


def repurchase_scores(identified_sales: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Chance that each customer buys within ``horizon`` days, as of two dates.

    The dates (AsOf) are the day after the last purchase and ``horizon`` days before it. Bought
    tells what came true for the earlier date; it is null for the later one. No sales, no rows.
    """
    ensure_checkpoint_dir(identified_sales.sparkSession)
    days = buying_days(identified_sales).checkpoint()
    last = days.agg(F.max("Day")).first()[0]
    end = (last or dt.date(2000, 1, 1)) + dt.timedelta(days=1)
    scored = []
    for as_of in (end - dt.timedelta(days=horizon), end):
        earlier = [as_of - dt.timedelta(days=horizon + STEP_DAYS * i) for i in range(SNAPSHOTS)]
        train = snapshots(days, earlier, horizon).checkpoint()
        scored.append(_score(train, snapshots(days, [as_of], horizon)))
    back_test, now = scored
    return back_test.unionByName(now.withColumn("Bought", F.lit(None).cast("boolean")))
