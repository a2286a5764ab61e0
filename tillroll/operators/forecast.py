"""Units that each product will sell in the coming weeks, learned from earlier weeks.

A forecast is a product's usual week times a factor. Products that sell in most weeks keep most of
their usual week, and rare sellers little of it. The factors are those with the least absolute error
on past dates whose weeks had ended by the forecast date, so no later line has any say in them. The
latest four weeks are forecast too, as a back-test whose outcome is known.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import SERVICE_CODES
from tillroll.settings import ensure_checkpoint_dir

WEEKS = 4
#: Past dates that factors are learned from, a week apart.
SNAPSHOTS = 8
#: Weeks that a usual week is the mean of; the factors choose between them.
SPANS = (4, 12)
#: Factors tried for each kind of product: 0 to 2 in steps of a twentieth.
FACTORS = [i / 20 for i in range(41)]


def _snapshots(days: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Products as of each date: AsOf, StockCode, Week (0 to 3), Active, Usual (by span) and Units.

    Only days before the date count for Active, the recent weeks with sales, and Usual, the mean
    weeks. Units are those of the week. Products without an earlier line have no row.
    """
    as_of, day = F.col("AsOf"), F.col("Day")
    ago = F.floor((F.date_diff(as_of, day) - 1) / 7)     # 0 for the last week before the date
    ahead = F.floor(F.date_diff(day, as_of) / 7)
    weeks = (days.withColumn("AsOf", F.explode(F.array(*[F.lit(d) for d in dates])))
             .where(day < F.date_add(as_of, 7 * WEEKS))
             # Older days only tell that the product existed.
             .withColumn("at", F.when(day < as_of, -1 - F.least(ago, F.lit(max(SPANS)))).otherwise(ahead))
             .groupBy("AsOf", "StockCode", "at").agg(F.sum("Units").alias("Units")))
    at, units = F.col("at"), F.col("Units")

    def usual(span: int) -> Column:
        return F.coalesce(F.sum(F.when((at < 0) & (at >= -span), units)), F.lit(0)) / span

    known = weeks.groupBy("AsOf", "StockCode").agg(
        F.count_if((at < 0) & (at >= -max(SPANS))).alias("Active"), F.array(*[usual(s) for s in SPANS]).alias("Usual"),
        F.array(*[F.coalesce(F.sum(F.when(at == w, units)), F.lit(0)) for w in range(WEEKS)]).alias("later"),
        F.bool_or(at < 0).alias("sold")).where("sold")
    return known.select("AsOf", "StockCode", "Active", "Usual", F.posexplode("later").alias("Week", "Units"))


def _factors(train: DataFrame) -> DataFrame:
    """Per Week and Active, the span and factor with the least absolute error: Best (error, factor, span)."""
    tried = train.select("Week", "Active", "Units", F.posexplode("Usual").alias("span", "usual"))
    errors = tried.groupBy("Week", "Active", "span").agg(F.array(*[
        F.struct(F.round(F.sum(F.abs(F.col("Units") - f * F.col("usual"))), 6).alias("error"), F.lit(f).alias("factor"))
        for f in FACTORS]).alias("tries"))
    return (errors.select("Week", "Active", "span", F.inline("tries")).groupBy("Week", "Active")
            .agg(F.min(F.struct("error", "factor", "span")).alias("Best")))


def demand_forecast(sales: DataFrame) -> DataFrame:
    """Units of each product in the four weeks from two dates on: AsOf, StockCode, WeekStart, Forecast, Units.

    The dates are the day after the last sale and 28 days before it. Units tell what came true for the
    earlier date; they are null for the later one. Service codes are left out. Where no past date
    shows products of a kind, they are expected to sell their usual week. No sales, no rows.
    """
    ensure_checkpoint_dir(sales.sparkSession)
    days = (sales.filter(~F.col("StockCode").isin(SERVICE_CODES))
            .groupBy("StockCode", F.to_date("InvoiceDate").alias("Day"))
            .agg(F.sum("Quantity").cast("long").alias("Units")).checkpoint())
    last = days.agg(F.max("Day")).first()[0]
    end = (last or dt.date(2000, 1, 1)) + dt.timedelta(days=1)
    horizon = dt.timedelta(weeks=WEEKS)
    results = []
    for as_of, outcome in ((end - horizon, F.col("Units")), (end, F.lit(None).cast("long"))):
        earlier = [as_of - horizon - dt.timedelta(weeks=i) for i in range(SNAPSHOTS)]
        best = _factors(_snapshots(days, earlier))
        usual = F.get("Usual", F.coalesce(F.col("Best.span"), F.lit(0)))
        results.append(_snapshots(days, [as_of]).join(best, ["Week", "Active"], "left").select(
            "AsOf", "StockCode", F.date_add("AsOf", F.col("Week") * 7).alias("WeekStart"),
            (usual * F.coalesce(F.col("Best.factor"), F.lit(1.0))).alias("Forecast"), outcome.alias("Units")))
    return results[0].unionByName(results[1])
