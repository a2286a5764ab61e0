"""Products bought together, recommendations from them, and returns traced to purchases."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.columns import SERVICE_CODES
from tillroll.functions.ranking import with_rank
from tillroll.operators.cleaning import CLEAN_RETAIL_SQL, SALE
from tillroll.operators.model import DIM_PRODUCT_SQL
from tillroll.operators.rfm import CUSTOMER_SEGMENTATION_SQL
from tillroll.settings import ensure_checkpoint_dir


#: Pairs that one task counts at once.
PAIRS = 3_000_000


def _numbered_products(baskets: DataFrame) -> DataFrame:
    """StockCode and _product: its number in the order of codes, below its count of baskets (upper 32 bits)."""
    orders = baskets.groupBy("StockCode").agg(F.count(F.lit(1)).alias("_own"))
    return with_rank(orders, [F.col("StockCode").asc()], "_no").select(
        "StockCode", (F.shiftleft("_own", 32) + F.col("_no")).alias("_product"))


def _partner_lists(group: list[str], best: int | None):
    """Adds up the partners in each product's baskets, some batches at a time, so that only counts stay.

    A pair is one whole number: that of its product and keys among those met so far, then the partner's.
    """
    def added(pairs: np.ndarray, orders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(pairs, kind="stable")
        starts = np.flatnonzero(np.diff(pairs[order], prepend=-1))
        return pairs[order][starts], np.add.reduceat(orders[order], starts)

    def run(batches):
        met, codes = {}, np.zeros(0, np.int64)
        pairs, orders = np.zeros(0, np.int64), np.zeros(0, np.int64)
        waiting, size = [], 0

        def count():
            found = np.unique(np.concatenate(waiting), return_counts=True)
            return added(*map(np.concatenate, zip((pairs, orders), found))) if len(pairs) else found

        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in group))
            numbers = np.fromiter((met.setdefault(row, len(met)) for row in rows), np.int64, len(batch))
            lists = batch.column("_all")
            partner = pc.list_flatten(lists).to_numpy()
            number = partner & 0xFFFFFFFF
            codes = np.pad(codes, (0, max(0, number.max(initial=0) + 1 - len(codes))))
            codes[number] = partner
            row = pc.list_parent_indices(lists).to_numpy()
            other = partner != batch.column("_product").to_numpy()[row]
            waiting.append((numbers[row] << 32 | number)[other])
            size += len(waiting[-1])
            if size > PAIRS + len(pairs):
                pairs, orders = count()
                waiting, size = [], 0
        if size:
            pairs, orders = count()
        if not len(pairs):
            return
        schema = pa.schema([batch.schema.field(c) for c in group])
        groups = pa.Table.from_pylist([dict(zip(group, row)) for row in met], schema)
        which, partner = pairs >> 32, codes[pairs & 0xFFFFFFFF]
        if best is not None:
            own = groups["_product"].to_numpy()[which] >> 32
            order = np.lexsort((-orders / (own + (partner >> 32) - orders), which))
            place = np.arange(len(pairs)) - np.searchsorted(which, which)
            order = order[place < best]
            which, partner, orders = which[order], partner[order], orders[order]
        ends = pa.array(np.searchsorted(which, np.arange(len(met) + 1)), pa.int32())
        for name, values in (("_partner", partner), ("_orders", orders)):
            groups = groups.append_column(name, pa.ListArray.from_arrays(ends, pa.array(values)))
        yield from groups.to_batches(max_chunksize=1000)

    return run


def _pair_counts(baskets: DataFrame, products: DataFrame, *keys: str, best: int | None = None) -> DataFrame:
    """_product, _partner and OrdersTogether of any two products, both ways, by ``keys`` of their baskets.

    Each product gets its baskets as lists of numbers, and the pairs are made where they are counted.
    All pairs of a product are in one partition, so counting them needs no further shuffle. With
    ``best``, each product keeps only that many partners, the most similar ones, and they get a Rank.
    """
    whole = baskets.join(products, "StockCode").groupBy("InvoiceNo", *keys).agg(
        F.collect_list("_product").alias("_all")).checkpoint()
    size = F.size("_all").cast("long")
    pairs = whole.agg(F.sum(size * (size - 1))).first()[0] or 0
    dealt = whole.select(*keys, F.explode("_all").alias("_product"), "_all").repartition(
        1 + pairs // PAIRS, "_product")
    group = [*keys, "_product"]
    schema = T.StructType([dealt.schema[c] for c in group] + [
        T.StructField(c, T.ArrayType(T.LongType())) for c in ("_partner", "_orders")])
    counted = dealt.mapInArrow(_partner_lists(group, best), schema).select(
        *group, F.posexplode(F.arrays_zip("_partner", "_orders")).alias("_place", "_pair"))
    rank = [] if best is None else [(F.col("_place") + 1).alias("Rank")]
    return counted.select(*group, "_pair._partner", F.col("_pair._orders").alias("OrdersTogether"), *rank)


def _with_codes(pairs: DataFrame, products: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Adds StockCode, PartnerCode and PartnerDescription to numbered pairs."""
    partners = products.select(F.col("_product").alias("_partner"), F.col("StockCode").alias("PartnerCode"))
    names = dim_product.select(F.col("StockCode").alias("PartnerCode"), F.col("Description").alias("PartnerDescription"))
    return pairs.join(products, "_product").join(partners.join(names, "PartnerCode", "left"), "_partner")


def bought_together(sales: DataFrame, dim_product: DataFrame, n: int = 10) -> DataFrame:
    """Per product, the ``n`` products whose orders overlap most with its own.

    Similarity is the share of orders with either product that hold both, so
    products found in every order don't crowd out the rest. Service codes are
    left out. Work grows with the squared number of products in an order.
    """
    ensure_checkpoint_dir(sales.sparkSession)
    baskets = sales.filter(~F.col("StockCode").isin(SERVICE_CODES)).select(
        "InvoiceNo", "StockCode").distinct().checkpoint()
    products = _numbered_products(baskets)
    total = float(baskets.select("InvoiceNo").distinct().count())
    together = F.col("OrdersTogether")
    own, partner = F.shiftright("_product", 32), F.shiftright("_partner", 32)
    top = _pair_counts(baskets, products, best=n)
    return _with_codes(top, products, dim_product).select(
        "StockCode", "Rank", "PartnerCode", "PartnerDescription", "OrdersTogether",
        (together / (own + partner - together)).alias("Similarity"),
        (together / own).alias("Confidence"),
        (together * F.lit(total) / (own.cast("double") * partner)).alias("Lift"))


def monthly_bought_together(sales: DataFrame, dim_product: DataFrame, n: int = 10) -> DataFrame:
    """Per month and product, the ``n`` partners whose orders together rose and fell the most.

    Change compares with the calendar month before. Months run from the second one with a basket to
    the last; a basket belongs to the month of its earliest line. Pairs are counted once per month,
    and each count then serves as this month's figure and as the next month's figure before.
    """
    baskets = sales.filter(~F.col("StockCode").isin(SERVICE_CODES)).groupBy("InvoiceNo", "StockCode").agg(
        F.min("InvoiceDate").alias("_first"))
    month = F.trunc(F.min("_first").over(Window.partitionBy("InvoiceNo")), "month")
    baskets = baskets.select("InvoiceNo", "StockCode", month.alias("Month")).checkpoint()
    first, last = baskets.agg(F.min("Month"), F.max("Month")).first()
    nothing = F.lit(0).cast("long")
    products = _numbered_products(baskets)
    counts = _pair_counts(baskets, products, "Month").select(
        "_product", "_partner", F.inline(F.array(
            F.struct("Month", F.col("OrdersTogether").alias("now"), nothing.alias("before")),
            F.struct(F.add_months("Month", 1).alias("Month"), nothing.alias("now"),
                     F.col("OrdersTogether").alias("before")))))
    changes = counts.where((F.col("Month") > F.lit(first)) & (F.col("Month") <= F.lit(last))).groupBy(
        "Month", "_product", "_partner").agg(F.sum("now").alias("OrdersTogether"), F.sum("before").alias("OrdersBefore"))
    changes = changes.withColumn("Change", F.col("OrdersTogether") - F.col("OrdersBefore")).where("Change != 0")
    direction = F.when(F.col("Change") > 0, "rise").otherwise("fall")
    number = F.col("_partner").bitwiseAND(F.lit(0xFFFFFFFF))
    most = Window.partitionBy("Month", "_product", "Direction").orderBy(F.abs("Change").desc(), number)
    top = changes.withColumn("Direction", direction).withColumn("Rank", F.row_number().over(most)).where(
        F.col("Rank") <= n)
    return _with_codes(top, products, dim_product).select(
        "Month", "StockCode", "Direction", "Rank", "PartnerCode", "PartnerDescription", "OrdersTogether",
        "OrdersBefore", "Change")


def recommend_products(identified_sales: DataFrame, partners: DataFrame, scores: DataFrame,
                       dim_product: DataFrame, m: int = 5) -> DataFrame:
    """Per customer, the ``m`` products most often listed beside what they bought, but not bought yet.

    ``partners`` is the result of bought_together.
    """
    bought = identified_sales.select("CustomerID", "StockCode").distinct()
    lists = partners.groupBy("StockCode").agg(F.collect_list(
        F.struct(F.col("PartnerCode").alias("StockCode"), "OrdersTogether")).alias("_listed"))
    # What a customer bought goes along without a count, and takes the listings of that product out.
    own = F.array(F.struct("StockCode", F.lit(None).cast("long").alias("OrdersTogether")))
    listed = bought.join(lists, "StockCode", "left").select(
        "CustomerID", F.concat(own, F.coalesce("_listed", F.array())).alias("_listed"))
    # All votes for a customer are in one partition, so neither counting nor ranking them needs a further shuffle.
    votes = listed.repartition(1 + 10 * identified_sales.count() // PAIRS, "CustomerID").select(
        "CustomerID", F.inline("_listed")).groupBy("CustomerID", "StockCode").agg(
        F.count("OrdersTogether").alias("Votes"), F.sum("OrdersTogether").alias("_together"),
        F.count(F.lit(1)).alias("_rows")).filter("Votes = _rows")
    best = Window.partitionBy("CustomerID").orderBy(F.col("Votes").desc(), F.col("_together").desc(), "StockCode")
    top = votes.withColumn("Rank", F.row_number().over(best)).filter(F.col("Rank") <= m)
    return top.join(scores.select("CustomerID", "Segment"), "CustomerID", "left").join(
        dim_product.select("StockCode", "Description"), "StockCode", "left").select(
        "CustomerID", "Rank", "StockCode", "Description", "Votes", "Segment")


def match_returns_to_sales(clean: DataFrame) -> DataFrame:
    """Which purchase each returned unit undoes: the customer's first one of that product still open.

    Sold and returned units are numbered per customer and product. Returns use up
    sold units in order, but never more than were sold by their date, so after
    each return the units undone are those returned so far, less the largest
    excess of returns over sales up to then. One sweep over the unit numbers then
    meets, wherever a purchase or a return begins, the two that hold the next units.
    """
    key = ["CustomerID", "StockCode"]
    known = clean.filter(F.col("CustomerID").isNotNull())
    returned = known.filter(F.col("TransactionType") != SALE).select(
        F.col("CustomerID").alias("_customer"), F.col("StockCode").alias("_code")).distinct()
    # Most products are never returned by their buyer; their lines take no part in what follows.
    concerned = known.join(returned.hint("shuffle_hash"), (F.col("CustomerID") == F.col("_customer"))
                           & F.col("StockCode").eqNullSafe(F.col("_code")), "left_semi")
    entries = concerned.groupBy(
        *key, "TransactionType", "InvoiceNo", "InvoiceDate").agg(F.sum(F.abs("Quantity")).alias("_units"))
    sale = F.col("TransactionType") == SALE
    # A purchase at the very time of a return comes before it.
    order = Window.partitionBy(*key).orderBy("InvoiceDate", F.when(sale, 0).otherwise(1), "InvoiceNo")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = entries.withColumn("_sold", F.sum(F.when(sale, F.col("_units")).otherwise(0)).over(so_far)).withColumn(
        "_back", F.sum(F.when(sale, 0).otherwise(F.col("_units"))).over(so_far))
    short = F.min(F.when(~sale, F.col("_sold") - F.col("_back"))).over(so_far)
    numbered = numbered.withColumn("_undone", F.col("_back") + F.least(F.lit(0), short))
    numbered = numbered.withColumn("_before", F.coalesce(F.lag("_undone").over(order), F.lit(0)))
    starts = numbered.filter(sale | (F.col("_undone") > F.col("_before"))).groupBy(
        *key, F.when(sale, F.col("_sold") - F.col("_units")).otherwise(F.col("_before")).alias("_at")).agg(
        F.max(F.when(sale, F.struct("InvoiceNo", "InvoiceDate", F.col("_sold").alias("end")))).alias("_s"),
        F.max(F.when(~sale, F.struct("InvoiceNo", "InvoiceDate", F.col("_undone").alias("end")))).alias("_r"))
    sweep = Window.partitionBy(*key).orderBy("_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matched = starts.select(*key, "_at", *[F.last(c, ignorenulls=True).over(sweep).alias(c) for c in ("_s", "_r")])
    matched = matched.select(
        *key, F.col("_r.InvoiceNo").alias("ReturnInvoice"), F.col("_r.InvoiceDate").alias("ReturnDate"),
        F.col("_s.InvoiceNo").alias("SaleInvoice"), F.col("_s.InvoiceDate").alias("SaleDate"),
        (F.least("_r.end", "_s.end") - F.col("_at")).alias("Units")).filter(
        F.col("ReturnInvoice").isNotNull() & (F.col("Units") > 0))
    returned = numbered.filter(~sale).select(
        *key, F.col("InvoiceNo").alias("ReturnInvoice"), F.col("InvoiceDate").alias("ReturnDate"),
        "_units", "_before", "_undone")
    columns = [*key, "ReturnInvoice", "ReturnDate", "SaleInvoice", "SaleDate", "Units", "DaysToReturn"]
    matched = matched.withColumn("DaysToReturn", F.timestamp_diff("DAY", F.col("SaleDate"), F.col("ReturnDate")))
    open_units = returned.withColumn("Units", F.col("_units") - F.col("_undone") + F.col("_before")).filter(
        F.col("Units") > 0)
    return matched.select(*columns).unionByName(
        open_units.select(*key, "ReturnInvoice", "ReturnDate", "Units"), allowMissingColumns=True)


_SERVICES = ", ".join(f"'{c}'" for c in SERVICE_CODES)

# Reference SQL (DuckDB) over a view named retail_lines.
BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT InvoiceNo, StockCode FROM ({CLEAN_RETAIL_SQL}) AS c
           WHERE TransactionType = 'Sale' AND StockCode NOT IN ({_SERVICES})),
o AS (SELECT StockCode, count(*) AS orders FROM b GROUP BY ALL),
p AS (SELECT x.StockCode, y.StockCode AS PartnerCode, count(*) AS t
      FROM b AS x JOIN b AS y ON x.InvoiceNo = y.InvoiceNo AND x.StockCode <> y.StockCode GROUP BY ALL),
s AS (SELECT p.*, t / (a.orders + z.orders - t) AS Similarity, t / a.orders AS Confidence,
             z.orders / (SELECT count(DISTINCT InvoiceNo) FROM b) AS partner_share
      FROM p JOIN o AS a ON a.StockCode = p.StockCode JOIN o AS z ON z.StockCode = PartnerCode),
r AS (SELECT *, row_number() OVER (PARTITION BY StockCode ORDER BY Similarity DESC, PartnerCode) AS Rank FROM s)
SELECT r.StockCode, Rank, PartnerCode, d.Description AS PartnerDescription, t AS OrdersTogether,
       Similarity, Confidence, Confidence / partner_share AS Lift
FROM r LEFT JOIN ({DIM_PRODUCT_SQL}) AS d ON d.StockCode = PartnerCode WHERE Rank <= 10
"""

MONTHLY_BOUGHT_TOGETHER_SQL = f"""
WITH l AS (SELECT InvoiceNo, StockCode, InvoiceDate FROM ({CLEAN_RETAIL_SQL}) AS c
           WHERE TransactionType = 'Sale' AND StockCode NOT IN ({_SERVICES})),
i AS (SELECT InvoiceNo, CAST(date_trunc('month', min(InvoiceDate)) AS DATE) AS month FROM l GROUP BY ALL),
b AS (SELECT DISTINCT InvoiceNo, StockCode, month FROM l JOIN i USING (InvoiceNo)),
p AS (SELECT x.month, x.StockCode, y.StockCode AS PartnerCode, count(*) AS t
      FROM b AS x JOIN b AS y ON x.InvoiceNo = y.InvoiceNo AND x.StockCode <> y.StockCode GROUP BY ALL),
s AS (SELECT CAST(unnest(generate_series(min(month) + INTERVAL 1 MONTH, max(month), INTERVAL 1 MONTH)) AS DATE) AS Month
      FROM i),
c AS (SELECT s.Month, StockCode, PartnerCode, coalesce(sum(t) FILTER (WHERE p.month = s.Month), 0) AS now,
             coalesce(sum(t) FILTER (WHERE p.month < s.Month), 0) AS before
      FROM s JOIN p ON p.month IN (s.Month, CAST(s.Month - INTERVAL 1 MONTH AS DATE)) GROUP BY ALL),
d AS (SELECT *, now - before AS Change, CASE WHEN now > before THEN 'rise' ELSE 'fall' END AS Direction
      FROM c WHERE now <> before),
r AS (SELECT *, row_number() OVER (PARTITION BY Month, StockCode, Direction
                                   ORDER BY abs(Change) DESC, PartnerCode) AS Rank FROM d)
SELECT Month, r.StockCode, Direction, Rank, PartnerCode, n.Description AS PartnerDescription,
       CAST(now AS BIGINT) AS OrdersTogether, CAST(before AS BIGINT) AS OrdersBefore, CAST(Change AS BIGINT) AS Change
FROM r LEFT JOIN ({DIM_PRODUCT_SQL}) AS n ON n.StockCode = PartnerCode WHERE Rank <= 10
"""

RECOMMEND_PRODUCTS_SQL = f"""
WITH b AS (SELECT DISTINCT CustomerID, StockCode FROM ({CLEAN_RETAIL_SQL}) AS c
           WHERE TransactionType = 'Sale' AND CustomerID IS NOT NULL),
v AS (SELECT CustomerID, PartnerCode AS StockCode, count(*) AS Votes, sum(OrdersTogether) AS t
      FROM b JOIN ({BOUGHT_TOGETHER_SQL}) AS p USING (StockCode) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY Votes DESC, t DESC, StockCode) AS Rank
      FROM v ANTI JOIN b USING (CustomerID, StockCode))
SELECT CustomerID, Rank, StockCode, Description, Votes, Segment
FROM r LEFT JOIN ({DIM_PRODUCT_SQL}) AS d USING (StockCode)
       LEFT JOIN ({CUSTOMER_SEGMENTATION_SQL}) AS s USING (CustomerID)
WHERE Rank <= 5
"""
