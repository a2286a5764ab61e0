"""Physical plans keep the work distributed and inside the JVM."""

from __future__ import annotations

import itertools

from conftest import data_dir
from tillroll.plans import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_uses_no_python_row_udf_and_no_single_partition_window(spark):
    df = jobs.scored_customers(spark, data_dir("sf0.01"))
    plan = plan_text(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark):
    df = jobs.country_revenue(spark, data_dir("sf0.01"))
    raw = jobs.raw_lines(spark, data_dir("sf0.01")).filter("Quantity > 0").select("Country")
    plan = raw._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(Quantity), GreaterThan(Quantity,0)]" in plan
    assert "ReadSchema: struct<Quantity:bigint,Country:string>" in plan
    assert df.count() > 0


def test_distinct_counts_are_split_for_hot_customers(spark):
    from tillroll.operators import cleaning, rfm

    ident = cleaning.identified_sales(jobs.clean_lines(spark, data_dir("sf0.01")))
    plan = plan_text(rfm.customer_metrics(ident))
    # The distinct invoice count first shuffles on (customer, invoice), not on the customer alone.
    assert "hashpartitioning(CustomerID" in plan and "InvoiceNo" in plan


def test_lines_are_not_merged_before_they_are_shuffled(spark):
    from tillroll.operators import cleaning

    plan = plan_text(cleaning.dedupe_lines(jobs.raw_lines(spark, data_dir("sf0.001"))))
    # A merge of all columns below the exchange would hold every line of a file in memory.
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan[plan.index("Exchange"):]


def test_tasks_compare_about_as_many_lines_of_a_longer_log(spark, monkeypatch):
    from tillroll.operators import cleaning

    monkeypatch.setattr(cleaning, "LINES", 100)
    lines = spark.range(250).selectExpr(
        "CAST(id % 40 AS string) AS InvoiceNo", "CAST(id AS string) AS StockCode", "'CUP' AS Description",
        "1 AS Quantity", "NULL AS InvoiceDate", "2 AS UnitPrice", "id AS CustomerID", "NULL AS Country")
    twice = lines.unionByName(lines)
    assert cleaning.dedupe_lines(lines).rdd.getNumPartitions() == 3
    assert cleaning.dedupe_lines(twice).rdd.getNumPartitions() == 6
    assert cleaning.dedupe_lines(twice).count() == 250


def test_dashboard_cube_shuffles_no_ids_by_selection(spark, monkeypatch):
    from tillroll.operators import cube

    monkeypatch.setattr(cube, "ROWS", 5)
    # Some invoices go on over an hour, a day or a month, or belong to two customers.
    rows = [(f"{i % 17}", "A", i % 5 + 1, 20240130 + i % 2 if i % 3 else 20240201, 9 + i % 4, 1, 2.5) for i in range(40)]
    sales = spark.createDataFrame(
        rows, "InvoiceNo string, StockCode string, CustomerID long, DateKey int, Hour int, Quantity long, Revenue double")
    people = {c: (f"S{c % 2}", f"C{c % 3}", c) for c in range(1, 6)}
    found = cube.dashboard_cube(sales, sales.where("false"), spark.createDataFrame(
        [(c, *person) for c, person in people.items()], "CustomerID long, Segment string, Country string, Recency long"))
    expected = {}
    for invoice, _, customer, day, hour, _, _ in rows:
        segment, country, _ = people[customer]
        for key in itertools.product((segment, "All"), (country, "All"), (day // 100, 0),
                                     (("total", 0), ("hour", hour), ("day", day))):
            orders, customers = expected.setdefault(key, (set(), set()))
            orders.add(invoice)
            customers.add(customer)
    assert {(r.Segment, r.Country, r.MonthYearKey, (r.Chart, r.Item)): (r.Orders, r.Customers, r.AvgRecency)
            for r in found.collect()} == {
        key: (len(orders), len(customers), sum(customers) / len(customers))
        for key, (orders, customers) in expected.items()}
    by_chart = [line for line in plan_text(found).splitlines() if "hashpartitioning" in line and "Chart" in line]
    assert by_chart and not any(" id#" in line for line in by_chart)


def test_customers_are_not_shuffled_once_for_each_delivery(spark):
    from tillroll.operators import alerts

    sales = spark.createDataFrame(
        [(c, f"{c}{b}", "2024-01-01", 1, 1, b) for c in range(1, 8) for b in range(1, 4) if (c + b) % 3],
        "CustomerID long, InvoiceNo string, day string, Quantity long, UnitPrice int, FirstBatchId long").selectExpr(
        "CustomerID", "InvoiceNo", "CAST(day AS timestamp_ntz) AS InvoiceDate", "Quantity",
        "CAST(UnitPrice AS decimal(18,4)) AS UnitPrice", "FirstBatchId")
    metrics = alerts.metrics_after_deliveries(sales.where("false").drop("FirstBatchId"), sales)
    plan = plan_text(alerts.segment_alerts(metrics))
    assert "hashpartitioning" not in plan[:plan.index("Generate")]


def test_pairs_are_counted_where_they_are_made(spark):
    from tillroll.operators import baskets

    rows = [(str(i), code, 1) for i in range(9) for code in "ABCD"[i % 3:]]
    orders = spark.createDataFrame(rows, "InvoiceNo string, StockCode string, Month int")
    products = baskets._numbered_products(orders)
    plan = plan_text(baskets._pair_counts(orders, products, "Month"))
    assert plan.count("Exchange") == 1 and "Generate" in plan[:plan.index("Exchange")]


def test_pairs_are_not_hashed_row_by_row(spark):
    from tillroll.operators import baskets

    rows = [(str(i), code) for i in range(9) for code in "ABCD"[i % 3:]]
    orders = spark.createDataFrame(rows, "InvoiceNo string, StockCode string")
    plan = plan_text(baskets._pair_counts(orders, baskets._numbered_products(orders)))
    assert "Aggregate" not in plan[:plan.index("Exchange")]


def test_listings_are_dealt_out_by_customer_once(spark):
    from tillroll.operators import baskets

    bought = spark.createDataFrame(
        [(1, "A"), (1, "B"), (1, "A"), (2, "C"), (3, "D")], "CustomerID long, StockCode string")
    partners = spark.createDataFrame(
        [("A", "B", 9), ("A", "C", 2), ("B", "C", 3), ("A", "E", 4), ("B", "F", 4), ("C", "D", 1)],
        "StockCode string, PartnerCode string, OrdersTogether long")
    found = baskets.recommend_products(
        bought, partners, bought.selectExpr("CustomerID", "'Lost' AS Segment").distinct(),
        bought.selectExpr("StockCode", "'CUP' AS Description").distinct(), 2)
    assert sorted((r.CustomerID, r.Rank, r.StockCode, r.Description, r.Votes) for r in found.collect()) == [
        (1, 1, "C", "CUP", 2), (1, 2, "E", None, 1), (2, 1, "D", "CUP", 1)]
    plan = plan_text(found)
    assert "LeftAnti" not in plan and "Generate" in plan[:plan.index("REPARTITION_BY_NUM")]


def test_lines_without_a_return_are_left_out_before_matching(spark):
    plan = plan_text(jobs.match_returns_to_sales(spark, data_dir("sf0.001")))
    assert "LeftSemi" in plan[plan.index("Window"):]


def test_campaign_pages_shuffle_lines_of_best_sellers_only(spark):
    plan = plan_text(jobs.campaign_pages(spark, data_dir("sf0.001")))
    semi = [line for line in plan.splitlines() if "LeftSemi" in line]
    assert semi and all("BroadcastHashJoin" in line for line in semi)


JOBS_WITH_JOINS = [
    "segment_by_country", "product_affinity", "dim_customer", "net_revenue_by_country",
    "segment_profiles", "campaign_brief", "segment_top_products", "kpi_month_over_month",
    "segment_mix_top_countries", "product_segment_matrix", "describe_columns", "outlier_box_stats",
    "order_value_summary", "monthly_rfm_snapshots", "feed_batch_audit", "cohort_retention_long",
    "segment_country_top_products", "dashboard_cube", "recommend_products", "match_returns_to_sales",
]


def test_no_cartesian_or_nested_loop_joins(spark):
    for name in JOBS_WITH_JOINS:
        plan = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
        assert "CartesianProduct" not in plan, name
        assert "BroadcastNestedLoopJoin" not in plan, name
        assert "BatchEvalPython" not in plan, name
