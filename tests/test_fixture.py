"""The whole chain on the hand-worked log, against results worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from fixture_lines import fixture_log
from tillroll.functions.segments import segment_catalogue
from tillroll.operators import cleaning, cohorts, model, quality, rfm
from tillroll.sources.retail_log import read_country_codes


@pytest.fixture(scope="module")
def tables(spark):
    raw = fixture_log(spark)
    clean = cleaning.clean_retail(raw)
    identified = cleaning.identified_sales(clean)
    scored = rfm.customer_segmentation(identified)
    activity = cohorts.cohort_activity(identified)
    codes = read_country_codes(spark, data_dir("sf0.001"))
    counts = cohorts.cohort_counts(activity)
    return {
        "raw": raw, "clean_retail": clean, "customer_rmf": scored, "activity": activity,
        "cohort_counts": counts, "cohort_retention": cohorts.cohort_retention(counts),
        "cohort_retention_long": cohorts.cohort_retention_long(activity),
        "dim_date": model.dim_date(clean), "dim_customer": model.dim_customer(clean, scored, codes),
        "dim_segment": segment_catalogue(spark), "dim_product": model.dim_product(clean),
        "fact_sales": model.fact_sales(clean), "fact_returns": model.fact_returns(clean),
    }


def test_cleaning_counts(tables):
    kinds = dict(tables["clean_retail"].groupBy("TransactionType").count().collect())
    assert kinds == {"Sale": 9, "Return": 1}
    codes = {r[0] for r in tables["clean_retail"].select("StockCode").collect()}
    assert codes == {"10A", "POST", "20", "GIFT_10", "30"}


def test_quarantine_accounts_for_every_dropped_line(tables):
    q = cleaning.quarantine(tables["raw"])
    reasons = sorted(r[0] for r in q.select("Reason").collect())
    assert reasons == ["adjustment", "bad_price", "duplicate", "return_not_negative", "sale_not_positive"]
    assert q.count() + tables["clean_retail"].count() == tables["raw"].count()


def test_rfm_scores(tables):
    got = {r["CustomerID"]: tuple(r[1:]) for r in tables["customer_rmf"].collect()}
    assert got == {
        1: (0, 30.0, 2, 5, 4, 4, 13, "Champions"),
        2: (47, 18.0, 1, 1, 1, 2, 4, "Lost"),
        3: (31, 0.125, 1, 2, 2, 1, 5, "Hibernating"),
        4: (29, 20.0, 1, 3, 3, 3, 9, "Need Attention"),
        5: (0, 40.0, 2, 4, 5, 5, 14, "Champions"),
    }


def test_cohorts(tables):
    counts = {r["CohortMonth"]: (r["Month_0"], r["Month_1"], r["Month_2"]) for r in tables["cohort_counts"].collect()}
    assert counts == {"2011-01": (2, 0, 1), "2011-02": (3, 1, 0)}
    pct = {r["CohortMonth"]: (r["Month_0_Pct"], r["Month_1_Pct"], r["Month_2_Pct"])
           for r in tables["cohort_retention"].collect()}
    assert pct == {"2011-01": (100.0, 0.0, 50.0), "2011-02": (100.0, 33.3, 0.0)}
    assert tables["cohort_retention_long"].count() == 3
    assert cohorts.cohort_retention_long(tables["activity"], "activity").count() == 5


def test_dimensions(tables):
    assert tables["dim_date"].count() == 365
    customers = {r["CustomerID"]: r for r in tables["dim_customer"].collect()}
    assert set(customers) == {-1, 1, 2, 3, 4, 5, 6}
    assert customers[6]["Segment"] == "Unknown" and customers[6]["Recency"] is None
    assert customers[3]["CountryCode"] == "MEX" and customers[4]["CountryCode"] == "IE"
    assert customers[-1]["CountryCode"] == "UNK"
    products = {r["StockCode"]: (r["Description"], r["ProductType"]) for r in tables["dim_product"].collect()}
    assert products == {"10A": ("MUG", "Merchandise"), "20": ("LAMP", "Merchandise"),
                        "POST": ("POSTAGE", "Postage & Fees"), "GIFT_10": ("VOUCHER", "Gift Voucher")}
    revenue = {r["InvoiceNo"]: r["Revenue"] for r in tables["fact_sales"].collect()}
    assert revenue["1003"] == 0.12
    back = tables["fact_returns"].first()
    assert back["Quantity"] == 1 and back["Revenue"] == 10.0


def test_quality_report_on_fixture(spark, tables):
    report = {r["CheckNo"]: r["Passed"] for r in quality.quality_report(spark, tables, (100, 200)).collect()}
    assert len(report) == 28
    failed = sorted(k for k, ok in report.items() if not ok)
    assert failed == [2, 17]


def test_quality_sections_fail_once_when_tables_are_missing(spark, tables):
    partial = dict(tables)
    partial["cohort_retention"] = None
    partial["customer_rmf"] = None
    rows = quality.quality_report(spark, partial, (1, 100)).collect()
    names = {(r["Section"], r["CheckName"]) for r in rows if not r["Passed"]}
    assert ("rfm", "tables_present") in names and ("cohort", "tables_present") in names
    assert len(rows) == 28 - 6 - 3 + 2


def test_each_check_can_fail(spark, tables):
    bad = dict(tables)
    bad["clean_retail"] = tables["clean_retail"].withColumn(
        "Quantity", F.when(F.col("TransactionType") == "Return", F.lit(3)).otherwise(F.col("Quantity")))
    bad["customer_rmf"] = tables["customer_rmf"].withColumn("RFM_Score", F.col("RFM_Score") + 1)
    bad["fact_returns"] = tables["fact_returns"].withColumn("Revenue", -F.col("Revenue"))
    bad["dim_customer"] = tables["dim_customer"].filter(F.col("CustomerID") != -1)
    report = {r["CheckNo"]: r["Passed"] for r in quality.quality_report(spark, bad, (1, 100)).collect()}
    for check in (3, 8, 15, 22, 25):
        assert report[check] is False, check


def test_csv_round_trip_passes_with_suitable_bounds(spark, tables, tmp_path):
    from tillroll.plans.refresh import read_exports
    from tillroll.sources.exports import write_export

    root = str(tmp_path / "exports")
    for name in quality._SECTIONS["model"][1] + ["clean_retail", "customer_rmf", "cohort_retention",
                                                 "cohort_retention_long"]:
        write_export(spark, root, name, tables[name], "csv")
    back = read_exports(spark, root, "csv")
    report = {r["CheckNo"]: r["Passed"] for r in quality.quality_report(spark, back, (1, 100)).collect()}
    assert [k for k, ok in report.items() if not ok] == [17]
