"""One job per report, each taking a Spark session and the input folder.

A job reads the input tables (``retail_lines``, ``line_arrivals``,
``country_codes``) from ``data_dir``, runs the operators and returns the result
as a DataFrame. Jobs whose output is a stored table write it under the
session's shared table folder and return a scan of what they wrote.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.segments import segment_catalogue
from tillroll.operators import (
    alerts, approx, baskets, campaigns, cleaning, cohorts, cube, forecast, geography, history, measures, model,
    product_names, products, profiling, reach, repurchase, rfm, segment_reports)
from tillroll.plans import csv_report, deliveries, feed_merge, refresh, stored
from tillroll.settings import dataset_dir, ensure_checkpoint_dir
from tillroll.sources.tables import TableStore
from tillroll.sources import feed
from tillroll.streaming import arrivals
from tillroll.schemas import RAW_SCHEMA
from tillroll.sources.retail_log import (check_every_file, read_country_codes, read_line_arrivals,
                                         read_retail_lines)
from tillroll.sources.retail_log import table_path as input_path


def _store(spark: SparkSession, data_dir: str, name: str, df: DataFrame) -> DataFrame:
    """Writes a new committed version of a result table and returns a scan of it."""
    return TableStore(spark, dataset_dir(spark, data_dir)).write(name, df)


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_retail_lines(spark, data_dir)


def _log_path(data_dir: str) -> list[str]:
    return [input_path(data_dir, "retail_lines")]


def _build_clean(spark: SparkSession, data_dir: str):
    return lambda: cleaning.clean_retail(raw_lines(spark, data_dir))


def _build_scores(spark: SparkSession, data_dir: str):
    return lambda: rfm.customer_segmentation(cleaning.identified_sales(clean_lines(spark, data_dir)))


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean lines of the log, reused from storage while the log is unchanged."""
    return stored.current_table(spark, data_dir, "clean_retail", _log_path(data_dir), _build_clean(spark, data_dir))


def scored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer table, reused from storage while the log is unchanged."""
    return stored.current_table(spark, data_dir, "customer_rmf", _log_path(data_dir), _build_scores(spark, data_dir))


def ingest_retail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log read with its declared schema; fails if any file lacks or mistypes a column."""
    lines = raw_lines(spark, data_dir)
    check_every_file(spark, input_path(data_dir, "retail_lines"), RAW_SCHEMA)
    return lines


def clean_retail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sale and return lines, rebuilt and written as the clean table."""
    return stored.build_table(spark, data_dir, "clean_retail", _log_path(data_dir), _build_clean(spark, data_dir))


def customer_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored and segmented customers, rebuilt and written as the customer_rmf table."""
    return stored.build_table(spark, data_dir, "customer_rmf", _log_path(data_dir), _build_scores(spark, data_dir))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, averages, revenue and revenue share per segment."""
    return rfm.segment_summary(scored_customers(spark, data_dir))


def quarantine_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines cleaning drops, with the first rule each breaks; written as a table."""
    return _store(spark, data_dir, "quarantine", cleaning.quarantine(raw_lines(spark, data_dir)))


def split_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the sales and returns tables and returns the line count of each side."""
    clean = clean_lines(spark, data_dir)
    sales, returns, _ = cleaning.split_transactions(clean)
    sales = _store(spark, data_dir, "sales", sales)
    returns = _store(spark, data_dir, "returns", returns)
    def lines(df: DataFrame) -> DataFrame:
        return df.groupBy("TransactionType").agg(F.count(F.lit(1)).alias("Lines"))

    return lines(sales).unionByName(lines(returns))


def _identified(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.identified_sales(clean_lines(spark, data_dir))


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.sales(clean_lines(spark, data_dir))


def country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, orders, customers and share per invoice country; written as a table."""
    return _store(spark, data_dir, "country_revenue",
                  geography.country_revenue(_sales(spark, data_dir)))


def top_countries(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n countries with the highest sales revenue."""
    return geography.top_countries(geography.country_revenue(_sales(spark, data_dir)), n)


def _segment_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return geography.segment_by_country(_identified(spark, data_dir), scored_customers(spark, data_dir))


def segment_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and revenue per country and segment; written as a table."""
    return _store(spark, data_dir, "segment_by_country", _segment_by_country(spark, data_dir))


def segment_mix_top_countries(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Segment shares of the n countries with the most customers."""
    return geography.segment_mix_top_countries(_segment_by_country(spark, data_dir), n)


def _affinity(spark: SparkSession, data_dir: str, top_n: int) -> DataFrame:
    return products.product_affinity(_identified(spark, data_dir), scored_customers(spark, data_dir), top_n)


def product_affinity(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Top products by revenue in each segment; written as a table."""
    return _store(spark, data_dir, "product_affinity", _affinity(spark, data_dir, top_n))


def product_segment_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of each segment's top-five products across all segments."""
    return products.product_segment_matrix(_affinity(spark, data_dir, 5))


def _customer_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which each customer bought, reused from storage while the log is unchanged."""
    return stored.current_table(spark, data_dir, "customer_months", _log_path(data_dir),
                                lambda: cohorts.customer_months(_identified(spark, data_dir)))


def _activity(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    # Cohorts x offsets: a few hundred rows at most, so a checkpoint is cheap.
    return cohorts.monthly_activity(_customer_months(spark, data_dir)).checkpoint(eager=True)


def cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active customers per cohort and elapsed month 0..12; written as a table."""
    return _store(spark, data_dir, "cohort_counts",
                  cohorts.cohort_counts(_activity(spark, data_dir)))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort retention percentages for elapsed months 0..12; written as a table."""
    counts = cohorts.cohort_counts(_activity(spark, data_dir))
    return _store(spark, data_dir, "cohort_retention", cohorts.cohort_retention(counts))


def cohort_retention_long(spark: SparkSession, data_dir: str, horizon: str = "cohort") -> DataFrame:
    """Cohort retention in long form over observable cells; written as a table."""
    long_table = cohorts.cohort_retention_long(_activity(spark, data_dir), horizon)
    return _store(spark, data_dir, "cohort_retention_long", long_table)


def retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort by elapsed month 0..11 retention grid; unobservable cells empty."""
    return cohorts.retention_matrix(cohorts.cohort_retention_long(_activity(spark, data_dir)))


def comeback_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who return after each number of silent months, and what they then spend."""
    return cohorts.comeback_by_gap(_customer_months(spark, data_dir))


def reach_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated customers and orders of any span of months, from stored monthly sketches."""
    return reach.reach_by_period(stored.current_table(
        spark, data_dir, "monthly_sketches", _log_path(data_dir),
        lambda: reach.monthly_sketches(_sales(spark, data_dir))))


class _Model:
    """The dimensional model of one input folder, built on demand."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir
        self.clean = clean_lines(spark, data_dir)
        self._rfm = None

    @property
    def rfm(self) -> DataFrame:
        if self._rfm is None:
            self._rfm = scored_customers(self.spark, self.data_dir)
        return self._rfm

    def dim_customer(self) -> DataFrame:
        codes = read_country_codes(self.spark, self.data_dir)
        return model.dim_customer(self.clean, self.rfm, codes)

    def dim_date(self) -> DataFrame:
        return model.dim_date(self.clean)

    def dim_product(self) -> DataFrame:
        return model.dim_product(self.clean)

    def dim_segment(self) -> DataFrame:
        return segment_catalogue(self.spark)

    def fact_sales(self) -> DataFrame:
        return model.fact_sales(self.clean)

    def fact_returns(self) -> DataFrame:
        return model.fact_returns(self.clean)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar dimension over the data's months through year end; written as a table."""
    return _store(spark, data_dir, "dim_date", _Model(spark, data_dir).dim_date())


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension with home country, dates, cohort, scores and a guest row."""
    return _store(spark, data_dir, "dim_customer", _Model(spark, data_dir).dim_customer())


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension: usual description and product type per stock code."""
    return _store(spark, data_dir, "dim_product", _Model(spark, data_dir).dim_product())


def dim_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment catalogue with sort order, description and recommended action.

    Fails if a customer's segment isn't listed.
    """
    catalogue = _store(spark, data_dir, "dim_segment", segment_catalogue(spark))
    return model.require_listed_segments(catalogue, _Model(spark, data_dir).dim_customer())


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales facts, one row per clean sale line; written as a table."""
    return _store(spark, data_dir, "fact_sales", _Model(spark, data_dir).fact_sales())


def fact_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns facts with positive quantity and revenue; written as a table."""
    return _store(spark, data_dir, "fact_returns", _Model(spark, data_dir).fact_returns())


def kpi_totals(spark: SparkSession, data_dir: str, segment: str | None = None,
               country: str | None = None, month: int | None = None) -> DataFrame:
    """Gross, returned and net revenue, orders and return invoices."""
    m = _Model(spark, data_dir)
    dim = m.dim_customer() if (segment or country) else None
    return measures.kpi_totals(m.fact_sales(), m.fact_returns(), dim, segment, country, month)


def kpi_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly net revenue, orders and returns with change on the previous month."""
    m = _Model(spark, data_dir)
    return measures.kpi_month_over_month(m.fact_sales(), m.fact_returns())


def kpi_orders_by_hour(spark: SparkSession, data_dir: str, segment: str | None = None,
                       country: str | None = None) -> DataFrame:
    """Sales orders per hour of day, optionally for one segment or country."""
    m = _Model(spark, data_dir)
    dim = m.dim_customer() if (segment or country) else None
    return measures.kpi_orders_by_hour(m.fact_sales(), dim, segment, country)


def net_revenue_by_country(spark: SparkSession, data_dir: str, month: int | None = None) -> DataFrame:
    """Ranked net revenue by the customer's home country, optionally of one month."""
    return segment_net_revenue_by_country(spark, data_dir, None, month)


def segment_net_revenue_by_country(spark: SparkSession, data_dir: str, segment: str | None = "Champions",
                                   month: int | None = None) -> DataFrame:
    """Ranked net revenue by home country of one segment's customers."""
    m = _Model(spark, data_dir)
    return measures.net_revenue_by_country(
        measures.in_month(m.fact_sales(), month), measures.in_month(m.fact_returns(), month), m.dim_customer(), segment)


def daily_revenue_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue and sales orders per day."""
    m = _Model(spark, data_dir)
    return measures.daily_revenue_orders(m.fact_sales(), m.fact_returns(), m.dim_date())


def segment_profiles(spark: SparkSession, data_dir: str, country: str | None = None,
                     month: int | None = None) -> DataFrame:
    """Size, share, averages and order value of each scored segment.

    A country narrows the customers, a month (yyyyMM) the orders; both do in the next two as well.
    """
    m = _Model(spark, data_dir)
    return measures.segment_profiles(measures.of_country(m.dim_customer(), country),
                                     measures.in_month(m.fact_sales(), month))


def campaign_brief(spark: SparkSession, data_dir: str, segment: str = "Champions", country: str | None = None,
                   month: int | None = None) -> DataFrame:
    """One-segment campaign brief."""
    m = _Model(spark, data_dir)
    return measures.campaign_brief(
        measures.of_country(m.dim_customer(), country), m.dim_segment(),
        measures.in_month(m.fact_sales(), month), measures.in_month(m.fact_returns(), month), segment)


def segment_top_products(spark: SparkSession, data_dir: str, segment: str = "Champions", n: int = 10,
                         country: str | None = None, month: int | None = None) -> DataFrame:
    """Best-selling stock codes of one segment, named from the product dimension."""
    m = _Model(spark, data_dir)
    return measures.segment_top_products(
        measures.in_month(m.fact_sales(), month), measures.of_country(m.dim_customer(), country),
        m.dim_product(), segment, n)


def segment_country_top_products(spark: SparkSession, data_dir: str, segment: str | None = None,
                                 country: str | None = None, n: int = 10) -> DataFrame:
    """Best-selling stock codes of each segment within each home country."""
    m = _Model(spark, data_dir)
    return measures.segment_country_top_products(m.fact_sales(), m.dim_customer(), m.dim_product(),
                                                 segment, country, n)


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard totals, hours and days for every choice of segment, country and month."""
    m = _Model(spark, data_dir)
    return cube.dashboard_cube(m.fact_sales(), m.fact_returns(), m.dim_customer())


def campaign_pages(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The campaign page of every choice of segment, country and month."""
    m = _Model(spark, data_dir)
    return campaigns.campaign_pages(m.fact_sales(), m.fact_returns(), m.dim_customer(), m.dim_product(), n)


def bought_together(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For every product, the products most often bought in the same order."""
    return baskets.bought_together(_sales(spark, data_dir), _Model(spark, data_dir).dim_product(), n)


def monthly_bought_together(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Product pairs whose orders together rise or fall from month to month."""
    ensure_checkpoint_dir(spark)
    return baskets.monthly_bought_together(_sales(spark, data_dir), _Model(spark, data_dir).dim_product(), n)


def recommend_products(spark: SparkSession, data_dir: str, m: int = 5) -> DataFrame:
    """For every customer, products not bought yet that sell together with what they have."""
    return baskets.recommend_products(_identified(spark, data_dir), bought_together(spark, data_dir),
                                      scored_customers(spark, data_dir), _Model(spark, data_dir).dim_product(), m)


def match_returns_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned units traced to the purchases they undo."""
    return baskets.match_returns_to_sales(clean_lines(spark, data_dir))


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuilds and validates all exports; raises unless every check passes."""
    return refresh.full_refresh(spark, data_dir)


def refresh_from_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes all exports with the delivered lines in them; reports the changes per table."""
    return deliveries.refresh_from_deliveries(spark, data_dir)


def reload_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence and row count of each export of this input folder."""
    return refresh.reload_exports(spark, refresh.current_exports(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 28 checks over this input folder's stored exports.

    The report itself never raises, so failed checks can be inspected.
    """
    return refresh.validate(raw_lines(spark, data_dir), refresh.current_exports(spark, data_dir))


def quality_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 28 checks over CSV copies of the exports, and whether each table survived unchanged."""
    return csv_report.quality_report_csv(
        raw_lines(spark, data_dir), refresh.current_exports(spark, data_dir),
        posixpath.join(dataset_dir(spark, data_dir), "exports_csv"))


def _distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log without repeated rows, reused from storage while the log is unchanged."""
    return stored.current_table(spark, data_dir, "distinct_lines", _log_path(data_dir),
                                lambda: cleaning.dedupe_lines(raw_lines(spark, data_dir)))


def _scored_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    # Reports scan the customer table several times; it is read from storage.
    return scored_customers(spark, data_dir)


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each log column with its type and non-null count, and the row count."""
    return profiling.table_overview(raw_lines(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and share per log column."""
    return profiling.null_profile(raw_lines(spark, data_dir))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the log's numeric columns."""
    return profiling.describe_columns(raw_lines(spark, data_dir))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicate lines in the log."""
    return profiling.duplicate_report(raw_lines(spark, data_dir))


def invoice_customer_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices carrying more than one customer number."""
    return profiling.invoice_customer_conflicts(raw_lines(spark, data_dir))


def negative_quantity_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative-quantity lines split into returns and other cases."""
    return profiling.negative_quantity_breakdown(_distinct_rows(spark, data_dir))


def units_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of units per invoice, capped at the 99th percentile."""
    return profiling.units_per_order(_distinct_rows(spark, data_dir))


def units_per_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of units per invoice."""
    return profiling.units_per_order_summary(_distinct_rows(spark, data_dir))


def unit_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of unit prices of ordinary sale lines."""
    return profiling.unit_price_summary(_distinct_rows(spark, data_dir))


def order_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of order values."""
    return profiling.order_value_summary(_sales(spark, data_dir))


def price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive-quantity lines by sign of the unit price."""
    return profiling.price_anomalies(_distinct_rows(spark, data_dir))


def adjustment_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounting-adjustment lines for review."""
    return profiling.adjustment_invoices(_distinct_rows(spark, data_dir))


def unit_price_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinary sale lines per one-pound price bin."""
    return profiling.unit_price_distribution(_distinct_rows(spark, data_dir))


def guest_order_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of invoices holding a guest purchase."""
    return profiling.guest_order_share(_distinct_rows(spark, data_dir))


def missing_customer_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of lines without a customer number per month."""
    return profiling.missing_customer_by_month(_distinct_rows(spark, data_dir))


def returns_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of returns against sold value."""
    return profiling.returns_summary(_distinct_rows(spark, data_dir))


def top_returned_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Descriptions with the highest returned value."""
    return profiling.top_returned_products(_distinct_rows(spark, data_dir), n)


def service_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service codes in the log with their counts and first description."""
    return profiling.service_code_audit(_distinct_rows(spark, data_dir))


def description_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock codes with more than one description."""
    return profiling.description_conflicts(_distinct_rows(spark, data_dir))


def unify_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each description with the standard name of those that differ from it only in spelling."""
    return product_names.unify_product_names(clean_lines(spark, data_dir))


def sales_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of clean sales."""
    return profiling.sales_overview(profiling.sales_as_written(_distinct_rows(spark, data_dir)))


def top_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Descriptions with the highest sales revenue."""
    return profiling.top_products(_sales(spark, data_dir), n)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales revenue and orders per month, empty months as zero."""
    return profiling.monthly_revenue(_sales(spark, data_dir))


def orders_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales orders per weekday."""
    return profiling.orders_by_weekday(_sales(spark, data_dir))


def orders_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales orders per hour of day."""
    return profiling.orders_by_hour(_sales(spark, data_dir))


def repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-time and repeat customers."""
    return profiling.repeat_buyers(_sales(spark, data_dir))


def orders_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of orders per customer, capped at the 99th percentile."""
    return profiling.orders_per_customer(_sales(spark, data_dir))


def order_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram and summary of order values."""
    return profiling.order_value_distribution(_sales(spark, data_dir))


def outlier_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of quantity, price and line revenue."""
    return profiling.outlier_box_stats(_sales(spark, data_dir))


def extreme_lines(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Sale lines with the largest quantities and highest prices."""
    return profiling.extreme_lines(_sales(spark, data_dir), n)


def pareto_share(spark: SparkSession, data_dir: str, p: float = 80.0) -> DataFrame:
    """Share of customers within the top p% of cumulative revenue."""
    return profiling.pareto_share(_sales(spark, data_dir), p)


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per segment in catalogue order."""
    return segment_reports.segment_counts(_scored_checkpoint(spark, data_dir))


def segment_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend and share of spend per segment."""
    return segment_reports.segment_revenue_share(_scored_checkpoint(spark, data_dir))


def rfm_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer metrics and segment for scatter views."""
    return segment_reports.rfm_points(scored_customers(spark, data_dir))


def rfm_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histograms of recency, frequency and monetary value."""
    return segment_reports.rfm_histograms(_scored_checkpoint(spark, data_dir))


def segment_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of each metric per segment."""
    return segment_reports.segment_box_stats(_scored_checkpoint(spark, data_dir))


def revenue_concentration(spark: SparkSession, data_dir: str, p: float = 80.0) -> DataFrame:
    """Cumulative revenue curve over customers, marking where it reaches p%."""
    return segment_reports.revenue_concentration(_scored_checkpoint(spark, data_dir), p)


def _feed_root(spark: SparkSession, data_dir: str) -> str:
    return posixpath.join(dataset_dir(spark, data_dir), "feed_state")


def parse_line_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed feed rows; rows that do not parse are written to a quarantine table."""
    accepted, rejected = feed.parse_line_feed(read_line_arrivals(spark, data_dir))
    _store(spark, data_dir, "feed_quarantine", rejected)
    return accepted


def _take_in_deliveries(spark: SparkSession, data_dir: str) -> str:
    """Folder of the delivered lines, after taking in files that came since the last time."""
    root = _feed_root(spark, data_dir)
    # A pattern, as a stream takes a single file only from one; it also finds a folder of parts.
    arrivals.take_in_deliveries(spark, input_path(data_dir, "[l]ine_arrivals"), root)
    return root


def _state_of_log(spark: SparkSession, data_dir: str) -> str:
    """Folder for tables derived from deliveries and the log; another one once the log changes."""
    signature = stored.signature_of(spark, _log_path(data_dir))
    return posixpath.join(_feed_root(spark, data_dir), hashlib.sha1(signature.encode()).hexdigest()[:12])


def merge_arrivals_into_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table with every delivered line that the log lacks; each line counts once."""
    root = _take_in_deliveries(spark, data_dir)
    new = arrivals.delivered_lines(spark, root, raw_lines(spark, data_dir))
    return clean_lines(spark, data_dir).unionByName(new.drop("FirstBatchId"))


def upsert_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer purchase summary, revised for the customers that new deliveries concern."""
    root, clean = _take_in_deliveries(spark, data_dir), clean_lines(spark, data_dir)
    summary = stored.current_table(spark, data_dir, "customer_summary", _log_path(data_dir),
                                   lambda: arrivals.customer_summary(cleaning.identified_sales(clean)))
    return arrivals.keep_customers(spark, root, _state_of_log(spark, data_dir), raw_lines(spark, data_dir),
                                   clean, summary)


def feed_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery batch: lines, rejected, late and re-sent rows."""
    return feed_merge.feed_batch_audit(read_line_arrivals(spark, data_dir), raw_lines(spark, data_dir))


def segment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose segment each delivery changed; reused from storage until new files come."""
    def build() -> DataFrame:
        new = arrivals.delivered_lines(spark, _take_in_deliveries(spark, data_dir), raw_lines(spark, data_dir))
        return alerts.segment_alerts(alerts.metrics_after_deliveries(
            _identified(spark, data_dir), cleaning.identified_sales(new)))

    ensure_checkpoint_dir(spark)
    inputs = _log_path(data_dir) + [input_path(data_dir, "line_arrivals")]
    return stored.current_table(spark, data_dir, "segment_alerts", inputs, build)


def stream_clean_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """New valid feed lines, cleaned by a restartable stream."""
    return arrivals.delivered_lines(spark, _take_in_deliveries(spark, data_dir), raw_lines(spark, data_dir))


def stream_daily_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales, returns and orders from the feed stream, revised by late lines."""
    root = _take_in_deliveries(spark, data_dir)
    return arrivals.keep_days(spark, root, _state_of_log(spark, data_dir), raw_lines(spark, data_dir))


def monthly_rfm_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores and segments of every customer as of the end of each month."""
    return history.monthly_snapshots(_identified(spark, data_dir))


def repurchase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's chance to buy again within 60 days, with a back-test on the latest 60."""
    return repurchase.repurchase_scores(_identified(spark, data_dir))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units each product will sell in each of the next four weeks, with a back-test on the latest four."""
    return forecast.demand_forecast(_sales(spark, data_dir))


def segment_migration(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """Customers moving between segments from a cut-off date to the latest data."""
    return history.segment_migration(_identified(spark, data_dir), cutoff)


def approx_customer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer scores from sampled quintile cut points, for very large customer counts."""
    return approx.approx_customer_scores(_identified(spark, data_dir))


def approx_country_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch estimates of customers and orders per country."""
    return approx.approx_country_reach(_sales(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of order value."""
    return approx.approx_order_value_quantiles(_sales(spark, data_dir))
