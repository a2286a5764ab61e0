"""Reference SQL (DuckDB) for the jobs whose result SQL can state exactly.

Each statement reads views named after the input tables (``retail_lines``,
``line_arrivals``, ``country_codes``) and returns the job's columns.
"""

from __future__ import annotations

from tillroll.plans import feed_merge
from tillroll.sources import feed, retail_log
from tillroll.streaming import arrivals
from tillroll.operators import (
    baskets, campaigns, cleaning, cohorts, cube, geography, history, measures, model, product_names, products,
    profiling, rfm, segment_reports)

ORACLES: dict[str, str] = {
    "clean_retail": cleaning.CLEAN_RETAIL_SQL,
    "quarantine_rejected_lines": cleaning.QUARANTINE_SQL,
    "split_transactions": cleaning.SPLIT_TRANSACTIONS_SQL,
    "customer_segmentation": rfm.CUSTOMER_SEGMENTATION_SQL,
    "segment_summary": rfm.SEGMENT_SUMMARY_SQL,
    "country_revenue": geography.COUNTRY_REVENUE_SQL,
    "top_countries": geography.TOP_COUNTRIES_SQL,
    "segment_by_country": geography.SEGMENT_BY_COUNTRY_SQL,
    "product_affinity": products.PRODUCT_AFFINITY_SQL,
    "cohort_counts": cohorts.COHORT_COUNTS_SQL,
    "cohort_retention": cohorts.COHORT_RETENTION_SQL,
    "cohort_retention_long": cohorts.COHORT_RETENTION_LONG_SQL,
    "comeback_by_gap": cohorts.COMEBACK_BY_GAP_SQL,
    "retention_matrix": cohorts.RETENTION_MATRIX_SQL,
    "fact_sales": model.FACT_SALES_SQL,
    "fact_returns": model.FACT_RETURNS_SQL,
    "dim_date": model.DIM_DATE_SQL,
    "dim_product": model.DIM_PRODUCT_SQL,
    "dim_customer": model.DIM_CUSTOMER_SQL,
    "kpi_totals": measures.KPI_TOTALS_SQL,
    "kpi_orders_by_hour": measures.KPI_ORDERS_BY_HOUR_SQL,
    "kpi_month_over_month": measures.KPI_MONTH_OVER_MONTH_SQL,
    "daily_revenue_orders": measures.DAILY_REVENUE_ORDERS_SQL,
    "net_revenue_by_country": measures.NET_REVENUE_BY_COUNTRY_SQL,
    "table_overview": profiling.TABLE_OVERVIEW_SQL,
    "null_profile": profiling.NULL_PROFILE_SQL,
    "describe_columns": profiling.DESCRIBE_COLUMNS_SQL,
    "duplicate_report": profiling.DUPLICATE_REPORT_SQL,
    "invoice_customer_conflicts": profiling.INVOICE_CUSTOMER_CONFLICTS_SQL,
    "negative_quantity_breakdown": profiling.NEGATIVE_QUANTITY_BREAKDOWN_SQL,
    "units_per_order": profiling.UNITS_PER_ORDER_SQL,
    "price_anomalies": profiling.PRICE_ANOMALIES_SQL,
    "adjustment_invoices": profiling.ADJUSTMENT_INVOICES_SQL,
    "unit_price_distribution": profiling.UNIT_PRICE_DISTRIBUTION_SQL,
    "guest_order_share": profiling.GUEST_ORDER_SHARE_SQL,
    "missing_customer_by_month": profiling.MISSING_CUSTOMER_BY_MONTH_SQL,
    "returns_summary": profiling.RETURNS_SUMMARY_SQL,
    "top_returned_products": profiling.TOP_RETURNED_PRODUCTS_SQL,
    "service_code_audit": profiling.SERVICE_CODE_AUDIT_SQL,
    "description_conflicts": profiling.DESCRIPTION_CONFLICTS_SQL,
    "unify_product_names": product_names.UNIFY_PRODUCT_NAMES_SQL,
    "sales_overview": profiling.SALES_OVERVIEW_SQL,
    "top_products": profiling.TOP_PRODUCTS_SQL,
    "monthly_revenue": profiling.MONTHLY_REVENUE_SQL,
    "orders_by_weekday": profiling.ORDERS_BY_WEEKDAY_SQL,
    "orders_by_hour": profiling.ORDERS_BY_HOUR_SQL,
    "repeat_buyers": profiling.REPEAT_BUYERS_SQL,
    "orders_per_customer": profiling.ORDERS_PER_CUSTOMER_SQL,
    "order_value_distribution": profiling.ORDER_VALUE_DISTRIBUTION_SQL,
    "outlier_box_stats": profiling.OUTLIER_BOX_STATS_SQL,
    "extreme_lines": profiling.EXTREME_LINES_SQL,
    "pareto_share": profiling.PARETO_SHARE_SQL,
    "segment_counts": segment_reports.SEGMENT_COUNTS_SQL,
    "segment_revenue_share": segment_reports.SEGMENT_REVENUE_SHARE_SQL,
    "rfm_points": segment_reports.RFM_POINTS_SQL,
    "rfm_histograms": segment_reports.RFM_HISTOGRAMS_SQL,
    "segment_box_stats": segment_reports.SEGMENT_BOX_STATS_SQL,
    "revenue_concentration": segment_reports.REVENUE_CONCENTRATION_SQL,
    "segment_mix_top_countries": segment_reports.SEGMENT_MIX_TOP_COUNTRIES_SQL,
    "product_segment_matrix": segment_reports.PRODUCT_SEGMENT_MATRIX_SQL,
    "segment_profiles": measures.SEGMENT_PROFILES_SQL,
    "campaign_brief": measures.CAMPAIGN_BRIEF_SQL,
    "segment_top_products": measures.SEGMENT_TOP_PRODUCTS_SQL,
    "monthly_rfm_snapshots": history.MONTHLY_RFM_SNAPSHOTS_SQL,
    "segment_migration": history.SEGMENT_MIGRATION_SQL,
    "parse_line_feed": feed.PARSE_LINE_FEED_SQL,
    "merge_arrivals_into_clean": feed_merge.MERGE_ARRIVALS_INTO_CLEAN_SQL,
    "upsert_customer_metrics": feed_merge.UPSERT_CUSTOMER_METRICS_SQL,
    "feed_batch_audit": feed_merge.FEED_BATCH_AUDIT_SQL,
    "stream_clean_arrivals": arrivals.STREAM_CLEAN_ARRIVALS_SQL,
    "stream_daily_net_revenue": arrivals.STREAM_DAILY_NET_REVENUE_SQL,
    "ingest_retail_lines": retail_log.INGEST_RETAIL_LINES_SQL,
    "units_per_order_summary": profiling.UNITS_PER_ORDER_SUMMARY_SQL,
    "unit_price_summary": profiling.UNIT_PRICE_SUMMARY_SQL,
    "order_value_summary": profiling.ORDER_VALUE_SUMMARY_SQL,
    "segment_country_top_products": measures.SEGMENT_COUNTRY_TOP_PRODUCTS_SQL,
    "campaign_pages": campaigns.CAMPAIGN_PAGES_SQL,
    "dashboard_cube": cube.DASHBOARD_CUBE_SQL,
    "bought_together": baskets.BOUGHT_TOGETHER_SQL,
    "monthly_bought_together": baskets.MONTHLY_BOUGHT_TOGETHER_SQL,
    "recommend_products": baskets.RECOMMEND_PRODUCTS_SQL,
    "segment_net_revenue_by_country": measures.SEGMENT_NET_REVENUE_BY_COUNTRY_SQL,
}
