"""Registry of the reports that run on a folder of marketplace tables, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from delaylens.audits import integrity
from delaylens.audits import orders as order_audits
from delaylens.charts import reports as charts
from delaylens.cleaning import column_reports, losses, rejects
from delaylens.cleaning import tables as cleaned_tables
from delaylens.delays import backlog, breakdowns, impact, loyalty, review_timing
from delaylens.models import (
    complaints,
    delivery,
    low_reviews,
    seller_effects,
    seller_profiles,
)
from delaylens.orders import facts, history
from delaylens.plans import comparison, csv_run, previews
from delaylens.products import categories, segments
from delaylens.sellers import handover, performance, product_mix, shared_orders, trends

Report = Callable[[SparkSession, str], DataFrame]

REPORTS_BY_TOPIC: dict[str, list[Report]] = {
    "Cleaning": [
        column_reports.missing_value_profile,
        column_reports.csv_type_inference,
        column_reports.timestamp_coercion_report,
        column_reports.categorical_columns,
        column_reports.integer_narrowing,
        column_reports.approx_column_cardinality,
        losses.cleaning_column_report,
        losses.cleaning_threshold_sweep,
        losses.cleaning_loss_by_status,
        rejects.cleaning_rejects_job,
        comparison.compare_analysis_runs,
        cleaned_tables.clean_orders,
        cleaned_tables.clean_reviews,
        cleaned_tables.csv_review_round_trip,
    ],
    "Audits": [
        integrity.orphan_key_audit,
        integrity.repeated_row_audit,
        order_audits.order_time_anomalies,
        order_audits.overdue_open_orders,
        order_audits.payment_reconciliation,
    ],
    "Facts": [
        facts.order_facts_reviews_revenue,
        facts.order_products_table,
        facts.order_facts_checks,
        facts.order_products_checks,
        history.order_history_job,
    ],
    "Delays": [
        impact.delay_impact,
        impact.delay_bucket_analysis,
        impact.delay_impact_per_order,
        impact.delay_review_correlation,
        breakdowns.monthly_delay_trend,
        breakdowns.delay_by_region,
        breakdowns.delay_by_distance,
        breakdowns.promise_accuracy_by_route,
        breakdowns.delivery_stage_breakdown,
        backlog.daily_order_backlog,
        loyalty.repeat_purchase_after_delay,
        review_timing.reviews_before_delivery,
    ],
    "Sellers": [
        performance.seller_performance_table,
        performance.seller_risk_buckets,
        performance.seller_checks,
        performance.seller_late_threshold,
        performance.approx_seller_delay_quantiles,
        trends.late_delivery_concentration,
        trends.consistently_late_sellers,
        trends.seller_rolling_late_rate,
        trends.seller_risk_migration,
        handover.seller_handover_delays,
        shared_orders.seller_revenue_inflation,
        shared_orders.multiseller_groups,
        product_mix.seller_risk_by_product_segment,
    ],
    "Products": [
        segments.product_segment_thresholds,
        segments.approx_product_segments,
        categories.category_analysis,
        categories.risky_revenue_by_category,
        categories.top_risky_products_per_category,
        categories.category_delay_impact,
        categories.approx_distinct_orders,
    ],
    "Charts": [
        charts.delay_bar_series,
        charts.top_risky_sellers,
        charts.seller_risk_categories,
        charts.seller_risk_vs_revenue,
        charts.seller_risk_summary_long,
        charts.seller_late_histogram,
        charts.seller_late_density,
        charts.top_revenue_categories,
        charts.category_segment_mix,
        charts.product_segment_counts,
        charts.product_revenue_vs_reviews,
        charts.category_revenue_vs_reviews,
        charts.product_scatter_sample,
    ],
    "Models": [
        delivery.late_delivery_model,
        delivery.delivery_days_model,
        low_reviews.low_review_model,
        seller_effects.seller_adjusted_delay,
        seller_profiles.seller_clusters,
        complaints.review_complaint_topics,
    ],
    "Single stages": [
        previews.order_facts_job,
        previews.delay_impact_job,
        previews.seller_performance_job,
        previews.product_analysis_job,
        previews.chart_data_job,
        previews.chart_axes,
        csv_run.analysis_csv_job,
    ],
}

REPORTS: dict[str, Report] = {
    report.__name__: report
    for reports in REPORTS_BY_TOPIC.values()
    for report in reports
}
