"""Job registry. Each job takes a SparkSession and a source directory and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from marketgauge.estimates import quantiles, reach
from marketgauge.incremental import orders, sales_months
from marketgauge.models import (
    accuracy,
    churn,
    clusters,
    order_risks,
    recommender,
    review_effects,
    seller_comparisons,
    weight_fitting,
    zip_centers,
)
from marketgauge.plans import (
    catalog,
    core,
    customers,
    marts,
    products,
    refresh,
    sellers,
    views,
)
from marketgauge.quality import consistency, drift, validation
from marketgauge.reports import (
    complaints,
    distributions,
    logistics,
    merchandising,
    refresh_changes,
    retention,
    review_drivers,
    scenarios,
    score_gaps,
    seller_monitoring,
    seller_records,
    tier_history,
)
from marketgauge.sources import csv_files
from marketgauge.streaming import ingest, monitors

Job = Callable[..., DataFrame]

GROUPS: dict[str, list[Job]] = {
    "Loading and refreshing": [
        csv_files.load_raw_csv,
        core.build_core_layer,
        refresh.full_refresh,
        catalog.publish_catalog,
        refresh.export_score_tables,
        orders.core_orders_upsert,
        sales_months.sales_mart_month_refresh,
    ],
    "Core tables, views and marts": [
        core.core_orders,
        core.core_order_items,
        core.core_payments,
        core.core_reviews,
        core.core_products,
        core.core_customers,
        core.core_sellers,
        core.core_geo_zip,
        views.reviews_latest,
        views.orders_enriched,
        views.payments_by_order,
        marts.sales_mart,
        marts.sales_with_distance,
    ],
    "Sellers": [
        sellers.seller_scores,
        sellers.seller_metric_ranks,
        sellers.seller_reliability,
        sellers.seller_product_quality,
        sellers.seller_product_prices,
        sellers.seller_price_fairness,
        sellers.seller_shipping_fairness,
        scenarios.seller_scores_neutral_nulls,
        tier_history.seller_tier_history,
        seller_monitoring.seller_score_backtest,
        seller_monitoring.seller_rolling_rates,
        seller_monitoring.seller_handover_delays,
        seller_monitoring.seller_rate_intervals,
        seller_records.seller_order_backlog,
        seller_records.seller_record_at_purchase,
        complaints.seller_complaint_terms,
        score_gaps.seller_score_gaps,
    ],
    "Products": [
        products.product_scores,
        products.product_metric_ranks,
        products.product_kpis,
        products.product_price_position,
        scenarios.product_weight_scenarios,
        scenarios.product_threshold_scenarios,
        merchandising.top_products_per_category,
        merchandising.best_seller_per_product,
        merchandising.products_bought_together,
        retention.product_repeat_buyers,
        score_gaps.product_score_gaps,
        tier_history.product_tier_history,
    ],
    "Customers": [
        customers.customer_scores,
        customers.customer_scores_by_person,
        customers.customer_rfm,
        retention.customer_segment_migration,
        retention.at_risk_high_spenders,
        retention.cohort_retention,
        retention.repurchase_curves,
        merchandising.customer_product_suggestions,
    ],
    "Dashboards": [
        distributions.tier_distribution,
        refresh_changes.tier_changes,
        distributions.score_histogram,
        distributions.revenue_by_tier,
        distributions.category_scorecard,
        merchandising.monthly_category_sales,
        review_drivers.review_by_driver_band,
        review_drivers.review_driver_correlations,
        review_drivers.review_driver_regression,
        logistics.delivery_lanes,
        logistics.delivery_promises,
        logistics.nearer_seller_savings,
    ],
    "Data quality": [
        validation.validate_raw_tables,
        validation.validate_raw_keys,
        consistency.distance_coverage,
        consistency.payment_reconciliation,
        consistency.price_outliers,
        drift.score_input_drift,
    ],
    "Estimates": [
        quantiles.market_median_price_approx,
        quantiles.product_price_position_approx,
        quantiles.customer_scores_approx,
        quantiles.freight_per_km_quantiles_approx,
        reach.category_reach_approx,
    ],
    "Models": [
        order_risks.bad_review_model,
        order_risks.late_delivery_model,
        churn.customer_churn_model,
        accuracy.model_accuracy,
        clusters.customer_rfm_clusters,
        recommender.product_recommender,
        review_effects.seller_product_review_effects,
        seller_comparisons.seller_competition_groups,
        seller_comparisons.fair_freight_model,
        weight_fitting.seller_weight_fitting,
        zip_centers.geo_zip_robust_center,
        zip_centers.zip_centroid_drift,
    ],
    "Streaming": [
        ingest.stream_order_items_once,
        ingest.stream_reviews_latest,
        ingest.stream_payments_by_order,
        ingest.stream_sales_with_distance,
        monitors.stream_daily_orders,
        monitors.stream_seller_review_alerts,
        monitors.stream_customer_rfm,
        monitors.stream_late_order_reviews,
    ],
}

JOBS: dict[str, Job] = {job.__name__: job for jobs in GROUPS.values() for job in jobs}
