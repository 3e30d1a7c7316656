"""Default scorecards: minimum sample sizes, metric points, weights and tier thresholds."""

from marketgauge.functions.scorecard import Dimension, Metric, Scorecard

SELLER_CARD = Scorecard(
    key_column="seller_id",
    score_column="overall_seller_score",
    tier_column="seller_tier",
    evidence_column="orders_served",
    min_evidence=20,
    dimensions=(
        Dimension(
            "reliability_score",
            0.35,
            (
                Metric("late_rate", "pr_late_rate", 60, lower_is_better=True),
                Metric("seller_overall_review", "pr_overall_review", 40),
            ),
        ),
        Dimension(
            "product_quality_score",
            0.30,
            (
                Metric("bad_review_rate", "pr_bad_rate", 60, lower_is_better=True),
                Metric("prod_avg_review", "pr_prod_review", 40),
            ),
        ),
        Dimension(
            "pricing_fairness_score",
            0.20,
            (Metric("avg_price_index", "pr_price_index", lower_is_better=True),),
        ),
        Dimension(
            "shipping_fairness_score",
            0.15,
            (
                Metric("avg_freight_per_km", "pr_freight_km", 70, lower_is_better=True),
                Metric("ship_avg_review", "pr_ship_review", 30),
            ),
        ),
    ),
    tiers=(("TOP SELLER", 80), ("OK / WATCH", 40), ("RISKY", 0)),
)

PRODUCT_CARD = Scorecard(
    key_column="product_id",
    score_column="overall_product_score",
    tier_column="product_tier",
    evidence_column="units_sold",
    min_evidence=20,
    dimensions=(
        Dimension("popularity_score", 0.15, (Metric("units_sold", "pr_units"),)),
        Dimension(
            "satisfaction_score",
            0.35,
            (
                Metric("bad_review_rate", "pr_bad_rate", 60, lower_is_better=True),
                Metric("avg_review", "pr_avg_review", 40),
            ),
        ),
        Dimension(
            "delivery_score",
            0.20,
            (
                Metric("avg_delay_days", "pr_delay", 60, lower_is_better=True),
                Metric("late_rate", "pr_late_rate", 40, lower_is_better=True),
            ),
        ),
        Dimension(
            "price_position_score",
            0.20,
            (Metric("price_position", "pr_price_pos", lower_is_better=True),),
        ),
        Dimension(
            "shipping_score",
            0.10,
            (Metric("avg_freight_per_km", "pr_freight_km", lower_is_better=True),),
        ),
    ),
    tiers=(("HERO", 80), ("STRONG", 60), ("NICHE", 40), ("RISKY", 0)),
)

CUSTOMER_CARD = Scorecard(
    key_column="customer_id",
    score_column="customer_value_score",
    tier_column="customer_segment",
    evidence_column="freq_orders",
    min_evidence=1,
    dimensions=(
        Dimension(
            "recency_score",
            0.4,
            (Metric("recency_days", "pr_recency", lower_is_better=True),),
        ),
        Dimension("frequency_score", 0.3, (Metric("freq_orders", "pr_freq"),)),
        Dimension("monetary_score", 0.3, (Metric("monetary", "pr_monetary"),)),
    ),
    tiers=(("VIP", 80), ("Loyal", 60), ("Active", 40), ("At Risk", 0)),
)

# Label used in reports for sellers and products that have no score.
UNSCORED = "UNSCORED"
