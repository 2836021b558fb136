"""Catalogue of the named reports and jobs: report name -> function(spark, root).

Used by the command line (``python -m storelens``) and the test suite.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from storelens.plans import (basket, facts, incremental, members, models, pricing, quality,
                             sales_reports as sales, star_schema, stock, themes, tills, web)
from storelens.streaming import members as stream_members
from storelens.streaming import receipts as stream_receipts
from storelens.streaming import sales as stream_sales
from storelens.streaming import stock as stream_stock
from storelens.streaming import web as stream_web
from storelens.sources import fx, loaders

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "load_receipts": loaders.load_receipts,
    "load_receipt_lines": loaders.load_receipt_lines,
    "load_products": loaders.load_products,
    "load_stores": loaders.load_stores,
    "load_site_hits": loaders.load_site_hits,
    "load_stock_snapshots": loaders.load_stock_snapshots,
    "fx_rates_daily": fx.fx_rates_daily,
    "sales_fact_eur": facts.sales_fact_eur,
    "daily_store_kpis": sales.daily_store_kpis,
    "monthly_category_revenue": sales.monthly_category_revenue,
    "revenue_rollup_region_store": sales.revenue_rollup_region_store,
    "channel_category_cube": sales.channel_category_cube,
    "payment_mix_pivot": sales.payment_mix_pivot,
    "plan_vs_actual": sales.plan_vs_actual,
    "like_for_like_growth": sales.like_for_like_growth,
    "revenue_per_sqm_rank": sales.revenue_per_sqm_rank,
    "hourly_traffic_heatmap": sales.hourly_traffic_heatmap,
    "top_products_per_store": sales.top_products_per_store,
    "abc_product_classes": sales.abc_product_classes,
    "xyz_demand_variability": sales.xyz_demand_variability,
    "gross_margin_by_category": sales.gross_margin_by_category,
    "promo_uplift": sales.promo_uplift,
    "return_rates": sales.return_rates,
    "daily_revenue_filled": sales.daily_revenue_filled,
    "revenue_period_change": sales.revenue_period_change,
    "running_revenue_ytd": sales.running_revenue_ytd,
    "weekday_seasonality_index": sales.weekday_seasonality_index,
    "revenue_anomaly_days": sales.revenue_anomaly_days,
    "moving_average_forecast": sales.moving_average_forecast,
    "basket_value_histogram": sales.basket_value_histogram,
    "basket_value_quantiles_approx": sales.basket_value_quantiles_approx,
    "category_share_trend": sales.category_share_trend,
    "price_elasticity": sales.price_elasticity,
    "price_quantity_fit": sales.price_quantity_fit,
    "fx_restatement_impact": sales.fx_restatement_impact,
    "member_revenue_share": sales.member_revenue_share,
    "feedback_vs_basket": sales.feedback_vs_basket,
    "nps_by_store_month": sales.nps_by_store_month,
    "member_current_upsert": members.member_current_upsert,
    "member_history_scd2": members.member_history_scd2,
    "member_identity_resolution": members.member_identity_resolution,
    "member_lifetime_value": members.member_lifetime_value,
    "rfm_scores": members.rfm_scores,
    "cohort_retention": members.cohort_retention,
    "purchase_interval_stats": members.purchase_interval_stats,
    "tier_migration_matrix": members.tier_migration_matrix,
    "active_members_rolling": members.active_members_rolling,
    "home_store_loyalty": members.home_store_loyalty,
    "lapsed_members": members.lapsed_members,
    "member_erasure": members.member_erasure,
    "web_sessions": web.web_sessions,
    "bounce_rate_by_landing": web.bounce_rate_by_landing,
    "cart_abandonment": web.cart_abandonment,
    "traffic_by_source_week": web.traffic_by_source_week,
    "checkout_funnel": web.checkout_funnel,
    "last_touch_attribution": web.last_touch_attribution,
    "top_search_terms": web.top_search_terms,
    "frequent_search_terms_approx": web.frequent_search_terms_approx,
    "distinct_visitors_approx": web.distinct_visitors_approx,
    "product_view_conversion": web.product_view_conversion,
    "visitor_identity_graph": web.visitor_identity_graph,
    "stock_out_weeks": stock.stock_out_weeks,
    "month_end_stock": stock.month_end_stock,
    "inventory_turnover": stock.inventory_turnover,
    "days_of_cover": stock.days_of_cover,
    "table_profile": quality.table_profile,
    "constraint_violations": quality.constraint_violations,
    "repeat_delivery_counts": quality.repeat_delivery_counts,
    "load_lag_report": quality.load_lag_report,
    "impute_unit_cost": quality.impute_unit_cost,
    "quantity_outliers": quality.quantity_outliers,
    "receipt_audit_sample": quality.receipt_audit_sample,
    "product_pair_affinity": basket.product_pair_affinity,
    "category_frequent_itemsets": basket.category_frequent_itemsets,
    "comment_word_counts": basket.comment_word_counts,
    "incremental_lines_merge": incremental.incremental_lines_merge,
    "customer_segments_kmeans": models.customer_segments_kmeans,
    "comment_score_classifier": models.comment_score_classifier,
    "member_churn_model": models.member_churn_model,
    "product_recommendations": models.product_recommendations,
    "weekly_demand_forecast": models.weekly_demand_forecast,
    "stream_receipt_ingest": stream_receipts.stream_receipt_ingest,
    "stream_store_traffic_15min": stream_receipts.stream_store_traffic_15min,
    "stream_web_sessions": stream_web.stream_web_sessions,
    "stream_abandoned_checkout_alerts": stream_web.stream_abandoned_checkout_alerts,
    "stream_member_updates_merge": stream_members.stream_member_updates_merge,
    "stream_daily_category_sales": stream_sales.stream_daily_category_sales,
    "stream_stock_position": stream_stock.stream_stock_position,
    "cashier_void_rates": tills.cashier_void_rates,
    "till_utilisation": tills.till_utilisation,
    "stock_ageing": stock.stock_ageing,
    "recall_contact_list": stock.recall_contact_list,
    "revenue_change_drivers": sales.revenue_change_drivers,
    "publish_star_schema": star_schema.publish_star_schema,
    "member_data_export": members.member_data_export,
    "comment_themes": themes.comment_themes,
    "member_tier_revenue": members.member_tier_revenue,
    "stock_shrinkage": stock.stock_shrinkage,
    "stockout_lost_sales": stock.stockout_lost_sales,
    "search_to_purchase": web.search_to_purchase,
    "price_change_effect": pricing.price_change_effect,
    "revenue_first_vs_final": sales.revenue_first_vs_final,
    "store_peer_benchmark": sales.store_peer_benchmark,
}


def reference_sql() -> dict[str, str]:
    """DuckDB statements of the reports that have one: report name -> SQL text.

    Each lives as ``<report>.sql`` beside the module that implements the
    report. They read the raw tables as views named after the tables and
    serve as independent checks of the Spark jobs; no job runs them.
    """
    out = {}
    for name, fn in REPORTS.items():
        path = Path(inspect.getfile(fn)).with_name(f"{name}.sql")
        if path.exists():
            out[name] = path.read_text(encoding="utf-8")
    return out
