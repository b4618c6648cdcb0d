"""All named jobs, for the command line and for tests that loop over them."""

from __future__ import annotations

from shopvalue.plans import clv, cohorts, growth, products, forecast, metrics, orders, quality, loads, streams

JOBS = {
    "order_lines_with_month": clv.order_lines_with_month,
    "customer_monthly_revenue": clv.customer_monthly_revenue,
    "avg_monthly_revenue": clv.avg_monthly_revenue,
    "customer_lifespan": clv.customer_lifespan,
    "avg_lifespan": clv.avg_lifespan,
    "revenue_per_purchase": clv.revenue_per_purchase,
    "purchase_frequency": clv.purchase_frequency,
    "basic_clv": clv.basic_clv,
    "basic_clv_order_grain": clv.basic_clv_order_grain,
    "granular_clv": clv.granular_clv,
    "traditional_clv": clv.traditional_clv,
    "traditional_clv_from_orders": clv.traditional_clv_from_orders,
    "clv_from_named_tables": clv.clv_from_named_tables,
    "customer_value_summary": clv.customer_value_summary,
    "monthly_shop_revenue": clv.monthly_shop_revenue,
    "monthly_order_counts": clv.monthly_order_counts,
    "monthly_order_matrix": clv.monthly_order_matrix,
    "load_cohort_counts": cohorts.load_cohort_counts,
    "cohorts_of_year": cohorts.cohorts_of_year,
    "retention_matrix": cohorts.retention_matrix,
    "churn_matrix": cohorts.churn_matrix,
    "retention_by_offset": cohorts.retention_by_offset,
    "retention_overall": cohorts.retention_overall,
    "retention_by_year": cohorts.retention_by_year,
    "cohort_retention_report": cohorts.cohort_retention_report,
    "build_cohort_matrix": cohorts.build_cohort_matrix,
    "order_cohort_retention": cohorts.order_cohort_retention,
}

JOBS.update({
    "product_matrix": products.product_matrix,
    "product_mean_std": products.product_mean_std,
    "standardized_product_matrix": products.standardized_product_matrix,
    "log_product_matrix": products.log_product_matrix,
    "boxcox_lambdas": products.boxcox_lambdas,
    "boxcox_product_matrix": products.boxcox_product_matrix,
    "product_pair_counts": products.product_pair_counts,
    "product_density": products.product_density,
    "product_monthly_units": products.product_monthly_units,
    "kmeans_segments": products.kmeans_segments,
    "kmeans_elbow": products.kmeans_elbow,
    "kmeans_elbow_scaled": products.kmeans_elbow_scaled,
    "kmeans_profile": products.kmeans_profile,
})

JOBS.update({
    "history_lines": forecast.history_lines,
    "known_customer_lines": forecast.known_customer_lines,
    "rfm_features": forecast.rfm_features,
    "next_month_label": forecast.next_month_label,
    "training_set": forecast.training_set,
    "train_test_split": forecast.train_test_split,
    "order_model_predictions": forecast.order_model_predictions,
    "order_model_coefficients": forecast.order_model_coefficients,
    "regression_metrics": forecast.regression_metrics,
    "forecast_customer_orders": forecast.forecast_customer_orders,
    "forecast_total_orders": forecast.forecast_total_orders,
    "forecast_backtest": forecast.forecast_backtest,
    "rolling_forecast_backtest": forecast.rolling_forecast_backtest,
    "ols_coefficients": forecast.ols_coefficients,
    "ols_fit_statistics": forecast.ols_fit_statistics,
    "ols_residual_diagnostics": forecast.ols_residual_diagnostics,
})

JOBS.update({
    "load_customer_metrics": metrics.load_customer_metrics,
    "nonzero_ltv_customers": metrics.nonzero_ltv_customers,
    "build_customer_metrics": metrics.build_customer_metrics,
    "segment_profile": metrics.segment_profile,
    "upstream_metrics_check": metrics.upstream_metrics_check,
    "nmf_components": metrics.nmf_components,
    "nmf_fit_report": metrics.nmf_fit_report,
    "nmf_weights": metrics.nmf_weights,
    "nmf_segments": metrics.nmf_segments,
    "nmf_profile": metrics.nmf_profile,
    "nmf_profile_from_orders": metrics.nmf_profile_from_orders,
})

JOBS.update({
    "order_line_reconciliation": quality.order_line_reconciliation,
    "order_line_arrival_lag": quality.order_line_arrival_lag,
    "merge_order_status": quality.merge_order_status,
    "monthly_active_customers_approx": quality.monthly_active_customers_approx,
    "order_value_quantiles_approx": quality.order_value_quantiles_approx,
    "customer_ltv_quantiles_approx": quality.customer_ltv_quantiles_approx,
})

JOBS.update({
    "customer_net_value": orders.customer_net_value,
    "cohort_value_curve": orders.cohort_value_curve,
    "merge_customer_addresses": orders.merge_customer_addresses,
    "products_bought_together": orders.products_bought_together,
    "metric_decile_pairs": orders.metric_decile_pairs,
    "revenue_bridge": growth.revenue_bridge,
    "first_product_value": growth.first_product_value,
    "next_product_offers": growth.next_product_offers,
    "segment_value_report": growth.segment_value_report,
})

JOBS.update({
    "load_order_lines": loads.load_order_lines,
    "load_order_headers": loads.load_order_headers,
    "load_product_catalog": loads.load_product_catalog,
})

JOBS.update({
    "stream_order_lines": streams.stream_order_lines,
    "stream_customer_monthly_revenue": streams.stream_customer_monthly_revenue,
    "stream_order_status": streams.stream_order_status,
    "stream_customer_metrics": streams.stream_customer_metrics,
    "stream_cohort_matrix": streams.stream_cohort_matrix,
})
