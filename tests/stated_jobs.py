"""Map each job that can be expressed in SQL to its reference query."""

from featureloom.plans import (
    monitoring,
    monitoring_sql,
    sales,
    sales_sql,
    selection,
    selection_sql,
    serving,
    serving_sql,
    store,
    store_sql,
    streams,
    streams_sql,
    transactions,
    transactions_sql,
    transforms,
    transforms_sql,
)

REFERENCE_SQL_BY_JOB = {
    store.build_feature_store: store_sql.FIRST_FEATURE_VERSIONS,
    store.reload_feature_store: store_sql.VERSIONS_AFTER_RELOAD,
    store.verify_feature_store: store_sql.STORE_AUDITS,
    store.ingest_and_refresh: store_sql.LATEST_FEATURES_AFTER_INGESTION,
    store.refresh_stale_features: store_sql.REFRESHED_MEANS,
    store.store_changed_features: store_sql.CHANGED_FEATURES,
    store.reset_lapsed_features: store_sql.INACTIVE_RESET_VERSIONS,
    store.rollback_features: store_sql.ROLLBACK_VERSIONS,
    store.nightly_feature_backfill: store_sql.NIGHTLY_FEATURES,
    store.validate_features: store_sql.FEATURE_VALIDATION_COUNTS,
    store.snapshots_to_feature_log: store_sql.SNAPSHOT_VERSIONS,
    store.publish_customer_snapshot: store_sql.NEXT_SNAPSHOT,
    transactions.load_json_transactions: transactions_sql.JSON_LOAD_OUTCOMES,
    transactions.upsert_transactions: transactions_sql.MERGED_TRANSACTIONS,
    transactions.validate_transactions: transactions_sql.RULE_VIOLATIONS,
    transactions.clean_transactions: transactions_sql.CLEANED_TRANSACTIONS,
    transactions.extract_recent_transactions: transactions_sql.RECENT_TRANSACTIONS,
    transactions.transaction_basket_lines: transactions_sql.BASKET_LINES,
    transactions.preview_promos: transactions_sql.FIRST_PROMOS,
    transactions.customer_profile_fields: transactions_sql.PROFILE_FIELDS,
    transactions.calendar_features: transactions_sql.CALENDAR_FEATURES,
    transactions.customer_agg_30d: transactions_sql.RECENT_ACTIVITY,
    transactions.rolling_time_features: transactions_sql.ROLLING_ACTIVITY,
    transactions.features_at_label_time: transactions_sql.ACTIVITY_AT_LABELS,
    sales.filter_large_sales: sales_sql.LARGE_SALES,
    sales.enrich_sales: sales_sql.ENRICHED_SALES,
    sales.daily_sales: sales_sql.DAILY_SALES,
    sales.customer_purchase_aggregates: sales_sql.PURCHASE_AGGREGATES,
    sales.category_features: sales_sql.CATEGORY_FEATURES,
    sales.spend_profiles: sales_sql.SPEND_PROFILES,
    sales.rolling_purchase_features: sales_sql.ROLLING_PURCHASES,
    sales.cumulative_sales: sales_sql.RUNNING_SPEND,
    sales.purchase_gaps: sales_sql.PURCHASE_GAPS,
    sales.customer_embeddings: sales_sql.MEAN_EMBEDDINGS,
    sales.rebuild_lifetime_features: sales_sql.LIFETIME_FEATURES,
    sales.build_customer_feature_table: sales_sql.CUSTOMER_FEATURE_TABLE,
    serving.latest_feature_values: serving_sql.LATEST_VERSIONS,
    serving.serve_latest_vectors: serving_sql.CURRENT_VECTORS,
    serving.serve_point_in_time_vectors: serving_sql.PAST_VECTORS,
    serving.serve_training_set: serving_sql.PREMIUM_TRAINING_SET,
    serving.serve_entity_features: serving_sql.REQUESTED_ENTITY_FEATURES,
    serving.merge_batch_and_live: serving_sql.BATCH_AND_LIVE_VECTORS,
    serving.point_in_time_join: serving_sql.LABELS_WITH_FEATURES,
    serving.point_in_time_join_as_served: serving_sql.LABELS_WITH_SERVED_FEATURES,
    serving.latest_customer_snapshot: serving_sql.LATEST_SNAPSHOTS,
    serving.customer_snapshot_as_of: serving_sql.PAST_SNAPSHOTS,
    serving.snapshot_training_rows: serving_sql.BUYER_ROWS,
    monitoring.feature_store_statistics: monitoring_sql.STORE_STATISTICS,
    monitoring.feature_registry: monitoring_sql.FEATURE_REGISTRY,
    monitoring.feature_history: monitoring_sql.VERSION_HISTORY,
    monitoring.feature_profile: monitoring_sql.FEATURE_PROFILES,
    monitoring.feature_drift: monitoring_sql.POPULATION_STABILITY,
    monitoring.feature_anomalies: monitoring_sql.ANOMALIES,
    monitoring.feature_freshness: monitoring_sql.OVERDUE_FEATURES,
    monitoring.training_serving_skew: monitoring_sql.SERVING_SKEW,
    transforms.impute_feature_medians: transforms_sql.MEDIAN_FILLED_VECTORS,
    transforms.impute_amount_median: transforms_sql.MEDIAN_FILLED_AMOUNTS,
    transforms.impute_mean_mode: transforms_sql.FILLED_CUSTOMERS,
    transforms.impute_amount_by_model: transforms_sql.LINE_FILLED_AMOUNTS,
    transforms.fill_forward_backward: transforms_sql.FORWARD_BACKWARD_FILLED_VALUES,
    transforms.standard_scale_features: transforms_sql.SCALED_FEATURES,
    transforms.scale_sale_amounts: transforms_sql.SCALED_SALE_AMOUNTS,
    transforms.equal_width_age_bins: transforms_sql.AGE_BINS,
    transforms.equal_frequency_bins: transforms_sql.AMOUNT_DECILES,
    transforms.label_encode_categories: transforms_sql.CATEGORY_AND_PRODUCT_CODES,
    transforms.cross_country_category: transforms_sql.COUNTRY_CATEGORY_CODES,
    transforms.one_hot_channels: transforms_sql.CHANNEL_FLAGS,
    transforms.target_encode_transactions: transforms_sql.MEAN_AMOUNT_ENCODINGS,
    transforms.polynomial_features: transforms_sql.POLYNOMIAL_TERMS,
    selection.correlation_scores: selection_sql.CORRELATIONS,
    selection.chi_square_scores: selection_sql.CHI_SQUARE_SCORES,
    selection.mutual_information_scores: selection_sql.MUTUAL_INFORMATION_SCORES,
    selection.regression_metrics: selection_sql.REGRESSION_METRICS,
    selection.classification_metrics: selection_sql.CLASSIFICATION_METRICS,
    streams.stream_refresh_features: streams_sql.LAST_REFRESHES,
    streams.stream_daily_features: streams_sql.DAILY_WINDOWS,
    streams.stream_sliding_features: streams_sql.SLIDING_WINDOWS,
    streams.stream_watermarked_features: streams_sql.CLOSED_DAILY_WINDOWS,
    streams.stream_online_store: streams_sql.ONLINE_FEATURES,
    streams.stream_feature_alerts: streams_sql.FEATURE_ALERTS,
}
