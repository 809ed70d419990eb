"""Map each query that can be expressed in SQL to its reference SQL."""

from orelake.queries import (
    audits,
    audits_sql,
    customers,
    customers_sql,
    estimates,
    estimates_sql,
    history,
    history_sql,
    ingestion,
    ingestion_sql,
    layout,
    layout_sql,
    lookups,
    lookups_sql,
    nightly,
    nightly_sql,
    runs,
    runs_sql,
    sales,
    sales_sql,
    silver,
    silver_sql,
    streams,
    streams_sql,
    upkeep,
    upkeep_sql,
    web,
    web_sql,
)

REFERENCE_SQL = {
    ingestion.bronze_orders_ingest: ingestion_sql.LANDED_ORDERS,
    ingestion.bronze_events_ingest: ingestion_sql.LANDED_EVENTS,
    ingestion.json_lines_ingest: ingestion_sql.LANDED_APP_EVENTS,
    ingestion.registry_driven_ingest: ingestion_sql.REGISTERED_LOADS,
    ingestion.bronze_schema_evolution: ingestion_sql.COLUMNS_FIRST_SEEN,
    silver.silver_orders_load: silver_sql.CLEAN_ORDERS,
    silver.silver_events_refresh: silver_sql.CLEAN_EVENTS,
    silver.silver_orders_merge: silver_sql.UPSERTED_ORDERS,
    silver.silver_events_merge: silver_sql.UPSERTED_EVENTS,
    silver.silver_orders_guarded_merge: silver_sql.IDEMPOTENT_UPSERTED_ORDERS,
    silver.silver_orders_incremental_merge: silver_sql.ORDERS_AFTER_TWO_RUNS,
    silver.orders_partition_rewrite: silver_sql.PARTITION_MOVEMENTS,
    silver.silver_events_backfill: silver_sql.BACKFILLED_WEEK,
    silver.silver_quality_gate: silver_sql.QUALITY_GATE,
    silver.bronze_quarantine: silver_sql.QUARANTINED_ROWS,
    history.orders_change_feed: history_sql.ORDER_CHANGES,
    history.orders_as_of_load: history_sql.ORDERS_IN_MID_JULY,
    history.order_version_history: history_sql.ORDER_VERSIONS,
    history.daily_sales_restatements: history_sql.SALES_RESTATEMENTS,
    nightly.medallion_daily_run: nightly_sql.GOLD_AFTER_DAILY_RUN,
    nightly.medallion_run_restart: nightly_sql.LOG_OF_RESTARTED_RUN,
    nightly.medallion_incremental_run: nightly_sql.GOLD_AFTER_INCREMENTAL_NIGHTS,
    silver.registry_driven_silver: silver_sql.RECORDS_OF_ALL_SOURCES,
    silver.quarantine_replay: silver_sql.REPAIRED_RECORDS,
    upkeep.customer_erasure: upkeep_sql.COUNTS_BEFORE_AND_AFTER_ERASURE,
    layout.orders_date_range_read: layout_sql.ORDERS_OF_ONE_WEEK,
    audits.dq_row_count_check: audits_sql.VALID_ROWS_PER_LOAD,
    audits.dq_null_check: audits_sql.NULL_COUNTS,
    audits.dq_schema_check: audits_sql.HEADER_CONFORMANCE,
    audits.dq_duplicate_check: audits_sql.KEY_UNIQUENESS,
    audits.serving_constraint_check: audits_sql.SERVING_KEY_VIOLATIONS,
    audits.table_profile: audits_sql.BRONZE_PROFILE,
    audits.bronze_type_inference: audits_sql.INFERRED_TYPES,
    audits.duplicate_order_conflicts: audits_sql.CONFLICTING_ORDERS,
    audits.layer_reconciliation: audits_sql.RECONCILIATION,
    audits.late_arrival_report: audits_sql.ARRIVAL_DELAYS,
    audits.source_freshness: audits_sql.SOURCE_FRESHNESS,
    audits.repeated_file_loads: audits_sql.DUPLICATE_FILES,
    audits.double_fired_events: audits_sql.DOUBLE_FIRED_EVENTS,
    audits.quarantine_backlog: audits_sql.QUARANTINE_BACKLOG,
    audits.load_mix_drift: audits_sql.DRIFT_PER_LOAD,
    lookups.orders_customer_enrich: lookups_sql.ENRICHED_ORDERS,
    lookups.orders_unknown_customers: lookups_sql.ORDERS_OF_UNKNOWN_CUSTOMERS,
    lookups.segment_user_events: lookups_sql.BUSINESS_USER_EVENTS,
    lookups.customer_lookup_reconcile: lookups_sql.RECONCILED_CUSTOMERS,
    runs.run_log_summary: runs_sql.STEP_SUMMARY,
    runs.run_night_outcomes: runs_sql.NIGHTLY_RUN_SUMMARY,
    runs.run_outages: runs_sql.OUTAGES,
    runs.run_dependency_violations: runs_sql.DEPENDENCY_VIOLATIONS,
    runs.run_volume_anomalies: runs_sql.VOLUME_ANOMALIES,
    sales.latest_sales_days: sales_sql.LATEST_SALES_DAYS,
    sales.sales_rollup: sales_sql.SALES_CUBE,
    sales.product_sales_trend: sales_sql.PRODUCT_TREND,
    sales.product_status_rates: sales_sql.STATUS_RATES,
    sales.top_products_by_month: sales_sql.MONTHLY_BEST_SELLERS,
    sales.product_affinity: sales_sql.BOUGHT_TOGETHER,
    customers.top_customers: customers_sql.TOP_CUSTOMERS,
    customers.customer_rfm_scores: customers_sql.RFM_SCORES,
    customers.customer_cohort_retention: customers_sql.COHORT_RETENTION,
    customers.customer_revenue_concentration: customers_sql.REVENUE_CONCENTRATION,
    customers.customer_activity_profile: customers_sql.ACTIVITY_PROFILE,
    web.ordered_session_funnel: web_sql.ORDERED_FUNNEL,
    web.session_summary: web_sql.SESSION_SUMMARY,
    web.abandoned_carts: web_sql.ABANDONED_CARTS,
    web.page_transitions: web_sql.PAGE_TRANSITIONS,
    web.page_importance: web_sql.PAGE_IMPORTANCE,
    web.page_purchase_probability: web_sql.PAGE_PURCHASE_PROBABILITY,
    web.rolling_active_users: web_sql.ACTIVE_USERS,
    web.order_campaign_attribution: web_sql.CAMPAIGN_ATTRIBUTION,
    web.product_view_conversion: web_sql.VIEW_CONVERSION,
    web.user_identity_groups: web_sql.IDENTITY_GROUPS,
    streams.stream_bronze_file_ingest: streams_sql.ROWS_PER_LANDED_FILE,
    streams.stream_silver_orders_upsert: streams_sql.LIVE_ORDERS,
    streams.stream_daily_sales: streams_sql.LIVE_DAILY_SALES,
    streams.stream_event_dedup: streams_sql.UNIQUE_EVENTS,
    streams.stream_hourly_event_funnel: streams_sql.HOURLY_FUNNEL,
    streams.stream_user_visits: streams_sql.USER_VISITS,
    streams.stream_checkout_purchase_match: streams_sql.CHECKOUT_MATCHES,
    estimates.approx_hot_keys: estimates_sql.HOT_KEYS,
}
