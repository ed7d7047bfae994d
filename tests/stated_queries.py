"""Queries paired with the reference SQL that defines their expected results."""

from tierline.queries import (
    extraction,
    journeys,
    loads,
    quality,
    steps,
)

QUERY_SQL_PAIRS = [
    (extraction.api_source, extraction.EXTRACTED_EVENTS_SQL),
    (extraction.extract_api_events, extraction.EXTRACTED_EVENTS_SQL),
    (extraction.extract_run_outcomes, extraction.RUN_OUTCOMES_SQL),
    (extraction.live_api_backfill, extraction.BACKFILL_SQL),
    (extraction.flatten_pages, extraction.PAGE_ITEMS_SQL),
    (extraction.flatten_api_pages, extraction.ARCHIVED_EVENTS_SQL),
    (extraction.stamp_lineage, extraction.RUN_LINEAGE_SQL),
    (extraction.land_jsonl, extraction.LANDED_LINE_COUNTS_SQL),
    (extraction.scan_jsonl, extraction.RAW_EVENTS_SQL),
    (extraction.scan_jsonl_date, extraction.REDELIVERED_EVENTS_SQL),
    (extraction.read_raw_jsonl, extraction.PARSED_LINES_SQL),
    (extraction.schema_drift_report, extraction.SCHEMA_DRIFT_SQL),
    (loads.bronze_ingest, loads.BRONZE_BY_BATCH_SQL),
    (loads.bronze_events, loads.BRONZE_SINGLE_BATCH_SQL),
    (loads.bronze_ingest_jsonl, loads.BRONZE_FROM_LINES_SQL),
    (loads.silver_transform, loads.SILVER_BY_DATE_SQL),
    (loads.silver_events, loads.SILVER_SINGLE_BATCH_SQL),
    (loads.gold_daily_metrics, loads.GOLD_BY_DAY_SQL),
    (loads.full_refresh, loads.GOLD_SINGLE_BATCH_SQL),
    (loads.incremental_refresh, loads.GOLD_BY_BATCH_SQL),
    (loads.daily_run_api_to_gold, loads.GOLD_BY_RUN_SQL),
    (loads.reload_redelivered_batches, loads.GOLD_BEFORE_AND_AFTER_SQL),
    (loads.resume_stopped_runs, loads.BATCH_PROGRESS_SQL),
    (loads.quarantine_invalid_events, loads.QUARANTINED_ROWS_SQL),
    (loads.refresh_with_quarantine, loads.GOLD_FROM_VALID_EVENTS_SQL),
    (loads.atomic_layer_publish, loads.RELEASED_DAYS_SQL),
    (loads.adopt_existing_layers, loads.ADOPTED_GOLD_SQL),
    (loads.load_after_expiry, loads.GOLD_WITH_RETENTION_SQL),
    (steps.parse_timestamps, steps.PARSED_TIMES_SQL),
    (steps.format_date, steps.DATE_TEXT_SQL),
    (steps.to_event_day, steps.EVENT_DAY_SQL),
    (steps.rename_column, steps.RENAMED_DAY_SQL),
    (steps.lower_case, steps.LOWER_CASE_SQL),
    (steps.upper_case, steps.UPPER_CASE_SQL),
    (steps.mask_value, steps.MASKED_VALUE_SQL),
    (steps.derive_columns, steps.DERIVED_COLUMNS_SQL),
    (steps.purchase_flag, steps.PURCHASE_FLAG_SQL),
    (steps.project_keys, steps.KEY_COLUMNS_SQL),
    (steps.filter_any_null, steps.INCOMPLETE_ROWS_SQL),
    (steps.filter_not_in, steps.UNKNOWN_VALUE_ROWS_SQL),
    (steps.group_daily, steps.DAILY_GROUPS_SQL),
    (steps.count_events, steps.DAILY_EVENTS_SQL),
    (steps.count_user_rows, steps.DAILY_USER_ROWS_SQL),
    (steps.count_purchases, steps.DAILY_PURCHASES_SQL),
    (steps.sum_revenue, steps.DAILY_REVENUE_SQL),
    (steps.row_counts, steps.BATCH_ROW_COUNTS_SQL),
    (steps.distinct_keys, steps.DISTINCT_KEYS_SQL),
    (quality.dq_report, quality.CHECK_REPORT_SQL),
    (quality.dq_not_null, quality.NOT_NULL_REPORT_SQL),
    (quality.dq_unique, quality.UNIQUE_REPORT_SQL),
    (quality.dq_allowed_values, quality.ALLOWED_VALUES_REPORT_SQL),
    (quality.dq_report_by_batch, quality.CHECK_HISTORY_SQL),
    (quality.dq_gate, quality.GATE_RESULT_SQL),
    (quality.dq_rule_suite, quality.RULE_RESULTS_SQL),
    (quality.duplicate_event_ids, quality.DUPLICATE_IDS_SQL),
    (quality.unexpected_values, quality.UNEXPECTED_VALUES_SQL),
    (quality.column_profile, quality.COLUMN_PROFILE_SQL),
    (quality.batch_completeness, quality.BATCH_COMPLETENESS_SQL),
    (quality.dimension_drift, quality.DIMENSION_DRIFT_SQL),
    (quality.layer_reconciliation, quality.LAYER_RECONCILIATION_SQL),
    (quality.lineage_audit, quality.LINEAGE_AUDIT_SQL),
    (quality.redelivery_changes, quality.REDELIVERY_CHANGES_SQL),
    (quality.late_arrival_profile, quality.LATE_ARRIVALS_SQL),
    (journeys.user_sessions, journeys.SESSIONS_SQL),
    (journeys.event_paths, journeys.EVENT_PATHS_SQL),
    (journeys.user_bursts, journeys.BURSTS_SQL),
    (journeys.top_search_terms, journeys.TOP_SEARCH_TERMS_SQL),
    (journeys.page_importance, journeys.PAGE_IMPORTANCE_SQL),
    (journeys.page_conversion_probability, journeys.PAGE_CONVERSION_SQL),
    (journeys.purchase_value_percentiles, journeys.VALUE_PERCENTILES_SQL),
    (journeys.top_products, journeys.TOP_PRODUCTS_SQL),
    (journeys.purchase_funnel, journeys.PURCHASE_FUNNEL_SQL),
    (journeys.cart_abandonment, journeys.CART_ABANDONMENT_SQL),
    (journeys.search_attribution, journeys.SEARCH_ATTRIBUTION_SQL),
    (journeys.rfm_scores, journeys.RFM_SCORES_SQL),
    (journeys.products_bought_together, journeys.BOUGHT_TOGETHER_SQL),
]
