"""Entry points: every analysis as a function of (spark, folder).

Each job reads the star stored in ``folder`` (one ``<table>.parquet`` per
table) and returns the analysis as a lazy DataFrame. Keyword arguments go to
the analysis, for example another category or year. ``JOBS`` names the jobs for
the command line and for scheduling.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from paylens.plans import (
    activity, attribution, cohorts, customers, effects, extracts, gaps, kpis, promotions, quality, recommendations, refresh,
    retention, rfm, rfm_limits, sessions, trends, usage)
from paylens.sources.star import load_star
from paylens.streaming import alerts, dominant
from paylens.streaming import jobs as streaming
from paylens.streaming import sessions as session_stream

Job = Callable[..., DataFrame]
JOBS: dict[str, Job] = {}
# Reference SQL (DuckDB, over the stored tables as views) per job that has one.
REFERENCE_SQL: dict[str, str] = {}


def register(name: str, job: Job, sql: str | None = None) -> Job:
    JOBS[name] = job
    if sql:
        REFERENCE_SQL[name] = sql
    return job


def on_star(plan: Job, sql: str | None = None) -> Job:
    """The job that applies ``plan`` to the star of a folder."""
    @wraps(plan)
    def job(spark: SparkSession, folder: str, **parameters) -> DataFrame:
        return plan(load_star(spark, folder), **parameters)

    return register(plan.__name__, job, sql)


load_transactions = on_star(extracts.load_transactions, extracts.LOAD_TRANSACTIONS_SQL)
table_extract = on_star(extracts.table_extract, extracts.TABLE_EXTRACT_SQL)
scenario_label_values = on_star(extracts.scenario_label_values, extracts.SCENARIO_LABEL_VALUES_SQL)
non_payment_january_transactions = on_star(extracts.non_payment_january_transactions, extracts.NON_PAYMENT_JANUARY_TRANSACTIONS_SQL)
android_january_transactions = on_star(extracts.android_january_transactions, extracts.ANDROID_JANUARY_TRANSACTIONS_SQL)
ios_cohort_followup_transactions = on_star(extracts.ios_cohort_followup_transactions, extracts.IOS_COHORT_FOLLOWUP_TRANSACTIONS_SQL)
dimension_key_check = on_star(quality.dimension_key_check, quality.DIMENSION_KEY_CHECK_SQL)
orphan_fact_keys = on_star(quality.orphan_fact_keys, quality.ORPHAN_FACT_KEYS_SQL)
repeated_fact_rows = on_star(quality.repeated_fact_rows, quality.REPEATED_FACT_ROWS_SQL)
conflicting_transaction_ids = on_star(quality.conflicting_transaction_ids, quality.CONFLICTING_TRANSACTION_IDS_SQL)
late_rows_report = on_star(quality.late_rows_report, quality.LATE_ROWS_REPORT_SQL)
customer_spend = on_star(kpis.customer_spend, kpis.CUSTOMER_SPEND_SQL)
monthly_activity = on_star(kpis.monthly_activity, kpis.MONTHLY_ACTIVITY_SQL)
monthly_share_of_year = on_star(kpis.monthly_share_of_year, kpis.MONTHLY_SHARE_OF_YEAR_SQL)
monthly_share_distinct_customers = on_star(kpis.monthly_share_distinct_customers, kpis.MONTHLY_SHARE_DISTINCT_CUSTOMERS_SQL)
transaction_type_share = on_star(kpis.transaction_type_share, kpis.TRANSACTION_TYPE_SHARE_SQL)
transaction_type_share_known_total = on_star(kpis.transaction_type_share_known_total, kpis.TRANSACTION_TYPE_SHARE_KNOWN_TOTAL_SQL)
category_monthly_amount_share = on_star(kpis.category_monthly_amount_share, kpis.CATEGORY_MONTHLY_AMOUNT_SHARE_SQL)
top_failure_months = on_star(kpis.top_failure_months, kpis.TOP_FAILURE_MONTHS_SQL)
top_spenders_by_month = on_star(kpis.top_spenders_by_month, kpis.TOP_SPENDERS_BY_MONTH_SQL)
top_spenders_by_month_all_categories = on_star(kpis.top_spenders_by_month_all_categories, kpis.TOP_SPENDERS_BY_MONTH_ALL_CATEGORIES_SQL)
yoy_active_customers = on_star(kpis.yoy_active_customers, kpis.YOY_ACTIVE_CUSTOMERS_SQL)
yoy_active_customers_growth = on_star(kpis.yoy_active_customers_growth, kpis.YOY_ACTIVE_CUSTOMERS_GROWTH_SQL)
payment_method_share = on_star(kpis.payment_method_share, kpis.PAYMENT_METHOD_SHARE_SQL)
platform_monthly_share = on_star(kpis.platform_monthly_share, kpis.PLATFORM_MONTHLY_SHARE_SQL)
monthly_failure_rate_by_platform = on_star(kpis.monthly_failure_rate_by_platform, kpis.MONTHLY_FAILURE_RATE_BY_PLATFORM_SQL)
failed_payment_recovery = on_star(kpis.failed_payment_recovery, kpis.FAILED_PAYMENT_RECOVERY_SQL)
status_breakdown_by_month = on_star(kpis.status_breakdown_by_month, kpis.STATUS_BREAKDOWN_BY_MONTH_SQL)
daily_transaction_counts = on_star(kpis.daily_transaction_counts, kpis.DAILY_TRANSACTION_COUNTS_SQL)
top_customers_overall = on_star(kpis.top_customers_overall, kpis.TOP_CUSTOMERS_OVERALL_SQL)
top_failure_reasons_by_category = on_star(kpis.top_failure_reasons_by_category, kpis.TOP_FAILURE_REASONS_BY_CATEGORY_SQL)
average_transaction_gap = on_star(gaps.average_transaction_gap, gaps.AVERAGE_TRANSACTION_GAP_SQL)
average_transaction_gap_successful = on_star(gaps.average_transaction_gap_successful, gaps.AVERAGE_TRANSACTION_GAP_SUCCESSFUL_SQL)
average_transaction_gap_first_rows = on_star(gaps.average_transaction_gap_first_rows, gaps.AVERAGE_TRANSACTION_GAP_FIRST_ROWS_SQL)
approx_gap_quantiles = on_star(gaps.approx_gap_quantiles)
monthly_trend = on_star(trends.monthly_trend, trends.MONTHLY_TREND_SQL)
subcategory_trend = on_star(trends.subcategory_trend, trends.SUBCATEGORY_TREND_SQL)
subcategory_pivot = on_star(trends.subcategory_pivot, trends.SUBCATEGORY_PIVOT_SQL)
subcategory_mix = on_star(trends.subcategory_mix, trends.SUBCATEGORY_MIX_SQL)
subcategory_mix_fill_zero = on_star(trends.subcategory_mix_fill_zero, trends.SUBCATEGORY_MIX_FILL_ZERO_SQL)
category_monthly_trend = on_star(trends.category_monthly_trend, trends.CATEGORY_MONTHLY_TREND_SQL)
approx_monthly_active_customers = on_star(trends.approx_monthly_active_customers)
weekly_promotion_share = on_star(promotions.weekly_promotion_share, promotions.WEEKLY_PROMOTION_SHARE_SQL)
subcategory_weekly_promotion_share = on_star(promotions.subcategory_weekly_promotion_share, promotions.SUBCATEGORY_WEEKLY_PROMOTION_SHARE_SQL)
promotion_conversion = on_star(promotions.promotion_conversion, promotions.PROMOTION_CONVERSION_SQL)
promotion_conversion_ratio = on_star(promotions.promotion_conversion_ratio, promotions.PROMOTION_CONVERSION_RATIO_SQL)
promotion_followup_customers = on_star(promotions.promotion_followup_customers, promotions.PROMOTION_FOLLOWUP_CUSTOMERS_SQL)
promotion_code_summary = on_star(promotions.promotion_code_summary, promotions.PROMOTION_CODE_SUMMARY_SQL)
cohort_retained_customers = on_star(cohorts.cohort_retained_customers, cohorts.COHORT_RETAINED_CUSTOMERS_SQL)
cohort_retention_curve = on_star(cohorts.cohort_retention_curve, cohorts.COHORT_RETENTION_CURVE_SQL)
cohort_retention_matrix = on_star(cohorts.cohort_retention_matrix, cohorts.COHORT_RETENTION_MATRIX_SQL)
cohort_retention_heatmap = on_star(cohorts.cohort_retention_heatmap, cohorts.COHORT_RETENTION_HEATMAP_SQL)
cohort_retention_two_years = on_star(cohorts.cohort_retention_two_years, cohorts.COHORT_RETENTION_TWO_YEARS_SQL)
cohort_retention_heatmap_two_years = on_star(cohorts.cohort_retention_heatmap_two_years, cohorts.COHORT_RETENTION_HEATMAP_TWO_YEARS_SQL)
cohort_retention_by_subcategory = on_star(cohorts.cohort_retention_by_subcategory, cohorts.COHORT_RETENTION_BY_SUBCATEGORY_SQL)
new_and_returning_customers = on_star(cohorts.new_and_returning_customers, cohorts.NEW_AND_RETURNING_CUSTOMERS_SQL)
monthly_customer_churn = on_star(cohorts.monthly_customer_churn, cohorts.MONTHLY_CUSTOMER_CHURN_SQL)
new_customers_by_first_category = on_star(cohorts.new_customers_by_first_category, cohorts.NEW_CUSTOMERS_BY_FIRST_CATEGORY_SQL)
cohort_revenue_curve = on_star(cohorts.cohort_revenue_curve, cohorts.COHORT_REVENUE_CURVE_SQL)
customer_profile = on_star(customers.customer_profile, customers.CUSTOMER_PROFILE_SQL)
customer_yoy_spend = on_star(customers.customer_yoy_spend, customers.CUSTOMER_YOY_SPEND_SQL)
customer_monthly_summary = on_star(customers.customer_monthly_summary, customers.CUSTOMER_MONTHLY_SUMMARY_SQL)
rfm_metrics = on_star(rfm.rfm_metrics, rfm.RFM_METRICS_SQL)
rfm_percent_ranks = on_star(rfm.rfm_percent_ranks, rfm.RFM_PERCENT_RANKS_SQL)
rfm_scores = on_star(rfm.rfm_scores, rfm.RFM_SCORES_SQL)
rfm_segments = on_star(rfm.rfm_segments, rfm.RFM_SEGMENTS_SQL)
rfm_segment_counts = on_star(rfm.rfm_segment_counts, rfm.RFM_SEGMENT_COUNTS_SQL)
rfm_offer_assignment = on_star(rfm.rfm_offer_assignment, rfm.RFM_OFFER_ASSIGNMENT_SQL)
approx_rfm_segments = on_star(rfm.approx_rfm_segments)
customer_segment_migration = on_star(rfm.customer_segment_migration, rfm.CUSTOMER_SEGMENT_MIGRATION_SQL)
rfm_segment_history = on_star(rfm.rfm_segment_history, rfm.RFM_SEGMENT_HISTORY_SQL)
rfm_tier_limits = on_star(rfm_limits.rfm_tier_limits, rfm_limits.RFM_TIER_LIMITS_SQL)
labelled_transactions = on_star(activity.labelled_transactions, activity.LABELLED_TRANSACTIONS_SQL)
activity_cube = on_star(activity.activity_cube, activity.ACTIVITY_CUBE_SQL)
subcategory_affinity = on_star(activity.subcategory_affinity, activity.SUBCATEGORY_AFFINITY_SQL)
promotion_acquired_customers = on_star(retention.promotion_acquired_customers, retention.PROMOTION_ACQUIRED_CUSTOMERS_SQL)
customer_churn_scores = on_star(retention.customer_churn_scores)
payment_sessions = on_star(sessions.payment_sessions, sessions.PAYMENT_SESSIONS_SQL)
possible_double_charges = on_star(sessions.possible_double_charges, sessions.POSSIBLE_DOUBLE_CHARGES_SQL)
promotion_attribution = on_star(attribution.promotion_attribution, attribution.PROMOTION_ATTRIBUTION_SQL)
payment_sequences = on_star(usage.payment_sequences, usage.PAYMENT_SEQUENCES_SQL)
cross_category_retention = on_star(usage.cross_category_retention)
unusual_category_days = on_star(usage.unusual_category_days, usage.UNUSUAL_CATEGORY_DAYS_SQL)
refresh_monthly_figures = on_star(refresh.refresh_monthly_figures, refresh.REFRESH_MONTHLY_FIGURES_SQL)
promotion_effect = on_star(effects.promotion_effect)
promotion_effect_estimate = on_star(effects.promotion_effect_estimate)
next_service_recommendations = on_star(recommendations.next_service_recommendations)
stream_monthly_activity = register("stream_monthly_activity", streaming.run_stream_monthly_activity, streaming.STREAM_MONTHLY_ACTIVITY_SQL)
stream_distinct_transactions = register("stream_distinct_transactions", streaming.run_stream_distinct_transactions, streaming.STREAM_DISTINCT_TRANSACTIONS_SQL)
stream_weekly_promotion_share = register("stream_weekly_promotion_share", streaming.run_stream_weekly_promotion_share, streaming.STREAM_WEEKLY_PROMOTION_SHARE_SQL)
stream_customer_state_upsert = register("stream_customer_state_upsert", streaming.run_stream_customer_state_upsert, streaming.STREAM_CUSTOMER_STATE_UPSERT_SQL)
stream_hourly_failures = register("stream_hourly_failures", streaming.run_stream_hourly_failures, streaming.STREAM_HOURLY_FAILURES_SQL)
stream_stuck_customers = register("stream_stuck_customers", alerts.run_stream_stuck_customers, alerts.STREAM_STUCK_CUSTOMERS_SQL)
stream_payment_sessions = register("stream_payment_sessions", session_stream.run_stream_payment_sessions, sessions.PAYMENT_SESSIONS_SQL)
stream_dominant_customers = register("stream_dominant_customers", dominant.run_stream_dominant_customers)
