"""Every query with a SQL statement returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from fennec.plans import bank, propensity, spend, streams, visitors

CASES = [
    (visitors.session_shard_scan, visitors.SESSION_SHARD_SCAN_SQL),
    (visitors.session_shard_copy, visitors.SESSION_SHARD_COPY_SQL),
    (visitors.session_dimensions, visitors.SESSION_DIMENSIONS_SQL),
    (visitors.sessions_in_date_range, visitors.SESSIONS_IN_DATE_RANGE_SQL),
    (visitors.sessions_dimension_filter, visitors.SESSIONS_DIMENSION_FILTER_SQL),
    (visitors.visitor_day_dimensions, visitors.VISITOR_DAY_DIMENSIONS_SQL),
    (visitors.visitors_total, visitors.VISITORS_TOTAL_SQL),
    (visitors.visitors_by_country, visitors.VISITORS_BY_COUNTRY_SQL),
    (visitors.visitors_by_device, visitors.VISITORS_BY_DEVICE_SQL),
    (visitors.visitors_by_country_device, visitors.VISITORS_BY_COUNTRY_DEVICE_SQL),
    (visitors.visitor_dashboard, visitors.VISITOR_DASHBOARD_SQL),
    (visitors.daily_visitors, visitors.DAILY_VISITORS_SQL),
    (visitors.monthly_visitors, visitors.MONTHLY_VISITORS_SQL),
    (visitors.multi_device_visitors, visitors.MULTI_DEVICE_VISITORS_SQL),
    (visitors.visitors_by_channel, visitors.VISITORS_BY_CHANNEL_SQL),
    (visitors.session_totals_by_country, visitors.SESSION_TOTALS_BY_COUNTRY_SQL),
    (visitors.sessions_merged, visitors.SESSIONS_MERGED_SQL),
    (visitors.revenue_by_last_channel, visitors.REVENUE_BY_LAST_CHANNEL_SQL),
    (visitors.visitor_retention_weekly, visitors.VISITOR_RETENTION_WEEKLY_SQL),
    (visitors.purchase_channel_paths, visitors.PURCHASE_CHANNEL_PATHS_SQL),
    (spend.spend_clean_table, spend.SPEND_CLEAN_TABLE_SQL),
    (spend.hourly_spend_corrections, spend.HOURLY_SPEND_CORRECTIONS_SQL),
    (propensity.propensity_input_drift, propensity.PROPENSITY_INPUT_DRIFT_SQL),
    (spend.spend_rejects_daily, spend.SPEND_REJECTS_DAILY_SQL),
    (spend.spend_payload_decode, spend.SPEND_PAYLOAD_DECODE_SQL),
    (spend.spend_payload_rejects, spend.SPEND_PAYLOAD_REJECTS_SQL),
    (spend.spend_local_time_zoned, spend.SPEND_LOCAL_TIME_ZONED_SQL),
    (spend.spend_at_hour_of_day, spend.SPEND_AT_HOUR_OF_DAY_SQL),
    (spend.hourly_spend_rollup, spend.HOURLY_SPEND_ROLLUP_SQL),
    (spend.hourly_spend_rollup_same_day, spend.HOURLY_SPEND_ROLLUP_SAME_DAY_SQL),
    (spend.hourly_spend_backfill, spend.HOURLY_SPEND_BACKFILL_SQL),
    (spend.spend_hour_profile, spend.SPEND_HOUR_PROFILE_SQL),
    (spend.daily_spend_by_location, spend.DAILY_SPEND_BY_LOCATION_SQL),
    (spend.late_spend_messages, spend.LATE_SPEND_MESSAGES_SQL),
    (spend.spend_csv_export, spend.SPEND_CSV_EXPORT_SQL),
    (spend.spend_replay_messages, spend.SPEND_REPLAY_MESSAGES_SQL),
    (spend.hourly_spend_entities, spend.HOURLY_SPEND_ENTITIES_SQL),
    (spend.hourly_spend_upsert, spend.HOURLY_SPEND_UPSERT_SQL),
    (spend.scheduled_hourly_transfer, spend.SCHEDULED_HOURLY_TRANSFER_SQL),
    (streams.spend_stream_ingest, spend.SPEND_STREAM_INGEST_SQL),
    (streams.spend_ingest_deduplicated, spend.SPEND_INGEST_DEDUPLICATED_SQL),
    (streams.spend_stream_hourly_totals, spend.SPEND_STREAM_HOURLY_TOTALS_SQL),
    (streams.spend_stream_echo, spend.SPEND_STREAM_ECHO_SQL),
    (bank.bank_csv_decode, bank.BANK_CSV_DECODE_SQL),
    (bank.bank_line_rejects, bank.BANK_LINE_REJECTS_SQL),
    (bank.bank_line_rejects_by_file, bank.BANK_LINE_REJECTS_BY_FILE_SQL),
    (bank.bank_json_instance_decode, bank.BANK_JSON_INSTANCE_DECODE_SQL),
    (bank.bank_instance_rejects, bank.BANK_INSTANCE_REJECTS_SQL),
    (bank.bank_vocab_index, bank.BANK_VOCAB_INDEX_SQL),
    (bank.bank_label_index, bank.BANK_LABEL_INDEX_SQL),
    (bank.bank_indicator_encode, bank.BANK_INDICATOR_ENCODE_SQL),
    (bank.age_bucketize, bank.AGE_BUCKETIZE_SQL),
    (bank.bank_feature_vectors, bank.BANK_FEATURE_VECTORS_SQL),
    (bank.bank_standardize_stats, bank.BANK_STANDARDIZE_STATS_SQL),
    (bank.bank_standardize, bank.BANK_STANDARDIZE_SQL),
    (bank.bank_label_counts, bank.BANK_LABEL_COUNTS_SQL),
    (bank.train_eval_split, bank.TRAIN_EVAL_SPLIT_SQL),
    (bank.training_shuffle, bank.TRAINING_SHUFFLE_SQL),
    (bank.training_epoch_batches, bank.TRAINING_EPOCH_BATCHES_SQL),
    (bank.eval_row_cap, bank.EVAL_ROW_CAP_SQL),
    (bank.classifier_metrics_fixed_scores, bank.CLASSIFIER_METRICS_FIXED_SCORES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("query,sql", [
    (visitors.sessions_merged, visitors.SESSIONS_MERGED_SQL),
    (visitors.revenue_by_last_channel, visitors.REVENUE_BY_LAST_CHANNEL_SQL),
    (visitors.visitor_retention_weekly, visitors.VISITOR_RETENTION_WEEKLY_SQL),
    (visitors.purchase_channel_paths, visitors.PURCHASE_CHANNEL_PATHS_SQL),
    (spend.spend_clean_table, spend.SPEND_CLEAN_TABLE_SQL),
    (spend.hourly_spend_corrections, spend.HOURLY_SPEND_CORRECTIONS_SQL),
    (propensity.propensity_input_drift, propensity.PROPENSITY_INPUT_DRIFT_SQL),
    (visitors.visitors_by_country, visitors.VISITORS_BY_COUNTRY_SQL),
    (visitors.visitor_dashboard, visitors.VISITOR_DASHBOARD_SQL),
    (spend.spend_payload_rejects, spend.SPEND_PAYLOAD_REJECTS_SQL),
    (spend.spend_payload_decode, spend.SPEND_PAYLOAD_DECODE_SQL),
    (spend.hourly_spend_backfill, spend.HOURLY_SPEND_BACKFILL_SQL),
    (spend.late_spend_messages, spend.LATE_SPEND_MESSAGES_SQL),
    (visitors.visitor_day_dimensions, visitors.VISITOR_DAY_DIMENSIONS_SQL),
    (visitors.multi_device_visitors, visitors.MULTI_DEVICE_VISITORS_SQL),
    (visitors.session_totals_by_country, visitors.SESSION_TOTALS_BY_COUNTRY_SQL),
    (bank.bank_json_instance_decode, bank.BANK_JSON_INSTANCE_DECODE_SQL),
    (bank.bank_feature_vectors, bank.BANK_FEATURE_VECTORS_SQL),
    (bank.bank_csv_decode, bank.BANK_CSV_DECODE_SQL),
    (bank.bank_line_rejects, bank.BANK_LINE_REJECTS_SQL),
    (bank.bank_instance_rejects, bank.BANK_INSTANCE_REJECTS_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_matches_sql_on_odd_rows(spark, data_root, query, sql):
    odd = f"{data_root}/odd"
    assert_same(query(spark, odd), duck(odd), sql)


LARGER = [
    (visitors.sessions_merged, visitors.SESSIONS_MERGED_SQL),
    (visitors.revenue_by_last_channel, visitors.REVENUE_BY_LAST_CHANNEL_SQL),
    (visitors.visitor_retention_weekly, visitors.VISITOR_RETENTION_WEEKLY_SQL),
    (visitors.purchase_channel_paths, visitors.PURCHASE_CHANNEL_PATHS_SQL),
    (spend.spend_clean_table, spend.SPEND_CLEAN_TABLE_SQL),
    (spend.hourly_spend_corrections, spend.HOURLY_SPEND_CORRECTIONS_SQL),
    (propensity.propensity_input_drift, propensity.PROPENSITY_INPUT_DRIFT_SQL),
    (visitors.visitors_by_country, visitors.VISITORS_BY_COUNTRY_SQL),
    (visitors.visitor_dashboard, visitors.VISITOR_DASHBOARD_SQL),
    (visitors.multi_device_visitors, visitors.MULTI_DEVICE_VISITORS_SQL),
    (visitors.session_totals_by_country, visitors.SESSION_TOTALS_BY_COUNTRY_SQL),
    (spend.spend_payload_rejects, spend.SPEND_PAYLOAD_REJECTS_SQL),
    (spend.hourly_spend_backfill, spend.HOURLY_SPEND_BACKFILL_SQL),
    (spend.late_spend_messages, spend.LATE_SPEND_MESSAGES_SQL),
    (bank.bank_line_rejects, bank.BANK_LINE_REJECTS_SQL),
    (bank.bank_instance_rejects, bank.BANK_INSTANCE_REJECTS_SQL),
    (bank.bank_standardize_stats, bank.BANK_STANDARDIZE_STATS_SQL),
    (bank.classifier_metrics_fixed_scores, bank.CLASSIFIER_METRICS_FIXED_SCORES_SQL),
]


@pytest.mark.parametrize("query,sql", LARGER, ids=[q.__name__ for q, _ in LARGER])
def test_matches_sql_at_larger_scale(spark, sf01, query, sql):
    assert_same(query(spark, sf01), duck(sf01), sql)
