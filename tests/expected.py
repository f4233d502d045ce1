"""Reference SQL for each job's expected result, where available."""

from buycast.plans import (
    cycles_sql,
    evaluation_sql,
    features_sql,
    increments_sql,
    ingest_sql,
    matrices_sql,
    profiles_sql,
    samples_sql,
    score_lists_sql,
)

EXPECTED_SQL = {
    "ingest_behavior_log": ingest_sql.VALID_EVENTS,
    "ingest_reject_report": ingest_sql.LINE_OUTCOMES,
    "load_product_subset": ingest_sql.SUBSET_ITEMS,
    "clean_behavior_log": ingest_sql.CLEAN_LOG,
    "drop_sparse_columns": ingest_sql.DENSE_TABLES,
    "lookback_slice": ingest_sql.LOOKBACK_EVENTS,
    "column_coverage": profiles_sql.COLUMN_COVERAGE,
    "daily_log_profile": profiles_sql.DAILY_PROFILE,
    "subset_hourly_traffic": profiles_sql.SUBSET_TRAFFIC,
    "item_category_conflicts": profiles_sql.CATEGORY_CONFLICTS,
    "user_crawler_audit": profiles_sql.USER_VERDICTS,
    "crawler_limit_sweep": profiles_sql.CRAWLER_LIMIT_EFFECTS,
    "build_supervised_set": samples_sql.SUPERVISED_SET,
    "recent_pair_samples": samples_sql.RECENT_SAMPLES,
    "class_balance": samples_sql.CLASS_BALANCE,
    "bag_balance": samples_sql.BAG_BALANCE,
    "candidate_recall_ceiling": samples_sql.RECALL_CEILINGS,
    "buy_rate_by_recency": samples_sql.BUY_RATES,
    "user_features": features_sql.USER_FEATURES,
    "item_features": features_sql.ITEM_FEATURES,
    "category_features": features_sql.CATEGORY_FEATURES,
    "user_item_features": features_sql.USER_ITEM_FEATURES,
    "user_category_features": features_sql.USER_CATEGORY_FEATURES,
    "daily_entity_counts": features_sql.DAILY_ENTITY_COUNTS,
    "rolling_counts_silent_days": features_sql.SILENT_DAY_COUNTS,
    "feature_matrix": matrices_sql.FEATURE_MATRIX,
    "conversion_ratios_all_windows": matrices_sql.CONVERSION_RATIOS,
    "bag_local_features": matrices_sql.BAG_LOCAL_MATRIX,
    "feature_profile": matrices_sql.FEATURE_PROFILE,
    "feature_drift": matrices_sql.MEAN_SHIFTS,
    "build_inference_set": matrices_sql.INFERENCE_SET,
    "recent_pair_inference_set": matrices_sql.RECENT_INFERENCE_SET,
    "item_interest_cycle": cycles_sql.ITEM_CYCLES,
    "category_interest_cycle": cycles_sql.CATEGORY_CYCLES,
    "adaptive_lookback_features": cycles_sql.ADAPTIVE_COUNTS,
    "rank_top_pairs": score_lists_sql.TOP_PAIRS,
    "vote_score_lists": score_lists_sql.VOTED_PAIRS,
    "vote_cutoff_sweep": score_lists_sql.VOTE_SWEEP,
    "model_agreement": score_lists_sql.LIST_OVERLAPS,
    "score_list_quality": score_lists_sql.LIST_QUALITY,
    "best_f1_cutoff": score_lists_sql.BEST_CUTOFFS,
    "approx_score_cutoffs": score_lists_sql.SCORE_THRESHOLDS,
    "score_calibration": score_lists_sql.SCORE_BANDS,
    "evaluate_predictions": evaluation_sql.RUN_SCORES,
    "category_error_breakdown": evaluation_sql.CATEGORY_ERRORS,
    "cart_rule_baseline": evaluation_sql.CART_RULE_SCORES,
    "merge_behavior_updates": increments_sql.MERGED_DAYS,
    "upsert_daily_pair_counts": increments_sql.DAILY_PAIR_COUNTS,
    "refresh_user_features": increments_sql.REFRESHED_USER_COUNTS,
    "backfill_labels": increments_sql.BACKFILLED_SAMPLES,
}
