SELECT * EXCLUDE (merge_action) FROM {merged_daily_bars}
