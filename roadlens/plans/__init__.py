"""Named jobs: functions of (spark, data_dir) returning DataFrames over the stored tables."""
