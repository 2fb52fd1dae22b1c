"""Named jobs. Each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding ``click_log.parquet``, ``user_profile.parquet``,
``user_flag.parquet``, ``model_scores.parquet`` and ``feature_scores.parquet``.
"""
