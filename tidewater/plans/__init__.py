"""End-to-end jobs: functions of ``(spark, tables_dir)`` over the input tables."""
