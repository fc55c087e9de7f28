"""Named jobs and reports. Each takes ``(spark, tables_dir, ...)`` and returns a DataFrame.

``tables_dir`` holds the archive's Parquet tables (``mail_messages``, ``dump_lines``,
``export_lines``, ``landing_files``, ``mailbox_owners``). Jobs that write files take an
output folder; without one they write to a fresh folder under ``spark.checkpoint.dir``.
"""
