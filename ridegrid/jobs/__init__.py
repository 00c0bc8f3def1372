"""Runnable jobs. Each takes ``(spark, source_dir)``, reads the named tables in that folder and
returns a DataFrame; jobs that have a sink also write it."""
