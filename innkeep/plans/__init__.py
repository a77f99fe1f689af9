"""Batch jobs. Every public job takes ``(spark, data_dir)`` plus optional targets and returns a DataFrame."""
