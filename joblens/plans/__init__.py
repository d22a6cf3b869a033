"""Batch jobs.

A job takes ``(spark, data_dir)``, reads its tables and returns a DataFrame. Its transformation is a separate
function in the same module that takes DataFrames and exposes any thresholds as parameters.
"""
