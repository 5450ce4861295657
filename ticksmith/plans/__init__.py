"""Whole batch jobs.  Each takes ``(spark, data_dir)``, reads the feed
tables found in ``data_dir`` and returns the job's result DataFrame."""
