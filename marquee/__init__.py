"""marquee: analytics and table maintenance for an online-cinema service, on Spark.

Operators (``marquee.operators``) are functions from DataFrames to DataFrames. Jobs
(``marquee.plans``) open the Parquet tables of a folder, run operators and write their
results. ``marquee.streaming`` holds the Structured Streaming jobs.
"""
