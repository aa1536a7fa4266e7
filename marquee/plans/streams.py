"""Streaming jobs run to completion over the files present (``availableNow``), then read
back their final output. Checkpoints live in the run folder, so a rerun with the same
folders resumes instead of starting over."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.schema import SCHEMAS
from marquee.streaming import charts, dedup, devices, subscription_log
from marquee.tables import new_run_dir, path_exists, read_table, table_path

PROCESSING_DATE = "2025-01-02"


def _empty(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[table])


def dedup_views_stream(spark, data_dir, run_dir: str | None = None, max_files_per_trigger: int | None = None):
    run = run_dir or new_run_dir(spark, "dedup_views_stream")
    q = dedup.run_dedup_stream(spark, table_path(data_dir, "viewing_history"), run, f"{run}/_checkpoint", max_files_per_trigger)
    q.awaitTermination()
    if not path_exists(spark, f"{run}/changes"):
        return _empty(spark, "viewing_history")
    return dedup.current_views(spark, run)


def touch_devices_stream(spark, data_dir, run_dir: str | None = None, max_files_per_trigger: int | None = None):
    run = run_dir or new_run_dir(spark, "touch_devices_stream")
    base = read_table(spark, data_dir, "devices")
    q = devices.run_touch_devices_stream(
        spark, table_path(data_dir, "viewing_history"), base, PROCESSING_DATE, run, f"{run}/_checkpoint",
        max_files_per_trigger,
    )
    q.awaitTermination()
    return devices.latest_devices(spark, run, base).select("device_id", "last_login_date")


def subscription_log_stream(spark, data_dir, run_dir: str | None = None, max_files_per_trigger: int | None = None):
    run = run_dir or new_run_dir(spark, "subscription_log_stream")
    users = read_table(spark, data_dir, "users")
    q = subscription_log.run_subscription_log_stream(
        spark, table_path(data_dir, "subscription_changes"), users, run, f"{run}/_checkpoint", max_files_per_trigger
    )
    q.awaitTermination()
    if not path_exists(spark, f"{run}/log"):
        return _empty(spark, "subscription_log")
    return subscription_log.read_log(spark, run)


def weekly_charts_stream(spark, data_dir, run_dir: str | None = None, max_files_per_trigger: int | None = None):
    run = run_dir or new_run_dir(spark, "weekly_charts_stream")
    movies = read_table(spark, data_dir, "movies")
    q = charts.run_charts_stream(
        spark, table_path(data_dir, "viewing_history"), movies, run, f"{run}/_checkpoint", max_files_per_trigger
    )
    q.awaitTermination()
    if not path_exists(spark, f"{run}/charts"):
        empty = spark.createDataFrame([], charts.CHARTS)
        return empty.select("week_start", "position", "movie_id", F.lit("").alias("title"), "viewers", F.col("position").alias("previous_position"))
    return charts.current_charts(spark, run, movies)
