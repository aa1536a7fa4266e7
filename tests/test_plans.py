"""Plan checks: reports stay in the JVM, pair no tables by a product, and push filters
and column pruning into the Parquet scans."""

from __future__ import annotations

import re

import pytest

from marquee.operators import common
from marquee.operators.changes import purge_inactive_users
from marquee.plans import reports
from marquee.schema import CHECKED_TABLES
from marquee.tables import load

REPORTS = [
    "users_registered_after", "movies_in_years", "payment_categories", "rating_bands", "password_strength_audit",
    "viewing_time_labels", "payments_for_tier", "users_with_active_device", "users_without_active_device",
    "movies_rated_above_all", "user_activity_counts", "interval_join_versions", "subscription_summary",
    "popular_movies", "device_activity", "directors_above_average", "average_engagement", "director_avg_rating",
    "user_viewing_stats", "monthly_stats", "users_summary", "daily_activity", "genre_stats", "user_profile",
    "user_360", "movie_scorecard", "best_movies", "most_active_users", "viewing_chain", "check_rules",
    "check_unique", "check_foreign_keys", "json_exists", "json_entries", "flatten_preferences", "table_counts",
    "approx_movie_reach",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def single_partition_windows(plan: str) -> list[str]:
    """Window operators fed by a single-partition exchange (a window without PARTITION BY)."""
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        if "Window [" in line:
            below = next((x for x in lines[i + 1:] if "Exchange" in x), "")
            if "SinglePartition" in below:
                found.append(line.strip())
    return found


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_no_product_no_global_window(spark, sf_tiny, name):
    plan = plan_text(getattr(reports, name)(spark, sf_tiny))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert marker not in plan, marker
    assert single_partition_windows(plan) == []


def test_filters_reach_the_scan(spark, sf_tiny):
    plan = plan_text(reports.users_registered_after(spark, sf_tiny))
    assert "PushedFilters: [IsNotNull(subscription_type), IsNotNull(registration_date), EqualTo(subscription_type,premium)" in plan
    assert "ReadSchema: struct<user_id:bigint,email:string,full_name:string,registration_date:date,subscription_type:string>" in plan


def test_views_scan_reads_only_needed_columns(spark, sf_tiny):
    plan = plan_text(reports.genre_stats(spark, sf_tiny))
    assert "ReadSchema: struct<view_id:bigint,movie_id:bigint,viewed_percentage:int>" in plan


def test_dedup_limits_groups_before_the_shuffle(spark, sf_tiny):
    from marquee.operators.ranking import dedup_views
    from marquee.tables import read_table

    plan = plan_text(dedup_views(read_table(spark, sf_tiny, "viewing_history")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("name", ["user_360", "user_viewing_stats", "user_profile", "movie_scorecard"])
def test_per_user_aggregates_hash_aggregate(spark, sf_tiny, name):
    assert "SortAggregate" not in plan_text(getattr(reports, name)(spark, sf_tiny))


def test_tier_changes_use_no_per_user_window(spark, sf_tiny):
    from marquee.operators.changes import apply_subscription_changes
    from marquee.tables import load

    db = load(spark, sf_tiny, "users", "subscription_changes")
    log, _, _ = apply_subscription_changes(db["users"], db["subscription_changes"])
    windows = [line for line in plan_text(log).splitlines() if "Window [" in line or "Window[" in line]
    assert not [w for w in windows if "user_id" in w]


def test_month_partitions_are_pruned(spark, sf_small, tmp_path):
    from marquee.operators import aggregates as A
    from marquee.operators import changes as M
    from marquee.operators.common import START_MONTH, with_start_month
    from marquee.plans.storage import write_table
    from marquee.tables import read_table

    views = read_table(spark, sf_small, "viewing_history")
    users = read_table(spark, sf_small, "users")
    path = write_table(with_start_month(views), str(tmp_path / "views"), partition_by=[START_MONTH])
    stored = spark.read.parquet(path)
    monthly = A.monthly_stats(users, stored, 2024)
    assert "PartitionFilters: [isnotnull(start_month" in plan_text(monthly)
    assert sorted(monthly.collect()) == sorted(A.monthly_stats(users, views, 2024).collect())
    moved, _ = M.archive_views(stored, None, "2024-04-01 00:00:00", "2024-05-01 00:00:00")
    moved_plain, _ = M.archive_views(views, None, "2024-04-01 00:00:00", "2024-05-01 00:00:00")
    cols = ["view_id", "start_time"]
    assert sorted(moved.select(cols).collect()) == sorted(moved_plain.select(cols).collect())


@pytest.mark.parametrize("name, wanted", [("popular_movies", "GreaterThan(imdb_rating"), ("movies_in_years", "GreaterThanOrEqual(imdb_rating")])
def test_rating_filters_reach_the_scan(spark, sf_tiny, name, wanted):
    shown = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)  # pushed filters are cut off otherwise
    try:
        pushed = plan_text(getattr(reports, name)(spark, sf_tiny)).partition("PushedFilters")[2]
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", shown)
    assert wanted in pushed


def test_cascading_delete_scans_views_once_for_each_output(spark, sf_tiny):
    new_db, removed = purge_inactive_users(load(spark, sf_tiny, *CHECKED_TABLES))
    for df in (new_db["viewing_history"], removed):
        assert plan_text(df).count("viewing_history.parquet") == 1


DEALT_OUT = [
    ("user_recommendations", "user_id"),
    ("approx_movie_reach", "movie_id"),
    ("monthly_views_by_market", "user_id"),
    ("check_unique", "key_value"),
]
