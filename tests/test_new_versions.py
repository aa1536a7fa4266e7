"""Versions of tables that add rows or change months without writing the rest again, and the jobs
that check, refresh and compare views. All rows not read from the tables are made up here."""

from __future__ import annotations

import glob
from collections import defaultdict
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from conftest import rows, spark_bag
from pyspark.sql import functions as F

from marquee.operators import aggregates
from marquee.operators.common import START_MONTH, with_start_month
from marquee.operators.ranking import dedup_views
from marquee.plans import loading, maintenance
from marquee.plans.storage import append_rows, publish, published, split_months
from marquee.tables import month_folders, new_run_dir, read_table, table_parts


def rows_written(folder: str) -> int:
    return sum(pq.read_metadata(f).num_rows for f in glob.glob(f"{folder}/**/*.parquet", recursive=True))


def test_appended_rows_are_all_that_is_written(spark, sf_tiny):
    reviews = read_table(spark, sf_tiny, "user_reviews")
    first, second = new_run_dir(spark, "append"), new_run_dir(spark, "append")
    append_rows(spark, sf_tiny, first, {"user_reviews": reviews.limit(7)})
    append_rows(spark, first, second, {"user_reviews": reviews.limit(5)})
    assert (rows_written(first), rows_written(second)) == (7, 5)
    assert read_table(spark, second, "user_reviews").count() == reviews.count() + 12
    assert len(table_parts(spark, second, "user_reviews")) == 3
    # Tables that a version leaves alone are those of its base.
    assert read_table(spark, second, "users").count() == read_table(spark, sf_tiny, "users").count()


@pytest.fixture(scope="module")
def by_month(spark, sf_tiny):
    """A version with the views stored by month."""
    run = new_run_dir(spark, "by_month")
    views = with_start_month(dedup_views(read_table(spark, sf_tiny, "viewing_history")))
    publish(spark, run, {"viewing_history": views}, {"viewing_history": [START_MONTH]}, base=sf_tiny)
    return run


def test_archiving_a_month_writes_no_other(spark, by_month, monkeypatch):
    runs = []
    monkeypatch.setattr(maintenance, "new_run_dir", lambda s, job: runs.append(new_run_dir(s, job)) or runs[-1])
    views = read_table(spark, by_month, "viewing_history")
    april = views.where("start_time >= '2024-04-01' AND start_time < '2024-05-01'")
    moved = maintenance.archive_views(spark, by_month)
    assert spark_bag(moved.select("view_id")) == spark_bag(april.select("view_id"))
    assert rows_written(runs[0]) == april.count()
    # Half of May: the rest of that month is written again, and the archive continues.
    more = maintenance.archive_views(spark, runs[0], "2024-05-01 00:00:00", "2024-05-16 00:00:00")
    may = views.where("start_time >= '2024-05-01' AND start_time < '2024-06-01'")
    assert rows_written(runs[1]) == may.count() and more.agg({"archive_id": "min"}).first()[0] == april.count() + 1
    after = published(spark, runs[1])
    assert after["viewing_history_archive"].count() == april.count() + more.count()
    kept = views.where("NOT (start_time >= '2024-04-01' AND start_time < '2024-05-16')")
    assert spark_bag(after["viewing_history"]) == spark_bag(kept)


def test_months_of_a_range(spark, by_month, sf_tiny):
    parts = table_parts(spark, by_month, "viewing_history")
    touched, others = split_months(spark, parts, "2024-02-10 00:00:00", "2024-04-01 00:00:00")
    assert [t.rpartition("=")[2] for t in touched] == ["2024-02-01", "2024-03-01"] and len(touched) + len(others) == len(parts)
    plain = table_parts(spark, sf_tiny, "viewing_history")
    assert split_months(spark, plain, "2024-02-10 00:00:00", "2024-04-01 00:00:00") == (plain, [])
    assert month_folders(spark, f"{sf_tiny}/no_such_table") == [f"{sf_tiny}/no_such_table"]


def test_deleted_and_kept_rows_are_written_once(spark, sf_tiny, monkeypatch):
    runs = []
    monkeypatch.setattr(maintenance, "new_run_dir", lambda s, job: runs.append(new_run_dir(s, job)) or runs[-1])
    removed = maintenance.purge_inactive_users(spark, sf_tiny)
    after = published(spark, runs[0])
    assert rows_written(runs[0]) == sum(read_table(spark, sf_tiny, t).count() for t in after)
    gone = {k for t, k in rows(removed) if t == "users"}
    assert gone and not gone & {u for (u,) in rows(after["users"], "user_id")} | {u for (u,) in rows(after["devices"], "user_id")} & gone


def test_inserted_views(spark, tmp_path, sf_tiny):
    def at(text: str) -> datetime:
        return datetime.fromisoformat(text)

    old, new = at("2024-11-01"), at("2024-12-05")
    views = [
        (7, 1, 1, 1, at("2024-10-01"), None, 50, old),
        (20, 1, 1, 1, at("2024-12-03"), None, 50, new),
        (20, 1, 1, 1, at("2024-12-03"), None, 50, new),
        (19, 1, 1, 1, at("2024-12-04"), None, 50, new),
        (21, 1, 1, 1, at("2024-12-01"), None, 150, new),
        (22, 1, 999, 1, at("2024-12-01"), None, 50, new),
        (23, 999, 1, 1, at("2024-12-01"), None, -1, new),
    ]
    for table in ("users", "movies", "devices"):
        one = read_table(spark, sf_tiny, table).limit(1).withColumn(f"{table[:-1]}_id", F.lit(1).cast("long"))
        one.write.parquet(f"{tmp_path}/{table}.parquet")
    spark.createDataFrame(views, read_table(spark, sf_tiny, "viewing_history").schema).write.parquet(f"{tmp_path}/viewing_history.parquet")
    got = sorted(rows(loading.insert_views(spark, str(tmp_path))))
    assert got == [(19, 9, None), (20, 8, None), (21, None, "rule"), (22, None, "foreign_key"), (23, None, "rule")]


def test_refreshed_months_equal_a_full_count(spark, sf_tiny):
    views = read_table(spark, sf_tiny, "viewing_history")
    full = aggregates.movie_months(with_start_month(views))
    got = {(m, d): rest for m, d, *rest in rows(loading.refresh_movie_months(spark, sf_tiny))}
    cutoff = datetime(2024, 12, 1)
    seen, new, before = defaultdict(dict), set(), defaultdict(set)
    for v in views.collect():
        key = (v["movie_id"], v["start_time"].date().replace(day=1))
        seen[key][v["view_id"]] = (v["user_id"], v["viewed_percentage"])
        (new.add(key) if v["created_at"] >= cutoff else before[key].add(v["view_id"]))
    assert set(got) == new
    for key in new:
        users, percent = zip(*seen[key].values())
        assert got[key] == [len(before[key]), len(users), len(set(users)), pytest.approx(sum(percent) / len(percent))]
    assert full.count() == len(seen)


def test_summaries_of_hand_built_rows(spark):
    users = spark.createDataFrame(
        [(1, "a@x.y", "A", "basic", datetime(2023, 1, 2).date()), (2, "b@x.y", "B", "basic", datetime(2023, 1, 3).date()), (3, "c@x.y", "C", None, None)],
        "user_id long, email string, full_name string, subscription_type string, registration_date date",
    )
    devices = spark.createDataFrame([(1, 1), (2, 1), (3, 9)], "device_id long, user_id long")
    views = spark.createDataFrame(
        [(1, 1, 1, 50), (1, 1, 1, 50), (2, 1, 1, 25), (3, 2, 2, 10), (4, 9, 3, 10)],
        "view_id long, user_id long, movie_id long, viewed_percentage int",
    )
    got = rows(aggregates.users_summary(users, devices, views), "user_id", "device_count", "total_views")
    assert sorted(got) == [(1, 2, 2), (2, 0, 1), (3, 0, 0)]
    movies = spark.createDataFrame([(1, "M", "D", 7.5), (2, "N", "D", 7.0), (3, "O", "D", 9.0), (4, "P", "D", 9.0)], "movie_id long, title string, director string, imdb_rating double")
    movies = movies.withColumn("imdb_rating", movies["imdb_rating"].cast("decimal(3,1)"))
    popular = rows(aggregates.popular_movies(movies, views), "movie_id", "total_views", "avg_completion_rate")
    assert popular == [(1, 2, 37.5), (3, 1, 10.0)]
    tiers = rows(aggregates.subscription_summary(users), "subscription_type", "user_count", "percentage", "avg_years_registered")
    assert [(t, n, float(p), y) for t, n, p, y in tiers] == [("basic", 2, 66.67, 1.5), (None, 1, 33.33, None)]
