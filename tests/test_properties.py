"""Laws the jobs must keep: round trips lose nothing, keys do not depend on partitioning,
moves and deletes add up, samples repeat, estimates stay within their error bound."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import rows
from pyspark.sql import functions as F

from marquee.operators import aggregates as A
from marquee.operators import changes as M
from marquee.operators import integrity as C
from marquee.operators.keys import assign_keys
from marquee.operators.ranking import dedup_views
from marquee.plans import maintenance
from marquee.schema import CHECKED_TABLES, FOREIGN_KEYS, SCHEMAS
from marquee.sources import catalog_feed, files
from marquee.tables import load, read_table


def test_csv_round_trip_keeps_everything(spark, tmp_path):
    # Made-up review texts that exercise quoting, white space and scripts.
    texts = [None, "", "  padded\t", 'say "hi", then\nleave', "Отлично", "好看", "🎬🍿", ",", '"', "line\r\nbreak"]
    t0 = dt.datetime(2024, 5, 6, 7, 8, 9, 123456)
    df = spark.createDataFrame(
        [(i + 1, 1, 2, (None if i == 3 else i % 10 + 1), t, t0) for i, t in enumerate(texts)], SCHEMAS["user_reviews"]
    )
    files.write_csv(df, str(tmp_path / "csv"))
    back = files.read_csv(spark, str(tmp_path / "csv"), "user_reviews")
    assert sorted(rows(back)) == sorted(rows(df))


def test_csv_read_fails_on_malformed_row(spark, tmp_path):
    path = tmp_path / "bad"
    path.mkdir()
    (path / "part.csv").write_text("review_id,user_id,movie_id,rating,review_text,created_at\nx,1,2,3,t,2024-01-01T00:00:00.000000\n")
    with pytest.raises(Exception):
        files.read_csv(spark, str(path), "user_reviews").collect()


def test_json_round_trip_keeps_documents(spark, tmp_path, sf_small):
    users = read_table(spark, sf_small, "users")
    files.write_json(users, str(tmp_path / "json"))
    back = files.read_json(spark, str(tmp_path / "json"), "users")
    assert sorted(rows(back)) == sorted(rows(users))


def test_keys_do_not_depend_on_partitioning(spark, sf_small):
    views = read_table(spark, sf_small, "viewing_history").select("view_id", "start_time").dropDuplicates(["view_id"])
    a = assign_keys(views.repartition(3), ["start_time", "view_id"], "k", 100)
    b = assign_keys(views.repartition(11, "view_id"), ["start_time", "view_id"], "k", 100)
    ka, kb = dict(rows(a, "view_id", "k")), dict(rows(b, "view_id", "k"))
    assert ka == kb
    assert sorted(ka.values()) == list(range(101, 101 + len(ka)))


def test_archive_and_remaining_add_up(spark, sf_small):
    views = read_table(spark, sf_small, "viewing_history")
    archived, remaining = M.archive_views(views, None, "2024-04-01 00:00:00", "2024-05-01 00:00:00")
    distinct = {r[0] for r in rows(views, "view_id")}
    moved = [r[0] for r in rows(archived, "view_id")]
    kept = [r[0] for r in rows(remaining, "view_id")]
    assert len(moved) == len(set(moved)) and len(kept) == len(set(kept))
    assert set(moved) | set(kept) == distinct and not (set(moved) & set(kept))
    ids = sorted(r[0] for r in rows(archived, "archive_id"))
    assert ids == list(range(1, len(ids) + 1))
    existing = archived.limit(5)
    more, _ = M.archive_views(views, existing, "2024-05-01 00:00:00", "2024-06-01 00:00:00")
    assert min(r[0] for r in rows(more, "archive_id")) == max(r[0] for r in rows(existing, "archive_id")) + 1


def test_cascades_leave_no_orphans(spark, sf_small):
    db = load(spark, sf_small, *CHECKED_TABLES)
    new_db, removed = M.purge_inactive_users(db)
    gone_users = {k for t, k in rows(removed) if t == "users"}
    gone_devices = {k for t, k in rows(removed) if t == "devices"}
    for child, col, parent, _ in FOREIGN_KEYS:
        if child not in new_db:
            continue
        refs = {r[0] for r in rows(new_db[child], col)}
        if parent == "users":
            assert not refs & gone_users, child
        if parent == "devices":
            assert not refs & gone_devices, child
    for t in ("users", "devices", "payment_methods", "user_reviews"):
        before = db[t].count()
        assert new_db[t].count() + len([1 for n, _ in rows(removed) if n == t]) == before


def test_dedup_is_idempotent(spark, sf_small):
    views = read_table(spark, sf_small, "viewing_history")
    once = dedup_views(views)
    assert sorted(rows(dedup_views(once))) == sorted(rows(once))
    keys = rows(once, "user_id", "movie_id", "start_time", "device_id")
    assert len(keys) == len(set(keys))


def test_sample_catalog_repeatable(spark, sf_small):
    raw = read_table(spark, sf_small, "catalog_raw")
    entries = raw.select("source_key").distinct().count()
    a = rows(catalog_feed.sample_catalog(raw.repartition(5), 100, seed=7), "source_key")
    b = rows(catalog_feed.sample_catalog(raw.repartition(2), 100, seed=7), "source_key")
    c = rows(catalog_feed.sample_catalog(raw, 100, seed=8), "source_key")
    assert sorted(a) == sorted(b) and len(a) == min(100, entries) and len(set(a)) == len(a)
    assert sorted(a) != sorted(c)
    assert catalog_feed.sample_catalog(raw, 10**6).count() == entries


def test_sample_review_pairs(spark, sf_small):
    db = load(spark, sf_small, "users", "movies", "user_reviews")
    a = M.sample_review_pairs(db["users"], db["movies"], db["user_reviews"], seed=3)
    got = rows(a)
    assert len(got) == 50
    pairs = [(u, m) for _, u, m, *_ in got]
    assert len(set(pairs)) == 50
    existing = set(rows(db["user_reviews"], "user_id", "movie_id"))
    assert not set(pairs) & existing
    top = db["user_reviews"].agg(F.max("review_id")).first()[0]
    assert sorted(r[0] for r in got) == list(range(top + 1, top + 51))
    assert all(1 <= r[3] <= 10 for r in got)
    assert all(r[4] is None or r[4] in M.REVIEW_PHRASES for r in got)
    assert sorted(rows(M.sample_review_pairs(db["users"], db["movies"], db["user_reviews"], seed=3))) == sorted(got)


def test_approximate_counts_within_bound(spark, sf_small):
    views = read_table(spark, sf_small, "viewing_history")
    est = {m: (e, n) for m, e, n in rows(A.approx_movie_reach(views))}
    exact = rows(views.groupBy("movie_id").agg(F.count_distinct("user_id"), F.count_distinct("view_id")))
    assert set(est) == {m for m, _, _ in exact}
    for m, users, n in exact:
        assert abs(est[m][0] - users) <= 0.1 * users and est[m][1] == n
    day = {d: e for d, e in rows(A.approx_daily_active_users(views))}
    exact_days = rows(views.groupBy(F.to_date("start_time")).agg(F.count_distinct("user_id")))
    assert set(day) == {d for d, _ in exact_days}
    assert all(abs(day[d] - n) <= 0.1 * n for d, n in exact_days)


def test_average_does_not_depend_on_partitioning(spark, sf_small):
    movies = read_table(spark, sf_small, "movies")
    a = sorted(rows(A.filtered_avg_rating(movies.repartition(7))), key=str)
    b = sorted(rows(A.filtered_avg_rating(movies.coalesce(1))), key=str)
    assert a == b


def test_strict_integrity_refuses(spark, sf_tiny):
    with pytest.raises(C.IntegrityError):
        maintenance.integrity_report(spark, sf_tiny, strict=True)


def test_reload_counts(spark, sf_tiny):
    got = dict(rows(maintenance.reload_tables(spark, sf_tiny)))
    users = read_table(spark, sf_tiny, "users").count()
    movies = read_table(spark, sf_tiny, "movies").count()
    assert got == {"users": users, "movies": movies, "devices": 0, "payment_methods": 0,
                   "viewing_history": 0, "user_reviews": 0}


def test_data_dictionary_profiles_every_column(spark, sf_tiny):
    from marquee.schema import ALL_TABLES

    out = C.data_dictionary(load(spark, sf_tiny, *ALL_TABLES), ALL_TABLES)
    assert out.count() == sum(len(SCHEMAS[t].fields) for t in ALL_TABLES)
    vh = {r[0]: r[1:] for r in rows(out.where("table_name = 'movies'"), "column_name", "data_type", "max_length")}
    assert vh["imdb_rating"] == ("decimal(3,1)", None) and vh["title"][0] == "string" and vh["title"][1] > 0


def test_large_sample_path_matches_small(spark, sf_small, monkeypatch):
    raw = read_table(spark, sf_small, "catalog_raw")
    small = sorted(rows(catalog_feed.sample_catalog(raw, 50, seed=5), "source_key"))
    monkeypatch.setattr(catalog_feed, "TOP_N_LIMIT", 10)
    large = sorted(rows(catalog_feed.sample_catalog(raw, 50, seed=5), "source_key"))
    assert small == large


def test_year_filter_reaches_the_scan(spark, sf_tiny):
    from marquee.plans import reports

    plan = reports.monthly_stats(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(start_time,2024-01-01T00:00)" in plan


def test_json_array_files_round_trip(spark, tmp_path, sf_tiny):
    users = read_table(spark, sf_tiny, "users")
    files.write_json(users, str(tmp_path / "arr"), array=True, rows_per_file=40)
    assert len(list((tmp_path / "arr").glob("_bucket=*"))) > 1
    back = files.read_json(spark, str(tmp_path / "arr"), "users", array=True)
    assert sorted(rows(back)) == sorted(rows(users))


def test_remap_keys_skips_and_reports(spark):
    from marquee.operators.keys import remap_keys

    facts = spark.createDataFrame([(1, 10, 100), (2, 11, 100), (3, None, 101), (4, 10, 999)], "view_id long, movie_id long, device_id long")
    movies = spark.createDataFrame([(10, 1), (11, 2)], "source_key long, movie_id long")
    devices = spark.createDataFrame([(100, 7), (101, 8)], "source_key long, device_id long")
    ok, skipped = remap_keys(facts, {"movie_id": movies, "device_id": devices})
    assert sorted(rows(ok)) == [(1, 1, 7), (2, 2, 7), (3, None, 8)]
    assert rows(skipped, "view_id", "reason") == [(4, "no mapping for device_id")]


def test_rerun_adds_no_log_rows_twice(spark, sf_tiny, tmp_path):
    log_dir = str(tmp_path / "log")
    first = maintenance.apply_subscription_changes(spark, sf_tiny, log_dir)
    maintenance.apply_subscription_changes(spark, sf_tiny, log_dir)
    stored = spark.read.parquet(log_dir)
    assert stored.count() == first.count() == stored.select("change_id").distinct().count()
