"""Small hand-built inputs for the semantic traps of each operator."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from conftest import rows
from pyspark.sql import functions as F

from marquee.operators import aggregates as A
from marquee.operators import changes as M
from marquee.operators import documents as N
from marquee.operators import filters as Fl
from marquee.operators import integrity as C
from marquee.operators import joins as J
from marquee.operators import ranking as T
from marquee.schema import SCHEMAS

TS = dt.datetime
D = dt.date


def table(spark, name, data):
    """Rows given as dicts; missing columns are NULL."""
    cols = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in data], SCHEMAS[name])


def user(i, **kw):
    base = {"user_id": i, "email": f"u{i}@mail.example", "password_hash": "x" * 64, "full_name": f"User {i}",
            "registration_date": D(2023, 1, 1), "subscription_type": "basic", "created_at": TS(2023, 1, 1)}
    return {**base, **kw}


def view(i, u, m=1, d=1, start=TS(2024, 1, 1, 10), pct=50, **kw):
    base = {"view_id": i, "user_id": u, "movie_id": m, "device_id": d, "start_time": start,
            "end_time": start + dt.timedelta(minutes=30), "viewed_percentage": pct, "created_at": start}
    return {**base, **kw}


def movie(i, director="Dir", rating=7.0, title=None, genres="drama", **kw):
    import decimal

    r = None if rating is None else decimal.Decimal(str(rating))
    base = {"movie_id": i, "title": title or f"Title {i}", "director": director, "release_year": 2000,
            "genres": genres, "duration_minutes": 100, "imdb_rating": r, "created_at": TS(2023, 1, 1)}
    return {**base, **kw}


def test_interval_join_example(spark):
    s = "user_id bigint, v string, valid_from_dttm date, valid_to_dttm date"
    end = D(5999, 12, 31)
    left = spark.createDataFrame([(1, "a", D(2018, 9, 1), D(2018, 9, 15)), (1, "b", D(2018, 9, 16), end)], s).withColumnRenamed("v", "var1")
    right = spark.createDataFrame([(1, "a", D(2018, 9, 1), D(2018, 9, 18)), (1, "b", D(2018, 9, 19), end)], s).withColumnRenamed("v", "var2")
    got = sorted(rows(J.interval_join(left, right), "var1", "var2", "valid_from_dttm", "valid_to_dttm"))
    assert got == [("a", "a", D(2018, 9, 1), D(2018, 9, 15)), ("b", "a", D(2018, 9, 16), D(2018, 9, 18)),
                   ("b", "b", D(2018, 9, 19), end)]


def test_interval_join_null_bound_is_ignored_and_inverted_never_matches(spark):
    s = "user_id bigint, var1 string, valid_from_dttm date, valid_to_dttm date"
    left = spark.createDataFrame([(1, "open", None, D(2020, 1, 10)), (1, "inv", D(2020, 2, 1), D(2020, 1, 1))], s)
    right = spark.createDataFrame([(1, "x", D(2020, 1, 5), None)], s).withColumnRenamed("var1", "var2")
    got = rows(J.interval_join(left, right), "var1", "valid_from_dttm", "valid_to_dttm")
    assert got == [("open", D(2020, 1, 5), D(2020, 1, 10))]


def test_password_strength(spark):
    df = spark.createDataFrame([(1, "strongpass123!"), (2, "1239aa!"), (3, None), (4, ""), (5, "abcdefg٣!"),
                                (6, "abcdefg1'"), (7, "ABCDEFG1!")], "user_id bigint, password_hash string")
    got = dict(rows(Fl.password_strength_audit(df)))
    assert got == {1: True, 2: False, 3: False, 4: False, 5: True, 6: False, 7: False}


def test_viewing_time_label(spark):
    vs = table(spark, "viewing_history", [
        view(1, 1, start=TS(2024, 1, 15, 10), end_time=TS(2024, 1, 15, 12, 30)),
        view(2, 1, start=TS(2024, 1, 15, 10), end_time=None),
        view(3, 1, start=TS(2024, 1, 15, 10), end_time=TS(2024, 1, 15, 11, 25, 51, 600000)),
        view(4, 1, start=TS(2024, 1, 15, 10), end_time=TS(2024, 1, 15, 9, 0)),
    ])
    got = dict(rows(Fl.viewing_time_labels(vs)))
    assert got == {
        1: "date: 2024-01-15, duration: 02:30:00",
        2: "date: 2024-01-15, duration: None",
        3: "date: 2024-01-15, duration: 01:25:51.6",
        4: "date: 2024-01-15, duration: -01:00:00",
    }


def _profile_inputs(spark):
    users = table(spark, "users", [user(1)])
    views = table(spark, "viewing_history", [view(i, 1) for i in (1, 2, 3)])
    devices = table(spark, "devices", [{"device_id": i, "user_id": 1, "is_active": True} for i in (1, 2)])
    pays = table(spark, "payment_methods", [{"payment_method_id": i, "user_id": 1} for i in (1, 2)])
    return users, views, devices, pays


@pytest.mark.parametrize("compat,expected", [(False, (3, 2, 2)), (True, (12, 12, 12))])
def test_user_profile_counts(spark, compat, expected):
    got = rows(A.user_profile(*_profile_inputs(spark), compat=compat), "total_views", "active_device_count", "payment_method_count")
    assert got == [expected]


@pytest.mark.parametrize("compat,expected", [(False, 5), (True, 10)])
def test_monthly_stats_views(spark, compat, expected):
    users = table(spark, "users", [user(1, registration_date=D(2024, 3, 2)), user(2, registration_date=D(2024, 3, 9))])
    views = table(spark, "viewing_history", [view(i, 1, start=TS(2024, 3, 5)) for i in range(1, 6)])
    got = {m: (n, v) for m, _, n, v in rows(A.monthly_stats(users, views, 2024, compat=compat))}
    assert len(got) == 12 and got[3] == (2, expected) and got[1] == (0, 0)


@pytest.mark.parametrize("compat,groups", [(False, {"drama", "action"}), (True, {"drama", "action", " drama"})])
def test_genre_groups(spark, compat, groups):
    movies = table(spark, "movies", [movie(1, genres="drama"), movie(2, genres="action, drama"), movie(3, genres=None), movie(4, genres="")])
    views = table(spark, "viewing_history", [view(1, 1, m=2)])
    got = {r[0]: r for r in rows(A.genre_stats(movies, views, compat=compat))}
    assert set(got) == groups
    if not compat:
        assert got["drama"][1] == 2 and got["drama"][4] == 1


def test_quantified_comparison(spark):
    movies = table(spark, "movies", [movie(1, "Ann", 8.0), movie(2, "Bob", 6.0), movie(3, "Cat", None)])
    assert len(rows(J.movies_rated_above_all(movies, "%zzz%"))) == 3
    assert sorted(r[0] for r in rows(J.movies_rated_above_all(movies, "Bob"))) == [1]
    assert rows(J.movies_rated_above_all(movies, "Cat")) == []


def test_unrated_director(spark):
    movies = table(spark, "movies", [movie(1, "Ann", None), movie(2, "Ann", None), movie(3, "Bob", 5.5)])
    assert dict(rows(A.director_avg_rating(movies))) == {"Ann": 0.0, "Bob": 5.5}
    assert dict(rows(A.filtered_avg_rating(movies))) == {"Ann": None, "Bob": 5.5}
    assert rows(A.director_avg_rating(movies, "Nobody")) == [("Nobody", 0.0)]


def test_set_to_user_average_rounds_half_away(spark):
    views = table(spark, "viewing_history", [view(1, 1, pct=50), view(2, 1, pct=51)])
    report, updated = M.set_to_user_average(views, spark.createDataFrame([(1, 1), (2, 9)], "view_id bigint, user_id bigint"))
    assert rows(report) == [(1, 1, 50, 51)]
    assert sorted(rows(updated, "view_id", "viewed_percentage")) == [(1, 51), (2, 51)]


def test_purge_removes_views_on_deleted_devices(spark):
    db = {
        "users": table(spark, "users", [user(1), user(2)]),
        "devices": table(spark, "devices", [{"device_id": 10, "user_id": 1, "is_active": True},
                                             {"device_id": 20, "user_id": 2, "is_active": None}]),
        "payment_methods": table(spark, "payment_methods", [{"payment_method_id": 5, "user_id": 2}]),
        "viewing_history": table(spark, "viewing_history", [view(1, 1, d=20), view(2, 1, d=10), view(3, 7, d=10)]),
        "user_reviews": table(spark, "user_reviews", [{"review_id": 1, "user_id": 2, "movie_id": 1}]),
    }
    new_db, removed = M.purge_inactive_users(db)
    assert sorted(rows(removed)) == [("devices", 20), ("payment_methods", 5), ("user_reviews", 1), ("users", 2),
                                     ("viewing_history", 1)]
    assert sorted(r[0] for r in rows(new_db["viewing_history"], "view_id")) == [2, 3]


def test_delete_keeps_null_predicate_rows_out_of_the_way(spark):
    db = {
        "movies": table(spark, "movies", [movie(1, rating=0.0), movie(2, rating=None), movie(3, rating=5.0)]),
        "viewing_history": table(spark, "viewing_history", [view(1, 1, m=1), view(1, 1, m=1), view(2, 1, m=3), view(3, 1, m=99)]),
        "user_reviews": table(spark, "user_reviews", [{"review_id": 7, "user_id": 1, "movie_id": 2}]),
    }
    new_db, removed = M.delete_unrated_movies(db)
    assert sorted(rows(removed)) == [("movies", 1), ("movies", 2), ("user_reviews", 7), ("viewing_history", 1)]
    assert sorted(r[0] for r in rows(new_db["viewing_history"], "view_id")) == [2, 3]


def test_archive_bounds(spark):
    lo, hi = TS(2024, 4, 1), TS(2024, 5, 1)
    views = table(spark, "viewing_history", [view(1, 1, start=lo), view(2, 1, start=hi), view(1, 1, start=lo)])
    rows_, remaining = M.archive_views(views, None, "2024-04-01 00:00:00", "2024-05-01 00:00:00")
    assert rows(rows_, "archive_id", "view_id") == [(1, 1)]
    assert rows(remaining, "view_id") == [(2,)]
    with pytest.raises(ValueError):
        M.archive_views(views, None, "2024-05-01 00:00:00", "2024-04-01 00:00:00")


def test_rules_null_passes_and_leading_zero_fails(spark):
    db = {
        "movies": table(spark, "movies", [movie(1, rating=None)]),
        "payment_methods": table(spark, "payment_methods", [
            {"payment_method_id": 1, "user_id": 1, "method_type": "paypal", "card_last_digits": "0123", "added_date": D(2024, 1, 1)},
            {"payment_method_id": 2, "user_id": 1, "method_type": "paypal", "card_last_digits": " 4321", "added_date": D(2024, 1, 1)},
            {"payment_method_id": 3, "user_id": 1, "method_type": "paypal", "card_last_digits": "12a4", "added_date": D(2024, 1, 1)},
        ]),
    }
    got = rows(C.check_rules(db, tables=("movies", "payment_methods")))
    assert sorted(got) == [("payment_methods", "card_last_digits", "1"), ("payment_methods", "card_last_digits", "3")]


def test_invalid_tier_is_rejected_unknown_user_ignored(spark):
    users = table(spark, "users", [user(1, subscription_type="basic")])
    changes = spark.createDataFrame(
        [(1, 1, "aaa", TS(2024, 1, 1), "svc"), (2, 5, "premium", TS(2024, 1, 2), "svc"),
         (3, 1, "premium", TS(2024, 1, 3), "svc"), (4, 1, "premium", TS(2024, 1, 4), "svc"),
         (5, 1, "basic", TS(2024, 1, 5), "svc")],
        SCHEMAS["subscription_changes"])
    log, new_users, rejected = M.apply_subscription_changes(users, changes)
    assert rows(log.orderBy("change_id"), "change_id", "old_subscription", "new_subscription") == [
        (3, "basic", "premium"), (5, "premium", "basic")]
    assert rows(new_users, "subscription_type") == [("basic",)]
    assert rows(rejected, "change_id") == [(1,)]
    receipts, _, rej = M.subscription_receipts(users, changes)
    assert sorted(rows(rej, "change_id", "reason")) == [(1, "invalid tier"), (2, "unknown user")]
    assert len(rows(receipts)) == 3
    diff = M.subscription_snapshot_diff(users, new_users)
    assert rows(diff) == []


def test_signup_defaults(spark):
    users = table(spark, "users", [user(7, email="taken@mail.example")])
    signups = spark.createDataFrame([
        (1, "new@mail.example", "New", None, None, TS(2024, 12, 1)),
        (2, "taken@mail.example", "Dup", None, None, TS(2024, 12, 1)),
        (3, "new@mail.example", "Again", None, None, TS(2024, 12, 1)),
        (4, "bad-address", "Bad", None, None, TS(2024, 12, 1)),
        (5, "x@y.z", "Free", None, "free", TS(2024, 12, 1)),
    ], SCHEMAS["signups"])
    accepted, rejected = M.register_signups(users, signups, "2025-01-02 00:00:00")
    assert rows(accepted, "signup_id", "user_id", "subscription_type", "registration_date", "password_hash",
                "device_count", "total_views") == [(1, 8, "basic", D(2025, 1, 2), "temp_password_hash", 0, 0)]
    assert sorted(rows(rejected, "signup_id", "reason")) == [
        (2, "existing email"), (3, "duplicate email in batch"), (4, "invalid email"), (5, "invalid tier")]


def test_dedup_restores_injected_copies(spark, sf_tiny):
    from marquee.tables import read_table

    views = T.dedup_views(read_table(spark, sf_tiny, "viewing_history"))
    again = T.dedup_views(T.append_first_n(views, 10))
    assert sorted(rows(again)) == sorted(rows(views))


# Two preference documents invented for these tests.
DOC1 = {"language": "welsh", "subtitles": False, "quality": "sd", "autoplay": False,
        "notifications": {"email": False, "push": True}, "favorite_genres": ["action", "noir", "heist", "opera"]}
DOC2 = {"language": "thai", "quality": "8k", "autoplay": True,
        "notifications": {"email": True, "push": True, "sms": True}, "favorite_genres": ["western"]}


def _doc_users(spark, docs):
    return table(spark, "users", [user(i + 1, preferences=d) for i, d in enumerate(docs)])


def test_json_values_and_exists(spark):
    users = _doc_users(spark, [json.dumps(DOC1), json.dumps(DOC2), None, '{"notifications": {"push": null}}',
                               '{"a": 1', '{"notifications": 5}'])
    vals = {r[0]: r[2:] for r in rows(N.json_values(users))}
    assert vals[1] == ("welsh", "false", "action") and vals[2] == ("thai", "true", "western")
    assert vals[3] == (None, None, None) and vals[5] == (None, None, None)
    ex = {r[0]: r[2:] for r in rows(N.json_exists(users))}
    assert ex[1] == (True, True, True) and ex[2] == (True, True, False)
    assert ex[3] == (None, None, None) and ex[5] == (None, None, None)
    assert ex[4] == (True, True, False)
    assert ex[6] == (True, False, False)
    frag = {r[0]: r[2] for r in rows(N.json_fragment(users))}
    assert json.loads(frag[4]) == {"push": None} and frag[3] is None and frag[5] is None


def test_json_edits_and_flattening(spark):
    before = [DOC1, DOC2]
    users = _doc_users(spark, [json.dumps(d) for d in before])
    users = N.json_set(users, "volume", "[11, null]", F.col("user_id") == 2)
    users = N.json_set(users, "language", '"latin"', F.col("user_id") == 1)
    users = N.json_remove(users, "subtitles", F.lit(True))
    after = [DOC1 | {"language": "latin"}, DOC2 | {"volume": [11, None]}]
    after[0].pop("subtitles")
    assert [json.loads(r[0]) for r in rows(users.orderBy("user_id"), "preferences")] == after
    assert N.json_entries(users).count() == sum(map(len, after))
    genres = [(i + 1, g) for i, d in enumerate(after) for g in d["favorite_genres"]]
    assert sorted(rows(N.favorite_genres(users), "user_id", "genre")) == sorted(genres)
    flat = rows(N.flatten_preferences(users).where("preference_type = 'genre'"), "user_id", "preference_value")
    assert sorted((i, json.loads(v)) for i, v in flat) == sorted(genres)


def test_json_must_be_one_complete_value(spark):
    texts = ['{"a":1} x', "1 2", "1, 2", "", "1],[2", '{"a":1,"a":2}', " [1] ", "null", '{"g":"\u2028"}']
    users = _doc_users(spark, texts)
    valid = {r[0]: r[1] for r in rows(N.attach_preferences(users), "user_id", "is_valid")}
    assert [valid[i + 1] for i in range(len(texts))] == [False] * 5 + [True] * 4
    kept = rows(N.json_set(users, "k", "1", F.lit(True)).where("user_id = 1"), "preferences")
    assert kept == [(texts[0],)]


def test_json_set_keeps_null_and_invalid(spark):
    users = _doc_users(spark, [None, '{"a": 1', "[1, 2]"])
    got = rows(N.json_set(users, "k", "1", F.lit(True)), "user_id", "preferences")
    assert got == [(1, None), (2, '{"a": 1'), (3, "[1, 2]")]
    checked = {r[0]: (r[1], r[2]) for r in rows(N.attach_preferences(users), "user_id", "preferences", "is_valid")}
    assert checked == {1: (None, None), 2: (None, False), 3: ("[1,2]", True)}


def test_interval_join_hot_keys_match_plain_join(spark, sf_small):
    from marquee.tables import read_table

    tiers = read_table(spark, sf_small, "tier_versions")
    countries = read_table(spark, sf_small, "country_versions")
    plain = sorted(rows(J.interval_join(tiers, countries)), key=str)
    split = J.interval_join(tiers, countries, hot_key_rows=1, bucket_days=30)
    assert sorted(rows(split), key=str) == plain


def test_interval_join_hot_key_with_open_and_null_bounds(spark):
    s = "user_id bigint, var1 string, valid_from_dttm date, valid_to_dttm date"
    end = D(5999, 12, 31)
    left = spark.createDataFrame([
        (1, "a", D(2020, 1, 1), D(2020, 3, 1)), (1, "b", D(2020, 3, 2), end), (1, "c", None, D(2020, 1, 5)),
        (1, "d", D(2021, 1, 1), D(2020, 1, 1)), (2, "z", D(2020, 1, 1), end)], s)
    right = spark.createDataFrame([
        (1, "x", D(2019, 12, 1), D(2020, 2, 1)), (1, "y", D(2020, 2, 2), None), (1, "w", None, None),
        (2, "q", D(2020, 6, 1), end)], s).withColumnRenamed("var1", "var2")
    plain = sorted(rows(J.interval_join(left, right)), key=str)
    split = sorted(rows(J.interval_join(left, right, hot_key_rows=2, bucket_days=7)), key=str)
    assert split == plain and len(plain) > 0


def test_update_sees_old_row_and_skips_null_conditions(spark):
    df = spark.createDataFrame([(1, 10, 20), (2, 30, 40), (None, 50, 60)], "k bigint, a int, b int")
    out = M.update_where(df, F.col("k") == 1, {"a": F.col("b"), "b": F.col("a")})
    assert sorted(rows(out), key=str) == sorted([(1, 20, 10), (2, 30, 40), (None, 50, 60)], key=str)


def test_insert_rows_fills_keys_and_defaults_and_refuses_bad_rows(spark):
    users = table(spark, "users", [user(4), user(9)])
    taken = users.first()["email"]
    new = spark.createDataFrame(
        [("a@b.c", "Ann", "basic"), ("d@e.f", "Dan", "gold"), (taken, "Eve", "basic"), ("g@h.i", None, "basic")],
        "email string, full_name string, subscription_type string",
    ).withColumn("password_hash", F.lit("x"))
    out, refused = M.insert_rows({"users": users}, new, "users", "2025-01-02 00:00:00")
    assert dict(rows(refused, "email", "refused_for")) == {"d@e.f": "rule", taken: "unique", "g@h.i": "not_null"}
    added = out.where("email = 'a@b.c'").collect()
    assert [(r["registration_date"].isoformat(), r["created_at"]) for r in added] == [("2025-01-02", TS(2025, 1, 2))]
    assert added[0]["user_id"] > 9 and out.count() == 3


def test_conform_casts_and_keeps_explicit_nulls(spark):
    raw = spark.createDataFrame([("7", None, "2024")], "movie_id string, title string, release_year string")
    out = C.conform(raw, "movies", {"director": F.lit("n/a")})
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in SCHEMAS["movies"]]
    assert rows(out, "movie_id", "title", "director", "release_year", "genres") == [(7, None, "n/a", 2024, None)]


def test_published_tables_need_a_manifest(spark, tmp_path):
    from marquee.plans.storage import publish, published

    run = str(tmp_path / "run")
    df = spark.createDataFrame([(1,)], "x int")
    with pytest.raises(FileNotFoundError):
        published(spark, run)
    publish(spark, run, {"a": df, "b": df})
    got = published(spark, run)
    assert sorted(got) == ["a", "b"] and rows(got["a"]) == [(1,)]


def test_newest_first_puts_unknown_dates_first(spark):
    users = table(spark, "users", [user(1, registration_date=D(2021, 1, 1)), user(2, registration_date=None),
                                   user(3, registration_date=D(2023, 1, 1))])
    assert [r[0] for r in rows(Fl.users_by_subscription(users, "basic"), "user_id")] == [2, 3, 1]


def test_ties_go_to_the_lowest_id(spark):
    movies = table(spark, "movies", [movie(i, title=f"M{i}") for i in (1, 2, 3)])
    views = table(spark, "viewing_history", [view(1, 1, m=3, pct=80), view(2, 1, m=2, pct=80), view(3, 2, m=3, pct=80),
                                             view(4, 2, m=2, pct=80)])
    got = dict(rows(T.best_movies(movies, views, min_views=2), "criteria", "best_movie"))
    assert got == {"by view count": "M2", "by completion rate": "M2"}
    dirs = table(spark, "movies", [movie(5, "B"), movie(6, "A"), movie(7, "B"), movie(8, "A")])
    assert rows(T.top_director_first_movie(dirs)) == [("B", 2, 5)]


def test_completed_years_count_like_birthdays(spark):
    from marquee.functions.time import completed_years

    df = spark.createDataFrame(
        [(D(2024, 2, 29), D(2025, 2, 28)), (D(2024, 2, 29), D(2025, 3, 1)), (D(2026, 3, 1), D(2025, 1, 2)),
         (D(2020, 1, 2), D(2025, 1, 2))], "s date, e date")
    assert [r[0] for r in rows(df.select(completed_years("s", "e")))] == [0, 1, -1, 5]


def test_ids_on_an_empty_table_start_at_one(spark):
    users = table(spark, "users", [user(1)])
    views = table(spark, "viewing_history", [view(i, 1) for i in range(1, 12)])
    empty = table(spark, "payment_methods", [])
    assert rows(M.grant_cards(users, views, empty), "payment_method_id", "user_id", "expiry_date") == [(1, 1, D(2027, 1, 2))]
