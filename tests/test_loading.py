"""Loads into empty tables, merged accounts, tier histories and devices in use at once."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from conftest import rows

from marquee.operators import accounts
from marquee.operators.integrity import check_foreign_keys, check_not_null, check_rules, judge_rows
from marquee.plans import loading
from marquee.schema import CHECKED_TABLES, PRIMARY_KEYS
from marquee.sources import files
from marquee.tables import load, read_table


def test_booleans_round_trip_through_short_spelling(spark, sf_tiny, tmp_path):
    devices = read_table(spark, sf_tiny, "devices")
    files.write_csv(devices, str(tmp_path / "csv"))
    assert {r[0] for r in spark.read.option("header", True).csv(str(tmp_path / "csv")).select("is_active").collect()} <= {"t", "f", None}
    back = files.read_csv(spark, str(tmp_path / "csv"), "devices")
    assert back.exceptAll(devices).isEmpty() and devices.exceptAll(back).isEmpty()


def test_refused_rows_are_those_that_break_a_constraint(spark, sf_tiny):
    refused = rows(loading.load_exports(spark, sf_tiny))
    assert len({r[:2] for r in refused}) == len(refused)
    db = load(spark, sf_tiny, *CHECKED_TABLES)
    kinds = defaultdict(set)
    for table, key, kind in refused:
        kinds[kind].add((table, key))
    missing = set(rows(check_not_null(db), "table_name", "key_value"))
    assert kinds["not_null"] == missing
    assert kinds["rule"] == set(rows(check_rules(db), "table_name", "key_value")) - missing
    assert set(rows(check_foreign_keys(db), "table_name", "key_value")) <= {r[:2] for r in refused}
    gone = kinds["not_null"] | kinds["rule"] | kinds["unique"] | kinds["foreign_key"]
    for device, user in rows(db["devices"], "device_id", "user_id"):
        assert ("users", str(user)) not in gone or ("devices", str(device)) in gone


def test_lowest_key_keeps_a_repeated_pair(spark):
    reviews = spark.createDataFrame(
        [(1, 7, 1, 99), (2, 7, 1, 5), (3, 7, 1, 6), (4, 8, 1, 6)], "review_id long, user_id long, movie_id long, rating int"
    )
    reviews = reviews.selectExpr("*", "'' AS review_text", "TIMESTAMP_NTZ'2024-01-01 00:00:00' AS created_at")
    loaded = {"users": spark.createDataFrame([(7,)], "user_id long"), "movies": spark.createDataFrame([(1,)], "movie_id long")}
    got = dict(rows(judge_rows(reviews, "user_reviews", loaded), "review_id", "refused_for"))
    assert got == {1: "rule", 2: None, 3: "unique", 4: "foreign_key"}


def test_new_ids_are_gapless_and_lead_back_to_the_source(spark, sf_tiny):
    got = loading.load_with_new_ids(spark, sf_tiny).collect()
    assert sorted(r["view_id"] for r in got) == list(range(1, len(got) + 1))
    in_order = sorted(got, key=lambda r: (r["start_time"], r["source_view_id"]))
    assert [r["view_id"] for r in in_order] == list(range(1, len(got) + 1))
    db = load(spark, sf_tiny, "movies", "devices", "viewing_history")
    new = {}
    for t in ("movies", "devices"):
        old = sorted(rows(db[t], "created_at", PRIMARY_KEYS[t]))
        new[t] = {key: i for i, (_, key) in enumerate(old, 1)}
    views = {r["view_id"]: r for r in db["viewing_history"].collect()}
    placed = {v for v, r in views.items() if r["movie_id"] in new["movies"] and r["device_id"] in new["devices"]}
    assert {r["source_view_id"] for r in got} == placed
    for r in got:
        source = views[r["source_view_id"]]
        assert (r["movie_id"], r["device_id"]) == (new["movies"][source["movie_id"]], new["devices"][source["device_id"]])


def test_accounts_with_one_address_are_merged(spark, sf_tiny):
    # Addresses made up for the test.
    users = spark.createDataFrame(
        [(1, "a@b.c"), (2, "\u00a0A@B.c\t"), (3, "x"), (4, "X"), (5, "a@b.c "), (6, "d@e.f")], "user_id long, email string"
    )
    assert sorted(rows(accounts.duplicate_accounts(users))) == [(2, 1), (5, 1)]
    db = load(spark, sf_tiny, "users", *accounts.OWNED)
    merged = accounts.duplicate_accounts(db["users"])
    tables, report = accounts.merge_accounts(db, merged)
    assert accounts.duplicate_accounts(tables["users"]).isEmpty()
    found = report.collect()
    assert len(found) == merged.count()
    ids = {r["user_id"] for r in found}
    assert sum(r["moved_devices"] for r in found) == sum(u in ids for (u,) in rows(db["devices"], "user_id"))
    assert not ids & {u for (u,) in rows(tables["devices"], "user_id")}


def test_tier_history(spark):
    day, at = dt.date.fromisoformat, dt.datetime.fromisoformat
    users = spark.createDataFrame(
        [(1, day("2023-05-01"), "basic"), (2, None, "trial"), (3, day("2024-03-01"), "basic"), (4, day("2024-01-01"), None)],
        "user_id long, registration_date date, subscription_type string",
    )
    changes = spark.createDataFrame(
        [
            (1, 1, "premium", at("2024-03-10T10:00:00")), (2, 1, "premium", at("2024-04-10T10:00:00")),
            (3, 2, "basic", at("2024-02-01T01:00:00")), (4, 2, "standard", at("2024-02-01T00:30:00")),
            (5, 3, "premium", at("2024-03-01T00:00:00")), (6, 9, "basic", at("2024-03-01T00:00:00")), (7, 3, "gold", at("2024-05-01T00:00:00")),
        ],
        "change_id long, user_id long, new_subscription string, requested_at timestamp_ntz",
    )
    end = day("5999-12-31")
    assert sorted(rows(accounts.tier_versions(users, changes)), key=lambda r: (r[0], r[3])) == [
        (1, "basic", day("2023-05-01"), day("2024-03-09")), (1, "premium", day("2024-03-10"), end),
        (2, "trial", None, day("2024-01-31")), (2, "standard", day("2024-02-01"), end),
        (3, "premium", day("2024-03-01"), end),
    ]


def test_most_devices_at_once_by_brute_force(spark, sf_tiny):
    views = read_table(spark, sf_tiny, "viewing_history")
    by_user = defaultdict(set)
    for user, device, start, end in rows(views, "user_id", "device_id", "start_time", "end_time"):
        if end and end > start:
            by_user[user].add((device, start, end))
    wanted = set()
    for user, spells in by_user.items():
        peak = [(len({d for d, a, b in spells if a <= at < b}), at) for _, at, _ in spells]
        most = max(n for n, _ in peak)
        wanted.add((user, most, min(at for n, at in peak if n == most)))
    assert set(rows(accounts.concurrent_devices(views))) == wanted
