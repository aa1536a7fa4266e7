"""Audience reports on hand-built rows, with their totals checked on the stored tables."""

from __future__ import annotations

import datetime as dt

from conftest import rows

from marquee.operators import audience
from marquee.plans import reports
from marquee.tables import read_table

VERSIONS = "user_id long, {} string, valid_from_dttm date, valid_to_dttm date"


def day(text: str | None) -> dt.date | None:
    return dt.date.fromisoformat(text) if text else None


def versions(spark, value, *found):
    return spark.createDataFrame([(u, v, day(a), day(b)) for u, v, a, b in found], VERSIONS.format(value))


def test_version_that_starts_last_counts(spark):
    tiers = versions(
        spark, "subscription_type",
        (1, "basic", None, "2024-12-31"), (1, "premium", "2024-03-01", None), (1, "standard", "2024-03-01", None),
        (2, "basic", "2024-08-01", None), (3, "basic", "2024-07-01", "2024-07-01"), (4, "basic", "2024-07-02", "2024-06-30"),
    )
    countries = versions(spark, "country_code", (2, "NL", None, None), (3, "FR", "2024-01-01", "2024-06-30"))
    got = rows(audience.tier_history_at_date(tiers, countries, "2024-07-01"))
    assert sorted(got) == [(1, "premium", None), (2, None, "NL"), (3, "basic", None)]


def test_review_scripts_and_bands(spark):
    texts = [("Fine 10/10", 10), ("Хорошо", 8), ("Ok, хорошо", 7), ("東京", 5), ("東京 ok", 1), ("!! 7", 0), (None, None)]
    table = spark.createDataFrame([(1, r, t) for t, r in texts], "movie_id long, rating int, review_text string")
    got = {(r[1], r[2]) for r in rows(audience.review_sentiment_by_movie(table))}
    assert got == {
        ("masterpiece", "latin"), ("excellent", "cyrillic"), ("very good", "mixed"), ("average", "other"),
        ("below average", "mixed"), (None, "none"),
    }


def test_no_view_is_lost_or_counted_twice(spark, sf_tiny):
    views = read_table(spark, sf_tiny, "viewing_history").select("view_id", "device_id").distinct()
    markets = rows(reports.monthly_views_by_market(spark, sf_tiny), "total_views")
    assert sum(n for (n,) in markets) == views.count()
    known = views.join(read_table(spark, sf_tiny, "devices"), "device_id", "left_semi")
    assert sum(n for (n,) in rows(reports.device_type_mix(spark, sf_tiny), "total_views")) == known.count()


def test_candidates_stopped_watching_and_moved_down(spark, sf_tiny):
    tiers = ["basic", "standard", "premium"]
    for r in reports.churn_candidates(spark, sf_tiny).collect():
        assert r["last_view_start"] < dt.datetime(2024, 12, 1)
        assert tiers.index(r["new_subscription"]) < tiers.index(r["old_subscription"])


def test_markets_of_days_without_version_or_start(spark):
    tiers = versions(spark, "subscription_type", (1, "basic", None, "2024-01-10"), (1, "premium", "2024-01-10", None))
    countries = versions(spark, "country_code", (1, "DE", "2024-01-05", "2024-01-31"))
    views = spark.createDataFrame(
        [(1, 1, dt.datetime(2024, 1, 1), 10), (2, 1, dt.datetime(2024, 1, 10), 20), (2, 1, dt.datetime(2024, 1, 10), 20), (3, 2, dt.datetime(2024, 1, 10), 30), (4, 1, None, 40)],
        "view_id long, user_id long, start_time timestamp_ntz, viewed_percentage int",
    )
    january = dt.date(2024, 1, 1)
    got = rows(audience.monthly_views_by_market(views, tiers, countries))
    assert sorted(got, key=str) == sorted(
        [(january, "basic", None, 1, 1, 10.0), (january, "premium", "DE", 1, 1, 20.0), (january, None, None, 1, 1, 30.0), (None, None, None, 1, 1, 40.0)],
        key=str,
    )
