"""Each job against the DuckDB SQL written beside its operator, over the sf0.01 tables.

The SQL is written in the plain form (correlated subqueries, recursion, DISTINCT joins),
so it checks the Spark rewrites independently.
"""

from __future__ import annotations

import pytest
from conftest import bag, spark_bag

from marquee.operators import aggregates as A
from marquee.operators import changes as M
from marquee.operators import documents as N
from marquee.operators import filters as Fl
from marquee.operators import integrity as C
from marquee.operators import joins as J
from marquee.operators import ranking as T
from marquee.plans import maintenance, reports, streams
from marquee.sources import catalog_feed, reload

CASES = {
    "users_registered_after": (reports.users_registered_after, Fl.USERS_REGISTERED_AFTER_SQL),
    "movies_in_years": (reports.movies_in_years, Fl.MOVIES_IN_YEARS_SQL),
    "users_by_email": (reports.users_by_email, Fl.USERS_BY_EMAIL_STREAMMAIL_SQL),
    "rating_bands": (reports.rating_bands, Fl.RATING_BANDS_SQL),
    "users_by_subscription": (reports.users_by_subscription, Fl.USERS_BY_SUBSCRIPTION_SQL),
    "password_strength_audit": (reports.password_strength_audit, Fl.PASSWORD_STRENGTH_AUDIT_SQL),
    "viewing_time_labels": (reports.viewing_time_labels, Fl.VIEWING_TIME_LABELS_SQL),
    "users_without_active_device": (reports.users_without_active_device, J.USERS_WITHOUT_ACTIVE_DEVICE_SQL),
    "movies_rated_above_all": (reports.movies_rated_above_all, J.MOVIES_RATED_ABOVE_ALL_DAR_SQL),
    "attributes_on_date": (reports.attributes_on_date, J.ATTRIBUTES_ON_DATE_SQL),
    "directors_above_average": (reports.directors_above_average, A.DIRECTORS_ABOVE_AVERAGE_SQL),
    "average_engagement": (reports.average_engagement, A.AVERAGE_ENGAGEMENT_SQL),
    "director_avg_rating": (reports.director_avg_rating, A.DIRECTOR_AVG_RATING_SQL),
    "filtered_avg_rating": (reports.filtered_avg_rating, A.FILTERED_AVG_RATING_SQL),
    "user_viewing_stats": (reports.user_viewing_stats, A.USER_VIEWING_STATS_SQL),
    "monthly_stats": (reports.monthly_stats, A.MONTHLY_STATS_SQL),
    "daily_activity": (reports.daily_activity, A.DAILY_ACTIVITY_SQL),
    "avg_release_year": (reports.avg_release_year, A.AVG_RELEASE_YEAR_SQL),
    "genre_stats": (reports.genre_stats, A.GENRE_STATS_SQL),
    "user_profile": (reports.user_profile, A.USER_PROFILE_SQL),
    "user_360": (reports.user_360, A.USER_360_SQL),
    "movie_scorecard": (reports.movie_scorecard, A.MOVIE_SCORECARD_SQL),
    "best_movies": (reports.best_movies, T.BEST_MOVIES_SQL),
    "most_active_users": (reports.most_active_users, T.MOST_ACTIVE_USERS_SQL),
    "top_director_first_movie": (reports.top_director_first_movie, T.TOP_DIRECTOR_FIRST_MOVIE_SQL),
    "append_first_n": (reports.append_first_n, T.APPEND_FIRST_N_SQL),
    "renumber_new_views": (reports.renumber_new_views, M.RENUMBER_NEW_VIEWS_SQL),
    "check_not_null": (reports.check_not_null, C.CHECK_NOT_NULL_SQL),
    "check_rules": (reports.check_rules, C.CHECK_RULES_SQL),
    "check_unique": (reports.check_unique, C.CHECK_UNIQUE_SQL),
    "check_foreign_keys": (reports.check_foreign_keys, C.CHECK_FOREIGN_KEYS_SQL),
    "json_fragment": (reports.json_fragment, N.JSON_FRAGMENT_SQL),
    "json_values": (reports.json_values, N.JSON_VALUES_SQL),
    "json_exists": (reports.json_exists, N.JSON_EXISTS_SQL),
    "favorite_genres": (reports.favorite_genres, N.FAVORITE_GENRES_SQL),
    "table_counts": (reports.table_counts, reload.TABLE_COUNTS_SQL),
    "integrity_report": (maintenance.integrity_report, C.INTEGRITY_REPORT_SQL),
    "dedup_views": (maintenance.dedup_views, T.DEDUP_VIEWS_SQL),
    "archive_views": (maintenance.archive_views, M.ARCHIVE_VIEWS_SQL),
    "apply_subscription_changes": (maintenance.apply_subscription_changes, M.APPLY_SUBSCRIPTION_CHANGES_SQL),
    "subscription_receipts": (maintenance.subscription_receipts, M.SUBSCRIPTION_RECEIPTS_SQL),
    "subscription_snapshot_diff": (maintenance.subscription_snapshot_diff, M.SUBSCRIPTION_SNAPSHOT_DIFF_SQL),
    "register_signups": (maintenance.register_signups, M.REGISTER_SIGNUPS_SQL),
    "catalog_ingest": (maintenance.catalog_ingest, catalog_feed.CATALOG_INGEST_SQL),
    "grant_cards": (maintenance.grant_cards, M.GRANT_CARDS_SQL),
    "delete_unrated_movies": (maintenance.delete_unrated_movies, M.DELETE_UNRATED_MOVIES_SQL),
    "purge_inactive_users": (maintenance.purge_inactive_users, M.PURGE_INACTIVE_USERS_SQL),
    "dedup_views_stream": (streams.dedup_views_stream, T.DEDUP_VIEWS_SQL),
    "touch_devices_stream": (streams.touch_devices_stream, M.TOUCH_DEVICES_SQL),
    "subscription_log_stream": (streams.subscription_log_stream, M.APPLY_SUBSCRIPTION_CHANGES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, duck, sf_small, name):
    job, sql = CASES[name]
    got = job(spark, sf_small)
    rel = duck.sql(sql)
    want = bag(rel.columns, rel.fetchall())
    assert [c.lower() for c in got.columns] == [c.lower() for c in rel.columns]
    have = spark_bag(got)
    assert have == want, (list((have - want).elements())[:3], list((want - have).elements())[:3])


@pytest.fixture(scope="module")
def odd(spark):
    import duckdb
    from conftest import TABLES, data_root

    folder = f"{data_root()}/odd"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd, name):
    folder, con = odd
    job, sql = CASES[name]
    rel = con.sql(sql)
    want = bag(rel.columns, rel.fetchall())
    have = spark_bag(job(spark, folder))
    assert have == want, (list((have - want).elements())[:3], list((want - have).elements())[:3])
