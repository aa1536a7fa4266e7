"""Read-only report jobs: each opens the tables it needs under ``data_dir`` and returns
the report as a lazy DataFrame. Parameters are the reports' standard settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import aggregates as A
from marquee.operators import accounts, audience, changes
from marquee.operators import documents as N
from marquee.operators import filters as Fl
from marquee.operators import integrity as C
from marquee.operators import joins as J
from marquee.operators import ranking as T
from marquee.operators import recursive as R
from marquee.operators import similarity
from marquee.operators.changes import renumber_new_views as _renumber
from marquee.schema import ALL_TABLES, CHECKED_TABLES
from marquee.sources import catalog_feed, reload
from marquee.tables import load, read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def concurrent_devices(spark, data_dir):
    return accounts.concurrent_devices(_t(spark, data_dir, "viewing_history"))


def similar_movies(spark, data_dir):
    return similarity.similar_movies(_t(spark, data_dir, "movies"), _t(spark, data_dir, "viewing_history"))


def user_recommendations(spark, data_dir):
    return similarity.user_recommendations(*load(spark, data_dir, "users", "movies", "viewing_history").values())


def linked_accounts(spark, data_dir):
    return accounts.linked_accounts(_t(spark, data_dir, "viewing_history"))


def cohort_retention(spark, data_dir):
    return audience.cohort_retention(_t(spark, data_dir, "users"), _t(spark, data_dir, "viewing_history"))


# filters and projections
def users_registered_after(spark, data_dir):
    return Fl.users_registered_after(_t(spark, data_dir, "users"))


def movies_in_years(spark, data_dir):
    return Fl.movies_in_years(_t(spark, data_dir, "movies"))


def users_by_email(spark, data_dir, pattern: str = "%@streammail.example"):
    return Fl.users_by_email(_t(spark, data_dir, "users"), pattern)


def payment_categories(spark, data_dir):
    return Fl.payment_categories(_t(spark, data_dir, "payment_methods"), _t(spark, data_dir, "users"))


def rating_bands(spark, data_dir):
    return Fl.rating_bands(_t(spark, data_dir, "movies"))


def users_by_subscription(spark, data_dir, tier: str = "basic"):
    return Fl.users_by_subscription(_t(spark, data_dir, "users"), tier)


def password_strength_audit(spark, data_dir):
    return Fl.password_strength_audit(_t(spark, data_dir, "users"))


def viewing_time_labels(spark, data_dir):
    return Fl.viewing_time_labels(_t(spark, data_dir, "viewing_history"))


# joins
def payments_for_tier(spark, data_dir, tier: str = "basic"):
    return J.payments_for_tier(_t(spark, data_dir, "payment_methods"), _t(spark, data_dir, "users"), tier)


def users_with_active_device(spark, data_dir):
    return J.users_with_active_device(_t(spark, data_dir, "users"), _t(spark, data_dir, "devices"))


def users_without_active_device(spark, data_dir):
    return J.users_without_active_device(_t(spark, data_dir, "users"), _t(spark, data_dir, "devices"))


def movies_rated_above_all(spark, data_dir, director_like: str = "%dar%"):
    return J.movies_rated_above_all(_t(spark, data_dir, "movies"), director_like)


def user_activity_counts(spark, data_dir, tier: str = "premium"):
    db = load(spark, data_dir, "users", "devices", "viewing_history")
    return J.user_activity_counts(db["users"], db["devices"], db["viewing_history"], tier)


def interval_join_versions(spark, data_dir):
    return J.interval_join(_t(spark, data_dir, "tier_versions"), _t(spark, data_dir, "country_versions"))


def attributes_on_date(spark, data_dir, on: str = "2025-01-02"):
    return J.attributes_on_date(_t(spark, data_dir, "tier_versions"), _t(spark, data_dir, "country_versions"), on)


# aggregates
def subscription_summary(spark, data_dir):
    return A.subscription_summary(_t(spark, data_dir, "users"))


def popular_movies(spark, data_dir):
    return A.popular_movies(_t(spark, data_dir, "movies"), _t(spark, data_dir, "viewing_history"))


def device_activity(spark, data_dir):
    db = load(spark, data_dir, "devices", "users", "viewing_history")
    return A.device_activity(db["devices"], db["users"], db["viewing_history"])


def directors_above_average(spark, data_dir):
    return A.directors_above_average(_t(spark, data_dir, "movies"))


def average_engagement(spark, data_dir):
    return A.average_engagement(_t(spark, data_dir, "viewing_history"))


def director_avg_rating(spark, data_dir):
    return A.director_avg_rating(_t(spark, data_dir, "movies"))


def filtered_avg_rating(spark, data_dir):
    return A.filtered_avg_rating(_t(spark, data_dir, "movies"))


def user_viewing_stats(spark, data_dir):
    db = load(spark, data_dir, "users", "viewing_history", "devices")
    return A.user_viewing_stats(db["users"], db["viewing_history"], db["devices"])


def monthly_stats(spark, data_dir, year: int = 2024):
    return A.monthly_stats(_t(spark, data_dir, "users"), _t(spark, data_dir, "viewing_history"), year)


def users_summary(spark, data_dir):
    db = load(spark, data_dir, "users", "devices", "viewing_history")
    return A.users_summary(db["users"], db["devices"], db["viewing_history"])


def daily_activity(spark, data_dir):
    return A.daily_activity(_t(spark, data_dir, "viewing_history"))


def avg_release_year(spark, data_dir):
    return A.avg_release_year(_t(spark, data_dir, "movies"))


def genre_stats(spark, data_dir):
    return A.genre_stats(_t(spark, data_dir, "movies"), _t(spark, data_dir, "viewing_history"))


def user_profile(spark, data_dir):
    db = load(spark, data_dir, "users", "viewing_history", "devices", "payment_methods")
    return A.user_profile(db["users"], db["viewing_history"], db["devices"], db["payment_methods"])


def user_360(spark, data_dir):
    db = load(spark, data_dir, "users", "viewing_history", "devices", "payment_methods", "user_reviews")
    return A.user_360(db["users"], db["viewing_history"], db["devices"], db["payment_methods"], db["user_reviews"])


def movie_scorecard(spark, data_dir):
    db = load(spark, data_dir, "movies", "viewing_history", "user_reviews")
    return A.movie_scorecard(db["movies"], db["viewing_history"], db["user_reviews"])


def approx_movie_reach(spark, data_dir):
    return A.approx_movie_reach(_t(spark, data_dir, "viewing_history"))


def approx_daily_active_users(spark, data_dir):
    return A.approx_daily_active_users(_t(spark, data_dir, "viewing_history"))


# ranking, recursion
def best_movies(spark, data_dir):
    return T.best_movies(_t(spark, data_dir, "movies"), _t(spark, data_dir, "viewing_history"))


def most_active_users(spark, data_dir):
    return T.most_active_users(_t(spark, data_dir, "users"), _t(spark, data_dir, "viewing_history"))


def top_director_first_movie(spark, data_dir):
    return T.top_director_first_movie(_t(spark, data_dir, "movies"))


def append_first_n(spark, data_dir, n: int = 10):
    return T.append_first_n(_t(spark, data_dir, "viewing_history"), n)


def viewing_chain(spark, data_dir):
    db = load(spark, data_dir, "viewing_history", "users", "movies")
    return R.viewing_chain(db["viewing_history"], db["users"], db["movies"])


def movie_recommendations(spark, data_dir, depth: int = 3):
    movies = _t(spark, data_dir, "movies")
    seed = T.top_director_first_movie(movies).select("movie_id")
    return R.movie_recommendations(movies, seed, depth)


def renumber_new_views(spark, data_dir):
    return _renumber(_t(spark, data_dir, "viewing_history"))


# integrity
def check_not_null(spark, data_dir):
    return C.check_not_null(load(spark, data_dir, *CHECKED_TABLES))


def check_rules(spark, data_dir):
    return C.check_rules(load(spark, data_dir, *CHECKED_TABLES))


def check_unique(spark, data_dir):
    return C.check_unique(load(spark, data_dir, *CHECKED_TABLES))


def check_foreign_keys(spark, data_dir):
    return C.check_foreign_keys(load(spark, data_dir, *CHECKED_TABLES))


def data_dictionary(spark, data_dir):
    return C.data_dictionary(load(spark, data_dir, *ALL_TABLES), ALL_TABLES)


# documents
def json_fragment(spark, data_dir):
    return N.json_fragment(_t(spark, data_dir, "users"))


def json_values(spark, data_dir):
    return N.json_values(_t(spark, data_dir, "users"))


def json_exists(spark, data_dir):
    return N.json_exists(_t(spark, data_dir, "users"))


def json_entries(spark, data_dir):
    return N.json_entries(_t(spark, data_dir, "users"))


def flatten_preferences(spark, data_dir):
    return N.flatten_preferences(_t(spark, data_dir, "users"))


def favorite_genres(spark, data_dir):
    return N.favorite_genres(_t(spark, data_dir, "users"))


# loading
def table_counts(spark, data_dir):
    return reload.table_counts(load(spark, data_dir, "users", "movies", "devices", "payment_methods", "viewing_history"))


def sample_catalog(spark, data_dir, n: int = 1000, seed: int = 42):
    return catalog_feed.sample_catalog(_t(spark, data_dir, "catalog_raw"), n, seed)


def director_rating(spark, data_dir, director: str):
    """Mean rating of one director (0 when unknown or unrated)."""
    return A.director_avg_rating(_t(spark, data_dir, "movies"), director).where(F.col("director") == director)


def device_type_mix(spark, data_dir):
    db = load(spark, data_dir, "devices", "viewing_history")
    return audience.device_type_mix(db["devices"], db["viewing_history"])


def tier_history_at_date(spark, data_dir, date: str = "2024-07-01"):
    db = load(spark, data_dir, "tier_versions", "country_versions")
    return audience.tier_history_at_date(db["tier_versions"], db["country_versions"], date)


def monthly_views_by_market(spark, data_dir):
    db = load(spark, data_dir, "viewing_history", "tier_versions", "country_versions")
    return audience.monthly_views_by_market(db["viewing_history"], db["tier_versions"], db["country_versions"])


def review_sentiment_by_movie(spark, data_dir):
    return audience.review_sentiment_by_movie(load(spark, data_dir, "user_reviews")["user_reviews"])


def churn_candidates(spark, data_dir, cutoff: str = "2024-12-01 00:00:00"):
    db = load(spark, data_dir, "users", "viewing_history", "subscription_changes", "payment_methods")
    log, _, _ = changes.apply_subscription_changes(db["users"], db["subscription_changes"])
    return audience.churn_candidates(db["users"], db["viewing_history"], log, db["payment_methods"], cutoff)
