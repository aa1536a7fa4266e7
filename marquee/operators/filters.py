"""Projections, filters and row labels over single tables (or a table and its owner).

Each filter is a plain ``where`` on stored columns, so Catalyst pushes it into the
Parquet scan and prunes the columns that are not selected.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import password_strength
from marquee.functions.time import duration_label
from marquee.operators.common import distinct_views


def users_registered_after(users: DataFrame, tier: str = "premium", after: str = "2023-01-01") -> DataFrame:
    """Users of ``tier`` (exact text) registered strictly after ``after``, newest first."""
    return (
        users.where((F.col("subscription_type") == tier) & (F.col("registration_date") > F.to_date(F.lit(after))))
        .select("user_id", "full_name", "email", "registration_date", "subscription_type")
        .orderBy(F.col("registration_date").desc())
    )


USERS_REGISTERED_AFTER_SQL = """
SELECT user_id, full_name, email, registration_date, subscription_type
FROM users
WHERE subscription_type = 'premium' AND registration_date > DATE '2023-01-01'
ORDER BY registration_date DESC
"""


def movies_in_years(movies: DataFrame, lo: int = 2010, hi: int = 2020, min_rating: float = 7.0) -> DataFrame:
    """Movies released in [lo, hi] rated at least ``min_rating``; newest, then best first."""
    return (
        movies.where(F.col("release_year").between(lo, hi) & (F.col("imdb_rating") >= F.lit(Decimal(str(min_rating)))))
        .select("movie_id", "title", "director", "release_year", "genres", "imdb_rating")
        .orderBy(F.col("release_year").desc(), F.col("imdb_rating").desc())
    )


MOVIES_IN_YEARS_SQL = """
SELECT movie_id, title, director, release_year, genres, imdb_rating
FROM movies
WHERE release_year BETWEEN 2010 AND 2020 AND imdb_rating >= 7.0
ORDER BY release_year DESC, imdb_rating DESC
"""


def users_by_email(users: DataFrame, pattern: str = "%@gmail.com") -> DataFrame:
    """Users whose whole email matches a case-sensitive LIKE pattern, by name."""
    return (
        users.where(F.col("email").like(pattern))
        .select("user_id", "full_name", "email", "registration_date")
        .orderBy("full_name")
    )


USERS_BY_EMAIL_STREAMMAIL_SQL = """
SELECT user_id, full_name, email, registration_date
FROM users
WHERE email LIKE '%@streammail.example'
ORDER BY full_name
"""


def payment_category(method: Column) -> Column:
    """Label a payment method kind; unknown, mis-cased or padded kinds are 'other payment'."""
    return (
        F.when(method.isin("credit card", "debit card"), "bank card")
        .when(method == "paypal", "e-wallet")
        .when(method.isin("google pay", "apple pay"), "mobile payment")
        .otherwise("other payment")
    )


def payment_categories(payments: DataFrame, users: DataFrame) -> DataFrame:
    """Each payment method of a known user with its owner's name and category."""
    owners = users.select("user_id", "full_name")
    return (
        payments.join(owners, "user_id")
        .select(
            "payment_method_id", "full_name", "method_type",
            payment_category(F.col("method_type")).alias("payment_category"),
            "card_last_digits", "is_default",
        )
        .orderBy(F.col("full_name"), F.col("is_default").desc_nulls_first())
    )


def quality_band(rating: Column) -> Column:
    """Quality band of a rating above zero; NULL for NULL or non-positive ratings."""
    return (
        F.when(rating.isNull() | (rating <= 0), F.lit(None).cast("string"))
        .when(rating >= 9.0, "masterpiece")
        .when(rating >= 8.0, "excellent")
        .when(rating >= 7.0, "very good")
        .when(rating >= 6.0, "good")
        .when(rating >= 5.0, "average")
        .otherwise("below average")
    )


def rating_bands(movies: DataFrame) -> DataFrame:
    """Every movie rated above zero with its quality band, best first."""
    return (
        movies.where(F.col("imdb_rating") > 0)
        .select(
            "movie_id", "title", "director", "imdb_rating",
            quality_band(F.col("imdb_rating")).alias("quality_category"), "release_year",
        )
        .orderBy(F.col("imdb_rating").desc())
    )


RATING_BANDS_SQL = """
SELECT movie_id, title, director, imdb_rating,
       CASE WHEN imdb_rating >= 9.0 THEN 'masterpiece'
            WHEN imdb_rating >= 8.0 THEN 'excellent'
            WHEN imdb_rating >= 7.0 THEN 'very good'
            WHEN imdb_rating >= 6.0 THEN 'good'
            WHEN imdb_rating >= 5.0 THEN 'average'
            ELSE 'below average' END AS quality_category,
       release_year
FROM movies
WHERE imdb_rating > 0
ORDER BY imdb_rating DESC
"""


def users_by_subscription(users: DataFrame, tier: str = "basic") -> DataFrame:
    """Table function: users of one tier, newest registration first (NULL dates first).

    Any text is accepted as a tier; an unknown one returns no rows.
    """
    return (
        users.where(F.col("subscription_type") == tier)
        .select("user_id", "email", "full_name", "registration_date")
        .orderBy(F.col("registration_date").desc_nulls_first())
    )


USERS_BY_SUBSCRIPTION_SQL = """
SELECT user_id, email, full_name, registration_date
FROM users WHERE subscription_type = 'basic'
ORDER BY registration_date DESC NULLS FIRST
"""


def password_strength_audit(users: DataFrame) -> DataFrame:
    """Whether each stored password value meets the strength rule."""
    return users.select("user_id", password_strength(F.col("password_hash")).alias("is_strong"))


PASSWORD_STRENGTH_AUDIT_SQL = r"""
SELECT user_id,
       coalesce(length(password_hash) >= 8
                AND regexp_matches(password_hash, '\p{Nd}')
                AND regexp_matches(password_hash, '[a-z]')
                AND regexp_matches(password_hash, '[!@#$%^&*()_+\-=\[\]{};:"\\|,.<>/?]'), false) AS is_strong
FROM users
"""


def viewing_time_labels(views: DataFrame) -> DataFrame:
    """Each view as 'date: YYYY-MM-DD, duration: [-]HH:MM:SS[.f]' ('None' without an end)."""
    v = distinct_views(views, "view_id", "start_time", "end_time")
    label = F.concat(
        F.lit("date: "),
        F.date_format(F.col("start_time"), "yyyy-MM-dd"),
        F.lit(", duration: "),
        F.coalesce(duration_label("start_time", "end_time"), F.lit("None")),
    )
    return v.select("view_id", label.alias("viewing_time"))


VIEWING_TIME_LABELS_SQL = r"""
WITH v AS (SELECT DISTINCT view_id, start_time, end_time FROM viewing_history),
d AS (SELECT view_id, start_time, end_time,
             date_diff('microsecond', start_time, end_time) AS us FROM v)
SELECT view_id,
       'date: ' || strftime(start_time, '%Y-%m-%d') || ', duration: ' ||
       CASE WHEN us IS NULL THEN 'None' ELSE
         (CASE WHEN us < 0 THEN '-' ELSE '' END) ||
         printf('%02d:%02d:%02d', abs(us) // 3600000000, (abs(us) % 3600000000) // 60000000,
                (abs(us) % 60000000) // 1000000) ||
         CASE WHEN abs(us) % 1000000 = 0 THEN ''
              ELSE '.' || rtrim(lpad(CAST(abs(us) % 1000000 AS VARCHAR), 6, '0'), '0') END
       END AS viewing_time
FROM d
"""
