"""Top-k, ties, injected duplicates and de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.numeric import exact_ratio
from marquee.operators.aggregates import movie_view_stats
from marquee.operators.common import distinct_views

# The grouping that identifies one viewing event.
VIEW_EVENT_KEYS = ("user_id", "movie_id", "start_time", "device_id")


def best_movies(movies: DataFrame, views: DataFrame, min_views: int = 5) -> DataFrame:
    """The most viewed movie and the best mean completion among movies with at least
    ``min_views`` views; ties go to the lowest movie_id. Winners absent from movies give
    no row. Both winners come from one global aggregate over one row per movie."""
    stats = movie_view_stats(views).select(
        "movie_id", "total_views", exact_ratio("_pct_sum", "_pct_n").alias("_mean")
    )
    eligible = (F.col("total_views") >= min_views) & F.col("_mean").isNotNull()
    winners = stats.agg(
        F.max_by("movie_id", F.struct(F.col("total_views"), -F.col("movie_id"))).alias("by_count"),
        F.max_by("movie_id", F.when(eligible, F.struct(F.col("_mean"), -F.col("movie_id")))).alias("by_completion"),
    ).select(F.inline(F.array(
        F.struct(F.lit("by view count").alias("criteria"), F.col("by_count").alias("movie_id")),
        F.struct(F.lit("by completion rate").alias("criteria"), F.col("by_completion").alias("movie_id")),
    )))
    return (
        winners.join(movies.select("movie_id", F.col("title").alias("best_movie"), "director"), "movie_id")
        .select("criteria", "best_movie", "director")
        .distinct()
    )


BEST_MOVIES_SQL = """
WITH v AS (SELECT DISTINCT * FROM viewing_history),
s AS (SELECT movie_id, count(*) AS n, avg(viewed_percentage::DECIMAL(18,0)) AS m FROM v GROUP BY movie_id),
w AS (
  (SELECT 'by view count' AS criteria, movie_id FROM s ORDER BY n DESC, movie_id LIMIT 1)
  UNION ALL
  (SELECT 'by completion rate', movie_id FROM s WHERE n >= 5 AND m IS NOT NULL ORDER BY m DESC, movie_id LIMIT 1))
SELECT DISTINCT w.criteria, mv.title AS best_movie, mv.director
FROM w JOIN movies mv ON mv.movie_id = w.movie_id
"""


def most_active_users(users: DataFrame, views: DataFrame) -> DataFrame:
    """Every user tied for the highest number of distinct views. The maximum is taken over
    all user_ids in the views, known or not. The per-user counts (one row per user) are
    checkpointed, so the maximum and the tie filter read them instead of the views twice."""
    counts = (
        distinct_views(views, "view_id", "user_id").groupBy("user_id").agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    )
    top = counts.select(F.max("_n")).scalar()
    leaders = counts.where(F.col("_n") == top).select("user_id")
    return users.join(leaders, "user_id", "left_semi").select(
        "user_id", F.lit("most active user").alias("criteria"), F.col("full_name").alias("user_name")
    )


MOST_ACTIVE_USERS_SQL = """
WITH c AS (SELECT user_id, count(DISTINCT view_id) AS n FROM viewing_history GROUP BY user_id)
SELECT u.user_id, 'most active user' AS criteria, u.full_name AS user_name
FROM users u
WHERE u.user_id IN (SELECT user_id FROM c WHERE n = (SELECT max(n) FROM c))
"""


def top_director_first_movie(movies: DataFrame) -> DataFrame:
    """The director with most movies (ties to the smallest lowest movie_id), its movie
    count and lowest movie_id: the seed for recommendations."""
    per = movies.groupBy("director").agg(
        F.count(F.lit(1)).alias("movie_count"), F.min("movie_id").alias("movie_id")
    )
    return per.orderBy(F.col("movie_count").desc(), F.col("movie_id").asc()).limit(1)


TOP_DIRECTOR_FIRST_MOVIE_SQL = """
SELECT director, count(*) AS movie_count, min(movie_id) AS movie_id
FROM movies GROUP BY director
ORDER BY movie_count DESC, movie_id ASC
LIMIT 1
"""


def append_first_n(views: DataFrame, n: int = 10, key: str = "view_id") -> DataFrame:
    """The table as stored plus another copy of its ``n`` lowest-key rows (duplicates
    kept): the input for testing de-duplication."""
    return views.unionByName(views.orderBy(F.col(key).asc()).limit(n))


APPEND_FIRST_N_SQL = """
SELECT * FROM viewing_history
UNION ALL
(SELECT * FROM viewing_history ORDER BY view_id LIMIT 10)
"""


def dedup_views(views: DataFrame, keys: tuple[str, ...] = VIEW_EVENT_KEYS, order_by: str = "view_id") -> DataFrame:
    """Keep one row per viewing event: the row with the lowest ``order_by``.

    A top-1 per group by ``row_number``; Catalyst adds a partial window group limit
    before the shuffle, so each map task forwards at most one row per group.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_by).asc())
    return views.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


DEDUP_VIEWS_SQL = """
SELECT view_id, user_id, movie_id, device_id, start_time, end_time, viewed_percentage, created_at
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id, start_time, device_id ORDER BY view_id) AS rn
      FROM viewing_history)
WHERE rn = 1
"""
