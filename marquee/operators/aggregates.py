"""Aggregate reports over the cinema tables.

Plan shape shared by these reports: views are first reduced to one row per view_id (an
even hash shuffle), then grouped by user, movie or device with map-side partial
aggregation, and only the small aggregates are joined to the dimension tables. That keeps
a hot movie or a heavy user from landing whole in one task, and no child join multiplies
rows before counting.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.numeric import exact_ratio, mean_of_tenths, round_decimal, round_ratio, tenths
from marquee.functions.time import completed_years
from marquee.operators.common import START_MONTH, dealt_out, distinct_views, in_start_range
from marquee.operators.filters import quality_band

SKETCH_ROWS = 125  # rows that take as much memory as a sketch of distinct users

# English month names, January first.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)


def _zero(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit(0)).cast("long").alias(col)


# ---------------------------------------------------------------- per-table summaries

def subscription_summary(users: DataFrame, as_of: str = "2025-01-02") -> DataFrame:
    """Per stored tier value: users, share of all users, mean completed years since
    registration, first and last registration date."""
    as_of_d = F.to_date(F.lit(as_of[:10]))
    per_tier = users.groupBy("subscription_type").agg(
        F.count(F.lit(1)).alias("user_count"),
        F.avg(completed_years(F.col("registration_date"), as_of_d)).alias("avg_years_registered"),
        F.min("registration_date").alias("earliest_registration"),
        F.max("registration_date").alias("latest_registration"),
    )
    total = users.select(F.count(F.lit(1))).scalar()
    return per_tier.select(
        "subscription_type", "user_count",
        round_ratio(F.col("user_count") * 100, total, 2).alias("percentage"),
        F.col("avg_years_registered").cast("double").alias("avg_years_registered"),
        "earliest_registration", "latest_registration",
    ).orderBy(F.col("user_count").desc())


def avg_release_year(movies: DataFrame) -> DataFrame:
    """Mean release year over movies with a known year (NULL when none)."""
    return movies.agg(F.avg("release_year").cast("double").alias("avg_release_year"))


AVG_RELEASE_YEAR_SQL = "SELECT avg(release_year)::DOUBLE AS avg_release_year FROM movies"


def _director_rating_sums(movies: DataFrame) -> DataFrame:
    return movies.groupBy("director").agg(
        F.sum(tenths("imdb_rating")).alias("_s10"),
        F.count("imdb_rating").alias("_n"),
    )


def director_avg_rating(movies: DataFrame, director: str | None = None) -> DataFrame:
    """Mean rating per director; 0 when the director is unknown or wholly unrated."""
    sums = _director_rating_sums(movies)
    avg = F.coalesce(mean_of_tenths("_s10", "_n"), F.lit(0.0))
    if director is None:
        return sums.select("director", avg.alias("avg_rating"))
    one = sums.where(F.col("director") == director).select("director", avg.alias("avg_rating"))
    fallback = movies.sparkSession.createDataFrame([(director, 0.0)], "director string, avg_rating double")
    return one.unionByName(fallback.join(one.select("director"), "director", "left_anti"))


DIRECTOR_AVG_RATING_SQL = """
SELECT director, coalesce(avg(imdb_rating)::DOUBLE, 0.0) AS avg_rating
FROM movies GROUP BY director
"""


def filtered_avg_rating(movies: DataFrame) -> DataFrame:
    """A (count, sum) average per director that skips NULL ratings: NULL when wholly
    unrated. Sums are exact tenths, so the result does not depend on partitioning."""
    sums = _director_rating_sums(movies)
    return sums.select("director", mean_of_tenths("_s10", "_n").alias("avg_rating"))


FILTERED_AVG_RATING_SQL = """
SELECT director, avg(imdb_rating)::DOUBLE AS avg_rating FROM movies GROUP BY director
"""


def directors_above_average(movies: DataFrame, min_movies: int = 2) -> DataFrame:
    """Directors with at least ``min_movies`` movies whose mean rating strictly beats the
    mean of all ratings. Means are compared exactly by cross-multiplying integer tenths."""
    per = movies.groupBy("director").agg(
        F.count(F.lit(1)).alias("total_movies"),
        F.sum(tenths("imdb_rating")).alias("_s10"),
        F.count("imdb_rating").alias("_n"),
        F.avg("duration_minutes").alias("avg_duration"),
    )
    overall = movies.agg(
        F.sum(tenths("imdb_rating")).cast("decimal(38,0)").alias("_all_s"),
        F.count("imdb_rating").cast("decimal(38,0)").alias("_all_n"),
    )
    all_s = overall.select("_all_s").scalar()
    all_n = overall.select("_all_n").scalar()
    beats = F.col("_s10").cast("decimal(38,0)") * all_n > all_s * F.col("_n").cast("decimal(38,0)")
    return (
        per.where((F.col("total_movies") >= min_movies) & (F.col("_n") > 0) & beats)
        .select(
            "director", "total_movies",
            mean_of_tenths("_s10", "_n").alias("avg_director_rating"),
            F.col("avg_duration").cast("double").alias("avg_duration"),
        )
        .orderBy(F.col("avg_director_rating").desc())
    )


DIRECTORS_ABOVE_AVERAGE_SQL = """
SELECT director, count(*) AS total_movies, avg(imdb_rating)::DOUBLE AS avg_director_rating,
       avg(duration_minutes)::DOUBLE AS avg_duration
FROM movies
GROUP BY director
HAVING count(*) >= 2 AND count(imdb_rating) > 0
   AND sum(imdb_rating) * (SELECT count(imdb_rating) FROM movies)
       > (SELECT sum(imdb_rating) FROM movies) * count(imdb_rating)
ORDER BY avg_director_rating DESC
"""


# ---------------------------------------------------------------- per-movie reports

def movie_view_stats(views: DataFrame) -> DataFrame:
    """Per movie_id in the views: distinct views and the sum of their percentages."""
    return distinct_views(views, "view_id", "movie_id", "viewed_percentage").groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("total_views"),
        F.sum("viewed_percentage").alias("_pct_sum"),
        F.count("viewed_percentage").alias("_pct_n"),
    )


def popular_movies(movies: DataFrame, views: DataFrame, above: float = 7.0, register_as: str | None = "popular_movies") -> DataFrame:
    """Movies rated strictly above ``above`` with at least one view: view count and mean
    completion (2 places). Registered as a session temporary view when ``register_as``."""
    rated = movies.where(F.col("imdb_rating") > F.lit(Decimal(str(above)))).select("movie_id", "title", "director", "imdb_rating")
    out = (
        rated.join(movie_view_stats(views), "movie_id")
        .select(
            "movie_id", "title", "director", "imdb_rating", "total_views",
            round_ratio("_pct_sum", "_pct_n", 2).alias("avg_completion_rate"),
        )
        .orderBy(F.col("total_views").desc())
    )
    if register_as:
        out.createOrReplaceTempView(register_as)
    return out


def genre_stats(movies: DataFrame, views: DataFrame, compat: bool = False) -> DataFrame:
    """Per genre: movies listing it, their mean rating, mean of per-movie completion and
    total views. Genres are split on commas and trimmed; empty items are dropped.

    ``compat`` skips the trim, reproducing a report in which a genre listed after a comma
    and space forms its own group with a leading space."""
    per_movie = movies.select("movie_id", "genres", "imdb_rating").join(movie_view_stats(views), "movie_id", "left")
    items = per_movie.select(
        F.explode(F.split(F.col("genres"), ",")).alias("genre"),
        "imdb_rating",
        F.coalesce("total_views", F.lit(0)).alias("total_views"),
        F.when(F.col("_pct_n") > 0, exact_ratio("_pct_sum", "_pct_n")).alias("_movie_mean"),
    )
    if not compat:
        items = items.withColumn("genre", F.trim("genre"))
    items = items.where(F.col("genre") != "")
    return (
        items.groupBy("genre")
        .agg(
            F.count(F.lit(1)).alias("movie_count"),
            F.sum(tenths("imdb_rating")).alias("_s10"),
            F.count("imdb_rating").alias("_n"),
            F.avg("_movie_mean").alias("_mean_of_means"),
            F.sum("total_views").alias("total_views"),
        )
        .select(
            "genre", "movie_count",
            round_ratio("_s10", F.col("_n") * 10, 2).alias("avg_imdb_rating"),
            round_decimal("_mean_of_means", 2).alias("avg_completion_rate"),
            F.col("total_views").cast("long").alias("total_views"),
        )
        .orderBy(F.col("total_views").desc())
    )


GENRE_STATS_SQL = """
WITH v AS (SELECT DISTINCT * FROM viewing_history),
pm AS (
  SELECT m.movie_id, m.genres, m.imdb_rating, count(v.view_id) AS views,
         avg(v.viewed_percentage::DECIMAL(18,0)) AS mean_pct
  FROM movies m LEFT JOIN v ON v.movie_id = m.movie_id
  GROUP BY m.movie_id, m.genres, m.imdb_rating),
g AS (
  SELECT trim(unnest(string_split(genres, ','))) AS genre, imdb_rating, views, mean_pct
  FROM pm WHERE genres IS NOT NULL)
SELECT genre, count(*) AS movie_count,
       round(avg(imdb_rating::DECIMAL(18,1)), 2)::DOUBLE AS avg_imdb_rating,
       round(avg(mean_pct), 2)::DOUBLE AS avg_completion_rate,
       sum(views)::BIGINT AS total_views
FROM g WHERE genre <> ''
GROUP BY genre
ORDER BY total_views DESC
"""


def movie_scorecard(movies: DataFrame, views: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per movie: views, distinct viewers, mean completion, valid review count and mean
    review rating, and rating band. For a repeated (user, movie) review only the latest
    review_id counts; NULL or out-of-range review ratings are ignored."""
    per_pair = distinct_views(views, "view_id", "movie_id", "user_id", "viewed_percentage").groupBy(
        "movie_id", "user_id"
    ).agg(
        F.count(F.lit(1)).alias("_v"),
        F.sum("viewed_percentage").alias("_ps"),
        F.count("viewed_percentage").alias("_pn"),
    )
    per_movie = per_pair.groupBy("movie_id").agg(
        F.sum("_v").alias("total_views"),
        F.count(F.lit(1)).alias("viewers"),
        F.sum("_ps").alias("_ps"),
        F.sum("_pn").alias("_pn"),
    )
    latest = reviews.groupBy("user_id", "movie_id").agg(F.max_by("rating", "review_id").alias("rating"))
    rev = (
        latest.where(F.col("rating").between(1, 10))
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("review_count"), F.sum("rating").alias("_rs"))
    )
    return movies.select("movie_id", "title", "director", "imdb_rating").join(per_movie, "movie_id", "left").join(
        rev, "movie_id", "left"
    ).select(
        "movie_id", "title", "director",
        _zero("total_views"), _zero("viewers"),
        round_ratio("_ps", "_pn", 2).alias("avg_completion"),
        _zero("review_count"),
        round_ratio("_rs", "review_count", 2).alias("avg_review_rating"),
        quality_band(F.col("imdb_rating")).alias("quality_category"),
    )


MOVIE_SCORECARD_SQL = """
WITH v AS (SELECT DISTINCT * FROM viewing_history),
vs AS (SELECT movie_id, count(*) AS total_views, count(DISTINCT user_id) AS viewers,
              round(avg(viewed_percentage::DECIMAL(18,0)), 2)::DOUBLE AS avg_completion
       FROM v GROUP BY movie_id),
lr AS (SELECT r.* FROM user_reviews r
       WHERE r.review_id = (SELECT max(review_id) FROM user_reviews r2
                            WHERE r2.user_id = r.user_id AND r2.movie_id = r.movie_id)),
rs AS (SELECT movie_id, count(*) AS review_count,
              round(avg(rating::DECIMAL(18,0)), 2)::DOUBLE AS avg_review_rating
       FROM lr WHERE rating BETWEEN 1 AND 10 GROUP BY movie_id)
SELECT m.movie_id, m.title, m.director,
       coalesce(vs.total_views, 0) AS total_views, coalesce(vs.viewers, 0) AS viewers,
       vs.avg_completion, coalesce(rs.review_count, 0) AS review_count, rs.avg_review_rating,
       CASE WHEN m.imdb_rating IS NULL OR m.imdb_rating <= 0 THEN NULL
            WHEN m.imdb_rating >= 9.0 THEN 'masterpiece'
            WHEN m.imdb_rating >= 8.0 THEN 'excellent'
            WHEN m.imdb_rating >= 7.0 THEN 'very good'
            WHEN m.imdb_rating >= 6.0 THEN 'good'
            WHEN m.imdb_rating >= 5.0 THEN 'average'
            ELSE 'below average' END AS quality_category
FROM movies m LEFT JOIN vs ON vs.movie_id = m.movie_id LEFT JOIN rs ON rs.movie_id = m.movie_id
"""


def approx_movie_reach(views: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per movie_id: estimated distinct viewers (HyperLogLog++, relative error ``rsd``) and
    the exact number of distinct views.

    A sketch has the same size for every movie, however few viewers it has. So views are dealt
    out by movie, over so many tasks that each holds the sketches of a few thousand movies."""
    views = views.select("view_id", "movie_id", "user_id")
    rows, movies = views.agg(F.count(F.lit(1)), F.approx_count_distinct("movie_id")).first()
    once = distinct_views(dealt_out(views, rows, "view_id"), "movie_id", "user_id")
    return dealt_out(once, max(rows, movies * SKETCH_ROWS), "movie_id").groupBy("movie_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("viewers_estimate"),
        F.count(F.lit(1)).alias("total_rows"),
    )


def approx_daily_active_users(views: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per calendar date of view start: estimated distinct viewing users. Copies of a view
    do not change a distinct count, so no de-duplication pass is needed."""
    return (
        views.select(F.to_date("start_time").alias("view_date"), "user_id")
        .groupBy("view_date")
        .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("active_users_estimate"))
    )


# ---------------------------------------------------------------- per-user reports

def user_device_stats(views: DataFrame) -> DataFrame:
    """Per (user_id, device_id) in the views: distinct views, percentage sums and
    extremes, summed watch time in microseconds and last start. Per-user figures and the
    favourite device are both derived from this one aggregate, so the views are
    de-duplicated and scanned once."""
    v = distinct_views(views, "view_id", "user_id", "device_id", "start_time", "end_time", "viewed_percentage")
    return v.groupBy("user_id", "device_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("viewed_percentage").alias("_pct_sum"),
        F.count("viewed_percentage").alias("_pct_n"),
        F.min("viewed_percentage").alias("_pct_min"),
        F.max("viewed_percentage").alias("_pct_max"),
        F.sum(F.timestamp_diff("MICROSECOND", F.col("start_time"), F.col("end_time"))).alias("_us"),
        F.max("start_time").alias("_last"),
    )


def user_view_stats(views: DataFrame, per_device: DataFrame | None = None) -> DataFrame:
    """Per user_id in the views: distinct views, percentage sums and extremes, summed
    watch time in microseconds (NULL when no view has an end) and last start."""
    ud = per_device if per_device is not None else user_device_stats(views)
    return ud.groupBy("user_id").agg(
        F.sum("_n").alias("total_views"),
        F.sum("_pct_sum").alias("_pct_sum"),
        F.sum("_pct_n").alias("_pct_n"),
        F.min("_pct_min").alias("min_percentage"),
        F.max("_pct_max").alias("max_percentage"),
        F.sum("_us").alias("_watch_us"),
        F.max("_last").alias("last_watch_date"),
    )


def _device_rank(n: Column, device_id: Column) -> Column:
    """Most views first, then the lowest device_id, packed into one decimal so that a
    plain hash aggregate can pick the maximum."""
    return n.cast("decimal(38,0)") * F.lit("10000000000000000000").cast("decimal(38,0)") - device_id.cast("decimal(38,0)")


def user_view_summary(views: DataFrame, devices: DataFrame) -> DataFrame:
    """``user_view_stats`` plus the favourite device: the known device with most of the
    user's views, ties to the lowest device_id, as ``favorite_device`` (its name).

    One de-duplication, one (user, device) aggregate and one per-user aggregate; the
    device lookup marks known devices before the per-user step, and names are joined
    for the single chosen device per user."""
    ud = user_device_stats(views).join(
        devices.select("device_id", F.lit(True).alias("_known")), "device_id", "left"
    )
    per_user = ud.groupBy("user_id").agg(
        F.sum("_n").alias("total_views"),
        F.sum("_pct_sum").alias("_pct_sum"),
        F.sum("_pct_n").alias("_pct_n"),
        F.min("_pct_min").alias("min_percentage"),
        F.max("_pct_max").alias("max_percentage"),
        F.sum("_us").alias("_watch_us"),
        F.max("_last").alias("last_watch_date"),
        F.max_by("device_id", F.when(F.col("_known"), _device_rank(F.col("_n"), F.col("device_id")))).alias("_fav"),
    )
    names = devices.select(F.col("device_id").alias("_fav"), F.col("device_name").alias("favorite_device"))
    return per_user.join(names, "_fav", "left").drop("_fav")


def user_viewing_stats(users: DataFrame, views: DataFrame, devices: DataFrame) -> DataFrame:
    """Per user: views, total watch seconds and the most-used device's name."""
    stats = user_view_summary(views, devices).select("user_id", "total_views", "_watch_us", "favorite_device")
    return users.select("user_id", "full_name").join(stats, "user_id", "left").select(
        "user_id", "full_name", _zero("total_views"),
        (F.col("_watch_us").cast("double") / 1_000_000.0).alias("total_watch_seconds"),
        F.coalesce("favorite_device", F.lit("No views")).alias("favorite_device"),
    )


USER_VIEWING_STATS_SQL = """
WITH v AS (SELECT DISTINCT * FROM viewing_history),
vs AS (SELECT user_id, count(*) AS total_views,
              sum(date_diff('microsecond', start_time, end_time)) / 1000000.0 AS total_watch_seconds
       FROM v GROUP BY user_id),
ud AS (SELECT v.user_id, v.device_id, d.device_name, count(*) AS n
       FROM v JOIN devices d ON d.device_id = v.device_id GROUP BY v.user_id, v.device_id, d.device_name),
fav AS (SELECT user_id, device_name FROM (
          SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, device_id) AS rn FROM ud)
        WHERE rn = 1)
SELECT u.user_id, u.full_name, coalesce(vs.total_views, 0) AS total_views,
       vs.total_watch_seconds::DOUBLE AS total_watch_seconds,
       coalesce(fav.device_name, 'No views') AS favorite_device
FROM users u LEFT JOIN vs ON vs.user_id = u.user_id LEFT JOIN fav ON fav.user_id = u.user_id
"""


def _count_by_user(df: DataFrame, alias: str, cond: Column | None = None) -> DataFrame:
    src = df if cond is None else df.where(cond)
    return src.groupBy("user_id").agg(F.count(F.lit(1)).alias(alias))


def user_profile(users: DataFrame, views: DataFrame, devices: DataFrame, payments: DataFrame, compat: bool = False) -> DataFrame:
    """Per user: views and completion statistics, active devices and payment methods.

    Counts are true counts. ``compat`` reproduces the figures of a query that joins the
    three children before counting (each count multiplied by the others' sizes, at least
    1), computed from the counts without building the product.
    """
    vs = user_view_stats(views).select("user_id", "total_views", "_pct_sum", "_pct_n", "min_percentage", "max_percentage")
    act = _count_by_user(devices, "active_device_count", F.col("is_active") == F.lit(True))
    pay = _count_by_user(payments, "payment_method_count")
    out = users.select("user_id", "full_name", "email", "subscription_type", "registration_date").join(
        vs, "user_id", "left"
    ).join(act, "user_id", "left").join(pay, "user_id", "left")
    v, d, p = (F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("total_views", "active_device_count", "payment_method_count"))
    if compat:
        one = F.lit(1).cast("long")
        v, d, p = (
            v * F.greatest(d, one) * F.greatest(p, one),
            d * F.greatest(v, one) * F.greatest(p, one),
            p * F.greatest(v, one) * F.greatest(d, one),
        )
    return out.select(
        "user_id", "full_name", "email", "subscription_type", "registration_date",
        v.alias("total_views"),
        (F.col("_pct_sum").cast("double") / F.col("_pct_n").cast("double")).alias("avg_percentage"),
        "min_percentage", "max_percentage",
        d.alias("active_device_count"), p.alias("payment_method_count"),
    )


USER_PROFILE_SQL = """
WITH v AS (SELECT DISTINCT * FROM viewing_history)
SELECT u.user_id, u.full_name, u.email, u.subscription_type, u.registration_date,
       (SELECT count(*) FROM v WHERE v.user_id = u.user_id) AS total_views,
       (SELECT avg(viewed_percentage)::DOUBLE FROM v WHERE v.user_id = u.user_id) AS avg_percentage,
       (SELECT min(viewed_percentage) FROM v WHERE v.user_id = u.user_id) AS min_percentage,
       (SELECT max(viewed_percentage) FROM v WHERE v.user_id = u.user_id) AS max_percentage,
       (SELECT count(*) FROM devices d WHERE d.user_id = u.user_id AND d.is_active = true) AS active_device_count,
       (SELECT count(*) FROM payment_methods p WHERE p.user_id = u.user_id) AS payment_method_count
FROM users u
"""


def users_summary(users: DataFrame, devices: DataFrame, views: DataFrame) -> DataFrame:
    """Per user: distinct devices (active or not) and distinct views, counted per child
    before joining so neither count is multiplied by the other."""
    dev = devices.select("user_id", "device_id").dropDuplicates().groupBy("user_id").agg(
        F.count("device_id").alias("device_count")
    )
    vw = distinct_views(views, "view_id", "user_id").groupBy("user_id").agg(F.count(F.lit(1)).alias("total_views"))
    return users.select("user_id", "email", "full_name", "subscription_type", "registration_date").join(
        dev, "user_id", "left"
    ).join(vw, "user_id", "left").select(
        "user_id", "email", "full_name", "subscription_type", "registration_date",
        _zero("device_count"), _zero("total_views"),
    )


def average_engagement(views: DataFrame) -> DataFrame:
    """Mean views per viewing user and the unweighted mean of per-user mean completion.

    Per-user means are fixed-scale decimals, so their average does not drift with the
    order of summation."""
    per_user = distinct_views(views, "view_id", "user_id", "viewed_percentage").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("viewed_percentage").alias("_s"),
        F.count("viewed_percentage").alias("_c"),
    )
    return per_user.agg(
        F.avg("_n").cast("double").alias("avg_views_per_user"),
        F.avg(exact_ratio("_s", "_c")).cast("double").alias("avg_completion"),
    )


AVERAGE_ENGAGEMENT_SQL = """
WITH v AS (SELECT DISTINCT * FROM viewing_history),
pu AS (SELECT user_id, count(*) AS n, avg(viewed_percentage::DECIMAL(18,0)) AS m FROM v GROUP BY user_id)
SELECT avg(n)::DOUBLE AS avg_views_per_user, avg(m)::DOUBLE AS avg_completion FROM pu
"""


def daily_activity(views: DataFrame, user_id: int | None = None) -> DataFrame:
    """Per user and calendar day of view start: views, total duration in seconds (NULL
    when no view has an end) and mean completion (0 when NULL or zero). Newest first."""
    if user_id is not None:
        views = views.where(F.col("user_id") == F.lit(user_id))
    v = distinct_views(views, "view_id", "user_id", "start_time", "end_time", "viewed_percentage")
    per_day = v.groupBy("user_id", F.to_date("start_time").alias("period_date")).agg(
        F.count(F.lit(1)).alias("view_count"),
        F.sum(F.timestamp_diff("MICROSECOND", F.col("start_time"), F.col("end_time"))).alias("_us"),
        F.sum("viewed_percentage").alias("_ps"),
        F.count("viewed_percentage").alias("_pn"),
    )
    mean = F.col("_ps").cast("double") / F.col("_pn").cast("double")
    return per_day.select(
        "user_id", "period_date", "view_count",
        (F.col("_us").cast("double") / 1_000_000.0).alias("total_duration_seconds"),
        F.coalesce(F.when(mean != 0, mean), F.lit(0.0)).alias("avg_completion"),
    ).orderBy("user_id", F.col("period_date").desc())


DAILY_ACTIVITY_SQL = """
WITH v AS (SELECT DISTINCT * FROM viewing_history)
SELECT user_id, CAST(start_time AS DATE) AS period_date, count(*) AS view_count,
       (sum(date_diff('microsecond', start_time, end_time)) / 1000000.0)::DOUBLE AS total_duration_seconds,
       coalesce(avg(viewed_percentage)::DOUBLE, 0.0) AS avg_completion
FROM v GROUP BY user_id, CAST(start_time AS DATE)
ORDER BY user_id, period_date DESC
"""


def monthly_stats(users: DataFrame, views: DataFrame, year: int = 2024, compat: bool = False) -> DataFrame:
    """Twelve rows for ``year``: month number and name, new users and views (zero-filled).

    The year filters are date ranges, so they reach the Parquet scans. ``compat``
    reproduces a month-only join that multiplies views by max(new users, 1).
    """
    spark = users.sparkSession
    lo, hi = f"{year}-01-01", f"{year + 1}-01-01"
    new_users = (
        users.where((F.col("registration_date") >= F.to_date(F.lit(lo))) & (F.col("registration_date") < F.to_date(F.lit(hi))))
        .select("user_id", F.month("registration_date").alias("month_num"))
        .dropDuplicates()
        .groupBy("month_num")
        .agg(F.count(F.lit(1)).alias("new_users"))
    )
    # Copies of a view are identical, so filtering before de-duplication is equivalent
    # and lets the range reach the scan (and prune month partitions when stored so).
    v = distinct_views(in_start_range(views, lo, hi), "view_id", "start_time")
    monthly_views = v.groupBy(F.month("start_time").alias("month_num")).agg(F.count(F.lit(1)).alias("total_views"))
    months = spark.createDataFrame(
        [(i + 1, name) for i, name in enumerate(MONTH_NAMES)], "month_num int, month_name string"
    )
    out = months.join(F.broadcast(new_users), "month_num", "left").join(F.broadcast(monthly_views), "month_num", "left")
    nu = F.coalesce("new_users", F.lit(0)).cast("long")
    tv = F.coalesce("total_views", F.lit(0)).cast("long")
    if compat:
        tv = tv * F.greatest(nu, F.lit(1).cast("long"))
    return out.select("month_num", "month_name", nu.alias("new_users"), tv.alias("total_views")).orderBy("month_num")


MONTHLY_STATS_SQL = """
WITH months AS (SELECT range::INT AS month_num FROM range(1, 13))
SELECT m.month_num, monthname(make_date(2024, m.month_num, 1)) AS month_name,
       (SELECT count(DISTINCT user_id) FROM users u
         WHERE year(u.registration_date) = 2024 AND month(u.registration_date) = m.month_num) AS new_users,
       (SELECT count(DISTINCT view_id) FROM viewing_history v
         WHERE year(v.start_time) = 2024 AND month(v.start_time) = m.month_num) AS total_views
FROM months m ORDER BY m.month_num
"""


# ---------------------------------------------------------------- per-device report

def device_activity(devices: DataFrame, users: DataFrame, views: DataFrame) -> DataFrame:
    """Per device with a known owner: owner name, views on it (whoever watched) and mean
    completion (2 places; NULL for unused devices)."""
    per_device = distinct_views(views, "view_id", "device_id", "viewed_percentage").groupBy("device_id").agg(
        F.count(F.lit(1)).alias("total_views"),
        F.sum("viewed_percentage").alias("_ps"),
        F.count("viewed_percentage").alias("_pn"),
    )
    owned = devices.join(users.select("user_id", F.col("full_name").alias("user_name")), "user_id")
    return owned.join(per_device, "device_id", "left").select(
        "device_id", "device_name", "device_type", "user_name", "app_version", "last_login_date",
        _zero("total_views"),
        round_ratio("_ps", "_pn", 2).alias("avg_completion"),
    ).orderBy(F.col("total_views").desc())


# ---------------------------------------------------------------- wide user row

def user_360(users: DataFrame, views: DataFrame, devices: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """One wide row per user: activity, devices, payments, favourite device and reviews.

    Every child is aggregated to one row per user before the joins; all joins are on
    user_id, so the aggregates share one hash partitioning."""
    vs = user_view_summary(views, devices).select(
        "user_id", "total_views", "_watch_us", "last_watch_date", "favorite_device"
    )
    dev = devices.groupBy("user_id").agg(F.count_if(F.col("is_active") == F.lit(True)).alias("active_device_count"))
    distinct_dev = devices.select("user_id", "device_id").dropDuplicates().groupBy("user_id").agg(
        F.count("device_id").alias("device_count")
    )
    pay = _count_by_user(payments, "payment_method_count")
    rev = _count_by_user(reviews, "review_count")
    out = (
        users.select("user_id", "full_name", "subscription_type")
        .join(vs, "user_id", "left")
        .join(dev, "user_id", "left")
        .join(distinct_dev, "user_id", "left")
        .join(pay, "user_id", "left")
        .join(rev, "user_id", "left")
    )
    return out.select(
        "user_id", "full_name", "subscription_type", _zero("total_views"),
        (F.col("_watch_us").cast("double") / 1_000_000.0).alias("total_watch_seconds"),
        "last_watch_date", _zero("active_device_count"), _zero("device_count"),
        _zero("payment_method_count"),
        F.coalesce("favorite_device", F.lit("No views")).alias("favorite_device"),
        _zero("review_count"),
    )


USER_360_SQL = """
WITH v AS (SELECT DISTINCT * FROM viewing_history),
ud AS (SELECT v.user_id, v.device_id, d.device_name, count(*) AS n
       FROM v JOIN devices d ON d.device_id = v.device_id GROUP BY v.user_id, v.device_id, d.device_name),
fav AS (SELECT user_id, device_name FROM (
          SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, device_id) AS rn FROM ud)
        WHERE rn = 1)
SELECT u.user_id, u.full_name, u.subscription_type,
       (SELECT count(*) FROM v WHERE v.user_id = u.user_id) AS total_views,
       (SELECT sum(date_diff('microsecond', start_time, end_time)) / 1000000.0
          FROM v WHERE v.user_id = u.user_id)::DOUBLE AS total_watch_seconds,
       (SELECT max(start_time) FROM v WHERE v.user_id = u.user_id) AS last_watch_date,
       (SELECT count(*) FROM devices d WHERE d.user_id = u.user_id AND d.is_active = true) AS active_device_count,
       (SELECT count(DISTINCT device_id) FROM devices d WHERE d.user_id = u.user_id) AS device_count,
       (SELECT count(*) FROM payment_methods p WHERE p.user_id = u.user_id) AS payment_method_count,
       coalesce((SELECT device_name FROM fav WHERE fav.user_id = u.user_id), 'No views') AS favorite_device,
       (SELECT count(*) FROM user_reviews r WHERE r.user_id = u.user_id) AS review_count
FROM users u
"""


def movie_months(views: DataFrame) -> DataFrame:
    """Views, viewers and mean completion per movie and month of ``views``, which have the column
    of their month. Each viewer's views are summed first, so a movie that very many watch is
    never gathered."""
    viewer = (
        distinct_views(views.where(F.col(START_MONTH).isNotNull()))
        .groupBy("movie_id", START_MONTH, "user_id")
        .agg(
            F.count(F.lit(1)).alias("views"),
            F.sum("viewed_percentage").alias("percent"),
            F.count("viewed_percentage").alias("known"),
        )
    )
    return viewer.groupBy("movie_id", START_MONTH).agg(
        F.sum("views").alias("total_views"),
        F.count(F.lit(1)).alias("viewers"),
        (F.sum("percent") / F.sum("known")).alias("avg_completion"),
    ).select("movie_id", "total_views", "viewers", "avg_completion", START_MONTH)
