"""Joins and subqueries: semi and anti joins, quantified comparison, correlated counts and
interval joins over versioned tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.common import broadcast_if_small, distinct_views


def payments_for_tier(payments: DataFrame, users: DataFrame, tier: str = "basic") -> DataFrame:
    """Payment methods of users on ``tier`` (exact), with owner names, by name.

    The IN subquery folds into the join because user_id is the users key.
    """
    owners = users.where(F.col("subscription_type") == tier).select("user_id", "full_name")
    return (
        payments.join(owners, "user_id")
        .select("payment_method_id", "full_name", "method_type", "card_last_digits")
        .orderBy("full_name")
    )


def _active_owners(devices: DataFrame) -> DataFrame:
    return devices.where(F.col("is_active") == F.lit(True)).select("user_id")


def users_with_active_device(users: DataFrame, devices: DataFrame) -> DataFrame:
    """Users owning at least one device flagged active (a NULL flag is not active)."""
    return (
        users.join(_active_owners(devices), "user_id", "left_semi")
        .select("user_id", "full_name", "email", "subscription_type")
        .orderBy("full_name")
    )


def users_without_active_device(users: DataFrame, devices: DataFrame) -> DataFrame:
    """Users with no active device, users without any device included."""
    return users.join(_active_owners(devices), "user_id", "left_anti").select("user_id", "full_name", "email")


USERS_WITHOUT_ACTIVE_DEVICE_SQL = """
SELECT u.user_id, u.full_name, u.email
FROM users u
LEFT JOIN (SELECT DISTINCT user_id FROM devices WHERE is_active = true) d ON d.user_id = u.user_id
WHERE d.user_id IS NULL
"""


def movies_rated_above_all(movies: DataFrame, director_like: str = "%beaudine%") -> DataFrame:
    """Movies rated above every rating of the movies whose director matches a pattern.

    ``rating > ALL (set)`` is TRUE for an empty set (even for a NULL rating) and never TRUE
    when the set holds a NULL. The set is reduced to one scalar subquery (size, NULL
    count, maximum) that runs once; no join or product with the movies is needed.
    """
    # An array, unlike a struct, is not pruned per element, so its three uses share one
    # subquery execution.
    stats = movies.where(F.col("director").like(director_like)).select(
        F.array(
            F.count(F.lit(1)).cast("decimal(20,1)"),
            F.count_if(F.col("imdb_rating").isNull()).cast("decimal(20,1)"),
            F.max("imdb_rating").cast("decimal(20,1)"),
        )
    ).scalar()
    n, nulls, top = stats[0], stats[1], stats[2]
    keep = (n == 0) | ((nulls == 0) & (F.col("imdb_rating") > top))
    return (
        movies.where(keep)
        .select("movie_id", "title", "director", "imdb_rating", "release_year")
        .orderBy(F.col("imdb_rating").desc())
    )


MOVIES_RATED_ABOVE_ALL_DAR_SQL = """
SELECT movie_id, title, director, imdb_rating, release_year
FROM movies
WHERE imdb_rating > ALL (SELECT imdb_rating FROM movies WHERE director LIKE '%dar%')
   OR NOT EXISTS (SELECT 1 FROM movies WHERE director LIKE '%dar%')
ORDER BY imdb_rating DESC
"""


def user_activity_counts(users: DataFrame, devices: DataFrame, views: DataFrame, tier: str = "premium") -> DataFrame:
    """For users of ``tier``: device count, view count and latest view start.

    Each child is aggregated before the join, so no user row is multiplied.
    """
    members = users.where(F.col("subscription_type") == tier)
    dev = devices.groupBy("user_id").agg(F.count(F.lit(1)).alias("devices_count"))
    vw = distinct_views(views, "view_id", "user_id", "start_time").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_views"), F.max("start_time").alias("last_watch_date")
    )
    return (
        members.join(dev, "user_id", "left")
        .join(vw, "user_id", "left")
        .select(
            "user_id", "full_name", "email", "subscription_type", "registration_date",
            F.coalesce("devices_count", F.lit(0)).cast("long").alias("devices_count"),
            F.coalesce("total_views", F.lit(0)).cast("long").alias("total_views"),
            "last_watch_date",
        )
        .orderBy("full_name")
    )


# A key with more versions than this on either side is joined through time buckets.
HOT_KEY_ROWS = 10_000


def _merge_pairs(joined: DataFrame, key: str, l_attrs, r_attrs, start: str, end: str) -> DataFrame:
    lo = F.greatest("_ls", "_rs")
    hi = F.least("_le", "_re")
    out = joined.select(key, *l_attrs, *r_attrs, lo.alias(start), hi.alias(end), *(
        [c for c in ("_bucket", "_from_bucket") if c in joined.columns]
    ))
    return out.where(F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(start) <= F.col(end)))


def _bucket_of(d: Column, days: int) -> Column:
    return F.floor(F.datediff(d, F.lit("1970-01-01").cast("date")) / days).cast("long")


def _explode_buckets(df: DataFrame, s: str, e: str, lo_all, hi_all, days: int) -> DataFrame:
    """Copy each row into every time bucket that the merged start of one of its pairs
    can fall into: from its own start (or the earliest start anywhere) to its own end
    (or the latest start anywhere), since a merged start is always some row's start."""
    lo = F.greatest(F.coalesce(F.col(s), F.lit(lo_all)), F.lit(lo_all))
    hi = F.least(F.coalesce(F.col(e), F.lit(hi_all)), F.lit(hi_all))
    buckets = F.when(lo <= hi, F.sequence(_bucket_of(lo, days), _bucket_of(hi, days))).otherwise(
        F.array().cast("array<bigint>")
    )
    return df.withColumn("_bucket", F.explode(buckets))


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: str = "user_id",
    start: str = "valid_from_dttm",
    end: str = "valid_to_dttm",
    hot_key_rows: int = HOT_KEY_ROWS,
    bucket_days: int = 7,
) -> DataFrame:
    """Merge two versioned tables: every same-key pair of closed ranges that overlap.

    The merged range runs from the later start to the earlier end, where a NULL bound is
    ignored in favour of the other one. Pairs whose merged bounds are NULL or inverted are
    dropped; inputs are not validated, so inverted or overlapping versions join as they are.

    Ordinary keys use an equi-join on ``key`` with a residual overlap test. Keys with more
    than ``hot_key_rows`` versions on a side would make that join compare all of their
    pairs in one place, so they are joined on (key, week bucket) instead: each version is
    copied into the buckets its pairs' merged start can fall into, and a pair is kept only
    in the bucket of its merged start, so every pair is produced exactly once.
    """
    l_attrs = [c for c in left.columns if c not in (key, start, end)]
    r_attrs = [c for c in right.columns if c not in (key, start, end)]
    lft = left.select(key, *l_attrs, F.col(start).alias("_ls"), F.col(end).alias("_le"))
    rgt = right.select(key, *r_attrs, F.col(start).alias("_rs"), F.col(end).alias("_re"))
    sizes = lft.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).unionByName(
        rgt.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    )
    hot = sizes.where(F.col("_n") > hot_key_rows).select(key).distinct()
    if hot.isEmpty():
        return _merge_pairs(lft.join(rgt, key), key, l_attrs, r_attrs, start, end)

    hot_keys = broadcast_if_small(hot)
    normal = _merge_pairs(
        lft.join(hot_keys, key, "left_anti").join(rgt.join(hot_keys, key, "left_anti"), key),
        key, l_attrs, r_attrs, start, end,
    )
    hl, hr = lft.join(hot_keys, key, "left_semi"), rgt.join(hot_keys, key, "left_semi")
    bounds = hl.select(F.col("_ls").alias("_s")).unionByName(hr.select(F.col("_rs").alias("_s"))).agg(
        F.min("_s"), F.max("_s")
    ).first()
    if bounds[0] is None:
        return normal
    lo_all, hi_all = bounds[0], bounds[1]
    paired = _explode_buckets(hl, "_ls", "_le", lo_all, hi_all, bucket_days).join(
        _explode_buckets(hr, "_rs", "_re", lo_all, hi_all, bucket_days), [key, "_bucket"]
    )
    hot_pairs = _merge_pairs(paired, key, l_attrs, r_attrs, start, end).where(
        F.col("_bucket") == _bucket_of(F.col(start), bucket_days)
    ).drop("_bucket")
    return normal.unionByName(hot_pairs)


def attributes_on_date(
    left: DataFrame, right: DataFrame, on: str = "2025-01-02", key: str = "user_id",
    start: str = "valid_from_dttm", end: str = "valid_to_dttm",
) -> DataFrame:
    """Each key's attributes from two versioned tables on one date: the rows of the merged
    history (see ``interval_join``) whose range holds the date.

    Each side is first filtered to versions that can hold the date (a NULL bound is
    open), so the filters reach the scans and only those versions are shuffled; the exact
    merged-range test is applied after the join."""
    d = F.to_date(F.lit(on))

    def may_hold(df: DataFrame, s: str, e: str) -> DataFrame:
        return df.where(F.coalesce(F.col(start) <= d, F.lit(True)) & F.coalesce(F.col(end) >= d, F.lit(True))).select(
            *[c for c in df.columns if c not in (start, end)], F.col(start).alias(s), F.col(end).alias(e)
        )

    pairs = may_hold(left, "_ls", "_le").join(may_hold(right, "_rs", "_re"), key)
    lo, hi = F.greatest("_ls", "_rs"), F.least("_le", "_re")
    return pairs.where((lo <= d) & (hi >= d)).drop("_ls", "_le", "_rs", "_re").withColumn("on_date", d)


ATTRIBUTES_ON_DATE_SQL = """
SELECT t.user_id, t.subscription_type, c.country_code, DATE '2025-01-02' AS on_date
FROM tier_versions t JOIN country_versions c ON t.user_id = c.user_id
WHERE greatest(t.valid_from_dttm, c.valid_from_dttm) <= DATE '2025-01-02'
  AND least(t.valid_to_dttm, c.valid_to_dttm) >= DATE '2025-01-02'
"""
