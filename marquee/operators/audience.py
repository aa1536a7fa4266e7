"""Audience shifts: platforms, markets over time, viewers about to leave, and what reviews say."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import strip
from marquee.operators.common import dealt_out, distinct_views
from marquee.schema import TIERS

DEVICE_TYPE_NAMES = {"tv": "smarttv", "mobile": "phone"}


def device_type_mix(devices: DataFrame, views: DataFrame) -> DataFrame:
    """Per device type (spelling normalised) and month with views: devices used and views.

    Views are counted per device and month before they meet the devices, so a popular type
    or month never gathers in one task.
    """
    month = F.trunc(F.to_date("start_time"), "month")
    used = distinct_views(views, "view_id", "device_id", "start_time").groupBy("device_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("views")
    )
    text = F.lower(strip("device_type"))
    name = F.coalesce(*(F.when(text == old, new) for old, new in DEVICE_TYPE_NAMES.items()), text)
    return (
        used.join(devices.select("device_id", name.alias("device_type")), "device_id")
        .groupBy("device_type", "month")
        .agg(F.count(F.lit(1)).alias("active_devices"), F.sum("views").alias("total_views"))
    )


def _valid_on(day: Column, version: Column | None = None) -> Column:
    """Whether a version (the row by default) holds on a day; a NULL bound is open."""
    start, end = (F.col(c) if version is None else version[c] for c in ("valid_from_dttm", "valid_to_dttm"))
    return F.coalesce(start <= day, F.lit(True)) & F.coalesce(end >= day, F.lit(True))


def _order(value: str, version: Column | None = None) -> Column:
    """The lowest of these is of the version that starts last (a NULL start is the earliest), with
    the smallest value if several do."""
    start, own = (F.col(c) if version is None else version[c] for c in ("valid_from_dttm", value))
    return F.struct((-F.coalesce(F.unix_date(start), F.lit(-(1 << 31))).cast("long")).alias("start"), own.alias("value"))


def _leading(value: str) -> Column:
    """The value that counts among those of several versions."""
    return F.min(_order(value))["value"].alias(value)


def tier_history_at_date(tiers: DataFrame, countries: DataFrame, date: str = "2024-07-01") -> DataFrame:
    """Each user's tier and country on a date, NULL where a table has no version for it."""
    day = F.to_date(F.lit(date))
    tier, country = (
        versions.where(_valid_on(day)).groupBy("user_id").agg(_leading(value))
        for versions, value in ((tiers, "subscription_type"), (countries, "country_code"))
    )
    return tier.join(country, "user_id", "full")


def monthly_views_by_market(views: DataFrame, tiers: DataFrame, countries: DataFrame) -> DataFrame:
    """Views, viewers and mean completion per month, tier and country, as they were for the
    viewer on the day of each view.

    Views are dealt out by user and summed per day; each day then looks up its values in the
    list of the user's versions.
    """
    views = views.select("view_id", "user_id", "start_time", "viewed_percentage")
    rows = views.count()
    days = (
        dealt_out(distinct_views(dealt_out(views, rows, "view_id")), rows, "user_id")
        .groupBy("user_id", F.to_date("start_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("views"),
            F.sum("viewed_percentage").alias("percent"),
            F.count("viewed_percentage").alias("rated"),
        )
    )
    for versions, value in ((tiers, "subscription_type"), (countries, "country_code")):
        own = versions.groupBy("user_id").agg(F.collect_list(F.struct("valid_from_dttm", "valid_to_dttm", value)).alias("versions"))
        valid = F.filter("versions", lambda version: _valid_on(F.col("day"), version))
        found = F.array_min(F.transform(valid, lambda version: _order(value, version)))["value"]
        days = days.join(own, "user_id", "left").withColumn(value, F.when(F.col("day").isNotNull(), found)).drop("versions")
    market = ("month", "subscription_type", "country_code")
    sums = [F.sum(c).alias(c) for c in ("views", "percent", "rated")]
    return (
        days.withColumn("month", F.trunc("day", "month"))
        .groupBy(*market, "user_id").agg(*sums)
        .groupBy(*market).agg(*sums, F.count("user_id").alias("viewers"))
        .select(
            *market, F.col("views").alias("total_views"), "viewers",
            F.try_divide(F.col("percent").cast("double"), F.col("rated")).alias("avg_completion"),
        )
    )


def churn_candidates(
    users: DataFrame, views: DataFrame, tier_log: DataFrame, payments: DataFrame, cutoff: str = "2024-12-01 00:00:00"
) -> DataFrame:
    """Users whose last view is before ``cutoff`` and whose last tier change went down, one row
    for each of their payment methods (one with NULLs for none).

    ``tier_log`` has the applied changes, as ``apply_subscription_changes`` returns them.
    """
    last_view = views.groupBy("user_id").agg(F.max("start_time").alias("last_view_start"))
    change = ("old_subscription", "new_subscription", "changed_at")
    last_change = tier_log.groupBy("user_id").agg(F.max(F.struct("change_id", *change)).alias("last"))
    tiers = F.array(*map(F.lit, TIERS))  # from the lowest to the highest
    old, new = (F.array_position(tiers, F.col(c)) for c in change[:2])
    pay = ("payment_method_id", "method_type", "is_default", "expiry_date")
    return (
        users.select("user_id", "full_name", "email")
        .join(last_view.where(F.col("last_view_start") < F.to_timestamp_ntz(F.lit(cutoff))), "user_id")
        .join(last_change.select("user_id", *(f"last.{c}" for c in change)), "user_id")
        .where((new > 0) & (new < old))
        .join(payments.select("user_id", *pay), "user_id", "left")
    )


def review_sentiment_by_movie(reviews: DataFrame) -> DataFrame:
    """Reviews per movie, rating band and script of the text."""
    rating = F.col("rating")
    band = (
        F.when(~rating.between(1, 10), None)
        .when(rating >= 9, "masterpiece")
        .when(rating == 8, "excellent")
        .when(rating == 7, "very good")
        .when(rating == 6, "good")
        .when(rating == 5, "average")
        .when(rating < 5, "below average")
    )
    text = F.coalesce("review_text", F.lit(""))
    latin, cyrillic = (text.rlike(rf"[\p{{L}}&&\p{{Is{script}}}]") for script in ("Latin", "Cyrillic"))
    other = text.rlike(r"[\p{L}&&[^\p{IsLatin}\p{IsCyrillic}]]")
    script = (
        F.when(~latin & ~cyrillic & ~other, "none")
        .when(latin & ~cyrillic & ~other, "latin")
        .when(cyrillic & ~latin & ~other, "cyrillic")
        .when(~latin & ~cyrillic, "other")
        .otherwise("mixed")
    )
    return reviews.groupBy("movie_id", band.alias("rating_band"), script.alias("text_script")).agg(
        F.count(F.lit(1)).alias("review_count")
    )


def cohort_retention(users: DataFrame, views: DataFrame) -> DataFrame:
    """Per month of registration and later month with views: how many of the cohort watched.

    Views shrink to one row per user and month before they meet the users. The months with
    views, a calendar's worth, come to the driver to give cohorts that nobody of watched a row.
    """
    active = views.select("user_id", F.trunc("start_time", "month").alias("month")).distinct()
    months = [row["month"] for row in active.select("month").distinct().collect() if row["month"]]
    cohort = users.where("registration_date IS NOT NULL").select("user_id", F.trunc("registration_date", "month").alias("cohort_month"))
    watched = cohort.join(active, "user_id").groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_users"))
    calendar = F.array(*(F.lit(m) for m in months)).cast("array<date>")
    return (
        cohort.groupBy("cohort_month")
        .agg(F.count(F.lit(1)).alias("cohort_size"))
        .withColumn("month", F.explode(calendar))
        .where("month >= cohort_month")
        .join(watched, ["cohort_month", "month"], "left")
        .na.fill(0, ["active_users"])
        .select(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
            "cohort_size",
            "active_users",
            (F.col("active_users") / F.col("cohort_size")).alias("retention"),
        )
    )
