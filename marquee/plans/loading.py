"""Jobs that load whole sources into empty tables, and jobs that tidy up accounts.

Each writes its tables to a fresh run folder and publishes them through a manifest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import accounts, changes
from marquee.operators.aggregates import movie_months
from marquee.operators.common import START_MONTH, distinct_views, with_start_month
from marquee.operators.integrity import AS_OF, REFUSED, conform, declared_defaults, judge_rows
from marquee.operators.keys import assign_keys, remap_keys
from marquee.plans.storage import publish, write_table
from marquee.schema import CHECKED_TABLES, PRIMARY_KEYS, SCHEMAS, load_order
from marquee.sources import files
from marquee.tables import load, new_run_dir, read_table, table_parts

FIGURES = "movie_months"


def load_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all base tables as CSV, load the files into empty tables, and return the refused
    rows with the constraint each breaks. Parents are loaded before the rows that refer to
    them; every judged table is written once and read by those that follow."""
    run = new_run_dir(spark, "load_exports")
    loaded, refused = {}, []
    for table in load_order(CHECKED_TABLES):
        files.write_csv(read_table(spark, data_dir, table), f"{run}/exports/{table}")
        rows = conform(files.read_csv(spark, f"{run}/exports/{table}", table), table, declared_defaults(table))
        rows = distinct_views(rows) if table == "viewing_history" else rows
        judged = spark.read.parquet(write_table(judge_rows(rows, table, loaded), f"{run}/judged/{table}"))
        loaded[table] = judged.where(F.col(REFUSED).isNull()).drop(REFUSED)
        refused.append(
            judged.where(F.col(REFUSED).isNotNull()).select(
                F.lit(table).alias("table_name"),
                F.col(PRIMARY_KEYS[table]).cast("string").alias("key_value"),
                F.col(REFUSED).alias("check_kind"),
            )
        )
    out = publish(spark, f"{run}/tables", {**loaded, "refused_rows": reduce(DataFrame.unionByName, refused)})
    return spark.read.parquet(out["refused_rows"])


def load_with_new_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load movies, devices and views under new ids and return the loaded views. The mappings
    from old to new ids are kept, and so are the views whose movie or device is missing."""
    db = load(spark, data_dir, "movies", "devices", "viewing_history")
    run = new_run_dir(spark, "load_with_new_ids")
    mappings, parents = {}, {}
    for table in ("movies", "devices"):
        key = PRIMARY_KEYS[table]
        rows = assign_keys(db[table].dropDuplicates([key]), ["created_at", key], "new_id")
        rows = spark.read.parquet(write_table(rows, f"{run}/numbered/{table}"))
        mappings[key] = rows.select(F.col(key).alias("source_id"), "new_id")
        parents[table] = rows.withColumn(key, F.col("new_id")).drop("new_id")
        parents[f"{table}_ids"] = mappings[key]
    views = distinct_views(db["viewing_history"]).drop("created_at")
    placed, skipped = remap_keys(views, mappings)
    numbered = assign_keys(placed.withColumnRenamed("view_id", "source_view_id"), ["start_time", "source_view_id"], "view_id")
    numbered = numbered.withColumn("created_at", declared_defaults("viewing_history")["created_at"]).select(
        "source_view_id", "view_id", "user_id", "movie_id", "device_id", "start_time", "end_time", "viewed_percentage", "created_at"
    )
    out = publish(spark, f"{run}/tables", {**parents, "viewing_history": numbered, "skipped_views": skipped})
    return spark.read.parquet(out["viewing_history"])


def merge_duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge accounts that share an address and return what moved from each merged one."""
    db = load(spark, data_dir, "users", *accounts.OWNED)
    run = new_run_dir(spark, "merge_duplicate_accounts")
    merged = spark.read.parquet(write_table(accounts.duplicate_accounts(db["users"]), f"{run}/merged_accounts"))
    tables, report = accounts.merge_accounts(db, merged)
    out = publish(spark, f"{run}/tables", {**tables, "moved_rows": report})
    return spark.read.parquet(out["moved_rows"])


def build_tier_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history of every user's tier."""
    db = load(spark, data_dir, "users", "subscription_changes")
    versions = accounts.tier_versions(db["users"], db["subscription_changes"])
    out = publish(spark, new_run_dir(spark, "build_tier_versions"), {"tier_versions": versions})
    return spark.read.parquet(out["tier_versions"])


def insert_views(spark: SparkSession, data_dir: str, cutoff: str = "2024-12-01 00:00:00") -> DataFrame:
    """Add the views that arrived at or after ``cutoff`` to the others as a batch of new rows.

    Publishes a version with the accepted views added, the refused ones beside them, and the last
    login of the devices used; returns the new id of each view, or why it was refused.
    """
    db = load(spark, data_dir, "users", "movies", "devices", "viewing_history")
    views = distinct_views(db["viewing_history"])
    arrived = F.col("created_at") >= F.to_timestamp_ntz(F.lit(cutoff))
    history = views.where(~arrived)
    run = new_run_dir(spark, "insert_views")
    judged = write_table(changes.insert_views({**db, "viewing_history": history}, views.where(arrived)), f"{run}/judged")
    judged = spark.read.parquet(judged)
    accepted = judged.where(F.col(REFUSED).isNull()).select(*SCHEMAS["viewing_history"].fieldNames())
    # The batch came out of the stored views, so these are written without it first.
    stored = write_table(history, f"{run}/history")
    publish(
        spark, f"{run}/tables",
        {
            "viewing_history": accepted,
            "refused_views": judged.where(F.col(REFUSED).isNotNull()),
            "devices": changes.touch_devices(db["devices"], accepted, AS_OF),
        },
        kept={"viewing_history": [stored]}, base=data_dir,
    )
    return judged.select("source_view_id", "view_id", REFUSED)


def refresh_movie_months(spark: SparkSession, data_dir: str, cutoff: str = "2024-12-01 00:00:00") -> DataFrame:
    """Bring the monthly figures of movies up to date with the views that arrived at or after
    ``cutoff``, and return those that changed.

    The figures are stored by month. Only months with new views are counted again, from the views
    of these months; the folders of the others are taken over. So the same views change nothing
    when they come again.
    """
    run = new_run_dir(spark, "refresh_movie_months")
    views = with_start_month(read_table(spark, data_dir, "viewing_history"))
    arrived = F.col("created_at") >= F.to_timestamp_ntz(F.lit(cutoff))
    by_month = {FIGURES: [START_MONTH]}
    publish(spark, f"{run}/before", {FIGURES: movie_months(views.where(~arrived))}, by_month)

    new = views.where(arrived & F.col(START_MONTH).isNotNull()).select("movie_id", START_MONTH).distinct()
    new = spark.read.parquet(write_table(new, f"{run}/arrived"))
    months = [r[0] for r in new.select(START_MONTH).distinct().collect()]  # as many as the calendar has
    touched = movie_months(views.where(F.col(START_MONTH).isin(months)))
    stored = table_parts(spark, f"{run}/before", FIGURES)
    names = {f"{START_MONTH}={month}" for month in months}
    others = [part for part in stored if part.rpartition("/")[2] not in names]
    path = publish(spark, f"{run}/after", {FIGURES: touched}, by_month, kept={FIGURES: others})[FIGURES]

    keys = ["movie_id", START_MONTH]
    before = spark.read.schema(touched.schema).parquet(f"{run}/before/{FIGURES}").select(*keys, F.col("total_views").alias("previous"))
    return (
        spark.read.schema(touched.schema).parquet(path)
        .join(new, keys, "left_semi")
        .join(before, keys, "left")
        .select(
            "movie_id", F.col(START_MONTH).alias("month"), F.coalesce("previous", F.lit(0)).cast("long").alias("previous_views"),
            "total_views", "viewers", "avg_completion",
        )
    )
