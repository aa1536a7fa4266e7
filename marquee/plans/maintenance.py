"""Jobs that change tables. Each job reads the tables under ``data_dir``, computes the new
tables with the operators, writes them to a fresh run folder under the shared work root
(published together through a manifest) and returns its report, read back from what it
wrote.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import changes as M
from marquee.operators import documents as N
from marquee.operators import integrity as C
from marquee.operators.common import START_MONTH, with_start_month
from marquee.operators.ranking import dedup_views as _dedup
from marquee.plans.storage import append_new_keys, append_rows, publish, split_months, write_manifest, write_table
from marquee.schema import CHECKED_TABLES, SCHEMAS
from marquee.sources import catalog_feed, files, reload
from marquee.tables import load, new_run_dir, path_exists, read_parts, read_table, table_parts, work_root

AS_OF = "2025-01-02 00:00:00"
ARCHIVE = "viewing_history_archive"


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def dedup_views(spark, data_dir):
    """Write the de-duplicated views to a new location and return them."""
    run = new_run_dir(spark, "dedup_views")
    clean = with_start_month(_dedup(_t(spark, data_dir, "viewing_history")))
    out = publish(spark, run, {"viewing_history": clean}, partition_by={"viewing_history": [START_MONTH]})
    return spark.read.parquet(out["viewing_history"]).select(*SCHEMAS["viewing_history"].fieldNames())


def archive_views(spark, data_dir, start="2024-04-01 00:00:00", end="2024-05-01 00:00:00"):
    """Move the views of a time range to the archive and return the new archive rows.

    They are added to the archive of ``data_dir``, if it has one, and continue its ids. Where the
    views are stored by month, only the months of the range are read and written again; others
    are taken over."""
    run = new_run_dir(spark, "archive_views")
    return publish_archived(spark, data_dir, run, start, end, AS_OF)


def publish_archived(spark, data_dir, run, start, end, as_of):
    touched, others = split_months(spark, table_parts(spark, data_dir, "viewing_history"), start, end)
    parts = table_parts(spark, data_dir, ARCHIVE)
    parts = parts if path_exists(spark, parts[0]) else []
    archive = read_parts(spark, ARCHIVE, parts) if parts else None
    rows, remaining = M.archive_views(read_parts(spark, "viewing_history", touched), archive, start, end, as_of)
    out = publish(
        spark, run, {"viewing_history": with_start_month(remaining), ARCHIVE: rows},
        {"viewing_history": [START_MONTH]}, kept={"viewing_history": others, ARCHIVE: parts}, base=data_dir,
    )
    return spark.read.parquet(out[ARCHIVE])


def subscription_log_dir(spark: SparkSession, data_dir: str) -> str:
    """The persistent subscription log kept for the tables under ``data_dir``."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{work_root(spark)}/marquee/subscription_log/{digest}"


def apply_subscription_changes(spark, data_dir, log_dir: str | None = None):
    """Apply tier requests: write the updated users and the rejects, and append to the
    subscription log only the rows whose change_id it does not hold yet, so a rerun of the
    same changes adds nothing twice. Returns the log rows of this batch of changes."""
    db = load(spark, data_dir, "users", "subscription_changes")
    log, users, rejected = M.apply_subscription_changes(db["users"], db["subscription_changes"])
    run = new_run_dir(spark, "apply_subscription_changes")
    out = publish(spark, run, {"users": users, "subscription_log_rows": log, "rejected_changes": rejected})
    rows = spark.read.parquet(out["subscription_log_rows"])
    log_dir = log_dir or subscription_log_dir(spark, data_dir)
    fresh = append_new_keys(spark.read.parquet(log_dir), rows, "change_id") if path_exists(spark, log_dir) else rows
    fresh.write.mode("append").parquet(log_dir)
    return rows


def subscription_receipts(spark, data_dir):
    db = load(spark, data_dir, "users", "subscription_changes")
    receipts, users, rejected = M.subscription_receipts(db["users"], db["subscription_changes"])
    run = new_run_dir(spark, "subscription_receipts")
    out = publish(spark, run, {"receipts": receipts, "users": users, "rejected_changes": rejected})
    return spark.read.parquet(out["receipts"])


def subscription_snapshot_diff(spark, data_dir):
    """Net changes between users before and after applying the change requests."""
    db = load(spark, data_dir, "users", "subscription_changes")
    after = M.tiers_after(db["users"], db["subscription_changes"])
    run = new_run_dir(spark, "subscription_snapshot_diff")
    after_path = write_table(after, f"{run}/users_after")
    return M.subscription_snapshot_diff(db["users"], spark.read.parquet(after_path), AS_OF, "snapshot_diff")


def register_signups(spark, data_dir):
    db = load(spark, data_dir, "users", "signups")
    accepted, rejected = M.register_signups(db["users"], db["signups"], AS_OF)
    run = new_run_dir(spark, "register_signups")
    out = publish(spark, run, {"accepted_signups": accepted, "rejected_signups": rejected})
    acc = spark.read.parquet(out["accepted_signups"])
    append_rows(spark, data_dir, f"{run}/users", {"users": M.new_user_rows(acc)})
    return acc


def catalog_ingest(spark, data_dir):
    """Ingest the feed: accepted rows are appended to movies, rejects written with a
    reason, and the source_key to movie_id mapping kept."""
    db = load(spark, data_dir, "catalog_raw", "movies")
    rows, rejected = catalog_feed.catalog_ingest(db["catalog_raw"], db["movies"])
    run = new_run_dir(spark, "catalog_ingest")
    out = publish(spark, run, {"ingested": rows, "rejected_feed_rows": rejected})
    ingested = spark.read.parquet(out["ingested"])
    new_movies = ingested.select(*[c for c in SCHEMAS["movies"].fieldNames() if c != "created_at"]).withColumn(
        "created_at", F.to_timestamp_ntz(F.lit(AS_OF))
    )
    source_keys = ingested.select("source_key", "movie_id")
    append_rows(spark, data_dir, f"{run}/catalog", {"movies": new_movies}, source_keys=source_keys)
    return ingested


def csv_round_trip(spark, data_dir):
    """Export reviews to CSV and read them back with the declared schema."""
    run = new_run_dir(spark, "csv_round_trip")
    files.write_csv(_t(spark, data_dir, "user_reviews"), f"{run}/user_reviews_csv")
    return files.read_csv(spark, f"{run}/user_reviews_csv", "user_reviews")


def json_round_trip(spark, data_dir):
    """Export users as JSON Lines with null fields and import them back by field name."""
    run = new_run_dir(spark, "json_round_trip")
    files.write_json(_t(spark, data_dir, "users"), f"{run}/users_json")
    return files.read_json(spark, f"{run}/users_json", "users")


def reload_tables(spark, data_dir):
    """Replace users with an exported-and-reloaded copy, empty every table that refers
    to it, write all tables parents first and publish them together."""
    db = load(spark, data_dir, *CHECKED_TABLES)
    run = new_run_dir(spark, "reload_tables")
    files.write_json(db["users"], f"{run}/incoming/users")
    replacement = files.read_json(spark, f"{run}/incoming/users", "users")
    plan = reload.reload_plan(db, {"users": replacement})
    out = publish(spark, f"{run}/tables", plan)
    return reload.row_counts({t: spark.read.parquet(p) for t, p in out.items()})


def integrity_report(spark, data_dir, strict: bool = False):
    """Write all violations; in strict mode fail, writing nothing, when any exist."""
    report = C.integrity_report(load(spark, data_dir, *CHECKED_TABLES), AS_OF)
    if strict and not report.isEmpty():
        raise C.IntegrityError("integrity violations found; nothing was written")
    run = new_run_dir(spark, "integrity_report")
    out = publish(spark, run, {"violations": report})
    return spark.read.parquet(out["violations"])


def grant_cards(spark, data_dir):
    db = load(spark, data_dir, "users", "viewing_history", "payment_methods")
    rows = M.grant_cards(db["users"], db["viewing_history"], db["payment_methods"], AS_OF)
    run = new_run_dir(spark, "grant_cards")
    return spark.read.parquet(append_rows(spark, data_dir, run, {"payment_methods": rows})["payment_methods"])


def update_user_tier(spark, data_dir, user_id: int = 1, tier: str = "premium"):
    users = M.update_user_tier(_t(spark, data_dir, "users"), user_id, tier)
    out = publish(spark, new_run_dir(spark, "update_user_tier"), {"users": users})
    return spark.read.parquet(out["users"]).select("user_id", "subscription_type")


def set_to_user_average(spark, data_dir):
    """Reset every out-of-range percentage to its viewer's average."""
    views = _t(spark, data_dir, "viewing_history")
    targets = views.where(~F.col("viewed_percentage").between(0, 100)).select("view_id", "user_id")
    report, updated = M.set_to_user_average(views, targets)
    out = publish(spark, new_run_dir(spark, "set_to_user_average"), {"changes": report, "viewing_history": updated})
    return spark.read.parquet(out["changes"])


def publish_deleted(spark, data_dir, run, marked):
    """Write tables with marked rows once, removed rows apart from those that stay. The new
    version has the latter; returns one row per removed key."""
    stay, written = {}, {}
    for name, rows in marked.items():
        path = f"{run}/{name}"
        rows.write.partitionBy(M.GONE).parquet(path)
        stay[name] = [p for p in [f"{path}/{M.GONE}=false"] if path_exists(spark, p)]
        written[name] = spark.read.schema(rows.schema).parquet(path)
    write_manifest(spark, run, stay, data_dir)
    return M.removed_rows(written)


def delete_unrated_movies(spark, data_dir):
    db = load(spark, data_dir, "movies", "viewing_history", "user_reviews")
    marked = M.mark_deleted(db, "movies", M.unrated_movies(db))
    return publish_deleted(spark, data_dir, new_run_dir(spark, "delete_unrated_movies"), marked)


def purge_inactive_users(spark, data_dir):
    db = load(spark, data_dir, "users", "devices", "payment_methods", "viewing_history", "user_reviews")
    marked = M.mark_deleted(db, "users", M.inactive_users(db))
    return publish_deleted(spark, data_dir, new_run_dir(spark, "purge_inactive_users"), marked)


def json_set(spark, data_dir):
    """Give every basic-tier user a PG-13 parental control setting."""
    users = _t(spark, data_dir, "users")
    edited = N.json_set(users, "parental_control", '{"enabled": true, "level": "pg13"}', F.col("subscription_type") == "basic")
    out = publish(spark, new_run_dir(spark, "json_set"), {"users": edited})
    return spark.read.parquet(out["users"]).select("user_id", "preferences")


def json_remove(spark, data_dir):
    """Drop the autoplay preference from every document."""
    edited = N.json_remove(_t(spark, data_dir, "users"), "autoplay", F.lit(True))
    out = publish(spark, new_run_dir(spark, "json_remove"), {"users": edited})
    return spark.read.parquet(out["users"]).select("user_id", "preferences")


def attach_preferences(spark, data_dir):
    """Write users with normalised documents and a report of invalid ones."""
    checked = N.attach_preferences(_t(spark, data_dir, "users"))
    run = new_run_dir(spark, "attach_preferences")
    out = publish(spark, run, {"preference_checks": checked.select("user_id", "preferences", "is_valid")})
    checks = spark.read.parquet(out["preference_checks"])
    publish(spark, f"{run}/tables", {
        "users": _t(spark, data_dir, "users").drop("preferences").join(checks.drop("is_valid"), "user_id", "left")
        .select(*SCHEMAS["users"].fieldNames()),
        "invalid_documents": checks.where(F.col("is_valid") == F.lit(False)).select("user_id"),
    })
    return checks


def sample_review_pairs(spark, data_dir, seed: int = 42):
    db = load(spark, data_dir, "users", "movies", "user_reviews")
    rows = M.sample_review_pairs(db["users"], db["movies"], db["user_reviews"], 0.1, 50, seed, AS_OF)
    run = new_run_dir(spark, "sample_review_pairs")
    return spark.read.parquet(append_rows(spark, data_dir, run, {"user_reviews": rows})["user_reviews"])
