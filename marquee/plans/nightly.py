"""The nightly refresh: one chained job over the day's feeds.

Steps, each reading the tables the previous step wrote (which also cuts the lineage, so
the plan of a late step does not carry every earlier step):

1. load the catalogue feed and the sign-ups into movies and users;
2. check integrity of the base tables and write the violations;
3. de-duplicate the views and move the oldest month to the archive;
4. apply the day's tier change requests and write the audit log;
5. stamp devices used by newly arrived views;
6. rebuild the movie scorecard and the wide user table.

Returns one row per written table with its row count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import aggregates as A
from marquee.operators import changes as M
from marquee.operators import integrity as C
from marquee.operators.common import START_MONTH, with_start_month
from marquee.operators.ranking import dedup_views
from marquee.plans.maintenance import publish_archived
from marquee.plans.storage import append_rows, publish, published
from marquee.schema import CHECKED_TABLES, SCHEMAS
from marquee.sources import catalog_feed
from marquee.tables import load, new_run_dir, read_table

AS_OF = "2025-01-02 00:00:00"


def _step(spark: SparkSession, run: str, name: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    paths = publish(spark, f"{run}/{name}", tables)
    return {t: spark.read.parquet(p) for t, p in paths.items()}


def nightly_refresh(
    spark: SparkSession, data_dir: str, as_of: str = AS_OF,
    archive_start: str = "2024-01-01 00:00:00", archive_end: str = "2024-02-01 00:00:00",
    arrived_since: str = "2024-12-01 00:00:00",
) -> DataFrame:
    run = new_run_dir(spark, "nightly_refresh")
    db = load(spark, data_dir, *CHECKED_TABLES, "subscription_changes", "signups", "catalog_raw")
    ts = F.to_timestamp_ntz(F.lit(as_of))
    written: dict[str, dict[str, DataFrame]] = {}

    ingested, feed_rejects = catalog_feed.catalog_ingest(db["catalog_raw"], db["movies"])
    accepted, signup_rejects = M.register_signups(db["users"], db["signups"], as_of)
    new_movies = ingested.select(*[c for c in SCHEMAS["movies"].fieldNames() if c != "created_at"]).withColumn("created_at", ts)
    append_rows(
        spark, data_dir, f"{run}/load", {"movies": new_movies, "users": M.new_user_rows(accepted)},
        rejected_feed_rows=feed_rejects, rejected_signups=signup_rejects,
    )
    loaded = written["load"] = published(spark, f"{run}/load")
    tables = {**db, "movies": loaded["movies"], "users": loaded["users"]}

    written["integrity"] = _step(spark, run, "integrity", {
        "violations": C.integrity_report({t: tables[t] for t in CHECKED_TABLES}, as_of)
    })

    # Written once, by month; the archive then takes its month out and leaves the others.
    cleaned = f"{run}/clean_views"
    publish(
        spark, cleaned, {"viewing_history": with_start_month(dedup_views(tables["viewing_history"]))},
        {"viewing_history": [START_MONTH]},
    )
    clean = read_table(spark, cleaned, "viewing_history")
    publish_archived(spark, cleaned, f"{run}/views", archive_start, archive_end, as_of)
    written["views"] = published(spark, f"{run}/views")
    tables["viewing_history"] = written["views"]["viewing_history"]

    log, users, change_rejects = M.apply_subscription_changes(tables["users"], db["subscription_changes"])
    tiers = _step(spark, run, "tiers", {"users": users, "subscription_log": log, "rejected_changes": change_rejects})
    written["tiers"] = tiers
    tables["users"] = tiers["users"]

    arrived = clean.where(F.col("created_at") >= F.to_timestamp_ntz(F.lit(arrived_since)))
    dev = _step(spark, run, "devices", {"devices": M.touch_devices(tables["devices"], arrived, as_of)})
    written["devices"] = dev
    tables["devices"] = dev["devices"]

    written["reports"] = _step(spark, run, "reports", {
        "movie_scorecard": A.movie_scorecard(tables["movies"], tables["viewing_history"], tables["user_reviews"]),
        "user_360": A.user_360(tables["users"], tables["viewing_history"], tables["devices"],
                               tables["payment_methods"], tables["user_reviews"]),
    })

    counts = [
        df.select(F.lit(step).alias("step"), F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for step, group in written.items() for name, df in group.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), counts)
