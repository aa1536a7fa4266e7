"""Accounts over time: duplicate accounts, tier histories and devices in use at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import email_like, strip
from marquee.operators.common import broadcast_if_small, distinct_views
from marquee.schema import OPEN_END, PRIMARY_KEYS, TIERS

OWNED = ("devices", "payment_methods", "viewing_history", "user_reviews")


def duplicate_accounts(users: DataFrame) -> DataFrame:
    """(user_id, kept_user_id) of accounts to merge: their address, without outer white space
    and in lower case, is that of an account with a lower id. Malformed addresses never match."""
    address = F.lower(strip("email"))
    valid = users.select("user_id", address.alias("address")).where(email_like("address"))
    kept = valid.groupBy("address").agg(F.min("user_id").alias("kept_user_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return valid.join(kept, "address").where("user_id != kept_user_id").select("user_id", "kept_user_id")


def merge_accounts(db: dict[str, DataFrame], merged: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Merge each account of ``merged`` (user_id, kept_user_id) into the one kept.

    Returns (users without the merged accounts and the tables they own rows in, with
    user_id changed; one row per merged account with the number of rows moved from each)."""
    merged = broadcast_if_small(merged)
    tables, report = {"users": db["users"].join(merged, "user_id", "left_anti")}, merged
    for name in OWNED:
        rows = db[name]
        moved = rows.join(merged, "user_id", "left").withColumn("user_id", F.coalesce("kept_user_id", "user_id"))
        tables[name] = moved.select(*rows.columns)
        own = rows.select(PRIMARY_KEYS[name], "user_id").join(merged, "user_id", "left_semi")
        own = distinct_views(own) if name == "viewing_history" else own
        column = "moved_views" if name == "viewing_history" else f"moved_{name.removeprefix('user_')}"
        report = report.join(own.groupBy("user_id").agg(F.count(F.lit(1)).alias(column)), "user_id", "left")
    return tables, report.na.fill(0)


def tier_versions(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Each user's tier over time as closed date ranges without overlaps or gaps.

    The stored tier holds from registration on, unless a change is dated that day or before.
    The last valid change of a day sets the tier from that day on. Ranges that follow one
    another with the same tier are one. A user's changes are first reduced to one per day,
    so the window over a user stays small.
    """
    days = (
        changes.where(F.col("new_subscription").isin(*TIERS))
        .groupBy("user_id", F.to_date("requested_at").alias("day"))
        .agg(F.max_by("new_subscription", "change_id").alias("tier"))
        .join(users.select("user_id"), "user_id", "left_semi")
    )
    first = days.groupBy("user_id").agg(F.min("day").alias("first_change"))
    start = users.join(first, "user_id", "left").where(
        F.col("subscription_type").isNotNull() & ~F.coalesce(F.col("first_change") <= F.col("registration_date"), F.lit(False))
    )
    periods = start.select("user_id", F.col("registration_date").alias("day"), F.col("subscription_type").alias("tier"))
    in_order = Window.partitionBy("user_id").orderBy(F.col("day").asc_nulls_first())
    before = F.lag("tier").over(in_order)
    new = periods.unionByName(days).withColumn("before", before).where("before IS NULL OR before != tier")
    return new.select(
        "user_id",
        F.col("tier").alias("subscription_type"),
        F.col("day").alias("valid_from_dttm"),
        F.coalesce(F.date_sub(F.lead("day").over(in_order), 1), F.lit(OPEN_END).cast("date")).alias("valid_to_dttm"),
    )


def concurrent_devices(views: DataFrame) -> DataFrame:
    """Per user, the most devices in use at one moment and the first such moment.

    A device is in use from the start of a view up to its end. Views are cut at midnight, so
    a heavy user's days are counted in different tasks; views that never end or do not last
    are left out.
    """
    day = F.col("day").cast("timestamp_ntz")
    pieces = (
        views.where("end_time > start_time")
        .select("user_id", "device_id", "start_time", "end_time", F.explode(F.expr("sequence(to_date(start_time), to_date(end_time))")).alias("day"))
        .select(
            "user_id", "device_id", "day",
            F.greatest("start_time", day).alias("since"),
            F.least("end_time", F.date_add("day", 1).cast("timestamp_ntz")).alias("until"),
        )
        .where("until > since")
        .distinct()
    )
    # A view opens a spell of its device unless an earlier one still runs; it adds one device
    # from its start, or from the end of the spell so far, up to its own end.
    earlier = Window.partitionBy("user_id", "day", "device_id").orderBy("since", "until").rowsBetween(Window.unboundedPreceding, -1)
    added = pieces.withColumn("since", F.greatest("since", F.max("until").over(earlier))).where("until > since")
    steps = added.select("user_id", "day", F.expr("inline(array(struct(since AS at, 1 AS step), struct(until AS at, -1 AS step)))"))
    steps = steps.groupBy("user_id", "day", "at").agg(F.sum("step").alias("step"))
    so_far = Window.partitionBy("user_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    in_use = steps.withColumn("devices", F.sum("step").over(so_far))
    first = in_use.groupBy("user_id", "devices").agg(F.min("at").alias("at"))
    return first.groupBy("user_id").agg(F.max("devices").alias("peak_devices"), F.max_by("at", "devices").alias("first_peak_at"))


def connected_groups(links: DataFrame) -> DataFrame:
    """(member, root) for each node of ``links`` (a, b), root being the lowest node that links lead
    to; roots themselves have no row.

    Every turn ties the neighbours of a node to the lowest of them, first the higher ones, then
    the lower ones, until each group is a star around its lowest node. The number of turns
    grows with the logarithm of the longest chain, and links never become more.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("member"), F.least("a", "b").alias("root")).distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("member", "root"))).first()
        if state == before:
            return links
        before = state
        both = links.selectExpr("inline(array(struct(member AS node, root AS other), struct(root AS node, member AS other)))")
        lowest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("lowest"))
        higher = both.where("other > node").join(lowest, "node").select(F.col("other").alias("member"), F.col("lowest").alias("root"))
        higher = higher.distinct().checkpoint()
        lowest = higher.groupBy("member").agg(F.min("root").alias("lowest"))
        lower = higher.join(lowest, "member").where("root != lowest").select(F.col("root").alias("member"), F.col("lowest").alias("root"))
        links = lower.unionByName(lowest.withColumnRenamed("lowest", "root")).distinct().checkpoint()


def linked_accounts(views: DataFrame) -> DataFrame:
    """Groups of users who watch on the same devices, directly or through other users.

    A user is at home on a device if their views there start at two or more different times.
    Users of a device are linked to its lowest user id only, so a device that very many
    share gives one link each, not one for every two.
    """
    home = views.groupBy("user_id", "device_id").agg(F.min("start_time").alias("first"), F.max("start_time").alias("last"))
    home = home.where("first < last").select("user_id", "device_id").checkpoint()
    lowest = home.groupBy("device_id").agg(F.min("user_id").alias("b"))
    groups = connected_groups(home.join(lowest, "device_id").select(F.col("user_id").alias("a"), "b"))
    sizes = groups.groupBy("root").agg((F.count(F.lit(1)) + 1).alias("group_size"))
    members = groups.unionByName(sizes.select(F.col("root").alias("member"), "root"))
    return members.join(sizes, "root").select(F.col("member").alias("user_id"), F.col("root").alias("group_id"), "group_size")
