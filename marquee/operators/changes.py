"""Table changes without transactions: each operator returns the new tables (and a
report of what changed) instead of mutating storage. Callers write the results to new
locations and publish them together (see ``marquee.plans.storage``).

Row triggers and cursors become set-based jobs over a batch of changes.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.numeric import round_ratio_int
from marquee.functions.text import email_like
from marquee.functions.time import as_of_date, as_of_ts
from marquee.operators.common import broadcast_if_small, distinct_views, in_start_range, scalar
from marquee.operators.integrity import REFUSED, conform, declared_defaults, judge_rows
from marquee.operators.keys import assign_keys, max_key, previous_in_order
from marquee.schema import FOREIGN_KEYS, PRIMARY_KEYS, TIERS, dependants, load_order

AS_OF = "2025-01-02 00:00:00"

# Review texts drawn by the review sampler.
REVIEW_PHRASES = (
    "Would watch it again",
    "Good company for a rainy evening",
    "The second half drags",
    "Not for me",
    "Well acted, thin story",
)

TEMP_PASSWORD_HASH = "temp_password_hash"


# ---------------------------------------------------------------- generic updates

def update_where(df: DataFrame, cond: Column, assignments: dict[str, Column]) -> DataFrame:
    """UPDATE ... SET ... WHERE: rows where ``cond`` is TRUE take the new values; right-hand
    sides see the old row; FALSE or NULL conditions leave the row unchanged."""
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def update_user_tier(users: DataFrame, user_id: int = 1, tier: str = "premium") -> DataFrame:
    """Set one user's subscription tier, leaving every other row unchanged."""
    return update_where(users, F.col("user_id") == F.lit(user_id), {"subscription_type": F.lit(tier)})


def insert_rows(
    db: dict[str, DataFrame], rows: DataFrame, table: str, as_of: str = AS_OF
) -> tuple[DataFrame, DataFrame]:
    """Insert rows with declared types and defaults into a table of ``db``, which also has the
    tables it refers to. Rows without a key get consecutive keys after the current maximum.

    Returns (the table with the rows that keep all constraints, the refused rows with the
    reason in ``refused_for``)."""
    key, existing = PRIMARY_KEYS[table], db[table]
    if key not in rows.columns:
        rows = assign_keys(rows, [F.monotonically_increasing_id()], key, max_key(existing, key))
    judged = judge_rows(conform(rows, table, declared_defaults(table, as_of)), table, db, as_of, existing)
    return existing.unionByName(judged.where(F.col(REFUSED).isNull()).drop(REFUSED)), judged.where(F.col(REFUSED).isNotNull())


def insert_views(db: dict[str, DataFrame], batch: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Check a batch of new views against the constraints, and number those that may be added.

    ``batch`` has the ids of its source in ``view_id``; its ``created_at`` becomes the ``as_of``
    time. Returns the rows as they go into the table, with ``source_view_id`` and the reason of
    refusal in ``refused_for``. Accepted views get ids after the highest in ``db``, in the order of
    start_time and source id, without gaps; refused ones have none.
    """
    table = "viewing_history"
    rows = conform(batch.drop("created_at"), table, declared_defaults(table, as_of))
    judged = judge_rows(rows, table, db, as_of).withColumnRenamed("view_id", "source_view_id").checkpoint()
    accepted = judged.where(F.col(REFUSED).isNull())
    accepted = assign_keys(accepted, ["start_time", "source_view_id"], "view_id", max_key(db[table], "view_id"))
    refused = judged.where(F.col(REFUSED).isNotNull()).withColumn("view_id", F.lit(None).cast("long"))
    return accepted.unionByName(refused)


# ---------------------------------------------------------------- viewing history

def set_to_user_average(views: DataFrame, targets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Set targeted views' percentage to the viewer's mean over all distinct views before
    the update (targets included), rounded half away from zero.

    ``targets`` holds (view_id, user_id); a target applies only where both match a view.
    Returns (report of applied targets, updated views).
    """
    t = targets.select("view_id", "user_id").distinct()
    dv = distinct_views(views, "view_id", "user_id", "viewed_percentage")
    applied = dv.join(t, ["view_id", "user_id"])
    # Sums per user are taken task by task before they meet the targets, so a user with
    # very many views is never gathered.
    means = dv.groupBy("user_id").agg(F.sum("viewed_percentage").alias("_s"), F.count("viewed_percentage").alias("_c"))
    report = applied.join(means, "user_id").select(
        "view_id", "user_id", F.col("viewed_percentage").alias("old_percentage"),
        round_ratio_int("_s", "_c").alias("new_percentage"),
    )
    changes = report.select("view_id", "user_id", "new_percentage")
    updated = views.join(broadcast_if_small(changes), ["view_id", "user_id"], "left").withColumn(
        "viewed_percentage", F.coalesce("new_percentage", "viewed_percentage")
    ).select(*views.columns)
    return report, updated


def archive_views(
    views: DataFrame, archive: DataFrame | None, start: str, end: str, as_of: str = AS_OF
) -> tuple[DataFrame, DataFrame]:
    """Move distinct views with ``start <= start_time < end`` to the archive.

    Returns (new archive rows, remaining views). Archive ids continue after the existing
    archive's maximum with no gaps. ``start >= end`` is rejected before anything runs.
    """
    if datetime.fromisoformat(str(start)) >= datetime.fromisoformat(str(end)):
        raise ValueError(f"archive range is empty: start {start} is not before end {end}")
    lo, hi = F.to_timestamp_ntz(F.lit(start)), F.to_timestamp_ntz(F.lit(end))
    inside = (F.col("start_time") >= lo) & (F.col("start_time") < hi)
    # Copies of a view are identical, so each half is filtered before de-duplication;
    # the moved half then reads only the months of the range.
    moved = distinct_views(in_start_range(views, start, end)).select(
        "view_id", "user_id", "movie_id", "device_id", "start_time", "end_time"
    )
    start_after = 0 if archive is None else max_key(archive, "archive_id")
    rows = assign_keys(moved, ["view_id"], "archive_id", start_after).select(
        "archive_id", "view_id", "user_id", "movie_id", "device_id", "start_time", "end_time",
        as_of_ts(as_of).alias("archived_at"),
    )
    remaining = distinct_views(views.where(~F.coalesce(inside, F.lit(False))))
    return rows, remaining


ARCHIVE_VIEWS_SQL = """
SELECT (row_number() OVER (ORDER BY view_id))::BIGINT AS archive_id, view_id, user_id, movie_id, device_id,
       start_time, end_time, TIMESTAMP '2025-01-02 00:00:00' AS archived_at
FROM (SELECT DISTINCT * FROM viewing_history)
WHERE start_time >= TIMESTAMP '2024-04-01 00:00:00' AND start_time < TIMESTAMP '2024-05-01 00:00:00'
"""


def renumber_new_views(views: DataFrame, cutoff: str = "2024-12-01 00:00:00") -> DataFrame:
    """Consecutive ids for views that arrived at or after ``cutoff``, after the largest
    existing view_id, in (start_time, view_id) order."""
    dv = distinct_views(views, "view_id", "start_time", "created_at")
    is_new = F.col("created_at") >= F.to_timestamp_ntz(F.lit(cutoff))
    start_after = max_key(dv.where(~is_new), "view_id")
    fresh = dv.where(is_new).select("view_id", "start_time")
    return assign_keys(fresh, ["start_time", "view_id"], "new_view_id", start_after).select("view_id", "new_view_id")


RENUMBER_NEW_VIEWS_SQL = """
WITH v AS (SELECT DISTINCT view_id, start_time, created_at FROM viewing_history)
SELECT view_id,
       ((SELECT coalesce(max(view_id), 0) FROM v WHERE created_at < TIMESTAMP '2024-12-01 00:00:00')
        + row_number() OVER (ORDER BY start_time, view_id))::BIGINT AS new_view_id
FROM v WHERE created_at >= TIMESTAMP '2024-12-01 00:00:00'
"""


# ---------------------------------------------------------------- cascading deletes

GONE = "gone"


def mark_deleted(db: dict[str, DataFrame], table: str, doomed: DataFrame) -> dict[str, DataFrame]:
    """``table`` and the tables that refer to it, each with the column ``gone``: TRUE for the
    ``doomed`` rows and, following every cascading reference, for rows that point at deleted ones.

    Rows that refer to parents which never existed stay. Each table's rows are marked in one
    pass, by joins with the removed parent keys, so a caller that writes the result once has
    both the new table and what was removed.
    """
    pk = PRIMARY_KEYS[table]
    order = load_order(dependants({table}) & set(db))
    # Keys that other tables refer to are written down once, not found again for each table.
    removed_keys = {table: doomed.select(pk).distinct().checkpoint()}
    marked = {}
    for child in [table, *order]:
        references = [(col, parent) for c, col, parent, _ in FOREIGN_KEYS if c == child and parent in removed_keys]
        rows = db[child].withColumn(GONE, F.lit(False))
        for col, parent in references if child != table else [(pk, table)]:
            gone = removed_keys[parent].select(F.col(PRIMARY_KEYS[parent]).alias(col), F.lit(True).alias("_hit"))
            rows = rows.join(broadcast_if_small(gone), col, "left")
            rows = rows.withColumn(GONE, F.col(GONE) | F.col("_hit").isNotNull()).drop("_hit")
        marked[child] = rows.select(*db[child].columns, GONE)
        if child != table and dependants({child}) & set(order):
            removed_keys[child] = rows.where(GONE).select(PRIMARY_KEYS[child]).distinct().checkpoint()
    return marked


def removed_rows(marked: dict[str, DataFrame]) -> DataFrame:
    """One row (table_name, key_value) per removed key of tables with the column ``gone``."""
    keys = [
        rows.where(GONE).select(F.lit(t).alias("table_name"), F.col(PRIMARY_KEYS[t]).cast("long").alias("key_value")).distinct()
        for t, rows in marked.items()
    ]
    return reduce(DataFrame.unionByName, keys)


def delete_rows(db: dict[str, DataFrame], table: str, doomed: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete ``doomed`` rows of ``table`` with all rows that point at deleted ones, as
    ``mark_deleted`` finds them. Returns (the new tables, one row per removed key)."""
    marked = mark_deleted(db, table, doomed)
    return {**db, **{t: rows.where(f"NOT {GONE}").drop(GONE) for t, rows in marked.items()}}, removed_rows(marked)


def delete_where(db: dict[str, DataFrame], table: str, cond: Column) -> tuple[dict[str, DataFrame], DataFrame]:
    """DELETE ... WHERE with cascades; rows whose condition is NULL are kept."""
    return delete_rows(db, table, db[table].where(F.coalesce(cond, F.lit(False))))


def unrated_movies(db: dict[str, DataFrame]) -> DataFrame:
    """Movies rated 0 or unrated."""
    return db["movies"].where((F.col("imdb_rating") == 0) | F.col("imdb_rating").isNull())


def delete_unrated_movies(db: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete movies rated 0 or unrated, with their views and reviews."""
    return delete_rows({t: db[t] for t in ("movies", "viewing_history", "user_reviews")}, "movies", unrated_movies(db))


DELETE_UNRATED_MOVIES_SQL = """
WITH gone AS (SELECT movie_id FROM movies WHERE imdb_rating = 0 OR imdb_rating IS NULL)
SELECT 'movies' AS table_name, movie_id AS key_value FROM gone
UNION SELECT 'viewing_history', view_id FROM viewing_history WHERE movie_id IN (SELECT movie_id FROM gone)
UNION SELECT 'user_reviews', review_id FROM user_reviews WHERE movie_id IN (SELECT movie_id FROM gone)
"""


def inactive_users(db: dict[str, DataFrame]) -> DataFrame:
    """Users without an active device."""
    active = db["devices"].where(F.col("is_active") == F.lit(True)).select("user_id")
    return db["users"].join(active, "user_id", "left_anti")


def purge_inactive_users(db: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete users without an active device, with their devices, payment methods,
    reviews, and every view by them or on one of their devices."""
    return delete_rows(db, "users", inactive_users(db))


PURGE_INACTIVE_USERS_SQL = """
WITH gu AS (SELECT user_id FROM users u
            WHERE NOT EXISTS (SELECT 1 FROM devices d WHERE d.user_id = u.user_id AND d.is_active = true)),
gd AS (SELECT device_id FROM devices WHERE user_id IN (SELECT user_id FROM gu))
SELECT 'users' AS table_name, user_id AS key_value FROM gu
UNION SELECT 'devices', device_id FROM gd
UNION SELECT 'payment_methods', payment_method_id FROM payment_methods WHERE user_id IN (SELECT user_id FROM gu)
UNION SELECT 'viewing_history', view_id FROM viewing_history
      WHERE user_id IN (SELECT user_id FROM gu) OR device_id IN (SELECT device_id FROM gd)
UNION SELECT 'user_reviews', review_id FROM user_reviews WHERE user_id IN (SELECT user_id FROM gu)
"""


# ---------------------------------------------------------------- subscription tiers

def _with_previous_tier(accepted: DataFrame) -> DataFrame:
    """Add ``old_subscription``: the tier before each accepted change, i.e. the previous
    accepted change's tier for the same user, else the stored tier. The previous change
    is found without a per-user window, so a user with very many changes is not gathered
    into one task."""
    prev = previous_in_order(accepted, "user_id", ["change_id"], "new_subscription", "_prev")
    return prev.withColumn(
        "old_subscription", F.when(F.col("_prev").isNull(), F.col("_stored")).otherwise(F.col("_prev"))
    ).drop("_prev")


def tiers_after(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Users with the tier of their last valid change. The last change is found before the
    users are joined, so a user with very many changes is reduced task by task."""
    valid = changes.where(F.coalesce(F.col("new_subscription").isin(*TIERS), F.lit(False)))
    last = valid.groupBy("user_id").agg(F.max_by("new_subscription", "change_id").alias("_last"))
    return users.join(last, "user_id", "left").withColumn(
        "subscription_type", F.coalesce("_last", "subscription_type")
    ).select(*users.columns)


def apply_subscription_changes(users: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply tier change requests in change_id order.

    Returns (log, updated users, rejected changes). A change with a tier that is not
    exactly basic, standard or premium is rejected; a change for an unknown user is
    ignored. The log has one row per applied change whose old tier differs from the new
    one (an old NULL tier logs nothing): the audit trail an update trigger would write.
    """
    valid = F.coalesce(F.col("new_subscription").isin(*TIERS), F.lit(False))
    rejected = changes.where(~valid).withColumn("reason", F.lit("invalid tier"))
    stored = users.select("user_id", F.col("subscription_type").alias("_stored"))
    accepted = changes.where(valid).join(stored, "user_id")
    log = (
        _with_previous_tier(accepted)
        .where(F.col("old_subscription") != F.col("new_subscription"))
        .select(
            "change_id", "user_id", "old_subscription", "new_subscription",
            F.col("requested_at").alias("changed_at"), "changed_by",
        )
    )
    return log, tiers_after(users, changes), rejected


APPLY_SUBSCRIPTION_CHANGES_SQL = """
WITH a AS (
  SELECT c.*, u.subscription_type AS stored,
         lag(c.new_subscription) OVER (PARTITION BY c.user_id ORDER BY c.change_id) AS prev,
         row_number() OVER (PARTITION BY c.user_id ORDER BY c.change_id) AS rn
  FROM subscription_changes c JOIN users u ON u.user_id = c.user_id
  WHERE c.new_subscription IN ('basic', 'standard', 'premium'))
SELECT change_id, user_id, CASE WHEN rn = 1 THEN stored ELSE prev END AS old_subscription,
       new_subscription, requested_at AS changed_at, changed_by
FROM a
WHERE (CASE WHEN rn = 1 THEN stored ELSE prev END) <> new_subscription
"""


def subscription_receipts(users: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Checked tier changes: reject unknown users first, then invalid tiers; every other
    change gets a receipt (old tier, new tier, time), no-ops and downgrades included.

    Returns (receipts, updated users, rejected changes with a reason).
    """
    stored = users.select("user_id", F.col("subscription_type").alias("_stored"))
    known = changes.join(stored, "user_id")
    unknown = changes.join(stored, "user_id", "left_anti").withColumn("reason", F.lit("unknown user"))
    valid = F.coalesce(F.col("new_subscription").isin(*TIERS), F.lit(False))
    invalid = known.where(~valid).drop("_stored").withColumn("reason", F.lit("invalid tier"))
    accepted = known.where(valid)
    receipts = _with_previous_tier(accepted).select(
        "change_id", "user_id", "old_subscription", "new_subscription", F.col("requested_at").alias("changed_at")
    )
    return receipts, tiers_after(users, changes), unknown.unionByName(invalid)


SUBSCRIPTION_RECEIPTS_SQL = """
WITH a AS (
  SELECT c.*, u.subscription_type AS stored,
         lag(c.new_subscription) OVER (PARTITION BY c.user_id ORDER BY c.change_id) AS prev,
         row_number() OVER (PARTITION BY c.user_id ORDER BY c.change_id) AS rn
  FROM subscription_changes c JOIN users u ON u.user_id = c.user_id
  WHERE c.new_subscription IN ('basic', 'standard', 'premium'))
SELECT change_id, user_id, CASE WHEN rn = 1 THEN stored ELSE prev END AS old_subscription,
       new_subscription, requested_at AS changed_at
FROM a
"""


def subscription_snapshot_diff(before: DataFrame, after: DataFrame, as_of: str = AS_OF, actor: str = "snapshot_diff") -> DataFrame:
    """Net tier change per user between two snapshots of users, as log rows."""
    b = before.select("user_id", F.col("subscription_type").alias("old_subscription"))
    a = after.select("user_id", F.col("subscription_type").alias("new_subscription"))
    return b.join(a, "user_id").where(F.col("old_subscription") != F.col("new_subscription")).select(
        "user_id", "old_subscription", "new_subscription",
        as_of_ts(as_of).alias("changed_at"), F.lit(actor).alias("changed_by"),
    )


SUBSCRIPTION_SNAPSHOT_DIFF_SQL = """
WITH last AS (
  SELECT c.user_id, c.new_subscription FROM subscription_changes c
  WHERE c.new_subscription IN ('basic', 'standard', 'premium')
    AND c.change_id = (SELECT max(change_id) FROM subscription_changes c2
                       WHERE c2.user_id = c.user_id AND c2.new_subscription IN ('basic', 'standard', 'premium'))),
after AS (SELECT u.user_id, coalesce(l.new_subscription, u.subscription_type) AS subscription_type
          FROM users u LEFT JOIN last l ON l.user_id = u.user_id)
SELECT b.user_id, b.subscription_type AS old_subscription, a.subscription_type AS new_subscription,
       TIMESTAMP '2025-01-02 00:00:00' AS changed_at, 'snapshot_diff' AS changed_by
FROM users b JOIN after a ON a.user_id = b.user_id
WHERE b.subscription_type <> a.subscription_type
"""


# ---------------------------------------------------------------- inserts

def grant_cards(users: DataFrame, views: DataFrame, payments: DataFrame, as_of: str = AS_OF, more_than: int = 10) -> DataFrame:
    """New payment rows: a non-default credit card ending 9999, added on the as_of date
    and expiring two years later, for each known user with more than ``more_than``
    distinct views. Ids continue after the current maximum in user_id order."""
    heavy = distinct_views(views, "view_id", "user_id").groupBy("user_id").agg(F.count(F.lit(1)).alias("_n")).where(
        F.col("_n") > more_than
    )
    chosen = users.select("user_id").join(heavy.select("user_id"), "user_id", "left_semi")
    day = as_of_date(as_of)
    return assign_keys(chosen, ["user_id"], "payment_method_id", max_key(payments, "payment_method_id")).select(
        "payment_method_id", "user_id", F.lit("credit card").alias("method_type"),
        F.lit("9999").alias("card_last_digits"), F.lit(False).alias("is_default"),
        day.alias("added_date"), F.add_months(day, 24).alias("expiry_date"), as_of_ts(as_of).alias("created_at"),
    )


GRANT_CARDS_SQL = """
WITH h AS (SELECT user_id FROM viewing_history GROUP BY user_id HAVING count(DISTINCT view_id) > 10),
c AS (SELECT u.user_id FROM users u WHERE u.user_id IN (SELECT user_id FROM h))
SELECT ((SELECT coalesce(max(payment_method_id), 0) FROM payment_methods)
        + row_number() OVER (ORDER BY user_id))::BIGINT AS payment_method_id,
       user_id, 'credit card' AS method_type, '9999' AS card_last_digits, false AS is_default,
       DATE '2025-01-02' AS added_date, DATE '2027-01-02' AS expiry_date,
       TIMESTAMP '2025-01-02 00:00:00' AS created_at
FROM c
"""


def register_signups(users: DataFrame, signups: DataFrame, as_of: str = AS_OF) -> tuple[DataFrame, DataFrame]:
    """Create accounts from sign-up requests taken in signup_id order.

    A request is rejected for an address not like ``%@%.%``, an address already held by a
    user or by an earlier request, a non-NULL tier that is not valid, or a registration
    date outside 2020-01-01..as_of. Accepted requests get the next user ids, the as_of
    date and ``basic`` for missing values, and a temporary password hash. Returns
    (accepted rows with zero device and view counts, rejected requests with a reason).
    """
    day = as_of_date(as_of)
    taken = users.select("email").distinct().withColumn("_taken", F.lit(True))
    first = signups.groupBy("email").agg(F.min("signup_id").alias("_first"))
    s = signups.join(first, "email", "left").join(taken, "email", "left")
    reason = (
        F.when(~F.coalesce(email_like(F.col("email")), F.lit(False)), "invalid email")
        .when(F.col("_taken").isNotNull(), "existing email")
        .when(F.col("signup_id") > F.col("_first"), "duplicate email in batch")
        .when(F.col("subscription_type").isNotNull() & ~F.col("subscription_type").isin(*TIERS), "invalid tier")
        .when(
            F.col("registration_date").isNotNull()
            & ~F.col("registration_date").between(F.to_date(F.lit("2020-01-01")), day),
            "invalid registration date",
        )
    )
    checked = s.withColumn("reason", reason).select(*signups.columns, "reason")
    rejected = checked.where(F.col("reason").isNotNull())
    ok = checked.where(F.col("reason").isNull()).drop("reason")
    accepted = assign_keys(ok, ["signup_id"], "user_id", max_key(users, "user_id")).select(
        "signup_id", "user_id", "email", "full_name",
        F.coalesce("registration_date", day).alias("registration_date"),
        F.coalesce("subscription_type", F.lit("basic")).alias("subscription_type"),
        F.lit(TEMP_PASSWORD_HASH).alias("password_hash"), as_of_ts(as_of).alias("created_at"),
        F.lit(0).cast("long").alias("device_count"), F.lit(0).cast("long").alias("total_views"),
    )
    return accepted, rejected


REGISTER_SIGNUPS_SQL = """
WITH ok AS (
  SELECT s.* FROM signups s
  WHERE s.email LIKE '%@%.%'
    AND s.email NOT IN (SELECT email FROM users)
    AND NOT EXISTS (SELECT 1 FROM signups e WHERE e.email = s.email AND e.signup_id < s.signup_id)
    AND (s.subscription_type IS NULL OR s.subscription_type IN ('basic', 'standard', 'premium'))
    AND (s.registration_date IS NULL OR s.registration_date BETWEEN DATE '2020-01-01' AND DATE '2025-01-02'))
SELECT signup_id, ((SELECT max(user_id) FROM users) + row_number() OVER (ORDER BY signup_id))::BIGINT AS user_id,
       email, full_name, coalesce(registration_date, DATE '2025-01-02') AS registration_date,
       coalesce(subscription_type, 'basic') AS subscription_type, 'temp_password_hash' AS password_hash,
       TIMESTAMP '2025-01-02 00:00:00' AS created_at, 0::BIGINT AS device_count, 0::BIGINT AS total_views
FROM ok
"""


def new_user_rows(accepted: DataFrame) -> DataFrame:
    """Accepted sign-ups as rows of the users table."""
    return conform(accepted, "users")


def touch_devices(devices: DataFrame, new_views: DataFrame, processing_date: str) -> DataFrame:
    """Stamp every device used by ``new_views`` with ``processing_date`` as its last
    login (not the view's date); other devices keep their stored value."""
    used = new_views.select("device_id").distinct().withColumn("_used", F.lit(True))
    day = F.to_date(F.lit(processing_date[:10]))
    return devices.join(used, "device_id", "left").withColumn(
        "last_login_date", F.when(F.col("_used"), day).otherwise(F.col("last_login_date"))
    ).select(*devices.columns)


TOUCH_DEVICES_SQL = """
SELECT device_id,
       CASE WHEN device_id IN (SELECT device_id FROM viewing_history) THEN DATE '2025-01-02'
            ELSE last_login_date END AS last_login_date
FROM devices
"""


# ---------------------------------------------------------------- sampled inserts

def _unit_draw(seed: int, tag: str, *cols: str) -> Column:
    """A repeatable pseudo-random number in [0, 1) from a seed and key columns."""
    h = F.xxhash64(F.lit(seed), F.lit(tag), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 40)).cast("double") / float(1 << 40)


def sample_review_pairs(
    users: DataFrame, movies: DataFrame, reviews: DataFrame,
    fraction: float = 0.1, limit: int = 50, seed: int = 42, as_of: str = AS_OF,
) -> DataFrame:
    """Draw user and movie pairs not yet reviewed, each kept with probability
    ``fraction``, and return ``min(limit, kept)`` new reviews with a random rating 1-10
    and an optional stock phrase.

    The users x movies product is never built. How many of its pairs would be kept is one
    binomial draw; that many (at most ``limit``) are then drawn evenly from all pairs, as
    two row numbers each, and looked up. Repeated and reviewed pairs are dropped, and more
    are drawn until there are enough. The same seed and tables give the same rows.
    """
    numbered = [assign_keys(t.select(k), [k], "_row").checkpoint() for t, k in ((users, "user_id"), (movies, "movie_id"))]
    n_users, n_movies = (t.count() for t in numbered)
    existing = reviews.select("user_id", "movie_id").distinct()
    taken = existing.join(users, "user_id", "left_semi").join(movies, "movie_id", "left_semi").count()
    free = n_users * n_movies - taken
    wanted = min(limit, int(np.random.default_rng(seed).binomial(free, fraction))) if free > 0 else 0
    draws = 2 * wanted + 16
    while True:
        row = [
            (F.pmod(F.xxhash64(F.lit(seed), F.lit(tag), F.col("id")), F.lit(max(n, 1))) + 1).alias(f"_{tag}")
            for tag, n in (("user", n_users), ("movie", n_movies))
        ]
        found = (
            users.sparkSession.range(draws).select(F.col("id").alias("_draw"), *row)
            .join(numbered[0].withColumnRenamed("_row", "_user"), "_user")
            .join(numbered[1].withColumnRenamed("_row", "_movie"), "_movie")
            .groupBy("user_id", "movie_id").agg(F.min("_draw").alias("_draw"))
            .join(existing, ["user_id", "movie_id"], "left_anti")
        )
        if not wanted or found.count() >= wanted:
            break
        draws *= 2
    chosen = found.orderBy("_draw").limit(wanted)
    text_draw = _unit_draw(seed, "text", "user_id", "movie_id")
    phrase = F.element_at(
        F.array(*[F.lit(p) for p in REVIEW_PHRASES]),
        (F.floor(_unit_draw(seed, "phrase", "user_id", "movie_id") * len(REVIEW_PHRASES)) + 1).cast("int"),
    )
    rows = chosen.select(
        "user_id", "movie_id",
        (F.floor(_unit_draw(seed, "rating", "user_id", "movie_id") * 10) + 1).cast("int").alias("rating"),
        F.when(text_draw < 0.3, F.lit(None).cast("string")).otherwise(phrase).alias("review_text"),
        "_draw",
    )
    return assign_keys(rows, ["_draw", "user_id", "movie_id"], "review_id", max_key(reviews, "review_id")).select(
        "review_id", "user_id", "movie_id", "rating", "review_text", as_of_ts(as_of).alias("created_at")
    )
