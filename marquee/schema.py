"""Declared shape of the cinema tables: types, required columns, keys and references.

Everything here is data. Operators read it to cast, validate and cascade, so a rule
lives in one place and the integrity jobs, loaders and deletes agree on it.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The five base tables, in load order (parents before children).
BASE_TABLES = ("users", "movies", "devices", "payment_methods", "viewing_history")

# Tables checked by the integrity jobs: the base tables plus reviews.
CHECKED_TABLES = BASE_TABLES + ("user_reviews",)

# Every table a data-dictionary profile covers.
ALL_TABLES = CHECKED_TABLES + (
    "subscription_changes",
    "signups",
    "catalog_raw",
    "tier_versions",
    "country_versions",
)

# Subscription tiers, matched exactly (case and spaces count).
TIERS = ("basic", "standard", "premium")

# Device kinds accepted by the devices table.
DEVICE_TYPES = ("smarttv", "phone", "tablet", "pc", "console")

# Payment method kinds accepted by the payment_methods table.
METHOD_TYPES = ("credit card", "debit card", "paypal", "google pay", "apple pay")

# Sentinel end of an open validity range.
OPEN_END = "5999-12-31"

_L, _I, _S, _D = T.LongType(), T.IntegerType(), T.StringType(), T.DateType()
_TS, _B = T.TimestampNTZType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "users": _struct(
        ("user_id", _L), ("email", _S), ("password_hash", _S), ("full_name", _S),
        ("registration_date", _D), ("subscription_type", _S), ("preferences", _S),
        ("created_at", _TS),
    ),
    "movies": _struct(
        ("movie_id", _L), ("title", _S), ("director", _S), ("release_year", _I),
        ("genres", _S), ("duration_minutes", _I), ("imdb_rating", T.DecimalType(3, 1)),
        ("created_at", _TS),
    ),
    "devices": _struct(
        ("device_id", _L), ("user_id", _L), ("device_type", _S), ("device_name", _S),
        ("last_login_date", _D), ("app_version", _S), ("is_active", _B), ("created_at", _TS),
    ),
    "payment_methods": _struct(
        ("payment_method_id", _L), ("user_id", _L), ("method_type", _S),
        ("card_last_digits", _S), ("is_default", _B), ("added_date", _D),
        ("expiry_date", _D), ("created_at", _TS),
    ),
    "viewing_history": _struct(
        ("view_id", _L), ("user_id", _L), ("movie_id", _L), ("device_id", _L),
        ("start_time", _TS), ("end_time", _TS), ("viewed_percentage", _I), ("created_at", _TS),
    ),
    "user_reviews": _struct(
        ("review_id", _L), ("user_id", _L), ("movie_id", _L), ("rating", _I),
        ("review_text", _S), ("created_at", _TS),
    ),
    "subscription_changes": _struct(
        ("change_id", _L), ("user_id", _L), ("new_subscription", _S),
        ("requested_at", _TS), ("changed_by", _S),
    ),
    "signups": _struct(
        ("signup_id", _L), ("email", _S), ("full_name", _S), ("registration_date", _D),
        ("subscription_type", _S), ("submitted_at", _TS),
    ),
    "catalog_raw": _struct(
        ("source_key", _L), ("title", _S), ("director", _S), ("release_year", _S),
        ("duration_minutes", _S), ("imdb_rating", _S), ("genres", _S),
    ),
    "tier_versions": _struct(
        ("user_id", _L), ("subscription_type", _S), ("valid_from_dttm", _D), ("valid_to_dttm", _D),
    ),
    "country_versions": _struct(
        ("user_id", _L), ("country_code", _S), ("valid_from_dttm", _D), ("valid_to_dttm", _D),
    ),
    "viewing_history_archive": _struct(
        ("archive_id", _L), ("view_id", _L), ("user_id", _L), ("movie_id", _L),
        ("device_id", _L), ("start_time", _TS), ("end_time", _TS), ("archived_at", _TS),
    ),
    "subscription_log": _struct(
        ("change_id", _L), ("user_id", _L), ("old_subscription", _S),
        ("new_subscription", _S), ("changed_at", _TS), ("changed_by", _S),
    ),
}

# Primary key of each table: its first column.
PRIMARY_KEYS = {name: schema.fieldNames()[0] for name, schema in SCHEMAS.items()}

# Columns declared NOT NULL.
REQUIRED = {
    "users": ("user_id", "email", "password_hash", "full_name", "registration_date", "subscription_type"),
    "movies": ("movie_id", "title", "director"),
    "devices": ("device_id", "user_id", "device_type", "device_name", "app_version"),
    "payment_methods": ("payment_method_id", "user_id", "method_type", "added_date"),
    "viewing_history": ("view_id", "user_id", "movie_id", "device_id", "start_time", "viewed_percentage"),
    "user_reviews": ("review_id", "user_id", "movie_id", "rating"),
}

# Values of columns that new rows leave out, as SQL. ``{ts}`` and ``{day}`` stand for the time
# and the date of the load. An explicit NULL stays NULL.
DEFAULTS = {
    "users": {"registration_date": "{day}", "created_at": "{ts}"},
    "movies": {"created_at": "{ts}"},
    "devices": {"is_active": "true", "created_at": "{ts}"},
    "payment_methods": {"is_default": "false", "added_date": "{day}", "created_at": "{ts}"},
    "viewing_history": {"start_time": "{ts}", "created_at": "{ts}"},
    "user_reviews": {"created_at": "{ts}"},
}

# Extra unique rules besides the primary keys: (table, columns).
UNIQUE_RULES = (
    ("users", ("email",)),
    ("user_reviews", ("user_id", "movie_id")),
)

# Foreign keys as (child table, child column, parent table, parent column).
# Every reference cascades on delete.
FOREIGN_KEYS = (
    ("devices", "user_id", "users", "user_id"),
    ("payment_methods", "user_id", "users", "user_id"),
    ("viewing_history", "user_id", "users", "user_id"),
    ("viewing_history", "movie_id", "movies", "movie_id"),
    ("viewing_history", "device_id", "devices", "device_id"),
    ("user_reviews", "user_id", "users", "user_id"),
    ("user_reviews", "movie_id", "movies", "movie_id"),
)


def dependants(tables: set[str] | frozenset[str] | tuple[str, ...]) -> set[str]:
    """Tables that refer to any of ``tables``, directly or through other tables."""
    reached = set(tables)
    frontier = set(tables)
    while frontier:
        nxt = {c for c, _, p, _ in FOREIGN_KEYS if p in frontier and c not in reached}
        reached |= nxt
        frontier = nxt
    return reached - set(tables)


def load_order(tables) -> list[str]:
    """Order ``tables`` so that every parent comes before its children."""
    names = list(tables)
    ordered: list[str] = []
    while names:
        for name in names:
            parents = {p for c, _, p, _ in FOREIGN_KEYS if c == name and p != name}
            if not (parents & set(names)):
                ordered.append(name)
                names.remove(name)
                break
        else:
            raise ValueError(f"reference cycle among {names}")
    return ordered
