"""JSON preference documents: validation, extraction, key tests, edits and flattening.

Documents stay JSON text at rest. Each operator parses them once into a variant, so
nested access, key tests and edits run as built-in expressions in the JVM. A NULL
document, invalid text, a missing key and a JSON ``null`` are kept apart throughout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import documents as J


def _doc(col: str = "preferences") -> Column:
    return J.parse(F.col(col))


def attach_preferences(users: DataFrame, col: str = "preferences") -> DataFrame:
    """Validate and normalise each document: invalid text becomes NULL.

    Returns every users column with the normalised document, plus ``is_valid`` (NULL for
    a NULL document)."""
    v = _doc(col)
    return users.withColumn("is_valid", J.is_valid(F.col(col))).withColumn(col, F.to_json(v))


def json_fragment(users: DataFrame, key: str = "notifications", col: str = "preferences") -> DataFrame:
    """The sub-document at a top-level key as JSON text (``->``); NULL when the document
    is NULL, invalid or lacks the key, the text ``null`` for a JSON null."""
    return users.select(
        "user_id", "email", F.to_json(J.get(_doc(col), f"$.{key}")).alias("notifications_settings")
    )


def json_values(users: DataFrame, col: str = "preferences") -> DataFrame:
    """Text (``->>``) at key ``language``, nested key ``notifications.email`` and element 0
    of ``favorite_genres``."""
    v = _doc(col)
    return users.select(
        "user_id", "full_name",
        J.text_value(J.get(v, "$.language")).alias("preferred_language"),
        J.text_value(J.get(v, "$.notifications.email")).alias("email_notifications"),
        J.text_value(J.get(v, "$.favorite_genres[0]")).alias("primary_genre"),
    )


def json_exists(users: DataFrame, col: str = "preferences") -> DataFrame:
    """Key presence tests (``?``): top-level ``notifications``, nested ``push`` and
    whether ``action`` is among the favourite genres."""
    v = _doc(col)
    notif = J.get(v, "$.notifications")
    genres = F.try_variant_get(v, "$.favorite_genres", "array<variant>")
    likes = F.exists(genres, lambda g: F.coalesce(F.try_variant_get(g, "$", "string") == "action", F.lit(False)) & (J.kind(g) == "string"))
    return users.select(
        "user_id", "email",
        J.has_key(v, "notifications").alias("has_notifications"),
        F.when(v.isNull() | notif.isNull(), F.lit(None).cast("boolean"))
        .otherwise(J.has_key(notif, "push")).alias("has_push_notifications"),
        F.when(v.isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.coalesce(likes, F.lit(False))).alias("likes_action"),
    )


def json_set(users: DataFrame, key: str, value_json: str, cond: Column, col: str = "preferences") -> DataFrame:
    """Add or replace top-level ``key`` with a JSON value where ``cond`` is TRUE and the
    document is a valid object; other rows keep their stored text."""
    v = _doc(col)
    m = J.as_object_map(v)
    edited = F.to_json(
        F.to_variant_object(F.map_concat(F.map_filter(m, lambda k, _: k != key), F.create_map(F.lit(key), F.parse_json(F.lit(value_json)))))
    )
    apply = F.coalesce(cond, F.lit(False)) & m.isNotNull()
    return users.withColumn(col, F.when(apply, edited).otherwise(F.col(col)))


def json_remove(users: DataFrame, key: str, cond: Column, col: str = "preferences") -> DataFrame:
    """Remove top-level ``key`` where ``cond`` is TRUE and the document is a valid object;
    nested keys of the same name stay."""
    v = _doc(col)
    m = J.as_object_map(v)
    edited = F.to_json(F.to_variant_object(F.map_filter(m, lambda k, _: k != key)))
    apply = F.coalesce(cond, F.lit(False)) & m.isNotNull()
    return users.withColumn(col, F.when(apply, edited).otherwise(F.col(col)))


def _entries(v: Column) -> Column:
    """Top-level entries of an object as array<struct<key, value variant>>."""
    m = J.as_object_map(v)
    return F.transform(F.map_entries(m), lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value")))


def json_entries(users: DataFrame, col: str = "preferences") -> DataFrame:
    """One row per top-level key of each valid object document, with its JSON value."""
    e = users.select("user_id", F.explode(_entries(_doc(col))).alias("_e"))
    return e.select(
        "user_id", F.col("_e.key").alias("preference_key"), F.to_json(F.col("_e.value")).alias("preference_value")
    )


def flatten_preferences(users: DataFrame, col: str = "preferences") -> DataFrame:
    """Typed rows of each document in one scan: top-level scalars ('basic'), notification
    flags ('notification'), favourite genres ('genre') and parental settings ('parental').
    Other containers give nothing."""
    v = _doc(col)

    def entry(k: Column, val: Column, t: str) -> Column:
        return F.struct(k.alias("k"), F.to_json(val).alias("val"), F.lit(t).alias("t"))

    def scalars(c: Column) -> Column:
        return F.filter(_entries(c), lambda e: ~J.kind(e["value"]).isin("object", "array"))

    basic = F.transform(scalars(v), lambda e: entry(e["key"], e["value"], "basic"))
    notif = F.transform(_entries(J.get(v, "$.notifications")), lambda e: entry(F.concat(F.lit("notifications."), e["key"]), e["value"], "notification"))
    parental = F.transform(_entries(J.get(v, "$.parental_control")), lambda e: entry(F.concat(F.lit("parental_control."), e["key"]), e["value"], "parental"))
    genres = F.transform(
        F.try_variant_get(v, "$.favorite_genres", "array<variant>"),
        lambda g: F.struct(F.lit("favorite_genres").alias("k"), J.quote(J.text_value(g)).alias("val"), F.lit("genre").alias("t")),
    )
    empty = F.array().cast("array<struct<k:string,val:string,t:string>>")
    rows = F.concat(*(F.coalesce(a, empty) for a in (basic, notif, genres, parental)))
    return users.select("user_id", F.inline(rows)).select(
        "user_id", F.col("k").alias("preference_key"), F.col("val").alias("preference_value"), F.col("t").alias("preference_type")
    )


def favorite_genres(users: DataFrame, col: str = "preferences") -> DataFrame:
    """One row per element of each document's favorite_genres array, as plain text."""
    genres = F.try_variant_get(_doc(col), "$.favorite_genres", "array<variant>")
    return (
        users.select("user_id", "full_name", F.explode(genres).alias("_g"))
        .select(
            "user_id", "full_name", F.lit("favorite_genre").alias("preference_type"),
            J.text_value(F.col("_g")).alias("genre"),
        )
        .orderBy("user_id", "genre")
    )


JSON_FRAGMENT_SQL = """
SELECT user_id, email,
       CASE WHEN json_valid(preferences) THEN json_extract(preferences, '$.notifications')::VARCHAR END
         AS notifications_settings
FROM users
"""

JSON_VALUES_SQL = """
SELECT user_id, full_name,
       CASE WHEN json_valid(preferences) THEN preferences->>'$.language' END AS preferred_language,
       CASE WHEN json_valid(preferences) THEN preferences->>'$.notifications.email' END AS email_notifications,
       CASE WHEN json_valid(preferences) THEN preferences->>'$.favorite_genres[0]' END AS primary_genre
FROM users
"""

JSON_EXISTS_SQL = """
SELECT user_id, email,
       CASE WHEN preferences IS NULL OR NOT json_valid(preferences) THEN NULL
            ELSE coalesce(json_type(preferences) = 'OBJECT' AND list_contains(json_keys(preferences), 'notifications'), false)
       END AS has_notifications,
       CASE WHEN preferences IS NULL OR NOT json_valid(preferences) THEN NULL
            WHEN json_type(preferences) <> 'OBJECT' OR NOT list_contains(json_keys(preferences), 'notifications') THEN NULL
            WHEN json_type(preferences, '$.notifications') <> 'OBJECT' THEN false
            ELSE list_contains(json_keys(preferences, '$.notifications'), 'push')
       END AS has_push_notifications,
       CASE WHEN preferences IS NULL OR NOT json_valid(preferences) THEN NULL
            WHEN json_type(preferences, '$.favorite_genres') IS DISTINCT FROM 'ARRAY' THEN false
            ELSE list_contains(
                   list_transform(json_extract(preferences, '$.favorite_genres[*]'), lambda x: x::VARCHAR), '"action"')
       END AS likes_action
FROM users
"""

FAVORITE_GENRES_SQL = """
WITH d AS (SELECT user_id, full_name, preferences FROM users
           WHERE json_valid(preferences) AND json_type(preferences, '$.favorite_genres') = 'ARRAY'),
e AS (SELECT user_id, full_name, unnest(json_extract(preferences, '$.favorite_genres[*]')) AS g FROM d)
SELECT user_id, full_name, 'favorite_genre' AS preference_type,
       CASE WHEN json_type(g) = 'VARCHAR' THEN g->>'$' WHEN json_type(g) = 'NULL' THEN NULL ELSE g::VARCHAR END AS genre
FROM e
ORDER BY user_id, genre
"""
