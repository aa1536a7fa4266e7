"""Integrity rules as set-based jobs.

Parquet tables cannot hold constraints, so the rules of the schema are checked by jobs
that return violations as rows of (table_name, rule, key_value). Each table is scanned
once per check: every rule becomes one element of an array of rule names, and the
violating names are exploded, so adding a rule does not add a scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.common import broadcast_if_small, dealt_out
from marquee.schema import CHECKED_TABLES, DEFAULTS, FOREIGN_KEYS, PRIMARY_KEYS, REQUIRED, SCHEMAS, UNIQUE_RULES

AS_OF = "2025-01-02 00:00:00"


def _key_text(table: str) -> Column:
    return F.col(PRIMARY_KEYS[table]).cast("string")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def conform(df: DataFrame, table: str, defaults: dict[str, Column] | None = None) -> DataFrame:
    """Cast a table to its declared types; columns the input omits take ``defaults`` (or
    NULL). An explicit NULL in a present column stays NULL."""
    defaults = defaults or {}
    cols = []
    for field in SCHEMAS[table].fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(defaults.get(field.name, F.lit(None)).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def declared_defaults(table: str, as_of: str = AS_OF) -> dict[str, Column]:
    """The declared default of each column of a table that has one."""
    ts, day = f"TIMESTAMP_NTZ'{as_of}'", f"DATE'{as_of[:10]}'"
    return {c: F.expr(value.format(ts=ts, day=day)) for c, value in DEFAULTS.get(table, {}).items()}


def check_not_null(db: dict[str, DataFrame], tables=CHECKED_TABLES) -> DataFrame:
    """NULLs in required columns: one row per table, column and primary key value."""
    frames = [_row_violations(db[t], t, _not_null_checks(t)) for t in tables]
    return _union(frames).drop("check_kind").distinct()


CHECK_NOT_NULL_SQL = " UNION ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS rule, CAST({PRIMARY_KEYS[t]} AS VARCHAR) AS key_value FROM {t} WHERE {c} IS NULL"
    for t in CHECKED_TABLES for c in REQUIRED[t]
)


# Declared rules per table, keyed by the checked column, as SQL predicates. ``{ts}`` and
# ``{day}`` stand for the as_of timestamp and date. A predicate that is NULL passes.
_EDGE = r"'^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$'"
_DIGITS = f"regexp_replace(card_last_digits, {_EDGE}, '')"
RULES = {
    "users": {
        "email": "email LIKE '%@%.%'",
        "registration_date": "registration_date BETWEEN DATE'2020-01-01' AND {day}",
        "subscription_type": "subscription_type IN ('basic', 'standard', 'premium')",
        "created_at": "created_at <= {ts}",
    },
    "movies": {
        "release_year": "release_year BETWEEN 1900 AND 2030",
        "duration_minutes": "duration_minutes > 0",
        "imdb_rating": "imdb_rating BETWEEN 0 AND 10",
        "created_at": "created_at <= {ts}",
    },
    "devices": {
        "device_type": "device_type IN ('smarttv', 'phone', 'tablet', 'pc', 'console')",
        "last_login_date": "last_login_date <= {day}",
        "created_at": "created_at <= {ts}",
    },
    "payment_methods": {
        "method_type": "method_type IN ('credit card', 'debit card', 'paypal', 'google pay', 'apple pay')",
        "card_last_digits": (
            "card_last_digits IS NULL OR coalesce(" + _DIGITS + " RLIKE '^[+-]?[0-9]+$' AND "
            "try_cast(" + _DIGITS + " AS DECIMAL(38,0)) BETWEEN 1000 AND 9999, false)"
        ),
        "added_date": "added_date <= {day}",
        "expiry_date": "expiry_date > added_date",
        "created_at": "created_at <= {ts}",
    },
    "viewing_history": {
        "start_time": "start_time <= {ts}",
        "end_time": "end_time >= start_time",
        "viewed_percentage": "viewed_percentage BETWEEN 0 AND 100",
        "created_at": "created_at <= {ts}",
    },
    "user_reviews": {"rating": "rating BETWEEN 1 AND 10"},
}


def rules_for(table: str, as_of: str = AS_OF) -> dict[str, str]:
    """The declared pattern, enumeration, range, not-in-future and cross-column rules of a
    table as SQL predicates, keyed by the checked column."""
    ts, day = f"TIMESTAMP_NTZ'{as_of}'", f"DATE'{as_of[:10]}'"
    return {name: rule.format(ts=ts, day=day) for name, rule in RULES.get(table, {}).items()}


def _failures(table: str, checks: list[tuple[str, str, str]]) -> Column:
    """One expression listing the (kind, rule) structs of the checks a row fails; each
    check is (kind, rule name, SQL predicate that must not be FALSE)."""
    items = ", ".join(
        f"CASE WHEN NOT coalesce({pred}, true) THEN named_struct('kind', '{kind}', 'rule', '{name}') END"
        for kind, name, pred in checks
    )
    return F.expr(f"array_compact(array({items}))")


def _row_violations(df: DataFrame, table: str, checks: list[tuple[str, str, str]]) -> DataFrame:
    return df.select(_key_text(table).alias("key_value"), F.explode(_failures(table, checks)).alias("_v")).select(
        F.lit(table).alias("table_name"), F.col("_v.kind").alias("check_kind"), F.col("_v.rule").alias("rule"), "key_value"
    )


def _not_null_checks(table: str) -> list[tuple[str, str, str]]:
    return [("not_null", c, f"`{c}` IS NOT NULL") for c in REQUIRED[table]]


def _rule_checks(table: str, as_of: str) -> list[tuple[str, str, str]]:
    return [("rule", name, pred) for name, pred in rules_for(table, as_of).items()]


def check_rules(db: dict[str, DataFrame], as_of: str = AS_OF, tables=CHECKED_TABLES) -> DataFrame:
    """Rows breaking a declared rule: one row per table, rule and primary key value."""
    frames = [_row_violations(db[t], t, _rule_checks(t, as_of)) for t in tables if RULES.get(t)]
    return _union(frames).drop("check_kind").distinct()


CHECK_RULES_SQL = r"""
WITH v AS (
SELECT 'users' AS t, 'email' AS r, user_id AS k FROM users WHERE NOT (email LIKE '%@%.%')
UNION ALL SELECT 'users', 'registration_date', user_id FROM users
  WHERE NOT (registration_date BETWEEN DATE '2020-01-01' AND DATE '2025-01-02')
UNION ALL SELECT 'users', 'subscription_type', user_id FROM users
  WHERE NOT (subscription_type IN ('basic', 'standard', 'premium'))
UNION ALL SELECT 'users', 'created_at', user_id FROM users WHERE created_at > TIMESTAMP '2025-01-02 00:00:00'
UNION ALL SELECT 'movies', 'release_year', movie_id FROM movies WHERE NOT (release_year BETWEEN 1900 AND 2030)
UNION ALL SELECT 'movies', 'duration_minutes', movie_id FROM movies WHERE NOT (duration_minutes > 0)
UNION ALL SELECT 'movies', 'imdb_rating', movie_id FROM movies WHERE NOT (imdb_rating BETWEEN 0 AND 10)
UNION ALL SELECT 'movies', 'created_at', movie_id FROM movies WHERE created_at > TIMESTAMP '2025-01-02 00:00:00'
UNION ALL SELECT 'devices', 'device_type', device_id FROM devices
  WHERE NOT (device_type IN ('smarttv', 'phone', 'tablet', 'pc', 'console'))
UNION ALL SELECT 'devices', 'last_login_date', device_id FROM devices WHERE last_login_date > DATE '2025-01-02'
UNION ALL SELECT 'devices', 'created_at', device_id FROM devices WHERE created_at > TIMESTAMP '2025-01-02 00:00:00'
UNION ALL SELECT 'payment_methods', 'method_type', payment_method_id FROM payment_methods
  WHERE NOT (method_type IN ('credit card', 'debit card', 'paypal', 'google pay', 'apple pay'))
UNION ALL SELECT 'payment_methods', 'card_last_digits', payment_method_id FROM payment_methods
  WHERE card_last_digits IS NOT NULL AND NOT coalesce(
    regexp_matches(trim(card_last_digits), '^[+-]?[0-9]+$')
    AND TRY_CAST(trim(card_last_digits) AS DECIMAL(38,0)) BETWEEN 1000 AND 9999, false)
UNION ALL SELECT 'payment_methods', 'added_date', payment_method_id FROM payment_methods WHERE added_date > DATE '2025-01-02'
UNION ALL SELECT 'payment_methods', 'expiry_date', payment_method_id FROM payment_methods WHERE NOT (expiry_date > added_date)
UNION ALL SELECT 'payment_methods', 'created_at', payment_method_id FROM payment_methods
  WHERE created_at > TIMESTAMP '2025-01-02 00:00:00'
UNION ALL SELECT 'viewing_history', 'start_time', view_id FROM viewing_history WHERE start_time > TIMESTAMP '2025-01-02 00:00:00'
UNION ALL SELECT 'viewing_history', 'end_time', view_id FROM viewing_history WHERE end_time < start_time
UNION ALL SELECT 'viewing_history', 'viewed_percentage', view_id FROM viewing_history
  WHERE NOT (viewed_percentage BETWEEN 0 AND 100)
UNION ALL SELECT 'viewing_history', 'created_at', view_id FROM viewing_history
  WHERE created_at > TIMESTAMP '2025-01-02 00:00:00'
UNION ALL SELECT 'user_reviews', 'rating', review_id FROM user_reviews WHERE NOT (rating BETWEEN 1 AND 10))
SELECT DISTINCT t AS table_name, r AS rule, CAST(k AS VARCHAR) AS key_value FROM v
"""


def _unique_rules():
    for t in CHECKED_TABLES:
        yield t, (PRIMARY_KEYS[t],), True
    for t, cols in UNIQUE_RULES:
        yield t, cols, False


def _sql(db: dict[str, DataFrame], statement: str, tables) -> DataFrame:
    """Run generated SQL over the given DataFrames, referenced as ``{table}``."""
    tables = list(dict.fromkeys(tables))
    return db[tables[0]].sparkSession.sql(statement, **{t: db[t] for t in tables})


def check_unique(db: dict[str, DataFrame]) -> DataFrame:
    """Values held by more than one row under a unique rule, and NULL primary keys, with
    the number of rows holding them (rows as stored). Each rule is one grouping, dealt out by
    the size of the table, as nearly every row has a key of its own."""
    sizes = {t: db[t].count() for t in CHECKED_TABLES}
    parts = []
    for t, cols, is_pk in _unique_rules():
        key = F.col(cols[0])
        if len(cols) > 1:
            whole = reduce(lambda a, b: a & b, (F.col(c).isNotNull() for c in cols))
            key = F.when(whole, F.concat_ws(",", *(F.col(c).cast("string") for c in cols)))
        held = dealt_out(db[t].select(key.alias("key_value")), sizes[t], "key_value").groupBy("key_value")
        parts.append(
            held.agg(F.count(F.lit(1)).alias("occurrences"))
            .where("occurrences > 1" + " OR key_value IS NULL" * is_pk)
            .select(
                F.lit(t).alias("table_name"), F.lit(",".join(cols)).alias("rule"),
                F.col("key_value").cast("string").alias("key_value"), "occurrences",
            )
        )
    return _union(parts)


CHECK_UNIQUE_SQL = " UNION ALL ".join(
    [
        f"SELECT '{t}' AS table_name, '{PRIMARY_KEYS[t]}' AS rule, CAST({PRIMARY_KEYS[t]} AS VARCHAR) AS key_value, "
        f"count(*) AS occurrences FROM {t} GROUP BY {PRIMARY_KEYS[t]} "
        f"HAVING count(*) > 1 OR {PRIMARY_KEYS[t]} IS NULL"
        for t in CHECKED_TABLES
    ]
    + [
        "SELECT 'users', 'email', email, count(*) FROM users GROUP BY email HAVING count(*) > 1",
        "SELECT 'user_reviews', 'user_id,movie_id', CAST(user_id AS VARCHAR) || ',' || CAST(movie_id AS VARCHAR), "
        "count(*) FROM user_reviews GROUP BY user_id, movie_id HAVING count(*) > 1",
    ]
)


def check_foreign_keys(db: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL reference has no parent: one row per child table, child
    column and child key, with the missing value. Each check is an anti-join of the
    projected child (key, reference) against the parent keys."""
    parts, used = [], []
    for child, col, parent, pcol in FOREIGN_KEYS:
        parts.append(
            f"SELECT '{child}' AS table_name, '{col}' AS rule, CAST(c.`{PRIMARY_KEYS[child]}` AS STRING) AS key_value, "
            f"CAST(c.`{col}` AS BIGINT) AS missing_value FROM {{{child}}} c "
            f"LEFT ANTI JOIN {{{parent}}} p ON c.`{col}` = p.`{pcol}` WHERE c.`{col}` IS NOT NULL"
        )
        used += [child, parent]
    return _sql(db, "SELECT DISTINCT * FROM (" + " UNION ALL ".join(parts) + ")", used)


CHECK_FOREIGN_KEYS_SQL = " UNION ".join(
    f"SELECT '{c}' AS table_name, '{col}' AS rule, CAST(x.{PRIMARY_KEYS[c]} AS VARCHAR) AS key_value, x.{col} AS missing_value "
    f"FROM {c} x WHERE x.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pc} = x.{col})"
    for c, col, p, pc in FOREIGN_KEYS
)


def _row_checks(db: dict[str, DataFrame], table: str, as_of: str) -> DataFrame:
    """NOT NULL and rule violations of one table from a single scan, as
    (table_name, check_kind, rule, key_value)."""
    return _row_violations(db[table], table, _not_null_checks(table) + _rule_checks(table, as_of))


def integrity_report(db: dict[str, DataFrame], as_of: str = AS_OF) -> DataFrame:
    """Every violation of the base tables in one table, tagged with its kind. NOT NULL
    and rule checks share one scan per table."""
    cols = ("table_name", "check_kind", "rule", "key_value")
    parts = [_row_checks(db, t, as_of) for t in CHECKED_TABLES] + [
        check_foreign_keys(db).withColumn("check_kind", F.lit("foreign_key")).select(*cols),
        check_unique(db).withColumn("check_kind", F.lit("unique")).select(*cols),
    ]
    return _union(parts).distinct()


INTEGRITY_REPORT_SQL = f"""
SELECT table_name, 'not_null' AS check_kind, rule, key_value FROM ({CHECK_NOT_NULL_SQL})
UNION SELECT table_name, 'rule', rule, key_value FROM ({CHECK_RULES_SQL})
UNION SELECT table_name, 'foreign_key', rule, key_value FROM ({CHECK_FOREIGN_KEYS_SQL})
UNION SELECT table_name, 'unique', rule, key_value FROM ({CHECK_UNIQUE_SQL})
"""


REFUSED = "refused_for"


def judge_rows(
    rows: DataFrame, table: str, loaded: dict[str, DataFrame], as_of: str = AS_OF, existing: DataFrame | None = None
) -> DataFrame:
    """Add ``refused_for``: why a new row of ``table`` must not be loaded, or NULL.

    The first reason that applies counts. not_null: a required column is NULL. rule: a
    declared rule fails. unique: a row that passes these two has the same unique values and a
    lower key, or ``existing`` has them. foreign_key: a row it refers to is not in ``loaded``,
    which maps the tables loaded before to their rows.
    """
    key, columns = PRIMARY_KEYS[table], rows.columns
    missing = " OR ".join(f"`{c}` IS NULL" for c in REQUIRED[table])
    broken = " OR ".join(f"NOT ({rule})" for rule in rules_for(table, as_of).values())
    judged = rows.withColumn(REFUSED, F.expr(f"CASE WHEN {missing} THEN 'not_null' WHEN {broken} THEN 'rule' END"))

    def refuse(condition: Column, reason: str) -> Column:
        return F.coalesce(F.col(REFUSED), F.when(condition, reason))

    for cols in [(key,)] * (existing is not None) + [cols for t, cols in UNIQUE_RULES if t == table]:
        fit = judged.where(F.col(REFUSED).isNull() | (F.col(REFUSED) == "unique"))
        first = fit.groupBy(*cols).agg(F.min(key).alias("_first"), F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
        judged = judged.join(broadcast_if_small(first), list(cols), "left")
        judged = judged.withColumn(REFUSED, refuse(F.col(key) > F.col("_first"), "unique")).drop("_first", "_rows")
        if existing is not None:
            taken = existing.select(*cols).distinct().withColumn("_taken", F.lit(True))
            judged = judged.join(broadcast_if_small(taken), list(cols), "left")
            judged = judged.withColumn(REFUSED, refuse(F.col("_taken"), "unique")).drop("_taken")
    for child, col, parent, parent_key in FOREIGN_KEYS:
        if child == table:
            known = loaded[parent].select(F.col(parent_key).alias(col)).distinct().withColumn("_known", F.lit(True))
            judged = judged.join(broadcast_if_small(known), col, "left")
            judged = judged.withColumn(REFUSED, refuse(F.col(col).isNotNull() & F.col("_known").isNull(), "foreign_key"))
            judged = judged.drop("_known")
    return judged.select(*columns, REFUSED)


class IntegrityError(RuntimeError):
    """Raised by a strict load when the tables break an integrity rule."""


def data_dictionary(db: dict[str, DataFrame], tables=None) -> DataFrame:
    """Per column of each table: ordinal, declared type, row count, NULL count and longest
    text (code points). One aggregate per table computes every column's figures in a
    single scan; the statement is generated from the schemas and handed to Spark SQL as
    one piece of text."""
    tables = list(tables or db.keys())
    parts = []
    for t in tables:
        fields = SCHEMAS.get(t, db[t].schema).fields
        aggs = ["count(1) AS _rows"]
        cells = []
        for i, f in enumerate(fields):
            aggs.append(f"count_if(`{f.name}` IS NULL) AS _n{i}")
            longest = f"max(length(`{f.name}`))" if f.dataType.typeName() == "string" else "CAST(NULL AS INT)"
            aggs.append(f"{longest} AS _l{i}")
            cells.append(
                f"named_struct('column_name', '{f.name}', 'ordinal', {i + 1}, 'data_type', '{f.dataType.simpleString()}', "
                f"'null_count', CAST(_n{i} AS BIGINT), 'max_length', CAST(_l{i} AS INT))"
            )
        parts.append(
            f"SELECT '{t}' AS table_name, c.column_name, c.ordinal, c.data_type, CAST(p._rows AS BIGINT) AS row_count, "
            f"c.null_count, c.max_length FROM (SELECT {', '.join(aggs)} FROM {{t{len(parts)}}}) p "
            f"LATERAL VIEW inline(array({', '.join(cells)})) c"
        )
    spark = db[tables[0]].sparkSession
    return spark.sql(" UNION ALL ".join(parts), **{f"t{i}": db[t] for i, t in enumerate(tables)})
