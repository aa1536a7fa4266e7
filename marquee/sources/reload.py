"""Loading whole tables: counts after a load and replacing tables with cascades."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.schema import BASE_TABLES, dependants, load_order


def table_counts(db: dict[str, DataFrame], tables=BASE_TABLES) -> DataFrame:
    """One row with the row count (rows as stored) of each table, one column per table.

    Each table is counted on its own and the one-row counts are pivoted into columns, so
    no join between tables is needed.
    """
    counts = reduce(
        lambda a, b: a.unionByName(b),
        [db[t].select(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("n")) for t in tables],
    )
    wide = counts.groupBy().pivot("table_name", list(tables)).agg(F.first("n"))
    return wide.select(*[F.coalesce(F.col(t), F.lit(0)).cast("long").alias(t) for t in tables])


TABLE_COUNTS_SQL = """
SELECT (SELECT count(*) FROM users) AS users, (SELECT count(*) FROM movies) AS movies,
       (SELECT count(*) FROM devices) AS devices, (SELECT count(*) FROM payment_methods) AS payment_methods,
       (SELECT count(*) FROM viewing_history) AS viewing_history
"""


def reload_plan(db: dict[str, DataFrame], replacements: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The tables after replacing ``replacements``: every table that refers to a replaced
    one, directly or through others, becomes empty; the rest keep their rows. The result
    is ordered parents before children, the order in which to load them."""
    emptied = dependants(set(replacements)) & set(db)
    out = {}
    for name in load_order(db.keys()):
        if name in replacements:
            out[name] = replacements[name].select(*db[name].columns)
        elif name in emptied:
            out[name] = db[name].limit(0)
        else:
            out[name] = db[name]
    return out


def row_counts(db: dict[str, DataFrame]) -> DataFrame:
    """One row per table: its name and row count (rows as stored)."""
    return reduce(
        lambda a, b: a.unionByName(b),
        [df.select(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for t, df in db.items()],
    )
