from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = (
    "users", "movies", "devices", "payment_methods", "viewing_history", "user_reviews",
    "subscription_changes", "signups", "catalog_raw", "tier_versions", "country_versions",
)
JSON_COLS = {"notifications_settings", "preferences", "preference_value"}


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf_small() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def sf_tiny() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        s.conf.set("spark.checkpoint.dir", str(tmp_path_factory.mktemp("work")))
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(s.conf.get("spark.checkpoint.dir"))
    return s


@pytest.fixture(scope="session")
def duck(sf_small):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_small}/{t}.parquet')")
    return con


def norm(v, col=None):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, str) and col in JSON_COLS:
        try:
            return json.dumps(json.loads(v), sort_keys=True, ensure_ascii=False)
        except ValueError:
            return v
    return v


def bag(cols, rows) -> Counter:
    return Counter(tuple(norm(r[i], c) for i, c in enumerate(cols)) for r in rows)


def spark_bag(df) -> Counter:
    return bag(df.columns, [tuple(r) for r in df.collect()])


def rows(df, *cols):
    """Collected rows as tuples of the named columns (all columns by default)."""
    cols = cols or tuple(df.columns)
    return [tuple(r[c] for c in cols) for r in df.collect()]
