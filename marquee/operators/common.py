"""Building blocks shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.tables import START_MONTH

# Largest estimated size of a side that may be broadcast to every executor.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

# Rows that one task groups where a table is dealt out by its size.
TASK_ROWS = 250_000


def dealt_out(df: DataFrame, rows: int, *cols: str) -> DataFrame:
    """Deal ``df`` out by ``cols`` over as many tasks as ``rows`` rows need, so that what a task
    holds does not grow with the table. Groupings by these columns need no other exchange."""
    return df.repartition(1 + rows // TASK_ROWS, *cols)


def distinct_views(views: DataFrame, *cols: str) -> DataFrame:
    """One row per ``view_id``.

    Rows that share a view_id are exact re-deliveries, so any one of them stands for the
    view. The de-duplication hashes on view_id, which spreads evenly even when a few
    users or movies own most views; later per-user or per-movie aggregates then combine
    partially on the map side and shuffle only small partial results.
    """
    out = views.dropDuplicates(["view_id"])
    return out.select(*cols) if cols else out


def with_start_month(views: DataFrame) -> DataFrame:
    """Add the month partition column used when a views table is written."""
    return views.withColumn(START_MONTH, F.trunc(F.to_date("start_time"), "month"))


def in_start_range(views: DataFrame, lo: str | None, hi: str | None) -> DataFrame:
    """Views with ``lo <= start_time < hi`` (either bound may be None). When the table is
    stored partitioned by month, the same range on the month column prunes whole
    partitions before any file is opened."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col("start_time") >= F.to_timestamp_ntz(F.lit(lo)))
    if hi is not None:
        cond = cond & (F.col("start_time") < F.to_timestamp_ntz(F.lit(hi)))
    if START_MONTH in views.columns:
        if lo is not None:
            cond = cond & (F.col(START_MONTH) >= F.trunc(F.to_date(F.lit(lo)), "month"))
        if hi is not None:
            cond = cond & (F.col(START_MONTH) <= F.to_date(F.lit(hi)))
    return views.where(cond)


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of a DataFrame's optimized plan."""
    stats = df._jdf.queryExecution().optimizedPlan().stats()
    return int(str(stats.sizeInBytes()))


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Hint a broadcast only when the estimated size is under ``limit``.

    Beyond the limit the side is left to a shuffle join, where adaptive execution can
    split skewed partitions.
    """
    return F.broadcast(df) if estimated_bytes(df) <= limit else df


def scalar(df: DataFrame):
    """The single value of a one-row, one-column aggregate."""
    row = df.first()
    return None if row is None else row[0]
