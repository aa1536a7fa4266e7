"""Dense, repeatable surrogate keys without a single-partition window.

``assign_keys`` numbers rows 1..n in a given order and adds an offset. The rows are
range-partitioned and sorted by the order columns, tagged with their partition and
position, and materialised once with a reliable checkpoint, so the counting pass and the
numbering pass see the very same partitions. Per-partition counts (one row per
partition, a bounded size) give the offset of each partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.common import broadcast_if_small, scalar

_LOW_BITS = (1 << 33) - 1


def max_key(df: DataFrame, key: str) -> int:
    """Largest value of ``key``, or 0 for an empty table."""
    return int(scalar(df.agg(F.coalesce(F.max(key), F.lit(0)).cast("long"))))


def assign_keys(df: DataFrame, order_by: list[Column | str], name: str, start_after: int = 0) -> DataFrame:
    """Add column ``name`` = ``start_after`` + rank (1-based) in ``order_by`` order.

    ``order_by`` must identify rows uniquely for the numbering to be repeatable.
    """
    ordered = df.orderBy(*order_by).withColumn("_mid", F.monotonically_increasing_id())
    tagged = ordered.withColumn("_pid", F.shiftrightunsigned("_mid", 33)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))
    )
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_pid", "_off")
    # One row per partition: a proven bound, so broadcasting it is safe.
    numbered = tagged.join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.lit(int(start_after)) + F.col("_off") + F.col("_pos") + 1).cast("long")
    )
    return numbered.drop("_mid", "_pid", "_pos", "_off")


def previous_in_order(df: DataFrame, key: str, order_by: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: ``value`` of the previous row with the same ``key`` in ``order_by``
    order (NULL for a key's first row), like ``lag`` over a window partitioned by ``key``.

    Instead of a window, which gathers each key in one task, rows get a global sequence
    number in (key, order) order (range-partitioned, so a key holding a large share of
    the rows is spread over many tasks) and each row is joined to the row numbered one
    lower on that unique number, an evenly hashed equi-join.
    """
    seq = assign_keys(df, [key, *order_by], "_seq", 0)
    prev = seq.select(
        (F.col("_seq") + 1).alias("_seq"), F.col(key).alias("_prev_key"), F.col(value).alias("_prev_value")
    )
    joined = seq.join(prev, "_seq", "left")
    return joined.withColumn(
        name, F.when(F.col("_prev_key") == F.col(key), F.col("_prev_value"))
    ).drop("_seq", "_prev_key", "_prev_value")


def remap_keys(facts: DataFrame, mappings: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Translate source ids in ``facts`` to assigned ids.

    ``mappings`` maps a fact column to a DataFrame of (source_key, assigned id); each fact
    column is replaced by its assigned id through one left join per mapping. Facts with
    a non-NULL source id that has no mapping are skipped and returned separately with the
    column that failed. Returns (remapped facts, skipped facts with ``reason``)."""
    out = facts.withColumn("_reason", F.lit(None).cast("string"))
    for col, mapping in mappings.items():
        src, dst = mapping.columns[:2]
        m = mapping.select(F.col(src).alias(col), F.col(dst).alias("_mapped"))
        out = out.join(broadcast_if_small(m), col, "left").withColumn(
            "_reason",
            F.coalesce(
                F.col("_reason"),
                F.when(F.col(col).isNotNull() & F.col("_mapped").isNull(), F.lit(f"no mapping for {col}")),
            ),
        ).withColumn(col, F.col("_mapped")).drop("_mapped")
    cols = facts.columns
    remapped = out.where(F.col("_reason").isNull()).select(*cols)
    skipped = out.where(F.col("_reason").isNotNull()).select(*cols, F.col("_reason").alias("reason"))
    return remapped, skipped
