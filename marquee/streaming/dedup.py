"""Streaming de-duplication of views that arrive late or more than once.

The stream keeps no state. Each micro-batch is reduced to the lowest view_id per viewing
event (user, movie, start, device) and written to a folder named after the batch id, which
a replayed batch overwrites with the same rows. The current table is the same reduction
over all of them: a lower view_id replaces the kept row however late it arrives. At
intervals the table so far is written as a snapshot, and readers start from the newest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.ranking import dedup_views
from marquee.schema import SCHEMAS
from marquee.tables import completed_batches, stream_reader

COLUMNS = SCHEMAS["viewing_history"].fieldNames()


def views_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Views read as a stream of Parquet files with the declared schema."""
    return stream_reader(spark, path, SCHEMAS["viewing_history"], max_files_per_trigger)


def views_until(spark: SparkSession, out_dir: str, batch_id: int, snapshots: list[int]) -> DataFrame:
    """The de-duplicated table after ``batch_id``, from the newest of ``snapshots`` on."""
    start = max(snapshots, default=-1)
    parts = spark.read.parquet(f"{out_dir}/changes").where((F.col("batch_id") > start) & (F.col("batch_id") <= batch_id))
    views = parts.select(*COLUMNS)
    if snapshots:
        views = views.unionByName(spark.read.parquet(f"{out_dir}/snapshots/batch_id={start}").select(*COLUMNS))
    return dedup_views(views)


def run_dedup_stream(
    spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
    max_files_per_trigger: int | None = None, available_now: bool = True, compact_every: int = 100,
):
    """Start (or resume from ``checkpoint_dir``) the de-duplicating stream; returns the
    streaming query. With ``available_now`` it processes what is there and stops. Every
    ``compact_every`` batches a snapshot is written."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        dedup_views(batch).write.mode("overwrite").parquet(f"{out_dir}/changes/batch_id={batch_id}")
        if (batch_id + 1) % compact_every == 0:
            earlier = [b for b in completed_batches(spark, f"{out_dir}/snapshots") if b < batch_id]
            table = views_until(spark, out_dir, batch_id, earlier)
            table.write.mode("overwrite").parquet(f"{out_dir}/snapshots/batch_id={batch_id}")

    query = (
        views_stream(spark, source, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
    )
    query = query.trigger(availableNow=True) if available_now else query
    return query.start()


def current_views(spark: SparkSession, out_dir: str) -> DataFrame:
    """The de-duplicated table as of the last completed batch."""
    last = max(completed_batches(spark, f"{out_dir}/changes"))
    return views_until(spark, out_dir, last, completed_batches(spark, f"{out_dir}/snapshots"))
