"""Streaming device touches: as views arrive, stamp each used device's last login with
the processing date.

Each micro-batch writes the rows it changes — its known devices with the new date — to
``deltas/batch_id=<n>``, overwritten on replay, so per-batch work follows the batch, not
the devices table. Every ``compact_every`` batches the full updated devices table is
written to ``snapshots/batch_id=<n>``; with ``compact_every=1`` every batch leaves a
complete table. The current table is the newest snapshot with the later deltas laid over
it. A replayed batch rewrites the same files, so no batch is applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.streaming.dedup import views_stream
from marquee.tables import completed_batches, path_exists

_DELTA_SCHEMA = "device_id bigint, last_login_date date, batch_id bigint"


def devices_as_of(
    spark: SparkSession, out_dir: str, initial: DataFrame, before: int | None = None, snapshot_before: int | None = None
) -> DataFrame:
    """The devices table after every completed batch (or the batches before ``before``):
    the newest snapshot older than ``snapshot_before`` (or ``initial``) with the later
    deltas applied."""
    limit = before if before is not None else 1 << 62
    snap_limit = snapshot_before if snapshot_before is not None else limit
    snaps = [b for b in completed_batches(spark, f"{out_dir}/snapshots") if b < snap_limit]
    after = snaps[-1] if snaps else -1
    base = spark.read.schema(initial.schema).parquet(f"{out_dir}/snapshots/batch_id={after}") if snaps else initial
    if not path_exists(spark, f"{out_dir}/deltas"):
        return base
    deltas = spark.read.schema(_DELTA_SCHEMA).parquet(f"{out_dir}/deltas").where(
        (F.col("batch_id") > after) & (F.col("batch_id") < limit)
    )
    latest = deltas.groupBy("device_id").agg(F.max_by("last_login_date", "batch_id").alias("_touched"))
    return base.join(latest, "device_id", "left").withColumn(
        "last_login_date", F.when(F.col("_touched").isNotNull(), F.col("_touched")).otherwise(F.col("last_login_date"))
    ).select(*initial.columns)


def latest_devices(spark: SparkSession, out_dir: str, initial: DataFrame) -> DataFrame:
    """The devices table after every completed batch."""
    return devices_as_of(spark, out_dir, initial)


def run_touch_devices_stream(
    spark: SparkSession, source: str, devices: DataFrame, processing_date: str,
    out_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None, available_now: bool = True,
    compact_every: int = 1,
):
    """Start (or resume) the device-touch stream over view files at ``source``."""
    day = F.to_date(F.lit(processing_date[:10]))

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        used = batch.select("device_id").distinct().join(devices.select("device_id"), "device_id", "left_semi")
        delta = used.select("device_id", day.alias("last_login_date"))
        delta.write.mode("overwrite").parquet(f"{out_dir}/deltas/batch_id={batch_id}")
        if (batch_id + 1) % compact_every == 0:
            # Built from older snapshots only, so a replay never reads what it overwrites.
            snapshot = devices_as_of(spark, out_dir, devices, before=batch_id + 1, snapshot_before=batch_id)
            snapshot.write.mode("overwrite").parquet(f"{out_dir}/snapshots/batch_id={batch_id}")

    stream = views_stream(spark, source, max_files_per_trigger).select("device_id")
    query = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(apply_batch)
    query = query.trigger(availableNow=True) if available_now else query
    return query.start()
