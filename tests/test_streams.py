"""Streams fed batch by batch give the batch jobs' results; replays and restarts change
nothing. Each input file is one arrival."""

from __future__ import annotations

import datetime as dt

from conftest import rows
from pyspark.sql import functions as F

from marquee.operators import changes as M
from marquee.operators.ranking import dedup_views
from marquee.schema import SCHEMAS
from marquee.streaming import dedup, devices, subscription_log
from marquee.tables import read_table


def test_dedup_stream_matches_batch_and_replaces_late_lower_ids(spark, tmp_path, sf_tiny):
    views = read_table(spark, sf_tiny, "viewing_history")
    # Rows arrive out of id order, so many groups see a lower view_id after a higher one.
    frames = [views.where(F.pmod("view_id", F.lit(3)) == b) for b in (2, 1, 0)]
    flat = _flatten(spark, tmp_path, frames, "views")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    dedup.run_dedup_stream(spark, flat, out, ckpt, max_files_per_trigger=1).awaitTermination()
    want = sorted(rows(dedup_views(views)))
    assert sorted(rows(dedup.current_views(spark, out))) == want
    # Restarting from the checkpoint finds nothing new and changes nothing.
    dedup.run_dedup_stream(spark, flat, out, ckpt, max_files_per_trigger=1).awaitTermination()
    assert sorted(rows(dedup.current_views(spark, out))) == want


def test_dedup_stream_lower_id_later(spark, tmp_path):
    t0 = dt.datetime(2024, 1, 1, 10)
    s = SCHEMAS["viewing_history"]

    def row(vid, pct):
        return (vid, 1, 1, 1, t0, t0, pct, t0)

    frames = [spark.createDataFrame([row(10, 90)], s), spark.createDataFrame([row(5, 40)], s)]
    flat = _flatten(spark, tmp_path, frames, "views")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    dedup.run_dedup_stream(spark, flat, out, ckpt, max_files_per_trigger=1).awaitTermination()
    assert rows(dedup.current_views(spark, out), "view_id", "viewed_percentage") == [(5, 40)]


def _flatten(spark, tmp_path, frames, name):
    src, flat = tmp_path / f"{name}_src", tmp_path / f"{name}_flat"
    flat.mkdir()
    for i, df in enumerate(frames):
        df.coalesce(1).write.parquet(str(src / str(i)))
        for f in (src / str(i)).glob("*.parquet"):
            (flat / f"{i:03d}_{f.name}").write_bytes(f.read_bytes())
    return str(flat)


def test_touch_devices_stream(spark, tmp_path, sf_tiny):
    views = read_table(spark, sf_tiny, "viewing_history")
    devs = read_table(spark, sf_tiny, "devices")
    frames = [views.where(F.pmod("view_id", F.lit(4)) == b) for b in range(4)]
    flat = _flatten(spark, tmp_path, frames, "views")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    devices.run_touch_devices_stream(spark, flat, devs, "2025-01-02", out, ckpt, max_files_per_trigger=1).awaitTermination()
    want = sorted(rows(M.touch_devices(devs, views, "2025-01-02")))
    assert sorted(rows(devices.latest_devices(spark, out, devs))) == want
    devices.run_touch_devices_stream(spark, flat, devs, "2025-01-02", out, ckpt, max_files_per_trigger=1).awaitTermination()
    assert sorted(rows(devices.latest_devices(spark, out, devs))) == want


def test_subscription_log_stream_across_batches(spark, tmp_path, sf_tiny):
    users = read_table(spark, sf_tiny, "users")
    changes = read_table(spark, sf_tiny, "subscription_changes")
    n = changes.count()
    frames = [changes.where((F.col("change_id") > n * b // 3) & (F.col("change_id") <= n * (b + 1) // 3)) for b in range(3)]
    flat = _flatten(spark, tmp_path, frames, "changes")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    subscription_log.run_subscription_log_stream(spark, flat, users, out, ckpt, max_files_per_trigger=1).awaitTermination()
    log, _, _ = M.apply_subscription_changes(users, changes)
    want = sorted(rows(log))
    assert sorted(rows(subscription_log.read_log(spark, out))) == want
    subscription_log.run_subscription_log_stream(spark, flat, users, out, ckpt, max_files_per_trigger=1).awaitTermination()
    assert sorted(rows(subscription_log.read_log(spark, out))) == want


def test_late_changes_correct_the_log(spark, tmp_path, sf_tiny):
    """Requests dealt out over files at random, so that most come late."""
    users = read_table(spark, sf_tiny, "users")
    changes = read_table(spark, sf_tiny, "subscription_changes")
    frames = [changes.where(F.pmod(F.xxhash64("change_id"), F.lit(4)) == b) for b in range(4)]
    flat = _flatten(spark, tmp_path, frames, "changes")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    subscription_log.run_subscription_log_stream(spark, flat, users, out, ckpt, max_files_per_trigger=1).awaitTermination()
    log, _, _ = M.apply_subscription_changes(users, changes)
    assert sorted(rows(subscription_log.read_log(spark, out))) == sorted(rows(log))


def test_dedup_stream_with_snapshots_matches_batch(spark, tmp_path, sf_tiny):
    views = read_table(spark, sf_tiny, "viewing_history")
    frames = [views.where(F.pmod("view_id", F.lit(2)) == b) for b in (1, 0)]
    flat = _flatten(spark, tmp_path, frames, "views")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    dedup.run_dedup_stream(spark, flat, out, ckpt, max_files_per_trigger=1, compact_every=2).awaitTermination()
    assert sorted(rows(dedup.current_views(spark, out))) == sorted(rows(dedup_views(views)))


def _forget_last_commit(ckpt: str) -> None:
    """Simulate a stop after a batch's output was written but before it was committed."""
    import pathlib

    folder = pathlib.Path(ckpt) / "commits"
    last = max(folder.glob("[0-9]*"), key=lambda p: int(p.name))
    last.unlink()
    crc = folder / f".{last.name}.crc"
    if crc.exists():
        crc.unlink()


def test_replayed_batches_change_nothing(spark, tmp_path, sf_tiny):
    views = read_table(spark, sf_tiny, "viewing_history")
    devs = read_table(spark, sf_tiny, "devices")
    frames = [views.where(F.pmod("view_id", F.lit(3)) == b) for b in range(3)]
    flat = _flatten(spark, tmp_path, frames, "views")

    out, ckpt = str(tmp_path / "dev_out"), str(tmp_path / "dev_ckpt")
    devices.run_touch_devices_stream(spark, flat, devs, "2025-01-02", out, ckpt, max_files_per_trigger=1).awaitTermination()
    _forget_last_commit(ckpt)
    devices.run_touch_devices_stream(spark, flat, devs, "2025-01-02", out, ckpt, max_files_per_trigger=1).awaitTermination()
    assert sorted(rows(devices.latest_devices(spark, out, devs))) == sorted(rows(M.touch_devices(devs, views, "2025-01-02")))

    out, ckpt = str(tmp_path / "dedup_out"), str(tmp_path / "dedup_ckpt")
    dedup.run_dedup_stream(spark, flat, out, ckpt, max_files_per_trigger=1).awaitTermination()
    _forget_last_commit(ckpt)
    dedup.run_dedup_stream(spark, flat, out, ckpt, max_files_per_trigger=1).awaitTermination()
    assert sorted(rows(dedup.current_views(spark, out))) == sorted(rows(dedup_views(views)))


def test_replayed_log_batch_adds_no_rows(spark, tmp_path, sf_tiny):
    users = read_table(spark, sf_tiny, "users")
    changes = read_table(spark, sf_tiny, "subscription_changes")
    n = changes.count()
    frames = [changes.where((F.col("change_id") > n * b // 2) & (F.col("change_id") <= n * (b + 1) // 2)) for b in range(2)]
    flat = _flatten(spark, tmp_path, frames, "changes")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    subscription_log.run_subscription_log_stream(spark, flat, users, out, ckpt, max_files_per_trigger=1).awaitTermination()
    _forget_last_commit(ckpt)
    subscription_log.run_subscription_log_stream(spark, flat, users, out, ckpt, max_files_per_trigger=1).awaitTermination()
    log, _, _ = M.apply_subscription_changes(users, changes)
    assert sorted(rows(subscription_log.read_log(spark, out))) == sorted(rows(log))


def test_touch_stream_recovers_a_stop_before_commit_then_continues(spark, tmp_path, sf_tiny):
    views = read_table(spark, sf_tiny, "viewing_history")
    devs = read_table(spark, sf_tiny, "devices")
    frames = [views.where(F.pmod("view_id", F.lit(3)) == b) for b in range(3)]
    flat = _flatten(spark, tmp_path, frames[:2], "views")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    devices.run_touch_devices_stream(spark, flat, devs, "2025-01-02", out, ckpt, max_files_per_trigger=1).awaitTermination()
    # Stop after batch 1's delta and snapshot were written but before its commit.
    _forget_last_commit(ckpt)
    extra = tmp_path / "extra"
    frames[2].coalesce(1).write.parquet(str(extra))
    for f in extra.glob("*.parquet"):
        (tmp_path / "views_flat" / f"999_{f.name}").write_bytes(f.read_bytes())
    devices.run_touch_devices_stream(spark, flat, devs, "2025-01-02", out, ckpt, max_files_per_trigger=1).awaitTermination()
    assert sorted(rows(devices.latest_devices(spark, out, devs))) == sorted(rows(M.touch_devices(devs, views, "2025-01-02")))


def test_touch_stream_with_sparse_snapshots(spark, tmp_path, sf_tiny):
    views = read_table(spark, sf_tiny, "viewing_history")
    devs = read_table(spark, sf_tiny, "devices")
    frames = [views.where(F.pmod("view_id", F.lit(5)) == b) for b in range(5)]
    flat = _flatten(spark, tmp_path, frames, "views")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    devices.run_touch_devices_stream(
        spark, flat, devs, "2025-01-02", out, ckpt, max_files_per_trigger=1, compact_every=2
    ).awaitTermination()
    from marquee.tables import completed_batches

    assert completed_batches(spark, f"{out}/snapshots") == [1, 3]
    assert sorted(rows(devices.latest_devices(spark, out, devs))) == sorted(rows(M.touch_devices(devs, views, "2025-01-02")))
