"""Writing job outputs: every table of one change goes to a new folder, and a manifest
naming them is written last. Readers go through the manifest, so they see either all of
the new tables or none of them. One writer per run folder is assumed.

A table of a version may consist of several folders, also of older versions. So rows are added
without writing the table again, and a change to some months of the views takes the other months
over unread. A published folder can be given to any job in place of the original tables.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from marquee.tables import (
    MANIFEST,
    START_MONTH,
    manifest,
    month_folders,
    read_parts,
    table_parts,
    write_text_file,
)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> str:
    writer = df.write.mode(mode)
    if partition_by:
        # Each value's rows go to few tasks, so it gets few files; adaptive execution splits
        # the large ones.
        writer = df.hint("rebalance", *partition_by).write.mode(mode).partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_manifest(spark: SparkSession, run_dir: str, tables: dict[str, list[str]], base: str | None = None) -> None:
    """Make a version visible: ``tables`` by their parts, all others as they are in ``base``."""
    older = manifest(spark, base) if base else None
    if older:  # versions do not pile up on one another
        tables, base = {**older["tables"], **tables}, older["base"]
    write_text_file(spark, f"{run_dir}/{MANIFEST}", json.dumps({"tables": tables, "base": base}, sort_keys=True))


def publish(
    spark: SparkSession,
    run_dir: str,
    tables: dict[str, DataFrame],
    partition_by: dict[str, list[str]] | None = None,
    *,
    kept: dict[str, list[str]] | None = None,
    base: str | None = None,
) -> dict[str, str]:
    """Write each table under ``run_dir/<name>`` (partitioned where ``partition_by`` says)
    and then the manifest that makes them visible together. Returns the paths written.

    ``kept`` names parts that a table takes over besides the rows written.
    """
    paths, by, kept = {}, partition_by or {}, kept or {}
    for name, df in tables.items():
        paths[name] = write_table(df, f"{run_dir}/{name}", partition_by=by.get(name))
    parts = {
        name: [*kept.get(name, []), *(month_folders(spark, p) if by.get(name) == [START_MONTH] else [p])]
        for name, p in paths.items()
    }
    write_manifest(spark, run_dir, {**kept, **parts}, base)
    return paths


def published(spark: SparkSession, run_dir: str) -> dict[str, DataFrame]:
    """The tables of a completed run; a run without a manifest is not visible."""
    version = manifest(spark, run_dir)
    if version is None:
        raise FileNotFoundError(f"no published tables under {run_dir}")
    return {name: read_parts(spark, name, parts) for name, parts in version["tables"].items()}


def append_rows(spark: SparkSession, data_dir: str, run_dir: str, rows: dict[str, DataFrame], **tables: DataFrame) -> dict[str, str]:
    """Publish a version of ``data_dir`` with ``rows`` added to its tables and ``tables`` beside
    them. Only what is new is written."""
    kept = {name: table_parts(spark, data_dir, name) for name in rows}
    return publish(spark, run_dir, {**tables, **rows}, kept=kept, base=data_dir)


def split_months(spark: SparkSession, parts: Iterable[str], start: str, end: str) -> tuple[list[str], list[str]]:
    """The parts of the views that can hold rows with ``start <= start_time < end``, and the
    others. A part that is not stored by month can hold any."""
    touched, others = [], []
    for part in (folder for path in parts for folder in month_folders(spark, path)):
        _, by_month, month = part.rstrip("/").rpartition(f"{START_MONTH}=")
        # Views without a start time have a folder of their own, whose name is no date.
        inside = not by_month or (month[:1].isdigit() and str(start)[:7] <= month[:7] and f"{month} 00:00:00" < str(end))
        (touched if inside else others).append(part)
    return touched, others


def append_new_keys(existing: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Rows of ``rows`` whose ``key`` is not yet in ``existing``: appending only these
    makes a rerun of the same batch add nothing twice."""
    return rows.join(existing.select(key), key, "left_anti")
