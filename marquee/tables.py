"""Reading the cinema tables and finding the shared work folder.

A *catalog* here is simply a mapping of table name to DataFrame. Tables are stored as
Parquet, one file or folder per table, named ``<table>.parquet`` under a base folder.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from marquee.schema import SCHEMAS

MANIFEST = "_MANIFEST.json"

# Partition column of a stored views table: the first day of the month of start_time.
START_MONTH = "start_month"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def month_folders(spark: SparkSession, path: str) -> list[str]:
    """The folders of a table that is stored by month, one each; else just ``path``."""
    fs, p = _fs(spark, path)
    if not fs.exists(p) or fs.isFile(p):
        return [path]
    names = [status.getPath().getName() for status in fs.listStatus(p) if status.isDirectory()]
    return [f"{path}/{name}" for name in sorted(names) if name.startswith(f"{START_MONTH}=")] or [path]


def manifest(spark: SparkSession, base_dir: str) -> dict | None:
    """What a published version consists of: the folders of its tables, and the base folder for
    tables that it leaves as they were. None for a plain folder of tables."""
    path = f"{base_dir.rstrip('/')}/{MANIFEST}"
    return json.loads(read_text_file(spark, path)) if path_exists(spark, path) else None


def table_parts(spark: SparkSession, base_dir: str, name: str) -> list[str]:
    """The files and folders that together hold a table of a folder or published version."""
    version = manifest(spark, base_dir)
    if version is None:
        return [table_path(base_dir, name)]
    if name in version["tables"]:
        return version["tables"][name]
    return table_parts(spark, version["base"], name) if version["base"] else [table_path(base_dir, name)]


def read_parts(spark: SparkSession, name: str, parts: list[str]) -> DataFrame:
    """A table from its parts, with its declared schema (columns bound by name, in declared
    order). Declaring the schema skips the footer-reading job that inference needs and
    fails a read whose stored types disagree with the declaration."""
    schema = SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(*parts)
    return spark.read.schema(schema).parquet(*parts) if parts else spark.createDataFrame([], schema)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of a folder or of a published version of the tables."""
    return read_parts(spark, name, table_parts(spark, base_dir, name))


def load(spark: SparkSession, base_dir: str, *names: str) -> dict[str, DataFrame]:
    """Lazily open the named tables; nothing is read until an action runs."""
    return {n: read_table(spark, base_dir, n) for n in names}


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder), which the
    cluster points at shared storage. There is deliberately no local fallback.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs that write"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work root."""
    return f"{work_root(spark)}/marquee/{job}/{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.isFile(p))


def stream_reader(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None):
    """A streaming Parquet reader over a table stored as a folder of files or as a
    single file (then its folder is watched, filtered to that file name)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def completed_batches(spark: SparkSession, path: str) -> list[int]:
    """Batch ids of the ``batch_id=<n>`` folders under ``path`` whose write completed."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    ids = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch_id=") and path_exists(spark, f"{path}/{name}/_SUCCESS"):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker or manifest file through the cluster file system."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
