"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.tables import new_run_dir

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def free_name(df: DataFrame, name: str) -> str:
    """``name``, prefixed until no column of ``df`` has it (compared without case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared work folder and read it back.

    Cuts the lineage: later passes read the files, whichever executors have been lost.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def use_small_batches(spark: SparkSession) -> None:
    """From now on, Spark sends rows to Python in batches of about 4 MB instead of 64 MB, unless the
    session has a limit of its own.

    A Python worker holds a batch several times over, and does not give that memory back between
    tasks. With whole texts, that is most of what an executor needs besides its heap.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, "4m")


def unit_hash(*cols: Column) -> Column:
    """A repeatable pseudo-random number in [0, 1) drawn from the given columns."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / F.lit(float(1 << 53))


def summed(blocks: DataFrame, like: np.ndarray) -> np.ndarray:
    """Sum of float64 arrays that tasks return as bytes, one binary column per row.

    The sum runs as a tree over the executors, so the driver receives about the square
    root of the number of tasks, each array no larger than ``like``. No rows give zeros.
    """
    shape = like.shape
    arrays = blocks.rdd.map(lambda row: np.frombuffer(row[0], dtype=np.float64).reshape(shape))
    return arrays.treeAggregate(np.zeros(shape), lambda a, b: a + b, lambda a, b: a + b)


def split_words(text: str) -> list[bytes]:
    """The lower-cased words of a text, split at ASCII white space."""
    return text.lower().encode("utf-8", "replace").split()


def word_codes(texts: list[str], unit: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """32-bit hashes (above 0) of the words of all texts in one array, each text filled up with
    zeros to a multiple of ``unit``; where each text starts, and its number of words."""
    return codes_of([split_words(t) for t in texts], unit)


def codes_of(words: list[list[bytes]], unit: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``word_codes`` of texts that are split already."""
    number = np.array([len(w) for w in words], dtype=np.int64)
    room = -(-number // unit) * unit
    start = np.cumsum(room) - room
    flat = np.fromiter(map(crc32, chain.from_iterable(words)), dtype=np.uint64, count=int(number.sum()))
    flat = np.maximum(flat, 1)
    if unit == 1:
        return flat, start, number
    out = np.zeros(int(room.sum()), dtype=np.uint64)
    out[np.arange(len(flat)) + np.repeat(start - (np.cumsum(number) - number), number)] = flat
    return out, start, number


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_runs(*texts: Sequence[str], limit: int = 500_000) -> Iterator[slice]:
    """Slices of a batch holding about ``limit`` characters each, over all lists of equal length
    in ``texts``, so that the arrays made from one slice stay small however long the texts are.
    A row counts 500 characters more, for what even a short text takes."""
    start, size = 0, 0
    for i, row in enumerate(zip(*texts)):
        more = sum(map(len, row)) + 500
        if size and size + more > limit:
            yield slice(start, i)
            start, size = i, 0
        size += more
    if size:
        yield slice(start, i + 1)
