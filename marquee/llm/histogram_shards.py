"""Shards of near-equal size by histogram sort, in DataFrame operations only.

Rows are sorted by a 63-bit key: 31 bits of a hash of the text, then 32 bits of a hash of
the id. Equal texts are neighbours, yet a text that fills several shards can still be cut
between its ids. The boundaries between shards come from exact byte counts: each round
counts the bytes in every cell of a grid over the key ranges that still hold an unplaced
boundary, and refines those ranges until each boundary is within tolerance of its target
or the grid has single keys. The rows themselves move once, at the end.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.common import free_name, stored

KEY_BITS = 63
STEP_BITS = 10  # each round splits an open range into 1,024 cells
ROW_BYTES = 8  # what a row takes besides its text
CELL_BYTES = 256 << 20  # a task numbers about this much of a shard


def row_size(text: str = "text") -> Column:
    """UTF-8 bytes of the text (none for NULL) plus a fixed amount per row."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long")


def sort_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    high = F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 33), 32)
    return high.bitwiseOR(F.shiftrightunsigned(F.xxhash64(doc_id, text), 32))


def find_splitters(keyed: DataFrame, parts: int, tolerance: float = 0.005) -> list[int]:
    """Keys that cut ``keyed`` (key, size) into ``parts`` ranges of near-equal size.

    A boundary may miss its target by ``tolerance`` of a mean part, or by half of the
    largest row where rows are larger than that. The driver receives at most
    2**STEP_BITS counts for each open boundary and round.
    """
    open_cells: dict[int, int] = {0: 0}  # cell number -> bytes before the cell
    targets: dict[int, list[float]] = {}
    splitters: list[int] = []
    shift, allowed = KEY_BITS, 0.0
    while open_cells:
        finer = max(0, shift - STEP_BITS)
        cells = F.shiftright("key", finer)
        inside = keyed if shift == KEY_BITS else keyed.where(F.shiftright("key", shift).isin(*open_cells))
        counts = sorted(inside.groupBy(cells.alias("cell")).agg(F.sum("size")).collect())
        if shift == KEY_BITS:
            total = sum(size for _, size in counts)
            allowed = tolerance * total / parts
            targets = {0: [total * i / parts for i in range(1, parts)]}
        next_open: dict[int, int] = {}
        next_targets: dict[int, list[float]] = {}
        for parent, before in open_cells.items():
            own = [(cell, size) for cell, size in counts if cell >> (shift - finer) == parent]
            ends = list(accumulate((size for _, size in own), initial=before))
            for target in targets[parent]:
                at = next((i for i in range(len(own)) if ends[i + 1] >= target), None)
                if at is None:  # an empty table
                    splitters.append(0)
                    continue
                cell = own[at][0]
                low, high = target - ends[at], ends[at + 1] - target
                if finer == 0 or min(low, high) <= allowed:
                    splitters.append(min((cell if low < high else cell + 1) << finer, (1 << KEY_BITS) - 1))
                else:
                    next_open[cell] = ends[at]
                    next_targets.setdefault(cell, []).append(target)
        open_cells, targets, shift = next_open, next_targets, finer
    return sorted(splitters)


def shard_documents(
    documents: DataFrame, shards: int, *, tolerance: float = 0.005, cell_bytes: int = CELL_BYTES
) -> DataFrame:
    """Add ``size``, ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... in each shard).

    Documents have doc_id and text; NULLs in either are values like others, and a NULL text
    has no bytes. Rows equal in both have one key and stay in one shard. An empty table gives
    an empty result. Columns with the new names are kept; the new ones then get underscores
    in front.
    """
    size, shard, slot = (free_name(documents, n) for n in ("size", "shard", "slot"))
    key, part, first = (free_name(documents, f"_{n}") for n in ("key", "part", "first"))
    keyed = stored(
        documents.select(sort_key().alias("key"), row_size().alias("size"), F.xxhash64("doc_id").alias("spread")),
        "histogram_shards",
    )
    splitters = find_splitters(keyed, shards, tolerance)

    def shard_of(column: str) -> Column:
        return sum(((F.col(column) >= F.lit(s)).cast("int") for s in splitters), F.lit(0))

    # Large shards are numbered in several parts at once; exact counts say where each starts.
    total = keyed.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    parts = max(1, -(-total // (shards * cell_bytes)))
    counts = keyed.groupBy(shard_of("key").alias(shard), F.pmod("spread", F.lit(parts)).alias(part)).count()
    before = Window.partitionBy(shard).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(shard, part, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(first))
    placed = (
        documents.withColumn(size, row_size())
        .withColumn(key, sort_key())
        .withColumn(shard, shard_of(key))
        .withColumn(part, F.pmod(F.xxhash64("doc_id"), F.lit(parts)))
    )
    in_part = Window.partitionBy(shard, part).orderBy(key, "doc_id")
    # One row for each cell_bytes of input: small enough to broadcast.
    return (
        placed.join(F.broadcast(starts), [shard, part])
        .withColumn(slot, (F.col(first) + F.row_number().over(in_part) - 1).cast("long"))
        .select(*documents.columns, size, shard, slot)
    )
