"""The trie of conversations that begin alike.

A node of the trie is a sequence of turns that some conversation starts with. It tells how many
conversations share it, and how much text need not be processed again where their common
beginnings are computed once.

Each conversation becomes a row of turn ids. The rows are range-sharded in their order, so that
the members of a node are neighbours. A task puts its rows into a padded matrix and sorts them
with lexsort. A node starts at a row where the ids of any column so far differ from those of the
row before, and sums over the rows up to the next start give its figures, depth by depth.

Only the nodes that the first or last row of a shard belongs to can go on in another shard. They
are handed on as two rows of partial figures, which are sharded and summed in the same way, until
one task holds all that is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import stored
from marquee.operators.common import broadcast_if_small

COLUMNS = 32  # width of a matrix; longer conversations go on in further ones
PAD = -1  # below all turn ids
NO_ENDS = hashlib.sha256(b"").hexdigest()
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
FIGURES = ("members", "lowest", "children", "leaves", "saved")  # of a path's nodes, from the root
PATH = "ids array<long>, sizes array<long>, keys array<binary>, " + ", ".join(f"{c} array<long>" for c in FIGURES)
OUTPUT = pa.schema(
    [(c, pa.int64()) for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")]
    + [("ends_sha256", pa.string()), ("key", pa.binary()), ("parent_key", pa.binary()), ("ends", pa.list_(pa.int64()))]
    + [(c, pa.list_(pa.int64())) for c in ("ids", "sizes")]
    + [("keys", pa.list_(pa.binary()))]
    + [(c, pa.list_(pa.int64())) for c in FIGURES]
)


class Rows:
    """Rows of turn ids with the figures of the nodes on their paths, in the order of the ids."""

    def __init__(self, table: pa.Table):
        def flat(name: str) -> np.ndarray:
            return table[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)

        conv = table["conv_id"].to_numpy()
        length = table["ids"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        self.ids, self.sizes = flat("ids"), flat("sizes")
        self.first_turn = np.cumsum(length) - length
        order = self._order(length, conv)
        self.conv, self.length, self.first_turn = conv[order], length[order], self.first_turn[order]
        # Each row has one more node than turns, the root.
        self.first_node = (np.cumsum(length + 1) - length - 1)[order]
        self.keys = flat("keys") if "keys" in table.column_names else None
        if self.keys is None:
            n = len(self.ids) + len(length)
            self.figures = {name: np.zeros(n, dtype=np.int64) for name in FIGURES}
            self.figures["members"] += 1
            self.figures["lowest"] += np.repeat(conv, length + 1)
        else:
            self.figures = {name: flat(name) for name in FIGURES}

    def _matrix(self, rows: np.ndarray, length: np.ndarray, first: int) -> np.ndarray:
        """Ids of the rows from turn ``first`` on, filled up at the end."""
        turn = first + np.arange(COLUMNS)
        there = turn < length[rows, None]
        matrix = np.full(there.shape, PAD, dtype=np.int64)
        matrix[there] = self.ids[(self.first_turn[rows, None] + turn)[there]]
        return matrix

    def _order(self, length: np.ndarray, conv: np.ndarray) -> np.ndarray:
        """Rows by ids, a shorter one before those that go on, then by conversation. The last
        turns are sorted first; their order then decides between equal earlier ones."""
        rank = np.empty(len(conv), dtype=np.int64)
        rank[np.argsort(conv, kind="stable")] = np.arange(len(conv))
        for first in reversed(range(0, max(length.max(), 1), COLUMNS)):
            rows = np.flatnonzero(length >= first)
            order = np.lexsort((rank[rows], *self._matrix(rows, length, first).T[::-1]))
            rank[rows[order]] = np.arange(len(rows))
        return np.argsort(rank)

    def depths(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each depth, the rows that reach it and whether a node starts there."""
        rows, new = np.arange(len(self.length)), np.arange(len(self.length)) == 0
        yield rows, new
        for first in range(0, self.length.max(), COLUMNS):
            longer = np.flatnonzero(self.length[rows] > first)
            follows = np.r_[False, np.diff(longer) == 1]
            before = np.where(follows, new[longer], True)
            rows = rows[longer]
            matrix = self._matrix(rows, self.length, first)
            changed = np.ones(matrix.shape, dtype=bool)
            changed[1:] = matrix[1:] != matrix[:-1]
            changed[:, 0] |= before
            np.logical_or.accumulate(changed, axis=1, out=changed)
            for column in range(min(COLUMNS, self.length.max() - first)):
                reach = self.length[rows] > first + column
                yield rows[reach], changed[reach, column]
            new = changed[:, -1]

    def turns(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        own = slice(self.first_turn[row], self.first_turn[row] + self.length[row])
        return self.ids[own], self.sizes[own]

    def path_keys(self, row: int) -> list[bytes]:
        """128-bit names of the nodes on the way to a row."""
        if self.keys is not None:
            return list(self.keys[self.first_node[row] : self.first_node[row] + self.length[row] + 1])
        so_far = hashlib.blake2b(digest_size=16)
        keys = [so_far.digest()]
        for turn in self.turns(row)[0]:
            so_far.update(turn.tobytes())
            keys.append(so_far.digest())
        return keys


def _ends(ids: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, ids.tolist())).encode()).hexdigest()


def trie_nodes(table: pa.Table, whole: bool) -> Iterator[pa.RecordBatch]:
    """The finished nodes of a shard, and its open ones as rows of partial figures. ``whole``
    says that there is no other shard, so that no node stays open."""

    def batch(**columns) -> pa.RecordBatch:
        rows = len(next(iter(columns.values())))
        return pa.record_batch(
            [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(rows, f.type) for f in OUTPUT], OUTPUT
        )

    rows = Rows(table)
    n, edges = len(rows.length), [0, len(rows.length) - 1]
    keys = [rows.path_keys(row) for row in edges]
    figures = [{name: np.zeros(len(k), dtype=np.int64) for name in FIGURES} for k in keys]
    for values in figures:
        values["lowest"] += np.iinfo(np.int64).max  # where another row has the figures
    at = np.zeros(n, dtype=np.int64)
    below: dict | None = None
    for depth, (reach, new) in reversed(list(enumerate(rows.depths()))):
        starts = np.flatnonzero(new)
        at[reach] = np.cumsum(new) - 1
        entry = rows.first_node[reach] + depth
        value = {
            name: (np.minimum if name == "lowest" else np.add).reduceat(rows.figures[name][entry], starts) for name in FIGURES
        }
        is_open = np.zeros(len(starts), dtype=bool)
        if not whole:
            is_open[[at[row] for row in edges if rows.length[row] >= depth]] = True
        if below is not None:
            parent, done = at[below["row"]], ~below["open"]
            value["children"] += np.bincount(parent[done], minlength=len(starts))
            for name in ("leaves", "saved"):
                np.add.at(value[name], parent[done], below[name][done])
            yield from _finished(rows, batch, below, depth + 1, value["lowest"][parent], is_open[parent], at, edges, keys)
        size = rows.sizes[rows.first_turn[reach[starts]] + depth - 1] if depth else 0
        closed = ~is_open
        value["leaves"] = np.where(closed & (value["children"] == 0), 1, value["leaves"])
        value["saved"] = value["saved"] + np.where(closed, (value["members"] - 1) * size, 0)
        for i in np.flatnonzero(is_open):  # at most two
            edge = next(e for e, row in enumerate(edges) if rows.length[row] >= depth and at[row] == i)
            for name in FIGURES:
                figures[edge][name][depth] = value[name][i]
        below = {**value, "open": is_open, "row": reach[starts], "last": reach[np.r_[starts[1:], len(reach)] - 1]}
    nobody = np.zeros(1, dtype=np.int64)
    yield from _finished(rows, batch, below, 0, nobody, np.zeros(1, dtype=bool), at, edges, keys)
    if not whole:
        turns = [rows.turns(row) for row in edges]
        yield batch(
            conv_id=rows.conv[edges], ids=[t[0] for t in turns], sizes=[t[1] for t in turns], keys=keys,
            **{name: [f[name] for f in figures] for name in FIGURES},
        )


def _finished(rows, batch, nodes, depth, parent_conv, parent_open, at, edges, keys) -> Iterator[pa.RecordBatch]:
    """The nodes of one depth that are complete, and who ends at the open ones."""
    # Conversations that end at a node come first among its rows.
    ends, paths = {}, rows.keys is not None
    ending = np.flatnonzero(rows.length == depth) if not paths else np.zeros(0, dtype=np.int64)
    if len(ending):
        node = np.searchsorted(nodes["row"], ending, side="right") - 1
        first = np.flatnonzero(np.r_[True, np.diff(node) > 0])
        ends = dict(zip(node[first].tolist(), np.split(rows.conv[ending], first[1:])))
    done = np.flatnonzero(~nodes["open"])
    if len(done):
        parent_key = [None] * len(done)
        for i in np.flatnonzero(parent_open[done]):
            row = nodes["row"][done[i]]
            edge = next(e for e, other in enumerate(edges) if rows.length[other] >= depth - 1 and at[other] == at[row])
            parent_key[i] = keys[edge][depth - 1]
        known = (depth > 0) & ~parent_open[done]
        yield batch(
            conv_id=nodes["lowest"][done],
            depth=np.full(len(done), depth),
            parent_conv_id=pa.array(parent_conv[done], mask=~known),
            parent_key=parent_key,
            n_convs=nodes["members"][done],
            n_children=nodes["children"][done],
            n_leaves=nodes["leaves"][done],
            saved_tokens=nodes["saved"][done],
            ends_sha256=[None if paths else _ends(ends[i]) if i in ends else NO_ENDS for i in done.tolist()],
            key=rows.keys[rows.first_node[nodes["row"][done]] + depth] if paths else [None] * len(done),
        )
    for i in np.flatnonzero(nodes["open"]).tolist():
        if i in ends:
            edge = next(e for e, row in enumerate(edges) if rows.length[row] >= depth and nodes["row"][i] <= row <= nodes["last"][i])
            yield batch(key=[keys[edge][depth]], ends=[ends[i]])


def hash_ends(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digest of the sorted ids of each key. Rows come sorted and are not gathered, so a key may
    have any number of them."""
    key, digest = None, None
    for batch in batches:
        first = np.flatnonzero(np.r_[True, batch["key"].to_numpy()[1:] != batch["key"].to_numpy()[:-1]])
        for ids in np.split(batch["id"].to_numpy(), first[1:]):
            new = batch["key"].iloc[first[0]]
            first = first[1:]
            text = ",".join(map(str, ids.tolist())).encode()
            if new == key:
                digest.update(b"," + text)
                continue
            if key is not None:
                yield pd.DataFrame({"key": [key], "hashed": [digest.hexdigest()]})
            key, digest = new, hashlib.sha256(text)
    if key is not None:
        yield pd.DataFrame({"key": [key], "hashed": [digest.hexdigest()]})


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, *, turns_per_task: int = 100_000) -> DataFrame:
    """One row per node of the trie over ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) may name conversations without turns, which are members of the
    root. A node is given by ``conv_id``, its smallest member, and ``depth``. Its other columns:
    parent_conv_id (NULL for the root), n_convs (members), n_children, n_leaves (nodes without
    children in its subtree, itself included), saved_tokens (over its subtree, the UTF-8 bytes of
    each node's last text, times all members but one) and ends_sha256 (of the decimal ids of the
    members that end here, in order, with commas between).

    Turns are ordered by ``turn``, NULL first; turns with equal numbers get a fixed order, and
    repeated rows are turns of their own. A NULL role or text is the same as an empty one. Rows
    without a conv_id belong to no conversation and are left out. No conversation, no rows. Other
    columns are ignored. A task holds ``turns_per_task`` turns or one conversation.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = F.struct("turn", F.shiftrightunsigned(F.xxhash64(role, text), 1).alias("id"), F.octet_length(text).cast("long").alias("size"))
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", said.alias("said"))
    if conversations is not None:
        silent = conversations.where("conv_id IS NOT NULL").select("conv_id", F.lit(None).cast(rows.schema["said"].dataType))
        rows = rows.union(silent.distinct())
    rows = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    rows = stored(rows.select("conv_id", F.col("said.id").alias("ids"), F.col("said.size").alias("sizes")), "turn_ids")

    found: list[DataFrame] = []
    shards = None
    while True:
        total = rows.agg(F.sum(F.size("ids") + 1)).first()[0] or 0
        needed = -(-total // turns_per_task)
        shards = needed if shards is None else min(needed, shards // 4)
        whole = shards <= 1
        # All rows of the last shard fit into one task.
        rows = rows.coalesce(1) if whole else rows.repartitionByRange(shards, "ids", "conv_id")

        def nodes(batches: Iterable[pa.RecordBatch], whole: bool = whole) -> Iterator[pa.RecordBatch]:
            held = [b for b in batches if b.num_rows]
            if held:
                yield from trie_nodes(pa.Table.from_batches(held), whole)

        schema = f"{NODE}, key binary, parent_key binary, ends array<long>, {PATH}"
        found.append(stored(rows.mapInArrow(nodes, schema), "trie_nodes"))
        if whole:
            break
        rows = found[-1].where("ids IS NOT NULL").select("conv_id", "ids", "sizes", "keys", *FIGURES)

    finished = [part.where("depth IS NOT NULL").drop("ends", "ids", "sizes", "keys", *FIGURES) for part in found]
    if len(found) == 1:
        return finished[0].drop("key", "parent_key")
    # What several shards had a part in: a few nodes for each shard.
    spread = finished[1]
    for part in finished[2:]:
        spread = spread.unionByName(part)
    ends = found[0].where("ends IS NOT NULL").select("key", F.explode("ends").alias("id"))
    ends = ends.repartition("key").sortWithinPartitions("key", "id").mapInPandas(hash_ends, "key binary, hashed string")
    spread = stored(
        spread.join(ends, "key", "left").withColumn("ends_sha256", F.coalesce("hashed", F.lit(NO_ENDS))).drop("hashed"),
        "trie_nodes",
    )
    parents = spread.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent"))
    return (
        finished[0]
        .unionByName(spread)
        .join(broadcast_if_small(parents), "parent_key", "left")
        .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "parent"))
        .drop("key", "parent_key", "parent")
    )
