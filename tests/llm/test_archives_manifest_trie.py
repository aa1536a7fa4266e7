"""Web archives, the Merkle manifest and the conversation trie against plain Python versions.
All pages, records and chat turns are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import random
from collections import defaultdict

import pandas as pd
import pytest
from conftest import rows

from marquee.llm import merkle_manifest, prefix_trie, warc

TURNS = "conv_id long, turn int, role string, text string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def sorted_rows(found) -> list[tuple]:
    return sorted(map(tuple, found), key=lambda r: tuple(map(str, r)))


# ------------------------------------------------------------------ web archives

PAGES = "page_id long, url string, payload binary"


def test_archives_are_read_the_same_from_every_split(spark, tmp_path):
    draw = random.Random(5)
    # Random bytes are stored unpacked, with all that looks like the start of a record in them.
    pages = [(i, f"http://host/{i} a\n", draw.randbytes(i * 40) + warc.MAGIC * (i % 4) + b"x" * (i % 7 * 3000)) for i in range(1, 90)]
    pages += [(100, "http://long", draw.randbytes(3_000_000)), (101, None, None), (102, "", b""), (None, "http://no.id", b"some")]
    table = spark.createDataFrame(pages, PAGES)
    files = warc.write_archives(table, f"{tmp_path}/made", file_bytes=8_000)
    assert files.count() > 10
    want = {None if i is None else str(i): p for i, _, p in pages}
    for split in (3_001, 40_000, 1 << 30):
        got = warc.read_archives(files, split_bytes=split, batch_bytes=10_000).collect()
        assert len(got) == len(pages) and {r["record_id"] for r in got} == set(want)
        assert all(bytes(r["payload"]) == want[r["record_id"]] for r in got if r["payload"] is not None and want[r["record_id"]])
        assert [(r["refers_to"], r["payload_bytes"]) for r in got if r["record_type"] == "revisit"] == [("102", 0)]
    assert {r["target_uri"] for r in got} >= {"http://host/7%20a%0A", None, "http://long"}


def test_pages_refer_to_the_last_one_with_their_payload(spark):
    pages = [(1, b"a"), (2, b"b"), (3, b"a"), (5, b"a"), (5, b"a"), (None, b"a"), (None, b"c"), (None, b"c"), (8, None), (9, b"")]
    table = spark.createDataFrame([(i, "u", p) for i, p in pages], PAGES).selectExpr("*", "1 AS kept", "2 AS pages")
    got = rows(warc.mark_revisits(table), "page_id", "payload_digest", "refers_to")
    digest = {p: base64.b32encode(hashlib.sha1(p).digest()).decode() for p in (b"a", b"b", b"c", b"")}
    refers = [5, None, 5, None, None, 5, None, None, 9, None]
    assert sorted_rows(got) == sorted_rows((i, digest[p or b""], r) for (i, p), r in zip(pages, refers))


def test_damage_costs_only_the_records_it_hits(spark, tmp_path):
    table = spark.createDataFrame([(i, "u", random.Random(i).randbytes(5000)) for i in range(20)], PAGES).coalesce(1)
    file = warc.write_archives(table, f"{tmp_path}/made").collect()[0]
    with open(file["path"], "r+b") as archive:  # deliberately corrupted
        archive.seek(file["bytes"] // 2)
        archive.write(b"\0" * 40)
    files = spark.createDataFrame([file])
    for split in (2_000, 1 << 30):
        assert 18 <= warc.read_archives(files, split_bytes=split).count() <= 19


def test_no_pages_no_archives(spark, tmp_path):
    files = warc.write_archives(spark.createDataFrame([], PAGES), f"{tmp_path}/none")
    assert files.count() == 0 and warc.read_archives(files).count() == 0


# ------------------------------------------------------------------ manifest

def manifest(leaves: list[tuple]) -> list[tuple]:
    """(id, leaf, subroot, root, proof, folded root, verified) by plain loops."""
    parts = defaultdict(list)
    for part, key, leaf, held in leaves:
        parts[part].append((key, leaf, held))

    def tree(nodes: list[str]) -> list[list[str]]:
        levels = [nodes]
        while len(levels[-1]) > 1:
            levels.append([sha("".join(levels[-1][i : i + 8])) for i in range(0, len(levels[-1]), 8)])
        return levels

    names = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    trees = {}
    for name in names:
        parts[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        trees[name] = tree([leaf for _, leaf, _ in parts[name]])
    top, out = tree([trees[name][-1][0] for name in names]), []
    for above, name in enumerate(names):
        for place, (key, leaf, held) in enumerate(parts[name]):
            proof, digest = "", held or leaf
            for levels, at in ((trees[name], place), (top, above)):
                for level in levels[:-1]:
                    run, own = level[at // 8 * 8 : at // 8 * 8 + 8], at % 8
                    proof += "".join(run[:own] + run[own + 1 :])
                    digest = sha("".join([*run[:own], digest, *run[own + 1 :]]))
                    at //= 8
            out.append((key, leaf, trees[name][-1][0], top[-1][0], proof, digest, digest == top[-1][0]))
    return out


@pytest.mark.parametrize("sizes", [{"en": 75, None: 9, "": 1, "ä": 8, "de": 65}, {"one": 1}, {"a": 64}, {f"p{i}": 1 for i in range(10)}])
def test_manifest_equals_plain_loops(spark, sizes):
    leaves = [(p, i % 50 if i % 9 else None, sha(f"{p}{i // 2}"), sha("x") if i % 5 == 0 else None) for p, n in sizes.items() for i in range(n)]
    # Equal leaves side by side may swap places, so only one of them is checked.
    leaves = [(p, i, leaf, None if leaves.count((p, i, leaf, None)) else held) for p, i, leaf, held in leaves]
    table = spark.createDataFrame(leaves, "part string, id long, leaf string, held string").selectExpr("*", "1 AS tree", "2 AS place")
    got = merkle_manifest.prove_records(table)
    assert got.columns == ["id", "leaf", "subroot", "root", "proof", "folded_root", "verified"]
    assert sorted_rows(got.collect()) == sorted_rows(manifest(leaves))


def test_records_do_not_read_alike_and_no_records(spark):
    table = spark.sql("SELECT * FROM VALUES ('a', '1:b'), ('a1', ':b'), (NULL, '-'), ('-', NULL), ('é', '') AS t(x, y)")
    got = [r[0] for r in table.select(merkle_manifest.record_digest(table["x"], table["y"])).collect()]
    assert got == [sha("1:a3:1:b"), sha("2:a12::b"), sha("-1:-"), sha("1:--"), sha("2:é0:")]
    none = spark.createDataFrame([], "part string, id long, leaf string, held string")
    assert merkle_manifest.prove_records(none).count() == 0


# ------------------------------------------------------------------ trie

def trie(talks: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for conv, said in talks.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + own
        ends = sorted(c for c in members[node] if len(talks[c]) == len(node))
        out.append((
            min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
            len(children[node]), leaves[node], saved[node], sha(",".join(map(str, ends))),
        ))
    return out


@pytest.mark.parametrize("turns_per_task", [10**6, 200, 25])
def test_trie_equals_plain_loops(spark, turns_per_task):
    draw = random.Random(turns_per_task)
    talks = {
        c: [("user", "é" * draw.randint(1, 2 + 3 * (c % 7 == 0))) for _ in range(0 if c % 11 == 0 else draw.choice([1, 2, 3, 70 if c % 13 == 0 else 4]))]
        for c in range(1, 150)
    }
    talks |= {c: [("user", "hot")] * (3 if c % 3 else 2) for c in range(150, 230)}
    turns = spark.createDataFrame([(c, i, *t) for c, said in talks.items() for i, t in enumerate(said)], TURNS)
    every = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = prefix_trie.build_trie(turns.selectExpr("*", "1 AS key", "2 AS depth"), every, turns_per_task=turns_per_task)
    assert sorted_rows(got.select(*[c.split()[0] for c in prefix_trie.NODE.split(", ")]).collect()) == sorted_rows(trie(talks))


def test_trie_of_odd_turns(spark):
    said = [(1, None, None, None), (1, 2, "user", "b"), (1, 2, "user", "b"), (2, 0, "", ""), (2, 1, "user", "b"), (None, 1, "user", "lost")]
    got = prefix_trie.build_trie(spark.createDataFrame(said, TURNS))
    talks = {1: [("", ""), ("user", "b"), ("user", "b")], 2: [("", ""), ("user", "b")]}
    assert sorted_rows(got.select(*[c.split()[0] for c in prefix_trie.NODE.split(", ")]).collect()) == sorted_rows(trie(talks))
    assert prefix_trie.build_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_ids_of_one_key_may_span_batches():
    ids = list(range(1, 40))
    batches = [pd.DataFrame({"key": [b"a" if i < 30 else b"b" for i in ids[at : at + 7]], "id": ids[at : at + 7]}) for at in range(0, 39, 7)]
    got = pd.concat(prefix_trie.hash_ends(batches))
    assert dict(zip(got["key"], got["hashed"])) == {b"a": sha(",".join(map(str, range(1, 30)))), b"b": sha(",".join(map(str, range(30, 40))))}
