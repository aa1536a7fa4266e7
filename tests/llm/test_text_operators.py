"""The text operators on small tables built here, against brute force where SQL can't say it.
All texts, addresses and numbers are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from conftest import rows
from pyspark.sql import functions as F

from marquee.llm import (
    compression_quality,
    disclosure,
    histogram_shards,
    latent_decontamination,
    masked_lm,
    probminhash,
    raking,
    snapshot_chats,
    url_filter,
    weak_rules,
)
from marquee.llm.common import BATCH_BYTES

DOCS = "doc_id long, text string"
ODD = [(900, None), (901, ""), (902, "   \n "), (903, "one"), (903, "one"), (None, "no id here"), (904, "word " * 30_000)]


def prose(seed: int, words: int = 120) -> str:
    draw = random.Random(seed)
    names = ["".join(draw.choice("aeioulnrst") for _ in range(draw.randint(2, 8))) for _ in range(words)]
    return " ".join(w + ("." if i % 9 == 8 else "") for i, w in enumerate(names))


def junk(seed: int, words: int = 120) -> str:
    return " ".join(w + random.Random(seed + i).choice(["###", "$$$", "%%%"]) for i, w in enumerate(prose(seed, words).split()))


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS)


# ------------------------------------------------------------------ quality by compression

def test_quality_scores_hold_on_unseen_text(spark):
    texts = [(i, junk(i) if i % 3 == 0 else prose(i)) for i in range(600)]
    docs = spark.createDataFrame(texts, DOCS)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)], "doc_id long, label int")
    model = compression_quality.fit_quality(docs, labels)
    unseen = rows(compression_quality.score_quality(docs.where("doc_id >= 400"), model), "doc_id", "score")
    assert np.mean([(score >= 0.5) == (i % 3 > 0) for i, score in unseen]) > 0.95


def test_quality_without_labels_or_text(spark, odd):
    none = spark.createDataFrame([], "doc_id long, label int")
    model = compression_quality.fit_quality(odd, none)
    scored = compression_quality.score_quality(odd.withColumnRenamed("doc_id", "score"), model)
    assert scored.columns == ["score", "text", "_score"]
    assert {s for (s,) in rows(scored, "_score")} == {0.5}
    assert compression_quality.score_quality(odd.limit(0), model).count() == 0


# ------------------------------------------------------------------ shards

def test_shards_have_equal_bytes_and_gapless_slots(spark):
    hot = "the same text again and again " * 12  # its copies fill more than one shard
    docs = spark.createDataFrame([(i, hot if i % 3 == 0 else prose(i, 5 + i % 40)) for i in range(6000)], DOCS)
    got = histogram_shards.shard_documents(docs, 7, cell_bytes=20_000).collect()
    assert len(got) == 6000
    size, slots, shards = Counter(), defaultdict(list), defaultdict(set)
    for r in got:
        assert r["size"] == len(r["text"].encode()) + 8
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        shards[r["text"]].add(r["shard"])
    assert sorted(size) == list(range(7)) and max(size.values()) < 1.02 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert [t for t, s in shards.items() if len(s) > 1] == [hot]


def test_shards_of_odd_rows(spark, odd):
    clash = odd.selectExpr("doc_id as shard", "text", "doc_id")
    got = histogram_shards.shard_documents(clash, 3)
    assert got.columns == ["shard", "text", "doc_id", "size", "_shard", "slot"] and got.count() == len(ODD)
    assert histogram_shards.shard_documents(odd.limit(0), 3).count() == 0


# ------------------------------------------------------------------ chats

def test_only_maximal_conversations_stay(spark):
    talks = {
        1: ["hi", "hello"],
        2: ["hi", "hello", "how?", "fine"],
        3: ["hi", "hello", "how?", "fine", "bye"],
        4: ["hi", "hello", "how?", "fine", "bye"],
        5: ["hi", "other"],
        6: ["hello", "hi"],
        7: [None, ""],
        8: ["", None],
    }
    turns = [(c, i, "user" if i % 2 == 0 else None, t) for c, said in talks.items() for i, t in enumerate(said)]
    turns += turns[:3]  # repeated rows
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in snapshot_chats.render_chats(table).collect()}
    maximal = {
        c for c, a in talks.items()
        if not any(b[: len(a)] == a and (len(b) > len(a) or d < c) for d, b in talks.items() if d != c)
    }
    assert set(got) == maximal == {3, 5, 6, 7, 8}
    assert got[3]["copies"] == 2 and got[3]["n_turns"] == 5
    assert got[5]["text"] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>\nother<|im_end|>\n"
    assert snapshot_chats.render_chats(table.limit(0)).count() == 0


# ------------------------------------------------------------------ language model

def test_masked_network_gradient():
    """The gradient equals finite differences of the mean log-probability."""
    words, places, _ = masked_lm.lined_up([prose(1, 60)])
    model = masked_lm.MaskedModel(masked_lm.MaskedModel.new().flat.astype(np.float64))
    gradient = masked_lm.MaskedModel(np.zeros_like(model.flat))
    model.run(words, places, gradient)
    for i in np.random.default_rng(0).choice(np.flatnonzero(gradient.flat), 20):
        mean = []
        for step in (1e-2, -1e-2):
            moved = masked_lm.MaskedModel(model.flat.copy())
            moved.flat[i] += step
            mean.append(moved.run(words, places)[places].astype(float).mean())
        assert gradient.flat[i] == pytest.approx((mean[0] - mean[1]) / 2e-2, abs=2e-4)


def test_fluent_text_scores_above_shuffled_text(spark):
    line = "the cat sat on the mat and the dog lay by the door while rain fell on the old roof".split()
    docs = [(i, " ".join(line[i % 7 :] + line[: i % 7])) for i in range(3000)]
    corpus = spark.createDataFrame(docs, DOCS)
    model, counts = masked_lm.train(corpus), masked_lm.count_words(corpus)
    shuffled = random.Random(3).sample(line, len(line))
    probe = spark.createDataFrame([(1, " ".join(line)), (2, " ".join(shuffled)), (3, None), (4, "")], DOCS)
    got = {r["doc_id"]: r["fluency"] for r in masked_lm.score_texts(probe, model, counts).collect()}
    assert got[1]["per_token"] > got[2]["per_token"] + 0.5
    assert got[1]["log_probability"] == pytest.approx(got[1]["per_token"] * len(line))
    assert got[3] == got[4] and (got[3]["tokens"], got[3]["log_probability"], got[3]["per_token"]) == (0, 0.0, None)


def test_word_in_the_bucket_of_a_frequent_one_scores_lower(spark):
    invented = next(w for w in (f"zq{i}" for i in range(10**6)) if len(set(masked_lm.buckets([w.encode(), b"the"]))) == 1)
    corpus = spark.createDataFrame([(i, f"the cat saw the dog near the house {i}") for i in range(500)], DOCS)
    model, counts = masked_lm.train(corpus), masked_lm.count_words(corpus)
    probe = spark.createDataFrame([(1, "near the house"), (2, f"near {invented} house")], DOCS)
    got = {r["doc_id"]: r["fluency"]["log_probability"] for r in masked_lm.score_texts(probe, model, counts).collect()}
    assert got[1] > got[2] + 5


def test_shares_of_words_by_brute_force(spark):
    """Whether words are looked up or joined, each adds its share of its bucket, copies of texts
    and words outside the corpus included."""
    docs = [(i, prose(i % 40, 60)) for i in range(60)]
    corpus = spark.createDataFrame(docs, DOCS)
    other = [(100, prose(100, 50)), (101, None), (102, ""), (103, prose(3, 60))]
    probe = spark.createDataFrame(docs + other, DOCS).withColumn("text_key", F.lit(1)).withColumn("Text_part", F.lit(2))
    number = Counter(w for _, t in docs for w in t.split())
    bucket = dict(zip(number, masked_lm.buckets([w.encode() for w in number]).tolist()))
    size = Counter()
    for w, n in number.items():
        size[bucket[w]] += n + 0.5

    def share(word):
        b = int(masked_lm.buckets([word.encode()])[0])
        return math.log((number[word] + 0.5) / (size[b] + 0.5)) if b in size else 0.0

    model = masked_lm.MaskedModel.new()
    for common in (0, 50, 10**6):
        scored = masked_lm.score_texts(probe, model, masked_lm.count_words(corpus, common=common))
        assert scored.columns == [*probe.columns, "fluency"]
        got = {r["doc_id"]: r["fluency"]["log_probability"] for r in scored.collect()}
        assert len(got) == len(docs) + len(other)
        for i, text in docs + other:
            words, places, _ = masked_lm.lined_up([text or ""])
            network = model.run(words, places)[places].astype(float).sum() if len(places) else 0.0
            assert got[i] == pytest.approx(network + sum(map(share, (text or "").split())), rel=1e-4)


def test_equally_frequent_words_are_looked_up_together(spark):
    """Common words are found by their numbers, without ranking all words; they never exceed the limit."""
    corpus = spark.createDataFrame([(1, "a a a b b c c d"), (2, "a E f"), (3, None)], DOCS)
    for limit, words in ((0, ""), (1, "a"), (2, "a"), (3, "abc"), (5, "abc"), (6, "abcdef")):
        common = masked_lm.count_words(corpus, common=limit).common
        assert sorted(common) == [w.encode() for w in words]


def test_language_model_of_odd_rows(spark, odd):
    assert masked_lm.score_fluency(odd).count() == len(ODD)
    assert masked_lm.score_fluency(odd.limit(0)).count() == 0


# ------------------------------------------------------------------ quality rules

def test_text_counts_by_brute_force():
    draw = random.Random(5)
    for _ in range(200):
        text = "".join(draw.choice(["a", "b", "a ", "b ", "\n", "# ", "\t", " ", "a b a b a\n"]) for _ in range(60))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        got = weak_rules.text_metrics(text)
        assert got[:5] == (len(words), sum(map(len, words)), text.count("#"), len(lines) - len(set(lines)), len(repeated))


def test_rules_learn_to_reject_junk(spark, odd):
    docs = spark.createDataFrame([(i, junk(i) if i % 5 == 0 else prose(i)) for i in range(400)], DOCS).union(odd)
    judged = weak_rules.judge_quality(docs.withColumnRenamed("text", "quality"), text="quality")
    got = {r["doc_id"]: r["_quality"] for r in judged.collect()}
    assert all(got[i]["kept"] == (i % 5 > 0) for i in range(400))
    assert all(got[i]["base_failed"] for i in (900, 901, 902, 903, 904))
    assert weak_rules.keep_good_text(odd.limit(0)).columns == odd.columns


# ------------------------------------------------------------------ personal data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = [int(d) for d in re.findall("[0-9]", m[0])]
            doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
            good = {
                "email": True,
                "ip": kind == "ip" and all(int(p) < 256 for p in m[0].split(".")),
                "card": 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0,
                "phone": 9 <= len(digits) <= 15,
            }
            if good[kind]:
                found.append((kind, *m.span()))
    return sorted(found, key=lambda s: (s[1], list(PATTERNS).index(s[0])))


def test_patterns_equal_plain_search():
    draw = random.Random(9)
    parts = ["a", "@", ".", "b.c", "1", "12", "255", "300", "+1", " ", "-", "(", ")", "é", "4111 1111 1111 1111", "_"]
    for _ in range(4000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(1, 25)))
        assert disclosure.personal_spans(text) == plain_spans(text), text


def test_word_seen_only_beside_an_address_is_found(spark, odd):
    said = [f"{prose(i, 20)} write to shadowfox at fox@mail.example about {prose(i + 500, 5)}" for i in range(6)]
    copies = ["once only tigerbird has bird@mail.example here"] * 6  # copies show nothing new
    plain = [f"{prose(i, 30)} write to them about it at once" for i in range(1000, 1200)]
    docs = spark.createDataFrame(list(enumerate(said + copies + plain)), DOCS).union(odd)
    found = disclosure.find_disclosures(docs)
    got = {r["doc_id"]: r for r in found.withColumn("clean", disclosure.redact("text", "spans")).collect()}
    for i in range(6):
        kinds = [(s["kind"], said[i][s["start"] : s["end"]]) for s in got[i]["spans"]]
        assert kinds == [("word", "shadowfox"), ("email", "fox@mail.example")]
        assert "write to [word] at [email] about" in got[i]["clean"]
    assert [s["kind"] for s in got[6]["spans"]] == ["email"]
    assert got[900]["spans"] == [] and got[900]["clean"] is None and got[904]["spans"] == []
    assert disclosure.find_disclosures(odd.limit(0)).count() == 0


def test_words_beside_shared_parts_and_before_random_strings(spark):
    """Names of settings, host names and keys are made up for the test."""
    draw = random.Random(4)
    texts = [prose(i, 30) for i in range(300)]
    for i in range(12):
        key = "".join(draw.choice("0123456789abcdef") for _ in range(40))
        texts[i] += f' {prose(i + 900, 4)} apikey "{key}" {prose(i + 990, 6)}'
        texts[i + 20] += f" {prose(i + 700, 5)} gizmo p{i}x@gizmo.example.net {prose(i + 800, 5)}"
    texts[40] += " build 0a1b2c3d4e5f60718293a4b5c6d7 passed"  # no word tells what this is
    found = disclosure.find_disclosures(spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], DOCS + ", more int, found int"))
    got = {r["doc_id"]: [(s["kind"], texts[r["doc_id"]][s["start"] : s["end"]]) for s in r["spans"]] for r in found.collect()}
    assert all([(k, len(t)) for k, t in got[i] if k in ("word", "secret")] == [("word", 6), ("secret", 40)] for i in range(12))
    assert all([k for k, _ in got[i]] == ["word", "email"] and got[i][0][1] == "gizmo" for i in range(20, 32))
    assert not any(got[i] for i in range(300) if i not in range(12) and i not in range(20, 32))


def test_disclosing_word_is_marked_far_from_the_value(spark):
    # The address and the nickname are made up for this test.
    texts = [f"{prose(i, 12)} zork-ling writes to z@mail.example {prose(i + 900, 12)}" for i in range(8)]
    texts[0] = f"Zork-Ling {prose(50, 40)} {texts[0]} {prose(51, 40)} zork-ling"
    texts += [f"{prose(60, 20)} says zork-ling, {prose(61, 20)}"] + [prose(i, 60) for i in range(100, 500)]
    found = disclosure.find_disclosures(spark.createDataFrame(list(enumerate(texts)), DOCS))
    clean = dict(rows(found.select("doc_id", disclosure.redact("text", "spans").alias("clean"))))
    assert [clean[i].count("[name]") for i in (0, 1, 8, 9)] == [3, 1, 1, 0]
    assert not any("zork" in text.lower() for text in clean.values())


# ------------------------------------------------------------------ mixing

def test_raked_shares_meet_all_targets():
    tokens = np.random.default_rng(1).integers(100, 1000, (4, 3, 2)).astype(float)
    shares = [np.array([0.4, 0.2, 0.2, 0.2]), np.array([0.3, 0.3, 0.4]), np.array([0.5, 0.5])]
    chance = raking.rake(tokens, shares)
    assert chance.max() <= 1 and chance.min() > 0
    kept = tokens * chance
    for axis, share in enumerate(shares):
        now = kept.sum(axis=tuple(i for i in range(3) if i != axis)) / kept.sum()
        assert np.abs(now - share).max() < 0.003


@pytest.mark.parametrize("left", [0.0001, 0.002, 0.004])
def test_nearly_empty_source_does_not_shrink_the_mix(left):
    size = np.r_[left, np.linspace(0.8, 1.2, 19) * (1 - left) / 19]
    tokens = 1e8 * size[:, None, None] * np.array([0.6, 0.4])[:, None]
    chance = raking.rake(tokens, [np.full(20, 0.05), np.array([0.6, 0.4]), np.ones(1)])
    kept = (tokens * chance).sum(axis=(1, 2))
    assert chance[0].min() > 0.99 and kept.sum() > 0.75 * tokens.sum()
    assert np.ptp(kept[1:] / kept.sum()) < 0.005


def test_large_target_is_met_from_a_small_source():
    tokens = np.array([95.0, 5.0]).reshape(2, 1, 1)
    kept = tokens * raking.rake(tokens, [np.array([0.5, 0.5]), np.ones(1), np.ones(1)])
    assert kept[1, 0, 0] / kept.sum() == pytest.approx(0.5, abs=0.003)


def test_kept_text_follows_the_supply_of_a_source_without_jumps():
    kept = []
    for supply in np.arange(0.05, 0.5, 0.01):
        size = np.r_[supply * 0.05, np.full(19, (1 - supply * 0.05) / 19)]
        tokens = 1e8 * size[:, None, None] * np.array([0.6, 0.4])[:, None]
        kept.append((tokens * raking.rake(tokens, [np.full(20, 0.05), np.array([0.6, 0.4]), np.ones(1)])).sum() / 1e8)
    assert kept[0] > 0.75 and np.abs(np.diff(kept)).max() < 0.02


def test_mix_of_documents(spark, odd):
    docs = [(i, prose(i, 50), "big" if i % 4 else "small", "en" if i % 3 else "de") for i in range(3000)]
    table = spark.createDataFrame(docs, DOCS + ", source string, lang string")
    targets = {"source": {"big": 1, "small": 1}, "lang": {"en": 0.7, "de": 0.3}}
    got = [r["mix"] for r in raking.mix_documents(table, targets).collect()]
    kept = Counter(m["source"] for m in got if m["chosen"])
    assert len(got) == 3000 and kept["big"] / sum(kept.values()) == pytest.approx(0.5, abs=0.04)
    strange = odd.selectExpr("*", "cast(null as string) as source", "'xx' as lang", "1 as mix")
    assert {r["_mix"]["source"] for r in raking.mix_documents(strange, targets).collect()} == {"other"}
    assert raking.mix_documents(strange.limit(0), targets).count() == 0


# ------------------------------------------------------------------ URLs

def test_urls_by_rule_and_by_model(spark):
    rules = [("allow", "org", "/"), ("block", "shop.org", "/x/"), ("block", "net", "/")]
    labelled = [(f"http://{h}{i}.com/{i}", int(h == "casino")) for h in ("casino", "museum") for i in range(30)]
    weights = url_filter.fit_urls(spark.createDataFrame(labelled, "url string, blocked int"))
    cases = {
        "HTTP://A.Shop.ORG/x/1?q": ("a.shop.org", "/x/1", "shop.org/x/", "block"),
        "http://shop.org/X/1": ("shop.org", "/X/1", "org/", "allow"),
        "http://org": ("org", "", None, "allow"),
        "https://www.casino77.com/1": ("www.casino77.com", "/1", None, "block"),
        "https://museum.com#/x": ("museum.com", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    table = spark.createDataFrame([(u,) for u in cases], "url string")
    for r in url_filter.judge_urls(table, weights, rules).collect():
        assert tuple(r["judged"])[:4] == cases[r["url"]]
    empty = url_filter.fit_urls(spark.createDataFrame([], "url string, blocked int"))
    assert not empty.any() and url_filter.judge_urls(table.limit(0), empty).count() == 0


# ------------------------------------------------------------------ near-duplicates

def test_signatures_estimate_weighted_similarity():
    left, right = {1: 1.0, 2: 2.0, 3: 1.0, 4: 3.0}, {2: 2.0, 3: 2.0, 4: 1.0, 5: 1.0}
    expected = sum(
        1 / sum(max(left.get(j, 0) / left[i], right.get(j, 0) / right[i]) for j in left | right)
        for i in left.keys() & right.keys()
    )
    owner = np.array([0] * 4 + [1] * 4)
    shingle = np.array([*left, *right], dtype=np.uint64)
    got = probminhash.signatures(owner, shingle, np.array([*left.values(), *right.values()]), 2, 4096)
    assert np.mean(got[0] == got[1]) == pytest.approx(expected, abs=0.03)


def test_classes_equal_brute_force(spark, odd):
    draw, texts = random.Random(2), []
    for i in range(60):
        words = prose(i, draw.choice([3, 8, 60, 300])).split()
        for _ in range(draw.choice([1, 1, 3, 12])):
            copy = words[:]
            for _ in range(draw.randint(0, max(1, len(words) // 60))):
                copy[draw.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    texts += [texts[0]] * 50
    shingled = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} for w in (t.lower().split() for t in texts)]
    class_of = list(range(len(texts)))
    for i, a in enumerate(shingled):
        for j, b in enumerate(shingled[:i]):
            if len(a & b) >= 0.8 * len(a | b) and class_of[i] != class_of[j]:
                low, high = sorted((class_of[i], class_of[j]))
                class_of = [low if c == high else c for c in class_of]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    got = dict(rows(probminhash.near_duplicates(docs), "doc_id", "class_id"))
    assert [got[i] for i in range(len(texts))] == class_of
    assert {r[0] for r in rows(probminhash.keep_one_each(docs), "doc_id")} == set(class_of)
    strange = probminhash.keep_one_each(odd)
    assert strange.columns == odd.columns and strange.count() == len(ODD) - 1  # the repeated row
    assert probminhash.near_duplicates(odd.limit(0)).count() == 0


def linked_classes(texts: dict[int, str]) -> dict[int, int]:
    """Class of each text by comparing all of them."""
    parts = {i: {tuple(w[k : k + 5]) for k in range(len(w) - 4)} for i, w in ((i, t.split()) for i, t in texts.items())}
    number = {s: k for k, s in enumerate(set().union(*parts.values()))}
    has = np.zeros((len(texts), len(number)), dtype=np.float32)
    for row, part in enumerate(parts.values()):
        has[row, [number[s] for s in part]] = 1
    both, size = has @ has.T, has.sum(axis=1)
    linked = both / (size[:, None] + size - both) >= 0.8
    lowest = np.arange(len(texts))
    while True:
        new = np.where(linked, lowest, len(texts)).min(axis=1)
        if (new == lowest).all():
            return dict(zip(texts, np.array(list(texts))[lowest].tolist()))
        lowest = new


def edited(words: list[str], times: int, draw: random.Random) -> str:
    new = list(words)
    for at in draw.sample(range(len(words)), times):
        new[at] = f"new{draw.randint(0, 10**9)}"
    return " ".join(new)


def test_no_link_is_lost_among_many_edited_copies(spark):
    """Copies that resemble their original, which is missing, more than one another."""
    draw = random.Random(8)
    words = prose(77, 204).split()
    texts = {i: edited(words, 4, draw) for i in range(1500)}
    docs = spark.createDataFrame(list(texts.items()), DOCS).selectExpr("*", "1 AS known", "2 AS _has")
    assert dict(rows(probminhash.near_duplicates(docs), "doc_id", "class_id")) == linked_classes(texts)


def test_crowds_are_dealt_out_and_grouped_anew(spark):
    draw = random.Random(9)
    words = prose(78, 204).split()
    texts = {i: edited(words, 2 if i % 3 else 4, draw) for i in range(600)}
    got = dict(rows(probminhash.near_duplicates(spark.createDataFrame(list(texts.items()), DOCS), most_texts=80), "doc_id", "class_id"))
    want = linked_classes(texts)
    assert np.mean([got[i] == want[i] for i in texts]) > 0.99


def test_crowds_lose_no_link(spark):
    """Of a group that takes several tasks, any two texts meet that are not both in its largest class."""
    member = spark.range(90).selectExpr("id", "10L AS size", "id AS class", "7L AS band")
    classes = spark.range(90).selectExpr("id", "IF(id < 50, 0, id - id % 3) AS class")
    crowds = spark.createDataFrame([(7, 90, 900, 4)], "band long, texts long, shingles long, parts long")
    parts = {}
    for text, part in rows(probminhash.left_over(member, crowds, classes), "id", "part"):
        parts.setdefault(part, set()).add(text)
    met = {(a, b) for part in parts.values() for a in part for b in part}
    assert {(a, b) for a in range(90) for b in range(50, 90)} <= met
    assert max(map(len, parts.values())) < 50


def test_signatures_are_computed_once_for_each_document(spark, odd, monkeypatch):
    seen, bands = spark.sparkContext.accumulator(0), probminhash.bands

    def counted(texts: pd.Series) -> pd.Series:
        seen.add(len(texts))
        return bands(texts)

    monkeypatch.setattr(probminhash, "bands", counted)
    docs = spark.createDataFrame([(i, prose(i // 2)) for i in range(60)], DOCS).union(odd)
    got = dict(rows(probminhash.near_duplicates(docs), "doc_id", "class_id"))
    assert got == {i: i // 2 * 2 for i in range(60)} | {i: i for i, _ in ODD}
    assert seen.value == 60 + len(ODD)


def test_topic_directions_are_computed_once_for_each_text(spark, monkeypatch):
    seen, directions = spark.sparkContext.accumulator(0), raking.directions

    def counted(words, languages, means):
        seen.add(len(words))
        return directions(words, languages, means)

    monkeypatch.setattr(raking, "directions", counted)
    draw = np.random.default_rng(3)
    use = [(10, draw.random(raking.WORD_BUCKETS).tolist()) for _ in range(90)]
    measured = spark.createDataFrame([(u,) for u in use], "use struct<tokens:long,words:array<float>>")
    raking.add_topics(measured, "use", F.lit("en"), "topic", 3)
    assert seen.value == 90


# ------------------------------------------------------------------ batches of texts

@pytest.mark.parametrize("own_limit", [None, "16m"])
def test_texts_reach_python_in_small_batches(spark, own_limit):
    spark.conf.unset(BATCH_BYTES)
    if own_limit:
        spark.conf.set(BATCH_BYTES, own_limit)
    docs = spark.range(0, 6000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 800).alias("text"))  # 24 MB
    size = F.pandas_udf(lambda texts: texts.str.len().sum() + 0 * texts.str.len(), "long")
    try:
        latent_decontamination.find_leaks(docs.limit(1), spark.createDataFrame([], "item_id long, text string"))
        most = docs.select(size("text").alias("characters")).agg(F.max("characters")).first()[0]
        assert 3e6 < most < 5e6 if own_limit is None else 14e6 < most < 18e6
    finally:
        spark.conf.unset(BATCH_BYTES)


# ------------------------------------------------------------------ benchmark leaks

def test_copied_and_paraphrased_items_are_found(spark, odd):
    items = [(i, f"{prose(i + 5000, 30)} the answer is {prose(i + 7000, 4)}.") for i in range(20)]
    docs = [(i, prose(i, 200)) for i in range(100, 300)]
    for i in range(10):
        docs.append((i, f"{prose(i, 90)} {items[i][1]} {prose(i + 50, 90)}"))
        words = items[i][1].split()
        words[3:24:4] = ["other"] * len(words[3:24:4])
        docs.append((i + 20, f"{prose(i, 90)} {' '.join(words)} {prose(i + 50, 90)}"))
    table = spark.createDataFrame(docs, DOCS).union(odd)
    benchmark = spark.createDataFrame([*items, (98, None), (99, " ")], "item_id long, text string")
    got = {r["doc_id"]: [x["item_id"] for x in r["leaks"]] for r in latent_decontamination.find_leaks(table, benchmark).collect()}
    assert {d: i for d, i in got.items() if i} == {i: [i % 20] for i in (*range(10), *range(20, 30))}
    assert latent_decontamination.find_leaks(odd.limit(0), benchmark).count() == 0
    assert latent_decontamination.drop_contaminated(table, benchmark.limit(0)).count() == table.count()


def test_long_texts_and_large_benchmarks_are_searched_in_parts(spark, monkeypatch):
    monkeypatch.setattr(latent_decontamination, "ITEMS_AT_ONCE", 30)
    monkeypatch.setattr(latent_decontamination, "PIECE", 3000)
    monkeypatch.setattr(latent_decontamination, "PAIRS", 500)
    items = {i: prose(5000 + i, 12 + 7 * (i % 9)) for i in range(80)}
    long = " ".join(items[i // 3] if i % 3 == 0 else prose(i, 90) for i in range(240))
    docs = spark.createDataFrame([(1, long), (2, prose(1, 3000)), (3, items[7]), (4, None)], DOCS)
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = {d: {leak["item_id"] for leak in leaks} for d, leaks in rows(latent_decontamination.find_leaks(docs, benchmark), "doc_id", "leaks")}
    assert got == {1: set(items), 2: set(), 3: {7}, 4: set()}


def test_paraphrases_at_the_limit_of_the_word_check_are_found(spark, sf_small):
    draw = random.Random(6)
    texts = [t for (t,) in rows(spark.read.parquet(f"{sf_small}/documents.parquet").orderBy("doc_id").limit(500).select("text"))]
    vocabulary = [w for t in texts[:200] for w in t.split()]
    items, docs = [], list(enumerate(texts, 10_000))
    for i in range(150):
        words = draw.choices(vocabulary, k=30)
        words = [w.strip(".?!:") or "word" for w in words]
        words[23] += "."  # the answer follows
        items.append((i, " ".join(words)))
        for at in draw.sample(range(23), 11):
            words[at] = draw.choice(vocabulary)
        docs.append((i, f"{texts[i]} {' '.join(words)} {texts[i + 150]}"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = latent_decontamination.find_leaks(spark.createDataFrame(docs, DOCS), benchmark)
    got = {r["doc_id"]: [x["item_id"] for x in r["leaks"]] for r in found.collect()}
    assert [i for i in range(150) if i not in got[i]] == []


def test_longest_common_subsequence():
    draw = random.Random(4)
    for _ in range(200):
        a, b = ([draw.randint(1, 5) for _ in range(draw.randint(0, 20))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        assert latent_decontamination.common_words(a, b) == best[-1][-1]
