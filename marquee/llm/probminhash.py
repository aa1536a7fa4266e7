"""Near-duplicate texts by ProbMinHash.

A text is its set of five-word shingles, each weighted by one plus the logarithm of how
often it occurs. Every shingle sends arrivals of a Poisson process, the heavier the
faster, and each arrival falls on one of the signature's places; a place keeps the shingle
that reached it first. Two signatures then agree at a place with the probability Jaccard
similarity of the two texts. Arrivals are drawn only up to the time by which all places
are likely to be taken, and further only for texts where one is still free.

Texts whose signatures agree on a band are put into a group. Equal texts are one from the start,
and of bands with the same texts only one is used. One task compares all texts of a group by their
shingles and returns who belongs together, not the pairs; what the groups say is then joined.

A group that is too large for that is first dealt out over several tasks, which all get some of its
texts to hold the parts together. That puts most of a crowd into one class. Each text outside the
largest class is then compared with every text of the group, part by part, so that no link is lost.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import free_name, mixed, stored, text_runs, use_small_batches, word_codes
from marquee.operators.common import broadcast_if_small

WIDTH = 5
PLACES = 120
# Bands and their width. Two texts with similarity 0.8 miss all bands once in 14,000 times.
BANDS = (24, 5)
ANCHORS = 32  # texts of a crowd that each of its tasks gets
TASK_SHINGLES = 2_000_000  # that a task compares, unless one group has more
_ODD = np.uint64(0x9E3779B97F4A7C15)


def shingles(texts: list[str], width: int = WIDTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: (number of the text, shingle hash, occurrences), sorted
    by text and hash. Words are lower-cased and split at white space; a shorter text is one
    shingle, a text without words has none."""
    flat, _, real = word_codes(texts)
    if not len(flat):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    # Texts shorter than a shingle are padded with zeros.
    room = np.where(real > 0, np.maximum(real, width), 0)
    start = np.cumsum(room) - room
    hashes = np.zeros(room.sum() + width, dtype=np.uint64)
    place = np.arange(len(flat)) + np.repeat(start - (np.cumsum(real) - real), real)
    hashes[place] = mixed(flat)
    rolled = np.zeros(room.sum(), dtype=np.uint64)
    for i in range(width):
        rolled = rolled * _ODD + hashes[i : i + len(rolled)]
    number = np.where(room > 0, room - width + 1, 0)
    owner = np.repeat(np.arange(len(texts)), number)
    at = np.arange(len(owner)) + np.repeat(start - (np.cumsum(number) - number), number)
    found = mixed(rolled[at])
    order = np.lexsort((found, owner))
    owner, found = owner[order], found[order]
    first = np.flatnonzero(np.r_[True, (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])])
    return owner[first], found[first], np.diff(np.r_[first, len(found)])


def signatures(owner: np.ndarray, shingle: np.ndarray, weight: np.ndarray, texts: int, places: int) -> np.ndarray:
    """ProbMinHash signatures, one row per text; texts without shingles get zeros."""
    out = np.zeros((texts, places), dtype=np.uint64)
    total = np.bincount(owner, weight, texts)
    todo = total > 0
    limit = np.where(todo, (np.log(places) + 4) * places / np.where(todo, total, 1), 0)
    while todo.any():
        own = todo[owner]
        who, what, rate = owner[own], shingle[own], weight[own]
        time, seen = np.zeros(len(who)), np.zeros(len(who), dtype=np.uint64)
        arrivals: list[tuple[np.ndarray, ...]] = []
        while len(who):
            # The fewer shingles are left, the more arrivals of each are drawn at once.
            step = int(np.clip(20_000 // len(who), 1, 256))
            turn = seen[:, None] + np.arange(1, step + 1, dtype=np.uint64)
            draw = mixed(what[:, None] + turn * _ODD)
            uniform = ((draw >> np.uint64(11)).astype(float) + 0.5) / float(1 << 53)
            times = time[:, None] + np.cumsum(-np.log(uniform), axis=1) / rate[:, None]
            slot = who[:, None] * places + (mixed(draw + _ODD) % np.uint64(places)).astype(np.int64)
            keep = times <= limit[who][:, None]
            arrivals.append((times[keep], slot[keep], np.broadcast_to(what[:, None], keep.shape)[keep]))
            more = keep[:, -1]
            who, what, rate, time, seen = who[more], what[more], rate[more], times[more, -1], turn[more, -1]
        times, slot, what = (np.concatenate(a) for a in zip(*arrivals))
        last_to_first = np.argsort(-times, kind="stable")
        taken = np.zeros(texts * places, dtype=bool)
        taken[slot] = True
        full = taken.reshape(texts, places).all(axis=1)
        flat = np.zeros(texts * places, dtype=np.uint64)
        flat[slot[last_to_first]] = what[last_to_first]
        done = todo & full
        out[done] = flat.reshape(texts, places)[done]
        todo &= ~full
        limit = limit * 2
    return out


def band_keys(texts: list[str]) -> list[np.ndarray | None]:
    """The keys of a text's bands, as 64-bit integers; None for a text without words. A text that
    repeats shingles also has the bands it would have if each counted once, as others may repeat
    other ones."""
    number, width = BANDS
    columns = np.arange(PLACES).reshape(number, width)
    out: list[np.ndarray | None] = []

    def keys(owner: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n: int) -> np.ndarray:
        rows = signatures(owner, shingle, weight, n, PLACES)
        found = np.broadcast_to(np.arange(1, number + 1, dtype=np.uint64), (n, number))
        for places in np.transpose(columns):
            found = mixed(found * _ODD + rows[:, places])
        return found.view(np.int64)

    for run in text_runs(texts):
        part = texts[run]
        owner, shingle, times = shingles(part)
        weighted = keys(owner, shingle, 1 + np.log(times), len(part))
        repeats = np.bincount(owner, times > 1, len(part)) > 0
        own = repeats[owner]
        place = np.cumsum(repeats) - 1
        plain = keys(place[owner[own]], shingle[own], np.ones(own.sum()), int(repeats.sum()))
        has = np.bincount(owner, minlength=len(part)) > 0
        for i, (key, ok, twice) in enumerate(zip(weighted, has, repeats)):
            out.append((np.union1d(key, plain[place[i]]) if twice else key) if ok else None)
    return out


def bands(texts: pd.Series) -> pd.Series:
    return pd.Series(band_keys(texts.fillna("").tolist()), dtype=object)


def shingle_lists(texts: pd.Series) -> pd.Series:
    """The distinct shingles of each text as sorted 32-bit hashes."""
    out: list[np.ndarray] = []
    for run in text_runs(texts):
        owner, shingle, _ = shingles(texts[run].tolist())
        cuts = np.searchsorted(owner, np.arange(1, run.stop - run.start))
        out += [np.unique((s >> np.uint64(32)).astype(np.uint32).view(np.int32)) for s in np.split(shingle, cuts)]
    return pd.Series(out, dtype=object)


def alike(texts: list[np.ndarray], least_similarity: float) -> np.ndarray:
    """For each text, given by its shingles, the first text of those that it is linked to, directly
    or through others."""
    n, size = len(texts), np.array([len(t) for t in texts])
    _, column, times = np.unique(np.concatenate(texts), return_inverse=True, return_counts=True)
    shared = times > 1
    column, owner = np.where(shared, np.cumsum(shared) - 1, -1)[column], np.repeat(np.arange(n), size)
    column, owner = column[column >= 0], owner[column >= 0]
    common = np.zeros((n, n), dtype=np.float64)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    width = max(4_000_000 // n, 1)  # shingles in a matrix of texts and shingles
    for start in range(0, int(shared.sum()), width):
        part = slice(*np.searchsorted(column, (start, start + width)))
        has = np.zeros((n, min(width, int(shared.sum()) - start)), dtype=np.float32)
        has[owner[part], column[part] - start] = 1
        common += has @ has.T
    linked = common / np.maximum(size[:, None] + size - common, 1) >= least_similarity
    np.fill_diagonal(linked, True)
    first = np.argmax(linked, axis=1)
    while True:
        lower = np.where(linked, first, n).min(axis=1)
        lower = lower[lower]
        if (lower == first).all():
            return first
        first = lower


def text_hash(text: str) -> Column:
    """128 bits that are the same for equal texts only."""
    return F.unhex(F.md5(text))


def connected(links: DataFrame) -> DataFrame:
    """(id, class): the lowest id reachable over ``links`` (a, b), for linked ids.

    Every id takes the lowest label among itself and its neighbours, then the label of that
    label, until nothing changes. Labels are written down after each step. A hub with very
    many links is spread: its rows are split in the join and combined before the exchange.
    """
    edges = stored(links.union(links.select("b", "a")).distinct(), "links")
    start = edges.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("class"))
    labels = stored(start.select("id", F.least("id", "class").alias("class")), "labels")
    while True:
        near = edges.join(labels, F.col("a") == F.col("id")).groupBy("b").agg(F.min("class").alias("low"))
        jump = labels.select(F.col("id").alias("low"), F.col("class").alias("lower"))
        new = stored(
            labels.join(near, F.col("id") == F.col("b"))
            .select("id", F.col("class").alias("old"), F.least("class", "low").alias("low"))
            .join(jump, "low")
            .select("id", "old", F.least("low", "lower").alias("class")),
            "labels",
        )
        labels = new.select("id", "class")
        if not new.where(F.col("old") != F.col("class")).limit(1).count():
            return labels


def grouped(member: DataFrame, most_texts: int) -> DataFrame:
    """The bands (band, texts, shingles, parts) that hold texts of several classes; of those with
    the same texts, one. ``member`` has a row (band, id, class, size) for each text and band."""
    groups = member.groupBy("band").agg(
        F.count(F.lit(1)).alias("texts"),
        F.sum("size").alias("shingles"),
        F.bit_xor(F.xxhash64("id")).alias("which"),
        F.min("class").alias("lowest"),
        F.max("class").alias("highest"),
    )
    parts = F.greatest(F.ceil(F.col("texts") / most_texts), F.least("texts", F.ceil(F.col("shingles") / (10 * TASK_SHINGLES))))
    return (
        groups.where("lowest < highest")
        .groupBy("texts", "which")
        .agg(F.min("band").alias("band"), F.max("shingles").alias("shingles"))
        .select("band", "texts", "shingles", parts.alias("parts"))
    )


def dealt(member: DataFrame, groups: DataFrame) -> DataFrame:
    """The texts (id, band, part, size) of each group; a group of several parts is dealt out, but
    for its anchors."""
    draw = F.pmod(F.xxhash64("band", "id"), F.lit(1 << 30))
    anchor = (F.col("parts") > 1) & (draw * F.col("texts") < ANCHORS * (1 << 30))
    part = F.when(anchor, F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).otherwise(F.array(draw % F.col("parts")))
    return member.join(broadcast_if_small(groups), "band").select("id", "band", F.explode(part).alias("part"), "size")


def left_over(member: DataFrame, crowds: DataFrame, classes: DataFrame) -> DataFrame:
    """The texts (id, band, part, size) of groups that were dealt out and still have several classes.

    Texts outside the largest class of their group are cut into parts, and so is the whole group.
    Each part of the former meets each of the latter, so only two texts of the largest class,
    which are together already, may not meet.
    """
    texts = stored(
        member.drop("class").join(broadcast_if_small(crowds.select("band", "texts", "parts")), "band")
        .join(classes, "id", "left").withColumn("class", F.coalesce("class", "id")),
        "crowds",
    )
    largest = texts.groupBy("band", "class").count().groupBy("band").agg(
        F.max(F.struct("count", "class")).alias("most"), F.sum("count").alias("all")
    )
    largest = largest.select("band", F.col("most.class").alias("largest"), (F.col("all") - F.col("most.count")).alias("others")).where("others > 0")
    # Two parts are compared at a time, so each has half as many texts as a task may have.
    own, rest = F.col("parts") * 2, F.ceil(F.col("parts") * 2 * F.col("others") / F.col("texts"))
    texts = texts.join(broadcast_if_small(largest), "band").withColumns({"own": own, "rest": rest})
    draw = F.xxhash64("id", "band")
    every = F.transform(F.sequence(F.lit(0).cast("long"), F.col("rest") - 1), lambda r: r * F.col("own") + F.pmod(draw, F.col("own")))
    start = F.pmod(F.xxhash64("band", "id"), F.col("rest")) * F.col("own")
    across = F.when(F.col("class") != F.col("largest"), F.sequence(start, start + F.col("own") - 1)).otherwise(F.array().cast("array<long>"))
    return texts.select("id", "band", F.explode(F.array_union(every, across)).alias("part"), "size")


def compared(rows: DataFrame, lists: DataFrame, least_similarity: float) -> DataFrame:
    """Links (a, b) that connect the texts of each band and part that belong together. ``lists`` has
    the shingles of the texts."""
    tasks = rows.agg(F.sum("size")).first()[0] or 0
    rows = rows.select("id", "band", "part", F.pmod(F.xxhash64("band", "part"), F.lit(1 + tasks // TASK_SHINGLES)).alias("task"))

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["band", "part", "id"], ignore_index=True)
        ids, found = rows["id"].to_numpy(), rows["shingles"].to_numpy()
        band, part = rows["band"].to_numpy(), rows["part"].to_numpy()
        starts = np.flatnonzero(np.r_[True, (band[1:] != band[:-1]) | (part[1:] != part[:-1])])
        first = ids.copy()
        for start, end in zip(starts, np.r_[starts[1:], len(ids)]):
            first[start:end] = ids[start + alike(list(found[start:end]), least_similarity)]
        return pd.DataFrame({"a": first, "b": ids})[first != ids].drop_duplicates()

    return rows.join(lists, "id").groupBy("task").applyInPandas(links, "a long, b long").distinct()


def near_duplicates(documents: DataFrame, *, least_similarity: float = 0.8, most_texts: int = 1500) -> DataFrame:
    """Add ``class_id``: the lowest doc_id of the documents that are near-duplicates of one
    another, directly or through others.

    Equal texts are near-duplicates, also repeated rows. A text without words, NULL too, is
    in a class of its own doc_id. A class whose ids are all NULL has the class id NULL. An
    existing ``class_id`` is kept, and the new one gets underscores in front.

    One task compares about ``most_texts`` different texts with each other; larger groups take
    several tasks.
    """
    use_small_batches(documents.sparkSession)
    found = documents.select(
        "doc_id", text_hash("text").alias("hash"), F.pandas_udf(bands, "array<long>")("text").alias("bands"),
        F.length("text").alias("size"),
    )
    # Texts without words go last: a filter before the groups would compute all bands a second time.
    texts = stored(
        found.groupBy("hash")
        .agg(F.first("bands").alias("bands"), F.min("doc_id").alias("low"), F.first("size").alias("size"))
        .where("bands IS NOT NULL")
        # Shingles are counted as a fifth of the characters.
        .select("hash", "bands", "low", (F.col("size") / 5 + 1).cast("long").alias("size"), F.monotonically_increasing_id().alias("id")),
        "texts_with_bands",
    )

    member = texts.select("id", "size", F.col("id").alias("class"), F.explode("bands").alias("band"))
    groups = stored(grouped(member, most_texts), "groups")
    close = member.join(broadcast_if_small(groups.select("band")), "band", "left_semi").select("id").distinct()
    wanted = stored(texts.join(close, "id").select("id", "hash", "low"), "wanted")
    # Each text is read from the document with the lowest id of those that have it.
    same = F.col("doc_id").eqNullSafe(F.col("low")) & (text_hash("text") == F.col("hash"))
    lists = documents.select("doc_id", "text").join(broadcast_if_small(wanted), same)
    lists = lists.select("id", F.pandas_udf(shingle_lists, "array<int>")("text").alias("shingles")).dropDuplicates(["id"])
    lists = stored(lists, "shingles")
    links = stored(compared(dealt(member, groups), lists, least_similarity), "links")
    classes = connected(links)
    crowds = groups.where("parts > 1")
    if not crowds.isEmpty():
        rest = stored(left_over(member, crowds, classes), "left_over")
        more = stored(compared(rest, lists, least_similarity), "links")
        classes = connected(links.union(more))

    name, node, has = (free_name(documents, c) for c in ("class_id", "hash", "known"))
    every = texts.join(classes, "id", "left").select("hash", "low", F.coalesce("class", "id").alias("class"))
    every = stored(every, "text_classes")
    lowest = every.groupBy("class").agg(F.min("low").alias(name))
    table = stored(every.join(lowest, "class").select(F.col("hash").alias(node), name, F.lit(True).alias(has)), "classes")
    return (
        documents.withColumn(node, text_hash("text"))
        .join(table, node, "left")
        .select(*documents.columns, F.when(F.col(has), F.col(name)).otherwise(F.col("doc_id")).alias(name))
    )


def keep_one_each(documents: DataFrame, **options) -> DataFrame:
    """One document of each class, the one with the lowest id. Of rows repeated with the same
    id and text, one stays; so does one row for each different text without an id."""
    name = free_name(documents, "class_id")
    first = near_duplicates(documents, **options).where(F.col(name).eqNullSafe(F.col("doc_id")))
    first = first.select(*documents.columns)
    repeated = documents.groupBy("doc_id").count().where("count > 1").limit(1).count()
    return first.dropDuplicates(["doc_id", "text"]) if repeated else first
