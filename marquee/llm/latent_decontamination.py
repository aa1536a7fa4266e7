"""Benchmark decontamination by latent semantic retrieval.

Passages of all documents make a TF-IDF matrix over hashed words. A randomised singular
value decomposition, whose only pass over the documents runs in their partitions, gives
its main directions. In that space, scaled so that no direction dominates, windows of
every document are compared with every benchmark item by cosine. What comes close and may
have enough words in common is then checked word by word: a document is contaminated if it has most of an item's words in the
item's order, or fewer of them (a paraphrase) together with the item's answer.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import free_name, mixed, stored, summed, text_runs, use_small_batches, word_codes
from marquee.operators.common import broadcast_if_small

BUCKETS = 2048  # columns of the TF-IDF matrix: hash buckets of words
RANK = 64
PASSAGE = 256  # words in a row of the matrix
BLOCK = 6  # windows start and end at multiples of this many words
NEAR = 0.3  # least cosine of a candidate; paraphrases with 60% of an item's words have 0.38 and more
COPIED = 0.8  # share of an item's words, in order, that is contamination by itself
PARAPHRASED = 0.6  # ... that is together with the item's answer
ITEMS_AT_ONCE = 20_000  # a larger benchmark is searched for in several passes
SPACE = re.compile(r"\s")
PIECE = 500_000  # characters of a text that are searched at a time
PAIRS = 2_000_000  # windows and items compared at a time


def buckets(hashes: np.ndarray) -> np.ndarray:
    """Matrix column of each word; BUCKETS for the zeros that fill texts up."""
    return np.where(hashes > 0, mixed(hashes) % np.uint64(BUCKETS), BUCKETS).astype(np.int64)


def test_vectors() -> np.ndarray:
    return np.random.default_rng(20).standard_normal((BUCKETS, RANK)).astype(np.float32)


def fit_space(documents: DataFrame) -> np.ndarray:
    """Latent vector of every word bucket (its row times IDF), and a last row of zeros.

    With T the damped word counts of all passages, one pass over the documents sums
    T'(T R) for random R, and in how many passages each bucket occurs. The IDF weights are
    applied to the sum afterwards (Nystrom's method), so they need no pass of their own.
    Each task returns one array of fixed size.
    """

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        random = test_vectors()
        total = np.zeros((BUCKETS, RANK + 1))
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for run in text_runs(texts):
                column = buckets(word_codes(texts[run], PASSAGE)[0])
                for first in range(0, len(column), 1000 * PASSAGE):
                    part = column[first : first + 1000 * PASSAGE]
                    row = np.arange(len(part)) // PASSAGE
                    counts = np.bincount(row * (BUCKETS + 1) + part, minlength=(row[-1] + 1) * (BUCKETS + 1))
                    table = np.log1p(counts.reshape(-1, BUCKETS + 1)[:, :BUCKETS], dtype=np.float32)
                    total[:, :RANK] += table.T @ (table @ random)
                    total[:, RANK] += (table > 0).sum(axis=0)
        yield pd.DataFrame({"sum": [total.tobytes()]})

    total = summed(documents.select("text").mapInPandas(sketch, "sum binary"), np.zeros((BUCKETS, RANK + 1)))
    product, seen = total[:, :RANK], total[:, RANK]
    idf = np.log((seen.max() + 1) / (seen + 1)) + 0.1
    inner = test_vectors().astype(float).T @ product
    values, vectors = np.linalg.eigh((inner + inner.T) / 2)
    use = values > max(values.max(), 0) * 1e-9
    space = np.zeros((BUCKETS + 1, RANK), dtype=np.float32)
    if use.any():
        left, size, _ = np.linalg.svd(idf[:, None] * product @ (vectors[:, use] / np.sqrt(values[use])), full_matrices=False)
        good = size > size.max() * 1e-6
        space[:BUCKETS, : good.sum()] = idf[:, None] * left[:, good] / size[good]
        space /= max(np.abs(space).max(), 1e-30)
    return space


def common_words(hashes: Sequence[int], other: Sequence[int]) -> int:
    """Length of the longest common subsequence, by bit-parallel dynamic programming."""
    place: dict[int, int] = {}
    for i, h in enumerate(hashes):
        place[h] = place.get(h, 0) | 1 << i
    full = row = (1 << len(hashes)) - 1
    for h in other:
        hit = row & place.get(h, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(hashes) - row.bit_count()


@dataclass(frozen=True)
class Item:
    """A benchmark item: its words as hashes, and those of its answer."""

    item_id: int
    words: tuple[int, ...]
    answer: tuple[int, ...]

    @classmethod
    def of(cls, item_id: int, text: str) -> Item:
        """The answer is the last sentence or, if that is all there is, the last quarter."""
        words = text.split()
        ends = [i + 1 for i, w in enumerate(words[:-1]) if w[-1] in ".?!:"]
        answer = words[ends[-1] :] if ends else words[-max(1, len(words) // 4) :]
        hashed = [tuple(word_codes([" ".join(w)], 1)[0].tolist()) for w in (words, answer)]
        return cls(item_id, *hashed)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def by_width(items: list[Item], space: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray, list[Item]]]:
    """Items of similar length together: (window width in blocks, their vectors, the buckets of
    their words, filled up with BUCKETS, items)."""
    groups: dict[int, list[Item]] = {}
    for item in items:
        step = round(np.log(max(len(item.words), BLOCK) / BLOCK) / np.log(1.5))
        groups.setdefault(round(1.5**step), []).append(item)
    out = []
    for width, group in sorted(groups.items()):
        words = np.full((len(group), max(len(i.words) for i in group)), BUCKETS, dtype=np.int16)
        for row, item in zip(words, group):
            row[: len(item.words)] = buckets(np.array(item.words, dtype=np.uint64))
        vectors = np.array([space[row[: len(item.words)]].sum(axis=0) for row, item in zip(words, group)])
        out.append((width, unit(vectors), words, group))
    return out


def enough_in_common(windows: np.ndarray, window: np.ndarray, words: np.ndarray, item: np.ndarray) -> np.ndarray:
    """Which pairs (window, item), sorted by window and with none left out, can have PARAPHRASED of the item's words in
    common. Both tables hold buckets, so no pair that has them is left out."""
    out = np.zeros(len(window), dtype=bool)
    least = PARAPHRASED * (words < BUCKETS).sum(axis=1)
    for first in range(0, len(window), 2000):  # few at once, so that the table stays in the cache
        part = slice(first, first + 2000)
        low, high = window[part][0], window[part][-1] + 1
        present = np.zeros((high - low, BUCKETS + 1), dtype=bool)
        row = np.arange(high - low, dtype=np.int32) * (BUCKETS + 1)
        present.reshape(-1)[row[:, None] + windows[low:high]] = True
        present[:, BUCKETS] = False
        found = present.reshape(-1).take(row[window[part] - low][:, None] + words[item[part]])
        out[part] = np.count_nonzero(found, axis=1) >= least[item[part]]
    return out


def near_windows(texts: list[str], space: np.ndarray, groups: list) -> Iterator[tuple[int, Item, float, np.ndarray]]:
    """(text, item, cosine, hashes of the window and its surroundings) of all candidates."""
    hashes, start, number = word_codes(texts, BLOCK)
    if not len(hashes):
        return
    column = buckets(hashes).astype(np.int16)
    blocks = space[column].reshape(-1, BLOCK, RANK).sum(axis=1)
    before = np.concatenate([np.zeros((1, RANK), np.float32), np.ascontiguousarray(np.cumsum(np.ascontiguousarray(blocks.T), axis=1).T)])
    size = -(-number // BLOCK)
    owner = np.repeat(np.arange(len(texts)), size)
    end = np.repeat(start // BLOCK + size, size)
    for width, vectors, words, items in groups:
        margin = width // 2 + 1
        length = (width + 2 * margin) * BLOCK
        filled = np.lib.stride_tricks.sliding_window_view(np.r_[column, np.full(length, BUCKETS, np.int16)], length)
        every = np.arange(0, len(owner), max(1, width // 3))
        for at in np.array_split(every, 1 + len(every) * len(items) // PAIRS):
            windows = before[np.minimum(at + width, end[at])] - before[at]
            cosine = windows @ vectors.T
            cosine /= np.maximum(np.sqrt(np.einsum("ij,ij->i", windows, windows)), 1e-12)[:, None]
            i, j = np.nonzero(cosine >= NEAR)
            text = owner[at]
            low = np.maximum(start[text], (at - margin) * BLOCK)
            high = np.minimum(start[text] + number[text], (at + width + margin) * BLOCK)
            close, i_close = np.unique(i, return_inverse=True)
            around = filled[low[close]]
            around[np.arange(length) >= (high - low)[close, None]] = BUCKETS
            enough = enough_in_common(around, i_close, words, j)
            for i, j in zip(i[enough], j[enough]):
                yield text[i], items[j], float(cosine[i, j]), hashes[low[i] : high[i]]


def pieces(text: str, overlap: int) -> Iterator[str]:
    """A text in pieces of about PIECE characters. Each starts with the last ``overlap`` words of
    the one before, so that every window lies whole in one of them."""
    at, last = 0, ""
    while at == 0 or at < len(text):
        cut = SPACE.search(text, min(at + PIECE, len(text)))
        end = cut.start() if cut else len(text)
        piece = last + text[at:end]
        yield piece
        at, last = max(end, at + 1), " ".join(piece.rsplit(None, overlap)[-overlap:])


def contaminated(item: Item, window: np.ndarray) -> float:
    """Share of the item's words found in order, or 0 if that is no contamination."""
    bag = Counter(window.tolist())
    shared = sum(min(n, bag[h]) for h, n in Counter(item.words).items())
    if shared < PARAPHRASED * len(item.words):  # no order can have more words in common
        return 0.0
    share = common_words(item.words, window.tolist()) / len(item.words)
    answered = common_words(item.answer, window.tolist()) >= COPIED * len(item.answer)
    return share if share >= COPIED or share >= PARAPHRASED and answered else 0.0


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add ``leaks``: an array of (item_id, share, cosine) of the benchmark items in a text.

    Items (item_id, text) without words match nothing, nor do texts without words, NULL too.
    Repeated items are reported once for each id. A text has no limit in length or in
    leaks. If ``leaks`` exists, the new column gets underscores in front.

    Every pass sends at most about ITEMS_AT_ONCE items to the tasks, and writes down the texts in
    which it found some.
    """
    use_small_batches(documents.sparkSession)
    space = fit_space(documents)
    number = benchmark.count()
    passes = max(1, -(-number // ITEMS_AT_ONCE))
    name, row = free_name(documents, "leaks"), free_name(documents, "row")

    def finder(turn: int) -> Column:
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == turn).select("item_id", "text")
        return leak_finder([Item.of(r["item_id"], r["text"]) for r in part.collect() if (r["text"] or "").strip()], space)(F.col("text"))

    if passes == 1:
        return documents.withColumn(name, finder(0))
    rows = stored(documents.withColumn(row, F.monotonically_increasing_id()), "searched_texts")
    found = None
    for turn in range(passes):
        hits = stored(rows.select(row, F.explode(finder(turn)).alias("leak")), "leaks")
        found = hits if found is None else found.union(hits)
    found = stored(found.groupBy(row).agg(F.collect_list("leak").alias(name)), "leaks")
    return rows.join(broadcast_if_small(found), row, "left").select(
        *documents.columns, F.coalesce(name, F.array().cast(found.schema[name].dataType)).alias(name)
    )


def leak_finder(items: list[Item], space: np.ndarray):
    groups = by_width(items, space)
    overlap = max((BLOCK * 2 * (width + 2) for width, *_ in groups), default=1)

    @F.pandas_udf("array<struct<item_id:long,share:double,cosine:double>>")
    def leaks(texts: pd.Series) -> pd.Series:
        texts = texts.fillna("").tolist()
        part, owner = [], []
        for number, text in enumerate(texts):
            found = list(pieces(text, overlap)) if len(text) > PIECE else [text]
            part += found
            owner += [number] * len(found)
        best: dict[tuple[int, int | None], tuple[float, float]] = {}
        for run in text_runs(part):
            for text, item, cosine, window in near_windows(part[run], space, groups):
                if (share := contaminated(item, window)) > 0:
                    key = (owner[run.start + text], item.item_id)
                    best[key] = max(best.get(key, (0.0, 0.0)), (share, cosine))
        out: list[list[dict]] = [[] for _ in texts]
        for (text, item_id), (share, cosine) in best.items():
            out[text].append({"item_id": item_id, "share": share, "cosine": cosine})
        return pd.Series(out, dtype=object)

    return leaks


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark item, with their own columns."""
    name = free_name(documents, "leaks")
    return find_leaks(documents, benchmark).where(F.size(name) == 0).select(*documents.columns)
