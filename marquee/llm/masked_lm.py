"""Language-model scores by masked pseudo-likelihood.

A small network sees the two words before and the two words after a place and predicts the
word in between. The sum of the log-probabilities of all words, each given both sides,
scores a document: fluent text is predictable, word salad is not.

The network predicts a hash bucket of words, so its size does not depend on the corpus. It is
trained on all documents: in each round, every task trains its own copy on its share of the
texts, and the average of all copies starts the next round. Which word of the bucket it is
follows from the counts of all words of the corpus: the log-probability of a word is that of
its bucket plus the logarithm of the word's share of the bucket. The most frequent words, most
of any text, are looked up in a table of bounded size; the others are joined with the counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import filterfalse, repeat
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import codes_of, free_name, mixed, split_words, stored, summed, text_runs

CLASSES = 32  # words are predicted in two steps: one of 32 classes, then one of its 32 words
WORDS = CLASSES * CLASSES
OFFSETS = (-2, -1, 1, 2)
WIDTH = 16
BATCH = 8192
ROUNDS = 3  # each trains on another part of the documents; together they cover all
COMMON = 65_536  # most frequent words, sent to every task
HELD = 200_000  # different words that a task counts before it passes them on
UNSEEN = 0.5  # added to the count of each word, and that of all words never counted

SHAPES = {
    "near": (len(OFFSETS), WORDS + 1, WIDTH),
    "top": (CLASSES, WIDTH + 1),
    "word": (CLASSES, CLASSES, WIDTH + 1),
}


class MaskedModel:
    """The network's weights, all views of one flat array."""

    def __init__(self, flat: np.ndarray):
        self.flat = flat
        ends = np.cumsum([np.prod(s) for s in SHAPES.values()])
        parts = np.split(flat, ends[:-1])
        self.near, self.top, self.word = (p.reshape(s) for p, s in zip(parts, SHAPES.values()))

    @classmethod
    def new(cls) -> MaskedModel:
        size = sum(int(np.prod(s)) for s in SHAPES.values())
        return cls((np.random.default_rng(5).standard_normal(size) * 0.1).astype(np.float32))

    def run(self, words: np.ndarray, places: np.ndarray, gradient: MaskedModel | None = None) -> np.ndarray:
        """Log-probability of the word at each place, given its neighbours in ``words``. With
        ``gradient``, the gradient of their mean is written there."""
        places = places[np.argsort(words[places], kind="stable")]  # words of one class together
        target, first = words[places], np.arange(len(places)) * CLASSES
        near = [words[places + o] for o in OFFSETS]
        hidden = np.ones((len(places), WIDTH + 1), dtype=np.float32)
        hidden[:, :WIDTH] = np.tanh(sum(table.take(w, axis=0) for table, w in zip(self.near, near)))

        top, inner = hidden @ self.top.T, np.empty((len(places), CLASSES), dtype=self.flat.dtype)
        ends = np.searchsorted(target, np.arange(CLASSES + 1) * CLASSES)
        classes = [(c, slice(a, b)) for c, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]
        for c, own in classes:
            np.matmul(hidden[own], self.word[c].T, out=inner[own])
        result = np.zeros(len(places), dtype=np.float32)
        for x, right in ((top, first + target // CLASSES), (inner, first + target % CLASSES)):
            x -= highest(x)[:, None]
            total = np.log(np.exp(x).sum(axis=1))
            result += x.take(right) - total
            if gradient:  # from here on, x is the error
                x -= total[:, None]
                np.negative(np.exp(x, out=x), out=x)
                x.reshape(-1)[right] += 1

        if gradient:
            gradient.top[:] = top.T @ hidden / len(places)
            gradient.word[:] = 0
            back = top @ self.top
            for c, own in classes:
                gradient.word[c] = inner[own].T @ hidden[own] / len(places)
                back[own] += inner[own] @ self.word[c]
            back = back[:, :WIDTH] * (1 - hidden[:, :WIDTH] ** 2) / len(places)
            for i, w in enumerate(near):
                gradient.near[i] = sums_by(w, back)
        out = np.empty(len(words), dtype=np.float32)
        out[places] = result
        return out


def highest(x: np.ndarray) -> np.ndarray:
    """The highest value of each row. Turned over in small pieces, short rows are compared faster."""
    return np.concatenate([np.ascontiguousarray(x[i : i + 1024].T).max(axis=0) for i in range(0, len(x), 1024)])


def sums_by(key: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum of the rows of each key from 0 to WORDS."""
    number = np.bincount(key, minlength=WORDS + 1)
    first = (np.cumsum(number) - number)[number > 0]
    out = np.zeros((WORDS + 1, rows.shape[1]), dtype=rows.dtype)
    out[number > 0] = np.add.reduceat(rows.take(np.argsort(key, kind="stable"), axis=0), first, axis=0)
    return out


def lined_up(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words as buckets, with two blanks around each text; the places of the words, and
    the text of each."""
    return in_line([split_words(t) for t in texts])


def in_line(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``lined_up`` for texts that are split already."""
    codes, _, number = codes_of(texts)
    owner = np.repeat(np.arange(len(texts)), number)
    places = np.arange(len(codes)) + 2 * (owner + 1)
    words = np.full(len(codes) + 2 * (len(texts) + 1), WORDS, dtype=np.uint16)
    words[places] = mixed(codes) % np.uint64(WORDS)
    return words, places, owner


def train(documents: DataFrame, *, rounds: int = ROUNDS, rate: float = 0.1) -> MaskedModel:
    """Train on all of ``documents`` (doc_id, text). Without words the weights stay random."""
    model = MaskedModel.new()
    part = F.pmod(F.xxhash64("doc_id", "text"), F.lit(rounds))
    for turn in range(rounds):
        total = summed(
            documents.where(part == turn).select("text").mapInPandas(trainer(model.flat, rate), "sum binary"),
            np.zeros(len(model.flat) + 1),
        )
        if total[-1]:
            model = MaskedModel((total[:-1] / total[-1]).astype(np.float32))
    return model


def trainer(start: np.ndarray, rate: float):
    """A task's training: steps by AdaGrad from ``start``. It returns its weights times the
    number of words it saw, and that number."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, gradient = MaskedModel(start.copy()), MaskedModel(np.zeros_like(start))
        squares, seen = np.full_like(start, 1e-8), 0
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for run in text_runs(texts):
                words, places, _ = lined_up(texts[run])
                for first in range(0, len(places), BATCH):
                    part = places[first : first + BATCH]
                    low = part[0] - 2
                    model.run(words[low : part[-1] + 3], part - low, gradient)
                    squares += gradient.flat**2
                    model.flat += rate * gradient.flat / np.sqrt(squares)
                seen += len(places)
        yield pd.DataFrame({"sum": [np.append(model.flat.astype(np.float64) * seen, seen).tobytes()]})

    return run


@dataclass
class Vocabulary:
    """How often each word of the corpus stands for its bucket, as log-probabilities."""

    words: DataFrame  # word, share: every word of the corpus
    common: dict[bytes, float]  # the same for the most frequent words
    unseen: np.ndarray  # by bucket: for a word that the corpus does not have


def buckets(words: list[bytes]) -> np.ndarray:
    """The bucket of each lower-cased word, as in ``lined_up``."""
    codes = np.fromiter(map(crc32, words), dtype=np.uint64, count=len(words))
    return (mixed(np.maximum(codes, 1)) % np.uint64(WORDS)).astype(np.int64)


def word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words, their buckets and numbers; a word can come several times."""
    counts: Counter = Counter()

    def counted() -> pa.RecordBatch:
        words = list(counts)
        return pa.RecordBatch.from_pydict({"word": words, "bucket": buckets(words), "number": list(counts.values())})

    for batch in batches:
        for text in batch["text"].drop_null().to_pylist():
            counts.update(split_words(text))
            if len(counts) > HELD:
                yield counted()
                counts.clear()
    if counts:
        yield counted()


def count_words(documents: DataFrame, *, common: int = COMMON) -> Vocabulary:
    """Count all words of ``documents`` (text). Up to ``common`` of the most frequent ones come to
    the driver, besides one row for each bucket and for each number of occurrences."""
    parts = documents.select("text").mapInArrow(word_counts, "word binary, bucket long, number long")
    counts = stored(parts.groupBy("word", "bucket").agg(F.sum("number").alias("number")), "word_counts")
    sizes = counts.groupBy("bucket").agg(
        (F.sum("number") + UNSEEN * (F.count("*") + 1)).alias("size")
    )
    unseen = np.zeros(WORDS)  # a bucket without words leaves no choice
    for row in sizes.collect():
        unseen[row["bucket"]] = np.log(UNSEEN / row["size"])
    words = counts.join(F.broadcast(sizes), "bucket").select(
        "word", "number", F.log((F.col("number") + UNSEEN) / F.col("size")).alias("share")
    )
    # Words that occur equally often are all common or all not, so no task has to rank words.
    least, found = float("inf"), 0
    for number, more in sorted(counts.groupBy("number").count().collect(), reverse=True):
        found += more
        if found > common:
            break
        least = number
    most = words.where(F.col("number") >= least).collect()
    return Vocabulary(words.select("word", "share"), {bytes(r["word"]): r["share"] for r in most}, unseen)


def rare_shares(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per different text, given by its hash in ``key``: ``rare``, the sum of the shares of all
    words that are not among the common ones. Texts without such words have no row.

    Copies of a text bring their words once each, so the sum is divided by their number.
    """
    common, unseen = vocabulary.common, vocabulary.unseen

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch["text"].is_valid())
            keys, texts = batch["key"].to_numpy(), batch["text"].to_pylist()
            for run in text_runs(texts):
                found = [Counter(filterfalse(common.__contains__, split_words(t))) for t in texts[run]]
                size = np.array([len(f) for f in found], dtype=np.int64)
                words = [w for f in found for w in f]
                first = np.zeros(len(words), dtype=np.int32)
                first[(np.cumsum(size) - size)[size > 0]] = 1
                yield pa.RecordBatch.from_pydict({
                    "key": np.repeat(keys[run], size),
                    "word": pa.array(words, pa.binary()),
                    "number": pa.array([n for f in found for n in f.values()], pa.int64()),
                    "first": first,
                    "unseen": unseen[buckets(words)],
                })

    places = documents.mapInArrow(rare, "key long, word binary, number long, first int, unseen double")
    return (
        places.join(vocabulary.words, "word", "left")
        .groupBy("key")
        .agg((F.sum(F.col("number") * F.coalesce("share", "unseen")) / F.sum("first")).alias("rare"))
    )


def score_texts(documents: DataFrame, model: MaskedModel, vocabulary: Vocabulary, *, text: str = "text") -> DataFrame:
    """Add the struct column ``fluency``: tokens, log_probability (the sum over all words of
    the text) and per_token, its mean.

    NULL and empty texts have no tokens, log_probability 0 and a NULL mean. If ``fluency``
    exists, the new column gets underscores in front. Texts are told apart by a 64-bit hash.
    """
    flat, common = model.flat, vocabulary.common

    @F.pandas_udf("tokens long, total double")
    def scored(texts: pd.Series) -> pd.DataFrame:
        own = MaskedModel(flat)
        texts = texts.fillna("").tolist()
        tokens, total = np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts))
        for run in text_runs(texts):
            split = [split_words(t) for t in texts[run]]
            words, places, owner = in_line(split)
            n = run.stop - run.start
            for first in range(0, len(places), 4 * BATCH):
                part = places[first : first + 4 * BATCH]
                low = part[0] - 2
                scores = own.run(words[low : part[-1] + 3], part - low)[part - low]
                total[run] += np.bincount(owner[first : first + 4 * BATCH], scores, n)
            total[run] += [sum(map(common.get, t, repeat(0.0))) for t in split]
            tokens[run] = np.bincount(owner, minlength=n)
        return pd.DataFrame({"tokens": tokens, "total": total})

    name, key, part = (free_name(documents, c) for c in ("fluency", "text_key", "text_part"))
    hashed = F.xxhash64(F.col(text))
    rare = rare_shares(documents.select(hashed.alias("key"), F.col(text).alias("text")), vocabulary)
    tokens = F.col(f"{part}.tokens")
    total = F.col(f"{part}.total") + F.coalesce(F.col(f"{key}_rare"), F.lit(0.0))
    fluency = F.struct(
        tokens.alias("tokens"),
        total.alias("log_probability"),
        F.when(tokens > 0, total / tokens).alias("per_token"),
    )
    return (
        documents.withColumn(part, scored(F.col(text)))
        .withColumn(key, hashed)
        .join(rare.select(F.col("key").alias(key), F.col("rare").alias(f"{key}_rare")), key, "left")
        .select(*(F.col(f"`{c}`") for c in documents.columns), fluency.alias(name))
    )


def score_fluency(documents: DataFrame, **options) -> DataFrame:
    """Train on all documents and score each of them."""
    return score_texts(documents, train(documents, **options), count_words(documents))
