"""Mixing sources to target weights by iterative proportional fitting (raking).

Tokens are counted for every combination of source, language and topic. Each combination
gets a keeping probability; in turn, the probabilities are scaled so that the expected
tokens of every source, then every language, then every topic have their target share,
until all three hold at once. Documents are then kept with the probability of theirs.

Topics are clusters of word use, found within each language: what is common to a language
is taken off first, so that topics do not merely repeat the languages.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import free_name, stored, unit_hash, use_small_batches

OTHER = "other"
WORD_BUCKETS = 32

LEAST_PART = 0.05  # smallest part of all tokens that is tried to meet the targets
FULL_CLAIM = 0.25  # values that ask for this share of the mix may hold it back to what they have


def word_use(texts: pd.Series) -> pd.DataFrame:
    """Number of words, and the share of each hash bucket of words (damped by a logarithm)."""
    tokens, shares = [], []
    for text in texts:
        counts = Counter((text or "").lower().split())
        tokens.append(sum(counts.values()))
        bucket = [zlib.crc32(w.encode("utf-8", "replace")) % WORD_BUCKETS for w in counts]
        use = np.bincount(bucket, np.log1p(list(counts.values())), WORD_BUCKETS) if counts else np.zeros(WORD_BUCKETS)
        shares.append((use / max(use.sum(), 1e-9)).astype(np.float32))
    return pd.DataFrame({"tokens": tokens, "words": shares})


def named(value: str, names: Mapping[str, float]) -> Column:
    """The value if it has a target, else ``other`` (also for NULL)."""
    return F.when(F.col(value).isin(*names), F.col(value)).otherwise(OTHER) if names else F.lit(OTHER)


def directions(words: pd.Series, languages: pd.Series, means: Mapping[str, np.ndarray]) -> np.ndarray:
    """Word use of each text less the mean of its language, scaled to length 1. Only the
    direction counts: short texts stray further from the mean than long ones."""
    use = np.array(words.tolist(), dtype=float).reshape(-1, WORD_BUCKETS)
    nothing = np.zeros(WORD_BUCKETS)
    use -= np.array([means.get(v, nothing) for v in languages]).reshape(-1, WORD_BUCKETS)
    return use / np.sqrt((use * use).sum(axis=1, keepdims=True) + 1e-12)


def add_topics(measured: DataFrame, use: str, language: Column, topic: str, topics: int, seed: int = 7) -> DataFrame:
    """Add ``topic``: "topic 0", "topic 1" and so on, or ``other`` for texts without words.

    With fewer than ten different texts for each topic there is only "topic 0".
    """
    known, words = F.col(f"{use}.tokens") > 0, F.col(f"{use}.words")
    with_words = measured.where(known)
    rows = (
        with_words.groupBy(language.alias("language"))
        .agg(F.array(*(F.avg(words[i]) for i in range(WORD_BUCKETS))).alias("mean"))
        .collect()  # one row per language with a target, and one for the others
    )
    means = {r["language"]: np.array(r["mean"]) for r in rows}
    if with_words.select(F.xxhash64(words, language)).distinct().limit(10 * topics).count() < 10 * topics:
        return measured.withColumn(topic, F.when(known, "topic 0").otherwise(OTHER))

    @F.pandas_udf("array<double>")
    def direction(words: pd.Series, languages: pd.Series) -> pd.Series:
        return pd.Series(list(directions(words, languages, means)), dtype=object)

    # KMeans reads its input twice at a time. Kept on disk, the directions are computed once, by one Python worker a task.
    points = with_words.select(array_to_vector(direction(words, language)).alias("features")).persist(StorageLevel.DISK_ONLY)
    centres = np.array(KMeans(k=topics, seed=seed, maxIter=10).fit(points).clusterCenters())
    points.unpersist()

    @F.pandas_udf("string")
    def nearest(words: pd.Series, languages: pd.Series) -> pd.Series:
        distance = (centres**2).sum(axis=1) - 2 * directions(words, languages, means) @ centres.T
        return pd.Series([f"topic {i}" for i in distance.argmin(axis=1)], dtype=object)

    return measured.withColumn(topic, F.when(known, nearest(words, language)).otherwise(OTHER))


def target_shares(tokens: Mapping[str, float], targets: Mapping[str, float]) -> dict[str, float]:
    """Target share of the tokens for each value present. Values without a target keep their
    present share; those with one divide the rest by their weights."""
    total = sum(tokens.values())
    free = {v: t / total for v, t in tokens.items() if v not in targets}
    weight = sum(targets[v] for v in tokens if v in targets)
    rest = 1 - sum(free.values())
    return free | {v: rest * targets[v] / weight for v in tokens if v in targets and weight > 0}


def fit_margins(tokens: np.ndarray, shares: list[np.ndarray], total: float, rounds: int) -> tuple[np.ndarray, float]:
    """Scale ``tokens`` along one axis after the other until each has its shares of ``total``,
    with no cell above its tokens. Returns the table and the largest error of a share."""
    kept, worst = tokens * min(1.0, total / tokens.sum()), 0.0
    for _ in range(rounds):
        worst = 0.0
        for axis, share in enumerate(shares):
            now = kept.sum(axis=tuple(i for i in range(kept.ndim) if i != axis))
            worst = max(worst, float(np.abs(now / total - share).max()))
            factor = np.divide(share * total, now, out=np.ones_like(now), where=now > 0)
            kept = np.minimum(kept * factor.reshape([-1 if i == axis else 1 for i in range(kept.ndim)]), tokens)
        if worst < 1e-4:
            break
    return kept, worst


def part_to_keep(share: np.ndarray, has: np.ndarray) -> float:
    """The part of all tokens to keep for target shares, where the values have the shares ``has``.

    A value with half of what its target takes could hold the mix back to half of all tokens. It
    does so by its claim: the share that it and all values worse supplied ask for, in parts of
    FULL_CLAIM. So a small source that runs dry costs little, and the part changes as slowly as
    the supply does.
    """
    supply = np.divide(has, share, out=np.ones_like(share), where=share > 0)
    order = np.argsort(supply, kind="stable")
    claim = np.minimum(np.cumsum(share[order]) / FULL_CLAIM, 1)
    return float(np.clip(1 - claim * (1 - supply[order]), LEAST_PART, 1).min())


def supplied_shares(share: np.ndarray, has: np.ndarray, part: float) -> np.ndarray:
    """The target shares that can be asked for when ``part`` of all tokens are kept. A value with
    less than its target is kept whole, and the others with a target to reach divide what it
    lacks in proportion to their shares."""
    most, out = has / part, share.copy()
    reaching = np.abs(share - has) > 1e-9
    for _ in range(len(share)):
        out = np.minimum(out, most)
        lack = share.sum() - out.sum()
        takers = (out < most) & reaching
        takers = takers if takers.any() else out < most
        if lack < 1e-9 or not out[takers].sum():
            break
        out[takers] *= 1 + lack / out[takers].sum()
    return out


def rake(tokens: np.ndarray, shares: list[np.ndarray], *, tolerance: float = 0.002, rounds: int = 300) -> np.ndarray:
    """Keeping probabilities for a table of tokens, so that the kept tokens have the given
    shares along each axis.

    As many tokens are kept as the targets allow without taking a document twice: totals
    are tried from ``part_to_keep`` downwards. Where no total meets the targets, because they contradict one another or ask for
    combinations that the table lacks, the largest total is used that comes about as near
    as any other: a smaller one must bring the shares closer by more than 0.01.
    """
    axes = range(tokens.ndim)
    has = [tokens.sum(axis=tuple(i for i in axes if i != axis)) / tokens.sum() for axis in axes]
    fits = []
    for part in np.linspace(min(map(part_to_keep, shares, has)), LEAST_PART, 39):
        wanted = [supplied_shares(share, h, part) for share, h in zip(shares, has)]
        kept, worst = fit_margins(tokens, wanted, part * tokens.sum(), rounds)
        fits.append((worst, kept))
        if worst <= tolerance:
            break
    else:
        nearest = min(worst for worst, _ in fits)
        kept = next(kept for worst, kept in fits if worst <= nearest + 0.01)
    return np.divide(kept, tokens, out=np.zeros_like(kept), where=tokens > 0)


def mix_documents(
    documents: DataFrame, targets: Mapping[str, Mapping[str, float]], *, topics: int = 6, seed: int = 7
) -> DataFrame:
    """Add the struct column ``mix``: tokens, source, lang, topic, probability, weight (of a
    kept document, 1 / probability) and chosen.

    ``targets`` has weights by value for ``source``, ``lang`` and ``topic`` ("topic 0" and so
    on); what it does not name is pooled as ``other`` and keeps its share, as do NULLs. The
    table of combinations is therefore as large as the targets allow, not as the data.
    Texts without words have no tokens and are always kept. Whether a document is chosen
    depends only on its id, its text, the seed and its probability. An existing ``mix`` is
    kept, and the new column gets underscores in front.
    """
    name, use, topic = (free_name(documents, n) for n in ("mix", "use", "topic"))
    use_small_batches(documents.sparkSession)
    measured = stored(documents.withColumn(use, F.pandas_udf(word_use, "tokens long, words array<float>")("text")), "raking")
    language = named("lang", targets.get("lang", {}))
    measured = add_topics(measured, use, language, topic, topics, seed)
    parts = {"source": named("source", targets.get("source", {})), "lang": language, "topic": F.col(topic)}
    cells = measured.groupBy(*(c.alias(k) for k, c in parts.items())).agg(F.sum(f"{use}.tokens").alias("tokens")).collect()
    cells = [r for r in cells if r["tokens"]]
    axes = [sorted({r[k] for r in cells}) for k in parts]
    table = np.zeros([len(a) for a in axes])
    for r in cells:
        table[tuple(axis.index(r[k]) for k, axis in zip(parts, axes))] = r["tokens"]
    shares = []
    for i, (k, axis) in enumerate(zip(parts, axes)):
        now = dict(zip(axis, table.sum(axis=tuple(j for j in range(3) if j != i))))
        wanted = target_shares(now, targets.get(k, {})) if now else {}
        shares.append(np.array([wanted[v] for v in axis]))
    chance = rake(table, shares) if cells else table
    rows = [
        (*(r[k] for k in parts), float(chance[tuple(axis.index(r[k]) for k, axis in zip(parts, axes))])) for r in cells
    ]
    key = F.concat_ws("\0", *parts.values())
    known = F.create_map(*(x for *k, p in rows for x in (F.lit("\0".join(k)), F.lit(p)))) if rows else None
    probability = F.coalesce(known[key], F.lit(1.0)) if rows else F.lit(1.0)
    probability = F.when(F.col(f"{use}.tokens") > 0, probability).otherwise(1.0)
    chosen = unit_hash(F.lit(seed), F.col("doc_id"), F.col("text")) < probability
    return measured.select(
        *documents.columns,
        F.struct(
            F.col(f"{use}.tokens").alias("tokens"),
            *(c.alias(k) for k, c in parts.items()),
            probability.alias("probability"),
            F.when(probability > 0, 1 / probability).alias("weight"),
            chosen.alias("chosen"),
        ).alias(name),
    )


def keep_mix(documents: DataFrame, targets: Mapping[str, Mapping[str, float]], **options) -> DataFrame:
    """The chosen documents, with their own columns."""
    name = free_name(documents, "mix")
    return mix_documents(documents, targets, **options).where(F.col(f"{name}.chosen")).select(*documents.columns)
