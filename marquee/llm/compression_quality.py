"""Text quality by compression: two zstandard dictionaries, one trained on good and one on
bad labelled text, compress each document. A text that the good dictionary shrinks more
than the bad one resembles good text; the difference in size, divided by the length of the
text, is read off a rising curve fitted on labelled text that neither dictionary saw.

Texts are compressed in short blocks, because a dictionary only helps until the compressor
has seen enough of the text itself; without blocks all long texts would look alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import free_name

BLOCK_BYTES = 512
DICTIONARY_BYTES = 110_000
# Training reads at most this many labelled texts of each class, and of each text one
# passage of at most SAMPLE_CHARS characters.
TEXTS_PER_CLASS = 2_000
SAMPLE_CHARS = 4_000


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries (None when a class had too little text) and the points of the curve from
    difference to probability."""

    good: bytes | None
    bad: bytes | None
    difference: tuple[float, ...]
    probability: tuple[float, ...]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=3)
    return zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_dict_id=False)


def _difference(text: str, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> float:
    data = text.encode("utf-8", "replace")
    blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
    saved = sum(len(bad.compress(b)) - len(good.compress(b)) for b in blocks)
    return saved / max(1, len(data))


def _rising_curve(x: np.ndarray, y: np.ndarray) -> tuple[tuple[float, ...], tuple[float, ...]]:
    """Points of the probability that y is 1, rising with x (isotonic regression).

    Neighbouring groups of examples are pooled while the lower one has the higher share of
    ones. Shares are drawn slightly towards one half, and the ends rise on beyond the
    examples, so that scores still tell clear cases apart.
    """
    pools: list[list[float]] = []  # sum of x, sum of y, number
    for a, b in sorted(zip(x, y)):
        pools.append([a, b, 1])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [p + q for p, q in zip(pools[-1], last)]
    middle = [p[0] / p[2] for p in pools]
    share = [(p[1] + 0.5) / (p[2] + 1) for p in pools]
    share = np.maximum.accumulate(share).tolist()
    reach = float(np.ptp(x)) + 1e-9
    return (min(x) - reach, *middle, max(x) + reach), (share[0] / 2, *share, (1 + share[-1]) / 2)


def _dictionary(texts: list[str]) -> bytes | None:
    pieces = [t[i : i + 1000].encode("utf-8", "replace") for t in texts for i in range(0, len(t), 1000)]
    size = min(DICTIONARY_BYTES, sum(map(len, pieces)) // 8)
    try:
        return zstandard.train_dictionary(size, pieces).as_bytes() if size >= 1024 else None
    except zstandard.ZstdError:  # too few or too uniform samples for a dictionary
        return None


def fit_quality(
    documents: DataFrame, labels: DataFrame, *, label: str = "label", texts_per_class: int = TEXTS_PER_CLASS
) -> QualityModel:
    """Train on ``documents`` (doc_id, text) named by ``labels`` (doc_id, 0 or 1).

    Of each class the ``texts_per_class`` ids lowest in hash order are used, half for the
    dictionaries and half for the curve. Labels other than 0 and 1, ids without a document
    and empty texts are ignored. With no usable text of a class there are no dictionaries,
    and every text scores the share of good labels (0.5 without labels).
    """
    chosen = [
        labels.where(F.col(label) == q)
        .select("doc_id", F.col(label).cast("int").alias("good"), F.xxhash64("doc_id").alias("draw"))
        .orderBy("draw", "doc_id")
        .limit(texts_per_class)
        for q in (0, 1)
    ]
    blocks = F.greatest(F.lit(1), F.ceil(F.length("text") / SAMPLE_CHARS))
    passage = F.substring(F.col("text"), (F.pmod("draw", blocks) * SAMPLE_CHARS + 1).cast("int"), F.lit(SAMPLE_CHARS))
    # At most twice texts_per_class ids: safe to broadcast.
    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
        .where(F.length("text") > 0)
        .select("draw", "good", passage.alias("passage"))
        .collect()
    )
    rows = sorted(rows, key=lambda r: (r["draw"], r["passage"]))
    by_class = [[r["passage"] for r in rows if r["good"] == q] for q in (0, 1)]
    share = len(by_class[1]) / len(rows) if rows else 0.5
    flat = QualityModel(None, None, (0.0,), (share,))
    bad, good = (_dictionary(texts[::2]) for texts in by_class)
    held = [(t, q) for q in (0, 1) for t in by_class[q][1::2]]
    if good is None or bad is None or len({q for _, q in held}) < 2:
        return flat
    with_good, with_bad = _compressor(good), _compressor(bad)
    x = np.array([_difference(t, with_good, with_bad) for t, _ in held])
    return QualityModel(good, bad, *_rising_curve(x, np.array([q for _, q in held], dtype=float)))


def score_quality(documents: DataFrame, model: QualityModel, *, text: str = "text", name: str = "score") -> DataFrame:
    """Add ``name``: the probability (0 to 1) that a text is good.

    The whole text counts. NULL and empty texts compress alike with both dictionaries and
    get the curve's value at zero. A column already called ``name`` is kept, and the new
    one gets underscores in front.
    """

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        usable = model.good is not None and model.bad is not None
        pair = (_compressor(model.good), _compressor(model.bad)) if usable else None
        for texts in batches:
            x = np.array([_difference(t, *pair) if pair and t else 0.0 for t in texts], dtype=float)
            yield pd.Series(np.interp(x, model.difference, model.probability))

    return documents.withColumn(free_name(documents, name), score(F.col(text)))
