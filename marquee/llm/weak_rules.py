"""Quality rules as weak supervision. Each rule looks at a few counts of a text and votes
good, votes bad or abstains. How far each rule can be trusted is not set by hand: from how
often the votes occur together over all documents, expectation-maximisation estimates how
each rule votes on good and on bad text, and a document is kept if it is probably good.
A few base rules reject a text outright, whatever the votes say.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import free_name, stored, use_small_batches

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOL = re.compile(r"[#*$%&|<>]")
BLANKS = " \t\n\x0b\x0c\r"
WINDOW = 5

METRICS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " n_lines long, n_distinct long, n_upper long, n_plain long, n_sentences long"
)

# name: (share, bad from, good up to). A rule votes bad when its share is at least the
# first bound, good when it is at most the second, and abstains in between. Every common
# fault trips more than one rule: the estimates rest on votes that agree.
SHARE_RULES = {
    "symbols": ("n_symbols / n_words", 0.2, 0.02),
    "odd_words": ("1 - n_plain / n_words", 0.4, 0.1),
    "shouting": ("n_upper / n_words", 0.4, 0.05),
    "repeated_words": ("n_repeat_words / n_words", 0.2, 0.05),
    "repeated_lines": ("n_dup_lines / n_lines", 0.3, 0.1),
    "few_distinct_words": ("1 - n_distinct / n_words", 0.85, 0.6),
    "no_sentences": ("1 - least(1, 40 * n_sentences / n_words)", 0.9, 0.2),
    "long_words": ("word_chars / n_words", 14.0, 9.0),
}


def text_metrics(text: str | None) -> tuple[int, ...]:
    """The counts of METRICS for one text (all 0 for NULL).

    A line counts as duplicate if it has a word and equals an earlier line. A word counts
    as repeated if any window of five words over it occurs twice or more in the text.
    """
    text = text or ""
    words = WORD.findall(text)
    n = len(words)
    repeated = 0
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    found = Counter(windows)
    if len(found) < len(windows):
        covered = bytearray(n)
        for i, window in enumerate(windows):
            if found[window] > 1:
                covered[i : i + WINDOW] = b"\1" * WINDOW
        repeated = sum(covered)
    lines = Counter(line for line in text.split("\n") if line.strip(BLANKS))
    return (
        n,
        sum(map(len, words)),
        len(SYMBOL.findall(text)),
        sum(lines.values()) - len(lines),
        repeated,
        sum(lines.values()),
        len(set(words)),
        sum(len(w) > 1 and w.isupper() for w in words),
        sum(w.isalpha() or w[:-1].isalpha() for w in words),
        sum(w[-1] in ".!?" and w[-2:] != "!!" for w in words),
    )


def measure(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_metrics(t) for t in texts], columns=[c.split()[0] for c in METRICS.split(",")])


def votes(metrics: str) -> Column:
    """The votes of all rules as text, one letter each: g(ood), b(ad) or - (abstains)."""

    def vote(share: str, bad: float, good: float) -> Column:
        value = F.expr(re.sub(r"\b(n_\w+|word_chars)\b", rf"{metrics}.\1", share))
        return F.when(F.col(f"{metrics}.n_words") == 0, "-").when(value >= bad, "b").when(value <= good, "g").otherwise("-")

    return F.concat(*(vote(*rule) for rule in SHARE_RULES.values()))


@dataclass(frozen=True)
class VoteModel:
    """``likelihood[q, j, v]``: how often rule j casts vote v ("gb-") on text of quality q."""

    prior: float
    likelihood: np.ndarray

    def probability(self, pattern: str) -> float:
        """Probability that a text with these votes is good."""
        cast = np.array(["gb-".index(v) for v in pattern])
        logs = np.log(self.likelihood[:, np.arange(len(cast)), cast]).sum(axis=1)
        logs += np.log([1 - self.prior, self.prior])
        return float(1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700))))


def fit_votes(patterns: dict[str, int], rounds: int = 200) -> VoteModel:
    """Expectation-maximisation over vote patterns and their numbers of documents.

    It starts from the guess that any bad vote means a bad text. Small pseudo-counts keep
    every probability above zero; without documents, all votes stay equally likely.
    """
    names = sorted(patterns)
    count = np.array([patterns[p] for p in names], dtype=float)
    one_hot = np.array([[[v == w for w in "gb-"] for v in p] for p in names], dtype=float)
    one_hot = one_hot.reshape(len(names), len(SHARE_RULES), 3)
    good = np.array([0.1 if "b" in p else 0.9 for p in names])
    prior, likelihood = 0.5, np.full((2, len(SHARE_RULES), 3), 1 / 3)
    for _ in range(rounds if names else 0):
        weight = np.stack([count * (1 - good), count * good])
        mass = np.einsum("qp,pjv->qjv", weight, one_hot) + 0.1
        likelihood = mass / mass.sum(axis=2, keepdims=True)
        prior = float((weight[1].sum() + 1) / (count.sum() + 2))
        logs = np.einsum("pjv,qjv->qp", one_hot, np.log(likelihood)) + np.log([[1 - prior], [prior]])
        new = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))
        done = np.abs(new - good).max() < 1e-9
        good = new
        if done:
            break
    return VoteModel(prior, likelihood)


def judge_quality(documents: DataFrame, *, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """Add the struct column ``quality``: the metrics, the votes, the probability that the text
    is good, base_failed and kept.

    base_failed: under 10 words, or more than a fifth of the words repeated. kept: not
    base_failed and probably good. NULL and empty texts have no words and fail. If the
    column ``quality`` exists, the new one gets underscores in front. The measured
    documents are written once to the shared work folder, and the votes of all of them
    train the rules: the driver only receives the number of documents per vote pattern.
    """
    name = free_name(documents, "quality")
    use_small_batches(documents.sparkSession)
    measured = stored(documents.withColumn(name, F.pandas_udf(measure, METRICS)(F.col(text))), "weak_rules")
    counts = measured.groupBy(votes(name).alias("votes")).count().collect()
    model = fit_votes({r["votes"]: r["count"] for r in counts})
    table = {r["votes"]: model.probability(r["votes"]) for r in counts} or {"": 0.5}
    # At most 3 ** len(SHARE_RULES) patterns.
    probability = F.create_map(*(F.lit(x) for item in table.items() for x in item))[votes(name)]
    n_words, n_repeat = F.col(f"{name}.n_words"), F.col(f"{name}.n_repeat_words")
    failed = (n_words < 10) | (100 * n_repeat > 20 * n_words)
    return measured.withColumn(
        name,
        F.struct(
            f"{name}.*",
            votes(name).alias("votes"),
            probability.alias("probability"),
            failed.alias("base_failed"),
            (~failed & (probability >= threshold)).alias("kept"),
        ),
    )


def keep_good_text(documents: DataFrame, **options) -> DataFrame:
    """The documents that ``judge_quality`` keeps, with their own columns."""
    name = free_name(documents, "quality")
    return judge_quality(documents, **options).where(F.col(f"{name}.kept")).select(*documents.columns)
