"""URL filter: explicit rules first, then a classifier. A logistic regression over hashed
character n-grams of host and path, trained on a small table of labelled URLs, judges
every URL that no rule covers.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import free_name

BUCKETS = 1 << 14
SIZES = (3, 4, 5)
MAX_LABELLED = 50_000  # training reads at most this many labelled URLs
ADDRESS = re.compile(r"://([^/?#]*)([^?#]*)")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a URL; both empty for NULL or text without ``://``."""
    found = ADDRESS.search(url or "")
    return (found[1].translate(LOWER), found[2]) if found else ("", "")


def features(host: str, path: str) -> np.ndarray:
    """Distinct hash buckets of the n-grams of host and path, each with its own mark."""
    grams = {
        mark + part[i : i + n]
        for mark, part in (("h", f"^{host}$"), ("p", f"^{path}$"))
        for n in SIZES
        for i in range(len(part) - n + 1)
    }
    return np.unique([zlib.crc32(g.encode("utf-8", "replace")) % BUCKETS for g in grams] or [0])


def fit_urls(labelled: DataFrame, *, limit: int = MAX_LABELLED, rounds: int = 300, ridge: float = 1e-4) -> np.ndarray:
    """Weights (and last the offset) from ``labelled`` (url, blocked 0 or 1).

    Of a larger table, the ``limit`` rows lowest in hash order are used; both classes weigh
    the same. Rows with NULLs are ignored. Without both classes all weights are 0.
    """
    chosen = labelled.where("url is not null and blocked in (0, 1)").select("url", "blocked")
    rows = chosen.orderBy(F.xxhash64("url"), "url", "blocked").limit(limit).collect()
    y = np.array([r["blocked"] for r in rows], dtype=float)
    weights = np.zeros(BUCKETS + 1)
    if len(set(y)) < 2:
        return weights
    found = [features(*host_and_path(r["url"])) for r in rows]
    owner = np.repeat(np.arange(len(rows)), [len(f) for f in found])
    bucket = np.concatenate(found)
    value = np.repeat([len(f) ** -0.5 for f in found], [len(f) for f in found])
    balance = np.where(y == 1, 0.5 / y.sum(), 0.5 / (len(y) - y.sum()))
    for _ in range(rounds):
        margin = np.bincount(owner, value * weights[bucket], len(rows)) + weights[-1]
        error = balance * (y - 1 / (1 + np.exp(-margin)))
        step = np.bincount(bucket, value * error[owner], BUCKETS + 1)
        step[-1] = error.sum()
        weights += 4.0 * (step - ridge * weights)
    return weights


def longest_rule(rules: dict[str, list[tuple[str, str]]], host: str, path: str) -> tuple[str, str] | None:
    """(rule, verdict) of the longest rule that fits: rules hold for a host and all its
    subdomains, for paths that start with theirs."""
    depth = max((domain.count(".") for domain in rules), default=0) + 1
    labels = host.rsplit(".", depth)[-depth:]
    fits = [
        (f"{domain}{start}", verdict)
        for domain in (".".join(labels[i:]) for i in range(len(labels)))
        for start, verdict in rules.get(domain, ())
        if path.startswith(start)
    ]
    return max(fits, key=lambda fit: (len(fit[0]), fit), default=None)


def judge_urls(
    pages: DataFrame, weights: np.ndarray, rules: Iterable[Sequence[str]] = (), *, url: str = "url", threshold: float = 0.6
) -> DataFrame:
    """Add the struct column ``judged``: host, path, rule, verdict and blocked_score.

    ``rules`` are (allow or block, host, path) and travel with the code of the tasks. Of
    rules of equal length that fit, ``block`` wins. Where none fits, the rule is NULL and
    the URL is blocked if its score is above ``threshold``. NULLs and texts that are no URL
    have an empty host and path and are judged like others.
    """
    by_host: dict[str, list[tuple[str, str]]] = {}
    for verdict, host, path in rules:
        by_host.setdefault(host, []).append((path, verdict))

    @F.pandas_udf("host string, path string, rule string, verdict string, blocked_score double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for urls in batches:
            out = []
            for address in urls:
                host, path = host_and_path(address)
                found = features(host, path)
                margin = weights[found].sum() * len(found) ** -0.5 + weights[-1]
                score = float(1 / (1 + np.exp(-margin)))
                rule, verdict = longest_rule(by_host, host, path) or (None, "block" if score > threshold else "allow")
                out.append((host, path, rule, verdict, score))
            yield pd.DataFrame(out, columns=["host", "path", "rule", "verdict", "blocked_score"])

    return pages.withColumn(free_name(pages, "judged"), judge(F.col(url)))
