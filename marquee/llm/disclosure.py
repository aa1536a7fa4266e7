"""Personal data by pattern, and the words that give it away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by pattern. What
stands around them can reveal them too: a nickname that the corpus only ever shows beside
one address says as much as the address. For every protected value and every word near it,
counts over the whole corpus give the pointwise mutual information of the two. Divided by
the information content of the value, this is the share of the secret that the word
discloses. Words above a threshold are marked wherever they stand, also in texts without the
value, and are replaced by what kind of word they are.

Most values occur once, so words are also counted with what recurs of them: the name and the
domain of an address, the first digits of a number. And strings that look random have one value
in common: a word that the corpus shows before such strings only, like the name of a setting,
discloses that they are secrets, and these are marked too.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import free_name, stored
from marquee.operators.common import broadcast_if_small

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NUMBERS = re.compile(r"[0-9]+(?:\.[0-9]+)*")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
BETWEEN_WORDS = r"[ \t-\r.,;:!?\"'()]"
WORD = re.compile(BETWEEN_WORDS.replace("[", "[^", 1) + "+")
KINDS = ("email", "ip", "card", "phone")

NEAR = 8  # words on either side of a value whose disclosure is judged
MIN_CONTEXTS = 3  # different surroundings in which a word must meet the value

SECRET = re.compile(r"(?=(?:[A-Za-z_+/=-]*[0-9]){3})(?=(?:[^A-Za-z]*[A-Za-z]){3})[A-Za-z0-9_+/=-]{16,}")
LONG = re.compile(r"[A-Za-z0-9_+/=-]{16,}")
BEFORE = 3  # words before a random string that can tell what it is

SPANS = "array<struct<kind: string, start: int, end: int>>"
FOUND = f"spans {SPANS}, near array<struct<value: string, word: string, context: long>>"


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of local part, @ and dotted domain, in linear time: from each @ the
    local part is read backwards, never into the match before."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            last = domain.end()
        at = text.find("@", max(at + 1, last))


def find_ips(text: str) -> Iterator[tuple[int, int]]:
    """Four dotted numbers of at most 255. A longer chain is read in fours from its start."""
    for chain in NUMBERS.finditer(text):
        parts, at = chain[0].split("."), chain.start()
        for i in range(0, len(parts) - 3, 4):
            end = at + sum(map(len, parts[i : i + 4])) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in parts[i : i + 4]):
                yield at, end
            at = end + 1


def personal_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by start and then in the order of KINDS."""
    found = [("email", *s) for s in find_emails(text)] + [("ip", *s) for s in find_ips(text)]
    for match in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", match[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *match.span()))
    for match in PHONE.finditer(text):
        if 9 <= len(re.sub("[^0-9]", "", match[0])) <= 15:
            found.append(("phone", *match.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def placed_words(text: str, spans: list[tuple[str, int, int]]) -> list[tuple[str, int, int, bool]]:
    """(word, start, end, whether it is part of a span) for all words."""
    out, at = [], 0
    for match in WORD.finditer(text):
        start, end = match.span()
        while at < len(spans) and spans[at][2] <= start:
            at += 1
        out.append((match[0].lower(), start, end, any(s[1] < end and s[2] > start for s in spans[at : at + 4])))
    return out


def values(kind: str, found: str) -> list[str]:
    """A value as the corpus may repeat it: whole, and by the parts that others share."""
    if kind == "email":
        name, _, domain = found.lower().partition("@")
        return [f"email:{name}@{domain}", f"domain:{domain}", f"name:{re.sub('[^a-z]+', ' ', name).strip()}"]
    digits = re.sub("[^0-9.]", "", found)
    start = ".".join(digits.split(".")[:2]) if kind == "ip" else digits[:6]
    return [f"{kind}:{digits}", f"{kind} from:{start}"]


def surroundings(text: str, spans: list[tuple[str, int, int]]) -> list[tuple[str, str, int]]:
    """The words near each span, and before each random string, that are not part of a span:
    (value, word, hash of the surroundings)."""
    random = [match.span() for match in LONG.finditer(text) if SECRET.fullmatch(match[0])]
    if not spans and not random:
        return []
    words = placed_words(text, spans)
    places = [(values(kind, text[start:end]), start, NEAR, NEAR) for kind, start, end in spans]
    places += [(["secret"], start, BEFORE, 0) for start, _ in random]
    out, i = [], 0
    for names, start, before, after in sorted(places, key=lambda p: p[1]):
        while i < len(words) and words[i][2] <= start:
            i += 1
        close = [word for word, _, _, covered in words[max(0, i - before) : i + after + (after > 0)] if not covered]
        context = zlib.crc32(" ".join(close).encode("utf-8", "replace"))
        out += [(value, word, context) for value in names for word in close]
    return out


def word_kind(word: str) -> str:
    if re.search("[0-9]", word):
        return "number"
    return "name" if re.fullmatch("[a-z]+[-_.][a-z]+", word) else "word"


def find_words(texts: pd.Series, wanted: pd.Series) -> pd.Series:
    """Spans of all places where the wanted words of each text stand outside its personal data,
    and of the random strings that follow them."""
    out = []
    for text, words in zip(texts, wanted):
        own = set(words)
        placed = placed_words(text, personal_spans(text))
        told = [i for i, (word, _, _, covered) in enumerate(placed) if word in own and not covered]
        after = {j for i in told for j in range(i + 1, min(i + BEFORE + 1, len(placed)))}
        # Part of a random string may have been taken for a number.
        secrets = [("secret", *placed[j][1:3]) for j in sorted(after) if SECRET.fullmatch(placed[j][0])]
        out.append([(word_kind(placed[i][0]), *placed[i][1:3]) for i in told if not SECRET.fullmatch(placed[i][0])] + secrets)
    return pd.Series(out, dtype=object)


def find_personal(texts: pd.Series) -> pd.DataFrame:
    spans = [personal_spans(t or "") for t in texts]
    near = [surroundings(t or "", s) for t, s in zip(texts, spans)]
    return pd.DataFrame({"spans": spans, "near": near})


def distinct_words(text: str) -> Column:
    """One row for each different word of a text."""
    return F.explode(F.array_distinct(F.split(F.lower(text), f"{BETWEEN_WORDS}+"))).alias("word")


def disclosing_words(texts: DataFrame, near: DataFrame, *, threshold: float = 0.8, min_contexts: int = MIN_CONTEXTS) -> DataFrame:
    """(value, word, disclosure) for words that disclose at least ``threshold`` of a value.

    ``texts`` has the column text; ``near`` has row, value, word and context for the words
    near protected values. Disclosure is the mutual information log2(N n(word, value) /
    (n(word) n(value))) over log2(N / n(value)), from numbers of texts; it is 1 for a word
    seen in no text without the value. Copies of a passage repeat its context and count
    as one, so copying alone makes no word disclose anything.
    """
    total = texts.count()
    together = (
        near.groupBy("value", "word", "row")
        .agg(F.min("context").alias("context"))
        .groupBy("value", "word", "context")
        .agg(F.count(F.lit(1)).alias("texts"))
        .groupBy("value", "word")
        .agg(F.sum("texts").alias("both"), F.count(F.lit(1)).alias("contexts"))
        .where(F.col("contexts") >= min_contexts)
    )
    together = stored(together, "disclosure_pairs")
    values = near.select("value", "row").distinct().groupBy("value").agg(F.count(F.lit(1)).alias("with_value"))
    wanted = broadcast_if_small(together.select("word").distinct())
    words = (
        texts.select(distinct_words("text"))
        .join(wanted, "word")
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("with_word"))
    )
    n_word = F.greatest("with_word", "both")
    shared = F.log2(F.lit(float(total)) * F.col("both") / (n_word * F.col("with_value")))
    content = F.log2(F.lit(float(total)) / F.col("with_value"))
    share = F.when(content > 0, shared / F.when(content > 0, content))
    return (
        together.join(values, "value")
        .join(words, "word", "left")
        .select("value", "word", share.alias("disclosure"))
        .where(F.col("disclosure") >= threshold)
    )


def kind_order(kind: Column) -> Column:
    """Place of a kind among spans that start together: as in KINDS, then the words."""
    return F.coalesce(*(F.when(kind == k, i) for i, k in enumerate(KINDS)), F.lit(len(KINDS)))


def find_disclosures(documents: DataFrame, *, text: str = "text", threshold: float = 0.8, min_contexts: int = MIN_CONTEXTS) -> DataFrame:
    """Add ``spans``, an array of (kind, start, end) over the whole text, by start: the kinds
    of KINDS by pattern, and ``name``, ``number`` or ``word`` for words that disclose one of
    them, in every text and place. Positions are in code points, ends exclusive.

    NULL and empty texts have no spans. Repeated rows are kept and counted as texts. If
    ``spans`` exists, the new column gets underscores in front.
    """
    name, row, found, more = (free_name(documents, n) for n in ("spans", "row", "found", "more"))
    columns = documents.columns
    # The row numbers are written down with the rows, so every later pass sees the same.
    rows = stored(
        documents.withColumn(found, F.pandas_udf(find_personal, FOUND)(F.col(text))).withColumn(row, F.monotonically_increasing_id()),
        "disclosure",
    )
    near = rows.select(F.col(row).alias("row"), F.inline(f"{found}.near"))
    telling = disclosing_words(rows.select(F.col(text).alias("text")), near, threshold=threshold, min_contexts=min_contexts)
    telling = broadcast_if_small(stored(telling.select("word").distinct(), "disclosing_words"))
    texts = rows.select(F.col(row).alias("row"), F.col(text).alias("text"))
    # Lower case can differ between the two sources of words, so neither is enough alone.
    seen = texts.select("row", distinct_words("text")).union(near.select("row", "word")).join(telling, "word")
    marked = stored(seen.groupBy("row").agg(F.collect_set("word").alias("words")), "disclosed_texts")
    further = (
        texts.join(broadcast_if_small(marked), "row")
        .select(F.col("row").alias(row), F.pandas_udf(find_words, SPANS)("text", "words").alias(more))
    )
    every = F.concat(f"{found}.spans", F.coalesce(more, F.array().cast(SPANS)))
    by_start = F.array_sort(
        every,
        lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(kind_order(a["kind"]) - kind_order(b["kind"])),
    )
    return rows.join(further, row, "left").select(*columns, by_start.alias(name))


def redact(text: str, spans: str) -> Column:
    """The text with each span replaced by its kind in brackets."""

    @F.pandas_udf("string")
    def replaced(texts: pd.Series, found: pd.Series) -> pd.Series:
        out = []
        for whole, marks in zip(texts, found):
            if whole is None:
                out.append(None)
                continue
            parts, at = [], 0
            for mark in marks:
                if mark["start"] >= at:
                    parts += [whole[at : mark["start"]], f"[{mark['kind']}]"]
                    at = mark["end"]
                elif mark["end"] > at:
                    at = mark["end"]
            out.append("".join(parts) + whole[at:])
        return pd.Series(out, dtype=object)

    return replaced(F.col(text), F.col(spans))
