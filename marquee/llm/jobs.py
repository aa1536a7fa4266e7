"""Jobs over the text tables of a folder: documents, labels, benchmark and conversations.

Each takes (spark, data_dir) and returns one row per document or conversation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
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
    warc,
    weak_rules,
)
from marquee.llm.url_labels import labelled_urls
from marquee.tables import new_run_dir, read_table

SHARDS = 24
KEEP_SCORE = 0.3  # texts below this probability of being good are predicted bad

# Target weights of the corpus mix. What is not named keeps the share it has.
MIX_TARGETS = {
    "source": {f"src{i}": 1.0 for i in range(20)},
    "lang": {"en": 0.6, "de": 0.15, "fr": 0.15, "es": 0.1},
}


# Hosts and beginnings of paths whose pages are taken or left without asking the classifier.
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(*columns)


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is good text, learned from four fifths of the labels.
    The last fifth, by a checksum of the id, is held out to measure the scores on."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    docs = documents(spark, data_dir, "doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    model = compression_quality.fit_quality(docs, labels, label="quality")
    scored = compression_quality.score_quality(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document and benchmark item found in it."""
    found = latent_decontamination.find_leaks(
        documents(spark, data_dir, "doc_id", "text"), read_table(spark, data_dir, "benchmark")
    )
    return found.select("doc_id", F.inline("leaks"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place in the shard of every document; shards have near-equal bytes."""
    docs = documents(spark, data_dir, "doc_id", "text")
    # The checksum is taken before the rows move, so that the texts themselves need not.
    docs = docs.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit(""))))
    return histogram_shards.shard_documents(docs, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The maximal conversations as chat text."""
    return snapshot_chats.render_chats(read_table(spark, data_dir, "conversations"))


def document_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document."""
    return masked_lm.score_fluency(documents(spark, data_dir, "doc_id", "text")).select("doc_id", "fluency.*")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, votes and verdict of the quality rules for every document."""
    judged = weak_rules.judge_quality(documents(spark, data_dir, "doc_id", "text"))
    first = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return judged.select("doc_id", *(f"quality.{c}" for c in (*first, "probability", "votes")))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: numbers of each kind, and all spans as text.
    ``n_disclosing`` counts those that no pattern tells, but the corpus does."""
    found = disclosure.find_disclosures(documents(spark, data_dir, "doc_id", "text"))
    by_pattern = F.filter("spans", lambda s: s["kind"].isin(*disclosure.KINDS))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(number, disclosure.KINDS),
        F.sha2(listed(by_pattern), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(by_pattern)).cast("long").alias("n_disclosing"),
    )


def corpus_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keeping probability of every document under the target mix, and whether it is kept."""
    docs = documents(spark, data_dir, "doc_id", "text", "source", "lang")
    return raking.mix_documents(docs, MIX_TARGETS).select("doc_id", "mix.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near-duplicates of every document, named by its lowest id."""
    return probminhash.near_duplicates(documents(spark, data_dir, "doc_id", "text")).select("doc_id", "class_id")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and read them back: type, size and digest of each record.
    A page whose content is archived under another id only refers to that."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", F.encode("html", "UTF-8").alias("payload"))
    records = warc.read_archives(warc.write_archives(pages, new_run_dir(spark, "web_archives")))
    return records.select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        F.when(F.col("record_type") == "response", warc.sha1_base32(F.col("payload")))
        .otherwise(F.col("payload_digest"))
        .alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page is taken or left by its URL: by the rules, else by the classifier."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    judged = url_filter.judge_urls(pages, url_filter.fit_urls(labelled_urls(spark)), URL_RULES)
    return judged.select("page_id", *(f"judged.{c}" for c in ("host", "path", "rule", "verdict", "blocked_score")))
