"""Pipeline from raw documents to a sharded training corpus.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps; its result is
written as Parquet, and the next stage reads that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm import histogram_shards, jobs, latent_decontamination, probminhash, raking, weak_rules
from marquee.llm.common import stored
from marquee.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop what the quality rules reject."""
    return weak_rules.keep_good_text(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return probminhash.keep_one_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return latent_decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents so that sources and languages have their target weights."""
    return raking.keep_mix(docs, jobs.MIX_TARGETS)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the documents into shards of near-equal size."""
    return histogram_shards.shard_documents(docs, jobs.SHARDS)


STAGES = [
    ("quality rules", keep_good_text),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus_{name.replace(' ', '_')}")
    return docs
