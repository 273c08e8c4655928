"""From raw documents to shuffled training shards, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps; ``data_dir`` holds the labels
and benchmark items that stages need. All stages but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valora.llm import decontamination, jobs, mixing, neardup, quality, sharding
from valora.llm.storage import stored
from valora.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    classifier = quality.train_classifier(docs, labels)
    return quality.with_quality_score(docs, classifier).where(F.col("score") >= jobs.GOOD_SCORE).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return neardup.one_of_each(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stems from benchmark items."""
    found = decontamination.with_benchmark_hits(docs, read_table(spark, data_dir, "benchmark"))
    return found.where(~decontamination.is_contaminated(F.col("hits"), F.col("n_words"))).select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents so that sources reach their targets: none, one or two copies of each."""
    mixed, _, _ = mixing.mix_sources(docs, jobs.source_weights, jobs.MIX_SHARE, jobs.MIX_PASSES)
    return mixed.withColumn("_copy", F.explode("taken_for")).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's ``shard`` and its ``slot`` there."""
    return sharding.assign_shards(docs, jobs.SHARDS)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("source mixing", mix_to_targets),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the table ``documents``; each starts from what the one before wrote."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
