"""From raw documents to training shards: score, deduplicate, decontaminate, mix, shard.

    spark-submit corpus_pipeline.py TABLES_FOLDER

Each stage reads what the one before it wrote as Parquet under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from archivum.llm.decontamination import drop_contaminated
from archivum.llm.frames import new_folder
from archivum.llm.jobs import read
from archivum.llm.mixing import mix_sources, repeat_documents
from archivum.llm.near_duplicates import drop_near_duplicates
from archivum.llm.quality import score_quality
from archivum.llm.sharding import write_shards


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return score_quality(docs, read(spark, sf_dir, "labels")).where("predicted = 1").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that repeat benchmark items."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources have their target weights."""
    return repeat_documents(mix_sources(docs), docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write shards of equal bytes; adds size, shard and slot."""
    return write_shards(docs, new_folder(spark, "shards"))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("decontamination", drop_leaked),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        folder = new_folder(spark, "stage")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).groupBy("shard").count().orderBy("shard").show(100)
