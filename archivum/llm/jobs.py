"""Corpus jobs over the tables of one folder. Each takes (spark, tables_root) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from archivum.llm.centroids import cluster_vectors
from archivum.llm.decontamination import find_contamination
from archivum.llm.filter_audit import audit_filters, failure_profile
from archivum.llm.frames import new_folder
from archivum.llm.mixing import mix_sources
from archivum.llm.near_duplicates import near_duplicate_classes
from archivum.llm.packing import pack_documents
from archivum.llm.paragraphs import repeated_paragraphs
from archivum.llm.passages import repeated_passages
from archivum.llm.quality import score_quality
from archivum.llm.secrets import SHAPES, find_secrets
from archivum.llm.sharding import write_shards
from archivum.llm.vector_search import nearest_neighbours
from archivum.llm.web_archive import assemble_captures, read_records, write_archive
from archivum.session import materialize


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def paragraph_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Paragraphs and passages that occur in several places of the corpus, with the class of each occurrence.

    ``start`` and ``words`` place a passage in its text; they are null for whole paragraphs. Lines of one to four words
    are paragraphs too; they repeat only if they are equal.
    """
    docs = read(spark, root, "documents")
    return repeated_paragraphs(docs, min_words=1).unionByName(repeated_passages(docs), allowMissingColumns=True)


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in each document: counts by kind, all spans, and a digest of those of known shape."""
    def joined(keep) -> F.Column:
        spans = F.filter("secrets", keep)
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    known = joined(lambda s: s["rank"] < len(SHAPES))
    return find_secrets(read(spark, root, "documents")).select(
        "doc_id", *[count(kind) for kind, *_ in SHAPES], F.sha2(known.cast("binary"), 256).alias("base_sha256"),
        joined(lambda s: s["rank"] >= 0).alias("spans"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives, read them back and report each capture."""
    folder = new_folder(spark, "warc")
    write_archive(read(spark, root, "pages"), folder)
    captures = assemble_captures(read_records(spark, folder).drop("payload"))
    found = materialize(captures.select("response", F.element_at("metadata", "page-id").cast("bigint").alias("page_id")))
    kept = found.where("response.type = 'response'").select(F.col("response.record_id").alias("kept_id"), F.col("page_id").alias("refers_to"))
    revisits = found.where("response.type = 'revisit'").join(kept, F.col("response.refers_to") == F.col("kept_id"), "left").drop("kept_id")
    return (found.where("response.type = 'response'").withColumn("refers_to", F.lit(None).cast("bigint")).unionByName(revisits)
            .select("page_id", "response.payload_bytes", "response.payload_digest", F.col("response.type").alias("record_type"), "refers_to"))


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_neighbours(read(spark, root, "embeddings"), F.coalesce(F.col("vec_id") % 20 == 0, F.lit(False)))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    found = find_contamination(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return found.select("doc_id", F.col("n_words").cast("bigint").alias("n_words"), F.col("n_hit").cast("bigint").alias("n_hit"),
                        F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The class of similar documents that each document belongs to, and which one of it is kept."""
    return near_duplicate_classes(read(spark, root, "documents")).select("doc_id", "class_id", "class_size", "kept")


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents into 24 shards of equal bytes and report where each one went."""
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    return write_shards(read(spark, root, "documents"), new_folder(spark, "shards")).select(
        "doc_id", "size", crc, F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality of each document, learned from the labelled ones."""
    return score_quality(read(spark, root, "documents"), read(spark, root, "labels")).select("doc_id", "held_out", "score", "predicted")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix takes in which sources have weights 1, 2 and 3 in turn."""
    return mix_sources(read(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove in each of their 120 orders, per language, and each filter's Shapley share."""
    return audit_filters(failure_profile(read(spark, root, "documents"), read(spark, root, "labels")))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of each vector after ten exact rounds of k-means around eight centroids."""
    return cluster_vectors(read(spark, root, "embeddings"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's token ids lie in training sequences of at most 2048 ids."""
    return pack_documents(read(spark, root, "documents")).drop("ids")
