"""Preservation store and staging bucket: storage details, orphans, cleanup manifest, leftovers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Configuration tables (origin paths, vocabularies) are broadcast only when their row count is checked
# to be at most this; larger ones fall back to a shuffled join.
CONFIG_ROW_LIMIT = 10_000


def bounded_broadcast(df: DataFrame, max_rows: int = CONFIG_ROW_LIMIT) -> DataFrame:
    """Broadcast hint for a side whose row count is checked to be at most ``max_rows``."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def read_storage(stored_packages: DataFrame) -> DataFrame:
    return stored_packages.select("uuid", "resource_uri", "package_type", "error_code",
                                  F.col("error_code").isNotNull().alias("error"))


def config_key(origin) -> F.Column:
    """``<ORIGIN>_TRANSFER_SOURCE_PATH`` with spaces turned into underscores and upper-cased."""
    return F.concat(F.upper(F.regexp_replace(origin, " ", "_")), F.lit("_TRANSFER_SOURCE_PATH"))


def cleanup_manifest(packages: DataFrame, origin_paths: DataFrame, bucket: str) -> DataFrame:
    """Staged objects to delete for packages with an origin; nothing is deleted here.

    ``packages`` has ``package_id`` and ``origin`` (and optionally ``outcome``).
    """
    with_key = packages.where(F.col("origin").isNotNull()).withColumn("config_key", config_key(F.col("origin")))
    paths = bounded_broadcast(origin_paths.select("config_key", "path"))
    j = with_key.join(paths, "config_key", "left")
    key = F.when(F.length(F.col("path")) > 0,
                 F.concat(F.col("path"), F.lit("/"), F.col("package_id"), F.lit(".tar.gz"))) \
        .otherwise(F.concat(F.col("package_id"), F.lit(".tar.gz")))
    cols = ["package_id", F.lit(bucket).alias("bucket"), "config_key", key.alias("key")]
    if "outcome" in packages.columns:
        cols.append("outcome")
    return j.select(*cols)


def staging_leftovers(staged_objects: DataFrame, manifest: DataFrame) -> DataFrame:
    """Staged objects that remain after the manifest is applied (other buckets always remain)."""
    listed = manifest.select("bucket", "key").distinct()
    return staged_objects.join(listed, ["bucket", "key"], "left_anti").select("bucket", "key", "size_bytes",
                                                                              "last_modified")


def storage_orphans(stored_packages: DataFrame, packages: DataFrame) -> DataFrame:
    """Stored packages that no registry row (any version) refers to by identifier or UUID."""
    refs = (packages.select(F.col("identifier").alias("uuid"))
            .unionByName(packages.select(F.col("identifiers.archivematica_uuid").alias("uuid")))
            .where(F.col("uuid").isNotNull()).distinct())
    return stored_packages.join(refs, "uuid", "left_anti").select("uuid", "package_type", "error_code", "stored_at")
