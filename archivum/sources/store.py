"""Idempotent table sinks.

Every write goes to ``<table>/batch_id=<id>/attempt=<uuid>`` and is followed by a one-row commit
record under ``<table>/_commits``. Readers only see committed attempts, so a write that
died half-way is invisible, a repeated write of a committed batch is skipped, and nothing is ever
deleted or overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from archivum.session import PARQUET_COMPRESSION, ensure_checkpoint_dir

_COMMIT = StructType([StructField("batch_id", StringType()), StructField("attempt", StringType())])


def scratch_root(spark: SparkSession, name: str) -> str:
    """A new output folder for one run of a named job, under the shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/archivum-output/{name}-{uuid.uuid4().hex}"


def _commits(spark: SparkSession, table: str) -> DataFrame | None:
    try:
        return spark.read.schema(_COMMIT).option("recursiveFileLookup", "true").json(f"{table}/_commits")
    except AnalysisException:
        return None


def committed_attempt(spark: SparkSession, table: str, batch_id: str) -> str | None:
    c = _commits(spark, table)
    if c is None:
        return None
    row = c.where(F.col("batch_id") == batch_id).select("attempt").first()
    return row["attempt"] if row else None


def write_batch(df: DataFrame, table: str, batch_id: str, partition_by: list[str] | None = None) -> bool:
    """Write ``df`` as batch ``batch_id`` of ``table`` unless that batch is already committed.

    Returns True when this call wrote the batch.
    """
    spark = df.sparkSession
    if committed_attempt(spark, table, batch_id) is not None:
        return False
    attempt = uuid.uuid4().hex
    writer = df.write.mode("errorifexists").option("compression", PARQUET_COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table}/batch_id={batch_id}/attempt={attempt}")
    (spark.range(0, 1, 1, 1).select(F.lit(batch_id).alias("batch_id"), F.lit(attempt).alias("attempt"))
     .write.mode("errorifexists").json(f"{table}/_commits/{batch_id}.{attempt}"))
    return True


def read_committed(spark: SparkSession, table: str, schema: StructType | None = None) -> DataFrame | None:
    """All committed batches of ``table`` (the first committed attempt of each batch)."""
    c = _commits(spark, table)
    if c is None:
        return None
    rows = c.groupBy("batch_id").agg(F.min("attempt").alias("attempt")).collect()
    if not rows:
        return None
    paths = [f"{table}/batch_id={r['batch_id']}/attempt={r['attempt']}" for r in rows]
    out = None
    for r, p in zip(rows, paths):
        part = (spark.read.schema(schema).parquet(p) if schema is not None else spark.read.parquet(p))
        part = part.withColumn("batch_id", F.lit(r["batch_id"]))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def replace_records(target: DataFrame, updates: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Replace whole records by key: (table after replacement, updates with no target row).

    Updates with no target are reported, never inserted.
    """
    replaced = target.join(updates.select(key), key, "left_anti").unionByName(
        updates.join(target.select(key), key, "left_semi"))
    orphans = updates.join(target.select(key), key, "left_anti")
    return replaced, orphans


def patch_records(target: DataFrame, patches: DataFrame, key: str, fields: dict[str, str]) -> DataFrame:
    """Overwrite only the fields a patch supplies (a patch may set null). ``fields`` maps a target
    column, or ``struct.field``, to the patch column holding its new value; adds ``patched``."""
    p = patches.withColumn("_patched", F.lit(True))
    j = target.join(p, key, "left")
    hit = F.coalesce(F.col("_patched"), F.lit(False))
    out = j
    for dest, src in fields.items():
        if "." in dest:
            parent, child = dest.split(".", 1)
            empty = F.lit(None).cast(target.schema[parent].dataType)
            base = F.when(F.col(parent).isNull() & hit,
                          F.struct(*[F.lit(None).cast(f.dataType).alias(f.name)
                                     for f in target.schema[parent].dataType.fields]))
            base = F.coalesce(F.col(parent), base, empty)
            out = out.withColumn(parent, F.when(hit, base.withField(child, F.col(src))).otherwise(F.col(parent)))
        else:
            out = out.withColumn(dest, F.when(hit, F.col(src)).otherwise(F.col(dest)))
    return out.select(*target.columns, hit.alias("patched"))
