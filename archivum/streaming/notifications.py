"""Structured Streaming over the log of delivered status messages.

The log is read as a file stream with an explicit schema and a checkpoint, so a stopped query resumes
where it stopped. Results are written by ``foreachBatch`` into idempotent batch-versioned tables: a
micro-batch replayed after a crash rewrites nothing it already committed, and the final result equals
the same computation over the whole table, late arrivals included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from archivum import schemas
from archivum.operators import messages as msg
from archivum.operators.messages import dedup_within_horizon_batch
from archivum.session import materialize
from archivum.sources import store


def notification_stream(spark: SparkSession, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """The message log as a stream: one file or a folder of files with any names.

    All files that are there form one micro-batch unless ``files_per_trigger`` limits them.
    """
    stream = spark.readStream.schema(schemas.NOTIFICATIONS)
    if files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", files_per_trigger)
    return stream.parquet(f"{root.rstrip('/')}/notifications.parquet*")


def run_available(stream: DataFrame, checkpoint: str, process, output_mode: str = "append") -> None:
    """Drain everything available now through ``process(batch_df, batch_id)``, checkpointing progress."""
    q = (stream.writeStream.foreachBatch(process).outputMode(output_mode)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def latest_version(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the latest committed batch per key (batches are numbered micro-batch ids)."""
    b = F.col("batch_id").cast("bigint")
    last = df.groupBy(*keys).agg(F.max(b).alias("_b"))
    return (df.withColumn("_b", b).join(last, [*keys, "_b"], "left_semi").drop("_b", "batch_id"))


def committed_before(spark: SparkSession, table: str, before_batch: int) -> DataFrame | None:
    """Rows of ``table`` that earlier micro-batches committed."""
    rows = store.read_committed(spark, table)
    if rows is None:
        return None
    return rows.where(F.col("batch_id").cast("bigint") < F.lit(before_batch))


# -- horizon dedup -------------------------------------------------------------------------------------

DELIVERY = ["message_id", "dedup_id", "package_id", "outcome", "sent_at"]


def judge_deliveries(batch: DataFrame, earlier: DataFrame | None, horizon_minutes: int) -> DataFrame:
    """New verdicts (``kept``) after a micro-batch of deliveries: on its own rows, and on earlier ones that it changes.

    ``earlier`` holds the verdicts so far, with the ``batch_id`` of each. Only ids that the micro-batch touches are
    judged again, and a delivery whose verdict stays as it was is not given out again.
    """
    seen = batch.select(*DELIVERY, F.lit(None).cast("boolean").alias("before"))
    if earlier is not None:
        touched = batch.select(F.col("dedup_id").alias("_id")).distinct()
        again = earlier.join(touched, F.col("dedup_id").eqNullSafe(F.col("_id")), "left_semi")
        known = (again.groupBy("message_id").agg(F.max_by(F.struct(*DELIVERY[1:], F.col("kept").alias("before")),
                                                          F.col("batch_id").cast("bigint")).alias("v"))
                 .select("message_id", "v.*"))
        seen = known.unionByName(seen.join(known.select("message_id"), "message_id", "left_anti"))
    seen = materialize(seen)
    kept = dedup_within_horizon_batch(seen.select(*DELIVERY), horizon_minutes).select("message_id", F.lit(True).alias("_kept"))
    return (seen.join(kept, "message_id", "left").withColumn("kept", F.coalesce("_kept", F.lit(False)))
            .where(~F.col("kept").eqNullSafe(F.col("before"))).select(*DELIVERY, "kept"))


def dedup_events(spark: SparkSession, root: str, out: str, horizon_minutes: int = 5) -> DataFrame:
    """Drop redeliveries of a dedup id within the horizon, reading the log as a stream.

    ``<out>/verdicts`` gets each delivery once, with whether it is kept. It gets a delivery again only when a late one
    changes its verdict. Started again with the same ``out``, the stream goes on after its last micro-batch.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        earlier = committed_before(spark, f"{out}/verdicts", batch_id)
        store.write_batch(judge_deliveries(batch, earlier, horizon_minutes), f"{out}/verdicts", str(batch_id))

    run_available(notification_stream(spark, root), f"{out}/_checkpoint", process)
    return read_dedup_result(spark, out)


def read_dedup_result(spark: SparkSession, out: str) -> DataFrame:
    """The deliveries that are kept after all micro-batches so far."""
    rows = store.read_committed(spark, f"{out}/verdicts")
    if rows is None:
        return spark.createDataFrame([], schemas.NOTIFICATIONS).select(*DELIVERY)
    last = rows.groupBy("message_id").agg(F.max_by(F.struct(*DELIVERY[1:], "kept"), F.col("batch_id").cast("bigint")).alias("v"))
    return last.where("v.kept").select("message_id", *[f"v.{c}" for c in DELIVERY[1:]])


# -- reports recomputed per micro-batch from the accumulated log -------------------------------------

def _accumulate(batch: DataFrame, out: str, batch_id: int) -> DataFrame:
    """Append the micro-batch to the run's own copy of the log, without bodies; return the whole log so far."""
    store.write_batch(batch.drop("body"), f"{out}/rows", str(batch_id))
    return store.read_committed(batch.sparkSession, f"{out}/rows", schemas.NOTIFICATIONS).drop("batch_id", "body")


def package_status_report(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Latest known status per (service, package). Each micro-batch recomputes only the packages it
    touched, from every delivery of those packages seen so far."""
    def process(batch: DataFrame, batch_id: int) -> None:
        log = _accumulate(batch, out, batch_id)
        touched = batch.select("service", "package_id").distinct()
        rows = log.join(touched, ["service", "package_id"], "left_semi")
        store.write_batch(msg.package_status(rows), f"{out}/status", str(batch_id))

    run_available(notification_stream(spark, root), f"{out}/_checkpoint", process)
    res = store.read_committed(spark, f"{out}/status")
    return latest_version(res, ["service", "package_id"])


def notification_volume_hourly(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Hourly counts per service and outcome after dropping redeliveries. Each micro-batch, late rows
    included, re-counts the hours touched by the dedup ids it received."""
    def process(batch: DataFrame, batch_id: int) -> None:
        log = _accumulate(batch, out, batch_id)
        ids = batch.select("dedup_id").distinct()
        hours = (log.join(ids, "dedup_id", "left_semi")
                 .select(F.window("sent_at", "1 hour").start.alias("window_start")).distinct())
        kept = msg.first_delivery(log, ["service", "outcome", "package_id"]).withColumn("window_start", F.window("sent_at", "1 hour").start)
        counts = msg.hourly_volume(kept.join(hours, "window_start", "left_semi").drop("window_start"))
        # Every touched hour gets a version, empty ones included, so a count that drops to zero is replaced.
        marker = hours.select("window_start", F.lit(None).cast("string").alias("service"),
                              F.lit(None).cast("string").alias("outcome"), F.lit(0).cast("bigint").alias("messages"),
                              F.lit(0).cast("bigint").alias("packages"))
        store.write_batch(counts.unionByName(marker), f"{out}/hourly", str(batch_id))

    run_available(notification_stream(spark, root), f"{out}/_checkpoint", process)
    res = store.read_committed(spark, f"{out}/hourly")
    latest = latest_version(res, ["window_start"])
    return latest.where(F.col("messages") > 0)
