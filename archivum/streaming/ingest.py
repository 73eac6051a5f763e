"""The ingest as a stream of registry packages.

Every micro-batch runs the batch ingest over its packages. Lookup tables are the inputs overlaid with
what earlier micro-batches committed: new agents (indexed), accessions and their numbers, groups and
components, updated components, and the accession and transfer write-backs. So numbers and URIs
continue without gaps, and shared accessions, groups and agents are reused rather than created again.
Each micro-batch writes its routes under its batch id with commit records, and the stream checkpoints
its progress: a restart resumes after the last committed batch and a replayed batch writes nothing new.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from archivum import schemas
from archivum.config import DEFAULT, Settings
from archivum.functions.rights import catalog_rights
from archivum.operators.registry import version_order
from archivum.plans.ingest import IngestRun
from archivum.plans.runs import write_run
from archivum.sources import store
from archivum.sources.tables import Tables
from archivum.streaming.notifications import committed_before, latest_version, run_available


class OverlayTables(Tables):
    """Input tables with the committed outputs of earlier micro-batches applied."""

    def __init__(self, base: Tables, out: str, settings: Settings, before_batch: int):
        super().__init__(base.spark, base.root)
        self.out = out
        self.settings = settings
        self.before_batch = before_batch

    def _committed(self, route: str) -> DataFrame | None:
        """Rows committed by micro-batches before this one (never by the batch being processed)."""
        return committed_before(self.spark, f"{self.out}/{route}", self.before_batch)

    def _replaced(self, base: DataFrame, route: str, key: str) -> DataFrame:
        rows = self._committed(route)
        if rows is None:
            return base
        latest = latest_version(rows, [key]).select(*base.columns)
        return base.join(latest.select(key), key, "left_anti").unionByName(latest)

    @cached_property
    def accessions(self) -> DataFrame:
        return self._replaced(self._read("accessions"), "writeback_accession", "url")

    @cached_property
    def transfers(self) -> DataFrame:
        return self._replaced(self._read("transfers"), "writeback_transfer", "url")

    @cached_property
    def catalog_agents(self) -> DataFrame:
        base = self._read("catalog_agents")
        new = self._committed("agent")
        if new is None:
            return base
        return base.unionByName(new.select(
            F.col("agent_uri").alias("uri"), "type", F.col("name").alias("title"),
            F.lit(self.settings.as_of).cast("timestamp").alias("system_mtime"), F.lit(True).alias("indexed")))

    @cached_property
    def catalog_accessions(self) -> DataFrame:
        base = self._read("catalog_accessions")
        new = self._committed("accession")
        if new is None:
            return base
        return base.unionByName(new.select(
            F.col("record.uri").alias("uri"),
            F.concat(F.col("record.id_0"), F.lit("-"), F.col("record.id_1")).alias("identifier"),
            F.col("record.title").alias("title"),
            F.lit(self.settings.as_of).cast("timestamp").alias("system_mtime")))

    @cached_property
    def catalog_components(self) -> DataFrame:
        base = self._replaced(self._read("catalog_components"), "component_update", "uri")
        made = [r for r in (self._committed("group"), self._committed("component")) if r is not None]
        for rows in made:
            base = base.unionByName(rows.select(
                F.col("record.uri").alias("uri"), F.col("record.title").alias("title"),
                F.col("record.title").alias("display_string"), F.col("record.level").alias("level"),
                F.lit(self.settings.as_of).cast("timestamp").alias("system_mtime"),
                F.lit(None).cast("string").alias("ref_id"), F.lit(0).alias("lock_version"),
                F.lit(False).alias("publish"), F.col("record.parent.ref").alias("parent_ref"),
                F.col("record.resource.ref").alias("resource_ref"),
                catalog_rights(F.col("record.rights_statements")).alias("rights_statements"),
                F.col("record.instances").alias("instances")), allowMissingColumns=True)
        return base

    def digital_object_uris(self) -> DataFrame | None:
        rows = self._committed("digital_object")
        return None if rows is None else rows.select(F.col("record.uri").alias("u"))


def package_stream(spark: SparkSession, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """Registry packages as a stream of files, or of folders of files, named ``packages*.parquet``."""
    stream = spark.readStream.schema(schemas.PACKAGES)
    if files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", files_per_trigger)
    return stream.parquet(f"{root.rstrip('/')}/packages*.parquet*")


def process_packages(batch: DataFrame, batch_id: int, root: str, out: str, settings: Settings) -> None:
    """Ingest one micro-batch of registry rows; versions no later than one already processed are skipped."""
    spark = batch.sparkSession
    processed = committed_before(spark, f"{out}/processed", batch_id)
    # The run takes one row per identifier, so copies need no step of their own here.
    rows = batch
    if processed is not None:
        seen = processed.groupBy("identifier").agg(F.max(version_order()).alias("_seen"))
        rows = rows.join(seen, "identifier", "left").where(F.col("_seen").isNull() | (version_order() > F.col("_seen"))).drop("_seen")
    overlay = OverlayTables(Tables(spark, root), out, settings, batch_id)
    run = IngestRun(overlay, settings, packages=rows, known_digital_objects=overlay.digital_object_uris(),
                    original=Tables(spark, root))
    bid = str(batch_id)
    write_run(run, out, bid)
    store.write_batch(run.outcomes, f"{out}/outcome", bid)
    store.write_batch(run.current.select("identifier", "modified_time"), f"{out}/processed", bid)


def ingest_stream(spark: SparkSession, root: str, out: str, settings: Settings = DEFAULT,
                  stream_root: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Drain the package stream through the ingest; one row per identifier for its latest version.

    ``stream_root`` is where registry files arrive (defaults to ``root``); lookups come from ``root``.
    """
    stream = package_stream(spark, stream_root or root, files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        process_packages(batch, batch_id, root, out, settings)

    run_available(stream, f"{out}/_checkpoint", process)
    return read_stream_outcomes(spark, out)


def read_stream_outcomes(spark: SparkSession, out: str) -> DataFrame:
    rows = store.read_committed(spark, f"{out}/outcome")
    if rows is None:
        return spark.createDataFrame([], "package_id string, outcome string, stage string, is_deposit boolean, "
                                         "component_uri string")
    return latest_version(rows, ["package_id"]).select("package_id", "outcome", "stage", "is_deposit",
                                                       "component_uri")
