"""Streaming jobs of ``(spark, tables_root)``: each drains its stream into a fresh output folder under
the shared checkpoint folder and returns the final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from archivum.config import DEFAULT
from archivum.sources import store
from archivum.streaming import ingest as ingest_streaming
from archivum.streaming import notifications as note_streaming


def dedup_events(spark: SparkSession, root: str) -> DataFrame:
    return note_streaming.dedup_events(spark, root, store.scratch_root(spark, "dedup_events"),
                                       DEFAULT.dedup_horizon_minutes)


def notification_volume_hourly(spark: SparkSession, root: str) -> DataFrame:
    return note_streaming.notification_volume_hourly(spark, root, store.scratch_root(spark, "volume_hourly"))


def package_status_report(spark: SparkSession, root: str) -> DataFrame:
    return note_streaming.package_status_report(spark, root, store.scratch_root(spark, "package_status"))


def ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    return ingest_streaming.ingest_stream(spark, root, store.scratch_root(spark, "ingest_stream"), DEFAULT)
