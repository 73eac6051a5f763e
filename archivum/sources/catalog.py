"""Incremental catalog reads: records changed since a bound, for recent-change lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from archivum.sources.tables import Tables


def read_catalog_changes(t: Tables, as_of: str, lookback_seconds: int) -> DataFrame:
    """Agents, accessions and components whose ``system_mtime`` is at or after ``as_of - lookback``.

    The bound is a literal, so it is pushed into each Parquet scan as a row-group filter.
    """
    bound = F.lit(as_of).cast("timestamp") - F.make_dt_interval(secs=F.lit(lookback_seconds))
    parts = [("agent", t.catalog_agents), ("accession", t.catalog_accessions), ("component", t.catalog_components)]
    out = None
    for kind, df in parts:
        rows = df.where(F.col("system_mtime") >= bound).select(F.lit(kind).alias("kind"), "uri", "system_mtime")
        out = rows if out is None else out.unionByName(rows)
    return out
