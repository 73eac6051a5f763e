"""archivum: archival metadata ingest as Spark DataFrame jobs.

The package turns registry packages, deposit-system transfers and accessions, a catalog snapshot and a
preservation store into catalog records (agents, accessions, record groups, file components, digital
objects), write-backs, quarantined rows, lifecycle events and a staging cleanup manifest.

Layout:

* ``functions``  column expressions (dates, URLs, names, rights, public ids, ...)
* ``sources``    explicit-schema readers and idempotent sinks
* ``operators``  DataFrame -> DataFrame jobs over whole tables
* ``plans``      named jobs of ``(spark, tables_root)`` composed from operators
* ``streaming``  Structured Streaming jobs over the message log and the registry
"""

from archivum.config import Settings

__all__ = ["Settings"]
