"""Jobs around reading and writing records: JSON decode and export, append, replace, patch and repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from archivum.config import DEFAULT
from archivum.operators import recovery
from archivum.operators.registry import current_records, distinct_transfers, latest_by_key
from archivum.session import materialize
from archivum.sources import json_codec, store
from archivum.sources.tables import Tables


def decode_records(spark: SparkSession, root: str) -> DataFrame:
    return json_codec.decode_bodies(Tables(spark, root).notifications)


def export_json(spark: SparkSession, root: str) -> DataFrame:
    """Catalog-ready JSON per component; the documents are also written one per line."""
    docs = json_codec.export_components(Tables(spark, root).catalog_components)
    json_codec.write_json_documents(docs, store.scratch_root(spark, "export_json"))
    return docs


def catalog_records(t: Tables) -> DataFrame:
    """Every catalog record routed by kind, as (kind, uri, json)."""
    agents = t.catalog_agents.select(F.col("type").alias("kind"), "uri",
                                     F.to_json(F.struct(*t.catalog_agents.columns)).alias("json"))
    comps = t.catalog_components.select(F.lit("component").alias("kind"), "uri",
                                        F.to_json(F.struct(*t.catalog_components.columns)).alias("json"))
    accs = t.catalog_accessions.select(F.lit("accession").alias("kind"), "uri",
                                       F.to_json(F.struct(*t.catalog_accessions.columns)).alias("json"))
    dos = (current_records(t.packages, ["identifiers"])
           .select(F.explode("identifiers.archivesspace_digital_objects").alias("uri"))
           .where(F.col("uri").isNotNull()).distinct()
           .select(F.lit("digital_object").alias("kind"), "uri",
                   F.to_json(F.struct(F.col("uri"))).alias("json")))
    return agents.unionByName(comps).unionByName(accs).unionByName(dos)


def append_records(spark: SparkSession, root: str) -> DataFrame:
    """Append all catalog records to a store partitioned by kind, twice under one batch id; the second
    append is a no-op. Returns records stored per kind."""
    table = store.scratch_root(spark, "catalog_store")
    recs = catalog_records(Tables(spark, root))
    store.write_batch(recs, table, "batch-1", partition_by=["kind"])
    store.write_batch(recs, table, "batch-1", partition_by=["kind"])
    stored = store.read_committed(spark, table)
    return stored.groupBy("kind").agg(F.count(F.lit(1)).alias("records"))


def _latest_transfer_by_identifier(transfers: DataFrame, fields: list[str]) -> DataFrame:
    """Per identifier, the given ``fields`` of its latest transfer; no others are read or shuffled."""
    distinct = distinct_transfers(transfers, ["identifier", "modified_time", *fields])
    return latest_by_key(distinct, F.col("identifier"), "modified_time").drop("_key", "_rows")


def replace_records(spark: SparkSession, root: str) -> DataFrame:
    """Replace registry records by the transfer of the same identifier; orphans are reported only."""
    t = Tables(spark, root)
    cur = current_records(t.packages)
    # Three outputs need the updates; only the first needs whole registry records.
    upd = materialize(_latest_transfer_by_identifier(t.transfers, ["origin", "metadata.title", "rights_statements", "created_time"]))
    # The transfer's fields replace those of the registry; what transfers lack, identifiers among them, stays.
    taken = upd.select("identifier", "origin", F.col("metadata.title").alias("title"), "rights_statements",
                       "created_time", "modified_time")
    kept = cur.drop(*[c for c in taken.columns if c != "identifier"])
    replaced, _ = store.replace_records(cur, taken.join(kept, "identifier").select(*cur.columns), "identifier")
    out = store.scratch_root(spark, "replace_records")
    store.write_batch(replaced, f"{out}/registry", "replace")
    named = current_records(t.packages, ["origin", "title"])
    orphan_rows = upd.join(named.select("identifier"), "identifier", "left_anti")
    store.write_batch(orphan_rows.select("identifier", "url", "origin", F.col("metadata.title").alias("title")),
                      f"{out}/orphans", "replace")
    hit = upd.select("identifier", F.lit(True).alias("_u"), F.col("origin").alias("_o"),
                     F.col("metadata.title").alias("_t"))
    reg = named.select("identifier", "origin", "title", F.lit(True).alias("_in"))
    j = reg.join(hit, "identifier", "full_outer")
    has_update = F.col("_u").isNotNull()
    return j.select(
        "identifier",
        (has_update & F.col("_in").isNotNull()).alias("replaced"),
        (has_update & F.col("_in").isNull()).alias("orphan"),
        F.when(has_update, F.col("_o")).otherwise(F.col("origin")).alias("origin"),
        F.when(has_update, F.col("_t")).otherwise(F.col("title")).alias("title"),
    )


def patch_records(spark: SparkSession, root: str) -> DataFrame:
    """Patch each registry record's package URL and component id from its transfer, nulls included."""
    t = Tables(spark, root)
    cur = current_records(t.packages)
    patches = _latest_transfer_by_identifier(t.transfers, ["archivesspace_identifier"]).select(
        "identifier", F.col("url").alias("_pkg"), F.col("archivesspace_identifier").alias("_comp"))
    patched = store.patch_records(cur, patches, "identifier",
                                  {"identifiers.aurora_package": "_pkg",
                                   "identifiers.archivesspace_archival_object": "_comp"})
    return patched.select("identifier", "patched", F.col("identifiers.aurora_package").alias("aurora_package"),
                          F.col("identifiers.archivesspace_archival_object").alias("archivesspace_archival_object"))


def catalog_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Bring components up to date with transfers that were corrected after them.

    The new records are written as replacements for the catalog table, transfers that can't be applied as a report.
    """
    t = Tables(spark, root)
    found = materialize(recovery.outdated_components(t.catalog_components, t.transfers))
    report = found.drop("new_rights")
    out = store.scratch_root(spark, "catalog_refresh")
    store.write_batch(recovery.refresh_components(t.catalog_components, found), f"{out}/catalog_components", "refresh")
    store.write_batch(report.where("NOT applied"), f"{out}/not_applied", "refresh")
    return report


def registry_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Put back identifiers that registry records have lost; the restored records are written whole."""
    t = Tables(spark, root)
    lost = materialize(recovery.lost_identifiers(t.packages, t.notifications, DEFAULT.service))
    store.write_batch(recovery.restore_identifiers(t.packages, lost), f"{store.scratch_root(spark, 'registry_recovery')}/packages", "recovery")
    return lost.select(F.col("identifier").alias("package_id"), F.inline("lost"))
