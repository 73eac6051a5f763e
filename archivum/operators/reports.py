"""Data-quality reports: dangling references, colliding agents, diverging rights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from archivum.functions.dates import leading_date
from archivum.functions.rights import restricted_acts
from archivum.functions.text import canonical_key, uri_number
from archivum.operators.registry import (
    accessions_by_key,
    current_records,
    distinct_transfers,
    is_deposit,
    latest_by_key,
    transfers_by_key,
)
from archivum.sources.tables import Tables


def reference_audit(t: Tables) -> DataFrame:
    """Every dangling reference of current registry records, one row per (package, kind of reference)."""
    cur = current_records(t.packages, ["origin", "identifiers"])
    tkeys = transfers_by_key(t.transfers.select("url", "accession", "modified_time")).select(F.col("_key").alias("tkey"), F.col("accession").alias("t_accession"),
                                                 F.lit(True).alias("_t"))
    akeys = accessions_by_key(t.accessions.select("url", "last_modified")).select(F.col("_key").alias("akey"), F.lit(True).alias("_acc"))
    matched = (cur.where(is_deposit(F.col("origin")))
               .withColumn("tkey", canonical_key(F.col("identifiers.aurora_package")))
               .join(tkeys, "tkey", "left"))
    transfer_refs = (matched.where(F.col("identifiers.aurora_package").isNotNull() & F.col("_t").isNull())
                     .select(F.col("identifier").alias("package_id"), F.lit("transfer").alias("ref"),
                             F.col("identifiers.aurora_package").alias("value")))
    accession_refs = (matched.where(F.col("_t").isNotNull() & F.col("t_accession").isNotNull())
                      .withColumn("akey", canonical_key(F.col("t_accession")))
                      .join(akeys, "akey", "left").where(F.col("_acc").isNull())
                      .select(F.col("identifier").alias("package_id"), F.lit("accession").alias("ref"),
                              F.col("t_accession").alias("value")))
    stored = t.stored_packages.select(F.col("uuid").alias("_u"), F.lit(True).alias("_s"))
    stored_refs = (cur.where(F.col("identifiers.archivematica_uuid").isNotNull())
                   .join(stored, F.col("identifiers.archivematica_uuid") == F.col("_u"), "left")
                   .where(F.col("_s").isNull())
                   .select(F.col("identifier").alias("package_id"), F.lit("stored").alias("ref"),
                           F.col("identifiers.archivematica_uuid").alias("value")))
    comps = t.catalog_components.select(F.col("uri").alias("_c"), F.lit(True).alias("_k"))
    comp_refs = (cur.where(~is_deposit(F.col("origin")) & F.col("identifiers.archivesspace_archival_object").isNotNull())
                 .join(comps, F.col("identifiers.archivesspace_archival_object") == F.col("_c"), "left")
                 .where(F.col("_k").isNull())
                 .select(F.col("identifier").alias("package_id"), F.lit("component").alias("ref"),
                         F.col("identifiers.archivesspace_archival_object").alias("value")))
    return transfer_refs.unionByName(accession_refs).unionByName(stored_refs).unionByName(comp_refs)


def duplicate_agents(catalog_agents: DataFrame) -> DataFrame:
    """Agents of one type whose titles collide exactly or after case and surrounding-space folding.

    The kept agent is the one with the smallest URI number among those carrying the group's most
    frequent raw title. Two partial aggregates: per raw title, then per folded title.
    """
    folded = F.lower(F.regexp_replace(F.col("title"), r"(?U)^\s+|\s+$", ""))
    num = uri_number(F.col("uri"))
    per_title = (catalog_agents.withColumn("folded_title", folded)
                 .groupBy("type", "folded_title", "title")
                 .agg(F.count(F.lit(1)).alias("n"), F.min(num).alias("min_n"),
                      F.min_by("uri", F.struct(num, F.col("uri"))).alias("first_uri")))
    per_group = per_title.groupBy("type", "folded_title").agg(
        F.sum("n").alias("agents"),
        F.count(F.lit(1)).alias("titles"),
        F.max_by("first_uri", F.struct(F.col("n"), -F.col("min_n"))).alias("_k1"),
    )
    return per_group.where(F.col("agents") >= 2).select("type", "folded_title", "agents", "titles",
                                                         F.col("_k1").alias("keep_uri"))


def rights_divergence(transfers: DataFrame, accessions: DataFrame) -> DataFrame:
    """Deposit transfers whose rights differ from their accession's (groups take the package's rights)."""
    tr = distinct_transfers(transfers, ["accession", "rights_statements"]).withColumn("akey", canonical_key(F.col("accession")))
    acc = accessions_by_key(accessions.select("url", "rights_statements", "last_modified")).select(F.col("_key").alias("akey"), F.col("url").alias("accession_url"),
                                               F.col("rights_statements").alias("a_rights"))
    j = tr.join(acc, "akey", "inner")
    empty = F.array().cast(transfers.schema["rights_statements"].dataType)
    same = F.coalesce(F.col("rights_statements"), empty).eqNullSafe(F.coalesce(F.col("a_rights"), empty))
    return j.select("url", "accession_url", same.alias("same_rights"),
                    F.size(F.coalesce(F.col("rights_statements"), empty)).cast("int").alias("transfer_statements"),
                    F.size(F.coalesce(F.col("a_rights"), empty)).cast("int").alias("accession_statements"))


def accession_extent_check(accessions: DataFrame, transfers: DataFrame) -> DataFrame:
    """The declared extent of each accession beside the summed payloads of its transfers.

    Rows of one transfer under several addresses count once, as the latest of them. A payload that doesn't state two
    numbers is ``unreadable`` and adds nothing. Gaps are positive where material is missing. Sums are partial
    aggregates, so an accession with a large share of all transfers is no burden.
    """
    narrow = transfers.select("url", "accession", "modified_time", F.col("metadata.payload_oxum").alias("oxum"))
    # Addresses without a key are transfers of their own.
    one_each = latest_by_key(narrow, F.coalesce(canonical_key(F.col("url")), F.concat(F.lit("url "), "url")), "modified_time")
    stated = r"^([0-9]{1,18})\.([0-9]{1,18})\z"
    readable = F.coalesce(F.col("oxum").rlike(stated), F.lit(False))

    def part(i: int):
        return F.when(readable, F.regexp_extract("oxum", stated, i).try_cast("decimal(18,0)"))

    sums = (one_each.groupBy(canonical_key(F.col("accession")).alias("akey")).agg(
        F.count(F.lit(1)).alias("transfers"), F.count_if(~readable).alias("unreadable"),
        F.sum(part(1)).alias("payload_bytes"), F.sum(part(2)).alias("payload_files")).where("akey IS NOT NULL"))
    none = F.lit(0)
    joined = accessions.select("url", "extent_size", "extent_files", canonical_key(F.col("url")).alias("akey")).join(sums, "akey", "left")
    total = {c: F.coalesce(F.col(c), none).cast("decimal(38,0)") for c in ("payload_bytes", "payload_files")}
    return joined.select(
        "url", F.coalesce("transfers", none).cast("bigint").alias("transfers"), F.coalesce("unreadable", none).cast("bigint").alias("unreadable"),
        *[column.alias(name) for name, column in total.items()],
        (F.col("extent_size") - total["payload_bytes"]).cast("decimal(38,0)").alias("bytes_gap"),
        (F.col("extent_files") - total["payload_files"]).cast("decimal(38,0)").alias("files_gap"))


def retry_plan(status: DataFrame, current: DataFrame, quarantine: DataFrame, deposits: DataFrame, as_of: str) -> DataFrame:
    """Which failed or stalled packages can be ingested again, where each would resume, and what blocks the others.

    ``status`` is the latest status per package. A package counts as stalled an hour after its start. ``current`` has the
    registry's records, ``quarantine`` the packages that would fail now, and ``deposits`` the pending flags of deposit
    packages. ``digital_objects`` above 0 warn that a retry adds a further one.
    """
    hour_before = F.lit(as_of).cast("timestamp") - F.expr("INTERVAL 1 HOUR")
    open_ = status.where((F.col("status") == "FAILURE") | ((F.col("status") == "STARTED") & (F.col("last_sent_at") <= hour_before)))
    registry = current.select(
        F.col("identifier").alias("package_id"), F.lit(True).alias("known"), is_deposit(F.col("origin")).alias("is_deposit"),
        F.size(F.coalesce("identifiers.archivesspace_digital_objects", F.array())).alias("objects"))
    pending = deposits.select(
        F.col("identifier").alias("package_id"), F.when(F.col("enrich_error").isNull(), F.when(F.col("acc_pending"), "accession")
        .when(F.col("grp_pending"), "group").when(F.col("transfer_pending"), "component").otherwise("digital_object")).alias("resume"))
    joined = (open_.select("package_id", "status", "last_sent_at").join(registry, "package_id", "left")
              .join(quarantine.select("package_id", F.col("stage").alias("blocked")), "package_id", "left")
              .join(pending, "package_id", "left"))
    unknown = F.col("known").isNull()
    return joined.select(
        "package_id", "status", "last_sent_at",
        F.when(unknown, "unknown").when(F.col("blocked").isNotNull(), "blocked").otherwise("ready").alias("verdict"),
        F.when(unknown, "fetch").otherwise(F.col("blocked")).alias("blocked_stage"),
        F.when(F.col("is_deposit"), F.col("resume")).when(~unknown, "digital_object").alias("resume_stage"),
        F.coalesce("objects", F.lit(0)).alias("digital_objects"))


def restriction_review(packages: DataFrame, transfers: DataFrame, as_of: str) -> DataFrame:
    """Until when each act on a package is restricted, judged on the day of ``as_of``.

    Deposit packages take their rights from their transfer, others from the registry. ``unreadable`` and ``open_ended``
    restrictions need a person; ``lapsed`` ones can be lifted. Only restricted acts and their end dates are shuffled.
    """
    acts = restricted_acts(F.col("rights_statements")).alias("acts")
    current = current_records(packages.select("identifier", "modified_time", "origin",
                                              F.col("identifiers.aurora_package").alias("transfer"), acts))
    deposit = is_deposit(F.col("origin"))
    of_transfers = transfers_by_key(transfers.select("url", "modified_time", acts)).select("_key", "acts")
    deposits = (current.where(deposit).select("identifier", canonical_key(F.col("transfer")).alias("_key"))
                .join(of_transfers, "_key").select("identifier", "acts"))
    limits = current.where(~deposit).select("identifier", "acts").unionByName(deposits).select("identifier", F.inline("acts"))
    until = leading_date(F.col("end_date"))
    found = limits.groupBy(F.col("identifier").alias("package_id"), "act").agg(
        F.count(F.lit(1)).alias("restrictions"), F.max(until).alias("latest"),
        F.bool_or(F.col("end_date").isNotNull() & until.isNull()).alias("unreadable"),
        F.bool_or(F.col("end_date").isNull()).alias("open_ended"))
    state = (F.when(F.col("unreadable"), "unreadable").when(F.col("open_ended"), "open_ended")
             .when(F.col("latest") >= F.lit(as_of[:10]).cast("date"), "in_force").otherwise("lapsed"))
    return found.select("package_id", "act", "restrictions", state.alias("state"),
                        F.when(~F.col("unreadable") & ~F.col("open_ended"), F.col("latest")).alias("restricted_until"))
