"""Linking packages to existing catalog components: rights backfill, instances, identifier merge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from archivum.operators.numbering import trigger_order
from archivum.operators.registry import is_deposit


def backfill_rights(current: DataFrame, components: DataFrame) -> DataFrame:
    """Per existing component referenced by non-deposit packages: the package whose rights would be
    backfilled (first in arrival order with non-empty rights) when the component has none."""
    pk = (current.where(~is_deposit(F.col("origin")))
          .withColumn("component_uri", F.col("identifiers.archivesspace_archival_object")))
    n_rights = F.size(F.coalesce(F.col("rights_statements"), F.array()))
    per = pk.groupBy("component_uri").agg(
        F.count(F.lit(1)).alias("packages"),
        F.min_by("identifier", F.when(n_rights > 0, trigger_order())).alias("source_package"),
        F.min_by(n_rights, F.when(n_rights > 0, trigger_order())).alias("_source_count"),
    )
    comps = components.select(F.col("uri").alias("component_uri"),
                              F.size(F.coalesce(F.col("rights_statements"), F.array())).alias("_own"))
    j = per.join(comps, "component_uri", "inner")
    backfilled = (F.col("_own") == 0) & F.col("source_package").isNotNull()
    return j.select("component_uri", "packages", "source_package", backfilled.alias("backfilled"),
                    F.when(backfilled, F.col("_source_count")).otherwise(F.col("_own")).cast("int").alias("rights_count"))


def attach_instances(linked: DataFrame, components: DataFrame) -> DataFrame:
    """Per component: existing instance count, packages attaching a digital object, final instance types.

    Only counts travel through the shuffle; the final type list is rebuilt from the component's own
    instances plus one ``digital_object`` entry per attaching package.
    """
    per = linked.groupBy("component_uri").agg(F.count(F.lit(1)).cast("int").alias("added"))
    comps = components.select(F.col("uri").alias("component_uri"), "instances")
    j = per.join(comps, "component_uri", "inner")
    existing = F.coalesce(F.col("instances"), F.array())
    types = F.concat(F.transform(existing, lambda i: i["instance_type"]),
                     F.array_repeat(F.lit("digital_object"), F.col("added")))
    return j.select("component_uri", F.size(existing).cast("int").alias("existing"), "added",
                    types.alias("instance_types"))


def audit_digital_object_links(current: DataFrame, components: DataFrame) -> DataFrame:
    """One row per digital object, telling whether registry and catalog link it alike.

    ``unattached``: no component holds it. ``unrecorded``: no registry record lists it. ``linked``: one of each
    does, and the record names that component. Anything else is a ``conflict``. Stopped runs leave the first two.
    """
    listed = (current.select("identifier", F.col("identifiers.archivesspace_archival_object").alias("named"),
                             F.explode(F.array_distinct("identifiers.archivesspace_digital_objects")).alias("uri"))
              .where(F.col("uri").isNotNull()).groupBy("uri")
              .agg(F.count(F.lit(1)).alias("packages"), F.min("identifier").alias("package_id"), F.min("named").alias("named")))
    held = (components.select(F.col("uri").alias("component_uri"), F.explode("instances").alias("i"))
            .select("component_uri", F.col("i.digital_object.ref").alias("uri")).where(F.col("uri").isNotNull()).distinct()
            .groupBy("uri").agg(F.count(F.lit(1)).alias("components"), F.min("component_uri").alias("component_uri")))
    both = listed.join(held, "uri", "full_outer").fillna(0, ["packages", "components"])
    one_each = (F.col("packages") == 1) & (F.col("components") == 1)
    state = (F.when(F.col("components") == 0, "unattached").when(F.col("packages") == 0, "unrecorded")
             .when(one_each & (F.col("named") == F.col("component_uri")), "linked").otherwise("conflict"))
    return both.select(
        F.col("uri").alias("digital_object_uri"), state.alias("state"), "packages", "components",
        F.when(F.col("packages") == 1, F.col("package_id")).alias("package_id"),
        F.when(F.col("components") == 1, F.col("component_uri")).alias("component_uri"))


def merge_existing_identifiers(enriched_ok: DataFrame) -> DataFrame:
    """Identifiers of deposit packages whose accession, group and component already exist, merged."""
    has = lambda c: F.length(F.col(c)) > 0
    ok = enriched_ok.where(has("accession.archivesspace_identifier") & has("accession.archivesspace_group_identifier")
                           & has("transfer.archivesspace_identifier"))
    old = F.size(F.coalesce(F.col("identifiers.archivesspace_digital_objects"), F.array()))
    return ok.select(
        F.col("identifier").alias("package_id"),
        F.col("accession.url").alias("aurora_accession"),
        F.col("accession.archivesspace_identifier").alias("archivesspace_accession"),
        F.col("accession.resource").alias("archivesspace_resource"),
        F.col("accession.archivesspace_group_identifier").alias("archivesspace_group"),
        F.col("transfer.archivesspace_identifier").alias("archivesspace_archival_object"),
        (old + 1).cast("int").alias("digital_object_count"),
    )
