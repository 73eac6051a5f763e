"""Catalog record builders: accessions, record groups, file components and digital objects.

Each builder is one projection of nested structs over a table that already carries everything the
record needs (source struct, assigned URI, linked agents), so the mapping never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from archivum.config import Settings
from archivum.functions.dates import describe_dates_of_instants, describe_dates_of_texts
from archivum.functions.notes import (
    empty_notes,
    extents,
    external_id,
    lang_materials,
    language_code,
    multipart_notes,
    ref,
)
from archivum.functions.public_id import public_id
from archivum.functions.rights import map_rights_statements
from archivum.functions.text import parse_payload_oxum, split_accession_number

LINKED_DDL = "array<struct<role:string,relator:string,ref:string>>"
INSTANCES_DDL = "array<struct<instance_type:string,jsonmodel_type:string,digital_object:struct<ref:string>>>"


def _linked(col: str = "linked_agents") -> Column:
    return F.coalesce(F.col(col), F.array().cast(LINKED_DDL))


def accession_record(a: str, settings: Settings) -> Column:
    """Catalog accession from accession struct column ``a`` plus ``accession_number``, ``uri`` and
    ``linked_agents`` columns."""
    c = lambda n: F.col(f"{a}.{n}")
    number = split_accession_number(F.col("accession_number"))
    return F.struct(
        c("title").alias("title"),
        F.col("uri").alias("uri"),
        F.lit("accession").alias("jsonmodel_type"),
        F.lit(False).alias("publish"),
        ref(F.lit(settings.repository)).alias("repository"),
        c("accession_date").alias("accession_date"),
        c("access_restrictions").alias("access_restrictions_note"),
        c("use_restrictions").alias("use_restrictions_note"),
        c("acquisition_type").alias("acquisition_type"),
        c("description").alias("content_description"),
        F.lit(None).cast("string").alias("general_note"),
        number["id_0"].alias("id_0"),
        number["id_1"].alias("id_1"),
        F.array(ref(c("resource"))).alias("related_resources"),
        F.array(describe_dates_of_instants(c("start_date"), c("end_date"))).alias("dates"),
        extents(c("extent_size"), c("extent_files")).alias("extents"),
        empty_notes().alias("notes"),
        F.array(external_id(c("url"), "aurora")).alias("external_ids"),
        F.array().cast(INSTANCES_DDL).alias("instances"),
        lang_materials(F.array(c("language"))).alias("lang_materials"),
        _linked().alias("linked_agents"),
        map_rights_statements(c("rights_statements")).alias("rights_statements"),
    )


def group_notes(a: str) -> Column:
    c = lambda n: F.col(f"{a}.{n}")
    return multipart_notes([("accessrestrict", c("access_restrictions")), ("userestrict", c("use_restrictions")),
                            ("scopecontent", c("description")), ("general_note", c("appraisal_note"))])


def group_record(a: str, rights: Column, settings: Settings) -> Column:
    """Record group (``recordgrp``) from accession struct ``a``; rights come from the trigger package."""
    c = lambda n: F.col(f"{a}.{n}")
    return F.struct(
        c("title").alias("title"),
        F.col("uri").alias("uri"),
        F.lit("archival_object").alias("jsonmodel_type"),
        F.lit(False).alias("publish"),
        ref(F.lit(settings.repository)).alias("repository"),
        F.lit("recordgrp").alias("level"),
        c("language").alias("language"),
        ref(c("resource")).alias("resource"),
        F.lit(None).cast("struct<ref:string>").alias("parent"),
        F.array(describe_dates_of_instants(c("start_date"), c("end_date"))).alias("dates"),
        extents(c("extent_size"), c("extent_files")).alias("extents"),
        group_notes(a).alias("notes"),
        F.array(external_id(c("url"), "aurora")).alias("external_ids"),
        F.array().cast(INSTANCES_DDL).alias("instances"),
        lang_materials(F.array(c("language"))).alias("lang_materials"),
        _linked().alias("linked_agents"),
        map_rights_statements(rights).alias("rights_statements"),
    )


def component_external_ids(identifiers: str = "identifiers") -> Column:
    uuid = external_id(F.col(f"{identifiers}.archivematica_uuid"), "archivematica")
    aurora = F.when(F.length(F.col(f"{identifiers}.aurora_package")) > 0,
                    external_id(F.col(f"{identifiers}.aurora_package"), "aurora"))
    return F.array_compact(F.array(uuid, aurora))


def component_record(t: str, settings: Settings) -> Column:
    """File-level component from transfer struct ``t`` plus ``uri``, ``group_uri``, ``resource_uri``,
    ``identifiers`` and ``linked_agents`` columns."""
    c = lambda n: F.col(f"{t}.{n}")
    oxum = parse_payload_oxum(c("metadata.payload_oxum"))
    return F.struct(
        c("metadata.title").alias("title"),
        F.col("uri").alias("uri"),
        F.lit("archival_object").alias("jsonmodel_type"),
        F.lit(False).alias("publish"),
        ref(F.lit(settings.repository)).alias("repository"),
        F.lit("file").alias("level"),
        language_code(c("metadata.language")).alias("language"),
        ref(F.col("resource_uri")).alias("resource"),
        ref(F.col("group_uri")).alias("parent"),
        F.array(describe_dates_of_texts(c("metadata.date_start"), c("metadata.date_end"))).alias("dates"),
        extents(oxum["bytes"], oxum["files"]).alias("extents"),
        multipart_notes([("scopecontent", c("metadata.internal_sender_description"))]).alias("notes"),
        component_external_ids().alias("external_ids"),
        F.array().cast(INSTANCES_DDL).alias("instances"),
        lang_materials(c("metadata.language")).alias("lang_materials"),
        _linked().alias("linked_agents"),
        map_rights_statements(c("rights_statements")).alias("rights_statements"),
    )


def file_versions(stored_uri: Column, origin: Column, component_uri: Column, settings: Settings) -> Column:
    """The stored package as ``aip``; digitized packages add a viewer manifest and a download."""
    pid = public_id(component_uri)
    manifest = F.concat(F.lit(settings.manifest_base.rstrip("/") + "/"), pid)
    download = F.concat(F.lit(settings.download_base.rstrip("/") + "/"), pid)
    fv = lambda uri, use: F.struct(uri.alias("file_uri"), F.lit(use).alias("use_statement"))
    digitized = F.coalesce(origin == F.lit("digitization"), F.lit(False))
    return F.concat(F.array(fv(stored_uri, "aip")),
                    F.when(digitized, F.array(fv(manifest, "iiif-manifest"), fv(download, "download")))
                    .otherwise(F.array().cast("array<struct<file_uri:string,use_statement:string>>")))


def digital_object_record(settings: Settings) -> Column:
    """From ``identifier``, ``title``, ``publish``, ``file_versions`` and ``uri`` columns."""
    return F.struct(
        F.lit("digital_object").alias("jsonmodel_type"),
        F.col("uri").alias("uri"),
        F.col("publish").alias("publish"),
        F.col("title").alias("title"),
        F.col("identifier").alias("digital_object_id"),
        F.col("file_versions").alias("file_versions"),
        ref(F.lit(settings.repository)).alias("repository"),
    )


def flat_dates(record: str) -> list[Column]:
    d = F.try_element_at(F.col(f"{record}.dates"), F.lit(1))
    return [d["date_type"].alias("date_type"), d["expression"].alias("date_expression"),
            d["begin"].alias("date_begin"), d["end"].alias("date_end")]


def flat_extents(record: str) -> list[Column]:
    e = F.col(f"{record}.extents")
    return [F.try_element_at(e, F.lit(1))["number"].alias("extent_bytes"),
            F.try_element_at(e, F.lit(2))["number"].alias("extent_files")]


def frame_of(df: DataFrame, record_col: str) -> DataFrame:
    return df.select(f"{record_col}.*")

