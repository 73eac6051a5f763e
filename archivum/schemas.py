"""Explicit schemas of every input table. Tables are never read with an inferred schema.

Offset timestamps and dates arrive as strings (they may hold ``open`` or malformed values); nested
records are structs and lists.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in fields])


S = StringType()

ACT = _s(("act", S), ("grant_restriction", S), ("start_date", S), ("end_date", S), ("granted_note", S))

RIGHTS = _s(
    ("rights_basis", S), ("start_date", S), ("end_date", S), ("determination_date", S),
    ("basis_note", S), ("copyright_status", S), ("terms", S), ("statute_citation", S),
    ("other_basis", S), ("jurisdiction", S), ("rights_granted", ArrayType(ACT)),
)

CREATOR = _s(("name", S), ("type", S))

IDENTIFIERS = _s(
    ("aurora_package", S), ("archivematica_uuid", S), ("aurora_accession", S),
    ("archivesspace_accession", S), ("archivesspace_resource", S), ("archivesspace_group", S),
    ("archivesspace_archival_object", S), ("archivesspace_digital_objects", ArrayType(S)),
)

PACKAGES = _s(
    ("identifier", S), ("origin", S), ("title", S), ("organization", S),
    ("rights_statements", ArrayType(RIGHTS)), ("created_time", S), ("modified_time", S),
    ("identifiers", IDENTIFIERS),
)

METADATA = _s(
    ("title", S), ("source_organization", S), ("record_creators", ArrayType(CREATOR)),
    ("internal_sender_description", S), ("date_start", S), ("date_end", S), ("record_type", S),
    ("language", ArrayType(S)), ("payload_oxum", S), ("bagging_date", S),
)

TRANSFERS = _s(
    ("url", S), ("accession", S), ("identifier", S), ("origin", S), ("process_status", IntegerType()),
    ("metadata", METADATA), ("rights_statements", ArrayType(RIGHTS)),
    ("archivesspace_identifier", S), ("archivesspace_parent_identifier", S),
    ("created_time", S), ("modified_time", S), ("bag_it_name", S), ("file_size", S),
)

ACCESSIONS = _s(
    ("url", S), ("title", S), ("organization", S), ("creators", ArrayType(CREATOR)),
    ("rights_statements", ArrayType(RIGHTS)), ("language", S), ("accession_number", S),
    ("accession_date", S), ("start_date", S), ("end_date", S), ("extent_files", LongType()),
    ("extent_size", LongType()), ("description", S), ("access_restrictions", S),
    ("use_restrictions", S), ("resource", S), ("acquisition_type", S), ("appraisal_note", S),
    ("process_status", IntegerType()), ("archivesspace_identifier", S),
    ("archivesspace_group_identifier", S), ("created", S), ("last_modified", S),
)

CATALOG_AGENTS = _s(
    ("uri", S), ("type", S), ("title", S), ("system_mtime", TimestampType()), ("indexed", BooleanType()),
)

CATALOG_ACCESSIONS = _s(("uri", S), ("identifier", S), ("title", S), ("system_mtime", TimestampType()))

CATALOG_ACT = _s(("act_type", S), ("restriction", S), ("start_date", DateType()), ("end_date", DateType()))

CATALOG_RIGHTS = _s(
    ("rights_type", S), ("start_date", DateType()), ("end_date", DateType()), ("status", S),
    ("jurisdiction", S), ("acts", ArrayType(CATALOG_ACT)),
)

INSTANCE = _s(("instance_type", S), ("jsonmodel_type", S), ("digital_object", _s(("ref", S))))

CATALOG_COMPONENTS = _s(
    ("uri", S), ("title", S), ("display_string", S), ("level", S), ("system_mtime", TimestampType()),
    ("ref_id", S), ("lock_version", IntegerType()), ("publish", BooleanType()), ("parent_ref", S),
    ("resource_ref", S), ("rights_statements", ArrayType(CATALOG_RIGHTS)),
    ("instances", ArrayType(INSTANCE)),
)

STORED_PACKAGES = _s(
    ("uuid", S), ("resource_uri", S), ("package_type", S), ("error_code", IntegerType()),
    ("stored_at", TimestampType()),
)

STAGED_OBJECTS = _s(("key", S), ("bucket", S), ("size_bytes", LongType()), ("last_modified", TimestampType()))

ORIGIN_PATHS = _s(("config_key", S), ("path", S))

VOCABULARIES = _s(("name", S), ("code", S))

NOTIFICATIONS = _s(
    ("message_id", S), ("group_id", S), ("dedup_id", S), ("package_id", S), ("service", S),
    ("outcome", S), ("message", S), ("body", S), ("sent_at", TimestampType()),
)

TABLES: dict[str, StructType] = {
    "packages": PACKAGES,
    "transfers": TRANSFERS,
    "accessions": ACCESSIONS,
    "catalog_agents": CATALOG_AGENTS,
    "catalog_accessions": CATALOG_ACCESSIONS,
    "catalog_components": CATALOG_COMPONENTS,
    "stored_packages": STORED_PACKAGES,
    "staged_objects": STAGED_OBJECTS,
    "origin_paths": ORIGIN_PATHS,
    "vocabularies": VOCABULARIES,
    "notifications": NOTIFICATIONS,
}
