"""Registry reads for a requested list of package ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from archivum.operators.registry import current_records, record_versions


def read_requested(packages: DataFrame, requested: DataFrame) -> DataFrame:
    """One row per requested ``identifier``: whether the registry holds it, its current record's fields
    and how many distinct versions it has. Requested ids are joined before anything else is read, so
    only the requested registry rows are reduced."""
    wanted = packages.join(requested.select("identifier").distinct(), "identifier", "left_semi")
    cur = current_records(wanted, ["origin", "title", "organization", "created_time"])
    versions = record_versions(wanted).select("identifier", "versions")
    j = (requested.select("identifier").distinct()
         .join(cur, "identifier", "left").join(versions, "identifier", "left"))
    return j.select("identifier", F.col("versions").isNotNull().alias("found"), "origin", "title", "organization",
                    "created_time", "modified_time", F.coalesce("versions", F.lit(0)).cast("int").alias("versions"))
