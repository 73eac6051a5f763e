"""Explicit-schema access to the input tables under one root folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from archivum import schemas


# Tables that jobs write back as whole records.
WRITTEN_BACK = ("packages", "transfers", "accessions", "catalog_components")


def with_undeclared(declared: StructType, stored: StructType) -> StructType:
    """The declared fields, followed by those that only the stored table has, in nested records too."""
    found = {f.name: f for f in stored}
    own = [StructField(f.name, with_undeclared(f.dataType, found[f.name].dataType))
           if f.name in found and isinstance(f.dataType, StructType) and isinstance(found[f.name].dataType, StructType)
           else f for f in declared]
    return StructType(own + [f for f in stored if f.name not in declared.names])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema.

    Tables that are written back also keep the fields that their files have beyond it.
    """
    path, schema = f"{root.rstrip('/')}/{name}.parquet", schemas.TABLES[name]
    if name in WRITTEN_BACK:
        schema = with_undeclared(schema, spark.read.parquet(path).schema)
    return spark.read.schema(schema).parquet(path)


def tables_state(spark: SparkSession, root: str) -> tuple:
    """A fingerprint of the files under ``root`` (names, sizes, times); their content isn't read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
             .load(root).select("path", "length", "modificationTime"))
    return tuple(files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())


class Tables:
    """Lazily read input tables of one root folder; each property is a DataFrame."""

    def __init__(self, spark: SparkSession, root: str):
        from archivum.session import tune

        self.spark = tune(spark)
        self.root = root

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def packages(self) -> DataFrame:
        return self._read("packages")

    @cached_property
    def transfers(self) -> DataFrame:
        return self._read("transfers")

    @cached_property
    def accessions(self) -> DataFrame:
        return self._read("accessions")

    @cached_property
    def catalog_agents(self) -> DataFrame:
        return self._read("catalog_agents")

    @cached_property
    def catalog_accessions(self) -> DataFrame:
        return self._read("catalog_accessions")

    @cached_property
    def catalog_components(self) -> DataFrame:
        return self._read("catalog_components")

    @cached_property
    def stored_packages(self) -> DataFrame:
        return self._read("stored_packages")

    @cached_property
    def staged_objects(self) -> DataFrame:
        return self._read("staged_objects")

    @cached_property
    def origin_paths(self) -> DataFrame:
        return self._read("origin_paths")

    @cached_property
    def vocabularies(self) -> DataFrame:
        return self._read("vocabularies")

    @cached_property
    def notifications(self) -> DataFrame:
        return self._read("notifications")
