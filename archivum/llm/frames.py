"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from archivum.session import ensure_checkpoint_dir, materialize


BROADCAST_IDS = 1_000_000


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def pack(df: DataFrame) -> DataFrame:
    """Put all input columns into one struct ``row``, so that no working column can clash with them."""
    return df.select(F.struct(*[F.col(quoted(c)) for c in df.columns]).alias("row"))


def unpack(df: DataFrame, columns: list[str], **added: Column) -> DataFrame:
    """Restore the input columns and append ``added``, which replaces input columns of the same name."""
    taken = {name.lower() for name in added}
    kept = [F.col(f"row.{quoted(c)}").alias(c) for c in columns if c.lower() not in taken]
    return df.select(*kept, *[column.alias(name) for name, column in added.items()])


def text_of(column: str = "row.text") -> Column:
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def row_number() -> Column:
    """A number that tells the rows of one scan apart. Another scan may split files elsewhere and number them otherwise."""
    return F.monotonically_increasing_id()


def identify(df: DataFrame, *content: str) -> DataFrame:
    """All input columns as the struct ``row``, and a ``row_id`` that each row has whenever the table is read.

    It is the row's place in its Parquet file, which doesn't depend on how tasks split the files, and a hash of the
    ``content`` columns, which tells apart rows made from one stored row, as by a join. Frames that come from no such
    file are stored first.
    """
    try:
        place = df.metadataColumn("_metadata")
        return df.select(F.struct(*[F.col(quoted(c)) for c in df.columns]).alias("row"), F.struct(
            F.xxhash64(place["file_path"]).alias("file"), place["row_index"].alias("line"),
            F.hash(*[F.col(quoted(c)) for c in content]).alias("content")).alias("row_id"))
    except AnalysisException:
        return identify(materialize(df), *content)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 500) -> Iterator[None]:
    """Send Python workers few rows at a time while the block runs.

    Documents may be long, and a worker keeps the memory that its largest batch took.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def join_ids(df: DataFrame, ids: DataFrame, name: str, how: str) -> DataFrame:
    """Semi- or anti-join ``df`` with a stored table of 64-bit ids.

    Up to BROADCAST_IDS ids (8 MB) go to every task, so wide rows stay where they are; more are joined by shuffle.
    """
    return df.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, name, how)


def new_folder(spark: SparkSession, kind: str) -> str:
    """The path of a folder, not made yet, in the storage that all executors share."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{kind}-{uuid.uuid4().hex}"
