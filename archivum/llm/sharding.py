"""Shards of equal bytes in key order, by histogram sort."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from archivum.llm.frames import pack, row_number, text_of, unpack
from archivum.session import materialize


def record_bytes() -> Column:
    """The stored size of a document: its text in UTF-8 and a length field of eight bytes."""
    return (F.octet_length(text_of()) + 8).cast("bigint")


def _order() -> list[Column]:
    """Key order. Equal keys go by content, and equal rows by 16 random bits, so that a boundary can split them."""
    salt = F.xxhash64(row_number()).bitwiseAND(F.lit(0xFFFF))
    content = F.xxhash64(F.col("row.text")).bitwiseAND(F.lit(~0xFFFF))
    return [F.coalesce(F.col("row.doc_id").cast("bigint"), F.lit(-(2**63))).alias("key"),
            content.bitwiseOR(salt).alias("tie")]


def boundaries_passed(keys: np.ndarray, ties: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each (key, tie): how many boundaries, the sorted rows of ``at``, are not above it (binary search)."""
    low, high = np.zeros(len(keys), np.int64), np.full(len(keys), len(at), np.int64)
    while (open_ := low < high).any():
        middle = (low + high) // 2
        k, t = at[np.minimum(middle, len(at) - 1)].T
        up = open_ & ((k < keys) | ((k == keys) & (t <= ties)))
        low, high = np.where(up, middle + 1, low), np.where(open_ & ~up, middle, high)
    return low


def _part(at: np.ndarray) -> Column:
    @F.pandas_udf("int")
    def part(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for keys, ties in batches:
            yield pd.Series(boundaries_passed(keys.to_numpy(), ties.to_numpy(), at).astype("int32"))

    return part("key", "tie")


def find_boundaries(sized: DataFrame, shards: int, part_bytes: int, tolerance: float,
                    seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Boundaries (key, tie) in order, and the shard that begins at or before each one.

    A round counts the exact bytes between candidate boundaries over all partitions. Intervals in which a
    shard should end are then probed more finely, with keys drawn from them, until the nearest candidate lies
    within ``tolerance`` of a shard's size or an interval holds no other key. Other candidates stay where a
    shard needs several partitions. The driver holds the candidates and one sum for each interval.
    """
    rows, total = sized.agg(F.count(F.lit(1)), F.sum("size")).first()
    none = np.empty((0, 2), np.int64)
    if not rows:
        return none, np.zeros(0, np.int64)
    wanted = total * np.arange(1, shards) / shards
    drawn = 32 * shards + 4 * (total // part_bytes)
    probes, fresh = none, sized.sample(min(1.0, drawn / rows), seed)
    for turn in range(1, 40):
        found = np.array([tuple(r) for r in fresh.select("key", "tie").distinct().collect()], np.int64).reshape(-1, 2)
        merged = np.unique(np.concatenate([probes, found]), axis=0)
        if turn > 1 and len(merged) == len(probes):
            break
        probes = merged
        part = sized.withColumn("part", _part(probes))
        counted = part.groupBy("part").agg(F.sum("size"), F.count(F.lit(1))).collect()
        held, many = np.zeros(len(probes) + 1), np.zeros(len(probes) + 1)
        for i, size, n in counted:
            held[i], many[i] = size, n
        below = np.cumsum(held)[:-1]
        nearest = np.abs(below[:, None] - wanted[None, :]).min(axis=0) if len(below) * shards < 1e7 else np.array(
            [np.abs(below - w).min() for w in wanted])
        missed = wanted[nearest > tolerance * total / shards]
        holds = np.unique(np.searchsorted(below, missed))
        holds = holds[many[holds] > 1]
        if not len(holds):
            break
        fresh = (part.where(F.col("part").isin([int(i) for i in holds]))
                 .sample(min(1.0, 64 * len(holds) / many[holds].sum()), seed + turn))
    ends = np.array([int(np.abs(below - w).argmin()) for w in wanted], np.int64) if len(probes) else none[:, 0]
    steps = np.searchsorted(below, np.arange(part_bytes, total, part_bytes))
    chosen = np.unique(np.concatenate([ends, steps[steps < len(probes)]])).astype(np.int64)
    return probes[chosen], np.searchsorted(np.sort(ends), chosen, side="right")


def write_shards(docs: DataFrame, path: str, *, shards: int = 24, part_bytes: int = 256 << 20,
                 tolerance: float = 0.002, seed: int = 5) -> DataFrame:
    """Write documents to ``path`` as ``shards`` folders of nearly equal bytes, in key order, and read them back.

    Adds ``size``, ``shard`` and ``slot`` (the document's place in its shard, from 0 without gaps). Boundaries
    come from counts over narrow rows; the documents then move once. A large shard is written by several tasks
    of about ``part_bytes`` each, and slots are numbered from counts of what was written.

    Null ``doc_id``: first. Null text: eight bytes. Equal keys and equal rows may be divided between shards. An
    empty table gives an empty result. Input columns with the name of an added one are replaced.
    """
    spark = docs.sparkSession
    placed = pack(docs).select("row", record_bytes().alias("size"), *_order())
    at, shard_of = find_boundaries(materialize(placed.select("key", "tie", "size")), shards, part_bytes, tolerance, seed)
    shard = F.get(F.lit([0, *map(int, shard_of)]), F.col("part")).cast("int")
    part = _part(at) if len(at) else F.lit(0)
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    (placed.withColumn("part", part).withColumn("shard", shard)
     .repartitionById(len(at) + 1, "part").sortWithinPartitions("shard", "key", "tie").withColumn("place", place)
     .select("row", "size", "part", "place", "shard").write.partitionBy("shard").parquet(path))
    schema = placed.select("row", "size").schema.add("part", "integer").add("place", "long").add("shard", "integer")
    written = spark.read.schema(schema).parquet(path)
    earlier = Window.partitionBy("shard").orderBy("part")
    first = materialize(written.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
                        .select(F.col("part").alias("in_part"), (F.sum("n").over(earlier) - F.col("n")).alias("first")))
    return unpack(written.join(first, F.col("part") == F.col("in_part")), docs.columns, size=F.col("size"),
                  shard=F.col("shard"), slot=F.col("first") + F.col("place"))
