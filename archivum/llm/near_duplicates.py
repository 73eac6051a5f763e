"""Near-duplicate documents by DartMinHash signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from archivum.llm.frames import identify, join_ids, small_batches, text_of, unpack
from archivum.llm.shingles import mix, shingles, similar_text_classes, sketch
from archivum.session import materialize

GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def dart_minhash(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, sets: int, length: int) -> np.ndarray:
    """Weighted minhash signatures of ``sets`` weighted sets: row i estimates weighted Jaccard similarity.

    Each unit of an element's weight is a region into which darts fall at random ranks, the same darts for
    every set that covers the region. Each dart belongs to one of ``length`` coordinates, whose value is the
    dart of lowest rank. Ranks are looked at only up to a height at which a set expects enough darts for all
    coordinates, so large sets cost little more than their size. Where a coordinate stays empty, the set is
    done again with twice the height. Sets without elements get zeros.
    """
    out = np.full(sets * length, np.iinfo(np.uint64).max)
    total = np.bincount(owner, weight, sets)
    height = length * (np.log(length) + 3) / np.maximum(total, 1e-9)
    todo = total > 0
    cells = np.ceil(weight).astype(np.int64)
    part = np.arange(cells.sum()) - np.repeat(np.cumsum(cells) - cells, cells)
    home, room = np.repeat(owner, cells), np.repeat(weight, cells) - part
    region = mix(np.repeat(element, cells) + part.astype(np.uint64) * GOLDEN)
    while todo.any():
        live = todo[home]
        at, seed, space, rank, turn = home[live], region[live], room[live], np.zeros(live.sum()), np.uint64(0)
        while len(at):
            turn += 1
            dart = mix(seed + np.arange(turn, turn + 1, dtype=np.uint64) * GOLDEN)
            rank = rank - np.log((dart >> np.uint64(11)).astype(np.float64) * 2.0**-53 + 2.0**-54)
            near = rank < height[at]
            at, seed, space, rank, dart = at[near], seed[near], space[near], rank[near], mix(dart[near])
            inside = (dart >> np.uint64(40)).astype(np.float64) * 2.0**-24 < space
            value = (rank.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (dart & np.uint64(0xFFFFFFFF))
            column = ((dart >> np.uint64(8)) % np.uint64(length)).astype(np.int64)
            np.minimum.at(out, (at * length + column)[inside], value[inside])
        missing = (out.reshape(sets, length) == np.iinfo(np.uint64).max).any(axis=1)
        todo, height = todo & missing, height * 2
    return np.where(total[:, None] > 0, out.reshape(sets, length) & np.uint64(0xFFFFFFFF), 0)


def band_hashes(signatures: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit bucket for each run of ``rows`` coordinates, different between runs."""
    bands = signatures.reshape(len(signatures), -1, rows)
    out = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2])
    for i in range(rows):
        out = mix(out * GOLDEN + bands[:, :, i])
    return out.view(np.int64)


def _signature(bands: int, rows: int) -> Column:
    @F.pandas_udf("buckets array<bigint>, sketch array<bigint>")
    def signature(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            for start in range(0, len(texts), 128):
                bags = [shingles(t) for t in texts.iloc[start:start + 128]]
                sizes = np.array([len(ids) for ids, _ in bags])
                signed = dart_minhash(np.repeat(np.arange(len(bags)), sizes), np.concatenate([b[0] for b in bags]),
                                      np.concatenate([b[1] for b in bags]).astype(np.float64), len(bags), bands * rows)
                hashes = band_hashes(signed, rows)
                yield pd.DataFrame({"buckets": [h if n else h[:0] for h, n in zip(hashes, sizes, strict=True)],
                                    "sketch": list(sketch(signed))})

    return signature("text")


def text_key(text: Column) -> Column:
    """A 64-bit key of a whole text. Among ten billion different texts about three pairs share one."""
    return F.xxhash64(text)


def near_duplicate_classes(docs: DataFrame, *, threshold: float = 0.8, bands: int = 24, rows: int = 4) -> DataFrame:
    """One row per document: ``row_id``, ``doc_id``, ``class_id``, ``class_size`` and ``kept``.

    Documents are similar if the weighted Jaccard similarity of their five-word shingles, counted with
    repeats, is at least ``threshold``; a class holds documents linked by similarity. Signatures of
    ``bands`` x ``rows`` coordinates propose pairs (at a similarity of 0.8, all but one in 300,000 share a
    band), and shingles decide. Equal texts are compared once and never paired with each other.

    ``class_id`` is the smallest ``doc_id`` of the class; the document that has it is kept, and of repeated
    rows one. Null or empty texts are equal to each other and to nothing else. A class without any ``doc_id``
    has a null ``class_id``.
    """
    texts = identify(docs, "doc_id", "text").select("row_id", F.col("row.doc_id").alias("doc_id"), text_of().alias("text")).withColumn("key", text_key(F.col("text")))
    with small_batches(docs.sparkSession):
        signed = materialize(texts.select("row_id", "doc_id", "key", _signature(bands, rows).alias("s"))
                             .select("row_id", "doc_id", "key", "s.*"))
        once = signed.groupBy("key").agg(F.any_value("buckets").alias("buckets"), F.any_value("sketch").alias("sketch"))
        classes = similar_text_classes(once, texts.select("key", "text"), bands * rows, threshold)
    placed = materialize(signed.select("row_id", "doc_id", "key").join(classes, "key", "left")
                         .select("row_id", "doc_id", F.coalesce("component", "key").alias("class")))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id")
    heads = placed.groupBy("class").agg(F.min(order).alias("head"), F.count(F.lit(1)).alias("class_size"))
    return placed.join(heads, "class").select("row_id", "doc_id", F.col("head.doc_id").alias("class_id"), "class_size",
                                              (F.col("row_id") == F.col("head.row_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The documents with all their columns, one of each class; see ``near_duplicate_classes``."""
    dropped = materialize(near_duplicate_classes(docs, **options).where("not kept").select("row_id"))
    return unpack(join_ids(identify(docs, "doc_id", "text"), dropped, "row_id", "left_anti"), docs.columns)
