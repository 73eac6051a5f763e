"""Paragraphs that repeat across documents, exactly or nearly."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from archivum.llm.frames import identify, pack, row_number, small_batches, text_of, unpack
from archivum.llm.near_duplicates import band_hashes
from archivum.llm.shingles import WORDS, mix, run_hashes, runs_within, similar_text_classes, sketch, word_hashes
from archivum.session import materialize


BAND_ROWS = 4


def tune_bands(threshold: float, recall: float, rows: int = 4) -> int:
    """The fewest bands of ``rows`` minhashes that ``recall`` of the pairs at ``threshold`` share one of."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - threshold**rows)))


def minhash(elements: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Signatures of non-empty sets of 64-bit hashes: for each of ``length`` hash functions the smallest value.

    The sets stand one after the other in ``elements``, each from one of ``starts`` on, and may repeat an element.
    """
    factors = mix(np.arange(1, length + 1, dtype=np.uint64)) | np.uint64(1)
    high = elements >> np.uint64(29)
    return np.stack([np.minimum.reduceat((elements * f) ^ high, starts) for f in factors], axis=1)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def sign(texts: DataFrame, bands: int, rows: int) -> DataFrame:
    """``key``, ``buckets`` and ``sketch`` of texts (``key``, ``text``) that have a shingle's words at least."""
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 512):
                part = batch.slice(start, 512)
                words, counts = word_hashes(part["text"].to_pylist())
                sizes = counts - WORDS + 1
                values = minhash(run_hashes(words, WORDS)[runs_within(counts, WORDS)], np.cumsum(sizes) - sizes, bands * rows)
                yield pa.RecordBatch.from_arrays([part["key"], _lists(band_hashes(values, rows)), _lists(sketch(values))],
                                                 ["key", "buckets", "sketch"])

    return texts.select("key", "text").mapInArrow(signed, "key long, buckets array<bigint>, sketch array<bigint>")


def _has_words(least: int) -> Column:
    """Whether ``text``, whose words stand one space apart, has at least so many of them."""
    return F.substring_index("text", " ", max(least, 1) - 1) != F.col("text")


def repeated_paragraphs(docs: DataFrame, *, threshold: float = 0.8, recall: float = 0.998,
                        min_words: int = 5) -> DataFrame:
    """One row for each paragraph that occurs more than once, exactly or nearly.

    Columns: ``row_id``, ``doc_id``, ``paragraph`` (number of the line in the text, from 0), ``class_id`` (equal
    for all versions of one paragraph), ``occurrences`` (of the class), ``in_documents`` and ``removable`` (true for
    all but the first occurrence, by ``doc_id``). Paragraphs are lines of at least ``min_words`` words, by default as
    many as one shingle has; ``passages`` finds what repeats across lines or within them. Two are linked if the exact
    Jaccard similarity of their five-word shingles is at least ``threshold``. A line of fewer words is one shingle, so it
    is linked to equal lines only. Equal paragraphs, but for case and white space, are compared once.

    Null and empty texts have no paragraphs.
    """
    return _repeats(pack(docs).withColumn("row_id", row_number()), threshold, recall, min_words)


def _repeats(rows: DataFrame, threshold: float, recall: float, min_words: int) -> DataFrame:
    """``repeated_paragraphs`` of packed documents that have a ``row_id``."""
    # Whole texts are brought into one form before they are split. An outer explode does that once for each text, while
    # a plain one splits each text once more to see whether it has lines.
    plain = F.regexp_replace(F.lower(text_of()), r"[ \t\x0B\f\r]{2,}|[\t\x0B\f\r]", " ")
    lines = (rows.select("row_id", F.col("row.doc_id").alias("doc_id"), F.posexplode_outer(F.split(plain, "\n")).alias("paragraph", "line"))
             .select("row_id", "doc_id", "paragraph", F.trim("line").alias("text"))
             .where(_has_words(min_words)).withColumn("key", F.xxhash64("text")))
    bands = tune_bands(threshold, recall, BAND_ROWS)
    # Most paragraphs of a corpus with many copies are copies: each text is signed and compared once. One of a single
    # shingle is similar to equal ones only, which share its key.
    texts = lines.where(_has_words(WORDS + 1)).groupBy("key").agg(F.min("text").alias("text"))
    with small_batches(rows.sparkSession, 2000):
        signed = materialize(sign(texts, bands, BAND_ROWS))
        classes = similar_text_classes(signed, texts, bands * BAND_ROWS, threshold)
    placed = materialize(lines.select("row_id", "doc_id", "paragraph", "key").join(classes, "key", "left")
                         .select("row_id", "doc_id", "paragraph", F.coalesce("component", "key").alias("class_id")))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id", "paragraph")
    counts = (placed.groupBy("class_id", "row_id").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first"))
              .groupBy("class_id").agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("in_documents"),
                                       F.min("first").alias("first")).where("occurrences > 1"))
    return placed.join(counts, "class_id").select(
        "row_id", "doc_id", "paragraph", "class_id", "occurrences", "in_documents",
        ((F.col("row_id") != F.col("first.row_id")) | (F.col("paragraph") != F.col("first.paragraph"))).alias("removable"))


def remove_repeated_paragraphs(docs: DataFrame, *, threshold: float = 0.8, recall: float = 0.998,
                               min_words: int = 5) -> DataFrame:
    """The documents with all their columns, without the repeats of paragraphs seen elsewhere."""
    rows = identify(docs, "doc_id", "text")
    repeats = materialize(_repeats(rows, threshold, recall, min_words).where("removable")
                          .groupBy("row_id").agg(F.collect_set("paragraph").alias("gone")))
    joined = rows.join(repeats, "row_id", "left")
    rest = F.filter(F.split("row.text", "\n"), lambda _, i: ~F.array_contains("gone", i))
    return unpack(joined, docs.columns, text=F.when(F.col("gone").isNull(), F.col("row.text"))
                  .otherwise(F.array_join(rest, "\n"))).select(*docs.columns)
