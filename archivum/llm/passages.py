"""Runs of words that repeat anywhere in a corpus, whatever lines and paragraphs they stand in."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from archivum.llm.frames import pack, row_number, small_batches, text_of
from archivum.llm.shingles import run_hashes, runs_within, word_hashes
from archivum.session import materialize

RUN = 16
WINDOW = 15


def first_least(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the (first) least value of each ``width`` neighbouring ones."""
    def lesser(one: np.ndarray, other: np.ndarray) -> np.ndarray:
        return np.where(values[other] < values[one], other, one)

    least, reach = np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        least, reach = lesser(least[:-step], least[step:]), reach + step
    return least


def chosen_runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of RUN words: of each WINDOW neighbouring runs of a text the one of least hash.

    Returns the number of the text, the place in it (in words) and the hash of each. Two texts that share
    RUN + WINDOW - 1 words in a row share a chosen run. Case and white space don't count.
    """
    words, counts = word_hashes(texts)
    windows = runs_within(counts, RUN + WINDOW - 1)
    if not len(windows):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    runs = run_hashes(words, RUN)
    places = np.unique(first_least(runs, WINDOW)[windows])
    ends = np.cumsum(counts)
    owner = np.searchsorted(ends, places, side="right")
    return owner, places - (ends - counts)[owner], runs[places].view(np.int64)


def lines_of(texts: list[str], owner: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The number of the line that each word stands in; words are given by the number of their text and the place in it."""
    lines = [text.lower().encode("utf-8", "replace").split(b"\n") for text in texts]
    breaks = np.cumsum([0, *map(len, lines)])
    ends = np.cumsum(np.fromiter((len(line.split()) for line in chain.from_iterable(lines)), np.int64))
    before = np.concatenate([[0], ends])[breaks[:-1]]
    return np.searchsorted(ends, before[owner] + places, side="right") - breaks[owner]


def repeated_passages(docs: DataFrame) -> DataFrame:
    """One row for each passage that occurs more than once word for word, within lines or across them.

    Columns: ``row_id``, ``doc_id``, ``paragraph`` (the line that it starts in, from 0), ``start`` and ``words`` (its
    place and length in words of the text), ``class_id`` (equal for copies that start alike), ``occurrences``,
    ``in_documents`` and ``removable`` (true for all but the first occurrence, by ``doc_id``). A passage ends where the
    text stops to follow the same first occurrence.

    Every repeat of RUN + WINDOW - 1 = 30 words or more is found, and shorter ones from RUN words on by chance. Up to
    WINDOW - 1 words at either end of a repeat may be left out of its row.
    """
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 128):
                part = batch.slice(start, 128)
                texts = part["text"].to_pylist()
                owner, places, hashes = chosen_runs(texts)
                # Equal runs of one text follow each other in this order, so all but the first are told by their neighbour.
                order = np.lexsort((places, hashes, owner))
                again = np.zeros(len(order), bool)
                again[order[1:]] = (owner[order[1:]] == owner[order[:-1]]) & (hashes[order[1:]] == hashes[order[:-1]])
                nth = np.arange(len(owner)) - np.searchsorted(owner, owner)
                ids = part.select(["row_id", "doc_id"]).take(pa.array(owner))
                yield pa.RecordBatch.from_arrays(
                    [*ids.columns, pa.array(nth, pa.int32()), pa.array(places, pa.int32()), pa.array(hashes),
                     pa.array(lines_of(texts, owner, places), pa.int32()), pa.array(~again)], schema.names)

    docs = pack(docs).select(row_number().alias("row_id"), F.col("row.doc_id").alias("doc_id"), text_of().alias("text"))
    schema = StructType([*docs.schema.fields[:2], *StructType.fromDDL("nth int, start int, run long, paragraph int, fresh boolean")])
    with small_batches(docs.sparkSession):
        rows = materialize(docs.mapInArrow(runs, schema))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id", "start")
    repeated = materialize(rows.groupBy("run").agg(F.count(F.lit(1)).alias("occurrences"), F.count_if("fresh").alias("in_documents"),
                                                   F.min(place).alias("first")).where("occurrences > 1"))
    hits = rows.join(repeated, "run").select(
        "row_id", "doc_id", "nth", "start", "paragraph", "occurrences", "in_documents",
        F.col("first.row_id").alias("source"), (F.col("first.start") - F.col("start")).alias("shift"))
    along = Window.partitionBy("row_id", "source", "shift").orderBy("nth")
    return (hits.withColumn("piece", F.col("nth") - F.row_number().over(along))
            .groupBy("row_id", "source", "shift", "piece")
            .agg(F.any_value("doc_id").alias("doc_id"), F.min("paragraph").alias("paragraph"), F.min("start").alias("start"),
                 (F.max("start") - F.min("start") + RUN).alias("words"), F.max("occurrences").alias("occurrences"),
                 F.max("in_documents").alias("in_documents"))
            .select("row_id", "doc_id", "paragraph", F.xxhash64("source", F.col("start") + F.col("shift")).alias("class_id"),
                    "occurrences", "in_documents", ((F.col("source") != F.col("row_id")) | (F.col("shift") != 0)).alias("removable"),
                    "start", "words"))
