"""Operators that read a table twice find the same rows again when files are split otherwise. All rows are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from archivum.llm import decontamination, frames, licenses, near_duplicates, paragraphs, web_archive


@pytest.fixture
def cores_that_change(spark, monkeypatch):
    """Between any two stored tables of an operator the number of cores changes, and with it the splits of files."""
    name, real, turn = "spark.sql.leafNodeDefaultParallelism", frames.materialize, [0]

    def materialize(df):
        kept = real(df)
        turn[0] += 1
        spark.conf.set(name, [1, 7, 3][turn[0] % 3])
        return kept

    spark.conf.set(name, 5)
    spark.conf.set("spark.sql.files.openCostInBytes", "1000")
    for module in (near_duplicates, decontamination, licenses, paragraphs, web_archive):
        monkeypatch.setattr(module, "materialize", materialize)
    yield
    spark.conf.unset(name)
    spark.conf.unset("spark.sql.files.openCostInBytes")


def many_texts():
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abcdefghijklmnop", k=40)) for _ in range(1500)]
    return texts + texts[:200]


def test_frames_that_were_never_stored_are_stored_first(spark):
    rows = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"), F.lit(1).alias("_metadata"))
    found = frames.identify(rows, "doc_id", "text")
    assert found.select("row_id").distinct().count() == 50
    assert found.select("row.*").columns == rows.columns
