"""Mixing, sharding, web archives, vector search and the pipeline. All rows are made up."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from archivum.llm.mixing import mix_sources
from archivum.llm.vector_search import nearest_neighbours


def test_mix_reaches_capped_targets(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randrange(1, 40), rng.choice("aaaaaaabcd") if i % 9 else None, 0) for i in range(900)] + [(None, None, "a", 0)]
    found = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string, size int")).collect()
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in found:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        targets[r.source] = r.target
        assert r.copies <= 3 and r.size == len((r.text or "").split())
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights, open_, due = {s: i % 3 + 1 for i, s in enumerate(order)}, set(order), {}
    while True:
        level = (sum(sizes.values()) - sum(due.values())) / sum(weights[s] for s in open_)
        full = {s for s in open_ if level * weights[s] > 3 * sizes[s]}
        if not full:
            break
        due |= {s: 3 * sizes[s] for s in full}
        open_ -= full
    due |= {s: level * weights[s] for s in open_}
    for s in order:
        assert abs(targets[s] - due[s]) < 1e-6 * due[s]
        assert abs(taken[s] - due[s]) <= 40


def test_neighbours_have_recall_and_order(spark):
    rng = np.random.default_rng(3)
    vectors = np.concatenate([rng.normal(size=(1500, 8)), np.tile(rng.normal(size=8), (500, 1))])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(3000, None), (3001, [0.0] * 8), (3002, [float("nan")] * 8), (3003, [1.0, None])]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, leaf_rows=100).collect()
    by_query = defaultdict(list)
    for r in sorted(found, key=lambda r: r["rank"]):
        by_query[r.query_id].append(r)
    assert len(by_query) == 40
    hits = 0
    for query, mine in by_query.items():
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len({r.vec_id for r in mine} & set(np.lexsort((np.arange(2000), -scores.round(12)))[:20].tolist()))
        assert [(-r.score, r.vec_id) for r in mine] == sorted((-r.score, r.vec_id) for r in mine)
        assert all(abs(r.score - scores[r.vec_id]) < 1e-9 for r in mine) and [r["rank"] for r in mine] == list(range(1, 21))
    assert hits >= 0.9 * 20 * 40


def test_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [1.0, 0.0])], "vec_id long, embedding array<double>")
    assert [(r.query_id, r.vec_id) for r in nearest_neighbours(frame, F.col("vec_id") == 0).orderBy("rank").collect()] == [(0, 2), (0, 1)]
    assert nearest_neighbours(frame.limit(0), F.lit(True)).count() == 0


def test_pipeline_keeps_columns_until_the_last_stage(spark, small):
    docs = corpus_pipeline.read(spark, small, "documents")
    found = corpus_pipeline.run(spark, small)
    assert found.columns == [*docs.columns, "size", "shard", "slot"]
    assert 0 < found.select("doc_id").distinct().count() <= docs.count()
