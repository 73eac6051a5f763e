"""Filter audits, k-means and sequence packing against plain Python versions. All rows are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from tokenizers import Tokenizer

from archivum.llm.centroids import cluster_vectors, nearest_centroids
from archivum.llm.filter_audit import audit_filters, failure_profile
from archivum.llm.packing import best_fit_decreasing, fewest_sequences, join_sequences, pack_documents, place_pieces

WHITE = r"[^\x20\x09-\x0D]+"


def failures(rows):
    """The filters that each row fails, judged one by one."""
    ids = defaultdict(list)
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            ids[text or ""].append(doc_id)
    for doc_id, text, lang, *_ in rows:
        text = text or ""
        words = re.findall(WHITE, text)
        yield {f for f, failed in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": re.search("[#$%&*|]", text),
            "E": doc_id is not None and doc_id > min(ids[text])}.items() if failed}


def test_filter_audit_equals_running_every_order(spark):
    rng = random.Random(2)
    long_text = " ".join(f"word{i}" for i in range(220))
    texts = [None, "", long_text, long_text + " #", long_text.upper(), "same " * 250, "same\x0bword\x1cx y " * 120, "Ünï 😀 " * 99,
             long_text + " | " + "A" * 90]
    rows = [(i, rng.choice(texts), rng.choice(["en", "de", None, ""]), 7) for i in range(150)]
    rows += [rows[3], rows[3], (None, long_text, "en", 1), (None, None, None, None), (400, long_text, "zz", 1)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 150, 2)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, failed int")
    marks = spark.createDataFrame([(i, *m) for i, m in labels.items()], "doc_id long, quality int, toxic int")
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in audit_filters(failure_profile(docs, marks)).collect()}
    wanted, shares = {}, Counter()
    judged = [(row[2] or "", failed, *labels.get(row[0], (0, 0))) for row, failed in zip(rows, failures(rows), strict=True)]
    parts = {part for part, *_ in judged}
    for part in parts:
        for order in permutations("ABCDE"):
            left = gone = None
            left, gone = [r[1:] for r in judged if r[0] == part], []
            everyone = left
            for step, f in enumerate(order, 1):
                here = [r for r in left if f in r[0]]
                redundant = sum(f in r[0] for r in gone)
                left, gone = [r for r in left if f not in r[0]], gone + here
                shares[part, f] += len(here)
                wanted[part, "".join(order), step] = (
                    len(left), len(here), redundant, sum(r[0] == {f} for r in everyone),
                    sum(r[1] == 1 for r in here), sum(r[2] == 1 for r in here))
    assert found == {(part, order, step): (*counts, shares[part, order[step - 1]]) for (part, order, step), counts in wanted.items()}
    assert len(found) == 600 * len(parts)
    assert audit_filters(failure_profile(docs.limit(0), marks)).count() == 0


def plain_means(rows, k=8, rounds=10):
    points = {i: [int(np.floor(1024 * float(x))) for x in v] for i, v in rows}
    start = sorted(points, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:k]
    centroids = [points[i] for i in start]

    def nearest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        held = defaultdict(list)
        for p in points.values():
            held[nearest(p)[1]].append(p)
        centroids = [[sum(x) // len(held[n]) for x in zip(*held[n])] if n in held else c for n, c in enumerate(centroids)]
    return {i: nearest(p)[::-1] for i, p in points.items()}, centroids


@pytest.mark.parametrize("count", [5, 300])
def test_clusters_equal_plain_k_means(spark, count):
    draw = np.random.default_rng(count)
    good = [(i, [float(x) for x in np.float32(draw.normal(i % 11, 3, 64))]) for i in range(count)]
    good += [(1000 + i, good[i][1]) for i in range(4)]
    odd = [(2000, None), (2001, [1.0] * 63), (2002, [1.0] * 63 + [None]), (2003, [float("nan")] * 64),
           (2004, [float("inf")] + [0.0] * 63), (2005, []), (2006, [1e30] * 64)]
    table = spark.createDataFrame([(*r, 1) for r in good + odd], "vec_id long, embedding array<float>, cluster int")
    found = cluster_vectors(table.repartition(5)).collect()
    wanted, centroids = plain_means(good)
    assert {r.vec_id: (r.cluster, r.distance) for r in found} == wanted
    sums = Counter()
    for cluster, distance in wanted.values():
        sums[cluster] += distance
    for r in found:
        assert (r.cluster_inertia, r.inertia) == (sums[r.cluster], sum(sums.values()))
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_clusters_of_an_empty_table(spark):
    assert cluster_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_equally_near_centroids_go_to_the_first():
    draw = np.random.default_rng(4)
    for _ in range(200):
        k, d = draw.integers(1, 9), draw.integers(1, 6)
        points, centroids = draw.integers(-3, 4, (40, d)), draw.integers(-3, 4, (k, d))
        full = ((points[:, None] - centroids) ** 2).sum(axis=2)
        label, distance = nearest_centroids(points, centroids)
        assert (label == full.argmin(axis=1)).all() and (distance == full.min(axis=1)).all()


def check_packing(packed, capacity):
    held = defaultdict(list)
    for r in packed:
        held[r.sequence_id].append((r.offset, r.length))
    for pieces in held.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= capacity
    return len(held)


def test_packed_documents_keep_all_ids(spark):
    rng = random.Random(6)
    texts = [None, "", "<|endoftext|> and more", "Ünï 😀\r\n\t x", "word " * 9000, " " * 1_200_000 + "x"]
    texts += [" ".join(rng.choices(["alpha", "beta", "7", "x;"], k=rng.randrange(1, 1500))) for _ in range(80)]
    rows = [(i, t, 5) for i, t in enumerate(texts)]
    rows += [(7, texts[7], 5), (None, texts[8], 5)]
    packed = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, piece int").repartition(3))
    found = packed.collect()
    tokenizer = Tokenizer.from_file(os.path.expandvars("$TOKENIZER_DIR/byte_bpe_50k.json"))
    wanted = Counter()
    for doc_id, text, _ in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        first = len(ids) % 2048 or 2048
        starts = [0, *range(first, len(ids), 2048)]
        for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
            wanted[doc_id, piece, start, end - start, ids[start:end].tobytes()] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, bytes(r.ids)) for r in found) == wanted
    assert all(r.ids_crc32 == zlib.crc32(r.ids) for r in found)
    sequences = {r.sequence_id: bytes(r.ids) for r in join_sequences(packed).collect()}
    assert len(sequences) == check_packing(found, 2048)
    for r in found:
        assert sequences[r.sequence_id][4 * r.offset:4 * (r.offset + r.length)] == bytes(r.ids)


def test_no_documents_give_no_sequences(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def fewest_by_trying(lengths, capacity):
    best = len(lengths)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for r in {r for r in rooms if r >= lengths[i]}:
            left = list(rooms)
            left.remove(r)
            place(i + 1, [*left, r - lengths[i]])
        place(i + 1, [*rooms, capacity - lengths[i]])

    place(0, [])
    return best


def test_lower_bound_never_exceeds_the_best_packing():
    rng = random.Random(8)
    for _ in range(300):
        capacity = rng.randrange(6, 30)
        lengths = sorted((rng.randrange(1, capacity + 1) for _ in range(rng.randrange(1, 9))), reverse=True)
        bound = fewest_sequences(np.bincount(lengths, minlength=capacity + 1))
        sequence, _ = best_fit_decreasing(np.array(lengths), capacity)
        assert -(-sum(lengths) // capacity) <= bound <= fewest_by_trying(lengths, capacity) <= sequence.max() + 1


def test_groups_exchange_pieces_and_save_sequences(spark, monkeypatch):
    monkeypatch.setattr("archivum.llm.packing.GROUP_PIECES", 600)
    rng = random.Random(9)
    lengths = [rng.randrange(1, 90) for _ in range(3000)]
    pieces = spark.createDataFrame(list(enumerate(lengths)), "number long, length long")
    made = []
    for turns in (0, 8):
        placed = place_pieces(pieces, 100, turns).join(pieces, "number").collect()
        assert len(placed) == 3000
        made.append(check_packing(placed, 100))
    assert fewest_sequences(np.bincount(lengths, minlength=101)) <= made[1] < made[0]
