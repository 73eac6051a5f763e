"""Near duplicates, repeated paragraphs and graph components. All texts are made up."""

from __future__ import annotations

import random

import numpy as np

from archivum.llm.components import connected_components
from archivum.llm.near_duplicates import dart_minhash
from archivum.llm.paragraphs import repeated_paragraphs, tune_bands
from archivum.llm.passages import RUN, WINDOW, chosen_runs, lines_of, repeated_passages
from archivum.llm.shingles import run_hashes, word_hashes


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]


def test_dart_signatures_estimate_weighted_similarity():
    ids = np.arange(400, dtype=np.uint64) * np.uint64(7919)
    one, other = np.ones(400), np.where(np.arange(400) < 200, 3.5, 1.0)
    signed = dart_minhash(np.repeat([0, 1, 3], [400, 400, 1]), np.concatenate([ids, ids, ids[:1]]), np.concatenate([one, other, one[:1]]), 4, 4000)
    assert abs((signed[0] == signed[1]).mean() - 400 / 900) < 0.04
    assert not signed[2].any() and signed[3].all()


def test_components_match_union_find(spark):
    rng = random.Random(4)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(400, 440)]
    parent = {n: n for pair in links for n in pair}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    found = {r.key: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: root(n) for a, b in links if a != b for n in (a, b)}


def test_bands_reach_the_recall():
    bands = tune_bands(0.8, 0.99)
    assert 1 - (1 - 0.8**4) ** bands >= 0.99 > 1 - (1 - 0.8**4) ** (bands - 1)


def test_runs_are_chosen_alike_alone_and_among_other_texts():
    """Against a plain search for the first least hash of each window."""
    texts = ["", " ".join(prose(8, 90)), "a " * 70, "short", "\n\n".join(prose(9, 31)) + "\n", " ".join(prose(10, 29)), "b c\n" * 40]
    owner, places, hashes = chosen_runs(texts)
    lines = lines_of(texts, owner, places)
    for i, text in enumerate(texts):
        words = text.split()
        runs = run_hashes(word_hashes([text])[0], RUN).tolist()
        wanted = sorted({min(range(j, j + WINDOW), key=runs.__getitem__) for j in range(len(runs) - WINDOW + 1)})
        assert places[owner == i].tolist() == wanted
        assert hashes[owner == i].view(np.uint64).tolist() == [runs[p] for p in wanted]
        at = [n for n, line in enumerate(text.split("\n")) for _ in line.split()]
        assert len(at) == len(words) and lines[owner == i].tolist() == [at[p] for p in wanted]
