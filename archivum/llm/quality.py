"""Quality scores from supervised subword embeddings."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from archivum.llm.frames import pack, text_of, unpack

BUCKETS = 1 << 18
BLOCK = 1 << 20


def features(text: bytes) -> np.ndarray:
    """Hash buckets of a text's words, word pairs, and character 3- and 4-grams (over UTF-8 bytes), with repeats.

    A word has about a dozen character n-grams but only one pair, so each pair counts as often as these together.
    """
    words = np.fromiter(map(zlib.crc32, text.split()), np.uint32)
    pairs = words[:-1] * np.uint32(0x9E3779B1) + words[1:] * np.uint32(0x85EBCA6B)
    c = np.frombuffer(text, np.uint8).astype(np.uint32)
    three = c[:-2] * np.uint32(0x9E3779B1) + c[1:-1] * np.uint32(0x85EBCA6B) + c[2:] * np.uint32(0xC2B2AE35)
    four = three[:-1] * np.uint32(31) + c[3:] * np.uint32(0x27D4EB2F)
    return np.concatenate([words, np.repeat(pairs, 12), three, four]) >> np.uint32(14)


def blocks(text: str) -> Iterator[bytes]:
    """The whole text in UTF-8, cut into blocks, so that very long documents take bounded memory."""
    data = text.encode("utf-8", "replace")
    return (data[i:i + BLOCK] for i in range(0, len(data), BLOCK))


def train(texts: list[str], labels: np.ndarray, *, dim: int = 8, epochs: int = 5, rate: float = 0.5,
          seed: int = 3) -> tuple[np.ndarray, float]:
    """Learn embeddings and a softmax layer by stochastic gradient descent.

    A document is the mean of the vectors of its features. As the output is linear in that mean, the model is
    returned folded: for each bucket its part of the log-odds of label 1, and a bias.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dim, 1 / dim, (BUCKETS, dim)).astype(np.float32)
    output, bias = np.zeros((dim, 2)), np.zeros(2)
    if len(labels):
        bias = np.log((np.bincount(labels, minlength=2) + 1) / (len(labels) + 2))
    bags = []
    for text in texts:
        found = [features(b) for b in blocks(text)]
        ids, counts = np.unique(np.concatenate(found), return_counts=True) if found else (np.zeros(0, int), np.zeros(0))
        bags.append((ids, (counts / max(1, counts.sum())).astype(np.float32)))
    step, steps = 0, epochs * max(1, len(bags))
    for _ in range(epochs):
        for i in rng.permutation(len(bags)):
            ids, share = bags[i]
            pace = rate * (1 - step / steps)
            step += 1
            mean = share @ vectors[ids]
            odds = np.exp((z := mean @ output + bias) - z.max())
            error = odds / odds.sum()
            error[labels[i]] -= 1
            # A feature's share of a document is small; its vector moves by the root of it, or it would hardly learn.
            vectors[ids] -= np.outer(np.sqrt(share), (pace * (output @ error)).astype(np.float32))
            output -= pace * np.outer(mean, error)
            bias -= 0.1 * pace * error
    return (vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0])


def score_with(weights: np.ndarray, bias: float) -> Column:
    """The probability of label 1 for ``row.text``."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out = np.zeros(len(texts))
            for i, text in enumerate(texts):
                total = count = 0
                for block in blocks(text):
                    ids = features(block)
                    total, count = total + float(weights[ids].sum(dtype=np.float64)), count + len(ids)
                out[i] = total / max(1, count)
            yield pd.Series(1 / (1 + np.exp(-np.clip(out + bias, -500, 500))))

    return score(text_of())


def held_out() -> Column:
    """Whether a document's label is kept for evaluation: a fifth of all, by checksum of its id."""
    return F.coalesce(F.crc32(F.col("row.doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, *, max_training_rows: int = 3000,
                  threshold: float = 0.3) -> DataFrame:
    """Add ``held_out``, ``score`` (0 to 1, higher: better text) and ``predicted`` (1 from ``threshold`` on).

    The model learns from at most ``max_training_rows`` labelled documents that aren't held out, taken in the
    order of a hash of their id; they are read by the driver, and the model it returns has a fixed size.
    Every text is scored whole, from its text alone.

    Null or empty text: the share of good labels, as the model's bias has it. Null label or id: not learned
    from. Without labels every score is the same. Input columns with the name of an added one are replaced.
    """
    packed = pack(docs)
    usable = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 0)
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_training_rows))
    sample = (packed.join(usable, F.col("row.doc_id") == F.col("doc_id"))
              .select("doc_id", text_of().alias("text"), "quality").limit(2 * max_training_rows).toPandas()
              .sort_values(["doc_id", "text"]))
    weights, bias = train(list(sample["text"]), sample["quality"].to_numpy(np.int64))
    scored = packed.select("row", held_out().alias("held_out"), score_with(weights, bias).alias("score"))
    return unpack(scored, docs.columns, held_out=F.col("held_out"), score=F.col("score"),
                  predicted=(F.col("score") >= threshold).cast("int"))
