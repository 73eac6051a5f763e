"""Word shingles, bucket links and exact comparison, shared by the jobs that look for similar texts."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType

from archivum.llm.components import connected_components
from archivum.llm.frames import BROADCAST_IDS, join_ids
from archivum.session import materialize

WORDS = 5


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts, one text after the other, and how many words each text has."""
    words = [text.lower().encode("utf-8", "replace").split() for text in texts]
    return np.fromiter(map(zlib.crc32, chain.from_iterable(words)), np.uint64), np.fromiter(map(len, words), np.int64)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` neighbouring words."""
    runs = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for i in range(length):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + words[i:len(runs) + i]
    return mix(runs)


def runs_within(counts: np.ndarray, length: int) -> np.ndarray:
    """Where the runs of ``length`` items start that lie within one of several groups of ``counts`` items, laid end to end."""
    inside = np.maximum(counts - length + 1, 0)
    return np.arange(inside.sum()) + np.repeat(np.cumsum(counts) - counts - np.cumsum(inside) + inside, inside)


def shingles(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct runs of five lower-cased words, and how often each occurs.

    A text of one to four words is one shingle; a text without words has none.
    """
    words, _ = word_hashes([text])
    if not len(words):
        return words, np.zeros(0, np.int64)
    return np.unique(run_hashes(words, min(WORDS, len(words))), return_counts=True)


def numbered_shingles(text: str) -> np.ndarray:
    """Sorted 32-bit hashes in which the second occurrence of a shingle is another element than the first."""
    ids, counts = shingles(text)
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.unique((mix(np.repeat(ids, counts) + nth.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32))


def sketch(signatures: np.ndarray) -> np.ndarray:
    """Two bits of each coordinate of each signature, as 64-bit numbers: all first bits, then all second ones."""
    values = mix(signatures)
    bits = np.stack([values & np.uint64(1), values >> np.uint64(63)], axis=1).astype(np.uint8)
    padded = np.pad(bits, ((0, 0), (0, 0), (0, -signatures.shape[1] % 64)))
    return np.packbits(padded, axis=2).reshape(len(signatures), -1).view(np.int64)


def differing(a: Column, b: Column, length: int) -> Column:
    """In how many of their ``length`` coordinates two signatures differ, as far as their sketches tell."""
    words = -(-length // 64)
    return sum((F.bit_count(a[i].bitwiseXOR(b[i]).bitwiseOR(a[i + words].bitwiseXOR(b[i + words])))
                for i in range(words)), F.lit(0))


def most_differing(length: int, threshold: float) -> int:
    """The most coordinates that the sketches of two texts with a similarity of ``threshold`` differ in.

    Each differs with a probability of 3/4 of the dissimilarity. Five standard deviations more are let through, so
    about one similar pair in three million is turned away.
    """
    p = 0.75 * (1 - threshold)
    return int(length * p + 5 * (length * p * (1 - p)) ** 0.5)


def jaccard(a: np.ndarray, b: np.ndarray) -> float:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / max(1, len(a) + len(b) - both)


@F.pandas_udf(BinaryType())
def gram_set(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The numbered shingles of each text, as bytes."""
    for texts in batches:
        for start in range(0, len(texts), 128):
            yield texts.iloc[start:start + 128].map(lambda text: numbered_shingles(text).tobytes())


def shared_buckets(members: DataFrame) -> DataFrame:
    """(``bucket``, ``key``, ``close``) for buckets that hold several of the rows (``key``, ``buckets``: an array).

    Each bucket also appears joined with the next one of the array, marked ``close``: a crowd whose members have
    only a passage in common falls apart there, while close copies stay together.
    """
    following = F.concat(F.slice("buckets", 2, F.size("buckets")), F.slice("buckets", 1, 1))
    rows = members.where(F.size("buckets") > 0).select(
        "key", F.explode(F.arrays_zip(F.col("buckets").alias("one"), following.alias("two"))).alias("b"))
    rows = rows.select("key", F.col("b.one").alias("bucket"), F.xxhash64("b.one", "b.two").alias("narrow"))
    several = materialize(rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket"))
    rows = materialize(join_ids(rows, several, "bucket", "left_semi"))
    return rows.select("bucket", "key", F.lit(False).alias("close")).union(rows.select("narrow", "key", F.lit(True)))


def candidate_pairs(shared: DataFrame, classes: DataFrame, turn: int, length: int, threshold: float) -> DataFrame:
    """Pairs (``a`` < ``b``) of members of one bucket that are in different classes so far and have like sketches.

    Each member meets a few partners that are drawn anew for its bucket in every turn, never all others. So pairs
    grow in proportion to rows, and a bucket of any size is reduced before it is shuffled. The first turn joins
    most of a bucket through two partners, the same ones in all buckets of a group of copies. Later turns look at
    close buckets only, draw eight partners in each, and leave every member the one whose sketch is most like its own.
    """
    first = turn == 0
    rows = ((shared if first else shared.where("close")).join(classes, "key")
            .select("bucket", "key", F.col("component").alias("class"), "sketch"))
    draws = range(2 if first else 8)
    order = [F.xxhash64("key", F.lit(100 * turn + i), *([] if first else ["bucket"])) for i in draws]
    drawn = [F.min(F.struct(order[i].alias("order"), "key", "class", "sketch")).alias(f"end{i}") for i in draws]
    mixed = rows.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high"), *drawn).where("low < high")
    ends = mixed.select("bucket", F.array(*[f"end{i}" for i in draws]).alias("ends"))
    others = F.filter("ends", lambda end: end["class"] != F.col("class"))
    met = F.transform(others, lambda end: F.struct(differing(end["sketch"], F.col("sketch"), length).alias("differing"),
                                                   end["key"].alias("key")))
    like = F.filter(met, lambda end: end["differing"] <= most_differing(length, threshold))
    pairs = rows.join(ends, "bucket").select("key", like.alias("like"))
    if first:
        pairs = pairs.select("key", F.explode("like").alias("end"))
    else:
        pairs = pairs.select("key", F.array_min("like").alias("end")).where("end is not null").groupBy("key").agg(F.min("end").alias("end"))
    return pairs.select(F.least("key", "end.key").alias("a"), F.greatest("key", "end.key").alias("b")).distinct()


def similar_pairs(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose exact Jaccard similarity is at least ``threshold``; ``sets`` holds (``key``, ``grams``)."""
    @F.pandas_udf("double")
    def similarity(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for left, right in batches:
            yield pd.Series([jaccard(np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32))
                             for a, b in zip(left, right, strict=True)], dtype="float64")

    # Sets are wide. If the pairs are few they go to the sets, and only sets in pairs are shuffled.
    pairs = materialize(pairs)
    ends = F.broadcast(pairs) if pairs.count() <= BROADCAST_IDS else pairs
    left = sets.join(ends, F.col("key") == F.col("a")).select("a", "b", F.col("grams").alias("left"))
    right = sets.join(ends, F.col("key") == F.col("b")).select("a", "b", F.col("grams").alias("right"))
    return (left.join(right, ["a", "b"]).select("a", "b", similarity("left", "right").alias("similarity"))
            .where(F.col("similarity") >= threshold))


def rarity_order(sets: DataFrame, *, sample: int = 5000, most: int = 50_000) -> tuple[np.ndarray, np.ndarray]:
    """The elements that several of about ``sample`` sets have, in ascending order, and how many sets have each."""
    share = max(1, sets.count() // sample)
    counted = (sets.where(F.pmod(F.xxhash64("key", F.lit(1)), F.lit(share)) == 0).select(F.explode(elements("grams")).alias("token"))
               .groupBy("token").agg(F.count(F.lit(1)).alias("n")).where("n > 1").orderBy(F.desc("n"), "token").limit(most).toPandas()
               .sort_values("token"))
    return counted["token"].to_numpy(np.int64), counted["n"].to_numpy(np.int64)


@F.pandas_udf(ArrayType(LongType()))
def elements(sets: pd.Series) -> pd.Series:
    return sets.map(lambda grams: np.frombuffer(grams, np.uint32).astype(np.int64))


def rarest(common: np.ndarray, counts: np.ndarray, threshold: float) -> Column:
    """The elements of ``grams``, rarest first, as far as a similar set must have one of them."""
    @F.pandas_udf("array<bigint>")
    def prefix(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        def of(grams: bytes) -> np.ndarray:
            tokens = np.frombuffer(grams, np.uint32).astype(np.int64)
            at = np.minimum(np.searchsorted(common, tokens), max(0, len(common) - 1))
            often = np.where(common[at] == tokens, counts[at], 0) if len(common) else np.zeros(len(tokens), np.int64)
            return tokens[np.lexsort((tokens, often))][:int((1 - threshold) * len(tokens) + 1e-6) + 1]

        for sets in batches:
            yield sets.map(of)

    return prefix("grams")


def prefix_pairs(sets: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """Pairs (``a`` < ``b``) of sets in different classes, among them every pair that is similar.

    Elements have one order for all sets. If two sets of n and m elements are similar, the first element that they
    share, at places i and j, leaves min(n - i, m - j) >= threshold / (1 + threshold) * (n + m) elements to share.
    So only the first elements of each set are joined, and fewer of the smaller set than of the larger one. The
    result holds for any order; with rare elements first, few other pairs meet. Members of the class that has most
    of an element's sets are not joined with each other.
    """
    need = threshold / (1 + threshold)
    first = rarest(*rarity_order(sets), threshold)
    rows = materialize(sets.select("key", (F.length("grams") / 4).cast("int").alias("size"), F.posexplode(first).alias("place", "token"))
                       .join(classes.select("key", F.col("component").alias("class")), "key"))
    main = (rows.groupBy("token", "class").agg(F.count(F.lit(1)).alias("n")).groupBy("token")
            .agg(F.max_by("class", F.struct("n", "class")).alias("main"), F.count(F.lit(1)).alias("classes")).where("classes > 1"))
    rows = materialize(rows.join(main.drop("classes"), "token").select(
        "token", "key", "size", "class", (F.col("size") - F.col("place")).alias("rest"), (F.col("class") == F.col("main")).alias("of_main")))
    small = rows.where(F.col("rest") + 1e-6 >= 2 * need * F.col("size")).select(
        "token", "of_main", *[F.col(c).alias(f"{c}_a") for c in ("key", "size", "class", "rest")])
    meets = F.when(F.col("of_main"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    large = rows.select("token", F.explode(meets).alias("of_main"), "key", "size", "class", "rest")
    pairs = small.join(large, ["token", "of_main"]).where(
        (F.col("class") != F.col("class_a")) & (F.struct("size_a", "key_a") < F.struct("size", "key"))
        & (F.least("rest", "rest_a") + 1e-6 >= need * (F.col("size") + F.col("size_a"))))
    return pairs.select(F.least("key", "key_a").alias("a"), F.greatest("key", "key_a").alias("b")).distinct()


def merge_classes(classes: DataFrame, found: DataFrame) -> DataFrame:
    """``classes`` (``key``, ``component``, ``sketch``) after the links ``found`` (``a``, ``b``); only linked classes are grouped anew."""
    of = classes.select(F.col("key").alias("a"), F.col("component").alias("left"))
    to = classes.select(F.col("key").alias("b"), F.col("component").alias("right"))
    merged = connected_components(found.join(of, "a").join(to, "b").select(F.col("left").alias("a"), F.col("right").alias("b")))
    merged = merged.select(F.col("key").alias("component"), F.col("component").alias("into"))
    return materialize(classes.join(merged, "component", "left").select("key", "sketch", F.coalesce("into", "component").alias("component")))


def similarity_classes(shared: DataFrame, sketches: DataFrame, sets: DataFrame, length: int, threshold: float) -> DataFrame:
    """(``key``, ``component``) for the texts that exact similarity links, directly or through others.

    Turns with drawn partners first join most of each large group, until one finds few links (fewer than the root of
    the number of texts). Then all texts in buckets that still hold several classes are compared through
    ``prefix_pairs``, which finds every link that is left.
    """
    classes = materialize(sketches.withColumn("component", F.col("key")))
    texts, turn, links = classes.count(), 0, None
    while links is None or links**2 > texts:
        found = materialize(similar_pairs(candidate_pairs(shared, classes, turn, length, threshold), sets, threshold))
        links = found.count()
        if links:
            classes = merge_classes(classes, found)
        turn += 1
    members = shared.where("not close").join(classes, "key").select("bucket", "key", F.col("component").alias("class"))
    mixed = members.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high").select("bucket")
    open_keys = materialize(members.join(mixed, "bucket").select("key").distinct())
    rest = materialize(join_ids(sets, open_keys, "key", "left_semi"))
    found = materialize(similar_pairs(prefix_pairs(rest, classes, threshold), rest, threshold))
    return (classes if found.isEmpty() else merge_classes(classes, found)).drop("sketch")


def similar_text_classes(signed: DataFrame, texts: DataFrame, length: int, threshold: float) -> DataFrame:
    """(``key``, ``component``) for texts that are similar to others.

    ``signed`` has for each ``key`` the ``buckets`` and the ``sketch`` of a signature of ``length`` coordinates,
    ``texts`` has ``key`` and ``text`` and may repeat a key. Only texts that share a bucket with another one are read
    again and compared.
    """
    shared = shared_buckets(signed.select("key", "buckets"))
    wanted = materialize(shared.select("key").distinct())
    sketches = join_ids(signed.select("key", "sketch"), wanted, "key", "left_semi")
    sets = materialize(join_ids(texts, wanted, "key", "left_semi").select("key", gram_set("text").alias("grams"))
                       .groupBy("key").agg(F.any_value("grams").alias("grams")))
    return similarity_classes(shared, sketches, sets, length, threshold)
