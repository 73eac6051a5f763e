"""Find benchmark passages in documents by winnowed fingerprints."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from archivum.llm.frames import identify, join_ids, text_of, unpack
from archivum.session import materialize

# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A benchmark passage of this many words counts as leaked; a shorter item counts as a whole.
WINDOW = 13
# Fingerprints are hashes of this many words. Of each WINDOW - GRAM + 1 in a row the smallest is kept, so any
# WINDOW shared words have a fingerprint in common.
GRAM = 5


def words(text: Column) -> Column:
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def with_fingerprints(df: DataFrame) -> DataFrame:
    """Add ``prints`` to rows with ``words``: kept hashes (upper 32 bits) with positions (lower 32), in order."""
    def gram(word: Column, i: Column) -> Column:
        run = F.hash(word, *[F.get("hashes", i + k) for k in range(1, GRAM)])
        return F.shiftleft(run.cast("bigint"), 32) + i

    def smallest(first: Column, i: Column) -> Column:
        return F.least(first, *[F.get("grams", i + k) for k in range(1, WINDOW - GRAM + 1)])

    # Each step has a select of its own: inside a lambda an array expression would be computed for every element.
    hashed = df.withColumn("hashes", F.when(F.size("words") >= WINDOW, F.transform("words", lambda w: F.hash(w))))
    minima = (hashed.withColumn("grams", F.transform("hashes", gram)).drop("hashes")
              .withColumn("minima", F.transform("grams", smallest)).drop("grams"))
    new = F.filter("minima", lambda v, i: (i == 0) | (v != F.get("minima", i - 1)))
    return minima.withColumn("prints", new).drop("minima")


def _passages(starts: Column) -> Column:
    """(``start``, ``length``, ``passage``) of the words from each start on."""
    return F.transform(starts, lambda s: F.struct(
        s["start"].alias("start"), s["length"].alias("length"),
        F.concat_ws(" ", F.slice("words", s["start"] + 1, s["length"])).alias("passage")))


def _range(first: Column, last: Column, length: Column) -> Column:
    """Passage starts from ``first`` to ``last``; none if that is no range."""
    starts = F.when(first <= last, F.sequence(first, last))
    return F.transform(starts, lambda s: F.struct(s.cast("int").alias("start"), length.cast("int").alias("length")))


def _covered(spans: Column) -> Column:
    """The number of words in at least one of the sorted (``start``, ``end``) spans."""
    start = F.struct(F.lit(0).alias("count"), F.lit(0).alias("end"))
    return F.aggregate(spans, start, lambda seen, s: F.struct(
        (seen["count"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], seen["end"]))).alias("count"),
        F.greatest(seen["end"], s["end"]).alias("end")), lambda seen: seen["count"])


def find_contamination(docs: DataFrame, benchmark: DataFrame, *, one_in: int = 20) -> DataFrame:
    """Say which part of each document repeats benchmark items.

    One row per document: ``row_id``, ``doc_id``, ``n_words``, ``n_hit`` (words inside a passage of 13 words, or
    a whole shorter item, that an item of ``benchmark`` has too), ``items`` (sorted ids of those items, as
    strings) and ``contaminated`` (some word is hit, and at least one in ``one_in``).

    Fingerprints of documents and items are joined. Around each shared one, the passages that contain it are
    compared word for word, once for equal texts. Items under 13 words have no such fingerprint; they are
    looked up by their word of smallest hash, and only if there are any.

    Null texts have no words. Items without id mark words but are not listed.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"),
                             words(F.coalesce("text", F.lit(""))).alias("words")).where(F.size("words") > 0)
    items = materialize(with_fingerprints(items))
    length = F.least(F.lit(WINDOW), F.size("words"))
    passages = materialize(items.select("item_id", "words", F.explode(_range(F.lit(0), F.size("words") - length, length)).alias("s"))
                           .select("item_id", F.explode(_passages(F.array("s"))).alias("p"))
                           .select("item_id", "p.passage").distinct())
    long_prints = materialize(items.select(F.explode("prints").alias("v")).select(F.shiftright("v", 32).alias("print")).distinct())
    anchor = F.array_min(F.transform("words", lambda w, i: F.struct(F.hash(w).alias("word"), i.alias("offset"))))
    anchors = materialize(items.where(F.size("words") < WINDOW)
                          .select(F.size("words").alias("length"), anchor.alias("a")).select("length", "a.*").distinct())

    stored = identify(docs, "doc_id", "text").select("row_id", F.col("row.doc_id").alias("doc_id"), text_of().alias("text"))
    texts = stored.select("row_id", "doc_id", F.xxhash64("text").alias("key"), words(F.col("text")).alias("words"))
    scanned = materialize(with_fingerprints(texts).select("row_id", "doc_id", "key", F.size("words").alias("n_words"), "prints"))
    at = F.col("v").bitwiseAND(F.lit(0xFFFFFFFF))
    starts = (scanned.select("row_id", "key", "n_words", F.explode("prints").alias("v"))
              .join(long_prints, F.shiftright("v", 32) == F.col("print"))
              .select("row_id", "key", F.explode(_range(F.greatest(F.lit(0), at - (WINDOW - GRAM)),
                                                        F.least(at, F.col("n_words") - WINDOW), F.lit(WINDOW))).alias("s")))
    if not anchors.isEmpty():
        found = (texts.select("row_id", "key", F.size("words").alias("n_words"), F.posexplode("words").alias("at", "w"))
                 .join(anchors, F.hash("w") == F.col("word")).withColumn("start", F.col("at") - F.col("offset"))
                 .where("start >= 0 and start + length <= n_words"))
        starts = starts.union(found.select("row_id", "key", F.struct("start", "length").alias("s")))
    seeds = materialize(starts.groupBy("key").agg(F.min("row_id").alias("first_row"), F.collect_set("s").alias("starts")))

    near = join_ids(stored, seeds.select(F.col("first_row").alias("row_id")), "row_id", "left_semi")
    compared = (near.join(seeds, F.col("row_id") == F.col("first_row")).select("key", "starts", words(F.col("text")).alias("words"))
                .select("key", F.explode(_passages(F.col("starts"))).alias("p")).select("key", "p.*"))
    hits = materialize(compared.join(passages.select("passage").distinct(), "passage"))
    spans = hits.groupBy("key").agg(F.array_sort(F.collect_set(
        F.struct("start", (F.col("start") + F.col("length")).alias("end")))).alias("spans"))
    of_items = (hits.select("key", "passage").distinct().join(passages, "passage")
                .groupBy("key").agg(F.array_sort(F.collect_set("item_id")).alias("items")))
    found = materialize(spans.select("key", _covered(F.col("spans")).alias("n_hit")).join(of_items, "key"))

    counted = (scanned.select("row_id", "doc_id", "key", "n_words").join(found, "key", "left")
               .withColumn("n_hit", F.coalesce("n_hit", F.lit(0))))
    return counted.select("row_id", "doc_id", "n_words", "n_hit", F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                          ((F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that aren't contaminated, with all their columns; see ``find_contamination``."""
    leaked = materialize(find_contamination(docs, benchmark, **options).where("contaminated").select("row_id"))
    return unpack(join_ids(identify(docs, "doc_id", "text"), leaked, "row_id", "left_anti"), docs.columns)
