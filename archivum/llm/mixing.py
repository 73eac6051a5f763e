"""Mix sources to target weights by capped water-filling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from archivum.llm.frames import pack, text_of, unpack
from archivum.operators.numbering import sequence_numbers
from archivum.session import materialize

# Words are what ASCII white space separates.
SPACE = r"[\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    # Splitting takes linear time; counting the matches of a pattern copies the text for each of them.
    return F.size(F.array_remove(F.split(text, SPACE), "")).cast("bigint")


def _draw(seed: int) -> Column:
    """A document's place in the seeded random order of its source."""
    return F.xxhash64(F.lit(seed), F.col("row.doc_id"), F.col("row.text"))


def _slot(slots: int) -> Column:
    """Which of ``slots`` equal ranges of the random order a draw lies in."""
    return F.least(F.lit(slots - 1), F.floor((F.col("draw") / F.lit(2.0**64) + 0.5) * slots)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_epochs: int) -> DataFrame:
    """Share the total size among sources by weight, none above ``max_epochs`` times its own size.

    ``sizes`` has one row per source (``source``, ``source_size``). Sources in code point order, null last,
    take the weights in turn. Each pass clamps the sources whose share exceeds their cap and raises the level
    of the others by the excess, until no further source is clamped; only four sums reach the driver.
    """
    ranked = sequence_numbers(sizes.withColumn("unnamed", F.col("source").isNull()), ["unnamed", "source"])
    turn = F.array(*[F.lit(float(w)) for w in weights])
    ranked = materialize(ranked.select(
        "source", "source_size", (F.col("source_size") * max_epochs).alias("cap"),
        F.get(turn, ((F.col("rank") - 1) % len(weights)).cast("int")).alias("weight")))
    total, weight = ranked.agg(F.sum("source_size"), F.sum("weight")).first()
    level, clamped = (total or 0) / (weight or 1.0), -1
    while True:
        full = F.col("cap") <= F.lit(level) * F.col("weight")
        count, held, free = ranked.agg(F.count_if(full), F.sum(F.when(full, F.col("cap"))),
                                       F.sum(F.when(~full, F.col("weight")))).first()
        if count == clamped or not free:
            break
        level, clamped = ((total or 0) - (held or 0)) / free, count
    return ranked.withColumn("target", F.least(F.col("cap").cast("double"), F.lit(level) * F.col("weight")))


def mix_sources(docs: DataFrame, *, weights: tuple[float, ...] = (1, 2, 3), max_epochs: int = 3,
                seed: int = 17) -> DataFrame:
    """Say how often the mix takes each document.

    Adds ``size`` (words), ``source_size``, ``target`` (words due from the source) and ``copies``. A source
    that is due 2.4 times its size gives every document twice and those at the start of its seeded random
    order once more, up to the document that brings the total nearest to the target. The order depends on
    seed, ``doc_id`` and text alone, so reruns agree.

    The random order is cut into about sqrt(rows) ranges. Sums per range find the range in which the extra
    repetition ends, and only that range is sorted, so no task sees a whole source, however large.

    Null source: a source of its own. Null or empty text: size 0. Equal rows are taken equally often. Columns
    of the input that have the name of an added one are replaced.
    """
    sized = materialize(pack(docs).select(F.col("row.source").alias("source"),
                                          word_count(text_of()).alias("size"), _draw(seed).alias("draw")))
    slots = max(1, int(sized.count() ** 0.5))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, max_epochs)
    whole = F.when(F.col("target") >= F.col("cap"), F.lit(max_epochs)).otherwise(
        F.floor(F.col("target") / F.greatest(F.col("source_size"), F.lit(1))))
    plan = (targets.withColumn("whole", F.when(F.col("source_size") > 0, whole).otherwise(0).cast("int"))
            .withColumn("extra", F.col("target") - F.col("whole") * F.col("source_size")))

    placed = sized.withColumn("slot", _slot(slots))
    in_order = Window.partitionBy("source").orderBy("slot")
    sums = (placed.groupBy("source", "slot").agg(F.sum("size").alias("slot_size"))
            .withColumn("before", F.sum("slot_size").over(in_order) - F.col("slot_size")))
    ends = (sums.alias("s").join(plan.alias("p"), F.expr("s.source <=> p.source"))
            .where("before <= extra and extra < before + slot_size")
            .select("s.source", "slot", (F.col("extra") - F.col("before")).alias("left")))
    by_draw = Window.partitionBy("source").orderBy("draw")
    last = (placed.alias("d").join(ends.alias("e"), F.expr("d.source <=> e.source and d.slot = e.slot"))
            .select("d.source", "d.slot", "size", "draw", "left")
            .withColumn("middle", F.sum("size").over(by_draw) - F.col("size") / 2)
            .groupBy("source", "slot").agg(F.max(F.when(F.col("middle") <= F.col("left"), F.col("draw"))).alias("cut")))
    plan = materialize(plan.alias("p").join(last.alias("l"), F.expr("p.source <=> l.source"), "left")
                       .select(F.col("p.source").alias("of"), "source_size", "target", "whole",
                               F.col("slot").alias("last_slot"), "cut"))

    again = (F.col("slot") < F.col("last_slot")) | ((F.col("slot") == F.col("last_slot")) & (F.col("draw") <= F.col("cut")))
    taken = (pack(docs).withColumn("size", word_count(text_of())).withColumn("draw", _draw(seed))
             .withColumn("slot", _slot(slots)).join(plan, F.expr("row.source <=> of")))
    copies = F.least(F.lit(max_epochs), F.col("whole") + F.when(again, 1).otherwise(0)).cast("int")
    return unpack(taken, docs.columns, size=F.col("size"), source_size=F.col("source_size"),
                  target=F.col("target"), copies=copies)


def repeat_documents(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """The mix itself: each document as many times as its ``copies`` says, with the given columns."""
    each = F.explode(F.array_repeat(F.lit(0), F.col("copies")))
    return mixed.withColumn("_copy", each).select(*columns)
