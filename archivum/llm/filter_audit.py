"""How text filters interact: what each one removes in every order, and its Shapley share of all removals.

A document's failures are a subset of the filters. Once documents are counted by that subset, the removals of every
coalition of filters follow from 32 counts, and no order has to be run over the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from archivum.llm.frames import text_of

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_failures() -> dict[str, Column]:
    """The filters that judge a text alone, as conditions under which ``text`` fails.

    A: under 200 words. B: under half of the words are distinct. C: over 3 % capital letters A-Z. D: holds a symbol
    of markup or code.
    """
    words, text = F.col("words"), F.col("text")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {"A": F.size(words) < 200,
            "B": 100 * F.size(F.array_distinct(words)).cast("bigint") < 50 * F.size(words).cast("bigint"),
            "C": 100 * capitals.cast("bigint") > 3 * F.length(text).cast("bigint"),
            "D": text.rlike("[#$%&*|]")}


def failure_profile(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by ``part`` (their language) and ``failed``, the set of filters they fail as bits.

    Bit 0 is filter A. Filter E, the last bit, fails every document whose text a smaller ``doc_id`` has too, in any
    part. Also sums the ``good`` (quality 1) and ``toxic`` documents by ``labels``.

    Texts leave their task only as digests. Copies of one text are counted before they are brought together, so a
    text that a third of all rows hold moves as a few rows. Null text and language count as empty. A null ``doc_id``
    has no labels, is no original and never fails E. Rows that repeat a ``doc_id`` are all counted.
    """
    read = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text_of("text").alias("text"))
    split = read.withColumn("words", F.array_remove(F.split("text", WHITE_SPACE), ""))
    bits = [F.when(failed, F.lit(1 << i)).otherwise(0) for i, failed in enumerate(text_failures().values())]
    judged = split.select("doc_id", "part", F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("digest"),
                          sum(bits[1:], bits[0]).alias("failed"))
    # Rows without an id are spread by their text instead of meeting in one task.
    judged = judged.withColumn("key", F.coalesce(F.col("doc_id").cast("string"), F.hex("digest")))
    marked = (labels.groupBy(F.col("doc_id").cast("string").alias("key"))
              .agg(F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
                   F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic")))
    rows = (judged.join(marked, "key", "left").groupBy("key", "doc_id", "digest", "part", "failed")
            .agg(F.count(F.lit(1)).alias("docs"), F.sum(F.coalesce("good", F.lit(0))).alias("good"),
                 F.sum(F.coalesce("toxic", F.lit(0))).alias("toxic")))
    counts = ("docs", "good", "toxic")
    known = F.col("doc_id").isNotNull()
    copies = rows.groupBy("digest", "part", "failed").agg(
        *[F.sum(c).alias(c) for c in counts],
        *[F.coalesce(F.sum(F.when(known, F.col(c))), F.lit(0)).alias(f"known_{c}") for c in counts],
        F.min(F.when(known, F.struct("doc_id", *counts))).alias("first"))
    original = F.col("first.doc_id") == F.min("first.doc_id").over(Window.partitionBy("digest"))
    repeats = {c: F.col(f"known_{c}") - F.when(F.col("original"), F.col(f"first.{c}")).otherwise(0) for c in counts}
    last = 1 << len(bits)
    sides = F.array(F.struct("failed", *[(F.col(c) - repeats[c]).alias(c) for c in counts]),
                    F.struct((F.col("failed") + last).alias("failed"), *[repeats[c].alias(c) for c in counts]))
    return (copies.withColumn("original", original).select("part", F.inline(sides))
            .groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in counts]))


def removed_by_coalitions(profile: DataFrame, filters: int) -> DataFrame:
    """Per part: for each set of filters, as bits, how many documents fail at least one of them (arrays)."""
    def table(count: str) -> Column:
        return F.array(*[F.sum(F.when(F.col("failed").bitwiseAND(s) != 0, F.col(count)).otherwise(0))
                         for s in range(1 << filters)]).alias(count)

    return profile.groupBy("part").agg(F.sum("docs").alias("total"), table("docs"), table("good"), table("toxic"))


def solve(matrix: list[list[Fraction]], right: list[Fraction]) -> list[Fraction]:
    """The exact solution of a regular linear system, by elimination."""
    rows = [[*row, value] for row, value in zip(matrix, right, strict=True)]
    for i in range(len(rows)):
        pivot = next(r for r in range(i, len(rows)) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(len(rows)):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i], strict=True)]
    return [row[-1] for row in rows]


def shapley_values(removed: list[int]) -> list[Fraction]:
    """Each filter's share of all removals: the least-squares fit of a sum of shares to the removals of all coalitions.

    Coalitions weigh by the Shapley kernel, and the shares must add up to what all filters remove together. The
    normal equations, with one multiplier for that condition, are solved in rationals.
    """
    n = len(removed).bit_length() - 1
    matrix = [[Fraction(0)] * (n + 1) for _ in range(n + 1)]
    right = [Fraction(0)] * n + [Fraction(int(removed[-1]))]
    for coalition in range(1, len(removed) - 1):
        members = [i for i in range(n) if coalition >> i & 1]
        weight = Fraction(n - 1, comb(n, len(members)) * len(members) * (n - len(members)))
        for i in members:
            right[i] += weight * int(removed[coalition])
            for j in members:
                matrix[i][j] += weight
    for i in range(n):
        matrix[i][n] = matrix[n][i] = Fraction(1)
    return solve(matrix, right)[:n]


def steps_of_all_orders(removed: list[int], good: list[int], toxic: list[int], total: int, names: str) -> list[tuple]:
    """One row for each step of each order: counts are differences between the coalitions before and after it."""
    shares = [int(factorial(len(names)) * share) for share in shapley_values(removed)]
    everything, rows = len(removed) - 1, []
    for order in permutations(range(len(names))):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            here = removed[after] - removed[before]
            rows.append(("".join(names[j] for j in order), step, total - removed[after], here, removed[1 << i] - here,
                         removed[everything] - removed[everything ^ 1 << i], good[after] - good[before],
                         toxic[after] - toxic[before], shares[i]))
            before = after
    return rows


def audit_filters(profile: DataFrame, names: str = "ABCDE") -> DataFrame:
    """What each filter removes at each step of every order, for each part of ``profile``.

    ``kept`` documents are left after the step, ``removed`` fall in it, ``redundant`` ones fail its filter but had
    fallen earlier, and ``unique_fails`` fail no other filter. ``good_lost`` and ``toxic_lost`` split the removals by
    label. ``shapley`` is the sum of the filter's removals over all orders. An empty profile gives no rows.
    """
    columns = ["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in batch.itertuples():
                counts = [[int(n) for n in table] for table in (part.docs, part.good, part.toxic)]
                steps = pd.DataFrame(steps_of_all_orders(*counts, int(part.total), names), columns=columns)
                steps.insert(0, "part", part.part)
                yield steps

    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} bigint" for c in columns[2:])
    return removed_by_coalitions(profile, len(names)).mapInPandas(expand, schema)
