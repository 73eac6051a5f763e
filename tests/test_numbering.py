"""Gap-free numbering without a single-task window: equal to a brute-force row_number, whatever the
partitioning of the input."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from archivum.operators.numbering import accession_high_water, sequence_numbers


def test_sequence_numbers_equal_row_number(spark):
    rows = [(i % 3, f"k{(i * 7919) % 1000:04d}") for i in range(1000)]
    df = spark.createDataFrame(rows, "g int, k string").repartition(13)
    got = {(r["g"], r["k"]): r["n"] for r in sequence_numbers(df, ["k"], group_cols=["g"], name="n").collect()}
    w = Window.partitionBy("g").orderBy("k")
    want = {(r["g"], r["k"]): r["n"] for r in df.withColumn("n", F.row_number().over(w)).collect()}
    assert got == want
    for g in range(3):
        ns = sorted(n for (gg, _), n in got.items() if gg == g)
        assert ns == list(range(1, len(ns) + 1))


def test_sequence_numbers_do_not_depend_on_partitions(spark):
    df = spark.range(500).select(F.format_string("id%05d", "id").alias("k"))
    a = {r["k"]: r["n"] for r in sequence_numbers(df.repartition(1), ["k"], name="n").collect()}
    b = {r["k"]: r["n"] for r in sequence_numbers(df.repartition(17), ["k"], name="n").collect()}
    assert a == b and sorted(a.values()) == list(range(1, 501))


def test_high_water_numeric_and_filtered(spark):
    # Made-up catalog identifiers, including malformed ones the high-water mark must ignore.
    ids = ["2024-999", "2024-1000", "2024-0012", "2021-014a", "TEMP-12", None, "2023-5"]
    df = spark.createDataFrame([(f"/repositories/2/accessions/{i}", v, "t", None) for i, v in enumerate(ids)],
                               "uri string, identifier string, title string, system_mtime timestamp")
    got = {r["year"]: (r["high_water"], r["identifiers"]) for r in accession_high_water(df).collect()}
    assert got == {2024: (1000, 3), 2023: (5, 1)}


def test_sequence_numbers_keep_rows_of_a_null_group(spark):
    rows = [(None if i % 4 == 0 else f"g{i % 2}", f"k{i:03d}") for i in range(200)]
    df = spark.createDataFrame(rows, "g string, k string").repartition(7)
    out = sequence_numbers(df, ["k"], group_cols=["g"], name="n").collect()
    assert len(out) == 200
    by_group: dict = {}
    for r in out:
        by_group.setdefault(r["g"], []).append((r["k"], r["n"]))
    for pairs in by_group.values():
        pairs.sort()
        assert [n for _, n in pairs] == list(range(1, len(pairs) + 1))
    assert len(by_group[None]) == 50
