"""Whole records are shuffled once per output, not once per join."""

from __future__ import annotations

import re

import pytest
from archivum.llm import paragraphs, passages, shingles
from archivum.operators.registry import current_records, whole_records
from archivum.plans import io_jobs
from archivum.sources import store


@pytest.fixture(autouse=True)
def joins_of_large_tables(spark):
    """Plans as they are for tables too large to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def plan(df) -> str:
    return df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def shuffled(df, columns: str = "") -> int:
    """How many shuffles carry a column whose name matches ``columns``."""
    inputs = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]\n", plan(df))
    return sum(bool(re.search(rf"\b({columns})#", i)) for i in inputs) if columns else len(inputs)


def test_current_records_are_joined_where_they_are(spark):
    packages = spark.createDataFrame([("a", "2020-01-01", "old"), ("a", "2021-01-01", "new"), ("b", "2020-01-01", "only")],
                                     "identifier string, modified_time string, title string")
    keys = spark.createDataFrame([("a", 1), ("b", 2)], "identifier string, n int")
    joined = current_records(packages).join(keys, "identifier")
    assert shuffled(joined) == 2
    assert sorted(map(tuple, joined.collect())) == [("a", "2021-01-01", "new", 1), ("b", "2020-01-01", "only", 2)]


def test_whole_records_are_joined_where_they_are(spark):
    records = spark.createDataFrame([(1, "u", "2020-01-01"), (2, "u", "2021-01-01"), (3, "v", "2020-01-01")], "n int, url string, t string")
    keys = spark.createDataFrame([("u", "key")], "url string, k string")
    joined = whole_records(records, keys.select("url"), "t").join(keys, "url")
    assert shuffled(joined, "n|t") == 1
    assert [r.asDict() for r in joined.collect()] == [{"url": "u", "n": 2, "t": "2021-01-01", "k": "key"}]


def test_outputs_are_compressed_well(spark, tmp_path):
    store.write_batch(spark.range(3), str(tmp_path / "t"), "one")
    assert {p.name.split(".", 1)[1] for p in tmp_path.rglob("part-*.parquet")} == {"zstd.parquet"}


def test_replacing_records_shuffles_only_what_it_takes(spark, small, monkeypatch):
    plans, replace = [], store.replace_records

    def seen(target, updates, key):
        plans.append(shuffled(updates, "metadata|bag_it_name|_key"))
        return replace(target, updates, key)

    monkeypatch.setattr(store, "replace_records", seen)
    assert io_jobs.replace_records(spark, small).where("replaced").count() > 0
    assert plans == [0]


def test_lines_are_read_in_one_form_and_stored_without_their_texts(spark, monkeypatch):
    tables, real = {}, paragraphs.materialize

    def seen(df):
        tables.setdefault(",".join(df.columns), plan(df))
        return real(df)

    for module in (paragraphs, passages, shingles):
        monkeypatch.setattr(module, "materialize", seen)
    # Made-up texts: the second line of one document is nearly that of the other.
    line = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, f"first\n{line}"), (2, f"{line}  end"), (3, None)], "doc_id long, text string")
    assert sorted((r.doc_id, r.paragraph) for r in paragraphs.repeated_paragraphs(docs).collect()) == [(1, 1), (2, 0)]
    assert sorted((r.doc_id, r.in_documents) for r in passages.repeated_passages(docs).collect()) == [(1, 2), (2, 2)]
    assert not [columns for columns in tables if "text" in columns.split(",")]
    assert {text.count("regexp_replace(") for columns, text in tables.items() if "regexp_replace(" in text} == {1}
    assert len(re.findall(r"\) Exchange\n", tables["bucket"])) == 1
