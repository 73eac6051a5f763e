"""Invariants of a whole ingest run over the test tables."""

from __future__ import annotations

from pyspark.sql import functions as F
from archivum.plans.ingest import STAGES, IngestRun
from archivum.sources.tables import Tables


def _run(spark, root):
    return IngestRun(Tables(spark, root))


def test_one_outcome_per_package(spark, small, odd):
    for root in (small, odd):
        run = _run(spark, root)
        out = run.outcomes
        ids = Tables(spark, root).packages.select("identifier").distinct().count()
        assert out.count() == ids == out.select("package_id").distinct().count()
        bad = out.where(~F.col("outcome").isin("SUCCESS", "FAILURE")
                        | ((F.col("outcome") == "FAILURE") != F.col("stage").isin(*STAGES))).count()
        assert bad == 0


def test_numbers_and_uris_unique_and_gap_free(spark, medium):
    run = _run(spark, medium)
    nums = [r["seq"] for r in run.numbered_accessions.collect()]
    assert nums == [] or sorted(nums) == list(range(min(nums), min(nums) + len(nums)))
    for df, col in [(run.archival_object_uris, "uri_n"), (run.digital_objects, "uri_n")]:
        ns = sorted(r[0] for r in df.select(col).collect())
        assert ns == list(range(ns[0], ns[0] + len(ns)))
    agents = run.agent_resolution.where(F.col("tier") == "new")
    assert agents.count() == agents.select("agent_uri").distinct().count()


def test_shared_records_created_once(spark, medium):
    run = _run(spark, medium)
    for df, key in [(run.accession_records, "akey"), (run.group_records, "akey"),
                    (run.new_agent_records, "agent_uri")]:
        assert df.count() == df.select(key).distinct().count()


def test_no_python_udf_or_cartesian_product_in_stage_plans(spark, small):
    run = _run(spark, small)
    for df in [run.stages, run.accession_records, run.component_records, run.digital_object_records,
               run.events, run.updated_components]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_result_does_not_depend_on_partitioning(spark, small):
    a = {tuple(r) for r in _run(spark, small).outcomes.collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {tuple(r) for r in _run(spark, small).outcomes.collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_events_two_per_package_with_dedup_ids(spark, small):
    ev = _run(spark, small).events
    per = ev.groupBy("package_id").agg(F.count(F.lit(1)).alias("n"), F.collect_set("seq").alias("s"))
    assert per.where((F.col("n") != 2) | (F.size("s") != 2)).count() == 0
    assert ev.select("dedup_id").distinct().count() == ev.count()
