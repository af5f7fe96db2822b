"""Plan shape of the batch jobs: no Python evaluation, filters and columns pushed to the scan."""

from __future__ import annotations

import time

import pytest

from voltline.plans import allowlist, averages, validation
from voltline.plans.common import materialize, readings as distinct_readings, write_lines


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    averages.hopping_average_no_drop, averages.no_grace_average,
    averages.average_revisions, validation.allowed_readings_asof, allowlist.latest_allow_table,
    allowlist.allow_membership_intervals,
])
def test_no_python_in_batch_plans(spark, small_tables, job):
    plan = physical_plan(job(spark, small_tables))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan and "MapInPandas" not in plan


def test_scan_reads_only_needed_columns(spark, small_tables):
    plan = physical_plan(allowlist.latest_allow_table(spark, small_tables))
    assert "ReadSchema: struct<part_id:int,seq:bigint,ts:timestamp,key:string,value:string>" in plan
    assert "PushedFilters: [IsNotNull(key)]" in plan


def test_backfill_average_has_partial_aggregation(spark, small_tables):
    plan = physical_plan(averages.hopping_average_no_drop(spark, small_tables))
    assert "partial_avg" in plan and "Generate explode" in plan
    assert plan.index("partial_avg") > plan.index("Exchange hashpartitioning(key")


def test_logs_are_compressed(spark, scratch_dir):
    write_lines(spark.createDataFrame([("one",), ("two",)], "line string"), f"{scratch_dir}/log")
    assert all(name.endswith(".txt.gz") for name in spark.read.text(f"{scratch_dir}/log").inputFiles())
    assert sorted(r.value for r in spark.read.text(f"{scratch_dir}/log").collect()) == ["one", "two"]


def test_records_of_a_large_topic_are_dealt_out_before_copies_are_removed(spark, scratch_dir):
    # Readings made up for the test, each stored twice.
    rows = spark.range(400).selectExpr("0 AS part_id", "id div 2 AS seq", "timestamp_seconds(id div 2) AS ts", "'a' AS key",
                                       """'{"id":"a","temperature":1.5,"voltage":3.5}' AS value""")
    rows.write.parquet(f"{scratch_dir}/sensor_topic.parquet")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    try:
        found = distinct_readings(spark, scratch_dir)
        plan = physical_plan(found)
        assert 0 < plan.rindex("HashAggregate") < plan.index("REPARTITION_BY_NUM")  # none where the topic is read
        assert found.count() == 200
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")


def test_written_tables_leave_no_shuffle_files(spark, scratch_dir):
    def shuffled() -> set[str]:
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}

    before = shuffled()
    written = materialize(spark.range(1000).repartition(4, "id"), f"{scratch_dir}/rows")
    end = time.monotonic() + 20  # files are removed in the background
    while shuffled() - before and time.monotonic() < end:
        time.sleep(0.1)
    assert not shuffled() - before
    assert written.count() == 1000
