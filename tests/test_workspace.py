"""Run folders under the shared checkpoint folder, lineage cuts, and scale settings."""

from __future__ import annotations

from tripledger.session import SCALE_SETTINGS, apply_scale_settings
from tripledger.workspace import cut_lineage, new_run_dir, shared_root


def test_run_folders_are_fresh_and_under_the_shared_root(spark):
    root = shared_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = new_run_dir(spark, "x"), new_run_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_cut_lineage_keeps_rows_and_truncates_plan(spark):
    df = spark.range(10).selectExpr("id * 2 AS v").where("v > 4")
    cut = cut_lineage(df)
    assert sorted(r.v for r in cut.collect()) == [6, 8, 10, 12, 14, 16, 18]
    plan = cut._jdf.queryExecution().optimizedPlan().toString()
    assert "LogicalRDD" in plan and "Range" not in plan


def test_scale_settings_apply_and_restore(spark):
    before = {k: spark.conf.get(k, None) for k in [*SCALE_SETTINGS, "spark.sql.shuffle.partitions"]}
    try:
        apply_scale_settings(spark, shuffle_partitions=64)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "64"
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
