"""Plan shape and partition-independence of the profile."""

import re

from pyspark.sql import functions as F

from gridflow.operators import segments
from gridflow.plans import profile as prof
from gridflow.sources import tables as T
from helpers import assert_same


def _inputs(spark, root):
    return [T.read_table(spark, root, n) for n in (T.LEVELS, T.ACCEPTANCES, T.PAIRS)]


def _plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_profile_plan_is_jvm_only_and_has_no_cartesian(spark, data_dir):
    p = prof.balancing_profile(*_inputs(spark, f"{data_dir}/sf0.001"))
    plan = _plan_text(p)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_unit_and_time_filters_reach_the_scan(spark, data_dir):
    levels = T.read_table(spark, f"{data_dir}/sf0.001", T.LEVELS)
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")  # or the list of filters is cut
    sel = segments.select_levels(levels, ["T_QXVB7W-1"], "2020-10-23 00:00:00", "2020-10-24 00:00:00")
    plan = _plan_text(sel.select("unit_id", "from_time"))
    pushed = plan[plan.index("PushedFilters"):]
    assert "EqualTo(unit_id" in pushed and "GreaterThan(from_time" in pushed, plan
    assert "ReadSchema: struct<record_type:string,unit_id:string,from_time:timestamp_ntz>" in plan


def test_profile_shuffles_minutes_only_inside_unit_days(spark, data_dir):
    """Exchanges hash on (unit_id, day), on input keys before the cut, or on
    the unit alone for the one-row-per-unit-day successor table."""
    p = prof.balancing_profile(*_inputs(spark, f"{data_dir}/sf0.001"))
    plan = _plan_text(p)
    keys = re.findall(r"Exchange hashpartitioning\(([^)]*), \d+\)", plan)
    assert keys, plan
    for k in keys:
        names = [re.sub(r"#\d+L?$", "", c.strip()) for c in k.split(",")]
        assert "unit_id" in names, k
        # No exchange keyed on a minute or half-hour: minute rows never move.
        assert "ts" not in names and "hh" not in names, k


def test_result_does_not_depend_on_partitioning(spark, data_dir):
    root = f"{data_dir}/odd"
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = prof.dispatch_volumes(*_inputs(spark, root)).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = prof.dispatch_volumes(*_inputs(spark, root)).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert_same(a, b, ["unit_id", "ts"], tol=1e-9)


def test_a_unit_profile_ignores_other_units(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    lv, ac, pr = _inputs(spark, root)
    unit = lv.groupBy("unit_id").count().orderBy(F.desc("count")).first()["unit_id"]
    alone = prof.dispatch_volumes(
        lv.filter(F.col("unit_id") == unit), ac.filter(F.col("unit_id") == unit),
        pr.filter(F.col("unit_id") == unit),
    ).toPandas()
    full = prof.dispatch_volumes(lv, ac, pr).filter(F.col("unit_id") == unit).toPandas()
    assert_same(alone, full, ["unit_id", "ts"], tol=1e-9)
