"""Physical plan shape: pushdown, no nested loops, no Python evaluation, no per-key sorts."""

from pyspark.sql import functions as F

from rollcall.operators import admission as A
from rollcall.operators import outcomes as O
from rollcall.operators import reports as R
from rollcall.plans import gate
from rollcall.plans.common import load


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_range_reaches_the_scan(spark, sf001):
    (logs,) = load(spark, sf001, "attendance_logs")
    plan = plan_of(R.days_present(logs, "2026-02-09", "2026-02-15"))
    assert "GreaterThanOrEqual(date_only" in plan and "LessThanOrEqual(date_only" in plan
    assert "ReadSchema: struct<pf:string,date_only:date>" in plan


def test_admission_has_no_nested_loop_or_python(spark, sf001):
    plan = plan_of(gate.scan_admission(spark, sf001))
    for bad in ["NestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"]:
        assert bad not in plan


def test_state_machine_sorts_no_person_day(spark, sf001):
    employees, logs = load(spark, sf001, "employees", "attendance_logs")
    adm = A.admit(gate.decoded_scans(spark, sf001), A.staff_lookup(employees))
    labelled = O.label_scans(adm.where(F.col("reject").isNull()), logs)
    plan = plan_of(labelled)
    assert "Window" not in plan
    assert "EvalPython" not in plan
