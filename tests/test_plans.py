"""Plan checks: pushdown, no cartesian products, Python only where intended."""

import os

from learnlens.plans import practice, report, tutoring


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_action_counts_plan(spark, data_root):
    df = practice.action_counts_per_test(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_scan_prunes_columns(spark, data_root):
    df = report.avg_score_by_grade(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<problem_id:string,score:int>" in plan
    assert "problem_skill_description" not in plan


def test_python_only_for_p_values(spark, data_root):
    plan = _plan(tutoring.tutoring_effect(spark, os.path.join(data_root, "sf0.001")))
    # One evaluation per branch of the per-grade / total union, both over aggregated rows.
    assert plan.count("ArrowEvalPython") <= 2
    assert "CartesianProduct" not in plan
