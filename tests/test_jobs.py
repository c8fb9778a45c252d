"""Whole jobs without reference SQL, checked against their parts or by exact properties."""

import os

import pytest

from learnlens.operators import features as FE
from learnlens.plans import graph, report, tutoring
from learnlens.sources.tables import Tables


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_report_index_matches_tables(spark, small):
    idx = {r.table_name: r.n_rows for r in report.activity_statistics_report(spark, small).collect()}
    assert len(idx) == 10
    for name, n in idx.items():
        assert getattr(report, name)(spark, small).count() == n


def test_wide_tutoring_report_matches_long(spark, small):
    long = {(r.metric, r.grade): r for r in tutoring.tutoring_effect(spark, small).collect()}
    wide = tutoring.tutoring_report_wide(spark, small).collect()
    assert {r.grade for r in wide} == {g for _, g in long}
    for r in wide:
        for m in ("hint_requested", "correct_response"):
            src = long.get((m, r.grade))
            assert r[f"{m}_n_upper"] == (src.n_upper if src else None)
            assert r[f"{m}_mean_lower"] == (src.mean_lower if src else None)


def test_edge_list_counts(spark, small):
    edges = graph.entity_edge_list(spark, small)
    counts = {r.kind: r for r in graph.edge_counts_by_kind(spark, small).collect()}
    assert counts["teacher_class"].n_edges == graph.teacher_class_edges(spark, small).count()
    assert counts["student_class"].n_edges == graph.student_class_edges(spark, small).count()
    assert counts["student_problem"].n_edges == graph.student_problem_edges(spark, small).count()
    assert edges.count() == sum(r.n_edges for r in counts.values())


def test_wide_problem_values_are_joined_last(spark, small):
    t = Tables(spark, small)
    rows = FE.feature_rows(t.training_unit_test_scores, t.evaluation_unit_test_scores, t.assignment_relationships, t.action_logs,
                           t.assignment_details, t.sequence_details, t.problem_details)
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert next(line for line in plan.splitlines() if "Join " in line).count("problem_id#") == 2
