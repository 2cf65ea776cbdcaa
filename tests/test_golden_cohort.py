"""Hand-worked results on a small cohort: stuck pairs, scores, tails, wide tables."""

from __future__ import annotations

from fractions import Fraction

import pytest
from builders import attempts, cohort

from cohortlens.operators import difficulty, quality, reports


@pytest.fixture(scope="module")
def tables(spark):
    return cohort(spark)


def test_scores_and_complexity(tables):
    _, _, a = tables
    scores = {(r.user_id, r.task_id): r.complexity_for_user for r in difficulty.user_task_complexity(a).collect()}
    assert scores[("ST001", "TK001")] == 10
    assert scores[("ST002", "TK001")] == 5
    assert scores[("ST003", "TK001")] == 1
    assert scores[("ST002", "TK002")] == 10
    assert scores[("ST999", "TK002")] == 1
    complexity = {r.task_id: r.complexity for r in difficulty.task_complexity(a).collect()}
    assert complexity == pytest.approx({"TK001": float(Fraction(16, 3)), "TK002": 7.0})


def test_tails_with_two_scores(tables):
    _, t, a = tables
    assert difficulty.hardest_tasks(t, a).count() == 0
    assert difficulty.easiest_tasks(t, a).count() == 0
    got = [(r.task, r.task_type, r.rank, r.complexity) for r in difficulty.extreme_tasks(t, a).collect()]
    assert got == [("TK001", "very easy", 2, pytest.approx(16 / 3)), ("TK003", "very easy", 3, None)]


def test_attempt_details_keeps_tasks_not_students(tables):
    s, t, a = tables
    rows = reports.attempt_details(s, t, a).collect()
    assert len(rows) == 18
    assert not any(r.user_id == "ST004" or r.user_id == "ST999" for r in rows)
    padded = [r for r in rows if r.user_id is None]
    assert [(r.task_id, r.attempt_number) for r in padded] == [("TK003", None)]


def test_student_performance_pads_untried_tasks(tables):
    s, t, a = tables
    rows = reports.student_performance(s, t, a).collect()
    assert len(rows) == 6
    assert sorted((r.user_name or "", r.task_name, r.complexity_for_user or 0) for r in rows) == [
        ("", "Task TK003", 0),
        ("Ada One", "Task TK001", 10), ("Ada One", "Task TK002", 10),
        ("Ben Two", "Task TK001", 5), ("Ben Two", "Task TK002", 10),
        ("Cy Three", "Task TK001", 1),
    ]


def test_task_attempt_totals(tables):
    s, t, a = tables
    [row] = reports.task_attempt_totals(s, t, a).collect()
    assert (row.task_count, row.attempt_count) == (3, 17)


def test_solve_rate_by_attempt(tables):
    _, _, a = tables
    got = {(r.task_id, r.attempt_number): (r.solvers, r.users_tried) for r in difficulty.solve_rate_by_attempt(a).collect()}
    assert got == {("TK001", 1): (1, 3), ("TK001", 5): (1, 3), ("TK002", 1): (1, 3)}


def test_sequence_gaps(spark, tables):
    _, _, a = tables
    assert quality.attempt_sequence_gaps(a).count() == 0
    gapped = a.where(~((a.user_id == "ST003") & (a.task_id == "TK001") & (a.attempt_number == 2)))
    got = [(r.user_id, r.task_id, r.missing_attempt) for r in quality.attempt_sequence_gaps(gapped).collect()]
    assert got == [("ST003", "TK001", 2)]


def test_duplicate_keys_and_orphans(tables):
    s, t, a = tables
    dups = {(r.user_id, r.task_id, r.attempt_number): (r.submissions, r.statuses)
            for r in quality.duplicate_attempt_keys(a).collect()}
    assert dups == {("ST001", "TK002", 1): (2, ["error", "fail"]), ("ST001", "TK002", 2): (2, ["fail", "fail"])}
    orphans = [(r.reason, r.missing_id, r.attempts) for r in quality.orphan_attempts(a, s, t).collect()]
    assert orphans == [("unknown_user", "ST999", 1)]
