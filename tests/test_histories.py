"""Replayed lists, sessions, journeys and solve curves, worked out by hand on rows made up for the test."""

from __future__ import annotations

from datetime import timedelta

import pytest
from builders import T0, attempts, courses, progress_deltas, students

from cohortlens.operators import difficulty, history, progress, sessions
from cohortlens.plans import reports as jobs
from cohortlens.sources.schemas import ATTEMPTS

PEOPLE = [("U1", "Ada", "One"), ("U2", "Ben", "Two"), ("U3", "Cy", "Three")]


def received(spark, *rows):
    """rows: (submission, user, task, number, status, minute of receipt)."""
    at = lambda m: T0 + timedelta(minutes=m)
    return spark.createDataFrame([(i, u, t, n, s, T0, at(m)) for i, u, t, n, s, m in rows], ATTEMPTS)


def minutes(moment):
    return None if moment is None else (moment.replace(tzinfo=T0.tzinfo) - T0) // timedelta(minutes=1)


def test_stuck_stretches_follow_verdicts_taken_back(spark):
    rows = [(i, "U1", "T1", i, "fail", i) for i in (1, 2, 3, 4)]
    rows += [(9, "U1", "T1", 9, " Success", 10), (9, "U1", "T1", 9, "fail", 20), (9, "U1", "T1", 9, "fail", 20)]
    # The fourth submission turns out to belong to another task.
    rows += [(4, "U1", "T2", 4, "fail", 30)]
    rows += [(20 + i, "U2", "T1", i, None, 5) for i in (1, 2, 3, 4)] + [(30 + i, "gone", "T1", i, "fail", 5) for i in (1, 2, 3, 4)]
    # Solved by the row that arrives with the fourth failure, so never stuck.
    rows += [(40 + i, "U3", "T1", i, "fail", i) for i in (1, 2, 3, 4)] + [(50, "U3", "T1", 5, "success", 4)]
    got = history.stuck_history(students(spark, PEOPLE), received(spark, *rows)).collect()
    assert sorted((r.user_id, r.task_id, minutes(r.stuck_from), minutes(r.stuck_until)) for r in got if r.user_id == "U1") == [
        ("U1", "T1", 4, 10), ("U1", "T1", 20, 30)
    ]
    assert [(r.user_id, minutes(r.stuck_from), r.stuck_until) for r in got if r.user_id != "U1"] == [("U2", 5, None)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_open_stretches_are_the_pairs_still_unsolved(spark, data_dir, folder):
    root = str(data_dir / folder)
    still = {(r.user_id, r.task_id) for r in jobs.stuck_attempts_still_unsolved(spark, root).collect()}
    now = {(r.user_id, r.task_id) for r in jobs.stuck_history(spark, root).where("stuck_until IS NULL").collect()}
    assert now == still and still


def test_sessions_end_after_more_than_half_an_hour(spark):
    # 09:00, 09:30, 10:00:  one session; 10:31 opens another; the last two are joined across midnight.
    rows = [("U1", "T1", 1, "fail", 0), ("U1", "T1", 2, "success", 30), ("U1", "T2", 1, "fail", 60), ("U1", "T2", 2, "success", 91)]
    rows += [("U1", "T3", 1, "fail", 15 * 60 - 10), ("U1", "T3", 2, "fail", 15 * 60 + 10), ("U2", "T1", 1, "fail", 0), ("U2", "T1", 2, "fail", 0)]
    got = sessions.study_sessions(attempts(spark, rows)).collect()
    assert sorted((r.user_id, minutes(r.session_start), minutes(r.session_end), r.submissions, r.tasks, r.solved) for r in got) == [
        ("U1", 0, 60, 3, 2, 1), ("U1", 91, 91, 1, 1, 1), ("U1", 890, 910, 2, 1, 0), ("U2", 0, 0, 2, 1, 0)
    ]


def test_giving_up_early_does_not_make_a_task_look_hard(spark):
    # One user solves at once, two give up after one failure, one solves on the third attempt.
    rows = [("U1", "T1", 1, "success"), ("U2", "T1", 1, "fail"), ("U3", "T1", 1, "fail")]
    rows += [("U4", "T1", 1, "fail"), ("U4", "T1", 2, "error"), ("U4", "T1", 3, "success"), ("U4", "T1", 4, "success"), ("U5", "T2", 2, "fail")]
    got = difficulty.task_solve_curve(attempts(spark, rows)).orderBy("attempt_number").collect()
    assert [tuple(r) for r in got] == [("T1", 1, 1, 4, 0.25), ("T1", 3, 1, 1, 1.0)]


def test_no_stage_of_a_journey_exceeds_the_one_before(spark):
    enrolled = courses(spark, [(u, "M", c, 0.5, None, None) for u, c in [("U1", "A"), ("U1", "B"), ("U2", "A"), ("U2", "A"), ("U9", "A")]])
    gains = progress_deltas(spark, [("U1", "M", "A", f"Week {w}", 0.1) for w in range(1, 11)] + [("U2", "M", "A", "Week 1", 1.0), ("U3", "M", "A", "Week 1", 1.0)])
    tried = attempts(spark, [("U1", "T1", 1, "fail"), ("U3", "T1", 1, "fail")])
    (row,) = progress.cohort_journey(students(spark, PEOPLE), enrolled, tried, gains).collect()
    assert tuple(row) == ("cohort-1", 3, 2, 1, 1, 0)
