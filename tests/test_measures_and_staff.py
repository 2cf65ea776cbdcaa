"""Figures that add up over any selection, and lists of mentors, on rows made up for the test."""

from __future__ import annotations

from datetime import timedelta

import pytest
from builders import T0, attempts, courses, progress_deltas, students, tasks
from compare import duck, rows_of_duck

from cohortlens.operators import measures, staff
from cohortlens.plans import dashboard
from cohortlens.sources.schemas import COURSE_STAFF, MENTOR_CONTACTS, STAFF, STAFF_CONTACTS

PEOPLE = [("U1", "Ada", "One"), ("U2", "Ada", "One"), ("U3", "Cy", None)]


def meetings(spark, rows):
    """rows: (contact, staff, user, role, hours after T0[, rating]); all in one course."""
    return spark.createDataFrame([(c, s, u, "Module 1", "Course 1", r, T0 + timedelta(hours=h), None if not more else more[0]) for c, s, u, r, h, *more in rows], STAFF_CONTACTS)


def test_added_measures_give_the_mean_over_base_rows(spark):
    catalogue = tasks(spark, [("T1", "M", "A", 4.0), ("T2", "M", "A", None), ("T3", "M", "B", 10.0)])
    tried = attempts(spark, [("U1", "T1", 1, "success"), ("U2", "T1", 1, "fail"), ("U1", "T3", 2, "success"), ("U1", "gone", 1, "fail")])
    enrolled = courses(spark, [("U1", "M", "A", 0.1, 0.5, 4.0), ("U2", "M", "A", 0.3, None, None), ("U1", "M", "B", 0.8, 0.8, 10.0), ("U1", "M", "B", 0.8, 0.8, 10.0), ("U1", "M", "C", 0.2, None, None)])
    met = spark.createDataFrame([("U1", "M", "A", "Week 1", 3)], MENTOR_CONTACTS)
    rows = {r.course_name: r for r in measures.course_measures(catalogue, tried, enrolled, met).collect()}
    assert [(c, rows[c].tasks, rows[c].attempts, rows[c].complexity_sum, rows[c].enrolments, rows[c].mentor_meetings) for c in "ABC"] == [
        ("A", 2, 2, 5.5, 2, 3), ("B", 1, 1, 2.0, 1, 0), ("C", 0, 0, 0.0, 1, 0)
    ]
    total = lambda name: sum(rows[c][name] for c in "AB")
    assert total("progress_sum") / total("enrolments") == pytest.approx((0.1 + 0.3 + 0.8) / 3)
    assert total("involvement_sum") / total("involvement_count") == pytest.approx(0.65)


def test_namesakes_form_one_selection(spark):
    enrolled = courses(spark, [("U1", "M", "A", 0.2, 0.5, None), ("U1", "M", "B", 0.4, None, None), ("U2", "M", "A", 0.9, 0.7, None)])
    met = spark.createDataFrame([("U2", "M", "A", "Week 1", 3)], MENTOR_CONTACTS)
    (row,) = measures.student_selection_rollup(students(spark, PEOPLE), enrolled, attempts(spark, [("U1", "T1", 1, "fail")]), met).collect()
    assert tuple(row) == ("Ada One", 2, 3, pytest.approx(0.5), pytest.approx(0.6), None, 1, 3)


def test_missing_weeks_are_filled(spark):
    gains = progress_deltas(spark, [("U1", "M", "A", "Week 2", 0.2), ("U1", "M", "A", "Week 10", -0.1), ("U1", "M", "A", "Week 3", None)])
    met = spark.createDataFrame([("U9", "M", "A", "Week 1", 3)], MENTOR_CONTACTS)
    rows = measures.student_weekly_metrics(students(spark, PEOPLE), gains, met).orderBy("user_id", "week").collect()
    assert [r.progress for r in rows[:12]] == pytest.approx([0] + [0.2] * 8 + [0.1] * 3) and rows[0].mentor_meetings is None
    assert [(r.student_name, r.progress, r.mentor_meetings) for r in rows[12:14]] == [(None, None, 3), (None, None, 0)]


def test_sketches_count_different_students_within_five_percent(spark, data_dir):
    root = str(data_dir / "sf0.1")
    got = {tuple(r)[:4]: r.active_students for r in dashboard.active_students_by_selection(spark, root).collect()}
    _, rows = rows_of_duck(duck(root), measures.ACTIVE_STUDENTS_BY_SELECTION_SQL)
    exact = {r[:4]: r[4] for r in rows if 1 <= r[2] <= r[3] <= 12}
    assert got.keys() == exact.keys()
    assert sum(abs(got[k] - n) <= 0.05 * n for k, n in exact.items()) >= 0.95 * len(exact)


def test_the_mentor_with_most_meetings_is_called(spark):
    people = spark.createDataFrame([(1, "Mo", "A", "mo@example.com"), (2, "Ed", None, None), (3, "Al", "C", None)], STAFF)
    # Five meetings with someone who left; one delivered twice; a tie that the latest meeting decides.
    log = [(i, 9, "U1", "mentor", i) for i in range(5)] + [(10, 1, "U1", "mentor", 1), (10, 1, "U1", "mentor", 1), (11, 3, "U1", "mentor", 2), (12, 2, "U1", "reviewer", 3, 9.0)]
    tried = attempts(spark, [(u, "T1", i, "fail") for u in ("U1", "U2") for i in (1, 2, 3, 4)])
    rows = staff.mentor_call_list(students(spark, PEOPLE), tasks(spark, ["T1"]), tried, people, meetings(spark, log)).orderBy("user_id").collect()
    assert [(r.user_id, r.staff_id, r.mentor_name) for r in rows] == [("U1", 3, "Al C"), ("U2", None, None)]


def test_directory_and_load_count_each_contact_once(spark):
    people = spark.createDataFrame([(1, "Mo", "A", None), (2, "Ed", "B", None)], STAFF)
    posts = spark.createDataFrame([(1, "Module 1", "Course 1", "mentor"), (2, "Module 1", "Course 1", "reviewer")], COURSE_STAFF)
    log = meetings(spark, [(1, 1, "U1", "mentor", 0), (1, 1, "U1", "mentor", 0), (2, 1, "U2", "mentor", 200), (3, 2, "U1", "reviewer", 1, 8.0), (4, 2, "U1", "reviewer", 2), (5, None, "U1", "mentor", 1)])
    rows = {r.staff_id: r for r in staff.reviewer_directory(people, posts, log).collect()}
    assert [(rows[i].contacts, rows[i].students, rows[i].avg_work_rating) for i in (1, 2)] == [(2, 2, None), (2, 1, 8.0)]
    load = staff.mentor_weekly_load(people, posts, log).orderBy("week").collect()
    assert len(load) == 12 and [(r.week, r.meetings, r.students) for r in load[:3]] == [(1, 1, 1), (2, 1, 1), (3, 0, 0)]
