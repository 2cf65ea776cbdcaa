"""Small tables built by the tests. All names, ids and texts are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from cohortlens.sources.schemas import ATTEMPTS, COURSES, PROGRESS_DELTAS, STUDENTS, TASKS

T0 = datetime(2026, 9, 8, 9, 0, tzinfo=timezone.utc)


def students(spark, rows):
    """rows: (user_id, first_name, last_name)."""
    return spark.createDataFrame(
        [(u, f, l, f"{u.lower()}@example.com", "cohort-1") for u, f, l in rows], STUDENTS
    )


def tasks(spark, rows, module="Module 1", course="Course 1"):
    """rows: task ids, or (task_id, module, course, feedback)."""
    out = []
    for r in rows:
        if isinstance(r, str):
            out.append((r, f"Task {r}", module, course, None))
        else:
            task_id, m, c, fb = r
            out.append((task_id, f"Task {task_id}", m, c, fb))
    return spark.createDataFrame(out, TASKS)


def attempts(spark, rows):
    """rows: (user_id, task_id, attempt_number, status[, minutes after T0[, received delay minutes]]).

    Each row is its own submission, numbered in order.
    """
    out = []
    for i, r in enumerate(rows):
        user, task, number, status = r[:4]
        minutes = r[4] if len(r) > 4 else i
        delay = r[5] if len(r) > 5 else 1
        sent = T0 + timedelta(minutes=minutes)
        out.append((1000 + i, user, task, number, status, sent, sent + timedelta(minutes=delay)))
    return spark.createDataFrame(out, ATTEMPTS)


def courses(spark, rows):
    """rows: (user_id, module, course, progress, involvement, feedback)."""
    return spark.createDataFrame(rows, COURSES)


def progress_deltas(spark, rows):
    """rows: (user_id, module, course, week label, gain)."""
    return spark.createDataFrame(rows, PROGRESS_DELTAS)


# The small cohort: three active students, one idle, one unknown user.
COHORT_STUDENTS = [("ST001", "Ada", "One"), ("ST002", "Ben", "Two"), ("ST003", "Cy", "Three"), ("ST004", "Di", "Four")]
COHORT_TASKS = ["TK001", "TK002", "TK003"]
COHORT_ATTEMPTS = [
    ("ST001", "TK001", 1, "fail"), ("ST001", "TK001", 2, "error"), ("ST001", "TK001", 3, "fail"),
    ("ST001", "TK001", 4, "fail"),
    ("ST002", "TK001", 1, "fail"), ("ST002", "TK001", 2, "fail"), ("ST002", "TK001", 3, "fail"),
    ("ST002", "TK001", 4, "fail"), ("ST002", "TK001", 5, "success"),
    ("ST003", "TK001", 1, "success"), ("ST003", "TK001", 2, "fail"), ("ST003", "TK001", 3, "success"),
    ("ST001", "TK002", 1, "fail"), ("ST001", "TK002", 2, "fail"), ("ST001", "TK002", 1, "error"),
    ("ST001", "TK002", 2, "fail"),
    ("ST002", "TK002", 1, "fail"),
    ("ST999", "TK002", 1, "success"),
]


def cohort(spark):
    return (
        students(spark, COHORT_STUDENTS),
        tasks(spark, COHORT_TASKS),
        attempts(spark, COHORT_ATTEMPTS),
    )
