"""Tables behind the curator's dashboard that are built for free selection.

Each job writes its table as the next version of the one at ``out`` (by default a
fresh folder in the session's shared folder), which readers see all at once, and
returns the rows as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import measures
from cohortlens.operators.clean import latest_submissions
from cohortlens.sources.tables import fresh_output_dir, load_table, load_tables
from cohortlens.sources.versioned import commit, read_version


def _replaced(df: DataFrame, job: str, out: str | None) -> DataFrame:
    target = out or fresh_output_dir(df.sparkSession, job)
    commit(df, target)
    return read_version(df.sparkSession, target, df.schema)


def dashboard_course_measures(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Sums and counts per course, from which any selection's means and totals follow."""
    tasks, attempts, courses, contacts = load_tables(spark, root, "tasks", "attempts", "courses", "mentor_contacts")
    return _replaced(measures.course_measures(tasks, latest_submissions(attempts), courses, contacts), "dashboard_course_measures", out)


def student_weekly_metrics(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each student's progress and mentor meetings week by week."""
    return _replaced(measures.student_weekly_metrics(*load_tables(spark, root, "students", "progress_deltas", "mentor_contacts")), "student_weekly_metrics", out)


def student_selection_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Levels and counts for every name that the dashboard's user can select."""
    students, courses, attempts, contacts = load_tables(spark, root, "students", "courses", "attempts", "mentor_contacts")
    return measures.student_selection_rollup(students, courses, latest_submissions(attempts), contacts)


def active_students_by_selection(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Different active students of any selection, from the stored sketches alone."""
    sketches = measures.active_student_sketches(load_table(spark, root, "tasks"), load_table(spark, root, "attempts"))
    return measures.active_students_by_selection(_replaced(sketches, "active_students", out))
