"""Table preparation: attempt histories and dense enrolment frames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.clean import broadcast_if_small

EARLIER_STATUS = "fail"


def expand_attempt_history(outcomes: DataFrame, earlier_status: Column | str = EARLIER_STATUS) -> DataFrame:
    """Turn each outcome numbered k into its full history: rows 1..k.

    Row k keeps the outcome's status; earlier rows get ``earlier_status`` (a
    literal or a Column over the outcome's columns). An outcome numbered
    below 1 yields only itself. A generator on each row, with no shuffle.
    """
    k = F.col("attempt_number")
    numbers = F.when(k >= 1, F.sequence(F.lit(1).cast("bigint"), k)).otherwise(F.array(k))
    earlier = F.lit(earlier_status) if isinstance(earlier_status, str) else earlier_status
    expanded = outcomes.select(
        "user_id", "task_id", "attempt_status", k.alias("k"), earlier.alias("earlier"),
        F.explode(numbers).alias("n"),
    )
    return expanded.select(
        "user_id", "task_id", F.col("n").alias("attempt_number"),
        F.when(F.col("n") == F.col("k"), F.col("attempt_status")).otherwise(F.col("earlier")).alias("attempt_status"),
    )


def enrolment_grid(students: DataFrame, tasks: DataFrame) -> DataFrame:
    """Every student paired with every course of the catalogue.

    The output is students x courses by definition. The course list is
    broadcast when a count proves it small, so each student row is paired
    with it where it lies, with no shuffle of the students; a larger list
    falls back to the planner's cartesian product.
    """
    course_keys = tasks.select("module_name", "course_name").distinct()
    return students.select("user_id").crossJoin(broadcast_if_small(course_keys, max_rows=10_000))


# Reference SQL (DuckDB) over the raw tables, used to test the operators above.
ENROLMENT_GRID_SQL = """
SELECT s.user_id, c.module_name, c.course_name
FROM students s, (SELECT DISTINCT module_name, course_name FROM tasks) c"""
