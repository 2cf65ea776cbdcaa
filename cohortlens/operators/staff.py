"""Mentors and reviewers: who knows a student, who works for a course, and who has too much to do.

Contacts are delivered as a log in which exact repeats occur, so each contact_id
counts once. One mentor can hold a tenth of all meetings: every aggregation
combines on the map side, and joins meet people only after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import TERM_WEEKS, full_name, term_week
from cohortlens.operators.attention import still_unsolved_attempts
from cohortlens.operators.clean import LATEST_ATTEMPTS_CTE, broadcast_if_small, spread
from cohortlens.operators.progress import COURSE, ENROLMENT

MENTOR = "mentor"


def best_known_mentors(staff: DataFrame, staff_contacts: DataFrame) -> DataFrame:
    """Per student and course, the present mentor with the most meetings; then the latest, then the smallest id."""
    meetings = spread(staff_contacts).where(F.col("role") == MENTOR).select("contact_id", "staff_id", *ENROLMENT, "held_at").dropDuplicates(["contact_id"])
    per_mentor = meetings.groupBy(*ENROLMENT, "staff_id").agg(F.count("*").alias("meetings"), F.max("held_at").alias("latest"))
    people = broadcast_if_small(staff.select("staff_id", full_name().alias("mentor_name"), F.col("email").alias("mentor_email")))
    rank = F.struct("meetings", "latest", (-F.col("staff_id")).alias("smallest"))
    best = F.max_by(F.struct("staff_id", "mentor_name", "mentor_email"), rank).alias("best")
    return per_mentor.join(people, "staff_id").groupBy(*ENROLMENT).agg(best).select(*ENROLMENT, "best.*")


def mentor_call_list(students: DataFrame, tasks: DataFrame, attempts: DataFrame, staff: DataFrame, staff_contacts: DataFrame) -> DataFrame:
    """Every student still stuck on a task, with the mentor who knows them best in its course.

    The mentor's columns are NULL where no present mentor has met the student
    there, so that the curator assigns one. attempts holds one row per submission.
    """
    open_pairs = still_unsolved_attempts(students, attempts).select("user_id", "task_id")
    catalogue = broadcast_if_small(tasks.select("task_id", "task_name", *COURSE))
    names = students.select("user_id", full_name().alias("student_name"), "user_email")
    return open_pairs.join(catalogue, "task_id").join(names, "user_id").join(best_known_mentors(staff, staff_contacts), ENROLMENT, "left").select(
        "user_id", "task_id", "student_name", "user_email", "task_name", *COURSE, "staff_id", "mentor_name", "mentor_email"
    )


def reviewer_directory(staff: DataFrame, course_staff: DataFrame, staff_contacts: DataFrame) -> DataFrame:
    """The mentors and reviewers of each course with their contacts and ratings, one row per person, course and role."""
    post = ["staff_id", *COURSE, "role"]
    contacts = spread(staff_contacts).dropDuplicates(["contact_id"]).groupBy(*post, "user_id").agg(
        F.count("*").alias("n"), F.sum("work_rating").alias("ratings"), F.count("work_rating").alias("rated")
    )
    totals = contacts.groupBy(*post).agg(
        F.sum("n").alias("contacts"), F.count("*").alias("students"), (F.sum("ratings") / F.nullif(F.sum("rated"), F.lit(0))).alias("avg_work_rating")
    )
    people = staff.select("staff_id", full_name().alias("staff_name"), "email")
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return course_staff.select(*post).distinct().join(people, "staff_id", "left").join(totals, post, "left").select(
        *post, "staff_name", "email", count("contacts"), (F.coalesce("contacts", F.lit(0)) / TERM_WEEKS).alias("contacts_per_week"), count("students"), "avg_work_rating"
    )


def mentor_weekly_load(staff: DataFrame, course_staff: DataFrame, staff_contacts: DataFrame) -> DataFrame:
    """Meetings and students per mentor and term week, weeks without any included."""
    meetings = spread(staff_contacts).where(F.col("role") == MENTOR).dropDuplicates(["contact_id"])
    per_student = meetings.groupBy("staff_id", term_week("held_at").alias("week"), "user_id").agg(F.count("*").alias("n"))
    load = per_student.groupBy("staff_id", "week").agg(F.sum("n").alias("meetings"), F.count("*").alias("students"))
    mentors = staff.join(course_staff.where(F.col("role") == MENTOR), "staff_id", "left_semi").select("staff_id", full_name().alias("mentor_name"))
    weeks = mentors.withColumn("week", F.explode(F.sequence(F.lit(1), F.lit(TERM_WEEKS)).cast("array<bigint>")))
    return weeks.join(load, ["staff_id", "week"], "left").select(
        "staff_id", "week", "mentor_name", F.coalesce("meetings", F.lit(0)).alias("meetings"), F.coalesce("students", F.lit(0)).alias("students")
    )


# Reference SQL (DuckDB).
MENTOR_CALL_LIST_SQL = f"""
WITH {LATEST_ATTEMPTS_CTE}, open_pairs AS (
    SELECT user_id, task_id FROM latest GROUP BY user_id, task_id
    HAVING count(*) FILTER (attempt_number < 5) >= 4 AND count(*) FILTER (lower(trim(attempt_status)) = 'success') = 0
), known AS (
    SELECT c.user_id, c.module_name, c.course_name, c.staff_id, count(DISTINCT c.contact_id) AS meetings, max(c.held_at) AS latest
    FROM staff_contacts c WHERE c.role = 'mentor' AND c.staff_id IN (SELECT staff_id FROM staff)
    GROUP BY c.user_id, c.module_name, c.course_name, c.staff_id
    QUALIFY row_number() OVER (PARTITION BY user_id, module_name, course_name ORDER BY meetings DESC, latest DESC, staff_id) = 1
)
SELECT p.user_id, p.task_id, s.first_name || ' ' || s.last_name AS student_name, s.user_email, t.task_name, t.module_name,
       t.course_name, k.staff_id, m.first_name || ' ' || m.last_name AS mentor_name, m.email AS mentor_email
FROM open_pairs p JOIN students s ON s.user_id = p.user_id JOIN tasks t ON t.task_id = p.task_id
LEFT JOIN known k ON k.user_id = p.user_id AND k.module_name = t.module_name AND k.course_name = t.course_name
LEFT JOIN staff m ON m.staff_id = k.staff_id"""

REVIEWER_DIRECTORY_SQL = """
WITH contacts AS (SELECT DISTINCT * FROM staff_contacts)
SELECT p.staff_id, p.module_name, p.course_name, p.role, any_value(s.first_name || ' ' || s.last_name) AS staff_name,
       any_value(s.email) AS email, count(c.contact_id) AS contacts, count(c.contact_id) / 12 AS contacts_per_week,
       count(DISTINCT c.user_id) AS students, avg(c.work_rating) AS avg_work_rating
FROM (SELECT DISTINCT * FROM course_staff) p LEFT JOIN staff s ON s.staff_id = p.staff_id
LEFT JOIN contacts c ON (c.staff_id, c.module_name, c.course_name, c.role) = (p.staff_id, p.module_name, p.course_name, p.role)
GROUP BY p.staff_id, p.module_name, p.course_name, p.role"""

MENTOR_WEEKLY_LOAD_SQL = """
WITH meetings AS (
    SELECT DISTINCT contact_id, staff_id, user_id,
           CAST(floor((epoch_us(held_at) - epoch_us(TIMESTAMPTZ '2026-09-07 00:00:00+00')) / 604800000000) AS BIGINT) + 1 AS week
    FROM staff_contacts WHERE role = 'mentor'
)
SELECT s.staff_id, w.week, any_value(s.first_name || ' ' || s.last_name) AS mentor_name,
       count(m.contact_id) AS meetings, count(DISTINCT m.user_id) AS students
FROM staff s CROSS JOIN (SELECT unnest(range(1, 13)) AS week) w LEFT JOIN meetings m ON m.staff_id = s.staff_id AND m.week = w.week
WHERE s.staff_id IN (SELECT staff_id FROM course_staff WHERE role = 'mentor')
GROUP BY s.staff_id, w.week"""
