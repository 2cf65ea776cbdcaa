"""Datasets behind the curator's dashboard: wide tables, rollups and counters.

The task catalogue has a fixed size (it does not grow with students), so it
is broadcast wherever attempts are looked up in it; student-sized tables are
left to the planner, which broadcasts them only when their measured size is
below the broadcast threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import (
    TERM_WEEKS,
    clean_status,
    full_name,
    is_success,
    term_week,
)
from cohortlens.operators.clean import LATEST_ATTEMPTS_CTE, broadcast_if_small, fits, known_ids
from cohortlens.operators.difficulty import task_complexity, user_task_complexity

COURSE = ["module_name", "course_name"]
ENROLMENT = ["user_id", "module_name", "course_name"]


def _catalogue(tasks: DataFrame, *columns: str) -> DataFrame:
    return broadcast_if_small(tasks.select("task_id", *columns))


def _with_untried(rows: DataFrame, tasks: DataFrame, task_cols: Sequence[str]) -> DataFrame:
    """``rows`` plus one NULL-padded row per catalogue task with no row in ``rows``.

    The tried task ids are those of ``rows``, which were inner-joined to the
    catalogue, so they are at most the catalogue; when the catalogue is
    proven small they are broadcast as well.
    """
    catalogue = tasks.select("task_id", *task_cols)
    tried = rows.select("task_id").distinct()
    if fits(catalogue):
        tried = F.broadcast(tried)
    return rows.unionByName(catalogue.join(tried, "task_id", "left_anti"), allowMissingColumns=True)


def attempt_details(students: DataFrame, tasks: DataFrame, attempts: DataFrame) -> DataFrame:
    """Every attempt by a known student on a catalogue task, with both sides' details,
    plus one NULL-padded row per catalogue task that no known student tried.

    The padded rows come from an anti join against the tried task ids, which
    are at most the catalogue, instead of an outer join that would keep the
    attempts from being streamed past a broadcast catalogue.
    """
    task_cols = ("task_name", "module_name", "course_name")
    known = attempts.join(students.select("user_id", "first_name", "last_name", "user_email"), "user_id")
    detailed = known.join(_catalogue(tasks, *task_cols), "task_id").select(
        "user_id", "first_name", "last_name", "user_email", "task_id", *task_cols,
        "attempt_number", clean_status().alias("attempt_status"),
    )
    return _with_untried(detailed, tasks, task_cols)


def student_performance(students: DataFrame, tasks: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per known student and catalogue task: first-success number, with names;
    plus one padded row per catalogue task without such a pair.

    Scores are aggregated before the name lookup, so the join sees one row
    per pair, and namesakes stay apart because pairs are keyed by user_id.
    """
    task_cols = ("module_name", "course_name", "task_name")
    scores = user_task_complexity(attempts).join(_catalogue(tasks, *task_cols), "task_id")
    named = scores.join(students.select("user_id", full_name().alias("user_name")), "user_id")
    rows = named.select("user_name", *task_cols, "complexity_for_user", "task_id")
    return _with_untried(rows, tasks, task_cols).select("user_name", *task_cols, "complexity_for_user")


def selection_rollup(
    courses: DataFrame,
    modules: Sequence[str] | None = None,
    course_names: Sequence[str] | None = None,
    users: Sequence[str] | None = None,
    by: Sequence[str] = ("module_name",),
    means: Sequence[str] = ("progress", "involvement", "feedback"),
    sums: Sequence[str] = (),
) -> DataFrame:
    """The dashboard's selection rule: filter base rows, then aggregate them.

    Means (``avg_<column>``) and sums (``total_<column>``) are taken over the
    selected distinct enrolment rows (NULLs skipped), never over per-course
    means. The filter is applied before the aggregation so it reaches the
    scan.
    """
    rows = courses
    if modules is not None:
        rows = rows.where(F.col("module_name").isin(*modules))
    if course_names is not None:
        rows = rows.where(F.col("course_name").isin(*course_names))
    if users is not None:
        rows = rows.where(F.col("user_id").isin(*users))
    rows = rows.dropDuplicates()
    names = {"feedback": "avg_feedback", "progress": "avg_progress", "involvement": "avg_involvement"}
    return rows.groupBy(*by).agg(
        *[F.avg(m).alias(names.get(m, f"avg_{m}")) for m in means],
        *[F.sum(c).alias(f"total_{c}") for c in sums],
        F.count(F.lit(1)).alias("enrolments"),
    )


def student_contacts(students: DataFrame, courses: DataFrame, module: str | None = "Foundations") -> DataFrame:
    """Contacts of the students with an enrolment in ``module`` (any module if None)."""
    chosen = courses if module is None else courses.where(F.col("module_name") == module)
    selected = chosen.select("user_id").distinct()
    return students.join(selected, "user_id", "left_semi").select(
        "user_id", full_name().alias("student_name"), "user_email"
    )


def student_requests(students: DataFrame, communication_log: DataFrame) -> DataFrame:
    """Every request to the curator with the sender's name and email, as stored."""
    senders = students.select("user_id", full_name().alias("student_name"), "user_email")
    return communication_log.join(senders, "user_id", "left").select(
        "user_id", "student_name", "user_email", "module_name", "course_name", "message", "sent_at"
    )


def course_quality(courses: DataFrame, by: Sequence[str] = COURSE) -> DataFrame:
    """Mean involvement and satisfaction and the number of enrolments per group."""
    return courses.dropDuplicates().groupBy(*by).agg(
        F.avg("involvement").alias("avg_involvement"),
        F.avg("feedback").alias("avg_satisfaction"),
        F.count(F.lit(1)).alias("enrolments"),
    )


def task_attempt_totals(students: DataFrame, tasks: DataFrame, attempts: DataFrame,
                        by: Sequence[str] = COURSE) -> DataFrame:
    """Per group of ``by`` (a catalogue course by default, ``()`` for all):
    number of tasks and of attempts by known students."""
    per_task = (
        attempts.join(known_ids(students, "user_id"), "user_id", "left_semi")
        .groupBy("task_id").agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        tasks.select("task_id", *COURSE)
        .join(per_task, "task_id", "left")
        .groupBy(*by)
        .agg(F.count_distinct("task_id").alias("task_count"),
             F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("attempt_count"))
    )


def course_summary(tasks: DataFrame, attempts: DataFrame, courses: DataFrame, mentor_contacts: DataFrame) -> DataFrame:
    """One row per catalogue course with its task, attempt, difficulty,
    enrolment, involvement, satisfaction and mentor-meeting figures."""
    per_task = attempts.groupBy("task_id").agg(F.count(F.lit(1)).alias("n"))
    scored = (
        tasks.select("task_id", *COURSE)
        .join(per_task, "task_id", "left")
        .join(task_complexity(attempts), "task_id", "left")
    )
    task_side = scored.groupBy(*COURSE).agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count("n").alias("tried_tasks"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("attempts"),
        F.avg("complexity").alias("mean_complexity"),
    )
    enrol = courses.dropDuplicates().groupBy(*COURSE).agg(
        F.count_distinct("user_id").alias("students"),
        F.avg("involvement").alias("avg_involvement"),
        F.avg("feedback").alias("avg_satisfaction"),
    )
    meetings = mentor_contacts.dropDuplicates().groupBy(*COURSE).agg(
        F.sum("communication_freq").alias("mentor_contacts")
    )
    return (
        task_side.join(enrol, COURSE, "left")
        .join(meetings, COURSE, "left")
        .select(
            *COURSE, "tasks", "tried_tasks", "attempts", "mean_complexity",
            F.coalesce("students", F.lit(0)).cast("bigint").alias("students"),
            "avg_involvement", "avg_satisfaction",
            F.coalesce("mentor_contacts", F.lit(0)).cast("bigint").alias("mentor_contacts"),
        )
    )


def student_course_card(
    students: DataFrame, tasks: DataFrame, attempts: DataFrame, courses: DataFrame,
    progress_deltas: DataFrame, mentor_contacts: DataFrame,
) -> DataFrame:
    """Per distinct enrolment: levels, progress to date, tasks tried and solved, meetings.

    Each fact table is aggregated to one row per enrolment before the joins,
    which are then all on the enrolment key.
    """
    enrolments = courses.dropDuplicates()
    pairs = attempts.groupBy("user_id", "task_id").agg(F.max(is_success().cast("int")).alias("solved"))
    per_course = pairs.join(_catalogue(tasks, *COURSE), "task_id").groupBy(*ENROLMENT).agg(
        F.count(F.lit(1)).alias("tasks_tried"),
        F.sum("solved").cast("bigint").alias("tasks_solved"),
    )
    progress = progress_deltas.dropDuplicates().groupBy(*ENROLMENT).agg(
        F.sum("progress_delta").alias("progress_to_date")
    )
    meetings = mentor_contacts.dropDuplicates().groupBy(*ENROLMENT).agg(
        F.sum("communication_freq").alias("mentor_meetings")
    )
    names = students.select("user_id", full_name().alias("student_name"))
    return (
        enrolments.join(names, "user_id", "left")
        .join(progress, ENROLMENT, "left")
        .join(per_course, ENROLMENT, "left")
        .join(meetings, ENROLMENT, "left")
        .select(
            *ENROLMENT, "student_name", "involvement", "feedback", "progress_to_date",
            F.coalesce("tasks_tried", F.lit(0)).cast("bigint").alias("tasks_tried"),
            F.coalesce("tasks_solved", F.lit(0)).cast("bigint").alias("tasks_solved"),
            F.coalesce("mentor_meetings", F.lit(0)).cast("bigint").alias("mentor_meetings"),
        )
    )


def _term_attempts(tasks: DataFrame, attempts: DataFrame) -> DataFrame:
    """Attempts on catalogue tasks in term weeks 1..12, with course and week."""
    weeks = attempts.withColumn("week", term_week("submitted_at")).where(F.col("week").between(1, TERM_WEEKS))
    return weeks.join(_catalogue(tasks, *COURSE), "task_id")


def weekly_attempt_activity(tasks: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per course and term week: attempts, distinct active students and successes."""
    return _term_attempts(tasks, attempts).groupBy(*COURSE, "week").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("user_id").alias("active_students"),
        F.count_if(is_success()).alias("successes"),
    )


def approx_active_students(tasks: DataFrame, attempts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per course and term week: a HyperLogLog estimate of distinct active students.

    Mergeable sketches avoid the shuffle of (course, week, user) triples that
    an exact distinct count needs.
    """
    return _term_attempts(tasks, attempts).groupBy(*COURSE, "week").agg(
        F.approx_count_distinct("user_id", rsd).alias("active_students")
    )


def cohort_progress_summary(students: DataFrame, courses: DataFrame, threshold: float = 0.65) -> DataFrame:
    """Per study cohort: size, enrolments, mean progress and involvement, low-involvement count."""
    sizes = students.groupBy("cohort").agg(F.count(F.lit(1)).alias("students"))
    enrol = courses.dropDuplicates().join(students.select("user_id", "cohort"), "user_id").groupBy("cohort").agg(
        F.count(F.lit(1)).alias("enrolments"),
        F.avg("progress").alias("avg_progress"),
        F.avg("involvement").alias("avg_involvement"),
        F.count_if(F.col("involvement") < F.lit(threshold)).alias("low_involvement"),
    )
    return sizes.join(enrol, "cohort", "left").select(
        "cohort", "students",
        F.coalesce("enrolments", F.lit(0)).cast("bigint").alias("enrolments"),
        "avg_progress", "avg_involvement",
        F.coalesce("low_involvement", F.lit(0)).cast("bigint").alias("low_involvement"),
    )


def request_topic(message: str = "message") -> F.Column:
    """A request's text with white space collapsed and trimmed, lower-cased."""
    collapsed = F.regexp_replace(F.col(message), r"[ \t\n\r\f\x0B]+", " ")
    return F.lower(F.regexp_replace(collapsed, r"^ | $", ""))


def requests_by_topic(communication_log: DataFrame) -> DataFrame:
    """How often each request text comes up per course; empty texts left out."""
    topics = communication_log.select(*COURSE, request_topic().alias("topic")).where(F.col("topic") != "")
    return topics.groupBy(*COURSE, "topic").agg(F.count(F.lit(1)).alias("requests"))


def repeated_requests(students: DataFrame, communication_log: DataFrame) -> DataFrame:
    """Requests a student sent more than once in a course, so the curator can answer them first.

    Texts are compared as topics (``request_topic``); a request counts once
    per distinct send time, so a re-delivered copy is not a repeat. Empty
    texts are left out. Names are joined after the aggregation, on one row
    per repeated request.
    """
    topics = communication_log.select(
        "user_id", *COURSE, request_topic().alias("topic"), "sent_at"
    ).where(F.col("topic") != "")
    repeated = topics.groupBy("user_id", *COURSE, "topic").agg(
        F.count_distinct("sent_at").alias("times_sent"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
    ).where(F.col("times_sent") >= 2)
    names = students.select("user_id", full_name().alias("student_name"))
    return repeated.join(names, "user_id", "left").select(
        "user_id", "student_name", *COURSE, "topic", "times_sent", "first_sent_at", "last_sent_at"
    )




# Reference SQL (DuckDB) over the raw tables, used to test the operators above.
_TERM_WEEK = "CAST(floor((epoch_us(submitted_at) - epoch_us(TIMESTAMPTZ '2026-09-07 00:00:00+00')) / 604800000000) AS BIGINT) + 1"

ATTEMPT_DETAILS_SQL = "WITH " + LATEST_ATTEMPTS_CTE + """,
d AS (
    SELECT s.user_id, s.first_name, s.last_name, s.user_email, t.task_id, t.task_name, t.module_name,
           t.course_name, l.attempt_number, lower(trim(l.attempt_status)) AS attempt_status
    FROM latest l JOIN students s ON l.user_id = s.user_id JOIN tasks t ON l.task_id = t.task_id
)
SELECT * FROM d
UNION ALL
SELECT NULL, NULL, NULL, NULL, task_id, task_name, module_name, course_name, NULL, NULL
FROM tasks WHERE task_id NOT IN (SELECT task_id FROM d)"""

STUDENT_PERFORMANCE_SQL = "WITH " + LATEST_ATTEMPTS_CTE + """,
p AS (
    SELECT l.user_id, l.task_id,
           min(CASE WHEN lower(trim(l.attempt_status)) = 'success' THEN l.attempt_number ELSE 10 END) AS c
    FROM latest l WHERE l.user_id IN (SELECT user_id FROM students) AND l.task_id IN (SELECT task_id FROM tasks)
    GROUP BY l.user_id, l.task_id
)
SELECT s.first_name || ' ' || s.last_name AS user_name, t.module_name, t.course_name, t.task_name,
       CAST(p.c AS BIGINT) AS complexity_for_user
FROM tasks t LEFT JOIN p ON p.task_id = t.task_id LEFT JOIN students s ON p.user_id = s.user_id"""

SELECTION_ROLLUP_SQL = """
SELECT module_name, avg(progress) AS avg_progress, avg(involvement) AS avg_involvement,
       avg(feedback) AS avg_feedback, count(*) AS enrolments
FROM (SELECT DISTINCT * FROM courses)
WHERE module_name IN ('Foundations', 'Modelling') AND course_name IN ('Theory', 'Project')
GROUP BY module_name"""

STUDENT_CONTACTS_SQL = """
SELECT user_id, first_name || ' ' || last_name AS student_name, user_email FROM students
WHERE user_id IN (SELECT user_id FROM courses WHERE module_name = 'Foundations')"""

STUDENT_REQUESTS_SQL = """
SELECT c.user_id, s.first_name || ' ' || s.last_name AS student_name, s.user_email, c.module_name,
       c.course_name, c.message, c.sent_at
FROM communication_log c LEFT JOIN students s ON c.user_id = s.user_id"""

COURSE_QUALITY_SQL = """
SELECT module_name, course_name, avg(involvement) AS avg_involvement, avg(feedback) AS avg_satisfaction,
       count(*) AS enrolments
FROM (SELECT DISTINCT * FROM courses) GROUP BY module_name, course_name"""

TASK_ATTEMPT_TOTALS_SQL = "WITH " + LATEST_ATTEMPTS_CTE + """
SELECT t.module_name, t.course_name, count(DISTINCT t.task_id) AS task_count,
       CAST(count(l.task_id) AS BIGINT) AS attempt_count
FROM tasks t LEFT JOIN (SELECT * FROM latest WHERE user_id IN (SELECT user_id FROM students)) l
  ON l.task_id = t.task_id
GROUP BY t.module_name, t.course_name"""

COURSE_SUMMARY_SQL = "WITH " + LATEST_ATTEMPTS_CTE + """,
scores AS (
    SELECT task_id, user_id,
           min(CASE WHEN lower(trim(attempt_status)) = 'success' THEN attempt_number ELSE 10 END) AS score
    FROM latest GROUP BY ALL
),
tc AS (SELECT task_id, avg(score) AS complexity FROM scores GROUP BY task_id),
pt AS (SELECT task_id, count(*) AS n FROM latest GROUP BY task_id),
ts AS (
    SELECT t.module_name, t.course_name, count(*) AS tasks, count(pt.n) AS tried_tasks,
           CAST(coalesce(sum(pt.n), 0) AS BIGINT) AS attempts, avg(tc.complexity) AS mean_complexity
    FROM tasks t LEFT JOIN pt ON pt.task_id = t.task_id LEFT JOIN tc ON tc.task_id = t.task_id
    GROUP BY ALL
),
en AS (
    SELECT module_name, course_name, count(DISTINCT user_id) AS students, avg(involvement) AS avg_involvement,
           avg(feedback) AS avg_satisfaction
    FROM (SELECT DISTINCT * FROM courses) GROUP BY ALL
),
mc AS (SELECT module_name, course_name, sum(communication_freq) AS m FROM (SELECT DISTINCT * FROM mentor_contacts)
       GROUP BY ALL)
SELECT ts.module_name, ts.course_name, ts.tasks, ts.tried_tasks, ts.attempts, ts.mean_complexity,
       CAST(coalesce(en.students, 0) AS BIGINT) AS students, en.avg_involvement, en.avg_satisfaction,
       CAST(coalesce(mc.m, 0) AS BIGINT) AS mentor_contacts
FROM ts LEFT JOIN en USING (module_name, course_name) LEFT JOIN mc USING (module_name, course_name)"""

STUDENT_COURSE_CARD_SQL = "WITH " + LATEST_ATTEMPTS_CTE + """,
pairs AS (
    SELECT l.user_id, t.module_name, t.course_name, l.task_id,
           bool_or(coalesce(lower(trim(l.attempt_status)) = 'success', false)) AS solved
    FROM latest l JOIN tasks t ON l.task_id = t.task_id GROUP BY ALL
),
pc AS (SELECT user_id, module_name, course_name, count(*) AS tried, count(*) FILTER (WHERE solved) AS solved
       FROM pairs GROUP BY ALL),
pr AS (SELECT user_id, module_name, course_name, sum(progress_delta) AS p
       FROM (SELECT DISTINCT * FROM progress_deltas) GROUP BY ALL),
mm AS (SELECT user_id, module_name, course_name, sum(communication_freq) AS m
       FROM (SELECT DISTINCT * FROM mentor_contacts) GROUP BY ALL)
SELECT c.user_id, c.module_name, c.course_name, s.first_name || ' ' || s.last_name AS student_name,
       c.involvement, c.feedback, pr.p AS progress_to_date,
       CAST(coalesce(pc.tried, 0) AS BIGINT) AS tasks_tried, CAST(coalesce(pc.solved, 0) AS BIGINT) AS tasks_solved,
       CAST(coalesce(mm.m, 0) AS BIGINT) AS mentor_meetings
FROM (SELECT DISTINCT * FROM courses) c
LEFT JOIN students s ON c.user_id = s.user_id
LEFT JOIN pr ON pr.user_id = c.user_id AND pr.module_name = c.module_name AND pr.course_name = c.course_name
LEFT JOIN pc ON pc.user_id = c.user_id AND pc.module_name = c.module_name AND pc.course_name = c.course_name
LEFT JOIN mm ON mm.user_id = c.user_id AND mm.module_name = c.module_name AND mm.course_name = c.course_name"""

_TERM_ATTEMPTS = """
SELECT t.module_name, t.course_name, """ + _TERM_WEEK + """ AS week, l.user_id, l.attempt_status
FROM {source} l JOIN tasks t ON l.task_id = t.task_id"""

WEEKLY_ATTEMPT_ACTIVITY_SQL = "WITH " + LATEST_ATTEMPTS_CTE + """,
w AS (""" + _TERM_ATTEMPTS.format(source="latest") + """)
SELECT module_name, course_name, week, count(*) AS attempts, count(DISTINCT user_id) AS active_students,
       count(*) FILTER (WHERE lower(trim(attempt_status)) = 'success') AS successes
FROM w WHERE week BETWEEN 1 AND 12 GROUP BY ALL"""

APPROX_ACTIVE_STUDENTS_SQL = "WITH w AS (" + _TERM_ATTEMPTS.format(source="attempts") + """)
SELECT module_name, course_name, week, count(DISTINCT user_id) AS active_students
FROM w WHERE week BETWEEN 1 AND 12 GROUP BY ALL"""

COHORT_PROGRESS_SUMMARY_SQL = """
WITH c AS (SELECT DISTINCT * FROM courses),
sz AS (SELECT cohort, count(*) AS students FROM students GROUP BY cohort),
en AS (
    SELECT s.cohort, count(*) AS enrolments, avg(c.progress) AS avg_progress, avg(c.involvement) AS avg_involvement,
           count(*) FILTER (WHERE c.involvement < 0.65) AS low_involvement
    FROM c JOIN students s ON c.user_id = s.user_id GROUP BY s.cohort
)
SELECT sz.cohort, sz.students, coalesce(en.enrolments, 0) AS enrolments, en.avg_progress, en.avg_involvement,
       coalesce(en.low_involvement, 0) AS low_involvement
FROM sz LEFT JOIN en USING (cohort)"""

REPEATED_REQUESTS_SQL = """
WITH t AS (
    SELECT user_id, module_name, course_name, sent_at,
           lower(regexp_replace(regexp_replace(message, '[ \\t\\n\\r\\f\\v]+', ' ', 'g'), '^ | $', '', 'g')) AS topic
    FROM communication_log
),
r AS (
    SELECT user_id, module_name, course_name, topic, count(DISTINCT sent_at) AS times_sent,
           min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
    FROM t WHERE topic <> '' GROUP BY ALL HAVING count(DISTINCT sent_at) >= 2
)
SELECT r.user_id, s.first_name || ' ' || s.last_name AS student_name, r.module_name, r.course_name, r.topic,
       r.times_sent, r.first_sent_at, r.last_sent_at
FROM r LEFT JOIN students s ON r.user_id = s.user_id"""

REQUESTS_BY_TOPIC_SQL = """
WITH t AS (
    SELECT module_name, course_name,
           lower(regexp_replace(regexp_replace(message, '[ \\t\\n\\r\\f\\v]+', ' ', 'g'), '^ | $', '', 'g')) AS topic
    FROM communication_log
)
SELECT module_name, course_name, topic, count(*) AS requests FROM t WHERE topic <> '' GROUP BY ALL"""
