"""Figures that still add up after the dashboard's user has made a selection.

Means and numbers of different students can't be averaged or added again. The
dashboard therefore gets sums with their counts, and sketches of student ids that
merge into the sketch of any union.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import TERM_WEEKS, full_name, term_week, week_number
from cohortlens.operators.clean import LATEST_ATTEMPTS_CTE, broadcast_if_small
from cohortlens.operators.difficulty import task_complexity
from cohortlens.operators.progress import COURSE, ENROLMENT

#: A sketch has 2 to this power cells; its usual error is then about 1 %.
SKETCH_POWER = 13


def course_measures(tasks: DataFrame, attempts: DataFrame, courses: DataFrame, mentor_contacts: DataFrame) -> DataFrame:
    """Per course, sums and counts of its tasks, attempts, enrolments and meetings.

    For any set of courses, the added sums divided by the added counts are the
    mean over the base rows. attempts holds one row per submission.
    """
    tried = attempts.groupBy("task_id").agg(F.count("*").alias("n"))
    task_side = tasks.join(tried, "task_id", "left").join(task_complexity(attempts), "task_id", "left").groupBy(*COURSE).agg(
        F.count("*").alias("tasks"), F.sum("student_feedback").alias("rating_sum"), F.count("student_feedback").alias("rating_count"),
        F.sum("n").alias("attempts"), F.sum("complexity").alias("complexity_sum"), F.count("complexity").alias("complexity_count"),
    )
    enrolment_side = courses.dropDuplicates().groupBy(*COURSE).agg(
        F.count("*").alias("enrolments"), F.sum("progress").alias("progress_sum"),
        F.sum("involvement").alias("involvement_sum"), F.count("involvement").alias("involvement_count"),
        F.sum("feedback").alias("satisfaction_sum"), F.count("feedback").alias("satisfaction_count"),
    )
    meetings = mentor_contacts.dropDuplicates().groupBy(*COURSE).agg(F.sum("communication_freq").alias("mentor_meetings"))
    joined = task_side.join(enrolment_side, COURSE, "full").join(meetings, COURSE, "left")
    return joined.na.fill(0)


def student_weekly_metrics(students: DataFrame, progress_deltas: DataFrame, mentor_contacts: DataFrame) -> DataFrame:
    """Each enrolment's gain, progress to date and mentor meetings in every term week.

    A measure is NULL in all weeks for an enrolment that its table doesn't have. Each
    table is gathered to one row per enrolment, with an entry for each reported week, so
    filling the weeks needs no further join.
    """
    def by_week(table: DataFrame, value: str, name: str) -> DataFrame:
        weekly = table.dropDuplicates().groupBy(*ENROLMENT, week_number().alias("week")).agg(F.sum(value).alias("value"))
        entries = F.collect_list(F.when(F.col("week").isNotNull(), F.struct("week", "value")))
        return weekly.groupBy(*ENROLMENT).agg(F.map_from_entries(entries).alias(name))

    gains, meetings = by_week(progress_deltas, "progress_delta", "gains"), by_week(mentor_contacts, "communication_freq", "meetings")
    names = students.select("user_id", full_name().alias("student_name"))
    weeks = F.sequence(F.lit(1), F.lit(TERM_WEEKS)).cast("array<bigint>")
    gain = lambda week: F.coalesce(F.try_element_at("gains", week), F.lit(0.0))
    so_far = F.aggregate(F.sequence(F.lit(1).cast("bigint"), F.col("week")), F.lit(0.0), lambda total, week: total + gain(week))
    rows = gains.join(meetings, ENROLMENT, "full").join(names, "user_id", "left").withColumn("week", F.explode(weeks))
    return rows.select(
        *ENROLMENT, "week", "student_name",
        F.when(F.col("gains").isNotNull(), gain(F.col("week"))).alias("progress_delta"),
        F.when(F.col("gains").isNotNull(), so_far).alias("progress"),
        F.when(F.col("meetings").isNotNull(), F.coalesce(F.try_element_at("meetings", F.col("week")), F.lit(0))).alias("mentor_meetings"),
    )


def student_selection_rollup(students: DataFrame, courses: DataFrame, attempts: DataFrame, mentor_contacts: DataFrame) -> DataFrame:
    """What the dashboard shows for a selected name: levels over all base rows of everyone called so.

    Each table is first added up per student; namesakes are then added together,
    so that no mean is ever taken of means. attempts holds one row per submission.
    """
    levels = ("progress", "involvement", "feedback")
    level_sums = [f(c).alias(f"{c}_{name}") for c in levels for f, name in ((F.sum, "sum"), (F.count, "count"))]
    enrolled = courses.dropDuplicates().groupBy("user_id").agg(F.count("*").alias("enrolments"), *level_sums)
    tried = attempts.groupBy("user_id").agg(F.count("*").alias("attempts"))
    met = mentor_contacts.dropDuplicates().groupBy("user_id").agg(F.sum("communication_freq").alias("mentor_meetings"))
    named = students.select("user_id", full_name().alias("student_name")).where(F.col("student_name").isNotNull())
    joined = reduce(lambda a, b: a.join(b, "user_id", "left"), [enrolled, tried, met], named)
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    mean = lambda c, name: (F.sum(f"{c}_sum") / F.nullif(F.sum(f"{c}_count"), F.lit(0))).alias(name)
    return joined.groupBy("student_name").agg(
        F.count("*").alias("students"), total("enrolments"), mean("progress", "avg_progress"), mean("involvement", "avg_involvement"),
        mean("feedback", "avg_satisfaction"), total("attempts"), total("mentor_meetings"),
    )


def active_student_sketches(tasks: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per course and term week, a sketch of the students who submitted something."""
    catalogue = broadcast_if_small(tasks.select("task_id", *COURSE))
    active = attempts.select("task_id", "user_id", term_week().alias("week")).where(F.col("week").between(1, TERM_WEEKS)).join(catalogue, "task_id")
    return active.groupBy(*COURSE, "week").agg(F.hll_sketch_agg("user_id", F.lit(SKETCH_POWER)).alias("students"))


def active_students_by_selection(sketches: DataFrame) -> DataFrame:
    """Different active students of every course, module and all, over every span of weeks with attempts.

    Each sketch joins the spans and selections that hold it; there are at most 12
    weeks, so the work follows the number of courses.
    """
    none = F.lit(None).cast("string")
    selection = lambda module, course: F.struct(module.alias("module_name"), course.alias("course_name"))
    selections = F.array(selection(F.col("module_name"), F.col("course_name")), selection(F.col("module_name"), none), selection(none, none))
    chosen = sketches.select(F.explode(selections).alias("selection"), "week", "students")
    spans = chosen.withColumn("first_week", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("week")))).withColumn(
        "last_week", F.explode(F.sequence(F.col("week"), F.lit(TERM_WEEKS).cast("bigint")))
    )
    merged = spans.groupBy("selection", "first_week", "last_week").agg(F.hll_sketch_estimate(F.hll_union_agg("students")).alias("active_students"))
    return merged.select("selection.*", "first_week", "last_week", "active_students")


# Reference SQL (DuckDB).
COURSE_MEASURES_SQL = f"""
WITH {LATEST_ATTEMPTS_CTE}, scores AS (
    SELECT task_id, user_id, count(*) AS n, min(CASE WHEN lower(trim(attempt_status)) = 'success' THEN attempt_number ELSE 10 END) AS score
    FROM latest GROUP BY task_id, user_id
), per_task AS (
    SELECT task_id, sum(n) AS n, avg(score) AS complexity FROM scores GROUP BY task_id
), t AS (
    SELECT module_name, course_name, count(*) AS tasks, sum(student_feedback) AS rating_sum, count(student_feedback) AS rating_count,
           sum(n) AS attempts, sum(complexity) AS complexity_sum, count(complexity) AS complexity_count
    FROM tasks LEFT JOIN per_task USING (task_id) GROUP BY ALL
), e AS (
    SELECT module_name, course_name, count(*) AS enrolments, sum(progress) AS progress_sum, sum(involvement) AS involvement_sum,
           count(involvement) AS involvement_count, sum(feedback) AS satisfaction_sum, count(feedback) AS satisfaction_count
    FROM (SELECT DISTINCT * FROM courses) GROUP BY ALL
), m AS (
    SELECT module_name, course_name, sum(communication_freq) AS mentor_meetings FROM (SELECT DISTINCT * FROM mentor_contacts) GROUP BY ALL
)
SELECT module_name, course_name, coalesce(tasks, 0) AS tasks, coalesce(rating_sum, 0.0::DOUBLE) AS rating_sum, coalesce(rating_count, 0) AS rating_count,
       CAST(coalesce(attempts, 0) AS BIGINT) AS attempts, coalesce(complexity_sum, 0.0::DOUBLE) AS complexity_sum, coalesce(complexity_count, 0) AS complexity_count,
       coalesce(enrolments, 0) AS enrolments, coalesce(progress_sum, 0.0::DOUBLE) AS progress_sum, coalesce(involvement_sum, 0.0::DOUBLE) AS involvement_sum,
       coalesce(involvement_count, 0) AS involvement_count, coalesce(satisfaction_sum, 0.0::DOUBLE) AS satisfaction_sum,
       coalesce(satisfaction_count, 0) AS satisfaction_count, CAST(coalesce(mentor_meetings, 0) AS BIGINT) AS mentor_meetings
FROM t FULL JOIN e USING (module_name, course_name) LEFT JOIN m USING (module_name, course_name)"""

STUDENT_WEEKLY_METRICS_SQL = """
WITH p AS (
    SELECT DISTINCT user_id, module_name, course_name, CAST(substr("timestamp", 6) AS BIGINT) AS week, coalesce(progress_delta, 0) AS gain FROM progress_deltas
), m AS (
    SELECT DISTINCT user_id, module_name, course_name, CAST(substr("timestamp", 6) AS BIGINT) AS week, communication_freq FROM mentor_contacts
), grid AS (
    SELECT * FROM (SELECT user_id, module_name, course_name FROM p UNION SELECT user_id, module_name, course_name FROM m), (SELECT unnest(range(1, 13)) AS week)
), filled AS (
    SELECT g.*, CASE WHEN (g.user_id, g.module_name, g.course_name) IN (SELECT (user_id, module_name, course_name) FROM p) THEN coalesce(p.gain, 0) END AS progress_delta,
           CASE WHEN (g.user_id, g.module_name, g.course_name) IN (SELECT (user_id, module_name, course_name) FROM m) THEN coalesce(m.communication_freq, 0) END AS mentor_meetings
    FROM grid g LEFT JOIN p USING (user_id, module_name, course_name, week) LEFT JOIN m USING (user_id, module_name, course_name, week)
)
SELECT f.user_id, f.module_name, f.course_name, f.week, s.first_name || ' ' || s.last_name AS student_name, f.progress_delta,
       sum(f.progress_delta) OVER (PARTITION BY f.user_id, f.module_name, f.course_name ORDER BY f.week) AS progress, f.mentor_meetings
FROM filled f LEFT JOIN students s ON s.user_id = f.user_id"""

STUDENT_SELECTION_ROLLUP_SQL = f"""
WITH {LATEST_ATTEMPTS_CTE}, named AS (
    SELECT user_id, first_name || ' ' || last_name AS student_name FROM students WHERE last_name IS NOT NULL
), c AS (
    SELECT student_name, count(*) AS enrolments, avg(progress) AS avg_progress, avg(involvement) AS avg_involvement, avg(feedback) AS avg_satisfaction
    FROM named JOIN (SELECT DISTINCT * FROM courses) USING (user_id) GROUP BY student_name
), a AS (
    SELECT student_name, count(*) AS attempts FROM named JOIN latest USING (user_id) GROUP BY student_name
), m AS (
    SELECT student_name, sum(communication_freq) AS mentor_meetings FROM named JOIN (SELECT DISTINCT * FROM mentor_contacts) USING (user_id) GROUP BY student_name
)
SELECT student_name, n.students, coalesce(enrolments, 0) AS enrolments, avg_progress, avg_involvement, avg_satisfaction,
       coalesce(attempts, 0) AS attempts, CAST(coalesce(mentor_meetings, 0) AS BIGINT) AS mentor_meetings
FROM (SELECT student_name, count(*) AS students FROM named GROUP BY student_name) n
LEFT JOIN c USING (student_name) LEFT JOIN a USING (student_name) LEFT JOIN m USING (student_name)"""

ACTIVE_STUDENTS_BY_SELECTION_SQL = """
WITH active AS (
    SELECT DISTINCT t.module_name, t.course_name, a.user_id,
           CAST(floor((epoch_us(a.submitted_at) - epoch_us(TIMESTAMPTZ '2026-09-07 00:00:00+00')) / 604800000000) AS BIGINT) + 1 AS week
    FROM attempts a JOIN tasks t ON t.task_id = a.task_id
), spans AS (
    SELECT f AS first_week, l AS last_week FROM (SELECT unnest(range(1, 13)) AS f), (SELECT unnest(range(1, 13)) AS l) WHERE f <= l
)
SELECT module_name, course_name, first_week, last_week, count(DISTINCT user_id) AS active_students
FROM active JOIN spans ON week BETWEEN first_week AND last_week
GROUP BY GROUPING SETS ((module_name, course_name, first_week, last_week), (module_name, first_week, last_week), (first_week, last_week))"""
