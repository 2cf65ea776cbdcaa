"""Data-quality checks against the school's stated rules.

Rules: attempt X implies attempts 1..X-1; (user, task, attempt number) is a
key; statuses are success, fail or error; at most 10 attempts; students have
no namesakes; satisfaction lies on a 1-10 scale; emails are unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import (
    MAX_ATTEMPTS,
    STATUSES,
    clean_status,
    full_name,
    is_valid_status,
    repeated_statuses,
    utc_date,
)
from cohortlens.operators.clean import LATEST_ATTEMPTS_CTE, known_ids

PAIR = ["user_id", "task_id"]
LATE_AFTER_MICROS = 3_600 * 1_000_000


def attempt_sequence_gaps(attempts: DataFrame) -> DataFrame:
    """Per (user, task): each number in 1..max that none of the pair's rows carries.

    Only pairs with fewer distinct numbers than their maximum have gaps; for
    those, the full range is generated and anti-joined on (user, task,
    number), so no pair's numbers are ever gathered in one place.
    """
    numbers = attempts.where(F.col("attempt_number") >= 1).select(*PAIR, "attempt_number").distinct()
    spans = numbers.groupBy(*PAIR).agg(
        F.max("attempt_number").alias("m"), F.count(F.lit(1)).alias("held")
    ).where(F.col("held") < F.col("m"))
    expected = spans.select(*PAIR, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("m"))).alias("attempt_number"))
    return expected.join(numbers, [*PAIR, "attempt_number"], "left_anti").select(
        *PAIR, F.col("attempt_number").alias("missing_attempt")
    )


def duplicate_attempt_keys(attempts: DataFrame) -> DataFrame:
    """Attempt keys held by two or more submissions, with their sorted statuses."""
    key = [*PAIR, "attempt_number"]
    per_status = attempts.groupBy(*key, clean_status().alias("status")).agg(F.count(F.lit(1)).alias("n"))
    keys = per_status.groupBy(*key).agg(
        F.sum("n").alias("submissions"),
        F.collect_list(F.when(F.col("status").isNotNull(), F.struct("status", "n"))).alias("counts"),
    )
    return keys.where(F.col("submissions") >= 2).select(
        *key, "submissions", repeated_statuses("counts").alias("statuses")
    )


def orphan_attempts(attempts: DataFrame, students: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per missing id: attempts by users absent from students or on tasks absent from tasks.

    Attempts are counted per id first, so the anti joins see one row per id.
    """
    users = attempts.groupBy("user_id").agg(F.count(F.lit(1)).alias("attempts"))
    task_ids = attempts.groupBy("task_id").agg(F.count(F.lit(1)).alias("attempts"))
    unknown_users = users.join(known_ids(students, "user_id"), "user_id", "left_anti").select(
        F.lit("unknown_user").alias("reason"), F.col("user_id").alias("missing_id"), "attempts"
    )
    unknown_tasks = task_ids.join(known_ids(tasks, "task_id"), "task_id", "left_anti").select(
        F.lit("unknown_task").alias("reason"), F.col("task_id").alias("missing_id"), "attempts"
    )
    return unknown_users.unionByName(unknown_tasks)


def attempt_status_profile(attempts: DataFrame) -> DataFrame:
    """Each stored status value with its row count, normalised form and validity."""
    return attempts.groupBy("attempt_status").agg(F.count(F.lit(1)).alias("rows")).select(
        "attempt_status", "rows", clean_status().alias("normalised"), is_valid_status().alias("valid")
    )


def namesakes(students: DataFrame) -> DataFrame:
    """Students sharing their exact (first_name, last_name) with another student.

    Names are counted by aggregation and joined back; a name held by very
    many students is split by the planner's skew handling, not sorted in one
    window partition.
    """
    name = ["first_name", "last_name"]
    named = students.where(F.col("first_name").isNotNull() & F.col("last_name").isNotNull())
    shared = named.groupBy(*name).agg(F.count(F.lit(1)).alias("namesakes")).where(F.col("namesakes") > 1)
    return named.join(shared, name).select("user_id", full_name().alias("student_name"), "user_email", "namesakes")


def normalised_email(c: str = "user_email") -> F.Column:
    return F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


def duplicate_student_emails(students: DataFrame) -> DataFrame:
    """Students whose email, ignoring case and outer white space, is another student's."""
    emails = students.select("user_id", normalised_email().alias("email")).where(F.col("email").isNotNull())
    shared = emails.groupBy("email").agg(F.count(F.lit(1)).alias("students")).where(F.col("students") > 1)
    return emails.join(shared, "email").select("user_id", "email", "students")


def late_attempt_arrivals(attempts: DataFrame) -> DataFrame:
    """Per UTC day of submission: submissions, and those first received over an hour late."""
    first = attempts.groupBy("submission_id").agg(F.min(F.struct("received_at", "submitted_at")).alias("f"))
    delay = F.unix_micros("f.received_at") - F.unix_micros("f.submitted_at")
    return first.groupBy(utc_date("f.submitted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count_if(delay > LATE_AFTER_MICROS).alias("late_submissions"),
    )


def constraint_violations(students: DataFrame, tasks: DataFrame, attempts: DataFrame, courses: DataFrame) -> DataFrame:
    """Seven rule counts over the tables as stored, every row counted, zeros kept."""
    def rule(df: DataFrame, table: str, name: str) -> DataFrame:
        return df.select(F.lit(table).alias("table_name"), F.lit(name).alias("rule"),
                         F.col("violations").cast("bigint").alias("violations"))

    student_keys = students.agg((F.count(F.lit(1)) - F.count_distinct("user_id")).alias("violations"))
    task_keys = tasks.agg((F.count(F.lit(1)) - F.count_distinct("task_id")).alias("violations"))
    key_struct = F.struct("user_id", "task_id", "attempt_number")
    attempt_keys = attempts.agg((F.count(F.lit(1)) - F.count_distinct(key_struct)).alias("violations"))
    exact = F.coalesce(F.col("attempt_status").isin(*STATUSES), F.lit(False))
    statuses = attempts.agg(F.count_if(~exact).alias("violations"))
    numbers = attempts.agg(
        F.count_if(~F.coalesce(F.col("attempt_number").between(1, MAX_ATTEMPTS), F.lit(False))).alias("violations")
    )
    named = students.where(F.col("first_name").isNotNull() & F.col("last_name").isNotNull())
    shared = named.groupBy("first_name", "last_name").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    name_rows = shared.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations"))
    feedback = courses.agg(F.count_if(~F.col("feedback").between(1, 10)).alias("violations"))
    parts = [
        rule(student_keys, "students", "primary_key"),
        rule(task_keys, "tasks", "primary_key"),
        rule(attempt_keys, "attempts", "primary_key"),
        rule(statuses, "attempts", "status_domain"),
        rule(numbers, "attempts", "attempt_number_range"),
        rule(name_rows, "students", "no_namesakes"),
        rule(feedback, "courses", "feedback_range"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB) over the raw tables, used to test the operators above.
ATTEMPT_SEQUENCE_GAPS_SQL = "WITH " + LATEST_ATTEMPTS_CTE + """,
nums AS (SELECT DISTINCT user_id, task_id, attempt_number FROM latest WHERE attempt_number >= 1),
spans AS (SELECT user_id, task_id, max(attempt_number) AS m FROM nums GROUP BY ALL)
SELECT s.user_id, s.task_id, CAST(r.n AS BIGINT) AS missing_attempt
FROM spans s, LATERAL (SELECT unnest(range(1, s.m + 1)) AS n) r
WHERE NOT EXISTS (SELECT 1 FROM nums x WHERE x.user_id = s.user_id AND x.task_id = s.task_id
                  AND x.attempt_number = r.n)"""

DUPLICATE_ATTEMPT_KEYS_SQL = "WITH " + LATEST_ATTEMPTS_CTE + """
SELECT user_id, task_id, attempt_number, count(*) AS submissions,
       coalesce(list_sort(list(lower(trim(attempt_status))) FILTER (WHERE attempt_status IS NOT NULL)), [])
           AS statuses
FROM latest GROUP BY user_id, task_id, attempt_number HAVING count(*) >= 2"""

ORPHAN_ATTEMPTS_SQL = "WITH " + LATEST_ATTEMPTS_CTE + """
SELECT 'unknown_user' AS reason, user_id AS missing_id, count(*) AS attempts FROM latest
WHERE user_id NOT IN (SELECT user_id FROM students) GROUP BY user_id
UNION ALL
SELECT 'unknown_task', task_id, count(*) FROM latest
WHERE task_id NOT IN (SELECT task_id FROM tasks) GROUP BY task_id"""

ATTEMPT_STATUS_PROFILE_SQL = """
SELECT attempt_status, count(*) AS rows, lower(trim(attempt_status)) AS normalised,
       coalesce(lower(trim(attempt_status)) IN ('success', 'fail', 'error'), false) AS valid
FROM attempts GROUP BY attempt_status"""

NAMESAKES_SQL = """
WITH n AS (SELECT first_name, last_name, count(*) AS namesakes FROM students
           WHERE first_name IS NOT NULL AND last_name IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
SELECT s.user_id, s.first_name || ' ' || s.last_name AS student_name, s.user_email, n.namesakes
FROM students s JOIN n USING (first_name, last_name)"""

DUPLICATE_STUDENT_EMAILS_SQL = """
WITH e AS (SELECT user_id, lower(trim(user_email, ' \t\n\r')) AS email FROM students WHERE user_email IS NOT NULL),
n AS (SELECT email, count(*) AS students FROM e GROUP BY email HAVING count(*) > 1)
SELECT e.user_id, e.email, n.students FROM e JOIN n USING (email)"""

LATE_ATTEMPT_ARRIVALS_SQL = """
WITH f AS (
    SELECT submission_id, arg_min(submitted_at, received_at) AS submitted_at, min(received_at) AS received_at
    FROM attempts GROUP BY submission_id
)
SELECT CAST(to_timestamp(floor(epoch_us(submitted_at) / 86400000000) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS submissions,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(submitted_at) > 3600000000) AS late_submissions
FROM f GROUP BY ALL"""

CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'students' AS table_name, 'primary_key' AS rule, count(*) - count(DISTINCT user_id) AS violations FROM students
UNION ALL SELECT 'tasks', 'primary_key', count(*) - count(DISTINCT task_id) FROM tasks
UNION ALL SELECT 'attempts', 'primary_key', count(*) - count(DISTINCT (user_id, task_id, attempt_number)) FROM attempts
UNION ALL SELECT 'attempts', 'status_domain',
    count(*) FILTER (WHERE attempt_status IS NULL OR attempt_status NOT IN ('success', 'fail', 'error')) FROM attempts
UNION ALL SELECT 'attempts', 'attempt_number_range',
    count(*) FILTER (WHERE attempt_number IS NULL OR attempt_number NOT BETWEEN 1 AND 10) FROM attempts
UNION ALL SELECT 'students', 'no_namesakes', CAST(coalesce(sum(n), 0) AS BIGINT) FROM (
    SELECT count(*) AS n FROM students WHERE first_name IS NOT NULL AND last_name IS NOT NULL
    GROUP BY first_name, last_name HAVING count(*) > 1)
UNION ALL SELECT 'courses', 'feedback_range', count(*) FILTER (WHERE feedback NOT BETWEEN 1 AND 10) FROM courses"""
