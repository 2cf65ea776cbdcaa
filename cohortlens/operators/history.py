"""What was known when: lists and scores replayed over the arrival of submissions.

A row of the attempts table is in force from the moment it was received until a
newer row of the same submission arrives. Each row therefore adds to its student
and task at one instant and is taken back at another, and running sums over
these changes give the state at any moment, whatever was judged again since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import MAX_ATTEMPTS, is_success, utc_date
from cohortlens.operators.attention import STUCK_AFTER
from cohortlens.operators.clean import known_ids, spread


def verdict_changes(attempts: DataFrame) -> DataFrame:
    """Each verdict twice: with sign 1 when it came into force and -1 when a newer one replaced it.

    Returns at, sign, user_id, task_id, attempt_number and success. Copies of a row
    count once. A submission's verdicts are gathered by one aggregation, which
    drops copies where they lie; there are as many as it was judged times.
    """
    verdict = F.struct("received_at", "user_id", "task_id", "attempt_number", is_success().alias("success"))
    judged = spread(attempts).groupBy("submission_id").agg(F.array_sort(F.collect_set(verdict)).alias("verdicts"))
    change = lambda at, sign, v: F.struct(
        at.alias("at"), F.lit(sign).alias("sign"), v["user_id"].alias("user_id"), v["task_id"].alias("task_id"),
        v["attempt_number"].alias("attempt_number"), v["success"].alias("success"),
    )
    entered = F.transform("verdicts", lambda v: change(v["received_at"], 1, v))
    newer = F.slice("verdicts", 2, F.size("verdicts"))
    replaced = F.zip_with(F.slice("verdicts", 1, F.size("verdicts") - 1), newer, lambda old, new: change(new["received_at"], -1, old))
    return judged.select(F.inline(F.concat(entered, replaced)))


def stuck_history(students: DataFrame, attempts: DataFrame, n: int = STUCK_AFTER) -> DataFrame:
    """When each student became stuck on a task, and until when.

    A known student is stuck on a task while at least ``n`` of their submissions
    numbered up to ``n`` are in and no submission at any number is a success. One
    row per unbroken stretch; ``stuck_until`` is NULL while it lasts. A verdict
    taken back can end a stretch or begin another.
    """
    changes = verdict_changes(attempts).groupBy("user_id", "task_id", "at").agg(
        F.sum(F.when(F.col("attempt_number") <= n, F.col("sign")).otherwise(0)).alias("counted"),
        F.sum(F.when(F.col("success"), F.col("sign")).otherwise(0)).alias("successes"),
    )
    pair = Window.partitionBy("user_id", "task_id").orderBy("at")
    stuck = (F.sum("counted").over(pair) >= n) & (F.sum("successes").over(pair) == 0)
    states = changes.join(known_ids(students, "user_id"), "user_id", "left_semi").select("user_id", "task_id", "at", stuck.alias("stuck"))
    turns = states.withColumn("before", F.lag("stuck", 1, False).over(pair)).where(F.col("stuck") != F.col("before"))
    return turns.withColumn("stuck_until", F.lead("at").over(pair)).where("stuck").select(
        "user_id", "task_id", F.col("at").alias("stuck_from"), "stuck_until"
    )


def task_score_history(attempts: DataFrame, penalty: int = MAX_ATTEMPTS) -> DataFrame:
    """Each task's difficulty score at the end of every day on which something about it arrived.

    A user's score on a task is the least, over their submissions known by then, of
    the attempt number of a success and ``penalty`` otherwise. Per user and task, the
    days between which each score was in force give the least on each day of change;
    only the changes from one such day to the next go on to the task, where running
    sums turn them into its number of users and mean score.
    """
    score = F.when(F.col("success"), F.col("attempt_number")).otherwise(F.lit(penalty))
    steps = verdict_changes(attempts).groupBy("task_id", "user_id", score.alias("score"), utc_date("at").alias("day")).agg(F.sum("sign").alias("n"))
    by_score = Window.partitionBy("task_id", "user_id", "score").orderBy("day")
    spans = steps.withColumn("held", F.sum("n").over(by_score) > 0).withColumn("until", F.lead("day").over(by_score))
    per_user = spans.groupBy("task_id", "user_id").agg(F.collect_list(F.struct("day", "until", "score", "held")).alias("spans"))
    holds = lambda span, day: span["held"] & (span["day"] <= day) & F.coalesce(span["until"] > day, F.lit(True))
    least = lambda day: F.array_min(F.transform(F.filter("spans", lambda span: holds(span, day)), lambda span: span["score"]))
    days = F.transform(F.array_sort(F.array_distinct("spans.day")), lambda day: F.struct(day.alias("day"), least(day).alias("score")))
    by_user = Window.partitionBy("task_id", "user_id").orderBy("day")
    counted = lambda c: F.col(c).isNotNull().cast("bigint")
    moves = per_user.select("task_id", "user_id", F.inline(days)).withColumn("before", F.lag("score").over(by_user)).groupBy("task_id", "day").agg(
        F.sum(counted("score") - counted("before")).alias("users"),
        F.sum(F.coalesce("score", F.lit(0)) - F.coalesce("before", F.lit(0))).alias("total"),
    )
    so_far = Window.partitionBy("task_id").orderBy("day")
    totals = moves.select("task_id", "day", F.sum("users").over(so_far).alias("users"), F.sum("total").over(so_far).alias("total"))
    return totals.select("task_id", "day", "users", (F.col("total") / F.nullif("users", F.lit(0))).alias("complexity"))


# Reference SQL (DuckDB): the state of every pair at each instant one of its rows arrived.
STUCK_HISTORY_SQL = """
WITH verdicts AS (
    SELECT submission_id, received_at, any_value(user_id) AS user_id, any_value(task_id) AS task_id,
           any_value(attempt_number) AS attempt_number,
           coalesce(bool_or(lower(trim(attempt_status)) = 'success'), false) AS success
    FROM attempts GROUP BY submission_id, received_at
), spans AS (
    SELECT *, lead(received_at) OVER (PARTITION BY submission_id ORDER BY received_at) AS replaced_at FROM verdicts
), instants AS (
    SELECT user_id, task_id, received_at AS t FROM spans
    UNION SELECT user_id, task_id, replaced_at FROM spans WHERE replaced_at IS NOT NULL
), states AS (
    SELECT i.user_id, i.task_id, i.t,
           count(s.submission_id) FILTER (s.attempt_number < 5) >= 4 AND count(s.submission_id) FILTER (s.success) = 0 AS stuck
    FROM instants i
    LEFT JOIN spans s ON s.user_id = i.user_id AND s.task_id = i.task_id AND s.received_at <= i.t
        AND (s.replaced_at IS NULL OR s.replaced_at > i.t)
    WHERE i.user_id IN (SELECT user_id FROM students)
    GROUP BY i.user_id, i.task_id, i.t
), turns AS (
    SELECT * FROM states
    QUALIFY stuck IS DISTINCT FROM coalesce(lag(stuck) OVER (PARTITION BY user_id, task_id ORDER BY t), false)
), stretches AS (
    SELECT *, lead(t) OVER (PARTITION BY user_id, task_id ORDER BY t) AS stuck_until FROM turns
)
SELECT user_id, task_id, t AS stuck_from, stuck_until FROM stretches WHERE stuck"""

# Reference SQL (DuckDB): every task's users at the end of each day on which it was touched.
TASK_SCORE_HISTORY_SQL = """
WITH verdicts AS (
    SELECT DISTINCT submission_id, received_at, user_id, task_id, attempt_number,
           coalesce(lower(trim(attempt_status)) = 'success', false) AS success
    FROM attempts
), spans AS (
    SELECT *, lead(received_at) OVER (PARTITION BY submission_id ORDER BY received_at) AS replaced_at FROM verdicts
), dated AS (
    SELECT task_id, user_id, CASE WHEN success THEN attempt_number ELSE 10 END AS score,
           CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, CAST(replaced_at AT TIME ZONE 'UTC' AS DATE) AS gone
    FROM spans
), days AS (
    SELECT task_id, day AS d FROM dated UNION SELECT task_id, gone FROM dated WHERE gone IS NOT NULL
), scores AS (
    SELECT days.task_id, days.d, s.user_id, min(s.score) AS score
    FROM days LEFT JOIN dated s ON s.task_id = days.task_id AND s.day <= days.d AND (s.gone IS NULL OR s.gone > days.d)
    GROUP BY days.task_id, days.d, s.user_id
)
SELECT task_id, d AS day, count(user_id) AS users, avg(score) AS complexity FROM scores GROUP BY task_id, d"""
