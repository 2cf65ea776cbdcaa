"""Study sessions: submissions grouped by the pauses between them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import is_success, utc_date
from cohortlens.operators.clean import LATEST_ATTEMPTS_CTE

PAUSE = timedelta(minutes=30)


def study_sessions(attempts: DataFrame, pause: timedelta = PAUSE) -> DataFrame:
    """Per student, stretches of submissions less than or exactly ``pause`` apart.

    attempts holds one row per submission. Pauses are found within each
    student's days; one row per student and day then tells whether the day
    continues the session before it and how many sessions came earlier. So no
    task holds more than one day of a student, however active an account is.
    """
    gap = lambda before, after: F.unix_micros(after) - F.unix_micros(before) > F.lit(pause // timedelta(microseconds=1))
    rows = attempts.select("user_id", "task_id", "submitted_at", is_success().alias("success"), utc_date("submitted_at").alias("day"))
    in_day = Window.partitionBy("user_id", "day").orderBy("submitted_at")
    breaks = F.coalesce(gap(F.lag("submitted_at").over(in_day), F.col("submitted_at")), F.lit(False)).cast("long")
    rows = rows.withColumn("breaks", breaks).withColumn("nth", F.sum("breaks").over(in_day))
    days = rows.groupBy("user_id", "day").agg(F.min("submitted_at").alias("first"), F.max("submitted_at").alias("last"), F.sum("breaks").alias("breaks"))
    by_day = Window.partitionBy("user_id").orderBy("day")
    opens = F.coalesce(gap(F.lag("last").over(by_day), F.col("first")), F.lit(True)).cast("long")
    days = days.withColumn("opens", opens).select("user_id", "day", (F.sum(F.col("opens") + F.col("breaks")).over(by_day) - F.col("breaks")).alias("earlier"))
    placed = rows.join(days, ["user_id", "day"]).withColumn("session", F.col("earlier") + F.col("nth"))
    per_task = placed.groupBy("user_id", "session", "task_id").agg(
        F.min("submitted_at").alias("first"), F.max("submitted_at").alias("last"), F.count("*").alias("n"), F.max("success").alias("solved")
    )
    return per_task.groupBy("user_id", "session").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        F.sum("n").alias("submissions"),
        F.count("*").alias("tasks"),
        F.count_if("solved").alias("solved"),
    ).drop("session")


# Reference SQL (DuckDB): one pass over each student's submissions.
STUDY_SESSIONS_SQL = f"""
WITH {LATEST_ATTEMPTS_CTE}, marked AS (
    SELECT *, coalesce(epoch_us(submitted_at) - epoch_us(lag(submitted_at) OVER w) > 1800000000, true) AS opens
    FROM latest WINDOW w AS (PARTITION BY user_id ORDER BY submitted_at)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY submitted_at, NOT opens ROWS UNBOUNDED PRECEDING) AS session
    FROM marked
)
SELECT user_id, min(submitted_at) AS session_start, max(submitted_at) AS session_end, count(*) AS submissions,
       count(DISTINCT task_id) AS tasks, count(DISTINCT task_id) FILTER (lower(trim(attempt_status)) = 'success') AS solved
FROM numbered GROUP BY user_id, session"""
