"""Task difficulty: per-user scores, per-task complexity and per-course tails.

A user's score on a task is the number of the attempt on which they first
succeeded, or the penalty (10, the attempt limit) without a success. A task's
complexity is the mean score over the users who tried it. Tasks are ranked by
complexity within each course, a course being the pair (module, course).

All operators take attempts with one row per submission (see
``clean.latest_submissions``).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import (
    MAX_ATTEMPTS,
    TERM_WEEKS,
    clean_status,
    course_uid,
    is_success,
    seconds_between,
    term_week,
)
from cohortlens.operators.clean import LATEST_ATTEMPTS_CTE
from cohortlens.operators.quantiles import lower_median


# The first half of the term: weeks 1 to 6.
HALF_TERM = TERM_WEEKS // 2


def user_task_complexity(attempts: DataFrame, penalty: int = MAX_ATTEMPTS) -> DataFrame:
    """Per (task_id, user_id): min over rows of (attempt_number if success else penalty)."""
    score = F.when(is_success(), F.col("attempt_number")).otherwise(F.lit(penalty))
    return attempts.groupBy("task_id", "user_id").agg(
        F.min(score).cast("bigint").alias("complexity_for_user")
    )


def task_complexity(attempts: DataFrame, penalty: int = MAX_ATTEMPTS) -> DataFrame:
    """Per task_id in attempts: the mean user score, as a double.

    Two aggregations: the first shuffles on (task, user), so the onboarding
    task that every student tries is spread over all partitions; the second
    combines map-side before its shuffle on task_id.
    """
    return user_task_complexity(attempts, penalty).groupBy("task_id").agg(
        F.avg("complexity_for_user").alias("complexity")
    )


def _ranked(tasks: DataFrame, attempts: DataFrame, descending: bool) -> DataFrame:
    """Catalogue tasks with complexity (NULL if untried), dense rank and N.

    N is the number of distinct non-NULL complexities of the course. Spark
    has no COUNT(DISTINCT) window; with NULLs ranked last, N is the largest
    rank carried by a scored task. Both windows share one shuffle and sort,
    over one row per catalogue task.
    """
    scored = tasks.select("task_id", course_uid().alias("course_uid")).join(
        task_complexity(attempts), "task_id", "left"
    )
    order = F.desc_nulls_last("complexity") if descending else F.asc_nulls_last("complexity")
    by_course = Window.partitionBy("course_uid")
    return scored.withColumn(
        "rank", F.dense_rank().over(by_course.orderBy(order)).cast("bigint")
    ).withColumn(
        "n_scores",
        F.coalesce(F.max(F.when(F.col("complexity").isNotNull(), F.col("rank"))).over(by_course), F.lit(0)),
    )


def _within(rank: str, n: str, fraction: Decimal) -> F.Column:
    """rank <= n * fraction, in exact decimal arithmetic."""
    return F.col(rank) <= F.col(n) * F.lit(fraction)


def _fraction(value: float | str | Decimal) -> Decimal:
    return value if isinstance(value, Decimal) else Decimal(str(value))


def hardest_tasks(tasks: DataFrame, attempts: DataFrame, fraction=Decimal("0.05")) -> DataFrame:
    """Per course, tasks whose descending dense rank is within fraction x N.

    Ties are kept; a course with fewer than 1 / fraction distinct scores
    yields nothing. Sorted by course_uid and rank.
    """
    f = _fraction(fraction)
    ranked = _ranked(tasks, attempts, descending=True)
    return (
        ranked.where(_within("rank", "n_scores", f))
        .select("course_uid", F.col("task_id").alias("task"), "rank", "complexity")
        .orderBy("course_uid", "rank", "task")
    )


def easiest_tasks(tasks: DataFrame, attempts: DataFrame, fraction=Decimal("0.05")) -> DataFrame:
    """As ``hardest_tasks`` with the lowest complexity first; untried tasks never qualify."""
    f = _fraction(fraction)
    ranked = _ranked(tasks, attempts, descending=False)
    return (
        ranked.where(_within("rank", "n_scores", f) & F.col("complexity").isNotNull())
        .select("course_uid", F.col("task_id").alias("task"), "rank", "complexity")
        .orderBy("course_uid", "rank", "task")
    )


def extreme_tasks(tasks: DataFrame, attempts: DataFrame, fraction=Decimal("0.05"),
                  include_untried: bool = True) -> DataFrame:
    """Both tails of one descending ranking, labelled 'very hard' or 'very easy'.

    The easy tail is rank >= N x (1 - fraction), so it keeps one rank more
    than ``easiest_tasks`` and is never empty; untried tasks rank N + 1 and
    come out as 'very easy' with NULL complexity, unless ``include_untried``
    is False.
    """
    f = _fraction(fraction)
    ranked = _ranked(tasks, attempts, descending=True)
    if not include_untried:
        ranked = ranked.where(F.col("complexity").isNotNull())
    hard = _within("rank", "n_scores", f)
    easy = F.col("rank") >= F.col("n_scores") * F.lit(Decimal(1) - f)
    return (
        ranked.where(hard | easy)
        .select(
            "course_uid",
            F.col("task_id").alias("task"),
            F.when(hard, F.lit("very hard")).otherwise(F.lit("very easy")).alias("task_type"),
            "rank",
            "complexity",
        )
        .orderBy("course_uid", "rank", "task")
    )


def task_difficulty_drift(attempts: DataFrame, penalty: int = MAX_ATTEMPTS) -> DataFrame:
    """Per task: the difficulty score among users who started it in the first
    half of the term and among those who started it in the second, and the
    change between them.

    A (user, task) pair is scored as in ``user_task_complexity`` and belongs
    to the half (weeks 1-6 or 7-12) of its first submission; pairs started
    outside the term are left out. A task edited or re-judged mid-term shows
    as a large ``drift`` (second half minus first); a half without pairs has
    a NULL score and the drift is NULL. Two aggregations, each combined
    map-side before its shuffle.
    """
    score = F.when(is_success(), F.col("attempt_number")).otherwise(F.lit(penalty))
    pairs = attempts.groupBy("task_id", "user_id").agg(
        F.min(score).alias("score"), F.min("submitted_at").alias("first_at")
    )
    week = term_week("first_at")
    half = F.when(week.between(1, HALF_TERM), F.lit(1)).when(week.between(HALF_TERM + 1, TERM_WEEKS), F.lit(2))
    halves = pairs.select("task_id", "score", half.alias("half")).where(F.col("half").isNotNull())
    first, second = F.col("half") == 1, F.col("half") == 2
    per_task = halves.groupBy("task_id").agg(
        F.count_if(first).alias("users_first_half"),
        F.avg(F.when(first, F.col("score"))).alias("complexity_first_half"),
        F.count_if(second).alias("users_second_half"),
        F.avg(F.when(second, F.col("score"))).alias("complexity_second_half"),
    )
    return per_task.withColumn("drift", F.col("complexity_second_half") - F.col("complexity_first_half"))


def solve_rate_by_attempt(attempts: DataFrame) -> DataFrame:
    """Per task and attempt number n: share of the task's users who first solved on n."""
    firsts = attempts.groupBy("task_id", "user_id").agg(
        F.min(F.when(is_success(), F.col("attempt_number"))).alias("first_success")
    )
    per_number = firsts.groupBy("task_id", "first_success").agg(F.count(F.lit(1)).alias("solvers"))
    tried = F.sum("solvers").over(Window.partitionBy("task_id"))
    return (
        per_number.withColumn("users_tried", tried.cast("bigint"))
        .where(F.col("first_success").isNotNull())
        .select(
            "task_id",
            F.col("first_success").cast("bigint").alias("attempt_number"),
            "solvers",
            "users_tried",
            (F.col("solvers") / F.col("users_tried")).alias("solve_rate"),
        )
    )


def task_solve_curve(attempts: DataFrame) -> DataFrame:
    """Per task and attempt number, the share of users who would have solved it by then if nobody gave up.

    A user who stopped after attempt n counts among those at risk up to n and
    no further (the Kaplan-Meier estimate), so early dropouts don't make a task
    look hard. One row per number at which somebody first succeeded. Users are
    counted per task and number before any window, so the windows hold a row per
    number, not per user.
    """
    first = F.min(F.when(is_success(), F.col("attempt_number")))
    ends = attempts.groupBy("task_id", "user_id").agg(first.alias("solved_at"), F.max("attempt_number").alias("last"))
    per_end = ends.groupBy("task_id", F.coalesce("solved_at", "last").alias("attempt_number")).agg(
        F.count("solved_at").alias("solvers"), F.count("*").alias("ended")
    )
    at_risk = F.sum("ended").over(Window.partitionBy("task_id").orderBy(F.desc("attempt_number")))
    failing = F.product(1 - F.col("solvers") / F.col("at_risk")).over(Window.partitionBy("task_id").orderBy("attempt_number"))
    return per_end.withColumn("at_risk", at_risk).where(F.col("solvers") > 0).select(
        "task_id", "attempt_number", "solvers", "at_risk", (1 - failing).alias("solved_share")
    )


def task_rating(tasks: DataFrame) -> DataFrame:
    """Rated tasks ranked by student_feedback within the course, best first."""
    w = Window.partitionBy("course_uid").orderBy(F.desc("student_feedback"))
    return (
        tasks.where(F.col("student_feedback").isNotNull())
        .select(course_uid().alias("course_uid"), "task_id", "task_name", "student_feedback")
        .withColumn("rank", F.dense_rank().over(w).cast("bigint"))
    )


def task_rating_vs_complexity(tasks: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per course: Pearson correlation of a task's rating and its complexity.

    NULL when fewer than two tasks have both, or either value is constant.
    """
    scored = tasks.select(course_uid().alias("course_uid"), "task_id", "student_feedback").join(
        task_complexity(attempts), "task_id", "left"
    )
    both = F.col("student_feedback").isNotNull() & F.col("complexity").isNotNull()
    x = F.when(both, F.col("student_feedback"))
    y = F.when(both, F.col("complexity"))
    agg = scored.groupBy("course_uid").agg(
        F.count_if(both).alias("tasks"),
        F.corr(x, y).alias("r"),
        (F.min(x) < F.max(x)).alias("x_varies"),
        (F.min(y) < F.max(y)).alias("y_varies"),
    )
    defined = (F.col("tasks") >= 2) & F.coalesce(F.col("x_varies") & F.col("y_varies"), F.lit(False))
    return agg.select("course_uid", "tasks", F.when(defined, F.col("r")).alias("correlation"))


def task_status_breakdown(attempts: DataFrame) -> DataFrame:
    """Per task: how submissions end, plus distinct users and the share of errors."""
    s = clean_status()
    return attempts.groupBy("task_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(s == "success").alias("success_count"),
        F.count_if(s == "fail").alias("fail_count"),
        F.count_if(s == "error").alias("error_count"),
        F.count_if(~F.coalesce(s.isin("success", "fail", "error"), F.lit(False))).alias("other_count"),
        F.count_distinct("user_id").alias("users"),
    ).withColumn("error_share", F.col("error_count") / F.col("attempts"))


def solve_times(attempts: DataFrame) -> DataFrame:
    """Per (task_id, user_id) with a success: seconds from first submission to first success."""
    pairs = attempts.groupBy("task_id", "user_id").agg(
        F.min("submitted_at").alias("first_at"),
        F.min(F.when(is_success(), F.col("submitted_at"))).alias("solved_at"),
    )
    return pairs.where(F.col("solved_at").isNotNull()).select(
        "task_id", "user_id", seconds_between("first_at", "solved_at").alias("seconds")
    )


def time_to_solve(attempts: DataFrame) -> DataFrame:
    """Per task: solvers, exact lower median and mean of the time to solve."""
    times = solve_times(attempts).checkpoint()
    means = times.groupBy("task_id").agg(F.avg("seconds").alias("mean_seconds"))
    medians = lower_median(times, ["task_id"], "seconds", "median_seconds")
    return medians.join(means, "task_id").select(
        "task_id", F.col("n").alias("solvers"), "median_seconds", "mean_seconds"
    )


def attempt_interval_profile(attempts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per task: how long students wait between consecutive attempts.

    For each (user, task) and attempt number n >= 1, the attempt's time is the
    first submission numbered n; a gap is the time from attempt n to attempt
    n + 1 where both exist. Short gaps suggest guessing, long ones working the
    problem out. Per task: the number of gaps, their mean, exact lower median
    and approximate 90th percentile, in seconds.

    Times are aggregated per attempt number before attempt n meets attempt
    n + 1, so a pair's window holds one row per number however many
    submissions repeat it. The gaps are computed once and kept, as the median
    reads them several times.
    """
    known = attempts.where((F.col("attempt_number") >= 1) & F.col("user_id").isNotNull() & F.col("task_id").isNotNull())
    numbered = known.groupBy("user_id", "task_id", "attempt_number").agg(F.min("submitted_at").alias("at"))
    pair = Window.partitionBy("user_id", "task_id").orderBy("attempt_number")
    following = numbered.select(
        "task_id", "attempt_number", "at",
        F.lead("attempt_number").over(pair).alias("next_number"), F.lead("at").over(pair).alias("next_at"),
    )
    gaps = following.where(F.col("next_number") == F.col("attempt_number") + 1).select(
        "task_id", seconds_between("at", "next_at").alias("seconds")
    ).checkpoint()
    summary = gaps.groupBy("task_id").agg(
        F.avg("seconds").alias("mean_seconds"),
        F.percentile_approx("seconds", 0.9, accuracy).alias("p90_seconds"),
    )
    medians = lower_median(gaps, ["task_id"], "seconds", "median_seconds")
    return medians.join(summary, "task_id").select(
        "task_id", F.col("n").alias("gaps"), "mean_seconds", "median_seconds", "p90_seconds"
    )


def approx_complexity_quantiles(tasks: DataFrame, attempts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per course: approximate quartiles of the tried catalogue tasks' complexity."""
    scored = tasks.select("task_id", "module_name", "course_name").join(task_complexity(attempts), "task_id")
    q = F.percentile_approx("complexity", [0.25, 0.5, 0.75], accuracy)
    return scored.groupBy("module_name", "course_name").agg(q.alias("q")).select(
        "module_name", "course_name",
        F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"),
    )


def approx_time_to_solve_quantiles(tasks: DataFrame, attempts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per course: exact number of solves, approximate median and 90th percentile."""
    times = solve_times(attempts).join(tasks.select("task_id", "module_name", "course_name"), "task_id")
    q = F.percentile_approx("seconds", [0.5, 0.9], accuracy)
    return times.groupBy("module_name", "course_name").agg(
        F.count(F.lit(1)).alias("solves"), q.alias("q")
    ).select("module_name", "course_name", "solves", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


# Reference SQL (DuckDB) over the raw tables, used to test the operators above.
SCORES_CTE = LATEST_ATTEMPTS_CTE + """,
scores AS (
    SELECT task_id, user_id,
           min(CASE WHEN lower(trim(attempt_status)) = 'success' THEN attempt_number ELSE 10 END) AS score
    FROM latest GROUP BY task_id, user_id
),
complexity AS (
    SELECT task_id, avg(score) AS complexity FROM scores GROUP BY task_id
)"""

USER_TASK_COMPLEXITY_SQL = "WITH " + SCORES_CTE + """
SELECT task_id, user_id, CAST(score AS BIGINT) AS complexity_for_user FROM scores"""

TASK_COMPLEXITY_SQL = "WITH " + SCORES_CTE + """
SELECT task_id, CAST(complexity AS DOUBLE) AS complexity FROM complexity"""

_RANKED = "WITH " + SCORES_CTE + """,
ranked AS (
    SELECT t.module_name || '_' || t.course_name AS course_uid, t.task_id, c.complexity,
           dense_rank() OVER (PARTITION BY t.module_name || '_' || t.course_name
                              ORDER BY c.complexity {order} NULLS LAST) AS rank
    FROM tasks t LEFT JOIN complexity c ON t.task_id = c.task_id
),
counted AS (
    SELECT *, count(DISTINCT complexity) OVER (PARTITION BY course_uid) AS n FROM ranked
)"""

HARDEST_TASKS_SQL = _RANKED.format(order="DESC") + """
SELECT course_uid, task_id AS task, CAST(rank AS BIGINT) AS rank, complexity
FROM counted WHERE rank <= n * 0.05 ORDER BY course_uid, rank"""

EASIEST_TASKS_SQL = _RANKED.format(order="ASC") + """
SELECT course_uid, task_id AS task, CAST(rank AS BIGINT) AS rank, complexity
FROM counted WHERE rank <= n * 0.05 AND complexity IS NOT NULL ORDER BY course_uid, rank"""

EXTREME_TASKS_SQL = _RANKED.format(order="DESC") + """
SELECT course_uid, task_id AS task,
       CASE WHEN rank <= n * 0.05 THEN 'very hard' ELSE 'very easy' END AS task_type,
       CAST(rank AS BIGINT) AS rank, complexity
FROM counted WHERE rank <= n * 0.05 OR rank >= n * 0.95 ORDER BY course_uid, rank"""

SOLVE_RATE_BY_ATTEMPT_SQL = "WITH " + LATEST_ATTEMPTS_CTE + """,
firsts AS (
    SELECT task_id, user_id,
           min(CASE WHEN lower(trim(attempt_status)) = 'success' THEN attempt_number END) AS fs
    FROM latest GROUP BY task_id, user_id
),
tried AS (SELECT task_id, count(*) AS users_tried FROM firsts GROUP BY task_id)
SELECT f.task_id, CAST(f.fs AS BIGINT) AS attempt_number, count(*) AS solvers, t.users_tried,
       count(*) / t.users_tried AS solve_rate
FROM firsts f JOIN tried t USING (task_id)
WHERE f.fs IS NOT NULL GROUP BY f.task_id, f.fs, t.users_tried"""

TASK_RATING_SQL = """
SELECT module_name || '_' || course_name AS course_uid, task_id, task_name, student_feedback,
       CAST(dense_rank() OVER (PARTITION BY module_name || '_' || course_name
                               ORDER BY student_feedback DESC) AS BIGINT) AS rank
FROM tasks WHERE student_feedback IS NOT NULL"""

TASK_RATING_VS_COMPLEXITY_SQL = "WITH " + SCORES_CTE + """,
j AS (
    SELECT t.module_name || '_' || t.course_name AS course_uid,
           CASE WHEN c.complexity IS NOT NULL THEN t.student_feedback END AS x,
           CASE WHEN t.student_feedback IS NOT NULL THEN c.complexity END AS y
    FROM tasks t LEFT JOIN complexity c ON t.task_id = c.task_id
)
SELECT course_uid, count(x) AS tasks,
       CASE WHEN count(x) >= 2 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM j GROUP BY course_uid"""

TASK_STATUS_BREAKDOWN_SQL = "WITH " + LATEST_ATTEMPTS_CTE + """
SELECT task_id, count(*) AS attempts,
       count(*) FILTER (WHERE lower(trim(attempt_status)) = 'success') AS success_count,
       count(*) FILTER (WHERE lower(trim(attempt_status)) = 'fail') AS fail_count,
       count(*) FILTER (WHERE lower(trim(attempt_status)) = 'error') AS error_count,
       count(*) FILTER (WHERE attempt_status IS NULL
                        OR lower(trim(attempt_status)) NOT IN ('success', 'fail', 'error')) AS other_count,
       count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE lower(trim(attempt_status)) = 'error') / count(*) AS error_share
FROM latest GROUP BY task_id"""

_SOLVES_CTE = LATEST_ATTEMPTS_CTE + """,
pairs AS (
    SELECT task_id, user_id, min(submitted_at) AS first_at,
           min(submitted_at) FILTER (WHERE lower(trim(attempt_status)) = 'success') AS solved_at
    FROM latest GROUP BY task_id, user_id
),
solves AS (
    SELECT task_id, user_id, CAST(epoch_us(solved_at) - epoch_us(first_at) AS DOUBLE) / 1e6 AS seconds
    FROM pairs WHERE solved_at IS NOT NULL
)"""

TIME_TO_SOLVE_SQL = "WITH " + _SOLVES_CTE + """
SELECT task_id, count(*) AS solvers, quantile_disc(seconds, 0.5) AS median_seconds,
       avg(seconds) AS mean_seconds
FROM solves GROUP BY task_id"""

TASK_DIFFICULTY_DRIFT_SQL = "WITH " + LATEST_ATTEMPTS_CTE + """,
pairs AS (
    SELECT task_id, user_id,
           min(CASE WHEN lower(trim(attempt_status)) = 'success' THEN attempt_number ELSE 10 END) AS score,
           CAST(floor((epoch_us(min(submitted_at)) - epoch_us(TIMESTAMPTZ '2026-09-07 00:00:00+00'))
                      / 604800000000) AS BIGINT) + 1 AS week
    FROM latest GROUP BY task_id, user_id
),
halves AS (
    SELECT task_id, score,
           CASE WHEN week BETWEEN 1 AND 6 THEN 1 WHEN week BETWEEN 7 AND 12 THEN 2 END AS half
    FROM pairs
)
SELECT task_id,
       count(*) FILTER (WHERE half = 1) AS users_first_half,
       avg(score) FILTER (WHERE half = 1) AS complexity_first_half,
       count(*) FILTER (WHERE half = 2) AS users_second_half,
       avg(score) FILTER (WHERE half = 2) AS complexity_second_half,
       avg(score) FILTER (WHERE half = 2) - avg(score) FILTER (WHERE half = 1) AS drift
FROM halves WHERE half IS NOT NULL GROUP BY task_id"""

TASK_SOLVE_CURVE_SQL = f"""
WITH {LATEST_ATTEMPTS_CTE}, ends AS (
    SELECT task_id, user_id, min(attempt_number) FILTER (lower(trim(attempt_status)) = 'success') AS solved_at,
           max(attempt_number) AS last_number
    FROM latest GROUP BY task_id, user_id
), numbers AS (
    SELECT task_id, solved_at AS n, count(*) AS solvers FROM ends WHERE solved_at IS NOT NULL GROUP BY task_id, solved_at
), risks AS (
    SELECT n.task_id, n.n, any_value(n.solvers) AS solvers, count(*) AS at_risk
    FROM numbers n JOIN ends e ON e.task_id = n.task_id AND coalesce(e.solved_at, e.last_number) >= n.n
    GROUP BY n.task_id, n.n
)
SELECT task_id, n AS attempt_number, solvers, at_risk,
       1 - product(1 - solvers / at_risk) OVER (PARTITION BY task_id ORDER BY n) AS solved_share
FROM risks"""
