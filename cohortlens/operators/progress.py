"""Progress over the term: running totals, weekly trends, finishers and forecasts.

Weekly tables are keyed by enrolment (user_id, module_name, course_name) and
a week label ``Week n``. Exact repeated rows count once: copies are removed
first, with a partial aggregation on every map task, so a row delivered many
times is collapsed before any shuffle; the operator then shuffles the
distinct rows once by enrolment for its aggregate or window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.columns import TERM_WEEKS, full_name, week_label, week_number

ENROLMENT = ["user_id", "module_name", "course_name"]
COURSE = ["module_name", "course_name"]


#: Gains are summed as whole numbers of this many to the full course, so sums don't depend on the order of rows.
UNITS = 10**10


def units(gain: str | Column) -> Column:
    """A gain in whole UNITS, so that gains add up exactly in any order."""
    return F.round((F.col(gain) if isinstance(gain, str) else gain) * UNITS).cast("bigint")


def _term_weeks(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per distinct ``keys`` and term week 1..12 (column ``week``)."""
    return df.select(*keys).distinct().withColumn("week", F.explode(F.sequence(F.lit(1), F.lit(TERM_WEEKS))))


def cumulative_progress(progress_deltas: DataFrame, order_by: str | Column = "timestamp") -> DataFrame:
    """Running total of gains per enrolment, ordered by ``order_by``.

    By default the week label orders as text, so ``Week 10`` comes before
    ``Week 2``; pass a numeric column (``week_number()``) for terms of ten or
    more weeks. Rows with an equal ``order_by`` share one total (the default
    RANGE frame). NULL gains are skipped; the total is NULL while all gains
    so far are NULL.
    """
    rows = progress_deltas.dropDuplicates()
    w = Window.partitionBy(*ENROLMENT).orderBy(order_by)
    return (
        rows.withColumn("progress", F.sum("progress_delta").over(w))
        .select("module_name", "course_name", "timestamp", "user_id", "progress")
        .orderBy("module_name", "course_name", "timestamp", "user_id")
    )


def weekly_panel(reports: DataFrame, value: str = "progress_delta") -> DataFrame:
    """Dense panel: one row per enrolment and term week, missing values as 0.

    ``reports`` has a row per reported week: progress_deltas, or mentor_contacts with
    ``value`` "communication_freq".

    The reported weeks of an enrolment (at most one distinct row per week)
    are gathered per enrolment and looked up for each of the twelve weeks,
    so the panel needs one shuffle and no join.
    """
    rows = reports.dropDuplicates()
    reported = rows.groupBy(*ENROLMENT).agg(F.collect_list(F.struct("timestamp", F.col(value).alias("value"))).alias("reported"))
    weeks = reported.withColumn("week", F.explode(F.sequence(F.lit(1), F.lit(TERM_WEEKS))))
    label = week_label("week")
    values = F.filter("reported", lambda r: (r["timestamp"] == label) & r["value"].isNotNull())
    total = F.aggregate(values, F.lit(0).cast(reports.schema[value].dataType), lambda acc, r: acc + r["value"])
    return weeks.select(*ENROLMENT, label.alias("timestamp"), total.alias(value))


def clamp_metrics(df: DataFrame, lower: dict[str, float] | None = None, upper: dict[str, float] | None = None,
                  truncate: tuple[str, ...] = ()) -> DataFrame:
    """One-sided bounds on measures; NULL stays NULL.

    ``lower`` and ``upper`` map a column to its floor or cap; ``truncate``
    casts counts to whole numbers, rounding toward zero.
    """
    lower, upper = lower or {}, upper or {}
    out = {}
    for name in set(lower) | set(upper) | set(truncate):
        c = F.col(name)
        if name in lower:
            c = F.when(c < F.lit(lower[name]), F.lit(lower[name])).otherwise(c)
        if name in upper:
            c = F.when(c > F.lit(upper[name]), F.lit(upper[name])).otherwise(c)
        if name in truncate:
            c = c.cast("bigint")
        out[name] = c
    return df.withColumns(out)


def clamp_progress_gains(progress_deltas: DataFrame) -> DataFrame:
    """Weekly gains floored at 0.0, every row kept: a gain is never negative."""
    return clamp_metrics(progress_deltas, lower={"progress_delta": 0.0})


def _weekly_gains(progress_deltas: DataFrame) -> DataFrame:
    """Distinct rows with the week number and NULL gains as 0."""
    rows = progress_deltas.dropDuplicates()
    return rows.select(*ENROLMENT, week_number().alias("week"),
                       F.coalesce("progress_delta", F.lit(0.0)).alias("gain"))


def progress_trend(progress_deltas: DataFrame, by: Sequence[str] = COURSE) -> DataFrame:
    """Per group of ``by`` (a course by default) and week 1..12: mean cumulative
    progress over the group's enrolments.

    The mean over enrolments of cumulative sums equals the running sum of the
    group's weekly totals divided by its number of enrolments, so only one
    row per group and week is windowed.
    """
    keys = list(by)
    gains = _weekly_gains(progress_deltas)
    sizes = gains.groupBy(*keys).agg(F.count_distinct(*ENROLMENT).alias("enrolments"))
    weekly = gains.groupBy(*keys, "week").agg(F.sum("gain").alias("gain"))
    grid = _term_weeks(sizes, keys).join(weekly, [*keys, "week"], "left")
    w = Window.partitionBy(*keys).orderBy("week")
    running = grid.withColumn("total", F.sum(F.coalesce("gain", F.lit(0.0))).over(w))
    return running.join(sizes, keys).select(
        *keys, week_label("week").alias("timestamp"),
        (F.col("total") / F.col("enrolments")).alias("avg_progress"),
    )


def mentor_contact_trend(mentor_contacts: DataFrame, by: Sequence[str] = COURSE) -> DataFrame:
    """Per group of ``by`` (a course by default) and week 1..12: total mentor
    meetings and the mean per enrolment."""
    keys = list(by)
    rows = mentor_contacts.dropDuplicates().select(*ENROLMENT, week_number().alias("week"), "communication_freq")
    sizes = rows.groupBy(*keys).agg(F.count_distinct(*ENROLMENT).alias("enrolments"))
    weekly = rows.groupBy(*keys, "week").agg(F.sum("communication_freq").alias("total"))
    grid = _term_weeks(sizes, keys).join(weekly, [*keys, "week"], "left").join(sizes, keys)
    total = F.coalesce("total", F.lit(0)).cast("bigint")
    return grid.select(
        *keys, week_label("week").alias("timestamp"),
        (total / F.col("enrolments")).alias("avg_communication_freq"),
        total.alias("total_contacts"),
    )


def mentor_meeting_effect(progress_deltas: DataFrame, mentor_contacts: DataFrame) -> DataFrame:
    """Per course: mean weekly progress gain in weeks with a mentor meeting and
    in weeks without one, and the difference (with minus without).

    A week is an enrolment's reported progress row with a gain; it had a
    meeting when the enrolment's mentor row for the same week has at least one
    meeting (no row, or a NULL count, is none). Copies are removed on both
    sides first, so the join on enrolment and week meets at most one row per
    key on each side and no key is hot.
    """
    week = [*ENROLMENT, "timestamp"]
    gains = progress_deltas.dropDuplicates().where(F.col("progress_delta").isNotNull()).select(*week, "progress_delta")
    meetings = mentor_contacts.dropDuplicates().select(*week, "communication_freq")
    met = F.coalesce(F.col("communication_freq"), F.lit(0)) > 0
    weeks = gains.join(meetings, week, "left").select(*COURSE, "progress_delta", met.alias("met"))
    with_meeting = F.avg(F.when(F.col("met"), F.col("progress_delta")))
    without = F.avg(F.when(~F.col("met"), F.col("progress_delta")))
    return weeks.groupBy(*COURSE).agg(
        F.count_if("met").alias("weeks_with_meeting"),
        with_meeting.alias("avg_gain_with_meeting"),
        F.count_if(~F.col("met")).alias("weeks_without_meeting"),
        without.alias("avg_gain_without_meeting"),
        (with_meeting - without).alias("meeting_effect"),
    )


def course_finishers(progress_deltas: DataFrame, goal: float = 1.0) -> DataFrame:
    """Enrolments whose gains add up to the goal, and the first week they reached it."""
    gains = _weekly_gains(progress_deltas).withColumn("gain", units("gain"))
    w = Window.partitionBy(*ENROLMENT).orderBy("week").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    running = gains.withColumn("so_far", F.sum("gain").over(w))
    done = units(F.lit(goal))
    per = running.groupBy(*ENROLMENT).agg(
        F.sum("gain").alias("progress"),
        F.min(F.when(F.col("so_far") >= done, F.col("week"))).alias("finished_week"),
    )
    return per.where(F.col("progress") >= done).select(
        *ENROLMENT, (F.col("progress") / UNITS).alias("progress"), F.col("finished_week").cast("bigint")
    )


def cohort_journey(students: DataFrame, courses: DataFrame, attempts: DataFrame, progress_deltas: DataFrame, goal: float = 1.0) -> DataFrame:
    """Per cohort, its students by stage: enrolled, started, finished a course, finished all their courses.

    Each stage counts only students of the stage before it. A student has
    started with any attempt at all. Students are put into stages first, so a
    cohort needs one aggregation.
    """
    finished = course_finishers(progress_deltas, goal).select(*ENROLMENT, F.lit(1).alias("done"))
    enrolled = courses.select(*ENROLMENT).distinct().join(finished, ENROLMENT, "left").groupBy("user_id").agg(
        F.count("*").alias("courses"), F.count("done").alias("finished")
    )
    started = attempts.select("user_id").distinct().withColumn("started", F.lit(True))
    stages = students.select("user_id", "cohort").join(enrolled, "user_id", "left").join(started, "user_id", "left")
    has_started = F.col("courses").isNotNull() & F.col("started").isNotNull()
    return stages.groupBy("cohort").agg(
        F.count("*").alias("students"),
        F.count("courses").alias("enrolled"),
        F.count_if(has_started).alias("started"),
        F.count_if(has_started & (F.col("finished") > 0)).alias("finished_course"),
        F.count_if(has_started & (F.col("finished") == F.col("courses"))).alias("finished_all"),
    )


def progress_completion_forecast(progress_deltas: DataFrame, goal: float = 1.0) -> DataFrame:
    """Per enrolment: the week it will reach the goal at its pace so far."""
    per = _weekly_gains(progress_deltas).groupBy(*ENROLMENT).agg(
        F.max("week").alias("last_week"),
        (F.max("week") - F.min("week") + 1).cast("bigint").alias("weeks"),
        F.sum(units("gain")).alias("units"),
    )
    per = per.withColumn("missing", (units(F.lit(goal)) - F.col("units")) * F.col("weeks"))
    projected = (
        F.when(F.col("missing") <= 0, F.col("last_week"))
        .when(F.col("units") > 0, F.col("last_week") + F.expr("(missing + units - 1) div units"))
    )
    progress = F.col("units") / UNITS
    return per.select(
        *ENROLMENT, progress.alias("progress"), (progress / F.col("weeks")).alias("weekly_rate"), projected.cast("bigint").alias("projected_week"),
    ).withColumn("on_track", F.coalesce(F.col("projected_week") <= TERM_WEEKS, F.lit(False)))


def student_key_metrics(students: DataFrame, progress_deltas: DataFrame, mentor_contacts: DataFrame) -> DataFrame:
    """Per enrolment with weekly rows: progress to date and mean meetings per term week."""
    progress = progress_deltas.dropDuplicates().groupBy(*ENROLMENT).agg(
        F.sum("progress_delta").alias("progress")
    )
    meetings = mentor_contacts.dropDuplicates().groupBy(*ENROLMENT).agg(
        (F.sum("communication_freq") / F.lit(float(TERM_WEEKS))).alias("avg_communication_freq")
    )
    metrics = progress.join(meetings, ENROLMENT, "full")
    names = students.select("user_id", full_name().alias("student_name"))
    return metrics.join(names, "user_id", "left").select(
        "user_id", "student_name", "module_name", "course_name", "progress", "avg_communication_freq"
    )


# Reference SQL (DuckDB) over the raw tables, used to test the operators above.
_WEEK = "TRY_CAST(regexp_extract(timestamp, '^Week (\\d+)$', 1) AS BIGINT)"

CUMULATIVE_PROGRESS_SQL = """
WITH p AS (SELECT DISTINCT * FROM progress_deltas)
SELECT module_name, course_name, timestamp, user_id,
       sum(progress_delta) OVER (PARTITION BY user_id, module_name, course_name ORDER BY timestamp) AS progress
FROM p ORDER BY module_name, course_name, timestamp, user_id"""

WEEKLY_PANEL_SQL = """
WITH p AS (SELECT DISTINCT * FROM progress_deltas),
e AS (SELECT DISTINCT user_id, module_name, course_name FROM p),
g AS (SELECT e.*, 'Week ' || CAST(w AS VARCHAR) AS timestamp FROM e, range(1, 13) r(w))
SELECT g.user_id, g.module_name, g.course_name, g.timestamp, coalesce(sum(p.progress_delta), 0.0) AS progress_delta
FROM g LEFT JOIN p USING (user_id, module_name, course_name, timestamp)
GROUP BY ALL"""

CLAMP_PROGRESS_GAINS_SQL = """
SELECT user_id, module_name, course_name, timestamp,
       CASE WHEN progress_delta < 0 THEN 0.0 ELSE progress_delta END AS progress_delta
FROM progress_deltas"""

_GAINS_CTE = f"""g AS (
    SELECT user_id, module_name, course_name, {_WEEK} AS week, coalesce(progress_delta, 0.0) AS gain
    FROM (SELECT DISTINCT * FROM progress_deltas)
)"""

PROGRESS_TREND_SQL = "WITH " + _GAINS_CTE + """,
sizes AS (SELECT module_name, course_name, count(DISTINCT user_id) AS n FROM g GROUP BY ALL),
grid AS (SELECT s.module_name, s.course_name, s.n, w FROM sizes s, range(1, 13) r(w))
SELECT grid.module_name, grid.course_name, 'Week ' || CAST(grid.w AS VARCHAR) AS timestamp,
       coalesce((SELECT sum(gain) FROM g WHERE g.module_name = grid.module_name
                 AND g.course_name = grid.course_name AND g.week BETWEEN 1 AND grid.w), 0.0) / grid.n AS avg_progress
FROM grid"""

MENTOR_CONTACT_TREND_SQL = f"""
WITH m AS (SELECT user_id, module_name, course_name, {_WEEK} AS week, communication_freq
           FROM (SELECT DISTINCT * FROM mentor_contacts)),
sizes AS (SELECT module_name, course_name, count(DISTINCT user_id) AS n FROM m GROUP BY ALL),
grid AS (SELECT s.module_name, s.course_name, s.n, w FROM sizes s, range(1, 13) r(w)),
tot AS (SELECT module_name, course_name, week, sum(communication_freq) AS t FROM m GROUP BY ALL)
SELECT grid.module_name, grid.course_name, 'Week ' || CAST(grid.w AS VARCHAR) AS timestamp,
       CAST(coalesce(tot.t, 0) AS DOUBLE) / grid.n AS avg_communication_freq,
       CAST(coalesce(tot.t, 0) AS BIGINT) AS total_contacts
FROM grid LEFT JOIN tot ON tot.module_name = grid.module_name AND tot.course_name = grid.course_name
                       AND tot.week = grid.w"""

COURSE_FINISHERS_SQL = "WITH " + _GAINS_CTE + """,
e AS (SELECT * REPLACE (CAST(gain AS DECIMAL(18, 10)) AS gain) FROM g),
r AS (SELECT *, sum(gain) OVER (PARTITION BY user_id, module_name, course_name ORDER BY week) AS so_far FROM e)
SELECT user_id, module_name, course_name, CAST(sum(gain) AS DOUBLE) AS progress,
       CAST(min(week) FILTER (WHERE so_far >= 1.0) AS BIGINT) AS finished_week
FROM r GROUP BY ALL HAVING sum(gain) >= 1.0"""

PROGRESS_COMPLETION_FORECAST_SQL = "WITH " + _GAINS_CTE + """,
per AS (
    SELECT user_id, module_name, course_name, max(week) - min(week) + 1 AS weeks, max(week) AS lw,
           CAST(sum(CAST(round(gain * 10000000000) AS BIGINT)) AS BIGINT) AS units
    FROM g GROUP BY ALL
),
f AS (
    SELECT *, CASE WHEN units >= 10000000000 THEN lw
                   WHEN units > 0 THEN lw + ((10000000000 - units) * weeks + units - 1) // units END AS projected_week
    FROM per
)
SELECT user_id, module_name, course_name, units / 1e10 AS progress, units / 1e10 / weeks AS weekly_rate,
       CAST(projected_week AS BIGINT) AS projected_week, coalesce(projected_week <= 12, false) AS on_track
FROM f"""

STUDENT_KEY_METRICS_SQL = """
WITH p AS (SELECT user_id, module_name, course_name, sum(progress_delta) AS progress
           FROM (SELECT DISTINCT * FROM progress_deltas) GROUP BY ALL),
m AS (SELECT user_id, module_name, course_name, sum(communication_freq) / 12.0 AS avg_communication_freq
      FROM (SELECT DISTINCT * FROM mentor_contacts) GROUP BY ALL),
j AS (SELECT * FROM p FULL JOIN m USING (user_id, module_name, course_name))
SELECT j.user_id, s.first_name || ' ' || s.last_name AS student_name, j.module_name, j.course_name,
       j.progress, CAST(j.avg_communication_freq AS DOUBLE) AS avg_communication_freq
FROM j LEFT JOIN students s ON j.user_id = s.user_id"""

MENTOR_MEETING_EFFECT_SQL = """
WITH g AS (SELECT DISTINCT * FROM progress_deltas),
m AS (SELECT DISTINCT * FROM mentor_contacts),
w AS (
    SELECT g.module_name, g.course_name, g.progress_delta AS gain, coalesce(m.communication_freq, 0) > 0 AS met
    FROM g LEFT JOIN m ON g.user_id = m.user_id AND g.module_name = m.module_name
                      AND g.course_name = m.course_name AND g.timestamp = m.timestamp
    WHERE g.progress_delta IS NOT NULL
)
SELECT module_name, course_name,
       count(*) FILTER (WHERE met) AS weeks_with_meeting,
       avg(gain) FILTER (WHERE met) AS avg_gain_with_meeting,
       count(*) FILTER (WHERE NOT met) AS weeks_without_meeting,
       avg(gain) FILTER (WHERE NOT met) AS avg_gain_without_meeting,
       avg(gain) FILTER (WHERE met) - avg(gain) FILTER (WHERE NOT met) AS meeting_effect
FROM w GROUP BY module_name, course_name"""

COHORT_JOURNEY_SQL = """
WITH gains AS (
    SELECT DISTINCT * FROM progress_deltas
), totals AS (
    SELECT user_id, module_name, course_name, sum(CAST(coalesce(progress_delta, 0) AS DECIMAL(18, 10))) >= 1 AS finished
    FROM gains GROUP BY user_id, module_name, course_name
), enrolled AS (
    SELECT user_id, bool_or(coalesce(finished, false)) AS one_course, bool_and(coalesce(finished, false)) AS all_courses
    FROM (SELECT DISTINCT user_id, module_name, course_name FROM courses) LEFT JOIN totals USING (user_id, module_name, course_name)
    GROUP BY user_id
), started AS (
    SELECT * FROM enrolled WHERE user_id IN (SELECT user_id FROM attempts)
)
SELECT s.cohort, count(*) AS students, count(e.user_id) AS enrolled, count(b.user_id) AS started,
       count(*) FILTER (b.one_course) AS finished_course, count(*) FILTER (b.all_courses) AS finished_all
FROM students s LEFT JOIN enrolled e USING (user_id) LEFT JOIN started b USING (user_id)
GROUP BY s.cohort"""
