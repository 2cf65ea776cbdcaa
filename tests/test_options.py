"""The operators' options: numeric week order, untried tasks, grouping of trends."""

from __future__ import annotations

import math

from builders import attempts, progress_deltas, tasks

from cohortlens.functions.columns import week_number
from cohortlens.operators import difficulty, progress


def test_running_total_in_week_order(spark):
    deltas = progress_deltas(spark, [
        ("U1", "M1", "C1", "Week 2", 0.2), ("U1", "M1", "C1", "Week 10", 0.5), ("U1", "M1", "C1", "Week 1", 0.1),
    ])
    as_text = [(r.timestamp, r.progress) for r in progress.cumulative_progress(deltas).collect()]
    by_number = {r.timestamp: r.progress for r in progress.cumulative_progress(deltas, week_number()).collect()}
    assert [t for t, _ in as_text] == ["Week 1", "Week 10", "Week 2"]
    assert math.isclose(dict(as_text)["Week 10"], 0.6)
    assert math.isclose(by_number["Week 2"], 0.3) and math.isclose(by_number["Week 10"], 0.8)


def test_untried_tasks_can_be_left_out_of_the_tails(spark):
    catalogue = tasks(spark, ["TA", "TB", "TC"])
    tried = attempts(spark, [("U1", "TA", 1, "success"), ("U1", "TB", 1, "fail"), ("U1", "TB", 2, "success")])
    with_untried = {(r.task, r.task_type) for r in difficulty.extreme_tasks(catalogue, tried).collect()}
    without = {(r.task, r.task_type) for r in difficulty.extreme_tasks(catalogue, tried, include_untried=False).collect()}
    assert ("TC", "very easy") in with_untried
    assert without == with_untried - {("TC", "very easy")}


def test_trends_group_by_module(spark):
    deltas = progress_deltas(spark, [
        ("U1", "M1", "C1", "Week 1", 0.2), ("U1", "M1", "C2", "Week 1", 0.4), ("U2", "M1", "C1", "Week 2", 0.3),
    ])
    rows = {r.timestamp: r.avg_progress for r in progress.progress_trend(deltas, by=("module_name",)).collect()}
    assert len(rows) == 12
    assert math.isclose(rows["Week 1"], 0.6 / 3) and math.isclose(rows["Week 2"], 0.9 / 3)
    assert math.isclose(rows["Week 12"], 0.9 / 3)


def test_bayes_rule_gives_the_worked_answer(spark):
    from cohortlens.operators import probability
    from cohortlens.sources.schemas import TRACK_RATES

    rates = spark.createDataFrame([("intake", "programming", 0.6, 0.7), ("intake", "analytics", 0.4, 0.8)], TRACK_RATES)
    got = {r.track: (r.evidence, r.posterior) for r in probability.bayes_posterior(rates).collect()}
    assert math.isclose(got["analytics"][0], 0.74)
    assert math.isclose(got["analytics"][1], 16 / 37) and math.isclose(got["programming"][1], 21 / 37)


def test_posterior_from_rows_per_group(spark):
    from cohortlens.operators import probability

    # Made-up test outcomes: 10 programming students with 7 passes, 5 analytics students with 4.
    rows = [("a", "programming", i < 7) for i in range(10)] + [("a", "analytics", i < 4) for i in range(5)]
    rows += [("b", "analytics", True), ("b", None, True), ("b", "analytics", None)]
    df = spark.createDataFrame(rows, "intake string, track string, passed boolean")
    got = {(r.intake, r.track): r for r in probability.posterior_from_rows(df, "track", "passed", by=("intake",)).collect()}
    a = got[("a", "analytics")]
    assert math.isclose(a.prior, 5 / 15) and math.isclose(a.likelihood, 0.8) and math.isclose(a.evidence, 11 / 15)
    assert math.isclose(a.posterior, 4 / 11)
    assert math.isclose(got[("b", "analytics")].posterior, 1.0) and len(got) == 3


def test_difficulty_drift_between_term_halves(spark):
    from datetime import timedelta

    from builders import T0

    from cohortlens.sources.schemas import ATTEMPTS

    week8 = T0 + timedelta(weeks=7)
    rows = [
        (1, "U1", "TA", 1, "success", T0, T0),
        (2, "U2", "TA", 1, "fail", T0, T0), (3, "U2", "TA", 2, "success", T0, T0),
        (4, "U3", "TA", 1, "fail", week8, week8),
        (5, "U4", "TB", 1, "success", week8, week8),
        (6, "U5", "TB", 1, "fail", T0 - timedelta(days=30), T0),
    ]
    got = {r.task_id: tuple(r)[1:] for r in difficulty.task_difficulty_drift(spark.createDataFrame(rows, ATTEMPTS)).collect()}
    assert got["TA"] == (2, 1.5, 1, 10.0, 8.5)
    assert got["TB"] == (0, None, 1, 1.0, None)


def test_meeting_effect_compares_weeks_with_and_without_a_meeting(spark):
    from cohortlens.sources.schemas import MENTOR_CONTACTS

    deltas = progress_deltas(spark, [
        ("U1", "M1", "C1", "Week 1", 0.1), ("U1", "M1", "C1", "Week 1", 0.1), ("U1", "M1", "C1", "Week 2", 0.3),
        ("U2", "M1", "C1", "Week 1", 0.2), ("U2", "M1", "C1", "Week 2", None),
    ])
    meetings = spark.createDataFrame([
        ("U1", "M1", "C1", "Week 2", 2), ("U2", "M1", "C1", "Week 1", 0), ("U2", "M1", "C1", "Week 2", 1),
    ], MENTOR_CONTACTS)
    (row,) = progress.mentor_meeting_effect(deltas, meetings).collect()
    assert (row.weeks_with_meeting, row.weeks_without_meeting) == (1, 2)
    assert math.isclose(row.avg_gain_with_meeting, 0.3) and math.isclose(row.avg_gain_without_meeting, 0.15)
    assert math.isclose(row.meeting_effect, 0.15)


def test_repeated_requests_count_distinct_send_times(spark):
    from datetime import timedelta

    from builders import T0, students

    from cohortlens.operators import reports
    from cohortlens.sources.schemas import COMMUNICATION_LOG

    # Made-up request texts for the test.
    log = spark.createDataFrame([
        ("U1", "M1", "C1", "How do I submit?", T0),
        ("U1", "M1", "C1", "how do  I submit? ", T0 + timedelta(days=1)),
        ("U1", "M1", "C1", "How do I submit?", T0 + timedelta(days=1)),
        ("U2", "M1", "C1", "Deadline?", T0), ("U2", "M1", "C1", "Deadline?", T0),
        ("U3", None, None, "", T0), ("U3", None, None, "", T0 + timedelta(days=2)),
    ], COMMUNICATION_LOG)
    names = students(spark, [("U1", "Ada", "One"), ("U2", "Ben", "Two")])
    rows = reports.repeated_requests(names, log).collect()
    assert [(r.user_id, r.student_name, r.topic, r.times_sent) for r in rows] == [("U1", "Ada One", "how do i submit?", 2)]
    assert rows[0].last_sent_at - rows[0].first_sent_at == timedelta(days=1)


def test_measures_are_capped_and_truncated(spark):
    frame = spark.createDataFrame([(1.7, -2.9), (9.2, 0.4), (None, None)], "level double, count double")
    rows = progress.clamp_metrics(frame, lower={"count": -2.0}, upper={"level": 5.0}, truncate=("count",)).collect()
    assert [tuple(r) for r in rows] == [(1.7, -2), (5.0, 0), (None, None)]


def test_the_panel_also_completes_mentor_meetings(spark):
    from cohortlens.sources.schemas import MENTOR_CONTACTS

    met = spark.createDataFrame([("U1", "M1", "C1", "Week 2", 3), ("U1", "M1", "C1", "Week 2", 3)], MENTOR_CONTACTS)
    rows = progress.weekly_panel(met, "communication_freq").collect()
    assert {r.timestamp: r.communication_freq for r in rows} == {f"Week {w}": 3 if w == 2 else 0 for w in range(1, 13)}


def test_levels_of_chosen_students(spark):
    from builders import courses

    from cohortlens.operators import reports

    rows = [("U1", "M1", "C1", 0.2, None, None), ("U1", "M1", "C2", 0.4, None, None), ("U2", "M1", "C1", 1.0, None, None)]
    (row,) = reports.selection_rollup(courses(spark, rows), users=["U1"]).collect()
    assert (round(row.avg_progress, 6), row.enrolments) == (0.3, 2)


def test_attention_list_is_not_sorted_on_the_way(spark, data_dir):
    from cohortlens.plans import reports as jobs

    plan = jobs.attention_list(spark, str(data_dir / "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" not in plan


def test_approximate_figures_are_close_to_exact_ones(spark, data_dir):
    from compare import duck

    from cohortlens.operators import measures
    from cohortlens.plans import reports as jobs

    root = str(data_dir / "sf0.1")
    con = duck(root)
    exact = {r[:3]: r[4] for r in con.execute(measures.ACTIVE_STUDENTS_BY_SELECTION_SQL).fetchall() if r[1] and r[2] == r[3] and 1 <= r[2] <= 12}
    got = {tuple(r)[:3]: r[3] for r in jobs.approx_active_students(spark, root).collect()}
    assert got.keys() == exact.keys() and sum(abs(got[k] - n) <= 0.05 * n for k, n in exact.items()) >= 0.95 * len(exact)

    # Each approximate quantile lies between the exact ones a hundredth of the ranks below and above.
    from pyspark.sql import functions as F

    from cohortlens.operators.clean import latest_submissions
    from cohortlens.sources.tables import load_tables

    catalogue, log = load_tables(spark, root, "tasks", "attempts")
    tried = latest_submissions(log)
    for job, values, column, shares in (
        (jobs.approx_complexity_quantiles, difficulty.task_complexity(tried), "complexity", {"q25": 0.25, "q50": 0.5, "q75": 0.75}),
        (jobs.approx_time_to_solve_quantiles, difficulty.solve_times(tried), "seconds", {"p50": 0.5, "p90": 0.9}),
    ):
        bounds = [F.percentile(column, share + side).alias(f"{name}{side}") for name, share in shares.items() for side in (-0.01, 0.01)]
        courses = ["module_name", "course_name"]
        exact = values.join(catalogue, "task_id").groupBy(*courses).agg(*bounds)
        rows = job(spark, root).join(exact, courses).collect()
        assert len(rows) == 12 and all(r[f"{name}-0.01"] <= r[name] <= r[f"{name}0.01"] for r in rows for name in shares)


def test_a_common_question_is_found_under_pasted_output(spark):
    from datetime import timedelta

    from builders import T0

    from cohortlens.operators.similar import similar_requests
    from cohortlens.sources.schemas import COMMUNICATION_LOG

    # Made-up request texts for the test.
    common, shorter = "how do I install the course package on windows", "how do I install the package"
    texts = [common] * 3 + [shorter] * 2 + ["on Windows how do I install the course  package\nTraceback line 1 error", "how do I install something else", "the the the the the"]
    log = spark.createDataFrame([("U1", None, None, t, T0 + timedelta(minutes=i)) for i, t in enumerate(texts)], COMMUNICATION_LOG)
    got = {r.topic: r.common_topic for r in similar_requests(log.union(log)).collect()}
    assert {k[:12]: v for k, v in got.items() if v != k} == {"on windows h": common.lower()}
