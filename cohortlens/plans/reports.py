"""Batch jobs: each reads the tables it needs from a folder and returns one result.

Every function takes ``(spark, root)``, where ``root`` is a folder of Parquet
tables named after the school's tables. Jobs that also publish their result
as a headed CSV folder write it under ``out`` (by default a fresh folder in
the session's shared folder) and return the result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import attention, difficulty, history, prepare, probability, progress, quality, rasch, reports, sessions, similar, staff, warning
from cohortlens.operators.clean import latest_submissions
from cohortlens.sources.csv import write_csv
from cohortlens.sources.tables import fresh_output_dir, load_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return load_table(spark, root, name)


def _attempts(spark: SparkSession, root: str) -> DataFrame:
    """Attempts with one row per submission: its latest received row."""
    return latest_submissions(load_table(spark, root, "attempts"))


def _published(spark: SparkSession, df: DataFrame, job: str, folder: str, out: str | None) -> DataFrame:
    """Compute ``df`` once, publish it, and return the computed rows in their order."""
    target = out or fresh_output_dir(spark, job)
    computed = df.checkpoint()
    write_csv(computed, f"{target.rstrip('/')}/{folder}")
    return computed


# Students who need attention.

def stuck_attempts(spark: SparkSession, root: str) -> DataFrame:
    return attention.stuck_attempts(_t(spark, root, "students"), _attempts(spark, root))


def stuck_attempts_still_unsolved(spark: SparkSession, root: str) -> DataFrame:
    return attention.still_unsolved_attempts(_t(spark, root, "students"), _attempts(spark, root))


def stuck_history(spark: SparkSession, root: str) -> DataFrame:
    return history.stuck_history(_t(spark, root, "students"), _t(spark, root, "attempts"))


def task_score_history(spark: SparkSession, root: str) -> DataFrame:
    return history.task_score_history(_t(spark, root, "attempts"))


def finish_early_warning(spark: SparkSession, root: str) -> DataFrame:
    return warning.finish_early_warning(*(_t(spark, root, n) for n in ("progress_deltas", "mentor_contacts", "attempts", "tasks")))


def mentor_call_list(spark: SparkSession, root: str) -> DataFrame:
    return staff.mentor_call_list(
        _t(spark, root, "students"), _t(spark, root, "tasks"), _attempts(spark, root), _t(spark, root, "staff"), _t(spark, root, "staff_contacts")
    )


def reviewer_directory(spark: SparkSession, root: str) -> DataFrame:
    return staff.reviewer_directory(*(_t(spark, root, n) for n in ("staff", "course_staff", "staff_contacts")))


def mentor_weekly_load(spark: SparkSession, root: str) -> DataFrame:
    return staff.mentor_weekly_load(*(_t(spark, root, n) for n in ("staff", "course_staff", "staff_contacts")))


def struggling_students(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    df = attention.struggling_students(_t(spark, root, "students"), _t(spark, root, "tasks"), _attempts(spark, root))
    return _published(spark, df, "struggling_students", "attention_to_this_students_1", out)


def hard_tasks_by_student(spark: SparkSession, root: str) -> DataFrame:
    return attention.hard_tasks_by_student(_t(spark, root, "students"), _attempts(spark, root))


def low_involvement_students(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    df = attention.low_involvement_students(_t(spark, root, "students"), _t(spark, root, "courses"))
    return _published(spark, df, "low_involvement_students", "attention_to_this_students_2", out)


def slow_progress_students(spark: SparkSession, root: str) -> DataFrame:
    return attention.slow_progress_students(_t(spark, root, "students"), _t(spark, root, "progress_deltas"))


def attention_list(spark: SparkSession, root: str) -> DataFrame:
    students, tasks = _t(spark, root, "students"), _t(spark, root, "tasks")
    return attention.attention_list(
        attention.struggling_students(students, tasks, _attempts(spark, root), ordered=False),
        attention.low_involvement_students(students, _t(spark, root, "courses"), ordered=False),
        attention.slow_progress_students(students, _t(spark, root, "progress_deltas")),
    )


def students_not_started(spark: SparkSession, root: str) -> DataFrame:
    return attention.students_not_started(
        _t(spark, root, "students"), _t(spark, root, "courses"), _t(spark, root, "attempts")
    )


def disengaged_students(spark: SparkSession, root: str) -> DataFrame:
    return attention.disengaged_students(
        _t(spark, root, "students"), _t(spark, root, "courses"), _t(spark, root, "attempts")
    )


def mentor_contact_gaps(spark: SparkSession, root: str) -> DataFrame:
    return attention.mentor_contact_gaps(
        _t(spark, root, "courses"), _t(spark, root, "progress_deltas"), _t(spark, root, "mentor_contacts")
    )


# Task difficulty.

def user_task_complexity(spark: SparkSession, root: str) -> DataFrame:
    return difficulty.user_task_complexity(_attempts(spark, root))


def task_complexity(spark: SparkSession, root: str) -> DataFrame:
    return difficulty.task_complexity(_attempts(spark, root))


def hardest_tasks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    df = difficulty.hardest_tasks(_t(spark, root, "tasks"), _attempts(spark, root))
    return _published(spark, df, "hardest_tasks", "very_complex_tasks", out)


def easiest_tasks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    df = difficulty.easiest_tasks(_t(spark, root, "tasks"), _attempts(spark, root))
    return _published(spark, df, "easiest_tasks", "very_easy_tasks", out)


def extreme_tasks(spark: SparkSession, root: str) -> DataFrame:
    return difficulty.extreme_tasks(_t(spark, root, "tasks"), _attempts(spark, root))


def solve_rate_by_attempt(spark: SparkSession, root: str) -> DataFrame:
    return difficulty.solve_rate_by_attempt(_attempts(spark, root))


def task_rating(spark: SparkSession, root: str) -> DataFrame:
    return difficulty.task_rating(_t(spark, root, "tasks"))


def task_status_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return difficulty.task_status_breakdown(_attempts(spark, root))


def task_rating_vs_complexity(spark: SparkSession, root: str) -> DataFrame:
    return difficulty.task_rating_vs_complexity(_t(spark, root, "tasks"), _attempts(spark, root))


def task_solve_curve(spark: SparkSession, root: str) -> DataFrame:
    return difficulty.task_solve_curve(_attempts(spark, root))


def study_sessions(spark: SparkSession, root: str) -> DataFrame:
    return sessions.study_sessions(_attempts(spark, root))


def time_to_solve(spark: SparkSession, root: str) -> DataFrame:
    return difficulty.time_to_solve(_attempts(spark, root))


def task_difficulty_drift(spark: SparkSession, root: str) -> DataFrame:
    return difficulty.task_difficulty_drift(_attempts(spark, root))


def attempt_interval_profile(spark: SparkSession, root: str) -> DataFrame:
    return difficulty.attempt_interval_profile(_attempts(spark, root))


def task_difficulty_rasch(spark: SparkSession, root: str) -> DataFrame:
    return rasch.task_difficulty_rasch(_attempts(spark, root))


def approx_complexity_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return difficulty.approx_complexity_quantiles(_t(spark, root, "tasks"), _attempts(spark, root))


def approx_time_to_solve_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return difficulty.approx_time_to_solve_quantiles(_t(spark, root, "tasks"), _attempts(spark, root))


# Progress and mentor meetings.

def cumulative_progress(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    df = progress.cumulative_progress(_t(spark, root, "progress_deltas"))
    return _published(spark, df, "cumulative_progress", "progress", out)


def weekly_panel(spark: SparkSession, root: str) -> DataFrame:
    return progress.weekly_panel(_t(spark, root, "progress_deltas"))


def clamp_metrics(spark: SparkSession, root: str) -> DataFrame:
    return progress.clamp_progress_gains(_t(spark, root, "progress_deltas"))


def progress_trend(spark: SparkSession, root: str) -> DataFrame:
    return progress.progress_trend(_t(spark, root, "progress_deltas"))


def mentor_contact_trend(spark: SparkSession, root: str) -> DataFrame:
    return progress.mentor_contact_trend(_t(spark, root, "mentor_contacts"))


def cohort_journey(spark: SparkSession, root: str) -> DataFrame:
    return progress.cohort_journey(*(_t(spark, root, n) for n in ("students", "courses", "attempts", "progress_deltas")))


def course_finishers(spark: SparkSession, root: str) -> DataFrame:
    return progress.course_finishers(_t(spark, root, "progress_deltas"))


def progress_completion_forecast(spark: SparkSession, root: str) -> DataFrame:
    return progress.progress_completion_forecast(_t(spark, root, "progress_deltas"))


def mentor_meeting_effect(spark: SparkSession, root: str) -> DataFrame:
    return progress.mentor_meeting_effect(_t(spark, root, "progress_deltas"), _t(spark, root, "mentor_contacts"))


def student_key_metrics(spark: SparkSession, root: str) -> DataFrame:
    return progress.student_key_metrics(
        _t(spark, root, "students"), _t(spark, root, "progress_deltas"), _t(spark, root, "mentor_contacts")
    )


# Dashboard datasets.

def attempt_details(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    df = reports.attempt_details(_t(spark, root, "students"), _t(spark, root, "tasks"), _attempts(spark, root))
    return _published(spark, df, "attempt_details", "joined_data", out)


def student_performance(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    df = reports.student_performance(_t(spark, root, "students"), _t(spark, root, "tasks"), _attempts(spark, root))
    return _published(spark, df, "student_performance", "student_performance", out)


def selection_rollup(spark: SparkSession, root: str) -> DataFrame:
    return reports.selection_rollup(
        _t(spark, root, "courses"), modules=("Foundations", "Modelling"), course_names=("Theory", "Project")
    )


def student_contacts(spark: SparkSession, root: str) -> DataFrame:
    return reports.student_contacts(_t(spark, root, "students"), _t(spark, root, "courses"), "Foundations")


def student_requests(spark: SparkSession, root: str) -> DataFrame:
    return reports.student_requests(_t(spark, root, "students"), _t(spark, root, "communication_log"))


def course_quality(spark: SparkSession, root: str) -> DataFrame:
    return reports.course_quality(_t(spark, root, "courses"))


def task_attempt_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.task_attempt_totals(_t(spark, root, "students"), _t(spark, root, "tasks"), _attempts(spark, root))


def course_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.course_summary(
        _t(spark, root, "tasks"), _attempts(spark, root), _t(spark, root, "courses"), _t(spark, root, "mentor_contacts")
    )


def student_course_card(spark: SparkSession, root: str) -> DataFrame:
    return reports.student_course_card(
        _t(spark, root, "students"), _t(spark, root, "tasks"), _attempts(spark, root), _t(spark, root, "courses"),
        _t(spark, root, "progress_deltas"), _t(spark, root, "mentor_contacts"),
    )


def weekly_attempt_activity(spark: SparkSession, root: str) -> DataFrame:
    return reports.weekly_attempt_activity(_t(spark, root, "tasks"), _attempts(spark, root))


def approx_active_students(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_active_students(_t(spark, root, "tasks"), _t(spark, root, "attempts"))


def cohort_progress_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.cohort_progress_summary(_t(spark, root, "students"), _t(spark, root, "courses"))


def similar_requests(spark: SparkSession, root: str) -> DataFrame:
    return similar.similar_requests(_t(spark, root, "communication_log"))


def repeated_requests(spark: SparkSession, root: str) -> DataFrame:
    return reports.repeated_requests(_t(spark, root, "students"), _t(spark, root, "communication_log"))


def requests_by_topic(spark: SparkSession, root: str) -> DataFrame:
    return reports.requests_by_topic(_t(spark, root, "communication_log"))


# Table preparation.

def enrolment_grid(spark: SparkSession, root: str) -> DataFrame:
    return prepare.enrolment_grid(_t(spark, root, "students"), _t(spark, root, "tasks"))


# Data quality.

def attempt_sequence_gaps(spark: SparkSession, root: str) -> DataFrame:
    return quality.attempt_sequence_gaps(_attempts(spark, root))


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.constraint_violations(
        _t(spark, root, "students"), _t(spark, root, "tasks"), _t(spark, root, "attempts"), _t(spark, root, "courses")
    )


def duplicate_attempt_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_attempt_keys(_attempts(spark, root))


def orphan_attempts(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_attempts(_attempts(spark, root), _t(spark, root, "students"), _t(spark, root, "tasks"))


def attempt_status_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.attempt_status_profile(_t(spark, root, "attempts"))


def namesakes(spark: SparkSession, root: str) -> DataFrame:
    return quality.namesakes(_t(spark, root, "students"))


def duplicate_student_emails(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_student_emails(_t(spark, root, "students"))


def late_attempt_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_attempt_arrivals(_t(spark, root, "attempts"))


# The Bayes question.

def bayes_posterior(spark: SparkSession, root: str) -> DataFrame:
    return probability.bayes_posterior(_t(spark, root, "track_rates"))


def class_posterior(spark: SparkSession, root: str) -> DataFrame:
    return probability.class_posterior(_t(spark, root, "test_results"))


def track_pass_rates(spark: SparkSession, root: str) -> DataFrame:
    return probability.track_pass_rates(_t(spark, root, "test_results"))


def track_naive_bayes(spark: SparkSession, root: str) -> DataFrame:
    return probability.track_naive_bayes(_t(spark, root, "test_results"))
