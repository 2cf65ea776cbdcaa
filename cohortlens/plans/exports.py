"""Publishing tables and reports as headed CSV folders, and the dashboard refresh."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortlens.operators import attention, difficulty, progress, reports
from cohortlens.operators.clean import latest_submissions
from cohortlens.sources.csv import write_csv
from cohortlens.sources.schemas import SCHEMAS
from cohortlens.sources.tables import fresh_output_dir, load_table

WRITTEN = T.StructType([
    T.StructField("folder", T.StringType(), False), T.StructField("rows_written", T.LongType(), False),
])

# Base tables published for the dashboard tool: folder, source table, columns in order.
BASE_TABLE_EXPORTS = (
    ("students", "students", ("user_id", "first_name", "last_name", "user_email")),
    ("tasks", "tasks", ("task_id", "task_name", "module_name", "course_name", "student_feedback")),
    ("attempts", "attempts", ("user_id", "task_id", "attempt_number", "attempt_status")),
    ("courses", "courses", ("user_id", "module_name", "course_name", "progress", "involvement", "feedback")),
    ("communication_log", "communication_log", ("user_id", "module_name", "course_name", "message")),
    ("communication_w_mentors", "mentor_contacts",
     ("user_id", "module_name", "course_name", "timestamp", "communication_freq")),
)


#: Outputs of one run that are written at the same time, so that small ones share the executors.
CONCURRENT_WRITES = 2


def _each_at_once(write: Callable[[str, DataFrame], int], outputs: Iterable[tuple[str, DataFrame]], writers: int) -> list[tuple[str, int]]:
    """Run ``write(name, df)`` for every output from ``writers`` driver threads;
    results come in the order of ``outputs``."""
    items = list(outputs)
    with ThreadPoolExecutor(max_workers=writers) as pool:
        counts = list(pool.map(lambda item: write(*item), items))
    return [(name, n) for (name, _), n in zip(items, counts)]


def export_tables(spark: SparkSession, tables: dict[str, DataFrame], out: str, writers: int = CONCURRENT_WRITES) -> DataFrame:
    """Write each base table's published columns as a headed CSV folder under ``out``.

    Rows are written as stored, without de-duplication or trimming. Returns
    one row per folder with the number of rows in it.
    """
    columns = {folder: cols for folder, _, cols in BASE_TABLE_EXPORTS}
    outputs = [(folder, tables[source]) for folder, source, _ in BASE_TABLE_EXPORTS]
    counts = _each_at_once(lambda folder, df: write_csv(df, f"{out}/{folder}", columns[folder]), outputs, writers)
    return spark.createDataFrame(counts, WRITTEN)


def cohort_tables_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export the base tables as CSV folders for the dashboard tool."""
    target = (out or fresh_output_dir(spark, "cohort_tables_export")).rstrip("/")
    tables = {source: load_table(spark, root, source) for _, source, _ in BASE_TABLE_EXPORTS}
    return export_tables(spark, tables, target)


def curator_reports(tables: dict[str, DataFrame], resolved_attempts: DataFrame) -> dict[str, DataFrame]:
    """The reporting run's result tables, by CSV folder name.

    ``resolved_attempts`` holds one row per submission and is shared by the
    reports that need attempts.
    """
    students, tasks, courses = tables["students"], tables["tasks"], tables["courses"]
    attempts = resolved_attempts
    return {
        "attention_to_this_students_1": attention.struggling_students(students, tasks, attempts),
        "attention_to_this_students_2": attention.low_involvement_students(students, courses),
        "very_complex_tasks": difficulty.hardest_tasks(tasks, attempts),
        "very_easy_tasks": difficulty.easiest_tasks(tasks, attempts),
        "joined_data": reports.attempt_details(students, tasks, attempts),
        "student_performance": reports.student_performance(students, tasks, attempts),
        "progress": progress.cumulative_progress(tables["progress_deltas"]),
    }


def curator_reports_export(spark: SparkSession, root: str, out: str | None = None, writers: int = CONCURRENT_WRITES) -> DataFrame:
    """Compute the curator's reports from the raw tables and write each as a CSV folder.

    ``root`` holds the raw tables; ``out`` receives one folder per report.
    Returns the rows written per folder (0 for an empty report, whose folder
    then holds only a header).
    """
    target = (out or fresh_output_dir(spark, "curator_reports_export")).rstrip("/")
    names = ("students", "tasks", "attempts", "courses", "progress_deltas")
    tables = {n: load_table(spark, root, n) for n in names}
    resolved = _resolved_attempts(spark, tables["attempts"])
    results = curator_reports(tables, resolved)
    counts = _each_at_once(lambda folder, df: write_csv(df, f"{target}/{folder}"), results.items(), writers)
    return spark.createDataFrame(counts, WRITTEN)


def _resolved_attempts(spark: SparkSession, attempts: DataFrame) -> DataFrame:
    """Attempts resolved to one row per submission, written once to a work folder.

    The written table cuts the lineage, and every report that needs the
    attempts reads it instead of resolving the raw files again.
    """
    path = fresh_output_dir(spark, "resolved_attempts")
    latest_submissions(attempts).write.parquet(path)
    return spark.read.schema(SCHEMAS["attempts"]).parquet(path)


def dashboard_datasets(tables: dict[str, DataFrame], resolved_attempts: DataFrame) -> dict[str, DataFrame]:
    """Every dataset behind the curator's dashboard, for all modules, courses and students.

    ``tables`` holds the raw tables; ``resolved_attempts`` the attempts with
    one row per submission.
    """
    s, t, c = tables["students"], tables["tasks"], tables["courses"]
    p, m, log = tables["progress_deltas"], tables["mentor_contacts"], tables["communication_log"]
    a = resolved_attempts
    struggling = attention.struggling_students(s, t, a, ordered=False)
    low = attention.low_involvement_students(s, c, ordered=False)
    slow = attention.slow_progress_students(s, p)
    datasets: dict[str, Callable[[], DataFrame]] = {
        "attention_list": lambda: attention.attention_list(struggling, low, slow),
        "students_not_started": lambda: attention.students_not_started(s, c, tables["attempts"]),
        "disengaged_students": lambda: attention.disengaged_students(s, c, tables["attempts"]),
        "mentor_contact_gaps": lambda: attention.mentor_contact_gaps(c, p, m),
        "student_contacts": lambda: reports.student_contacts(s, c, None),
        "student_course_card": lambda: reports.student_course_card(s, t, a, c, p, m),
        "student_key_metrics": lambda: progress.student_key_metrics(s, p, m),
        "progress_trend": lambda: progress.progress_trend(p),
        "mentor_contact_trend": lambda: progress.mentor_contact_trend(m),
        "student_requests": lambda: reports.student_requests(s, log),
        "requests_by_topic": lambda: reports.requests_by_topic(log),
        "course_quality": lambda: reports.course_quality(c),
        "course_summary": lambda: reports.course_summary(t, a, c, m),
        "task_rating": lambda: difficulty.task_rating(t),
        "extreme_tasks": lambda: difficulty.extreme_tasks(t, a),
        "task_attempt_totals": lambda: reports.task_attempt_totals(s, t, a),
        "weekly_attempt_activity": lambda: reports.weekly_attempt_activity(t, a),
    }
    return {name: make() for name, make in datasets.items()}


def dashboard_datasets_refresh(spark: SparkSession, root: str, out: str | None = None, writers: int = CONCURRENT_WRITES) -> DataFrame:
    """Daily refresh: write every dashboard dataset as a Parquet table under ``out``.

    The resolved attempts are written once to the shared folder first, which
    cuts their lineage, so the datasets that use them read that table rather
    than re-resolving the raw files. Returns the rows written per dataset.
    """
    target = (out or fresh_output_dir(spark, "dashboard_datasets_refresh")).rstrip("/")
    names = ("students", "tasks", "attempts", "courses", "progress_deltas", "mentor_contacts", "communication_log")
    tables = {n: load_table(spark, root, n) for n in names}
    resolved = _resolved_attempts(spark, tables["attempts"])
    datasets = dashboard_datasets(tables, resolved)

    def write(name: str, df: DataFrame) -> int:
        df.write.mode("overwrite").parquet(f"{target}/{name}")
        return spark.read.parquet(f"{target}/{name}").count()

    counts = _each_at_once(write, datasets.items(), writers)
    return spark.createDataFrame(counts, WRITTEN).withColumnRenamed("folder", "dataset")


# Reference SQL (DuckDB) of the rows written per folder.
BASE_TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{folder}' AS folder, count(*) AS rows_written FROM {source}"
    for folder, source, _ in BASE_TABLE_EXPORTS
)


_REPORTS_SQL = {
    "attention_to_this_students_1": attention.STRUGGLING_STUDENTS_SQL,
    "attention_to_this_students_2": attention.LOW_INVOLVEMENT_STUDENTS_SQL,
    "very_complex_tasks": difficulty.HARDEST_TASKS_SQL,
    "very_easy_tasks": difficulty.EASIEST_TASKS_SQL,
    "joined_data": reports.ATTEMPT_DETAILS_SQL,
    "student_performance": reports.STUDENT_PERFORMANCE_SQL,
    "progress": progress.CUMULATIVE_PROGRESS_SQL,
}
REPORT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{folder}' AS folder, (SELECT count(*) FROM ({sql})) AS rows_written"
    for folder, sql in _REPORTS_SQL.items()
)
