"""Jobs that load, merge and stream the submission and request feeds from a folder of tables.

Each takes ``(spark, root)``; its tables, stream checkpoints and state live
in a fresh folder under the session's shared folder (``spark.checkpoint.dir``)
unless ``work`` names one. Rerunning with the same ``work`` resumes from the
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.plans.ingest import ingest_attempts
from cohortlens.sources.tables import fresh_output_dir, load_table, stream_path, table_path
from cohortlens.streaming.attempts import (
    stream_ingest_attempts,
    stream_stuck_attempts,
    stream_task_complexity,
    stream_weekly_attempt_counts,
)
from cohortlens.streaming.requests import stream_curator_requests


def _work(spark: SparkSession, job: str, work: str | None) -> str:
    return (work or fresh_output_dir(spark, job)).rstrip("/")


def attempts_ingest(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Nightly batch load of the raw attempts files into the clean attempts table."""
    return ingest_attempts(spark, table_path(root, "attempts"), f"{_work(spark, 'attempts_ingest', work)}/attempts")


def attempts_stream_ingest(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Streaming ingest of the attempts feed into the clean attempts table."""
    w = _work(spark, "attempts_stream_ingest", work)
    return stream_ingest_attempts(spark, stream_path(root, "attempts"), f"{w}/attempts", f"{w}/checkpoint")


def stuck_attempts_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The stuck student-task list kept current from the attempts feed."""
    students = load_table(spark, root, "students")
    return stream_stuck_attempts(spark, stream_path(root, "attempts"), students, _work(spark, "stuck_attempts_stream", work))


def task_complexity_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Task difficulty scores kept current from the attempts feed."""
    return stream_task_complexity(spark, stream_path(root, "attempts"), _work(spark, "task_complexity_stream", work))


def weekly_attempt_counts_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Event-time weekly submission counts per course from the attempts feed."""
    tasks = load_table(spark, root, "tasks")
    return stream_weekly_attempt_counts(
        spark, stream_path(root, "attempts"), tasks, _work(spark, "weekly_attempt_counts_stream", work)
    )


def curator_requests_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Students' requests delivered once each to the curator's inbox table."""
    w = _work(spark, "curator_requests_stream", work)
    students = load_table(spark, root, "students")
    return stream_curator_requests(
        spark, stream_path(root, "communication_log"), students, f"{w}/inbox", f"{w}/checkpoint"
    )
