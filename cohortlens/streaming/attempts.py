"""Streaming jobs over the submission feed.

The feed is a folder of Parquet files read as a file stream with the
declared schema. Progress is checkpointed, so a stopped job resumes where it
left off.

Per-submission resolution is not monotonic (a re-judged verdict replaces an
earlier one), so it cannot be a streaming aggregation with append output.
Each micro-batch therefore adds its winning rows to the versioned attempts
table (``plans.ingest``), at a cost that follows the batch. The commit names the
stream's checkpoint and the batch: a replayed batch does nothing, and no other
writer's commit can stand in for it, so restarts neither lose nor double rows.
Tables derived from the attempts (the stuck list, task scores) get a part with
new rows for the students and tasks that the batch touched; all other rows stay.

The event-time weekly counts need no replacement of verdicts and are a
plain streaming aggregation with de-duplication state.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.columns import (
    MICROS_PER_DAY,
    MICROS_PER_WEEK,
    TERM_START_MICROS,
    TERM_WEEKS,
    is_success,
)
from cohortlens.operators import difficulty
from cohortlens.operators.attention import STUCK_AFTER
from cohortlens.operators.clean import broadcast_if_small, known_ids
from cohortlens.plans.ingest import add_attempts, changed_state, clean_attempts, read_state
from cohortlens.sources.schemas import ATTEMPTS
from cohortlens.sources.versioned import commit, crowded, read_newest, read_version, visible


def read_feed(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The submission feed as a stream, oldest files first; a batch takes all new files unless told otherwise."""
    reader = spark.readStream.schema(ATTEMPTS).option("latestFirst", "false")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The identity that Spark gave the stream when it made its checkpoint."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def _run(stream_writer, checkpoint: str, available_now: bool = True) -> None:
    writer = stream_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()


class Derived(NamedTuple):
    """A table with one row per ``keys``, kept current from the attempts."""

    folder: str
    schema: T.StructType
    keys: list[str]
    derive: Callable[[DataFrame], DataFrame]

    def update(self, state_table: str, batch: DataFrame, writer: str, batch_id: int) -> None:
        """Derive the rows of the keys that the batch touched anew; a key left without a row gets NULLs."""
        spark = batch.sparkSession
        changed, winners = changed_state(spark, state_table, batch, self.keys)
        rows = changed.join(self.derive(winners), self.keys, "left").select(*self.schema.names)
        commit(rows, self.folder, whole=False, writer=writer, batch=batch_id)
        if crowded(spark, self.folder):
            commit(read_newest(spark, self.folder, self.schema, self.keys), self.folder, replaces=visible(spark, self.folder))

    def read(self, spark: SparkSession) -> DataFrame:
        values = [c for c in self.schema.names if c not in self.keys]
        return read_newest(spark, self.folder, self.schema, self.keys).dropna("all", subset=values)


def maintain_attempts(
    spark: SparkSession,
    source: str,
    state_table: str,
    checkpoint: str,
    derived: tuple[Derived, ...] = (),
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> None:
    """Keep the attempts state, and the tables derived from it, current with the feed.

    Each derived table is computed from the state's winners (valid and
    quarantined rows, statuses as judged), for the keys that the batch touched.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        writer = stream_id(spark, checkpoint)
        add_attempts(state_table, batch, writer, batch_id)
        for table in derived:
            table.update(state_table, batch, writer, batch_id)

    _run(read_feed(spark, source, files_per_batch).writeStream.foreachBatch(apply), checkpoint, available_now)


def stream_ingest_attempts(spark: SparkSession, source: str, state_table: str, checkpoint: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Streaming ingest into the clean attempts table; returns the current clean rows."""
    maintain_attempts(spark, source, state_table, checkpoint, files_per_batch=files_per_batch)
    return clean_attempts(read_state(spark, state_table))


STUCK_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("task_id", T.StringType()),
    T.StructField("counted", T.LongType()),
])
COMPLEXITY_SCHEMA = T.StructType([
    T.StructField("task_id", T.StringType()), T.StructField("complexity", T.DoubleType()),
])


def pair_counts(winners: DataFrame, n: int = STUCK_AFTER) -> DataFrame:
    """Pairs with ``n`` rows numbered up to ``n`` and no success among them, with their counted rows."""
    pairs = winners.where(F.col("attempt_number") <= n).groupBy("user_id", "task_id").agg(
        F.count(F.lit(1)).alias("counted"), F.count_if(is_success()).alias("successes")
    )
    return pairs.where((F.col("counted") >= n) & (F.col("successes") == 0)).select("user_id", "task_id", "counted")


def stuck_counts(students: DataFrame, winners: DataFrame, n: int = STUCK_AFTER) -> DataFrame:
    """Stuck pairs (as in ``attention.stuck_attempts``) with their counted rows."""
    return pair_counts(winners, n).join(known_ids(students, "user_id"), "user_id", "left_semi").select(*STUCK_SCHEMA.names)


def stream_stuck_attempts(spark: SparkSession, source: str, students: DataFrame, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep the stuck list current with the feed; returns the current list.

    ``work`` holds the state, the derived list and the checkpoint. The list is kept for all
    users and shown for those in ``students``.
    """
    pairs = Derived(f"{work}/stuck", STUCK_SCHEMA, ["user_id", "task_id"], pair_counts)
    maintain_attempts(spark, source, f"{work}/state", f"{work}/checkpoint", (pairs,), files_per_batch)
    return pairs.read(spark).join(known_ids(students, "user_id"), "user_id", "left_semi").select(*STUCK_SCHEMA.names)


def stream_task_complexity(spark: SparkSession, source: str, work: str, files_per_batch: int | None = None) -> DataFrame:
    """Keep each task's complexity current with the feed; returns the current scores."""
    scores = Derived(f"{work}/complexity", COMPLEXITY_SCHEMA, ["task_id"], difficulty.task_complexity)
    maintain_attempts(spark, source, f"{work}/state", f"{work}/checkpoint", (scores,), files_per_batch)
    return scores.read(spark)


WEEKLY_SCHEMA = T.StructType([
    T.StructField("module_name", T.StringType()), T.StructField("course_name", T.StringType()),
    T.StructField("week", T.LongType()), T.StructField("submissions", T.LongType()),
])


def stream_weekly_attempt_counts(spark: SparkSession, source: str, tasks: DataFrame, work: str,
                                 files_per_batch: int | None = None) -> DataFrame:
    """Event-time weekly submission counts per course, late rows included.

    Each submission counts once (streaming de-duplication on submission_id,
    kept without a watermark so that no late row is ever dropped). Rows are
    grouped into 7-day event-time windows aligned to the term start; the
    result is small (courses x weeks) and is committed in full after every
    batch. Returns the current counts.
    """
    out = f"{work}/counts"
    offset_days = (TERM_START_MICROS % MICROS_PER_WEEK) // MICROS_PER_DAY
    feed = read_feed(spark, source, files_per_batch).dropDuplicates(["submission_id"])
    on_tasks = feed.join(broadcast_if_small(tasks.select("task_id", "module_name", "course_name")), "task_id")
    windows = on_tasks.groupBy(
        "module_name", "course_name", F.window("submitted_at", "7 days", startTime=f"{offset_days} days")
    ).agg(F.count(F.lit(1)).alias("submissions"))
    week = (F.unix_micros(F.col("window.start")) - F.lit(TERM_START_MICROS)) / F.lit(MICROS_PER_WEEK) + 1

    def apply(batch: DataFrame, batch_id: int) -> None:
        counts = batch.select("module_name", "course_name", week.cast("bigint").alias("week"), "submissions")
        writer = stream_id(spark, f"{work}/checkpoint")
        commit(counts.where(F.col("week").between(1, TERM_WEEKS)), out, writer=writer, batch=batch_id)

    _run(windows.writeStream.outputMode("complete").foreachBatch(apply), f"{work}/checkpoint")
    return read_version(spark, out, WEEKLY_SCHEMA)


# Reference SQL (DuckDB) of the tables once the feed is drained.
STUCK_COUNTS_SQL = """
WITH latest AS (
    SELECT * FROM attempts
    QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY received_at DESC) = 1
)
SELECT user_id, task_id, count(*) AS counted
FROM latest WHERE attempt_number < 5 AND user_id IN (SELECT user_id FROM students)
GROUP BY user_id, task_id
HAVING count(*) >= 4 AND count(*) FILTER (WHERE lower(trim(attempt_status)) = 'success') = 0"""

WEEKLY_ATTEMPT_COUNTS_SQL = """
WITH s AS (
    SELECT DISTINCT submission_id, task_id,
           CAST(floor((epoch_us(submitted_at) - epoch_us(TIMESTAMPTZ '2026-09-07 00:00:00+00')) / 604800000000)
                AS BIGINT) + 1 AS week
    FROM attempts
)
SELECT t.module_name, t.course_name, s.week, count(DISTINCT s.submission_id) AS submissions
FROM s JOIN tasks t ON s.task_id = t.task_id
WHERE s.week BETWEEN 1 AND 12 GROUP BY ALL"""
