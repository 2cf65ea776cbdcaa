"""Streams stopped and restarted over a feed that grows between runs."""

from __future__ import annotations

from datetime import timedelta

import pytest
from builders import T0, students

from cohortlens.operators.difficulty import task_complexity
from cohortlens.plans.ingest import ingest_attempts, resolve_submissions
from cohortlens.sources.schemas import ATTEMPTS
from cohortlens.sources.tables import load_table
from cohortlens.sources.versioned import read_parts
from cohortlens.streaming.attempts import (
    COMPLEXITY_SCHEMA, STUCK_SCHEMA, stream_ingest_attempts, stream_stuck_attempts, stream_task_complexity, stream_weekly_attempt_counts, stuck_counts,
)
from cohortlens.streaming.requests import stream_curator_requests


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def feed_parts(spark, data_dir, tmp_path_factory):
    """The odd attempts split by received_at into four files, oldest first."""
    attempts = load_table(spark, str(data_dir / "odd"), "attempts")
    stamps = sorted(r[0] for r in attempts.selectExpr("unix_micros(received_at)").distinct().collect())
    edges = [stamps[len(stamps) * i // 4] for i in range(1, 4)]
    parts = str(tmp_path_factory.mktemp("feed_parts"))
    bounds = [None, *edges, None]
    for i in range(4):
        cond = "true"
        if bounds[i] is not None:
            cond += f" AND unix_micros(received_at) >= {bounds[i]}"
        if bounds[i + 1] is not None:
            cond += f" AND unix_micros(received_at) < {bounds[i + 1]}"
        attempts.where(cond).coalesce(1).write.parquet(f"{parts}/p{i}")
    return attempts, parts


def _grow(feed: str, parts: str, i: int) -> None:
    """Move part ``i`` of the feed into the stream's source folder as one new file."""
    import glob
    import shutil

    (src,) = glob.glob(f"{parts}/p{i}/*.parquet")
    shutil.copy(src, f"{feed}/part-{i:03d}.parquet")


def test_stream_ingest_survives_restarts_and_equals_a_batch_ingest(spark, feed_parts, tmp_path):
    attempts, parts = feed_parts
    feed, work = tmp_path / "feed", tmp_path / "work"
    feed.mkdir()
    results = []
    for i in range(4):
        _grow(str(feed), parts, i)
        results.append(_rows(stream_ingest_attempts(spark, str(feed), f"{work}/state", f"{work}/checkpoint")))
    again = _rows(stream_ingest_attempts(spark, str(feed), f"{work}/state", f"{work}/checkpoint"))
    batch = _rows(ingest_attempts(spark, str(feed), f"{tmp_path}/batch"))
    assert results[-1] == again == batch
    assert len(results[0]) < len(batch)


def test_a_replayed_batch_changes_nothing(spark, feed_parts, tmp_path):
    """A batch whose state was committed before the stream's own checkpoint is skipped."""
    attempts, parts = feed_parts
    feed, work = tmp_path / "feed", tmp_path / "work"
    feed.mkdir()
    _grow(str(feed), parts, 0)
    first = _rows(stream_ingest_attempts(spark, str(feed), f"{work}/state", f"{work}/checkpoint"))
    again = _rows(stream_ingest_attempts(spark, str(feed), f"{work}/state", f"{work}/checkpoint2"))
    assert first == again


def test_stuck_list_follows_the_feed(spark, data_dir, feed_parts, tmp_path):
    attempts, parts = feed_parts
    students = load_table(spark, str(data_dir / "odd"), "students")
    feed = tmp_path / "feed"
    feed.mkdir()
    for i in range(4):
        _grow(str(feed), parts, i)
        got = _rows(stream_stuck_attempts(spark, str(feed), students, str(tmp_path / "work")))
    expected = _rows(stuck_counts(students, resolve_submissions(attempts)))
    assert got == expected and got


def test_each_request_reaches_the_inbox_once(spark, data_dir, tmp_path):
    root = str(data_dir / "odd")
    log = load_table(spark, root, "communication_log")
    students = load_table(spark, root, "students")
    feed = tmp_path / "requests"
    half = log.randomSplit([0.5, 0.5], seed=3)
    half[0].write.parquet(f"{feed}/a")
    args = (str(feed) + "/*", students, str(tmp_path / "inbox"), str(tmp_path / "checkpoint"))
    stream_curator_requests(spark, *args)
    half[1].write.parquet(f"{feed}/b")
    stream_curator_requests(spark, *args)
    inbox = stream_curator_requests(spark, *args)
    assert inbox.count() == log.distinct().count()


@pytest.mark.parametrize("job", ["scores", "stuck"])
def test_only_touched_students_and_tasks_are_derived_again(spark, tmp_path, job):
    """Also after a restart, and for a submission that moves to another task."""
    people = students(spark, [("U1", "Ada", "One"), ("U2", "Ben", "Two")])
    feed, work = str(tmp_path / "feed"), str(tmp_path / "work")
    at = lambda minute: T0 + timedelta(minutes=minute)
    fails = [(10 * t + i, "U1", f"T{t}", i, "fail", T0, at(i)) for t in (1, 2, 3) for i in (1, 2, 3, 4)]
    later = [[(14, "U1", "T1", 4, "success", T0, at(30))], [(21, "U1", "T3", 1, "fail", T0, at(40)), (90, "U2", "T2", 1, "success", T0, at(41))]]
    touched = []
    for rows in [fails, *later]:
        spark.createDataFrame(rows, ATTEMPTS).coalesce(1).write.mode("append").parquet(feed)
        got = stream_task_complexity(spark, feed, work) if job == "scores" else stream_stuck_attempts(spark, feed, people, work)
        folder, schema = (f"{work}/complexity", COMPLEXITY_SCHEMA) if job == "scores" else (f"{work}/stuck", STUCK_SCHEMA)
        touched.append({r.task_id for r in read_parts(spark, folder, schema)[0][1].collect()})
        winners = resolve_submissions(spark.read.schema(ATTEMPTS).parquet(feed))
        assert _rows(got) == _rows(task_complexity(winners) if job == "scores" else stuck_counts(people, winners))
    assert touched == [{"T1", "T2", "T3"}, {"T1"}, {"T2", "T3"}]


def test_weekly_counts_survive_restarts(spark, data_dir, feed_parts, tmp_path):
    attempts, parts = feed_parts
    tasks = load_table(spark, str(data_dir / "odd"), "tasks")
    feed = tmp_path / "feed"
    feed.mkdir()
    for i in range(4):
        _grow(str(feed), parts, i)
        got = _rows(stream_weekly_attempt_counts(spark, str(feed), tasks, str(tmp_path / "work")))
    assert got == _rows(stream_weekly_attempt_counts(spark, str(feed), tasks, str(tmp_path / "at once"))) and got
