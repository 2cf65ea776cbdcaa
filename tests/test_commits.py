"""Streams and merges that share one table, exact progress sums, and published CSV files, on rows made up for the test."""

from __future__ import annotations

import itertools
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest

from cohortlens.operators import progress
from cohortlens.plans import ingest
from cohortlens.sources import versioned
from cohortlens.sources.schemas import ATTEMPTS, COMMUNICATION_LOG, PROGRESS_DELTAS, STUDENTS
from cohortlens.sources.versioned import history
from cohortlens.streaming.attempts import stream_ingest_attempts
from cohortlens.streaming.requests import stream_curator_requests

START = datetime(2026, 10, 1, tzinfo=timezone.utc)


def attempts(spark, *rows):
    """Rows given as submission, status and hours until received."""
    by_name = lambda i, status, hours: {
        "submission_id": i, "user_id": "U1", "task_id": "T1", "attempt_number": 1, "attempt_status": status,
        "submitted_at": START, "received_at": START + timedelta(hours=hours),
    }
    return spark.createDataFrame([tuple(by_name(*r)[f.name] for f in ATTEMPTS.fields) for r in rows], ATTEMPTS)


def held(df):
    return {r.submission_id: r.attempt_status for r in df.collect()}


def test_a_merge_between_two_batches_loses_nothing(spark, tmp_path):
    feed, table, checkpoint = (str(tmp_path / n) for n in ("feed", "table", "checkpoint"))
    attempts(spark, (1, "fail", 0)).write.mode("append").parquet(feed)
    stream_ingest_attempts(spark, feed, table, checkpoint)
    ingest.merge_attempts(spark, table, attempts(spark, (50, "fail", 0)))
    attempts(spark, (2, "fail", 0), (1, "success", 5)).write.mode("append").parquet(feed)
    assert held(stream_ingest_attempts(spark, feed, table, checkpoint)) == {1: "success", 50: "fail", 2: "fail"}


def test_a_new_checkpoint_on_an_existing_table_loses_nothing(spark, tmp_path):
    table = str(tmp_path / "table")
    for i in (1, 2):
        attempts(spark, (i, "fail", 0)).write.parquet(str(tmp_path / f"feed{i}"))
        got = stream_ingest_attempts(spark, str(tmp_path / f"feed{i}"), table, str(tmp_path / f"checkpoint{i}"))
    assert held(got) == {1: "fail", 2: "fail"}


def test_merges_add_small_parts_and_keep_the_latest_row(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "PARTS_BEFORE_COMPACTION", 3)
    table = str(tmp_path / "table")
    first = attempts(spark, (1, "fail", 2), (2, None, 0))
    first.write.parquet(str(tmp_path / "raw"))
    ingest.ingest_attempts(spark, str(tmp_path / "raw"), table)
    assert held(ingest.merge_attempts(spark, table, attempts(spark, (1, "success", 1), (1, "error", 2)))) == {1: "fail"}
    assert held(ingest.merge_attempts(spark, table, attempts(spark, (2, " Success ", 1)))) == {1: "fail", 2: "success"}
    increment = attempts(spark, (1, "success", 3))
    assert held(ingest.merge_attempts(spark, table, increment)) == held(ingest.merge_attempts(spark, table, increment)) == {1: "success", 2: "success"}
    assert [r.whole for r in history(spark, table)] == [True, False, False, False, False, True]
    state = ingest.read_state(spark, table)
    assert ingest.quarantined_attempts(state).count() == 0 and ingest.clean_attempts(state).count() == 2


def test_merging_small_parts_leaves_large_ones_alone(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "PARTS_BEFORE_COMPACTION", 3)
    table = str(tmp_path / "table")
    (tmp_path / "raw").mkdir()
    attempts(spark, (1, "fail", 2), (2, "fail", 0)).write.mode("append").parquet(str(tmp_path / "raw"))
    ingest.ingest_attempts(spark, str(tmp_path / "raw"), table)
    for row in [(3, "fail", 0), (1, "success", 2), (2, "success", 1), (3, "error", 1)]:
        ingest.add_attempts(table, attempts(spark, row))
    first, *added, merged = history(spark, table)
    assert sorted(merged.replaces) == sorted(r.folder for r in added) and len(added) == 4
    assert held(ingest.read_clean_attempts(spark, table)) == {1: "fail", 2: "success", 3: "error"}
    for i in range(4, 10):
        ingest.add_attempts(table, attempts(spark, (i, "fail", 0)))
    assert any(first.folder in r.replaces for r in history(spark, table))
    assert held(ingest.read_clean_attempts(spark, table)) == {1: "fail", 2: "success", 3: "error"} | dict.fromkeys(range(4, 10), "fail")


def test_quarantined_rows_name_their_reason(spark):
    rows = attempts(spark, (1, None, 0), (2, "solved", 0), (3, "fail", 0))
    got = {r.submission_id: r.reason for r in ingest.resolve_submissions(rows).collect()}
    assert got == {1: "missing_status", 2: "invalid_status", 3: None}


@pytest.mark.parametrize("gains", [*itertools.permutations([0.1, 0.2, 0.3, 0.4])][::5])
def test_gains_that_add_up_to_the_course_finish_it(spark, gains):
    rows = [("U1", "M", "C", f"Week {i}", g) for i, g in enumerate(gains, 1)]
    done = progress.course_finishers(spark.createDataFrame(rows, PROGRESS_DELTAS)).collect()
    assert [(r.progress, r.finished_week) for r in done] == [(1.0, 4)]


def test_a_whole_number_of_weeks_is_not_rounded_up(spark):
    rows = [("U1", "M", "C", f"Week {i}", 0.1) for i in (1, 2, 3)]
    (got,) = progress.progress_completion_forecast(spark.createDataFrame(rows, PROGRESS_DELTAS)).collect()
    assert (got.projected_week, got.on_track) == (10, True)


def test_an_empty_request_feed_gives_an_empty_inbox(spark, tmp_path):
    (tmp_path / "feed").mkdir()
    students = spark.createDataFrame([], STUDENTS)
    inbox = stream_curator_requests(spark, str(tmp_path / "feed"), students, str(tmp_path / "inbox"), str(tmp_path / "checkpoint"))
    assert inbox.count() == 0 and COMMUNICATION_LOG["sent_at"].name in inbox.columns


def test_rows_added_during_a_compaction_stay(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "table")
    for i in (1, 2, 3):
        ingest.add_attempts(table, attempts(spark, (i, "fail", 0)))
    commit, others = ingest.commit, iter([50, 51])

    def late(df, root, **options):
        """Another writer's merge lands after the compaction has read the table."""
        if options.get("replaces"):
            commit(ingest.resolve_submissions(attempts(spark, (next(others), "fail", 0))), root, whole=False, partition_by=("part",))
        return commit(df, root, **options)

    monkeypatch.setattr(ingest, "commit", late)
    ingest.compact_attempts(spark, table)
    assert held(ingest.read_clean_attempts(spark, table)) == dict.fromkeys((1, 2, 3, 50), "fail")
    # The other writer takes the same version number as the compaction.
    known = history(spark, table)
    monkeypatch.setattr(versioned, "history", lambda *_: known)
    ingest.commit(ingest.read_state(spark, table), table, replaces=versioned.visible(spark, table), partition_by=("part",))
    monkeypatch.undo()
    assert [r.version for r in history(spark, table)][-2:] == [6, 6]
    assert held(ingest.read_clean_attempts(spark, table)) == dict.fromkeys((1, 2, 3, 50, 51), "fail")


def test_upkeep_removes_replaced_files_and_takes_later_rows(spark, tmp_path):
    table = str(tmp_path / "table")
    for row in [(1, "fail", 0), (2, None, 0), (1, "success", 3), (3, "fail", 1)]:
        ingest.add_attempts(table, attempts(spark, row))
    before = held(ingest.read_clean_attempts(spark, table))
    assert held(ingest.attempts_upkeep(spark, table)) == held(ingest.attempts_upkeep(spark, table)) == before == {1: "success", 3: "fail"}
    assert len([*Path(table).glob("data-*")]) == 1
    assert held(ingest.merge_attempts(spark, table, attempts(spark, (2, "error", 1), (1, "fail", 1)))) == before | {2: "error"}


def test_files_of_another_process_are_kept(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "table")
    for i in (1, 2):
        ingest.add_attempts(table, attempts(spark, (i, "fail", 0)))
    monkeypatch.setattr(versioned, "_written", set())
    ingest.compact_attempts(spark, table)
    assert len(versioned.remove_replaced(spark, table)) == 2 and len([*Path(table).glob("data-*")]) == 3


def test_a_damaged_log_is_not_taken_for_an_empty_table(spark, tmp_path):
    table = str(tmp_path / "table")
    assert history(spark, table) == []
    (tmp_path / "table" / "_versions").mkdir(parents=True)
    (tmp_path / "table" / "_versions" / "part-0.parquet").write_text("not a log")
    with pytest.raises(Exception, match="parquet"):
        history(spark, table)
