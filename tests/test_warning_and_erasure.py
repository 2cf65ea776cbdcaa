"""The early warning and the erasure of accounts, on the school's tables and on rows made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import difficulty, warning
from cohortlens.operators.clean import latest_submissions
from cohortlens.plans import erasure
from cohortlens.plans import reports as jobs
from cohortlens.sources.tables import load_table, load_tables

INPUTS = ("progress_deltas", "mentor_contacts", "attempts", "tasks")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_beat_the_share_of_finishers(spark, data_dir, folder):
    rows = jobs.finish_early_warning(spark, str(data_dir / folder)).collect()
    finished = [r.finished for r in rows]
    share = sum(finished) / len(finished)
    assert min(sum(finished), len(finished) - sum(finished)) >= 30
    assert len({r[:3] for r in rows}) == len(rows) and all(0 <= r.finish_probability <= 1 for r in rows)
    error = sum((r.finish_probability - r.finished) ** 2 for r in rows) / len(rows)
    assert error < 0.8 * share * (1 - share)


def test_later_weeks_of_a_student_do_not_change_their_estimate(spark, data_dir):
    gains, meetings, tries, tasks = load_tables(spark, str(data_dir / "sf0.01"), *INPUTS)
    before = {r[:3]: r for r in warning.finish_early_warning(gains, meetings, tries, tasks).collect()}
    student = next(r.user_id for r in before.values() if not r.finished)
    late = spark.createDataFrame([(*k, "Week 11", 2.0) for k in before if k[0] == student], gains.schema)
    late_tries = tries.limit(50).withColumn("user_id", F.lit(student)).withColumn("submission_id", -F.col("submission_id")).withColumn("received_at", F.lit("2026-11-20 00:00:00").cast("timestamp"))
    after = {r[:3]: r for r in warning.finish_early_warning(gains.union(late), meetings, tries.union(late_tries), tasks).collect()}
    mine = [k for k in before if k[0] == student]
    assert mine and all(after[k].finished and not before[k].finished for k in mine[:1])
    assert [after[k].finish_probability for k in mine] == pytest.approx([before[k].finish_probability for k in mine], abs=1e-6)


def test_small_schools_get_the_share_of_finishers(spark):
    rows = [(f"U{i}", "M", "C", "Week 1", 0.1) for i in range(6)] + [("U0", "M", "C", "Week 12", 0.9)]
    gains = spark.createDataFrame(rows, "user_id string, module_name string, course_name string, timestamp string, progress_delta double")
    meetings = spark.createDataFrame([], "user_id string, module_name string, course_name string, timestamp string, communication_freq long")
    tasks = spark.createDataFrame([], "task_id string, module_name string, course_name string")
    tries = spark.createDataFrame([], "submission_id long, user_id string, task_id string, attempt_number long, attempt_status string, submitted_at timestamp, received_at timestamp")
    got = {r.user_id: r for r in warning.finish_early_warning(gains, meetings, tries, tasks).collect()}
    assert len(got) == 6 and got["U0"].finished and not got["U1"].finished
    assert all(0 < r.finish_probability < 0.6 for r in got.values())


def test_deleted_accounts_leave_every_table(spark, data_dir, scratch):
    root, out = str(data_dir / "odd"), f"{scratch}/clean"
    counts = {r.table_name: r for r in erasure.deleted_account_erasure(spark, root, out, "made-up key").collect()}
    known = {r[0] for r in load_table(spark, root, "students").select("user_id").collect()}
    stand_ins = {}
    for name in (*erasure.ANONYMISED, *erasure.WITHOUT_DELETED):
        stored, clean = (spark.read.parquet(f"{where}/{name}.parquet") for where in (root, out))
        assert clean.schema.names == stored.schema.names and clean.count() == stored.count() - counts[name].rows_removed
        new = {r[0] for r in clean.select("user_id").distinct().collect()} - known - {None}
        old = {r[0] for r in stored.select("user_id").distinct().collect()} - known - {None}
        assert not new & old and all(i.startswith(erasure.SURROGATE) for i in new)
        assert len(new) == (len(old) if name in erasure.ANONYMISED else 0)
        rest = [c for c in stored.columns if c != "user_id"]
        if name in erasure.ANONYMISED:
            assert stored.select(rest).exceptAll(clean.select(rest)).count() == 0
            stand_ins[name] = old, new
    assert counts["attempts"].rows_anonymised > 0
    gone = set.union(*(old for old, _ in stand_ins.values()))
    assert len(set.union(*(new for _, new in stand_ins.values()))) == len(gone)
    scores = [{tuple(r) for r in difficulty.task_complexity(latest_submissions(load_table(spark, where, "attempts"))).collect()} for where in (root, out)]
    assert scores[0] == scores[1]


def test_surrogates_depend_on_the_key(spark):
    row = spark.range(1).select(*[erasure.surrogate(F.lit(u), k) for u, k in [("U1", "a"), ("U1", "b"), ("U2", "a"), ("U1", "a")]]).first()
    assert len(set(row)) == 3 and row[0] == row[3]
