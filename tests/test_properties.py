"""Properties that hold on any tables: sizes, ranges, sums, subsets and partitioning."""

from __future__ import annotations

import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from builders import T0, attempts

from cohortlens.operators import difficulty, prepare, probability, progress, quality
from cohortlens.operators.clean import latest_submissions
from cohortlens.plans import reports as jobs
from cohortlens.sources.tables import load_table


@pytest.fixture(scope="module")
def sf(data_dir):
    return str(data_dir / "sf0.01")


def test_expanded_history_has_sum_of_k_rows_and_no_gaps(spark):
    outcomes = attempts(spark, [
        ("U1", "T1", 3, "success"), ("U1", "T2", 1, "fail"), ("U2", "T1", 10, "error"),
        ("U3", "T1", 0, "fail"), ("U3", "T2", -2, "success"), ("U4", "T3", 4, None),
    ])
    expanded = prepare.expand_attempt_history(outcomes)
    rows = expanded.collect()
    assert len(rows) == 3 + 1 + 10 + 1 + 1 + 4
    last = {(r.user_id, r.task_id, r.attempt_number): r.attempt_status for r in rows}
    assert last[("U1", "T1", 3)] == "success" and last[("U1", "T1", 1)] == "fail"
    assert last[("U3", "T2", -2)] == "success"
    assert last[("U4", "T3", 4)] is None and last[("U4", "T3", 2)] == "fail"
    numbered = expanded.withColumn("submission_id", expanded.attempt_number).withColumn(
        "submitted_at", expanded.attempt_number.cast("timestamp")
    )
    assert quality.attempt_sequence_gaps(numbered).count() == 0


def test_complexity_lies_between_one_and_the_penalty(spark, sf):
    scores = difficulty.task_complexity(latest_submissions(load_table(spark, sf, "attempts")))
    lo, hi = scores.agg({"complexity": "min"}).first()[0], scores.agg({"complexity": "max"}).first()[0]
    assert 1.0 <= lo <= hi <= 10.0


def test_hardest_tasks_are_the_very_hard_rows_of_the_combined_list(spark, sf):
    tasks = load_table(spark, sf, "tasks")
    att = latest_submissions(load_table(spark, sf, "attempts"))
    hardest = {tuple(r) for r in difficulty.hardest_tasks(tasks, att).collect()}
    very_hard = {
        (r.course_uid, r.task, r.rank, r.complexity)
        for r in difficulty.extreme_tasks(tasks, att).where("task_type = 'very hard'").collect()
    }
    assert hardest == very_hard


def test_running_total_ends_at_the_sum_of_distinct_gains(spark, sf):
    deltas = load_table(spark, sf, "progress_deltas")
    totals = defaultdict(float)
    seen = set()
    for r in deltas.collect():
        if tuple(r) in seen or r.progress_delta is None:
            continue
        seen.add(tuple(r))
        totals[(r.user_id, r.module_name, r.course_name)] += r.progress_delta
    last = {}
    for r in progress.cumulative_progress(deltas).collect():
        key = (r.user_id, r.module_name, r.course_name)
        if key not in last or r.timestamp >= last[key][0]:
            last[key] = (r.timestamp, r.progress)
    for key, total in totals.items():
        assert math.isclose(last[key][1], total, rel_tol=1e-9, abs_tol=1e-9), key


def test_posteriors_sum_to_one(spark, sf):
    sums = defaultdict(float)
    for r in probability.bayes_posterior(load_table(spark, sf, "track_rates")).collect():
        if r.posterior is not None:
            sums[r.segment] += r.posterior
    assert sums and all(math.isclose(v, 1.0, rel_tol=1e-9) for v in sums.values())
    shares = [r.posterior for r in probability.class_posterior(load_table(spark, sf, "test_results")).collect()]
    assert math.isclose(sum(p for p in shares if p is not None), 1.0, rel_tol=1e-9)


@pytest.mark.parametrize("name", ["task_complexity", "stuck_attempts", "time_to_solve", "attempt_sequence_gaps"])
def test_partitioning_of_the_input_changes_nothing(spark, data_dir, name, tmp_path_factory):
    root = str(data_dir / "odd")
    expected = sorted(tuple(r) for r in getattr(jobs, name)(spark, root).collect())
    for parts in (1, 13):
        copy = str(tmp_path_factory.mktemp(f"parts{parts}"))
        for table in ("attempts", "students"):
            load_table(spark, root, table).repartition(parts).write.parquet(f"{copy}/{table}.parquet")
        assert sorted(tuple(r) for r in getattr(jobs, name)(spark, copy).collect()) == expected


def _naive_bayes_by_hand(path: str) -> dict[str, tuple]:
    """Naive Bayes written out with plain Python loops, for comparison."""
    rows = {tuple(r.values()) for r in pq.read_table(path).to_pylist()}
    cols = pq.read_table(path).column_names
    rows = [dict(zip(cols, r)) for r in rows]
    users = {r["user_id"] for r in rows}
    track_n = defaultdict(lambda: defaultdict(int))
    best = {}
    for r in rows:
        track = r["track"].strip().lower() if r["track"] is not None else None
        if track is not None:
            track_n[r["user_id"]][track] += 1
        if r["test_name"] in probability.TESTS and r["passed"] is not None:
            key = (r["user_id"], r["test_name"])
            best[key] = max(best.get(key, 0), int(r["passed"]))
    label = {u: sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[0][0] for u, c in track_n.items()}

    def outcome(u, t):
        return {1: "passed", 0: "failed"}.get(best.get((u, t)), "absent")

    tracks = sorted(set(label.values()))
    size = {t: sum(1 for v in label.values() if v == t) for t in tracks}
    out = {}
    for u in users:
        scores = {}
        for t in tracks:
            s = size[t] / len(label)
            for test in probability.TESTS:
                k = sum(1 for v, lab in label.items() if lab == t and outcome(v, test) == outcome(u, test))
                s *= (k + 1) / (size[t] + 3)
            scores[t] = s
        total = sum(scores.values())
        p = scores["programming"] / total if "programming" in scores and total else None
        top = sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))[0][0] if scores else None
        out[u] = (label.get(u), p, top)
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_naive_bayes_matches_a_hand_count(spark, data_dir, folder):
    root = str(data_dir / folder)
    expected = _naive_bayes_by_hand(f"{root}/test_results.parquet")
    got = {r.user_id: (r.label, r.p_programming, r.predicted_track) for r in jobs.track_naive_bayes(spark, root).collect()}
    assert got.keys() == expected.keys()
    for u, (lab, p, top) in expected.items():
        g = got[u]
        assert g[0] == lab and g[2] == top, u
        assert (p is None and g[1] is None) or math.isclose(g[1], p, rel_tol=1e-9), u


def test_rasch_recovers_the_difficulties_it_was_simulated_from(spark):
    import numpy as np

    from cohortlens.operators.rasch import fit_rasch
    from cohortlens.sources.schemas import ATTEMPTS

    rng = np.random.default_rng(7)
    truth = np.linspace(-2.0, 2.0, 9)
    ability = rng.normal(0.0, 1.0, 500)
    rows, sid = [], 0
    for u, a in enumerate(ability):
        for t, b in enumerate(truth):
            for n in range(1, 5):
                sid += 1
                ok = rng.random() < 1.0 / (1.0 + math.exp(b - a))
                rows.append((sid, f"U{u}", f"T{t}", n, "success" if ok else "fail", T0, T0))
    _, fitted = fit_rasch(spark.createDataFrame(rows, ATTEMPTS), iterations=25)
    est = {r.task_id: r.difficulty for r in fitted.collect()}
    est = np.array([est[f"T{t}"] for t in range(len(truth))])
    assert abs(est.mean()) < 1e-6
    assert np.max(np.abs(est - (truth - truth.mean()))) < 0.3


def _nulls_last(v):
    return (v is None, v)


@pytest.mark.parametrize("name, key", [
    ("struggling_students", lambda r: _nulls_last(r.student_name)),
    ("low_involvement_students", lambda r: _nulls_last(r.student_name)),
    ("hard_tasks_by_student", lambda r: r.student),
    ("hardest_tasks", lambda r: (r.course_uid, r.rank, r.task)),
    ("easiest_tasks", lambda r: (r.course_uid, r.rank, r.task)),
    ("extreme_tasks", lambda r: (r.course_uid, r.rank, r.task)),
    ("cumulative_progress", lambda r: (r.module_name, r.course_name, r.timestamp, r.user_id)),
])
def test_sorted_reports_come_in_order(spark, sf, name, key, tmp_path):
    job = getattr(jobs, name)
    rows = job(spark, sf, str(tmp_path)) if "out" in job.__code__.co_varnames else job(spark, sf)
    rows = rows.collect()
    assert rows and [key(r) for r in rows] == sorted(key(r) for r in rows)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_attempt_intervals_match_a_pandas_count(spark, data_dir, folder):
    import numpy as np

    root = str(data_dir / folder)
    raw = pq.read_table(f"{root}/attempts.parquet").to_pandas()
    latest = raw.sort_values("received_at").drop_duplicates("submission_id", keep="last")
    latest = latest[latest.attempt_number >= 1]
    first = latest.groupby(["user_id", "task_id", "attempt_number"]).submitted_at.min().reset_index()
    nxt = first.assign(attempt_number=first.attempt_number - 1).rename(columns={"submitted_at": "next_at"})
    gaps = first.merge(nxt, on=["user_id", "task_id", "attempt_number"])
    gaps["seconds"] = (gaps.next_at - gaps.submitted_at).dt.total_seconds()
    got = {r.task_id: r for r in jobs.attempt_interval_profile(spark, root).collect()}
    expected = gaps.groupby("task_id").seconds
    assert got.keys() == set(expected.groups)
    for task, values in expected:
        v = np.sort(values.to_numpy())
        r = got[task]
        assert r.gaps == len(v)
        assert math.isclose(r.mean_seconds, v.mean(), rel_tol=1e-9, abs_tol=1e-6)
        assert r.median_seconds == v[math.ceil(len(v) / 2) - 1]
        assert v[max(math.ceil(0.85 * len(v)) - 1, 0)] <= r.p90_seconds <= v[min(math.ceil(0.95 * len(v)), len(v)) - 1]


def test_a_larger_table_is_dealt_to_more_tasks(spark, monkeypatch):
    from cohortlens.operators import clean
    from cohortlens.sources.schemas import ATTEMPTS

    monkeypatch.setattr(clean, "ROWS_PER_PARTITION", 100)
    # A made-up feed.
    rows = spark.createDataFrame([(i, "U1", "T1", 1, "fail", T0, T0) for i in range(1950)], ATTEMPTS)
    earlier = spark.conf.get(clean.INITIAL_PARTITIONS, None)
    try:
        assert latest_submissions(rows).count() == 1950
        assert spark.conf.get(clean.INITIAL_PARTITIONS) == "20"
        assert latest_submissions(rows.limit(10)).count() == 10
        assert spark.conf.get(clean.INITIAL_PARTITIONS) == "20"
    finally:
        spark.conf.unset(clean.INITIAL_PARTITIONS) if earlier is None else spark.conf.set(clean.INITIAL_PARTITIONS, earlier)


def test_tasks_of_a_large_table_get_bounded_sizes(spark):
    from cohortlens.operators import clean
    from cohortlens.sources.schemas import ATTEMPTS

    read, shuffled = clean.TASK_SIZES
    earlier = {key: spark.conf.get(key, None) for key in clean.TASK_SIZES}
    try:
        spark.conf.set(read, "7m")
        spark.conf.unset(shuffled)
        latest_submissions(spark.createDataFrame([], ATTEMPTS))
        assert spark.conf.get(read) == "7m"
        assert spark.conf.get(shuffled) == clean.TASK_SIZES[shuffled]
    finally:
        for key, value in earlier.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_times_are_computed_once_for_all_their_statistics(spark):
    from datetime import timedelta

    from cohortlens.sources.schemas import ATTEMPTS

    # A made-up feed: waits of 10 and 30 seconds, then a missing number.
    at = {1: 0, 2: 10, 3: 40, 5: 90}
    rows = [(n, "U1", "T1", n, "success" if n == 5 else "fail", T0 + timedelta(seconds=s), T0) for n, s in at.items()]
    attempts = spark.createDataFrame(rows, ATTEMPTS)
    gaps, solved = difficulty.attempt_interval_profile(attempts), difficulty.time_to_solve(attempts)
    assert [tuple(r) for r in gaps.collect()] == [("T1", 2, 20.0, 10.0, 30.0)]
    assert [tuple(r) for r in solved.collect()] == [("T1", 1, 90.0, 90.0)]
    for result in (gaps, solved):
        assert "submitted_at" not in result._jdf.queryExecution().toString()
