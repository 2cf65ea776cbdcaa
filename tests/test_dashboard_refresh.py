"""The dashboard's tables as their readers find them after a refresh."""

from __future__ import annotations

from cohortlens.operators import difficulty, progress
from cohortlens.plans import dashboard


def test_a_second_refresh_replaces_the_table(spark, data_dir, scratch):
    first = dashboard.dashboard_course_measures(spark, str(data_dir / "sf0.001"), f"{scratch}/measures").collect()
    again = dashboard.dashboard_course_measures(spark, str(data_dir / "sf0.01"), f"{scratch}/measures").collect()
    assert len(first) == len(again) == 12 and sum(r.attempts for r in again) > sum(r.attempts for r in first)
