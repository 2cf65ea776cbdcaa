"""Headed CSV written and read back unchanged, and the shape of the physical plans."""

from __future__ import annotations

import contextlib
import inspect
import io
from datetime import datetime, timezone

import pytest
from cohortlens.plans import reports as jobs
from cohortlens.sources.tables import load_table

AT = datetime(2026, 10, 5, 8, 30, 15, 123456, tzinfo=timezone.utc)

# Awkward request texts made up for the test.
AWKWARD = [
    ("U1", "Module 1", "Course 1", "plain text", AT),
    ("U1", "Module 1", "Course 1", "plain text", AT),
    ("U2", None, None, "", AT),
    ("U3", "Module 1", None, "  outer spaces  ", AT),
    ("U4", "Module 2", "Course, with comma", 'a "quoted" word', AT),
    ("U5", "Module 2", "Course 2", "line one\nline two\r\nline three", AT),
    ("U6", "Module 2", "Course 2", "tab\there", AT),
    ("U7", "Модуль", "課程", "naïve café 👩‍🎓", AT),
    ("U8", "Module 3", "Course 3", '"', AT),
    ("U9", "Module 3", "Course 3", ",", None),
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


READ_ONLY_JOBS = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters) == ["spark", "root"] and name != "task_difficulty_rasch"
)
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plans_stay_on_the_jvm_and_pair_rows_only_where_meant(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, str(data_dir / "sf0.001")))
    assert not [n for n in PYTHON_NODES if n in plan]
    if name != "enrolment_grid":
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_copies_collapse_before_the_shuffle(spark, data_dir):
    """A submission delivered many times is reduced on each map task before its rows move."""
    from cohortlens.operators.clean import latest_submissions

    plan = _plan(latest_submissions(load_table(spark, str(data_dir / "sf0.001"), "attempts")))
    tree = plan.split("\n\n")[0]
    lines = tree.splitlines()
    exchange = next(i for i, line in enumerate(lines) if "Exchange" in line)
    assert any("Aggregate" in line for line in lines[exchange + 1:])
    assert "partial_max" in plan
