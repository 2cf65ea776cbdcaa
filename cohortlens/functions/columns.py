"""Column expressions shared by the analyses.

All are built-in Spark expressions, so they stay inside whole-stage codegen,
and none depends on the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid attempt verdicts: a pass, a wrong answer, code that did not run.
STATUSES = ("success", "fail", "error")
# The stated limit on attempts per task, also the score of a user without a success.
MAX_ATTEMPTS = 10
# The term: twelve weeks from Monday 2026-09-07 00:00 UTC.
TERM_START = datetime(2026, 9, 7, tzinfo=timezone.utc)
TERM_WEEKS = 12
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND
MICROS_PER_WEEK = 7 * MICROS_PER_DAY


def micros(moment: datetime) -> int:
    """Microseconds since the Unix epoch of an aware datetime."""
    delta = moment - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


TERM_START_MICROS = micros(TERM_START)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_status(c: str | Column = "attempt_status") -> Column:
    """A verdict trimmed of outer spaces and lower-cased; NULL stays NULL."""
    return F.lower(F.trim(col(c)))


def is_success(c: str | Column = "attempt_status") -> Column:
    """True for a success in any case or spacing; NULL is never a success."""
    return F.coalesce(clean_status(c) == F.lit("success"), F.lit(False))


def is_valid_status(c: str | Column = "attempt_status") -> Column:
    return F.coalesce(clean_status(c).isin(*STATUSES), F.lit(False))


def full_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """``first last``; NULL when either part is NULL."""
    return F.concat(col(first), F.lit(" "), col(last))


def course_uid(module: str | Column = "module_name", course: str | Column = "course_name") -> Column:
    """One text key for a course: module and course name joined by ``_``."""
    return F.concat(col(module), F.lit("_"), col(course))


def week_number(label: str | Column = "timestamp") -> Column:
    """Week number n of a label ``Week n``; NULL for any other text."""
    digits = F.regexp_extract(col(label), r"^Week (\d+)$", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def week_label(number: str | Column) -> Column:
    return F.concat(F.lit("Week "), col(number).cast("string"))


def term_week(ts: str | Column = "submitted_at") -> Column:
    """1 + whole weeks from the term start to ``ts``."""
    offset = F.unix_micros(col(ts)) - F.lit(TERM_START_MICROS)
    return (F.floor(offset / F.lit(MICROS_PER_WEEK)) + 1).cast("bigint")


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in seconds as a double, microseconds kept."""
    return (F.unix_micros(col(end)) - F.unix_micros(col(start))).cast("double") / F.lit(
        float(MICROS_PER_SECOND)
    )


def before(ts: str | Column, moment: datetime) -> Column:
    return F.unix_micros(col(ts)) < F.lit(micros(moment))


def repeated_statuses(counts: str | Column) -> Column:
    """Expand an array of (status, n) structs to a sorted array of statuses.

    Aggregating counts per status first keeps the aggregation buffer bounded
    by the number of distinct statuses, however many rows a group has.
    """
    ordered = F.array_sort(col(counts))
    return F.flatten(F.transform(ordered, lambda x: F.array_repeat(x["status"], x["n"].cast("int"))))
