"""Erasing deleted accounts from the tables of facts.

An account is deleted when the students table no longer has it. Requests to
curators are free text that can name people, so those of deleted accounts go.
In all other tables the account's id gives way to a surrogate: the same in every
table, so counts of students and all task and course figures stay as they were.
"""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators.clean import broadcast_if_small, known_ids, spread
from cohortlens.sources.tables import fresh_output_dir, table_path

ANONYMISED = ("attempts", "courses", "progress_deltas", "mentor_contacts", "test_results", "staff_contacts")
WITHOUT_DELETED = ("communication_log",)
SURROGATE = "deleted-"


def surrogate(user_id: Column, key: str) -> Column:
    """A text that stands for an account and can't be worked out without ``key``.

    The key goes into two nested hashes, as in HMAC, so no surrogate helps to
    extend another.
    """
    inner = F.sha2(F.concat(F.lit(f"inner {key} "), user_id), 256)
    return F.concat(F.lit(SURROGATE), F.sha2(F.concat(F.lit(f"outer {key} "), inner), 256))


def deleted_accounts(students: DataFrame, tables: dict[str, DataFrame], key: str) -> DataFrame:
    """user_id and surrogate of every account in ``tables`` that students lacks."""
    ids = reduce(DataFrame.union, [known_ids(t, "user_id") for t in tables.values()]).distinct()
    gone = ids.join(known_ids(students, "user_id"), "user_id", "left_anti")
    return gone.select("user_id", surrogate(F.col("user_id"), key).alias("surrogate"))


def erased(table: DataFrame, deleted: DataFrame, keep_rows: bool) -> DataFrame:
    """``table`` without deleted ids: their rows get the surrogate, or go. All else stays as stored."""
    if not keep_rows:
        return table.join(deleted, "user_id", "left_anti").select(table.columns)
    user_id = F.coalesce("surrogate", "user_id").alias("user_id")
    return table.join(deleted, "user_id", "left").select(*[user_id if c == "user_id" else c for c in table.columns])


def deleted_account_erasure(spark: SparkSession, root: str, out: str | None = None, key: str | None = None) -> DataFrame:
    """Write a cleaned copy of each fact table under ``out`` and count what happened to its rows.

    Without a ``key`` one is made up for this run and kept nowhere, so nobody can
    link surrogates to accounts later, or to those of another run. Spark
    writes query plans, which hold the key, to its event logs: guard or drop them.
    """
    target = (out or fresh_output_dir(spark, "deleted_account_erasure")).rstrip("/")
    tables = {name: spread(spark.read.parquet(table_path(root, name))) for name in (*ANONYMISED, *WITHOUT_DELETED)}
    students = spark.read.parquet(table_path(root, "students"))
    # Held in memory only: a written list would tie every surrogate to its account.
    accounts = deleted_accounts(students, tables, key or secrets.token_hex(32)).persist()
    deleted = broadcast_if_small(accounts)
    counts = []
    for name, table in tables.items():
        keep = name in ANONYMISED
        erased(table, deleted, keep).write.parquet(table_path(target, name))
        n, gone = table.join(deleted, "user_id", "left").agg(F.count("*"), F.count("surrogate")).first()
        counts.append((name, n - gone, gone if keep else 0, 0 if keep else gone))
    accounts.unpersist()
    return spark.createDataFrame(counts, "table_name string, rows_unchanged long, rows_anonymised long, rows_removed long")


# Reference SQL (DuckDB) of the counts.
DELETED_ACCOUNT_ERASURE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) FILTER (NOT gone) AS rows_unchanged,
       {"count(*) FILTER (gone)" if name in ANONYMISED else "0"} AS rows_anonymised,
       {"0" if name in ANONYMISED else "count(*) FILTER (gone)"} AS rows_removed
FROM (SELECT user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM students WHERE user_id IS NOT NULL) AS gone FROM {name})"""
    for name in (*ANONYMISED, *WITHOUT_DELETED)
)
