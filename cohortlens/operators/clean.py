"""Cleaning steps shared by the analyses: one row per submission, copies removed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ATTEMPT_COLUMNS = (
    "submission_id", "user_id", "task_id", "attempt_number", "attempt_status",
    "submitted_at", "received_at",
)


#: Rows of a table for which its shuffles get one partition more.
ROWS_PER_PARTITION = 500_000
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
#: Compressed data that one task reads from files and from a shuffle. Sorting
#: needs some twenty times as much memory.
TASK_SIZES = {"spark.sql.files.maxPartitionBytes": "32m", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}


def spread(table: DataFrame) -> DataFrame:
    """``table``, after making sure that the session's shuffles deal its rows to enough tasks.

    A fixed number of shuffle partitions gives every task more rows to sort as
    a table grows. This raises the number that adaptive execution starts from, never
    lowers it, and leaves it to Spark to merge small partitions again, up to
    ``TASK_SIZES`` unless the session has sizes of its own. Streams keep their own number.
    """
    conf = table.sparkSession.conf
    for key, size in TASK_SIZES.items():
        if conf.get(key, None) is None:
            conf.set(key, size)
    wanted = -(-table.count() // ROWS_PER_PARTITION)
    if wanted > int(conf.get(INITIAL_PARTITIONS, None) or conf.get("spark.sql.shuffle.partitions")):
        conf.set(INITIAL_PARTITIONS, wanted)
    return table


def dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` dealt by ``keys`` to as many tasks as ``spread`` last found to be needed.

    Spark merges shuffled data by its compressed size, and short rows with few different
    values compress so well that a task would get millions. It doesn't merge these partitions,
    so what a task aggregates afterwards doesn't grow with the table.
    """
    conf = rows.sparkSession.conf
    return rows.repartition(int(conf.get(INITIAL_PARTITIONS, None) or conf.get("spark.sql.shuffle.partitions")), *keys)


def latest_submissions(attempts: DataFrame) -> DataFrame:
    """One row per submission_id: the row with the latest received_at.

    Re-deliveries are exact copies and a re-judged verdict arrives later, so
    the latest row is the current verdict. The maximum of a struct led by
    received_at is taken per submission_id; rows tied on received_at are
    copies. The aggregation is partial on every map task before the shuffle
    on submission_id, so a submission delivered many times is collapsed where
    its copies lie and no reducer receives more than one row per submission
    from each map task.
    """
    rest = [c for c in ATTEMPT_COLUMNS if c not in ("submission_id", "received_at")]
    latest = F.max(F.struct("received_at", *rest)).alias("latest")
    return spread(attempts).groupBy("submission_id").agg(latest).select(
        "submission_id", *[F.col(f"latest.{c}").alias(c) for c in rest], F.col("latest.received_at").alias("received_at")
    ).select(*ATTEMPT_COLUMNS)


def known_ids(dim: DataFrame, key: str) -> DataFrame:
    """The distinct non-NULL values of ``key`` in a dimension table."""
    return dim.select(key).where(F.col(key).isNotNull()).distinct()


# Reference SQL (DuckDB) of ``latest_submissions``, a CTE named ``latest``.
LATEST_ATTEMPTS_CTE = """latest AS (
    SELECT * FROM attempts
    QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY received_at DESC) = 1
)"""


def fits(df: DataFrame, max_rows: int = 100_000) -> bool:
    """Whether a count proves that ``df`` has at most ``max_rows`` rows.

    The count stops after ``max_rows + 1`` rows, so it is cheap on a large
    table.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast ``df`` when a count proves it has at most ``max_rows`` rows.

    Beyond that bound the plain DataFrame is returned and the planner picks a
    shuffle join, with its skew handling, instead.
    """
    return F.broadcast(df) if fits(df, max_rows) else df
