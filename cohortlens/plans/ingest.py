"""Loading the raw submission files into the clean attempts table.

The clean table holds one row per valid submission. Raw rows are resolved per
submission_id: the row with the latest received_at wins, so exact
re-deliveries collapse and a re-judged verdict replaces the older one. The
winner is valid when its status, trimmed and lower-cased, is success, fail or
error and its attempt number is at least 1 (numbers above the limit of 10
stay valid). Invalid winners go to a quarantine part with a reason.

Both parts lie in one versioned table (``sources.versioned``): the rows carry
a ``part`` column, ``clean`` or ``quarantine``. Keeping the quarantined winners
lets a later, re-judged row of the same submission replace them.

A merge writes only the winners among its new rows, as a part added to the
table; readers resolve the parts. When more than ``PARTS_BEFORE_COMPACTION`` have
gathered, the small ones are merged into one, so that reading stays cheap. The large
ones are written again only when they are as many as the small ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.columns import clean_status, is_valid_status
from cohortlens.operators.clean import broadcast_if_small
from cohortlens.sources.schemas import ATTEMPTS
from cohortlens.sources.versioned import PARTS_BEFORE_COMPACTION, commit, read_parts, remove_replaced, visible

ATTEMPT_COLUMNS = [f.name for f in ATTEMPTS.fields]
STATE_SCHEMA = T.StructType(
    ATTEMPTS.fields
    + [T.StructField("reason", T.StringType(), True), T.StructField("part", T.StringType(), True)]
)
CLEAN, QUARANTINE = "clean", "quarantine"


def read_raw_attempts(spark: SparkSession, source: str) -> DataFrame:
    """Raw submission files (Parquet) read with the declared schema."""
    return spark.read.schema(ATTEMPTS).parquet(source)


def _winners(rows: DataFrame) -> DataFrame:
    """One row per submission_id: latest received_at; on a tie the current table's row."""
    rest = [c for c in ATTEMPT_COLUMNS if c not in ("submission_id", "received_at")]
    ranked = F.max(F.struct("received_at", "keep", *rest)).alias("w")
    return rows.groupBy("submission_id").agg(ranked).select(
        "submission_id", *[F.col(f"w.{c}").alias(c) for c in rest], F.col("w.received_at").alias("received_at")
    ).select(*ATTEMPT_COLUMNS)


def _judged(winners: DataFrame) -> DataFrame:
    """Winners with a ``reason`` (NULL when valid), ``part`` and clean statuses."""
    reason = (
        F.when(F.col("attempt_status").isNull(), F.lit("missing_status"))
        .when(~is_valid_status(), F.lit("invalid_status"))
        .when(F.col("attempt_number") < 1, F.lit("attempt_number_below_1"))
    )
    judged = winners.withColumn("reason", reason)
    valid = F.col("reason").isNull()
    return judged.select(
        *[
            F.when(valid, clean_status()).otherwise(F.col("attempt_status")).alias(c) if c == "attempt_status" else c
            for c in ATTEMPT_COLUMNS
        ],
        "reason",
        F.when(valid, F.lit(CLEAN)).otherwise(F.lit(QUARANTINE)).alias("part"),
    )


def resolve_submissions(rows: DataFrame) -> DataFrame:
    """The winners among ``rows``, judged: one row per submission."""
    return _judged(_winners(rows.select(*ATTEMPT_COLUMNS, F.lit(0).alias("keep"))))


def _aged(parts: list[tuple[int, DataFrame]]) -> DataFrame:
    """The rows of all parts, marked so that an earlier commit's row wins a tie."""
    return reduce(DataFrame.unionByName, [part.select(*ATTEMPT_COLUMNS, F.lit(-number).alias("keep")) for number, part in parts])


def read_state(spark: SparkSession, table: str, version: int | None = None) -> DataFrame:
    """All winners of the table, judged.

    Where merges have added parts, the latest received row of a submission
    wins; on a tie the earlier commit's does, so an older or equally old
    incoming row changes nothing.
    """
    parts = read_parts(spark, table, STATE_SCHEMA, version)
    if not parts:
        return spark.createDataFrame([], STATE_SCHEMA)
    return parts[0][1] if len(parts) == 1 else _judged(_winners(_aged(parts)))


def changed_state(spark: SparkSession, table: str, batch: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """What a batch, already added to the table, may have changed.

    Returns the different ``keys`` of all rows, old and new, of the batch's submissions,
    and the current winners that have these keys. Only submissions that ever had
    one of the keys are resolved, so the shuffles follow the batch and not the table.
    """
    parts = read_parts(spark, table, STATE_SCHEMA)
    if len(parts) == 1:
        return parts[0][1].select(*keys).distinct(), parts[0][1]
    rows = _aged(parts)
    ids = broadcast_if_small(batch.select("submission_id").distinct())
    changed = rows.join(ids, "submission_id", "left_semi").select(*keys).distinct().checkpoint()
    touched = broadcast_if_small(changed)
    theirs = broadcast_if_small(rows.join(touched, keys, "left_semi").select("submission_id").distinct())
    winners = _judged(_winners(rows.join(theirs, "submission_id", "left_semi")))
    return changed, winners.join(touched, keys, "left_semi").select(*STATE_SCHEMA.names)


def add_attempts(table: str, rows: DataFrame, writer: str | None = None, batch: int | None = None) -> None:
    """Add the winners among ``rows`` to the table, and merge parts when many have gathered."""
    commit(resolve_submissions(rows), table, whole=False, writer=writer, batch=batch, partition_by=("part",))
    parts = visible(rows.sparkSession, table)
    if len(parts) > 1 + PARTS_BEFORE_COMPACTION:
        small = [r for r in parts if not r.whole]
        compact_attempts(rows.sparkSession, table, small if 2 * len(small) > len(parts) else parts)


def compact_attempts(spark: SparkSession, table: str, parts: list[Row] | None = None) -> None:
    """Write the resolved rows of ``parts``, by default all, as one commit that replaces them.

    Readers see the same rows. Parts that others add meanwhile are not replaced, and a
    job that fails leaves the table as it was.
    """
    parts = visible(spark, table) if parts is None else parts
    if len(parts) > 1:
        frames = [(r.version, spark.read.schema(STATE_SCHEMA).parquet(f"{table.rstrip('/')}/{r.folder}")) for r in parts]
        commit(_judged(_winners(_aged(frames))), table, partition_by=("part",), replaces=parts)


def attempts_upkeep(spark: SparkSession, table: str) -> DataFrame:
    """Merge the table's parts, remove the files that this run replaced, and return the clean rows.

    Run it while nobody reads older versions.
    """
    compact_attempts(spark, table)
    remove_replaced(spark, table)
    return read_clean_attempts(spark, table)


def clean_attempts(state: DataFrame) -> DataFrame:
    return state.where(F.col("part") == CLEAN).select(*ATTEMPT_COLUMNS)


def quarantined_attempts(state: DataFrame) -> DataFrame:
    return state.where(F.col("part") == QUARANTINE).select(*ATTEMPT_COLUMNS, "reason")


def read_clean_attempts(spark: SparkSession, table: str) -> DataFrame:
    """The current clean attempts table."""
    return clean_attempts(read_state(spark, table))


def ingest_attempts(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Nightly load: resolve the raw files at ``source`` and replace the table at
    ``table`` with the result as one commit. Returns the clean rows.

    Rerunning over the same files commits an identical version.
    """
    state = resolve_submissions(read_raw_attempts(spark, source))
    version = commit(state, table, partition_by=("part",))
    return clean_attempts(read_state(spark, table, version))


def merge_attempts(spark: SparkSession, table: str, increment: DataFrame) -> DataFrame:
    """Upsert newly arrived rows into the table by submission_id, as one commit.

    A new submission is inserted; an existing one is replaced only by a row
    received later. Applying the same increment again yields the same rows.
    The write costs as much as the increment, whatever the table's size.
    Returns the clean rows of the table.
    """
    add_attempts(table, increment)
    return read_clean_attempts(spark, table)


# Reference SQL (DuckDB): the clean table after an ingest of every raw row.
CLEAN_ATTEMPTS_SQL = """
WITH latest AS (
    SELECT * FROM attempts
    QUALIFY row_number() OVER (PARTITION BY submission_id ORDER BY received_at DESC) = 1
)
SELECT submission_id, user_id, task_id, attempt_number, lower(trim(attempt_status)) AS attempt_status,
       submitted_at, received_at
FROM latest
WHERE lower(trim(attempt_status)) IN ('success', 'fail', 'error') AND attempt_number >= 1"""
