"""Tables that grow and change by commits: data folders and a log of them.

A commit writes its rows to a folder of its own and then adds one line to the
``_versions`` log. Only logged folders are visible, so a job that dies half-way
leaves the table as it was. Each line names the earlier folders that its own
replaces; all others stay visible, also those that another writer logs in the
meantime. Writers therefore need no lock. Each line also names its writer and the
writer's batch: a batch committed before is skipped when a restarted stream
replays it, whoever else wrote to the table in between.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG = "_versions"
LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType(), False),
    T.StructField("folder", T.StringType(), False),
    T.StructField("whole", T.BooleanType(), False),
    T.StructField("replaces", T.ArrayType(T.StringType(), False), False),
    T.StructField("writer", T.StringType(), True),
    T.StructField("batch", T.LongType(), True),
])
#: Parts that a table may gather before they are merged.
PARTS_BEFORE_COMPACTION = 16
#: Data folders written by this process, which alone it may remove.
_written: set[str] = set()


def history(spark: SparkSession, root: str) -> list[Row]:
    """The table's commits, oldest first; one small row each; none before the first."""
    log = spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", "true")
    try:
        rows = log.parquet(f"{root.rstrip('/')}/{LOG}").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return sorted(rows, key=lambda r: (r.version, r.folder))


def visible(spark: SparkSession, root: str, version: int | None = None) -> list[Row]:
    """The commits that make up a version (the current one by default), newest first."""
    rows = [r for r in history(spark, root) if version is None or r.version <= version]
    replaced = {folder for r in rows for folder in r.replaces}
    return [r for r in reversed(rows) if r.folder not in replaced]


def commit(df: DataFrame, root: str, whole: bool = True, writer: str | None = None, batch: int | None = None,
           partition_by: tuple[str, ...] = (), replaces: list[Row] | None = None) -> int:
    """Commit ``df`` as the next version of the table at ``root`` and return its number.

    With ``whole`` it takes the place of the commits in ``replaces`` (by default all that
    are visible now), else it adds a part. A ``batch`` that ``writer`` has committed
    before is not written again. Two writers may get the same number; both stay visible.
    """
    spark, root = df.sparkSession, root.rstrip("/")
    earlier = history(spark, root)
    if writer is not None:
        for row in earlier:
            if (row.writer, row.batch) == (writer, batch):
                return row.version
    if whole and replaces is None:
        replaces = visible(spark, root)
    version = earlier[-1].version + 1 if earlier else 1
    folder = f"data-{version:012d}-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(f"{root}/{folder}")
    _written.add(f"{root}/{folder}")
    line = spark.createDataFrame([(version, folder, whole, [r.folder for r in replaces or []], writer, batch)], LOG_SCHEMA)
    # A folder for each line, as two jobs must not write to one at the same time.
    line.coalesce(1).write.parquet(f"{root}/{LOG}/{folder}")
    return version


def read_parts(spark: SparkSession, root: str, schema: T.StructType, version: int | None = None) -> list[tuple[int, DataFrame]]:
    """The rows of each commit that makes up a version, newest first."""
    return [(r.version, spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{r.folder}")) for r in visible(spark, root, version)]


def read_version(spark: SparkSession, root: str, schema: T.StructType, version: int | None = None) -> DataFrame:
    """Rows of a table that is committed whole each time; empty if there is no commit."""
    parts = read_parts(spark, root, schema, version)
    return parts[0][1] if parts else spark.createDataFrame([], schema)


def read_newest(spark: SparkSession, root: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """Rows of a table whose parts each hold new rows for some ``keys``: the newest row for each."""
    parts = read_parts(spark, root, schema)
    if len(parts) < 2:
        return parts[0][1] if parts else spark.createDataFrame([], schema)
    rows = reduce(DataFrame.unionByName, [df.withColumn("_version", F.lit(number)) for number, df in parts])
    rest = [c for c in schema.names if c not in keys]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), "_version").alias("newest"))
    return newest.select(*[c if c in keys else F.col(f"newest.{c}").alias(c) for c in schema.names])


def crowded(spark: SparkSession, root: str) -> bool:
    return len(visible(spark, root)) > 1 + PARTS_BEFORE_COMPACTION


def remove_replaced(spark: SparkSession, root: str) -> list[str]:
    """Remove the data folders that later commits replaced, and return those that must stay.

    Only folders that this process wrote are removed; what earlier runs left is
    for the table's owner to delete. Don't call this while others read old versions.
    """
    root = root.rstrip("/")
    replaced = [f"{root}/{folder}" for r in history(spark, root) for folder in r.replaces]
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for folder in replaced:
        if folder in _written:
            path = hadoop(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            _written.remove(folder)
    exists = lambda path: path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
    return [folder for folder in replaced if exists(hadoop(folder))]
