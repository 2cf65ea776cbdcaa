"""Loading the school's tables and locating shared output folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cohortlens.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """A path pattern for a streaming file source over table ``name``.

    A file stream source needs a directory or a glob; the bracket glob matches
    the table whether it is stored as one file or as a folder of part files.
    """
    return f"{root.rstrip('/')}/{name}[.]parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema.

    Columns are matched by name, so the column order in the files does not
    matter; filters and projections applied later reach the Parquet scan.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def load_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, root, name) for name in names]


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job output.

    This is ``spark.checkpoint.dir``. When a local session has none, a fresh
    folder is taken under the system's temporary directory; a cluster session
    must name one, because executors cannot share a machine-local folder.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    import tempfile

    current = tempfile.mkdtemp(prefix="cohortlens-")
    spark.sparkContext.setCheckpointDir(current)
    return current


def fresh_output_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/cohortlens/{job}/{uuid.uuid4().hex}"
