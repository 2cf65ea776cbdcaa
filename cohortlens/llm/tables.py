"""Reading the corpus tables and writing intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.sources.tables import fresh_output_dir, table_path

#: Stands in for a null document id, which sorts after all others.
NO_ID = (1 << 63) - 1


def corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``root``, with the columns it was written with."""
    return spark.read.parquet(table_path(root, name))


def written(frame: DataFrame, job: str) -> DataFrame:
    """``frame`` written to the shared folder and read back.

    Later steps start from the files: nothing is computed twice, and a lost
    executor costs no earlier work.
    """
    path = fresh_output_dir(frame.sparkSession, job)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def keyed_texts(docs: DataFrame) -> DataFrame:
    """``doc_key`` (never null) and ``text`` (null becomes empty) of each document."""
    return docs.select(
        F.coalesce(docs["doc_id"].cast("long"), F.lit(NO_ID)).alias("doc_key"),
        F.coalesce(docs["text"], F.lit("")).alias("text"),
    )


def original_id(key: Column) -> Column:
    return F.nullif(key, F.lit(NO_ID))
