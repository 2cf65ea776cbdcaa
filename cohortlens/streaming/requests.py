"""Delivering students' requests to the curator's inbox as they arrive."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cohortlens.functions.columns import full_name
from cohortlens.sources.schemas import COMMUNICATION_LOG

INBOX_COLUMNS = ["user_id", "student_name", "module_name", "course_name", "message", "sent_at"]


def stream_curator_requests(spark: SparkSession, source: str, students: DataFrame, inbox: str,
                            checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Append each distinct request, with the sender's name, to the inbox table.

    A request sent twice (equal in every column) is delivered once: streaming
    de-duplication over all columns. Names come from a stream-static left
    join with students. The Parquet file sink and the checkpoint together
    make delivery exactly once across restarts. Returns the inbox.
    """
    reader = spark.readStream.schema(COMMUNICATION_LOG)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    feed = reader.parquet(source).dropDuplicates()
    names = students.select("user_id", full_name().alias("student_name"))
    delivered = feed.join(names, "user_id", "left").select(*INBOX_COLUMNS)
    query = (
        delivered.writeStream.format("parquet")
        .option("path", inbox)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    try:
        return spark.read.schema(delivered.schema).parquet(inbox)
    except AnalysisException:  # nothing has ever arrived
        return spark.createDataFrame([], delivered.schema)


# Reference SQL (DuckDB) of the inbox once the feed is drained.
CURATOR_INBOX_SQL = """
SELECT c.user_id, s.first_name || ' ' || s.last_name AS student_name, c.module_name, c.course_name,
       c.message, c.sent_at
FROM (SELECT DISTINCT * FROM communication_log) c LEFT JOIN students s ON c.user_id = s.user_id"""
