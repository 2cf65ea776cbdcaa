"""Requests that ask a common question in other words, or with output pasted below it.

Two texts are compared by their different words, so word order doesn't matter, and
by how much of the common wording the other holds, so that a long traceback doesn't
hide the question. To be a match, a text must share most words of the common one;
then it also holds at least one of any few of them. Each common wording is therefore
looked up by its rarest words only, and the texts that hold one are compared in full:
no match is lost, and frequent words join nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.reports import request_topic

FEWEST_WORDS = 5
#: The share of the common wording's words that a match holds, in tenths.
TENTHS = 7


def similar_requests(communication_log: DataFrame, fewest: int = FEWEST_WORDS, tenths: int = TENTHS) -> DataFrame:
    """Each request text with how often it came up and the more frequent wording that it repeats.

    Copies of a row count once. A match has more requests and shares at least ``fewest``
    words and ``tenths`` of its own. ``common_topic`` is the match that shares the most
    words, then the one with more requests, then the first in order; without a match
    it is the text itself.
    """
    rows = communication_log.dropDuplicates().select(request_topic().alias("topic")).where(F.col("topic") != "")
    topics = rows.groupBy("topic").agg(F.count("*").alias("requests")).withColumn("words", F.array_distinct(F.split("topic", " ")))
    words = topics.select("topic", "requests", F.explode("words").alias("word"))
    frequency = words.groupBy("word").agg(F.count("*").alias("topics"))
    size = F.size("words")
    needed = F.greatest(F.lit(fewest), F.ceil(size * tenths / 10)).cast("int")
    common = topics.where((F.col("requests") > 1) & (size >= fewest)).select(
        F.col("topic").alias("common"), F.col("requests").alias("asked"), F.col("words").alias("common_words"), needed.alias("needed")
    )
    by_rarity = common.withColumn("word", F.explode("common_words")).join(frequency, "word").groupBy("common", "asked", "common_words", "needed").agg(
        F.array_sort(F.collect_list(F.struct("topics", "word"))).alias("rarest")
    )
    lookup = by_rarity.select("common", "asked", "needed", F.explode(F.slice("rarest.word", F.lit(1), F.size("rarest") - F.col("needed") + 1)).alias("word"))
    candidates = words.join(lookup, "word").where(F.col("asked") > F.col("requests")).select("topic", "common", "asked", "needed").distinct()
    compared = candidates.join(topics.select("topic", "words"), "topic").join(common.select("common", "common_words"), "common")
    shared = compared.withColumn("shared", F.size(F.array_intersect("words", "common_words"))).where(F.col("shared") >= F.col("needed"))
    order = F.struct((-F.col("shared")).alias("shared"), (-F.col("asked")).alias("asked"), F.col("common").alias("topic"))
    best = shared.groupBy("topic").agg(F.min(order)["topic"].alias("best"))
    return topics.join(best, "topic", "left").select("topic", "requests", F.coalesce("best", "topic").alias("common_topic"))


# Reference SQL (DuckDB): every two texts compared.
SIMILAR_REQUESTS_SQL = """
WITH t AS (
    SELECT lower(regexp_replace(regexp_replace(message, '[ \\t\\n\\r\\f\\v]+', ' ', 'g'), '^ | $', '', 'g')) AS topic
    FROM (SELECT DISTINCT * FROM communication_log)
), topics AS (
    SELECT topic, count(*) AS requests, list_distinct(string_split(topic, ' ')) AS words FROM t WHERE topic <> '' GROUP BY topic
), matches AS (
    SELECT a.topic, c.topic AS common, row_number() OVER (
        PARTITION BY a.topic ORDER BY len(list_intersect(a.words, c.words)) DESC, c.requests DESC, c.topic) AS place
    FROM topics a JOIN topics c ON c.requests > a.requests
    WHERE len(list_intersect(a.words, c.words)) >= 5 AND len(list_intersect(a.words, c.words)) * 10 >= len(c.words) * 7
)
SELECT t.topic, t.requests, coalesce(m.common, t.topic) AS common_topic
FROM topics t LEFT JOIN matches m ON m.topic = t.topic AND m.place = 1"""
