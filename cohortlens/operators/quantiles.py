"""Exact order statistics per group without gathering a group in one task.

A skewed group (the onboarding task holds a tenth of all attempts) must not
be sorted in one task. ``lower_median`` first asks a mergeable quantile sketch
for a narrow value range around the median, counts the values below it
exactly, and ranks only the values inside that range. A group whose range
turns out not to hold the answer is ranked in full instead, so the result is
exact in every case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Sketch accuracy: the sketch's rank error is about n / ACCURACY.
ACCURACY = 10_000
# Half-width of the searched range, in multiples of the sketch error.
MARGIN = 5


def lower_median(df: DataFrame, keys: list[str], value: str, out: str = "median") -> DataFrame:
    """Per group of ``keys``: the smallest v with at least half the values <= v.

    Returns ``keys``, ``n`` (the group's non-NULL values, as bigint) and
    ``out``. ``value`` must be a double column.
    """
    values = df.select(*keys, F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    eps = MARGIN / ACCURACY
    bounds = values.groupBy(*keys).agg(
        F.count("v").alias("n"),
        F.percentile_approx("v", [max(0.5 - eps, 0.0), min(0.5 + eps, 1.0)], ACCURACY).alias("b"),
    ).select(*keys, "n", F.ceil(F.col("n") / F.lit(2.0)).alias("k"),
             F.col("b")[0].alias("lo"), F.col("b")[1].alias("hi"))
    stats = values.join(bounds, keys).groupBy(*keys, "n", "k", "lo", "hi").agg(
        F.count_if(F.col("v") < F.col("lo")).alias("below"),
        F.count_if(F.col("v").between(F.col("lo"), F.col("hi"))).alias("inside"),
    )
    holds = (F.col("below") < F.col("k")) & (F.col("below") + F.col("inside") >= F.col("k"))
    search = stats.select(
        *keys, "n", "k",
        F.when(holds, F.col("lo")).otherwise(F.lit(float("-inf"))).alias("lo"),
        F.when(holds, F.col("hi")).otherwise(F.lit(float("inf"))).alias("hi"),
        F.when(holds, F.col("below")).otherwise(F.lit(0)).alias("below"),
    )
    inside = values.join(search, keys).where(F.col("v").between(F.col("lo"), F.col("hi")))
    inside = inside.groupBy(*keys, "n", "k", "below", "v").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy(*keys).orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = inside.withColumn("at_or_below", F.col("below") + F.sum("c").over(w))
    return (
        ranked.where(F.col("at_or_below") >= F.col("k"))
        .groupBy(*keys, "n")
        .agg(F.min("v").alias(out))
    )
