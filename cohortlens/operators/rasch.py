"""Joint calibration of task difficulty and student ability (a Rasch model).

A task's mean score depends on who tried it: a task tried only by strong
students looks easy. The Rasch model separates the two. Each attempt of
student u on task t succeeds with probability sigmoid(ability_u -
difficulty_t). Per (student, task) pair the data is k successes out of n
attempts, so the likelihood is binomial.

Estimation is penalised joint maximum likelihood: a weak normal prior on both
parameter sets keeps students and tasks with only successes (or only
failures) finite. Each iteration takes one Newton step for every ability,
with difficulties fixed, then one for every difficulty, and centres the
difficulties at 0. A step is a join of the pair table with the parameters
and an aggregation per student or per task, so it is distributed over both;
the pair table is partitioned by student once and reused, and the new
parameters are checkpointed each iteration to cut the lineage.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import is_success
from cohortlens.operators.clean import broadcast_if_small
from cohortlens.sources.tables import shared_dir

PRIOR_SD = 3.0
MAX_STEP = 2.0


def response_counts(attempts: DataFrame) -> DataFrame:
    """Per (user_id, task_id): attempts ``n`` and successes ``k``."""
    return attempts.groupBy("user_id", "task_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(is_success()).alias("k")
    )


def _prob(theta: str, b: str) -> F.Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(F.col(b) - F.col(theta)))


def _scored(joined: DataFrame) -> DataFrame:
    """Pairs with their success probability, gradient ``g`` and information ``h``."""
    p = _prob("ability", "difficulty")
    return joined.withColumn("p", p).withColumn("g", F.col("k") - F.col("n") * F.col("p")).withColumn(
        "h", F.col("n") * F.col("p") * (F.lit(1.0) - F.col("p"))
    )


def _newton(grouped, current: DataFrame, key: str, param: str, sign: float) -> DataFrame:
    """One damped Newton step with the normal prior, per value of ``key``."""
    precision = 1.0 / (PRIOR_SD * PRIOR_SD)
    stats = grouped.agg(F.sum("g").alias("g"), F.sum("h").alias("h"))
    step = (F.lit(sign) * F.col("g") - F.col(param) * precision) / (F.col("h") + precision)
    bounded = F.greatest(F.lit(-MAX_STEP), F.least(F.lit(MAX_STEP), step))
    return current.join(stats, key).select(key, (F.col(param) + bounded).alias(param))


def fit_rasch(attempts: DataFrame, iterations: int = 15, tolerance: float = 1e-3) -> tuple[DataFrame, DataFrame]:
    """Fit abilities and difficulties; returns ``(abilities, difficulties)``.

    ``abilities``: user_id, ability. ``difficulties``: task_id, difficulty
    (logits, centred at 0). Stops early when no difficulty moves by more
    than ``tolerance``, and warns if that never happened.
    """
    return _fitted(_shared_pairs(attempts), iterations, tolerance)


def _shared_pairs(attempts: DataFrame) -> DataFrame:
    shared_dir(attempts.sparkSession)
    return response_counts(attempts).repartition("user_id").checkpoint()


def _fitted(pairs: DataFrame, iterations: int, tolerance: float = 1e-3) -> tuple[DataFrame, DataFrame]:
    theta = pairs.select("user_id").distinct().withColumn("ability", F.lit(0.0))
    b = pairs.select("task_id").distinct().withColumn("difficulty", F.lit(0.0)).checkpoint()
    for _ in range(iterations):
        tasks_side = broadcast_if_small(b)
        scored = _scored(pairs.join(tasks_side, "task_id").join(theta, "user_id"))
        theta = _newton(scored.groupBy("user_id"), theta, "user_id", "ability", 1.0).checkpoint()
        scored = _scored(pairs.join(tasks_side, "task_id").join(theta, "user_id"))
        moved = _newton(scored.groupBy("task_id"), b, "task_id", "difficulty", -1.0).checkpoint()
        # One pass over the (small) task table: the mean to centre at, and the
        # largest move once centred: max |moved - mean - old| over tasks.
        step = F.col("difficulty") - F.col("old")
        mean, top, bottom = moved.join(b.withColumnRenamed("difficulty", "old"), "task_id").agg(
            F.avg("difficulty"), F.max(step), F.min(step)
        ).first()
        mean = mean or 0.0
        b = moved.withColumn("difficulty", F.col("difficulty") - F.lit(mean))
        if top is None or max(top - mean, mean - bottom) < tolerance:
            break
    else:
        warnings.warn(f"difficulties still moved by more than {tolerance} after {iterations} iterations", stacklevel=3)
    return theta, b


def task_difficulty_rasch(attempts: DataFrame, iterations: int = 15) -> DataFrame:
    """Per task: Rasch difficulty with its standard error and raw counts.

    The standard error is 1 / sqrt(information) at the fitted abilities.
    """
    pairs = _shared_pairs(attempts)
    theta, b = _fitted(pairs, iterations)
    scored = pairs.join(broadcast_if_small(b), "task_id").join(theta, "user_id").withColumn(
        "p", _prob("ability", "difficulty")
    )
    info = scored.groupBy("task_id", "difficulty").agg(
        F.sum(F.col("n") * F.col("p") * (F.lit(1.0) - F.col("p"))).alias("information"),
        F.count(F.lit(1)).alias("users"),
        F.sum("n").alias("attempts"),
        F.sum("k").alias("successes"),
    )
    return info.select(
        "task_id", "difficulty",
        (F.lit(1.0) / F.sqrt(F.col("information") + F.lit(1.0 / (PRIOR_SD * PRIOR_SD)))).alias("std_error"),
        "users", F.col("attempts").cast("bigint"), F.col("successes").cast("bigint"),
    )
