"""An early warning: which enrolments will finish their course, estimated by mid-term.

A logistic regression learns from the term's weekly gains, mentor meetings and
submissions up to the end of week 6 whether an enrolment finishes. Students are
dealt into folds, and each fold is predicted by a model fitted on the others, so
no estimate has seen how its own student fared.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import TERM_START, TERM_WEEKS, before, is_success, week_number
from cohortlens.operators.clean import broadcast_if_small, latest_submissions
from cohortlens.operators.progress import ENROLMENT, UNITS, units
from cohortlens.sources.tables import shared_dir

#: The last week that an estimate may know.
KNOWN_WEEKS = TERM_WEEKS // 2
FOLDS = 5
#: A fold's model needs this many enrolments of each outcome; with fewer, the estimate is their share.
FEWEST = 20
FEATURES = ["so_far", "projected", "latest", "weeks", "reported", "meetings", "submissions", "solved"]


def _course_work(tasks: DataFrame, attempts: DataFrame, known_before: datetime) -> DataFrame:
    """Per enrolment, submissions and solved tasks as known at that moment."""
    known = latest_submissions(attempts.where(before("received_at", known_before)))
    per_task = known.groupBy("user_id", "task_id").agg(F.count("*").alias("n"), F.max(is_success()).alias("solved"))
    catalogue = broadcast_if_small(tasks.select("task_id", "module_name", "course_name"))
    return per_task.join(catalogue, "task_id").groupBy(*ENROLMENT).agg(F.sum("n").alias("submissions"), F.count_if("solved").alias("solved"))


def enrolment_features(
    progress_deltas: DataFrame, mentor_contacts: DataFrame, attempts: DataFrame, tasks: DataFrame,
    known_weeks: int = KNOWN_WEEKS, goal: float = 1.0,
) -> DataFrame:
    """Per unfinished enrolment with gains by ``known_weeks``: FEATURES as known then, and ``finished`` from the whole term."""
    week, known = F.col("week"), F.col("week") <= known_weeks
    gains = progress_deltas.dropDuplicates().select(*ENROLMENT, week_number().alias("week"), units(F.coalesce("progress_delta", F.lit(0.0))).alias("gain"))
    gain_if = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("gain"))), F.lit(0))
    totals = gains.groupBy(*ENROLMENT).agg(
        gain_if(week.isNotNull()).alias("total"), gain_if(known).alias("units"), (gain_if(known & (week > known_weeks - 2)) / UNITS).alias("latest"),
        (known_weeks + 1 - F.min(F.when(known, week))).cast("double").alias("weeks"), F.count_if(known).cast("double").alias("reported"),
    )
    goal_units = round(goal * UNITS)
    open_then = totals.where(F.col("weeks").isNotNull() & (F.col("units") < goal_units)).withColumn("so_far", F.col("units") / UNITS)
    met = mentor_contacts.dropDuplicates().where(week_number() <= known_weeks).groupBy(*ENROLMENT).agg(F.sum("communication_freq").alias("meetings"))
    work = _course_work(tasks, attempts, TERM_START + timedelta(weeks=known_weeks))
    or_none = lambda name: F.log1p(F.greatest(F.coalesce(F.col(name), F.lit(0)), F.lit(0)).cast("double")).alias(name)
    return open_then.join(met, ENROLMENT, "left").join(work, ENROLMENT, "left").select(
        *ENROLMENT, (F.col("total") >= goal_units).alias("finished"), "so_far",
        (F.col("so_far") * (1 + (TERM_WEEKS - known_weeks) / F.col("weeks"))).alias("projected"),
        "latest", "weeks", "reported", or_none("meetings"), or_none("submissions"), or_none("solved"),
    )


def cross_fitted(rows: DataFrame, features: list[str], label: str, student: str = "user_id", folds: int = FOLDS) -> Column:
    """The probability of ``label`` for each row, from a model that learned from other students only."""
    fold = F.pmod(F.xxhash64(student), F.lit(folds))
    counted = {r.fold: r for r in rows.groupBy(fold.alias("fold")).agg(F.count_if(label).alias("yes"), F.count("*").alias("n")).collect()}
    instances = VectorAssembler(inputCols=features, outputCol="features").transform(rows.withColumn("label", F.col(label).cast("double")))
    estimate = F.lit(None).cast("double")
    for i in counted:
        yes, n = (sum(r[c] for k, r in counted.items() if k != i) for c in ("yes", "n"))
        logit = F.lit(math.log((yes + 1) / (n - yes + 1)))
        if min(yes, n - yes) >= FEWEST:
            model = LogisticRegression(maxIter=50, regParam=1e-4).fit(instances.where(fold != i))
            logit = F.lit(model.intercept)
            for name, weight in zip(features, model.coefficients.tolist(), strict=True):
                logit = logit + F.col(name) * weight
        estimate = F.when(fold == i, 1 / (1 + F.exp(-logit))).otherwise(estimate)
    return estimate


def finish_early_warning(progress_deltas: DataFrame, mentor_contacts: DataFrame, attempts: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per enrolment not finished by mid-term: the probability that it will finish, and whether it did."""
    shared_dir(progress_deltas.sparkSession)
    rows = enrolment_features(progress_deltas, mentor_contacts, attempts, tasks).checkpoint()
    return rows.select(*ENROLMENT, "finished", cross_fitted(rows, FEATURES, "finished").alias("finish_probability"))
