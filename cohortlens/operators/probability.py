"""The Bayes question: which track does a student who passed a test study?

Total probability gives the evidence P(pass) = sum over tracks of
P(track) x P(pass | track), and Bayes' rule the posterior
P(track | pass) = P(track) x P(pass | track) / P(pass). The worked case:
priors 0.6 and 0.4, pass rates 0.7 and 0.8, evidence 0.74, posteriors 21/37
and 16/37.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.clean import broadcast_if_small
from cohortlens.sources.tables import shared_dir

SQL_TEST = "sql_basics"
TESTS = ("sql_basics", "python_basics", "statistics_basics")
OUTCOMES = ("passed", "failed", "absent")


def bayes_posterior(rates: DataFrame, by: Sequence[str] = ("segment",)) -> DataFrame:
    """Per rate row: the segment's evidence and the row's posterior.

    Priors are used as stored, never rescaled. The evidence is a sum over the
    rows of one segment (a window over the small rates table); the posterior
    is NULL when the evidence is 0.
    """
    joint = F.col("prior") * F.col("likelihood")
    w = Window.partitionBy(*by)
    return rates.withColumn("evidence", F.sum(joint).over(w)).withColumn(
        "posterior", F.try_divide(joint, F.col("evidence"))
    ).withColumn(
        "posterior", F.when(F.col("evidence") != 0, F.col("posterior"))
    )


def clean_track(c: str = "track") -> F.Column:
    return F.lower(F.trim(F.col(c)))


def _sittings(test_results: DataFrame, test_name: str | None = None) -> DataFrame:
    rows = test_results if test_name is None else test_results.where(F.col("test_name") == test_name)
    return rows.dropDuplicates().select(
        "user_id", "test_name", clean_track().alias("track"), "passed", "taken_at"
    ).where(F.col("track").isNotNull() & F.col("passed").isNotNull())


def track_pass_rates(test_results: DataFrame) -> DataFrame:
    """Per (test_name, track): sittings, passes and the pass rate; retakes count."""
    return _sittings(test_results).groupBy("test_name", "track").agg(
        F.count(F.lit(1)).alias("sittings"), F.count_if("passed").alias("passed")
    ).withColumn("pass_rate", F.col("passed") / F.col("sittings"))


def posterior_from_rows(observations: DataFrame, class_col: str, event_col: str,
                        by: Sequence[str] = ()) -> DataFrame:
    """Bayes' rule over raw rows: per group of ``by`` and class, the class's
    prior (its share of the rows), the likelihood of the event within it, the
    evidence (the event's share of all rows) and the posterior.

    Rows with a NULL class or event are left out. The per-class counts are
    aggregated first; the shares within a group are a window over that
    one-row-per-class table.
    """
    keys = list(by)
    rows = observations.where(F.col(class_col).isNotNull() & F.col(event_col).isNotNull())
    per_class = rows.groupBy(*keys, class_col).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(event_col).cast("boolean")).alias("events")
    )
    group = Window.partitionBy(*keys)
    total = F.sum("n").over(group)
    total_events = F.sum("events").over(group)
    prior = F.col("n") / total
    likelihood = F.col("events") / F.col("n")
    evidence = total_events / total
    out = per_class.select(*keys, class_col, prior.alias("prior"), likelihood.alias("likelihood"),
                           evidence.alias("evidence"))
    return out.withColumn(
        "posterior",
        F.when(F.col("evidence") != 0, F.col("prior") * F.col("likelihood") / F.col("evidence")),
    )


def class_posterior(test_results: DataFrame, test_name: str = SQL_TEST) -> DataFrame:
    """Per track, from the distinct sittings of one test: prior, likelihood of a
    pass, evidence and posterior."""
    return posterior_from_rows(_sittings(test_results, test_name), "track", "passed")


def track_naive_bayes(test_results: DataFrame, tests: Sequence[str] = TESTS) -> DataFrame:
    """Learn each track's outcome pattern from labelled students and predict every
    tested student's track by naive Bayes with add-one smoothing.

    A student's label is their most frequent non-NULL track (ties: first
    alphabetically). Per test the outcome is 'passed' if any sitting passed,
    else 'failed' if any failed, else 'absent'. The model has one row per
    track, test and outcome; it is joined to the students' outcomes on
    (test, outcome). That join has only nine keys, so the model is broadcast
    once a count proves it small; every other step is a join or an
    aggregation over student rows.
    """
    rows = test_results.dropDuplicates().select("user_id", "test_name", clean_track().alias("track"), "passed")
    users = rows.select("user_id").distinct()
    track_counts = rows.where(F.col("track").isNotNull()).groupBy("user_id", "track").agg(
        F.count(F.lit(1)).alias("n")
    )
    labels = track_counts.groupBy("user_id").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("track"))).alias("top")
    ).select("user_id", F.col("top.track").alias("label"))
    seen = rows.where(F.col("test_name").isin(*tests)).groupBy("user_id", "test_name").agg(
        F.max(F.col("passed").cast("int")).alias("best")
    )
    grid = users.withColumn("test_name", F.explode(F.array(*[F.lit(t) for t in tests])))
    outcomes = grid.join(seen, ["user_id", "test_name"], "left").select(
        "user_id", "test_name",
        F.when(F.col("best") == 1, F.lit("passed")).when(F.col("best") == 0, F.lit("failed"))
        .otherwise(F.lit("absent")).alias("outcome"),
    )
    labelled = outcomes.join(labels, "user_id")
    track_sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("students"))
    with_label = track_sizes.withColumn("prior", F.col("students") / F.sum("students").over(Window.partitionBy()))
    counts = labelled.groupBy("label", "test_name", "outcome").agg(F.count(F.lit(1)).alias("k"))
    cells = with_label.select("label", "students", "prior").withColumn(
        "test_name", F.explode(F.array(*[F.lit(t) for t in tests]))
    ).withColumn("outcome", F.explode(F.array(*[F.lit(o) for o in OUTCOMES])))
    model = cells.join(counts, ["label", "test_name", "outcome"], "left").select(
        F.col("label").alias("track"), "test_name", "outcome", "prior",
        ((F.coalesce("k", F.lit(0)) + 1) / (F.col("students") + len(OUTCOMES))).alias("likelihood"),
    )
    # Counting and using the model would otherwise train it twice.
    shared_dir(test_results.sparkSession)
    scored = outcomes.join(broadcast_if_small(model.checkpoint()), ["test_name", "outcome"]).groupBy("user_id", "track").agg(
        (F.max("prior") * F.product("likelihood")).alias("score")
    )
    per_user = scored.groupBy("user_id").agg(
        F.sum("score").alias("total"),
        F.sum(F.when(F.col("track") == "programming", F.col("score"))).alias("programming"),
        F.min(F.struct((-F.col("score")).alias("s"), F.col("track"))).alias("top"),
    )
    return users.join(labels, "user_id", "left").join(per_user, "user_id", "left").select(
        "user_id", "label",
        (F.col("programming") / F.col("total")).alias("p_programming"),
        F.col("top.track").alias("predicted_track"),
    )


# Reference SQL (DuckDB) over the raw tables, used to test the operators above.
BAYES_POSTERIOR_SQL = """
SELECT segment, track, prior, likelihood,
       sum(prior * likelihood) OVER (PARTITION BY segment) AS evidence,
       CASE WHEN sum(prior * likelihood) OVER (PARTITION BY segment) <> 0
            THEN prior * likelihood / sum(prior * likelihood) OVER (PARTITION BY segment) END AS posterior
FROM track_rates"""

TRACK_PASS_RATES_SQL = """
WITH r AS (SELECT test_name, lower(trim(track)) AS track, passed FROM (SELECT DISTINCT * FROM test_results)
           WHERE track IS NOT NULL AND passed IS NOT NULL)
SELECT test_name, track, count(*) AS sittings, count(*) FILTER (WHERE passed) AS passed,
       count(*) FILTER (WHERE passed) / count(*) AS pass_rate
FROM r GROUP BY ALL"""

CLASS_POSTERIOR_SQL = """
WITH r AS (SELECT lower(trim(track)) AS track, passed FROM (SELECT DISTINCT * FROM test_results)
           WHERE test_name = 'sql_basics' AND track IS NOT NULL AND passed IS NOT NULL),
t AS (SELECT track, count(*) AS n, count(*) FILTER (WHERE passed) AS p FROM r GROUP BY track),
a AS (SELECT sum(n) AS n, sum(p) AS p FROM t)
SELECT t.track, t.n / a.n AS prior, t.p / t.n AS likelihood, a.p / a.n AS evidence,
       CASE WHEN a.p <> 0 THEN (t.n / a.n) * (t.p / t.n) / (a.p / a.n) END AS posterior
FROM t, a"""
