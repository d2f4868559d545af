"""How customers come back: weekly cohorts, and how likely each is to buy next."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlake.sources.workdir import fresh_dir


def user_retention(sessions: DataFrame) -> DataFrame:
    """Of the users first seen in a week, how many came back in each later week.

    Weeks begin on Monday. All of a user's weeks are gathered in one shuffle; they
    are as few as the calendar has.
    """
    weeks = sessions.groupBy("user_id").agg(F.collect_set(F.trunc("etl_date", "week")).alias("weeks"))
    active = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    later = (F.datediff("week", "cohort_week") / 7).cast("int")
    users = active.groupBy("cohort_week", later.alias("weeks_later")).agg(F.count("*").alias("users"))
    cohorts = users.where("weeks_later = 0").select("cohort_week", F.col("users").alias("all_users"))
    return users.join(cohorts, "cohort_week").select("cohort_week", "weeks_later", "users", (F.col("users") / F.col("all_users")).alias("retention"))


HORIZON_DAYS = 7
PENALTY = 0.0005
FEATURES = ["one", "visits", "purchases", "weeks_away"]
MAX_STEPS = 100


def _features(sessions: DataFrame, day: Column) -> DataFrame:
    """Each user's features on ``day``, from their rows before it."""
    before = F.col("etl_date") < day
    known = sessions.groupBy("user_id").agg(
        F.count_if(before).alias("n"),
        F.sum(F.when(before, F.col("purchase_count").cast("long"))).alias("bought"),
        F.max(F.when(before, F.col("etl_date"))).alias("latest"),
        F.max(F.when(~before, F.coalesce("converted", F.lit(False)).cast("int"))).alias("buys"),
    )
    return known.where("n > 0").select(
        "user_id",
        F.lit(1.0).alias("one"),
        F.log1p("n").alias("visits"),
        F.log1p(F.greatest(F.coalesce("bought", F.lit(0)), F.lit(0))).alias("purchases"),
        (F.datediff(day, "latest") / 7).alias("weeks_away"),
        F.coalesce("buys", F.lit(0)).alias("buys"),
    )


def _chance(weights: np.ndarray) -> Column:
    """The chance that a row's user buys."""
    score = sum((F.col(name) * F.lit(float(w)) for name, w in zip(FEATURES, weights, strict=True)), F.lit(0.0))
    return 1 / (1 + F.exp(-score))


def fit_propensity(users: DataFrame, penalty: float = PENALTY) -> np.ndarray:
    """The weights with the least mean log loss plus ``penalty`` times their squares.

    ``users`` has the features, ``buys`` (0 or 1) and ``users``, the number of users
    like this. Newton's method: Spark adds up the gradient and curvature over all
    rows, the driver solves for four weights. A step that doesn't help is halved.
    """
    pairs = [(i, j) for i in range(len(FEATURES)) for j in range(i, len(FEATURES))]

    def measure(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        p, n = _chance(weights), F.col("users")
        score = sum((F.col(name) * F.lit(float(w)) for name, w in zip(FEATURES, weights, strict=True)), F.lit(0.0))
        # log(1 + exp(score)) - buys * score, in a form that can't overflow
        loss = F.greatest(score, F.lit(0.0)) + F.log1p(F.exp(-F.abs(score))) - F.col("buys") * score
        total, all_loss, *sums = users.agg(
            F.sum(n),
            F.sum(n * loss),
            *[F.sum(n * (p - F.col("buys")) * F.col(name)) for name in FEATURES],
            *[F.sum(n * p * (1 - p) * F.col(FEATURES[i]) * F.col(FEATURES[j])) for i, j in pairs],
        ).first()
        if not total:
            return 0.0, np.zeros(len(FEATURES)), np.eye(len(FEATURES))
        gradient = np.array(sums[: len(FEATURES)]) / total + 2 * penalty * weights
        curvature = 2 * penalty * np.eye(len(FEATURES))
        for (i, j), value in zip(pairs, sums[len(FEATURES) :], strict=True):
            curvature[i, j] += value / total
            curvature[j, i] = curvature[i, j]
        return all_loss / total + penalty * float(weights @ weights), gradient, curvature

    weights = np.zeros(len(FEATURES))
    loss, gradient, curvature = measure(weights)
    for _ in range(MAX_STEPS):
        step = np.linalg.solve(curvature, gradient)
        if math.sqrt(step @ step) < 1e-9:
            break
        size = 1.0
        while True:
            tried = weights - size * step
            new = measure(tried)
            if new[0] <= loss + 1e-15 or size < 1e-6:
                break
            size /= 2
        weights, (loss, gradient, curvature) = tried, new
    return weights


def purchase_propensity(sessions: DataFrame) -> DataFrame:
    """Every user's chance to buy within the seven days after the latest day.

    Learned from how the users known a week before turned out. Users who look
    the same to the model are counted together, and this table is written once, so
    that its steps don't read the sessions again.
    """
    spark = sessions.sparkSession
    latest = sessions.agg(F.max("etl_date")).first()[0]
    if latest is None:
        return spark.createDataFrame([], "user_id string, purchase_probability double")
    training = _features(sessions, F.date_sub(F.lit(latest), HORIZON_DAYS - 1))
    path = fresh_dir(spark, "propensity")
    training.groupBy(*FEATURES, "buys").agg(F.count("*").alias("users")).write.parquet(path)
    weights = fit_propensity(spark.read.parquet(path))
    return _features(sessions, F.date_add(F.lit(latest), 1)).select("user_id", _chance(weights).alias("purchase_probability"))
