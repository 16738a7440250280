"""Predicting which users come back, from what they did before a point in time."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml import Pipeline
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.session import reliable_checkpoint

_DAY = 86_400
FEATURES = ["log_events", "log_days", "recency", "log_last_week", "log_last_day"]


def user_features(events: DataFrame, cutoff: Column) -> DataFrame:
    """One row per user with an event before ``cutoff`` (seconds): its events by then, and ``FEATURES`` from them alone."""
    age = (cutoff - F.unix_seconds("timestamp")) / _DAY
    before = events.where(F.col("user_id").isNotNull() & (F.unix_seconds("timestamp") < cutoff)).withColumn("age", age)
    # By day first: a user's distinct days then come from a few rows.
    days = before.groupBy("user_id", F.floor("age").alias("day")).agg(F.count("*").alias("n"), F.min("age").alias("age"))
    users = days.groupBy("user_id").agg(
        F.sum("n").alias("events_before"),
        F.log1p(F.count("*")).alias("log_days"),
        F.log1p(F.min("age")).alias("recency"),
        F.log1p(F.coalesce(F.sum(F.when(F.col("day") < 7, F.col("n"))), F.lit(0))).alias("log_last_week"),
        F.log1p(F.coalesce(F.sum(F.when(F.col("day") < 1, F.col("n"))), F.lit(0))).alias("log_last_day"),
    )
    return users.withColumn("log_events", F.log1p("events_before"))


def active_within(events: DataFrame, begin: Column, days: int) -> DataFrame:
    """Users with an event in the ``days`` from ``begin`` (seconds) on."""
    seconds = F.unix_seconds("timestamp")
    return events.where(F.col("user_id").isNotNull() & (seconds >= begin) & (seconds < begin + days * _DAY)).select("user_id").distinct()


def return_probabilities(events: DataFrame, cutoff: str, days: int = 7) -> DataFrame:
    """``user_id, events_before, returned, probability`` for every user with an event before ``cutoff`` (a UTC time).

    A logistic regression learns from the same features taken ``days`` earlier, and
    whether those users came back by ``cutoff``; so nothing after ``cutoff`` has a part
    in ``probability``. ``returned`` tells what really happened in the ``days`` from
    ``cutoff`` on. Where all or none of the earlier users came back there is nothing
    to learn, and more events give a higher probability. No events give no rows.
    """
    end = F.unix_seconds(F.lit(cutoff + " UTC").cast("timestamp"))
    begin = end - days * _DAY
    past = user_features(events, begin).join(active_within(events, begin, days).withColumn("label", F.lit(1.0)), "user_id", "left").fillna(0.0, ["label"])
    past = reliable_checkpoint(past)
    users = user_features(events, end)
    if past.select("label").distinct().count() == 2:
        steps = [VectorAssembler(inputCols=FEATURES, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features"), LogisticRegression(regParam=0.001)]
        scored = Pipeline(stages=steps).fit(past).transform(users)
        users = scored.withColumn("chance", F.get(vector_to_array("probability"), F.lit(1))).drop("probability")
    else:
        users = users.withColumn("chance", F.col("events_before") / (F.col("events_before") + 1))
    later = active_within(events, end, days).withColumn("returned", F.lit(True))
    joined = users.join(later, "user_id", "left")
    return joined.select("user_id", "events_before", F.coalesce("returned", F.lit(False)).alias("returned"), F.col("chance").alias("probability"))
