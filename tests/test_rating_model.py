"""The rating model beats predicting the training median on held-out orders."""

from __future__ import annotations

from pyspark.sql import functions as F

from platewise.jobs.delivery import delivery_database, rating_model
from platewise.plans import rating_model as plan
from platewise.sources.store import read_saved


def test_held_out_error_beats_the_median(spark, sf001):
    predictions = rating_model(spark, sf001).cache()
    labelled = read_saved(spark, delivery_database(sf001), "rating_features")
    train = labelled.where(F.col("order_id") % 5 != 0)
    median = train.agg(F.percentile("rating", 0.5)).first()[0]
    row = predictions.agg(
        F.avg(F.abs(F.col("predicted_rating") - F.col("rating"))).alias("model"),
        F.avg(F.abs(F.lit(median) - F.col("rating"))).alias("median"),
        F.min("predicted_rating").alias("lo"), F.max("predicted_rating").alias("hi"),
        F.count(F.lit(1)).alias("n")).first()
    expected = labelled.where(F.col("order_id") % 5 == 0).count()
    assert row["n"] == expected > 0
    assert 1.0 <= row["lo"] and row["hi"] <= 5.0
    assert row["model"] <= 0.95 * row["median"], (row["model"], row["median"])


def test_training_partitions_hold_a_bounded_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(plan, "PART_ROWS", 30)
    parts = plan.in_parts(spark.range(0, 300, 1, 1)).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in parts) == 300
    assert max(r["count"] for r in parts) <= 60
