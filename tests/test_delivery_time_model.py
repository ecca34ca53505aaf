"""Predicted ride minutes are closer than the training median on held-out orders."""

from __future__ import annotations

from pyspark.sql import functions as F

from platewise.jobs.delivery import delivery_database, delivery_time_model
from platewise.sources.store import read_saved


def test_held_out_error_is_well_below_the_medians(spark, sf001):
    predictions = delivery_time_model(spark, sf001).cache()
    rides = read_saved(spark, delivery_database(sf001), "ride_features")
    median = rides.where("order_id % 5 <> 0").agg(F.percentile("duration", 0.5)).first()[0]
    error = lambda value: F.avg(F.abs(value - F.col("duration")))
    row = predictions.agg(error(F.col("predicted_minutes")).alias("model"), error(F.lit(median)).alias("median"),
                          F.min("predicted_minutes").alias("least"), F.count("predicted_minutes").alias("n")).first()
    assert row["n"] == rides.where("order_id % 5 = 0").count() > 0
    assert row["least"] >= 0
    assert row["model"] <= 0.6 * row["median"], (row["model"], row["median"])
