"""Predicting at pickup how many minutes the ride to the customer will take.

Known at pickup are the distance, the time of day and week, how long the order has
waited, and its pizzas.  The trees and the division into training and held-out
orders are those of the rating model.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.timecalc import minute_boundaries
from platewise.plans import rating_model

FEATURES = ["distance_km", "pickup_hour", "pickup_weekday", "waited_minutes", "pizzas"]


def labelled_rides(customer_orders: DataFrame, status: DataFrame) -> DataFrame:
    """Delivered orders with a known distance and duration, and their features
    (unknown ones are NULL).  ``status`` is one cleaned row per order."""
    items = customer_orders.groupBy("order_id").agg(F.min("order_time").alias("order_time"), F.count("*").alias("_pizzas"))
    rides = status.where(F.col("delivered") & F.col("distance").isNotNull() & F.col("duration").isNotNull())
    pickup = F.col("pickup_time")
    known = [F.col("distance"), F.hour(pickup), F.dayofweek(pickup), minute_boundaries(F.col("order_time"), pickup),
             F.coalesce("_pizzas", F.lit(0))]
    return rides.join(items, "order_id", "left").select(
        "order_id", "duration", *[c.cast("double").alias(name) for c, name in zip(known, FEATURES)])


def fit(train: DataFrame) -> PipelineModel:
    return rating_model.fit(train, features=FEATURES, label="duration")


def predict(model: PipelineModel, rides: DataFrame) -> DataFrame:
    return model.transform(rides).select("order_id", "duration", F.greatest(F.lit(0.0), "prediction").alias("predicted_minutes"))
