"""Predicting the rating of a delivered order from its delivery times and size.

Features come only from the order's own rows: minutes from order to pickup,
travel minutes, distance, pizzas, pizzas with a topping change, and the hour
of the order.  Labels are the accepted ratings of delivered orders.  A
gradient-boosted tree ensemble with absolute loss (it targets the median,
matching the error measure) is trained with Spark MLlib, so training and
scoring are distributed like any other job.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions import cleaning as C
from platewise.functions.timecalc import minute_boundaries

FEATURES = ["pickup_minutes", "travel_minutes", "distance_km", "pizzas", "changed_pizzas",
            "order_hour"]
# Held-out orders: those whose id is a multiple of this.
HOLDOUT_MODULUS = 5
# Most training rows that one partition should hold.
PART_ROWS = 500_000


def order_features(customer_orders: DataFrame, status: DataFrame) -> DataFrame:
    """One row per delivered order with its feature columns (may be NULL)."""
    changed = (C.clean_list(F.col("exclusions")) != "") | (C.clean_list(F.col("extras")) != "")
    items = customer_orders.groupBy("order_id").agg(
        F.min("order_time").alias("order_time"),
        F.count(F.lit(1)).cast("double").alias("pizzas"),
        F.sum(changed.cast("double")).alias("changed_pizzas"))
    delivered = status.where(F.col("delivered")).select("order_id", "pickup_time", "distance",
                                                        "duration")
    return items.join(delivered, "order_id").select(
        "order_id",
        minute_boundaries(F.col("order_time"), F.col("pickup_time")).cast("double")
        .alias("pickup_minutes"),
        F.col("duration").cast("double").alias("travel_minutes"),
        F.col("distance").alias("distance_km"),
        "pizzas", "changed_pizzas",
        F.hour("order_time").cast("double").alias("order_hour"))


def labelled_orders(features: DataFrame, accepted: DataFrame) -> DataFrame:
    """Features joined with the accepted rating of each order."""
    return features.join(accepted.select("order_id", "rating"), "order_id")


def in_parts(train: DataFrame) -> DataFrame:
    """``train`` with few enough rows in each partition.  Training keeps whole
    partitions in memory, where rows take many times their stored size."""
    parts = -(-train.count() // PART_ROWS)
    return train.repartition(max(parts, train.rdd.getNumPartitions())) if parts > 1 else train


def fit(train: DataFrame, seed: int = 7, features: list[str] = FEATURES, label: str = "rating") -> PipelineModel:
    imputed = [f"{c}_filled" for c in features]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=features, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="label", lossType="absolute",
                     maxIter=15, maxDepth=4, stepSize=0.3, seed=seed),
    ])
    return pipeline.fit(in_parts(train).withColumn("label", F.col(label).cast("double")))


def predict(model: PipelineModel, orders: DataFrame) -> DataFrame:
    scored = model.transform(orders)
    clipped = F.least(F.lit(5.0), F.greatest(F.lit(1.0), F.col("prediction")))
    return scored.select("order_id", "rating", clipped.alias("predicted_rating"))


def split(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training orders and held-out orders."""
    held = (F.col("order_id") % HOLDOUT_MODULUS) == 0
    return labelled.where(~held), labelled.where(held)
