"""Building blocks on a few rows made up for the tests."""

from datetime import datetime

from pyspark.sql import functions as F

from platewise.functions.cleaning import parse_distance
from platewise.plans import blocks

SCHEMA = ("order_id long, customer_id long, pizza_id int, exclusions string, extras string, "
          "order_time timestamp_ntz, received_at timestamp_ntz")


def write_orders(spark, folder, lists):
    at = datetime(2024, 1, 1)
    rows = [(k, 1, pizza, "", extras, at, at) for k, (pizza, extras) in enumerate(lists)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/customer_orders.parquet")


def test_missing_lists_are_no_extras(spark, tmp_path):
    write_orders(spark, tmp_path, [(1, None), (1, ""), (1, "null"), (1, "NaN"), (1, "4"), (2, None), (3, "4")])
    assert sorted(r.order_id for r in blocks.filter_and_or(spark, str(tmp_path)).collect()) == [4, 5]
    assert "" not in [r.piece for r in blocks.union_distinct(spark, str(tmp_path)).collect()]


def test_spellings_are_counted_before_the_join(spark, tmp_path):
    write_orders(spark, tmp_path, [(1, None), (1, ""), (1, "null"), (1, "null"), (1, "4")])
    counted = blocks.values_source(spark, str(tmp_path))
    assert sorted(map(tuple, counted.collect())) == [("", 1), ("NaN", 0), ("null", 2)]
    plan = counted._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate")  # the join is above


def test_distances_keep_all_their_digits(spark):
    rows = spark.createDataFrame([("3.1234567km",), ("123456789012345678km",), ("3 miles",), ("",)], "d string")
    assert [r[0] for r in rows.select(parse_distance(F.col("d"))).collect()] == [3.1234567, 123456789012345678.0, None, None]
