"""Relations that must hold between reports, and results that must not
depend on how the input is partitioned."""

from __future__ import annotations

from pyspark.sql import functions as F

from platewise.plans import couriers, delivery_prep as prep, ingredients, loyalty, orders
from platewise.sources.tables import Tables
from tests.compare import sort_key


def as_set(df):
    return sorted((tuple(r) for r in df.collect()), key=sort_key)


def test_volumes_sum_to_pizzas_ordered(spark, sf001):
    co = Tables(spark, sf001).customer_orders
    total = orders.items_ordered(co).first()[0]
    assert orders.volume_by_hour(co).agg(F.sum("pizza_volume")).first()[0] == total
    assert orders.volume_by_weekday(co).agg(F.sum("order_volume")).first()[0] == total


def test_semi_and_join_forms_agree_when_courier_rows_are_unique(spark, sf001):
    t = Tables(spark, sf001)
    unique_runs = prep.latest_delivery_status(t.runner_orders).select(
        "order_id", "runner_id", F.lit(None).cast("string").alias("pickup_time"),
        F.lit(None).cast("string").alias("distance"), F.lit(None).cast("string").alias("duration"),
        F.when(~F.col("delivered"), F.lit("Customer Cancellation")).alias("cancellation"),
        "updated_at")
    semi = orders.delivered_by_product_semi(t.customer_orders, unique_runs, t.pizza_names)
    join = orders.delivered_by_product_join(t.customer_orders, unique_runs, t.pizza_names)
    assert as_set(semi) == as_set(join)
    raw_join = orders.delivered_by_product_join(t.customer_orders, t.runner_orders, t.pizza_names)
    raw_semi = dict(as_set(orders.delivered_by_product_semi(t.customer_orders, t.runner_orders,
                                                            t.pizza_names)))
    assert all(count >= raw_semi[name] for name, count in as_set(raw_join))


def test_labels_give_one_row_per_named_pizza(spark, sf001):
    t = Tables(spark, sf001)
    numbered = prep.number_order_items(prep.clean_order_items(t.customer_orders)).cache()
    labels = ingredients.order_item_labels(numbered, t.pizza_names, t.pizza_toppings)
    named = numbered.join(t.pizza_names, "pizza_id").count()
    assert labels.count() == named == labels.select("record_id").distinct().count()


def test_results_do_not_depend_on_partitioning(spark, sf001):
    t = Tables(spark, sf001)
    few = {n: getattr(t, n).coalesce(1) for n in ("purchases", "members", "customer_orders",
                                                  "runner_orders")}
    many = {n: getattr(t, n).repartition(13) for n in few}
    for build in (
        lambda d: loyalty.member_rank_report(d["purchases"], d["members"], t.menu),
        lambda d: loyalty.first_member_purchase(d["purchases"], d["members"], t.menu),
        lambda d: couriers.avg_distance_per_customer(d["customer_orders"], d["runner_orders"]),
        lambda d: couriers.prep_time_by_order_size(d["customer_orders"], d["runner_orders"]),
        lambda d: orders.customer_change_counts(d["customer_orders"], d["runner_orders"]),
    ):
        assert as_set(build(few)) == as_set(build(many))
