"""Checks of the delivery tables: records that contradict each other or can't be read."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.functions import cleaning as C

ORDER_CHECKS = ("unknown_product", "unknown_topping", "no_courier")
COURIER_CHECKS = ("unknown_order", "unknown_courier", "unreadable_text", "early_pickup")


def _failures(per_order: DataFrame, checks: tuple[str, ...]) -> DataFrame:
    """One row per check and order with failed rows, from a column per check."""
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).alias("failed_rows")) for c in checks]))
    return per_order.select("order_id", each.alias("_c")).select(
        "_c.check_name", "order_id", "_c.failed_rows").where("failed_rows > 0")


def audit_delivery_tables(customer_orders: DataFrame, runner_orders: DataFrame, runners: DataFrame,
                          pizza_names: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """Rows failing each check, per check and order.

    Ordered pizzas: ``unknown_product``, ``unknown_topping`` (in either list) and
    ``no_courier`` (no courier record for the order).  Courier records:
    ``unknown_order``, ``unknown_courier``, ``unreadable_text`` (a pickup time,
    distance or duration that has text but no readable value) and ``early_pickup``
    (before the order was placed).  A missing value fails no check.

    Each table is read once for all its checks, and summed per order before the two
    meet.
    """
    toppings = pizza_toppings.agg(F.collect_set(F.col("topping_id").cast("string"))).scalar()
    fine = F.concat(toppings, F.array(F.lit(""), F.lit("NaN")))
    unknown = lambda c: F.size(F.array_except(C.list_pieces(C.clean_list(c)), fine)) > 0
    products = pizza_names.select("pizza_id", F.lit(True).alias("_named"))
    items = customer_orders.join(products, "pizza_id", "left").groupBy("order_id").agg(
        F.count("*").alias("_items"), F.min("order_time").alias("_placed"),
        F.count_if(F.col("pizza_id").isNotNull() & F.col("_named").isNull()).alias("unknown_product"),
        F.count_if(unknown(F.col("exclusions")) | unknown(F.col("extras"))).alias("unknown_topping"))

    def unreadable(name: str, parse: Callable[[Column], Column]) -> Column:
        c = F.col(name)
        return c.isNotNull() & ~c.isin("", "null") & parse(c).isNull()

    known = runners.select("runner_id", F.lit(True).alias("_registered"))
    runs = runner_orders.join(known, "runner_id", "left").select(
        "order_id", C.parse_pickup(F.col("pickup_time")).alias("_picked_up"),
        (F.col("runner_id").isNotNull() & F.col("_registered").isNull()).alias("unknown_courier"),
        (unreadable("pickup_time", C.parse_pickup) | unreadable("distance", C.parse_distance)
         | unreadable("duration", C.parse_duration)).alias("unreadable_text"))
    # Equal pickups of an order are one row here.
    runs = runs.groupBy("order_id", "_picked_up").agg(
        F.count("*").alias("_runs"), F.count_if("unknown_courier").alias("unknown_courier"),
        F.count_if("unreadable_text").alias("unreadable_text"))
    both = runs.join(items, "order_id", "full").groupBy("order_id").agg(
        *[F.max(c).alias(c) for c in ("unknown_product", "unknown_topping", "_items")],
        F.sum("_runs").alias("_runs"), F.sum("unknown_courier").alias("unknown_courier"),
        F.sum("unreadable_text").alias("unreadable_text"),
        F.sum(F.when(F.col("_picked_up") < F.col("_placed"), F.col("_runs"))).alias("early_pickup"))
    both = both.withColumns({"no_courier": F.when(F.col("_runs").isNull(), F.col("_items")),
                             "unknown_order": F.when(F.col("_items").isNull(), F.col("_runs"))})
    return _failures(both, ORDER_CHECKS + COURIER_CHECKS)
