"""Order volume and delivery-outcome metrics over ordered pizzas.

Reports that pair each ordered pizza with each delivered courier row of its
order never join row by row: items are first aggregated per order (or per
order and attribute) and courier rows are counted per order, and the pair
count is the product.  Both sides are then at most one row per order, so
the join is cheap and no order can blow up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions import cleaning as C
from platewise.functions.timecalc import weekday_name
from platewise.operators.broadcast import bounded_broadcast
from platewise.plans.delivery_prep import delivered_counts

# Product ids of the two flagship pizzas and the column each is shown as.
FLAGSHIP_PRODUCTS = {1: "Carnivora", 2: "Greenfield"}
# Price of a pizza by product id, and the price of any other named product.
PIZZA_PRICES = {1: 12}
DEFAULT_PIZZA_PRICE = 10


def pizza_price(pizza_id, prices: dict[int, int] = PIZZA_PRICES,
                default: int = DEFAULT_PIZZA_PRICE):
    expr = None
    for pid, price in prices.items():
        expr = (F.when(pizza_id == pid, price) if expr is None
                else expr.when(pizza_id == pid, price))
    return F.lit(default) if expr is None else expr.otherwise(default)


def items_ordered(customer_orders: DataFrame) -> DataFrame:
    """Number of ordered pizzas, cancelled orders included."""
    return customer_orders.agg(F.count(F.lit(1)).alias("pizza_count"))


def orders_placed(customer_orders: DataFrame) -> DataFrame:
    """Number of distinct orders."""
    return customer_orders.agg(F.count_distinct("order_id").alias("order_count"))


def deliveries_per_courier(runner_orders: DataFrame) -> DataFrame:
    """Delivered courier rows per courier (every row counts)."""
    return (runner_orders.where(C.is_delivered(F.col("cancellation")))
            .groupBy("runner_id").agg(F.count(F.lit(1)).alias("successful_orders")))


def delivered_by_product_semi(customer_orders: DataFrame, runner_orders: DataFrame,
                              pizza_names: DataFrame) -> DataFrame:
    """Pizzas of orders with at least one delivered row, per product name."""
    delivered = runner_orders.where(C.is_delivered(F.col("cancellation"))).select("order_id")
    return (customer_orders.select("order_id", "pizza_id")
            .join(delivered, "order_id", "left_semi")
            .join(bounded_broadcast(pizza_names), "pizza_id")
            .groupBy("pizza_name").agg(F.count(F.lit(1)).alias("deliver_count")))


def delivered_by_product_join(customer_orders: DataFrame, runner_orders: DataFrame,
                              pizza_names: DataFrame) -> DataFrame:
    """Pairs of pizzas and delivered rows of their order, per product name."""
    per_order = (customer_orders.groupBy("order_id", "pizza_id")
                 .agg(F.count(F.lit(1)).alias("_items")))
    return (per_order.join(delivered_counts(runner_orders), "order_id")
            .join(bounded_broadcast(pizza_names), "pizza_id")
            .groupBy("pizza_name")
            .agg(F.sum(F.col("_items") * F.col("_runs")).alias("deliver_count")))


def customer_product_mix(customer_orders: DataFrame,
                         products: dict[int, str] = FLAGSHIP_PRODUCTS) -> DataFrame:
    """Per customer, pizzas ordered of each product in ``products`` (0 if none)."""
    return customer_orders.groupBy("customer_id").agg(*[
        F.sum(F.when(F.col("pizza_id") == pid, 1).otherwise(0)).cast("bigint").alias(name)
        for pid, name in products.items()])


def _largest(customer_orders: DataFrame, runner_orders: DataFrame, name: str) -> DataFrame:
    per_order = customer_orders.groupBy("order_id").agg(F.count("pizza_id").alias("_items"))
    return (per_order.join(delivered_counts(runner_orders), "order_id")
            .agg(F.max(F.col("_items") * F.col("_runs")).alias(name)))


def largest_delivery(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Most pizzas (non-NULL product) paired with delivered rows in one order."""
    return _largest(customer_orders, runner_orders, "max_count")


def largest_delivery_cte(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """The same value as ``largest_delivery`` under the second column name."""
    return _largest(customer_orders, runner_orders, "max_number_of_pizza_delivered")


def _changed_flags(customer_orders: DataFrame) -> DataFrame:
    exc = C.clean_list(F.col("exclusions"))
    ext = C.clean_list(F.col("extras"))
    return customer_orders.select(
        "order_id", "customer_id",
        ((exc != "") | (ext != "")).alias("_changed"),
        ((exc != "") & (ext != "")).alias("_both"))


def customer_change_counts(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Per customer, delivered pizza pairs with any topping change and with none."""
    per_order = _changed_flags(customer_orders).groupBy("order_id", "customer_id").agg(
        F.sum(F.col("_changed").cast("bigint")).alias("_changed"),
        F.sum((~F.col("_changed")).cast("bigint")).alias("_plain"))
    joined = per_order.join(delivered_counts(runner_orders), "order_id")
    return joined.groupBy("customer_id").agg(
        F.sum(F.col("_changed") * F.col("_runs")).alias("has_change"),
        F.sum(F.col("_plain") * F.col("_runs")).alias("no_change"))


def items_with_both_changes(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Delivered pizza pairs with both a removed and an added topping."""
    per_order = _changed_flags(customer_orders).groupBy("order_id").agg(
        F.sum(F.col("_both").cast("bigint")).alias("_both"))
    return (per_order.join(delivered_counts(runner_orders), "order_id")
            .agg(F.sum(F.col("_both") * F.col("_runs")).alias("change_both")))


def volume_by_hour(customer_orders: DataFrame) -> DataFrame:
    """Pizzas ordered per hour of day, sorted by hour (NULL first)."""
    return (customer_orders.groupBy(F.hour("order_time").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("pizza_volume"))
            .orderBy(F.asc_nulls_first("hour_of_day")))


def volume_by_weekday(customer_orders: DataFrame) -> DataFrame:
    """Pizzas (not orders) ordered per weekday name."""
    return (customer_orders.groupBy(weekday_name(F.col("order_time")).alias("week_day"))
            .agg(F.count(F.lit(1)).alias("order_volume")))


def orders_by_weekday(customer_orders: DataFrame) -> DataFrame:
    """Distinct orders placed per weekday name."""
    return (customer_orders.groupBy(weekday_name(F.col("order_time")).alias("week_day"))
            .agg(F.count_distinct("order_id").alias("order_volume")))


def approx_orders_per_day(customer_orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct orders per calendar day (HyperLogLog++)."""
    return (customer_orders.where(F.col("order_time").isNotNull())
            .groupBy(F.to_date("order_time").alias("order_date"))
            .agg(F.approx_count_distinct("order_id", rsd).cast("double")
                 .alias("approx_orders")))


def daily_delivery_kpis(customer_orders: DataFrame, status: DataFrame,
                        pizza_names: DataFrame) -> DataFrame:
    """Per order day: pizzas, orders, delivered and cancelled orders on
    current status, and revenue of delivered pizzas at fixed prices.

    ``status`` is one row per order with a boolean ``delivered``.
    """
    names = bounded_broadcast(pizza_names.select("pizza_id").withColumn("_named", F.lit(True)))
    priced = (customer_orders.where(F.col("order_time").isNotNull())
              .join(names, "pizza_id", "left")
              .withColumn("_price", F.when(F.col("_named"), pizza_price(F.col("pizza_id")))
                          .otherwise(0)))
    per_order = priced.groupBy("order_id", F.to_date("order_time").alias("order_date")).agg(
        F.count(F.lit(1)).alias("_items"), F.sum("_price").alias("_revenue"))
    joined = per_order.join(status.select("order_id", "delivered"), "order_id", "left")
    return joined.groupBy("order_date").agg(
        F.sum("_items").alias("items"),
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("delivered"), 1)).alias("delivered_orders"),
        F.count(F.when(~F.col("delivered"), 1)).alias("cancelled_orders"),
        F.coalesce(F.sum(F.when(F.col("delivered"), F.col("_revenue"))), F.lit(0))
        .cast("bigint").alias("revenue"))


# Arrival delay bands of the order feed, in seconds: up to 30 s, an hour, three days.
LATENESS_BANDS = (30, 3600, 3 * 86400)


def order_feed_lateness(customer_orders: DataFrame,
                        bands: tuple[int, ...] = LATENESS_BANDS) -> DataFrame:
    """Per order day, ordered-pizza rows by how long after order_time they
    reached the platform: within each band, and beyond the last one.

    The delay is the exact interval between the two zone-free timestamps,
    compared with interval bounds, so no time zone is involved.  Sizes the
    allowed lateness of the streaming jobs.
    """
    delay = F.col("received_at") - F.col("order_time")
    rows = customer_orders.where(F.col("order_time").isNotNull()).select(
        F.to_date("order_time").alias("order_date"), delay.alias("_delay"))
    cols = []
    lower = None
    for b in bands:
        upper = F.expr(f"INTERVAL {b} SECONDS")
        cond = F.col("_delay") <= upper
        if lower is not None:
            cond = cond & (F.col("_delay") > lower)
        cols.append(F.count(F.when(cond, 1)).alias(f"within_{b}s"))
        lower = upper
    cols.append(F.count(F.when(F.col("_delay") > lower, 1)).alias("later"))
    return rows.groupBy("order_date").agg(F.count(F.lit(1)).alias("rows"), *cols)


def order_baskets(customer_orders: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """Every set of named pizzas that some order has, with its number of orders."""
    named = customer_orders.select("order_id", "pizza_id").join(pizza_names.select("pizza_id"), "pizza_id")
    sets = named.groupBy("order_id").agg(F.sort_array(F.collect_set("pizza_id")).alias("pizzas"))
    return sets.groupBy("pizzas").agg(F.count("*").alias("orders"))


def products_ordered_together(baskets: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """Pairs of pizzas of one order, with how many times more often than by chance
    they meet (``lift``).  Pairs are made once per set of ``order_baskets``, however
    many orders have it."""
    total = baskets.agg(F.sum("orders")).scalar()
    single = baskets.select(F.explode("pizzas").alias("pizza_id"), "orders").groupBy("pizza_id").agg(
        F.sum("orders").alias("orders")).join(pizza_names, "pizza_id")
    pairs = (baskets.select("pizzas", "orders", F.explode("pizzas").alias("product_a"))
             .select("product_a", "orders", F.explode("pizzas").alias("product_b")).where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.sum("orders").alias("orders_together")))
    for side in "ab":
        pairs = pairs.join(single.toDF(f"product_{side}", f"_orders_{side}", f"name_{side}"), f"product_{side}")
    # Counts are whole and their products exact, so only the division rounds.
    lift = (F.col("orders_together") * total).cast("double") / (F.col("_orders_a") * F.col("_orders_b"))
    return pairs.select("product_a", "product_b", "name_a", "name_b", "orders_together", lift.alias("lift"))
