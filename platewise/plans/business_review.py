"""Sales and customers of the restaurant and the delivery service, side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.operators.broadcast import bounded_broadcast
from platewise.plans.loyalty import with_menu
from platewise.plans.orders import pizza_price


def restaurant_months(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Per guest and month, what they spent in the restaurant."""
    bought = purchases.where("order_date is not null").groupBy(
        F.upper(F.trim("customer_id")).alias("customer"), F.trunc("order_date", "month").alias("month_start"),
        "product_id").agg(F.count("*").alias("_n"))
    return with_menu(bought, menu, "left").groupBy("customer", "month_start").agg(
        F.sum(F.col("_n") * F.coalesce("price", F.lit(0))).alias("amount"))


def delivery_months(customer_orders: DataFrame, status: DataFrame, pizza_names: DataFrame) -> DataFrame:
    """Per customer and month, the price of their delivered pizzas; 0 without any.
    ``status`` is one cleaned row per order."""
    named = bounded_broadcast(pizza_names.select("pizza_id", F.lit(True).alias("_named")))
    price = F.when(F.col("_named"), pizza_price(F.col("pizza_id"))).otherwise(0)
    ordered = (customer_orders.where("order_time is not null").join(named, "pizza_id", "left")
               .groupBy("order_id", F.col("customer_id").cast("string").alias("customer"),
                        F.trunc("order_time", "month").alias("month_start")).agg(F.sum(price).alias("_price")))
    return ordered.join(status.where("delivered").select("order_id", "delivered"), "order_id", "left").groupBy(
        "customer", "month_start").agg(F.sum(F.when(F.col("delivered"), F.col("_price")).otherwise(0)).alias("amount"))


def monthly_business_review(restaurant: DataFrame, delivery: DataFrame) -> DataFrame:
    """Per business and month: sales, customers, those who are new, and the sales of
    the same month a year before.  Customers without an id count as sales only."""
    months = (restaurant.withColumn("business", F.lit("restaurant"))
              .unionByName(delivery.withColumn("business", F.lit("delivery"))))
    first = F.min("month_start").over(Window.partitionBy("business", "customer"))
    sums = months.withColumn("_first", first).groupBy("business", "month_start").agg(
        F.sum("amount").cast("bigint").alias("sales"), F.count("customer").alias("customers"),
        F.count_if(F.col("customer").isNotNull() & (F.col("_first") == F.col("month_start"))).alias("new_customers"))
    number = F.year("month_start") * 12 + F.month("month_start")
    year_before = Window.partitionBy("business").orderBy(number).rangeBetween(-12, -12)
    return sums.withColumn("sales_year_before", F.sum("sales").over(year_before))
