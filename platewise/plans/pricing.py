"""Revenue, fees, courier pay and the per-order delivery report.

One-row results feed each other through scalar subqueries, so no report
ever pairs rows of two tables without a key.  Money from distances is summed
as exact decimals.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.numeric import Exact, exact, exact_sum, tenths_half_up, tenths_to_double
from platewise.functions.timecalc import minute_boundaries
from platewise.functions import cleaning as C
from platewise.operators.broadcast import bounded_broadcast
from platewise.operators.latest import latest_per_key
from platewise.operators.lists import explode_list
from platewise.plans.delivery_prep import (STATUS_ORDER, clean_runs, delivered_counts, delivered_runs,
                                           topping_lookup)
from platewise.plans.orders import DEFAULT_PIZZA_PRICE, PIZZA_PRICES, pizza_price

# Fee per added topping by topping id, and the fee for any other topping.
EXTRA_FEES = {4: 2}
DEFAULT_EXTRA_FEE = 1
# Courier pay per km.
COURIER_RATE_PER_KM = Decimal("0.3")


def base_revenue(customer_orders: DataFrame, runner_orders: DataFrame, pizza_names: DataFrame,
                 prices: dict[int, int] = PIZZA_PRICES,
                 default_price: int = DEFAULT_PIZZA_PRICE) -> DataFrame:
    """Price of every (named pizza, delivered row of its order) pair, summed."""
    per_order = (customer_orders.join(bounded_broadcast(pizza_names.select("pizza_id")),
                                      "pizza_id")
                 .groupBy("order_id")
                 .agg(F.sum(pizza_price(F.col("pizza_id"), prices, default_price))
                      .alias("_price")))
    return (per_order.join(delivered_counts(runner_orders), "order_id")
            .agg(F.sum(F.col("_price") * F.col("_runs")).cast("bigint").alias("money_earned")))


def extra_fee_total(customer_orders: DataFrame, pizza_toppings: DataFrame,
                    fees: dict[int, int] = EXTRA_FEES,
                    default_fee: int = DEFAULT_EXTRA_FEE) -> DataFrame:
    """One row, ``fees``: the fee of every added topping matching a topping id
    (NULL when none matches).  Distinct lists are exploded once each."""
    lists = (customer_orders.groupBy(C.clean_list(F.col("extras")).alias("_list"))
             .agg(F.count(F.lit(1)).alias("_n")))
    pieces = explode_list(lists, ["_n"], "_list", "id_text").join(
        bounded_broadcast(topping_lookup(pizza_toppings)), "id_text")
    fee = pizza_price(F.col("topping_id"), fees, default_fee)
    return pieces.agg(F.sum(fee * F.col("_n")).cast("bigint").alias("fees"))


def revenue_with_extras(base: DataFrame, customer_orders: DataFrame,
                        pizza_toppings: DataFrame, fees: dict[int, int] = EXTRA_FEES,
                        default_fee: int = DEFAULT_EXTRA_FEE) -> DataFrame:
    """Base revenue plus a fee for every added topping on every ordered
    pizza, cancelled ones included; NULL if no topping was added."""
    total = extra_fee_total(customer_orders, pizza_toppings, fees, default_fee)
    money = base.select("money_earned").scalar()
    return total.select((money + F.col("fees")).alias("updated_money"))


def revenue_with_extras_delivered(base: DataFrame, customer_orders: DataFrame,
                                  runner_orders: DataFrame, pizza_toppings: DataFrame,
                                  fees: dict[int, int] = EXTRA_FEES,
                                  default_fee: int = DEFAULT_EXTRA_FEE) -> DataFrame:
    """Base revenue plus added-topping fees of pizzas in delivered orders."""
    delivered = delivered_runs(runner_orders).select("order_id")
    items = customer_orders.join(delivered, "order_id", "left_semi")
    total = extra_fee_total(items, pizza_toppings, fees, default_fee)
    money = base.select("money_earned").scalar()
    return total.select((money + F.coalesce(F.col("fees"), F.lit(0))).alias("updated_money"))


def net_profit(base: DataFrame, runner_orders: DataFrame,
               rate: Decimal = COURIER_RATE_PER_KM) -> DataFrame:
    """Revenue, courier pay at ``rate`` per km over every recorded distance
    (rounded to 0.1), and what is left (unrounded)."""
    total = exact_sum(exact(F.col("distance_exact")))
    km = clean_runs(runner_orders).agg(total.whole.alias("_whole"), total.fraction.alias("_fraction"))
    money = base.select("money_earned").scalar()
    per_km, of = rate.as_integer_ratio()
    whole_pay = F.col("_whole").cast("decimal(30,0)") * F.lit(rate)
    paid = tenths_half_up(Exact(F.col("_whole"), F.col("_fraction")), per_km, F.lit(of))
    return km.select(
        money.cast("bigint").alias("revenue"), tenths_to_double(paid).alias("runner_paid"),
        ((money - whole_pay).cast("double") - (F.col("_fraction").cast("decimal(30,18)") * F.lit(rate)).cast("double"))
        .alias("money_left"))


def courier_payroll(runner_orders: DataFrame, rate: Decimal = COURIER_RATE_PER_KM) -> DataFrame:
    """Per courier and month of pickup: deliveries, km, pay at ``rate`` per km, and
    deliveries without a known distance, which earn nothing.

    Every order counts once, by its current record.  Recorded distances of cancelled
    orders are paid too.
    """
    runs = clean_runs(latest_per_key(runner_orders, ["order_id"], STATUS_ORDER))
    delivered, d = F.col("cancellation").isNull(), F.col("distance_exact")
    km = exact_sum(exact(d))
    total = F.coalesce(km.whole.cast("double") + km.fraction.cast("double"), F.lit(0.0))
    return (runs.where(delivered | d.isNotNull())
            .groupBy("runner_id", F.trunc("pickup_time", "month").alias("month_start"))
            .agg(F.count_if(delivered).alias("deliveries"), total.alias("km"),
                 (total * F.lit(float(rate))).alias("pay"),
                 F.count_if(delivered & d.isNull()).alias("unknown_distance")))


def delivery_report(customer_orders: DataFrame, runner_orders: DataFrame,
                    ratings: DataFrame) -> DataFrame:
    """One row per delivered and rated order group: courier, rating, order
    and pickup times, minutes to pickup, duration, mean speed (0.1 km/h) and
    the number of (pizza, courier row, rating row) triples; sorted by order.

    Each side is aggregated per order before the three-way join, and the
    triple count and speed sums are products of the per-side counts.
    Distances are summed exactly, so the mean speed has no rounding but its last.
    """
    items = (customer_orders.groupBy("order_id", "customer_id", "order_time")
             .agg(F.count(F.lit(1)).alias("_ci")))
    d = F.col("distance_exact")
    km = exact_sum(exact(d))
    runs = (delivered_runs(runner_orders)
            .groupBy("order_id", "runner_id", "pickup_time", "duration")
            .agg(F.count(F.lit(1)).alias("_cr"), km.whole.alias("_whole"),
                 km.fraction.alias("_fraction"), F.count(d).alias("_dn")))
    rates = ratings.groupBy("order_id", "rating").agg(F.count(F.lit(1)).alias("_ck"))
    joined = items.join(runs, "order_id").join(rates, "order_id")
    keys = ["customer_id", "order_id", "runner_id", "rating", "order_time", "pickup_time",
            "duration"]
    w = F.col("_ci") * F.col("_ck")
    km = exact_sum(Exact(F.col("_whole"), F.col("_fraction")), w)
    grouped = joined.groupBy(*keys).agg(
        F.sum(w * F.col("_cr")).alias("total_number_of_pizzas"),
        km.whole.alias("_whole"), km.fraction.alias("_fraction"),
        F.sum(w * F.col("_dn")).alias("_speeds"))
    # Speeds come after the sort, which reads its rows twice.
    grouped = grouped.orderBy(*[F.asc_nulls_first(k) for k in (
        "order_id", "customer_id", "runner_id", "rating", "order_time", "pickup_time", "duration")])
    dur = F.col("duration")
    speed = tenths_to_double(tenths_half_up(Exact(F.col("_whole"), F.col("_fraction")), 60, F.col("_speeds") * dur))
    return grouped.select(
        "customer_id", "order_id", "runner_id", "rating", "order_time", "pickup_time",
        minute_boundaries(F.col("order_time"), F.col("pickup_time")).alias("time_to_delivery"),
        dur.alias("delivery_duration"),
        F.when(dur != 0, speed).alias("average_speed"),
        "total_number_of_pizzas")


def delivery_customer_value(customer_orders: DataFrame, status: DataFrame, ratings: DataFrame, pizza_names: DataFrame,
                            pizza_toppings: DataFrame, rate: Decimal = COURIER_RATE_PER_KM) -> DataFrame:
    """Per customer: orders, and of the delivered ones the pizzas, revenue with added
    toppings, courier pay, profit and mean rating.

    An order with several customers belongs to the one with the smallest id.
    ``status`` is one cleaned row per order and ``ratings`` one accepted rating per
    order.  Added toppings are priced within the row, so pizzas are shuffled once, as
    sums per order.
    """
    fees = pizza_toppings.select(F.map_from_entries(F.collect_list(F.struct(
        F.col("topping_id").cast("string"), pizza_price(F.col("topping_id"), EXTRA_FEES, DEFAULT_EXTRA_FEE))))).scalar()
    fee = F.aggregate(C.list_pieces(C.clean_list(F.col("extras"))), F.lit(0).cast("bigint"),
                      lambda total, piece: total + F.coalesce(F.try_element_at("_fees", piece), F.lit(0)))
    named = bounded_broadcast(pizza_names.select("pizza_id", F.lit(True).alias("_named")))
    price = F.when(F.col("_named"), pizza_price(F.col("pizza_id"))).otherwise(0)
    orders = (customer_orders.join(named, "pizza_id", "left").withColumn("_fees", fees)
              .groupBy("order_id").agg(F.min("customer_id").alias("customer_id"), F.count("*").alias("_pizzas"),
                                       F.sum(price + fee).alias("_revenue")))
    runs = status.where("delivered").select("order_id", "delivered", "distance")
    rows = orders.join(runs, "order_id", "left").join(ratings.select("order_id", "rating"), "order_id", "left")
    done = lambda c: F.when(F.col("delivered"), F.col(c))
    sums = rows.groupBy("customer_id").agg(
        F.count("*").alias("orders"), F.count("delivered").alias("delivered_orders"),
        F.coalesce(F.sum(done("_pizzas")), F.lit(0)).alias("pizzas"),
        F.coalesce(F.sum(done("_revenue")), F.lit(0)).alias("revenue"),
        (F.coalesce(F.sum("distance"), F.lit(0.0)) * float(rate)).alias("courier_pay"), F.avg(done("rating")).alias("avg_rating"))
    return sums.select("customer_id", "orders", "delivered_orders", "pizzas", "revenue", "courier_pay",
                       (F.col("revenue") - F.col("courier_pay")).alias("profit"), "avg_rating")
