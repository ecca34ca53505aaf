"""Courier and delivery-experience reports.

Times are compared in whole minute boundaries, averages of minutes are
truncated integer averages, and distance averages are rounded from exact
decimal sums.  Items are counted per order before they meet courier rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions import cleaning as C
from platewise.functions.numeric import (exact, exact_sum, int_div, speed_tenths, tenths_half_up,
                                         tenths_to_double, tenths_to_text)
from platewise.functions.timecalc import anchored_week, minute_boundaries, sunday_week
from platewise.plans.delivery_prep import clean_runs, delivered_runs

# First day of the seven-day periods counted by the anchored sign-up report.
SIGNUP_ANCHOR = "2022-01-01"
# Accuracy of the approximate percentiles (relative rank error 1/accuracy).
PERCENTILE_ACCURACY = 10_000


def courier_signups_by_week(runners: DataFrame) -> DataFrame:
    """Couriers registered per calendar week number, years merged."""
    return (runners.groupBy(sunday_week(F.col("registration_date")).alias("week_period"))
            .agg(F.count(F.lit(1)).alias("runner_count")))


def courier_signups_by_anchor_week(runners: DataFrame, anchor: str = SIGNUP_ANCHOR) -> DataFrame:
    """Couriers registered per seven-day period counted from ``anchor``."""
    return (runners.groupBy(anchored_week(F.col("registration_date"), anchor)
                            .alias("week_period"))
            .agg(F.count(F.lit(1)).alias("runner_count")))


def avg_pickup_minutes(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Per courier, truncated average minutes from order to pickup over the
    distinct (courier, order time, pickup time) of delivered orders."""
    order_times = customer_orders.select("order_id", "order_time").distinct()
    triples = (order_times.join(delivered_runs(runner_orders)
                                .select("order_id", "runner_id", "pickup_time"), "order_id")
               .select("runner_id", "order_time", "pickup_time").distinct())
    minutes = minute_boundaries(F.col("order_time"), F.col("pickup_time"))
    return triples.groupBy("runner_id").agg(
        int_div(F.sum(minutes), F.count(minutes)).alias("time_pickup_the_order"))


def prep_time_by_order_size(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Truncated average order-to-pickup minutes by pizzas in the delivered order."""
    items = (customer_orders.groupBy("order_id", "order_time")
             .agg(F.count("pizza_id").alias("_items")))
    runs = (delivered_runs(runner_orders).groupBy("order_id", "pickup_time")
            .agg(F.count(F.lit(1)).alias("_runs")))
    groups = items.join(runs, "order_id").select(
        (F.col("_items") * F.col("_runs")).alias("count_pizza_of_order"),
        minute_boundaries(F.col("order_time"), F.col("pickup_time")).alias("_minutes"))
    return groups.groupBy("count_pizza_of_order").agg(
        int_div(F.sum("_minutes"), F.count("_minutes")).alias("time_to_prepare"))


def _mean_distance(df: DataFrame, key: str, weight=None) -> DataFrame:
    d = F.col("distance_exact")
    w = F.lit(1) if weight is None else weight
    total = exact_sum(exact(d), w)
    return df.groupBy(key).agg(
        tenths_to_double(tenths_half_up(total, 1, F.sum(F.when(d.isNotNull(), w)))).alias("avg_distance"))


def avg_distance_per_customer(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Per customer, mean delivered distance with each pizza weighting its
    order's distance, rounded to 0.1 km."""
    items = (customer_orders.groupBy("order_id", "customer_id")
             .agg(F.count(F.lit(1)).alias("_items")))
    joined = items.join(delivered_runs(runner_orders).select("order_id", "distance_exact"),
                        "order_id")
    return _mean_distance(joined, "customer_id", F.col("_items"))


def avg_distance_per_order(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Per customer, mean distance of delivered rows, each order counted once."""
    orders = customer_orders.select("customer_id", "order_id").distinct()
    joined = orders.join(delivered_runs(runner_orders).select("order_id", "distance_exact"),
                         "order_id")
    return _mean_distance(joined, "customer_id")


def delivery_time_spread(runner_orders: DataFrame) -> DataFrame:
    """Longest minus shortest recorded duration, cancelled rows included."""
    duration = C.parse_duration(F.col("duration"))
    return runner_orders.agg((F.max(duration) - F.min(duration)).alias("time_different"))


def delivery_speed(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Speed of each delivery as text ('37.5 km/h') with the pizzas carried,
    sorted by courier."""
    items = customer_orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("_items"))
    runs = delivered_runs(runner_orders).select("order_id", "runner_id", "distance_exact",
                                                "duration")
    grouped = (runs.join(items, "order_id")
               .groupBy("runner_id", "order_id", "distance_exact", "duration")
               .agg(F.sum("_items").alias("count_pizza")))
    # Speeds come after the sort, which reads its rows twice.
    order = ["runner_id", "order_id", F.col("distance_exact").cast("double"), "duration"]
    grouped = grouped.orderBy(*[F.asc_nulls_first(k) for k in order])
    tenths = speed_tenths(F.col("distance_exact"), F.col("duration"))
    return grouped.select(
        "runner_id", "order_id", F.col("distance_exact").cast("double").alias("distance"),
        "duration", "count_pizza",
        F.concat(F.coalesce(tenths_to_text(tenths), F.lit("")), F.lit(" km/h"))
        .alias("avg_runner_speed_for_each_delivery"))


def courier_success_rate(runner_orders: DataFrame) -> DataFrame:
    """Per courier, truncated percentage of its rows that were delivered."""
    delivered = C.is_delivered(F.col("cancellation")).cast("bigint")
    return (runner_orders.groupBy("runner_id")
            .agg(int_div(F.sum(delivered) * 100, F.count("runner_id"))
                 .alias("percent_sucessful_delivery_order"))
            .orderBy(F.asc_nulls_first("runner_id")))


def courier_scorecard(runners: DataFrame, status: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per registered courier: assigned and delivered orders on
    current status, success rate, and the mean valid rating of its
    delivered orders.

    ``status`` is one row per order (``runner_id``, ``delivered``) and
    ``ratings`` one accepted rating per order.
    """
    rated = status.select("order_id", "runner_id", "delivered").join(
        ratings.select("order_id", "rating"), "order_id", "left")
    per_runner = rated.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("assigned_orders"),
        F.count(F.when(F.col("delivered"), 1)).alias("delivered_orders"),
        F.avg(F.when(F.col("delivered"), F.col("rating"))).alias("avg_rating"))
    joined = runners.select("runner_id", "registration_date").join(per_runner, "runner_id",
                                                                   "left")
    assigned = F.coalesce(F.col("assigned_orders"), F.lit(0))
    delivered = F.coalesce(F.col("delivered_orders"), F.lit(0))
    return joined.select(
        "runner_id", "registration_date",
        assigned.alias("assigned_orders"), delivered.alias("delivered_orders"),
        int_div(delivered * 100, assigned).alias("success_pct"), "avg_rating")


def courier_reassignment_history(runner_orders: DataFrame) -> DataFrame:
    """Orders assigned to two or more couriers: the couriers in time order
    (consecutive repeats collapsed) and the number of distinct records."""
    rows = runner_orders.where(F.col("runner_id").isNotNull()).distinct()
    per_order = rows.groupBy("order_id").agg(
        F.sort_array(F.collect_list(F.struct("updated_at", "runner_id"))).alias("_seq"),
        F.count(F.lit(1)).alias("assignments"),
        F.count_distinct("runner_id").alias("_couriers"))
    ids = F.transform("_seq", lambda s: s["runner_id"])
    collapsed = F.filter(ids, lambda x, i: (i == 0) | (x != F.element_at(ids, i)))
    return (per_order.where(F.col("_couriers") >= 2)
            .select("order_id", collapsed.alias("couriers"), "assignments"))


def approx_delivery_minutes_quantiles(runner_orders: DataFrame,
                                      accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per courier, the number of delivered rows with a duration and
    approximate 50th and 90th percentiles of that duration."""
    runs = clean_runs(runner_orders).where(
        F.col("cancellation").isNull() & F.col("duration").isNotNull())
    return runs.groupBy("runner_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("duration", 0.5, accuracy).cast("int").alias("p50"),
        F.percentile_approx("duration", 0.9, accuracy).cast("int").alias("p90"))


def courier_shift_load(status: DataFrame) -> DataFrame:
    """Per courier and pickup day, on each order's current status: orders
    picked up and delivered, first and last pickup, and minutes spent on
    delivered trips.  ``status`` is one cleaned row per order."""
    picked = status.where(F.col("pickup_time").isNotNull())
    return picked.groupBy("runner_id", F.to_date("pickup_time").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("picked_up_orders"),
        F.count(F.when(F.col("delivered"), 1)).alias("delivered_orders"),
        F.min("pickup_time").alias("first_pickup"),
        F.max("pickup_time").alias("last_pickup"),
        F.sum(F.when(F.col("delivered"), F.col("duration"))).cast("bigint")
        .alias("delivery_minutes"))


def courier_feed_lateness(status_receipts: DataFrame) -> DataFrame:
    """Courier statuses per day by how late they arrived, to choose how long the jobs
    that read the feed must wait.  A courier's clock that is ahead counts as no delay."""
    delay = F.col("received_at") - F.col("updated_at")
    within = lambda span: delay <= F.expr(f"INTERVAL {span}")
    return status_receipts.groupBy(F.to_date("updated_at").alias("status_date")).agg(
        F.count("*").alias("statuses"), F.count_if(within("30 SECONDS")).alias("within_30s"),
        F.count_if(~within("30 SECONDS") & within("1 HOUR")).alias("within_1h"),
        F.count_if(~within("1 HOUR") & within("72 HOURS")).alias("within_3d"),
        F.count_if(~within("72 HOURS")).alias("later"))


def fleet_peak_load(status: DataFrame) -> DataFrame:
    """Per day, the most deliveries on the road at once and the first moment with
    that number, rides from earlier days included.

    A ride lasts from pickup until its duration has passed, the end excluded.
    Rides are first summed to changes per second, so a day has at most 86,400 rows
    however many rides it has; what earlier days leave on the road is one number
    per day.  ``status`` is one cleaned row per order.
    """
    rides = status.where(F.col("delivered") & F.col("pickup_time").isNotNull() & (F.col("duration") > 0))
    change = lambda at, riders, picked: F.struct(at.alias("at"), F.lit(riders).alias("change"), F.lit(picked).alias("picked"))
    start = F.col("pickup_time")
    moments = (rides.select(F.inline(F.array(
        change(F.to_date(start).cast("timestamp_ntz"), 0, 0), change(start, 1, 1),
        change(start + F.make_dt_interval(mins="duration"), -1, 0))))
        .groupBy("at").agg(F.sum("change").alias("change"), F.sum("picked").alias("picked"))
        .withColumn("ride_date", F.to_date("at")))
    earlier = Window.orderBy("ride_date").rowsBetween(Window.unboundedPreceding, -1)
    days = (moments.groupBy("ride_date").agg(F.sum("change").alias("_net"), F.sum("picked").alias("rides"))
            .select("ride_date", "rides", F.coalesce(F.sum("_net").over(earlier), F.lit(0)).alias("_carried"))
            .where("rides > 0"))
    so_far = F.sum("change").over(Window.partitionBy("ride_date").orderBy("at"))
    load = moments.select("ride_date", "at", so_far.alias("_load")).join(days, "ride_date")
    peak = F.min(F.struct(-(F.col("_load") + F.col("_carried")), "at"))
    return load.groupBy("ride_date", "rides").agg(peak.alias("_peak")).select(
        "ride_date", "rides", (-F.col("_peak")["col1"]).alias("peak_rides"), F.col("_peak")["at"].alias("peak_at"))
