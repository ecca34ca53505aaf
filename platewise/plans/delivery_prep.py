"""Preparing raw delivery tables for the reports.

Cleaning is pure projection (no shuffle).  The chosen status of an order and
the accepted rating of an order are one aggregate per order, combined on the
map side before the shuffle.  Record ids come from one range sort, never from
a window over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions import cleaning as C
from platewise.operators.broadcast import bounded_broadcast
from platewise.operators.latest import latest_per_key
from platewise.operators.lists import explode_list, id_text
from platewise.operators.row_ids import assign_row_ids
from platewise.operators.weights import WEIGHT, compact, expand

ITEM_COLUMNS = ["order_id", "customer_id", "pizza_id", "exclusions", "extras", "order_time"]
RUN_COLUMNS = ["order_id", "runner_id", "pickup_time", "distance", "duration",
               "cancellation", "updated_at"]
# Ordering that decides which courier record of an order is current.
STATUS_ORDER = ["updated_at", "runner_id", "pickup_time", "distance", "duration",
                "cancellation"]
# Order that numbers the cleaned items (all ascending, NULL first).
RECORD_ORDER = ["order_id", "pizza_id", "exclusions", "extras", "customer_id", "order_time"]


def clean_order_items(customer_orders: DataFrame, keep_received: bool = False) -> DataFrame:
    """Ordered pizzas with NULL and 'null' topping lists made ''."""
    cols = [F.col("order_id"), F.col("customer_id"), F.col("pizza_id"),
            C.clean_list(F.col("exclusions")).alias("exclusions"),
            C.clean_list(F.col("extras")).alias("extras"), F.col("order_time")]
    if keep_received:
        cols.append(F.col("received_at"))
    return customer_orders.select(*cols)


def clean_runs(runner_orders: DataFrame) -> DataFrame:
    """Typed courier records plus ``distance_exact``, the decimal distance.  Records
    that have it are clean already and stay as they are."""
    if "distance_exact" in runner_orders.columns:
        return runner_orders
    return runner_orders.select(
        "order_id", "runner_id",
        C.parse_pickup(F.col("pickup_time")).alias("pickup_time"),
        C.parse_distance(F.col("distance")).alias("distance"),
        C.parse_duration(F.col("duration")).alias("duration"),
        C.clean_cancellation(F.col("cancellation")).alias("cancellation"),
        "updated_at",
        C.distance_decimal(F.col("distance")).alias("distance_exact"))


def clean_deliveries(runner_orders: DataFrame) -> DataFrame:
    """Courier records with typed pickup time, km, minutes and a cancellation
    that is NULL exactly when the order was delivered."""
    return clean_runs(runner_orders).select(*RUN_COLUMNS)


def delivered_runs(runner_orders: DataFrame) -> DataFrame:
    """Cleaned courier records of delivered orders (every such row)."""
    return clean_runs(runner_orders).where(F.col("cancellation").isNull())


def delivered_counts(runner_orders: DataFrame) -> DataFrame:
    """Number of delivered courier rows per order_id, as ``_runs``.

    Reports that pair every item with every delivered row multiply by this
    count instead of joining row by row.
    """
    return (runner_orders.where(C.is_delivered(F.col("cancellation")))
            .groupBy("order_id").agg(F.count(F.lit(1)).alias("_runs")))


def topping_lookup(pizza_toppings: DataFrame) -> DataFrame:
    """Toppings keyed by the decimal text of their id, as list pieces spell them."""
    return pizza_toppings.select(id_text(F.col("topping_id")).alias("id_text"),
                                 F.col("topping_name").alias("name"),
                                 F.col("topping_id"))


def recipe_rows(pizza_recipes: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """Recipe entries matching a topping, with their position ``_pos``."""
    pieces = explode_list(pizza_recipes, ["pizza_id"], "toppings", "topping_id",
                          position="_pos")
    tops = bounded_broadcast(pizza_toppings.select(
        id_text(F.col("topping_id")).alias("topping_id"), "topping_name"))
    return pieces.join(tops, "topping_id").select("pizza_id", "topping_id", "topping_name",
                                                  "_pos")


def explode_recipes(pizza_recipes: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """One named row per recipe entry; topping_id stays the list's text."""
    return recipe_rows(pizza_recipes, pizza_toppings).select(
        "pizza_id", "topping_id", "topping_name")


def number_order_items(items: DataFrame) -> DataFrame:
    """Cleaned items with a gap-free ``record_id`` 1..N in RECORD_ORDER."""
    order = [F.col(c).asc_nulls_first() for c in RECORD_ORDER]
    numbered = assign_row_ids(items, order)
    return numbered.select("record_id", *ITEM_COLUMNS)


def dedupe_order_submissions(order_lines: DataFrame) -> DataFrame:
    """One row per pizza, the copy that the app sent first.

    An order's lines are its pizzas: equal pizzas have different line numbers, and
    a pizza sent again keeps its own.  Copies sent at the same time are decided by
    their other columns, NULL first, so the result is the same for any row order.
    """
    rest = ["sent_at", "pizza_id", "exclusions", "extras"]
    first = order_lines.groupBy("order_id", "line_no").agg(F.min(F.struct(*rest)).alias("_first"))
    return first.select("order_id", "line_no", *[F.col("_first")[c].alias(c) for c in (*rest[1:], rest[0])])


def explode_extras(numbered: DataFrame) -> DataFrame:
    """One row per piece of each record's extras list ('' gives one row '')."""
    return explode_list(numbered, ["record_id"], "extras", "extra_id")


def explode_exclusions(numbered: DataFrame) -> DataFrame:
    """One row per piece of each record's exclusions list."""
    return explode_list(numbered, ["record_id"], "exclusions", "exclusion_id")


def latest_delivery_status(runner_orders: DataFrame) -> DataFrame:
    """The current courier record of each order, cleaned, with ``delivered``."""
    latest = latest_per_key(runner_orders, ["order_id"], STATUS_ORDER)
    return status_from_raw(latest)


def status_from_raw(latest: DataFrame) -> DataFrame:
    """Clean chosen raw status rows into the status table's columns."""
    return (clean_deliveries(latest.select(*RUN_COLUMNS))
            .withColumn("delivered", F.col("cancellation").isNull()))


def validate_ratings(ratings: DataFrame, customer_orders: DataFrame) -> DataFrame:
    """Every ratings row with its status: 'accepted' (one per rated known
    order: the latest, then the highest rating), or the reason it was
    rejected: 'bad_rating', 'unknown_order' or 'superseded'.

    Identical rows are compacted with their count and the best row per order
    is a partial aggregate, so no order's rows are gathered in one task; one
    copy of the best row is accepted and the rest of the rows are expanded
    back with their status.
    """
    known = (customer_orders.select("order_id").distinct()
             .withColumn("_known", F.lit(True)))
    rating = F.col("rating")
    bad = rating.isNull() | (rating < 1) | (rating > 5)
    rows = (compact(ratings.select("order_id", "rating", "rated_at"),
                    ["order_id", "rating", "rated_at"])
            .join(known, "order_id", "left")
            .withColumn("_reason", F.when(bad, F.lit("bad_rating"))
                        .when(F.col("_known").isNull(), F.lit("unknown_order"))))
    valid = rows.where(F.col("_reason").isNull())
    best = (latest_per_key(valid, ["order_id"], ["rated_at", "rating"])
            .withColumn("_best", F.lit(True)))
    marked = rows.join(best, ["order_id", "rated_at", "rating"], "left")
    is_best = F.col("_best").isNotNull() & F.col("_reason").isNull()
    accepted = (marked.where(is_best)
                .withColumn("status", F.lit("accepted")).withColumn(WEIGHT, F.lit(1)))
    rest = (marked.withColumn(WEIGHT, F.col(WEIGHT) - F.when(is_best, 1).otherwise(0))
            .where(F.col(WEIGHT) > 0)
            .withColumn("status", F.coalesce(F.col("_reason"), F.lit("superseded"))))
    cols = ["order_id", "rating", "rated_at", "status"]
    both = accepted.select(*cols, WEIGHT).unionByName(rest.select(*cols, WEIGHT))
    return expand(both, spread=["order_id", "rated_at"]).select(*cols)


def accepted_ratings(ratings: DataFrame) -> DataFrame:
    """Per order the valid rating (1..5) with the latest rated_at, ties to the
    higher rating, without checking that the order exists."""
    valid = ratings.where(F.col("rating").between(1, 5))
    return latest_per_key(valid, ["order_id"], ["rated_at", "rating"])
