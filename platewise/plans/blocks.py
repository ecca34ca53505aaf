"""Short queries, one per relational building block the reports use.

Each function takes a session and the folder of raw tables and shows one
operator on the real tables: scans and table writes, projections and
filters, the join forms, aggregations, windows, sorts, set operations and
the scalar functions.  They double as small ready-made reports and as
checks that each building block behaves as the reports rely on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewise.functions import cleaning as C
from platewise.functions.numeric import int_div, speed_tenths, tenths_to_double
from platewise.functions.timecalc import minute_boundaries, sunday_week, weekday_name
from platewise.operators.broadcast import bounded_broadcast
from platewise.operators.lists import explode_list, id_text
from platewise.operators.row_ids import assign_row_ids
from platewise.plans import delivery_prep as prep, loyalty
from platewise.session import source_tag
from platewise.sources.store import ensure_database, read_saved, save_table
from platewise.sources.tables import Tables, read_table


def _db(root: str) -> str:
    return f"blocks_{source_tag(root)}"


# Scans, sources and sinks.

def scan_table(spark: SparkSession, root: str) -> DataFrame:
    """Every purchases row, as stored, with its declared types."""
    return read_table(spark, root, "purchases")


def values_source(spark: SparkSession, root: str) -> DataFrame:
    """Ordered pizzas per spelling of 'no change' in the extras list, from a
    literal table of the known spellings."""
    spellings = spark.createDataFrame([("",), ("null",), ("NaN",)], "spelling string")
    # Most pizzas share one spelling, so they are counted before the join.
    counts = (read_table(spark, root, "customer_orders").groupBy("extras")
              .agg(F.count("order_id").alias("n")))
    return (spellings.join(counts, spellings["spelling"] == counts["extras"], "left")
            .select("spelling", F.coalesce("n", F.lit(0)).alias("pizzas")))


def create_namespace(spark: SparkSession, root: str) -> DataFrame:
    """Create the namespace if missing, keep the menu in it, read it back."""
    ensure_database(spark, _db(root))
    save_table(read_table(spark, root, "menu"), _db(root), "menu")
    return read_saved(spark, _db(root), "menu")


def create_table(spark: SparkSession, root: str) -> DataFrame:
    """Declare the typed couriers table and read it back."""
    return save_table(read_table(spark, root, "runners"), _db(root), "runners")


def insert_append(spark: SparkSession, root: str) -> DataFrame:
    """Start an empty purchases table, append rows before and from mid-2024 in
    two steps, read it back: every row once.  Columns go by name, not by place."""
    purchases = read_table(spark, root, "purchases")
    save_table(purchases.limit(0), _db(root), "purchases_appended")
    cut = F.lit("2024-07-01").cast("date")
    early = purchases.where((F.col("order_date") < cut) | F.col("order_date").isNull())
    for part in (early, purchases.where(F.col("order_date") >= cut)):
        spark.sql(f"INSERT INTO `{_db(root)}`.purchases_appended BY NAME SELECT * FROM {{part}}", part=part)
    return read_saved(spark, _db(root), "purchases_appended")


def replace_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the toppings table twice; the second write replaces the first."""
    toppings = read_table(spark, root, "pizza_toppings")
    save_table(toppings, _db(root), "pizza_toppings")
    return save_table(toppings, _db(root), "pizza_toppings")


def materialize_temp(spark: SparkSession, root: str) -> DataFrame:
    """Store cleaned courier records once, for any number of later queries, and
    query the stored rows."""
    cleaned = prep.clean_deliveries(read_table(spark, root, "runner_orders"))
    return save_table(cleaned, _db(root), "cleaned_runs").where("cancellation IS NULL")


def add_identity(spark: SparkSession, root: str) -> DataFrame:
    """Couriers with a gap-free sequence number in courier id order."""
    runners = read_table(spark, root, "runners")
    return assign_row_ids(runners, [F.col("runner_id")], id_col="seq") \
        .select("seq", "runner_id", "registration_date")


# Projections, filters and predicates.

def project_alias(spark: SparkSession, root: str) -> DataFrame:
    """Purchases with columns renamed and a computed year."""
    p = read_table(spark, root, "purchases").alias("p")
    return p.select(F.col("p.customer_id").alias("guest"), F.col("p.product_id").alias("item"),
                    F.year("p.order_date").alias("year"))


def project_star_extend(spark: SparkSession, root: str) -> DataFrame:
    """The menu with every column plus the points one item earns."""
    menu = read_table(spark, root, "menu")
    return menu.withColumn("points", loyalty.points_per_item(F.col("price"),
                                                             F.col("product_id")))


def filter_compare(spark: SparkSession, root: str) -> DataFrame:
    """Purchases made before 2023-03-01."""
    return read_table(spark, root, "purchases").where(
        F.col("order_date") < F.lit("2023-03-01").cast("date"))


def filter_is_null(spark: SparkSession, root: str) -> DataFrame:
    """Courier rows whose raw cancellation is SQL NULL."""
    return read_table(spark, root, "runner_orders").where(F.col("cancellation").isNull())


def filter_and_or(spark: SparkSession, root: str) -> DataFrame:
    """Ordered pizzas of product 1 with an extras list, or of product 2."""
    items = read_table(spark, root, "customer_orders")
    has_extras = ~C.clean_list(F.col("extras")).isin("", "NaN")
    return items.where(((F.col("pizza_id") == 1) & has_extras)
                       | (F.col("pizza_id") == 2))


def filter_like(spark: SparkSession, root: str) -> DataFrame:
    """Courier rows whose distance text ends in 'km'."""
    return read_table(spark, root, "runner_orders").where(F.col("distance").like("%km"))


def filter_in_list(spark: SparkSession, root: str) -> DataFrame:
    """Courier rows whose cancellation is one of the 'not cancelled' spellings."""
    return read_table(spark, root, "runner_orders").where(
        F.col("cancellation").isin(*C.NOT_CANCELLED_MARKERS))


def case_when(spark: SparkSession, root: str) -> DataFrame:
    """Each courier row with an outcome label."""
    runs = read_table(spark, root, "runner_orders")
    c = F.col("cancellation")
    outcome = (F.when(C.is_delivered(c), F.lit("delivered"))
               .when(c.startswith("Customer"), F.lit("customer cancelled"))
               .when(c.startswith("Restaurant"), F.lit("restaurant cancelled"))
               .otherwise(F.lit("other")))
    return runs.select("order_id", "runner_id", outcome.alias("outcome"))


def cte_chain(spark: SparkSession, root: str) -> DataFrame:
    """Orders per order size: pizzas per order, then orders per pizza count."""
    per_order = read_table(spark, root, "customer_orders").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("pizzas"))
    return per_order.groupBy("pizzas").agg(F.count(F.lit(1)).alias("orders"))


def derived_table(spark: SparkSession, root: str) -> DataFrame:
    """The most pizzas in one order, from a per-order subquery."""
    per_order = read_table(spark, root, "customer_orders").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("pizzas"))
    return per_order.agg(F.max("pizzas").alias("max_pizzas"))


def scalar_parameter(spark: SparkSession, root: str) -> DataFrame:
    """Menu items priced above the menu's average price."""
    menu = read_table(spark, root, "menu")
    average = menu.agg(F.avg("price")).scalar()
    return menu.where(F.col("price") > average)


# Joins.

def join_inner(spark: SparkSession, root: str) -> DataFrame:
    """Purchases with their menu name and price; unknown products drop out."""
    t = Tables(spark, root)
    return loyalty.with_menu(t.purchases, t.menu).select("customer_id", "order_date",
                                                          "product_name", "price")


def join_multiway(spark: SparkSession, root: str) -> DataFrame:
    """Ordered pizzas with their product name and every courier row of the order."""
    t = Tables(spark, root)
    return (t.customer_orders.join(bounded_broadcast(t.pizza_names), "pizza_id")
            .join(t.runner_orders.select("order_id", "runner_id"), "order_id")
            .select("order_id", "pizza_name", "runner_id"))


def join_left(spark: SparkSession, root: str) -> DataFrame:
    """Every purchase with its guest's join dates, NULL for guests never enrolled."""
    t = Tables(spark, root)
    return t.purchases.join(t.members, "customer_id", "left").select(
        "customer_id", "order_date", "join_date")


def join_semi(spark: SparkSession, root: str) -> DataFrame:
    """Ordered pizzas of orders that received at least one rating."""
    t = Tables(spark, root)
    return t.customer_orders.join(t.ratings.select("order_id"), "order_id", "left_semi")


def join_date_range(spark: SparkSession, root: str) -> DataFrame:
    """Purchases paired with enrolments of the guest made after the purchase."""
    t = Tables(spark, root)
    return (t.purchases.join(t.members, "customer_id")
            .where(F.col("order_date") < F.col("join_date"))
            .select("customer_id", "order_date", "join_date", "product_id"))


def join_asof_forward(spark: SparkSession, root: str) -> DataFrame:
    """For each member, the purchases of the first day strictly after joining."""
    t = Tables(spark, root)
    return loyalty.first_member_purchase(t.purchases, t.members, t.menu)


def join_lateral(spark: SparkSession, root: str) -> DataFrame:
    """Each recipe expanded to one row per listed piece with its position."""
    recipes = read_table(spark, root, "pizza_recipes")
    return explode_list(recipes, ["pizza_id"], "toppings", "piece", position="position")


def join_coerced_key(spark: SparkSession, root: str) -> DataFrame:
    """Recipe pieces (text) matched to toppings on the id's decimal text."""
    t = Tables(spark, root)
    pieces = explode_list(t.pizza_recipes, ["pizza_id"], "toppings", "piece")
    tops = bounded_broadcast(t.pizza_toppings)
    return pieces.join(tops, pieces["piece"] == id_text(tops["topping_id"])).select(
        "pizza_id", "piece", "topping_id", "topping_name")


# Aggregations.

def agg_group_by(spark: SparkSession, root: str) -> DataFrame:
    """Purchases per guest and product."""
    return read_table(spark, root, "purchases").groupBy("customer_id", "product_id").agg(
        F.count(F.lit(1)).alias("purchases"))


def agg_global(spark: SparkSession, root: str) -> DataFrame:
    """Courier rows in total and with a courier id."""
    return read_table(spark, root, "runner_orders").agg(
        F.count(F.lit(1)).alias("rows"), F.count("runner_id").alias("with_courier"))


def agg_group_by_expr(spark: SparkSession, root: str) -> DataFrame:
    """Purchases per calendar month."""
    return read_table(spark, root, "purchases").groupBy(
        F.trunc("order_date", "month").alias("month")).agg(F.count(F.lit(1)).alias("purchases"))


def agg_distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (guest, purchase day) pairs."""
    return read_table(spark, root, "purchases").select("customer_id", "order_date").distinct()


def agg_count(spark: SparkSession, root: str) -> DataFrame:
    """Purchase rows, and rows with a product id, per guest."""
    return read_table(spark, root, "purchases").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count("product_id").alias("with_product"))


def agg_count_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Distinct guests per product."""
    return read_table(spark, root, "purchases").groupBy("product_id").agg(
        F.count_distinct("customer_id").alias("guests"))


def agg_sum(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per menu item name."""
    t = Tables(spark, root)
    return loyalty.with_menu(t.purchases, t.menu).groupBy("product_name").agg(
        F.sum("price").cast("bigint").alias("revenue"))


def agg_avg_int(spark: SparkSession, root: str) -> DataFrame:
    """Truncated integer average delivery minutes per courier."""
    runs = prep.clean_deliveries(read_table(spark, root, "runner_orders"))
    return runs.groupBy("runner_id").agg(
        int_div(F.sum("duration"), F.count("duration")).alias("avg_minutes"))


def agg_avg_float(spark: SparkSession, root: str) -> DataFrame:
    """Mean of the valid ratings (1 to 5) of each rated order."""
    ratings = read_table(spark, root, "ratings").where(F.col("rating").between(1, 5))
    return ratings.groupBy("order_id").agg(F.avg("rating").alias("mean_rating"))


def agg_min_max(spark: SparkSession, root: str) -> DataFrame:
    """First and last order time per customer."""
    return read_table(spark, root, "customer_orders").groupBy("customer_id").agg(
        F.min("order_time").alias("first_order"), F.max("order_time").alias("last_order"))


def agg_conditional(spark: SparkSession, root: str) -> DataFrame:
    """Delivered and cancelled courier rows per courier, as columns."""
    delivered = C.is_delivered(F.col("cancellation"))
    return read_table(spark, root, "runner_orders").groupBy("runner_id").agg(
        F.sum(F.when(delivered, 1).otherwise(0)).cast("bigint").alias("delivered"),
        F.sum(F.when(delivered, 0).otherwise(1)).cast("bigint").alias("cancelled"))


def agg_string(spark: SparkSession, root: str) -> DataFrame:
    """Per order, its pizza ids in ascending order joined by ','."""
    items = read_table(spark, root, "customer_orders").where(F.col("pizza_id").isNotNull())
    return items.groupBy("order_id").agg(
        F.array_join(F.sort_array(F.collect_list("pizza_id")), ",").alias("pizza_ids"))


def agg_two_level(spark: SparkSession, root: str) -> DataFrame:
    """Mean pizzas per order, from per-order counts."""
    per_order = read_table(spark, root, "customer_orders").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("pizzas"))
    return per_order.agg(F.avg("pizzas").alias("mean_pizzas"))


def agg_expression(spark: SparkSession, root: str) -> DataFrame:
    """Longest minus shortest delivery minutes per courier."""
    runs = prep.clean_deliveries(read_table(spark, root, "runner_orders"))
    return runs.groupBy("runner_id").agg(
        (F.max("duration") - F.min("duration")).alias("spread_minutes"))


# Windows.

def window_dense_rank(spark: SparkSession, root: str) -> DataFrame:
    """Each guest's purchase days numbered 1, 2, 3 ... in date order."""
    days = read_table(spark, root, "purchases").where(F.col("order_date").isNotNull()) \
        .select("customer_id", "order_date").distinct()
    w = Window.partitionBy("customer_id").orderBy("order_date")
    return days.withColumn("visit", F.dense_rank().over(w))


def window_rank_aggregate(spark: SparkSession, root: str) -> DataFrame:
    """Each guest's products ranked by how often they bought them."""
    counts = read_table(spark, root, "purchases").where(F.col("product_id").isNotNull()) \
        .groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("bought"))
    w = Window.partitionBy("customer_id").orderBy(F.desc("bought"))
    return counts.withColumn("rank", F.dense_rank().over(w))


def window_rank(spark: SparkSession, root: str) -> DataFrame:
    """Each courier's deliveries ranked by duration within the pickup day,
    ties sharing a rank and leaving gaps."""
    runs = prep.delivered_runs(read_table(spark, root, "runner_orders")).where(
        F.col("pickup_time").isNotNull()).select("runner_id", "order_id", "pickup_time", "duration")
    # Ranks come from counts per duration, so a courier's busiest day isn't one task.
    keys = {"_runner": F.col("runner_id"), "_day": F.to_date("pickup_time"), "_duration": F.col("duration")}
    counts = runs.groupBy(*[c.alias(k) for k, c in keys.items()]).agg(F.count("*").alias("_n"))
    shorter = Window.partitionBy("_runner", "_day").orderBy("_duration").rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(*keys, (F.coalesce(F.sum("_n").over(shorter), F.lit(0)) + 1).cast("int").alias("rank"))
    same = F.lit(True)
    for k, c in keys.items():
        same &= c.eqNullSafe(F.col(k))
    return runs.join(ranks, same).select(*runs.columns, "rank")


def window_masked_rank(spark: SparkSession, root: str) -> DataFrame:
    """Every purchase with a rank only for purchases made as a member."""
    t = Tables(spark, root)
    return loyalty.member_rank_report(t.purchases, t.members, t.menu)


# Sorts, limits and top-k.

def sort_rows(spark: SparkSession, root: str) -> DataFrame:
    """The menu from the most expensive item down, then by id."""
    return read_table(spark, root, "menu").orderBy(F.desc("price"), F.asc("product_id"))


def top_k(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` guests who spent most (ties to the lower guest id)."""
    t = Tables(spark, root)
    spend = loyalty.customer_spend(t.purchases, t.menu)
    return spend.orderBy(F.desc("total_amt"), F.asc("customer_id")).limit(k)


def top_per_group(spark: SparkSession, root: str) -> DataFrame:
    """Each courier's longest deliveries, ties kept."""
    runs = prep.delivered_runs(read_table(spark, root, "runner_orders")).where(
        F.col("duration").isNotNull()).select("runner_id", "order_id", "duration")
    # The maximum per courier is a partial aggregate; joining it back on
    # (courier, duration) spreads even a very busy courier over many tasks.
    # NULL couriers form a group of their own, hence the null-safe key.
    longest = runs.groupBy("runner_id").agg(F.max("duration").alias("_longest")).alias("b")
    r = runs.alias("r")
    return r.join(longest, F.col("r.runner_id").eqNullSafe(F.col("b.runner_id"))
                  & (F.col("r.duration") == F.col("b._longest")), "left_semi").select(
        "runner_id", "order_id", "duration")


# Set operations.

def union_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Distinct list pieces that appear as an added or a removed topping;
    an empty list has none."""
    items = prep.clean_order_items(read_table(spark, root, "customer_orders"))
    added = explode_list(items.select("extras").distinct(), [], "extras", "piece")
    removed = explode_list(items.select("exclusions").distinct(), [], "exclusions", "piece")
    return added.union(removed).where("piece != ''").distinct()


# Scalar functions.

def str_trim(spark: SparkSession, root: str) -> DataFrame:
    """Distance text without outer blanks."""
    runs = read_table(spark, root, "runner_orders")
    return runs.select("order_id", "distance", F.trim("distance").alias("trimmed"))


def str_trim_chars(spark: SparkSession, root: str) -> DataFrame:
    """Duration text with the characters of ' minutes' stripped from both ends."""
    runs = read_table(spark, root, "runner_orders")
    return runs.select("order_id", "duration",
                       F.btrim("duration", F.lit(" minutes")).alias("stripped"))


def str_split(spark: SparkSession, root: str) -> DataFrame:
    """Each cleaned extras list as an array of trimmed pieces."""
    items = prep.clean_order_items(read_table(spark, root, "customer_orders"))
    return items.select("order_id", "extras", C.list_pieces(F.col("extras")).alias("pieces"))


def str_concat(spark: SparkSession, root: str) -> DataFrame:
    """Delivery minutes as text with a unit, e.g. '25 min'."""
    runs = prep.clean_deliveries(read_table(spark, root, "runner_orders"))
    return runs.select("order_id", F.concat(F.col("duration").cast("string"),
                                            F.lit(" min")).alias("duration_text"))


def str_concat_ws(spark: SparkSession, root: str) -> DataFrame:
    """Distance and duration text joined by ' / ', skipping missing parts."""
    runs = read_table(spark, root, "runner_orders")
    return runs.select("order_id", F.concat_ws(" / ", "distance", "duration").alias("trip"))


def str_plus(spark: SparkSession, root: str) -> DataFrame:
    """Courier labels 'Courier <id>'."""
    return read_table(spark, root, "runners").select(
        "runner_id", F.concat(F.lit("Courier "), F.col("runner_id").cast("string")).alias("label"))


def cast_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Pickup text read as a timestamp (NULL when it is not one)."""
    runs = read_table(spark, root, "runner_orders")
    return runs.select("order_id", "pickup_time",
                       C.parse_pickup(F.col("pickup_time")).alias("picked_up"))


def cast_number(spark: SparkSession, root: str) -> DataFrame:
    """Distance and duration text read as numbers (NULL when not in km or minutes)."""
    runs = read_table(spark, root, "runner_orders")
    return runs.select("order_id", C.parse_distance(F.col("distance")).alias("km"),
                       C.parse_duration(F.col("duration")).alias("minutes"))


def date_diff_days(spark: SparkSession, root: str) -> DataFrame:
    """Days from joining to each purchase of a member (negative before joining)."""
    t = Tables(spark, root)
    return (t.purchases.join(t.members, "customer_id")
            .select("customer_id", "order_date", "join_date",
                    F.datediff("order_date", "join_date").alias("days_after_joining")))


def date_diff_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Minute boundaries from order to pickup for each courier row of an order."""
    t = Tables(spark, root)
    orders = t.customer_orders.groupBy("order_id").agg(F.min("order_time").alias("order_time"))
    runs = prep.clean_deliveries(t.runner_orders).select("order_id", "runner_id", "pickup_time")
    return orders.join(runs, "order_id").select(
        "order_id", "runner_id",
        minute_boundaries(F.col("order_time"), F.col("pickup_time")).alias("minutes"))


def date_hour(spark: SparkSession, root: str) -> DataFrame:
    """Hour of day of every ordered pizza."""
    return read_table(spark, root, "customer_orders").select(
        "order_id", F.hour("order_time").alias("hour"))


def date_week(spark: SparkSession, root: str) -> DataFrame:
    """Sunday-started week number of each courier's registration."""
    return read_table(spark, root, "runners").select(
        "runner_id", "registration_date", sunday_week(F.col("registration_date")).alias("week"))


def date_weekday_name(spark: SparkSession, root: str) -> DataFrame:
    """Weekday name of every purchase."""
    return read_table(spark, root, "purchases").select(
        "customer_id", "order_date", weekday_name(F.col("order_date")).alias("weekday"))


def math_arithmetic(spark: SparkSession, root: str) -> DataFrame:
    """Menu prices with points, bonus points and a 10 percent discount."""
    return read_table(spark, root, "menu").select(
        "product_id", "price", (F.col("price") * 10).alias("points"),
        (F.col("price") * 10 * 2).alias("bonus_points"),
        (F.col("price") - F.col("price") / 10).alias("discounted"))


def math_int_divide(spark: SparkSession, root: str) -> DataFrame:
    """Whole ten-minute blocks of each delivery (NULL when unknown)."""
    runs = prep.clean_deliveries(read_table(spark, root, "runner_orders"))
    return runs.select("order_id", "duration",
                       int_div(F.col("duration"), F.lit(10)).alias("ten_minute_blocks"))


def math_round(spark: SparkSession, root: str) -> DataFrame:
    """Speed of each delivered row in km/h to one decimal, halves up."""
    runs = prep.delivered_runs(read_table(spark, root, "runner_orders"))
    speed = tenths_to_double(speed_tenths(F.col("distance_exact"), F.col("duration")))
    return runs.select("order_id", "runner_id", speed.alias("km_per_hour"))
