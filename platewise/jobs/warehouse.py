"""Loading raw tables into typed catalog tables and writing every report.

Each source folder gets its own loyalty and delivery databases.  Every write
replaces the table with a new version (see ``platewise.sources.store``), so
reruns, including reruns after a stop, leave the same tables.  Row counts are
read back from the written tables.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.jobs.delivery import delivery_database
from platewise.plans import business_review, couriers, delivery_prep as prep, ingredients, loyalty, orders, pricing
from platewise.session import source_tag
from platewise.sources.store import drop_table, ensure_database, keep_rows, read_saved, save_table
from platewise.sources.tables import DELIVERY_TABLES, LOYALTY_TABLES, Tables, read_table


def loyalty_database(root: str) -> str:
    return f"loyalty_{source_tag(root)}"


def _counts(spark: SparkSession, database: str, names: Sequence[str], label: str) -> DataFrame:
    """One row per table: its name and its row count, read from the catalog."""
    parts = [read_saved(spark, database, n).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias(label), "row_count") for n in names]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _load(spark: SparkSession, root: str, database: str, names: Sequence[str]) -> None:
    ensure_database(spark, database)
    for name in names:
        save_table(read_table(spark, root, name), database, name)


def load_loyalty_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write purchases, menu and members as typed tables; return their row counts."""
    database = loyalty_database(root)
    _load(spark, root, database, LOYALTY_TABLES)
    return _counts(spark, database, LOYALTY_TABLES, "table_name")


def load_delivery_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write the seven raw delivery tables as typed tables; return their row counts."""
    database = delivery_database(root)
    _load(spark, root, database, DELIVERY_TABLES)
    return _counts(spark, database, DELIVERY_TABLES, "table_name")


# Independent report writes submitted at once; Spark runs their jobs side by
# side on the same executors.
CONCURRENT_WRITES = 4


def _write_all(database: str, jobs: dict[str, Callable[[], DataFrame]]) -> list[str]:
    """Write each job's result as ``database.<name>``; independent jobs are
    submitted from a few threads so their stages overlap."""
    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        futures = [pool.submit(lambda n=name, b=build: save_table(b(), database, n))
                   for name, build in jobs.items()]
        for future in futures:
            future.result()
    return list(jobs)


def loyalty_reports(spark: SparkSession, root: str) -> DataFrame:
    """Load the restaurant tables, write every loyalty report as a table, and
    return each report's row count."""
    load_loyalty_tables(spark, root)
    database = loyalty_database(root)
    p, m, s = (read_saved(spark, database, n) for n in ("purchases", "menu", "members"))
    written = _write_all(database, {
        "customer_spend": lambda: loyalty.customer_spend(p, m),
        "customer_visit_days": lambda: loyalty.customer_visit_days(p),
        "first_purchase": lambda: loyalty.first_purchase(p, m),
        "best_seller": lambda: loyalty.best_seller(p, m),
        "favourite_products": lambda: loyalty.favourite_products(p, m),
        "first_member_purchase": lambda: loyalty.first_member_purchase(p, s, m),
        "pre_member_purchases": lambda: loyalty.pre_member_purchases(p, s, m),
        "pre_member_spend": lambda: loyalty.pre_member_spend(p, s, m),
        "loyalty_points": lambda: loyalty.loyalty_points(p, m),
        "promo_points": lambda: loyalty.promo_points(p, s, m),
        "member_flag_report": lambda: loyalty.member_flag_report(p, s, m),
        "member_rank_report": lambda: loyalty.member_rank_report(p, s, m),
    })
    return _counts(spark, database, written, "report")


def delivery_reports(spark: SparkSession, root: str) -> DataFrame:
    """Load the delivery tables, prepare them once, write every order,
    courier, ingredient and pricing report as a table, and return each
    written table's row count."""
    load_delivery_tables(spark, root)
    database = delivery_database(root)
    drop_table(spark, database, "ratings")
    ratings = save_table(read_table(spark, root, "ratings"), database, "ratings")

    def raw(name: str) -> DataFrame:
        return read_saved(spark, database, name)

    co, ro, names, recipes, tops, runners = (raw(n) for n in (
        "customer_orders", "runner_orders", "pizza_names", "pizza_recipes", "pizza_toppings",
        "runners"))
    # With the exact distances that the table of clean deliveries leaves out.
    runs = keep_rows(prep.clean_runs(ro), "clean-runs")
    prepared = _write_all(database, {
        "clean_order_items": lambda: prep.clean_order_items(co),
        "clean_deliveries": lambda: prep.clean_deliveries(runs),
        "explode_recipes": lambda: prep.explode_recipes(recipes, tops),
    })
    prepared += _write_all(database, {
        "number_order_items": lambda: prep.number_order_items(raw("clean_order_items"))})
    # Other reports start from this one.
    first = _write_all(database, {"base_revenue": lambda: pricing.base_revenue(co, ro, names)})
    numbered = raw("number_order_items")
    prepared += _write_all(database, {
        "explode_extras": lambda: prep.explode_extras(numbered),
        "explode_exclusions": lambda: prep.explode_exclusions(numbered),
    })
    base = raw("base_revenue")
    reports = _write_all(database, {
        "items_ordered": lambda: orders.items_ordered(co),
        "orders_placed": lambda: orders.orders_placed(co),
        "deliveries_per_courier": lambda: orders.deliveries_per_courier(ro),
        "delivered_by_product_semi": lambda: orders.delivered_by_product_semi(co, ro, names),
        "delivered_by_product_join": lambda: orders.delivered_by_product_join(co, ro, names),
        "customer_product_mix": lambda: orders.customer_product_mix(co),
        "largest_delivery": lambda: orders.largest_delivery(co, ro),
        "largest_delivery_cte": lambda: orders.largest_delivery_cte(co, ro),
        "customer_change_counts": lambda: orders.customer_change_counts(co, ro),
        "items_with_both_changes": lambda: orders.items_with_both_changes(co, ro),
        "volume_by_hour": lambda: orders.volume_by_hour(co),
        "volume_by_weekday": lambda: orders.volume_by_weekday(co),
        "courier_signups_by_week": lambda: couriers.courier_signups_by_week(runners),
        "avg_pickup_minutes": lambda: couriers.avg_pickup_minutes(co, runs),
        "prep_time_by_order_size": lambda: couriers.prep_time_by_order_size(co, runs),
        "avg_distance_per_customer": lambda: couriers.avg_distance_per_customer(co, runs),
        "delivery_time_spread": lambda: couriers.delivery_time_spread(ro),
        "delivery_speed": lambda: couriers.delivery_speed(co, runs),
        "courier_success_rate": lambda: couriers.courier_success_rate(ro),
        "standard_ingredients": lambda: ingredients.standard_ingredients(names, recipes, tops),
        "extra_frequency": lambda: ingredients.extra_frequency(co, tops),
        "exclusion_frequency": lambda: ingredients.exclusion_frequency(co, tops),
        "change_phrases": lambda: ingredients.change_phrases(numbered, tops),
        "order_item_labels": lambda: ingredients.order_item_labels(numbered, names, tops),
        "revenue_with_extras": lambda: pricing.revenue_with_extras(base, co, tops),
        "delivery_report": lambda: pricing.delivery_report(co, runs, ratings),
        "net_profit": lambda: pricing.net_profit(base, runs),
    })
    return _counts(spark, database, ["ratings", *prepared, *first, *reports], "report")


def monthly_business_review(spark: SparkSession, root: str) -> DataFrame:
    """Per business and month: sales, customers, new customers, sales a year before."""
    t = Tables(spark, root)
    return business_review.monthly_business_review(
        business_review.restaurant_months(t.purchases, t.menu),
        business_review.delivery_months(t.customer_orders, prep.latest_delivery_status(t.runner_orders), t.pizza_names))
