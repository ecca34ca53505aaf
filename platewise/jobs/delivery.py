"""Delivery jobs over the raw order, courier, rating and product tables.

Preparation jobs keep their result as a table in the delivery database of
the source folder (``delivery_<source tag>``) and return the stored table;
later jobs that need a prepared input build it through the same function,
so every prepared table is written the same way.  Report jobs compose their
plan lazily from the raw tables.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from platewise.plans import couriers, delivery_audit, delivery_prep as prep, ingredients, orders, pricing
from platewise.plans import delivery_time_model as ride_plan, rating_model as rating_plan
from platewise.session import source_tag, state_path
from platewise.sources.store import drop_table, keep_rows, save_table
from platewise.sources.tables import Tables, typed


def delivery_database(root: str) -> str:
    """Catalog database holding the prepared tables of source folder ``root``."""
    return f"delivery_{source_tag(root)}"


# Preparation jobs: each keeps its result as a table.

def clean_order_items(spark: SparkSession, root: str) -> DataFrame:
    items = prep.clean_order_items(Tables(spark, root).customer_orders)
    return save_table(items, delivery_database(root), "clean_order_items")


def clean_deliveries(spark: SparkSession, root: str) -> DataFrame:
    runs = prep.clean_deliveries(Tables(spark, root).runner_orders)
    return save_table(runs, delivery_database(root), "clean_deliveries")


def explode_recipes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return save_table(prep.explode_recipes(t.pizza_recipes, t.pizza_toppings),
                      delivery_database(root), "explode_recipes")


def number_order_items(spark: SparkSession, root: str) -> DataFrame:
    numbered = prep.number_order_items(clean_order_items(spark, root))
    return save_table(numbered, delivery_database(root), "number_order_items")


def explode_extras(spark: SparkSession, root: str) -> DataFrame:
    return save_table(prep.explode_extras(number_order_items(spark, root)),
                      delivery_database(root), "explode_extras")


def explode_exclusions(spark: SparkSession, root: str) -> DataFrame:
    return save_table(prep.explode_exclusions(number_order_items(spark, root)),
                      delivery_database(root), "explode_exclusions")


def latest_delivery_status(spark: SparkSession, root: str) -> DataFrame:
    status = prep.latest_delivery_status(Tables(spark, root).runner_orders)
    return save_table(status, delivery_database(root), "delivery_status")


def load_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Replace the ratings table with the submitted ratings and read it back."""
    database = delivery_database(root)
    drop_table(spark, database, "ratings")
    return save_table(Tables(spark, root).ratings, database, "ratings")


def validate_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Classify every rating; keep the accepted ones as the clean ratings
    table and the rejected ones, with their reason, as a quarantine table."""
    t = Tables(spark, root)
    database = delivery_database(root)
    checked = save_table(prep.validate_ratings(t.ratings, t.customer_orders),
                         database, "ratings_checked")
    accepted = checked.where("status = 'accepted'").drop("status")
    save_table(accepted, database, "ratings_clean")
    save_table(checked.where("status <> 'accepted'"), database, "ratings_quarantine")
    return checked


# Order metrics.

def items_ordered(spark: SparkSession, root: str) -> DataFrame:
    return orders.items_ordered(Tables(spark, root).customer_orders)


def orders_placed(spark: SparkSession, root: str) -> DataFrame:
    return orders.orders_placed(Tables(spark, root).customer_orders)


def deliveries_per_courier(spark: SparkSession, root: str) -> DataFrame:
    return orders.deliveries_per_courier(Tables(spark, root).runner_orders)


def delivered_by_product_semi(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return orders.delivered_by_product_semi(t.customer_orders, t.runner_orders, t.pizza_names)


def delivered_by_product_join(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return orders.delivered_by_product_join(t.customer_orders, t.runner_orders, t.pizza_names)


def customer_product_mix(spark: SparkSession, root: str) -> DataFrame:
    return orders.customer_product_mix(Tables(spark, root).customer_orders)


def largest_delivery(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return orders.largest_delivery(t.customer_orders, t.runner_orders)


def largest_delivery_cte(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return orders.largest_delivery_cte(t.customer_orders, t.runner_orders)


def customer_change_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return orders.customer_change_counts(t.customer_orders, t.runner_orders)


def items_with_both_changes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return orders.items_with_both_changes(t.customer_orders, t.runner_orders)


def volume_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return orders.volume_by_hour(Tables(spark, root).customer_orders)


def volume_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    return orders.volume_by_weekday(Tables(spark, root).customer_orders)


def orders_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    return orders.orders_by_weekday(Tables(spark, root).customer_orders)


def approx_orders_per_day(spark: SparkSession, root: str) -> DataFrame:
    return orders.approx_orders_per_day(Tables(spark, root).customer_orders)


def order_feed_lateness(spark: SparkSession, root: str) -> DataFrame:
    return orders.order_feed_lateness(Tables(spark, root).customer_orders)


def daily_delivery_kpis(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    status = prep.latest_delivery_status(t.runner_orders)
    return orders.daily_delivery_kpis(t.customer_orders, status, t.pizza_names)


# Courier reports.

def courier_signups_by_week(spark: SparkSession, root: str) -> DataFrame:
    return couriers.courier_signups_by_week(Tables(spark, root).runners)


def courier_signups_by_anchor_week(spark: SparkSession, root: str) -> DataFrame:
    return couriers.courier_signups_by_anchor_week(Tables(spark, root).runners)


def avg_pickup_minutes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return couriers.avg_pickup_minutes(t.customer_orders, t.runner_orders)


def prep_time_by_order_size(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return couriers.prep_time_by_order_size(t.customer_orders, t.runner_orders)


def avg_distance_per_customer(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return couriers.avg_distance_per_customer(t.customer_orders, t.runner_orders)


def avg_distance_per_order(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return couriers.avg_distance_per_order(t.customer_orders, t.runner_orders)


def delivery_time_spread(spark: SparkSession, root: str) -> DataFrame:
    return couriers.delivery_time_spread(Tables(spark, root).runner_orders)


def delivery_speed(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return couriers.delivery_speed(t.customer_orders, t.runner_orders)


def courier_success_rate(spark: SparkSession, root: str) -> DataFrame:
    return couriers.courier_success_rate(Tables(spark, root).runner_orders)


def courier_scorecard(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    status = prep.latest_delivery_status(t.runner_orders)
    return couriers.courier_scorecard(t.runners, status, prep.accepted_ratings(t.ratings))


def courier_shift_load(spark: SparkSession, root: str) -> DataFrame:
    status = prep.latest_delivery_status(Tables(spark, root).runner_orders)
    return couriers.courier_shift_load(status)


def courier_reassignment_history(spark: SparkSession, root: str) -> DataFrame:
    return couriers.courier_reassignment_history(Tables(spark, root).runner_orders)


def approx_delivery_minutes_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return couriers.approx_delivery_minutes_quantiles(Tables(spark, root).runner_orders)


# Ingredient reports.

def standard_ingredients(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ingredients.standard_ingredients(t.pizza_names, t.pizza_recipes, t.pizza_toppings)


def extra_frequency(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ingredients.extra_frequency(t.customer_orders, t.pizza_toppings)


def exclusion_frequency(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ingredients.exclusion_frequency(t.customer_orders, t.pizza_toppings)


def most_added_extra(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ingredients.most_added_extra(t.customer_orders, t.pizza_toppings)


def most_removed_exclusion(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ingredients.most_removed_exclusion(t.customer_orders, t.pizza_toppings)


def change_phrases(spark: SparkSession, root: str) -> DataFrame:
    return ingredients.change_phrases(number_order_items(spark, root),
                                      Tables(spark, root).pizza_toppings)


def order_item_labels(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ingredients.order_item_labels(number_order_items(spark, root), t.pizza_names,
                                         t.pizza_toppings)


def order_item_labels_exclude(spark: SparkSession, root: str) -> DataFrame:
    """Pizza labels worded 'name - Exclude a, b - Extra c', sorted by record_id."""
    t = Tables(spark, root)
    return ingredients.order_item_labels(number_order_items(spark, root), t.pizza_names,
                                         t.pizza_toppings, exclusion_prefix="Exclude ")


def topping_usage(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    status = prep.latest_delivery_status(t.runner_orders)
    return ingredients.topping_usage(t.customer_orders, status, t.pizza_recipes,
                                     t.pizza_toppings)


# Pricing and the delivery report.

def base_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return pricing.base_revenue(t.customer_orders, t.runner_orders, t.pizza_names)


def revenue_with_extras(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    base = pricing.base_revenue(t.customer_orders, t.runner_orders, t.pizza_names)
    return pricing.revenue_with_extras(base, t.customer_orders, t.pizza_toppings)


def revenue_with_extras_delivered(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    base = pricing.base_revenue(t.customer_orders, t.runner_orders, t.pizza_names)
    return pricing.revenue_with_extras_delivered(base, t.customer_orders, t.runner_orders,
                                                 t.pizza_toppings)


def net_profit(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    base = pricing.base_revenue(t.customer_orders, t.runner_orders, t.pizza_names)
    return pricing.net_profit(base, t.runner_orders)


def delivery_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    ratings = typed(load_ratings(spark, root), "ratings")
    return pricing.delivery_report(t.customer_orders, t.runner_orders, ratings)


# Rating prediction.

def _keep_model(spark: SparkSession, root: str, name: str, model) -> None:
    """Store a new version of the model under the shared storage root."""
    model.write().save(state_path(spark, "models", source_tag(root), name, f"v{time.time_ns()}_{uuid.uuid4().hex[:8]}"))


def rating_model(spark: SparkSession, root: str) -> DataFrame:
    """Train the rating model on non-held-out delivered orders, keep it under
    the shared storage root, and return predictions for held-out orders."""
    t = Tables(spark, root)
    status = prep.latest_delivery_status(t.runner_orders)
    accepted = prep.validate_ratings(t.ratings, t.customer_orders).where("status = 'accepted'")
    features = rating_plan.order_features(t.customer_orders, status)
    labelled = save_table(rating_plan.labelled_orders(features, accepted),
                          delivery_database(root), "rating_features")
    train, held_out = rating_plan.split(labelled)
    model = rating_plan.fit(train)
    _keep_model(spark, root, "rating_model", model)
    return rating_plan.predict(model, held_out)


def delivery_time_model(spark: SparkSession, root: str) -> DataFrame:
    """Train a model of ride minutes on four fifths of the delivered orders, keep it
    under the shared storage root, and return predictions for the others."""
    t = Tables(spark, root)
    rides = ride_plan.labelled_rides(t.customer_orders, prep.latest_delivery_status(t.runner_orders))
    train, held_out = rating_plan.split(save_table(rides, delivery_database(root), "ride_features"))
    model = ride_plan.fit(train)
    _keep_model(spark, root, "delivery_time_model", model)
    return ride_plan.predict(model, held_out)


def dedupe_order_submissions(spark: SparkSession, root: str) -> DataFrame:
    return prep.dedupe_order_submissions(Tables(spark, root).order_lines)


def kitchen_tickets(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ingredients.kitchen_tickets(number_order_items(spark, root), t.pizza_names, t.pizza_recipes,
                                       t.pizza_toppings)


def courier_payroll(spark: SparkSession, root: str) -> DataFrame:
    return pricing.courier_payroll(Tables(spark, root).runner_orders)


def audit_delivery_tables(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose delivery records contradict each other or can't be read."""
    t = Tables(spark, root)
    return delivery_audit.audit_delivery_tables(t.customer_orders, t.runner_orders, t.runners, t.pizza_names,
                                                t.pizza_toppings)


def products_ordered_together(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    baskets = keep_rows(orders.order_baskets(t.customer_orders, t.pizza_names), "order-baskets")
    return orders.products_ordered_together(baskets, t.pizza_names)


def courier_feed_lateness(spark: SparkSession, root: str) -> DataFrame:
    return couriers.courier_feed_lateness(Tables(spark, root).status_receipts)


def fleet_peak_load(spark: SparkSession, root: str) -> DataFrame:
    return couriers.fleet_peak_load(prep.latest_delivery_status(Tables(spark, root).runner_orders))


def recipe_feedback(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ingredients.recipe_feedback(t.customer_orders, t.pizza_names, t.pizza_recipes, t.pizza_toppings)


def delivery_customer_value(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return pricing.delivery_customer_value(t.customer_orders, prep.latest_delivery_status(t.runner_orders),
                                           prep.accepted_ratings(t.ratings), t.pizza_names, t.pizza_toppings)
