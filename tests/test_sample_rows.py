"""Every report on the small sample rows gives its known answer."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from platewise.plans import couriers, delivery_prep as prep, ingredients, loyalty, orders, pricing
from tests.sample_rows import tables


@pytest.fixture(scope="module")
def t(spark):
    return tables(spark)


def pairs(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


# Loyalty reports.

def test_customer_spend(t):
    assert pairs(loyalty.customer_spend(t["purchases"], t["menu"]), "customer_id", "total_amt") \
        == [("A", 76), ("B", 74), ("C", 36)]


def test_customer_visit_days(t):
    assert pairs(loyalty.customer_visit_days(t["purchases"]), "customer_id", "count_vst") \
        == [("A", 4), ("B", 6), ("C", 2)]


def test_first_purchase(t):
    got = pairs(loyalty.first_purchase(t["purchases"], t["menu"]), "customer_id", "product_name")
    assert got == [("A", "curry"), ("A", "sushi"), ("B", "curry"), ("C", "ramen")]


def test_best_seller(t):
    assert [tuple(r) for r in loyalty.best_seller(t["purchases"], t["menu"]).collect()] \
        == [("ramen", 8)]


def test_favourite_products(t):
    got = pairs(loyalty.favourite_products(t["purchases"], t["menu"]),
                "customer_id", "product_name", "count_purchase")
    assert got == [("A", "ramen", 3), ("B", "curry", 2), ("B", "ramen", 2), ("B", "sushi", 2),
                   ("C", "ramen", 3)]


def test_first_member_purchase(t):
    got = pairs(loyalty.first_member_purchase(t["purchases"], t["members"], t["menu"]),
                "customer_id", "order_date", "product_name")
    assert got == [("A", date(2021, 1, 10), "ramen"), ("B", date(2021, 1, 11), "sushi")]


def test_first_member_purchase_counting_the_join_day(t):
    got = pairs(loyalty.first_member_purchase(t["purchases"], t["members"], t["menu"],
                                              inclusive=True),
                "customer_id", "order_date", "product_name")
    assert got == [("A", date(2021, 1, 7), "curry"), ("B", date(2021, 1, 11), "sushi")]


def test_pre_member_purchases(t):
    got = pairs(loyalty.pre_member_purchases(t["purchases"], t["members"], t["menu"]),
                "customer_id", "order_date", "product_name")
    assert got == [("A", date(2021, 1, 1), "curry"), ("A", date(2021, 1, 1), "sushi"),
                   ("B", date(2021, 1, 1), "curry"), ("B", date(2021, 1, 2), "curry"),
                   ("B", date(2021, 1, 4), "sushi")]


def test_last_pre_member_purchase(t):
    got = pairs(loyalty.last_pre_member_purchase(t["purchases"], t["members"], t["menu"]),
                "customer_id", "product_name")
    assert got == [("A", "curry"), ("A", "sushi"), ("B", "sushi")]


def test_pre_member_spend(t):
    got = pairs(loyalty.pre_member_spend(t["purchases"], t["members"], t["menu"]),
                "customer_id", "total_items", "amount_spent")
    assert got == [("A", 2, 25), ("B", 3, 40)]


def test_loyalty_points(t):
    assert pairs(loyalty.loyalty_points(t["purchases"], t["menu"]), "customer_id", "total_points") \
        == [("A", 860), ("B", 940), ("C", 360)]


def test_promo_points(t):
    got = loyalty.promo_points(t["purchases"], t["members"], t["menu"], cutoff="2021-01-31")
    assert pairs(got, "customer_id", "total_point") == [("A", 152), ("B", 124)]


def test_first_week_points(t):
    got = loyalty.first_week_points(t["purchases"], t["members"], t["menu"], cutoff="2021-01-31")
    assert pairs(got, "customer_id", "total_point") == [("A", 1370), ("B", 820)]


def test_member_flag_report(t):
    got = pairs(loyalty.member_flag_report(t["purchases"], t["members"], t["menu"]),
                "customer_id", "order_date", "member")
    assert [(c, m) for c, _, m in got] == [("A", "N")] * 2 + [("A", "Y")] * 4 \
        + [("B", "N")] * 3 + [("B", "Y")] * 3
    everyone = loyalty.member_flag_report(t["purchases"], t["members"], t["menu"],
                                          include_non_members=True)
    assert everyone.where("customer_id = 'C' AND member = 'N'").count() == 3


def test_member_rank_report(t):
    rows = loyalty.member_rank_report(t["purchases"], t["members"], t["menu"]).collect()
    assert len(rows) == 15
    ranks = sorted((r["customer_id"], r["order_date"], r["ranking"]) for r in rows
                   if r["member"] == "Y")
    assert [(c, k) for c, _, k in ranks] == [("A", 1), ("A", 2), ("A", 3), ("A", 3),
                                            ("B", 1), ("B", 2), ("B", 3)]
    assert all(r["ranking"] is None for r in rows if r["member"] == "N")


# Preparation.

def test_clean_order_items(t):
    rows = prep.clean_order_items(t["customer_orders"]).collect()
    assert len(rows) == 14
    assert all(r["exclusions"] not in (None, "null") and r["extras"] not in (None, "null")
               for r in rows)


def test_clean_deliveries(t):
    rows = {r["order_id"]: r for r in prep.clean_deliveries(t["runner_orders"]).collect()}
    assert len(rows) == 10
    last = rows[10]
    assert (last["runner_id"], last["pickup_time"], last["distance"], last["duration"],
            last["cancellation"]) == (1, datetime(2020, 1, 11, 18, 50, 20), 10.0, 10, None)
    assert rows[3]["distance"] == 13.4 and rows[3]["duration"] == 20
    assert rows[6]["pickup_time"] is None and rows[6]["cancellation"] == "Restaurant Cancellation"
    assert sum(r["cancellation"] is None for r in rows.values()) == 8


def test_explode_recipes(t):
    rows = prep.explode_recipes(t["pizza_recipes"], t["pizza_toppings"]).collect()
    assert sorted(r["pizza_id"] for r in rows) == [1] * 8 + [2] * 6


@pytest.fixture(scope="module")
def numbered(t):
    return prep.number_order_items(prep.clean_order_items(t["customer_orders"])).cache()


def test_number_order_items(numbered):
    rows = sorted(numbered.collect(), key=lambda r: r["record_id"])
    assert [r["record_id"] for r in rows] == list(range(1, 15))
    assert [r["order_id"] for r in rows] == [1, 2, 3, 3, 4, 4, 4, 5, 6, 7, 8, 9, 10, 10]
    assert rows[13]["exclusions"] == "2, 6"


def test_explode_extras_and_exclusions(numbered):
    extras = pairs(prep.explode_extras(numbered), "record_id", "extra_id")
    assert len(extras) == 16 and sum(x == "" for _, x in extras) == 10
    assert [p for p in extras if p[1]] == [(8, "1"), (10, "1"), (12, "1"), (12, "5"),
                                           (14, "1"), (14, "4")]
    excl = pairs(prep.explode_exclusions(numbered), "record_id", "exclusion_id")
    assert len(excl) == 15 and sum(x == "" for _, x in excl) == 9
    assert [p for p in excl if p[1]] == [(5, "4"), (6, "4"), (7, "4"), (12, "4"), (14, "2"),
                                         (14, "6")]


# Order metrics.

def test_order_counts(t):
    co, ro, names = t["customer_orders"], t["runner_orders"], t["pizza_names"]
    assert orders.items_ordered(co).first()[0] == 14
    assert orders.orders_placed(co).first()[0] == 10
    assert pairs(orders.deliveries_per_courier(ro), "runner_id", "successful_orders") \
        == [(1, 4), (2, 3), (3, 1)]
    for report in (orders.delivered_by_product_semi, orders.delivered_by_product_join):
        assert pairs(report(co, ro, names), "pizza_name", "deliver_count") \
            == [("Meatlovers", 9), ("Vegetarian", 3)]
    mix = orders.customer_product_mix(co, {1: "Meatlovers", 2: "Vegetarian"})
    assert pairs(mix, "customer_id", "Meatlovers", "Vegetarian") \
        == [(101, 2, 1), (102, 2, 1), (103, 3, 1), (104, 3, 0), (105, 0, 1)]
    assert orders.largest_delivery(co, ro).first()[0] == 3
    assert orders.largest_delivery_cte(co, ro).first()[0] == 3
    assert pairs(orders.customer_change_counts(co, ro), "customer_id", "has_change", "no_change") \
        == [(101, 0, 2), (102, 0, 3), (103, 3, 0), (104, 2, 1), (105, 1, 0)]
    assert orders.items_with_both_changes(co, ro).first()[0] == 1


def test_volumes(t):
    co = t["customer_orders"]
    hours = [tuple(r) for r in orders.volume_by_hour(co).collect()]
    assert hours == [(11, 1), (13, 3), (18, 3), (19, 1), (21, 3), (23, 3)]
    assert pairs(orders.volume_by_weekday(co), "week_day", "order_volume") \
        == [("Friday", 1), ("Saturday", 5), ("Thursday", 3), ("Wednesday", 5)]
    assert pairs(orders.orders_by_weekday(co), "week_day", "order_volume") \
        == [("Friday", 1), ("Saturday", 2), ("Thursday", 2), ("Wednesday", 5)]


# Courier reports.

def test_courier_reports(t):
    co, ro = t["customer_orders"], t["runner_orders"]
    assert pairs(couriers.courier_signups_by_week(t["runners"]), "week_period", "runner_count") \
        == [(1, 1), (2, 2), (3, 1)]
    anchored = couriers.courier_signups_by_anchor_week(t["runners"], anchor="2021-01-01")
    assert pairs(anchored, "week_period", "runner_count") == [(1, 2), (2, 1), (3, 1)]
    assert pairs(couriers.avg_pickup_minutes(co, ro), "runner_id", "time_pickup_the_order") \
        == [(1, 14), (2, 20), (3, 10)]
    assert pairs(couriers.prep_time_by_order_size(co, ro), "count_pizza_of_order",
                 "time_to_prepare") == [(1, 12), (2, 18), (3, 30)]
    assert pairs(couriers.avg_distance_per_customer(co, ro), "customer_id", "avg_distance") \
        == [(101, 20.0), (102, 16.7), (103, 23.4), (104, 10.0), (105, 25.0)]
    per_order = dict(pairs(couriers.avg_distance_per_order(co, ro), "customer_id",
                           "avg_distance"))
    assert per_order[102] == 18.4
    assert couriers.delivery_time_spread(ro).first()[0] == 30
    speeds = [(r["order_id"], r["avg_runner_speed_for_each_delivery"])
              for r in couriers.delivery_speed(co, ro).collect()]
    assert sorted(speeds) == [(1, "37.5 km/h"), (2, "44.4 km/h"), (3, "40.2 km/h"),
                              (4, "35.1 km/h"), (5, "40 km/h"), (7, "60 km/h"),
                              (8, "93.6 km/h"), (10, "60 km/h")]
    assert [tuple(r) for r in couriers.courier_success_rate(ro).collect()] \
        == [(1, 100), (2, 75), (3, 50)]


# Ingredients.

def test_ingredient_reports(t, numbered):
    co, names, recipes, tops = (t["customer_orders"], t["pizza_names"], t["pizza_recipes"],
                                t["pizza_toppings"])
    standard = dict(pairs(ingredients.standard_ingredients(names, recipes, tops),
                          "pizza_name", "topping_name"))
    assert standard["Meatlovers"] == ("Bacon, BBQ Sauce, Beef, Cheese, Chicken, Mushrooms, "
                                      "Pepperoni, Salami")
    assert pairs(ingredients.extra_frequency(co, tops), "topping_name", "most_add_extra") \
        == [("Bacon", 4), ("Cheese", 1), ("Chicken", 1)]
    assert pairs(ingredients.exclusion_frequency(co, tops), "topping_name",
                 "most_remove_exclusion") == [("BBQ Sauce", 1), ("Cheese", 4), ("Mushrooms", 1)]
    assert pairs(ingredients.most_added_extra(co, tops), "topping_name") == [("Bacon",)]
    assert pairs(ingredients.most_removed_exclusion(co, tops), "topping_name") == [("Cheese",)]
    phrases = pairs(ingredients.change_phrases(numbered, tops), "record_id", "record_options")
    assert len(phrases) == 9 and (14, "Exclusion BBQ Sauce, Mushrooms") in phrases
    labels = ingredients.order_item_labels(numbered, names, tops).collect()
    assert [r["record_id"] for r in labels] == list(range(1, 15))
    assert labels[11]["pizza_info"] == "Meatlovers - Exclusion Cheese - Extra Bacon, Chicken"
    exclude = ingredients.order_item_labels(numbered, names, tops, exclusion_prefix="Exclude ")
    assert exclude.collect()[13]["pizza_info"] == \
        "Meatlovers - Exclude BBQ Sauce, Mushrooms - Extra Bacon, Cheese"


# Pricing and the delivery report.

def test_pricing(t):
    co, ro, names, tops = (t["customer_orders"], t["runner_orders"], t["pizza_names"],
                           t["pizza_toppings"])
    base = pricing.base_revenue(co, ro, names)
    assert base.first()[0] == 138
    assert pricing.revenue_with_extras(base, co, tops).first()[0] == 145
    assert pricing.revenue_with_extras_delivered(base, co, ro, tops).first()[0] == 143
    assert tuple(pricing.net_profit(base, ro).first()) == (138, 43.6, 94.44)


def test_delivery_report(t):
    rows = pricing.delivery_report(t["customer_orders"], t["runner_orders"],
                                   t["ratings"]).collect()
    assert [r["order_id"] for r in rows] == [1, 2, 3, 4, 5, 7, 8, 10]
    assert tuple(rows[-1]) == (104, 10, 1, 3, datetime(2020, 1, 11, 18, 34, 49),
                               datetime(2020, 1, 11, 18, 50, 20), 16, 10, 60.0, 2)
    assert rows[3]["time_to_delivery"] == 30 and rows[3]["total_number_of_pizzas"] == 3


def test_topping_usage_counts_recipes_minus_removals_plus_additions(t):
    status = prep.latest_delivery_status(t["runner_orders"])
    got = dict(pairs(ingredients.topping_usage(t["customer_orders"], status, t["pizza_recipes"],
                                               t["pizza_toppings"]), "topping_name",
                     "times_used"))
    # 9 delivered Meatlovers and 3 Vegetarian, both with Cheese and Mushrooms.  Cheese is
    # removed from the 3 pizzas of order 4 (order 9 was cancelled) and added once in
    # order 10; Bacon is added in orders 5, 7 and 10.
    assert got["Bacon"] == 9 + 3 and got["Cheese"] == 12 - 3 + 1
    assert got["Mushrooms"] == 12 - 1
