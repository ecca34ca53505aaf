"""Guest records, exports, repeated submissions, kitchen tickets and pay, on made-up rows."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from platewise.plans import business_review, couriers, delivery_audit, delivery_prep as prep, ingredients, loyalty, orders, pricing
from platewise.sources.exports import append_exports, appended_rows
from platewise.sources.tables import ddl

DAY = date(2024, 1, 5)
AT = datetime(2024, 1, 5, 12)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_spellings_of_a_card_id_are_one_guest(spark):
    purchases = spark.createDataFrame([("CU1", DAY, 1), ("cu1", None, 1), ("CU1 ", date(2024, 3, 1), 2), ("CU1", DAY, 1),
                                       ("x", None, None)], ddl("purchases"))
    members = spark.createDataFrame([(" CU1", date(2024, 2, 1)), ("CU1", date(2024, 1, 1)), ("CU1", date(2024, 1, 1)),
                                     ("CU2", None)], ddl("members"))
    ids = loyalty.guest_ids(purchases, members)
    assert {r["customer_id"]: r["guest_id"] for r in ids.collect()} == {
        "CU1": "CU1", "cu1": "CU1", "CU1 ": "CU1", " CU1": "CU1", "CU2": "CU2", "x": "X"}
    assert rows(loyalty.guest_master(ids)) == [
        ("CU1", 4, 4, DAY, date(2024, 3, 1), date(2024, 1, 1), True), ("CU2", 1, 0, None, None, None, True),
        ("X", 1, 1, None, None, None, False)]


def test_exports_are_appended_by_name_and_once(spark, tmp_path):
    text = "product_id string, order_date string, customer_id string"
    first = spark.createDataFrame([("1", "2024-01-05", "cu1 "), ("1", "2024-01-05", "cu1 "), (None, None, "a")], text)
    second = spark.createDataFrame([("CU2", "many", "soon")], "customer_id string, product_id string, order_date string")
    path, expected = str(tmp_path), [("a", None, None), ("cu1 ", DAY, 1), ("cu1 ", DAY, 1)]
    assert appended_rows(spark, path, "purchases").count() == 0
    append_exports(spark, path, "purchases", {"january": first})
    assert rows(appended_rows(spark, path, "purchases")) == expected
    # A load that stopped before it was recorded leaves rows that nobody reads.
    first.write.parquet(f"{path}/rows/stopped")
    append_exports(spark, path, "purchases", {"january": first, "february": second})
    append_exports(spark, path, "purchases", {"february": second})
    assert rows(appended_rows(spark, path, "purchases")) == sorted([*expected, ("CU2", None, None)], key=repr)


def test_repeated_submissions_go_and_equal_pizzas_stay(spark):
    later = datetime(2024, 1, 5, 13)
    lines = spark.createDataFrame([(1, 1, 3, None, "", AT), (1, 1, 3, None, "", later), (1, 2, 3, None, "", AT),
                                   (1, 3, 3, "4", "", AT), (1, 3, 3, None, "x", AT)], ddl("order_lines"))
    once = prep.dedupe_order_submissions(lines)
    assert once.columns == lines.columns
    assert rows(once) == [(1, 1, 3, None, "", AT), (1, 2, 3, None, "", AT), (1, 3, 3, None, "x", AT)]
    assert rows(prep.dedupe_order_submissions(once)) == rows(once)


def test_tickets_count_portions_in_any_order_of_the_lists(spark):
    toppings = spark.createDataFrame([(1, "Ham"), (2, "Feta"), (3, "Basil"), (4, "Feta")], ddl("pizza_toppings"))
    recipes = spark.createDataFrame([(1, "1, 2,99,3,2")], ddl("pizza_recipes"))
    names = spark.createDataFrame([(1, "Greek"), (2, "Plain")], ddl("pizza_names"))
    changes = [(1, "", ""), (1, "2, 3", "x, 1,1"), (1, "3,2,3 ", "1,,1"), (1, "2,2,2", "2, 4"), (2, "1", ""), (2, "", "3"), (3, "", "")]
    items = spark.createDataFrame([(k, 7, 8, *c, AT) for k, c in enumerate(changes)],
                                  "record_id bigint, order_id bigint, customer_id bigint, pizza_id int, exclusions string, "
                                  "extras string, order_time timestamp_ntz")
    got = {r["record_id"]: r["ingredients"] for r in ingredients.kitchen_tickets(items, names, recipes, toppings).collect()}
    assert got == {0: "Basil, 2xFeta, Ham", 1: "Feta, 3xHam", 2: "Feta, 3xHam", 3: "Basil, Feta, Feta, Ham", 4: "", 5: "Basil"}


def test_couriers_are_paid_once_per_order(spark):
    early, pickup = datetime(2024, 1, 5, 11), "2024-01-31 23:59:59"
    runs = spark.createDataFrame(
        [(1, 9, None, "50km", None, None, early), (1, 5, pickup, "3.1234567km", "10", None, AT),
         (1, 5, pickup, "3.1234567km", "10", None, AT), (2, 5, pickup, "2 miles", "10", "", AT),
         (3, 5, pickup, "1km", None, "Customer Cancellation", AT), (4, None, "null", None, None, "Restaurant Cancellation", AT),
         (5, None, None, None, None, None, AT)], ddl("runner_orders"))
    assert rows(pricing.courier_payroll(runs)) == sorted([
        (5, date(2024, 1, 1), 2, 4.1234567, 4.1234567 * 0.3, 1), (None, None, 1, 0.0, 0.0, 1)], key=repr)


def test_every_check_finds_its_bad_row_once(spark):
    """Each bad row is made up to fail one check; the rest fail none."""
    item = lambda order, pizza=1, exclusions=None, extras=None, at=AT: (order, 1, pizza, exclusions, extras, at, AT)
    items = spark.createDataFrame(
        [item(1), item(1, None, "null", "NaN"), item(2, 13), item(2, 13), item(3, extras="1, x,1,x"), item(4), item(6), item(7),
         item(8), item(8, at=datetime(2024, 1, 5, 14)), item(9, at=None)], ddl("customer_orders"))
    run = lambda order, runner=5, pickup="2024-01-05 13:00:00", km="1km", time="5 mins": (order, runner, pickup, km, time, None, AT)
    runs = spark.createDataFrame(
        [run(1), run(1, None, None, "null", ""), run(2), run(3), run(5), run(6, 77), run(7, km="2 miles", time="soon"), run(7, time="NaN"),
         run(8, pickup="2024-01-05 11:59:59"), run(8), run(9, pickup="null")], ddl("runner_orders"))
    got = delivery_audit.audit_delivery_tables(
        items, runs, spark.createDataFrame([(5, DAY)], ddl("runners")), spark.createDataFrame([(1, "Greek")], ddl("pizza_names")),
        spark.createDataFrame([(1, "Ham")], ddl("pizza_toppings")))
    assert rows(got) == sorted([("unknown_product", 2, 2), ("unknown_topping", 3, 1), ("no_courier", 4, 1), ("unknown_order", 5, 1),
                                ("unknown_courier", 6, 1), ("unreadable_text", 7, 2), ("early_pickup", 8, 1)], key=repr)


def test_pairs_of_pizzas_count_orders_not_pizzas(spark):
    names = spark.createDataFrame([(1, "Greek"), (2, "Plain"), (3, "Rare")], ddl("pizza_names"))
    pizzas = {1: [1, 1, 2], 2: [1, 2, 13, None], 3: [1], 4: [2], 5: [1, 2, 3], 6: [13]}
    items = spark.createDataFrame([(o, 1, p, None, None, AT, AT) for o, ps in pizzas.items() for p in ps], ddl("customer_orders"))
    got = orders.products_ordered_together(orders.order_baskets(items, names), names)
    assert rows(got) == [(1, 2, "Greek", "Plain", 3, 3 * 5 / 16), (1, 3, "Greek", "Rare", 1, 5 / 4), (2, 3, "Plain", "Rare", 1, 5 / 4)]


def test_the_join_day_counts_as_after(spark):
    day = lambda text: date.fromisoformat(text)
    menu = spark.createDataFrame([(1, "tea", 3)], ddl("menu"))
    bought = [("a", "2024-01-01", 1), ("a", "2024-01-31", 1), ("A ", "2024-02-10", 1), ("a", "2024-02-10", 1), ("a", "2024-02-10", 99),
              ("a", "2024-02-20", None), ("a", "2024-01-30", 1), ("z", "2024-12-31", 1)]
    purchases = spark.createDataFrame([(g, day(d), p) for g, d, p in bought], ddl("purchases"))
    members = spark.createDataFrame([("a", day("2024-02-10")), ("a", day("2024-03-01")), ("idle", day("2024-02-11")),
                                     ("early", day("2024-01-05")), ("late", day("2024-12-30")), ("none", None)], ddl("members"))
    assert rows(loyalty.membership_effect(purchases, members, menu, days=10)) == [(day("2024-02-01"), 2, 1, 1, 3, 6)]


def test_late_statuses_fall_into_one_band(spark):
    delays = [-5, 30, 31, 3600, 3601, 72 * 3600, 72 * 3600 + 1]
    got = spark.createDataFrame([(k, AT, AT + timedelta(seconds=s)) for k, s in enumerate(delays)], ddl("status_receipts"))
    assert rows(couriers.courier_feed_lateness(got)) == [(DAY, 7, 2, 2, 2, 1)]


def test_a_ride_that_ends_when_another_begins_does_not_overlap_it(spark):
    at = lambda day, hour, minute=0: datetime(2024, 1, day, hour, minute)
    rides = [(1, at(5, 10), 30), (2, at(5, 10, 30), 30), (3, at(5, 23), 120), (4, at(5, 23, 30), 2880 + 30), (5, at(6, 5), 10),
             (6, at(8, 0), 1), (7, at(6, 9), 0), (8, None, 5), (9, at(6, 9), None)]
    status = spark.createDataFrame([(*r, True) for r in rides] + [(10, at(5, 10), 60, False)],
                                   "order_id int, pickup_time timestamp_ntz, duration int, delivered boolean")
    assert rows(couriers.fleet_peak_load(status)) == [
        (date(2024, 1, 5), 4, 2, at(5, 23, 30)), (date(2024, 1, 6), 1, 2, at(6, 0)), (date(2024, 1, 8), 1, 1, at(8, 0))]


def test_equal_figures_get_equal_scores(spark):
    figures = lambda values: spark.createDataFrame([(str(k), DAY, v, v) for k, v in enumerate(values)],
                                                   "guest_id string, last_visit date, visits bigint, spend bigint")
    scores = lambda values: [r["spend_score"] for r in loyalty.guest_segments(figures(values)).orderBy("guest_id").collect()]
    for values in ([7], [1, 1, 1], [1, 2, 3, 4, 5], [3, 1, 1, 1, 9, 2, 2], [0, 0, 0, 0, 0, 0, 8]):
        assert scores(values) == [1 + 5 * sum(other < v for other in values) // len(values) for v in values]
    assert loyalty.guest_segments(figures([])).count() == 0


def test_a_pizza_counts_once_for_a_repeated_topping(spark):
    changes = [(1, "2,2, x", "1 ,1"), (1, "null", "3"), (2, None, ""), (4, "1", "1"), (None, "1", "")]
    items = spark.createDataFrame([(k, 1, *c, AT, AT) for k, c in enumerate(changes)], ddl("customer_orders"))
    got = ingredients.recipe_feedback(
        items, spark.createDataFrame([(1, "Greek"), (2, "Plain"), (3, "New")], ddl("pizza_names")),
        spark.createDataFrame([(1, "1, 2"), (3, "2")], ddl("pizza_recipes")),
        spark.createDataFrame([(1, "Ham"), (2, "Feta"), (3, "Basil")], ddl("pizza_toppings")))
    assert rows(got) == sorted([(1, "Greek", 1, "Ham", True, 2, 0, 1), (1, "Greek", 2, "Feta", True, 2, 1, 0),
                                (1, "Greek", 3, "Basil", False, 2, 0, 1), (3, "New", 2, "Feta", True, 0, 0, 0)], key=repr)


def test_customers_are_new_once_per_business(spark):
    month = lambda year, m: date(year, m, 1)
    made = lambda *months: spark.createDataFrame(list(months), "customer string, month_start date, amount bigint")
    restaurant = made(("A", month(2023, 1), 5), ("A", month(2024, 1), 7), ("B", month(2024, 1), 0), (None, month(2024, 2), 3))
    delivery = made(("A", month(2024, 1), 10))
    assert rows(business_review.monthly_business_review(restaurant, delivery).select(
        "business", "month_start", "sales", "customers", "new_customers", "sales_year_before")) == [
        ("delivery", month(2024, 1), 10, 1, 1, None), ("restaurant", month(2023, 1), 5, 1, 1, None),
        ("restaurant", month(2024, 1), 7, 2, 1, 5), ("restaurant", month(2024, 2), 3, 0, 0, None)]
