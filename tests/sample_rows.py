"""Small hand-written sample rows with known report answers.

The rows are those of two published SQL exercises: a restaurant with three
guests and a pizza service with ten orders, in the raw shapes the apps send.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import SparkSession

from platewise.sources.tables import ddl


def d(text: str) -> date:
    return date.fromisoformat(text)


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


PURCHASES = [("A", "2021-01-01", 1), ("A", "2021-01-01", 2), ("A", "2021-01-07", 2),
             ("A", "2021-01-10", 3), ("A", "2021-01-11", 3), ("A", "2021-01-11", 3),
             ("B", "2021-01-01", 2), ("B", "2021-01-02", 2), ("B", "2021-01-04", 1),
             ("B", "2021-01-11", 1), ("B", "2021-01-16", 3), ("B", "2021-02-01", 3),
             ("C", "2021-01-01", 3), ("C", "2021-01-01", 3), ("C", "2021-01-07", 3)]
MENU = [(1, "sushi", 10), (2, "curry", 15), (3, "ramen", 12)]
MEMBERS = [("A", "2021-01-07"), ("B", "2021-01-09")]

ORDER_ITEMS = [
    (1, 101, 1, "", "", "2020-01-01 18:05:02"),
    (2, 101, 1, "", "", "2020-01-01 19:00:52"),
    (3, 102, 1, "", "", "2020-01-02 23:51:23"),
    (3, 102, 2, "", None, "2020-01-02 23:51:23"),
    (4, 103, 1, "4", "", "2020-01-04 13:23:46"),
    (4, 103, 1, "4", "", "2020-01-04 13:23:46"),
    (4, 103, 2, "4", "", "2020-01-04 13:23:46"),
    (5, 104, 1, "null", "1", "2020-01-08 21:00:29"),
    (6, 101, 2, "null", "null", "2020-01-08 21:03:13"),
    (7, 105, 2, "null", "1", "2020-01-08 21:20:29"),
    (8, 102, 1, "null", "null", "2020-01-09 23:54:33"),
    (9, 103, 1, "4", "1, 5", "2020-01-10 11:22:59"),
    (10, 104, 1, "null", "null", "2020-01-11 18:34:49"),
    (10, 104, 1, "2, 6", "1, 4", "2020-01-11 18:34:49"),
]
RUNS = [
    (1, 1, "2020-01-01 18:15:34", "20km", "32 minutes", ""),
    (2, 1, "2020-01-01 19:10:54", "20km", "27 minutes", ""),
    (3, 1, "2020-01-03 00:12:37", "13.4km", "20 mins", None),
    (4, 2, "2020-01-04 13:53:03", "23.4", "40", None),
    (5, 3, "2020-01-08 21:10:57", "10", "15", None),
    (6, 3, "null", "null", "null", "Restaurant Cancellation"),
    (7, 2, "2020-01-08 21:30:45", "25km", "25mins", "null"),
    (8, 2, "2020-01-10 00:15:02", "23.4 km", "15 minute", "null"),
    (9, 2, "null", "null", "null", "Customer Cancellation"),
    (10, 1, "2020-01-11 18:50:20", "10km", "10minutes", "null"),
]
RUNNERS = [(1, "2021-01-01"), (2, "2021-01-03"), (3, "2021-01-08"), (4, "2021-01-15")]
PIZZA_NAMES = [(1, "Meatlovers"), (2, "Vegetarian")]
RECIPES = [(1, "1, 2, 3, 4, 5, 6, 8, 10"), (2, "4, 6, 7, 9, 11, 12")]
TOPPING_NAMES = ["Bacon", "BBQ Sauce", "Beef", "Cheese", "Chicken", "Mushrooms", "Onions",
                 "Pepperoni", "Peppers", "Salami", "Tomatoes", "Tomato Sauce"]
RATINGS = [(1, 3), (2, 5), (3, 3), (4, 1), (5, 5), (7, 3), (8, 4), (10, 3)]


def tables(spark: SparkSession) -> dict:
    """The sample rows as DataFrames with the raw tables' declared schemas."""
    def frame(name, rows):
        return spark.createDataFrame(rows, ddl(name))
    stamp = ts("2020-01-12 00:00:00")
    return {
        "purchases": frame("purchases", [(c, d(o), p) for c, o, p in PURCHASES]),
        "menu": frame("menu", MENU),
        "members": frame("members", [(c, d(j)) for c, j in MEMBERS]),
        "customer_orders": frame("customer_orders", [
            (o, c, p, e, x, ts(t), ts(t)) for o, c, p, e, x, t in ORDER_ITEMS]),
        "runner_orders": frame("runner_orders", [(*r, stamp) for r in RUNS]),
        "runners": frame("runners", [(r, d(t)) for r, t in RUNNERS]),
        "pizza_names": frame("pizza_names", PIZZA_NAMES),
        "pizza_recipes": frame("pizza_recipes", RECIPES),
        "pizza_toppings": frame("pizza_toppings", list(enumerate(TOPPING_NAMES, start=1))),
        "ratings": frame("ratings", [(o, r, stamp) for o, r in RATINGS]),
    }
