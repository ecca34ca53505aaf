"""Semantics that plausible Spark translations get wrong, on made-up rows."""

from __future__ import annotations

from datetime import date, datetime
from fractions import Fraction

from pyspark.sql import functions as F

from platewise.functions import cleaning as C
from platewise.functions.numeric import EXACT_DECIMAL, exact, exact_sum, tenths_half_up
from platewise.functions.timecalc import minute_boundaries, sunday_week
from platewise.plans import couriers, delivery_prep as prep, loyalty, orders
from platewise.sources.tables import ddl


def test_minutes_count_boundaries_and_ignore_the_session_time_zone(spark):
    rows = [(datetime(2020, 1, 4, 13, 23, 46), datetime(2020, 1, 4, 13, 53, 3), 30),
            (datetime(2023, 3, 12, 1, 59, 59), datetime(2023, 3, 12, 3, 0, 0), 61),
            (datetime(2023, 1, 1, 0, 0, 30), datetime(2022, 12, 31, 23, 59, 59), -1)]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz, want int")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [r[0] for r in df.select(minute_boundaries(F.col("a"), F.col("b"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [r[2] for r in rows]


def test_week_numbers_start_on_sunday_and_reach_54(spark):
    days = [date(2021, 1, 1), date(2021, 1, 2), date(2021, 1, 3), date(2000, 12, 31)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    assert [r[0] for r in df.select(sunday_week(F.col("d"))).collect()] == [1, 1, 2, 54]


def test_courier_text_never_raises(spark):
    rows = [("3 miles", "0", "NaN", "null"), ("12km ", "25 min", "", "2023-02-30 10:00:00"),
            (" 7.5 km", "18mins", "Customer Cancellation - late", "2023-01-05 16:31:35"),
            ("12.3km\n", " 25minutes ", None, None)]
    df = spark.createDataFrame(rows, "distance string, duration string, c string, p string")
    got = df.select(C.parse_distance(F.col("distance")), C.parse_duration(F.col("duration")),
                    C.clean_cancellation(F.col("c")), C.parse_pickup(F.col("p"))).collect()
    assert [tuple(r) for r in got] == [
        (None, 0, None, None), (12.0, None, None, None),
        (7.5, 18, "Customer Cancellation - late", datetime(2023, 1, 5, 16, 31, 35)),
        (None, 25, None, None)]


def test_zero_duration_gives_blank_speed(spark):
    co = spark.createDataFrame([(1, 7, 1, "", "", datetime(2023, 1, 1, 10), datetime(2023, 1, 1, 10))],
                               ddl("customer_orders"))
    ro = spark.createDataFrame([(1, 3, "2023-01-01 10:10:00", "4km", "0", None,
                                 datetime(2023, 1, 1, 11))], ddl("runner_orders"))
    row = couriers.delivery_speed(co, ro).first()
    assert row["avg_runner_speed_for_each_delivery"] == " km/h"


def test_success_rate_truncates(spark):
    ro = spark.createDataFrame([(1, 5, None, None, None, None, datetime(2023, 1, 1)),
                                (2, 5, None, None, None, "", datetime(2023, 1, 1)),
                                (3, 5, None, None, None, "Restaurant Cancellation",
                                 datetime(2023, 1, 1))], ddl("runner_orders"))
    assert [tuple(r) for r in couriers.courier_success_rate(ro).collect()] == [(5, 66)]


def test_rank_ties_share_a_rank_and_leave_gaps(spark):
    purchases = spark.createDataFrame(
        [("G", date(2021, 2, 1), 1), ("G", date(2021, 2, 1), 2), ("G", date(2021, 2, 3), 1),
         ("G", date(2021, 1, 1), 1), ("H", date(2021, 1, 1), 99)], ddl("purchases"))
    menu = spark.createDataFrame([(1, "sushi", 10), (2, "curry", 15)], ddl("menu"))
    members = spark.createDataFrame([("G", date(2021, 1, 15))], ddl("members"))
    rows = loyalty.member_rank_report(purchases, members, menu).collect()
    ranks = sorted(r["ranking"] for r in rows if r["member"] == "Y")
    assert ranks == [1, 1, 3]
    unknown = [r for r in rows if r["customer_id"] == "H"]
    assert len(unknown) == 1 and unknown[0]["product_name"] is None
    assert loyalty.customer_spend(purchases, menu).where("customer_id = 'H'").count() == 0


def test_best_seller_tie_goes_to_the_lower_id(spark):
    purchases = spark.createDataFrame([("G", date(2021, 1, 1), 2), ("G", date(2021, 1, 1), 1)],
                                      ddl("purchases"))
    menu = spark.createDataFrame([(1, "sushi", 10), (2, "curry", 15)], ddl("menu"))
    assert loyalty.best_seller(purchases, menu).first()["product_name"] == "sushi"


def test_promotion_stops_after_the_seventh_day(spark):
    purchases = spark.createDataFrame([("G", date(2021, 1, 8), 1), ("G", date(2021, 1, 9), 1)],
                                      ddl("purchases"))
    menu = spark.createDataFrame([(1, "sushi", 10)], ddl("menu"))
    members = spark.createDataFrame([("G", date(2021, 1, 1))], ddl("members"))
    got = loyalty.promo_points(purchases, members, menu, cutoff="2021-01-31").first()
    assert got["total_point"] == 20 + 10


def test_repeated_courier_rows_count_twice_in_the_join_form(spark):
    co = spark.createDataFrame([(1, 7, 1, "", "", datetime(2023, 1, 1), datetime(2023, 1, 1))],
                               ddl("customer_orders"))
    row = (1, 3, None, None, None, None, datetime(2023, 1, 1))
    ro = spark.createDataFrame([row, row], ddl("runner_orders"))
    names = spark.createDataFrame([(1, "Carnivora")], ddl("pizza_names"))
    assert orders.delivered_by_product_semi(co, ro, names).first()["deliver_count"] == 1
    assert orders.delivered_by_product_join(co, ro, names).first()["deliver_count"] == 2


def test_same_courier_and_times_count_once_per_courier_but_per_order_by_size(spark):
    t = datetime(2023, 1, 1, 10, 0, 0)
    co = spark.createDataFrame([(1, 7, 1, "", "", t, t), (2, 8, 1, "", "", t, t)],
                               ddl("customer_orders"))
    ro = spark.createDataFrame([(o, 3, "2023-01-01 10:20:00", "2", "9", None, t) for o in (1, 2)],
                               ddl("runner_orders"))
    assert [tuple(r) for r in couriers.avg_pickup_minutes(co, ro).collect()] == [(3, 20)]
    assert [tuple(r) for r in couriers.prep_time_by_order_size(co, ro).collect()] == [(1, 20)]


def test_record_ids_do_not_depend_on_partitioning(spark, sf0001):
    from platewise.sources.tables import read_table
    items = prep.clean_order_items(read_table(spark, sf0001, "customer_orders"))
    one = prep.number_order_items(items.coalesce(1))
    many = prep.number_order_items(items.repartition(7))
    key = ["order_id", "pizza_id", "exclusions", "extras", "customer_id", "order_time"]
    a = sorted(tuple(r) for r in one.select("record_id", *key).collect())
    b = sorted(tuple(r) for r in many.select("record_id", *key).collect())
    assert a == b and [r[0] for r in a] == list(range(1, len(a) + 1))


def test_empty_tables(spark):
    co = spark.createDataFrame([], ddl("customer_orders"))
    ro = spark.createDataFrame([], ddl("runner_orders"))
    assert orders.items_ordered(co).first()[0] == 0
    assert orders.largest_delivery(co, ro).first()[0] is None
    assert orders.volume_by_hour(co).count() == 0
    assert prep.number_order_items(prep.clean_order_items(co)).count() == 0


def test_rating_validation_accepts_exactly_one_copy(spark):
    t1, t2 = datetime(2023, 1, 2, 10), datetime(2023, 1, 3, 10)
    ratings = spark.createDataFrame(
        [(1, 4, t2), (1, 4, t2), (1, 5, t1), (1, 9, t2), (1, None, t2), (2, 3, t1),
         (7, 5, t1)], ddl("ratings"))
    items = spark.createDataFrame(
        [(o, 1, 1, "", "", t1, t1) for o in (1, 2)], ddl("customer_orders"))
    def key(r):
        return (r[0], r[1] or 0, r[2])

    got = sorted(((r["order_id"], r["rating"], r["status"])
                  for r in prep.validate_ratings(ratings, items).collect()), key=key)
    assert got == sorted([(1, 4, "accepted"), (1, 4, "superseded"), (1, 5, "superseded"),
                          (1, 9, "bad_rating"), (1, None, "bad_rating"), (2, 3, "accepted"),
                          (7, 5, "unknown_order")], key=key)


def test_record_ids_with_unevenly_spread_order_ids(spark):
    from platewise.operators.row_ids import assign_row_ids
    ids = [*range(1, 2001), *(10**12 + i for i in range(5)), 7, 7]
    df = spark.createDataFrame([(i, i % 3) for i in ids], "order_id bigint, k int")
    got = assign_row_ids(df, [F.col("order_id"), F.col("k")]).collect()
    by_id = sorted((r["record_id"], r["order_id"]) for r in got)
    assert [i for i, _ in by_id] == list(range(1, len(ids) + 1))
    assert [o for _, o in by_id] == sorted(ids)


def test_numbers_within_groups_of_any_partitioning(spark):
    from platewise.operators.row_ids import assign_row_ids
    keys = [None] * 3 + ["a"] * 500 + ["b"]  # one group holds nearly all rows
    rows = [(k, i) for i, k in enumerate(keys)]
    for parts in (1, 7):
        df = spark.createDataFrame(rows, "k string, i int").repartition(parts)
        got = assign_row_ids(df, [F.col("i").desc()], "slot", within=["k"], first=0).collect()
        assert {(r["k"], r["slot"], r["i"]) for r in got} == {
            (k, n, i) for k in {*keys}
            for n, i in enumerate(sorted((i for q, i in rows if q == k), reverse=True))}
    assert assign_row_ids(df.limit(0), [F.col("i")]).count() == 0


def test_utc_instant_ignores_the_session_time_zone(spark):
    from platewise.functions.timecalc import as_utc_instant
    df = spark.createDataFrame([(datetime(2023, 3, 12, 2, 30, 0),)], "t timestamp_ntz")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = df.select(F.unix_seconds(as_utc_instant(F.col("t")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == int((datetime(2023, 3, 12, 2, 30) - datetime(1970, 1, 1)).total_seconds())


def test_distances_keep_all_digits_in_speeds_means_and_pay(spark):
    """A distance of seven decimals, and one too long for 64 bits of micro-kilometres."""
    from decimal import Decimal
    from platewise.plans import couriers, pricing
    at = datetime(2024, 1, 1, 12)
    runs = spark.createDataFrame(
        [(1, 5, "2024-01-01 12:10:00", "3.1234567km", "10 minutes", None, at),
         (2, 5, "2024-01-01 12:10:00", "8000000000 km", "10", None, at),
         (3, 5, "2024-01-01 12:10:00", "0.0499999999999999km", "60", None, at)], ddl("runner_orders"))
    items = spark.createDataFrame([(k, 9, 1, None, None, at, at) for k in (1, 2, 3)], ddl("customer_orders"))
    ratings = spark.createDataFrame([(k, 5, at) for k in (1, 2, 3)], ddl("ratings"))
    speeds = {r["order_id"]: (r["distance"], r[-1]) for r in couriers.delivery_speed(items, runs).collect()}
    assert speeds == {1: (3.1234567, "18.7 km/h"), 2: (8e9, "48000000000 km/h"),
                      3: (0.0499999999999999, "0 km/h")}
    report = {r["order_id"]: r["average_speed"] for r in pricing.delivery_report(items, runs, ratings).collect()}
    assert report == {1: 18.7, 2: 48e9, 3: 0.0}
    few = runs.where("order_id != 2")
    for mean in (couriers.avg_distance_per_customer, couriers.avg_distance_per_order):
        assert mean(items, few).collect()[0]["avg_distance"] == 1.6  # 1.58672...
    base = spark.createDataFrame([(30,)], "money_earned bigint")
    got = pricing.net_profit(base, few).first()
    km = Decimal("3.1234567") + Decimal("0.0499999999999999")
    assert got["runner_paid"] == 1.0 and abs(got["money_left"] - float(30 - km * Decimal("0.3"))) < 1e-14


def test_large_lookup_fallback_names_lists_like_the_map(spark):
    from platewise.operators.broadcast import fits
    from platewise.operators.lists import with_list_names
    lookup = spark.createDataFrame([("1", "Anchovy"), ("4", "Mozzarella"), ("12", "Ham")],
                                   "id_text string, name string")
    combos = spark.createDataFrame(
        [("4, 1, x, 4", ""), ("", "12"), (" 12,1 ", "99, 4"), ("", "")],
        "exclusions string, extras string")
    lists = {"exclusions": "removed", "extras": "added"}
    as_map = with_list_names(combos, lists, lookup, max_lookup_rows=100)
    as_join = with_list_names(combos, lists, lookup, max_lookup_rows=0)
    assert not fits(lookup, 0) and fits(lookup, 3)

    def rows(df):
        return sorted((r["exclusions"], r["extras"], tuple(r["removed"]), tuple(r["added"]))
                      for r in df.collect())
    assert rows(as_map) == rows(as_join)
    assert ("4, 1, x, 4", "", ("Mozzarella", "Anchovy", "Mozzarella"), ()) in rows(as_join)


def test_weights_expand_to_exact_counts_across_chunks(spark):
    from platewise.operators.weights import WEIGHT, compact, expand
    df = spark.createDataFrame([("a", 2500), ("b", 1024), ("c", 1025), ("d", 1)],
                               f"k string, {WEIGHT} bigint")
    for spread in ((), ("k",)):
        got = dict(expand(df, spread=spread).groupBy("k").count().collect())
        assert got == {"a": 2500, "b": 1024, "c": 1025, "d": 1}
    round_trip = compact(expand(df), ["k"])
    assert sorted(tuple(r) for r in round_trip.collect()) == sorted(tuple(r) for r in df.collect())


def test_tenths_are_exact_for_small_and_large_numbers(spark):
    texts = ["0.05", "12.345", "999.999999999999999999", "1000", "1000.000000000000000001",
             "12345678901234567890.5", "0.000000000000000001"]
    rows = [(text, weight) for text in texts for weight in (1, 3, 7, 999_999)]
    df = spark.createDataFrame(rows, "text string, n bigint").withColumn("d", F.col("text").cast(EXACT_DECIMAL))
    total = exact_sum(exact(F.col("d")), F.col("n"))
    sums = df.groupBy("text").agg(total.whole.alias("whole"), total.fraction.alias("fraction"), F.sum("n").alias("n"))
    for r in sums.collect():
        assert Fraction(r.whole) + Fraction(r.fraction) == Fraction(r.text) * r.n
        assert r.fraction < 1000
    for r in df.select("text", "n", tenths_half_up(exact(F.col("d")), 60, F.col("n")).alias("tenths")).collect():
        assert r.tenths == (Fraction(r.text) * 600 / r.n + Fraction(1, 2)) // 1
