"""Restaurant loyalty-club reports over purchases, the menu and enrolments.

Purchases are a bag: identical rows are separate items and all count.  Guest
ids are compared exactly as stored.  The menu is a small lookup table and is
broadcast after a size check.  Reports that pair purchases with enrolments
first compact purchases to one weighted row per (guest, day, product), so a
guest holding a large share of all purchases cannot overload one task; the
per-guest windows then run over at most (days x products) rows per guest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.operators.broadcast import bounded_broadcast
from platewise.operators.weights import WEIGHT, compact, expand

# Points per currency unit, and the bonus product that earns them doubled.
POINTS_RATE = 10
BONUS_PRODUCT_ID = 1
BONUS_MULTIPLIER = 2
# Promotion: purchases up to this many days after joining count double.
PROMO_DAYS = 7
PROMO_MULTIPLIER = 2
# Last day counted by the promotion reports (end of the data's first January).
PROMO_CUTOFF = "2023-01-31"

PAIR_COLUMNS = ["customer_id", "join_date", "order_date", "product_id", "product_name"]
FLAG_COLUMNS = ["customer_id", "order_date", "product_name", "price", "member"]


def with_menu(purchases: DataFrame, menu: DataFrame, how: str = "inner") -> DataFrame:
    """Purchases with their menu row; ``inner`` drops NULL and unknown products."""
    return purchases.join(bounded_broadcast(menu), "product_id", how)


def compact_purchases(purchases: DataFrame) -> DataFrame:
    """One row per (guest, day, product) with the number of purchases as weight."""
    return compact(purchases, ["customer_id", "order_date", "product_id"])


def member_pairs(purchases: DataFrame, members: DataFrame, menu: DataFrame,
                 how: str = "inner") -> DataFrame:
    """Weighted pairs of each purchase on the menu with each enrolment of its guest.

    A guest enrolled twice, or an enrolment sent twice, pairs every purchase
    with each of its rows.  ``how='left'`` keeps guests never enrolled, with a
    NULL join_date.
    """
    matched = with_menu(compact_purchases(purchases), menu)
    return _pair_weighted(matched, members, how)


def _pair_weighted(matched: DataFrame, members: DataFrame, how: str) -> DataFrame:
    """Join weighted purchases with enrolments compacted to distinct
    (guest, join date) with their count; the pair weight is the product, so
    repeated enrolments never multiply rows inside the join."""
    enrolments = compact(members, ["customer_id", "join_date"], "_m")
    pairs = matched.join(enrolments, "customer_id", how)
    return (pairs.withColumn(WEIGHT, F.col(WEIGHT) * F.coalesce(F.col("_m"), F.lit(1)))
            .drop("_m"))


def member_flag(order_date: Column, join_date: Column) -> Column:
    """'Y' for a purchase on or after joining, else 'N' (also for NULL dates)."""
    return F.when(order_date >= join_date, F.lit("Y")).otherwise(F.lit("N"))


def points_per_item(price: Column, product_id: Column, rate: int = POINTS_RATE,
                    bonus_product_id: int = BONUS_PRODUCT_ID,
                    multiplier: int = BONUS_MULTIPLIER) -> Column:
    return price * F.when(product_id == bonus_product_id, rate * multiplier).otherwise(rate)


def _keep_extreme_day(pairs: DataFrame, latest: bool) -> DataFrame:
    """Pairs on each guest's earliest (or latest) order_date among its pairs."""
    w = Window.partitionBy("customer_id")
    edge = F.max("order_date").over(w) if latest else F.min("order_date").over(w)
    return pairs.withColumn("_edge", edge).where(F.col("order_date") == F.col("_edge"))


def _expanded_pairs(pairs: DataFrame) -> DataFrame:
    return expand(pairs.select(*PAIR_COLUMNS, WEIGHT),
                  spread=["customer_id", "order_date", "product_id"]).select(*PAIR_COLUMNS)


def customer_spend(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Total price of each guest's purchases of menu items."""
    return (with_menu(purchases, menu).groupBy("customer_id")
            .agg(F.sum("price").cast("bigint").alias("total_amt")))


def customer_visit_days(purchases: DataFrame) -> DataFrame:
    """Distinct purchase days per guest (NULL dates not counted)."""
    return purchases.groupBy("customer_id").agg(
        F.count_distinct("order_date").alias("count_vst"))


def first_purchase(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Distinct menu item names each guest bought on their first purchase day."""
    items = (with_menu(purchases.where(F.col("order_date").isNotNull()), menu)
             .select("customer_id", "order_date", "product_name").distinct())
    return _keep_extreme_day(items, latest=False).select(
        "customer_id", "order_date", "product_name")


def best_seller(purchases: DataFrame, menu: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` most bought products by id; ties go to the lower product_id."""
    counts = (with_menu(purchases, menu).groupBy("product_id", "product_name")
              .agg(F.count(F.lit(1)).alias("most_purchase")))
    return (counts.orderBy(F.desc("most_purchase"), F.asc("product_id")).limit(k)
            .select("product_name", "most_purchase"))


def favourite_products(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Each guest's most bought item names (products sharing a name count
    together), ties kept."""
    counts = (with_menu(purchases, menu).groupBy("customer_id", "product_name")
              .agg(F.count(F.lit(1)).alias("count_purchase")))
    top = F.max("count_purchase").over(Window.partitionBy("customer_id"))
    return (counts.withColumn("_top", top).where(F.col("count_purchase") == F.col("_top"))
            .select("customer_id", "product_name", "count_purchase"))


def first_member_purchase(purchases: DataFrame, members: DataFrame, menu: DataFrame,
                          inclusive: bool = False) -> DataFrame:
    """Purchases on each member's first purchase day strictly after joining.

    ``inclusive=True`` counts the join day itself as after joining.
    """
    after = (F.col("order_date") >= F.col("join_date")) if inclusive \
        else (F.col("order_date") > F.col("join_date"))
    pairs = member_pairs(purchases, members, menu).where(after)
    return _expanded_pairs(_keep_extreme_day(pairs, latest=False))


def pre_member_purchases(purchases: DataFrame, members: DataFrame,
                         menu: DataFrame) -> DataFrame:
    """Every purchase a member made strictly before joining, one row per pair."""
    pairs = member_pairs(purchases, members, menu).where(
        F.col("order_date") < F.col("join_date"))
    return _expanded_pairs(pairs)


def last_pre_member_purchase(purchases: DataFrame, members: DataFrame,
                             menu: DataFrame) -> DataFrame:
    """Purchases on each member's last purchase day before joining, ties kept."""
    pairs = member_pairs(purchases, members, menu).where(
        F.col("order_date") < F.col("join_date"))
    return _expanded_pairs(_keep_extreme_day(pairs, latest=True))


def pre_member_spend(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Number of items and amount spent by each member before joining."""
    pairs = member_pairs(purchases, members, menu).where(
        F.col("order_date") < F.col("join_date"))
    return pairs.groupBy("customer_id").agg(
        F.sum(WEIGHT).cast("bigint").alias("total_items"),
        F.sum(F.col(WEIGHT) * F.col("price")).cast("bigint").alias("amount_spent"))


def loyalty_points(purchases: DataFrame, menu: DataFrame, rate: int = POINTS_RATE,
                   bonus_product_id: int = BONUS_PRODUCT_ID,
                   multiplier: int = BONUS_MULTIPLIER) -> DataFrame:
    """Points of every guest: ``rate`` per currency unit, bonus product multiplied."""
    pts = points_per_item(F.col("price"), F.col("product_id"), rate, bonus_product_id,
                          multiplier)
    return (with_menu(purchases, menu).groupBy("customer_id")
            .agg(F.sum(pts).cast("bigint").alias("total_points")))


def promo_points(purchases: DataFrame, members: DataFrame, menu: DataFrame,
                 days: int = PROMO_DAYS, multiplier: int = PROMO_MULTIPLIER,
                 cutoff: str = PROMO_CUTOFF) -> DataFrame:
    """Members' points up to ``cutoff``: price doubled when the purchase is at
    most ``days`` days after joining (so every earlier purchase doubles too),
    else the plain price; no rate and no bonus product."""
    pairs = (member_pairs(purchases, members, menu)
             .where((F.col("order_date") <= F.lit(cutoff).cast("date"))
                    & F.col("join_date").isNotNull()))
    gap = F.datediff("order_date", "join_date")
    pts = F.col("price") * F.when(gap <= days, multiplier).otherwise(1) * F.col(WEIGHT)
    return pairs.groupBy("customer_id").agg(F.sum(pts).cast("bigint").alias("total_point"))


def first_week_points(purchases: DataFrame, members: DataFrame, menu: DataFrame,
                      cutoff: str = PROMO_CUTOFF, rate: int = POINTS_RATE,
                      bonus_product_id: int = BONUS_PRODUCT_ID,
                      multiplier: int = BONUS_MULTIPLIER, days: int = PROMO_DAYS) -> DataFrame:
    """Members' points up to ``cutoff``: every item counts ``multiplier`` times
    the rate in the first ``days`` days from joining (join day included),
    otherwise the standard loyalty rules apply."""
    pairs = (member_pairs(purchases, members, menu)
             .where((F.col("order_date") <= F.lit(cutoff).cast("date"))
                    & F.col("join_date").isNotNull()))
    gap = F.datediff("order_date", "join_date")
    standard = points_per_item(F.col("price"), F.col("product_id"), rate,
                               bonus_product_id, multiplier)
    pts = F.when((gap >= 0) & (gap < days), F.col("price") * rate * multiplier) \
        .otherwise(standard) * F.col(WEIGHT)
    return pairs.groupBy("customer_id").agg(F.sum(pts).cast("bigint").alias("total_point"))


def member_flag_report(purchases: DataFrame, members: DataFrame, menu: DataFrame,
                       include_non_members: bool = False) -> DataFrame:
    """Each purchase of a menu item paired with its guest's enrolments, flagged
    'Y' on or after joining.  ``include_non_members=True`` keeps guests never
    enrolled, flagged 'N'."""
    pairs = member_pairs(purchases, members, menu,
                         how="left" if include_non_members else "inner")
    flagged = pairs.withColumn("member", member_flag(F.col("order_date"), F.col("join_date")))
    return expand(flagged.select(*FLAG_COLUMNS, WEIGHT),
                  spread=["customer_id", "order_date", "product_name"]).select(*FLAG_COLUMNS)


def member_rank_report(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Every purchase with its member flag and, for 'Y' rows, the rank of its
    day among the guest's 'Y' rows (ties share a rank, gaps follow)."""
    rows = (_pair_weighted(with_menu(compact_purchases(purchases), menu, how="left"),
                           members, "left")
            .withColumn("member", member_flag(F.col("order_date"), F.col("join_date"))))
    # Rank = 1 + number of the guest's 'Y' purchases on strictly earlier days.
    day = F.datediff(F.col("order_date"), F.lit("1970-01-01").cast("date"))
    earlier = (Window.partitionBy("customer_id", "member").orderBy(day)
               .rangeBetween(Window.unboundedPreceding, -1))
    ranking = F.coalesce(F.sum(WEIGHT).over(earlier), F.lit(0)) + 1
    ranked = rows.withColumn(
        "ranking", F.when(F.col("member") == "Y", ranking.cast("int")))
    cols = [*FLAG_COLUMNS, "ranking"]
    return expand(ranked.select(*cols, WEIGHT),
                  spread=["customer_id", "order_date", "product_name"]).select(*cols)


def loyalty_customer_summary(purchases: DataFrame, menu: DataFrame, members: DataFrame,
                             rate: int = POINTS_RATE,
                             bonus_product_id: int = BONUS_PRODUCT_ID,
                             multiplier: int = BONUS_MULTIPLIER) -> DataFrame:
    """One row per guest: spend, points, visit days, first purchase day, and
    club membership with the earliest join date."""
    priced = with_menu(purchases, menu.select("product_id", "price"), how="left")
    pts = points_per_item(F.col("price"), F.col("product_id"), rate, bonus_product_id,
                          multiplier)
    per_guest = priced.groupBy("customer_id").agg(
        F.coalesce(F.sum("price"), F.lit(0)).cast("bigint").alias("total_amt"),
        F.coalesce(F.sum(pts), F.lit(0)).cast("bigint").alias("total_points"),
        F.count_distinct("order_date").alias("count_vst"),
        F.min("order_date").alias("first_order_date"))
    enrolled = members.groupBy("customer_id").agg(
        F.min("join_date").alias("join_date"), F.lit(True).alias("_enrolled"))
    return (per_guest.join(enrolled, "customer_id", "left")
            .select("customer_id", "total_amt", "total_points", "count_vst",
                    "first_order_date", "join_date",
                    F.coalesce(F.col("_enrolled"), F.lit(False)).alias("is_member")))


def approx_guests_per_month(purchases: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct guests per calendar month (HyperLogLog++, relative
    standard deviation ``rsd``)."""
    return (purchases.where(F.col("order_date").isNotNull())
            .groupBy(F.trunc("order_date", "month").alias("month_start"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double")
                 .alias("approx_guests")))


def guest_retention_by_join_month(purchases: DataFrame, members: DataFrame,
                                  windows: tuple[int, ...] = (30, 60, 90)) -> DataFrame:
    """Per month of joining the club: members, and members who bought again
    within each of ``windows`` days after their first join date.

    Purchases are reduced to distinct (guest, day) before the join, so a
    guest's rows are bounded by the number of days.
    """
    joined = (members.where(F.col("join_date").isNotNull()).groupBy("customer_id")
              .agg(F.min("join_date").alias("join_date")))
    days = purchases.where(F.col("order_date").isNotNull()).select(
        "customer_id", "order_date").distinct()
    first_return = (joined.join(days, "customer_id")
                    .where(F.col("order_date") > F.col("join_date"))
                    .groupBy("customer_id")
                    .agg(F.min(F.datediff("order_date", "join_date")).alias("_gap")))
    per_member = joined.join(first_return, "customer_id", "left")
    return per_member.groupBy(F.trunc("join_date", "month").alias("join_month")).agg(
        F.count(F.lit(1)).alias("members"),
        *[F.count(F.when(F.col("_gap") <= w, 1)).alias(f"returned_{w}") for w in windows])


def guest_ids(purchases: DataFrame, members: DataFrame) -> DataFrame:
    """Every stored customer_id with its ``guest_id``, the id without outer blanks
    and in upper case, and what the tables say about that spelling."""
    bought = purchases.groupBy("customer_id").agg(
        F.count("*").alias("purchases"), F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"))
    joined = members.groupBy("customer_id").agg(F.min("join_date").alias("join_date")).withColumn("is_member", F.lit(True))
    return bought.join(joined, "customer_id", "full").select(
        "customer_id", F.upper(F.trim("customer_id")).alias("guest_id"), F.coalesce("purchases", F.lit(0)).alias("purchases"),
        "first_order_date", "last_order_date", "join_date", F.coalesce("is_member", F.lit(False)).alias("is_member"))


def guest_master(ids: DataFrame) -> DataFrame:
    """One row per guest from the spellings that ``guest_ids`` found."""
    return ids.groupBy("guest_id").agg(
        F.count("*").alias("stored_ids"), F.sum("purchases").alias("purchases"),
        F.min("first_order_date").alias("first_order_date"), F.max("last_order_date").alias("last_order_date"),
        F.min("join_date").alias("join_date"), F.bool_or("is_member").alias("is_member"))


def membership_effect(purchases: DataFrame, members: DataFrame, menu: DataFrame, days: int = 90) -> DataFrame:
    """Per month of joining: members, and their visits and spend in the ``days`` days
    before and after, the join day being the first one after.

    Only guests for whom both spans lie in the recorded period count, those who
    bought nothing included.  Purchases are summed per guest and day before the join,
    so a guest with very many of them has few rows there.
    """
    joined = guest_master(guest_ids(purchases, members)).select("guest_id", "join_date").where("join_date is not null")
    joined = joined.where((F.date_sub("join_date", days) >= purchases.agg(F.min("order_date")).scalar())
                          & (F.date_add("join_date", days - 1) <= purchases.agg(F.max("order_date")).scalar()))
    bought = purchases.where("order_date is not null").groupBy(
        F.upper(F.trim("customer_id")).alias("guest_id"), "order_date", "product_id").agg(F.count("*").alias("_n"))
    visits = with_menu(bought, menu, "left").groupBy("guest_id", "order_date").agg(
        F.sum(F.col("_n") * F.coalesce("price", F.lit(0))).alias("_spend"))
    since = F.datediff("order_date", "join_date")
    before, after = since.between(-days, -1), since.between(0, days - 1)
    spend = lambda when: F.coalesce(F.sum(F.when(when, F.col("_spend"))), F.lit(0))
    return (joined.join(visits, "guest_id", "left")
            .groupBy(F.trunc("join_date", "month").alias("join_month"))
            .agg(F.count_distinct("guest_id").alias("members"),
                 F.count_if(before).alias("visits_before"), F.count_if(after).alias("visits_after"),
                 spend(before).alias("spend_before"), spend(after).alias("spend_after")))


def guest_figures(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Per guest with a dated purchase: last visit, number of visit days, and spend."""
    bought = purchases.where("order_date is not null").groupBy(
        F.upper(F.trim("customer_id")).alias("guest_id"), "order_date", "product_id").agg(F.count("*").alias("_n"))
    spend = F.sum(F.col("_n") * F.coalesce("price", F.lit(0)))
    days = with_menu(bought, menu, "left").groupBy("guest_id", "order_date").agg(spend.alias("_spend"))
    return days.groupBy("guest_id").agg(F.max("order_date").alias("last_visit"), F.count("*").alias("visits"),
                                        F.sum("_spend").alias("spend"))


def guest_segments(figures: DataFrame, steps: int = 5) -> DataFrame:
    """Guests with a score from 1 to ``steps`` for how recently, how often and how
    much they buy: 1 plus how many ``steps``-ths of the guests have a lower figure.

    Guests are counted per value of a figure, and running sums over those counts
    give the values at which the score rises.  Every guest is then scored in its own
    row, so equal figures get equal scores and guests are never ranked in one task.
    """
    scores = {"recency_score": F.unix_date("last_visit"), "frequency_score": F.col("visits"), "spend_score": F.col("spend")}
    values = figures.select(F.posexplode(F.array(*[c.cast("bigint") for c in scores.values()])).alias("_figure", "_value"))
    counts = values.groupBy("_figure", "_value").agg(F.count("*").alias("_n"))
    lower = Window.partitionBy("_figure").orderBy("_value").rowsBetween(Window.unboundedPreceding, -1)
    reached = counts.withColumn("_lower", F.coalesce(F.sum("_n").over(lower), F.lit(0)))
    total = figures.agg(F.count("*")).scalar()
    bounds = reached.groupBy().agg(F.array(*[F.array(*[
        F.min(F.when((F.col("_figure") == k) & (F.col("_lower") * steps >= total * step), F.col("_value")))
        for step in range(1, steps)]) for k in range(len(scores))])).scalar()
    rise = lambda k, value: F.size(F.filter(F.col("_bounds")[k], lambda bound: value >= bound))
    return figures.withColumn("_bounds", bounds).select(
        *figures.columns, *[(rise(k, c.cast("bigint")) + 1).alias(name) for k, (name, c) in enumerate(scores.items())])
