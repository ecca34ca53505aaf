"""Ingredient reports: recipes, added and removed toppings, labels, usage.

Topping lists are counted from the distinct list strings first (with their
number of occurrences), so a table of billions of pizzas explodes only its
few thousand distinct lists.  Labels resolve names per row through a
size-checked lookup map, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions import cleaning as C
from platewise.functions.cleaning import list_pieces
from platewise.operators.broadcast import bounded_broadcast
from platewise.operators.lists import explode_list, with_list_names
from platewise.plans.delivery_prep import recipe_rows, topping_lookup

EXCLUSION_PREFIX = "Exclusion "
EXTRA_PREFIX = "Extra "


def standard_ingredients(pizza_names: DataFrame, pizza_recipes: DataFrame,
                         pizza_toppings: DataFrame) -> DataFrame:
    """Each product's recipe toppings joined by ', ' in recipe order."""
    rows = recipe_rows(pizza_recipes, pizza_toppings).join(bounded_broadcast(pizza_names),
                                                           "pizza_id")
    ordered = F.sort_array(F.collect_list(F.struct("pizza_id", "_pos", "topping_name")))
    return rows.groupBy("pizza_name").agg(
        F.array_join(F.transform(ordered, lambda s: s["topping_name"]), ", ")
        .alias("topping_name"))


def list_piece_counts(customer_orders: DataFrame, list_col: str,
                      pizza_toppings: DataFrame) -> DataFrame:
    """Matching pieces of a cleaned topping list over all ordered pizzas:
    one row per (topping_id, topping_name) with ``_count``."""
    lists = (customer_orders.groupBy(C.clean_list(F.col(list_col)).alias("_list"))
             .agg(F.count(F.lit(1)).alias("_n")))
    pieces = explode_list(lists, ["_n"], "_list", "id_text")
    return (pieces.join(bounded_broadcast(topping_lookup(pizza_toppings)), "id_text")
            .groupBy("topping_id", F.col("name").alias("topping_name"))
            .agg(F.sum("_n").alias("_count")))


def extra_frequency(customer_orders: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """How often each topping was added, cancelled orders included."""
    return list_piece_counts(customer_orders, "extras", pizza_toppings).withColumnRenamed(
        "_count", "most_add_extra")


def exclusion_frequency(customer_orders: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """How often each topping was removed, cancelled orders included."""
    return list_piece_counts(customer_orders, "exclusions", pizza_toppings).withColumnRenamed(
        "_count", "most_remove_exclusion")


def _top(counts: DataFrame, col: str) -> DataFrame:
    best = counts.agg(F.max(col).alias("_best"))
    return (counts.join(best, counts[col] == best["_best"])
            .select("topping_id", "topping_name", col))


def most_added_extra(customer_orders: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """Topping(s) added most often, ties kept."""
    return _top(extra_frequency(customer_orders, pizza_toppings), "most_add_extra")


def most_removed_exclusion(customer_orders: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """Topping(s) removed most often, ties kept."""
    return _top(exclusion_frequency(customer_orders, pizza_toppings), "most_remove_exclusion")


def _named_changes(numbered: DataFrame, pizza_toppings: DataFrame, sort_by: str | None = None) -> DataFrame:
    lookup = topping_lookup(pizza_toppings).select("id_text", "name")
    return with_list_names(numbered, {"exclusions": "_excluded", "extras": "_added"}, lookup,
                           sort_by=sort_by)


def _phrase(prefix: str, names) -> F.Column:
    return F.when(F.size(names) > 0, F.concat(F.lit(prefix), F.array_join(names, ", ")))


def change_phrases(numbered: DataFrame, pizza_toppings: DataFrame) -> DataFrame:
    """Distinct (record, phrase) pairs: 'Exclusion a, b' and 'Extra c'.

    Records are unique and the two phrase kinds differ in their prefix, so
    the pairs are distinct as produced; no extra shuffle is needed.
    """
    named = _named_changes(numbered, pizza_toppings)
    phrases = F.array(_phrase(EXCLUSION_PREFIX, F.col("_excluded")),
                      _phrase(EXTRA_PREFIX, F.col("_added")))
    return (named.select("record_id", F.explode(phrases).alias("record_options"))
            .where(F.col("record_options").isNotNull()))


def order_item_labels(numbered: DataFrame, pizza_names: DataFrame, pizza_toppings: DataFrame,
                      exclusion_prefix: str = EXCLUSION_PREFIX) -> DataFrame:
    """A label per numbered pizza of a named product:
    'name[ - Exclusion a, b][ - Extra c]', sorted by record_id."""
    named = _named_changes(numbered.join(bounded_broadcast(pizza_names), "pizza_id"),
                           pizza_toppings, sort_by="record_id")
    info = F.concat_ws(" - ", F.col("pizza_name"),
                       _phrase(exclusion_prefix, F.col("_excluded")),
                       _phrase(EXTRA_PREFIX, F.col("_added")))
    return named.select("record_id", "order_id", "customer_id", "pizza_id", "order_time",
                        info.alias("pizza_info"))


def kitchen_tickets(numbered: DataFrame, pizza_names: DataFrame, pizza_recipes: DataFrame,
                    pizza_toppings: DataFrame) -> DataFrame:
    """What goes on each numbered pizza of a named product: 'Basil, 2xFeta, Ham'.

    A topping has as many portions as its recipe entries less its removals (at
    least none) and its additions.  Toppings are in order of name, then id;
    pieces that aren't topping ids are skipped.  Portions are counted within the
    row, so pizzas aren't shuffled.
    """
    # The kitchen's toppings, by the text that lists hold.
    toppings = pizza_toppings.select(F.map_from_entries(F.collect_list(F.struct(
        F.col("topping_id").cast("string"), F.struct("topping_name", "topping_id"))))).scalar()
    known = lambda c: F.filter(F.transform(list_pieces(F.coalesce(c, F.lit(""))), lambda p: F.try_element_at(
        F.col("_toppings"), p)), lambda t: t.isNotNull())
    rows = (numbered.join(pizza_names, "pizza_id").join(pizza_recipes.select("pizza_id", "toppings"), "pizza_id", "left")
            .withColumn("_toppings", toppings)
            .select("record_id", "order_id", "pizza_name", known(F.col("toppings")).alias("_recipe"),
                    known(F.col("exclusions")).alias("_removed"), known(F.col("extras")).alias("_added")))
    count = lambda c, topping: F.size(F.filter(c, lambda t: t == topping))
    portions = F.transform(
        F.array_sort(F.array_distinct(F.concat("_recipe", "_added"))),
        lambda t: F.struct(t["topping_name"].alias("name"), (F.greatest(
            count("_recipe", t) - count("_removed", t), F.lit(0)) + count("_added", t)).alias("n")))
    text = F.transform(F.filter(portions, lambda p: p["n"] > 0), lambda p: F.when(
        p["n"] > 1, F.concat(p["n"].cast("string"), F.lit("x"), p["name"])).otherwise(p["name"]))
    return rows.select("record_id", "order_id", "pizza_name", F.array_join(text, ", ").alias("ingredients"))


def topping_usage(customer_orders: DataFrame, status: DataFrame, pizza_recipes: DataFrame,
                  pizza_toppings: DataFrame) -> DataFrame:
    """Portions of each topping in delivered pizzas: per pizza and topping,
    max(recipe entries - removals, 0) + additions.

    Delivered pizzas are first reduced to distinct (product, removals,
    additions) combinations with their counts; the per-topping arithmetic
    runs on those combinations only.
    """
    delivered = status.where(F.col("delivered")).select("order_id")
    combos = (customer_orders.join(delivered, "order_id", "left_semi")
              .groupBy("pizza_id",
                       C.clean_list(F.col("exclusions")).alias("exclusions"),
                       C.clean_list(F.col("extras")).alias("extras"))
              .agg(F.count(F.lit(1)).alias("_n")))
    key = ["pizza_id", "exclusions", "extras", "_n"]
    recipes = (recipe_rows(pizza_recipes, pizza_toppings).groupBy("pizza_id", "topping_id")
               .agg(F.count(F.lit(1)).alias("_r")))
    from_recipe = combos.join(recipes, "pizza_id").select(
        *key, F.col("topping_id").alias("id_text"), "_r",
        F.lit(0).cast("bigint").alias("_e"), F.lit(0).cast("bigint").alias("_x"))
    removed = explode_list(combos, key, "exclusions", "id_text").select(
        *key, "id_text", F.lit(0).cast("bigint").alias("_r"),
        F.lit(1).cast("bigint").alias("_e"), F.lit(0).cast("bigint").alias("_x"))
    added = explode_list(combos, key, "extras", "id_text").select(
        *key, "id_text", F.lit(0).cast("bigint").alias("_r"),
        F.lit(0).cast("bigint").alias("_e"), F.lit(1).cast("bigint").alias("_x"))
    per_combo = (from_recipe.unionByName(removed).unionByName(added)
                 .groupBy(*key, "id_text")
                 .agg(F.sum("_r").alias("_r"), F.sum("_e").alias("_e"), F.sum("_x").alias("_x")))
    portions = (F.greatest(F.col("_r") - F.col("_e"), F.lit(0)) + F.col("_x")) * F.col("_n")
    usage = (per_combo.join(bounded_broadcast(topping_lookup(pizza_toppings)), "id_text")
             .groupBy("topping_id", F.col("name").alias("topping_name"))
             .agg(F.sum(portions).alias("times_used")))
    return usage.where(F.col("times_used") > 0)


def recipe_feedback(customer_orders: DataFrame, pizza_names: DataFrame, pizza_recipes: DataFrame,
                    pizza_toppings: DataFrame) -> DataFrame:
    """Per named pizza and topping that is in its recipe or was ever changed on it:
    pizzas ordered, and those of them without and with more of the topping.

    A pizza counts once for a topping, however often its list repeats it.  Only the
    distinct pairs of lists of each pizza are split, with their number of pizzas.
    """
    lists = customer_orders.groupBy("pizza_id", C.clean_list(F.col("exclusions")).alias("exclusions"),
                                    C.clean_list(F.col("extras")).alias("extras")).agg(F.count("*").alias("_n"))
    zero = F.lit(0).cast("bigint")
    change = lambda c: F.explode(F.array_distinct(list_pieces(F.col(c)))).alias("id_text")
    in_recipe = recipe_rows(pizza_recipes, pizza_toppings).select(
        "pizza_id", F.col("topping_id").alias("id_text"), zero.alias("_removed"), zero.alias("_added"), F.lit(True).alias("_recipe"))
    removed = lists.select("pizza_id", change("exclusions"), F.col("_n"), zero, F.lit(False))
    added = lists.select("pizza_id", change("extras"), zero, F.col("_n"), F.lit(False))
    changes = in_recipe.union(removed).union(added).groupBy("pizza_id", "id_text").agg(
        F.bool_or("_recipe").alias("in_recipe"), F.sum("_removed").alias("removed"), F.sum("_added").alias("added"))
    pizzas = lists.groupBy("pizza_id").agg(F.sum("_n").alias("_pizzas"))
    return (changes.join(bounded_broadcast(topping_lookup(pizza_toppings)), "id_text")
            .join(bounded_broadcast(pizza_names), "pizza_id").join(pizzas, "pizza_id", "left")
            .select("pizza_id", "pizza_name", "topping_id", F.col("name").alias("topping_name"), "in_recipe",
                    F.coalesce("_pizzas", zero).alias("pizzas"), "removed", "added"))
