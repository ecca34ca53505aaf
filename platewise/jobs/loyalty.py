"""Loyalty-club jobs over the raw purchases, menu and members tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewise.plans import loyalty as plans
from platewise.session import source_tag
from platewise.sources.store import keep_rows, save_table
from platewise.sources.tables import Tables


def customer_spend(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return plans.customer_spend(t.purchases, t.menu)


def customer_visit_days(spark: SparkSession, root: str) -> DataFrame:
    return plans.customer_visit_days(Tables(spark, root).purchases)


def first_purchase(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return plans.first_purchase(t.purchases, t.menu)


def best_seller(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return plans.best_seller(t.purchases, t.menu)


def favourite_products(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return plans.favourite_products(t.purchases, t.menu)


def first_member_purchase(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return plans.first_member_purchase(t.purchases, t.members, t.menu)


def first_member_purchase_inclusive(spark: SparkSession, root: str) -> DataFrame:
    """Purchases on each member's first purchase day on or after joining."""
    t = Tables(spark, root)
    return plans.first_member_purchase(t.purchases, t.members, t.menu, inclusive=True)


def pre_member_purchases(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return plans.pre_member_purchases(t.purchases, t.members, t.menu)


def last_pre_member_purchase(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return plans.last_pre_member_purchase(t.purchases, t.members, t.menu)


def pre_member_spend(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return plans.pre_member_spend(t.purchases, t.members, t.menu)


def loyalty_points(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return plans.loyalty_points(t.purchases, t.menu)


def promo_points(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return plans.promo_points(t.purchases, t.members, t.menu)


def first_week_points(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return plans.first_week_points(t.purchases, t.members, t.menu)


def member_flag_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return plans.member_flag_report(t.purchases, t.members, t.menu)


def member_flag_report_all(spark: SparkSession, root: str) -> DataFrame:
    """Every guest's menu purchases, members or not, flagged 'Y' on or after joining."""
    t = Tables(spark, root)
    return plans.member_flag_report(t.purchases, t.members, t.menu, include_non_members=True)


def member_rank_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return plans.member_rank_report(t.purchases, t.members, t.menu)


def loyalty_customer_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return plans.loyalty_customer_summary(t.purchases, t.menu, t.members)


def approx_guests_per_month(spark: SparkSession, root: str) -> DataFrame:
    return plans.approx_guests_per_month(Tables(spark, root).purchases)


def guest_retention_by_join_month(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return plans.guest_retention_by_join_month(t.purchases, t.members)


def guest_master(spark: SparkSession, root: str) -> DataFrame:
    """One record per guest, kept as table ``guest_master``; ``guest_ids`` keeps the
    guest of every stored spelling of a card id."""
    t, database = Tables(spark, root), f"loyalty_{source_tag(root)}"
    ids = save_table(plans.guest_ids(t.purchases, t.members), database, "guest_ids")
    return save_table(plans.guest_master(ids), database, "guest_master")


def membership_effect(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return plans.membership_effect(t.purchases, t.members, t.menu)


def guest_segments(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return plans.guest_segments(keep_rows(plans.guest_figures(t.purchases, t.menu), "guest-figures"))
