"""Loaded tables and written reports: counts match, reruns change nothing."""

from __future__ import annotations

from platewise.functions import cleaning
from platewise.jobs import warehouse
from platewise.sources.store import read_saved
from platewise.sources.tables import DELIVERY_TABLES, read_table


def as_dict(df):
    return {r[0]: r[1] for r in df.collect()}


def test_load_delivery_tables_keeps_every_row_and_reruns_identically(spark, sf0001):
    first = as_dict(warehouse.load_delivery_tables(spark, sf0001))
    assert first == {n: read_table(spark, sf0001, n).count() for n in DELIVERY_TABLES}
    assert as_dict(warehouse.load_delivery_tables(spark, sf0001)) == first


def test_loyalty_reports_match_their_tables_and_rerun_identically(spark, sf0001):
    first = as_dict(warehouse.loyalty_reports(spark, sf0001))
    assert len(first) == 12
    database = warehouse.loyalty_database(sf0001)
    for name, count in first.items():
        assert read_saved(spark, database, name).count() == count
    assert as_dict(warehouse.loyalty_reports(spark, sf0001)) == first


def test_delivery_reports_parse_distances_once(spark, sf0001, monkeypatch):
    calls, parse = [], cleaning.distance_decimal
    monkeypatch.setattr(cleaning, "distance_decimal", lambda c: calls.append(c) or parse(c))
    counts = as_dict(warehouse.delivery_reports(spark, sf0001))
    assert len(calls) == 1
    assert counts["clean_deliveries"] == read_table(spark, sf0001, "runner_orders").count()
    assert counts["base_revenue"] == counts["net_profit"] == 1
