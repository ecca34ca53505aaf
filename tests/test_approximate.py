"""Approximate queries stay within their error bounds of the exact answer."""

from __future__ import annotations

import math

import pytest

from platewise.jobs import delivery, loyalty
from tests.compare import duckdb_result
from tests.conftest import data_root

EXACT_ORDERS = """SELECT CAST(order_time AS DATE), COUNT(DISTINCT order_id) FROM customer_orders
WHERE order_time IS NOT NULL GROUP BY 1"""
EXACT_GUESTS = """SELECT date_trunc('month', order_date)::DATE, COUNT(DISTINCT customer_id) FROM purchases
WHERE order_date IS NOT NULL GROUP BY 1"""
DURATIONS = r"""SELECT runner_id, list(d ORDER BY d) FROM (
  SELECT runner_id, TRY_CAST(NULLIF(regexp_extract(trim(duration),
         '^([0-9]+) *(mins|minutes|minute)?$', 1), '') AS INTEGER) AS d
  FROM runner_orders WHERE cancellation IS NULL OR cancellation IN ('', 'null', 'NaN'))
WHERE d IS NOT NULL GROUP BY runner_id"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, exact_sql", [(delivery.approx_orders_per_day, EXACT_ORDERS),
                                            (loyalty.approx_guests_per_month, EXACT_GUESTS)])
def test_distinct_estimates_within_five_percent(spark, folder, job, exact_sql):
    root = f"{data_root()}/{folder}"
    exact = dict(duckdb_result(root, exact_sql)[1])
    got = {r[0]: r[1] for r in job(spark, root).collect()}
    assert set(got) == set(exact)
    for key, value in got.items():
        assert abs(value - exact[key]) <= 0.05 * exact[key], (key, value, exact[key])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duration_quantiles_within_one_percent_of_rank(spark, folder):
    root = f"{data_root()}/{folder}"
    exact = dict(duckdb_result(root, DURATIONS)[1])
    rows = delivery.approx_delivery_minutes_quantiles(spark, root).collect()
    assert {r["runner_id"] for r in rows} == set(exact)
    for r in rows:
        values = exact[r["runner_id"]]
        n = len(values)
        assert r["n"] == n
        slack = max(1, math.floor(0.01 * n))
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack, (q, got, target)
