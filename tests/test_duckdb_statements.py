"""Every query with a DuckDB statement must return the same rows as it."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import platewise.jobs
import platewise.plans.blocks
import platewise.streaming.jobs
from platewise.plans import expected_sql, expected_sql_names
from tests.compare import assert_same_rows, duckdb_result


def find_job(name: str):
    modules = [importlib.import_module(f"platewise.jobs.{info.name}")
               for info in pkgutil.iter_modules(platewise.jobs.__path__)]
    for module in [*modules, platewise.streaming.jobs, platewise.plans.blocks]:
        job = getattr(module, name, None)
        if callable(job):
            return job
    raise LookupError(name)


NAMES = expected_sql_names()


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_its_duckdb_statement(spark, name, folder):
    from tests.conftest import data_root
    root = f"{data_root()}/{folder}"
    sql = expected_sql(name)
    result = find_job(name)(spark, root)
    assert_same_rows(result, duckdb_result(root, sql))


# Queries whose result order is part of what they return.
ORDERED = ["volume_by_hour", "delivery_speed", "courier_success_rate", "order_item_labels",
           "order_item_labels_exclude", "delivery_report", "sort_rows", "top_k"]
