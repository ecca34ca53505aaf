"""Every job plans as Spark operators only: no Python row evaluation, no
Cartesian product and no nested-loop join."""

from __future__ import annotations

import contextlib
import importlib
import inspect
import io
import pkgutil

import pytest

import platewise.jobs
import platewise.plans.blocks
import platewise.streaming.jobs

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def all_jobs():
    modules = [importlib.import_module(f"platewise.jobs.{info.name}")
               for info in pkgutil.iter_modules(platewise.jobs.__path__)]
    modules += [platewise.streaming.jobs, platewise.plans.blocks]
    for module in modules:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "root"] \
                    and not name.startswith("_"):
                yield pytest.param(fn, id=name)


@pytest.mark.parametrize("job", list(all_jobs()))
def test_plan_uses_spark_operators_only(spark, sf0001, job):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        job(spark, sf0001).explain(mode="formatted")
    plan = out.getvalue()
    assert plan.strip()
    for node in FORBIDDEN:
        assert node not in plan, node
