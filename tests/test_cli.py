"""The command-line runner lists jobs, prints a result and stores one."""

from __future__ import annotations

import contextlib
import io

from platewise.__main__ import main
from platewise.sources.store import read_saved


def run(argv):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        main(argv)
    return out.getvalue()


def test_list_names_every_job_with_a_summary():
    lines = run(["--list"]).splitlines()
    names = {line.split()[0] for line in lines}
    assert {"customer_spend", "delivery_report", "upsert_delivery_status"} <= names
    assert all(len(line.split()) > 1 for line in lines)


def test_show_and_save(spark, sf0001):
    assert "total_amt" in run(["customer_spend", sf0001, "--show", "3"])
    run(["best_seller", sf0001, "--save", "cli_checks.best_seller"])
    assert read_saved(spark, "cli_checks", "best_seller").count() == 1
