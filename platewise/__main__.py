"""Run one platewise job from the command line.

    python -m platewise --list
    python -m platewise JOB ROOT [--show N] [--save DATABASE.TABLE]

ROOT is the folder of raw Parquet tables.  Under spark-submit, the cluster's
master and settings apply; otherwise a local session is started.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

JOB_MODULES = ("platewise.jobs.loyalty", "platewise.jobs.delivery", "platewise.jobs.warehouse",
               "platewise.streaming.jobs")


def available_jobs() -> dict:
    jobs = {}
    for name in JOB_MODULES:
        module = importlib.import_module(name)
        for job, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == name and params[:2] == ["spark", "root"] \
                    and not job.startswith("_"):
                jobs[job] = fn
    return jobs


def summary(job: str, fn) -> str:
    """First docstring line of the job, or of the analysis it runs."""
    doc = inspect.getdoc(fn)
    if not doc:
        for plan in ("loyalty", "delivery_prep", "orders", "couriers", "ingredients", "pricing"):
            target = getattr(importlib.import_module(f"platewise.plans.{plan}"), job, None)
            if target is not None and target.__doc__:
                doc = inspect.getdoc(target)
                break
    return (doc or "").splitlines()[0] if doc else ""


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="platewise", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--save", help="store the result as DATABASE.TABLE instead")
    parser.add_argument("--large-scale", action="store_true",
                        help="apply the settings for multi-terabyte inputs")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(jobs.items()):
            print(f"{name:36s} {summary(name, fn)}")
        return
    if args.job not in jobs or not args.root:
        parser.error("give a job name from --list and the folder of raw tables")

    from platewise.session import build_session
    from platewise.sources.store import save_table

    spark = build_session(f"platewise-{args.job}", large_scale=args.large_scale)
    result = jobs[args.job](spark, args.root)
    if args.save:
        database, table = args.save.split(".", 1)
        save_table(result, database, table)
        print(f"saved {args.save}")
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
