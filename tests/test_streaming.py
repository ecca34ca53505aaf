"""Streaming jobs give the batch answer whatever the batch sizes and restarts."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from platewise.streaming import jobs
from tests.conftest import data_root

FEEDS = {"append_order_items": "customer_orders", "upsert_delivery_status": "runner_orders",
         "stream_courier_deliveries": "runner_orders", "stream_loyalty_points": "purchases",
         "stream_hourly_item_counts": "customer_orders"}


def split_feed(src_root: str, dst_root: str, name: str, parts: int) -> list[str]:
    """Cut a raw table into ``parts`` files in file (arrival) order."""
    table = pq.read_table(f"{src_root}/{name}.parquet")
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{dst_root}/{name}.parquet/part-{i:03d}.parquet"
        paths.append(path)
        pq.write_table(table.slice(i * step, step), path)
    return paths


def test_closed_hours_carry_their_final_on_time_count(spark):
    src = f"{data_root()}/sf0.01"
    work = tempfile.mkdtemp(prefix="platewise-feed-")
    os.makedirs(f"{work}/customer_orders.parquet")
    # The feed arrives in received_at order, as the order app sends it.
    split_feed(src, work, "customer_orders", 4)
    final = {r["window_start"]: r["items"]
             for r in jobs.stream_hourly_item_counts(spark, work, max_files_per_trigger=1)
             .collect()}
    closed = {r["window_start"]: r["items"]
              for r in jobs.closed_hourly_item_counts(spark, work).collect()}
    assert closed and len(closed) < len(final)
    assert all(final[w] == n for w, n in closed.items())


def test_an_order_dated_in_the_future_closes_no_hour(spark):
    """Made-up orders: hour 10 goes on arriving after an order dated 2030."""
    from datetime import datetime
    at = lambda hour, minute=0, day=1: datetime(2024, 1, day, hour, minute)
    feed = [[(at(10), at(10)), (datetime(2030, 1, 1), at(10, 1)), (None, at(10, 2))],
            [(at(10, 5), at(12, 59)), (at(11), at(13))],
            [(at(10, 6), at(13, 1)), (at(12), at(13, 2))],
            [(at(11, 9), at(13, 30)), (at(9), at(14, 1))]]
    work = tempfile.mkdtemp(prefix="platewise-feed-")
    os.makedirs(f"{work}/customer_orders.parquet")
    emitted = []
    for k, rows in enumerate(feed):  # the stream starts again for every file
        table = pa.table({"order_id": [1] * len(rows), "order_time": pa.array([r[0] for r in rows], pa.timestamp("us")),
                          "received_at": pa.array([r[1] for r in rows], pa.timestamp("us"))})
        pq.write_table(table, f"{work}/customer_orders.parquet/part-{k}.parquet")
        emitted.append(sorted((r["window_start"], r["items"]) for r in jobs.closed_hourly_item_counts(spark, work).collect()))
    assert emitted == [[], [], [(at(10), 2)], [(at(10), 2), (at(11), 2)]]
    totals = {r["window_start"]: (r["items"], r["late_items"]) for r in jobs.stream_hourly_item_counts(spark, work).collect()}
    assert totals == {at(9): (0, 1), at(10): (2, 1), at(11): (2, 0), at(12): (1, 0), datetime(2030, 1, 1): (1, 0)}
