"""Streaming jobs: each drains its feed from where it stopped, then returns
the job's table as it stands after everything read so far."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.operators.broadcast import bounded_broadcast
from platewise.operators.latest import latest_per_key
from platewise.plans import delivery_prep as prep
from platewise.plans.loyalty import points_per_item
from platewise.session import source_tag
from platewise.sources.store import read_saved, save_table
from platewise.sources.tables import ddl, read_table
from platewise.streaming.batch_log import (BATCH, append_batch, read_deduplicated, read_log)
from platewise.streaming.feeds import feed, run_until_caught_up, stream_dir

# Minutes a row may reach the platform after its hour window closes.
ALLOWED_LATENESS_MINUTES = 120


def append_order_items(spark: SparkSession, root: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Append newly arrived ordered pizzas, cleaned, to the items table.

    Spark's file sink commits each batch's files with the batch id in its
    log, so a replayed batch is never appended twice and readers only see
    committed files.  Returns the items table.
    """
    base = stream_dir(spark, root, "order_items")
    data = f"{base}/table"
    items = prep.clean_order_items(feed(spark, root, "customer_orders", max_files_per_trigger),
                                   keep_received=True)
    writer = items.writeStream.format("parquet").option("path", data).outputMode("append")
    run_until_caught_up(writer, f"{base}/checkpoint")
    schema = ("order_id bigint, customer_id bigint, pizza_id int, exclusions string, "
              "extras string, order_time timestamp_ntz, received_at timestamp_ntz")
    try:
        return spark.read.schema(schema).parquet(data)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def _status_dirs(spark: SparkSession, root: str) -> tuple[str, str]:
    base = stream_dir(spark, root, "delivery_status")
    return f"{base}/updates", f"{base}/checkpoint"


def upsert_delivery_status(spark: SparkSession, root: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge the courier feed into the status table keyed by order_id.

    Each batch appends, per order, its best record by the status ordering.
    The status table is the best record per order over everything appended;
    taking a maximum is idempotent and order-independent, so late records
    never overwrite newer ones and replayed batches change nothing.  The
    merged table is stored in the catalog after each run.
    """
    updates, checkpoint = _status_dirs(spark, root)

    def merge(batch: DataFrame, batch_id: int) -> None:
        winners = latest_per_key(batch, ["order_id"], prep.STATUS_ORDER)
        append_batch(winners.select(*prep.RUN_COLUMNS), updates, batch_id)

    stream = feed(spark, root, "runner_orders", max_files_per_trigger)
    run_until_caught_up(stream.writeStream.foreachBatch(merge), checkpoint)
    merged = _compact_status(spark, root, updates)
    status = prep.status_from_raw(merged)
    return save_table(status, f"delivery_{source_tag(root)}", "delivery_status_live")


def _compact_status(spark: SparkSession, root: str, updates: str) -> DataFrame:
    """Merge the update batches not yet in the raw status snapshot into it.

    The snapshot keeps the raw best record per order (the merge ordering
    compares raw text) and, in a one-row table, the last batch id it covers;
    only later batch partitions of the log are read.  Taking the maximum is
    idempotent, so a batch merged twice changes nothing.
    """
    database = f"delivery_{source_tag(root)}"
    log = read_log(spark, updates, ddl("runner_orders"))
    newest = log.agg(F.max(BATCH)).first()[0]
    rows = log.drop(BATCH)
    if spark.catalog.tableExists(f"{database}.delivery_status_snapshot"):
        base = read_saved(spark, database, "delivery_status_snapshot")
        through = None
        # A run stopped between the two writes leaves no progress row; the
        # whole log is then merged again, which gives the same result.
        if spark.catalog.tableExists(f"{database}.delivery_status_progress"):
            through = read_saved(spark, database, "delivery_status_progress").first()["through"]
        if through is not None and newest is not None and newest <= through:
            return base
        fresh = log if through is None else log.where(F.col(BATCH) > through)
        rows = base.unionByName(fresh.drop(BATCH))
    snapshot = save_table(latest_per_key(rows, ["order_id"], prep.STATUS_ORDER)
                          .select(*prep.RUN_COLUMNS), database, "delivery_status_snapshot")
    save_table(spark.createDataFrame([(newest,)], "through bigint"), database,
               "delivery_status_progress")
    return snapshot


def stream_courier_deliveries(spark: SparkSession, root: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered and cancelled orders per courier on each order's current
    status, kept up to date from the courier feed.

    Counts are derived from the merged status table, so a newer record moves
    its order between couriers and outcomes, and nothing is counted twice.
    """
    status = upsert_delivery_status(spark, root, max_files_per_trigger)
    return status.groupBy("runner_id").agg(
        F.count(F.when(F.col("delivered"), 1)).alias("delivered_orders"),
        F.count(F.when(~F.col("delivered"), 1)).alias("cancelled_orders"))


def stream_loyalty_points(spark: SparkSession, root: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Guests' point balances maintained from the purchase feed.

    Each batch appends its per-guest point sums tagged with the batch id; a
    balance is the sum over distinct (batch, guest) rows.
    """
    base = stream_dir(spark, root, "loyalty_points")
    path = f"{base}/sums"
    menu = bounded_broadcast(read_table(spark, root, "menu"))

    def tally(batch: DataFrame, batch_id: int) -> None:
        pts = points_per_item(F.col("price"), F.col("product_id"))
        sums = (batch.join(menu, "product_id").groupBy("customer_id")
                .agg(F.sum(pts).cast("bigint").alias("points")))
        append_batch(sums, path, batch_id)

    stream = feed(spark, root, "purchases", max_files_per_trigger)
    run_until_caught_up(stream.writeStream.foreachBatch(tally), f"{base}/checkpoint")
    sums = read_deduplicated(spark, path, "customer_id string, points bigint", ["customer_id"])
    return sums.groupBy("customer_id").agg(F.sum("points").alias("total_points"))


def _hour_windows(orders: DataFrame, lateness_minutes: int) -> DataFrame:
    t = F.col("order_time")
    start = F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t),
                                 F.lit(0), F.lit(0))
    return (orders.where(t.isNotNull()).select(start.alias("window_start"), "received_at")
            .withColumn("_late", F.col("received_at") > _closes(lateness_minutes)))


def _closes(lateness_minutes: int) -> Column:
    """When an hour can't get on-time rows any more."""
    return F.col("window_start") + F.expr(f"INTERVAL {60 + lateness_minutes} MINUTES")


_TALLIES = "window_start timestamp_ntz, items bigint, late_items bigint, last_received timestamp_ntz"
_OPEN = "window_start timestamp_ntz, items bigint, clock timestamp_ntz"


def _close_hours(spark: SparkSession, base: str, batch_id: int, lateness_minutes: int) -> None:
    """After batch ``batch_id``, emit the hours that closed, and carry the open ones on.

    The clock is the latest arrival so far, so an order dated in the future closes
    nothing.  Each batch stores its open hours and, without an hour, the clock; the
    next one reads only those, not the batches before.
    """
    tallies = (read_deduplicated(spark, f"{base}/tallies", _TALLIES, ["window_start"])
               .where(F.col(BATCH) == batch_id))
    earlier = read_log(spark, f"{base}/open", _OPEN).where(F.col(BATCH) < batch_id)
    last = earlier.agg(F.max(BATCH)).first()[0]
    before = earlier.where(F.col(BATCH) == F.lit(last)).dropDuplicates(["window_start"]).drop(BATCH)
    time = lambda value: F.lit(None if value is None else value.isoformat(" ")).cast("timestamp_ntz")
    was = before.agg(F.max("clock")).first()[0]
    arrived = tallies.agg(F.max("last_received")).first()[0]
    now = max((t for t in (was, arrived) if t is not None), default=None)
    closes = _closes(lateness_minutes)
    new = tallies.where((F.col("items") > 0) & (time(was).isNull() | (closes >= time(was))))
    hours = (before.where("window_start is not null").select("window_start", "items")
             .unionByName(new.select("window_start", "items"))
             .groupBy("window_start").agg(F.sum("items").alias("items")))
    append_batch(hours.where(closes < time(now)), f"{base}/closed", batch_id)
    clock = spark.range(1).select(F.lit(None).cast("timestamp_ntz").alias("window_start"),
                                  F.lit(0).cast("bigint").alias("items"))
    still_open = hours.where(time(now).isNull() | (closes >= time(now))).unionByName(clock)
    append_batch(still_open.withColumn("clock", time(now)), f"{base}/open", batch_id)


def stream_hourly_item_counts(spark: SparkSession, root: str,
                              lateness_minutes: int = ALLOWED_LATENESS_MINUTES,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Pizzas per clock hour of order_time from the order feed; a row
    received more than ``lateness_minutes`` after its hour ended is counted apart.

    Every batch appends its on-time and late tallies; the returned table sums
    them, so it is exact whatever the batch sizes or restarts, and also covers hours
    not yet closed.  The feed comes in order of arrival, so an hour's on-time count
    is final, and emitted once, when a row arrives that was received after the hour
    closed.
    """
    base = stream_dir(spark, root, "hourly_item_counts")
    rows = _hour_windows(feed(spark, root, "customer_orders", max_files_per_trigger),
                         lateness_minutes)

    def tally(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("window_start").agg(
            F.count_if(~F.col("_late")).alias("items"), F.count_if(F.col("_late")).alias("late_items"),
            F.max("received_at").alias("last_received"))
        append_batch(counts, f"{base}/tallies", batch_id)
        _close_hours(batch.sparkSession, base, batch_id, lateness_minutes)

    run_until_caught_up(rows.writeStream.foreachBatch(tally), f"{base}/checkpoint")
    counts = read_deduplicated(spark, f"{base}/tallies", _TALLIES, ["window_start"])
    return counts.groupBy("window_start").agg(F.sum("items").alias("items"),
                                              F.sum("late_items").alias("late_items"))


def closed_hourly_item_counts(spark: SparkSession, root: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Hours the hourly stream has closed, with their final on-time count.

    Drains the order feed first (through ``stream_hourly_item_counts``), so
    the result covers everything that has arrived; hours whose closing time
    the stream has not yet passed are not listed.
    """
    stream_hourly_item_counts(spark, root, max_files_per_trigger=max_files_per_trigger)
    base = stream_dir(spark, root, "hourly_item_counts")
    return read_deduplicated(spark, f"{base}/closed", "window_start timestamp_ntz, items bigint",
                             ["window_start"]).drop(BATCH)
