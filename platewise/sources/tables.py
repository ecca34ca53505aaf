"""Declared schemas of the raw restaurant and delivery tables, and typed reads.

Raw tables arrive as Parquet files named after the table inside one folder.
Every read selects exactly the declared columns and converts each to its
declared type with ``try_cast``: a value that cannot take the type becomes
NULL instead of failing the job.  When the stored type already matches,
Catalyst drops the cast, so filters still reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column name -> Spark SQL type, per raw table.
SCHEMAS: dict[str, dict[str, str]] = {
    "purchases": {"customer_id": "string", "order_date": "date", "product_id": "int"},
    "menu": {"product_id": "int", "product_name": "string", "price": "int"},
    "members": {"customer_id": "string", "join_date": "date"},
    "customer_orders": {
        "order_id": "bigint", "customer_id": "bigint", "pizza_id": "int",
        "exclusions": "string", "extras": "string",
        "order_time": "timestamp_ntz", "received_at": "timestamp_ntz",
    },
    "runner_orders": {
        "order_id": "bigint", "runner_id": "bigint", "pickup_time": "string",
        "distance": "string", "duration": "string", "cancellation": "string",
        "updated_at": "timestamp_ntz",
    },
    "ratings": {"order_id": "bigint", "rating": "int", "rated_at": "timestamp_ntz"},
    "runners": {"runner_id": "bigint", "registration_date": "date"},
    "pizza_names": {"pizza_id": "int", "pizza_name": "string"},
    "pizza_recipes": {"pizza_id": "int", "toppings": "string"},
    "pizza_toppings": {"topping_id": "int", "topping_name": "string"},
    "order_lines": {"order_id": "bigint", "line_no": "int", "pizza_id": "int", "exclusions": "string",
                    "extras": "string", "sent_at": "timestamp_ntz"},
    "status_receipts": {"order_id": "bigint", "updated_at": "timestamp_ntz", "received_at": "timestamp_ntz"},
}

LOYALTY_TABLES = ("purchases", "menu", "members")
DELIVERY_TABLES = ("customer_orders", "runner_orders", "ratings", "runners",
                   "pizza_names", "pizza_recipes", "pizza_toppings")


def ddl(name: str) -> str:
    """DDL string of a raw table's declared schema."""
    return ", ".join(f"{col} {typ}" for col, typ in SCHEMAS[name].items())


def typed(df: DataFrame, name: str) -> DataFrame:
    """Project ``df`` onto the declared columns of table ``name``, cast safely."""
    return df.select([F.col(c).try_cast(t).alias(c) for c, t in SCHEMAS[name].items()])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` from folder ``root`` with its declared types."""
    return typed(spark.read.parquet(table_path(root, name)), name)


class Tables:
    """Lazy accessor for the raw tables of one source folder.

    ``Tables(spark, root).purchases`` reads ``<root>/purchases.parquet``.
    Each access builds a new lazy DataFrame; nothing is read until an action.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
