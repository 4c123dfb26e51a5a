"""Declared schemas of the warehouse tables and a reader that applies them.

A warehouse is either a folder holding one Parquet dataset per table
(``<root>/<name>.parquet``) or, when ``root`` is None, the session catalog.
Reading with a declared schema keeps column types stable whatever the files
say, and lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    # Raw invoice lines as they land, one row per line, in load order.
    "staging_transactions": (
        "invoice STRING, stock_code STRING, description STRING, quantity INT, "
        "invoice_date TIMESTAMP_NTZ, price DOUBLE, customer_id STRING, country STRING, "
        "loaded_at TIMESTAMP_NTZ"
    ),
    # Loaded sales lines keyed by surrogate keys.
    "fact_sales": (
        "sales_key BIGINT, customer_key BIGINT, product_key BIGINT, store_key BIGINT, "
        "date_key DATE, quantity INT, unit_price DECIMAL(12,2), is_return BOOLEAN, "
        "invoice STRING"
    ),
    "dim_customer": "customer_key BIGINT, customer_id STRING",
    "dim_product": "product_key BIGINT, stock_code STRING, description STRING",
    "dim_store": "store_key BIGINT, country STRING",
    "dim_date": "date_key DATE",
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str | None, name: str) -> DataFrame:
    """Read warehouse table ``name`` from ``root`` (or the catalog if None)."""
    if root is None:
        df = spark.table(name)
        if name in SCHEMAS:
            df = df.select([f"`{f.name}`" for f in schema_of(name).fields])
        return df
    if name in SCHEMAS:
        return spark.read.schema(schema_of(name)).parquet(table_path(root, name))
    return spark.read.parquet(table_path(root, name))
