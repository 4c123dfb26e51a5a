"""Checks returns while the feed arrives: had the customer bought that many by then?

Each micro-batch stores its new distinct lines, then the units moved per
customer, product and moment. Only the customer's products that the batch
touches and that were ever returned are summed up again, and only results dated
at or after their earliest new line are stored anew, so a late line corrects
what it affects. A replayed batch replaces what it wrote. A batch reads the
stored movements, which are narrow but grow with the feed, and shuffles only
those of the products it sums up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions import strip_blanks
from tillroll.streaming import feed

PRODUCT = ["customer_id", "stock_code"]
MOVES_SCHEMA = "customer_id STRING, stock_code STRING, invoice_date TIMESTAMP_NTZ, units BIGINT, returned BIGINT, batch_id BIGINT"


def _moves(lines: DataFrame) -> DataFrame:
    return (lines.withColumn("stock_code", strip_blanks("stock_code")).groupBy(*PRODUCT, "invoice_date")
            .agg(F.sum("quantity").alias("units"), F.sum(F.greatest(-F.col("quantity"), F.lit(0))).alias("returned")))


def checked_returns(moves: DataFrame) -> DataFrame:
    """For each moment with returned units: these, and the units left by then (``covered``: 0 or more)."""
    moments = moves.groupBy(*PRODUCT, "invoice_date").agg(F.sum("units").alias("units"), F.sum("returned").alias("units_returned"))
    so_far = Window.partitionBy(*PRODUCT).orderBy("invoice_date").rowsBetween(Window.unboundedPreceding, 0)
    return (moments.withColumn("units_left", F.sum("units").over(so_far)).where("units_returned > 0")
            .select(*PRODUCT, "invoice_date", "units_returned", "units_left", (F.col("units_left") >= 0).alias("covered")))


def returned_products(moves: DataFrame, batch_id: int) -> DataFrame:
    """Customers' products with movements in the batch and a return in any, with the earliest new moment (``since``)."""
    new = moves.where(F.col("batch_id") == batch_id).groupBy(*PRODUCT).agg(F.min("invoice_date").alias("since"))
    return new.join(moves.where("returned > 0").select(*PRODUCT), PRODUCT, "left_semi")


def _movements_of(products: DataFrame, moves: DataFrame) -> DataFrame:
    """Movements of the given products, and of the few others that share a hash with one.

    A batch has few returned products, so their hashes go to every task and the
    other movements are dropped where they are read.
    """
    hashes = products.select(F.xxhash64(*PRODUCT).alias("product")).distinct()
    return moves.join(F.broadcast(hashes), F.xxhash64(*PRODUCT) == F.col("product"), "left_semi")


def _check_batch(sink_dir: str):
    rows_dir, moves_dir, results_dir = (f"{sink_dir}/{name}" for name in ("rows", "moves", "checked"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = feed.store_new_rows(batch.where("customer_id IS NOT NULL"), batch_id, rows_dir)
        _moves(new).write.mode("overwrite").parquet(f"{moves_dir}/batch_id={batch_id}")
        stored = spark.read.schema(MOVES_SCHEMA).parquet(moves_dir).where(F.col("batch_id") <= batch_id)
        touched = returned_products(stored, batch_id).persist()
        results = checked_returns(_movements_of(touched, stored)).join(touched, PRODUCT)
        results.where("invoice_date >= since").drop("since").write.mode("overwrite").parquet(f"{results_dir}/batch_id={batch_id}")
        touched.unpersist()
    return apply


def live_return_check(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the check of every return current in ``sink_dir``; read it with ``read_checked_returns``.

    Lines without a customer don't count, and lines equal in all columns count once.
    """
    writer = (feed.read_feed_stream(spark, source_dir, max_files_per_trigger).writeStream
              .foreachBatch(_check_batch(sink_dir)).option("checkpointLocation", checkpoint_dir))
    return feed.run(writer, available_now)


def read_checked_returns(spark: SparkSession, sink_dir: str) -> DataFrame:
    """For each return the result that the latest batch stored."""
    values = F.struct("units_returned", "units_left", "covered")
    return (spark.read.parquet(f"{sink_dir}/checked").groupBy(*PRODUCT, "invoice_date")
            .agg(F.max_by(values, "batch_id").alias("newest")).select(*PRODUCT, "invoice_date", "newest.*"))


# Plain SQL for the final result, over the feed read as one table.
LIVE_RETURN_CHECK_SQL = """
WITH moments AS (
    SELECT customer_id, trim(stock_code, E' \\t\\n\\r') AS stock_code, invoice_date, sum(quantity) AS units,
           sum(greatest(-quantity, 0)) AS returned
    FROM (SELECT DISTINCT * FROM staging_transactions) WHERE customer_id IS NOT NULL GROUP BY ALL),
summed AS (
    SELECT *, sum(units) OVER (PARTITION BY customer_id, stock_code ORDER BY invoice_date) AS units_left FROM moments)
SELECT customer_id, stock_code, invoice_date, CAST(returned AS BIGINT) AS units_returned,
       CAST(units_left AS BIGINT) AS units_left, units_left >= 0 AS covered
FROM summed WHERE returned > 0
"""
