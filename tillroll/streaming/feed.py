"""Streaming ingestion of the raw feed: deduplicated landing and live daily totals.

The feed lands as Parquet files in a folder, in load order. Both jobs read
that folder as a file stream with the feed's declared schema, keep progress
in a checkpoint folder (so a restarted query resumes after the last committed
micro-batch) and can be run continuously or, with ``available_now``, over
whatever has landed and then stop.

Repeated deliveries are identical in every column, ``loaded_at`` included. A
micro-batch is therefore compared with the stored rows of the load days it
touches, and with nothing else: no row is dropped for arriving late or out of
order, and no state grows with the stream. Everything a micro-batch stores lies
in partitions of its own, one per month it touches, so a batch that is replayed
after a failure replaces what it wrote before. Rows are sorted by day, so days
are found through the statistics of the Parquet files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.sources.tables import SCHEMAS, schema_of

FEED_COLUMNS = ["invoice", "stock_code", "description", "quantity", "invoice_date", "price",
                "customer_id", "country", "loaded_at"]


def read_feed_stream(spark: SparkSession, source_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema_of("staging_transactions"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _existing(spark: SparkSession, paths: list[str]) -> list[str]:
    """The paths that exist, checked through the Hadoop file system API."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        if path.getFileSystem(conf).exists(path):
            out.append(p)
    return out


def _month_of(day: str) -> str:
    return day.replace("_day", "_month").replace("_date", "_month")


def _stored(spark: SparkSession, folder: str, schema: str, day: str, days: list) -> DataFrame:
    """Stored rows of the given days; only the partitions of their months are listed."""
    month = _month_of(day)
    schema = f"{schema}, {day} DATE, {month} DATE, batch_id BIGINT"
    months = sorted({d.replace(day=1) for d in days})
    paths = _existing(spark, [f"{folder}/{month}={m.isoformat()}" for m in months])
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", folder).parquet(*paths).where(F.col(day).isin(days))


def _store(rows: DataFrame, folder: str, day: str, batch_id: int) -> None:
    """Write a batch's rows to its own partitions; large months are split over several tasks."""
    month = _month_of(day)
    (rows.withColumn(month, F.trunc(day, "month")).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .hint("rebalance", month).sortWithinPartitions(month, day)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(month, "batch_id").parquet(folder))


def store_new_rows(batch: DataFrame, batch_id: int, folder: str) -> DataFrame:
    """Store the rows of a batch that no earlier batch stored, and return them as stored."""
    spark = batch.sparkSession
    dated = batch.select(*FEED_COLUMNS, F.to_date("loaded_at").alias("load_day"))
    # Bounded by the calendar.
    days = [row["load_day"] for row in dated.select("load_day").distinct().collect()]
    earlier = (_stored(spark, folder, SCHEMAS["staging_transactions"], "load_day", days)
               .where(F.col("batch_id") < batch_id).select(*FEED_COLUMNS, "load_day"))
    # Set difference treats NULLs as equal and returns each row once.
    _store(dated.subtract(earlier), folder, "load_day", batch_id)
    return (_stored(spark, folder, SCHEMAS["staging_transactions"], "load_day", days)
            .where(F.col("batch_id") == batch_id).select(*FEED_COLUMNS))


def run(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_feed_dedup(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                      max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Store each distinct feed row once under ``sink_dir``, in partitions by load month and batch.

    Read the result with ``read_distinct_feed``.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        store_new_rows(batch, batch_id, sink_dir)

    writer = (read_feed_stream(spark, source_dir, max_files_per_trigger).writeStream
              .foreachBatch(apply).option("checkpointLocation", checkpoint_dir))
    return run(writer, available_now)


def read_distinct_feed(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The rows that ``stream_feed_dedup`` stored."""
    schema = f"{SCHEMAS['staging_transactions']}, load_day DATE, load_month DATE, batch_id BIGINT"
    return spark.read.schema(schema).parquet(sink_dir).select(*FEED_COLUMNS)


def counted_sales(stream: DataFrame) -> DataFrame:
    """Sale lines that count towards revenue: digit invoices, positive quantity."""
    return stream.filter(F.col("invoice").rlike("^[0-9]") & (F.col("quantity") > 0))


def _partials(rows: DataFrame) -> DataFrame:
    return (rows.groupBy(F.to_date("invoice_date").alias("sale_date"), "invoice")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("units"),
                 F.sum(F.col("quantity") * F.col("price")).alias("revenue")))


def daily_totals(partials: DataFrame) -> DataFrame:
    """Per sale day: distinct invoices, lines, units and revenue."""
    return (partials.groupBy("sale_date")
            .agg(F.count_distinct("invoice").alias("invoices"),
                 F.sum("lines").cast("bigint").alias("lines"),
                 F.sum("units").cast("bigint").alias("units"),
                 F.sum("revenue").alias("revenue")))


PARTIALS_SCHEMA = "invoice STRING, lines BIGINT, units BIGINT, revenue DOUBLE"


def _upsert_batch(sink_dir: str):
    rows_dir, partials_dir, totals_dir = (f"{sink_dir}/{name}" for name in ("rows", "partials", "daily"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        partials = _partials(store_new_rows(counted_sales(batch), batch_id, rows_dir)).persist()
        sale_days = [row["sale_date"] for row in partials.select("sale_date").distinct().collect()]
        if sale_days:
            _store(partials, partials_dir, "sale_date", batch_id)
            touched = _stored(spark, partials_dir, PARTIALS_SCHEMA, "sale_date", sale_days)
            # One row per touched day, in one small file.
            (daily_totals(touched.where(F.col("batch_id") <= batch_id)).coalesce(1)
             .write.mode("overwrite").parquet(f"{totals_dir}/batch_id={batch_id}"))
        partials.unpersist()
    return apply


def live_daily_revenue(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Running sales totals per invoice day, kept in ``sink_dir/daily``.

    The new distinct sale lines of each micro-batch are stored, then reduced to
    one partial row per day and invoice, in partitions by month and batch. The
    totals of the days that the batch touched are computed again from their
    partials and stored as the newest. An invoice spread over several batches counts once,
    a late line updates its own day, and a replayed batch replaces its own
    partials.
    """
    writer = (read_feed_stream(spark, source_dir, max_files_per_trigger).writeStream
              .foreachBatch(_upsert_batch(sink_dir)).option("checkpointLocation", checkpoint_dir))
    return run(writer, available_now)


def read_daily_totals(spark: SparkSession, sink_dir: str) -> DataFrame:
    """For each sale day the totals that the latest batch which touched it stored."""
    values = F.struct("invoices", "lines", "units", "revenue")
    return (spark.read.parquet(f"{sink_dir}/daily").groupBy("sale_date")
            .agg(F.max_by(values, "batch_id").alias("newest")).select("sale_date", "newest.*"))


# Plain SQL for the final results, over the feed read as one table.
STREAM_FEED_DEDUP_SQL = "SELECT DISTINCT * FROM staging_transactions"

LIVE_DAILY_REVENUE_SQL = """
SELECT CAST(invoice_date AS DATE) AS sale_date, count(DISTINCT invoice) AS invoices, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS units, sum(quantity * price) AS revenue
FROM (SELECT DISTINCT * FROM staging_transactions)
WHERE regexp_matches(invoice, '^[0-9]') AND quantity > 0
GROUP BY 1
"""
