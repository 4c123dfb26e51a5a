"""Spark session defaults for the analytics jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on. Timestamps in the data carry no time zone, so
# the session is pinned to UTC; AQE coalesces small shuffles and splits skewed
# join partitions (one wholesale account can hold a large share of all lines).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Jobs write reliable checkpoints (ranked values, baskets, visits);
    # remove them once the data that uses them is released.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "tillroll", master: str | None = None,
                  conf: dict[str, str] | None = None,
                  checkpoint_folder: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above plus ``conf``.

    ``checkpoint_folder`` is where jobs store intermediate tables; on a cluster
    it must be on storage that the driver and all executors share.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    if checkpoint_folder:
        builder = builder.config("spark.checkpoint.dir", checkpoint_folder)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names shared storage. A folder already set on
    the SparkContext is kept; ``fallback`` is used only when neither is set
    (local runs).
    """
    current = spark.sparkContext.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if current and not configured:
        return current
    configured = configured or fallback
    if not configured:
        raise ValueError("spark.checkpoint.dir is not set and no fallback was given")
    if current is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def ship_by_value(module_name: str) -> None:
    """Serialise a module's functions by value inside Python UDFs.

    The forecast and inventory UDFs call helpers from their own modules; by
    value, executors need only NumPy and pandas, not this package installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
