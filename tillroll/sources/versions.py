"""Publishing many tables at once.

Readers of a warehouse must never see some tables of today and some of
yesterday. Every rebuild therefore goes to a folder of its own, and one last
write names that folder as the current version. Until then, and after a run
that stopped halfway, readers keep the version before.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

PUBLISHED_SCHEMA = "version STRING, published_at TIMESTAMP"


def new_version() -> str:
    """A name that no other run uses; later names sort last."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def published_versions(spark: SparkSession, root: str) -> DataFrame:
    """All versions published under ``root``; no rows before the first."""
    try:
        return spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{root.rstrip('/')}/published")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], PUBLISHED_SCHEMA)


def publish(spark: SparkSession, root: str, version: str) -> None:
    """Make ``version`` the current one. The single row is in one file, which appears whole or not at all."""
    now = dt.datetime.now(dt.timezone.utc)
    (spark.createDataFrame([(version, now)], PUBLISHED_SCHEMA).coalesce(1)
     .write.mode("append").parquet(f"{root.rstrip('/')}/published"))


def current_folder(spark: SparkSession, root: str) -> str | None:
    """Folder of the version published last, or None."""
    latest = published_versions(spark, root).orderBy("published_at", "version", ascending=False).first()
    return latest and f"{root.rstrip('/')}/{latest.version}"
