"""Table access shared by the job modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources import read_table


def tables(spark: SparkSession, warehouse: str | None, *names: str) -> list[DataFrame]:
    return [read_table(spark, warehouse, n) for n in names]
