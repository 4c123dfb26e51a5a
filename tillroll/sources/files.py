"""Headered CSV files with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


# Text comes back as it was: blanks at its ends, quotes, backslashes, line
# breaks, and empty strings apart from NULLs, which are written as \\N.
CSV_FORMAT = {"header": True, "nullValue": "\\N", "escape": '"', "lineSep": "\n", "dateFormat": "yyyy-MM-dd",
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv(df: DataFrame, path: str, order_by: list | None = None) -> str:
    """Write ``df`` as headered CSV under ``path`` (a folder of part files).

    When ``order_by`` is given the rows are range-partitioned and sorted so the
    part files, read in name order, list the rows in that order.
    """
    if order_by:
        df = df.orderBy(*order_by)
    df.write.mode("overwrite").options(**CSV_FORMAT).csv(path)
    return path


def read_csv(spark: SparkSession, path: str | list[str], schema: StructType | str) -> DataFrame:
    """Read a headered CSV with a declared schema; a missing path is an error.

    Malformed rows fail the read (FAILFAST) instead of becoming NULLs.
    """
    return (spark.read.schema(schema).options(**CSV_FORMAT).option("multiLine", True)
            .option("mode", "FAILFAST").csv(path))
