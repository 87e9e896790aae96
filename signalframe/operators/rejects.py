"""Common schema for quarantining invalid raw input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit


def to_rejected_rows(
    df: DataFrame,
    reason: Column,
    path: str = "path",
    line_no: Column | None = None,
    detail: Column | None = None,
) -> DataFrame:
    """Project rows onto the `rejected_files` schema. Without a `line_no`, the rejection applies to the whole file."""
    return df.select(
        col(path).alias("path"),
        lit(line_no).cast("int").alias("line_no"),
        reason.alias("reason"),
        lit(detail).cast("string").alias("detail"),
    )
