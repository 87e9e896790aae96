"""Read-only access to a directory of tables, each stored as `NAME.parquet`."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from signalframe.schemas import SCHEMAS
from signalframe.session import configure_session


class Tables(Protocol):
    """Interface for reading tables by name, implemented by snapshots and stores."""

    def read(self, name: str) -> DataFrame: ...


class Snapshot:
    """Reads exported store tables, file tables and job inputs with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure_session(spark)
        self.folder = str(folder).rstrip("/")

    def location(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.location(name))
