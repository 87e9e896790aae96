"""Expose a store's tables as SQL views.

A table's directory also contains deleted, overwritten and uncommitted rows, so it must not be read directly. Each
view covers exactly the folders listed in the manifest. Partition pruning still applies through the views, so a query
that filters on patient, state or type reads only the matching files. The views are read-only.
"""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from signalframe.sources.store import Store, Table


class ViewBackedStore(Store):
    """A store that registers its tables as temporary views in its session, replacing any views of the same name.

    The views are refreshed on every commit made through this instance. Reopen the store to see commits from other
    jobs.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._show_changed({})

    def _publish(self, tables: dict[str, Table], properties: dict[str, Any]) -> None:
        previous_tables = self._tables
        super()._publish(tables, properties)
        self._show_changed(previous_tables)

    def _show_changed(self, previous_tables: dict[str, Table]) -> None:
        for name, table in self._tables.items():
            if table != previous_tables.get(name):
                self.read(name).createOrReplaceTempView(name)


def query_store(
    spark: SparkSession,
    location: str,
    sql: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a Spark SQL query against the store's current snapshot, binding `parameters` to its `:name` markers.

    The query runs in an isolated session with a copy of the caller's config, so it neither sees nor replaces the
    caller's views, and queries on different stores can run concurrently.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    ViewBackedStore.open(session, location)
    return session.sql(sql, dict(parameters) if parameters else None)
