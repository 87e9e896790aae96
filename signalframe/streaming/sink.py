"""Exactly-once writes from a stream into the store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from signalframe.sources.filesystem import temporary_tables
from signalframe.sources.store import Change, Store


def write_stream_to_store(
    stream: DataFrame,
    store: Store,
    name: str,
    apply: Callable[[DataFrame, Change], object],
    prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> DataStreamWriter:
    """Return a writer that commits each micro-batch as one store change, then cleans up its scratch tables.

    The batch ID is committed with the change, so batches that Spark replays after a restart are skipped.
    The checkpoint is kept in the store, so resetting the store also resets the stream.

    `prepare` runs first and its result is passed to `apply`. It may commit its own changes if they are idempotent.
    """
    last_batch_key = f"last_batch.{name}"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > store.properties.get(last_batch_key, -1):
            with temporary_tables(store.spark):
                prepared = prepare(batch)
                with store.change() as change:
                    apply(prepared, change)
                    change.properties[last_batch_key] = batch_id

    return stream.writeStream.option(
        "checkpointLocation", store.stream_folder(name)
    ).foreachBatch(commit_batch)
