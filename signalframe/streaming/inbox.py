"""Streams of what lands in a folder, as Parquet files or as a raw tree, and replaying stored tables."""

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, pmod, sha2, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from signalframe.schemas import INPUT_TABLES, STORE_TABLES, to_ddl
from signalframe.session import run_in_parallel, new_scratch_dir
from signalframe.sources.delivery import FILE_NAME_PATTERNS, RawTree
from signalframe.sources.filesystem import HadoopFolder, temporary_tables
from signalframe.sources.store import SPENT, Store
from signalframe.sources.tree import ENTRY_SCHEMA, read_text_files

N_REPLAY_BATCHES = 3

# Spark would otherwise ignore a file whose time is more than a week behind the newest.
_FILE_SOURCE_OPTIONS = {
    "recursiveFileLookup": True,
    "maxFileAge": "36500d",
    "maxBytesPerTrigger": 1 << 40,
}


def read_inbox(spark: SparkSession, inbox: str, table: str) -> DataFrame:
    """The Parquet files that land under `inbox/table`, at any depth, as a stream with the table's schema."""
    reader = spark.readStream.schema(
        to_ddl({**STORE_TABLES, **INPUT_TABLES}[table])
    ).options(**_FILE_SOURCE_OPTIONS)
    return reader.parquet(f"{inbox}/{table}")


def process_new_files(
    job: Callable[..., DataStreamWriter], store: Store, location: str, *tables: str
) -> None:
    """Run a streaming job over the raw files that have landed under `location` since it last ran.

    Spark's own file source passes over empty files and names that begin with a dot or an underscore. So the
    executors list the dataset roots, and the stream reads the listings of new files, one stream for each of the
    file `tables`. A transfer must give a file its name only when it is complete.

    Of a listing that is done with, only digests of the paths are kept, since a path names its patient.
    """
    spark = store.spark
    folder = HadoopFolder(store.spark, store.stream_folder(f"{job.__name__}.tree"))
    digest = sha2("path", 256).alias("digest")
    own = f"listings/{uuid.uuid4().hex}"
    spent = {
        marker.rpartition("/")[0] for marker in folder.matching(f"listings/*/{SPENT}")
    }
    unfinished = [
        listing for listing in folder.matching("listings/*") if listing not in spent
    ]

    def digests_of(listings: list[str]) -> DataFrame:
        return (
            spark.read.schema(ENTRY_SCHEMA)
            .parquet(*(f"{folder.uri}/{name}" for name in listings))
            .select(digest)
        )

    def stream(table: str) -> DataFrame:
        listed = (
            spark.readStream.schema(ENTRY_SCHEMA)
            .options(**_FILE_SOURCE_OPTIONS)
            .parquet(f"{folder.uri}/listings")
        )
        files = listed.filter(col("path").rlike(FILE_NAME_PATTERNS[table]))
        return files if table == "signal_files" else read_text_files(files)

    folder.make("seen")
    with temporary_tables(spark):
        known = (
            spark.read.schema("digest string")
            .parquet(f"{folder.uri}/seen")
            .union(digests_of(unfinished))
        )
        files = RawTree.under(spark, location).files.select("*", digest)
        files.join(known, "digest", "anti").drop("digest").write.parquet(
            f"{folder.uri}/{own}"
        )
    job(*map(stream, tables), store).trigger(
        availableNow=True
    ).start().awaitTermination()
    if not (done := digests_of([*unfinished, own])).isEmpty():
        done.write.mode("append").parquet(f"{folder.uri}/seen")
    folder.remove(own)
    for listing in unfinished:
        folder.make(f"{listing}/{SPENT}")


def replay(
    job: Callable[..., DataStreamWriter],
    store: Store,
    n_arrivals: int = N_REPLAY_BATCHES,
    **tables: DataFrame,
) -> None:
    """Backfill a streaming job from whole tables. The job gets one stream per table, and the store.

    The rows land in `n_arrivals` deliveries, out of order. The job is stopped after each delivery and
    restarted from its checkpoint for the next, as under a schedule.
    """
    spark = store.spark
    folder = HadoopFolder(spark, new_scratch_dir(spark, "replay"))

    def stage(name: str) -> None:
        rows = tables[name]
        dealt = rows.select(
            "*", pmod(xxhash64(rows.columns[0]), n_arrivals).alias("arrival")
        )
        dealt.write.partitionBy("arrival").parquet(f"{folder.uri}/staged/{name}")
        folder.make(f"inbox/{name}")

    run_in_parallel(spark, *(partial(stage, name) for name in tables))
    streams = [
        read_inbox(spark, f"{folder.uri}/inbox", name).select(rows.columns)
        for name, rows in tables.items()
    ]
    writer = job(*streams, store).trigger(availableNow=True)
    for arrival in range(n_arrivals):
        for delivery in (f"{name}/arrival={arrival}" for name in tables):
            if folder.exists(f"staged/{delivery}"):
                folder.rename(f"staged/{delivery}", f"inbox/{delivery}")
        writer.start().awaitTermination()
    folder.remove("inbox")
