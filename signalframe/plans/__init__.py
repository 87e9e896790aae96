"""End-to-end pipelines for every job. Each plan takes a SparkSession and a snapshot folder and returns a DataFrame.

The snapshot is read-only, and its chunks come from legacy loaders, with 64 values each.
Plans write all output to a new directory under `spark.checkpoint.dir`.
Each module has a companion `_sql` module with equivalent DuckDB queries, which the tests use as a reference.
"""

from collections.abc import Iterable, Sequence

from signalframe.jobs.maintenance import import_tables
from signalframe.operators.legacy import LEGACY_PAYLOAD_WIDTH
from signalframe.schemas import BY_PATIENT_STATE_TYPE
from signalframe.session import new_scratch_dir
from signalframe.sources.snapshot import Snapshot
from signalframe.sources.store import Store


def working_store(
    snapshot: Snapshot,
    copy: Iterable[str] = (),
    layout: Sequence[str] = BY_PATIENT_STATE_TYPE,
) -> Store:
    """Create a store in a scratch directory, seeded with the snapshot tables listed in `copy`."""
    store = Store.create(
        snapshot.spark, new_scratch_dir(snapshot.spark, "store"), layout
    )
    if copy:
        import_tables(store, snapshot, copy, LEGACY_PAYLOAD_WIDTH)
    return store
