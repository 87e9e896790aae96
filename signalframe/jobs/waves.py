"""Load recordings in *waves* (batches), so that an interruption or a corrupt file loses only minutes of work.

A load is planned once, from catalog rows. Recordings are then decoded and committed wave by wave, ordered by patient
and time, so that a fault is detected before any recording it disqualifies is committed. Waves are pipelined to keep
the cluster busy: the next one is already running while the current one finishes and commits.

A reload replaces each patient atomically, even if the patient spans many waves. Such waves are *held*: they are staged
durably and survive an interruption, but stay invisible to readers until the patient's last wave swaps them all in for
the old chunks.
"""

import math
import time
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from functools import reduce
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when, xxhash64

from signalframe.functions import div
from signalframe.jobs.settings import record_load
from signalframe.joins import join_lookup
from signalframe.operators.blocks import (
    TASK_BYTES,
    to_pieces,
    create_failure_accumulator,
    join_signal_files,
)
from signalframe.operators.recordings import SignalSettings
from signalframe.operators.signals import can_broadcast, decode_chunks, plan_chunks
from signalframe.schemas import SIDE_TABLES
from signalframe.session import run_in_parallel, create_local_df, submit
from signalframe.sources.filesystem import scratch_table
from signalframe.sources.pruning import build_in_filter, sift
from signalframe.sources.store import HELD, Change, Store, WriteResult

# Target duration of a wave from start to commit, and the minimum number of waves for a load of any size.
WAVE_SEC = 180
MIN_WAVES = 4

# Waves are built from slices of whole recordings. The driver collects at most twice this many slices.
_MAX_SLICES = 10_000
_INDEXED_VERSION = "loaded_samples_version"
_RELOAD = "unfinished_reload"


@dataclass(frozen=True)
class Wave:
    """A batch of slices, `first` to `last` inclusive, with `n_bytes` of signal and the chunk numbers in `chunks`.

    `is_open` is true if the wave ends partway through a patient that is being replaced.
    """

    first: int
    last: int
    n_bytes: int
    chunks: range
    is_open: bool = False
    is_last: bool = False

    def __add__(self, other: "Wave") -> "Wave":
        chunks = range(self.chunks.start, other.chunks.stop)
        return replace(
            other, first=self.first, n_bytes=self.n_bytes + other.n_bytes, chunks=chunks
        )

    def holds(self) -> Column:
        return col("slice").between(self.first, self.last)


class WaveSizer:
    """Sets the next wave's budget of raw bytes: `wave_bytes` if given, otherwise from the last wave's throughput.

    The adaptive budget covers at least one task per core, unless that would result in fewer than `min_waves` waves.
    """

    def __init__(
        self,
        total_bytes: int,
        n_cores: int,
        wave_bytes: int | None = None,
        min_waves: int = MIN_WAVES,
    ):
        if wave_bytes is not None and wave_bytes < 1:
            raise ValueError(f"a wave needs at least one byte, not {wave_bytes}")
        self._most = wave_bytes or max(math.ceil(total_bytes / min_waves), 1)
        self.allowance = self._least = wave_bytes or min(
            n_cores * TASK_BYTES, self._most
        )
        self.slice_bytes = max(
            wave_bytes or min(TASK_BYTES, self._most), total_bytes // _MAX_SLICES
        )

    def note(self, wave: Wave, seconds: float) -> None:
        self.allowance = min(
            max(wave.n_bytes * WAVE_SEC / seconds, self._least), self._most
        )

    def take(self, slices: deque[Wave]) -> Wave:
        """Pop the next wave from `slices`, ending on a patient boundary if one is within the budget."""
        candidates = [slices[0]]
        for next_slice in islice(slices, 1, None):
            if candidates[-1].n_bytes + next_slice.n_bytes > max(
                self.allowance, candidates[-1].n_bytes
            ):
                break
            candidates.append(candidates[-1] + next_slice)
        wave = next(
            (wave for wave in reversed(candidates) if not wave.is_open), candidates[-1]
        )
        while slices and slices[0].last <= wave.last:
            slices.popleft()
        return replace(wave, is_last=not slices)


@dataclass(frozen=True)
class DecodedWave:
    """A wave's staged, uncommitted chunks (`written`) and the ids of recordings that were not fully read (`failed`)."""

    written: WriteResult
    failed: list[int]


class StoredRecordings:
    """Index of the recordings that have chunks. The chunk table is scanned only if it was modified outside a load."""

    key, held = "sample_id", ()

    def __init__(self, store: Store):
        self._store = store
        self._is_stale = store.properties.get(_INDEXED_VERSION, 0) < store.changed_in(
            "data_chunks"
        )
        self._index = store.read("loaded_samples")
        if self._is_stale:
            self._index = scratch_table(
                store.read("data_chunks").select(*self._index.columns).distinct()
            )
        self.ids = self._index.select(self.key).distinct()

    def save(self, change: Change) -> None:
        """Persist the index if it was rebuilt and mark it as current, so that the next load can skip the scan."""
        if self._is_stale:
            change.replace("loaded_samples", self._index)
        change.properties[_INDEXED_VERSION], self._is_stale = (
            self._store.version + 1,
            False,
        )

    def record(self, change: Change, recordings: DataFrame) -> None:
        self.save(change)
        change.append(
            "loaded_samples", recordings.filter(_is_loaded() & (col("n_chunks") > 0))
        )


class ResumableReload:
    """Replaces existing chunks that match the incoming recordings on `key`, in the wave that commits those recordings.

    An interrupted reload resumes if the store, the settings and all rows of `fingerprint_inputs` are unchanged.
    Otherwise it restarts, because the chunks it has already replaced or staged (`held`) may be stale.
    """

    def __init__(
        self,
        store: Store,
        key: str,
        settings: SignalSettings,
        fingerprint_inputs: Sequence[DataFrame],
    ):
        self.key, self._store = key, store
        checksum_actions = (
            df.select(F.sum(xxhash64("*").cast("decimal(38)"))).first
            for df in fingerprint_inputs
        )
        self._fingerprint = repr(
            [
                key,
                settings,
                *(row[0] for row in run_in_parallel(store.spark, *checksum_actions)),
            ]
        )
        *saved_state, after_id = store.properties.get(_RELOAD, [None])
        self._goes_on = saved_state == [self._fingerprint, store.version]
        self._after_id = after_id if self._goes_on else store.max_id("data_chunks")
        held_waves = store.properties.get(HELD, {}).values() if self._goes_on else ()
        self.held = [
            DecodedWave(WriteResult(**wave["written"]), wave["failed"])
            for wave in held_waves
        ]
        self._held_patient = next((wave["patient_id"] for wave in held_waves), None)

    def remaining(self, validated_df: DataFrame) -> DataFrame:
        """Return the recordings not yet committed, flagging those fully staged in a held wave with `is_held`."""
        if not self._goes_on:
            return validated_df
        if self.held:
            staged_ids = scratch_table(
                reduce(
                    DataFrame.union, map(self._whole_recordings, self.held)
                ).distinct()
            )
            remaining_df = validated_df.filter(col("patient_id") >= self._held_patient)
            return scratch_table(
                remaining_df.join(
                    staged_ids.withColumn("is_held", lit(True)), "sample_id", "left"
                )
            )
        committed_keys = (
            self._store.read("data_chunks")
            .filter(col("id") > self._after_id)
            .select(self.key)
            .distinct()
        )
        return scratch_table(
            join_lookup(
                validated_df, committed_keys, self.key, "anti", spread_by="sample_id"
            )
        )

    def record(self, change: Change, recordings: DataFrame) -> None:
        change.delete("data_chunks", recordings.select(self.key))
        self._note_progress(change)

    def hold(
        self,
        change: Change,
        recordings: DataFrame,
        decoded_waves: Sequence[DecodedWave],
    ) -> None:
        """Checkpoint the waves decoded so far for the single patient in `recordings`, without modifying any table."""
        patient = recordings.select("patient_id").first().asDict()
        change.properties[HELD] = {
            wave.written.part: asdict(wave) | patient for wave in decoded_waves
        }
        self._note_progress(change)

    def _note_progress(self, change: Change) -> None:
        change.properties[_RELOAD] = [
            self._fingerprint,
            self._store.version + 1,
            self._after_id,
        ]

    def _whole_recordings(self, wave: DecodedWave) -> DataFrame:
        chunks = self._store.read_staged("data_chunks", wave.written)
        return chunks.select("sample_id").filter(
            ~build_in_filter("sample_id", wave.failed)
        )


class SignalLoad:
    """Loads into a store the recordings in `validated_df` whose `status` is `ok` according to `assign_status`.

    `earlier` determines how existing chunks are handled: `StoredRecordings` keeps them, `ResumableReload` replaces them.

    If a recording fails during reading, it gets the fault `unreadable` and all statuses are recomputed. Staged chunks
    of recordings that are no longer `ok` are excluded from the commit. Nothing is decoded twice.
    """

    def __init__(
        self,
        store: Store,
        validated_df: DataFrame,
        assign_status: Callable[[DataFrame], DataFrame],
        signal_files: DataFrame,
        seizures: DataFrame,
        settings: SignalSettings,
        earlier: StoredRecordings | ResumableReload,
    ):
        self._store = store
        self._assess = assign_status
        self._files = signal_files
        self._settings = settings
        self._last_id = max(
            [
                store.max_id("data_chunks"),
                *(wave.written.highest_id for wave in earlier.held),
            ]
        )
        self._earlier = earlier
        self._any_unreadable = False
        self._had_report = store.has_files("load_report")
        self._unpublished = list(earlier.held)
        self._next_slice = 0
        needs_decoding = (
            _is_loaded() & isnull("is_held") if earlier.held else _is_loaded()
        )
        self._recordings = plan_chunks(
            self._with_actions(validated_df), seizures, settings, needs_decoding
        )

    @property
    def report(self) -> DataFrame:
        """This load's rows of `load_report`."""
        return self._recordings.select(*SIDE_TABLES["load_report"])

    def run(self, wave_bytes: int | None = None, min_waves: int = MIN_WAVES) -> None:
        """Decode and commit the recordings in waves."""
        spark = self._store.spark
        total_bytes = self._recordings.select(
            coalesce(F.sum("load_bytes"), lit(0))
        ).first()[0]
        sizer = WaveSizer(
            total_bytes, spark.sparkContext.defaultParallelism, wave_bytes, min_waves
        )
        slices = self._slice(sizer.slice_bytes)
        if (
            "content" in self._files.columns
            and total_bytes > MIN_WAVES * sizer.allowance
        ):
            # Signal stored in a table cannot be read by path. Partition it by slice to avoid a full scan per wave.
            pieces = to_pieces(
                join_signal_files(
                    self._recordings.filter(col("n_chunks") > 0), self._files
                ),
                "slice",
            )
            self._files = scratch_table(pieces.hint("rebalance", "slice"), ("slice",))

        with ThreadPoolExecutor(2) as pool:
            current = submit(pool, spark, self._publish, sizer.take(slices), None)
            while slices:
                previous, current = current, submit(
                    pool, spark, self._publish, sizer.take(slices), current
                )
                sizer.note(*previous.result())
            current.result()

    def _with_actions(self, validated_df: DataFrame) -> DataFrame:
        status_df = self._assess(validated_df)
        action = when(col("status") == "ok", "loaded").otherwise(col("status"))
        if isinstance(self._earlier, StoredRecordings):
            status_df = status_df.join(
                self._earlier.ids.withColumn("is_stored", lit(True)),
                "sample_id",
                "left",
            )
            action = when(col("is_stored"), "kept").otherwise(action)
        return status_df.select(*validated_df.columns, action.alias("action"))

    def _slice(self, slice_bytes: int) -> deque[Wave]:
        """Assign each recording to a `slice` and return the slices in order.

        Slice numbers are even, except that when a patient being replaced continues past a slice, that patient's
        recordings in the slice get the next odd number.
        """
        self._recordings = self._recordings.withColumn(
            "slice", 2 * div("bytes_before", slice_bytes)
        )
        if self._earlier.key == "patient_id":
            last_slices = self._recordings.groupBy("patient_id").agg(
                F.max("slice").alias("end")
            )
            joined_df = join_lookup(
                self._recordings, last_slices, "patient_id", spread_by="sample_id"
            )
            has_later_slice = (col("slice") < col("end")).cast("int")
            self._recordings = scratch_table(
                joined_df.withColumn("slice", col("slice") + has_later_slice).drop(
                    "end"
                )
            )
        slice_stats = self._recordings.groupBy("slice").agg(
            F.sum("load_bytes"), F.min("chunks_before"), F.sum("n_chunks")
        )
        slice_rows = sorted(slice_stats.collect()) or [(0, 0, 0, 0)]
        return deque(
            Wave(n, n, size, range(first, first + count), n % 2 == 1)
            for n, size, first, count in slice_rows
        )

    def _publish(self, wave: Wave, previous: Future | None) -> tuple[Wave, float]:
        """Decode a wave and commit it after the previous one. Return the wave and the elapsed seconds."""
        start_time = time.monotonic()
        with self._decoded(wave) as decoded:
            if previous:
                previous.result()
            if decoded:
                self._unpublished.append(decoded)
                self._note_unreadable(decoded.failed)
            recordings = self._recordings.filter(
                col("slice").between(self._next_slice, wave.last)
            )
            with self._store.change() as change:
                if wave.is_open:
                    self._earlier.hold(change, recordings, self._unpublished)
                else:
                    self._add(change, wave, recordings)
        return wave, time.monotonic() - start_time

    @contextmanager
    def _decoded(self, wave: Wave) -> Iterator[DecodedWave | None]:
        if not wave.chunks:
            yield None
            return
        pending_df = self._recordings.filter(wave.holds() & _is_loaded())
        failures = create_failure_accumulator(self._store.spark)
        # Broadcast the recordings so that signal from a table is shuffled only once, to the decoding tasks.
        broadcast = "content" in self._files.columns and can_broadcast(pending_df)
        files = self._signal_of(wave, pending_df, broadcast)
        chunks = decode_chunks(
            pending_df,
            files,
            self._settings,
            wave.chunks,
            self._last_id,
            failures,
            broadcast,
        )
        with self._store.staged(
            "data_chunks", chunks, self._last_id + wave.chunks.stop
        ) as write_result:
            yield DecodedWave(write_result, sorted(failures.value))

    def _signal_of(
        self, wave: Wave, pending_df: DataFrame, broadcast: bool
    ) -> DataFrame:
        """Return the signal to join to a wave's recordings, pruning other waves' signal if the join shuffles."""
        if "slice" in self._files.columns:
            return self._files.filter(wave.holds()).drop("slice")
        if "content" not in self._files.columns or broadcast:
            return self._files
        join_key = (
            col("sample_id")
            if "piece_frame" in self._files.columns
            else col("data_file").alias("path")
        )
        pruned_files, _ = sift(
            self._files, pending_df.filter(col("n_chunks") > 0).select(join_key)
        )
        return pruned_files

    def _add(self, change: Change, wave: Wave, recordings: DataFrame) -> None:
        """Add the `recordings` of this wave and of any preceding held waves to the commit."""
        rejected_ids = recordings.filter(
            col("action").isin("failed", "skipped")
        ).select("sample_id")
        for decoded in self._unpublished:
            # Also drop chunks that an earlier run read only partially, even if a later wave has the full recording.
            has_read_failures = self._any_unreadable or decoded.failed
            change.adopt(
                "data_chunks",
                decoded.written,
                (
                    rejected_ids.union(self._ids(decoded.failed))
                    if has_read_failures
                    else None
                ),
            )
        self._unpublished, self._next_slice = [], wave.last + 1
        self._earlier.record(change, recordings)
        if wave.is_last:
            change.properties.pop(_RELOAD, None)
        if self._had_report:
            change.delete("load_report", recordings.select("sample_id"))
        change.append("load_report", recordings)
        record_load(self._store, change, self._settings)

    def _ids(self, sample_ids: Sequence[int]) -> DataFrame:
        return create_local_df(
            self._store.spark,
            [{"sample_id": sample_id} for sample_id in sample_ids],
            "sample_id bigint",
        )

    def _note_unreadable(self, failed: Sequence[int]) -> None:
        if not failed:
            return
        faults_df = self._ids(failed).withColumn("read_fault", lit("unreadable"))
        flagged_df = self._recordings.join(faults_df, "sample_id", "left")
        validated_df = flagged_df.withColumn(
            "fault", coalesce("fault", "read_fault")
        ).drop("read_fault", "action")
        self._recordings = scratch_table(self._with_actions(validated_df))
        self._any_unreadable = True


def _is_loaded() -> Column:
    return col("action") == "loaded"
