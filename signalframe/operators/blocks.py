"""Split recordings into blocks, the unit of work for all signal processing.

An hour of signal is about 700 MB, or four times that as doubles. Each file is split into byte ranges of
bounded size that are distributed across the cluster, so no task loads a whole recording and long recordings
are processed in parallel.

Signal data comes in three forms: files at a `location`, whole files as `content`, and *pieces*, which hold the
`content` of one `sample_id` starting at frame `piece_frame`. For pieces, a block has one row per piece it overlaps.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter
from types import SimpleNamespace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Accumulator, AccumulatorParam
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    length,
    lit,
    sequence,
    substring,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from signalframe.functions import div
from signalframe.joins import join_lookup, join_payloads
from signalframe.operators.recordings import READING_BYTES
from signalframe.schemas import Columns, to_ddl
from signalframe.session import task_slots
from signalframe.sources.delivery import with_file_size
from signalframe.sources.tree import FileSystemCache

# Takes a block's row and its readings as a channels-by-frames matrix, including margins. Returns
# equal-length arrays keyed by column name; a scalar is expanded to a constant column.
Kernel = Callable[[SimpleNamespace, np.ndarray], Mapping[str, Any]]

BLOCK_READINGS = 1 << 21
TASK_BYTES = 256 << 20
_OUTPUT_BATCH_BYTES = 4 << 20
_READ_ATTEMPTS = 3


def frames_in_file() -> Column:
    """Return the number of complete frames of `num_channels` readings in a file of `n_bytes`."""
    return div("n_bytes", greatest("num_channels", lit(1)).cast("long") * READING_BYTES)


def join_signal_files(
    recordings: DataFrame, signal_files: DataFrame, broadcast: bool = False
) -> DataFrame:
    """Join recordings to their signal data. Files supply `n_bytes`; for pieces, `recordings` must already have it.

    Set `broadcast` to broadcast a small `recordings` table regardless of the planner's size estimate.
    """
    if "piece_frame" in signal_files.columns:
        if broadcast:
            return to_pieces(signal_files).join(F.broadcast(recordings), "sample_id")
        return join_lookup(
            to_pieces(signal_files).hint("merge"),
            recordings,
            "sample_id",
            spread_by="piece_frame",
        )
    files = with_file_size(signal_files).withColumnRenamed("path", "data_file")
    if broadcast:
        return F.broadcast(recordings.drop("n_bytes")).join(files, "data_file")
    return join_payloads(
        recordings.drop("n_bytes"), files, "data_file", spread_by="sample_id"
    )


def _piece_start_frame(df: DataFrame) -> Column:
    """Return each piece's start frame, treating a whole file as a single piece starting at frame 0."""
    return col("piece_frame") if "piece_frame" in df.columns else lit(0).cast("long")


def to_pieces(signal: DataFrame, *keep: str) -> DataFrame:
    """Convert recordings already joined to their `content` into pieces."""
    return signal.select(
        "sample_id", _piece_start_frame(signal).alias("piece_frame"), "content", *keep
    )


def split_into_blocks(
    recordings: DataFrame,
    keep: Sequence[Column | str],
    unit: Column | int = 1,
    margin: Column | int = 0,
) -> DataFrame:
    """Split recordings joined to their files into one row per block, passing through the `keep` columns.

    Blocks are aligned to multiples of `unit` frames and overlap each neighbor by up to `margin` frames. Excluding
    margins, a block covers `block_frames` frames from `first_frame`; `lead_frames` is the length of its leading margin.
    """
    unit = lit(unit)
    margin = lit(margin)
    first_frame = col("first_frame")
    units_per_block = div(
        greatest(div(lit(BLOCK_READINGS), "num_channels"), 4 * margin.cast("long")),
        unit,
    )
    frame_bytes = col("num_channels").cast("long") * READING_BYTES
    step = col("step")
    piece_start = _piece_start_frame(recordings)
    range_start = lit(0).cast("long")
    range_end = col("n_frames") - 1
    if "piece_frame" in recordings.columns:
        range_start = div(greatest(piece_start - margin, range_start), step) * step
        range_end = least(
            piece_start + div(length("content"), frame_bytes) + margin - 1, range_end
        )
        keep = [*keep, "piece_frame"]
    blocks = (
        recordings.withColumns(
            {
                "n_frames": frames_in_file(),
                "step": greatest(units_per_block, lit(1)) * unit,
            }
        )
        .where(col("n_frames") > 0)
        .withColumn("first_frame", explode(sequence(range_start, range_end, step)))
    )
    lead_frames = least(margin, first_frame)
    remaining_frames = col("n_frames") - first_frame
    read_start = greatest(first_frame - lead_frames, piece_start)
    byte_start = (read_start - piece_start) * frame_bytes
    byte_count = (
        first_frame + least(step + margin, remaining_frames) - read_start
    ) * frame_bytes
    if "content" in recordings.columns:
        source_columns = [
            substring("content", byte_start + 1, byte_count).alias("content")
        ]
    else:
        source_columns = [
            "location",
            "data_file",
            byte_start.alias("byte_start"),
            byte_count.alias("byte_count"),
        ]
    block_frames = least("step", remaining_frames).alias("block_frames")
    return blocks.select(
        "sample_id",
        "num_channels",
        "first_frame",
        block_frames,
        lead_frames.alias("lead_frames"),
        *keep,
        *source_columns,
    )


def repartition_blocks(blocks: DataFrame) -> DataFrame:
    """Distribute blocks evenly across partitions of bounded size."""
    if "piece_frame" in blocks.columns:
        return blocks.repartition("sample_id", "first_frame")
    if "content" in blocks.columns:
        return blocks.hint("rebalance", "sample_id", "first_frame")
    n_bytes = blocks.select(coalesce(F.sum("byte_count"), lit(0))).first()[0]
    return blocks.repartition(
        max(task_slots(blocks.sparkSession), n_bytes // TASK_BYTES),
        "sample_id",
        "first_frame",
    )


def _read(block: SimpleNamespace, mounts: FileSystemCache) -> bytes | pa.Buffer:
    if hasattr(block, "content"):
        return block.content
    with mounts[block.location].open_input_file(block.data_file) as stream:
        stream.seek(block.byte_start)
        content = stream.read_buffer(block.byte_count)
    if len(content) != block.byte_count:
        raise OSError(f"{block.data_file} has shrunk since it was listed")
    return content


class _SetAccumulatorParam(AccumulatorParam):
    def zero(self, value: frozenset) -> frozenset:
        return frozenset()

    def addInPlace(self, first: frozenset, second: frozenset) -> frozenset:
        return first | second


def create_failure_accumulator(spark: SparkSession) -> Accumulator:
    """Create a set accumulator that collects the `sample_id` of each unreadable block."""
    return spark.sparkContext.accumulator(frozenset(), _SetAccumulatorParam())


def _try_read_block(
    block: SimpleNamespace, mounts: FileSystemCache, failures: Accumulator | None
) -> bytes | pa.Buffer | None:
    for _ in range(_READ_ATTEMPTS):
        try:
            return _read(block, mounts)
        except OSError:
            if failures is None:
                raise
    failures.add(frozenset([block.sample_id]))
    return None


def _to_record_batch(output: Mapping[str, Any], schema: pa.Schema) -> pa.RecordBatch:
    n_rows = max(len(values) for values in output.values() if not np.isscalar(values))
    columns = [
        np.full(n_rows, output[name]) if np.isscalar(output[name]) else output[name]
        for name in schema.names
    ]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def _concat_pieces(pieces: Iterable[dict]) -> Iterator[dict]:
    for _, (first, *rest) in groupby(pieces, itemgetter("sample_id", "first_frame")):
        yield {
            **first,
            "content": b"".join(piece["content"] for piece in (first, *rest)),
        }


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int = _OUTPUT_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches into batches of at least `min_bytes`; the last may be smaller."""
    pending, n_bytes = [], 0
    for batch in batches:
        pending.append(batch)
        n_bytes += batch.get_total_buffer_size()
        if n_bytes >= min_bytes:
            yield pa.concat_batches(pending)
            pending, n_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)


def map_blocks(
    blocks: DataFrame,
    kernel: Kernel,
    columns: Columns,
    signed: bool = False,
    failures: Accumulator | None = None,
) -> DataFrame:
    """Decode each block's little-endian 16-bit readings and apply `kernel` to produce output rows.

    An unreadable block fails the job. If `failures` is given, the block is skipped instead and its `sample_id` is
    added to that accumulator.
    """
    schema = StructType.fromDDL(to_ddl(columns))
    arrow_schema = to_arrow_schema(schema)
    has_pieces = "piece_frame" in blocks.columns

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mounts = FileSystemCache()
        rows = (row for batch in batches for row in batch.to_pylist())
        for row in _concat_pieces(rows) if has_pieces else rows:
            block = SimpleNamespace(**row)
            if (content := _try_read_block(block, mounts, failures)) is not None:
                readings = np.frombuffer(content, "<i2" if signed else "<u2")
                yield _to_record_batch(
                    kernel(block, readings.reshape(-1, block.num_channels).T),
                    arrow_schema,
                )

    ordered = (
        blocks.sortWithinPartitions("sample_id", "first_frame", "piece_frame")
        if has_pieces
        else blocks
    )
    return ordered.mapInArrow(
        lambda batches: coalesce_batches(apply_kernel(batches)), schema
    )
