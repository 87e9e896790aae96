"""Jobs that write raw directory trees, which can then be loaded like any other delivery."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    format_string,
    lit,
    lpad,
    raise_error,
    shiftright,
    sort_array,
    struct,
    try_multiply,
    unhex,
    when,
)

from signalframe.functions import div
from signalframe.functions.times import to_micros
from signalframe.joins import join_payloads
from signalframe.operators.discovery import route_annotations
from signalframe.operators.headers import parse_headers, rejected_headers
from signalframe.operators.ordering import Ordered
from signalframe.operators.recordings import READING_BYTES, get_file_sizes
from signalframe.operators.rejects import to_rejected_rows
from signalframe.operators.seizure_lists import (
    parse_seizure_lines,
    filter_patient_seizure_lists,
    get_rejected_lines,
)
from signalframe.session import run_in_parallel, materialize
from signalframe.sources.delivery import RawTree
from signalframe.sources.snapshot import Tables
from signalframe.sources.tree import read_files, write_files

_READINGS_PER_PIECE = 1 << 16


def write_routed_annotations(
    fetched_lists: DataFrame, header_files: DataFrame, output: str
) -> DataFrame:
    """Route fetched seizure lists to the patient folders found in `header_files`.

    The routed lists are written unchanged, both as files under `output/tree` and as the file table
    `output/seizure_lists.parquet`, which also includes the unreadable ones. Returns `output/report`, which
    holds the routing status of every list.
    """
    routing = materialize(route_annotations(fetched_lists, header_files))
    routed_lists = routing.filter(col("status") == "routed").select(
        col("target_path").alias("path"), "modified_ts", "content"
    )
    files = routed_lists.filter(col("content").isNotNull()).select(
        "path", lit(0).alias("piece"), col("content").cast("binary").alias("content")
    )
    run_in_parallel(
        routing.sparkSession,
        lambda: routing.select("path", "status", "target_path").write.parquet(
            f"{output}/report"
        ),
        lambda: routed_lists.write.parquet(f"{output}/seizure_lists.parquet"),
        lambda: write_files(files, f"{output}/tree"),
    )
    return routing.sparkSession.read.parquet(f"{output}/report")


@dataclass(frozen=True)
class RecordingFormat:
    """The format shared by an external dataset's recordings, and the root folder that determines their dataset."""

    channels: Sequence[str] = ("ECG",)
    sample_freq: int = 256
    root: str = "surf30"

    def path(self, name: str) -> Column:
        return concat(lit(f"{self.root}/pat_"), "patient_id", lit(f"/{name}")).alias(
            "path"
        )


def _build_signal_pieces(readings: Ordered, fmt: RecordingFormat) -> DataFrame:
    reading = col("reading")
    validated = when(reading.between(-32768, 65535), reading).otherwise(
        raise_error("a reading does not fit 16 bits")
    )
    low_byte = validated.bitwiseAND(255)
    high_byte = shiftright(reading, 8).bitwiseAND(255)
    little_endian = lpad(F.hex(low_byte * 256 + high_byte), 4, "0").alias("digits")
    packed = unhex(
        array_join(
            sort_array(collect_list(struct("position", little_endian)))["digits"], ""
        )
    )
    indexed = readings.running(sum_before={"position": lit(1)}).rows
    pieces = indexed.groupBy(
        "patient_id", div("position", _READINGS_PER_PIECE).alias("piece")
    )
    return pieces.agg(packed.alias("content")).select(
        fmt.path("adm_1/rec_1/1.data"), "piece", "content"
    )


def _format_header(fmt: RecordingFormat) -> Column:
    fields = {
        "start_ts": col("start_ts"),
        "num_samples": col("n_frames"),
        "sample_freq": fmt.sample_freq,
        "conversion_factor": 1.0,
        "num_channels": len(fmt.channels),
        "elec_names": f"[{','.join(fmt.channels)}]",
        "pat_id": col("patient_id"),
        "adm_id": 1,
        "rec_id": 1,
        "duration_in_sec": div("n_frames", fmt.sample_freq),
        "sample_bytes": READING_BYTES,
    }
    template = "".join(f"{key}=%s\n" for key in fields)
    return format_string(
        template, *(lit(value).cast("string") for value in fields.values())
    )


def convert_readings(
    readings: DataFrame,
    seizures: DataFrame,
    location: str,
    order_by: Sequence[str],
    fmt: RecordingFormat = RecordingFormat(),
) -> None:
    """Write an external dataset as a raw tree in the new directory `location`, with one recording per patient.

    `readings` has one row per 16-bit `reading` with `patient_id` and `ts`. `order_by` must sort a patient's rows
    by frame, then by channel. `seizures` has `patient_id`, `onset_ts` and `offset_ts`.
    Sorting and packing are distributed; only the packed pieces of each file are gathered in a single task.
    """
    ordered = Ordered.of(readings, ["patient_id"], order_by)
    agg_exprs = [
        F.min("ts").alias("start_ts"),
        div(count("*"), len(fmt.channels)).alias("n_frames"),
    ]
    recordings = ordered.rows.groupBy("patient_id").agg(*agg_exprs)
    first_piece = lit(None)
    headers = recordings.select(
        fmt.path("adm_1/rec_1/1.head"), first_piece, _format_header(fmt).cast("binary")
    )
    comment_lines = recordings.select(
        fmt.path("seizure_list"),
        first_piece,
        lit(b"# onset, offset and their frames\n"),
    )
    # The frame numbers of a seizure are never used, so they are written as zeros.
    line = concat_ws(
        " ",
        col("onset_ts").cast("string"),
        col("offset_ts").cast("string"),
        lit("0 0\n"),
    )
    seizure_lines = seizures.select(
        fmt.path("seizure_list"), to_micros("onset_ts"), line.cast("binary")
    )
    write_files(
        _build_signal_pieces(ordered, fmt)
        .union(headers)
        .union(comment_lines)
        .union(seizure_lines),
        location,
    )


def validate_tree(tree: Tables) -> tuple[DataFrame, DataFrame]:
    """Check that every header and seizure line parses and that every binary file's size matches its header.

    Returns the parsed headers and seizure lines, or raises `ValueError` if a check fails.
    """
    signal_files = tree.read("signal_files")
    headers, lines = run_in_parallel(
        signal_files.sparkSession,
        lambda: materialize(parse_headers(tree.read("header_files"))),
        lambda: materialize(
            parse_seizure_lines(
                filter_patient_seizure_lists(tree.read("seizure_lists"))
            )
        ),
    )
    headers_with_size = headers.join(get_file_sizes(signal_files), "data_file", "left")
    expected_bytes = try_multiply(
        col("num_samples").cast("long") * col("num_channels"), "sample_bytes"
    )
    size_mismatches = headers_with_size.filter(
        ~col("n_bytes").eqNullSafe(expected_bytes)
    )
    parse_errors = rejected_headers(headers).union(get_rejected_lines(lines))
    first_errors = parse_errors.union(
        to_rejected_rows(
            size_mismatches, lit("wrong_size"), path="data_file", detail=col("n_bytes")
        )
    ).take(5)
    if first_errors:
        raise ValueError(f"the tree has faulty files, such as {first_errors}")
    return headers, lines


def read_converted(spark: SparkSession, location: str) -> DataFrame:
    """Validate a converted tree and return each recording's header fields, `n_seizures` and file content as `data`."""
    tree = RawTree.under(spark, location)
    headers, lines = validate_tree(tree)
    data_files = tree.files.filter(col("path").endswith(".data"))
    signals = read_files(data_files).select(
        col("path").alias("data_file"), col("content").alias("data")
    )
    metadata = headers.join(lines.groupBy("patient_id").count(), "patient_id", "left")
    return join_payloads(metadata, signals, "data_file", spread_by="data_file").select(
        "patient_id",
        "start_ts",
        "num_samples",
        "duration_in_sec",
        coalesce("count", lit(0)).alias("n_seizures"),
        "data",
    )
