"""Serialization of chunk payloads as packed little-endian float64.

Spark has no built-in expression that reinterprets bytes as doubles, so this module uses Arrow UDFs. Each is
vectorized over the buffers of a whole batch.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, length, when

from signalframe.functions import ColumnOrName

VALUE_BYTES = 8


def _to_list_array(payloads: pa.Array, dtype: str) -> pa.ListArray:
    """Decode each payload as a list of `dtype`, or null if the payload is null or has trailing bytes."""
    item_size = np.dtype(dtype).itemsize
    lengths = pc.binary_length(payloads).fill_null(-1).to_numpy()
    is_valid = (lengths >= 0) & (lengths % item_size == 0)
    offsets = np.concatenate([[0], np.cumsum(lengths * is_valid) // item_size])
    data_buffer = payloads.filter(is_valid).buffers()[2] or b""
    values = np.frombuffer(data_buffer, dtype, count=offsets[-1])
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values, mask=pa.array(~is_valid)
    )


def _flatten(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and the list offsets, including the final end offset."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten(), np.concatenate([[0], np.cumsum(lengths)])


def _pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        (offsets * VALUE_BYTES).astype(np.int32),
        np.ascontiguousarray(values, "<f8"),
    ]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Encode each row of a matrix as a payload."""
    return _pack_binary(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def unpack_rows(payloads: pa.Array, n_values: int) -> np.ndarray:
    """Decode payloads of `n_values` values each into the rows of a matrix."""
    return (
        _to_list_array(payloads, "<f8")
        .flatten()
        .to_numpy()
        .reshape(len(payloads), n_values)
    )


def _decode(payloads: pa.Array) -> pa.Array:
    return _to_list_array(payloads, "<f8")


def _encode(lists: pa.Array) -> pa.Array:
    values, offsets = _flatten(lists)
    return pc.if_else(
        lists.is_valid(),
        _pack_binary(values.to_numpy(zero_copy_only=False), offsets),
        None,
    )


def _tokenize(payloads: pa.Array) -> pa.Array:
    return _to_list_array(payloads, "u1").cast(pa.list_(pa.int16()))


def _line_length(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    abs_diffs = np.abs(np.diff(values, prepend=0.0))
    abs_diffs[starts] = 0.0
    return np.add.reduceat(abs_diffs, starts)


# Per-payload aggregates. Each takes the flattened values, the start offsets, and each value's position in its payload.
_MEASURES = {
    "first_value": lambda values, starts, _: values[starts],
    "last_value": lambda values, starts, _: values[
        np.append(starts, len(values))[1:] - 1
    ],
    "min_value": lambda values, starts, _: np.minimum.reduceat(values, starts),
    "max_value": lambda values, starts, _: np.maximum.reduceat(values, starts),
    "value_sum": lambda values, starts, _: np.add.reduceat(values, starts),
    "square_sum": lambda values, starts, _: np.add.reduceat(values * values, starts),
    "ramp_sum": lambda values, starts, positions: np.add.reduceat(
        values * positions, starts
    ),
    "line_length": lambda values, starts, _: _line_length(values, starts),
}


def _compute_measures(lists: pa.ListArray, measures: Sequence[str]) -> pa.Array:
    values, offsets = _flatten(lists)
    values, n_values = np.asarray(
        values.to_numpy(zero_copy_only=False), np.float64
    ), np.diff(offsets)
    positions = np.arange(1, len(values) + 1, dtype=np.int32) - np.repeat(
        offsets[:-1].astype(np.int32), n_values
    )

    is_finite = np.isfinite(values)
    if not is_finite.all():
        values, positions = values[is_finite], positions[is_finite]
        offsets = offsets - np.searchsorted(np.flatnonzero(~is_finite), offsets)
    n_finite = np.diff(offsets)
    has_finite = n_finite > 0
    result_indices = pa.array(np.cumsum(has_finite) - 1, mask=~has_finite)
    fields = {
        "n_values": pa.array(n_values, pa.int32()),
        "n_nonfinite": pa.array(n_values - n_finite, pa.int32()),
        **{
            name: pa.array(
                _MEASURES[name](values, offsets[:-1][has_finite], positions)
            ).take(result_indices)
            for name in measures
        },
    }
    return pa.StructArray.from_arrays(
        list(fields.values()), list(fields), mask=lists.is_null()
    )


def payload_status(data: ColumnOrName) -> Column:
    """Return `missing` for null, `ragged` if the length is not a multiple of `VALUE_BYTES`, and `ok` otherwise."""
    trailing_bytes = length(data) % VALUE_BYTES
    return (
        when(trailing_bytes == 0, "ok")
        .when(trailing_bytes > 0, "ragged")
        .otherwise("missing")
    )


def decode_payload(data: ColumnOrName) -> Column:
    """Decode packed bytes to `array<double>`, or null if the payload status is not `ok`."""
    return arrow_udf(_decode, "array<double>")(data)


def encode_payload(values: ColumnOrName) -> Column:
    """Encode `array<double>` as packed bytes. Null elements are encoded as NaN."""
    return arrow_udf(_encode, "binary")(values)


def payload_byte_tokens(data: ColumnOrName) -> Column:
    """Convert a payload to an array of byte values from 0 to 255."""
    return arrow_udf(_tokenize, "array<smallint>")(data)


def value_statistics(
    values: ColumnOrName, measures: Sequence[str] = tuple(_MEASURES)
) -> Column:
    """Return a struct of statistics for a binary payload or numeric array, or null if it cannot be decoded.

    `n_values` and `n_nonfinite` are counted over all values. The selected `measures` use only finite values and
    are null if there are none: `first_value`, `last_value`, `min_value`, `max_value`, `value_sum`, `square_sum`,
    `ramp_sum` (sum of value times 1-based position, an order-sensitive checksum) and `line_length` (sum of
    absolute differences between consecutive values).
    """

    def compute_statistics(batch: pa.Array) -> pa.Array:
        return _compute_measures(
            batch if pa.types.is_list(batch.type) else _decode(batch), measures
        )

    fields = [
        "n_values int",
        "n_nonfinite int",
        *(f"{name} double" for name in measures),
    ]
    return arrow_udf(compute_statistics, ", ".join(fields))(values)
