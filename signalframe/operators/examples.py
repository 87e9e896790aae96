"""Decode training examples and apply user-defined transforms to them."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from signalframe.functions.payloads import VALUE_BYTES, unpack_rows

Example = Mapping[str, Any]

_CODE_COLUMNS = ("seizure_state", "data_type")


@dataclass(frozen=True)
class Transform:
    """A user-defined function over examples, with its output schema as a DDL string.

    The function takes a dict of `values` (a float64 array), `seizure_state` and `data_type`, and returns a
    dict with the fields of `schema`. If `stacked` is set, the function is vectorized: its input and output are
    batches of equal-length examples stacked along a new first axis, which is much faster.
    """

    function: Callable[[Example], Example]
    schema: str
    stacked: bool = False


def _standardize(example: Example) -> Example:
    values = example["values"]
    # Min-max scale to [0, 1] first so that squaring extreme values does not overflow or underflow.
    value_range = np.ptp(values, axis=-1, keepdims=True)
    scaled = (values - values.min(axis=-1, keepdims=True)) / np.where(
        value_range > 0, value_range, 1.0
    )
    centered = scaled - scaled.mean(axis=-1, keepdims=True)
    return {
        **example,
        "values": centered
        / np.where(value_range > 0, scaled.std(axis=-1, keepdims=True), 1.0),
    }


_EXAMPLE_SCHEMA = "seizure_state int, data_type smallint, values array<double>"

IDENTITY = Transform(dict, _EXAMPLE_SCHEMA, stacked=True)

# Scale each example to zero mean and unit population standard deviation; constant examples become all zeros.
STANDARDIZE = Transform(_standardize, _EXAMPLE_SCHEMA, stacked=True)


def _to_arrow_array(values: Any, arrow_type: pa.DataType) -> pa.Array:
    if isinstance(values, np.ndarray) and values.ndim > 1:
        n_rows, width = values.shape[:2]
        elements = _to_arrow_array(
            values.reshape(n_rows * width, *values.shape[2:]), arrow_type.value_type
        )
        return pa.ListArray.from_arrays(
            np.arange(n_rows + 1, dtype=np.int32) * width, elements, arrow_type
        )
    return pa.array(values, arrow_type)


def _apply_transform(
    transform: Transform, batch: pa.RecordBatch, values: np.ndarray, schema: pa.Schema
) -> list[pa.Array]:
    codes = {name: batch[name].to_pylist() for name in _CODE_COLUMNS}
    if transform.stacked:
        output = transform.function(
            {"values": values, **{name: np.array(code) for name, code in codes.items()}}
        )
    else:
        examples = (
            dict(zip(["values", *codes], row)) for row in zip(values, *codes.values())
        )
        results = list(map(transform.function, examples))
        output = {name: [result[name] for result in results] for name in schema.names}
    return [_to_arrow_array(output[field.name], field.type) for field in schema]


def transform_examples(
    chunks: DataFrame, transform: Transform = IDENTITY, finite_only: bool = False
) -> DataFrame:
    """Decode each chunk's `data` and replace it with the transform's output columns.

    Chunks whose `data` is null or not a multiple of `VALUE_BYTES` long are dropped. Other columns and row order
    are preserved. `finite_only` also drops payloads that are empty or contain NaN or infinity.
    """
    transform_schema = StructType.fromDDL(transform.schema)
    passthrough_fields = [
        field
        for field in chunks.schema
        if field.name not in ("data", *transform_schema.names)
    ]
    passthrough_names = [field.name for field in passthrough_fields]
    arrow_schema = to_arrow_schema(transform_schema)

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.binary_length(batch["data"]).to_numpy() // VALUE_BYTES
            output_batches, positions = [], []
            for length in np.unique(lengths):
                indices = np.flatnonzero(lengths == length)
                values = unpack_rows(batch["data"].take(indices), length)
                valid_mask = (np.isfinite(values).all(axis=1) & (length > 0)) | (
                    not finite_only
                )
                if valid_mask.any():
                    rows = batch.drop_columns("data").take(indices[valid_mask])
                    columns = rows.select(passthrough_names).columns + _apply_transform(
                        transform, rows, values[valid_mask], arrow_schema
                    )
                    output_batches.append(
                        pa.RecordBatch.from_arrays(
                            columns, passthrough_names + arrow_schema.names
                        )
                    )
                    positions.append(indices[valid_mask])
            if output_batches:
                yield pa.concat_batches(output_batches).take(
                    np.concatenate(positions).argsort()
                )

    return chunks.where(F.length("data") % VALUE_BYTES == 0).mapInArrow(
        transform_partition, StructType(passthrough_fields + transform_schema.fields)
    )
