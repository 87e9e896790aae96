"""Embedding column utilities: validation, quantization, and conversion of Arrow batches to NumPy matrices."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array, arrays_overlap, floor, lit, transform, when

# Quantization steps per unit. At this scale, each element of a unit vector takes about one byte.
QUANTIZATION_SCALE = 256


def is_valid_vector(vector: Column) -> Column:
    """Return whether a vector is non-null and has no null, NaN or infinite elements."""
    # `arrays_overlap` never returns false if an element is null. Unlike a higher-order function, it supports codegen.
    non_finite = array(*map(lit, [math.nan, math.inf, -math.inf]))
    return arrays_overlap(vector.cast("array<double>"), non_finite).eqNullSafe(False)


def quantize(vector: Column, scale: float = QUANTIZATION_SCALE) -> Column:
    """Multiply each element by `scale` and round down to a long. Return null for an invalid vector."""
    return when(
        is_valid_vector(vector),
        transform(vector, lambda x: floor(x.cast("double") * scale)),
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, n_dims: int) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padding those shorter than `n_dims`. All vectors must be valid."""
    flat_values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), n_dims), flat_values.dtype)
    matrix[np.arange(n_dims) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        flat_values
    )
    return matrix
