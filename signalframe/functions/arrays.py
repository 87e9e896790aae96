"""Column expressions for building and searching array literals."""

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, from_json, get, lit, transform, when


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` references it inside a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal, sending it to the JVM in one call rather than one per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def find_range_index(value: Column, boundaries: Sequence, element_type: str) -> Column:
    """Count the sorted `boundaries` that are less than or equal to `value`, using binary search."""
    boundary_array = array_literal(boundaries, element_type)
    steps = array_literal(
        [1 << bit for bit in reversed(range(len(boundaries).bit_length()))], "int"
    )

    def binary_search(value: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return when(
                get(boundary_array, index + step - 1) <= value, index + step
            ).otherwise(index)

        return aggregate(steps, lit(0), advance)

    return bind_once(value, binary_search)
