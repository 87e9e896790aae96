"""Exact arithmetic on `timestamp_ntz` columns.

`timestampdiff` and `unix_micros` convert through the session time zone and shift timestamps that fall in a
daylight-saving gap. These helpers use interval arithmetic, which is unaffected.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit

from signalframe.functions import ColumnOrName, column, div

MICROS_PER_SECOND = 1_000_000

_EPOCH = "1970-01-01 00:00:00"


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return `end` minus `start` in microseconds."""
    return div(column(end) - column(start), lit("0.000001").cast("interval second"))


def to_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(lit(_EPOCH).cast("timestamp_ntz"), timestamp)


def add_seconds(timestamp: ColumnOrName, seconds: ColumnOrName) -> Column:
    """Add a whole number of seconds to `timestamp`."""
    return column(timestamp) + lit(1).cast("interval second") * column(seconds)


def chunk_bounds(
    start_ts: ColumnOrName, chunk_index: ColumnOrName, window_sec: int = 1
) -> list[Column]:
    """Return the `chunk_start_ts` and `chunk_end_ts` columns for a window in a recording starting at `start_ts`."""
    chunk_start = add_seconds(start_ts, column(chunk_index).cast("long") * window_sec)
    return [
        chunk_start.alias("chunk_start_ts"),
        add_seconds(chunk_start, lit(window_sec)).alias("chunk_end_ts"),
    ]
