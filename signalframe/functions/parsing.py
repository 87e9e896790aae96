"""Column expressions for strict parsing of numbers, timestamps, paths and electrode names in a raw delivery.

Spark's casts are lenient (`2008` is a timestamp, `1d` a double), so each parser validates the format first.
Malformed text becomes null. A file's patient and dataset are derived from its path:

    ROOT/pat_N/seizure_list
    ROOT/pat_N/adm_*/rec_*/NAME.head    alongside NAME.data
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substring_index,
    when,
)

from signalframe.functions import ColumnOrName, column
from signalframe.schemas import ECG, EKG, INTRACRANIAL_EEG, SURFACE_EEG

BLANK_CHARS = " \t\r"

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DECIMAL_PATTERN = r"[+-]?([0-9]++\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
)

_PATIENT_FOLDER_PATTERN = r"^[^/]+/pat_([0-9]{1,18})"
HEADER_PATH_PATTERN = _PATIENT_FOLDER_PATTERN + r"/adm_[^/]*/rec_[^/]*/[^/]*\.head\z"
SEIZURE_LIST_PATH_PATTERN = _PATIENT_FOLDER_PATTERN + r"/seizure_list\z"

# Electrodes classified as surface electrodes even in an invasive recording.
SURFACE_ELECTRODES = tuple("A AF C CP EMG EOG F FC FP FT I N O P PHO PO T TP".split())


def _cast_if_matches(text: ColumnOrName, pattern: str, kind: str) -> Column:
    return regexp_extract(text, rf"^{pattern}\z", 0).try_cast(kind)


def trim_blanks(text: ColumnOrName) -> Column:
    """Strip spaces, tabs and carriage returns from both ends."""
    return btrim(column(text), lit(BLANK_CHARS))


def parse_integer(text: ColumnOrName, kind: str = "int") -> Column:
    """Parse an optionally signed ASCII integer as the Spark type `kind`, returning null on overflow."""
    return _cast_if_matches(text, _INTEGER_PATTERN, kind)


def parse_decimal(text: ColumnOrName) -> Column:
    """Parse a finite double with an optional sign, decimal point and exponent."""
    number = _cast_if_matches(text, _DECIMAL_PATTERN, "double")
    return when(F.abs(number) < float("inf"), number)


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a valid `YYYY-MM-DD HH:MM:SS` with up to six fractional digits as `timestamp_ntz`."""
    return _cast_if_matches(text, _TIMESTAMP_PATTERN, "timestamp_ntz")


def patient_folder(path: ColumnOrName) -> Column:
    """Return the first two path segments, `ROOT/pat_N`."""
    return substring_index(path, "/", 2)


def patient_id_from_path(path: ColumnOrName) -> Column:
    """Extract the patient id N from `ROOT/pat_N`, or null if it is not numeric."""
    return regexp_extract(path, _PATIENT_FOLDER_PATTERN + r"(?:/|\z)", 1).try_cast(
        "bigint"
    )


def dataset_from_path(path: ColumnOrName) -> Column:
    """Return `inv` if the root folder ends in `inv`, `surf` if it ends in `surf30`, and null otherwise."""
    root = substring_index(path, "/", 1)
    return when(root.endswith("inv"), "inv").when(root.endswith("surf30"), "surf")


def data_path_from_header(path: ColumnOrName) -> Column:
    """Return the path of the binary `.data` file for a `.head` file."""
    return regexp_replace(column(path), r"\.head\z", ".data")


def normalize_electrode_names(elec_names: ColumnOrName) -> Column:
    """Strip outer brackets, whitespace around names, and single quotes, so `['A', B]` becomes `A,B`."""
    stripped = trim_blanks(btrim(column(elec_names), lit("[]")))
    # Both alternatives start with whitespace, which lets the regex engine skip ordinary names quickly.
    comma_whitespace_pattern = f"[{BLANK_CHARS}](?:(?<=,[{BLANK_CHARS}])[{BLANK_CHARS}]*+|[{BLANK_CHARS}]*+(?=,))"
    return replace(regexp_replace(stripped, comma_whitespace_pattern, ""), lit("'"))


def parse_electrodes(elec_names: ColumnOrName) -> Column:
    """Split the normalized names into an array. Empty and duplicate names keep their positions."""
    return split(normalize_electrode_names(elec_names), ",")


def signal_type(
    electrode: ColumnOrName,
    dataset: ColumnOrName,
    surface_electrodes: Sequence[str] = SURFACE_ELECTRODES,
) -> Column:
    """Map an electrode to its `data_type` code by exact name match. Null unless the dataset is `inv` or `surf`."""
    electrode = column(electrode)
    dataset = column(dataset)
    type_code = (
        when(electrode == "ECG", ECG)
        .when(electrode == "EKG", EKG)
        .when((dataset == "surf") | electrode.isin(*surface_electrodes), SURFACE_EEG)
        .otherwise(INTRACRANIAL_EEG)
    )
    return when(dataset.isin("inv", "surf"), type_code).cast("smallint")
