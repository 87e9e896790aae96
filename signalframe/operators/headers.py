"""Parse recording headers (files of `key=value` lines) using native Spark expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    inline,
    isnull,
    lit,
    octet_length,
    regexp_replace,
    replace,
    size,
    struct,
    substring_index,
    to_json,
    when,
)

from signalframe.functions.parsing import (
    BLANK_CHARS,
    HEADER_PATH_PATTERN,
    data_path_from_header,
    parse_decimal,
    parse_integer,
    parse_timestamp,
    patient_id_from_path,
    normalize_electrode_names,
)
from signalframe.operators.rejects import to_rejected_rows
from signalframe.schemas import CATALOG_TABLES

_INTEGER_FIELDS = (
    "num_samples",
    "sample_freq",
    "num_channels",
    "adm_id",
    "rec_id",
    "duration_in_sec",
)
REQUIRED_FIELDS = ("start_ts", "elec_names", *_INTEGER_FIELDS)
DEFAULT_SAMPLE_BYTES = 2

# Recording metadata derived from a header: all `samples` columns except the primary and foreign keys.
HEADER_COLUMNS = [
    name for name in CATALOG_TABLES["samples"] if name not in ("id", "pat_id")
]


def _extract_last_value(key: str) -> Column:
    marker = f"\n{key}="
    rest_of_line = substring_index(substring_index("lines", marker, -1), "\n", 1)
    return when(
        col("lines").contains(marker), btrim(rest_of_line, lit(BLANK_CHARS))
    ).alias(f"raw_{key}")


def _parse_fields() -> dict[str, Column]:
    return {
        "start_ts": parse_timestamp("raw_start_ts"),
        "elec_names": normalize_electrode_names("raw_elec_names"),
        **{
            key: parse_integer(f"raw_{key}", CATALOG_TABLES["samples"][key])
            for key in _INTEGER_FIELDS
        },
        "conversion_factor": parse_decimal("raw_conversion_factor"),
        "sample_bytes": coalesce(
            parse_integer("raw_sample_bytes"), lit(DEFAULT_SAMPLE_BYTES)
        ),
    }


def _validate_field(key: str) -> Column:
    """Return the validation result for a required field as a struct. `problem` is null if the field is valid."""
    raw_value = col(f"raw_{key}")
    problem = when(raw_value.isNull(), "missing")
    if key == "elec_names":
        n_names = octet_length(key) - octet_length(replace(key, lit(","))) + 1
        problem = problem.when(n_names < col("num_channels"), "too_few")
    else:
        problem = problem.when(isnull(key), "mistyped")
    return struct(
        lit(key).alias("field"), problem.alias("problem"), raw_value.alias("raw_value")
    )


def parse_headers(header_files_df: DataFrame) -> DataFrame:
    """Parse and validate the header files whose path matches `HEADER_PATH_PATTERN`.

    Returns one row per header with `path`, `patient_id`, `HEADER_COLUMNS` and `problems`. Duplicate keys resolve
    to the last value, and the patient ID always comes from the path, not the file content. `problems` lists the
    required fields that are `missing` or `mistyped`, or that have `too_few` electrode names.
    """
    fields = _parse_fields()
    path_columns = {
        "patient_id": patient_id_from_path("path"),
        "data_file": data_path_from_header("path"),
    }
    lines = regexp_replace(
        concat(lit("\n"), "content"),
        f"\n[{BLANK_CHARS}]*+(\\w++)[{BLANK_CHARS}]*+=",
        "\n$1=",
    )
    parsed_df = (
        header_files_df.filter(col("path").rlike(HEADER_PATH_PATTERN))
        # Headers are highly compressible, so the scan yields too few partitions to parallelize parsing well.
        .hint("rebalance", "path")
        .withColumn("lines", lines)
        .select("path", *map(_extract_last_value, fields))
        .withColumns({**fields, **path_columns})
    )
    problems = F.filter(
        array(*map(_validate_field, REQUIRED_FIELDS)),
        lambda field: field.problem.isNotNull(),
    )
    # The generator blocks predicate pushdown, which would otherwise repeat the parsing for each field.
    return parsed_df.select(
        inline(
            array(
                struct(
                    "path", "patient_id", *HEADER_COLUMNS, problems.alias("problems")
                )
            )
        )
    )


def accepted_headers(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed headers that passed validation."""
    return parsed_df.filter(size("problems") == 0).drop("problems")


def header_problems(parsed_df: DataFrame) -> DataFrame:
    """Return one row per header and invalid field: `path`, `field`, `problem` and `raw_value`."""
    return parsed_df.select("path", inline("problems"))


def rejected_headers(parsed_df: DataFrame) -> DataFrame:
    """Return quarantine rows for the parsed headers that failed validation."""
    return to_rejected_rows(
        parsed_df.filter(size("problems") > 0),
        lit("bad_header"),
        detail=to_json("problems"),
    )
