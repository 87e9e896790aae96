"""Parse seizure lists, which have one line per seizure with its onset and offset timestamps and frame numbers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, get, lit, posexplode, size, split, when

from signalframe.functions.parsing import (
    SEIZURE_LIST_PATH_PATTERN,
    parse_integer,
    parse_timestamp,
    patient_id_from_path,
    trim_blanks,
)
from signalframe.operators.rejects import to_rejected_rows

SEIZURE_COLUMNS = ("onset_ts", "offset_ts", "onset_sample", "offset_sample")


def filter_patient_seizure_lists(seizure_lists: DataFrame) -> DataFrame:
    """Keep the lists located directly in a patient directory and add the `patient_id` from the path."""
    matching_lists = seizure_lists.filter(col("path").rlike(SEIZURE_LIST_PATH_PATTERN))
    return matching_lists.withColumn("patient_id", patient_id_from_path("path"))


def parse_seizure_lines(seizure_lists: DataFrame) -> DataFrame:
    """Parse seizure lists (`path`, `patient_id`, `content`) into one row per line, skipping blanks and comments.

    `status` is `token_count`, `bad_time`, `bad_number` or `ok`; `SEIZURE_COLUMNS` are null unless it is `ok`.
    """
    lines = (
        seizure_lists.select(
            "path",
            "patient_id",
            posexplode(split("content", "\n")).alias("position", "line"),
        )
        .withColumn("line", trim_blanks("line"))
        .filter((col("line") != "") & ~col("line").startswith("#"))
        .withColumn("tokens", split("line", "[ \t]+"))
    )
    parsed_columns = {
        "onset_ts": parse_timestamp(
            concat(get("tokens", 0), lit(" "), get("tokens", 1))
        ),
        "offset_ts": parse_timestamp(
            concat(get("tokens", 2), lit(" "), get("tokens", 3))
        ),
        "onset_sample": parse_integer(get("tokens", 4)),
        "offset_sample": parse_integer(get("tokens", 5)),
    }
    status = (
        when(size("tokens") != 6, "token_count")
        .when(col("onset_ts").isNull() | col("offset_ts").isNull(), "bad_time")
        .when(
            col("onset_sample").isNull() | col("offset_sample").isNull(), "bad_number"
        )
        .otherwise("ok")
    )
    validated = lines.withColumns(parsed_columns).withColumn("status", status)
    return validated.select(
        "path",
        (col("position") + 1).alias("line_no"),
        "patient_id",
        "status",
        *(
            when(col("status") == "ok", col(name)).alias(name)
            for name in SEIZURE_COLUMNS
        ),
        "line",
    )


def get_valid_seizures(lines: DataFrame) -> DataFrame:
    """Return valid lines as rows for the seizures table, keeping `path` and `line_no`. Ids are not yet assigned."""
    return lines.filter(col("status") == "ok").select(
        "path", "line_no", col("patient_id").alias("pat_id"), *SEIZURE_COLUMNS
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return quarantine rows for the lines that failed validation."""
    invalid_lines = lines.filter(col("status") != "ok")
    return to_rejected_rows(
        invalid_lines, col("status"), line_no=col("line_no"), detail=col("line")
    )


def get_unreadable_lists(seizure_lists: DataFrame) -> DataFrame:
    """Return quarantine rows for lists with null content, whose patients would otherwise appear seizure-free."""
    return to_rejected_rows(
        filter_patient_seizure_lists(seizure_lists).filter(col("content").isNull()),
        lit("unreadable"),
    )
