"""Discover the contents of a raw directory tree from its file paths alone."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    left,
    length,
    lit,
    min_by,
    regexp_extract,
    right,
    struct,
    substring_index,
    when,
)

from signalframe.functions.parsing import (
    HEADER_PATH_PATTERN,
    SEIZURE_LIST_PATH_PATTERN,
    data_path_from_header,
    dataset_from_path,
    patient_folder,
    patient_id_from_path,
)
from signalframe.joins import join_lookup
from signalframe.sources.delivery import with_file_size

# A fetched seizure list for case N maps to patient N02, falling back to N03. `inv_30` is the only package
# whose name differs from its root directory.
CASE_SUFFIXES = ("02", "03")
PACKAGE_ROOTS = {"inv_30": "inv"}

_FETCHED_LIST_PATH_PATTERN = r"^[^/]+/[^/_]*_([0-9]+)(_[^/]*)?/seizure_list\z"
_IN_PATIENT_FOLDER_PATTERN = r"^[^/]*/pat_[^/]*/"


def discover_patients(header_files: DataFrame, seizure_lists: DataFrame) -> DataFrame:
    """Return one row per `ROOT/pat_*` folder with its patient, dataset and file count.

    `status` is `ok` or the reason the folder cannot be loaded (`unknown_dataset`, `bad_id`, `repeated_id`).
    """
    is_list = col("path") == concat(
        substring_index("path", "/", 2), lit("/seizure_list")
    )
    paths = header_files.select("path", lit(False).alias("is_list")).union(
        seizure_lists.select("path", is_list)
    )
    folders = (
        paths.filter(col("path").rlike(_IN_PATIENT_FOLDER_PATTERN))
        .groupBy(patient_folder("path").alias("folder"))
        .agg(count("*").alias("n_files"), bool_or("is_list").alias("has_list"))
        .withColumns(
            {
                "patient_id": patient_id_from_path("folder"),
                "dataset": dataset_from_path("folder"),
            }
        )
    )
    patient_window = Window.partitionBy(
        coalesce(col("patient_id").cast("string"), "folder")
    )
    status = (
        when(col("dataset").isNull(), "unknown_dataset")
        .when(col("patient_id").isNull(), "bad_id")
        .when(count("dataset").over(patient_window) > 1, "repeated_id")
        .otherwise("ok")
    )
    return folders.select(
        "folder", "patient_id", "dataset", status.alias("status"), "n_files", "has_list"
    )


def discover_recordings(header_files: DataFrame, signal_files: DataFrame) -> DataFrame:
    """Return one row per header file with a valid path, flagging whether its binary data file exists."""
    headers = header_files.filter(col("path").rlike(HEADER_PATH_PATTERN)).select(
        "path",
        patient_id_from_path("path").alias("patient_id"),
        data_path_from_header("path").alias("data_file"),
    )
    file_sizes = with_file_size(signal_files).select(
        col("path").alias("data_file"),
        lit(True).alias("arrived"),
        col("n_bytes").alias("data_bytes"),
    )
    return headers.join(file_sizes, "data_file", "left").select(
        "path",
        "patient_id",
        "data_file",
        col("arrived").isNotNull().alias("has_data"),
        "data_bytes",
    )


def find_misplaced_files(
    header_files: DataFrame, seizure_lists: DataFrame
) -> DataFrame:
    """Return the `path` of each header and seizure list that ingestion skips because of its name or directory depth."""
    misplaced_headers = header_files.filter(~col("path").rlike(HEADER_PATH_PATTERN))
    misplaced_lists = seizure_lists.filter(
        ~col("path").rlike(SEIZURE_LIST_PATH_PATTERN)
    )
    return misplaced_headers.select("path").union(misplaced_lists.select("path"))


def route_annotations(fetched_lists: DataFrame, header_files: DataFrame) -> DataFrame:
    """Give lists fetched as `PACKAGE/SITE_CASE/seizure_list` their `target_path` in the tree.

    `status` is `bad_name`, `no_patient`, `superseded` (a later list has the same target) or `routed`.
    """
    root = package = substring_index("path", "/", 1)
    for package_name, root_dir in PACKAGE_ROOTS.items():
        root = when(package == package_name, root_dir).otherwise(root)
    case_id = regexp_extract("path", _FETCHED_LIST_PATH_PATTERN, 1)
    keyed_lists = fetched_lists.withColumn(
        "stem", when(case_id != "", concat(root, lit("/pat_"), case_id))
    )

    suffix_rank = array_position(lit(list(CASE_SUFFIXES)), right("folder", lit(2)))
    targets = (
        header_files.filter(col("path").rlike(_IN_PATIENT_FOLDER_PATTERN))
        .select(patient_folder("path").alias("folder"))
        .filter(suffix_rank > 0)
        .groupBy(left("folder", length("folder") - 2).alias("stem"))
        .agg(
            concat(min_by("folder", suffix_rank), lit("/seizure_list")).alias(
                "target_path"
            )
        )
    )
    latest_paths = keyed_lists.groupBy("stem").agg(
        F.max(struct("modified_ts", "path"))["path"].alias("latest_path")
    )
    status = (
        when(col("stem").isNull(), "bad_name")
        .when(col("target_path").isNull(), "no_patient")
        .when(col("path") != col("latest_path"), "superseded")
        .otherwise("routed")
        .alias("status")
    )
    joined = join_lookup(
        keyed_lists,
        targets.join(latest_paths, "stem"),
        "stem",
        "left",
        spread_by="path",
    )
    return joined.select(*fetched_lists.columns, status, "target_path")
