"""Filter and look up patients and chunks."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, count_if

from signalframe.functions import div
from signalframe.joins import join_lookup, join_payloads
from signalframe.operators.catalog import attach_dataset
from signalframe.schemas import TRAINING_STATES
from signalframe.session import create_local_df
from signalframe.sources.pruning import KeyFilter, build_in_filter

# Patient ids as an iterable or, for large sets, as a DataFrame with a `patient_id` column.
Patients = DataFrame | Iterable[int]


@dataclass(frozen=True)
class Selection:
    """Chunk filter on seizure state and signal type. `None` disables a filter; the default excludes seizures."""

    states: Iterable[int] | None = TRAINING_STATES
    types: Iterable[int] | None = None

    @property
    def condition(self) -> Column:
        return build_in_filter("seizure_state", self.states) & build_in_filter(
            "data_type", self.types
        )


def to_patient_ids_df(spark: SparkSession, patients: Patients) -> DataFrame:
    """Convert `patients` to a DataFrame of distinct, non-null `patient_id` values."""
    if not isinstance(patients, DataFrame):
        patients = create_local_df(
            spark,
            [{"patient_id": int(patient)} for patient in patients],
            "patient_id bigint",
        )
    return (
        patients.select("patient_id").filter(col("patient_id").isNotNull()).distinct()
    )


def get_patients_in_list(patient_lists: DataFrame, list_name: str) -> DataFrame:
    """Return the patients in the manually maintained list whose name exactly matches `list_name`."""
    return to_patient_ids_df(
        patient_lists.sparkSession, patient_lists.filter(col("list_name") == list_name)
    )


def filter_by_patients(df: DataFrame, patients: Patients | None) -> DataFrame:
    """Return the rows whose `patient_id` is in `patients`, or all rows if `patients` is `None`."""
    if isinstance(patients, DataFrame):
        return KeyFilter(patients.select("patient_id")).keep(df)
    return df.filter(build_in_filter("patient_id", patients))


def select_chunks(
    chunks: DataFrame,
    selection: Selection = Selection(),
    patients: Patients | None = None,
) -> DataFrame:
    """Filter chunks by `selection` and optionally by patient, with partition pruning on a partitioned store."""
    return filter_by_patients(chunks.filter(selection.condition), patients)


def compute_selection_sizes(
    chunks: DataFrame,
    patients: DataFrame,
    selections: Mapping[str, Selection],
    page_size: int,
    batch_size: int,
) -> DataFrame:
    """Count examples, pages and batches per named selection and catalogued patient in a single pass."""
    count_exprs = [
        count_if(selection.condition).alias(name)
        for name, selection in selections.items()
    ]
    chunk_counts = chunks.groupBy("patient_id").agg(*count_exprs)
    counts = patients.select(col("id").alias("patient_id")).join(
        chunk_counts, "patient_id", "left"
    )
    sizes = counts.unpivot("patient_id", None, "selection", "n_examples").fillna(
        0, "n_examples"
    )
    return sizes.select(
        "*",
        div(col("n_examples") + (page_size - 1), page_size).alias("n_pages"),
        div(col("n_examples") + (batch_size - 1), batch_size).alias("n_batches"),
    )


def patients_with_chunks(patients: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return `patient_id` and `dataset_id` for catalogued patients with at least one chunk."""
    loaded_ids = chunks.select("patient_id").distinct()
    return patients.select(col("id").alias("patient_id"), "dataset_id").join(
        loaded_ids, "patient_id", "semi"
    )


def patients_outside_cohort(
    patients: DataFrame, chunks: DataFrame, cohort: Patients
) -> DataFrame:
    """Return catalogued patients that have chunks and are not in `cohort`."""
    cohort_ids = to_patient_ids_df(patients.sparkSession, cohort)
    return patients_with_chunks(patients, chunks).join(cohort_ids, "patient_id", "anti")


def fetch_by_id(table: DataFrame, row_id: int) -> Row:
    """Fetch a dataset, patient, sample, seizure or chunk by id. Raise `LookupError` unless exactly one row matches."""
    rows = table.filter(build_in_filter("id", [row_id])).take(2)
    if len(rows) != 1:
        raise LookupError(
            f"{'several rows have' if rows else 'no row has'} id {row_id}"
        )
    return rows[0]


def lookup_chunks(
    requests: DataFrame, chunks: DataFrame, patients: DataFrame, datasets: DataFrame
) -> DataFrame:
    """Look up requested chunks, returning one row with a `found` flag per distinct (`request_id`, `chunk_id`) pair."""
    request_counts = requests.groupBy("request_id", "chunk_id").agg(
        count("*").alias("n_asked")
    )
    # Prefilter payloads at the scan and join them last, so they are shuffled at most once.
    candidates, _ = KeyFilter(requests.select(col("chunk_id").alias("id"))).sift(chunks)
    metadata = attach_dataset(
        candidates.select("id", "patient_id", "seizure_state"), patients, datasets
    )
    with_metadata = join_lookup(
        request_counts,
        metadata.select("*", col("id").alias("chunk_id")),
        "chunk_id",
        "left",
        "request_id",
    )
    with_payloads = join_payloads(
        with_metadata,
        candidates.select(col("id").alias("chunk_id"), "data"),
        "chunk_id",
        "left",
        "request_id",
    )
    return with_payloads.select(
        "request_id",
        "chunk_id",
        "n_asked",
        col("id").isNotNull().alias("found"),
        "patient_id",
        "dataset",
        "seizure_state",
        "data",
    )
