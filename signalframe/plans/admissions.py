"""Ad hoc SQL against a store: sample, seizure and chunk counts per hospital admission."""

from pyspark.sql import DataFrame, SparkSession

from signalframe.jobs.erasure import erase_patients
from signalframe.jobs.maintenance import choose_partition_columns
from signalframe.operators.selection import get_patients_in_list
from signalframe.plans import working_store
from signalframe.schemas import STORE_TABLES
from signalframe.sources.snapshot import Snapshot
from signalframe.sources.views import query_store

# A seizure is assigned to the admission of the latest-starting file that contains its onset. Files and onsets are
# deduplicated first, then joined on patient and hour to avoid a per-patient cross join of files and seizures.
ADMISSION_REPORT = """
WITH files AS (
    SELECT pat_id, start_ts - TIMESTAMP_NTZ '0001-01-01' AS opened, duration_in_sec * INTERVAL 1 SECOND AS length,
           min(id) AS id, min_by(adm_id, id) AS adm_id
    FROM samples WHERE sample_freq > 0 AND duration_in_sec > 0 GROUP BY ALL
), file_hours AS (
    SELECT *, explode(sequence(opened DIV INTERVAL 1 HOUR, (opened + length) DIV INTERVAL 1 HOUR)) AS hour FROM files
), onsets AS (
    SELECT pat_id AS patient_id, onset_ts - TIMESTAMP_NTZ '0001-01-01' AS onset, count(*) AS n
    FROM seizures GROUP BY ALL
), counted (patient_id, adm_id, n_samples, n_seizures, n_chunks) AS (
    SELECT pat_id, adm_id, 1, 0, 0 FROM samples
    UNION ALL
    SELECT patient_id, min_by(adm_id, (onset - opened, id)), 0, n, 0
    FROM onsets LEFT JOIN file_hours
        ON pat_id = patient_id AND hour = onset DIV INTERVAL 1 HOUR AND opened <= onset AND onset < opened + length
    GROUP BY patient_id, onset, n
    UNION ALL
    SELECT patient_id, adm_id, 0, 0, n
    FROM (SELECT patient_id, sample_id, count(*) AS n FROM data_chunks GROUP BY ALL) LEFT JOIN samples ON id = sample_id
), stays AS (
    SELECT patient_id, adm_id, sum(n_samples) AS n_samples, sum(n_seizures) AS n_seizures, sum(n_chunks) AS n_chunks
    FROM counted GROUP BY ALL
)
SELECT patient_id, adm_id, name AS dataset, n_samples, n_seizures, n_chunks
FROM stays LEFT JOIN patients ON patients.id = patient_id LEFT JOIN datasets ON datasets.id = dataset_id
"""


def query_store_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Erase the patients on the `remove` list, reopen the store, and count the remaining rows per admission in SQL."""
    snapshot = Snapshot(spark, folder)
    store = working_store(
        snapshot,
        copy=STORE_TABLES,
        layout=choose_partition_columns(snapshot.read("data_chunks")),
    )
    erase_patients(
        store, get_patients_in_list(snapshot.read("patient_lists"), "remove")
    )
    return query_store(spark, store.location, ADMISSION_REPORT)
