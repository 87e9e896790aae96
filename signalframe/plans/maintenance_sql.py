"""DuckDB reference queries for `plans.maintenance`."""

from signalframe.plans.shared_sql import patient_list_sql, seizure_state_sql
from signalframe.schemas import STORE_TABLES

REOPEN_STORE = "\nUNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS n_rows, min(id) AS min_id, max(id) AS max_id, "
    f"{' + '.join(f'count(*) - count({column})' for column in columns)} AS n_nulls FROM {table}"
    for table, columns in STORE_TABLES.items()
)

PATIENTS_WITH_CHUNKS = """
SELECT id AS patient_id, dataset_id FROM patients WHERE id IN (SELECT patient_id FROM data_chunks)"""

PATIENTS_OUTSIDE_COHORT = (
    f"{PATIENTS_WITH_CHUNKS} AND id NOT IN {patient_list_sql('keep')}"
)

DELETE_PATIENT_CHUNKS = f"""
WITH counted AS (
    SELECT patient_id, coalesce(patient_id IN {patient_list_sql("remove")}, false) AS listed,
           (SELECT count(*) FROM data_chunks c WHERE c.patient_id IS NOT DISTINCT FROM p.patient_id) AS n_before
    FROM (SELECT patient_id FROM data_chunks UNION {patient_list_sql("remove")}) p)
SELECT *, if(listed, 0, n_before) AS n_after,
       (SELECT count(*) FROM samples WHERE pat_id = patient_id) AS n_samples,
       (SELECT count(*) FROM seizures WHERE pat_id = patient_id) AS n_seizures
FROM counted"""

PRUNE_TO_COHORT = f"""
SELECT patient_id, pruned, count(*) AS n_before, count(*) FILTER (NOT pruned) AS n_after,
       coalesce(sum(octet_length(data)) FILTER (pruned), 0)::BIGINT AS bytes_freed
FROM (SELECT *, coalesce(patient_id IN (SELECT id FROM patients EXCEPT {patient_list_sql("keep")}), false) AS pruned
      FROM data_chunks)
GROUP BY patient_id, pruned"""


def _cascade_delete_sql(datasets: str, patients: str) -> str:
    delete_predicates = {
        "datasets": f"id IN {datasets}",
        "patients": f"id IN {patients}",
        "samples": f"pat_id IN {patients}",
        "seizures": f"pat_id IN {patients}",
        "data_chunks": f"patient_id IN {patients}",
    }
    return "\nUNION ALL ".join(
        f"""SELECT '{table}' AS table_name, count(*) AS n_before, count(*) FILTER (gone) AS n_deleted,
                   count(*) FILTER (NOT gone) AS n_after, min(id) FILTER (NOT gone) AS min_id,
                   max(id) FILTER (NOT gone) AS max_id
            FROM (SELECT id, coalesce({predicate}, false) AS gone FROM {table})"""
        for table, predicate in delete_predicates.items()
    )


_SURFACE_DATASETS = "(SELECT id FROM datasets WHERE name = 'surf')"

CASCADE_DELETE_PATIENTS = _cascade_delete_sql(
    "(SELECT id FROM datasets WHERE false)", patient_list_sql("remove")
)
CASCADE_DELETE_DATASET = _cascade_delete_sql(
    _SURFACE_DATASETS,
    f"(SELECT id FROM patients WHERE dataset_id IN {_SURFACE_DATASETS})",
)

_FITS = {
    "patient_id": "patient_id IN (SELECT id FROM patients)",
    "seizure_state": "seizure_state IN (0, 1, 2)",
    "data_type": "data_type IN (0, 1, 2, 3)",
}


def _partition_profile_sql(*partition_keys: str) -> str:
    return f"""SELECT {", ".join(partition_keys)}, count(*) AS n_chunks, min(id) AS min_id, max(id) AS max_id,
       coalesce(sum(octet_length(data)), 0)::BIGINT AS n_bytes
FROM data_chunks WHERE {" AND ".join(_FITS[key] for key in partition_keys)} GROUP BY ALL"""


PARTITION_BY_TYPE = _partition_profile_sql("data_type")
PARTITION_BY_STATE_TYPE = _partition_profile_sql("seizure_state", "data_type")
PARTITION_BY_PATIENT = _partition_profile_sql(
    "patient_id", "seizure_state", "data_type"
)

RELABEL_CHUNKS = f"""
FROM (SELECT id, patient_id, seizure_state AS old_state, {seizure_state_sql("c")} AS new_state
      FROM data_chunks c WHERE patient_id IS NOT NULL AND chunk_start_ts IS NOT NULL)
WHERE old_state IS DISTINCT FROM new_state"""

DROP_RERUN_CHUNKS = """
SELECT id, sample_id, chunk_index, channel_index,
       max(id) OVER (PARTITION BY sample_id, chunk_index, channel_index) AS kept_id
FROM data_chunks WHERE sample_id IS NOT NULL AND chunk_index IS NOT NULL AND channel_index IS NOT NULL
QUALIFY id < kept_id"""

TRACE_LEGACY_CHUNKS = """
WITH old AS (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY id) - 1 AS k,
           count(*) OVER (PARTITION BY patient_id) AS n_old
    FROM data_chunks WHERE sample_id IS NULL),
open_samples AS (
    SELECT *, ceil(num_samples / (sample_freq / 256))::BIGINT // 256 * num_channels AS n
    FROM samples ANTI JOIN data_chunks c ON c.sample_id = samples.id
    WHERE sample_freq > 0 AND sample_freq % 256 = 0 AND num_samples > 0 AND num_channels > 0),
places AS (
    SELECT *, (sum(n) OVER (PARTITION BY pat_id ORDER BY start_ts, id) - n)::BIGINT AS first_k,
           sum(n) OVER (PARTITION BY pat_id) AS n_places
    FROM open_samples)
SELECT old.id, patient_id,
       CASE WHEN patient_id IS NULL THEN 'no_patient' WHEN p.id IS NULL THEN 'mismatch' ELSE 'traced' END AS status,
       p.id AS sample_id, coalesce((k - first_k) // num_channels, old.chunk_index)::INT AS chunk_index,
       coalesce((k - first_k) % num_channels, old.channel_index)::INT AS channel_index,
       coalesce(start_ts + to_seconds((k - first_k) // num_channels), old.chunk_start_ts) AS chunk_start_ts
FROM old LEFT JOIN places p ON pat_id = patient_id AND n_places = n_old AND k >= first_k AND k < first_k + n"""

UNMIX_LEGACY_CHUNKS = """
WITH counted AS (
    SELECT c.*, num_channels FROM data_chunks c JOIN samples s ON s.id = sample_id
    WHERE chunk_index IS NOT NULL AND channel_index >= 0 AND channel_index < num_channels AND octet_length(data) = 512
    QUALIFY c.id = max(c.id) OVER (PARTITION BY sample_id, chunk_index, channel_index)),
complete AS (
    SELECT sample_id, chunk_index, unhex(string_agg(hex(data), '' ORDER BY channel_index)) AS frames
    FROM counted GROUP BY sample_id, chunk_index, num_channels HAVING count(*) = num_channels)
SELECT id, patient_id, sample_id, chunk_index, channel_index, seizure_state, data_type,
       unhex(array_to_string(
           [hex(frames[8 * i + 1:8 * i + 8]) FOR i IN range(channel_index, 64 * num_channels, num_channels)], ''
       )) AS data
FROM counted JOIN complete USING (sample_id, chunk_index)"""
