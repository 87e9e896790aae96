"""DuckDB reference queries for `plans.exports`, excluding results that depend on shuffled ordering."""

from signalframe.plans.shared_sql import (
    CHUNK_VALUES_CTE,
    NAMED_PATIENTS_CTE,
    patient_list_sql,
)

SELECT_PATIENT_CHUNKS = f"""
SELECT id, patient_id, seizure_state, data_type, data FROM data_chunks
WHERE patient_id IN {patient_list_sql("study")} AND seizure_state IN (0, 2) AND data_type = 1"""

SELECT_COHORT_CHUNKS = (
    "SELECT id FROM data_chunks WHERE seizure_state IN (0, 2) AND data_type IN (0, 3)"
)

LOOKUP_BY_ID = f"""
WITH {NAMED_PATIENTS_CTE}
SELECT request_id, chunk_id, n_asked, id IS NOT NULL AS found, patient_id, dataset, seizure_state, data
FROM (SELECT request_id, chunk_id, count(*) AS n_asked FROM chunk_requests GROUP BY ALL)
LEFT JOIN data_chunks ON id = chunk_id LEFT JOIN named_patients USING (patient_id)"""

SELECTION_SIZE = """
SELECT p.id AS patient_id, selection,
       count(c.id) FILTER (selection = 'all' OR seizure_state IN (0, 2) AND (selection = 'default' OR data_type = 1))
           AS n_examples,
       ceil(n_examples / 1000)::BIGINT AS n_pages, ceil(n_examples / 128)::BIGINT AS n_batches
FROM patients p LEFT JOIN data_chunks c ON c.patient_id = p.id, (VALUES ('default'), ('ecg'), ('all')) s(selection)
GROUP BY p.id, selection"""

PAGE_EXTENTS = """
SELECT page, count(*)::INT AS n_chunks, min(id) AS first_id, max(id) AS last_id,
       count(*) FILTER (seizure_state = 2)::INT AS n_preictal, count(DISTINCT patient_id)::INT AS n_patients
FROM (SELECT *, (row_number() OVER (ORDER BY id) - 1) // 1000 AS page FROM data_chunks WHERE seizure_state IN (0, 2))
GROUP BY page"""

PATIENT_PAGES = """
SELECT id, patient_id, seizure_state, data_type, (octet_length(data) // 8)::INT AS n_values,
       (row_number() OVER w - 1) // 1000 AS page, ((row_number() OVER w - 1) % 1000)::INT AS page_offset
FROM data_chunks WHERE patient_id IS NOT NULL AND seizure_state IN (0, 2) AND octet_length(data) % 8 = 0
WINDOW w AS (PARTITION BY patient_id ORDER BY id)"""

EXPORT_TOKEN_BATCHES = """
WITH examples AS (
    SELECT *, (row_number() OVER (ORDER BY id) - 1) // 32 AS batch
    FROM data_chunks WHERE seizure_state IN (0, 2) AND data IS NOT NULL),
sums AS (
    SELECT id, count(*) AS n, sum(token) AS total, sum(token * i) AS ramp
    FROM (SELECT id, i, ('0x' || hex(data[i:i]))::INT AS token
          FROM (SELECT id, data, unnest(range(1, octet_length(data) + 1)) AS i FROM examples))
    GROUP BY id)
SELECT batch, count(*)::INT AS n_examples, min(id) AS first_id, max(id) AS last_id,
       count(*) FILTER (seizure_state = 2)::INT AS n_preictal, coalesce(sum(n), 0)::BIGINT AS n_tokens,
       coalesce(sum(total), 0)::BIGINT AS token_sum, coalesce(sum(ramp), 0)::BIGINT AS ramp_sum
FROM examples LEFT JOIN sums USING (id) GROUP BY batch"""

TRANSFORM_EXAMPLES = f"""
WITH {CHUNK_VALUES_CTE},
finite AS (FROM chunk_values QUALIFY bool_and(isfinite(v)) OVER (PARTITION BY id)),
standardized AS (
    SELECT id, position, if(min(v) OVER w = max(v) OVER w, 0, (v - avg(v) OVER w) / stddev_pop(v) OVER w) AS z
    FROM finite WINDOW w AS (PARTITION BY id))
SELECT id, seizure_state, data_type, count(*)::INT AS n_values, min(z) AS min_value, max(z) AS max_value,
       coalesce(sum(step), 0) AS line_length
FROM (SELECT *, abs(z - lag(z) OVER (PARTITION BY id ORDER BY position)) AS step FROM standardized)
JOIN data_chunks USING (id) WHERE seizure_state IN (0, 2) GROUP BY ALL"""

DECODE_PAYLOAD = f"""
WITH {CHUNK_VALUES_CTE},
finite AS (
    SELECT id, count(*) AS n_finite, arg_min(v, position) AS first_value, arg_max(v, position) AS last_value,
           min(v) AS min_value, max(v) AS max_value, sum(v * position) AS ramp_sum
    FROM chunk_values WHERE isfinite(v) GROUP BY id)
SELECT id, CASE WHEN data IS NULL THEN 'missing' WHEN octet_length(data) % 8 <> 0 THEN 'ragged' ELSE 'ok' END AS status,
       if(status = 'ok', octet_length(data) // 8, NULL)::INT AS n_values,
       (n_values - coalesce(n_finite, 0))::INT AS n_nonfinite, first_value, last_value, min_value, max_value, ramp_sum
FROM data_chunks LEFT JOIN finite USING (id)"""

REWINDOW_CHUNKS = """
WITH latest AS (
    FROM data_chunks
    WHERE sample_id IS NOT NULL AND channel_index IS NOT NULL AND chunk_index >= 0 AND seizure_state IN (0, 1, 2)
      AND octet_length(data) = 512
    QUALIFY id = max(id) OVER (PARTITION BY sample_id, channel_index, chunk_index))
SELECT sample_id, channel_index, chunk_index // 5 AS window_index, first(patient_id ORDER BY chunk_index) AS patient_id,
       first(data_type ORDER BY chunk_index) AS data_type, first(chunk_start_ts ORDER BY chunk_index) AS chunk_start_ts,
       if(bool_or(seizure_state = 1), 1, last(seizure_state ORDER BY chunk_index)) AS seizure_state,
       unhex(string_agg(hex(data), '' ORDER BY chunk_index)) AS data
FROM latest GROUP BY 1, 2, 3 HAVING count(*) = 5"""
