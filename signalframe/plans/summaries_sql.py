"""DuckDB SQL equivalents of the exact (non-approximate) queries in `plans.summaries`."""

from signalframe.plans.shared_sql import CHUNK_VALUES_CTE

CHUNK_SUMMARY = """
SELECT p.id AS patient_id, data_type, seizure_state, dataset_id, name AS dataset, count(c.id) AS n_chunks
FROM patients p JOIN datasets d ON d.id = dataset_id LEFT JOIN data_chunks c ON c.patient_id = p.id
GROUP BY ALL"""

_TOTALS = """count(DISTINCT patient_id) AS n_patients, count(DISTINCT patient_id) FILTER (n > 0) AS n_loaded,
       coalesce(sum(n), 0)::BIGINT AS n_chunks, count(*) FILTER (n > 0) AS n_groups"""

CHUNK_TOTALS = f"""
WITH groups AS (
    SELECT d.id AS dataset_id, p.id AS patient_id, data_type, seizure_state, count(c.id) AS n
    FROM datasets d LEFT JOIN patients p ON p.dataset_id = d.id LEFT JOIN data_chunks c ON c.patient_id = p.id
    GROUP BY ALL)
SELECT 'patient' AS level, dataset_id, patient_id, {_TOTALS} FROM groups WHERE patient_id IS NOT NULL GROUP BY 2, 3
UNION ALL SELECT 'dataset', dataset_id, NULL, {_TOTALS} FROM groups GROUP BY dataset_id
UNION ALL SELECT 'all', NULL, NULL, {_TOTALS} FROM groups"""

PATIENT_COUNTS = """
SELECT d.id AS dataset_id, name AS dataset, count(p.id) AS n_patients
FROM datasets d LEFT JOIN patients p ON p.dataset_id = d.id GROUP BY ALL"""

SEIZURE_COUNTS = """
SELECT p.id AS patient_id, count(z.id) AS n_seizures,
       count(DISTINCT (onset_ts, offset_ts)) FILTER (z.id IS NOT NULL) AS n_distinct,
       min(onset_ts) AS first_onset_ts, max(onset_ts) AS last_onset_ts
FROM patients p LEFT JOIN seizures z ON pat_id = p.id GROUP BY p.id"""

CLASS_BALANCE = """
WITH counts AS (
    SELECT patient_id, state AS seizure_state, count(*) FILTER (data_chunks.seizure_state = state) AS n_chunks
    FROM data_chunks, (VALUES (0), (1), (2)) states(state)
    WHERE patient_id IS NOT NULL AND data_chunks.seizure_state IN (0, 1, 2) GROUP BY patient_id, state)
SELECT *, n_chunks / sum(n_chunks) OVER (PARTITION BY patient_id) AS share,
       sum(n_chunks) OVER (PARTITION BY seizure_state) / sum(n_chunks) OVER () AS overall_share
FROM counts"""

PAYLOAD_PROFILE = f"""
WITH {CHUNK_VALUES_CTE},
usable AS (
    SELECT id, count(*) AS n, min(v) AS low, max(v) AS high, sum(v) AS total, sum(v * v) AS squares
    FROM chunk_values GROUP BY id HAVING bool_and(isfinite(v)))
SELECT patient_id, data_type, seizure_state, count(*) AS n_chunks, count(*) - count(n) AS n_unusable,
       count(*) FILTER (low = high) AS n_flat, coalesce(sum(n), 0)::BIGINT AS n_values, min(low) AS min_value,
       max(high) AS max_value, sum(total) / sum(n) AS mean_value, sqrt(sum(squares) / sum(n)) AS rms_value
FROM data_chunks LEFT JOIN usable USING (id) GROUP BY patient_id, data_type, seizure_state"""

_RULES = (
    ("datasets", "no_name", "name IS NULL OR name = ''"),
    (
        "datasets",
        "repeated_name",
        "EXISTS (FROM datasets o WHERE o.name = t.name AND o.id < t.id)",
    ),
    ("patients", "null_key", "dataset_id IS NULL"),
    (
        "patients",
        "orphan",
        "dataset_id IS NOT NULL AND dataset_id NOT IN (SELECT id FROM datasets)",
    ),
    ("samples", "orphan", "pat_id NOT IN (SELECT id FROM patients)"),
    (
        "samples",
        "repeated_file",
        "EXISTS (FROM samples o WHERE o.data_file = t.data_file AND o.id < t.id)",
    ),
    ("seizures", "orphan", "pat_id NOT IN (SELECT id FROM patients)"),
    ("seizures", "reversed", "offset_ts < onset_ts"),
    (
        "data_chunks",
        "null_key",
        "patient_id IS NULL OR seizure_state IS NULL OR data_type IS NULL",
    ),
    (
        "data_chunks",
        "orphan",
        "patient_id IS NOT NULL AND patient_id NOT IN (SELECT id FROM patients)",
    ),
    (
        "data_chunks",
        "orphan_sample",
        "sample_id IS NOT NULL AND sample_id NOT IN (SELECT id FROM samples)",
    ),
    ("data_chunks", "bad_state", "seizure_state NOT BETWEEN 0 AND 2"),
    ("data_chunks", "bad_type", "data_type NOT BETWEEN 0 AND 3"),
)

CHECK_INTEGRITY = "\nUNION ALL ".join(
    f"SELECT '{table}' AS table_name, id AS row_id, '{rule}' AS rule FROM {table} t WHERE {violation_condition}"
    for table, rule, violation_condition in _RULES
)

RECONCILE_CHUNKS = """
WITH promised AS (
    SELECT id AS sample_id, num_channels,
           if(sample_freq > 0 AND sample_freq % 256 = 0 AND num_samples > 0 AND num_channels > 0,
              ceil(num_samples / (sample_freq / 256))::BIGINT // 256, 0) AS w
    FROM samples),
counts AS (
    SELECT sample_id, w * num_channels AS n_expected, count(id) AS n_stored,
           count(DISTINCT (chunk_index, channel_index))
               FILTER (chunk_index BETWEEN 0 AND w - 1 AND channel_index >= 0 AND channel_index < num_channels)
               AS n_present
    FROM promised LEFT JOIN data_chunks USING (sample_id) GROUP BY ALL)
SELECT *, n_expected - n_present AS n_missing, n_stored - n_present AS n_surplus,
       CASE WHEN n_stored = 0 THEN 'not_loaded' WHEN n_missing > 0 THEN 'incomplete'
            WHEN n_surplus > 0 THEN 'surplus' ELSE 'complete' END AS status
FROM counts"""

PAYLOAD_WIDTHS = """
WITH counted AS (SELECT sample_id, octet_length(data)::INT AS n_bytes, count(*) AS n FROM data_chunks GROUP BY ALL)
SELECT n_bytes, if(n_bytes % 8 = 0, n_bytes // 8, NULL) AS n_values, sum(n)::BIGINT AS n_chunks,
       count(sample_id) AS n_samples,
       CASE WHEN n_bytes IS NULL THEN 'missing' WHEN n_bytes = 0 THEN 'empty' WHEN n_values IS NULL THEN 'ragged'
            WHEN n_values NOT IN (64, 256) AND bool_and(EXISTS (
                FROM counted o
                WHERE o.sample_id = c.sample_id AND o.n_bytes > c.n_bytes AND o.n_bytes % 8 = 0 AND o.n > c.n
            )) THEN 'cut' ELSE 'sound' END AS verdict
FROM counted c GROUP BY n_bytes"""
