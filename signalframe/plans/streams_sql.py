"""DuckDB reference queries for the final results of `plans.streams`."""

from signalframe.plans.shared_sql import (
    HEADERS_CTE,
    SEIZURE_LINES_CTE,
    seizure_state_sql,
)

STREAM_HEADERS = f"""
WITH {HEADERS_CTE}
SELECT t.patient_id, count(h.path) AS n_accepted, count(*) - count(h.path) AS n_rejected,
       coalesce(sum(h.duration_in_sec), 0)::BIGINT AS recorded_sec, min(h.start_ts) AS first_start_ts,
       max(h.start_ts) AS last_start_ts
FROM typed_headers t LEFT JOIN headers h ON h.path = t.path GROUP BY t.patient_id"""

STREAM_SEIZURE_LISTS = f"""
WITH {SEIZURE_LINES_CTE}
SELECT patient_id, onset_ts, offset_ts FROM seizure_lines WHERE status = 'ok'
EXCEPT SELECT pat_id, onset_ts, offset_ts FROM seizures"""

STREAM_PAIR_FILES = """
SELECT left(h.path, length(h.path) - 5) AS stem, greatest(h.modified_ts, f.modified_ts) AS ready_ts,
       epoch_us(f.modified_ts) - epoch_us(h.modified_ts) AS wait_us, octet_length(f.content) AS data_bytes
FROM header_files h JOIN signal_files f ON f.path = left(h.path, length(h.path) - 5) || '.data'
WHERE ends_with(h.path, '.head')"""

STREAM_RECORDING_SESSIONS = """
WITH files AS (
    SELECT *, greatest(duration_in_sec, 0) AS seconds, start_ts + to_seconds(seconds) AS end_ts FROM samples),
breaks AS (
    SELECT *, start_ts > max(end_ts) OVER (PARTITION BY pat_id ORDER BY start_ts, id
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + to_seconds(60) AS opens
    FROM files)
SELECT pat_id, min(start_ts) AS start_ts, max(end_ts) AS end_ts, count(*) AS n_files,
       sum(seconds)::BIGINT AS recorded_sec
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY pat_id ORDER BY start_ts, id) AS number FROM breaks)
GROUP BY pat_id, number"""

STREAM_CHUNK_COUNTS = """
SELECT patient_id, date_trunc('hour', chunk_start_ts) AS hour_ts, data_type, seizure_state, count(*) AS n_chunks,
       max(id) AS max_id
FROM data_chunks GROUP BY ALL"""

STREAM_LATE_ANNOTATIONS = f"""
SELECT id, patient_id, {seizure_state_sql("c")} AS final_state
FROM data_chunks c WHERE patient_id IS NOT NULL AND chunk_start_ts IS NOT NULL"""
